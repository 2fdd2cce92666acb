"""Compact fingerprints that make wide rows and long names cheaper to shuffle and compare."""

from collections.abc import Iterator
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def fingerprint(schema: StructType) -> Column:
    """Compute a 128-bit row hash over the columns in ``schema``, which must be scalars or structs.

    Null equals null and NaN equals NaN. Spark's hash functions skip nulls, so a null mask is also hashed to
    distinguish ('a', null) from (null, 'a').
    """
    null_mask = F.expr(
        "struct({})".format(
            ", ".join(f"{path} IS NULL" for path in _field_paths(schema))
        )
    )
    return F.struct(
        *(
            F.xxhash64(F.lit(half), null_mask, *schema.fieldNames()).alias(half)
            for half in ("high", "low")
        )
    )


def letter_parity_mask(text: str) -> Column:
    """Build a bitmask with one bit per letter a-z, set if the letter occurs an odd number of times in ``text``.

    An edit flips at most two bits, so strings whose masks differ in more than 2k bits have an edit distance above k.
    """
    counts = (
        f"octet_length({text}) - octet_length(replace({text}, '{letter}'))"
        for letter in ascii_lowercase
    )
    return F.expr(
        " | ".join(
            f"shiftleft(({count}) & 1, {bit})" for bit, count in enumerate(counts)
        )
    )


def _field_paths(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        path = f"{prefix}`{field.name}`"
        yield path
        if isinstance(field.dataType, StructType):
            yield from _field_paths(field.dataType, f"{path}.")
