"""Keyed, format-preserving surrogates for PII, with a unique surrogate for each distinct value."""

import hmac
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.llm.pii_patterns import ALPHABETS, GIVEN_NAMES, SURNAME_ENDINGS
from rentlake.llm.staging import StagedTable

# A value's surrogate format is widened each time it has collided this many times.
ATTEMPTS_PER_FORMAT = 4
MAX_ATTEMPTS = 40


def assign_surrogates(values: DataFrame, secret: str) -> StagedTable:
    """Assign a ``surrogate`` to each distinct (``kind``, ``value``).

    Within a kind, surrogates are unique and never equal an original value. Candidates are derived from a hash of
    ``secret`` and the value. If a candidate is already taken, or a smaller value generated the same one, the value is
    retried in the next round.
    """
    pending = StagedTable(values.select("kind", "value").distinct())
    assigned = pending.rows.withColumn("surrogate", F.col("value")).limit(0)
    originals = pending.rows.selectExpr("kind", "value AS surrogate")
    for attempt in range(MAX_ATTEMPTS):
        if not pending.count:
            return StagedTable(assigned)
        seed = F.sha2(
            F.concat_ws(
                "\n", F.lit(_hmac_digest(secret, f"attempt {attempt}")), "kind", "value"
            ),
            256,
        )
        seeded = pending.rows.withColumn("seed", seed)
        generated = seeded.withColumn(
            "draft", _candidate_surrogate(attempt // ATTEMPTS_PER_FORMAT)
        )
        candidates = generated.filter(_is_plausible()).select(
            "kind", "value", _with_check_digits().alias("surrogate")
        )
        candidates = candidates.unionByName(
            originals.unionByName(assigned.drop("value")), allowMissingColumns=True
        )
        deduplicated = candidates.groupBy("kind", "surrogate").agg(
            F.min("value").alias("value"),
            F.every(F.isnotnull("value")).alias("is_free"),
        )
        accepted = StagedTable(deduplicated.filter("is_free").drop("is_free"))
        assigned = assigned.unionByName(accepted.rows)
        if accepted.count == pending.count:
            return StagedTable(assigned) if attempt else accepted
        pending = StagedTable(
            pending.rows.join(accepted.rows, ["kind", "value"], "left_anti")
        )
    raise RuntimeError(
        f"{pending.count} values have no surrogate: their format has too few free ones."
    )


def given_name_surrogates(secret: str) -> dict[str, str]:
    """Map each given name to another of the same script and gender, using a cyclic permutation keyed by ``secret``."""
    surrogates = {}
    for names in GIVEN_NAMES.values():
        shuffled_names = sorted(
            names.split(), key=lambda name: _hmac_digest(secret, name)
        )
        surrogates |= dict(pairwise([*shuffled_names, shuffled_names[0]]))
    return surrogates


def characters(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _hmac_digest(secret: str, message: str) -> str:
    return hmac.new(secret.encode(), message.encode(), "sha256").hexdigest()


def _random_index(position: Column, n_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64("seed", position), F.lit(n_choices)).cast("int")


def _candidate_surrogate(extra_length: int) -> Column:
    """Replace each letter or digit with one of the same class, case and script, preserving all other characters."""
    kind, value = F.col("kind"), F.col("value")
    is_hexadecimal = kind.isin("secret", "ipv6", "mac") & value.rlike(
        r"^[\p{XDigit}:]+$"
    )
    # Preserve a card's first digit (network) and an IBAN's first two letters (country code).
    prefix_length = F.when(kind == "card", 1).when(kind == "iban", 2).otherwise(0)

    def replace_character(
        character: Column, position: Column, is_hex: Column
    ) -> Column:
        lower = F.lower(character)
        is_leading_digit = (
            kind.isin("phone", "street") & (position == 0) & lower.between("0", "9")
        )
        alphabet = F.when(position < prefix_length, lower).when(
            is_leading_digit, "23456789"
        )
        alphabet = alphabet.when(is_hex & lower.between("a", "f"), "abcdef")
        for pattern, replacements in ALPHABETS.items():
            alphabet = alphabet.when(lower.rlike(pattern), replacements)

        def sample_character(choices: Column) -> Column:
            replacement = F.substring(
                choices, _random_index(position, F.length(choices)) + 1, 1
            )
            return F.when(character == lower, replacement).otherwise(
                F.upper(replacement)
            )

        return F.transform(F.array(alphabet.otherwise(character)), sample_character)[0]

    template = F.concat(value, F.repeat(F.right(value, F.lit(1)), extra_length))

    def fill_template(is_hex: Column) -> Column:
        return F.transform(
            characters(template),
            lambda character, position: replace_character(character, position, is_hex),
        )

    # Pass the hexadecimal check as a lambda argument so it is evaluated once per value, not once per character.
    candidate = F.array_join(F.transform(F.array(is_hexadecimal), fill_template)[0], "")
    return F.when(kind == "ipv4", _candidate_ip_address(extra_length)).otherwise(
        candidate
    )


def _candidate_ip_address(widening_level: int) -> Column:
    """Generate an IPv4 surrogate, preserving each octet's digit count unless collisions have widened the format."""

    def replace_octet(octet: Column, position: Column) -> Column:
        if widening_level:
            return 1 + _random_index(position, 254)
        n_digits = F.length(octet)
        short_octet = F.when(n_digits == 1, 1 + _random_index(position, 9)).when(
            n_digits == 2, 10 + _random_index(position, 90)
        )
        return short_octet.otherwise(100 + _random_index(position, 155))

    return F.array_join(
        F.transform(F.split("value", r"\."), replace_octet).cast("array<string>"), "."
    )


def _is_plausible() -> Column:
    """Return a predicate that rejects candidate surname stems that have a gendered suffix or equal a given name."""
    names_pattern = "|".join(
        name for names in GIVEN_NAMES.values() for name in names.split()
    )
    return (F.col("kind") != "surname") | ~F.col("draft").rlike(
        f"(?:{'|'.join(SURNAME_ENDINGS)})$|^(?:{names_pattern})$"
    )


def _with_check_digits() -> Column:
    """Return the candidate in ``draft`` with valid check digits: Luhn for cards and mod-97 for IBANs."""
    kind, candidate = F.col("kind"), F.col("draft")
    payload = F.left(candidate, F.length(candidate) - 1)

    def apply_luhn_weight(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    def update_mod97(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    luhn_sum = F.aggregate(
        F.transform(characters(F.reverse(payload)), apply_luhn_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    country = F.left(candidate, F.lit(2))
    account = F.substr(candidate, F.lit(5))
    check_digits = 98 - F.aggregate(
        characters(F.concat(account, country, F.lit("00"))), F.lit(0), update_mod97
    )
    card = F.concat(payload, F.pmod(-luhn_sum, F.lit(10)).cast("string"))
    iban = F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)
    return F.when(kind == "card", card).when(kind == "iban", iban).otherwise(candidate)
