"""Text normalisation for matching place names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode combining diacritical marks, encoded as separate code points after the base letter.
_COMBINING_MARKS = r"[\u0300-\u036F]"

# Maps accented Latin letters (U+00C0 to U+017F) to their NFD base letters.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0x00C0, 0x0180))
    if not unicodedata.is_normalized("NFD", letter)
}


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and remove combining marks, preserving precomposed accents and spaces."""
    return F.regexp_replace(F.lower(name), _COMBINING_MARKS, "")


def fold_name(name: Column | str) -> Column:
    """Apply :func:`normalize_name`, then strip precomposed Latin accents and surrounding spaces."""
    return F.trim(
        F.translate(
            normalize_name(name),
            "".join(_UNACCENTED_LETTERS),
            "".join(_UNACCENTED_LETTERS.values()),
        )
    )


def has_non_ascii(text: Column | str) -> Column:
    return F.octet_length(text) > F.length(text)
