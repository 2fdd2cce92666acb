"""Date parsing for folder, file and document names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Snapshot folder names consist of a yyyy_MM_dd date followed by a suffix of this length.
FOLDER_SUFFIX_LENGTH = 10
DAY_PATTERN = r"(?!0000)\d{4}_\d\d_\d\d"


def parse_day(text: Column, suffix_length: int = 0) -> Column:
    """Parse a ``yyyy_MM_dd`` date followed by ``suffix_length`` characters. Return null if malformed or invalid."""
    is_well_formed = text.rlike(rf"(?s)\A{DAY_PATTERN}.{{{suffix_length}}}\z")
    return F.when(
        is_well_formed,
        F.replace(text.substr(1, 10), F.lit("_"), F.lit("-")).try_cast("date"),
    )


def parse_folder_label(folder_col: str = "folder") -> Column:
    """Strip the suffix from a snapshot folder name."""
    return F.left(folder_col, F.length(folder_col) - FOLDER_SUFFIX_LENGTH)


def parse_folder_day(folder_col: str = "folder") -> Column:
    """Parse the date from a snapshot folder name, or return null if it has no valid date."""
    return parse_day(F.col(folder_col), FOLDER_SUFFIX_LENGTH)


def parse_file_year(file_name_col: str = "file_name") -> Column:
    """Parse the four-digit year prefix of a file name, or return null if it has none."""
    prefix = F.substring(file_name_col, 1, 4)
    return F.when(prefix.rlike(r"\d{4}"), prefix.try_cast("int"))
