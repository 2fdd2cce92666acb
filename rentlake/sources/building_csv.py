"""Parse the yearly building-age CSV data, either from files or from a table of raw lines.

Both produce *records* with ``file_name``, a ``position`` that preserves line order, ``year``, the four place columns,
a numeric ``age``, the raw ``line`` and, for invalid lines, a rejection ``reason``: 'field_count' or 'bad_age'.
Headers and blank lines are skipped.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentlake.functions.dates import parse_file_year
from rentlake.functions.numbers import parse_decimal
from rentlake.operators.joins import join_dimension
from rentlake.operators.lineage import materialize
from rentlake.schemas import BUILDING_RECORD

PLACE_COLUMNS = [
    "district_code",
    "district_name",
    "neighborhood_code",
    "neighborhood_name",
]

_CORRUPT_RECORD_COLUMN = "malformed_line"
_SCHEMA = StructType(list(BUILDING_RECORD)).add(_CORRUPT_RECORD_COLUMN, "string")
# RFC 4180 doubles a quote to escape it.
_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_FIELD_PATTERN = '(?>(?:"[^"]*+")++|[^,"][^,]*+|)'
_VALID_LINE_PATTERN = rf"\A{','.join([_FIELD_PATTERN] * len(BUILDING_RECORD))}\z"


def read_building_records(
    spark: SparkSession, folder: str, years: Iterable[int]
) -> DataFrame:
    """Read records from the files in ``folder`` whose names start with one of ``years``.

    The files are read as text because Spark's CSV reader would treat the first non-blank line as the header.
    """
    pattern = "{" + ",".join(f"{year:04d}" for year in years) + "}*"
    # Large files are split into blocks, each read sequentially by a single task.
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    ).alias("position")
    raw_df = spark.read.text(folder, pathGlobFilter=pattern)
    lines = materialize(
        raw_df.select("_metadata.file_name", position, F.col("value").alias("line"))
    )
    headers = materialize(
        lines.groupBy("file_name").agg(F.min("position").alias("position"))
    )
    return _parse_records(
        join_dimension(
            lines, headers, ["file_name", "position"], "left_anti", ["position"]
        )
    )


def parse_building_lines(lines: DataFrame, years: Iterable[int]) -> DataFrame:
    """Parse the records for ``years`` from a table of (``file_name``, ``line_no``, ``line``)."""
    in_years = reduce(
        or_,
        (F.col("file_name").startswith(f"{year:04d}") for year in years),
        F.lit(False),
    )
    return _parse_records(
        lines.filter(in_years & (F.col("line_no") != 1)).withColumnRenamed(
            "line_no", "position"
        )
    )


def _parse_records(data_lines: DataFrame) -> DataFrame:
    # The parser fails on lines with very many fields, so only parse lines with extra commas if those are quoted.
    line = F.col("line")
    has_extra_commas = F.substring_index(line, ",", len(BUILDING_RECORD)) != line
    safe_line = F.when(
        has_extra_commas & ~line.rlike(_VALID_LINE_PATTERN), "too many fields"
    ).otherwise(line)
    # Wrap the parser in a generator so that it runs once per line instead of once per field reference.
    parsed_fields = F.inline(
        F.array(F.from_csv(safe_line, _SCHEMA.simpleString(), _OPTIONS))
    )
    parsed_df = data_lines.filter(F.trim(line) != "").select("*", parsed_fields)
    age = parse_decimal(F.col("age"))
    reason = F.when(F.col(_CORRUPT_RECORD_COLUMN).isNotNull(), "field_count").when(
        age.isNull(), "bad_age"
    )
    return parsed_df.select(
        "file_name",
        "position",
        parse_file_year().alias("year"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in PLACE_COLUMNS),
        age.alias("age"),
        "line",
        reason.alias("reason"),
    )
