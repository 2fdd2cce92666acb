"""Import files from external systems into the persistent zone, in any format Spark supports."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rentlake.operators.casting import trim_column_names
from rentlake.operators.stacking import union_by_name
from rentlake.sources.tables import PARQUET, Format
from rentlake.sources.zones import Zone

# The column that holds a row's display name in each table.
_NAME_COLUMNS = {
    "listing_docs": "_id",
    "income_docs": "neigh_name",
    "building_age_docs": "neigh_name",
    "rent_lookup_district": "di_n",
    "income_lookup_neighborhood": "neighborhood_name",
    "rent_lookup_neighborhood": "ne_n",
}


@dataclass(frozen=True)
class Delivery:
    """The source files for one table. If ``schema`` is omitted, it is read from the files or inferred."""

    path: str
    format: Format = PARQUET
    schema: StructType | str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the source files, failing on malformed records unless the format options override ``mode``."""
        reader = spark.read.options(mode="FAILFAST").options(**self.format.options)
        return trim_column_names(reader.load(self.path, self.format.name, self.schema))


def import_tables(zone: Zone, sources: Mapping[str, Delivery]) -> DataFrame:
    """Overwrite each named table from its source, in the zone's format, and return an audit record per stored row.

    A table is left unchanged if its source cannot be read. Each audit record contains the ``table_name``, the row's
    first column as ``record_id``, its ``name``, and the total (``entries``) and non-null (``filled_entries``) element
    counts of its first array column, if any.
    """
    zone.store_all({name: source.read(zone.spark) for name, source in sources.items()})
    return union_by_name(
        _build_audit_records(name, zone.read(name)) for name in sources
    )


def _build_audit_records(table_name: str, df: DataFrame) -> DataFrame:
    array_columns = (
        F.col(field.name)
        for field in df.schema
        if isinstance(field.dataType, ArrayType)
    )
    entries = next(array_columns, F.lit(None).cast("array<int>"))
    name_column = _NAME_COLUMNS.get(table_name)
    return df.select(
        F.lit(table_name).alias("table_name"),
        df[0].cast("string").alias("record_id"),
        (F.col(name_column) if name_column in df.columns else F.lit(None))
        .cast("string")
        .alias("name"),
        F.array_size(entries).alias("entries"),
        F.array_size(F.array_compact(entries)).alias("filled_entries"),
    )
