"""The three data lake zones, each a directory of named tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentlake.operators.casting import trim_column_names
from rentlake.schemas import INPUT_TABLES, LISTING_ROWS
from rentlake.session import new_shared_path, run_concurrently
from rentlake.sources.feed import normalize_field_names, add_camel_case_fields
from rentlake.sources.files import Folder
from rentlake.sources.tables import JSON, PARQUET, Format, Table

# CSV columns are read by position, so fail if the header does not match the declared column order.
_CSV_OPTIONS = {"header": True, "escape": '"', "enforceSchema": False}
# Formats that every zone accepts for external tables, which other systems deliver as <name>.<format>.
_DEFAULT_FORMATS = (PARQUET, Format("orc"), JSON, Format("csv", _CSV_OPTIONS))


@dataclass(frozen=True)
class Zone:
    """A directory of tables. ``storage`` is the write format, and is also accepted for external tables."""

    spark: SparkSession
    path: str
    storage: Format = PARQUET

    def table(
        self, name: str, storage: Format | None = None, partition_by: Sequence[str] = ()
    ) -> Table:
        return Table(
            self.spark, f"{self.path}/{name}", storage or self.storage, partition_by
        )

    def has(self, name: str) -> bool:
        return self._delivery_format(name) is not None or self.table(name).exists()

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the table that a job wrote as ``name``, falling back to an external one such as ``<name>.parquet``.

        External input tables are read with their declared schema. Feeds may use declared or camelCase field names.
        """
        table = self.table(name)
        if table.exists():
            return table.read(schema)
        schema = schema or INPUT_TABLES.get(name)
        return (
            self._delivered_feed(name)
            if schema is LISTING_ROWS
            else self._delivered(name, schema)
        )

    def read_as_stored(self, name: str) -> DataFrame:
        """Like :meth:`read`, but use the stored or inferred schema instead of the declared one."""
        return (
            self.table(name).read()
            if self.table(name).exists()
            else self._delivered(name, None)
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and read it back."""
        return self.table(name).replace(df).read()

    def store_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently. Writes are atomic per table."""
        run_concurrently(
            self.spark,
            (partial(self.table(name).replace, df) for name, df in tables.items()),
        )

    def _delivered(self, name: str, schema: StructType | None) -> DataFrame:
        fmt = self._delivery_format(name)
        if fmt is None:
            raise FileNotFoundError(f"There is no table {name!r} in {self.path}.")
        reader = self.spark.read.options(**fmt.options)
        return trim_column_names(
            reader.load(f"{self.path}/{name}.{fmt.name}", fmt.name, schema)
        )

    def _delivered_feed(self, name: str) -> DataFrame:
        """Read an external feed, normalizing field names where needed.

        A single Parquet file with the declared names is read directly, to keep predicate pushdown on all fields.
        """
        fmt = self._delivery_format(name)
        folder = Folder(self.spark, self.path)
        file_name = f"{name}.parquet"
        if fmt is None or fmt.name not in ("parquet", "orc"):
            if "propertyCode" in self._delivered(name, None).columns:
                raise ValueError(
                    "A feed with fields in camel case must be delivered as Parquet or ORC."
                )
        elif (
            fmt != PARQUET
            or folder.is_folder(file_name)
            or not folder.has_parquet_column(file_name, "property_code")
        ):
            return normalize_field_names(
                self._delivered(name, add_camel_case_fields(LISTING_ROWS))
            )
        return self._delivered(name, LISTING_ROWS)

    def _delivery_format(self, name: str) -> Format | None:
        folder = Folder(self.spark, self.path)
        return next(
            (
                fmt
                for fmt in (self.storage, *_DEFAULT_FORMATS)
                if folder.exists(f"{name}.{fmt.name}")
            ),
            None,
        )


@dataclass(frozen=True)
class Zones:
    """The lake's zones: ``persistent`` (raw), ``formatted`` (typed and reconciled) and ``exploitation`` (curated)."""

    persistent: Zone
    formatted: Zone
    exploitation: Zone

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "Zones":
        return cls(
            *(
                Zone(spark, f"{root}/{name}")
                for name in ("persistent", "formatted", "exploitation")
            )
        )


def get_or_create_zones(spark: SparkSession, zones: Zones | None = None) -> Zones:
    """Return ``zones`` if given, otherwise empty zones for a one-off run that are deleted on application exit."""
    return zones or Zones.under(spark, new_shared_path(spark, "zones"))
