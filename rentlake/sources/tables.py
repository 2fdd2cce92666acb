"""Manifest-based tables with atomic commits and snapshot reads.

Spark cannot overwrite a directory it is reading from, and a failed overwrite loses the existing data. Each write
therefore goes to a new subdirectory and is committed by a small versioned manifest that lists the table's current
subdirectories. Readers never see a partial write, and files are never deleted.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import groupby
from types import MappingProxyType
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from rentlake.operators.keys import latest_row_per_key, semi_join, anti_join
from rentlake.sources.files import Folder

# Each upsert or append writes only its own rows, as a new part. Reaching either limit compacts the recent parts.
MAX_PENDING_UPSERTS = 16
MAX_PARTS = 64
# Rewriting a part of this size costs no more than opening it.
SMALL_PART_BYTES = 2**16
# Maximum number of lookup keys to push down as a scan filter.
MAX_PUSHED_KEYS = 1000

_PART = "table_part"
_DELETED = "row_is_deleted"
# Default writer options, overridden by the options of the table's format.
_WRITE_OPTIONS = {"ignoreNullFields": False, "parquet.compression": "zstd"}


class Format(NamedTuple):
    """A Spark file format and its reader and writer options."""

    name: str = "parquet"
    options: Mapping[str, str | bool] = MappingProxyType({})


PARQUET, JSON = Format(), Format("json")


class ManifestLog:
    """A log of versioned manifests for the data under ``path``. The highest version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, f"{path}/_manifests")

    def current(self) -> dict:
        """Return the current manifest, or an empty dict if none has been committed."""
        # Streaming adds a manifest per batch, so avoid listing them. Versions are contiguous, allowing binary search.
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_free
            )
            - 1
        )
        return (
            json.loads(self._folder.read_text(_manifest_file_name(version)))
            if version
            else {}
        )

    def publish(self, previous: Mapping, **changes) -> None:
        """Commit ``previous`` plus ``changes`` as the next version. Fails if another writer already committed it."""
        version = _next_version(previous)
        self._folder.publish_text(
            _manifest_file_name(version),
            json.dumps({**previous, **changes, "version": version}),
        )

    def _is_free(self, version: int) -> bool:
        return not self._folder.exists(_manifest_file_name(version))


class Table:
    """A versioned table that supports one writer at a time.

    Each write can record ``progress``, such as the streaming batch or source directories it covers. Progress is
    committed atomically with the data, so a restarted job knows exactly what it has already written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        storage: Format = PARQUET,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._layout = {
            "format": storage.name,
            "options": dict(storage.options),
            "partition_by": list(partition_by),
        }
        self._manifests = ManifestLog(spark, path)

    def exists(self) -> bool:
        return bool(self._manifests.current())

    def progress(self) -> dict:
        return self._manifests.current().get("progress", {})

    def version(self) -> int:
        """Return the current table version, which increases with every write."""
        return self._manifests.current().get("version", 0)

    def folders(self) -> list[str]:
        """List the data directories of the current version."""
        return [self._folder(part["name"]) for part in self._stored()["parts"]]

    def unused_folders(self) -> list[str]:
        """List directories orphaned by earlier or failed writes. Safe to delete once no job reads or writes them."""
        names = [
            name
            for name in Folder(self.spark, self.path).sub_folders()
            if name.startswith(f"{_PART}=")
        ]
        return sorted({f"{self.path}/{name}" for name in names} - set(self.folders()))

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current snapshot of the table. Later writes do not affect the returned DataFrame."""
        manifest, df = self._stored(), None
        for key, group in groupby(manifest["parts"], lambda part: part["key"]):
            parts = list(group)
            parts_df = self._read_parts(manifest, parts, schema)
            if key:
                df = anti_join(df, parts_df, key)
                parts_df = (
                    parts_df
                    if len(parts) == 1
                    else latest_row_per_key(parts_df, key, [_PART])
                ).filter(f"NOT {_DELETED}")
            parts_df = parts_df.drop(_PART, _DELETED)
            df = parts_df if df is None else df.unionByName(parts_df)
        return df

    def read_keys(self, other: DataFrame, key: str) -> DataFrame:
        """Read the rows whose ``key`` occurs in ``other``.

        Small key sets are pushed down as a filter. Upserted rows are sorted by key, so the scan can skip pages that
        contain none of the keys.
        """
        keys = [
            value
            for (value,) in other.select(key)
            .dropna()
            .distinct()
            .take(MAX_PUSHED_KEYS + 1)
        ]
        if len(keys) > MAX_PUSHED_KEYS:
            return semi_join(self.read(), other, [key])
        return self.read().filter(F.col(key).isin(keys))

    def appended_after(self, version: int) -> DataFrame:
        """Read the parts written after ``version``. Older rows are returned again if compaction has rewritten them."""
        manifest = self._stored()
        parts = [
            part
            for part in manifest["parts"]
            if int(part["name"].partition("-")[0]) > version
        ]
        return self._read_parts(manifest, parts).drop(_PART, _DELETED)

    def last_written(self) -> DataFrame:
        """Read the rows from the most recent write without scanning other parts."""
        manifest = self._stored()
        df = self._read_parts(manifest, manifest["parts"][-1:])
        return (df.filter(f"NOT {_DELETED}") if _DELETED in df.columns else df).drop(
            _PART, _DELETED
        )

    def replace(self, rows: DataFrame, progress: Mapping | None = None) -> Self:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        empty_manifest = {
            **self._layout,
            "schema": rows.schema.jsonValue(),
            "parts": [],
            "progress": {},
        }
        return self._write(
            rows, {**self._manifests.current(), **empty_manifest}, None, progress
        )

    def append(self, rows: DataFrame, progress: Mapping | None = None) -> Self:
        manifest = self._manifests.current()
        if not manifest:
            return self.replace(rows, progress)
        self._require_same_columns(rows, manifest)
        return self._write(rows, self._with_room(manifest), None, progress)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        deleted: DataFrame | None = None,
        progress: Mapping | None = None,
    ) -> Self:
        """Upsert ``rows`` by ``key`` and delete the keys in ``deleted``.

        Keys must be unique across both inputs. The cost scales with the size of the change, not of the table.
        """
        manifest = self._manifests.current()
        if not manifest:
            return self.replace(rows.sortWithinPartitions(*key), progress)
        self._require_same_columns(rows, manifest)
        changes = rows.withColumn(_DELETED, F.lit(False))
        if deleted is not None:
            changes = changes.unionByName(
                deleted.select(*key, F.lit(True).alias(_DELETED)),
                allowMissingColumns=True,
            )
        return self._write(
            changes.sortWithinPartitions(*key),
            self._with_room(manifest),
            list(key),
            progress,
        )

    def upsert_most(self, rows: DataFrame, key: Sequence[str]) -> Self:
        """Run :meth:`upsert`, then compact for faster reads. Use when ``rows`` replace most of the table."""
        return self.upsert(rows, key).compact() if self.exists() else self.replace(rows)

    def compact(self) -> Self:
        """Rewrite the table as a single part with evenly sized files."""
        manifest = self._stored()
        return self._write(
            _repartition_and_sort(self.read(), manifest),
            {**manifest, "parts": []},
            None,
            None,
        )

    def _with_room(self, manifest: dict) -> dict:
        """Compact the most recent parts if there are too many, and return the resulting manifest.

        An older part is included only if it is small or no larger than the newer parts combined. This limits write
        amplification: small changes do not rewrite a large table, and a row is rewritten about once each time the
        table doubles in size.
        """
        parts = manifest["parts"]
        key = manifest["parts"][-1]["key"]
        if (
            len(parts) < MAX_PARTS
            and sum(bool(part["key"]) for part in parts) < MAX_PENDING_UPSERTS
        ):
            return manifest
        sizes, start = [part.get("bytes", 0) for part in parts], len(parts) - 2
        while start > 0 and sizes[start - 1] <= max(
            sum(sizes[start:]), SMALL_PART_BYTES
        ):
            start -= 1
        if start == 0 or any(part["key"] != key for part in parts[start:]):
            return self.compact()._stored()
        df = self._read_parts(manifest, parts[start:])
        merged_df = (
            latest_row_per_key(df, key, [_PART]).drop(_PART)
            if key
            else df.drop(_PART, _DELETED)
        )
        return self._write(
            _repartition_and_sort(merged_df, manifest),
            {**manifest, "parts": parts[:start]},
            key,
            None,
        )._stored()

    def _folder(self, part_name: str) -> str:
        return f"{self.path}/{_PART}={part_name}"

    def _stored(self) -> dict:
        manifest = self._manifests.current()
        if not manifest:
            raise FileNotFoundError(f"No table is stored at {self.path}.")
        return manifest

    def _read_parts(
        self,
        manifest: Mapping,
        parts: Sequence[Mapping],
        schema: StructType | None = None,
    ) -> DataFrame:
        data_schema = schema or StructType.fromJson(manifest["schema"])
        tombstone_fields = (
            [StructField(_DELETED, BooleanType())]
            if any(part["key"] for part in parts)
            else []
        )
        read_schema = StructType([*data_schema, *tombstone_fields]).add(_PART, "string")
        paths = [self._folder(part["name"]) for part in parts]
        reader = self.spark.read.options(**manifest.get("options", {}))
        df = reader.load(paths, manifest["format"], read_schema, basePath=self.path)
        # Restore the column order, since Spark moves partition columns to the end.
        return df.selectExpr(*(f"`{name}`" for name in read_schema.fieldNames()))

    def _require_same_columns(self, rows: DataFrame, manifest: Mapping) -> None:
        expected = {
            (field.name, field.dataType.simpleString())
            for field in StructType.fromJson(manifest["schema"])
        }
        if mismatches := expected ^ set(rows.dtypes):
            raise ValueError(
                f"The rows differ from the table at {self.path} in {sorted(mismatches)}."
            )

    def _write(
        self,
        rows: DataFrame,
        manifest: Mapping,
        key: list[str] | None,
        progress: Mapping | None,
    ) -> Self:
        part_name = f"{_next_version(manifest):010d}-{uuid.uuid4().hex}"
        writer = rows.write.format(manifest["format"]).partitionBy(
            manifest["partition_by"]
        )
        writer.options(**_WRITE_OPTIONS).options(**manifest.get("options", {})).save(
            self._folder(part_name)
        )
        part = {
            "name": part_name,
            "key": key,
            "bytes": Folder(self.spark, self._folder(part_name)).size(),
        }
        self._manifests.publish(
            manifest,
            parts=[*manifest["parts"], part],
            progress={**manifest["progress"], **(progress or {})},
        )
        return self


def _repartition_and_sort(rows: DataFrame, manifest: Mapping) -> DataFrame:
    """Repartition ``rows`` evenly, sorting by partition columns and key if the last write was an upsert."""
    partition_by = manifest["partition_by"]
    key = manifest["parts"][-1]["key"]
    return (
        rows.orderBy(*partition_by, *key)
        if key
        else rows.hint("rebalance", *map(F.col, partition_by))
    )


def _next_version(manifest: Mapping) -> int:
    return manifest.get("version", 0) + 1


def _manifest_file_name(version: int) -> str:
    return f"{version:010d}.json"
