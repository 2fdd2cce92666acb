"""Read the landing area: one directory per daily snapshot, each expected to contain one Parquet file.

A snapshot too large for a single file may arrive as a Spark-style ``<name>.parquet`` directory of part files.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem, copy_files
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.functions.dates import DAY_PATTERN
from rentlake.operators.joins import join_dimension
from rentlake.operators.stacking import create_small_dataframe
from rentlake.schemas import LISTING_ROWS, SNAPSHOT_FILE, SNAPSHOT_FILES
from rentlake.session import new_shared_path
from rentlake.sources.feed import normalize_field_names, add_camel_case_fields
from rentlake.sources.files import Folder


def list_snapshot_files(
    spark: SparkSession, root: str, except_folders: Iterable[str] = ()
) -> DataFrame:
    """List the files under ``root`` as ``folder``, ``file_name`` and ``arrived_at`` (modification time in UTC).

    An empty directory yields one row with a null ``file_name``. Spark's own listing is not used because it omits
    empty directories and files without rows. No file is opened.
    """
    root_dir = Folder(spark, root)
    if not root_dir.exists():
        raise FileNotFoundError(f"There is no landing area at {root}.")
    files = [
        {"folder": folder, "file_name": name, "arrived_at": modified_at}
        for folder in sorted(set(root_dir.sub_folders()) - set(except_folders))
        for name, modified_at in (
            root_dir.modification_times(folder) or {None: None}
        ).items()
    ]
    schema = pa.schema(
        {
            "folder": pa.string(),
            "file_name": pa.string(),
            "arrived_at": pa.timestamp("us"),
        }
    )
    return spark.createDataFrame(pa.Table.from_pylist(files, schema), SNAPSHOT_FILES)


def list_data_files(
    spark: SparkSession, root: str, folder: str, file_name: str
) -> list[str]:
    """List a snapshot's data files relative to ``root``: a single file, or the completed part files of a directory."""
    root_dir = Folder(spark, root)
    path = f"{folder}/{file_name}"
    if not root_dir.is_folder(path):
        return [path]
    return [
        f"{path}/{part}"
        for part in sorted(root_dir.modification_times(path))
        if not _is_hidden(part)
    ]


def read_snapshot_files(
    spark: SparkSession, root: str, paths: Sequence[str], num_loaded_files: int = 0
) -> DataFrame:
    """Read listing rows from ``paths`` returned by :func:`list_data_files`, accepting declared or camelCase names.

    Missing ``row_id`` values are generated in the order of ``paths`` and of the rows within each file. File numbers
    are offset by ``num_loaded_files``, so the IDs are higher than those generated for previously loaded files.
    """
    staged_paths = {
        path: path.replace("/", "/copy")
        for path in paths
        if _is_hidden(path.rpartition("/")[2])
    }
    staging_dir = _copy_to_staging(spark, root, staged_paths) if staged_paths else None
    locations = [
        escape_glob(
            f"{staging_dir}/{staged_paths[path]}"
            if path in staged_paths
            else f"{root}/{path}"
        )
        for path in paths
    ]
    # Source files come with their own .crc files, which a vectored read would mistake for Hadoop checksums.
    reader = spark.read.option("parquet.hadoop.vectored.io.enabled", False).schema(
        add_camel_case_fields(SNAPSHOT_FILE)
    )
    metadata_columns = (
        _extract_relative_path(F.col("_metadata.file_path")).alias("path"),
        "_metadata.row_index",
    )
    listings = normalize_field_names(
        reader.parquet(*locations).select("*", *metadata_columns)
    )

    file_rows = [
        (staged_paths.get(path, path), *path.split("/")[:2], file_no)
        for file_no, path in enumerate(paths, 1)
    ]
    files_df = create_small_dataframe(
        spark, file_rows, "path string, folder string, file_name string, file_no bigint"
    )
    generated_id = F.shiftleft(F.col("file_no") + num_loaded_files, 32) + F.col(
        "row_index"
    )
    joined_df = join_dimension(listings, files_df, ["path"], "left", ["row_index"])
    return joined_df.withColumn("row_id", F.coalesce("row_id", generated_id)).select(
        *LISTING_ROWS.fieldNames()
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _is_hidden(name: str) -> bool:
    """Check whether Spark treats ``name`` as hidden. Hidden files are read as empty, even if requested explicitly."""
    return name.startswith((".", "_")) or name.endswith("._COPYING_")


def _copy_to_staging(
    spark: SparkSession, root: str, path_mapping: Mapping[str, str]
) -> str:
    """Copy files from ``root`` to a new shared staging directory on the executors, and return that directory.

    ``path_mapping`` maps each relative source path to its relative destination path.
    """
    staging_dir = new_shared_path(spark, "readable")
    uris = [Folder(spark, path).uri() for path in (root, staging_dir)]

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (src_fs, src_dir), (dst_fs, dst_dir) = map(FileSystem.from_uri, uris)
        for batch in batches:
            for src_path, dst_path in zip(
                batch["old"].to_pylist(), batch["new"].to_pylist()
            ):
                dst_fs.create_dir(f"{dst_dir}/{dst_path}".rpartition("/")[0])
                full_paths = f"{src_dir}/{src_path}", f"{dst_dir}/{dst_path}"
                copy_files(
                    *full_paths, source_filesystem=src_fs, destination_filesystem=dst_fs
                )
            yield batch

    paths_df = create_small_dataframe(
        spark, list(path_mapping.items()), "old string, new string"
    ).repartition(len(path_mapping))
    paths_df.mapInArrow(copy_partition, paths_df.schema).write.format("noop").mode(
        "append"
    ).save()
    return staging_dir


def _extract_relative_path(path: Column) -> Column:
    """Extract the last two segments of a file path, or the last three for a part file."""
    last_three = F.substring_index(path, "/", -3)
    is_part_file = last_three.rlike(rf"^{DAY_PATTERN}[^/]*/[^/]*\.parquet/")
    return _percent_decode(
        F.when(is_part_file, last_three).otherwise(F.substring_index(path, "/", -2))
    )


def _percent_decode(path: Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return F.when(
        path.contains("%"), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    ).otherwise(path)
