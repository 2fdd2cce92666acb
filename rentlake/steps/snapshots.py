"""Snapshot folder validation, and conversion of snapshot listings to nested documents."""

from collections.abc import Sequence
from datetime import date
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.functions.dates import parse_folder_day, parse_folder_label
from rentlake.operators.casting import cast_to_schema
from rentlake.operators.joins import join_dimension
from rentlake.operators.nesting import collect_paged_lists
from rentlake.operators.stacking import union_by_name
from rentlake.schemas import LISTING_FIELDS, SNAPSHOT_FILES
from rentlake.session import estimate_num_partitions

LISTINGS_PER_DOCUMENT = 1000

_MIN_LANDED_ROWS_PER_TASK = 500

# (date, row count) pairs in ascending order. Dates are strings, as PySpark has no date literal before the year 1000.
type DaySizes = Sequence[tuple[str, int]]


def build_folder_inventory(
    files: DataFrame, feed: DataFrame | None = None
) -> DataFrame:
    """Return one row per folder referenced by the ``files`` manifest or by the rows in ``feed``.

    ``skip_reason`` is 'no_file', 'several_files' or 'bad_date', or null for a valid folder. If the folder has exactly
    one Parquet file, ``file_name`` is that file and ``file_listings`` is its row count.
    """
    file_refs = [
        cast_to_schema(files, SNAPSHOT_FILES, add_missing=True).withColumn(
            "listings", F.lit(0)
        )
    ]
    if feed is not None:
        file_refs.append(feed.select("folder", "file_name", F.lit(1).alias("listings")))
    aggregations = [
        F.sum("listings").alias("listings"),
        F.max("arrived_at").alias("arrived_at"),
    ]
    per_file = (
        union_by_name(file_refs).groupBy("folder", "file_name").agg(*aggregations)
    )

    is_parquet = F.col("file_name").endswith(".parquet")
    per_folder = per_file.groupBy("folder").agg(
        F.count_if(is_parquet).alias("parquet_files"),
        F.max(F.when(is_parquet, F.col("file_name"))).alias("file_name"),
        F.sum(F.when(is_parquet, F.col("listings"))).alias("file_listings"),
        *aggregations,
    )
    skip_reason = (
        F.when(F.col("parquet_files") == 0, "no_file")
        .when(F.col("parquet_files") > 1, "several_files")
        .when(F.col("snapshot_date").isNull(), "bad_date")
    )
    return per_folder.withColumn("snapshot_date", parse_folder_day()).withColumn(
        "skip_reason", skip_reason
    )


def get_landing_row_counts(inventory: DataFrame) -> tuple[int, DaySizes]:
    """Return the total row count and the accepted row count per day, as recorded in ``inventory``."""
    valid_day = F.when(
        F.isnull("skip_reason"), F.col("snapshot_date").cast("string")
    ).alias("day")
    counts = (
        inventory.groupBy(valid_day)
        .agg(F.sum("listings"), F.sum("file_listings"))
        .collect()
    )
    return sum(listings for _, listings, _ in counts), sorted(
        (day, accepted) for day, _, accepted in counts if day
    )


def join_by_file(feed: DataFrame, files: DataFrame, how: str) -> DataFrame:
    """Join feed rows to a table with at most one row per ``folder`` and ``file_name``."""
    return join_dimension(
        feed, files, ["folder", "file_name"], how, spread_by=["row_id"]
    )


def filter_accepted_rows(feed: DataFrame, inventory: DataFrame) -> DataFrame:
    """Filter to rows from the Parquet file of a valid folder, and add their ``snapshot_date``."""
    valid_folders = inventory.filter(F.col("skip_reason").isNull())
    return join_by_file(
        feed, valid_folders.select("folder", "file_name", "snapshot_date"), "inner"
    )


def repartition_by_date(
    feed: DataFrame, row_count: int, day_sizes: DaySizes | None = None
) -> DataFrame:
    """Repartition ``feed`` for the landing table: a small day goes to one or two files, a large one spans many tasks.

    The partition count is derived from the approximate ``row_count``. By default Spark would use shuffle bytes, and
    duplicates of a listing compress so well that they would all end up in one task.

    Rows are split by date into contiguous ranges of equal size. Range partitioning would need another scan of all rows
    and columns to find the boundaries, so they are derived from ``day_sizes``, which is computed if not provided.
    Wrong counts or missing days skew the partitions but never drop rows.
    """
    date_col = F.col("snapshot_date")
    date_type = feed.schema["snapshot_date"].dataType
    if day_sizes is None:
        day_sizes = (
            feed.groupBy(date_col)
            .count()
            .dropna()
            .orderBy(date_col)
            .select(date_col.cast("string"), "count")
            .collect()
        )
    days = [(day, size) for day, size in day_sizes if size]
    if not days:
        return feed
    num_partitions = estimate_num_partitions(
        feed.sparkSession, row_count, _MIN_LANDED_ROWS_PER_TASK
    )
    offsets = list(accumulate((size for _, size in days), initial=0))
    rows_per_partition = ceil(offsets[-1] / num_partitions)

    def build_partition_id(start: int, end: int) -> Column:
        """Build the partition id expression for rows whose date is in ``days[start:end]``."""
        if (
            offsets[start] // rows_per_partition
            == (offsets[end] - 1) // rows_per_partition
        ):
            return F.lit(offsets[start] // rows_per_partition)
        if end - start == 1:
            position = offsets[start] + F.pmod(
                F.xxhash64("row_id"), F.lit(offsets[end] - offsets[start])
            )
            return (position / rows_per_partition).cast("int")
        mid = (start + end) // 2
        is_earlier = date_col < F.lit(days[mid][0]).cast(date_type)
        return F.when(is_earlier, build_partition_id(start, mid)).otherwise(
            build_partition_id(mid, end)
        )

    return feed.repartitionById(num_partitions, build_partition_id(0, len(days)))


def with_arrival_flag(feed: DataFrame, files: DataFrame, before: date) -> DataFrame:
    """Add an ``arrived`` flag: true if the row's file is known to have arrived earlier than the date ``before``."""
    arrived_files = files.filter(F.col("arrived_at").cast("date") < before).selectExpr(
        "folder", "file_name", "true AS arrived"
    )
    return join_by_file(feed, arrived_files, "left").fillna(False, "arrived")


def filter_rows_by_files(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Filter ``feed`` to rows from a small set of ``files``, pushing folder and date filters down to the scan."""
    # Collect dates as strings, since PySpark cannot create a literal for a date before the year 1000.
    folder_dates = dict(
        files.select("folder", parse_folder_day().cast("string")).distinct().collect()
    )
    if "snapshot_date" in feed.columns:
        feed = feed.filter(
            F.col("snapshot_date").isin(
                [F.lit(day).cast("date") for day in set(folder_dates.values())]
            )
        )
    return join_by_file(
        feed.filter(F.col("folder").isin(list(folder_dates))),
        files.select("folder", "file_name"),
        "left_semi",
    )


def nest_snapshots(
    feed: DataFrame, inventory: DataFrame, page_size: int = LISTINGS_PER_DOCUMENT
) -> DataFrame:
    """Nest the listings of each folder with exactly one Parquet file into (``_id``, ``value``) documents.

    A full day is too large for one row, so a folder is split into documents of at most ``page_size`` listings, all
    with the same ``_id``. An empty file produces one empty document.
    """
    single_file_folders = inventory.filter("parquet_files = 1")
    listings = join_by_file(
        feed, single_file_folders.select("folder", "file_name"), "left_semi"
    )
    documents = collect_paged_lists(
        listings, "folder", F.struct(*LISTING_FIELDS), "row_id", page_size
    )
    empty_documents = single_file_folders.filter("file_listings = 0").select(
        "folder", F.array()
    )
    return documents.union(empty_documents).select(
        parse_folder_label().alias("_id"), "value"
    )
