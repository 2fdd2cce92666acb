"""Landing, deduplicating and cleaning listing rows as they arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rentlake.functions.dates import parse_folder_day
from rentlake.operators.casting import cast_to_schema
from rentlake.operators.keys import first_row_per_key
from rentlake.operators.lineage import materialize
from rentlake.plans.landing import landing_table
from rentlake.schemas import LISTING, LISTING_FIELDS
from rentlake.sources.zones import Zone
from rentlake.steps.sightings import RECENCY_COLUMNS, get_valid_sightings
from rentlake.steps.snapshots import (
    DaySizes,
    build_folder_inventory,
    repartition_by_date,
    join_by_file,
)
from rentlake.streaming.batches import batch_progress, for_each_batch, is_new_batch

COLLECTED_FEED = "collected_feed"
QUARANTINE = "quarantined_listings"
DISTINCT_SIGHTINGS = "distinct_sightings"
CURRENT_LISTINGS = "current_listings"

# Daily row counts are exact for up to this many days per batch. Beyond that they are estimates, which can cause skew.
_COUNTED_DAYS = 10_000


def collect_feed(stream: DataFrame, zone: Zone) -> DataStreamWriter:
    """Append every incoming row under the schema's field names, regardless of its source file's naming convention."""
    table = zone.table(COLLECTED_FEED)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if is_new_batch(table, batch_id):
            table.append(batch, batch_progress(batch_id))

    return for_each_batch(stream, table, process_batch)


def land_snapshots(
    stream: DataFrame, snapshot_files: Callable[[], DataFrame], zone: Zone
) -> DataStreamWriter:
    """Append each row to the date-partitioned landing table, or quarantine it with ``reason`` 'bad_file' or 'bad_date'.

    A file is valid if it is the only Parquet file that ``snapshot_files`` lists for its folder. The list is reloaded
    for each batch, so a file must be listed before its rows arrive, but may be added after the stream starts.

    Every action on a batch rescans all its files and columns, so row counts are observed during the quarantine write.
    """
    landing = landing_table(zone)
    quarantine = zone.table(QUARANTINE)
    reason = F.when(F.isnull("good_file"), "bad_file").when(
        F.isnull("snapshot_date"), "bad_date"
    )
    sketch = F.expr(
        f"approx_top_k(IF(reason IS NULL, snapshot_date, NULL), {_COUNTED_DAYS}, {_COUNTED_DAYS})"
    )
    accepted_per_day = sketch.cast("array<struct<day: string, size: bigint>>")

    def quarantine_and_count(
        validated: DataFrame, batch_id: int
    ) -> tuple[int, DaySizes]:
        observation = Observation()
        observed = validated.observe(
            observation, F.count("*").alias("rows"), accepted_per_day.alias("days")
        )
        quarantine.append(
            observed.filter("reason IS NOT NULL"), batch_progress(batch_id)
        )
        return observation.get["rows"], sorted(
            (day, size) for day, size in observation.get["days"] if day
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        single_file_folders = build_folder_inventory(snapshot_files()).filter(
            F.col("parquet_files") == 1
        )
        valid_files = materialize(
            single_file_folders.selectExpr("folder", "file_name", "true AS good_file")
        )
        dated = batch.withColumn("snapshot_date", parse_folder_day())
        validated = (
            join_by_file(dated, valid_files, "left")
            .withColumn("reason", reason)
            .drop("good_file")
        )
        counts = (
            quarantine_and_count(validated, batch_id)
            if is_new_batch(quarantine, batch_id)
            else None
        )
        if is_new_batch(landing, batch_id):
            row_count, day_sizes = counts or (batch.count(), None)
            accepted = repartition_by_date(
                validated.filter("reason IS NULL").drop("reason"), row_count, day_sizes
            )
            landing.append(accepted, batch_progress(batch_id))

    return for_each_batch(stream, landing, process_batch)


def pass_first_sightings(stream: DataFrame, zone: Zone) -> DataStreamWriter:
    """Append the first sighting per property and day, dropping duplicates no matter how late they arrive.

    Stateful deduplication would have to retain every key forever and would shuffle all duplicates of a key to one
    task. Instead, each batch is deduplicated first and then anti-joined against the target table. The table is
    partitioned by date, so only the partitions for the batch's dates are read.
    """
    table = zone.table(DISTINCT_SIGHTINGS, partition_by=["date"])
    keys = ["property_code", "date"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not is_new_batch(table, batch_id):
            return
        new_sightings = first_row_per_key(batch, keys, ["row_id"])
        if table.exists():
            # Collect dates as strings, since PySpark cannot create a literal for a date before the year 1000.
            batch_dates = [
                F.lit(day).cast("date")
                for (day,) in batch.selectExpr("string(date)").distinct().collect()
            ]
            new_sightings = new_sightings.join(
                table.read().filter(F.col("date").isin(batch_dates)), keys, "left_anti"
            )
        table.append(
            new_sightings.hint("rebalance", F.col("date")), batch_progress(batch_id)
        )

    return for_each_batch(get_valid_sightings(stream), table, process_batch)


def keep_current_listings(stream: DataFrame, zone: Zone) -> DataStreamWriter:
    """Maintain one typed row per property with its latest sighting, ``first_seen`` date and ``sightings`` count.

    This is a streaming aggregation, so a batch is pre-aggregated before the shuffle and updates only its own keys.
    """
    table = zone.table(CURRENT_LISTINGS)
    sightings = cast_to_schema(get_valid_sightings(stream), LISTING).withColumnRenamed(
        "property_code", "_id"
    )
    sighting = F.struct(
        *RECENCY_COLUMNS, *(name for name in LISTING_FIELDS if name != "property_code")
    )
    properties = sightings.groupBy("_id").agg(
        F.max_by(sighting, F.struct(*RECENCY_COLUMNS)).alias("latest"),
        F.min("date").alias("first_seen"),
        F.count("*").alias("sightings"),
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        # A replayed batch must still run to commit its state. It yields the same rows, so the upsert is idempotent.
        table.upsert(updates, ["_id"], progress=batch_progress(batch_id))

    current_listings = properties.select("_id", "latest.*", "first_seen", "sightings")
    return for_each_batch(current_listings, table, process_batch).outputMode("update")
