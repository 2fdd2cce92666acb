"""Jobs that ingest the daily listing snapshots into the persistent zone."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.functions.dates import parse_folder_day
from rentlake.functions.numbers import finite_or_null
from rentlake.functions.text import has_non_ascii
from rentlake.inputs import LANDED_LISTINGS, Inputs
from rentlake.operators.keys import anti_join
from rentlake.schemas import prune_listing_schema
from rentlake.sources.snapshot_tree import (
    list_data_files,
    list_snapshot_files,
    read_snapshot_files,
)
from rentlake.sources.tables import Format, Table
from rentlake.sources.zones import Zone, Zones, get_or_create_zones
from rentlake.steps.snapshots import (
    LISTINGS_PER_DOCUMENT,
    filter_accepted_rows,
    build_folder_inventory,
    repartition_by_date,
    get_landing_row_counts,
    nest_snapshots,
)

log = logging.getLogger(__name__)

FOLDER_REPORT = "snapshot_folders"
SNAPSHOT_DOCUMENTS = "snapshot_documents"


def landing_table(zone: Zone) -> Table:
    return zone.table(LANDED_LISTINGS, partition_by=["snapshot_date"])


def audit_snapshot_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing folder's Parquet file count, row count, days late and ``status`` ('ok' or an issue code)."""
    inputs = Inputs(spark, data_dir)
    folders = build_folder_inventory(inputs.read("snapshot_files"), inputs.feed)
    status = F.coalesce(
        "skip_reason", F.when(F.col("listings") == 0, "empty").otherwise("ok")
    )
    days_late = F.datediff(F.col("arrived_at").cast("date"), "snapshot_date")
    return folders.select(
        "folder",
        "snapshot_date",
        "parquet_files",
        "listings",
        status.alias("status"),
        days_late.alias("days_late"),
    )


def land_snapshot_tree(
    spark: SparkSession, root: str, zones: Zones | None = None
) -> DataFrame:
    """Incrementally load the snapshot folders under ``root`` into the date-partitioned landing table.

    A folder is valid if it has exactly one Parquet file and a date in its name. The table tracks its ingested files,
    so later runs scan only new folders, previously skipped folders (which may have been fixed) and multi-part
    snapshots (which may have new part files). The files are already split by date, so no shuffle is needed.
    Arrival times are recorded in ``snapshot_files``.
    """
    zone = get_or_create_zones(spark, zones).persistent
    table = landing_table(zone)
    landed_files = table.progress().get("files", [])
    complete_folders = [
        path.partition("/")[0] for path in landed_files if path.count("/") == 1
    ] + table.progress().get("folders", [])
    file_listing = list_snapshot_files(spark, root, except_folders=complete_folders)
    _upsert_file_arrivals(file_listing, zone)
    inventory = zone.store(FOLDER_REPORT, build_folder_inventory(file_listing))
    _log_skipped_folders(inventory, zone)
    source_files = {
        path
        for file in _get_valid_files(inventory).items()
        for path in list_data_files(spark, root, *file)
    }
    new_files = sorted(source_files - set(landed_files))
    if new_files or not table.exists():
        rows = read_snapshot_files(
            spark, root, new_files, len(landed_files)
        ).withColumn("snapshot_date", parse_folder_day())
        table.append(rows, progress={"files": [*landed_files, *new_files]})
    return table.read()


def land_snapshot_rows(rows: DataFrame, files: DataFrame, zone: Zone) -> None:
    """Overwrite the landing table with the ``rows`` from valid folders, based on the full listing in ``files``."""
    inventory = zone.store(FOLDER_REPORT, build_folder_inventory(files, rows))
    _log_skipped_folders(inventory, zone)
    row_count, daily_row_counts = get_landing_row_counts(inventory)
    accepted_rows = repartition_by_date(
        filter_accepted_rows(rows, inventory), row_count, daily_row_counts
    )
    landing_table(zone).replace(
        accepted_rows, progress={"folders": sorted(_get_valid_files(inventory))}
    )


def export_snapshot_documents(
    spark: SparkSession,
    data_dir: str,
    zones: Zones | None = None,
    per_document: int = LISTINGS_PER_DOCUMENT,
    compression: str = "gzip",
) -> DataFrame:
    """Export the snapshots as nested JSON documents and return daily control totals computed from the written files.

    A folder is exported if it has exactly one Parquet file, whether or not its name contains a date. JSON repeats the
    field names for every listing, so the files are compressed; pass ``compression="none"`` for plain text.
    """
    inputs = Inputs(spark, data_dir)
    zone = get_or_create_zones(spark, zones).persistent
    inventory = zone.store(
        FOLDER_REPORT,
        build_folder_inventory(inputs.read("snapshot_files"), inputs.feed),
    )
    _log_skipped_folders(inventory.filter("parquet_files != 1"), zone)
    documents = nest_snapshots(inputs.feed, inventory, per_document)
    json_format = Format(
        "json", {"compression": compression, "zlib.compress.level": "BEST_SPEED"}
    )
    table = zone.table(SNAPSHOT_DOCUMENTS, json_format).replace(documents)

    written = table.read(
        prune_listing_schema(
            documents.schema, ["property_code", "neighborhood", "price"]
        )
    )
    exploded = written.select("_id", F.explode_outer("value").alias("listing"))
    return exploded.groupBy("_id").agg(
        F.count("listing").alias("listings"),
        F.count_distinct("listing.property_code").alias("properties"),
        F.count_if(has_non_ascii("listing.neighborhood")).alias("accented"),
        F.coalesce(F.sum(finite_or_null("listing.price")), F.lit(0.0)).alias(
            "price_sum"
        ),
    )


def _upsert_file_arrivals(listing: DataFrame, zone: Zone) -> None:
    """Replace the stored file metadata for each folder in ``listing``."""
    table = zone.table("snapshot_files")
    if table.exists():
        listing = anti_join(table.read(), listing, ["folder"]).unionByName(listing)
    table.replace(listing.hint("rebalance"))


def _log_skipped_folders(inventory: DataFrame, zone: Zone) -> None:
    if skip_counts := dict(
        inventory.dropna(subset="skip_reason").groupBy("skip_reason").count().collect()
    ):
        log.warning(
            "Skipped snapshot folders: %s. They are listed in %s/%s.",
            skip_counts,
            zone.path,
            FOLDER_REPORT,
        )


def _get_valid_files(inventory: DataFrame) -> dict[str, str]:
    """Map each valid folder to its Parquet file name. Collects only one pair of names per day to the driver."""
    return dict(
        inventory.filter("skip_reason IS NULL").select("folder", "file_name").collect()
    )
