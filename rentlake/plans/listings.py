"""Jobs that deduplicate, combine and store listings by property code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.functions.fingerprints import fingerprint
from rentlake.inputs import Inputs
from rentlake.operators.keys import (
    count_duplicates,
    latest_row_per_key,
    filter_new_keys,
)
from rentlake.schemas import FEED_LISTING, LISTING_FIELDS
from rentlake.sources.zones import Zones, get_or_create_zones
from rentlake.steps.sightings import (
    convert_archive_to_feed,
    clean_listings,
    get_load_order_columns,
    with_folder_date,
)


def latest_listing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sightings from each property's latest date, regardless of load order, keeping all ties."""
    latest = clean_listings(with_folder_date(Inputs(spark, data_dir).feed))
    return latest.select("row_id", "_id", "date", "price", "neighborhood", "url")


def distinct_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings within each folder, returning the first ``row_id`` and the number of exact ``copies``.

    The 37 fields are compared by fingerprint to reduce shuffle size.
    """
    output_fields = ["folder", "property_code", "price"]
    rows = Inputs(spark, data_dir).feed.withColumn("listing", fingerprint(FEED_LISTING))
    deduplicated = count_duplicates(
        rows, [*output_fields, "listing"], F.min("row_id").alias("row_id")
    )
    return deduplicated.select("row_id", *output_fields, "copies")


def combine_listing_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the flat feed and the nested archive by field name into a single history with the feed's types."""
    inputs = Inputs(spark, data_dir)
    output_fields = [
        "property_code",
        "price",
        "distance",
        "detailed_type.typology",
        "parking_space.parking_space_price",
        "top_new_development",
    ]
    feed = with_folder_date(inputs.feed).selectExpr(
        "'feed' AS source", "row_id AS source_id", "0 AS pos", "*"
    )
    archive = convert_archive_to_feed(inputs.archive(output_fields)).selectExpr(
        "'archive' AS source", "doc_no AS source_id", "*"
    )
    columns = ["source", "source_id", "pos", "date", *output_fields]
    return feed.select(*columns).unionByName(archive.select(*columns))


def upsert_listings_by_key(
    spark: SparkSession, data_dir: str, zones: Zones | None = None
) -> DataFrame:
    """Upsert the feed into the listings table by property code and return the action taken for each property.

    The table is initialized from the archive. The most recently loaded listing replaces the entire stored row.
    """
    inputs = Inputs(spark, data_dir)
    table = get_or_create_zones(spark, zones).formatted.table("listings_by_property")

    def deduplicate_by_load_order(listings: DataFrame) -> DataFrame:
        latest = latest_row_per_key(
            listings.dropna(subset="property_code"),
            ["property_code"],
            get_load_order_columns(listings),
        )
        return latest.selectExpr(
            "property_code AS _id", "row_id", *LISTING_FIELDS
        ).drop("property_code")

    if not table.exists():
        archive = convert_archive_to_feed(inputs.archive()).withColumn(
            "row_id", F.lit(None).cast("long")
        )
        table.replace(deduplicate_by_load_order(archive))
    before = table.read().select("_id", F.lit(True).alias("was_stored"))
    batch = (
        table.upsert(deduplicate_by_load_order(inputs.feed), ["_id"])
        .last_written()
        .select("_id", "row_id")
    )

    after = (
        table.read()
        .drop("row_id")
        .join(before, "_id", "left")
        .join(batch, "_id", "left")
    )
    action = (
        F.when(F.isnull("row_id"), "kept")
        .when(F.col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    return after.select(
        "_id", action.alias("action"), "row_id", "neighborhood", "size", "num_photos"
    )


def append_unseen_listings(
    spark: SparkSession, data_dir: str, zones: Zones | None = None
) -> DataFrame:
    """Append and return all feed rows for properties that are not yet in the listing history.

    The history is initialized from the archive. Rows with a null property code cannot be identified and are skipped.
    """
    inputs = Inputs(spark, data_dir)
    table = get_or_create_zones(spark, zones).persistent.table("listing_history")
    feed = with_folder_date(inputs.feed)
    if not table.exists():
        archive = convert_archive_to_feed(inputs.archive()).drop("doc_no", "pos")
        table.replace(archive.to(feed.schema))
    table.append(
        filter_new_keys(
            feed, table.read(), "property_code", get_load_order_columns(feed)
        )
    )
    return table.last_written().select("row_id", "property_code", "folder", "price")
