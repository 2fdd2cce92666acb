"""Transformations on sightings. A sighting is one occurrence of a listing in a daily snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions.dates import parse_folder_day, parse_day
from rentlake.operators.casting import cast_to_schema
from rentlake.operators.keys import latest_row_per_key, max_rows_per_key
from rentlake.schemas import FEED_LISTING

# Order by date and break ties by load order, so a late-arriving file never overwrites newer data.
RECENCY_COLUMNS = ["date", "row_id"]


def get_load_order_columns(sightings: DataFrame) -> list[str]:
    """Return the columns that uniquely identify archive or feed sightings and sort them in load order."""
    return ["doc_no", "pos"] if "doc_no" in sightings.columns else ["row_id"]


def with_folder_date(feed: DataFrame) -> DataFrame:
    """Add the ``date`` from each feed row's folder name, or null if the name has no valid date.

    Landed rows are already partitioned by that date, so filters on ``date`` benefit from partition pruning.
    """
    return feed.withColumn(
        "date",
        F.col("snapshot_date") if _has_snapshot_date(feed) else parse_folder_day(),
    )


def get_valid_sightings(feed: DataFrame) -> DataFrame:
    """Return the feed rows with a property code and a ``date``, both of which a property's history requires."""
    # A generator parses the date only once. A plain column would be re-evaluated in every filter and join on it.
    dated = (
        with_folder_date(feed)
        if _has_snapshot_date(feed)
        else feed.withColumn("date", F.explode(F.array(parse_folder_day())))
    )
    return dated.filter("property_code IS NOT NULL AND date IS NOT NULL")


def get_latest_sightings(sightings: DataFrame) -> DataFrame:
    """Deduplicate to exactly one row per property, keeping the latest sighting."""
    return latest_row_per_key(sightings, ["property_code"], RECENCY_COLUMNS)


def get_latest_monthly_sightings(sightings: DataFrame) -> DataFrame:
    """Return the latest sighting per property and ``month``, where ``month`` is the first day of the month."""
    return latest_row_per_key(
        sightings.withColumn("month", F.trunc("date", "month")),
        ["property_code", "month"],
        RECENCY_COLUMNS,
    )


def clean_listings(sightings: DataFrame) -> DataFrame:
    """Return all sightings on each property's latest date, with the property code as the first column, ``_id``.

    Rows without a property code or a ``date`` are dropped.
    """
    return _key_by_property_code(
        max_rows_per_key(
            sightings, ["property_code"], "date", get_load_order_columns(sightings)
        )
    )


def clean_documents(documents: DataFrame) -> DataFrame:
    """Like :func:`clean_listings`, for the listings in nested documents."""
    flattened = flatten_documents(documents, keep_null_elements=True).drop(
        "sighting_id"
    )
    codes = documents.select(
        parse_day(F.col("_id")).alias("date"), "value.property_code"
    )
    property_dates = codes.withColumn("property_code", F.explode("property_code"))
    return _key_by_property_code(
        max_rows_per_key(
            flattened,
            ["property_code"],
            "date",
            get_load_order_columns(flattened),
            narrow=property_dates,
        )
    )


def get_daily_prices(sightings: DataFrame) -> DataFrame:
    """Return the last-loaded ``price`` per property and date."""
    return sightings.groupBy("property_code", "date").agg(
        F.max_by("price", "row_id").alias("price")
    )


def with_doc_no(documents: DataFrame) -> DataFrame:
    """Add a content hash as ``doc_no`` if the listing documents lack that column, as JSON exports do."""
    return (
        documents
        if "doc_no" in documents.columns
        else documents.withColumn("doc_no", F.xxhash64("_id", "value"))
    )


def flatten_documents(
    documents: DataFrame, keep_null_elements: bool = False
) -> DataFrame:
    """Explode nested documents into one row per listing, with ``doc_no``, ``pos``, ``sighting_id`` and ``date``."""
    dated = documents.withColumn("date", parse_day(F.col("_id")))
    exploded = dated.select(
        "doc_no", "_id", "date", F.posexplode("value").alias("pos", "listing")
    )
    if not keep_null_elements:
        exploded = exploded.filter(F.col("listing").isNotNull())
    sighting_id = F.concat("_id", F.lit("_"), "listing.property_code")
    return exploded.select(
        "doc_no", "pos", sighting_id.alias("sighting_id"), "date", "listing.*"
    )


def convert_archive_to_feed(documents: DataFrame) -> DataFrame:
    """Flatten the archived listings and cast them to the feed schema, filling missing fields with null."""
    flattened = cast_to_schema(
        flatten_documents(documents), FEED_LISTING, add_missing=True
    )
    return flattened.selectExpr("doc_no", "pos", "date", *FEED_LISTING.fieldNames())


def _key_by_property_code(listings: DataFrame) -> DataFrame:
    return listings.select(F.col("property_code").alias("_id"), "*").drop(
        "property_code"
    )


def _has_snapshot_date(df: DataFrame) -> bool:
    return "snapshot_date" in df.columns
