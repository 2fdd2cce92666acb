"""Jobs that cast, deduplicate and flatten the stored documents."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.inputs import Inputs
from rentlake.operators.casting import cast_to_schema
from rentlake.operators.keys import count_duplicates
from rentlake.operators.stacking import union_by_name
from rentlake.schemas import LISTING, LISTING_DOCUMENT, prune_listing_schema
from rentlake.session import run_concurrently
from rentlake.sources.zones import Zones, get_or_create_zones
from rentlake.steps.series import BUILDING_AGE, INCOME, STATISTICS, Statistic
from rentlake.steps.sightings import clean_documents, flatten_documents

# Listing fields that are missing from the archive or differ from the declared schema in type or order.
_RETYPED = [
    "bathrooms",
    "floor",
    "rooms",
    "num_photos",
    "price",
    "distance",
    "detailed_type.typology",
    "detailed_type.sub_typology",
    "suggested_texts.title",
    "parking_space.has_parking_space",
    "parking_space.parking_space_price",
    "top_new_development",
]


def fix_listing_types(
    spark: SparkSession, data_dir: str, zones: Zones | None = None
) -> DataFrame:
    """Cast the nested listing documents to the declared schema, store them and return each listing's cast fields."""
    table = get_or_create_zones(spark, zones).formatted.table("listing_documents")
    typed = cast_to_schema(Inputs(spark, data_dir).archive(), LISTING_DOCUMENT)
    output_fields = ["property_code", *_RETYPED]
    stored = table.upsert_most(typed, ["doc_no"]).read(
        prune_listing_schema(typed.schema, output_fields)
    )
    exploded = stored.select(
        "doc_no", "_id", F.posexplode("value").alias("pos", "listing")
    )
    return exploded.selectExpr(
        "doc_no", "pos", "_id", *(f"listing.{path}" for path in output_fields)
    )


def fix_income_types(
    spark: SparkSession, data_dir: str, zones: Zones | None = None
) -> DataFrame:
    """Store the income documents with the declared types. Unparseable values become null; no rows are dropped."""
    return _cast_and_store_documents(
        Inputs(spark, data_dir), get_or_create_zones(spark, zones), INCOME
    )


def fix_building_age_types(
    spark: SparkSession, data_dir: str, zones: Zones | None = None
) -> DataFrame:
    """Store the building-age documents with the declared types. Codes remain strings to preserve leading zeros."""
    return _cast_and_store_documents(
        Inputs(spark, data_dir), get_or_create_zones(spark, zones), BUILDING_AGE
    )


def drop_duplicate_documents(
    spark: SparkSession, data_dir: str, zones: Zones | None = None
) -> DataFrame:
    """Deduplicate the stored income and building-age documents and return each row's original occurrence count.

    Tables missing from the persistent zone are first loaded from ``data_dir``.
    """
    inputs = Inputs(spark, data_dir)
    zone = get_or_create_zones(spark, zones).persistent

    def deduplicate(statistic: Statistic) -> DataFrame:
        table = zone.table(statistic.input_table)
        if not table.exists():
            table.replace(inputs.read(statistic.input_table))
        documents = table.read()
        table.replace(documents.distinct())
        return count_duplicates(documents, documents.columns).selectExpr(
            f"'{statistic.name}' AS source",
            "string(_id) AS source_id",
            "neigh_name",
            "district_name",
            "array_size(info) AS entries",
            "copies",
        )

    return union_by_name(
        run_concurrently(
            spark, (partial(deduplicate, statistic) for statistic in STATISTICS)
        )
    )


def flatten_listing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the archive to one row per sighting, keyed by ``sighting_id`` (date and property code)."""
    output_fields = [
        "property_code",
        "neighborhood",
        "price",
        "size",
        "detailed_type.typology",
    ]
    flattened = flatten_documents(
        Inputs(spark, data_dir).archive(output_fields), keep_null_elements=True
    )
    return flattened.select("doc_no", "pos", "sighting_id", "date", *output_fields)


def clean_listing_documents(
    spark: SparkSession, data_dir: str, zones: Zones | None = None
) -> DataFrame:
    """Flatten, cast and store the archived sightings from each property's latest date, keeping all ties."""
    typed = cast_to_schema(
        clean_documents(Inputs(spark, data_dir).archive()), LISTING, add_missing=True
    )
    listings = typed.selectExpr(
        "_id", "doc_no", "pos", "date", *LISTING.fieldNames()
    ).drop("property_code")
    stored = get_or_create_zones(spark, zones).formatted.store(
        "listings_cleaned", listings
    )
    return stored.select(
        "doc_no",
        "pos",
        "_id",
        "date",
        "price",
        "floor",
        "neighborhood",
        "municipality",
        "url",
    )


def _cast_and_store_documents(
    inputs: Inputs, zones: Zones, statistic: Statistic
) -> DataFrame:
    return zones.formatted.store(statistic.name, inputs.typed(statistic)).drop(
        "source_id"
    )
