"""District and neighbourhood lookups, and fuzzy matching of free-text place names to canonical ids.

Where a function takes ``seen_in``, it is the stored source table of the listings. Its frequent spellings are then
matched once instead of once per row; see :meth:`~rentlake.operators.fuzzy.NameLookup.match`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions.text import normalize_name
from rentlake.operators.fuzzy import Keep, NameLookup

CITY = "Barcelona"

# Maximum edit distance for a match: the default, and the one for neighbourhoods in the statistics documents.
MAX_EDIT_DISTANCE = 2
MAX_DOCUMENT_EDIT_DISTANCE = 3


def merge_districts(income_lookup: DataFrame, rent_lookup: DataFrame) -> DataFrame:
    """Inner join the district lookups, keeping the rent lookup's names and the union of their neighbourhood ids."""
    return income_lookup.join(rent_lookup, "_id").selectExpr(
        "_id",
        "di AS district",
        "di_n AS district_name",
        "di_re AS district_reconciled",
        "array_union(neighborhood_id, ne_id) AS neighborhood_id",
    )


def merge_neighborhoods(income_lookup: DataFrame, rent_lookup: DataFrame) -> DataFrame:
    """Left join the rent lookup's names onto the income lookup's neighbourhoods."""
    return income_lookup.join(rent_lookup, "_id", "left")


def build_district_name_lookup(lookup: DataFrame) -> NameLookup:
    return NameLookup(lookup, "_id", "district_name", normalize_name)


def build_neighborhood_name_lookup(lookup: DataFrame) -> NameLookup:
    return NameLookup(lookup, "_id", "neighborhood_name", normalize_name)


def with_neighborhood(
    listings: DataFrame, neighborhoods: NameLookup, seen_in: DataFrame | None = None
) -> DataFrame:
    """Add the best-matching ``neighborhood_id``, or null if the listing is unmatched or outside the city."""
    raw_name = F.when(F.col("municipality") == CITY, F.col("neighborhood"))
    matched = neighborhoods.match(
        listings, raw_name, MAX_EDIT_DISTANCE, "neighborhood", seen_in=seen_in
    )
    return matched.drop("neighborhood_distance")


def in_city(
    listings: DataFrame, neighborhoods: NameLookup, seen_in: DataFrame | None = None
) -> DataFrame:
    """Filter to listings that match a known neighbourhood of the city, and add its ``neighborhood_id``."""
    candidates = listings.filter(F.col("municipality") == CITY)
    matched = neighborhoods.match(
        candidates, "neighborhood", MAX_EDIT_DISTANCE, "neighborhood", seen_in=seen_in
    )
    return matched.filter("neighborhood_id IS NOT NULL").drop("neighborhood_distance")


def with_normalized_place_names(listings: DataFrame) -> DataFrame:
    """Add the normalized names used for matching: ``district_name`` and ``neighborhood_name``."""
    return listings.withColumns(
        {
            f"{level}_name": normalize_name(level)
            for level in ("district", "neighborhood")
        }
    )


def match_listings_to_places(
    listings: DataFrame,
    districts: NameLookup,
    neighborhoods: NameLookup,
    keep: Keep,
    seen_in: DataFrame | None = None,
) -> DataFrame:
    """Match each listing's district and neighbourhood independently, adding their ids and edit distances."""
    with_district = districts.match(
        with_normalized_place_names(listings),
        "district",
        MAX_EDIT_DISTANCE,
        "district",
        keep,
        seen_in,
    )
    return neighborhoods.match(
        with_district, "neighborhood", MAX_EDIT_DISTANCE, "neighborhood", keep, seen_in
    )


def match_documents_to_neighborhoods(
    documents: DataFrame, neighborhoods: NameLookup
) -> DataFrame:
    """Return one row per statistics document and fuzzy-matched neighbourhood. Unmatched documents get a null id."""
    return neighborhoods.match(
        documents, "neigh_name", MAX_DOCUMENT_EDIT_DISTANCE, "neighborhood", "all"
    )


def match_documents_to_places(
    documents: DataFrame, districts: NameLookup, neighborhoods: NameLookup
) -> DataFrame:
    """Return one row per typed statistics document and matching canonical id pair. Source ids stay in ``source_*``."""
    with_source_ids = documents.drop("_id").withColumnRenamed(
        "district_id", "source_district_id"
    )
    with_district = districts.match(
        with_source_ids, "district_name", MAX_EDIT_DISTANCE, "district", "all"
    )
    normalized_names = {
        name: normalize_name(name) for name in ("district_name", "neigh_name")
    }
    return match_documents_to_neighborhoods(with_district, neighborhoods).withColumns(
        normalized_names
    )
