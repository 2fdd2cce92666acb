"""DuckDB SQL equivalents of the reconciliation jobs."""

from rentlake.functions.expressions_sql import folded, normalized
from rentlake.inputs_sql import (
    CURRENT_LISTINGS,
    DISTRICTS,
    NEIGHBORHOODS,
    best,
    matches,
)
from rentlake.plans.listings_sql import CLEANED_FEED

BEST_DISTRICT_MATCH = best(matches("listing_rows", "district", DISTRICTS, 2))
BEST_NEIGHBORHOOD_MATCH = best(
    matches("listing_rows", "neighborhood", NEIGHBORHOODS, 2)
)
STREETS = "(SELECT street_id AS id, street_name AS candidate FROM street_lookup)"
HAS_VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)"

_STREET = "split_part(address, ',', 1)"


def with_all_matches(listings: str) -> str:
    return f"""(
        WITH listings AS {listings}
        SELECT listings.*, d.id AS district_id, n.id AS neighborhood_id
        FROM listings
        LEFT JOIN {matches('listings', 'district', DISTRICTS, 2)} d ON d.spelling = district
        LEFT JOIN {matches('listings', 'neighborhood', NEIGHBORHOODS, 2)} n ON n.spelling = neighborhood
    )"""


def _reconciled(table_name: str) -> str:
    return f"""
    SELECT _id AS source_id, d.id AS district_id, n.id AS neighborhood_id,
           {normalized('district_name')} AS district_name, {normalized('neigh_name')} AS neigh_name
    FROM (SELECT DISTINCT * FROM {table_name})
    LEFT JOIN {matches(table_name, 'district_name', DISTRICTS, 2)} d ON d.spelling = district_name
    LEFT JOIN {matches(table_name, 'neigh_name', NEIGHBORHOODS, 3)} n ON n.spelling = neigh_name
    """


RECONCILE_INCOME = _reconciled("income_docs")

RECONCILE_BUILDING_AGES = _reconciled("building_age_docs")

RECONCILE_LISTINGS = f"""
SELECT row_id, district_id, neighborhood_id, property_code AS _id, date,
       {normalized('district')} AS district_name, {normalized('neighborhood')} AS neighborhood_name
FROM {with_all_matches(CLEANED_FEED)}
"""

RECONCILE_LISTINGS_BEST = f"""
SELECT property_code AS _id, row_id, d.id AS district_id, d.edits AS district_distance,
       n.id AS neighborhood_id, n.edits AS neighborhood_distance
FROM {CURRENT_LISTINGS}
LEFT JOIN {BEST_DISTRICT_MATCH} d ON d.spelling = district
LEFT JOIN {BEST_NEIGHBORHOOD_MATCH} n ON n.spelling = neighborhood
"""

RECONCILE_LISTINGS_FOLDED = f"""
WITH folded_names AS (SELECT id, {folded('candidate')} AS candidate FROM {NEIGHBORHOODS})
SELECT property_code AS _id, f.id AS neighborhood_id, f.edits AS "distance", n.id AS default_id
FROM {CURRENT_LISTINGS}
LEFT JOIN {best(matches('listing_rows', 'neighborhood', 'folded_names', 2, folded))} f ON f.spelling = neighborhood
LEFT JOIN {BEST_NEIGHBORHOOD_MATCH} n ON n.spelling = neighborhood
"""

RECONCILE_STREETS = f"""
SELECT property_code AS _id, id AS street_id, edits AS "distance"
FROM {CURRENT_LISTINGS}
LEFT JOIN {matches('listing_rows', _STREET, STREETS, 2)} ON spelling = IF(address IS NULL, NULL, {_STREET})
"""

LOCATE_UNMATCHED_LISTINGS = f"""
WITH city AS (
    SELECT property_code, neighborhood, id, IF({HAS_VALID_COORDINATES}, [floor(latitude * 256), floor(longitude * 256)], NULL) AS cell
    FROM {CURRENT_LISTINGS} LEFT JOIN {BEST_NEIGHBORHOOD_MATCH} ON spelling = neighborhood
    WHERE municipality = 'Barcelona'
),
winners AS (
    SELECT cell, id AS suggested_id, count(*) AS votes, count(*) / sum(count(*)) OVER (PARTITION BY cell) AS vote_share
    FROM city
    WHERE id IS NOT NULL
    GROUP BY cell, id
    QUALIFY row_number() OVER (PARTITION BY cell ORDER BY count(*) DESC, id) = 1
)
SELECT property_code AS _id, neighborhood, suggested_id, votes, vote_share
FROM city LEFT JOIN winners USING (cell)
WHERE id IS NULL
"""
