"""DuckDB SQL reference queries for the lookup curation reports."""

from rentlake.functions.expressions_sql import edit_distance, folded, normalized
from rentlake.inputs_sql import (
    CURRENT_LISTINGS,
    DISTRICTS,
    NEIGHBORHOODS,
    best,
    matches,
)
from rentlake.plans.lookups_sql import MERGE_DISTRICT_LOOKUP
from rentlake.plans.reconciliation_sql import (
    BEST_NEIGHBORHOOD_MATCH,
    RECONCILE_LISTINGS_BEST,
    STREETS,
)

_NAMED_CITY_ROWS = (
    "(FROM listing_rows WHERE municipality = 'Barcelona' AND neighborhood IS NOT NULL)"
)

NORMALIZE_PLACE_NAMES = " UNION ALL ".join(f"""
    SELECT '{level}' AS level, raw_name, {normalized('raw_name')} AS normalized, {folded('raw_name')} AS folded,
           sightings
    FROM (SELECT {level} AS raw_name, count(*) AS sightings FROM listing_rows WHERE {level} IS NOT NULL GROUP BY ALL)
    """ for level in ("district", "neighborhood"))

RECONCILIATION_COVERAGE = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, '{level}' AS level, count(*) AS records, count(*) - count({column}) AS null_names,
           count({column}) - count(hits) AS unmatched, count(*) FILTER (hits = 1) AS single,
           count(*) FILTER (hits > 1) AS ambiguous
    FROM (SELECT DISTINCT * FROM {table})
    LEFT JOIN (SELECT spelling, count(*) hits FROM {matches(table, column, lookup, threshold)} GROUP BY ALL)
        ON spelling = {column}
    """
    for source, level, table, column, lookup, threshold in [
        ("listings", "district", "listing_rows", "district", DISTRICTS, 2),
        ("listings", "neighborhood", "listing_rows", "neighborhood", NEIGHBORHOODS, 2),
        ("income", "district", "income_docs", "district_name", DISTRICTS, 2),
        ("income", "neighborhood", "income_docs", "neigh_name", NEIGHBORHOODS, 3),
        (
            "building_age",
            "district",
            "building_age_docs",
            "district_name",
            DISTRICTS,
            2,
        ),
        (
            "building_age",
            "neighborhood",
            "building_age_docs",
            "neigh_name",
            NEIGHBORHOODS,
            3,
        ),
    ]
)

MATCH_RATES_BY_THRESHOLD = " UNION ALL ".join(f"""
    SELECT {threshold} AS threshold, count(*) AS sightings, count(*) - count(hits) AS unmatched,
           count(*) FILTER (hits = 1) AS single, count(*) FILTER (hits > 1) AS ambiguous
    FROM {_NAMED_CITY_ROWS}
    LEFT JOIN (
        SELECT spelling, count(*) AS hits FROM {matches('listing_rows', 'neighborhood', NEIGHBORHOODS, threshold)}
        GROUP BY ALL
    ) ON spelling = neighborhood
    """ for threshold in range(6))

UNMATCHED_PLACE_NAMES = f"""
WITH names AS (
    SELECT {normalized('neighborhood')} AS name, count(*) AS sightings, count(DISTINCT property_code) AS properties
    FROM {_NAMED_CITY_ROWS} ANTI JOIN {BEST_NEIGHBORHOOD_MATCH} ON spelling = neighborhood
    GROUP BY ALL
)
SELECT names.*, id AS nearest_id, {edit_distance('name', 'candidate')} AS "distance"
FROM names LEFT JOIN {NEIGHBORHOODS} ON candidate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name ORDER BY "distance", id) = 1
"""

LOOKUP_NAME_COLLISIONS = " UNION ALL ".join(
    f"""
    SELECT '{level}' AS level, a.id::VARCHAR AS first_id, b.id::VARCHAR AS second_id,
           {edit_distance('a.candidate', 'b.candidate')} AS "distance"
    FROM {lookup} a JOIN {lookup} b ON a.id::VARCHAR < b.id::VARCHAR
    WHERE "distance" <= {threshold}
    """
    for level, lookup, threshold in [
        ("district", DISTRICTS, 2),
        ("neighborhood", NEIGHBORHOODS, 3),
        ("street", STREETS, 2),
    ]
)

DISTRICT_NEIGHBORHOOD_CONFLICTS = f"""
WITH districts AS (SELECT _id, neighborhood_id AS members FROM ({MERGE_DISTRICT_LOOKUP})),
conflicts AS (
    SELECT district_id, neighborhood_id, count(*) AS properties
    FROM ({RECONCILE_LISTINGS_BEST}) JOIN districts ON districts._id = district_id
    WHERE NOT list_contains(members, neighborhood_id)
    GROUP BY ALL
)
SELECT *, ARRAY(SELECT _id FROM districts WHERE list_contains(members, neighborhood_id) ORDER BY _id) AS listed_in
FROM conflicts
"""

COMPARE_LOOKUP_SOURCES = f"""
WITH rent_names AS (SELECT _id AS id, ne_n AS candidate FROM rent_lookup_neighborhood)
SELECT i.id AS income_id, r.id AS rent_id, count(*) AS properties,
       CASE WHEN i.id IS NULL THEN IF(r.id IS NULL, 'unmatched', 'gained')
            WHEN r.id IS NULL THEN 'lost'
            ELSE IF(i.id = r.id, 'same', 'moved') END AS outcome
FROM {CURRENT_LISTINGS}
LEFT JOIN {BEST_NEIGHBORHOOD_MATCH} i ON i.spelling = neighborhood
LEFT JOIN {best(matches('listing_rows', 'neighborhood', 'rent_names', 2))} r ON r.spelling = neighborhood
GROUP BY i.id, r.id
"""

# Spellings can be long, so detect single edits directly by deleting one character from the longer string or from both.
CLUSTER_PLACE_SPELLINGS = f"""
WITH RECURSIVE spellings AS (
    SELECT {normalized('neighborhood')} AS spelling, count(*) AS sightings
    FROM listing_rows
    WHERE neighborhood IS NOT NULL
    GROUP BY ALL
),
shortened AS (
    SELECT spelling, gap, left(spelling, gap) || substr(spelling, gap + 2) AS rest
    FROM (SELECT spelling, unnest(range(length(spelling))) AS gap FROM spellings)
),
links AS (
    SELECT a.spelling, b.spelling AS other FROM shortened a JOIN shortened b USING (gap, rest)
    UNION SELECT spelling, rest FROM shortened WHERE rest IN (SELECT spelling FROM spellings)
    UNION SELECT rest, spelling FROM shortened WHERE rest IN (SELECT spelling FROM spellings)
),
family AS (
    SELECT spelling, spelling AS member FROM spellings
    UNION SELECT family.spelling, other FROM family JOIN links ON links.spelling = member
)
SELECT s.spelling, s.sightings, first(member ORDER BY m.sightings DESC, member) AS canonical, count(*) AS cluster_size
FROM spellings s JOIN family USING (spelling) JOIN spellings m ON m.spelling = member
GROUP BY ALL
"""
