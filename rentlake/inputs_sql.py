"""The base views shared by most jobs, as DuckDB subqueries over the input tables.

This SQL favours obvious correctness over performance. For example, names are compared pairwise.
"""

from collections.abc import Callable

from rentlake.functions.expressions_sql import (
    day,
    edit_distance,
    integer,
    list_mean,
    normalized,
)

FEED = f"(SELECT *, {day('left(folder, -10)')} AS date FROM listing_rows)"
OBSERVATIONS = f"(FROM {FEED} WHERE property_code IS NOT NULL AND date IS NOT NULL)"

ARCHIVE = f"""(
    SELECT doc_no, pos, _id AS document_id, {day('_id')} AS date, listing IS NULL AS is_null, listing.*
    FROM (SELECT *, unnest(value) AS listing, (generate_subscripts(value, 1) - 1)::INT AS pos FROM listing_docs)
)"""

DISTRICTS = "(SELECT _id AS id, di_n AS candidate FROM rent_lookup_district JOIN income_lookup_district USING (_id))"
NEIGHBORHOODS = (
    "(SELECT _id AS id, neighborhood_name AS candidate FROM income_lookup_neighborhood)"
)


def matches(
    table: str,
    name_col: str,
    lookup: str,
    max_edits: int,
    normalize: Callable[[str], str] = normalized,
) -> str:
    """Build a fuzzy join of the distinct names in ``table`` to ``lookup``.

    The subquery returns (spelling, id, edits) for every pair within edit distance ``max_edits``.
    """
    return f"""(
        SELECT spelling, id, {edit_distance('name', 'candidate')} AS edits
        FROM (SELECT spelling, {normalize('spelling')} AS name FROM (SELECT DISTINCT {name_col} spelling FROM {table}))
        JOIN {lookup} ON abs(length(name) - length(candidate)) <= {max_edits}
        WHERE edits <= {max_edits}
    )"""


def best(all_matches: str) -> str:
    return f"(FROM {all_matches} QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY edits, id) = 1)"


def latest(sightings: str, per: str = "property_code") -> str:
    return f"(FROM {sightings} QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY date DESC, row_id DESC) = 1)"


def in_city(listings: str) -> str:
    return f"""(
        WITH city AS (FROM {listings} WHERE municipality = 'Barcelona')
        SELECT city.*, id AS neighborhood_id
        FROM city JOIN {best(matches('city', 'neighborhood', NEIGHBORHOODS, 2))} ON spelling = neighborhood
    )"""


def series(documents: str, prefix: str, measure: str) -> str:
    return f"""(
        SELECT id AS neighborhood_id, _id AS {prefix}_id, [try_cast(e.year AS INT) FOR e IN info] AS {prefix}_year,
               [e.{measure} FOR e IN info] AS {measure}_by_year, {list_mean(f'{measure}_by_year')} AS {measure}
        FROM {documents} JOIN {matches(documents, 'neigh_name', NEIGHBORHOODS, 3)} ON spelling = neigh_name
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY edits, _id) = 1
    )"""


def with_series(table: str, building_documents: str = "building_age_docs") -> str:
    return f"""(
        FROM {table}
        LEFT JOIN {series('income_docs', 'income', 'rfd')} USING (neighborhood_id)
        LEFT JOIN {series(building_documents, 'building', 'mean_age')} USING (neighborhood_id)
    )"""


def kpi_table(
    sightings: str = OBSERVATIONS, building_documents: str = "building_age_docs"
) -> str:
    return f"""(
        SELECT property_code AS _id, neighborhood_id, price, date, {normalized('neighborhood')} AS neighborhood_name,
               latitude, longitude, {normalized('district')} AS district_name, income_year, rfd, building_year, mean_age
        FROM {with_series(in_city(latest(sightings)), building_documents)}
    )"""


CURRENT_LISTINGS = latest(OBSERVATIONS)
CITY_LISTINGS = in_city(CURRENT_LISTINGS)

MODEL_TABLE = f"""(
    SELECT property_code AS _id, size, try_cast(rooms AS INT) AS rooms, try_cast(bathrooms AS INT) AS bathrooms,
           latitude, longitude, exterior, {integer('floor')} AS floor, has_360, has_3d_tour, has_lift, has_plan,
           has_staging, has_video, neighborhood_id, try_cast(num_photos AS INT) AS num_photos, price,
           income_year, rfd_by_year AS rfd, building_year, mean_age_by_year AS mean_age
    FROM {with_series(CITY_LISTINGS)}
)"""
