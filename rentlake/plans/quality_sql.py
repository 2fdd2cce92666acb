"""DuckDB SQL equivalents of the data quality checks."""

from rentlake.functions.expressions_sql import decimal, integer
from rentlake.inputs_sql import ARCHIVE, CITY_LISTINGS, FEED
from rentlake.plans.documents_sql import FIX_BUILDING_AGE_TYPES, FIX_INCOME_TYPES
from rentlake.plans.lookups_sql import MERGE_DISTRICT_LOOKUP, MERGE_NEIGHBORHOOD_LOOKUP
from rentlake.schemas import LISTING_FIELDS

_REQUIRED_COLUMNS = [
    (
        "district_lookup",
        MERGE_DISTRICT_LOOKUP,
        "_id district district_name district_reconciled neighborhood_id",
    ),
    (
        "neighborhood_lookup",
        MERGE_NEIGHBORHOOD_LOOKUP,
        "_id neighborhood neighborhood_name neighborhood_reconciled",
    ),
    ("listing_documents", "FROM listing_docs", "_id"),
    ("income", FIX_INCOME_TYPES, "_id neigh_name district_id district_name"),
    (
        "building_age",
        FIX_BUILDING_AGE_TYPES,
        "_id neigh_name district_id district_name",
    ),
]

REQUIRED_FIELD_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count
    FROM ({query})
    """ for table, query, columns in _REQUIRED_COLUMNS for column in columns.split())

CAST_FAILURE_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{field}' AS field, {field} AS raw_value, count(*) AS occurrences
    FROM {relation}
    WHERE {field} IS NOT NULL AND {parse(field)} IS NULL
    GROUP BY {field}
    """
    for table, relation, field, parse in [
        ("listing_rows", "listing_rows", "floor", integer),
        ("listing_docs", ARCHIVE, "floor", integer),
        ("listing_docs", ARCHIVE, "price", decimal),
        ("income_docs", "income_docs", "district_id", integer),
        (
            "income_docs",
            "(SELECT unnest(info).pop AS pop FROM income_docs)",
            "pop",
            integer,
        ),
    ]
)

FEED_COMPLETENESS_BY_DAY = f"""
WITH days AS (
    SELECT date, count(*) AS listings, count(COLUMNS({LISTING_FIELDS})) FROM {FEED} WHERE date IS NOT NULL GROUP BY date
),
fields AS (UNPIVOT days ON COLUMNS({LISTING_FIELDS}) INTO NAME field VALUE filled)
SELECT this.date, this.field, this.listings, this.filled, this.filled / this.listings AS share,
       sum(earlier.filled) / sum(earlier.listings) AS usual_share
FROM fields this LEFT JOIN fields earlier ON earlier.field = this.field AND this.date - earlier.date BETWEEN 1 AND 7
GROUP BY ALL
"""

IMPLAUSIBLE_RENTS = f"""
SELECT property_code AS _id, neighborhood_id, price, size, price / size AS rent_m2,
       median(price / size) OVER (PARTITION BY neighborhood_id) AS median_rent_m2
FROM {CITY_LISTINGS}
WHERE isfinite(price) AND isfinite(size) AND size > 0
QUALIFY rent_m2 NOT BETWEEN median_rent_m2 / 2 AND median_rent_m2 * 2
"""
