"""DuckDB SQL equivalents of the listing jobs."""

from rentlake.functions.expressions_sql import decimal
from rentlake.inputs_sql import ARCHIVE, FEED, OBSERVATIONS

CLEANED_FEED = (
    f"(FROM {OBSERVATIONS} QUALIFY date = max(date) OVER (PARTITION BY property_code))"
)

LATEST_LISTING_SNAPSHOTS = f"SELECT row_id, property_code AS _id, date, price, neighborhood, url FROM {CLEANED_FEED}"

DISTINCT_LISTING_ROWS = """
SELECT first_row_id AS row_id, folder, property_code, price, copies
FROM (SELECT * EXCLUDE (row_id, file_name), min(row_id) first_row_id, count(*) copies FROM listing_rows GROUP BY ALL)
"""

COMBINE_LISTING_SOURCES = f"""
SELECT 'feed' AS source, row_id AS source_id, 0 AS pos, date, property_code, price, "distance", detailed_type.typology,
       parking_space.parking_space_price, top_new_development
FROM {FEED}
UNION ALL
SELECT 'archive', doc_no, pos, date, property_code, {decimal('price')}, "distance"::VARCHAR, detailed_type.typology,
       NULL, NULL
FROM {ARCHIVE}
WHERE NOT is_null
"""

UPSERT_LISTINGS_BY_KEY = f"""
SELECT property_code AS _id,
       CASE WHEN row_id IS NULL THEN 'kept'
            WHEN count(doc_no) OVER (PARTITION BY property_code) > 0 THEN 'replaced'
            ELSE 'inserted' END AS action,
       row_id, neighborhood, size, num_photos
FROM (
    SELECT property_code, row_id, neighborhood, size, num_photos FROM listing_rows
    UNION ALL BY NAME
    SELECT property_code, doc_no, pos, neighborhood, size, num_photos FROM {ARCHIVE}
)
WHERE property_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY property_code ORDER BY row_id DESC NULLS LAST, doc_no DESC, pos DESC) = 1
"""

APPEND_UNSEEN_LISTINGS = f"""
SELECT row_id, property_code, folder, price
FROM listing_rows ANTI JOIN {ARCHIVE} USING (property_code)
WHERE property_code IS NOT NULL
"""
