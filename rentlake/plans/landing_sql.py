"""DuckDB SQL equivalents of the landing jobs."""

from rentlake.functions.expressions_sql import day, finite_or_null
from rentlake.inputs_sql import FEED

_PARQUET_FILES = """(
    FROM (SELECT folder, file_name FROM snapshot_files UNION SELECT folder, file_name FROM listing_rows)
    WHERE ends_with(file_name, '.parquet')
)"""
_SINGLE_FILE_FOLDERS = (
    f"(FROM {_PARQUET_FILES} QUALIFY count(*) OVER (PARTITION BY folder) = 1)"
)

LANDED_ROWS = f"(FROM {FEED} SEMI JOIN {_SINGLE_FILE_FOLDERS} USING (folder, file_name) WHERE date IS NOT NULL)"

AUDIT_SNAPSHOT_FOLDERS = f"""
SELECT folder, snapshot_date, parquet_files, listings,
       CASE WHEN parquet_files = 0 THEN 'no_file'
            WHEN parquet_files > 1 THEN 'several_files'
            WHEN snapshot_date IS NULL THEN 'bad_date'
            WHEN listings = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       (arrival::DATE - snapshot_date)::INT AS days_late
FROM (
    SELECT folder, {day('left(folder, -10)')} AS snapshot_date,
           (SELECT count(*) FROM {_PARQUET_FILES} p WHERE p.folder = f.folder) AS parquet_files,
           (SELECT count(*) FROM listing_rows r WHERE r.folder = f.folder) AS listings,
           (SELECT max(arrived_at) FROM snapshot_files s WHERE s.folder = f.folder) AS arrival
    FROM (SELECT folder FROM snapshot_files UNION SELECT folder FROM listing_rows) f
)
"""

EXPORT_SNAPSHOT_DOCUMENTS = f"""
SELECT left(folder, -10) AS _id, count(row_id) AS listings, count(DISTINCT property_code) AS properties,
       count(*) FILTER (regexp_matches(neighborhood, '[^[:ascii:]]')) AS accented,
       coalesce(sum({finite_or_null('price')}), 0) AS price_sum
FROM {_SINGLE_FILE_FOLDERS} LEFT JOIN listing_rows USING (folder, file_name)
GROUP BY ALL
"""
