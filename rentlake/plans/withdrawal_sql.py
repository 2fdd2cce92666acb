"""DuckDB SQL equivalent of the snapshot folder withdrawal job."""

from rentlake.inputs_sql import CURRENT_LISTINGS, OBSERVATIONS, in_city, latest

_AMBIGUOUS_FOLDERS = """(
    SELECT folder
    FROM (SELECT folder, file_name FROM snapshot_files UNION SELECT folder, file_name FROM listing_rows)
    WHERE ends_with(file_name, '.parquet')
    GROUP BY folder HAVING count(*) > 1
)"""
_LATEST_AFTER_WITHDRAWAL = latest(
    f"(FROM {OBSERVATIONS} WHERE folder NOT IN {_AMBIGUOUS_FOLDERS})"
)

WITHDRAW_SNAPSHOT_FOLDERS = f"""
SELECT property_code AS _id, old.row_id AS withdrawn_row_id, new.row_id, new.date, new.price,
       was.neighborhood_id AS neighborhood_id_before, now.neighborhood_id
FROM {CURRENT_LISTINGS} old
LEFT JOIN {_LATEST_AFTER_WITHDRAWAL} new USING (property_code)
LEFT JOIN {in_city(CURRENT_LISTINGS)} was USING (property_code)
LEFT JOIN {in_city(_LATEST_AFTER_WITHDRAWAL)} now USING (property_code)
WHERE old.folder IN {_AMBIGUOUS_FOLDERS}
"""
