"""DuckDB SQL equivalents of the exploitation zone jobs."""

from rentlake.inputs_sql import (
    CURRENT_LISTINGS,
    MODEL_TABLE,
    OBSERVATIONS,
    kpi_table,
    with_series,
)

NEIGHBORHOOD_PROFILES = f"""
SELECT neighborhood_id, income_id, income_year AS income_years, rfd,
       building_id, building_year AS building_years, mean_age
FROM {with_series('(SELECT _id AS neighborhood_id FROM income_lookup_neighborhood)')}
"""

PUBLISH_KPI_TABLE = f"SELECT * FROM {kpi_table()}"

BUILD_MODEL_TABLE = f"SELECT * FROM {MODEL_TABLE}"

REFRESH_KPI_TABLE = f"""
WITH old_sightings AS (
    FROM {OBSERVATIONS} SEMI JOIN (FROM snapshot_files WHERE arrived_at < TIMESTAMP '2023-03-01') USING (folder, file_name)
),
overtaken AS (SELECT property_code FROM {CURRENT_LISTINGS} ANTI JOIN old_sightings USING (row_id))
SELECT _id,
       CASE WHEN earlier.date IS NULL THEN 'added'
            WHEN later.date IS NULL THEN 'removed'
            WHEN _id IN (FROM overtaken) THEN 'updated'
            ELSE 'kept' END AS change,
       later.date, later.neighborhood_id, later.price, later.rfd, later.mean_age
FROM {kpi_table('old_sightings')} earlier FULL JOIN {kpi_table()} later USING (_id)
"""
