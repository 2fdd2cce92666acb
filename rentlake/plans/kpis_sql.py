"""DuckDB SQL equivalents of the dashboard metrics."""

from rentlake.functions.expressions_sql import correlation, finite_or_null
from rentlake.inputs_sql import CITY_LISTINGS, CURRENT_LISTINGS, kpi_table
from rentlake.plans.reconciliation_sql import BEST_DISTRICT_MATCH, HAS_VALID_COORDINATES

KPI_PRICE_INCOME_BY_NEIGHBORHOOD = f"""
SELECT neighborhood_id, count(*) AS listings, count({finite_or_null('price')}) AS priced, avg({finite_or_null('price')}) AS mean_price,
       rfd
FROM {kpi_table()}
GROUP BY ALL
"""

KPI_PRICE_INCOME_CORRELATION = f"""
WITH listings AS (FROM {kpi_table()} WHERE isfinite(price) AND isfinite(rfd))
SELECT 'listing' AS level, count(*) AS pairs, {correlation('price', 'rfd')} AS correlation FROM listings
UNION ALL
SELECT 'neighborhood', count(*), {correlation('price', 'rfd')}
FROM (SELECT neighborhood_id, rfd, avg(price) AS price FROM listings GROUP BY ALL)
"""

KPI_NEW_LISTINGS_PER_DAY = f"""
SELECT neighborhood_id, count(*) AS listings, count(DISTINCT date) AS active_days,
       listings / active_days AS mean_per_day, first(date ORDER BY that_day DESC, date) AS peak_day,
       max(that_day) AS peak_listings
FROM (SELECT *, count(*) OVER (PARTITION BY neighborhood_id, date) AS that_day FROM {CITY_LISTINGS})
GROUP BY neighborhood_id
"""

DISTRICT_RENT_SUMMARY = f"""
SELECT CASE grouping(id, property_type) WHEN 0 THEN 'type' WHEN 1 THEN 'district' ELSE 'city' END AS level,
       id AS district_id, property_type, count(*) AS listings,
       min(price) AS min_price, avg(price) AS mean_price, max(price) AS max_price
FROM {CURRENT_LISTINGS} LEFT JOIN {BEST_DISTRICT_MATCH} ON spelling = district
WHERE municipality = 'Barcelona' AND isfinite(price)
GROUP BY ROLLUP (id, property_type)
"""

RENT_MAP_GRID = f"""
WITH located AS (
    SELECT *, floor(latitude * 256)::INT AS cell_y, floor(longitude * 256)::INT AS cell_x
    FROM {kpi_table()}
    WHERE {HAS_VALID_COORDINATES}
)
SELECT cell_y, cell_x, count(*) AS listings, avg({finite_or_null('price')}) AS mean_price, avg({finite_or_null('rfd')}) AS mean_rfd,
       first(neighborhood_id ORDER BY alike DESC, neighborhood_id) AS main_neighborhood_id
FROM (SELECT *, count(*) OVER (PARTITION BY cell_y, cell_x, neighborhood_id) AS alike FROM located)
GROUP BY ALL
"""

RENT_BY_INCOME_AND_BUILDING_AGE = f"""
SELECT floor({finite_or_null('rfd')} / 25)::BIGINT * 25 AS income_band, floor({finite_or_null('mean_age')} / 20)::BIGINT * 20 age_band,
       count(*) AS listings, count(DISTINCT neighborhood_id) AS neighborhoods,
       avg(price) AS mean_price, stddev_samp(price) AS price_stddev
FROM {kpi_table()}
WHERE isfinite(price)
GROUP BY ALL
"""
