"""DuckDB SQL equivalents of the property history jobs."""

from rentlake.functions.expressions_sql import finite_or_null
from rentlake.inputs_sql import CITY_LISTINGS, OBSERVATIONS, latest

LISTINGS_AS_OF_DATE = f"""
WITH by_then AS (FROM {OBSERVATIONS} WHERE date <= DATE '2022-12-31'),
arrived AS (
    FROM by_then SEMI JOIN (FROM snapshot_files WHERE arrived_at < TIMESTAMP '2023-01-01') USING (folder, file_name)
)
SELECT property_code AS _id, row_id, date, price, row_id NOT IN (SELECT row_id FROM {latest('by_then')}) AS revised
FROM {latest('arrived')}
"""

LISTING_PRICE_HISTORY = f"""
WITH priced AS (FROM {OBSERVATIONS} WHERE isfinite(price)),
runs AS (
    SELECT property_code, price, date,
           row_number() OVER (PARTITION BY property_code ORDER BY date)
           - row_number() OVER (PARTITION BY property_code, price ORDER BY date) AS run
    FROM {latest('priced', per='property_code, date')}
)
SELECT property_code AS _id, (row_number() OVER life)::INT AS version, price, lag(price) OVER life AS previous_price,
       min(date) AS valid_from, max(date) AS last_seen, lead(min(date)) OVER life AS valid_to, count(*) AS days_seen
FROM runs
GROUP BY property_code, price, run
WINDOW life AS (PARTITION BY property_code ORDER BY min(date))
"""

SNAPSHOT_DAY_CHANGES = f"""
WITH seen AS (SELECT property_code, date, {finite_or_null('price')} price FROM {latest(OBSERVATIONS, per='property_code, date')}),
calendar AS (SELECT date, lag(date) OVER (ORDER BY date) AS previous_date FROM seen GROUP BY date),
pairs AS (
    SELECT date, today.property_code IS NOT NULL AS is_there, earlier.property_code IS NOT NULL AS was_there,
           today.price, earlier.price AS previous_price
    FROM seen today
    FULL JOIN (SELECT property_code, calendar.date, price FROM seen JOIN calendar ON seen.date = previous_date) earlier
    USING (property_code, date)
)
SELECT date, previous_date, count(*) FILTER (is_there) AS listed, count(*) FILTER (NOT was_there) AS appeared,
       count(*) FILTER (NOT is_there) AS disappeared, count(*) FILTER (price < previous_price) AS cheaper,
       count(*) FILTER (price > previous_price) AS dearer
FROM calendar JOIN pairs USING (date)
GROUP BY ALL
"""

TIME_ON_MARKET = f"""
WITH seen AS (SELECT DISTINCT property_code, date FROM {OBSERVATIONS}),
starts AS (
    SELECT property_code, date AS first_day
    FROM seen
    QUALIFY coalesce(date - lag(date) OVER (PARTITION BY property_code ORDER BY date) > 14, true)
)
SELECT seen.property_code AS _id, first_day, max(date) AS last_day, (last_day - first_day + 1)::INT AS days_listed,
       count(*) AS days_seen, (SELECT max(date) FROM seen) - last_day <= 14 AS still_open
FROM seen ASOF JOIN starts ON seen.property_code = starts.property_code AND date >= first_day
GROUP BY seen.property_code, first_day
"""

LISTING_SURVIVAL = f"""
WITH spells AS (
    SELECT neighborhood_id, days_listed, still_open FROM ({TIME_ON_MARKET}) JOIN {CITY_LISTINGS} ON property_code = _id
),
steps AS (
    SELECT neighborhood_id, step.days_listed, count(*) AS at_risk,
           count(*) FILTER (spells.days_listed = step.days_listed AND NOT still_open) AS ended
    FROM (SELECT DISTINCT neighborhood_id, days_listed FROM spells) step JOIN spells USING (neighborhood_id)
    WHERE spells.days_listed >= step.days_listed
    GROUP BY ALL
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY neighborhood_id ORDER BY days_listed) AS still_listed
FROM steps
"""

LINK_RELISTED_PROPERTIES = """
WITH RECURSIVE adverts AS (
    SELECT DISTINCT property_code AS code, external_reference, thumbnail FROM listing_rows WHERE code IS NOT NULL
),
spokes AS (
    SELECT code, min(code) OVER (PARTITION BY external_reference) AS hub FROM adverts WHERE external_reference <> ''
    UNION SELECT code, min(code) OVER (PARTITION BY thumbnail) FROM adverts WHERE thumbnail <> ''
),
links AS (SELECT code, hub AS other FROM spokes UNION SELECT hub, code FROM spokes),
reached AS (
    SELECT code, code AS origin FROM adverts
    UNION SELECT other, origin FROM reached JOIN links USING (code) WHERE origin < other
)
SELECT code AS property_code, min(origin) AS group_code, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY code
"""
