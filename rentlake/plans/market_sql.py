"""DuckDB SQL equivalents of the market reports."""

from rentlake.inputs_sql import CURRENT_LISTINGS, FEED, OBSERVATIONS, in_city, latest

FIRST_SEEN_LISTINGS_PER_DAY = f"""
WITH earliest AS (FROM {OBSERVATIONS} QUALIFY row_number() OVER (PARTITION BY property_code ORDER BY date, row_id) = 1)
SELECT neighborhood_id, days.date, count(*) FILTER (debuts.date = days.date) AS new_listings,
       count(*) FILTER (days.date - debuts.date BETWEEN 0 AND 6) AS last_7_days
FROM {in_city('earliest')} debuts JOIN (SELECT DISTINCT date FROM {FEED}) AS days ON days.date IS NOT NULL
GROUP BY ALL
"""

MONTHLY_RENT_BY_NEIGHBORHOOD = f"""
WITH medians AS (
    SELECT neighborhood_id, date_trunc('month', date)::DATE AS month, count(*) AS listings,
           median(price / size) AS median_rent_m2
    FROM {in_city(latest(OBSERVATIONS, per='property_code, year(date), month(date)'))}
    WHERE isfinite(price) AND price > 0 AND isfinite(size) AND size > 0
    GROUP BY ALL
)
SELECT this.*, this.median_rent_m2 / earlier.median_rent_m2 AS month_ratio
FROM medians this
LEFT JOIN medians earlier
    ON earlier.neighborhood_id = this.neighborhood_id AND earlier.month + INTERVAL 1 MONTH = this.month
"""

LIKE_FOR_LIKE_RENT_CHANGES = f"""
WITH monthly AS (
    SELECT property_code, date_trunc('month', date)::DATE AS month, municipality, neighborhood, price
    FROM {latest(OBSERVATIONS, per='property_code, year(date), month(date)')}
    WHERE isfinite(price) AND price > 0
)
SELECT neighborhood_id, this.month, count(*) AS properties, count(*) FILTER (this.price < earlier.price) AS cheaper,
       count(*) FILTER (this.price > earlier.price) AS dearer, exp(avg(ln(this.price / earlier.price))) AS month_ratio
FROM {in_city('monthly')} this
JOIN monthly earlier ON earlier.property_code = this.property_code AND earlier.month + INTERVAL 1 MONTH = this.month
GROUP BY ALL
"""

COMPARABLE_RENTS = f"""
WITH homes AS (
    FROM {CURRENT_LISTINGS}
    WHERE municipality = 'Barcelona' AND rooms IS NOT NULL AND isfinite(size) AND size > 0
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude != 0 OR longitude != 0)
), pairs AS (
    SELECT a.property_code, b.property_code AS other, b.price / b.size AS rate,
           round(2 * 6371000 * asin(least(1, sqrt(
               sin(radians(b.latitude - a.latitude) / 2) ^ 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2
           ))))::INT AS metres
    FROM homes a JOIN homes b USING (rooms)
    WHERE a.property_code != b.property_code AND isfinite(b.price) AND b.price > 0
), nearest AS (
    FROM pairs WHERE metres <= 1000 QUALIFY row_number() OVER (PARTITION BY property_code ORDER BY metres, other) <= 5
)
SELECT property_code AS _id, price,
       coalesce(list(other ORDER BY metres, other) FILTER (other IS NOT NULL), []) AS comparables,
       max(metres) AS farthest_m, size * median(rate) AS estimate
FROM homes LEFT JOIN nearest USING (property_code)
GROUP BY property_code, price, size
"""
