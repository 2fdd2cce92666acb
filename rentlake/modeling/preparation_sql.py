"""DuckDB SQL equivalents of the reports on the model's input data."""

from rentlake.functions.expressions_sql import correlation, finite_or_null, list_mean
from rentlake.inputs_sql import CITY_LISTINGS, CURRENT_LISTINGS, FEED, MODEL_TABLE
from rentlake.modeling.features import (
    CATEGORICAL_FEATURES,
    BOOLEAN_FEATURES,
    NUMERIC_FEATURES,
)

_IS_COMPLETE = " AND ".join(
    [
        *(f"isfinite({name}::DOUBLE) IS TRUE" for name in NUMERIC_FEATURES),
        *(f"{name} IS NOT NULL" for name in CATEGORICAL_FEATURES),
    ]
)

FEATURE_ROWS = f"""(
    SELECT *, {_IS_COMPLETE} AS complete
    FROM (SELECT * REPLACE ({list_mean('rfd')} AS rfd, {list_mean('mean_age')} AS mean_age) FROM {MODEL_TABLE})
)"""

ENCODE_CATEGORIES = f"""
WITH categories AS (SELECT COLUMNS({CATEGORICAL_FEATURES})::VARCHAR FROM {CITY_LISTINGS})
SELECT column_name, label,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label) - 1)::INT AS label_index,
       count(*) AS frequency
FROM (UNPIVOT categories ON COLUMNS(*) INTO NAME column_name VALUE label)
GROUP BY column_name, label
"""

_INDEX_EXPRESSIONS = ", ".join(
    f"(SELECT label_index FROM labels WHERE column_name = '{name}' AND label = {name}::VARCHAR) AS {name}_index"
    for name in CATEGORICAL_FEATURES
)

ASSEMBLE_FEATURES = f"""
WITH labels AS MATERIALIZED ({ENCODE_CATEGORIES})
SELECT _id, price, {', '.join(f'{name}::DOUBLE AS {name}' for name in NUMERIC_FEATURES)}, {_INDEX_EXPRESSIONS}
FROM {FEATURE_ROWS}
WHERE complete
"""

FEATURE_RANGES = f"WITH features AS MATERIALIZED {FEATURE_ROWS}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, count(x) AS present, count(*) - count(x) AS missing, min(x) AS min_value,
           max(x) AS max_value, avg(x) AS mean_value, {correlation('x', 'price')} AS price_correlation
    FROM (SELECT {finite_or_null(f'{name}::DOUBLE')} AS x, price FROM features)
    """ for name in ["price", *NUMERIC_FEATURES]
)

_DATED_FEATURES = f"""(
    SELECT features.*, date < DATE '2023-02-01' AS is_earlier
    FROM {FEATURE_ROWS} features JOIN {CURRENT_LISTINGS} ON property_code = _id
)"""

FEATURE_DRIFT = f"WITH dated AS MATERIALIZED {_DATED_FEATURES}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, count(earlier) AS earlier_rows, count(later) AS later_rows,
           avg(earlier) AS earlier_mean, avg(later) AS later_mean,
           IF(count(DISTINCT earlier) > 1, (later_mean - earlier_mean) / stddev_pop(earlier), NULL) AS shift
    FROM (
        SELECT {finite_or_null(f'{name}::DOUBLE')} AS x, IF(is_earlier, x, NULL) AS earlier, IF(is_earlier, NULL, x) AS later
        FROM dated
    )
    """ for name in ["price", *NUMERIC_FEATURES, *BOOLEAN_FEATURES]
)

BASELINE_REGRESSION_METRICS = f"""
SELECT count(*) AS listings, sqrt(avg(miss ** 2)) AS rmse, avg(abs(miss)) AS mae, avg(miss ** 2) AS mse,
       CASE WHEN count(DISTINCT price) > 1 THEN 1 - mse / var_pop(price) END AS r2
FROM (
    SELECT price, price - size * sum(price) OVER area / sum(size) OVER area AS miss
    FROM {CITY_LISTINGS}
    WHERE isfinite(price) AND isfinite(size) AND size > 0
    WINDOW area AS (PARTITION BY neighborhood_id)
)
"""

MODEL_ROW_ATTRITION = f"""
WITH steps (step, reason) AS (
    VALUES (1, 'no_code'), (2, 'no_day'), (3, 'superseded'), (4, 'other_municipality'), (5, 'no_neighborhood'),
           (6, 'no_income'), (7, 'no_building_age'), (8, 'missing_feature'), (9, 'no_price'), (10, 'usable')
),
fates AS (
    SELECT row_id,
           CASE WHEN property_code IS NULL THEN 1
                WHEN date IS NULL THEN 2
                WHEN row_id NOT IN (SELECT row_id FROM {CURRENT_LISTINGS}) THEN 3
                WHEN municipality IS DISTINCT FROM 'Barcelona' THEN 4
                WHEN _id IS NULL THEN 5
                WHEN isfinite(rfd) IS NOT TRUE THEN 6
                WHEN isfinite(mean_age) IS NOT TRUE THEN 7
                WHEN NOT complete THEN 8
                WHEN isfinite(features.price) IS NOT TRUE THEN 9
                ELSE 10 END AS step
    FROM {FEED} LEFT JOIN {FEATURE_ROWS} features ON _id = property_code
)
SELECT step, reason, count(row_id) AS row_count FROM steps LEFT JOIN fates USING (step) GROUP BY ALL
"""
