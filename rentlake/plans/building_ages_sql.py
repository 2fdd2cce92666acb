"""DuckDB SQL reference queries for the building-age jobs."""

from rentlake.functions.expressions_sql import decimal

_SEVEN_FIELD_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * 7) + "$"


def _extract_field_sql(position: int) -> str:
    raw = f"regexp_extract(line, '{_SEVEN_FIELD_PATTERN}', {position})"
    return f"""IF(starts_with({raw}, '"'), replace({raw}[2:-2], '""', '"'), {raw})"""


_RECORDS = rf"""(
    SELECT file_name, line_no, try_cast(regexp_extract(file_name, '^\d\d\d\d') AS INT) AS year,
           {_extract_field_sql(2)} AS district_code, {_extract_field_sql(3)} AS district_name,
           {_extract_field_sql(4)} AS neighborhood_code, {_extract_field_sql(5)} AS neighborhood_name, {decimal(_extract_field_sql(7))} AS age
    FROM building_lines
    WHERE line_no <> 1 AND regexp_matches(line, '{_SEVEN_FIELD_PATTERN}')
)"""

ACCEPTED_RECORDS = (
    f"(FROM {_RECORDS} WHERE year BETWEEN 2018 AND 2022 AND age IS NOT NULL)"
)

_MEANS = f"(SELECT neighborhood_code AS _id, year, avg(age) AS mean_age FROM {ACCEPTED_RECORDS} GROUP BY ALL)"

PREPARE_BUILDING_AGES = f"""
WITH means AS {_MEANS},
names AS (
    SELECT neighborhood_code AS _id, neighborhood_name, district_code, district_name
    FROM {_RECORDS}
    WHERE year = 2023
    QUALIFY row_number() OVER (PARTITION BY neighborhood_code ORDER BY file_name, line_no) = 1
)
SELECT _id, year, coalesce(mean_age, 0) AS mean_age, coalesce(neighborhood_name, '') AS neigh_name,
       coalesce(district_code, '') AS district_id, coalesce(district_name, '') AS district_name
FROM (SELECT DISTINCT _id, unnest([2018, 2019, 2020, 2021, 2022]) AS year FROM means)
LEFT JOIN means USING (_id, year)
LEFT JOIN names USING (_id)
"""

EXTEND_BUILDING_AGE_SERIES = f"""
SELECT _id, year, mean_age, origin
FROM (
    SELECT _id, entry.year, entry.mean_age, 'stored' AS origin, place
    FROM (SELECT _id, unnest(info) AS entry, generate_subscripts(info, 1) AS place FROM building_age_docs)
    WHERE entry.year IS NOT NULL
    UNION ALL
    SELECT _id, year, mean_age, 'new', NULL FROM {_MEANS}
)
QUALIFY row_number() OVER (PARTITION BY _id, year ORDER BY origin = 'new' DESC, place DESC) = 1
"""
