"""DuckDB SQL equivalents of the lookup jobs."""

MERGE_DISTRICT_LOOKUP = """
SELECT _id, di AS district, di_n AS district_name, di_re AS district_reconciled,
       list_filter(members, lambda member, place: list_position(members, member) = place) AS neighborhood_id
FROM (
    SELECT *, IF(neighborhood_id IS NULL OR ne_id IS NULL, NULL, list_concat(neighborhood_id, ne_id)) AS members
    FROM income_lookup_district JOIN rent_lookup_district USING (_id)
)
"""

MERGE_NEIGHBORHOOD_LOOKUP = "SELECT * FROM income_lookup_neighborhood LEFT JOIN rent_lookup_neighborhood USING (_id)"

STACK_LOOKUPS_BY_POSITION = "SELECT * FROM income_lookup_neighborhood UNION ALL SELECT * FROM rent_lookup_neighborhood"
