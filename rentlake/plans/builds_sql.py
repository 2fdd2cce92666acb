"""DuckDB SQL reference queries for the zone build results."""

from rentlake.functions.expressions_sql import decimal
from rentlake.inputs_sql import kpi_table
from rentlake.plans.building_ages_sql import PREPARE_BUILDING_AGES
from rentlake.plans.documents_sql import CLEANED_ARCHIVE
from rentlake.plans.landing_sql import LANDED_ROWS
from rentlake.plans.lookups_sql import MERGE_DISTRICT_LOOKUP, MERGE_NEIGHBORHOOD_LOOKUP
from rentlake.plans.reconciliation_sql import (
    RECONCILE_BUILDING_AGES,
    RECONCILE_INCOME,
    with_all_matches,
)

_UNMATCHED_COUNT = "count(*) - count(neighborhood_id)"

RUN_FORMATTING_ACTIONS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, {unmatched_sql} AS unmatched FROM ({query})"
    for name, query, unmatched_sql in [
        ("district_lookup", MERGE_DISTRICT_LOOKUP, "NULL"),
        ("neighborhood_lookup", MERGE_NEIGHBORHOOD_LOOKUP, "NULL"),
        ("listing_documents", "FROM listing_docs", "NULL"),
        ("income", "SELECT DISTINCT * FROM income_docs", "NULL"),
        ("building_age", "SELECT DISTINCT * FROM building_age_docs", "NULL"),
        ("listings_cleaned", CLEANED_ARCHIVE, "NULL"),
        ("income_reconciled", RECONCILE_INCOME, _UNMATCHED_COUNT),
        ("building_age_reconciled", RECONCILE_BUILDING_AGES, _UNMATCHED_COUNT),
        ("listings_reconciled", with_all_matches(CLEANED_ARCHIVE), _UNMATCHED_COUNT),
    ]
)

PUBLISH_FROM_ARCHIVE = f"""
WITH archived AS (SELECT * REPLACE ({decimal('price')} AS price), [doc_no, pos] AS row_id FROM {CLEANED_ARCHIVE})
SELECT * FROM {kpi_table('archived')}
"""

REBUILD_ALL_ZONES = f"""
WITH landed AS (FROM {LANDED_ROWS} WHERE property_code IS NOT NULL),
prepared AS (
    SELECT _id, neigh_name, list(struct_pack(year, mean_age) ORDER BY year) AS info
    FROM ({PREPARE_BUILDING_AGES})
    GROUP BY ALL
)
SELECT _id, date, neighborhood_id, price, rfd, building_year, mean_age FROM {kpi_table('landed', 'prepared')}
"""
