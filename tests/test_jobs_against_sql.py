"""Compare every job expressible in SQL with its DuckDB reference query on sample, edge-case and empty data."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from rentlake.cli import jobs
from rentlake.operators.fuzzy import MAX_SMALL_LOOKUP_ENTRIES
from tests.awkward import generate_edge_case_tables
from tests.support import assert_job_matches_sql, write_tables


def get_reference_sql(job):
    module_name = f"{job.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), job.__name__.upper(), None
    )


@pytest.mark.parametrize(
    "job", [job for job in jobs().values() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(spark, all_data, job):
    assert_job_matches_sql(spark, job, get_reference_sql(job), all_data)


@pytest.fixture(scope="module")
def data_with_large_lookups(tmp_path_factory):
    tables = generate_edge_case_tables()
    names = {
        f"X{number}": f"{number**5} {number}"
        for number in range(MAX_SMALL_LOOKUP_ENTRIES + 1)
    }
    extra_rows = {
        "income_lookup_neighborhood": [
            {"_id": key, "neighborhood_name": name} for key, name in names.items()
        ],
        "income_lookup_district": [{"_id": key} for key in names],
        "rent_lookup_district": [
            {"_id": key, "di_n": name} for key, name in names.items()
        ],
    }
    extended_tables = {
        name: [*rows, *extra_rows.get(name, [])] for name, rows in tables.items()
    }
    return write_tables(tmp_path_factory.mktemp("large_lookups"), **extended_tables)


@pytest.mark.parametrize(
    "name", ["publish_kpi_table", "reconcile_listings", "unmatched_place_names"]
)
def test_job_matches_reference_sql_when_lookups_are_too_large_to_inline(
    spark, data_with_large_lookups, name
):
    assert_job_matches_sql(
        spark, jobs()[name], get_reference_sql(jobs()[name]), [data_with_large_lookups]
    )


def test_only_jobs_with_dedicated_tests_lack_reference_sql():
    raw_file_jobs = {
        "land_snapshot_tree",
        "load_building_files",
        "prepare_building_files",
        "listing_schema_drift",
    }
    approximate_jobs = {"approx_distinct_properties", "approx_price_quantiles"}
    sampling_jobs = {"sample_listings_for_plots", "split_train_test"}
    model_jobs = {
        name
        for name, job in jobs().items()
        if job.__module__.endswith(("training", "evaluation"))
    }
    jobs_without_sql = {
        name for name, job in jobs().items() if not get_reference_sql(job)
    }
    assert (
        jobs_without_sql
        == raw_file_jobs
        | approximate_jobs
        | sampling_jobs
        | model_jobs
        | {"publish_from_feed"}
    )
