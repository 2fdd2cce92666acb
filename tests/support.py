"""Helpers for building inputs and comparing results."""

import math
import re
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from rentlake.session import run_concurrently
from rentlake.sources.files import Folder
from tests.awkward import SCHEMAS


def write_parquet(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_tables(folder, **tables):
    """Write each input table as three Parquet files. Omitted tables are empty and omitted fields are null."""
    for name, schema in SCHEMAS.items():
        for part in range(3):
            write_parquet(
                f"{folder}/{name}.parquet/part-{part}.parquet",
                tables.get(name, [])[part::3],
                schema,
            )
    return str(folder)


def make_sighting(row_id, code, day, **fields):
    """Build a Barcelona feed row in the single snapshot file for ``day`` (formatted as 'yyyy_MM_dd')."""
    defaults = {
        "folder": f"{day}_homesfeed",
        "file_name": "listings.parquet",
        "municipality": "Barcelona",
    }
    return {"row_id": row_id, "property_code": code, **defaults, **fields}


def run_sql(query, data_dir):
    """Run a DuckDB query over the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def rows_of(frame, *columns):
    """Collect a DataFrame as sorted tuples, so that comparisons do not depend on Spark's row order."""
    return sorted(
        map(tuple, (frame.select(*columns) if columns else frame).collect()),
        key=_sort_key,
    )


def assert_same_table(actual, expected, label=""):
    """Assert that two Arrow tables have the same schema and rows, ignoring row order and floating-point noise."""
    schemas = [
        from_arrow_schema(table.schema).simpleString() for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{label}: {schemas[0]} instead of {schemas[1]}"
    actual_rows, expected_rows = (
        sorted((tuple(r.values()) for r in table.to_pylist()), key=_sort_key)
        for table in (actual, expected)
    )
    diffs = [
        pair for pair in zip(actual_rows, expected_rows) if not _values_match(*pair)
    ]
    assert (
        not diffs
    ), f"{label}: {len(diffs)} rows differ, first {diffs[0][0]} instead of {diffs[0][1]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{label}: {len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_job_matches_sql(spark, job, query, data_dirs):
    def compare(data_dir):
        assert_same_table(
            job(spark, data_dir).toArrow(), run_sql(query, data_dir), data_dir
        )

    run_concurrently(spark, (partial(compare, data_dir) for data_dir in data_dirs))


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


class Stopped(Exception):
    pass


@contextmanager
def stopping_at(table, published=False):
    """Simulate a job failure once ``table`` is written: just before the commit, or just after if ``published``."""
    publish_text = Folder.publish_text

    def publish_with_failure(folder, name, text):
        should_fail = f"/{table}/" in folder.path
        if published or not should_fail:
            publish_text(folder, name, text)
        if should_fail:
            raise Stopped(table)

    with patch.object(Folder, "publish_text", publish_with_failure):
        yield


@contextmanager
def recording_plans(spark):
    """Yield a list that is populated on exit with the final physical plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_executions_newest_first():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().reverseIterator()

    prior_executions = get_executions_newest_first()
    baseline_id = (
        prior_executions.next().executionId() if prior_executions.hasNext() else -1
    )
    with settings(spark, {"spark.sql.ui.explainMode": "formatted"}):
        yield plans
    executions = get_executions_newest_first()
    while (
        executions.hasNext()
        and (execution := executions.next()).executionId() > baseline_id
    ):
        plans.insert(0, execution.physicalPlanDescription())


def find_scans_with_columns(plans, *columns):
    """Return the descriptions of the Parquet scans in ``plans`` that read all of ``columns``."""
    scans_by_plan = (
        re.findall(r"\(\d+\) (Scan parquet.*?ReadSchema: [^\n]*)", plan, re.S)
        for plan in plans
    )
    scans = (scan for plan_scans in scans_by_plan for scan in dict.fromkeys(plan_scans))
    return [
        scan
        for scan in scans
        if all(re.search(rf"\b{name}#", scan) for name in columns)
    ]


def list_files_recursively(folder):
    return sorted(path for path in Path(folder).rglob("*") if path.is_file())


def edit_distance(first, second):
    previous_row = list(range(len(second) + 1))
    for i, first_char in enumerate(first, 1):
        current_row = [i]
        for j, second_char in enumerate(second):
            current_row.append(
                min(
                    previous_row[j + 1] + 1,
                    current_row[j] + 1,
                    previous_row[j] + (first_char != second_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def _sort_key(value):
    """Return a sort key with nulls first. Floats are rounded and compared last, so that noise cannot misalign rows."""
    if isinstance(value, dict):
        return _sort_key(tuple(value.values()))
    if isinstance(value, (tuple, list)):
        return 2, [
            _sort_key(item)
            for item in sorted(value, key=lambda item: isinstance(item, float))
        ]
    if isinstance(value, float):
        return (3, 0) if math.isnan(value) else (4, float(f"{value:.7g}"))
    return (0, 0) if value is None else (1, type(value).__name__, value)


def _values_match(first, second):
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(first) and math.isnan(second)
        )
    if isinstance(first, dict) and isinstance(second, dict):
        return _values_match(list(first.values()), list(second.values()))
    if isinstance(first, (tuple, list)) and isinstance(second, (tuple, list)):
        return len(first) == len(second) and all(map(_values_match, first, second))
    return first == second
