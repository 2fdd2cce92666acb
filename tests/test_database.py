"""Tests for publishing to a database. Spark's JDBC writer is mocked, so no connection is opened."""

import json
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from rentlake.cli import main
from rentlake.plans.builds import PUBLISHING_ACTIONS
from rentlake.plans.exploitation import KPI_TABLE, publish_kpi_table
from rentlake.sources.database import Database
from rentlake.sources.zones import Zones
from tests.support import assert_same_table

# These credentials and the JDBC URLs below are dummy test values.
CREDENTIALS = {"user": "tester", "password": "not-a-secret"}


@pytest.fixture
def writes(monkeypatch):
    calls = []

    def record_write(writer, url, table, **options):
        calls.append(SimpleNamespace(rows=writer._df, url=url, table=table, **options))

    monkeypatch.setattr(DataFrameWriter, "jdbc", record_write)
    return calls


@pytest.mark.parametrize(
    ("dialect", "years_type"), [("postgresql", "array<int>"), ("mysql", "string")]
)
def test_publishes_kpi_table_to_database_instead_of_zone(
    spark, awkward_data, zones, writes, dialect, years_type
):
    database = Database(f"jdbc:{dialect}://db.example/kpis", CREDENTIALS)
    published_df = publish_kpi_table(spark, awkward_data, zones, database)

    (write,) = writes
    assert (write.url, write.table, write.mode) == (
        database.url,
        KPI_TABLE,
        "overwrite",
    )
    assert CREDENTIALS.items() <= write.properties.items()
    assert dict(write.rows.dtypes)["income_year"] == years_type
    assert write.rows.count() == published_df.count() > 0
    assert not zones.exploitation.table(KPI_TABLE).exists()


def test_build_publishes_to_database_from_config_file(
    spark, awkward_data, tmp_path, writes
):
    config_path = tmp_path / "database.json"
    config_path.write_text(
        json.dumps(
            {"url": "jdbc:postgresql://db.example/kpis", "properties": CREDENTIALS}
        )
    )
    path_args = [
        "--zones",
        str(tmp_path),
        "--persistent",
        awkward_data,
        "--database",
        str(config_path),
    ]
    main(["build", *PUBLISHING_ACTIONS, *path_args])

    (write,) = writes
    assert_same_table(
        write.rows.toArrow(),
        Zones.under(spark, str(tmp_path)).exploitation.read(KPI_TABLE).toArrow(),
    )


def test_repr_does_not_leak_password():
    assert "not-a-secret" not in repr(
        Database("jdbc:mysql://db.example/kpis?password=not-a-secret", CREDENTIALS)
    )
