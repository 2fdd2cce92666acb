"""Tests for tables, zones and the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from rentlake.operators.lineage import materialize
from rentlake.operators.stacking import create_small_dataframe
from rentlake.session import get_shared_dir, run_concurrently
from rentlake.sources import tables
from rentlake.sources.tables import Format, ManifestLog, Table
from rentlake.sources.zones import Zone
from tests.support import Stopped, list_files_recursively, rows_of, stopping_at


@pytest.fixture
def prices(spark):
    return lambda *rows: create_small_dataframe(spark, rows, "code string, price int")


@pytest.fixture
def table(zones, prices):
    return zones.formatted.table("prices").replace(
        prices(("a", 1), ("b", 2), (None, 3))
    )


def test_replace_from_own_rows_preserves_reader_snapshot(table):
    snapshot = table.read()
    original_files = list_files_recursively(table.path)
    table.replace(snapshot.filter("price = 2"))
    assert rows_of(table.read()) == [("b", 2)]
    assert snapshot.count() == 3
    assert set(original_files) < set(list_files_recursively(table.path))


@pytest.mark.parametrize("write", ["replace", "append", "upsert"])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    price_expr = "int(IF(id = 7, raise_error('the last task fails'), id)) AS price"
    failing_df = spark.range(0, 8, 1, 4).selectExpr("string(id) AS code", price_expr)
    with pytest.raises(PySparkException):
        getattr(table, write)(
            failing_df,
            *([["code"]] if write == "upsert" else []),
            progress={"batch": 1},
        )
    assert rows_of(table.read()) == [(None, 3), ("a", 1), ("b", 2)]
    assert table.progress() == {}


def test_upsert_replaces_inserts_and_deletes_rows_idempotently(table, prices):
    for _ in range(2):
        table.upsert(
            prices(("a", None), ("c", 4), (None, 5)),
            ["code"],
            deleted=prices(("b", 0), ("unknown", 0)),
        )
        assert rows_of(table.read()) == [(None, 5), ("a", None), ("c", 4)]


def test_writes_are_applied_in_order(table, prices):
    table.upsert(prices(("c", 4)), ["code"], deleted=prices(("a", 0))).upsert(
        prices(("a", 5)), ["code"]
    )
    table.append(prices(("b", 6), ("c", 7))).upsert(
        prices(("c", 8)), ["code"], deleted=prices(("unknown", 0))
    )
    assert rows_of(table.read()) == [(None, 3), ("a", 5), ("b", 2), ("b", 6), ("c", 8)]
    assert rows_of(table.last_written()) == [("c", 8)]


def test_pending_upserts_over_limit_are_compacted_into_one_part(
    table, prices, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    for batch in range(3):
        table.upsert(prices(("a", batch)), ["code"], progress={"batch": batch})
    assert rows_of(table.read()) == [(None, 3), ("a", 2), ("b", 2)]
    assert (len(table.folders()), len(table.unused_folders()), table.progress()) == (
        2,
        3,
        {"batch": 2},
    )


@pytest.mark.parametrize("write", ["append", "upsert"])
def test_small_writes_are_compacted_without_rewriting_large_base(
    spark, zones, prices, monkeypatch, write
):
    monkeypatch.setattr(tables, "MAX_PARTS", 4)
    large_df = spark.range(20_000).selectExpr("string(id) AS code", "hash(id) AS price")
    table = zones.formatted.table("prices").replace(large_df)
    (base_dir,) = table.folders()
    for batch in range(7):
        write_kwargs = (
            {"key": ["code"], "deleted": prices((str(batch), 0))}
            if write == "upsert"
            else {}
        )
        getattr(table, write)(prices(("new", batch)), **write_kwargs)
    assert len(table.folders()) <= 4 and table.folders()[0] == base_dir
    assert table.read().count() == (20_007 if write == "append" else 20_000 - 7 + 1)
    assert rows_of(table.read_keys(prices(("new", 0)), "code"))[-1] == ("new", 6)


def test_upsert_most_preserves_unmatched_rows_and_avoids_merge_on_read(table, prices):
    table.upsert_most(prices(("a", 4), (None, 5)), ["code"])
    assert rows_of(table.read()) == [(None, 5), ("a", 4), ("b", 2)]
    assert len(table.folders()) == 1


def test_current_manifest_is_always_latest_version(spark, tmp_path):
    manifests = ManifestLog(spark, str(tmp_path))
    assert manifests.current() == {}
    for batch in range(18):
        manifests.publish(manifests.current(), batch=batch)
        assert manifests.current() == {"batch": batch, "version": batch + 1}


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="price"):
        table.append(spark.sql("SELECT 'a' AS code, 'dear' AS price"))


def test_second_commit_from_same_base_version_fails(spark, tmp_path):
    manifests = ManifestLog(spark, str(tmp_path))
    manifests.publish({}, writer="first")
    with pytest.raises(FileExistsError):
        manifests.publish({}, writer="second")
    assert manifests.current()["writer"] == "first"


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_zone_reads_source_tables_and_trims_column_names(spark, tmp_path, file_format):
    source_df = spark.sql("SELECT 'Gràcia' AS `neigh_name `")
    source_df.write.save(f"{tmp_path}/income.{file_format}", file_format, header=True)
    assert rows_of(Zone(spark, str(tmp_path)).read("income"), "neigh_name") == [
        ("Gràcia",)
    ]


def test_source_table_stays_readable_if_first_write_to_same_name_fails(
    spark, zones, prices
):
    prices(("a", 1)).write.parquet(f"{zones.persistent.path}/prices.parquet")
    with stopping_at("prices"), pytest.raises(Stopped):
        zones.persistent.store("prices", prices(("b", 2)))
    assert rows_of(zones.persistent.read("prices")) == [("a", 1)]


def test_csv_source_with_swapped_columns_is_rejected(spark, tmp_path):
    (tmp_path / "street_lookup.csv").write_text(
        "street_id,street_name,street\n1,carrer nou,Carrer Nou\n"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        Zone(spark, str(tmp_path)).read("street_lookup").collect()


def test_reading_missing_table_raises(zones):
    with pytest.raises(FileNotFoundError, match="income"):
        zones.formatted.read("income")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert {
        file[: len(checkpoint_uri)] for file in materialize(spark.range(3)).inputFiles()
    } == {checkpoint_uri}


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_has_no_local_fallback_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_spark)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]


@pytest.mark.parametrize(
    ("options", "codec"), [({}, "ZSTD"), ({"compression": "snappy"}, "SNAPPY")]
)
def test_parquet_compression_defaults_to_zstd_unless_overridden(
    spark, tmp_path, options, codec
):
    table = Table(spark, str(tmp_path), Format("parquet", options)).replace(
        spark.range(0, 3, 1, 1)
    )
    (file,) = tmp_path.rglob("part-*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == codec
    assert rows_of(table.read()) == [(0,), (1,), (2,)]
