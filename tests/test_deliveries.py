"""Tests for ingesting tables that use upstream systems' field naming conventions and file formats."""

from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from rentlake.cli import main
from rentlake.inputs import Inputs
from rentlake.plans.builds import ZoneBuild
from rentlake.plans.imports import Delivery, import_tables
from rentlake.plans.listings import latest_listing_snapshots
from rentlake.sources.tables import JSON, Format
from rentlake.sources.zones import Zone
from rentlake.streaming.batches import run_available_now, read_listing_stream
from rentlake.streaming.ingest import COLLECTED_FEED, collect_feed
from tests.support import assert_same_table, list_files_recursively, rows_of

SNAKE_CASE = {
    "property_code": "a",
    "has_3d_tour": True,
    "parking_space": {"parking_space_price": 90.0},
}
CAMEL_CASE = {
    "propertyCode": "b",
    "has3DTour": False,
    "parkingSpace": {"parkingSpacePrice": 80.0},
}


def write_feed_files(folder, *files):
    feed_dir = folder / "listing_rows.parquet"
    feed_dir.mkdir()
    for index, listings in enumerate(files):
        rows = [
            {"row_id": index, "folder": "2023_01_01_homesfeed", **listing}
            for listing in listings
        ]
        pq.write_table(pa.Table.from_pylist(rows), feed_dir / f"{index}.parquet")
    return str(feed_dir)


def test_batch_and_stream_reads_accept_mixed_snake_and_camel_case(
    spark, tmp_path, zones
):
    feed_dir = write_feed_files(tmp_path, [CAMEL_CASE, {}], [SNAKE_CASE, {}])
    run_available_now(
        collect_feed(
            read_listing_stream(spark, feed_dir, files_per_batch=1), zones.persistent
        )
    )
    for df in (
        Inputs(spark, str(tmp_path)).feed,
        zones.persistent.read(COLLECTED_FEED),
    ):
        actual = rows_of(
            df, "property_code", "has_3d_tour", "parking_space.parking_space_price"
        )
        assert actual == [(None, None, None)] * 2 + [
            ("a", True, 90.0),
            ("b", False, 80.0),
        ]
    assert rows_of(latest_listing_snapshots(spark, str(tmp_path)), "_id") == [
        ("a",),
        ("b",),
    ]


def test_rejects_feed_file_without_property_code_column(spark, tmp_path, zones):
    feed_dir = write_feed_files(tmp_path, [SNAKE_CASE], [{"advert": "b"}])
    with pytest.raises(
        PySparkException, match="neither the column property_code nor propertyCode"
    ):
        latest_listing_snapshots(spark, str(tmp_path)).collect()
    with pytest.raises(
        PySparkException, match="neither the column property_code nor propertyCode"
    ):
        run_available_now(
            collect_feed(read_listing_stream(spark, feed_dir), zones.persistent)
        )


def test_rejects_camel_case_json_feed(spark, tmp_path):
    (tmp_path / "listing_rows.json").write_text('{"propertyCode": "a"}')
    with pytest.raises(ValueError, match="camel case"):
        latest_listing_snapshots(spark, str(tmp_path))


def test_build_reads_zone_with_custom_format_and_options(
    spark, sample_data, tmp_path, zones
):
    inputs = Inputs(spark, sample_data)
    storage = Format("json", {"encoding": "UTF-16LE", "lineSep": "\x1e"})
    for name in (
        f"{source}_lookup_{level}"
        for source in ("income", "rent")
        for level in ("district", "neighborhood")
    ):
        inputs.read(name).write.options(**storage.options).json(
            f"{tmp_path}/{name}.json"
        )
    ZoneBuild(replace(zones, persistent=Zone(spark, str(tmp_path), storage))).run(
        "merge-lookups"
    )
    assert_same_table(
        zones.formatted.read("neighborhood_lookup").toArrow(),
        inputs.neighborhood_lookup().toArrow(),
    )


def test_import_overwrites_table_and_preserves_it_on_failure(spark, tmp_path, zones):
    zone = replace(zones.persistent, storage=Format("orc", {"compression": "zlib"}))
    (tmp_path / "good.json").write_text(
        '[{"_id": 7, "neigh_name": " Gràcia", "info": [{"year": 2020}, null]}]'
    )
    (tmp_path / "bad.json").write_text('{"_id": 8, broken on purpose for the test')
    valid_source = Delivery(
        f"{tmp_path}/good.json", Format("json", {"multiLine": True})
    )
    for _ in range(2):
        assert rows_of(import_tables(zone, {"income_docs": valid_source})) == [
            ("income_docs", "7", " Gràcia", 2, 1)
        ]
    for invalid_source in (
        Delivery(f"{tmp_path}/bad.json", JSON, "_id long"),
        replace(valid_source, format=Format("clay tablets")),
    ):
        with pytest.raises((PySparkException, Py4JJavaError)):
            import_tables(zone, {"income_docs": invalid_source})
    assert rows_of(zones.persistent.read("income_docs"), "_id") == [(7,)]
    assert any(
        file.name.endswith(".zlib.orc") for file in list_files_recursively(zone.path)
    )


def test_cli_import_uses_specified_source_and_target_formats(tmp_path, zones):
    (tmp_path / "places.txt").write_text("_id;ne\nN1;Ribera\n")
    format_args = [
        "--from",
        "csv",
        "header=true",
        "sep=;",
        "--format",
        "xml",
        "rowTag=place",
    ]
    main(
        [
            "import",
            "places",
            f"{tmp_path}/places.txt",
            "--zones",
            f"{tmp_path}/zones",
            *format_args,
        ]
    )
    assert rows_of(zones.persistent.read("places")) == [("N1", "Ribera")]
