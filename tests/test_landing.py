import gzip
import json
import os
import re
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rentlake.inputs import Inputs
from rentlake.plans.exploitation import refresh_kpi_table
from rentlake.plans.landing import (
    FOLDER_REPORT,
    SNAPSHOT_DOCUMENTS,
    audit_snapshot_folders,
    export_snapshot_documents,
    land_snapshot_tree,
    landing_table,
)
from rentlake.plans.quality import listing_schema_drift
from rentlake.schemas import LISTING_FIELDS, SNAPSHOT_FILE
from tests.support import (
    recording_plans,
    rows_of,
    find_scans_with_columns,
    settings,
    make_sighting,
    write_parquet,
    write_tables,
)


@pytest.fixture
def tree(tmp_path):
    return tmp_path / "landing area"


def write_snapshot_file(landing_dir, path, *row_ids):
    write_parquet(
        landing_dir / path,
        [{"row_id": row_id, "floor": "bj"} for row_id in row_ids],
        SNAPSHOT_FILE,
    )


def test_ingests_only_folders_with_one_parquet_file_and_valid_date(
    spark, tree, zones, caplog
):
    write_snapshot_file(tree, "2023_01_01_homesfeed/a.parquet", 1, 2)
    write_snapshot_file(tree, "2023_01_01_homesfeed/a.parquet.tmp", 3)
    write_snapshot_file(tree, "2023_01_01_5%+ [é]*🏠/b c.parquet", 4)
    write_snapshot_file(tree, "2023_01_02_homesfeed/a.parquet", 5)
    write_snapshot_file(tree, "2023_01_02_homesfeed/without_rows.parquet")
    write_snapshot_file(tree, "2023_01_03_homesfeed/A.PARQUET", 6)
    write_snapshot_file(tree, "2023_02_30_homesfeed/a.parquet", 7)
    (tree / "2023_01_04_homesfeed").mkdir()
    (tree / "2023_01_01_homesfeed/.a.parquet.crc").write_text(
        "a checksum made up for the test"
    )

    landed_df = land_snapshot_tree(spark, str(tree), zones)

    assert rows_of(landed_df, "row_id", "file_name") == [
        (1, "a.parquet"),
        (2, "a.parquet"),
        (4, "b c.parquet"),
    ]
    assert (
        rows_of(landed_df, "snapshot_date", "floor") == [(date(2023, 1, 1), "bj")] * 3
    )
    assert rows_of(landed_df.filter("row_id = 4"), "folder") == [
        ("2023_01_01_5%+ [é]*🏠",)
    ]
    assert set(LISTING_FIELDS) < set(landed_df.columns)
    assert all("/snapshot_date=2023-01-01/" in file for file in landed_df.inputFiles())
    assert rows_of(
        zones.persistent.read(FOLDER_REPORT).dropna(subset="skip_reason"),
        "folder",
        "skip_reason",
    ) == [
        ("2023_01_02_homesfeed", "several_files"),
        ("2023_01_03_homesfeed", "no_file"),
        ("2023_01_04_homesfeed", "no_file"),
        ("2023_02_30_homesfeed", "bad_date"),
    ]
    assert "Skipped snapshot folders" in caplog.text


def test_incremental_load_adds_only_new_and_repaired_folders(spark, tree, zones):
    write_snapshot_file(tree, "2023_01_02_homesfeed/a.parquet", 1)
    (tree / "2023_01_03_homesfeed").mkdir()
    for _ in range(2):
        assert rows_of(land_snapshot_tree(spark, str(tree), zones), "row_id") == [(1,)]
    assert len(landing_table(zones.persistent).folders()) == 1

    write_snapshot_file(tree, "2023_01_01_homesfeed/late.parquet", 2)
    write_snapshot_file(tree, "2023_01_03_homesfeed/repaired.parquet", 3)
    assert rows_of(land_snapshot_tree(spark, str(tree), zones), "row_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_records_arrival_times_used_by_audit_and_refresh(
    spark, tree, zones, awkward_data
):
    def land_and_refresh(day, row_id, property_code, arrived_at):
        file = tree / f"{day}_homesfeed/a.parquet"
        write_parquet(
            file,
            [make_sighting(row_id, property_code, day, neighborhood="Ribera")],
            SNAPSHOT_FILE,
        )
        os.utime(file, (arrived_at.timestamp(),) * 2)
        land_snapshot_tree(spark, str(tree), zones)
        refreshed_df = refresh_kpi_table(
            spark, zones.persistent.path, zones, since=arrived_at.date()
        )
        return rows_of(refreshed_df, "_id", "change")

    inputs = Inputs(spark, awkward_data)
    lookup_df = spark.sql("SELECT 'N1' AS _id, 'ribera' AS neighborhood_name")
    documents = {
        name: inputs.read(name) for name in ("income_docs", "building_age_docs")
    }
    zones.persistent.store_all({**documents, "income_lookup_neighborhood": lookup_df})
    (tree / "2023_01_01_homesfeed").mkdir(parents=True)

    assert land_and_refresh(
        "2023_01_02", 1, "a", datetime(2023, 1, 2, 23, 30, tzinfo=UTC)
    ) == [("a", "added")]
    assert land_and_refresh(
        "2023_01_01", 2, "b", datetime(2023, 1, 5, 0, 30, tzinfo=UTC)
    ) == [("a", "kept"), ("b", "added")]
    audit_df = audit_snapshot_folders(spark, zones.persistent.path)
    assert rows_of(audit_df, "status", "days_late") == [("ok", 0), ("ok", 4)]
    assert zones.persistent.read("snapshot_files").count() == 2


def test_ingests_snapshot_stored_as_directory_of_part_files(spark, tree, zones):
    for part in (1, 2):
        write_snapshot_file(
            tree, f"2023_01_01_homesfeed/listings.parquet/part-{part}.parquet", part
        )
    landed_df = land_snapshot_tree(spark, str(tree), zones)
    assert (
        rows_of(landed_df, "folder", "file_name")
        == [("2023_01_01_homesfeed", "listings.parquet")] * 2
    )


def test_normalizes_camel_case_columns_and_generates_row_ids_in_order(
    spark, tree, zones
):
    listing = {
        "has3DTour": True,
        "has360": False,
        "detailedType": {"typology": "flat", "subTypology": "attic"},
    }
    file = tree / "2023_01_01_homesfeed/a.parquet"
    file.parent.mkdir(parents=True)
    pq.write_table(
        pa.Table.from_pylist([{"propertyCode": code, **listing} for code in "cab"]),
        file,
    )

    landed_df = land_snapshot_tree(spark, str(tree), zones)
    assert [code for _, code in rows_of(landed_df, "row_id", "property_code")] == list(
        "cab"
    )
    assert set(
        rows_of(landed_df, "has_3d_tour", "has_360", "detailed_type.sub_typology")
    ) == {(True, False, "attic")}


def test_ingests_hidden_files_once_under_original_names(spark, tree, zones):
    paths = [
        "2023_01_01_homesfeed/_a.parquet",
        "2023_01_02_5%+ [é]*🏠/.b.parquet",
        "2023_01_03_homesfeed/_c.parquet/0",
    ]
    for row_id, path in enumerate(paths):
        write_snapshot_file(tree, path, row_id)
    for _ in range(2):
        landed_df = land_snapshot_tree(spark, str(tree), zones)
        assert rows_of(landed_df, "folder", "file_name") == [
            tuple(path.split("/")[:2]) for path in paths
        ]


def test_ingests_late_part_file_once_and_generates_row_ids_in_load_order(
    spark, tree, zones
):
    parts_dir = "2023_01_05_homesfeed/listings.parquet"
    batches = [
        [f"{parts_dir}/1", "2023_01_06_homesfeed/a.parquet"],
        ["2023_01_01_homesfeed/a.parquet", f"{parts_dir}/0"],
    ]
    for paths in [*batches, []]:
        for path in paths:
            write_parquet(tree / path, [{"url": path}] * 2, SNAPSHOT_FILE)
        (tree / parts_dir / "_SUCCESS").touch()
        landed_df = land_snapshot_tree(spark, str(tree), zones)
    assert list(dict(rows_of(landed_df, "row_id", "url")).values()) == [
        path for path in sum(batches, []) for _ in range(2)
    ]


def test_preserves_all_fields_across_snake_case_and_camel_case_snapshots(
    spark, tree, zones
):
    listings_by_day = {
        "01": {"property_code": "a", "num_photos": 1},
        "02": {"propertyCode": "b", "numPhotos": 2},
    }
    for day, listing in listings_by_day.items():
        (tree / f"2023_01_{day}_homesfeed").mkdir(parents=True)
        pq.write_table(
            pa.Table.from_pylist([listing]), tree / f"2023_01_{day}_homesfeed/a.parquet"
        )
    assert rows_of(
        land_snapshot_tree(spark, str(tree), zones), "property_code", "num_photos"
    ) == [("a", 1), ("b", 2)]


def test_incremental_refresh_scans_only_new_data_without_missing_files(
    spark, tree, zones, awkward_data
):
    def land_and_refresh(path, property_code):
        write_parquet(
            tree / path,
            [make_sighting(None, property_code, "", neighborhood="Ribera")],
            SNAPSHOT_FILE,
        )
        land_snapshot_tree(spark, str(tree), zones)
        with settings(
            spark, {"spark.sql.maxMetadataStringLength": "1000"}
        ), recording_plans(spark) as plans:
            refreshed_df = refresh_kpi_table(
                spark, zones.persistent.path, zones, since=date(2999, 1, 1)
            )
        return rows_of(
            refreshed_df.filter("change = 'added'"), "_id"
        ), find_scans_with_columns(plans, "folder", "row_id")

    inputs = Inputs(spark, awkward_data)
    lookup_df = spark.sql("SELECT 'N1' AS _id, 'ribera' AS neighborhood_name")
    documents = {
        name: inputs.read(name) for name in ("income_docs", "building_age_docs")
    }
    zones.persistent.store_all({**documents, "income_lookup_neighborhood": lookup_df})
    land_and_refresh("2023_01_01_homesfeed/a.parquet", "old")
    for part in ("new", "late"):
        added_ids, scans = land_and_refresh(
            f"2023_01_02_homesfeed/a.parquet/{part}", part
        )
        discovery_scans, batch_scans = (
            [scan for scan in scans if ("price#" in scan) == is_wide]
            for is_wide in (False, True)
        )
        assert added_ids == [(part,)] and discovery_scans and batch_scans
        assert not any("table_part=0000000001" in scan for scan in discovery_scans)
        assert all(
            re.search(r"PartitionFilters: .*snapshot_date#\d+ = 2023-01-02", scan)
            for scan in batch_scans
        )


def test_missing_landing_directory_raises(spark, tree, zones):
    with pytest.raises(FileNotFoundError):
        land_snapshot_tree(spark, str(tree), zones)


def test_export_writes_bounded_utf8_json_documents_and_overwrites_previous_export(
    spark, tmp_path, zones
):
    rows = [
        make_sighting(row_id, "a", "2023_01_01", neighborhood="Gràcia 🏠")
        for row_id in range(7)
    ]
    files = [{"folder": "2023_01_02_homesfeed", "file_name": "without_rows.parquet"}]
    data_dir = write_tables(tmp_path / "data", listing_rows=rows, snapshot_files=files)
    for _ in range(2):
        export_snapshot_documents(spark, data_dir, zones, per_document=2)

    (folder,) = zones.persistent.table(SNAPSHOT_DOCUMENTS).folders()
    text = "".join(
        gzip.decompress(file.read_bytes()).decode("utf-8")
        for file in Path(folder).glob("*.json.gz")
    )
    documents = [json.loads(line) for line in text.splitlines()]
    assert text.count("Gràcia 🏠") == 7
    assert {"_id": "2023_01_02", "value": []} in documents
    assert max(len(document["value"]) for document in documents) == 2
    assert all(
        list(listing) == LISTING_FIELDS
        for document in documents
        for listing in document["value"]
    )


def test_compressed_export_is_smaller_with_same_content(spark, tmp_path, zones):
    rows = [
        make_sighting(row_id, f"code {row_id}", "2023_01_01", price=500.0 + row_id)
        for row_id in range(300)
    ]
    data_dir = write_tables(tmp_path / "data", listing_rows=rows)

    def export_to_bytes(**options):
        totals_df = export_snapshot_documents(
            spark, data_dir, zones, per_document=1, **options
        )
        assert totals_df.collect() == [("2023_01_01", 300, 300, 0, 194_850.0)]
        (folder,) = zones.persistent.table(SNAPSHOT_DOCUMENTS).folders()
        return b"".join(file.read_bytes() for file in Path(folder).glob("part-*"))

    compressed = export_to_bytes()
    uncompressed = export_to_bytes(compression="none")
    assert sorted(gzip.decompress(compressed).splitlines()) == sorted(
        uncompressed.splitlines()
    )
    assert len(compressed) < len(uncompressed) / 5


def test_schema_drift_distinguishes_lossless_from_lossy_differences(spark, tmp_path):
    listings = [
        {"price": "900", "rooms": 2, "url": "u", "parking_space": {"covered": True}},
        {"price": "on request", "rooms": 3},
        None,
    ]
    path = tmp_path / "documents.json"
    path.write_text(json.dumps({"_id": "2023_01_01", "value": listings}))
    drift = {
        field: tuple(rest)
        for field, *rest in listing_schema_drift(spark, str(path)).collect()
    }

    assert drift["url"] == ("string", "string", "same", 1, 0)
    assert drift["rooms"] == ("int", "bigint", "type_differs", 2, 0)
    assert drift["price"] == ("double", "string", "type_differs", 2, 1)
    assert drift["parking_space.covered"] == (None, "boolean", "undeclared", 1, 0)
    assert drift["parking_space.has_parking_space"] == (
        "boolean",
        None,
        "missing",
        0,
        0,
    )
