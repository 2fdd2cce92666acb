"""Tests for ingesting the yearly building-age files. The malformed lines are synthetic."""

import json
from pathlib import Path

import pytest

from rentlake.plans.building_ages import (
    REJECTED_LINES,
    extend_building_age_series,
    load_building_files,
    prepare_building_ages,
    prepare_building_files,
)
from tests.support import rows_of, settings, write_tables

HEADER = "\ufeffyear,district_code,district_name,neighborhood_code,neighborhood_name,census_block,age"
FILES = {
    "2018_ages.csv": [
        *(f"1999,1,Centre,7,Ribera,1,{age}" for age in (10, 20)),
        "",
        '2018,,"a, ""b""",07, x ,1, 5 ',
    ],
    "2020_ages.csv": ["2020,1,Centre,7,Ribera,1,n/d"] * 2
    + ["2020,1,Centre,7", "2020,1,Centre,7,Ribera,1,30,extra"],
    "2023_ages.csv": [
        "2023,1,short,7",
        "2023,2,Gràcia,7,la Riberà,1,n/d",
        "2023,3,Other,7,Other,1,1",
    ],
    "draft_ages.csv": ["2018,1,Centre,7,Ribera,1,999"],
}


def write_files(folder, files):
    folder.mkdir()
    for name, lines in files.items():
        (folder / name).write_text("\r\n".join([HEADER, *lines]), "utf-8")
    return str(folder)


def read_stored_documents(zones):
    (folder,) = zones.persistent.table("building_age_docs").folders()
    return sorted(
        line
        for file in Path(folder).glob("*.json")
        for line in file.read_text("utf-8").splitlines()
    )


def test_parses_valid_lines_and_quarantines_malformed_lines(
    spark, tmp_path, zones, caplog
):
    valid_df = load_building_files(spark, write_files(tmp_path / "csv", FILES), zones)
    assert rows_of(valid_df) == [
        (2018, "", 'a, "b"', "07", " x ", 5.0),
        (2018, "1", "Centre", "7", "Ribera", 10.0),
        (2018, "1", "Centre", "7", "Ribera", 20.0),
    ]
    assert rows_of(zones.persistent.read(REJECTED_LINES)) == [
        ("2020_ages.csv", "2020,1,Centre,7", "field_count", 1),
        ("2020_ages.csv", "2020,1,Centre,7,Ribera,1,30,extra", "field_count", 1),
        ("2020_ages.csv", "2020,1,Centre,7,Ribera,1,n/d", "bad_age", 2),
    ]
    assert "'bad_age': 2" in caplog.text


def test_quarantines_lines_with_too_many_fields_and_keeps_record_after_blank_header(
    spark, tmp_path, zones
):
    commas = "," * 30_000
    lines = [
        "",
        "2018,1,a,7,b,1,10",
        commas,
        f'x"{commas}"',
        f'2018,1,"{commas}",7,b,1,20',
    ]
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv/2018.csv").write_text("\n".join(lines))
    line_records = [
        {"file_name": "2018.csv", "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]
    data_dir = write_tables(tmp_path / "data", building_lines=line_records)
    for job, source in (
        (prepare_building_files, f"{tmp_path}/csv"),
        (prepare_building_ages, data_dir),
    ):
        assert rows_of(job(spark, source, zones, years=[2018]), "_id", "mean_age") == [
            ("7", 15.0)
        ]
        rejected = rows_of(zones.persistent.read(REJECTED_LINES), "line", "reason")
        assert rejected == [(line, "field_count") for line in lines[2:4]]


def test_loads_only_requested_years(spark, tmp_path, zones):
    valid_df = load_building_files(
        spark, write_files(tmp_path / "csv", FILES), zones, years=[2023]
    )
    assert rows_of(valid_df, "year", "age") == [(2023, 1.0)]


@pytest.mark.parametrize("fill", [0.0, None])
def test_writes_one_document_per_code_with_all_years_and_first_seen_names(
    spark, tmp_path, zones, fill
):
    prepare_building_files(
        spark,
        write_files(tmp_path / "csv", FILES),
        zones,
        years=[2020, 2018],
        fill=fill,
    )
    names = {"07": ("", "", ""), "7": ("la Riberà", "2", "Gràcia")}
    assert "Gràcia" in read_stored_documents(zones)[1]
    assert [
        tuple(json.loads(line).values()) for line in read_stored_documents(zones)
    ] == [
        (
            code,
            *names[code],
            [{"year": 2018, "mean_age": mean}, {"year": 2020, "mean_age": fill}],
        )
        for code, mean in [("07", 5.0), ("7", 15.0)]
    ]


def test_keeps_first_seen_name_when_file_spans_multiple_partitions(
    spark, tmp_path, zones
):
    lines = [f"2023,1,Centre,7,name {number},1,1" for number in range(300, 0, -1)]
    files = {"2018.csv": FILES["2018_ages.csv"][:1], "2023.csv": lines}
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        series_df = prepare_building_files(
            spark, write_files(tmp_path / "csv", files), zones, years=[2018]
        )
    assert rows_of(series_df, "neigh_name") == [("name 300",)]


def test_extend_series_preserves_names_sorts_years_and_is_idempotent(
    spark, tmp_path, zones
):
    info = [
        {"year": 2018, "mean_age": 1.0},
        {"year": 2016, "mean_age": 2.0},
        {"year": 2016, "mean_age": None},
        None,
    ]
    line_records = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, body in FILES.items()
        for line_no, line in enumerate([HEADER, *body], 1)
    ]
    documents = [{"_id": "7", "neigh_name": "As stored", "info": info}] * 2 + [
        {"_id": "9", "neigh_name": "No series"}
    ]
    data_dir = write_tables(
        tmp_path / "data", building_age_docs=documents, building_lines=line_records
    )

    for _ in range(2):
        extend_building_age_series(spark, data_dir, zones)
        assert rows_of(
            zones.persistent.read("building_age_docs"), "_id", "neigh_name", "info"
        ) == [
            ("07", "", [(2018, 5.0)]),
            ("7", "As stored", [(2016, None), (2018, 15.0)]),
            ("9", "No series", []),
        ]
