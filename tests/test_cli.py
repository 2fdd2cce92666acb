import inspect
from datetime import date

import pytest

from rentlake.cli import STREAMS, jobs, main
from rentlake.plans.history import listings_as_of_date, time_on_market
from rentlake.sources.tables import Table
from rentlake.sources.zones import Zones
from tests.support import assert_same_table, list_files_recursively


def test_jobs_command_lists_all_jobs_with_summaries(capsys):
    main(["jobs"])
    lines = [line.split(maxsplit=2) for line in capsys.readouterr().out.splitlines()]
    summaries = {name: summary for command, name, summary in lines if command == "run"}
    assert summaries == {
        name: inspect.getdoc(job).splitlines()[0] for name, job in jobs().items()
    }
    assert {"land_snapshot_tree", "publish_kpi_table", "train_price_model"} < set(
        summaries
    )
    assert [name for command, name, _ in lines if command == "stream"] == list(STREAMS)


@pytest.mark.parametrize(
    ("job", "name", "value"),
    [
        (time_on_market, "max_gap_days", 999),
        (listings_as_of_date, "day", date(2023, 3, 1)),
    ],
)
def test_run_passes_job_parameters_and_writes_output(
    spark, awkward_data, tmp_path, job, name, value
):
    main(
        [
            "run",
            job.__name__,
            awkward_data,
            "--set",
            f"{name}={value}",
            "--output",
            f"{tmp_path}/result",
        ]
    )
    output_df = spark.read.parquet(f"{tmp_path}/result")
    assert_same_table(
        output_df.toArrow(), job(spark, awkward_data, **{name: value}).toArrow()
    )
    assert output_df.count() not in (0, job(spark, awkward_data).count())


def test_run_writes_tables_to_configured_zones(spark, awkward_data, tmp_path, capsys):
    main(["run", "merge_district_lookup", awkward_data, "--zones", str(tmp_path)])
    assert "district_reconciled" in capsys.readouterr().out
    assert (
        Zones.under(spark, str(tmp_path)).formatted.read("district_lookup").count() == 5
    )


@pytest.mark.usefixtures("spark")
def test_run_rejects_unknown_job_parameter(awkward_data):
    with pytest.raises(SystemExit, match="takes no colour"):
        main(["run", "time_on_market", awkward_data, "--set", "colour=1"])


@pytest.mark.usefixtures("spark")
def test_named_build_skips_completed_actions(awkward_data, tmp_path):
    command = [
        "build",
        "merge-lookups",
        "--zones",
        str(tmp_path),
        "--persistent",
        awkward_data,
        "--run-name",
        "monday",
    ]
    main(command)
    first_run_files = list_files_recursively(tmp_path)
    main(command)
    assert first_run_files and list_files_recursively(tmp_path) == first_run_files


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("collect_feed", "persistent/collected_feed"),
        ("land_snapshots", "persistent/landed_listings"),
        ("pass_first_sightings", "formatted/distinct_sightings"),
        ("keep_current_listings", "formatted/current_listings"),
        ("keep_daily_counts", "exploitation/daily_counts"),
        ("keep_price_income_kpi", "exploitation/live_price_income"),
        ("score_listings", "exploitation/scored_sightings"),
    ],
)
def test_stream_processes_backlog_and_rerun_is_noop(
    spark, awkward_data, tmp_path, job, table
):
    zone_args = ["--zones", str(tmp_path)]
    if job == "score_listings":
        main(["run", "train_price_model", awkward_data, *zone_args])
    for _ in range(2):
        main(
            [
                "stream",
                job,
                f"{awkward_data}/listing_rows.parquet",
                "--inputs",
                awkward_data,
                *zone_args,
            ]
        )
    sink_table = Table(spark, f"{tmp_path}/{table}")
    assert sink_table.progress() == {"batch": 0} and sink_table.read().count() > 0


def test_table_command_compacts_lists_unused_folders_and_shows_rows(
    spark, tmp_path, capsys
):
    table = (
        Table(spark, str(tmp_path))
        .append(spark.range(70, 71))
        .append(spark.range(71, 72))
    )
    original_folders = table.folders()
    main(["table", "compact", table.path])
    main(["table", "unused", table.path])
    assert capsys.readouterr().out.splitlines() == original_folders
    main(["table", "show", table.path])
    assert {"70|", "71|"} < set(capsys.readouterr().out.split())
