"""Streaming tests. Each stream receives edge-case rows in three out-of-order batches and crashes during the second.

After recovery, its stored output must match a single batch run over all rows.
"""

import re
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rentlake.functions.expressions_sql import finite_or_null
from rentlake.inputs import LANDED_LISTINGS, Inputs
from rentlake.inputs_sql import CURRENT_LISTINGS, FEED, OBSERVATIONS, in_city
from rentlake.modeling.training import predict_prices, train_price_model
from rentlake.plans.kpis_sql import KPI_PRICE_INCOME_BY_NEIGHBORHOOD
from rentlake.plans.reconciliation_sql import BEST_NEIGHBORHOOD_MATCH
from rentlake.schemas import LISTING_ROWS, SNAPSHOT_FILES
from rentlake.session import get_shared_dir
from rentlake.sources.zones import Zone
from rentlake.streaming import figures, ingest, scoring
from rentlake.streaming.batches import run_available_now, read_listing_stream
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_table,
    list_files_recursively,
    recording_plans,
    rows_of,
    run_sql,
    find_scans_with_columns,
    make_sighting,
    stopping_at,
    write_parquet,
    write_tables,
)


@pytest.fixture
def inputs(spark, awkward_data):
    return Inputs(spark, awkward_data)


@pytest.fixture
def zone(zones):
    return zones.exploitation


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to the input directory, restarts a job and processes all available data."""

    def write_and_run(job, rows=None):
        input_dir = tmp_path / "inbox"
        if rows is not None:
            write_parquet(
                input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
                rows,
                LISTING_ROWS,
            )
        run_available_now(
            job(read_listing_stream(spark, str(input_dir), files_per_batch=1))
        )

    return write_and_run


def run_with_a_crash(deliver, job, table_name, published=True):
    rows = generate_edge_case_tables()["listing_rows"]
    deliver(job, rows[2::3])
    with stopping_at(table_name, published), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        deliver(job, rows[0::3])
    deliver(job, rows[1::3])


def test_every_row_is_landed_or_quarantined_exactly_once(
    deliver, inputs, zone, awkward_data
):
    read_files = partial(inputs.read, "snapshot_files")
    run_with_a_crash(
        deliver,
        lambda stream: ingest.land_snapshots(stream, read_files, zone),
        ingest.QUARANTINE,
        False,
    )
    validation_sql = f"""(
        SELECT row_id, date AS snapshot_date,
               CASE WHEN NOT alone THEN 'bad_file' WHEN date IS NULL THEN 'bad_date' END AS reason
        FROM (
            SELECT *, [file_name] = ARRAY(
                SELECT file_name FROM snapshot_files WHERE folder = feed.folder AND file_name LIKE '%.parquet'
            ) AS alone
            FROM {FEED} feed
        )
    )"""
    landed = run_sql(
        f"SELECT row_id, snapshot_date FROM {validation_sql} WHERE reason IS NULL",
        awkward_data,
    )
    quarantined = run_sql(
        f"FROM {validation_sql} WHERE reason IS NOT NULL", awkward_data
    )
    assert_same_table(
        zone.read(LANDED_LISTINGS).select(*landed.column_names).toArrow(), landed
    )
    assert_same_table(
        zone.read(ingest.QUARANTINE).select(*quarantined.column_names).toArrow(),
        quarantined,
    )


def test_stream_lands_snapshots_listed_after_start_and_cleans_up_temp_files(
    spark, tmp_path, zone
):
    input_dir = tmp_path / "inbox"
    read_files = partial(Zone(spark, str(tmp_path)).read, "snapshot_files")
    input_dir.mkdir()
    temp_files_before = list_files_recursively(get_shared_dir(spark))
    query = ingest.land_snapshots(
        read_listing_stream(spark, str(input_dir)), read_files, zone
    ).start()
    try:
        for row in (
            make_sighting(1, "a", "2023_01_01"),
            make_sighting(2, "a", "2023_01_02"),
        ):
            write_parquet(
                tmp_path / "snapshot_files.parquet" / row["folder"],
                [row],
                SNAPSHOT_FILES,
            )
            write_parquet(tmp_path / "draft", [row], LISTING_ROWS)
            (tmp_path / "draft").rename(input_dir / row["folder"])
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(zone.read(LANDED_LISTINGS), "row_id") == [(1,), (2,)]
    assert list_files_recursively(get_shared_dir(spark)) == temp_files_before


def test_landing_scans_batch_twice_and_splits_large_day(
    spark, tmp_path, zone, monkeypatch
):
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 4)
    days = (
        ["2023_01_01"] * 600
        + ["2023_01_02"] * 3000
        + ["2023_01_03"] * 400
        + ["not_a_date"] * 500
    )
    rows = [make_sighting(row_id, "a", day) for row_id, day in enumerate(days)]
    write_parquet(tmp_path / "inbox" / "rows.parquet", rows, LISTING_ROWS)
    write_parquet(tmp_path / "snapshot_files.parquet", rows[::100], SNAPSHOT_FILES)
    read_files = partial(Zone(spark, str(tmp_path)).read, "snapshot_files")
    writer = ingest.land_snapshots(
        read_listing_stream(spark, str(tmp_path / "inbox")), read_files, zone
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()

    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * len(
        rows
    )
    by_task = (
        zone.read(LANDED_LISTINGS)
        .select(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1))
        .groupBy(1)
    )
    assert [900 < size < 1100 for _, size in by_task.count().collect()] == [True] * 4


@pytest.mark.parametrize("published", [False, True])
def test_edge_case_and_empty_batches_land_exactly_once_after_landing_crash(
    spark, tmp_path, deliver, zone, published
):
    old_date = make_sighting(1, "a", "0001_01_01")
    null_id = make_sighting(None, None, "2023_01_01")
    bad_date = make_sighting(2, "b", "not_a_date")
    no_file = make_sighting(3, "c", "2023_01_01", folder=None, file_name=None)
    write_parquet(
        tmp_path / "snapshot_files.parquet",
        [old_date, null_id, bad_date],
        SNAPSHOT_FILES,
    )
    read_files = partial(Zone(spark, str(tmp_path)).read, "snapshot_files")
    job = partial(ingest.land_snapshots, snapshot_files=read_files, zone=zone)
    deliver(job, [])
    with stopping_at(LANDED_LISTINGS, published), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        deliver(job, [old_date, old_date, null_id, bad_date])
    deliver(job, [no_file])

    landed = zone.read(LANDED_LISTINGS).selectExpr("row_id", "string(snapshot_date)")
    assert rows_of(landed) == [
        (None, "2023-01-01"),
        (1, "0001-01-01"),
        (1, "0001-01-01"),
    ]
    assert rows_of(zone.read(ingest.QUARANTINE), "row_id", "reason") == [
        (2, "bad_date"),
        (3, "bad_file"),
    ]


def test_batch_pushes_down_date_and_property_filters_to_stored_tables(
    spark, deliver, inputs, zone
):
    def get_second_batch_scans(job, *columns):
        deliver(job, [make_sighting(1, "a", "2023_01_05")])
        with recording_plans(spark) as plans:
            deliver(
                job,
                [
                    make_sighting(2, "b", "2023_01_01"),
                    make_sighting(3, "c", "2023_01_09"),
                ],
            )
        return [
            scan
            for scan in find_scans_with_columns(plans, *columns)
            if "inbox" not in scan
        ]

    (sightings_scan,) = set(
        get_second_batch_scans(
            partial(ingest.pass_first_sightings, zone=zone), "property_code", "date"
        )
    )
    assert re.search(
        r"PartitionFilters: .*date#\d+ IN \((2023-01-0[19],?){2}\)", sightings_scan
    )
    contribution_scans = get_second_batch_scans(
        partial(figures.keep_price_income_kpi, inputs=inputs, zone=zone),
        "property_code",
        "row_id",
    )
    assert contribution_scans and all(
        "In(property_code, [b,c])" in scan for scan in contribution_scans
    )


@pytest.mark.parametrize("published", [False, True])
def test_deduplication_keeps_one_source_row_per_property_and_day(
    deliver, zone, awkward_data, published
):
    run_with_a_crash(
        deliver,
        partial(ingest.pass_first_sightings, zone=zone),
        ingest.DISTINCT_SIGHTINGS,
        published,
    )
    deduplicated = (
        zone.read(ingest.DISTINCT_SIGHTINGS)
        .select("property_code", "date", "row_id", "price")
        .toArrow()
    )
    all_sightings = run_sql(
        f"SELECT property_code, date, row_id, price FROM {OBSERVATIONS}", awkward_data
    )
    assert_same_table(
        deduplicated.select([0, 1]),
        all_sightings.group_by(["property_code", "date"]).aggregate([]),
    )
    assert_same_table(
        deduplicated,
        all_sightings.join(
            deduplicated.select(["row_id"]), "row_id", join_type="left semi"
        ),
    )


def test_stream_handles_very_old_dates_and_batches_without_valid_dates(deliver, zone):
    for row_id, day in enumerate(["0001_01_01", "0001_01_01", "not_a_date"]):
        deliver(
            partial(ingest.pass_first_sightings, zone=zone),
            [make_sighting(row_id, "a", day)],
        )
    assert rows_of(zone.read(ingest.DISTINCT_SIGHTINGS), "row_id") == [(0,)]


def test_current_listings_count_each_sighting_once(deliver, zone, awkward_data):
    run_with_a_crash(
        deliver,
        lambda stream: ingest.keep_current_listings(stream, zone),
        ingest.CURRENT_LISTINGS,
    )
    totals_sql = f"(SELECT property_code, min(date) AS first_seen, count(*) AS sightings FROM {OBSERVATIONS} GROUP BY ALL)"
    columns = (
        "property_code AS _id, row_id, date, price, neighborhood, first_seen, sightings"
    )
    expected = run_sql(
        f"SELECT {columns} FROM {CURRENT_LISTINGS} JOIN {totals_sql} USING (property_code)",
        awkward_data,
    )
    assert_same_table(
        zone.read(ingest.CURRENT_LISTINGS).select(*expected.column_names).toArrow(),
        expected,
    )


def test_replayed_batch_is_not_counted_twice(deliver, inputs, zone, awkward_data):
    job = partial(
        figures.keep_daily_counts, neighborhoods=inputs.neighborhoods, zone=zone
    )
    run_with_a_crash(deliver, job, figures.DAILY_COUNTS)
    counts_sql = f"""
        SELECT id AS neighborhood_id, date, count(*) AS sightings, avg({finite_or_null('price')}) AS mean_price
        FROM {FEED} LEFT JOIN {BEST_NEIGHBORHOOD_MATCH} ON spelling = neighborhood
        WHERE municipality = 'Barcelona' AND date IS NOT NULL
        GROUP BY ALL
    """
    expected = run_sql(counts_sql, awkward_data)
    assert_same_table(
        zone.read(figures.DAILY_COUNTS).select(*expected.column_names).toArrow(),
        expected,
    )


@pytest.mark.parametrize(
    "last_written", [figures.LIVE_PRICE_INCOME, figures.PROPERTY_CONTRIBUTIONS]
)
def test_streaming_kpi_matches_batch_kpi(
    deliver, inputs, zone, awkward_data, last_written
):
    run_with_a_crash(
        deliver,
        lambda stream: figures.keep_price_income_kpi(stream, inputs, zone),
        last_written,
    )
    expected = run_sql(KPI_PRICE_INCOME_BY_NEIGHBORHOOD, awkward_data)
    assert_same_table(
        zone.read(figures.LIVE_PRICE_INCOME).select(*expected.column_names).toArrow(),
        expected,
    )


def test_contributions_can_be_compacted_while_batch_is_partially_applied(
    deliver, inputs, zone, awkward_data
):
    job = partial(figures.keep_price_income_kpi, inputs=inputs, zone=zone)
    rows = generate_edge_case_tables()["listing_rows"]
    deliver(job, rows[::2])
    with stopping_at(figures.LIVE_PRICE_INCOME), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        deliver(job, rows[1::2])
    zone.table(figures.PROPERTY_CONTRIBUTIONS).compact()
    deliver(job)
    expected = run_sql(KPI_PRICE_INCOME_BY_NEIGHBORHOOD, awkward_data)
    assert_same_table(
        zone.read(figures.LIVE_PRICE_INCOME).select(*expected.column_names).toArrow(),
        expected,
    )


def test_retracted_contribution_is_fully_removed_from_kpi(
    spark, tmp_path, deliver, zone
):
    lookup = [
        {"_id": name, "neighborhood_name": name} for name in ("ribera", "vallcarca")
    ]
    inputs = Inputs(
        spark, write_tables(tmp_path / "data", income_lookup_neighborhood=lookup)
    )

    def run_batch_and_read_kpi(*rows):
        deliver(
            lambda stream: figures.keep_price_income_kpi(stream, inputs, zone),
            list(rows),
        )
        return rows_of(
            zone.read(figures.LIVE_PRICE_INCOME),
            "neighborhood_id",
            "listings",
            "mean_price",
        )

    assert run_batch_and_read_kpi(
        make_sighting(1, "stays", "2023_01_01", neighborhood="Ribera", price=900.5),
        make_sighting(2, "absurd", "2023_01_01", neighborhood="Ribera", price=1e30),
        make_sighting(3, "leaves", "2023_01_01", neighborhood="Vallcarca", price=700.0),
    ) == [("ribera", 2, 5e29), ("vallcarca", 1, 700.0)]
    assert run_batch_and_read_kpi(
        make_sighting(4, "stays", "2022_12_31", neighborhood="Vallcarca", price=1.0),
        make_sighting(5, "absurd", "2023_01_02", neighborhood="Nowhere known"),
        make_sighting(
            6, "leaves", "2023_01_02", neighborhood="Vallcarca", municipality="Girona"
        ),
    ) == [("ribera", 1, 900.5)]


def test_streaming_predictions_match_batch_predictions(
    spark, deliver, inputs, zones, zone, awkward_data
):
    train_price_model(spark, awkward_data, zones)
    run_with_a_crash(
        deliver,
        lambda stream: scoring.score_listings(stream, inputs, zone),
        scoring.SCORED_SIGHTINGS,
    )
    scored = zone.read(scoring.SCORED_SIGHTINGS)

    expected = run_sql(
        f"SELECT row_id, neighborhood_id, price FROM {in_city('listing_rows')}",
        awkward_data,
    )
    assert_same_table(scored.select(*expected.column_names).toArrow(), expected)
    current = scored.join(inputs.current_listings(), "row_id", "left_semi").drop(
        "row_id"
    )
    assert_same_table(
        current.toArrow(), predict_prices(spark, awkward_data, zones).toArrow()
    )
