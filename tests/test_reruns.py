"""Tests for job outputs, idempotent reruns and recovery from interrupted runs."""

from dataclasses import replace
from datetime import date, datetime
from functools import partial

import pytest

from rentlake.inputs import Inputs
from rentlake.modeling.training import predict_prices, train_price_model
from rentlake.plans import (
    builds,
    documents,
    exploitation,
    kpis,
    landing,
    listings,
    lookups,
    reconciliation,
)
from rentlake.plans.builds_sql import RUN_FORMATTING_ACTIONS
from rentlake.plans.exploitation import KPI_TABLE, MODEL_TABLE
from rentlake.plans.exploitation_sql import BUILD_MODEL_TABLE, PUBLISH_KPI_TABLE
from rentlake.plans.withdrawal import (
    HISTORY,
    TAKEN_SIGHTINGS,
    WITHDRAWN,
    withdraw_snapshot_folders,
)
from rentlake.schemas import LISTING, LISTING_FIELDS
from rentlake.sources.zones import Zone
from tests.support import (
    Stopped,
    assert_same_table,
    list_files_recursively,
    rows_of,
    run_sql,
    make_sighting,
    stopping_at,
    write_tables,
)

OTHER_LISTING_FIELDS = set(LISTING_FIELDS) - {"property_code"}


@pytest.mark.parametrize(
    ("job", "zone", "table", "columns"),
    [
        (
            lookups.merge_district_lookup,
            "formatted",
            "district_lookup",
            {"neighborhood_id"},
        ),
        (
            lookups.merge_neighborhood_lookup,
            "formatted",
            "neighborhood_lookup",
            {"ne_n"},
        ),
        (
            documents.fix_listing_types,
            "formatted",
            "listing_documents",
            {"doc_no", "value"},
        ),
        (documents.fix_income_types, "formatted", "income", {"info"}),
        (
            documents.drop_duplicate_documents,
            "persistent",
            "building_age_docs",
            {"info"},
        ),
        (
            documents.clean_listing_documents,
            "formatted",
            "listings_cleaned",
            OTHER_LISTING_FIELDS,
        ),
        (
            listings.upsert_listings_by_key,
            "formatted",
            "listings_by_property",
            OTHER_LISTING_FIELDS,
        ),
        (
            listings.append_unseen_listings,
            "persistent",
            "listing_history",
            set(LISTING_FIELDS),
        ),
        (
            reconciliation.reconcile_income,
            "formatted",
            "income_reconciled",
            {"source_id", "info"},
        ),
        (
            reconciliation.reconcile_listings,
            "formatted",
            "listings_reconciled",
            OTHER_LISTING_FIELDS,
        ),
        (exploitation.build_model_table, "exploitation", MODEL_TABLE, {"rfd"}),
        (exploitation.refresh_kpi_table, "exploitation", KPI_TABLE, {"rfd"}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_is_idempotent(spark, awkward_data, zones, job, zone, table, columns):
    def run_job():
        job(spark, awkward_data, zones)
        return getattr(zones, zone).read(table).toArrow()

    first_result = run_job()
    assert first_result.num_rows > 0 and columns <= set(first_result.column_names)
    assert_same_table(run_job(), first_result)


def test_property_no_longer_in_city_is_removed_from_model_table_and_predictions(
    spark, tmp_path, zones
):
    write_inputs = partial(
        write_tables,
        income_lookup_neighborhood=[{"_id": "N1", "neighborhood_name": "ribera"}],
    )
    rows = [
        make_sighting(row_id, code, "2023_01_01", neighborhood="Ribera")
        for row_id, code in enumerate("ab")
    ]
    before_dir = write_inputs(tmp_path / "before", listing_rows=rows)
    after_dir = write_inputs(
        tmp_path / "after",
        listing_rows=[
            *rows,
            make_sighting(2, "b", "2023_01_02", municipality="Girona"),
        ],
    )
    train_price_model(spark, before_dir, zones)
    for job in (exploitation.build_model_table, predict_prices):
        assert [
            rows_of(job(spark, data_dir, zones), "_id")
            for data_dir in (before_dir, after_dir)
        ] == [[("a",), ("b",)], [("a",)]]


def test_lookup_union_rejects_column_count_mismatch(spark, tmp_path):
    for name, columns in {"income": "abcd", "rent": "abcde"}.items():
        spark.range(1).selectExpr(
            *(f"'x' AS {column}" for column in columns)
        ).write.parquet(f"{tmp_path}/{name}_lookup_neighborhood.parquet")
    with pytest.raises(ValueError, match="5 columns under 4"):
        lookups.stack_lookups_by_position(spark, str(tmp_path))


def test_typed_listings_match_declared_schema(spark, awkward_data, zones):
    documents.fix_listing_types(spark, awkward_data, zones)
    documents.clean_listing_documents(spark, awkward_data, zones)
    nested_df = zones.formatted.read("listing_documents")
    cleaned_df = zones.formatted.read("listings_cleaned")
    assert nested_df.schema["value"].dataType.elementType == LISTING
    assert nested_df.count() == Inputs(spark, awkward_data).archive().count()
    assert cleaned_df.columns.index("_id") == 0 and cleaned_df.columns.count("_id") == 1
    assert all(
        cleaned_df.schema[name] == LISTING[name] for name in OTHER_LISTING_FIELDS
    )


def test_type_casting_keeps_undeclared_columns_and_trims_column_names(
    spark, tmp_path, zones
):
    source_df = spark.sql(
        "SELECT 1L AS _id, 'Ribera' AS `neigh_name `, 'census' AS origin"
    )
    source_df.write.parquet(f"{tmp_path}/income_docs.parquet")
    documents.fix_income_types(spark, str(tmp_path), zones)
    assert rows_of(zones.formatted.read("income"), "_id", "neigh_name", "origin") == [
        (1, "Ribera", "census")
    ]


def test_formatting_actions_run_individually_and_can_be_rerun(
    spark, awkward_data, zones
):
    for action in builds.FORMATTING_ACTIONS:
        builds.run_formatting_actions(spark, awkward_data, zones, [action])
    table_sizes_df = builds.run_formatting_actions(spark, awkward_data, zones)
    assert_same_table(
        table_sizes_df.toArrow(), run_sql(RUN_FORMATTING_ACTIONS, awkward_data)
    )


def test_exported_documents_and_landed_rows_produce_same_cleaned_listings(
    spark, awkward_data, zones
):
    def read_cleaned_listings():
        return (
            zones.formatted.read("listings_cleaned")
            .select("_id", "date", *OTHER_LISTING_FIELDS)
            .toArrow()
        )

    builds.rebuild_all_zones(spark, awkward_data, zones)
    expected = read_cleaned_listings()
    landing.export_snapshot_documents(spark, awkward_data, zones, per_document=7)
    builds.ZoneBuild(zones, landing.SNAPSHOT_DOCUMENTS).run(
        "fix-types", "drop-duplicates"
    )
    assert "doc_no" in zones.formatted.read("listings_cleaned").columns
    assert_same_table(read_cleaned_listings(), expected)


def test_build_kpis_match_standalone_jobs_on_landed_rows(spark, awkward_data, zones):
    builds.rebuild_all_zones(spark, awkward_data, zones)
    table_names = builds.ZoneBuild(zones).run("summarize")
    assert len(table_names) == 5
    for name in table_names:
        actual = zones.exploitation.read(name).toArrow()
        assert actual.num_rows > 0
        assert_same_table(
            actual, getattr(kpis, name)(spark, zones.persistent.path).toArrow(), name
        )


def test_unknown_action_raises_before_any_write(spark, awkward_data, zones):
    with pytest.raises(ValueError, match="Unknown action 'polish'"):
        builds.ZoneBuild(replace(zones, persistent=Zone(spark, awkward_data))).run(
            "merge-lookups", "polish"
        )
    assert list_files_recursively(zones.formatted.path) == []


def test_action_raises_when_upstream_tables_are_missing(spark, awkward_data, zones):
    with pytest.raises(FileNotFoundError):
        builds.run_formatting_actions(spark, awkward_data, zones, ["reconcile"])


def test_build_resumes_from_interrupted_action_and_is_noop_once_complete(
    spark, awkward_data, zones
):
    with stopping_at("listings_reconciled"), pytest.raises(Stopped):
        builds.publish_from_feed(spark, awkward_data, zones)
    uncommitted_table, cleaned_table = (
        zones.formatted.table(name)
        for name in ("listings_reconciled", "listings_cleaned")
    )
    assert (
        list_files_recursively(uncommitted_table.path)
        and not uncommitted_table.exists()
    )
    committed_files = list_files_recursively(cleaned_table.path)

    published_df = builds.publish_from_feed(spark, awkward_data, zones)
    assert list_files_recursively(cleaned_table.path) == committed_files
    assert_same_table(published_df.toArrow(), run_sql(PUBLISH_KPI_TABLE, awkward_data))
    assert_same_table(
        zones.exploitation.read(MODEL_TABLE).toArrow(),
        run_sql(BUILD_MODEL_TABLE, awkward_data),
    )

    files_before_rerun = list_files_recursively(
        zones.formatted.path
    ), list_files_recursively(zones.exploitation.path)
    builds.publish_from_feed(spark, awkward_data, zones)
    assert (
        list_files_recursively(zones.formatted.path),
        list_files_recursively(zones.exploitation.path),
    ) == files_before_rerun


def test_rebuild_fails_fast_and_publishes_nothing(spark, awkward_data, zones):
    with stopping_at("building_age_docs"), pytest.raises(Stopped):
        builds.rebuild_all_zones(spark, awkward_data, zones)
    assert (
        list_files_recursively(zones.formatted.path)
        == list_files_recursively(zones.exploitation.path)
        == []
    )


def test_refresh_reports_change_type_per_property(spark, tmp_path, zones):
    initial_day = "2023_02_10"
    late_day = "2023_02_01"
    new_day = "2023_03_05"
    history = [
        ("kept", initial_day),
        ("kept", late_day),
        ("updated", initial_day),
        ("updated", new_day),
        ("added", late_day),
        ("removed", initial_day),
    ]
    rows = [
        make_sighting(row_id, code, day, neighborhood="Ribera")
        for row_id, (code, day) in enumerate(history)
    ]
    rows += [
        make_sighting(7, "removed", new_day, municipality="Girona"),
        make_sighting(8, "left", initial_day, municipality="Girona"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        listing_rows=[*rows, make_sighting(9, "left", late_day, neighborhood="Ribera")],
        snapshot_files=[
            make_sighting(0, None, initial_day, arrived_at=datetime(2023, 2, 10))
        ],
        income_lookup_neighborhood=[{"_id": "N1", "neighborhood_name": "ribera"}],
    )
    assert rows_of(
        exploitation.refresh_kpi_table(spark, data_dir, zones), "_id", "change", "date"
    ) == [
        ("added", "added", date(2023, 2, 1)),
        ("kept", "kept", date(2023, 2, 10)),
        ("removed", "removed", None),
        ("updated", "updated", date(2023, 3, 5)),
    ]


def test_withdrawing_folders_rolls_back_their_rows(spark, tmp_path, zones, caplog):
    history = [
        ("back", 1),
        ("back", 2),
        ("back", 3),
        ("gone", 2),
        ("untouched", 2),
        ("untouched", 4),
    ]
    rows = [
        make_sighting(row_id, code, f"2023_01_0{day}", neighborhood="Ribera")
        for row_id, (code, day) in enumerate(history)
    ]
    lookup = [{"_id": "N1", "neighborhood_name": "ribera"}]
    data_dir = write_tables(
        tmp_path / "data", listing_rows=rows, income_lookup_neighborhood=lookup
    )

    def withdraw(day):
        affected_df = withdraw_snapshot_folders(
            spark, data_dir, zones, [f"2023_01_0{day}_homesfeed"]
        )
        return rows_of(
            affected_df, "_id", "withdrawn_row_id", "row_id", "neighborhood_id"
        )

    with stopping_at(HISTORY, published=True), pytest.raises(Stopped):
        withdraw(2)
    assert (
        withdraw(2) == [("gone", 3, None, None)]
        and "'2023_01_02_homesfeed': 3" in caplog.text
    )
    with stopping_at(TAKEN_SIGHTINGS), pytest.raises(Stopped):
        withdraw(3)
    assert [withdraw(3), withdraw(3)] == [[("back", 2, 0, "N1")], []]
    assert rows_of(zones.persistent.read(HISTORY), "row_id") == [(0,), (5,)]
    assert rows_of(zones.persistent.read(WITHDRAWN), "row_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    published_rows = rows_of(zones.exploitation.read(KPI_TABLE), "_id", "date")
    assert published_rows == [
        ("back", date(2023, 1, 1)),
        ("untouched", date(2023, 1, 4)),
    ]


def test_out_of_order_merges_with_retry_after_partial_write_match_full_build(
    spark, awkward_data, zones
):
    inputs = Inputs(spark, awkward_data)
    first_df, second_df, third_df = (
        inputs.sightings().filter(f"pmod(hash(row_id), 3) = {bucket}")
        for bucket in range(3)
    )
    exploitation.merge_into_kpi_table(first_df, inputs, zones)
    with stopping_at("latest_sightings"), pytest.raises(Stopped):
        exploitation.merge_into_kpi_table(second_df, inputs, zones)
    for batch_df in (second_df, third_df):
        exploitation.merge_into_kpi_table(batch_df, inputs, zones)
    assert_same_table(
        zones.exploitation.read(KPI_TABLE).toArrow(),
        run_sql(PUBLISH_KPI_TABLE, awkward_data),
    )
