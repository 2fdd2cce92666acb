"""Tests for market and monitoring reports, using datasets small enough to verify by hand."""

from datetime import date

import pytest

from rentlake.modeling.preparation import feature_drift
from rentlake.plans.history import listing_survival
from rentlake.plans.market import like_for_like_rent_changes
from rentlake.plans.quality import feed_completeness_by_day, implausible_rents
from tests.support import rows_of, make_sighting, write_tables


@pytest.fixture
def feed_of(tmp_path):
    """Return a factory that writes input tables with one neighbourhood and one sighting per (code, day, fields)."""

    def write_feed(*sightings):
        rows = [
            make_sighting(row_id, code, day, neighborhood="Ribera", **fields)
            for row_id, (code, day, fields) in enumerate(sightings)
        ]
        lookup = [{"_id": "N1", "neighborhood_name": "ribera"}]
        return write_tables(
            tmp_path, listing_rows=rows, income_lookup_neighborhood=lookup
        )

    return write_feed


def test_like_for_like_rents_exclude_listings_absent_in_previous_month(spark, feed_of):
    data_dir = feed_of(
        ("doubled", "2023_01_10", {"price": 500.0}),
        ("doubled", "2023_02_01", {"price": 7.0}),
        ("doubled", "2023_02_10", {"price": 1000.0}),
        ("halved", "2023_01_10", {"price": 800.0}),
        ("halved", "2023_02_10", {"price": 400.0}),
        ("newcomer", "2023_02_10", {"price": 9000.0}),
        ("returned", "2022_12_10", {"price": 100.0}),
        ("returned", "2023_02_10", {"price": 900.0}),
    )
    assert rows_of(like_for_like_rent_changes(spark, data_dir)) == [
        ("N1", date(2023, 2, 1), 2, 1, 1, pytest.approx(1))
    ]


def test_survival_curve_treats_active_listings_as_right_censored(spark, feed_of):
    days_by_code = {
        "one day": ["01_01"],
        "five days": ["01_01", "01_05"],
        "open": ["03_01", "03_03"],
        "new": ["03_03"],
    }
    data_dir = feed_of(
        *(
            (code, f"2023_{day}", {})
            for code, days in days_by_code.items()
            for day in days
        )
    )
    curve = rows_of(
        listing_survival(spark, data_dir),
        "days_listed",
        "at_risk",
        "ended",
        "still_listed",
    )
    assert curve == [(1, 4, 1, 0.75), (3, 2, 0, 0.75), (5, 1, 1, 0.0)]


def test_field_completeness_is_compared_with_trailing_week(spark, feed_of):
    data_dir = feed_of(
        ("a", "2023_01_01", {"rooms": 2}),
        ("b", "2023_01_01", {}),
        ("a", "2023_01_08", {}),
        ("a", "2023_01_16", {"rooms": 2}),
        ("a", "2023_02_30", {"rooms": 2}),
    )
    completeness = rows_of(
        feed_completeness_by_day(spark, data_dir).filter("field = 'rooms'"),
        "date",
        "share",
        "usual_share",
    )
    assert completeness == [
        (date(2023, 1, 1), 0.5, None),
        (date(2023, 1, 8), 0.0, 0.5),
        (date(2023, 1, 16), 1.0, None),
    ]


def test_rent_outliers_do_not_cause_normal_rents_to_be_flagged(spark, feed_of):
    prices = {
        "placeholder": 0.0,
        "cheap": 500.0,
        "usual": 1000.0,
        "dear": 2000.0,
        "sale": 350_000.0,
        "unknown": None,
    }
    data_dir = feed_of(
        *(
            (code, "2023_01_01", {"price": price, "size": 50.0})
            for code, price in prices.items()
        )
    )
    assert rows_of(implausible_rents(spark, data_dir), "_id", "median_rent_m2") == [
        ("placeholder", 20.0),
        ("sale", 20.0),
    ]


def test_feature_drift_is_measured_in_baseline_standard_deviations(spark, feed_of):
    data_dir = feed_of(
        ("a", "2023_01_01", {"size": 40.0, "rooms": 2, "has_lift": True}),
        ("b", "2023_01_31", {"size": 60.0, "rooms": 2, "has_lift": False}),
        ("c", "2023_02_01", {"size": 80.0, "rooms": 3, "has_lift": False}),
    )
    shifts = dict(rows_of(feature_drift(spark, data_dir), "feature", "shift"))
    assert [shifts[name] for name in ("size", "has_lift", "rooms", "price")] == [
        3.0,
        -1.0,
        None,
        None,
    ]
