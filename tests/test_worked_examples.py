"""Tests for history, summary and lookup reports, using examples small enough to verify by hand."""

from datetime import date

import pytest

from rentlake.modeling.features import BOOLEAN_FEATURES
from rentlake.modeling.preparation import model_row_attrition
from rentlake.plans import builds, curation, history, kpis, market, reconciliation
from tests.support import rows_of, make_sighting, write_tables

PLACES = {
    "income_lookup_neighborhood": [
        {"_id": "N1", "neighborhood_name": "ribera"},
        {"_id": "N2", "neighborhood_name": "raval"},
        {"_id": "N3", "neighborhood_name": "vallcarca"},
    ],
    "rent_lookup_neighborhood": [
        {"_id": "N1", "ne_n": "ribera"},
        {"_id": "N8", "ne_n": "raval"},
        {"_id": "N9", "ne_n": "poblenou"},
    ],
    "income_lookup_district": [
        {"_id": "D1", "neighborhood_id": ["N1"]},
        {"_id": "D2", "neighborhood_id": ["N3"]},
    ],
    "rent_lookup_district": [
        {"_id": "D1", "di_n": "ciutat vella", "ne_id": ["N2"]},
        {"_id": "D2", "di_n": "gracia", "ne_id": None},
    ],
    "income_docs": [
        {
            "_id": 1,
            "neigh_name": "Ribera",
            "info": [{"year": 2020, "rfd": 80.0}, {"year": 2021, "rfd": 100.0}],
        },
        {"_id": 3, "neigh_name": "Vallcarca", "info": [{"year": 2020, "rfd": 120.0}]},
    ],
    "building_age_docs": [
        {"_id": "1", "neigh_name": "Ribera", "info": [{"year": 2016, "mean_age": 70.0}]}
    ],
}


def january(day):
    return date(2023, 1, day)


@pytest.fixture
def feed_of(tmp_path):
    """Return a function that writes the PLACES tables and one sighting per (code, day of January, fields) tuple.

    The neighborhood defaults to Ribera.
    """

    def write_inputs(*sightings):
        rows = [
            make_sighting(
                row_id,
                code,
                f"2023_01_{day:02}",
                **{"neighborhood": "Ribera", **fields},
            )
            for row_id, (code, day, fields) in enumerate(sightings)
        ]
        return write_tables(tmp_path, listing_rows=rows, **PLACES)

    return write_inputs


def make_single_day_sightings(*listings):
    return [(str(code), 1, fields) for code, fields in enumerate(listings)]


def test_price_history_starts_new_version_on_reverted_price_but_not_on_gap(
    spark, feed_of
):
    asking_prices = [
        (9, 900.0),
        (1, 900.0),
        (2, 1.0),
        (2, 900.0),
        (3, float("nan")),
        (6, 900.0),
        (7, 850.0),
    ]
    data_dir = feed_of(*(("a", day, {"price": price}) for day, price in asking_prices))
    assert rows_of(history.listing_price_history(spark, data_dir)) == [
        ("a", 1, 900.0, None, january(1), january(6), january(7), 3),
        ("a", 2, 850.0, 900.0, january(7), january(7), january(9), 1),
        ("a", 3, 900.0, 850.0, january(9), january(9), None, 1),
    ]


def test_property_missing_from_snapshot_disappears_and_reappears_without_price_change(
    spark, feed_of
):
    asking_prices = [
        ("a", 1, 9.0),
        ("b", 1, 9.0),
        ("a", 2, 8.0),
        ("c", 2, None),
        ("a", 5, 10.0),
        ("b", 5, 1.0),
        ("c", 5, 7.0),
    ]
    data_dir = feed_of(
        *((code, day, {"price": price}) for code, day, price in asking_prices)
    )
    assert rows_of(history.snapshot_day_changes(spark, data_dir)) == [
        (january(1), None, 2, 2, 0, 0, 0),
        (january(2), january(1), 2, 1, 1, 1, 0),
        (january(5), january(2), 3, 1, 0, 0, 1),
    ]


def test_new_listing_is_counted_once_where_first_seen_with_seven_day_rolling_window(
    spark, feed_of
):
    moved_to_city = [("c", 1, {"municipality": "Girona"}), ("c", 8, {})]
    data_dir = feed_of(
        ("a", 7, {"neighborhood": "Raval"}), ("a", 1, {}), ("b", 7, {}), *moved_to_city
    )
    assert rows_of(market.first_seen_listings_per_day(spark, data_dir)) == [
        ("N1", january(1), 1, 1),
        ("N1", january(7), 1, 2),
        ("N1", january(8), 0, 1),
    ]


def test_rent_summary_distinguishes_null_groups_from_rollup_totals(spark, feed_of):
    flat = {"district": "Gracia", "property_type": "flat"}
    data_dir = feed_of(
        *make_single_day_sightings(
            {**flat, "price": 600.0},
            {"district": "Gracia", "price": 1000.0},
            {"price": 200.0},
            flat,
        )
    )
    assert rows_of(kpis.district_rent_summary(spark, data_dir)) == [
        ("city", None, None, 3, 200.0, 600.0, 1000.0),
        ("district", None, None, 1, 200.0, 200.0, 200.0),
        ("district", "D2", None, 2, 600.0, 800.0, 1000.0),
        ("type", None, None, 1, 200.0, 200.0, 200.0),
        ("type", "D2", None, 1, 1000.0, 1000.0, 1000.0),
        ("type", "D2", "flat", 1, 600.0, 600.0, 600.0),
    ]


def test_attrition_attributes_each_row_to_first_failed_step(spark, feed_of):
    counts = {"bathrooms": 1, "num_photos": 9, "rooms": 2, "floor": "3"}
    valid_fields = {
        **dict.fromkeys(BOOLEAN_FEATURES, True),
        **counts,
        "latitude": 41.4,
        "longitude": 2.2,
        "size": 60.0,
        "price": 900.0,
    }
    overrides = [
        {"municipality": None},
        *({"neighborhood": name} for name in ("Nowhere", "Raval", "Vallcarca")),
    ]
    overrides += [{"floor": "bj", "price": None}, {"price": None}, {}]
    data_dir = feed_of(
        (None, 32, {}),
        ("x", 32, {}),
        ("0", 1, valid_fields),
        *make_single_day_sightings(
            *(valid_fields | override for override in overrides)
        ),
    )
    reasons = "no_code no_day superseded other_municipality no_neighborhood no_income no_building_age missing_feature"
    expected = [
        (step, reason, 1)
        for step, reason in enumerate([*reasons.split(), "no_price", "usable"], 1)
    ]
    assert rows_of(model_row_attrition(spark, data_dir)) == expected


def test_conflicts_are_reported_only_for_districts_with_neighborhood_list(
    spark, feed_of
):
    locations = [
        ("Ciutat Vella", "Raval"),
        *[("Ciutat Vella", "Vallcarca")] * 2,
        ("Gracia", "Ribera"),
        (None, "Raval"),
    ]
    data_dir = feed_of(
        *make_single_day_sightings(
            *(
                {"district": district, "neighborhood": name}
                for district, name in locations
            )
        )
    )
    assert rows_of(curation.district_neighborhood_conflicts(spark, data_dir)) == [
        ("D1", "N3", 2, [])
    ]


def test_compare_lookup_sources_classifies_match_changes(spark, feed_of):
    names = ["Ribera", "Rivera", "Raval", "Poblenou", "Vallcarca", None]
    data_dir = feed_of(
        *make_single_day_sightings(*({"neighborhood": name} for name in names))
    )
    assert rows_of(curation.compare_lookup_sources(spark, data_dir)) == [
        (None, None, 1, "unmatched"),
        (None, "N9", 1, "gained"),
        ("N1", "N1", 2, "same"),
        ("N2", "N8", 1, "moved"),
        ("N3", None, 1, "lost"),
    ]


def test_name_becomes_matched_then_ambiguous_as_threshold_increases(spark, feed_of):
    # 'ribal' is two edits from 'raval' and three from 'ribera'.
    data_dir = feed_of(
        *make_single_day_sightings(
            *({"neighborhood": name} for name in ("Vallcarca", "Ribal", "Ribal", None))
        )
    )
    rates = rows_of(
        curation.match_rates_by_threshold(spark, data_dir, 3),
        "threshold",
        "unmatched",
        "single",
        "ambiguous",
    )
    assert rates == [(0, 2, 1, 0), (1, 2, 1, 0), (2, 0, 3, 0), (3, 0, 1, 2)]


def test_unmatched_listing_gets_most_common_neighborhood_in_grid_cell(spark, feed_of):
    same_cell = [
        {"neighborhood": name, "latitude": 41.4, "longitude": 2.2}
        for name in ("?", "Raval", "Raval", "Ribera")
    ]
    data_dir = feed_of(
        *make_single_day_sightings(
            *same_cell, {"neighborhood": "?", "latitude": 41.5, "longitude": 2.2}
        )
    )
    assert rows_of(reconciliation.locate_unmatched_listings(spark, data_dir)) == [
        ("0", "?", "N2", 2, pytest.approx(2 / 3)),
        ("4", "?", None, None, None),
    ]


def test_publish_from_archive_keeps_latest_sighting_per_property_if_in_city(
    spark, tmp_path
):
    def make_listing(code, price, municipality="Barcelona"):
        return {
            "property_code": code,
            "price": price,
            "municipality": municipality,
            "neighborhood": "Ribera",
        }

    later = [
        make_listing("a", "1"),
        make_listing("a", "950"),
        make_listing("b", "5", "Girona"),
    ]
    earlier = [
        make_listing("a", "2"),
        make_listing("b", "3"),
        make_listing("c", "on request"),
    ]
    snapshots = {"2023_01_02": later, "2023_01_01": earlier}
    documents = [
        {"doc_no": doc_no, "_id": day, "value": snapshots[day]}
        for doc_no, day in enumerate(snapshots)
    ]
    published = builds.publish_from_archive(
        spark, write_tables(tmp_path, listing_docs=documents, **PLACES)
    )
    assert rows_of(
        published, "_id", "date", "neighborhood_id", "price", "rfd", "mean_age"
    ) == [
        ("a", january(2), "N1", 950.0, 90.0, 70.0),
        ("c", january(1), "N1", None, 90.0, 70.0),
    ]


def test_comparables_are_nearest_priced_listings_with_same_room_count_across_antimeridian(
    spark, feed_of
):
    # Along the equator, a thousandth of a degree is 111 metres.
    listings = [
        (180, None, 2),
        (-179.999, 10.0, 2),
        (179.999, 30.0, 2),
        (179.995, 99.0, 2),
        (180, 5.0, 3),
        (179, 5.0, 2),
    ]
    rows = (
        {"longitude": float(longitude), "price": price, "rooms": rooms}
        for longitude, price, rooms in listings
    )
    data_dir = feed_of(
        *make_single_day_sightings(
            *({"latitude": 0.0, "size": 2.0, **row} for row in rows)
        )
    )
    assert rows_of(
        market.comparable_rents(spark, data_dir, count=2),
        "_id",
        "comparables",
        "farthest_m",
        "estimate",
    ) == [
        ("0", ["1", "2"], 111, 20.0),
        ("1", ["2", "3"], 667, 64.5),
        ("2", ["1", "3"], 445, 54.5),
        ("3", ["2", "1"], 667, 20.0),
        ("4", [], None, None),
        ("5", [], None, None),
    ]
