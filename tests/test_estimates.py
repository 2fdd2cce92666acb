"""Tests for sketch-based estimates and random sampling, validated against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from rentlake.inputs_sql import CITY_LISTINGS, OBSERVATIONS, in_city
from rentlake.modeling.preparation import split_train_test
from rentlake.plans.kpis import sample_listings_for_plots
from rentlake.plans.market import approx_distinct_properties, approx_price_quantiles
from tests.support import (
    assert_same_table,
    rows_of,
    run_sql,
    make_sighting,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory):
    """Create one neighbourhood whose property and price cardinalities exceed the capacity of the sketches."""
    days = ["2023_01_01", "2023_02_01"]
    rows = [
        make_sighting(
            n,
            f"p{n % 50_000}",
            days[n // 45_000],
            neighborhood="Ribera",
            price=float(n * 7919 % 90_001),
        )
        for n in range(90_000)
    ]
    lookup = [{"_id": "N1", "neighborhood_name": "ribera"}]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        listing_rows=rows,
        income_lookup_neighborhood=lookup,
    )


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data", "crowded_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_distinct_properties_are_estimated_within_five_percent(spark, data):
    exact_sql = f"""
        SELECT neighborhood_id, coalesce(strftime(date, '%Y-%m'), 'all') AS period, count(*) AS sightings,
               count(DISTINCT property_code) AS properties
        FROM {in_city(OBSERVATIONS)}
        GROUP BY neighborhood_id, ROLLUP (strftime(date, '%Y-%m'))
        ORDER BY ALL
    """
    expected = [row.values() for row in run_sql(exact_sql, data).to_pylist()]
    estimated = rows_of(approx_distinct_properties(spark, data))
    assert estimated == [
        (*fields, pytest.approx(distinct_count, rel=0.05))
        for *fields, distinct_count in expected
    ]


def test_quantiles_are_observed_prices_within_one_percent_rank_error(spark, data):
    exact_sql = f"""
        SELECT neighborhood_id, list(price ORDER BY price) FROM {in_city('listing_rows')}
        WHERE isfinite(price)
        GROUP BY ALL
    """
    prices = dict(row.values() for row in run_sql(exact_sql, data).to_pylist())
    quantiles = rows_of(approx_price_quantiles(spark, data))
    assert [row[:3] for row in quantiles] == [
        (key, percentile, len(prices[key]))
        for key in sorted(prices)
        for percentile in (10, 25, 50, 75, 90)
    ]
    for key, percentile, size, price in quantiles:
        lower_rank = bisect_left(prices[key], price)
        upper_rank = bisect_right(prices[key], price)
        assert lower_rank < upper_rank
        assert (
            upper_rank >= (percentile - 1) / 100 * size - 1
            and lower_rank <= (percentile + 1) / 100 * size + 1
        )


def test_samples_up_to_fifty_source_listings_per_neighborhood(spark, data):
    population = run_sql(
        f"SELECT neighborhood_id, property_code AS _id, price, size FROM {CITY_LISTINGS}",
        data,
    )
    sizes = Counter(population["neighborhood_id"].to_pylist())
    sample_df = sample_listings_for_plots(spark, data)
    assert rows_of(sample_df, "neighborhood_id", "slot", "weight") == [
        (key, slot + 1, size / min(size, 50))
        for key, size in sorted(sizes.items())
        for slot in range(min(size, 50))
    ]
    sample_table = sample_df.select(*population.column_names).toArrow()
    assert_same_table(
        sample_table,
        population.join(sample_table.select(["_id"]), "_id", join_type="left semi"),
    )


def test_train_split_is_about_seventy_percent_per_neighborhood(spark, data):
    split_df = split_train_test(spark, data)
    listings = run_sql(
        f"SELECT property_code AS _id, neighborhood_id FROM {CITY_LISTINGS}", data
    )
    assert_same_table(split_df.drop("split").toArrow(), listings)
    splits_by_group = defaultdict(list)
    for _, neighborhood_id, split in split_df.collect():
        splits_by_group[neighborhood_id].append(split)
        splits_by_group["all"].append(split)
    for splits in splits_by_group.values():
        assert set(splits) <= {"train", "test"}
        assert (
            abs(splits.count("train") / len(splits) - 0.7) <= 2.5 / len(splits) ** 0.5
        )
