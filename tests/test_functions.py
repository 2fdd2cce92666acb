"""Tests for column expressions. The malformed values are synthetic."""

from datetime import date
from itertools import product
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from rentlake.functions.dates import (
    parse_file_year,
    parse_folder_day,
    parse_folder_label,
)
from rentlake.functions.fingerprints import fingerprint, letter_parity_mask
from rentlake.functions.numbers import (
    array_mean,
    bin_lower_bound,
    is_finite,
    parse_decimal,
    parse_integer,
)
from rentlake.functions.statistics import correlation, error_metrics
from rentlake.functions.text import fold_name, normalize_name


def assert_maps(spark, function, data_type, cases):
    df = spark.createDataFrame([(value,) for value, _ in cases], f"value {data_type}")
    results = [result for (result,) in df.select(function(F.col("value"))).collect()]
    assert results == [expected for _, expected in cases]


def test_parse_integer_accepts_only_optional_sign_and_digits_in_int32_range(spark):
    valid_cases = [
        ("3", 3),
        (" +3\n", 3),
        ("-007", -7),
        ("2147483647", 2**31 - 1),
        ("-2147483648", -(2**31)),
    ]
    invalid_inputs = [
        "bj",
        "4th",
        "",
        "1.0",
        "1e1",
        "+",
        "1 2",
        "٣",
        "\u00a03",
        "2147483648",
        "9" * 400,
        None,
    ]
    assert_maps(
        spark,
        parse_integer,
        "string",
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_parse_decimal_accepts_only_finite_values_with_dot_separator(spark):
    valid_cases = [
        ("1250.5", 1250.5),
        (" 7e2\t", 700.0),
        ("+.5", 0.5),
        ("5.", 5.0),
        ("1e-999", 0.0),
    ]
    invalid_inputs = [
        "1.250,00",
        "on request",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "1f",
        "0x10",
        ".",
        "1e",
        "",
        None,
    ]
    assert_maps(
        spark,
        parse_decimal,
        "string",
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_parse_folder_day_requires_valid_date_and_suffix(spark):
    valid_cases = [
        ("2024_02_29_homesfeed", date(2024, 2, 29)),
        ("2023_01_05_line\n🏠🏠🏠🏠", date(2023, 1, 5)),
    ]
    invalid_labels = [
        "2023_02_29",
        "2023-01-05",
        "2023_1_5",
        "2023_01_5 ",
        "2023_13_01",
        "0000_01_01",
        "2023_01_05_",
        "",
    ]
    assert_maps(
        spark,
        lambda _: parse_folder_day("value"),
        "string",
        valid_cases + [(f"{x}_homesfeed", None) for x in invalid_labels],
    )


def test_parse_folder_label_returns_empty_string_for_short_name(spark):
    assert_maps(
        spark,
        lambda _: parse_folder_label("value"),
        "string",
        [("manual_upload", "man"), ("tmp", "")],
    )


def test_parse_file_year_reads_file_name_prefix(spark):
    cases = [
        ("2019_ages.csv", 2019),
        ("20189", 2018),
        ("draft_2019.csv", None),
        ("+201_a", None),
        ("201", None),
    ]
    assert_maps(spark, lambda _: parse_file_year("value"), "string", cases)


def test_normalize_name_strips_combining_marks_but_keeps_precomposed_accents(spark):
    cases = [
        ("GRA\u0300CIA", "gracia"),
        ("GRÀCIA", "gràcia"),
        (" A\u036fͰ ", " aͱ "),
        ("", ""),
        (None, None),
    ]
    assert_maps(spark, normalize_name, "string", cases)


def test_fold_name_strips_precomposed_accents_and_trims_spaces(spark):
    cases = [
        ("  GRÀCIA  Ç ", "gracia  c"),
        ("\u00a0ñ\t", "\u00a0n\t"),
        ("Øł й 🏠", "øł й 🏠"),
        (None, None),
    ]
    assert_maps(spark, fold_name, "string", cases)


def test_array_mean_requires_non_empty_array_without_nulls(spark):
    assert_maps(
        spark,
        array_mean,
        "array<double>",
        [([1.0, 3.0], 2.0), ([], None), (None, None), ([1.0, None], None)],
    )


def test_is_finite_is_false_for_nan_infinity_and_null(spark):
    assert_maps(
        spark,
        is_finite,
        "double",
        [(0.0, True), (-1e308, True), (nan, False), (-inf, False), (None, False)],
    )


def test_bin_lower_bound_rounds_down_to_multiple_of_width(spark):
    cases = [(49.9, 25), (50.0, 50), (-0.1, -25), (nan, None), (1e300, None)]
    assert_maps(spark, lambda value: bin_lower_bound(value, 25), "double", cases)


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            [(1.0, 6.0), (2.0, 4.0), (3.0, 2.0), (nan, 9.0), (9.0, None)],
            pytest.approx(-1),
        ),
        ([(0.1, 1.0), (0.1, 2.0), (0.1, 3.0)], None),
        ([(1.0, 2.0)], None),
    ],
)
def test_correlation_uses_finite_pairs_and_requires_nonzero_variance(
    spark, pairs, expected
):
    df = spark.createDataFrame(pairs, "x double, y double")
    assert df.agg(correlation(F.col("x"), F.col("y"))).first()[0] == expected


def test_error_metrics_skip_rows_without_a_prediction(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0), (5.0, 2.0), (99.0, None)], "actual double, predicted double"
    )
    metrics = (
        df.agg(*error_metrics(F.col("actual"), F.col("predicted"))).first().asDict()
    )
    assert metrics == pytest.approx({"rmse": 5**0.5, "mae": 2, "mse": 5, "r2": -0.25})


def test_fingerprints_match_iff_rows_are_equal(spark):
    texts = [None, "", "a", "b", "ab"]
    numbers = [None, 0.0, -0.0, nan, 1.0]
    parking_values = [None, *product([None, False, True], repeat=2)]
    schema = "first string, second string, price double, parking struct<exists: boolean, included: boolean>"
    df = spark.createDataFrame(
        [*product(texts, texts, numbers, parking_values)] * 2, schema
    )
    hashed_df = df.withColumn("fingerprint", fingerprint(df.schema))
    assert (
        df.distinct().count()
        == hashed_df.distinct().count()
        == hashed_df.select("fingerprint").distinct().count()
    )


def test_letter_parity_mask_sets_bits_for_letters_with_odd_counts(spark):
    cases = [("", 0), ("abba", 0), ("cab b", 0b101), ("Aé🏠z", 1 << 25), (None, None)]
    assert_maps(spark, lambda _: letter_parity_mask("value"), "string", cases)
