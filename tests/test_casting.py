import pytest
from pyspark.sql.types import StructType

from rentlake.operators.casting import cast_to_schema, trim_column_names
from rentlake.schemas import LISTING_DOCUMENT

DECLARED_SCHEMA = "floor int, info array<struct<year: int, rfd: double, source: struct<office: string, table: string>>>"


def cast_and_collect(spark, rows, schema, **options):
    typed_df = cast_to_schema(
        spark.createDataFrame(rows, schema),
        StructType.fromDDL(DECLARED_SCHEMA),
        **options,
    )
    return [row.asDict(recursive=True) for row in typed_df.collect()]


def test_nested_fields_match_by_name_at_every_depth(spark):
    source_schema = "info array<struct<source: struct<table: string, note: string>, rfd: string, year: bigint, extra: int>>"
    assert cast_and_collect(
        spark, [([(("t1", "dropped"), "99.5", 2020, 1)],)], source_schema
    ) == [
        {
            "info": [
                {"year": 2020, "rfd": 99.5, "source": {"office": None, "table": "t1"}}
            ]
        }
    ]


def test_accepts_camel_case_nested_fields(spark):
    documents_df = spark.sql(
        "SELECT array(struct(true AS has3DTour, 7L AS numPhotos, 'a' AS propertyCode)) AS value"
    )
    (listing,) = cast_to_schema(documents_df, LISTING_DOCUMENT).first().value
    assert (
        listing.has_3d_tour,
        listing.num_photos,
        listing.property_code,
        listing.price,
    ) == (True, 7, "a", None)


def test_preserves_null_arrays_empty_arrays_and_null_elements(spark):
    rows = cast_and_collect(
        spark, [(None,), ([],), ([None],)], "info array<struct<year: bigint>>"
    )
    assert [row["info"] for row in rows] == [None, [], [None]]


@pytest.mark.parametrize(
    ("kind", "values", "expected"),
    [
        ("string", ["bj", "2", None], [None, 2, None]),
        ("double", [2.9, -0.9, float("nan"), 3e9], [2, 0, None, None]),
        ("bigint", [7, 2**31], [7, None]),
        ("array<int>", [[1]], [None]),
    ],
)
def test_casts_invalid_values_to_null_without_dropping_rows(
    spark, kind, values, expected
):
    assert [
        row["floor"]
        for row in cast_and_collect(
            spark, [(value,) for value in values], f"floor {kind}"
        )
    ] == expected


def test_preserves_extra_columns_and_adds_missing_columns_only_when_requested(spark):
    assert cast_and_collect(spark, [("1", "x")], "floor string, note string") == [
        {"floor": 1, "note": "x"}
    ]
    assert cast_and_collect(spark, [("1",)], "floor string", add_missing=True) == [
        {"floor": 1, "info": None}
    ]


def test_trims_column_names(spark):
    assert cast_and_collect(spark, [("1",)], "` floor ` string") == [{"floor": 1}]


def test_rejects_column_names_that_collide_after_trimming(spark):
    with pytest.raises(ValueError, match="ambiguous"):
        trim_column_names(spark.sql("SELECT 1 AS floor, 2 AS `floor `"))
