"""Data quality checks for missing, unparseable and implausible values that the published tables would mask."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from rentlake import schemas
from rentlake.functions.numbers import (
    is_finite,
    is_finite_positive,
    parse_decimal,
    parse_integer,
)
from rentlake.inputs import Inputs
from rentlake.operators.casting import cast_value, cast_to_schema, leaf_types
from rentlake.operators.lineage import materialize
from rentlake.operators.median import exact_median
from rentlake.operators.stacking import union_by_name
from rentlake.steps.sightings import with_folder_date


def required_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column of the formatted tables after casting."""
    inputs = Inputs(spark, data_dir)
    tables = {
        "district_lookup": (inputs.district_lookup(), schemas.DISTRICT_LOOKUP),
        "neighborhood_lookup": (
            inputs.neighborhood_lookup(),
            schemas.NEIGHBORHOOD_LOOKUP,
        ),
        "listing_documents": (inputs.archive(), schemas.LISTING_DOCUMENT),
        "income": (inputs.read("income_docs"), schemas.INCOME),
        "building_age": (inputs.read("building_age_docs"), schemas.BUILDING_AGE),
    }
    return union_by_name(
        _count_nulls(name, df, schema) for name, (df, schema) in tables.items()
    )


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw strings that would be cast to null, with their occurrence counts."""
    inputs = Inputs(spark, data_dir)
    feed = inputs.feed
    archive = inputs.archive()
    income = inputs.read("income_docs")
    checks = [
        ("listing_rows", "floor", feed.select("floor"), parse_integer),
        (
            "listing_docs",
            "floor",
            archive.select(F.explode("value.floor")),
            parse_integer,
        ),
        (
            "listing_docs",
            "price",
            archive.select(F.explode("value.price")),
            parse_decimal,
        ),
        ("income_docs", "district_id", income.select("district_id"), parse_integer),
        ("income_docs", "pop", income.select(F.explode("info.pop")), parse_integer),
    ]
    raw_value = F.col("raw_value")
    failures = union_by_name(
        df.toDF("raw_value")
        .filter(raw_value.isNotNull() & parse(raw_value).isNull())
        .select(
            F.lit(table).alias("table_name"), F.lit(field).alias("field"), raw_value
        )
        for table, field, df, parse in checks
    )
    return failures.groupBy(*failures.columns).agg(F.count("*").alias("occurrences"))


def feed_completeness_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing field's non-null rate (``share``) per snapshot date, with the prior week as a baseline.

    A field that is renamed or dropped upstream reads as null without failing any job. It shows up here as a ``share``
    far below ``usual_share``. The baseline is null if there was no snapshot in the previous seven days.
    """
    count_columns = ["listings", *schemas.LISTING_FIELDS]
    non_null_counts = (F.count(name).alias(name) for name in schemas.LISTING_FIELDS)
    folder_counts = (
        Inputs(spark, data_dir)
        .feed.groupBy("folder")
        .agg(F.count("*").alias("listings"), *non_null_counts)
    )
    daily_counts = (
        with_folder_date(folder_counts)
        .groupBy("date")
        .sum(*count_columns)
        .toDF("date", *count_columns)
    )
    field_counts = daily_counts.unpivot(
        ["date", "listings"], schemas.LISTING_FIELDS, "field", "filled"
    )

    baseline_window = (
        Window.partitionBy("field").orderBy(F.unix_date("date")).rangeBetween(-7, -1)
    )
    fill_rate = (F.col("filled") / F.col("listings")).alias("share")
    baseline_rate = (
        F.sum("filled").over(baseline_window) / F.sum("listings").over(baseline_window)
    ).alias("usual_share")
    return field_counts.select(
        "date", "field", "listings", "filled", fill_rate, baseline_rate
    ).dropna(subset="date")


def implausible_rents(
    spark: SparkSession, data_dir: str, factor: float = 2.0
) -> DataFrame:
    """Return the current city listings whose rent per square metre is an outlier for their neighbourhood.

    Outliers lie above ``median * factor`` or below ``median / factor``. They are likely typos, sale prices or
    placeholders, which skew the dashboard's means and the model. The median is used because it is robust to them.
    """
    inputs = Inputs(spark, data_dir)
    valid_listings = inputs.city_listings().filter(
        is_finite("price") & is_finite_positive("size")
    )
    columns = [
        "property_code AS _id",
        "neighborhood_id",
        "price",
        "size",
        "price / size AS rent_m2",
    ]
    listings = materialize(valid_listings.selectExpr(*columns))
    medians = exact_median(listings, ["neighborhood_id"], "rent_m2")

    rent, median = F.col("rent_m2"), F.col("median")
    joined = inputs.neighborhoods.attach(listings, medians, "neighborhood_id")
    outliers = joined.filter((rent > median * factor) | (rent < median / factor))
    return outliers.select(*listings.columns, median.alias("median_rent_m2"))


def listing_schema_drift(spark: SparkSession, json_path: str) -> DataFrame:
    """Infer the schema of the JSON listing documents at ``json_path`` and compare it with the declared schema.

    Returns one row per field in either schema, with a ``status`` of 'same', 'type_differs', 'missing' or 'undeclared'.
    ``filled`` counts non-null values and ``unreadable`` counts those that would be cast to null, which distinguishes
    harmless drift from data loss. Inference scans all documents, so rare fields are not missed.
    """
    listings = _explode_inferred_listings(spark.read.json(json_path, mode="FAILFAST"))
    declared = dict(leaf_types(schemas.LISTING))
    inferred = dict(leaf_types(listings.schema["listing"].dataType))
    drift_structs = (
        _build_drift_struct(path, declared.get(path), inferred.get(path))
        for path in sorted(declared | inferred)
    )
    return listings.agg(F.array(*drift_structs).alias("fields")).select(
        F.inline("fields")
    )


def _count_nulls(table_name: str, rows: DataFrame, schema: StructType) -> DataFrame:
    required_columns = [field.name for field in schema if not field.nullable]
    counts = cast_to_schema(rows.select(*required_columns), schema).agg(
        F.count("*").alias("row_count"),
        *(F.count_if(F.col(name).isNull()).alias(name) for name in required_columns),
    )
    null_counts = counts.unpivot(
        "row_count", required_columns, "column_name", "null_count"
    )
    return null_counts.select(
        F.lit(table_name).alias("table_name"), "column_name", "row_count", "null_count"
    )


def _explode_inferred_listings(documents: DataFrame) -> DataFrame:
    """Explode the documents into a ``listing`` struct column, which has no fields if there are no listings."""
    value_type = (
        documents.schema["value"].dataType if "value" in documents.columns else None
    )
    if isinstance(value_type, ArrayType) and isinstance(
        value_type.elementType, StructType
    ):
        return documents.select(F.explode("value").alias("listing"))
    return documents.select(F.struct().alias("listing"))


def _build_drift_struct(
    path: tuple[str, ...],
    declared_type: DataType | None,
    inferred_type: DataType | None,
) -> Column:
    if declared_type is None or inferred_type is None:
        status = "undeclared" if declared_type is None else "missing"
    else:
        status = "same" if declared_type == inferred_type else "type_differs"
    raw_value = (
        F.lit(None)
        if inferred_type is None
        else F.col(".".join(f"`{name}`" for name in ("listing", *path)))
    )
    typed_value = (
        cast_value(raw_value, inferred_type, declared_type)
        if status == "type_differs"
        else raw_value
    )
    return F.struct(
        F.lit(".".join(path)).alias("field"),
        F.lit(declared_type and declared_type.simpleString())
        .cast("string")
        .alias("declared_type"),
        F.lit(inferred_type and inferred_type.simpleString())
        .cast("string")
        .alias("inferred_type"),
        F.lit(status).alias("status"),
        F.count(raw_value).alias("filled"),
        (F.count(raw_value) - F.count(typed_value)).alias("unreadable"),
    )
