"""Yearly income and building age series, and the listing tables enriched with them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentlake import schemas
from rentlake.functions.numbers import array_mean
from rentlake.operators.casting import cast_to_schema


@dataclass(frozen=True)
class Statistic:
    """A metric from the statistics office, delivered as one document per neighbourhood with a series in ``info``."""

    name: str
    schema: StructType
    prefix: str
    measure: str

    @property
    def input_table(self) -> str:
        return f"{self.name}_docs"

    @property
    def reconciled_table(self) -> str:
        return f"{self.name}_reconciled"

    def typed(self, documents: DataFrame) -> DataFrame:
        """Cast the documents to the schema. ``source_id`` preserves the raw key, which the cast could turn to null."""
        return cast_to_schema(
            documents.selectExpr("*", "_id AS source_id"), self.schema
        )

    def series(self, documents: DataFrame, *extra_columns: str) -> DataFrame:
        """Pack each typed document's key, years and values into a struct column named after the statistic."""
        struct_expr = f"struct(source_id, info.year AS years, info.{self.measure} AS values) AS {self.name}"
        return documents.selectExpr(*extra_columns, struct_expr)


INCOME = Statistic("income", schemas.INCOME, prefix="income", measure="rfd")
BUILDING_AGE = Statistic(
    "building_age", schemas.BUILDING_AGE, prefix="building", measure="mean_age"
)
STATISTICS = (INCOME, BUILDING_AGE)


def select_best_match_series(
    matched_series: DataFrame, statistics: Sequence[Statistic]
) -> DataFrame:
    """Return one row per ``neighborhood_id``, so duplicate or competing documents cannot fan out a join to listings.

    For each statistic, select the series with the lowest ``neighborhood_distance``, breaking ties by lowest key. The
    output columns are ``<prefix>_id``, ``<prefix>_year``, ``<measure>_by_year`` and ``<measure>`` (the series mean).
    """
    aggregations, columns = [], []
    for statistic in statistics:
        name = statistic.name
        prefix = statistic.prefix
        measure = statistic.measure
        sort_key = (
            f"IF({name} IS NULL, NULL, struct(neighborhood_distance, {name}.source_id))"
        )
        aggregations.append(F.expr(f"min_by({name}, {sort_key}) AS {name}"))
        columns += [
            F.expr(f"{name}.source_id AS {prefix}_id"),
            F.expr(f"{name}.years AS {prefix}_year"),
            F.expr(f"{name}.values AS {measure}_by_year"),
            array_mean(f"{name}.values").alias(measure),
        ]
    best_matches = (
        matched_series.filter("neighborhood_id IS NOT NULL")
        .groupBy("neighborhood_id")
        .agg(*aggregations)
    )
    return best_matches.select("neighborhood_id", *columns)


def select_kpi_columns(enriched: DataFrame) -> DataFrame:
    """Select the dashboard columns from listings enriched with normalized place names and both series."""
    return enriched.selectExpr("property_code AS _id", *schemas.KPI_COLUMNS)


def select_model_columns(enriched: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the model columns from listings with both series. Here ``rfd`` and ``mean_age`` hold the full series."""
    series = enriched.withColumns(
        {stat.measure: F.col(f"{stat.measure}_by_year") for stat in STATISTICS}
    )
    return cast_to_schema(
        series.selectExpr(
            "property_code AS _id", *schemas.MODEL_COLUMNS, *extra_columns
        ),
        schemas.LISTING,
    )
