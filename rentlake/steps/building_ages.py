"""Aggregate building-age records into one document per neighbourhood."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.operators.keys import first_row_per_key
from rentlake.operators.stacking import union_by_name

# The years covered by each time series, and the year whose file provides the place names.
YEARS = range(2018, 2023)
NAMES_YEAR = 2023

_NAME_COLUMNS = ["neigh_name", "district_id", "district_name"]


def aggregate_records(records: DataFrame) -> DataFrame:
    """Count ``occurrences`` and sum ages per file: valid records by neighbourhood, rejected ones by ``line``."""
    rejected_line = F.when(F.isnotnull("reason"), F.col("line")).alias("line")
    grouped = records.groupBy(
        "file_name", "year", "neighborhood_code", "reason", rejected_line
    )
    return grouped.agg(F.count("*").alias("occurrences"), F.sum("age").alias("age_sum"))


def compute_yearly_means(aggregates: DataFrame) -> DataFrame:
    """Compute the ``mean_age`` of valid records per neighbourhood code (``_id``) and ``year``."""
    grouped = aggregates.filter("reason IS NULL").groupBy(
        F.col("neighborhood_code").alias("_id"), "year"
    )
    return grouped.agg((F.sum("age_sum") / F.sum("occurrences")).alias("mean_age"))


def extract_place_names(records: DataFrame) -> DataFrame:
    """Extract the names from the first well-formed record per neighbourhood (``_id``), even if its age is invalid."""
    well_formed_df = records.filter(~F.col("reason").eqNullSafe("field_count"))
    first_records = first_row_per_key(
        well_formed_df, ["neighborhood_code"], ["file_name", "position"]
    )
    return first_records.select(
        "neighborhood_code", "neighborhood_name", "district_code", "district_name"
    ).toDF("_id", *_NAME_COLUMNS)


def build_age_documents(
    means: DataFrame,
    names: DataFrame,
    years: Iterable[int],
    fill_value: float | None = 0.0,
) -> DataFrame:
    """Build one document per neighbourhood code.

    ``info`` has an entry for each of ``years`` in ascending order, with ``fill_value`` for missing means.
    """
    mean_maps = means.groupBy("_id").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "mean_age"))).alias("known")
    )
    info = F.transform(
        F.lit(sorted(set(years))),
        lambda year: F.struct(
            year.alias("year"),
            F.coalesce(F.col("known")[year], F.lit(fill_value)).alias("mean_age"),
        ),
    )
    return _named(mean_maps.select("_id", info.alias("info")), names)


def upsert_yearly_means(
    existing_docs: DataFrame, means: DataFrame, names: DataFrame
) -> DataFrame:
    """Upsert yearly ``means`` into ``existing_docs``, creating documents for new neighbourhood codes.

    A new mean overwrites the existing one. If an existing document has duplicate entries for a year, the last is
    kept. Existing documents keep their names; new ones take theirs from ``names``.
    """
    old_entries = existing_docs.select(
        "_id", F.posexplode_outer("info").alias("pos", "entry")
    ).select("_id", "pos", "entry.*")
    entries = union_by_name(
        [
            old_entries.withColumn("is_new", F.lit(False)),
            means.withColumn("is_new", F.lit(True)),
        ]
    )
    latest_means = entries.groupBy("_id", "year").agg(
        F.max_by("mean_age", F.struct("is_new", "pos")).alias("mean_age")
    )
    entry = F.when(F.col("year").isNotNull(), F.struct("year", "mean_age"))
    series = latest_means.groupBy("_id").agg(
        F.sort_array(F.collect_list(entry)).alias("info")
    )

    name_sources = [existing_docs.select("_id", *_NAME_COLUMNS), names]
    ranked_names = union_by_name(
        source.withColumn("priority", F.lit(rank))
        for rank, source in enumerate(name_sources)
    )
    return _named(series, first_row_per_key(ranked_names, ["_id"], ["priority"]))


def _named(series: DataFrame, names: DataFrame) -> DataFrame:
    """Left join place names onto ``series``, using empty strings for unmatched codes."""
    joined_df = series.join(
        names.select("_id", F.struct(*_NAME_COLUMNS).alias("names")), "_id", "left"
    )
    default_names = F.struct(*(F.lit("").alias(name) for name in _NAME_COLUMNS))
    return joined_df.withColumn("names", F.coalesce("names", default_names)).select(
        "_id", "names.*", "info"
    )
