"""Neighbourhood metrics, updated incrementally as listing rows arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rentlake.functions.numbers import finite_or_null
from rentlake.inputs import Inputs
from rentlake.operators.fuzzy import NameLookup
from rentlake.operators.keys import filter_newer_rows
from rentlake.operators.stacking import union_by_name
from rentlake.sources.zones import Zone
from rentlake.steps.places import CITY, with_neighborhood
from rentlake.steps.sightings import (
    RECENCY_COLUMNS,
    get_valid_sightings,
    get_latest_sightings,
    with_folder_date,
)
from rentlake.streaming.batches import batch_progress, for_each_batch, is_new_batch

DAILY_COUNTS = "daily_counts"
LIVE_PRICE_INCOME = "live_price_income"
PROPERTY_CONTRIBUTIONS = "live_price_income_shares"


def keep_daily_counts(
    stream: DataFrame, neighborhoods: NameLookup, zone: Zone
) -> DataStreamWriter:
    """Maintain ``sightings`` and ``mean_price`` per city neighbourhood and day. Unmatched names group under null."""
    table = zone.table(DAILY_COUNTS)
    keys = ["neighborhood_id", "date"]
    sum_columns = ["sightings", "priced", "price_sum"]
    city_listings = with_folder_date(stream).filter(
        (F.col("municipality") == CITY) & F.col("date").isNotNull()
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not is_new_batch(table, batch_id):
            return
        totals_by_raw_name = batch.groupBy("municipality", "neighborhood", "date").agg(
            F.count("*").alias("sightings"),
            F.count("price").alias("priced"),
            F.sum("price").alias("price_sum"),
        )
        partials = [with_neighborhood(totals_by_raw_name, neighborhoods, seen_in=batch)]
        if table.exists():
            partials.append(table.read())
        daily_totals = (
            union_by_name(partials)
            .groupBy(*keys)
            .agg(*(F.sum(name).alias(name) for name in sum_columns))
        )
        table.replace(
            daily_totals.withColumn("mean_price", F.try_divide("price_sum", "priced")),
            batch_progress(batch_id),
        )

    prices = city_listings.select(
        "municipality", "neighborhood", "date", finite_or_null("price").alias("price")
    )
    return for_each_batch(prices, table, process_batch)


def keep_price_income_kpi(
    stream: DataFrame, inputs: Inputs, zone: Zone
) -> DataStreamWriter:
    """Maintain KPI 1: each neighbourhood's current listing count, mean rent and family income.

    A second table stores each property's contribution to the KPI, along with the contribution it replaced. Each batch
    is upserted there first. The KPI is then updated from the upserted rows alone: each retracts the old contribution
    and adds the new one. If a batch is interrupted between the two writes, its retry reads those rows back.
    """
    kpi_table = zone.table(LIVE_PRICE_INCOME)
    contributions_table = zone.table(PROPERTY_CONTRIBUTIONS)

    def get_changed_contributions(batch: DataFrame) -> DataFrame:
        latest = with_neighborhood(
            get_latest_sightings(batch), inputs.neighborhoods, seen_in=batch
        )
        incoming = latest.drop("municipality", "neighborhood")
        existing = (
            contributions_table.read_keys(batch, "property_code")
            if contributions_table.exists()
            else incoming.filter(F.lit(False))
        )
        return filter_newer_rows(
            incoming,
            existing.drop("displaced", "batch"),
            ["property_code"],
            RECENCY_COLUMNS,
        )

    def compute_updated_kpi(changes: DataFrame) -> DataFrame:
        partials = [
            _compute_partial_aggregates(changes, 1),
            _compute_partial_aggregates(changes.select("displaced.*"), -1),
        ]
        if kpi_table.exists():
            partials.append(
                kpi_table.read().select("neighborhood_id", F.inline("tallies"))
            )
        rents = _merge_rent_aggregates(union_by_name(partials))
        return inputs.with_income(rents).select(*rents.columns, "rfd")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if is_new_batch(contributions_table, batch_id):
            updates = get_changed_contributions(batch).withColumn(
                "batch", F.lit(batch_id).cast("long")
            )
            contributions_table.upsert(
                updates, ["property_code"], progress=batch_progress(batch_id)
            )
        if is_new_batch(kpi_table, batch_id):
            # If the table has since been compacted, its last write also contains rows from other batches.
            changes = contributions_table.last_written().filter(
                F.col("batch") == batch_id
            )
            kpi_table.replace(compute_updated_kpi(changes), batch_progress(batch_id))

    columns = [
        "property_code",
        *RECENCY_COLUMNS,
        "municipality",
        "neighborhood",
        finite_or_null("price").alias("price"),
    ]
    return for_each_batch(
        get_valid_sightings(stream).select(*columns), kpi_table, process_batch
    )


def _compute_partial_aggregates(contributions: DataFrame, sign: int) -> DataFrame:
    """Convert ``contributions`` to deltas for the neighbourhood aggregates. A negative ``sign`` retracts them.

    Prices are bucketed by ``magnitude`` (powers of 1000) and summed separately. In a single floating-point sum, one
    extreme outlier would wipe out the precision of the normal prices, and retracting it would not restore them.
    """
    return contributions.dropna(subset="neighborhood_id").select(
        "neighborhood_id",
        F.floor(F.log10(F.abs("price")) / 3).alias("magnitude"),
        F.lit(sign).alias("listings"),
        (F.col("price").isNotNull().cast("int") * sign).alias("priced"),
        (F.col("price") * sign).alias("price_sum"),
    )


def _merge_rent_aggregates(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per non-empty neighbourhood. ``tallies`` is the next batch's state."""
    listings, priced, price_sum = (
        F.sum(name).alias(name) for name in ("listings", "priced", "price_sum")
    )
    bucket_totals = (
        partials.groupBy("neighborhood_id", "magnitude")
        .agg(listings, priced, price_sum)
        .filter("listings > 0")
    )
    return bucket_totals.groupBy("neighborhood_id").agg(
        listings,
        priced,
        F.try_divide(price_sum, priced).alias("mean_price"),
        F.collect_list(F.struct("magnitude", "listings", "priced", "price_sum")).alias(
            "tallies"
        ),
    )
