"""Predicting the rent of listings as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rentlake.inputs import Inputs
from rentlake.modeling.features import with_features
from rentlake.modeling.forest import PriceModel
from rentlake.schemas import LISTING_FIELDS, MODEL_COLUMNS
from rentlake.sources.zones import Zone
from rentlake.steps.places import in_city
from rentlake.steps.series import select_model_columns
from rentlake.streaming.batches import batch_progress, for_each_batch, is_new_batch

SCORED_SIGHTINGS = "scored_sightings"

# Feed columns required for scoring.
SCORED_COLUMNS = ["row_id", "property_code", "municipality", "neighborhood"]
SCORED_COLUMNS += [name for name in MODEL_COLUMNS if name in LISTING_FIELDS]


def score_listings(stream: DataFrame, inputs: Inputs, zone: Zone) -> DataStreamWriter:
    """Append a rent prediction for every sighting in a known city neighbourhood, using the model saved in ``zone``."""
    table = zone.table(SCORED_SIGHTINGS)
    model = PriceModel.load(zone)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if is_new_batch(table, batch_id):
            enriched = inputs.with_series(
                in_city(batch, inputs.neighborhoods, seen_in=batch)
            )
            scored = model.score(
                with_features(select_model_columns(enriched, "row_id"))
            )
            predictions = scored.select(
                "row_id", "_id", "neighborhood_id", "price", "complete", "prediction"
            )
            table.append(predictions, batch_progress(batch_id))

    # Select columns up front, since Spark does not prune them across the foreachBatch boundary.
    return for_each_batch(stream.select(*SCORED_COLUMNS), table, process_batch)
