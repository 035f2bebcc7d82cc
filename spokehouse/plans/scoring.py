"""Train the anomaly model on a warehouse once, and score later loads with the saved model."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokehouse.feeds import LOADED_AT, RENTALS, STATIONS
from spokehouse.functions.times import instant
from spokehouse.models import anomaly
from spokehouse.sources.scratch import scratch_scope
from spokehouse.sources.tables import TableSpec, Warehouse
from spokehouse.validation.layer import read_validated_parents
from spokehouse.validation.rentals import latest_trips

SCORE_TABLE = TableSpec(
    "curated/anomaly_scores",
    "rental_id string, label boolean, probability double",
    keys=("rental_id",),
)


def train_anomaly_model(warehouse: Warehouse, model_path: str) -> None:
    """Train on all labelled trips and save the model to ``model_path``, which must not already exist."""
    with scratch_scope(warehouse.spark):
        anomaly.fit(_load_trip_signals(warehouse, loaded_since=None), model_path)


def score_trips(
    warehouse: Warehouse, model_path: str, loaded_since: datetime | None = None
) -> None:
    """Upsert anomaly probabilities for trips loaded or updated since ``loaded_since``, or for all trips by default."""
    scores = anomaly.score(
        PipelineModel.load(model_path), _load_trip_signals(warehouse, loaded_since)
    )
    warehouse.keyed_table(SCORE_TABLE).upsert(scores)


def _load_trip_signals(
    warehouse: Warehouse, loaded_since: datetime | None
) -> DataFrame:
    raw = warehouse.append_table(RENTALS.raw_table).read()
    if loaded_since is not None:
        # If any version of a rental passes this filter, its latest version does too, so older loads can be skipped.
        raw = raw.where(col(LOADED_AT) >= instant(loaded_since))
    return anomaly.extract_trip_signals(
        latest_trips(raw), read_validated_parents(warehouse)[STATIONS]
    )
