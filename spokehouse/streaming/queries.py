"""Named queries that replay a data folder's full history through a streaming job and return its final table."""

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.curated.fact import TABLE as CURATED_FACT
from spokehouse.feeds import (
    ARRIVAL_ORDER,
    BIKES,
    FEEDS,
    FILE_NAME,
    LOADED_AT,
    RENTALS,
    ROW_NUMBER,
    USERS,
    Feed,
    Layer,
)
from spokehouse.ingest.loaders import CSV_LOADERS
from spokehouse.operators.joins import lookup_join, union_all
from spokehouse.session import run_concurrently
from spokehouse.settings import JULY_RUN, OCTOBER_RUN, QUARTERLY_RUNS, YEAR_END
from spokehouse.sources.archive import restore_landing_folder
from spokehouse.sources.dataset import Dataset
from spokehouse.sources.landing import LandingFolder
from spokehouse.sources.scratch import scratch_path
from spokehouse.sources.tables import Warehouse
from spokehouse.streaming import admission, bursts, fact, fleet, refresh, user_history
from spokehouse.streaming.auto_ingest import auto_ingest_job
from spokehouse.validation.layer import rebuild_parents

# The history is replayed in three batches, split at these load times, and the job is stopped after each.
REPLAY_CUTOFFS = (JULY_RUN.at, OCTOBER_RUN.at)


def _select_raw_rentals(dataset: Dataset, columns: Sequence[str]) -> DataFrame:
    """Select only a job's input columns and lineage from the raw rentals, since a replay writes out all its input."""
    return dataset.raw(RENTALS).select(*columns, *ARRIVAL_ORDER)
