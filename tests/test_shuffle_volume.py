"""Test how many times the refresh jobs shuffle full rental rows when large inputs cannot be broadcast."""

import random
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

import pytest

from spokehouse.feeds import PARENT_FEEDS, RENTALS
from spokehouse.operators.joins import KeySet
from spokehouse.plans import queries as plans
from tests.comparison import rows
from tests.samples import write_dataset

COUNT, WIDTH = 400, 8000
LOAD_DAYS = ("2025-02-01", "2025-05-01", "2025-08-01", "2025-11-01")


@pytest.fixture(scope="module")
def wide_data(tmp_path_factory) -> str:
    """Write a year of rentals and one correction, each with a random channel value that dominates the row size."""
    rng = random.Random(1)
    rentals = [
        {
            "rental_id": f"R{i}",
            "channel": rng.randbytes(WIDTH // 2).hex(),
            "loaded": LOAD_DAYS[i % 4],
        }
        for i in range(COUNT)
    ]
    rentals.append(rentals[0] | {"price": "99", "loaded": "2025-10-02"})
    records = dict.fromkeys(PARENT_FEEDS, [{}]) | {RENTALS: rentals}
    return write_dataset(tmp_path_factory.mktemp("wide"), records, files={}, grants=[])


@pytest.fixture
def run(strained, wide_data, monkeypatch):
    """Provide a query runner that returns the result and the shuffle size as a multiple of the rental data size."""
    monkeypatch.setattr(KeySet.__init__, "__defaults__", (2000,))
    local_dirs = list(
        strained._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def find_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def measure_shuffle(query):
        existing_files = find_shuffle_files()
        file_sizes = {}
        with ThreadPoolExecutor(1) as pool:
            future, is_running = pool.submit(query, strained, wide_data), True
            # Spark deletes a shuffle's files once it is garbage collected, so poll their sizes while the query runs.
            while is_running:
                is_running = bool(wait([future], timeout=0.2).not_done)
                for file in find_shuffle_files() - existing_files:
                    with suppress(FileNotFoundError):
                        file_sizes[file] = file.stat().st_size
        return future.result(), sum(file_sizes.values()) / (COUNT * WIDTH)

    return measure_shuffle


def test_incremental_refresh_shuffles_rentals_only_to_partition_by_month(run):
    fact_df, shuffle_ratio = run(plans.incremental_refresh)
    assert rows(fact_df.groupBy("price").count()) == [(10, COUNT - 1), (99, 1)]
    assert 0.9 < shuffle_ratio < 1.5


def test_task_audit_counts_large_batches_without_extra_rental_shuffles(run):
    log_df, shuffle_ratio = run(plans.refresh_task_audit)
    merges = rows(
        log_df.where("task = 'merge'"), "batch_id", "rows_inserted", "rows_updated"
    )
    assert merges == [(1, 100, 0), (2, 100, 0), (3, 100, 0), (4, 100, 1)]
    assert 0.9 < shuffle_ratio < 1.5


def test_retraction_does_not_reshuffle_unaffected_rentals(run):
    repairs_df, shuffle_ratio = run(plans.retract_loads)
    assert rows(repairs_df, "rental_id", "repair", "price") == [("R0", "RESTORED", 10)]
    assert 0.9 < shuffle_ratio < 1.5
