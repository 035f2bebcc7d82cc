"""Test that operators using Bloom filters to reduce shuffling return exact results at any false positive rate."""

import random
from collections import Counter

import pytest

from spokehouse.operators import bloom
from spokehouse.operators.dedup import drop_superseded
from spokehouse.operators.joins import KeySet
from spokehouse.operators.merge import stored_changes, table_changes
from tests.comparison import rows

KEYS = [None, "", *map(str, range(300))]


@pytest.fixture(autouse=True, params=[1, bloom.MAX_WORDS], ids=["saturated", "roomy"])
def filter_size(request, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", request.param)


def test_keeps_only_latest_version_per_key(strained):
    versions = [
        (key, version)
        for version, key in enumerate(
            [None, None, *random.Random(1).choices(KEYS, k=600)]
        )
    ]
    latest_df = drop_superseded(
        strained.createDataFrame(versions, "key string, number int"),
        ["key"],
        ["number"],
    )
    assert Counter(rows(latest_df)) == Counter(dict(versions).items())


@pytest.mark.parametrize(
    "max_bytes",
    [0, 2000, 10**6],
    ids=["nothing fits", "the missing fit", "the keys fit"],
)
def test_key_set_flags_matches_without_duplicating_rows(strained, max_bytes):
    known_keys = KEYS[5:]
    df, keys_df = (
        strained.createDataFrame(list(zip(2 * ids)), "key string")
        for ids in (KEYS, known_keys)
    )
    flagged_df = KeySet(keys_df, max_bytes).mark(df, "is_known")
    assert Counter(rows(flagged_df)) == Counter(
        (key, key in known_keys) for key in 2 * KEYS
    )


def test_stored_snapshot_diff_matches_single_join_diff(strained):
    rng = random.Random(2)
    schema = "key string, value int, stamp int"
    before_df, after_df = (
        strained.createDataFrame(
            [(key, rng.choice([None, 1]), version) for key in keys], schema
        )
        for version, keys in enumerate([KEYS[:200], KEYS[::2]])
    )
    actual_df, expected_df = (
        diff(before_df, after_df, ["key"], ["stamp"])
        for diff in (stored_changes, table_changes)
    )
    assert Counter(map(str, actual_df.collect())) == Counter(
        map(str, expected_df.collect())
    )
