"""Compare the generic operators with brute-force results, using low thresholds to exercise large-data code paths."""

import itertools
import random
import statistics
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lit

from spokehouse.operators.components import connected_components
from spokehouse.operators.intervals import overlapping_pairs
from spokehouse.operators.joins import KeySet
from spokehouse.operators.medians import median, median_and_deviation
from spokehouse.operators.merge import merge, table_changes
from spokehouse.operators.nearest import with_nearest_site
from spokehouse.operators.ordered import (
    SLICE_COLUMN,
    with_range_slices,
    running_totals,
    with_previous,
)
from spokehouse.operators.pagerank import pagerank
from spokehouse.operators.transport import min_cost_flow, plan_transport
from tests.brute_force import great_circle_km, solve_pagerank
from tests.comparison import to_dict_by_key, rows

POINT = "struct<lat double, lon double>"
SNAPSHOTS = st.dictionaries(
    st.sampled_from(["a", "b", "c", None]), st.none() | st.integers(0, 1)
)


@pytest.fixture
def luck():
    return random.Random(0)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(SNAPSHOTS, SNAPSHOTS)
def test_replayed_changes_reproduce_snapshot_and_merge_preserves_all_keys(
    spark, before, after
):
    old_df, new_df = (
        spark.createDataFrame(list(state.items()), "key string, value int")
        for state in (before, after)
    )
    replayed = dict(before)
    for change in table_changes(old_df, new_df, ["key"]).collect():
        assert before.get(change.key, "absent") != after.get(change.key, "absent")
        if change.change_type == "DELETE":
            del replayed[change.key]
        else:
            replayed[change.key] = change.value
    assert replayed == after
    assert (
        to_dict_by_key(merge(old_df, new_df, ["key"], ["value"]), "key", "value")
        == before | after
    )


@pytest.mark.parametrize("max_bytes", [0, 10**6], ids=["shuffled", "broadcast"])
@pytest.mark.parametrize("batch_size", [0, 1, 9])
def test_key_set_semi_and_anti_joins_match_set_operations(
    strained, luck, max_bytes, batch_size
):
    # 2025-03-09 02:30 falls in a DST gap in the session time zone.
    times = [
        None,
        datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2025, 11, 2, 1, 30),
    ]
    stored = list(itertools.product([None, "", "a", "B", "é", "😀"], times))
    batch = [*stored[: min(batch_size, 1)], *luck.choices(stored, k=batch_size - 1)]
    df, keys_df = (
        strained.createDataFrame(pairs, "id string, at timestamp_ntz")
        for pairs in (stored, batch)
    )
    assert Counter(rows(KeySet(keys_df, max_bytes).among(df))) == Counter(set(batch))
    assert Counter(rows(KeySet(keys_df, max_bytes).not_among(df))) == Counter(
        set(stored) - set(batch)
    )


def test_range_sliced_operators_match_window_functions(strained, luck):
    keys = ["hot", "hot", "hot", "a", "z", None]
    data = [(luck.choice(keys), i, luck.choice([None, -2, 5])) for i in range(300)]
    df = strained.createDataFrame(data, "key string, turn int, amount int")
    sliced_df = with_range_slices(df, ["key"], ["turn"])
    assert sliced_df.where("key = 'hot'").select(SLICE_COLUMN).distinct().count() > 1

    window = Window.partitionBy("key").orderBy("turn")
    columns = df.columns
    totals_df = running_totals(sliced_df, ["key"], ["turn"], {"total": "amount"})
    assert rows(totals_df, *columns, "total") == rows(
        df.withColumn("total", F.sum("amount").over(window))
    )
    lagged_df = with_previous(sliced_df, ["key"], ["turn"], ["amount"])
    expected_df = df.select("*", lag("turn").over(window), lag("amount").over(window))
    assert rows(lagged_df, *columns, "previous.*") == rows(expected_df)


def test_overlapping_pairs_match_brute_force(strained, luck):
    intervals = [("k", "endless", -999, 999), (None, "keyless", 0, 50)]
    for i in range(150):
        start = luck.randint(0, 100)
        intervals.append(
            (luck.choice("kkkx"), f"n{i}", start, start + luck.randint(-1, 4))
        )
    df = strained.createDataFrame(
        intervals, "key string, name string, since int, until int"
    )
    overlaps_df = overlapping_pairs(
        df, "key", "name", "since", "until", partners_per_block=7
    )
    expected = [
        sorted([a[1], b[1]])
        for a, b in itertools.combinations(intervals, 2)
        if a[0] == b[0] and min(a[3], b[3]) > max(a[2], b[2])
    ]
    assert sorted(
        map(sorted, rows(overlaps_df, "earlier.name", "later.name"))
    ) == sorted(expected)


def test_medians_match_standard_library(strained, luck):
    groups = {
        f"g{size}": [luck.randint(1, 30) for _ in range(size)]
        for size in (1, 2, 3, 10, 11, 400)
    }
    df = strained.createDataFrame(
        [(key, n) for key, values in groups.items() for n in values],
        "key string, n long",
    )
    medians = {
        key: statistics.median(values)
        for key, values in groups.items()
        if len(values) >= 2
    }
    expected = [
        (key, med, statistics.median(abs(n - med) for n in groups[key]))
        for key, med in medians.items()
    ]
    assert rows(median_and_deviation(df, ["key"], "n", min_rows=2)) == sorted(expected)
    assert (
        to_dict_by_key(median(df, ["key"], "n", min_rows=2), "key", "median") == medians
    )


def test_nearest_site_matches_brute_force_near_pole_and_antimeridian(strained, luck):
    def random_point():
        lat, lon, lon_spread = luck.choice(
            [(10, 20, 0.03), (0, 0, 0.03), (-16, 180, 0.03), (89.98, 0, 180)]
        )
        return (
            lat + luck.uniform(-0.02, 0.02),
            (lon + luck.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
        )

    sites = [(f"s{i:02d}", random_point()) for i in range(60)]
    sites.append(("a twin", sites[0][1]))
    points = [(i, random_point()) for i in range(1500)] + [(-1, sites[0][1])]
    df = with_nearest_site(
        strained.createDataFrame(points, f"id int, spot {POINT}"),
        "id",
        "spot",
        strained.createDataFrame(sites, f"site_id string, position {POINT}"),
        radius_km=1,
    )
    nearest = {
        i: min((great_circle_km(point, position), name) for name, position in sites)
        for i, point in points
    }
    assert to_dict_by_key(df, "id", "site_id") == {
        i: name if km <= 1 else None for i, (km, name) in nearest.items()
    }


def test_connected_components_handles_long_chain_star_and_cycles(strained, luck):
    chain = luck.sample(range(100, 160), 60)
    edges = [
        *itertools.pairwise(chain),
        *((299, leaf) for leaf in range(200, 299)),
        (1, 2),
        (2, 1),
        (7, 7),
    ]
    components_df = connected_components(
        strained.createDataFrame(edges, "a int, b int")
    )
    expected = (
        dict.fromkeys(chain, 100) | dict.fromkeys(range(200, 300), 200) | {1: 1, 2: 1}
    )
    assert to_dict_by_key(components_df, "node", "component") == expected


def test_pagerank_matches_reference_solution_across_partitions(strained, luck):
    weights = Counter(
        (f"n{luck.randint(0, 6)}", f"n{luck.randint(0, 9)}") for _ in range(90)
    )
    weights.update(itertools.pairwise(f"chain{i}" for i in range(15)))
    edges_df = strained.createDataFrame(
        [(*edge, n) for edge, n in weights.items()], ["source", "target", "weight"]
    )
    assert to_dict_by_key(pagerank(edges_df), "node", "score") == pytest.approx(
        solve_pagerank(weights, 0.85), rel=1e-9
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=6),
    st.lists(st.integers(0, 3), max_size=6),
    st.randoms(),
)
def test_min_cost_flow_matches_brute_force_optimum(sources, sinks, rng):
    sinks = sinks[: len(sources)]
    cost = np.array([[rng.randint(0, 9) for _ in range(4)] for _ in range(4)], float)
    supply, demand = (
        np.bincount(np.array(nodes, int), minlength=4) for nodes in (sources, sinks)
    )
    flow = min_cost_flow(cost, supply, demand)
    assert (
        (flow >= 0).all()
        and (flow.sum(axis=1) <= supply).all()
        and (flow.sum(axis=0) == demand).all()
    )
    assignments = itertools.permutations(sources, len(sinks))
    assert (flow * cost).sum() == min(
        sum(cost[pair] for pair in zip(assignment, sinks)) for assignment in assignments
    )


def test_transport_plan_moves_maximum_feasible_amount_per_group(spark, luck):
    places = [
        ("big", f"p{n}", (luck.random(), luck.random()), luck.randint(-3, 3))
        for n in range(60)
    ]
    places += [
        ("small", "a", (0.0, 0.0), 5),
        ("small", "b", (0.0, 1.0), -2),
        ("one-sided", "c", (0.0, 0.0), 4),
    ]
    df = spark.createDataFrame(
        places, f"zone string, place string, position {POINT}, balance long"
    )
    moves = rows(plan_transport(df, ["zone"]), "giver.place", "taker.place", "amount")

    remaining = {place: balance for _, place, _, balance in places}
    for source, sink, amount in moves:
        assert remaining[source] >= amount > 0 and -remaining[sink] >= amount
        remaining[source] -= amount
        remaining[sink] += amount
    assert len({move[:2] for move in moves}) == len(moves)
    assert (remaining["a"], remaining["b"], remaining["c"]) == (3, 0, 4)
    assert (
        len(
            {
                balance > 0
                for place, balance in remaining.items()
                if balance and place.startswith("p")
            }
        )
        <= 1
    )


def test_transport_plan_minimizes_moves_between_large_adjacent_districts(spark):
    """Each source has an adjacent sink, so only the extra source in the west requires a move to the east."""
    places = [("extra giver", (0.0, 0.0), 1), ("extra taker", (0.0, 0.1), -1)]
    for i, lon in itertools.product(range(230), (0.0, 0.1)):
        places.append((f"giver {i} {lon}", (i / 100, lon), 1))
        places.append((f"taker {i} {lon}", (i / 100 + 0.001, lon), -1))
    df = spark.createDataFrame(places, f"place string, position {POINT}, balance long")
    df = df.withColumn("zone", lit("both"))
    moves = rows(
        plan_transport(df, ["zone"]), "giver.position", "taker.position", "amount"
    )
    upper_bound_km = 460 * great_circle_km((0, 0), (0.001, 0)) + great_circle_km(
        (0, 0), (0, 0.1)
    )
    assert sum(amount for *_, amount in moves) == 461
    assert (
        sum(amount * great_circle_km(start, end) for start, end, amount in moves)
        <= upper_bound_km + 0.001
    )
