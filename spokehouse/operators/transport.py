"""Minimum-distance transport from surplus to deficit locations, solved for many groups in parallel."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, explode, pandas_udf, sort_array, struct

from spokehouse.functions.geo import EARTH_RADIUS_KM, to_cartesian_km


def plan_transport(balances: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the minimum-distance transfers that move the lesser of each group's total surplus and total deficit.

    ``balances`` has the ``keys``, a ``place``, its ``position`` and an integer ``balance``. Each transfer has the
    keys, an ``amount``, and ``giver`` and ``taker`` structs with place and position. Each group is solved in a single
    task. It has one row per place, so its size is bounded by the number of locations, regardless of trip volume.
    """
    member = struct(struct("place", "position").alias("site"), "balance", "x", "y", "z")
    # The solver is expensive relative to its input size, so AQE must not coalesce these partitions.
    num_partitions = int(balances.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = (
        balances.where("balance != 0")
        .repartition(num_partitions, *keys)
        .withColumns(to_cartesian_km("position"))
        .groupBy(*keys)
        .agg(sort_array(collect_list(member)).alias("members"))
    )
    plan = pandas_udf(_solve_transport_groups, "array<array<bigint>>")(
        "members.balance", "members.x", "members.y", "members.z"
    )
    return groups.withColumn("move", explode(plan)).selectExpr(
        *keys,
        "members[move[0]].site AS giver",
        "members[move[1]].site AS taker",
        "move[2] AS amount",
    )


def _solve_transport_groups(
    balances: pd.Series, xs: pd.Series, ys: pd.Series, zs: pd.Series
) -> pd.Series:
    """Return each group's transfers as rows of source index, target index and amount."""
    diameter, plans = 2 * EARTH_RADIUS_KM, []
    for balance, *coordinates in zip(balances, xs, ys, zs):
        sources, targets = np.flatnonzero(balance > 0), np.flatnonzero(balance < 0)
        chords = np.sqrt(
            sum(
                np.subtract.outer(axis[sources], axis[targets]) ** 2
                for axis in coordinates
            )
        )
        # Round to whole millimetres so sums are exact and floating-point error cannot produce a false shorter path.
        cost = np.rint(1e6 * diameter * np.arcsin(np.minimum(1, chords / diameter)))
        if balance.sum() >= 0:
            flow = min_cost_flow(cost, balance[sources], -balance[targets])
        else:
            flow = min_cost_flow(cost.T, -balance[targets], balance[sources]).T
        rows, columns = np.nonzero(flow)
        plans.append(
            np.column_stack(
                [sources[rows], targets[columns], flow[rows, columns]]
            ).tolist()
        )
    return pd.Series(plans, dtype=object)


def min_cost_flow(
    cost: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Compute the minimum-cost flow by successive shortest paths. Total ``supply`` must cover total ``demand``."""
    flow = np.zeros(cost.shape, np.int64)
    supply, demand = supply.copy(), demand.copy()
    while demand.any():
        target_predecessors, source_predecessors = _shortest_paths(cost, flow, supply)
        for target in np.flatnonzero(demand):
            source = target_predecessors[target]
            forward_edges, reverse_edges = [(source, target)], []
            while (previous_target := source_predecessors[source]) >= 0:
                reverse_edges.append((source, previous_target))
                source = target_predecessors[previous_target]
                forward_edges.append((source, previous_target))
            amount = min(
                supply[source], demand[target], *(flow[edge] for edge in reverse_edges)
            )
            for edge in forward_edges:
                flow[edge] += amount
            for edge in reverse_edges:
                flow[edge] -= amount
            supply[source] -= amount
            demand[target] -= amount
    return flow


def _shortest_paths(
    cost: np.ndarray, flow: np.ndarray, supply: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Bellman-Ford from sources with remaining supply. Exhausted sources are reached via reverse residual edges."""
    reverse_cost = np.where(flow > 0, -cost, np.inf)
    source_dist = np.where(supply > 0, 0, np.inf)
    target_dist = np.full(cost.shape[1], np.inf)
    target_predecessors = np.full(cost.shape[1], -1)
    source_predecessors = np.full(cost.shape[0], -1)

    def relax(
        path_costs: np.ndarray, dist: np.ndarray, predecessors: np.ndarray
    ) -> bool:
        min_costs = path_costs.min(axis=1)
        improved = min_costs < dist
        dist[improved], predecessors[improved] = (
            min_costs[improved],
            path_costs.argmin(axis=1)[improved],
        )
        return improved.any()

    while relax(cost.T + source_dist, target_dist, target_predecessors) and relax(
        reverse_cost + target_dist, source_dist, source_predecessors
    ):
        pass
    return target_predecessors, source_predecessors
