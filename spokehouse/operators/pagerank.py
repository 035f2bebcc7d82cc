"""Join-based weighted PageRank, accelerated by extrapolation.

With uniform teleportation, the scores are proportional to the solution of ``x = 1 + damping * P'x``, so dangling
nodes need no special case. Each step propagates the residual along the edges with one join and one sum. Plain
iteration converges slowly on loosely connected clusters, such as cities. Every few steps, the scores are therefore
updated by the linear combination of residuals that minimises the remaining residual (restarted GMRES). Only the
residuals' dot products are collected to the driver.
"""

from itertools import combinations_with_replacement
from math import inf

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from spokehouse.operators.joins import lookup_join, union_all
from spokehouse.sources.scratch import IterationCheckpointer, materialize


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    steps_per_pass: int = 10,
) -> DataFrame:
    """Return ``weight_in``, ``weight_out`` and the PageRank ``score`` for each ``node``.

    ``edges`` has ``source``, ``target`` and ``weight`` columns. The scores sum to 1, and the relative error of
    each is at most about twice ``tolerance``.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, weight_in, weight_out)"
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(
            *(F.sum(name).alias(name) for name in ("weight_in", "weight_out"))
        )
    )
    normalized_edges = lookup_join(
        edges, nodes.selectExpr("node AS source", "weight_out"), "source"
    ).selectExpr(
        "source AS node",
        "target",
        f"{damping}D * weight / weight_out AS share",
        "0D AS own",
    )
    # Self-loops carry each node's existing columns forward, so the query plan stays linear instead of branching.
    transitions = materialize(
        union_all(
            [
                normalized_edges,
                nodes.selectExpr("node", "node AS target", "0D AS share", "1D AS own"),
            ]
        )
    )

    def propagate(state: DataFrame, new_column_expr: str) -> DataFrame:
        passthrough_exprs = (
            f"sum(own * {name}) AS {name}" for name in state.columns[1:]
        )
        contributions = lookup_join(transitions, state, "node", "inner").groupBy(
            col("target").alias("node")
        )
        return contributions.agg(*map(expr, (*passthrough_exprs, new_column_expr)))

    checkpointer, state = IterationCheckpointer(edges.sparkSession), nodes.selectExpr(
        "node", f"1 / (1 - {damping}D) AS mass"
    )
    residual_bound, extrapolate = inf, True
    while True:
        state = propagate(state, "1 + sum((share - own) * mass) AS r0")
        for step in range(steps_per_pass):
            state = propagate(state, f"sum(share * r{step}) AS r{step + 1}")
        state = checkpointer.advance(state)
        weights = (
            _solve_extrapolation_weights(state, steps_per_pass)
            if extrapolate
            else np.ones(steps_per_pass)
        )
        correction = " + ".join(f"{weight}D * r{n}" for n, weight in enumerate(weights))
        residual_reduction = " + ".join(
            f"{weight}D * (r{n} - r{n + 1})" for n, weight in enumerate(weights)
        )
        state = state.selectExpr(
            "node",
            f"mass + {correction} AS mass",
            f"abs(r0 - ({residual_reduction})) AS left",
        )
        total_mass, max_residual, total_residual = state.agg(
            F.sum("mass"), F.max("left"), F.sum("left")
        ).first()
        if not max_residual or max_residual <= tolerance:
            return nodes.join(
                state.select("node", (col("mass") / lit(total_mass)).alias("score")),
                "node",
            )
        # Plain iteration is guaranteed to converge at this rate. Disable extrapolation if it converges more slowly.
        residual_bound, extrapolate = (
            total_residual * damping**steps_per_pass,
            extrapolate and total_residual <= residual_bound,
        )
        state = state.drop("left")


def _solve_extrapolation_weights(state: DataFrame, steps: int) -> np.ndarray:
    """Solve for the coefficients of ``r0``, ``r1``, ... in the score update that minimises the remaining residual."""
    pairs = list(combinations_with_replacement(range(steps + 1), 2))
    products = expr(f"posexplode(array({', '.join(f'r{a} * r{b}' for a, b in pairs)}))")
    gram = np.zeros((steps + 1, steps + 1))
    for pair_index, dot_product in (
        state.select(products).groupBy("pos").sum("col").collect()
    ):
        gram[pairs[pair_index]] = gram[pairs[pair_index][::-1]] = dot_product
    differences = np.eye(steps, steps + 1) - np.eye(steps, steps + 1, 1)
    return (
        1
        + np.linalg.lstsq(
            differences @ gram @ differences.T, differences @ gram[-1], rcond=1e-14
        )[0]
    )
