"""Brute-force reference implementations for results that have no SQL definition."""

from collections.abc import Mapping
from math import asin, cos, radians, sin, sqrt

import numpy as np
import pandas as pd


def great_circle_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = map(radians, a), map(radians, b)
    haversine = (
        sin((lat_b - lat_a) / 2) ** 2
        + cos(lat_a) * cos(lat_b) * sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * asin(sqrt(haversine))


def solve_pagerank(
    weights: Mapping[tuple[str, str], int], damping: float
) -> dict[str, float]:
    """Solve the PageRank equation as a dense linear system. Dangling nodes link uniformly to all nodes."""
    index = {
        node: i for i, node in enumerate({node for edge in weights for node in edge})
    }
    transitions = np.zeros((len(index), len(index)))
    for (source, target), weight in weights.items():
        transitions[index[source], index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(index)) - damping * transitions.T,
        np.full(len(index), (1 - damping) / len(index)),
    )
    return dict(zip(index, scores))


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC as the probability that a positive example outscores a negative one, with ties as half."""
    score_diffs = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def has_negative_cycle(
    cost: np.ndarray, flow: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> bool:
    """Check a transport plan's residual graph for a cost-reducing cycle using Floyd-Warshall."""
    supply_nodes = slice(0, len(supply))
    demand_nodes = slice(len(supply), -2)
    dist = np.full((len(supply) + len(demand) + 2,) * 2, np.inf)
    dist[supply_nodes, demand_nodes] = cost + 1e-5
    dist[demand_nodes, supply_nodes] = np.where(flow > 0, -cost, np.inf).T
    outflow = flow.sum(axis=1)
    inflow = flow.sum(axis=0)
    dist[-2, supply_nodes], dist[supply_nodes, -2] = np.where(
        outflow < supply, 0, np.inf
    ), np.where(outflow > 0, 0, np.inf)
    dist[demand_nodes, -1], dist[-1, demand_nodes] = np.where(
        inflow < demand, 0, np.inf
    ), np.where(inflow > 0, 0, np.inf)
    for via in range(len(dist)):
        dist = np.minimum(dist, dist[:, [via]] + dist[[via]])
    return bool((dist.diagonal() < 0).any())
