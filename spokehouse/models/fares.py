"""The tariff, learnt from what riders were charged, to find overcharges and lost revenue.

A fare is a fee plus a rate per minute and one per kilometre, all of which depend on the plan and the bike's type. The
wrong charges that the audit is after are in the training data too, so the fit is by iteratively reweighted least
squares: each pass all but ignores the trips that the pass before missed by far. A pass is one aggregation, and its
three normal equations are solved in place, so the number of plans is not limited.
"""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr

from spokehouse.operators.joins import lookup_join
from spokehouse.sources.scratch import IterationCheckpointer

# From the most to the least particular. A trip is priced by the first of its tariffs that has enough history.
_TARIFF_KEYS = (
    "to_json(struct(plan_type, bike_type))",
    "'plan ' || plan_type",
    "'all'",
)

_FEATURES = ("1D", "(duration_sec / 60)", "distance_km")

# Keeps the equations solvable where a feature never varies.
_RIDGE_PENALTY = 1e-7


def priced_trips(trips: DataFrame, bikes: DataFrame) -> DataFrame:
    """The trips that have a start, and a price, duration and distance that are not negative, with their bike's type."""
    usable = trips.where(
        "start_time IS NOT NULL AND price >= 0 AND duration_sec >= 0 AND distance_km >= 0"
    )
    typed = lookup_join(usable, bikes.select("bike_id", "bike_type"), "bike_id")
    return typed.select(
        "rental_id",
        "start_time",
        "plan_type",
        "bike_type",
        "duration_sec",
        "distance_km",
        "price",
    )


def fit_tariffs(trips: DataFrame, passes: int = 5, min_trips: int = 30) -> DataFrame:
    """For each ``tariff``, its ``rates``: the fee, the price per minute and the price per kilometre."""
    rows = trips.selectExpr(
        f"explode(array_compact(array({', '.join(_TARIFF_KEYS)}))) AS tariff", "*"
    )
    medians = rows.groupBy("tariff").agg(
        count("*").alias("trips"),
        expr("array(percentile_approx(price, 0.5), 0D, 0D) AS rates"),
        expr(f"percentile_approx({' + '.join(_FEATURES)}, 0.9) AS long_trip"),
    )
    state = IterationCheckpointer(trips.sparkSession)
    usable = medians.where(f"trips >= {min_trips} OR tariff = 'all'")
    tariffs = state.advance(
        usable.withColumn("scale", expr("greatest(rates[0], 0.01)"))
    )
    for _ in range(passes):
        tariffs = state.advance(
            _fit_reweighted(lookup_join(rows, tariffs, "tariff", "inner"))
        )
    return tariffs.select("tariff", "rates")


def audit_fares(trips: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Each trip's price, the ``expected_price``, which is 0 if nothing was learnt, and the ``price_gap`` between."""
    for level, key in enumerate(_TARIFF_KEYS):
        candidates = tariffs.withColumnRenamed("rates", f"rates_{level}")
        trips = lookup_join(trips.withColumn("tariff", expr(key)), candidates, "tariff")
    rates = coalesce(*(f"rates_{level}" for level in range(len(_TARIFF_KEYS))))
    return trips.withColumn("rates", rates).selectExpr(
        "rental_id",
        "price",
        f"greatest({_expected_fare_sql()}, 0) AS expected_price",
        "price - expected_price AS price_gap",
    )


def _expected_fare_sql() -> str:
    return " + ".join(
        f"rates[{place}] * {feature}" for place, feature in enumerate(_FEATURES)
    )


def _fit_reweighted(rows: DataFrame) -> DataFrame:
    """One weighted fit. Weights fall with the miss, on a scale that halves each time, and for absurdly long trips."""
    plausible = f"pow(least(long_trip / ({' + '.join(_FEATURES)}), 1), 2)"
    weighted = rows.withColumn(
        "weight",
        expr(f"{plausible} / (1 + pow((price - ({_expected_fare_sql()})) / scale, 2))"),
    )
    terms = [*_FEATURES, "price"]
    products = combinations_with_replacement(range(len(terms)), 2)
    sums = weighted.groupBy("tariff", "long_trip", "scale").agg(
        *(
            expr(f"sum(weight * {terms[a]} * {terms[b]}) / sum(weight) AS s{a}{b}")
            for a, b in products
        )
    )

    def determinant(replaced: int | None) -> str:
        """Of the normal equations, with one column replaced by their right-hand side as in Cramer's rule."""

        def entry(row: int, column: int) -> str:
            plain = (
                f"s{row}3"
                if column == replaced
                else f"s{min(row, column)}{max(row, column)}"
            )
            return (
                f"({plain} * {1 + _RIDGE_PENALTY}D + {_RIDGE_PENALTY}D)"
                if row == column != replaced
                else plain
            )

        def diagonals(direction: int) -> str:
            return " + ".join(
                " * ".join(entry(n, (first + direction * n) % 3) for n in range(3))
                for first in range(3)
            )

        return f"({diagonals(1)} - ({diagonals(-1)}))"

    rates = ", ".join(
        f"{determinant(place)} / {determinant(None)}" for place in range(len(_FEATURES))
    )
    return sums.selectExpr(
        "tariff", "long_trip", "scale / 2 AS scale", f"array({rates}) AS rates"
    )
