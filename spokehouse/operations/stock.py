"""Station availability: the time during which a station had both a bike and a free dock.

No feed reports occupancy, so stock starts at half the capacity and is updated from trips. Available time is
accumulated at state transitions: becoming available adds the rest of the period, and becoming unavailable
subtracts it. This avoids looking up the next event's timestamp.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    floor,
    grouping,
    row_number,
    sort_array,
    struct,
)

from spokehouse.functions.numbers import percentage
from spokehouse.functions.times import (
    SECONDS_PER_DAY,
    clock,
    ntz_to_epoch_seconds,
    epoch_seconds,
)
from spokehouse.operations.flows import flow_per_second
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.ordered import SLICE_COLUMN, running_totals
from spokehouse.sources.scratch import materialize
from spokehouse.validation.verdicts import filter_valid

_OPENING_STOCK = "capacity div 2"


def availability(
    trips: DataFrame, stations: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute availability over ``[start, end)``, allowing stock to go negative or exceed capacity."""
    flow = _flow_in_period(trips, start, end).select(
        "station_id", SLICE_COLUMN, "event_time", "seconds_left", "net_flow"
    )
    cumulative_flow = running_totals(
        flow, ["station_id"], ["event_time"], {"moved": "net_flow"}
    )
    effects = (
        lookup_join(cumulative_flow, _station_capacities(stations), "station_id")
        .withColumn("stock", expr(f"{_OPENING_STOCK} + moved"))
        .groupBy("station_id")
        .agg(
            expr(
                f"sum({_availability_credit_sql('stock - net_flow', 'stock', 'seconds_left')}) AS credit"
            ),
            F.sum("net_flow").alias("stock_change"),
        )
    )
    period_seconds = epoch_seconds(end) - epoch_seconds(start)
    return _apply_stock_effects(stations, effects, period_seconds).select(
        "station_id",
        "capacity",
        "available_seconds",
        percentage("available_seconds", str(period_seconds)).alias("availability_pct"),
        "final_stock",
    )


def bounded_availability(
    trips: DataFrame,
    stations: DataFrame,
    start: datetime,
    end: datetime,
    events_per_run: int = 2_000,
) -> DataFrame:
    """Compute availability with stock clamped to [0, capacity], counting departures when empty and arrivals when full.

    Clamped stock depends on the full event order, but short runs of events can be replayed in parallel. A run adds
    its net flow to the opening stock and clamps the result between the closing stocks for an empty and a full start.
    Folding over these three values per run gives each run's opening stock. Within a second, arrivals are applied first.
    """
    closing_bounds = {
        name: expr(
            f"aggregate(events, {opening_stock}, (stock, event) -> {_stock_after_event_sql('stock')})"
        )
        for name, opening_stock in (("from_empty", "0L"), ("from_full", "capacity"))
    }
    runs = _split_into_runs(_flow_in_period(trips, start, end), events_per_run)
    runs = materialize(
        lookup_join(
            runs, _station_capacities(stations), "station_id", "inner"
        ).withColumns(closing_bounds)
    )

    replay_sql = f"""aggregate(
        events,
        struct(opening AS stock, 0L AS credit, 0L AS full_arrivals, 0L AS empty_departures),
        (was, event) -> struct(
            {_stock_after_event_sql("was.stock")} AS stock,
            was.credit + {_availability_credit_sql("was.stock", _stock_after_event_sql("was.stock"), "event.seconds_left")} AS credit,
            was.full_arrivals + greatest(was.stock + event.arrivals - capacity, 0) AS full_arrivals,
            was.empty_departures + greatest(event.departures - {_stock_after_arrivals_sql("was.stock")}, 0) AS empty_departures
        )
    )"""
    replayed = runs.join(
        _compute_opening_stocks(runs), ["station_id", "run"], "left"
    ).withColumn("closing", expr(replay_sql))
    effects = replayed.groupBy("station_id").agg(
        *(
            F.sum(f"closing.{name}").alias(name)
            for name in ("credit", "full_arrivals", "empty_departures")
        ),
        expr("sum(closing.stock - opening) AS stock_change"),
    )
    result = _apply_stock_effects(
        stations, effects, epoch_seconds(end) - epoch_seconds(start)
    )
    return result.select(
        "station_id",
        "empty_departures",
        "full_arrivals",
        "available_seconds",
        "final_stock",
    )


def availability_by_zone(
    station_metrics: DataFrame, stations: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Roll up ``bounded_availability`` by city zone, with a network total row flagged by ``is_network``."""
    zone_rollup = station_metrics.join(
        stations.select("station_id", "city_zone"), "station_id"
    ).rollup("city_zone")
    totals = zone_rollup.agg(
        (grouping("city_zone") == 1).alias("is_network"),
        count("*").alias("stations"),
        *(
            F.sum(name).alias(name)
            for name in ("empty_departures", "full_arrivals", "available_seconds")
        ),
    )
    availability_pct = percentage(
        "available_seconds", f"stations * {epoch_seconds(end) - epoch_seconds(start)}"
    )
    return totals.withColumn("availability_pct", availability_pct).drop(
        "available_seconds"
    )


def _split_into_runs(flow: DataFrame, events_per_run: int) -> DataFrame:
    """Split each station-week into runs of at most ``events_per_run`` time-ordered ``events``, with sort key ``run``."""
    row_index = (
        row_number().over(
            Window.partitionBy("station_id", SLICE_COLUMN).orderBy("event_time")
        )
        - 1
    )
    return (
        flow.withColumn("part", floor(row_index / events_per_run))
        .groupBy("station_id", SLICE_COLUMN, "part")
        .agg(
            F.min("event_time").alias("run"),
            expr(
                "sort_array(collect_list(struct(seconds_left, arrivals, departures)), false) AS events"
            ),
            F.sum("net_flow").alias("shift"),
        )
        .drop(SLICE_COLUMN, "part")
    )


def _compute_opening_stocks(runs: DataFrame) -> DataFrame:
    """Compute each run's opening stock. The period length bounds the runs collected per station, regardless of trip count."""
    closing_stock_sql = "least(greatest(element_at(stocks, -1) + next.shift, next.from_empty), next.from_full)"
    opening_stocks_sql = f"aggregate(runs, array({_OPENING_STOCK}), (stocks, next) -> array_append(stocks, {closing_stock_sql}))"
    return (
        runs.groupBy("station_id", "capacity")
        .agg(
            sort_array(
                collect_list(struct("run", "shift", "from_empty", "from_full"))
            ).alias("runs")
        )
        .selectExpr(
            "station_id",
            f"inline(arrays_zip(runs.run, {opening_stocks_sql})) AS (run, opening)",
        )
    )


def _flow_in_period(trips: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the per-second flow within the period, in weekly slices of at most 604,800 rows per station."""
    flow = flow_per_second(trips).where(
        (col("event_time") >= clock(start)) & (col("event_time") < clock(end))
    )
    with_seconds_left = flow.withColumn(
        "seconds_left", epoch_seconds(end) - ntz_to_epoch_seconds("event_time")
    )
    return with_seconds_left.withColumn(
        SLICE_COLUMN, expr(f"-seconds_left div {7 * SECONDS_PER_DAY}")
    )


def _station_capacities(stations: DataFrame) -> DataFrame:
    return filter_valid(stations).select("station_id", "capacity")


def _apply_stock_effects(
    stations: DataFrame, effects: DataFrame, period_seconds: int
) -> DataFrame:
    """Apply ``credit`` and ``stock_change`` to each station's opening state. Both are zero if it had no events."""
    return (
        _station_capacities(stations)
        .join(effects, "station_id", "left")
        .fillna(0)
        .withColumn(
            "available_seconds",
            expr(f"{_is_available_sql(_OPENING_STOCK)} * {period_seconds}L + credit"),
        )
        .withColumn("final_stock", expr(f"{_OPENING_STOCK} + stock_change"))
    )


def _is_available_sql(stock: str) -> str:
    return f"int({stock} > 0 AND {stock} < capacity)"


def _availability_credit_sql(
    stock_before: str, stock_after: str, seconds_left: str
) -> str:
    return f"({_is_available_sql(stock_after)} - {_is_available_sql(stock_before)}) * {seconds_left}"


def _stock_after_arrivals_sql(stock: str) -> str:
    return f"least({stock} + event.arrivals, capacity)"


def _stock_after_event_sql(stock: str) -> str:
    return f"greatest({_stock_after_arrivals_sql(stock)} - event.departures, 0)"
