"""Profile and monitor the raw feeds before deduplication or filtering."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    lit,
    percentile,
    sha2,
    to_json,
    unhex,
    unix_seconds,
    when,
)

from spokehouse.feeds import (
    ARRIVAL_ORDER,
    FEEDS,
    FILE_NAME,
    LOADED_AT,
    ROW_NUMBER,
    Feed,
    Layer,
)
from spokehouse.functions import parsing
from spokehouse.functions.rules import first_matching_rule
from spokehouse.functions.times import explode_date_range, to_utc_date
from spokehouse.operators.dedup import earliest_per_key
from spokehouse.operators.joins import union_all

# Feed columns that are not free text, keyed by their parser.
TYPED_COLUMNS = {
    parsing.number: (
        "latitude",
        "longitude",
        "odometer_km",
        "battery_level",
        "distance_km",
        "price",
    ),
    parsing.whole_number: ("capacity", "duration_sec"),
    parsing.date: (
        "install_date",
        "purchase_date",
        "last_service_date",
        "dob",
        "registration_date",
    ),
    parsing.clock_time: ("start_time", "end_time"),
    parsing.boolean: ("is_student", "is_flagged"),
    parsing.point: ("start_gps", "end_gps"),
}

# Time zone of the dock clocks.
LOCAL_ZONE = "+05:30"


def profile_columns(raw: Layer) -> DataFrame:
    """Count null, blank, distinct and unparseable values in every feed column.

    Values are pre-aggregated before the shuffle and parsing, so each distinct string is parsed only once.
    Columns are identified by index rather than by name to reduce shuffle size.
    """
    feed_columns = [(feed, column) for feed in FEEDS for column in feed.columns]

    def unpivot_feed(feed: Feed) -> DataFrame:
        stack_args = ", ".join(
            f"{feed_columns.index((feed, column))}, {column}" for column in feed.columns
        )
        return raw.of(feed).selectExpr(
            f"stack({len(feed.columns)}, {stack_args}) AS (slot, text)"
        )

    def is_column_in(columns: Collection[str]) -> Column:
        return col("slot").isin(
            [
                index
                for index, (_, column) in enumerate(feed_columns)
                if column in columns
            ]
        )

    is_parseable = coalesce(
        *(
            when(is_column_in(cols), parse("text").isNotNull())
            for parse, cols in TYPED_COLUMNS.items()
        )
    )
    value_counts = (
        union_all(map(unpivot_feed, FEEDS))
        .groupBy("slot", "text")
        .agg(count("*").alias("copies"))
    )
    # Placeholders ensure one output row per column, even for an empty table.
    placeholders = value_counts.sparkSession.range(
        len(feed_columns), numPartitions=1
    ).selectExpr("int(id) AS slot", "0L AS copies")
    name_structs = ", ".join(
        f"struct('raw_{feed.name}' AS table_name, '{column}' AS column_name)"
        for feed, column in feed_columns
    )
    return (
        union_all([value_counts, placeholders])
        .withColumn("readable", is_parseable)
        .groupBy("slot")
        .agg(
            F.sum("copies").alias("row_count"),
            expr("sum(if(text IS NULL, copies, 0)) AS null_count"),
            expr("sum(if(trim(text) = '', copies, 0)) AS blank_count"),
            count("text").alias("distinct_count"),
            expr("bigint(max(length(text))) AS max_length"),
            expr(
                "sum(int(NOT readable) * if(trim(text) != '', copies, 0)) AS unparseable_count"
            ),
        )
        .withColumn("name", expr(f"array({name_structs})[slot]"))
        .selectExpr("name.*", "* EXCEPT (slot, name)")
    )


def find_duplicate_keys(raw: Layer) -> DataFrame:
    """Return each duplicate key with its row count and number of distinct versions.

    Versions are compared by SHA-256 digest to avoid shuffling full records.
    """

    def summarize_keys(feed: Feed) -> DataFrame:
        digest = unhex(sha2(to_json(array(*feed.columns)), 256))
        versions = (
            raw.of(feed)
            .dropna(subset=feed.key)
            .groupBy(feed.key, digest)
            .agg(
                count("*").alias("copies"),
                F.min(LOADED_AT).alias("first"),
                F.max(LOADED_AT).alias("last"),
            )
        )
        return versions.groupBy(
            lit(feed.name).alias("entity"), col(feed.key).alias("record_key")
        ).agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            F.min("first").alias("first_loaded_at"),
            F.max("last").alias("last_loaded_at"),
        )

    return union_all(map(summarize_keys, FEEDS)).where("row_count > 1")


def arrival_delays(
    raw_rentals: DataFrame, late_days: int = 1, very_late_days: int = 30
) -> DataFrame:
    """Count new, duplicate and late rentals per load date. Delay is the days from a rental's end to its first load."""
    rentals = raw_rentals.where("rental_id IS NOT NULL").withColumn(
        "load_date", to_utc_date(LOADED_AT)
    )
    with_delay = rentals.withColumn(
        "delay", datediff("load_date", parsing.clock_time("end_time").cast("date"))
    )
    new_counts = (
        earliest_per_key(with_delay, ["rental_id"], ARRIVAL_ORDER)
        .groupBy("load_date")
        .agg(
            count("*").alias("new_rentals"),
            expr(f"count_if(delay > {late_days}) AS late_rentals"),
            expr(f"count_if(delay > {very_late_days}) AS very_late_rentals"),
            F.max("delay").alias("max_delay_days"),
        )
    )
    daily_counts = (
        rentals.groupBy("load_date")
        .agg(count("*").alias("all_rows"))
        .join(new_counts, "load_date", "left")
    )
    return daily_counts.fillna(
        0, ["new_rentals", "late_rentals", "very_late_rentals"]
    ).selectExpr(
        "load_date",
        "new_rentals",
        "all_rows - new_rentals AS repeat_rows",
        "late_rentals",
        "very_late_rentals",
        "max_delay_days",
    )


def daily_volumes(
    raw: Layer,
    first_day: date,
    last_day: date,
    lookback_days: int = 28,
    min_history_days: int = 7,
    alert_factor: float = 3,
    min_baseline_rows: int = 10,
) -> DataFrame:
    """Count rows per feed and load date, with an ``alert`` for large deviations from the trailing median baseline.

    A day is LOW or HIGH when it is off by more than ``alert_factor``, and MISSING when it has no rows. Feeds with a
    baseline below ``min_baseline_rows`` are too irregular for MISSING or LOW alerts. Days before a feed's first load
    are excluded from its history, and there is no baseline or alert until it has ``min_history_days`` of history.
    The window functions run over one row per feed and day.
    """
    lookback_start = first_day - timedelta(days=lookback_days)
    loads = union_all(
        raw.of(feed).select(lit(feed.name).alias("entity"), LOADED_AT) for feed in FEEDS
    )
    entities = loads.sparkSession.range(1).select(
        explode(lit([feed.name for feed in FEEDS])).alias("entity")
    )
    date_spine = entities.withColumn(
        "load_date", explode_date_range(lit(lookback_start), lit(last_day))
    )
    feed_window = Window.partitionBy("entity").orderBy("load_date")
    lookback_window = feed_window.rowsBetween(-lookback_days, -1)
    has_history = count("history").over(lookback_window) >= min(
        min_history_days, lookback_days
    )
    alert_rules = {
        "MISSING": f"usual_rows >= {min_baseline_rows} AND row_count = 0",
        "LOW": f"usual_rows >= {min_baseline_rows} AND row_count * {alert_factor} < usual_rows",
        "HIGH": f"row_count > {alert_factor} * usual_rows AND row_count > {alert_factor} * {min_baseline_rows}",
    }
    return (
        union_all([loads.withColumn("load_date", to_utc_date(LOADED_AT)), date_spine])
        .groupBy("entity", "load_date")
        .agg(count(LOADED_AT).alias("row_count"))
        .withColumn(
            "history", when(F.sum("row_count").over(feed_window) > 0, col("row_count"))
        )
        .withColumn(
            "usual_rows",
            when(has_history, percentile("history", 0.5).over(lookback_window)),
        )
        .where(col("load_date").between(first_day, last_day))
        .drop("history")
        .withColumn("alert", first_matching_rule(alert_rules, "NONE"))
    )


def convert_times_to_utc(
    raw_rentals: DataFrame, local_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Convert each raw rental row's start and end times to UTC. Times without an offset are in ``local_zone``."""
    utc_times = raw_rentals.select(
        FILE_NAME,
        ROW_NUMBER,
        LOADED_AT,
        "rental_id",
        parsing.parse_zoned_timestamp("start_time", local_zone).alias("start_utc"),
        parsing.parse_zoned_timestamp("end_time", local_zone).alias("end_utc"),
    )
    return utc_times.withColumn(
        "elapsed_sec", unix_seconds("end_utc") - unix_seconds("start_utc")
    )
