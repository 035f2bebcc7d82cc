"""Upserts, snapshot diffs and SCD Type 2 history, each implemented as a single join.

Both sides have one row per key, so none of these joins can be skewed.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, explode, expr, isnull, lit, when, xxhash64

from spokehouse.functions.rules import all_matching_rules, first_matching_rule
from spokehouse.operators.bloom import BloomFilter
from spokehouse.operators.joins import KeySet, null_safe_join_condition
from spokehouse.sources.scratch import materialize


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Collection[str],
) -> DataFrame:
    """Return ``target`` with ``source`` upserted: insert new keys and update only ``update_columns`` for existing ones.

    Source nulls overwrite target values, key matching is null-safe, and no rows are deleted.
    """

    def build_merge_expr(column: str) -> str:
        preferred, fallback = (
            ("new", "old") if column in update_columns else ("old", "new")
        )
        return f"if({preferred}._present, {preferred}.{column}, {fallback}.{column}) AS {column}"

    return _join_old_and_new(target, source, keys, "full").selectExpr(
        *map(build_merge_expr, target.columns)
    )


def table_changes(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    ignore: Collection[str] = (),
) -> DataFrame:
    """Return one row per key that differs between two snapshots, without comparing the ``ignore`` columns.

    ``change_type`` is INSERT, UPDATE or DELETE. Each row has the new values, or the old values for a
    delete. For an update, ``changed_columns`` lists the columns that differ, sorted by name.
    """
    diff_conditions = {
        column: f"NOT old.{column} <=> new.{column}"
        for column in sorted({*after.columns} - {*ignore})
    }
    change_type_rules = {
        "INSERT": "old._present IS NULL",
        "DELETE": "new._present IS NULL",
        "UPDATE": " OR ".join(diff_conditions.values()),
    }
    values = [
        expr(f"if(new._present, new.{column}, old.{column}) AS {column}")
        for column in after.columns
    ]
    changes = _join_old_and_new(before, after, keys, "full").select(
        *values,
        first_matching_rule(change_type_rules, "NONE").alias("change_type"),
        when(
            expr("old._present AND new._present"), all_matching_rules(diff_conditions)
        ).alias("changed_columns"),
    )
    return changes.where("change_type != 'NONE'")


def find_changed_keys(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find the keys that ``table_changes`` would report by comparing 64-bit row hashes."""
    # xxhash64 skips nulls, so null indicators are needed to detect a value moving to an adjacent column.
    hash_inputs = (
        part for column in after.columns for part in (isnull(column), column)
    )
    row_hash = xxhash64(*hash_inputs).alias("digest")
    joined = _join_old_and_new(
        before.select(*keys, row_hash), after.select(*keys, row_hash), keys, "full"
    )
    coalesced_keys = (coalesce(f"new.{key}", f"old.{key}").alias(key) for key in keys)
    return joined.where("NOT old.digest <=> new.digest").select(*coalesced_keys)


def stored_changes(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    ignore: Collection[str] = (),
) -> DataFrame:
    """Compute ``table_changes`` for snapshots that are cheaper to scan several times than to shuffle in full.

    Rows that a Bloom filter identifies as definitely new become inserts without a shuffle. The rest are compared
    eagerly by hash, and full rows are joined only where the hashes differ.
    """
    bloom_filter = BloomFilter(before.select(*keys))
    snapshots = (df.drop(*ignore) for df in (before, bloom_filter.candidates(after)))
    changed_keys = KeySet(materialize(find_changed_keys(*snapshots, keys)))
    inserts = table_changes(before.limit(0), bloom_filter.cleared(after), keys, ignore)
    return inserts.unionByName(
        table_changes(
            changed_keys.among(before), changed_keys.among(after), keys, ignore
        )
    )


def new_versions(
    current: DataFrame, source: DataFrame, key: str, tracked: Sequence[str], day: date
) -> DataFrame:
    """Return the rows to upsert, by key and ``start_date``, to apply ``source`` to an SCD Type 2 dimension.

    A change in a ``tracked`` column, including to or from null, closes the current version and opens a new
    one. A second change on the same day overwrites that day's version. Null keys are skipped.
    """
    has_changed = " OR ".join(
        f"NOT old.{column} <=> new.{column}" for column in tracked
    )
    joined = _join_old_and_new(current, source.dropna(subset=key), [key], "right")
    closes = f"({has_changed}) AND old.start_date < DATE '{day}'"
    return _build_scd2_rows(
        joined,
        key,
        tracked,
        day,
        closes,
        opens=f"old._present IS NULL OR {has_changed}",
    )


def deferred_versions(
    current: DataFrame, source: DataFrame, key: str, tracked: Sequence[str], day: date
) -> DataFrame:
    """Like ``new_versions``, for consumers that expect the history a single SQL MERGE produces.

    MERGE applies one action per source row, so the replacement version is not inserted until the next run. It also
    misses changes to or from null, and reinserts null keys on every run.
    """
    has_changed = " OR ".join(f"old.{column} != new.{column}" for column in tracked)
    joined = _join_old_and_new(current.dropna(subset=key), source, [key], "right")
    return _build_scd2_rows(
        joined, key, tracked, day, closes=has_changed, opens="old._present IS NULL"
    )


def _join_old_and_new(
    old: DataFrame, new: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with the aliases ``old`` and ``new``. Keys are nullable, so ``_present`` marks which sides have the row."""
    old, new = (df.withColumn("_present", lit(True)) for df in (old, new))
    return old.alias("old").join(
        new.alias("new"), null_safe_join_condition("old", "new", keys), how
    )


def _build_scd2_rows(
    joined: DataFrame,
    key: str,
    tracked: Sequence[str],
    day: date,
    closes: str,
    opens: str,
) -> DataFrame:
    effective_date = f"DATE '{day}'"
    actions = joined.withColumn(
        "_action", explode(all_matching_rules({"close": closes, "open": opens}))
    )
    return actions.selectExpr(
        f"new.{key}",
        *(
            f"if(_action = 'open', new.{column}, old.{column}) AS {column}"
            for column in tracked
        ),
        f"if(_action = 'open', {effective_date}, old.start_date) AS start_date",
        f"if(_action = 'open', NULL, {effective_date}) AS end_date",
        "_action = 'open' AS is_current",
    )
