"""Join, key lookup and union helpers."""

from collections.abc import Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from spokehouse.operators.bloom import BloomFilter
from spokehouse.sources.scratch import materialize

# Avoiding a shuffle of a very large table justifies a much larger broadcast than the session's threshold allows.
MAX_BROADCAST_KEY_BYTES = 128 * 1024 * 1024

# Per-value overhead in a join's hash table.
_BYTES_PER_FIELD = 96


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    condition: str = "true",
) -> DataFrame:
    """Equi-join ``facts`` to ``dimension`` with an optional extra ``condition``, tolerating key skew in ``facts``.

    Spark broadcasts the dimension if it is under the session's broadcast threshold. Otherwise, adaptive
    execution splits a hot key over many tasks, but only if both sides come straight from a shuffle
    and nothing downstream relies on the join's partitioning. A dimension that was just deduplicated or
    aggregated on the key breaks the first condition, and a following group-by the second. Joining on a
    hash of the key as well gives the join a partitioning of its own, which restores both.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_their_{key}" for key in keys}
    hash_condition = (
        f"xxhash64(string({keys[0]})) = xxhash64(string({key_aliases[keys[0]]}))"
    )
    join_condition = " AND ".join(
        [
            hash_condition,
            *(f"{left} = {right}" for left, right in key_aliases.items()),
            f"({condition})",
        ]
    )
    return facts.join(
        dimension.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())


class KeySet:
    """A set of batch keys for null-safe lookups in a large table.

    Key statistics are computed first. The key range is pushed down to the scan, and since ids increase over time,
    this skips history older than the batch's oldest correction. Keys that fit in ``max_bytes`` are broadcast,
    so the remaining rows are filtered without a shuffle. A larger batch falls back to a shuffle join, restricted
    to the rows that pass a Bloom filter of its keys.
    """

    def __init__(self, keys: DataFrame, max_bytes: int = MAX_BROADCAST_KEY_BYTES):
        self._given, self._max_bytes = keys, max_bytes
        self._in_range, estimated_bytes = _compute_key_stats(keys)
        self._fits = estimated_bytes <= max_bytes
        self._keys = broadcast(keys) if self._fits else keys.distinct()

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in this set."""
        pruned = df.where(self._in_range)
        return _join_on_keys(
            pruned if self._fits else self._filter.candidates(pruned),
            self._keys,
            "left_semi",
        )

    def not_among(self, df: DataFrame) -> DataFrame:
        if self._fits:
            return _join_on_keys(df, self._keys, "left_anti")
        false_positives = _join_on_keys(
            self._filter.candidates(df), self._keys, "left_anti"
        )
        return self._filter.cleared(df).unionByName(false_positives)

    def narrowed_to(self, df: DataFrame) -> "KeySet":
        """Return a set matching the same rows in ``df``. A large batch of mostly new keys becomes broadcastable."""
        if self._fits:
            return self
        existing_keys = df.where(self._in_range).select(self._given.columns)
        return KeySet(
            materialize(_join_on_keys(existing_keys, self._keys, "left_semi")),
            self._max_bytes,
        )

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column ``flag_col`` to ``df`` indicating whether each row's key is in this set.

        Intended for foreign key checks, where most keys match. If the set is too large to broadcast, a key-only
        shuffle finds the keys of ``df`` that are missing from it, and rows are checked against those instead.
        """
        if self._fits:
            return self._marked(df, flag_col, "IS NOT NULL")
        referenced_keys = df.select(self._given.columns).distinct()
        missing_keys = KeySet(
            materialize(_join_on_keys(referenced_keys, self._keys, "left_anti")),
            self._max_bytes,
        )
        if missing_keys._fits:
            return missing_keys._marked(df, flag_col, "IS NULL")
        rows_by_flag = {True: missing_keys.not_among(df), False: missing_keys.among(df)}
        return union_all(
            rows.withColumn(flag_col, lit(is_found))
            for is_found, rows in rows_by_flag.items()
        )

    def _marked(self, df: DataFrame, flag_col: str, null_check: str) -> DataFrame:
        keys = broadcast(
            self._given.distinct().withColumn("_present", lit(True))
        ).alias("given")
        joined = df.alias("stored").join(
            keys,
            null_safe_join_condition("stored", "given", self._given.columns),
            "left",
        )
        return joined.selectExpr(
            "stored.*", f"given._present {null_check} AS {flag_col}"
        )

    @cached_property
    def _filter(self) -> BloomFilter:
        return BloomFilter(self._given)


def null_safe_join_condition(left: str, right: str, keys: Sequence[str]) -> Column:
    """Build a null-safe equality condition on ``keys`` between two aliased DataFrames."""
    return expr(" AND ".join(f"{left}.{key} <=> {right}.{key}" for key in keys))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def _compute_key_stats(keys: DataFrame) -> tuple[Column, int]:
    """Return a key range predicate that never evaluates to null, and the estimated broadcast size in bytes."""
    row_bytes_sql = " + ".join(
        f"{_BYTES_PER_FIELD} + coalesce(octet_length(string({key})), 0)"
        for key in keys.columns
    )
    range_aggs = (
        expr(f"struct(string(min({key})), string(max({key})), any({key} IS NULL))")
        for key in keys.columns
    )
    total_bytes, *ranges = keys.agg(expr(f"sum({row_bytes_sql})"), *range_aggs).first()
    if total_bytes is None:
        return lit(False), 0

    in_range = lit(True)
    for (key, dtype), (min_value, max_value, has_null) in zip(keys.dtypes, ranges):
        key_col = col(key)
        in_bounds = (
            False
            if min_value is None
            else key_col.between(lit(min_value).cast(dtype), lit(max_value).cast(dtype))
        )
        in_range &= (
            (key_col.isNull() | in_bounds)
            if has_null
            else (key_col.isNotNull() & in_bounds)
        )
    return in_range, total_bytes


def _join_on_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    return df.alias("stored").join(
        keys.alias("given"),
        null_safe_join_condition("stored", "given", keys.columns),
        how,
    )
