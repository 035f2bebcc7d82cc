"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Fingerprints within Hamming distance d differ in at most d of their blocks, so they match on the rest (Manku, Jain
and Das Sarma, 2007). Each way of excluding d of 3d blocks gives a join key covering two thirds of the bits. A bucket
that is still oversized is split in the same way on the excluded bits. Its fingerprints are distinct, so a few splits
bound the size of every bucket without missing any near-duplicate pair.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from spokehouse.llm.expressions import null_to_empty
from spokehouse.llm.tables import (
    DOCUMENT_KEY,
    document_key,
    join_findings,
    materialize_for_join,
)
from spokehouse.operators.components import connected_components
from spokehouse.operators.joins import lookup_join, union_all
from spokehouse.sources.scratch import materialize

SHINGLE_SEED = 42

# Maximum number of fingerprints compared pairwise. Larger buckets are split, not truncated.
MAX_BUCKET_SIZE = 256

_SHINGLE_BATCH_SIZE = 65_536


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit fingerprint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Text shorter than a shingle is treated as a
    single shingle. Null or blank text has fingerprint zero.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_fingerprint(value.as_py(), shingle_words) for value in texts),
            pa.int64(),
        )

    return compute_fingerprints(null_to_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest id in the
    connected component. Texts are not truncated; null and blank texts share fingerprint zero. Duplicate rows are
    preserved. Rows with a null id are linked as usual, and a component with only null ids has a null ``component_id``.
    Empty input returns no rows, and other columns are ignored.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(members, component_ids, "component").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one full row per group: the smallest id, nulls last, with ties broken deterministically."""
    members = _assign_components(docs, shingle_words, max_distance)
    key_counts = members.groupBy("component", *DOCUMENT_KEY).count()
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
    ranked = lookup_join(
        key_counts,
        key_counts.groupBy("component").agg(F.min(sort_key).alias("best")),
        "component",
    )
    flagged = ranked.select(
        *DOCUMENT_KEY, "count", sort_key.eqNullSafe(col("best")).alias("stays")
    )
    duplicate_keys = materialize_for_join(
        flagged.where("NOT stays OR count > 1").drop("count")
    )

    row = struct("doc.*")
    tied_rows = join_findings(docs, duplicate_keys.where("stays"), "left_semi")
    deduplicated_ties = tied_rows.groupBy(*document_key()).agg(
        min_by(row, xxhash64(to_json(row))).alias("row")
    )
    return join_findings(docs, duplicate_keys, "left_anti").union(
        deduplicated_ties.select("row.*")
    )


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct fingerprints, with the same components as all near-duplicate pairs."""
    bucket_keys = ["mask", "key"]
    entries = _assign_buckets(
        fingerprints, max_distance, max(max_bucket_size, 2**max_distance)
    )
    buckets = entries.groupBy(bucket_keys).agg(
        collect_list("fingerprint").alias("others")
    )
    fingerprint = col("fingerprint")
    neighbours = F.filter(
        "others",
        lambda other: (other < fingerprint)
        & (bit_count(other.bitwiseXOR(fingerprint)) <= max_distance),
    )
    adjacency_lists = entries.join(buckets, bucket_keys).select(
        "fingerprint", neighbours.alias("close")
    )
    # A task's edges depend on its batches. Materialize them so a shuffle never mixes output from two task attempts.
    return materialize(
        adjacency_lists.mapInArrow(_reduce_to_spanning_edges, "a long, b long")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, fingerprint and ``component``, the smallest fingerprint in its connected component."""
    rows = materialize(
        docs.select(
            *document_key(), simhash(col("text"), shingle_words).alias("fingerprint")
        )
    )
    components = connected_components(
        link_similar_fingerprints(rows.select("fingerprint").distinct(), max_distance)
    )
    joined = lookup_join(
        rows, components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    return joined.withColumn("component", coalesce("component", "fingerprint"))


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Assign fingerprints to buckets by bit ``mask`` and masked value ``key``, dropping singleton buckets."""
    pending, masks, finalized = (
        fingerprints.withColumn("mask", lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        expanded_mask = explode(
            _mask_expansion_map(masks, max_distance)[col("mask")]
        ).alias("mask")
        entries = pending.select("fingerprint", expanded_mask).withColumn(
            "key", expr("fingerprint & mask")
        )
        if finalized:
            entries = entries.distinct()
        bucket_sizes = entries.groupBy("key", "mask").count().where("count > 1")
        candidates = materialize(
            lookup_join(entries, bucket_sizes, ["key", "mask"], "inner")
        )
        finalized.append(candidates.where(col("count") <= max_bucket_size))
        pending = candidates.where(col("count") > max_bucket_size).select(
            "fingerprint", "mask"
        )
        masks = [row.mask for row in pending.select("mask").distinct().collect()]
    return union_all(finalized).drop("count")


def _mask_expansion_map(masks: list[int], max_distance: int) -> Column:
    """Build a map literal from each mask in ``masks`` to its expanded masks."""
    literals_by_mask = {
        mask: ", ".join(f"{expanded}L" for expanded in _expand_mask(mask, max_distance))
        for mask in masks
    }
    entries = ", ".join(
        f"{mask}L, array({literals})" for mask, literals in literals_by_mask.items()
    )
    return expr(f"map({entries})")


def _expand_mask(mask: int, max_distance: int) -> set[int]:
    """Return the masks that extend ``mask`` with all but ``max_distance`` blocks of its unset bits."""
    unset_bits = [1 << bit for bit in range(63)] + [-(1 << 63)]
    unset_bits = [bit for bit in unset_bits if not mask & bit]
    num_blocks = min(3 * max_distance, len(unset_bits))
    blocks = [sum(unset_bits[block::num_blocks]) for block in range(num_blocks)]
    return {~sum(excluded) for excluded in combinations(blocks, max_distance)}


def _reduce_to_spanning_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch's adjacency lists to at most one edge per fingerprint using union-find."""
    for batch in batches:
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while (parent := parents.get(node, node)) != node:
                parents[node] = parents.get(parent, parent)
                node = parents[node]
            return node

        for fingerprint, neighbours in zip(
            batch["fingerprint"].to_pylist(), batch["close"].to_pylist()
        ):
            for neighbour in neighbours:
                low, high = sorted((find_root(fingerprint), find_root(neighbour)))
                if low != high:
                    parents[high] = low
        nodes = list(parents)
        yield pa.record_batch(
            [pa.array(nodes, pa.int64()), pa.array(map(find_root, nodes), pa.int64())],
            ["a", "b"],
        )
