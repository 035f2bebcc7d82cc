"""A sharded hash index that finds, for each pack of documents, the hashes that occur at least twice in the corpus.

Probes are batched into one row per pack and shard, so each costs four bytes rather than a row. The shard count grows
with the corpus, which keeps both shard size and the false positive rate (about 1 in 2,000) constant at any scale.
"""

from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Each entry is 31 hash bits followed by a flag bit that is set if the pack also indexes the hash.
PROBE_SCHEMA = "shard long, pack long, entries array<int>, counts array<int>"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NUM_SLOTS = 1 << 21


def build_probe_rows(
    pack_id: int, probes: np.ndarray, indexed: np.ndarray, num_shards: int
) -> pa.Table:
    """Build a pack's per-shard rows, which look up ``probes`` and add their subset ``indexed`` to the index."""
    codes, counts = np.unique(_codes(probes, num_shards), return_counts=True)
    codes[np.searchsorted(codes, _codes(indexed, num_shards))] |= 1
    offsets = np.append(
        np.flatnonzero(np.diff(codes >> 32, prepend=-1)), len(codes)
    ).astype(np.int32)
    return pa.table(
        {
            "shard": codes[offsets[:-1]] >> 32,
            "pack": np.full(len(offsets) - 1, pack_id),
            "entries": pa.ListArray.from_arrays(offsets, codes.astype(np.int32)),
            "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
        }
    )


def find_hits(probes: DataFrame, hot_key_threshold: float = inf) -> DataFrame:
    """Find each pack's indexed hashes probed more than once (``hits``) or ``hot_key_threshold`` times (``crowded``)."""

    def probe_shard(shard: pa.Table) -> pa.Table:
        entry_lists = shard["entries"].combine_chunks()
        entries = entry_lists.flatten().to_numpy().view(np.uint32)
        row_indices = entry_lists.value_parent_indices().to_numpy()
        hash_ids = pa.array(entries >> 1).dictionary_encode().indices.to_numpy()
        totals = np.bincount(hash_ids, pc.list_flatten(shard["counts"]).to_numpy())
        totals = np.where(np.bincount(hash_ids, entries & 1) > 0, totals, 0)[hash_ids]

        def select_codes_above(threshold: int) -> pa.ListArray:
            mask = totals > threshold
            offsets = np.searchsorted(
                row_indices[mask], np.arange(len(entry_lists) + 1)
            ).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets,
                shard["shard"][0].as_py() << 32 | entries[mask].astype(int) & ~1,
            )

        results = pa.table(
            {
                "pack": shard["pack"],
                "hits": select_codes_above(1),
                "crowded": select_codes_above(hot_key_threshold),
            }
        )
        return results.filter(pc.greater(pc.list_value_length(results["hits"]), 0))

    return probes.groupBy("shard").applyInArrow(
        probe_shard, "pack long, hits array<long>, crowded array<long>"
    )


class Hits:
    """Membership lookup over the hashes in one column of a pack's ``find_hits`` results."""

    def __init__(self, code_lists: pa.ChunkedArray, num_shards: int):
        self._codes = np.sort(pc.list_flatten(code_lists).to_numpy())
        self._shards = num_shards
        # Most lookups miss, so prefilter on the low bits to skip the binary search.
        self._occupied = np.zeros(_NUM_SLOTS, bool)
        self._occupied[self._codes & _NUM_SLOTS - 1] = True

    def __len__(self) -> int:
        return len(self._codes)

    def contain(self, hashes: np.ndarray) -> np.ndarray:
        codes = _codes(hashes, self._shards)
        mask = self._occupied[codes & _NUM_SLOTS - 1]
        candidates = codes[mask]
        mask[mask] = (
            self._codes.take(self._codes.searchsorted(candidates), mode="clip")
            == candidates
        )
        return mask


def _codes(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Encode each hash with its shard in the high 32 bits and its entry (indexed flag cleared) in the low 32 bits."""
    mixed = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER
    return ((mixed >> 32) % num_shards << 32 | mixed & 0xFFFFFFFE).view(np.int64)
