"""Shared Spark job for word- and byte-level exact deduplication: find every text window that occurs more than once.

Shuffling every window would move many times the corpus size. Instead, each window has an *anchor*, a shorter substring
that depends only on the window's content, so identical windows have identical anchors.

1. Documents are partitioned into *packs* of a few megabytes. This is the only full-text shuffle; each pass rereads it.
2. Each pack sends four bytes per distinct probe to hash shards, which return the *hits*: anchors seen more than once.
3. Consecutive windows with the same hit anchor are shuffled as one *segment* of raw text to that anchor's task, which
   compares them exactly and returns the windows to retain. A window without a hit is never a duplicate.
4. Each pack removes the windows that have a hit and were not retained.

Three sources of skew are handled. Copies of a text are merged within a pack and salted across packs. Anchors are
counted per pack. The distinct segments of a skewed (``crowded``) anchor are probed again using full windows, and Spark
aggregates the windows that still hit individually.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from math import ceil
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from spokehouse.llm import anchor_index
from spokehouse.llm.anchor_index import Hits
from spokehouse.llm.expressions import null_to_empty
from spokehouse.llm.rolling import Runs
from spokehouse.llm.tables import materialize_for_join

# Per-row overhead added to the text size, so that large numbers of empty texts are salted too.
_ROW_BYTES = 64

# Documents with a null id sort last.
_NULL_ID_RANK = 2**63 - 1

_SEGMENT_BATCH_BYTES = 128 * 1024

_LOCATION_FIELDS = {
    "pack": pa.int64(),
    "text_hash": pa.int64(),
    "start": pa.int64(),
    "count": pa.int64(),
}
_RETAINED_SCHEMA = pa.schema(_LOCATION_FIELDS)
_SEGMENT_SCHEMA = pa.schema(
    {
        "rank": pa.int64(),
        **_LOCATION_FIELDS,
        "copies": pa.int64(),
        "anchor": pa.int64(),
        "text": pa.binary(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "length": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


@dataclass(frozen=True)
class TaskSizes:
    """Tuning parameters for how much data a task holds at a time. They do not affect results."""

    pack_bytes: int = 4 * 1024 * 1024
    probes_per_shard: int = 1_000_000
    segments_per_anchor: int = 4096


class Segment(NamedTuple):
    """The ``text`` of ``count`` consecutive windows from offset ``start`` in the document whose id is ``rank``."""

    rank: int
    pack: int
    text_hash: int
    start: int
    count: int
    copies: int
    anchor: int
    text: bytes


class RepeatSearch(ABC):
    """Strategy for splitting text into units, anchoring windows of ``window`` units, and choosing which to retain."""

    window: int
    bytes_per_probe: float
    spares_first: bool

    @abstractmethod
    def split(self, text: bytes) -> Sequence:
        """Split a text into units, such as words or bytes."""

    @abstractmethod
    def join(self, parts: list[Sequence]) -> bytes:
        """Join slices of units back into text."""

    @abstractmethod
    def probes(self, units: Sequence) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes to look up for a text and the subset to add to the index."""

    @abstractmethod
    def suspects(self, units: Sequence, hits: Hits) -> Runs:
        """Return the candidate duplicates: runs of windows whose anchor is a hit."""

    @abstractmethod
    def windows(self, text: bytes) -> list[bytes]:
        """Return the text of each window in a segment."""

    @abstractmethod
    def spared(self, segments: list[Segment]) -> np.ndarray:
        """Flag the windows to retain, given distinct segments in corpus order that contain all their occurrences."""


def remove_repeats(
    docs: DataFrame, search: RepeatSearch, sizes: TaskSizes
) -> DataFrame:
    """Return each row's ``doc_id``, ``length`` and ``n_removed`` in units, removed ``spans`` and ``kept`` bytes."""
    packs, num_packs = _assign_packs(docs, sizes.pack_bytes)
    shards = ceil(
        num_packs * sizes.pack_bytes / search.bytes_per_probe / sizes.probes_per_shard
    )

    def cogroup_with_packs(answers: DataFrame, func, schema: pa.Schema) -> DataFrame:
        cogrouped = packs.groupBy("pack").cogroup(answers.groupBy("pack"))
        return cogrouped.applyInArrow(
            lambda pack, rows: func(search, shards, pack, rows),
            from_arrow_schema(schema),
        )

    probes = packs.groupBy("pack").applyInArrow(
        lambda pack: _build_probes(search, shards, pack), anchor_index.PROBE_SCHEMA
    )
    hits = anchor_index.find_hits(probes, sizes.segments_per_anchor)
    non_skewed = cogroup_with_packs(
        hits, partial(_build_segments, crowded=False), _SEGMENT_SCHEMA
    )
    skewed = _split_skewed_anchors(
        cogroup_with_packs(
            hits, partial(_build_segments, crowded=True), _SEGMENT_SCHEMA
        ),
        search,
        num_packs,
        shards,
    )
    by_anchor = (
        non_skewed.repartition("anchor")
        .sortWithinPartitions("anchor")
        .unionByName(skewed)
    )
    retained = by_anchor.mapInArrow(
        partial(_find_retained_windows, search), from_arrow_schema(_RETAINED_SCHEMA)
    )
    return cogroup_with_packs(
        hits.unionByName(retained, allowMissingColumns=True),
        _deduplicate_pack,
        _RESULT_SCHEMA,
    )


def _assign_packs(docs: DataFrame, pack_bytes: int) -> tuple[DataFrame, int]:
    """Return the rows with their ``pack``, and the pack count. Copies of a text use as few packs as can hold them."""
    rows = docs.select(
        col("doc_id").cast("long"), null_to_empty("text").cast("binary").alias("text")
    )
    rows = rows.withColumn("digest", xxhash64("text"))
    size_bytes = F.sum(length("text").cast("long") + _ROW_BYTES)
    total_bytes = rows.agg(size_bytes).first()[0] or 0
    skewed_digests = (
        rows.groupBy("digest")
        .agg(F.ceil(size_bytes / pack_bytes).alias("salts"))
        .where("salts > 1")
    )
    num_packs = max(
        ceil(total_bytes / pack_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    salt = pmod(xxhash64("doc_id"), coalesce("salts", lit(1)))
    pack = pmod(xxhash64("digest", salt), lit(num_packs)).alias("pack")
    return (
        rows.join(materialize_for_join(skewed_digests), "digest", "left").select(
            pack, "doc_id", "text"
        ),
        num_packs,
    )


def _split_skewed_anchors(
    segments: DataFrame, search: RepeatSearch, num_buckets: int, shards: int
) -> DataFrame:
    """Split the segments of skewed anchors into segments that share no window, so any partition can evaluate them.

    Most skewed anchors are common phrases in different contexts. Probing avoids splitting those segments.
    """

    def deduplicate_segments(rows: DataFrame) -> DataFrame:
        first = F.min(struct("rank", "text_hash", "start", "pack", "count")).alias(
            "first"
        )
        return (
            rows.groupBy("text")
            .agg(first, F.sum("copies").alias("copies"))
            .select("first.*", "copies", "text")
        )

    def hash_windows(text: bytes) -> np.ndarray:
        return np.fromiter(map(xxh3_64_intdigest, search.windows(text)), np.uint64)

    def build_window_probes(bucket: pa.Table) -> pa.Table:
        probes = np.concatenate(
            [hash_windows(text) for text in bucket["text"].to_pylist()]
        )
        return anchor_index.build_probe_rows(
            bucket["lot"][0].as_py(), probes, probes, shards
        )

    def split_at_hits(bucket: pa.Table, answers: pa.Table) -> pa.Table:
        hits = Hits(answers["hits"], shards)
        subsegments = []
        for segment in _read_segments(bucket):
            units = search.split(segment.text)
            hit_offsets = np.flatnonzero(hits.contain(hash_windows(segment.text)))
            for start, end in pairwise(
                sorted(
                    {
                        0,
                        *hit_offsets.tolist(),
                        *(hit_offsets + 1).tolist(),
                        segment.count,
                    }
                )
            ):
                text = search.join([units[start : end + search.window - 1]])
                subsegments.append(
                    segment._replace(
                        start=segment.start + start, count=end - start, text=text
                    )
                )
        return _to_arrow_table(subsegments, _SEGMENT_SCHEMA)

    distinct = deduplicate_segments(segments).withColumn("anchor", xxhash64("text"))
    by_bucket = distinct.withColumn("lot", pmod("anchor", lit(num_buckets))).groupBy(
        "lot"
    )
    hits = anchor_index.find_hits(
        by_bucket.applyInArrow(build_window_probes, anchor_index.PROBE_SCHEMA)
    )
    subsegments = by_bucket.cogroup(hits.groupBy("pack")).applyInArrow(
        split_at_hits, from_arrow_schema(_SEGMENT_SCHEMA)
    )
    return deduplicate_segments(subsegments).withColumn("anchor", xxhash64("text"))


class _DistinctText(NamedTuple):
    """A distinct text within a pack and the ids of the rows that share it."""

    units: Sequence
    hash: int
    ids: list[int | None]


def _iter_distinct_texts(
    search: RepeatSearch, pack: pa.Table
) -> Iterator[_DistinctText]:
    ids_by_text = defaultdict(list)
    for doc_id, text in zip(pack["doc_id"].to_pylist(), pack["text"].to_pylist()):
        ids_by_text[text].append(doc_id)
    return (
        _DistinctText(search.split(text), xxh3_64_intdigest(text) >> 1, doc_ids)
        for text, doc_ids in ids_by_text.items()
    )


def _rank(doc_id: int | None) -> int:
    return _NULL_ID_RANK if doc_id is None else doc_id


def _to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return (
        pa.table([list(column) for column in zip(*rows)], schema=schema)
        if rows
        else schema.empty_table()
    )


def _read_segments(rows: pa.Table | pa.RecordBatch) -> Iterator[Segment]:
    return map(
        Segment._make,
        zip(*(rows[name].to_numpy(False).tolist() for name in Segment._fields)),
    )


def _build_probes(search: RepeatSearch, shards: int, pack: pa.Table) -> pa.Table:
    probes = [search.probes(text.units) for text in _iter_distinct_texts(search, pack)]
    return anchor_index.build_probe_rows(
        pack["pack"][0].as_py(), *map(np.concatenate, zip(*probes)), shards
    )


def _build_segments(
    search: RepeatSearch, shards: int, pack: pa.Table, answers: pa.Table, crowded: bool
) -> pa.Table:
    hits = Hits(answers["hits"], shards)
    skewed_hits = Hits(answers["crowded"], shards)
    if not (skewed_hits if crowded else hits):
        return _SEGMENT_SCHEMA.empty_table()
    pack_id, segments = pack["pack"][0].as_py(), []
    for text in _iter_distinct_texts(search, pack):
        runs = search.suspects(text.units, hits)
        rank = min(map(_rank, text.ids))
        for start, count, anchor in runs.where(
            skewed_hits.contain(runs.anchors) == crowded
        ).rows():
            segment_text = search.join(
                [text.units[start : start + count + search.window - 1]]
            )
            segments.append(
                Segment(
                    rank,
                    pack_id,
                    text.hash,
                    start,
                    count,
                    len(text.ids),
                    anchor,
                    segment_text,
                )
            )
    return _to_arrow_table(segments, _SEGMENT_SCHEMA)


def _find_retained_windows(
    search: RepeatSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segments in _batch_segments_by_anchor(batches):
        counts = np.array([segment.count for segment in segments])
        segment_offsets = np.cumsum(counts) - counts
        # Insert a False separator before each segment so that runs never cross segment boundaries.
        starts, ends = _find_true_runs(
            np.insert(search.spared(segments), segment_offsets, False)
        )
        segment_offsets += np.arange(1, len(segments) + 1)
        segment_indices = np.searchsorted(segment_offsets, starts, side="right") - 1
        runs = zip(
            map(segments.__getitem__, segment_indices),
            (starts - segment_offsets[segment_indices]).tolist(),
            (ends - starts).tolist(),
        )
        rows = [
            (segment.pack, segment.text_hash, segment.start + offset, count)
            for segment, offset, count in runs
        ]
        yield from _to_arrow_table(rows, _RETAINED_SCHEMA).to_batches()


def _batch_segments_by_anchor(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[Segment]]:
    """Yield CPU-cache-sized batches of distinct segments in corpus order, keeping each anchor in a single batch."""
    corpus_order = attrgetter("rank", "text_hash", "start")
    buffer, buffer_bytes = [], 0
    for _, group in groupby(
        chain.from_iterable(map(_read_segments, batches)), attrgetter("anchor")
    ):
        distinct: dict[bytes, Segment] = {}
        for segment in sorted(group, key=corpus_order):
            first = distinct.get(segment.text)
            distinct[segment.text] = (
                first._replace(copies=first.copies + segment.copies)
                if first
                else segment
            )
        buffer += distinct.values()
        buffer_bytes += sum(map(len, distinct))
        if buffer_bytes >= _SEGMENT_BATCH_BYTES:
            yield sorted(buffer, key=corpus_order)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield sorted(buffer, key=corpus_order)


def _deduplicate_pack(
    search: RepeatSearch, shards: int, pack: pa.Table, answers: pa.Table
) -> pa.Table:
    hits = Hits(answers["hits"], shards)
    retained_runs = defaultdict(list)
    rows = []
    locations = answers.select(["text_hash", "start", "count"]).drop_null()
    for text_hash, start, count in zip(
        *(column.to_numpy().tolist() for column in locations.columns)
    ):
        retained_runs[text_hash].append((start, count))
    for text in _iter_distinct_texts(search, pack):
        is_repeated = np.zeros(max(len(text.units) - search.window + 1, 0), bool)
        for start, count, _ in search.suspects(text.units, hits).rows():
            is_repeated[start : start + count] = True
        for start, count in retained_runs[text.hash]:
            is_repeated[start : start + count] = False
        first_result = duplicate_result = _remove_repeated_spans(
            search, text.units, is_repeated
        )
        if len(text.ids) > 1:
            duplicate_result = _remove_repeated_spans(
                search, text.units, np.ones_like(is_repeated)
            )
        first_rank = min(map(_rank, text.ids)) if search.spares_first else None
        rows += [
            (
                doc_id,
                *(first_result if _rank(doc_id) == first_rank else duplicate_result),
            )
            for doc_id in text.ids
        ]
    return _to_arrow_table(rows, _RESULT_SCHEMA)


def _remove_repeated_spans(
    search: RepeatSearch, units: Sequence, is_repeated: np.ndarray
) -> tuple[int, int, list, bytes]:
    """Merge overlapping or adjacent repeated windows into maximal spans and remove them."""
    spans = []
    for start, run_end in zip(
        *(boundaries.tolist() for boundaries in _find_true_runs(is_repeated))
    ):
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, run_end - 1 + search.window))
    boundaries = [0, *(boundary for span in spans for boundary in span), len(units)]
    retained_text = search.join(
        [units[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
    )
    return len(units), sum(end - start for start, end in spans), spans, retained_text


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
