"""Remove byte substrings that occur earlier in the corpus, using suffix arrays.

In a suffix array, all occurrences of a string are adjacent, earliest first (Lee et al., "Deduplicating Training
Data Makes Language Models Better", 2022). A global array is not needed. Suffixes with the same leading window share a
minimizer, the substring of that window with the smallest hash, so they are partitioned by minimizer and each partition
is sorted independently (see ``suffix_sort``). A suffix with a unique minimizer has no duplicate and is not shuffled.
"""

import numpy as np
from pyspark.sql import DataFrame

from spokehouse.llm.anchor_index import Hits
from spokehouse.llm.repeats import RepeatSearch, Segment, TaskSizes, remove_repeats
from spokehouse.llm.rolling import Runs, minimizers, substring_hashes
from spokehouse.llm.suffix_sort import sort_suffixes

_SUFFIX_BATCH_SIZE = 256 * 1024


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, sizes: TaskSizes = TaskSizes()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``n_removed``, removed byte ``spans`` and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it is in a substring of ``min_bytes`` bytes that also occurs earlier in the
    input: under a smaller integer id, or earlier in the same text. A span boundary may fall inside a multi-byte
    character, so ``kept`` is binary.

    Null text is treated as empty, and null ids sort last. Duplicate rows count as one document and get the same result,
    while different texts with the same id are ordered deterministically. Empty input returns no rows, and other columns
    are ignored.
    """
    return remove_repeats(docs, SortedSuffixes(min_bytes), sizes).withColumnRenamed(
        "length", "n_bytes"
    )


class SortedSuffixes(RepeatSearch):
    spares_first = True

    def __init__(self, window: int):
        # Longer minimizers match fewer common phrases but change more often. A 100-byte window uses 64 bytes.
        self.window = window
        self._anchor = 1 << max((window * 3 // 4).bit_length() - 1, 0)
        self.bytes_per_probe = (window - self._anchor + 2) / 2

    def split(self, text: bytes) -> bytes:
        return text

    def join(self, parts: list[bytes]) -> bytes:
        return b"".join(parts)

    def probes(self, units: bytes) -> tuple[np.ndarray, np.ndarray]:
        anchors = self._minimizers(units).anchors
        return anchors, anchors

    def suspects(self, units: bytes, hits: Hits) -> Runs:
        runs = self._minimizers(units)
        return runs.where(hits.contain(runs.anchors))

    def windows(self, text: bytes) -> list[bytes]:
        return [
            text[start : start + self.window]
            for start in range(len(text) - self.window + 1)
        ]

    def spared(self, segments: list[Segment]) -> np.ndarray:
        """Retain a suffix if its longest common prefix with the previous suffix array entry is shorter than a window."""
        counts = [segment.count for segment in segments]
        starts = np.arange(sum(counts)) + np.repeat(
            np.arange(len(counts)) * (self.window - 1), counts
        )
        text = b"".join(segment.text for segment in segments)
        suffix_array, lcp = sort_suffixes(text, starts, self.window)
        is_first = np.zeros(len(text), bool)
        is_first[suffix_array] = lcp < self.window
        return is_first[starts]

    def _minimizers(self, text: bytes) -> Runs:
        batch_runs = []
        for offset in range(0, max(len(text), 1), _SUFFIX_BATCH_SIZE):
            hashes = substring_hashes(
                text[offset : offset + _SUFFIX_BATCH_SIZE + self.window - 1],
                self._anchor,
            )
            runs = minimizers(hashes, self.window - self._anchor + 1)
            batch_runs.append(runs._replace(starts=runs.starts + offset))
        return (
            batch_runs[0]
            if len(batch_runs) == 1
            else Runs(*map(np.concatenate, zip(*batch_runs)))
        )
