"""Remove passages that occur more than once in the corpus, using fixed-block anchors.

Each text is split into blocks of half a window, so every window contains a complete block. Only these blocks are
indexed, but the index is probed at every word, so any other occurrence of a window hits its block regardless of offset.
Each hit is then extended in both directions and compared on the actual words with all other occurrences of the block at
once. Matches that reach the window length are merged into maximal repeats. Occurrences are never compared pairwise.
"""

from collections import Counter
from itertools import accumulate, chain

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from spokehouse.llm.anchor_index import Hits
from spokehouse.llm.repeats import RepeatSearch, Segment, TaskSizes, remove_repeats
from spokehouse.llm.rolling import NO_RUNS, Runs, minimizers, window_hashes

_NO_HIT = np.iinfo(np.uint64).max


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, sizes: TaskSizes = TaskSizes()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed``, removed word ``spans`` and remaining ``text``.

    A word is removed if it is among ``min_words`` consecutive words that also occur at any other position in the input,
    including in the same text. All occurrences are removed. Words are split on ASCII whitespace, and the remaining
    words are joined with single spaces.

    Null or empty text has no words. Each row is a separate document regardless of its integer id, so null ids are
    preserved and duplicate rows count as repeats of each other. Empty input returns no rows, and other columns are
    ignored.
    """
    deduplicated = remove_repeats(docs, BlockAnchors(min_words), sizes)
    return deduplicated.selectExpr(
        "doc_id", "length AS n_words", "n_removed", "spans", "string(kept) AS text"
    )


class BlockAnchors(RepeatSearch):
    bytes_per_probe = 6
    spares_first = False

    def __init__(self, window: int):
        self.window = window
        self._block = (window + 1) // 2

    def split(self, text: bytes) -> list[bytes]:
        return text.split()

    def join(self, parts: list[list[bytes]]) -> bytes:
        return b" ".join(chain.from_iterable(parts))

    def probes(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        hashes = self._rolling_hashes(units)
        return hashes, hashes[:: self._block]

    def suspects(self, units: list[bytes], hits: Hits) -> Runs:
        """Anchor each window at its smallest hit. Identical windows have the same hits, so they get the same anchor."""
        hashes = self._rolling_hashes(units)
        is_hit = hits.contain(hashes)
        if not is_hit.any():
            return NO_RUNS
        runs = minimizers(
            np.where(is_hit, hashes, _NO_HIT), self.window - self._block + 1
        )
        return runs.where(runs.anchors != _NO_HIT)

    def windows(self, text: bytes) -> list[bytes]:
        """Return the segment's windows: the hit block extended to the window length at each left/right alignment."""
        starts = list(accumulate((len(word) + 1 for word in text.split()), initial=0))
        return [
            text[start : end - 1] for start, end in zip(starts, starts[self.window :])
        ]

    def spared(self, segments: list[Segment]) -> np.ndarray:
        """Flag the windows to retain: those that occur exactly once across all segments and their copies."""
        windows_by_segment = [self.windows(segment.text) for segment in segments]
        window_counts = Counter()
        for segment, windows in zip(segments, windows_by_segment):
            window_counts.update(windows * min(segment.copies, 2))
        return np.array(
            [
                window_counts[window] == 1
                for window in chain.from_iterable(windows_by_segment)
            ]
        )

    def _rolling_hashes(self, words: list[bytes]) -> np.ndarray:
        """Hash the block-sized window starting at each word. All hashes are below the ``_NO_HIT`` sentinel."""
        return (
            window_hashes(
                np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)),
                self._block,
            )
            >> 1
        )
