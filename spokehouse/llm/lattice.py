"""Max-plus algebra over the SentencePiece lattice of a text split into chunks.

The state at a chunk boundary is the piece that covers it. A chunk's transfer matrix holds the best score from each
state at its left boundary to each state at its right boundary. The max-plus product of two adjacent chunks' matrices
is the transfer matrix of their concatenation.
"""

import re
from collections import defaultdict
from functools import cache

import numpy as np

from spokehouse.llm.piece_model import SPACE, PieceModel

Piece = tuple[int, int]

_FIRST_WORD_END = re.compile(f"[^{SPACE}](?={SPACE})")
_LAST_WORD_END = re.compile(f".*[^{SPACE}](?={SPACE})", re.DOTALL)


class Chunk:
    """The span of ``text`` between two boundaries. ``text`` includes context on each side for the longest piece.

    If no piece can span two words, all paths segment the chunk's interior words identically. Those words add a constant
    to every matrix entry, so they are excluded from the lattice and reinserted during the backtrace.
    """

    def __init__(self, model: PieceModel, text: str, left_cut: int, right_cut: int):
        first_match = model.splits_words and _FIRST_WORD_END.search(
            text, left_cut, right_cut + 1
        )
        last_match = first_match and _LAST_WORD_END.match(
            text, first_match.start(), right_cut + 1
        )
        start, end = (
            (first_match.end(), last_match.end())
            if first_match
            else (right_cut, right_cut)
        )
        self._model = model
        self._text = text[:start] + text[end:]
        self._middle = text[start:end]
        self._middle_start = start
        self._left_cut, self._right_cut = left_cut, right_cut - len(self._middle)
        self._entries, self._exits = self._states(self._left_cut), self._states(
            self._right_cut
        )

    def transfer_matrix(self) -> np.ndarray:
        matrix = np.full((len(self._entries), len(self._exits)), -np.inf)
        for (entry, exit_piece), (score, _) in self._best_paths(self._entries).items():
            matrix[self._entries.index(entry), self._exits.index(exit_piece)] = score
        return matrix

    def backtrace(self, entry_state: int, exit_state: int) -> np.ndarray:
        """Return the token ids on the best path between two states. The exit piece belongs to the next chunk."""
        entry = self._entries[entry_state]
        _, path = self._best_paths([entry])[entry, self._exits[exit_state]]
        head, tail = [], []
        while path:
            start, end, path = path
            (head if start < self._middle_start else tail).extend(
                self._model.ids_at(self._text, start, end)[::-1]
            )
        middle = self._model.encode_words([self._middle]).values.to_numpy()
        return np.concatenate(
            [np.array(head[::-1], np.int32), middle, np.array(tail[::-1], np.int32)]
        )

    def _states(self, boundary: int) -> list[Piece]:
        starts = range(max(boundary - self._model.longest + 1, 0), boundary + 1)
        return [
            (start, end)
            for start in starts
            for end in self._model.piece_ends(self._text, start)
            if end > boundary
        ]

    def _best_paths(
        self, entries: list[Piece]
    ) -> dict[tuple[Piece, Piece], tuple[float, tuple]]:
        """Run Viterbi from all ``entries`` at once, returning the best score and backpointers per (entry, exit)."""
        model = self._model
        text = self._text
        may_follow = cache(self._model.may_follow)
        paths_by_end = defaultdict(dict)
        for start, end in entries:
            paths_by_end[end][(start, end), start] = (0.0, ())
        for position in range(self._left_cut + 1, self._right_cut + 1):
            ends = model.piece_ends(text, position)
            for (entry, start), (score, path) in paths_by_end.pop(position, {}).items():
                piece = text[start:position]
                score += model.score(piece)
                for end in ends:
                    best = paths_by_end[end].get((entry, position))
                    if (best is None or score > best[0]) and may_follow(
                        piece, text[position:end]
                    ):
                        paths_by_end[end][entry, position] = (
                            score,
                            (start, position, path),
                        )
        return {
            (entry, (start, end)): best
            for end, paths in paths_by_end.items()
            for (entry, start), best in paths.items()
        }


def max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the state at each boundary on the best path through consecutive chunks, including both endpoints.

    The up-sweep multiplies adjacent matrices until one remains. The down-sweep then resolves the state between each
    pair from the pair's entry and exit states.
    """
    if len(matrices) == 1:
        return [
            int(state)
            for state in np.unravel_index(matrices[0].argmax(), matrices[0].shape)
        ]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer_states = find_best_states(
        [max_plus_product(*pair) for pair in pairs] + matrices[2 * len(pairs) :]
    )
    states = []
    for (left, right), entry_state, exit_state in zip(
        pairs, outer_states, outer_states[1:]
    ):
        states += [
            entry_state,
            int((left[entry_state] + right[:, exit_state]).argmax()),
        ]
    return states + outer_states[len(pairs) :]
