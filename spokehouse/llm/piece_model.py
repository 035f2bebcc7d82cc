"""A per-task SentencePiece model wrapper that provides lattice lookups and bulk encoding and decoding."""

import os
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

SPACE = "▁"

# Field numbers and an enum value from the public SentencePiece model protobuf schema.
_TRAINER_SPEC, _MODEL_TYPE, _BPE = 2, 3, 2

# Append to a serialized model to override its normalizer_spec: no character map, no dummy prefix, whitespace preserved.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

# SentencePiece scores an unknown character as the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0

# Limits on per-task memory usage.
_MAX_BATCH_BYTES = 1024 * 1024
_WORD_CACHE_SIZE = 400_000
_MAX_CACHED_WORD_LENGTH = 32


def read_tokenizer(name: str) -> bytes:
    """Read a tokenizer file by path, or by name from the ``TOKENIZER_DIR`` directory."""
    path = Path(name)
    return (
        path if path.exists() else Path(os.environ.get("TOKENIZER_DIR", "")) / name
    ).read_bytes()


class PieceModel:
    """A unigram or BPE model. Methods other than ``normalize`` and ``encode`` take normalized text."""

    def __init__(self, model_file: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model_file)
        self._verbatim = SentencePieceProcessor(
            model_proto=model_file + _NO_NORMALIZATION
        )
        self._is_bpe = (
            _fields(_fields(model_file).get(_TRAINER_SPEC, b"")).get(_MODEL_TYPE)
            == _BPE
        )
        self._ids = {}
        self._scores = {}
        self._byte_fallback = False
        surfaces = []
        for token_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                self._byte_fallback = True
                surfaces.append(bytes.fromhex(piece[3:5]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                self._ids[piece], self._scores[piece] = token_id, processor.get_score(
                    token_id
                )
                surfaces.append(piece.replace(SPACE, " ").encode())
        self._word_ids: dict[bytes, bytes] = {}
        self._surfaces = pa.array(surfaces, pa.binary())
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._dummy_prefix = b" " if processor.normalize("a").startswith(SPACE) else b""
        self.longest = max(map(len, self._ids))
        self.splits_words = not any(
            re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self._ids
        )

    def normalize(self, text: str) -> str:
        return self._library.normalize(text)

    def piece_ends(self, text: str, start: int) -> list[int]:
        """Return the end offsets of pieces starting at ``start``. A single character or end of text always counts."""
        ends = range(start + 2, min(start + self.longest, len(text)) + 1)
        return [start + 1, *(end for end in ends if text[start:end] in self._ids)]

    def score(self, piece: str) -> float:
        return self._scores.get(piece, self._unknown_score)

    def may_follow(self, first: str, second: str) -> bool:
        """Return whether ``second`` can directly follow ``first``. Always true for a unigram model.

        A sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of that pair's
        text, so this constraint leaves exactly one path through a BPE model's lattice.
        """
        if not self._is_bpe or (first not in self._ids and second not in self._ids):
            return True
        return self._verbatim.encode(first + second) == self._piece_ids(
            first
        ) + self._piece_ids(second)

    def ids_at(self, text: str, start: int, end: int) -> list[int]:
        """Return the token ids of one piece. Without byte fallback, consecutive unknown characters share one id."""
        piece = text[start:end]
        continues_unknown = (
            start > 0 and piece not in self._ids and text[start - 1] not in self._ids
        )
        return (
            []
            if continues_unknown and not self._byte_fallback
            else self._piece_ids(piece)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Normalize complete texts and encode them as token ids."""
        return self.encode_words([self.normalize(text) for text in texts.to_pylist()])

    def encode_words(self, texts: list[str]) -> pa.ListArray:
        """Encode normalized texts that start and end on piece boundaries."""
        text_array = pa.array(texts, pa.binary())
        text_offsets, data = _get_offsets_and_bytes(text_array)
        is_word_start = np.zeros(len(data) + 1, bool)
        if self.splits_words:
            first, second, third = SPACE.encode()
            is_word_start[:-3] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_word_start[3:] &= ~is_word_start[:-3]
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), text_array.buffers()[2]],
        )
        words = words.dictionary_encode()
        id_offsets, ids = _get_offsets_and_bytes(
            self._packed_ids(words.dictionary.to_numpy(False).tolist()).take(
                words.indices
            )
        )
        return pa.ListArray.from_arrays(
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
            ids.view(np.int32),
        )

    def decode(self, ids: pa.Array) -> str:
        """Decode one list of token ids. Null and out-of-vocabulary ids decode as the unknown piece."""
        tokens = pc.fill_null(ids, -1).to_numpy()
        tokens = np.where(
            (tokens >= 0) & (tokens < len(self._surfaces)),
            tokens,
            self._library.unk_id(),
        )
        text_bytes = _get_offsets_and_bytes(self._surfaces.take(tokens))[1].tobytes()
        return text_bytes.removeprefix(self._dummy_prefix).decode(errors="replace")

    def _packed_ids(self, words: list[bytes]) -> pa.BinaryArray:
        """Encode distinct words as packed int32 token ids. Most words recur, so recent results are cached."""
        if len(self._word_ids) > _WORD_CACHE_SIZE:
            self._word_ids.clear()
        packed = list(map(self._word_ids.get, words))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for index, ids in zip(
            cache_misses,
            self._verbatim.encode(
                [words[index].decode() for index in cache_misses], num_threads=1
            ),
        ):
            packed[index] = array("i", ids).tobytes()
            if len(words[index]) <= _MAX_CACHED_WORD_LENGTH:
                self._word_ids[words[index]] = packed[index]
        return pa.array(packed, pa.binary())

    def _piece_ids(self, piece: str) -> list[int]:
        return (
            [self._ids[piece]] if piece in self._ids else self._verbatim.encode(piece)
        )


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of about 1 MB of text each, to be encoded one at a time."""
    batch_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _MAX_BATCH_BYTES
    starts = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1)]
    return map(slice, starts, [*starts[1:], len(texts)])


def _get_offsets_and_bytes(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffers of a newly built (unsliced) binary array."""
    offsets = np.frombuffer(values.buffers()[1], np.int32)[: len(values) + 1]
    return offsets, np.frombuffer(values.buffers()[2], np.uint8)[: offsets[-1]]


def _fields(message: bytes) -> dict[int, int | bytes]:
    """Parse a protobuf message and return the last value for each field number."""
    position, fields = 0, {}

    def read_varint() -> int:
        nonlocal position
        byte = message[position]
        position += 1
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number] = read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number] = message[position : position + size]
            position += size
    return fields
