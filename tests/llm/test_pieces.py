import random
import struct
from functools import reduce

import numpy as np
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from spokehouse.llm.lattice import find_best_states, max_plus_product
from spokehouse.llm.piece_model import read_tokenizer
from spokehouse.llm.pieces import decode, encode, encode_and_verify
from spokehouse.llm.queries import PIECE_MODEL
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)

# Tokenization of a repeated-character run depends on its start offset, no matter how many chunks it spans.
EDGE_CASE_TEXTS = [
    "x" + "a" * 301,
    " " * 77 + "indented" + " " * 40,
    "=" * 131 + "-" * 97,
    "没有空格的中文句子也可以在任何地方切开" * 9,
    "internationalization" * 12,
    "😀①\x00\r\n\t" * 20 + "<s></s><unk><0x41>",
    "def f(x):\r\n    return {x: [1, 22, 333]};\r\n" * 6,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_tokenizer(PIECE_MODEL))


@pytest.mark.parametrize("chunk_chars", [16, 61, 16_384])
def test_chunked_encoding_matches_sentencepiece_on_full_text(
    strained, library, chunk_chars
):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(n, 20 * n) for n in range(9)),
                generate_text(9, 3 * chunk_chars),
            ]
        ),
        *make_edge_case_documents(),
    ]
    encoded_df = encode(documents(strained, rows), PIECE_MODEL, chunk_chars=chunk_chars)
    assert to_multiset(encoded_df) == to_multiset(
        (doc_id, library.encode(text or "")) for doc_id, text in rows
    )


def make_unigram_model(scores):
    """Serialize a minimal SentencePiece unigram model protobuf with no byte fallback."""

    def serialize_piece(piece, score, piece_type):
        fields = b"\x0a%c%s\x15%s\x18%c" % (
            len(piece.encode()),
            piece.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(fields), fields)

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(piece, score, 1) for piece, score in scores.items()
    )


@pytest.mark.parametrize("extra_pieces", [[], ["b▁a"]])
def test_unigram_encoding_finds_optimal_segmentation(spark, tmp_path, extra_pieces):
    rng = random.Random(1)
    pieces = [
        *"▁abc",
        "▁a",
        "ab",
        "bc",
        "ca",
        "aa",
        "abc",
        "▁ab",
        "bca",
        "cabc",
        *extra_pieces,
    ]
    path = tmp_path / "unigram.model"
    path.write_bytes(
        make_unigram_model({piece: -rng.randrange(64, 512) / 64 for piece in pieces})
    )
    processor = SentencePieceProcessor(model_file=str(path))
    texts = [
        "".join(rng.choices("aaabbbccc ?", k=length)) for length in range(0, 200, 7)
    ]
    texts += ["a" + "?" * 30, " " * 9]
    for doc_id, token_ids in encode(
        documents(spark, list(enumerate(texts))), str(path), chunk_chars=5
    ).collect():
        expected_ids = processor.encode(texts[doc_id])
        assert processor.decode(token_ids) == processor.decode(expected_ids)
        assert sum(map(processor.get_score, token_ids)) == sum(
            map(processor.get_score, expected_ids)
        )


def test_find_best_states_returns_highest_scoring_path():
    rng = np.random.default_rng(0)
    for num_matrices in range(1, 12):
        sizes = rng.integers(1, 5, num_matrices + 1)
        matrices = [
            rng.integers(-9, 0, shape).astype(float) for shape in zip(sizes, sizes[1:])
        ]
        states = find_best_states(matrices)
        assert len(states) == num_matrices + 1
        assert (
            sum(m[a, b] for m, a, b in zip(matrices, states, states[1:]))
            == reduce(max_plus_product, matrices).max()
        )


def test_round_trip_is_lossless_except_for_literal_whitespace_marker(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)]),
        *make_edge_case_documents(),
        (-1, "a▁b"),
    ]
    result_df = encode_and_verify(documents(spark, rows), PIECE_MODEL).select(
        "doc_id", "round_trip"
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, doc_id != -1) for doc_id, _ in rows
    )


def test_decode_handles_null_special_and_invalid_ids(spark, library):
    word_ids = library.encode("hello")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    unknown_text = library.decode([0])
    cases = [
        (None, ""),
        ([], ""),
        ([1, *word_ids, 2], "hello"),
        ([*word_ids, invalid_byte_id], "hello�"),
    ]
    cases.append(([*word_ids, 99_999, -1, None], "hello" + 3 * unknown_text))
    cases_df = spark.createDataFrame(cases, "ids array<int>, expected string")
    assert cases_df.where(
        decode(col("ids"), PIECE_MODEL) == col("expected")
    ).count() == len(cases)


def test_empty_input_returns_no_rows(spark):
    assert encode_and_verify(documents(spark, []), PIECE_MODEL).collect() == []
