import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, substring_index
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spokehouse.llm.piece_model import read_tokenizer
from spokehouse.llm.token_counts import (
    TokenTotals,
    count_tokens,
    deletion_deltas,
    inserted,
    revision_deltas,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)


def counts(spark, rows):
    return spark.createDataFrame(
        rows,
        "source string, lang string, tokenizer string, n_tokens long, n_bytes long",
    )


def compute_expected_counts(rows):
    doc_counts = Counter()
    token_counts = Counter()
    byte_counts = Counter()
    for *key, n_tokens, n_bytes in rows:
        doc_counts[*key] += 1
        token_counts[*key] += n_tokens or 0
        byte_counts[*key] += n_bytes
    return to_multiset(
        (*key, doc_counts[key], token_counts[key], byte_counts[key])
        for key in doc_counts
    )


@pytest.fixture
def totals(spark, tmp_path):
    return TokenTotals(spark, str(tmp_path / "totals"))


def test_counts_match_reference_tokenizers(spark):
    piece_tokenizer = SentencePieceProcessor(
        model_proto=read_tokenizer("piece_bpe_32k.model")
    )
    byte_tokenizer = Tokenizer.from_buffer(read_tokenizer("byte_bpe_50k.json"))
    byte_tokenizer.encode_special_tokens = True
    encoders = {
        "piece_bpe_32k": piece_tokenizer.encode,
        "byte_bpe_50k": byte_tokenizer.encode,
    }
    rows = [
        *make_edge_case_documents(),
        (1, "it's <|endoftext|>  12"),
        (2, generate_text(1, 95_000)),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"source": lit(None).cast("string"), "lang": lit("en")}
    )
    counts_df = count_tokens(docs_df, ["piece_bpe_32k.model", "byte_bpe_50k.tiktoken"])
    assert to_multiset(
        counts_df.select(
            "doc_id", substring_index("tokenizer", "@", 1), "n_tokens", "n_bytes"
        )
    ) == to_multiset(
        (doc_id, name, len(encode(text or "")), len((text or "").encode()))
        for doc_id, text in rows
        for name, encode in encoders.items()
    )
    assert count_tokens(docs_df.limit(0), ["piece_bpe_32k.model"]).collect() == []


def test_counts_tokens_in_very_long_whitespace_run(spark):
    docs_df = spark.sql(
        "SELECT 1 AS doc_id, 's' AS source, 'en' AS lang, repeat(' ', 1100000) || 'x' AS text"
    )
    assert (
        count_tokens(docs_df, ["byte_bpe_50k.tiktoken"]).first().n_tokens == 1_100_000
    )


def test_incremental_totals_match_full_recompute_after_each_batch(spark, totals):
    rng, corpus = random.Random(1), []

    def generate_rows(count):
        column_values = (
            ["web", "books", None],
            ["en", None],
            ["v1", "v2"],
            [None, 0, 5, 900],
        )
        return [
            (*map(rng.choice, column_values), rng.randrange(100)) for _ in range(count)
        ]

    for batch_id in range(4):
        deleted = corpus[:12]
        before = corpus[12:18]
        corpus = corpus[18:]
        added = generate_rows(25)
        after = generate_rows(len(before))
        deltas_df = inserted(counts(spark, added)).union(
            deletion_deltas(counts(spark, deleted))
        )
        assert totals.commit(
            deltas_df.union(
                revision_deltas(counts(spark, before), counts(spark, after))
            ),
            batch_id,
        )
        corpus += added + after
        assert to_multiset(totals.read()) == compute_expected_counts(corpus)
    totals.commit(deletion_deltas(counts(spark, corpus)), "everything")
    assert totals.read().collect() == []


def test_commit_is_atomic_and_idempotent(spark, totals, stop_before_publishing):
    rows = [("web", "en", "v1", 7, 30)] * 2
    deltas_df = inserted(counts(spark, rows))
    stop_before_publishing("totals")
    with pytest.raises(RuntimeError):
        totals.commit(deltas_df, "2025/01-a")
    assert totals.read().collect() == []
    assert totals.commit(deltas_df, "2025/01-a") and totals.commit(
        deltas_df.limit(0), "empty"
    )
    assert not totals.commit(deltas_df, "2025/01-a")
    assert totals.batches() == ["2025/01-a", "empty"] and to_multiset(
        totals.read()
    ) == compute_expected_counts(rows)


def test_out_of_order_delete_cancels_insert(spark, totals):
    counts_df = counts(spark, [("web", "en", "v1", 7, 30)])
    totals.commit(deletion_deltas(counts_df), 2)
    totals.commit(inserted(counts_df), 1)
    assert totals.read().collect() == []
