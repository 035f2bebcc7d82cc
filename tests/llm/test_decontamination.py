import re
from collections import defaultdict

import pytest

from spokehouse.llm import tables
from spokehouse.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_overlapping_documents,
    generate_text,
    runs,
)


def tokenize_words(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def compute_expected_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram[words[start : start + 13]].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize_words(text)
        spans = [
            (i, i + n)
            for n in ngram_lengths
            for i in range(len(words) - n + 1)
            if words[i : i + n] in item_ids_by_ngram
        ]
        hit_positions = {
            position for start, end in spans for position in range(start, end)
        }
        matched_ids = {
            str(item)
            for start, end in spans
            for item in item_ids_by_ngram[words[start:end]]
            if item is not None
        }
        yield doc_id, len(words), len(hit_positions), runs(hit_positions), sorted(
            matched_ids
        ), 0 < len(words) <= 20 * len(hit_positions)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("broadcast_bytes", [tables.MAX_BROADCAST_BYTES, 0])
def test_contamination_matches_brute_force(strained, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", broadcast_bytes)
    texts = generate_overlapping_documents(
        3,
        150,
        [*generate_text(0, 300).split(), "UPPER", "upper", "É", "é", "a_b", "4.5"],
        ", ",
        40,
    )
    rows = (
        texts[::2]
        + make_edge_case_documents()
        + [
            (7000, "la " * 40),
            (7001, f"{generate_text(8, 50_000)} {generate_text(9, 13)}"),
        ]
    )
    short_items = [
        (2000 + n, " ".join(tokenize_words(rows[3 * n][1])[2 : 2 + n]))
        for n in range(14)
    ]
    edge_case_items = [
        (3000, None),
        (3001, "?!"),
        (None, generate_text(903, 20)),
        (3002, "la " * 15),
        (3002, generate_text(9, 13)),
    ]
    items = (
        texts[1::2]
        + short_items
        + edge_case_items
        + [(3003, generate_text(902, 30))] * 2
    )
    docs_df = documents(strained, rows)
    expected = list(compute_expected_contamination(rows, items))
    assert to_multiset(
        find_contamination(docs_df, benchmark(strained, items))
    ) == to_multiset(expected)

    clean_df = drop_contaminated(docs_df, benchmark(strained, items))
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        row for row, result in zip(rows, expected) if not result[-1]
    )


def test_contamination_requires_five_percent_overlap_and_full_ngram_match(spark):
    item_words = [f"item{n}" for n in range(13)]
    rows = [
        (1, item_words + ["filler"] * 247),
        (2, item_words + ["filler"] * 248),
        (3, item_words[:12]),
    ]
    docs_df = documents(spark, [(doc_id, " ".join(words)) for doc_id, words in rows])
    result_df = find_contamination(
        docs_df, benchmark(spark, [(1, " ".join(item_words))])
    )
    assert to_multiset(
        result_df.select("doc_id", "n_hit", "contaminated")
    ) == to_multiset([(1, 13, True), (2, 13, False), (3, 0, False)])


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    result_df = find_contamination(
        documents(spark, make_edge_case_documents()), benchmark(spark, [])
    )
    assert to_multiset(result_df) == to_multiset(
        compute_expected_contamination(make_edge_case_documents(), [])
    )
