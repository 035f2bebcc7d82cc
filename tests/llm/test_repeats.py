"""Test passage-level and byte-level deduplication against brute-force sliding-window implementations."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh3_64_intdigest

from spokehouse.llm import suffix_sort
from spokehouse.llm.repeats import TaskSizes
from spokehouse.llm.substring_dedup import remove_repeated_passages
from spokehouse.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_overlapping_documents,
    generate_text,
    runs,
)

# Small enough to force salting of duplicates, many index shards and many skewed anchors.
TINY_TASK_SIZES = TaskSizes(
    pack_bytes=1500, probes_per_shard=200, segments_per_anchor=3
)


def brute_force_remove_repeated_passages(rows, width):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    counts = Counter(
        tuple(words[i : i + width])
        for _, words in tokenized_docs
        for i in range(len(words) - width + 1)
    )
    for doc_id, words in tokenized_docs:
        starts = [
            i
            for i in range(len(words) - width + 1)
            if counts[tuple(words[i : i + width])] > 1
        ]
        removed_positions = {
            position for start in starts for position in range(start, start + width)
        }
        deduped_bytes = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), runs(
            removed_positions
        ), deduped_bytes.decode()


def brute_force_remove_repeated_bytes(rows, width):
    def corpus_sort_key(row):
        return row[0] is None, row[0] or 0, xxh3_64_intdigest((row[1] or "").encode())

    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=corpus_sort_key):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed_mask[start : start + width] = True
            seen.add(data[start : start + width])
        deduped_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results[doc_id, text] = (
            doc_id,
            len(data),
            int(removed_mask.sum()),
            runs(set(np.flatnonzero(removed_mask).tolist())),
            deduped_bytes,
        )
    return [results[row] for row in rows]


def make_skewed_documents(first_id):
    """Build a skewed corpus of exact duplicates, documents sharing one passage, and periodic texts."""
    duplicates = [generate_text(1, 50)] * 30
    overlapping = [
        f"{generate_text(100 + n, n)} {generate_text(2, 40)} {generate_text(200 + n, 30 - n)}"
        for n in range(30)
    ]
    periodic = ["la " * 700, "xy" * 51, "tick tock " * 18 + "tick", "é" * 400]
    return list(enumerate([*duplicates, *overlapping, *periodic], first_id))


@pytest.mark.parametrize(
    "width, sizes", [(35, TaskSizes()), (35, TINY_TASK_SIZES), (4, TINY_TASK_SIZES)]
)
def test_passage_dedup_matches_brute_force(strained, width, sizes):
    rows = (
        generate_overlapping_documents(
            width, 80, generate_text(0, 40).split(), " \n", 3 * width
        )
        + make_skewed_documents(1000)
        + make_edge_case_documents()
    )
    deduped_df = remove_repeated_passages(documents(strained, rows), width, sizes)
    assert to_multiset(deduped_df) == to_multiset(
        brute_force_remove_repeated_passages(rows, width)
    )


@pytest.mark.parametrize(
    "width, sizes", [(100, TaskSizes()), (100, TINY_TASK_SIZES), (8, TINY_TASK_SIZES)]
)
def test_byte_dedup_matches_brute_force(strained, width, sizes):
    rows = (
        generate_overlapping_documents(width, 80, list("ab\0é"), "", 3 * width)
        + make_skewed_documents(1000)
        + make_edge_case_documents()
    )
    assert to_multiset(
        remove_repeated_bytes(documents(strained, rows), width, sizes)
    ) == to_multiset(brute_force_remove_repeated_bytes(rows, width))


def test_detects_window_length_passage_at_every_offset(spark):
    def make_text(prefix, offset, shared_words):
        return " ".join(
            [*(f"{prefix}-{n}" for n in range(offset)), *shared_words, f"{prefix}-end"]
        )

    rows = []
    for offset in range(19):
        for length in (34, 35):
            shared_words = [f"{offset}-{length}-{n}" for n in range(length)]
            rows.append(
                (length, make_text(f"a{offset}/{length}", offset, shared_words))
            )
            rows.append((length, make_text(f"b{offset}/{length}", 5, shared_words)))
    assert to_multiset(
        remove_repeated_passages(documents(spark, rows)).select("doc_id", "n_removed")
    ) == {
        (34, 0): 38,
        (35, 35): 38,
    }


def test_long_texts_are_not_truncated(spark):
    long_text = generate_text(5, 60_000)
    rows = [(2, f"{long_text} {long_text[262_000:263_000]}"), (1, long_text[-500:])]
    assert to_multiset(remove_repeated_passages(documents(spark, rows))) == to_multiset(
        brute_force_remove_repeated_passages(rows, 35)
    )
    assert to_multiset(remove_repeated_bytes(documents(spark, rows))) == to_multiset(
        brute_force_remove_repeated_bytes(rows, 100)
    )


def test_keeps_one_copy_of_substring_shared_by_documents_with_same_id(spark):
    shared_text = generate_text(6, 40)
    deduped_df = remove_repeated_bytes(
        documents(spark, [(1, f"<{shared_text}>"), (1, f"[{shared_text}]")])
    )
    assert sorted(row.n_removed for row in deduped_df.collect()) == [
        0,
        len(shared_text.encode()),
    ]


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).collect() == []


def test_text_column_is_scanned_once(spark, usual_data):
    deduped_df = remove_repeated_passages(
        spark.read.parquet(f"{usual_data}/documents.parquet")
    )
    deduped_df.collect()
    plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert (
        sum("FileScan" in line and "text#" in line for line in plan.splitlines()) == 1
    )


def brute_force_sort_suffixes(text, starts, depth):
    suffix_array = sorted(starts, key=lambda start: text[start : start + depth])
    lcp = [
        next((n for n in range(depth) if text[a + n] != text[b + n]), depth)
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    return suffix_array, [0, *lcp][: len(suffix_array)]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.sampled_from(b"\0a\xff"), max_size=200).map(bytes), st.integers(1, 17)
)
def test_suffix_sort_matches_brute_force(text, depth):
    starts = np.arange(max(len(text) - depth + 1, 0))
    suffix_array, lcp = suffix_sort.sort_suffixes(text, starts, depth)
    assert (suffix_array.tolist(), lcp.tolist()) == brute_force_sort_suffixes(
        text, starts.tolist(), depth
    )


def test_suffix_sort_retries_on_hash_collision(monkeypatch):
    attempts, merge_sort = [], suffix_sort._merge_sort
    monkeypatch.setattr(
        suffix_sort,
        "_merge_sort",
        lambda *args: attempts.append(1) or merge_sort(*args),
    )
    for seed in range(5):
        text = generate_text(seed, 30).encode()
        starts = np.arange(40)
        suffix_array, lcp = suffix_sort.sort_suffixes(text, starts, 8, modulus=257)
        assert (suffix_array.tolist(), lcp.tolist()) == brute_force_sort_suffixes(
            text, starts.tolist(), 8
        )
    assert len(attempts) > 5
