import re
from collections import Counter
from string import punctuation

import pytest
from pyspark.sql.functions import col

from spokehouse.llm.expressions import WORD_PATTERN, matches
from spokehouse.llm.quality import (
    TOKEN_PATTERN,
    QualityModel,
    QualityRules,
    assess_quality,
    drop_low_quality,
    fit_quality_model,
    select_trusted_documents,
)
from spokehouse.llm.tables import read_table
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_overlapping_documents,
    generate_text,
)

NEUTRAL_MODEL = QualityModel((0,))


def compute_expected_metrics(text):
    words = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            position
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for position in range(i, i + 5)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        len(words),
        len(b"".join(words).decode()),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


def test_metrics_match_brute_force(spark):
    rows = (
        generate_overlapping_documents(
            1,
            100,
            [*generate_text(0, 30).split(), "#|", "<é>", "\n", "\nline\n"],
            " ",
            14,
        )
        + make_edge_case_documents()
    )
    rows.append((5000, generate_text(1, 100_000) + " " + generate_text(1, 50)))
    docs_df = documents(spark, rows)
    assert to_multiset(
        assess_quality(docs_df, NEUTRAL_MODEL).drop("score", "kept")
    ) == to_multiset((i, *compute_expected_metrics(t)) for i, t in rows)
    filtered_df = drop_low_quality(docs_df, NEUTRAL_MODEL)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        row for row in rows if not compute_expected_metrics(row[1])[-1]
    )


def test_only_ascii_characters_delimit_words_and_tokens(spark):
    text = "x".join(map(chr, [*range(0x3100), 0xFEFF, 0x1F600]))
    words, tokens = (
        documents(spark, [(1, text)])
        .select(*(matches(col("text"), p) for p in (WORD_PATTERN, TOKEN_PATTERN)))
        .first()
    )
    assert words == [word.decode() for word in text.encode().split()]
    assert tokens == re.findall(
        f"[0-9A-Za-z\x80-\U0010ffff]+|[{re.escape(punctuation)}]+", text
    )


def test_thresholds_are_inclusive(spark):
    def make_distinct_words(count):
        return " ".join(f"w{n}" for n in range(count))

    repeated_ngram = " a b c d e a b c d e"
    docs_df = documents(
        spark,
        [
            (1, make_distinct_words(9)),
            (2, make_distinct_words(10)),
            (3, make_distinct_words(40) + repeated_ngram),
            (4, make_distinct_words(39) + repeated_ngram),
        ],
    )
    for weight, expected_ids in ((-300, {2, 3}), (-301, set())):
        quality_df = assess_quality(
            docs_df, QualityModel((weight,)), QualityRules(min_score=-0.3)
        )
        assert {row.doc_id for row in quality_df.collect() if row.kept} == expected_ids


def test_weights_are_log_ratios_of_trusted_to_raw_probabilities(spark):
    raw_df = documents(spark, [(1, "good")] * 299 + [(2, "bad")] * 99)
    trusted_df = documents(spark, [(1, "good")] * 96)
    model = fit_quality_model(raw_df, trusted_df, buckets=1024, prior=4 / 1024)
    # Raw probabilities are 3/4 and 1/4. Smoothed with four pseudocounts, the trusted ones are 99/100 and 1/100.
    assert sorted(weight for weight in model.weights if weight) == [-3219, 278]


@pytest.mark.parametrize("rows", [[], make_edge_case_documents()])
def test_only_base_rules_apply_without_trusted_documents(spark, rows):
    docs_df = documents(spark, rows)
    results = assess_quality(
        docs_df, fit_quality_model(docs_df, documents(spark, []))
    ).collect()
    assert len(results) == len(rows)
    assert all(row.score == 0 and row.kept != row.base_failed for row in results)


def test_score_classifies_held_out_documents_that_pass_base_rules(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_quality_model(
        docs_df, select_trusted_documents(docs_df, labels_df.where("doc_id % 2 = 0"))
    )
    held_out_df = labels_df.where("doc_id % 2 = 1")
    results = (
        assess_quality(docs_df.join(held_out_df, "doc_id"), model)
        .join(held_out_df, "doc_id")
        .collect()
    )
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in results if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.002 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.03 * confusion_matrix[0, False]
