"""Test secret detection and redaction. All credentials in this file are fake."""

import random
import re

import pytest

from spokehouse.llm.guessing import PasswordStrengthEstimator
from spokehouse.llm.secret_scan import find_secrets, get_frequent_words, redact_secrets
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)

HEX = "0f3a9c1d5e7b2486a0c4e1f9"


def find_base_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text or "", re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span())
        for m in re.finditer("[0-9a-f]+", text or "")
        if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_patterns_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "API_KEY=",
        "Secret: ",
        "toKen",
        "=",
        '"',
        " ",
        "\n",
        "😀",
        "abcde",
        "x",
    ]
    parts += ["AKIA", "Q7" * 4, HEX[:12]]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(500)]
    texts += [
        "token: token: abcdefg",
        "toKen=abcdefg",
        HEX[:-1],
        f"{generate_text(1, 200_000)} {HEX}",
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    results = find_secrets(documents(spark, rows)).collect()
    base_spans = (
        (
            row.doc_id,
            [finding[:3] for finding in row.findings if finding.kind != "credential"],
        )
        for row in results
    )
    assert to_multiset(base_spans) == to_multiset(
        (doc_id, find_base_spans(text)) for doc_id, text in rows
    )


def test_reports_full_assignment_and_redacts_only_its_value(spark):
    docs_df = documents(spark, [(1, f'😀 Api_Key": "{HEX}" token=short')])
    (result,) = find_secrets(docs_df).collect()
    assert [finding[:4] for finding in result.findings] == [
        ("assign", 2, 37, 13),
        ("hex", 13, 37, 13),
    ]
    assert (
        docs_df.select(redact_secrets()).first()[0]
        == '😀 Api_Key": "<SECRET>" token=short'
    )


def test_redacts_only_hard_to_guess_credentials_and_merges_overlapping_spans(spark):
    cases = {
        "db_pwd = 'k#9Vz q!2Lm'": "db_pwd = '<SECRET>'",
        "My passphrase is x7$Qp2!vLr.": "My passphrase is <SECRET>.",
        "postgres://app:Zq8vN2xw4T@db.example.com/x": "postgres://app:<SECRET>@db.example.com/x",
        "Authorization: Bearer u8Jk2.Pq9zXw": "Authorization: Bearer <SECRET>",
        "password=abcdef!9Zq#x7 next": "password=<SECRET> next",
        f'😀 token = "{HEX}" and {HEX}': '😀 token = "<SECRET>" and <SECRET>',
        "The password is required.": None,
        "pwd=changeme": None,
        "pwd: xxxxxxxxxxxxxxxxxxxxxxxx": None,
        "pwd: qwertyuiop": None,
        "the secret is perseverance": None,
    }
    redacted_df = documents(spark, list(enumerate(cases))).select(
        "text", redact_secrets(["perseverance"])
    )
    assert dict(redacted_df.collect()) == cases


@pytest.mark.parametrize(
    "value, kinds",
    [
        ("P@ssw0rd", ["word"]),
        ("Summer2019!", ["word", "date", "brute_force"]),
        ("24.12.1987", ["date"]),
        ("zxcvfr4", ["walk"]),
        ("k9k9k9k9dragon", ["repeat", "word"]),
        ("x7Qp2vLr", ["brute_force"]),
        ("", []),
    ],
)
def test_segments_password_into_expected_patterns(value, kinds):
    assert PasswordStrengthEstimator().cheapest(value)[1] == kinds


def test_estimator_finds_minimum_cost_segmentation():
    estimator = PasswordStrengthEstimator(["pass", "word", "sword"])
    rng = random.Random(2)
    for _ in range(60):
        value = "".join(
            rng.choices(["pass", "word", "1999", "12", "asd", "aa", "!", "Love"], k=3)
        )
        matches_by_start = list(estimator.matches(value))

        def enumerate_costs(start):
            if start == len(value):
                return [0.0]
            return [
                cost + suffix_cost
                for _, end, cost in matches_by_start[start]
                for suffix_cost in enumerate_costs(end)
            ]

        assert estimator.cheapest(value)[0] == pytest.approx(min(enumerate_costs(0)))


def test_long_values_are_scored_without_truncation():
    assert PasswordStrengthEstimator().cheapest("ab" * 10_000 + "x7Qp2vLr")[1] == [
        "repeat",
        "brute_force",
    ]


def test_dictionary_contains_only_frequent_standalone_words(spark):
    docs_df = documents(
        spark,
        [
            (1, "Über über, alpha beta. pwd=hidden on"),
            (2, "alpha beta ÜBER rare pwd=hidden on"),
        ],
    )
    assert get_frequent_words(docs_df, min_count=2) == ["über", "alpha", "beta"]


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert find_secrets(empty_df, get_frequent_words(empty_df)).collect() == []
