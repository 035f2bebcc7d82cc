"""Secret detection and redaction using three fixed patterns plus hard-to-guess values in credential contexts.

On their own, the looser context patterns would flag a lot of prose, such as "the password is required". Their values
are therefore reported only if they are hard to guess (see ``guessing``) for an attacker who knows the corpus vocabulary.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, explode, lower
from pyspark.sql.pandas.types import from_arrow_type

from spokehouse.llm.expressions import matches
from spokehouse.llm.guessing import MAX_WORD, MIN_WORD, PasswordStrengthEstimator

# Secret kind -> (regex, minimum value length). In every pattern in this module, the last matched group is the value.
BASE_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# Other contexts where a credential is expected: after a credential keyword, in a URL, and in an authorization header.
CONTEXT_PATTERNS = (
    r"""(?i:pass(?:word|wd|phrase|code)|[_-]pass|pwd|secret|token|credentials?|(?:api|[_-])key)["']?"""
    r"""(?:[ \t]*(?::=|=>|[:=])| is\b:?)[ \t]*(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;]))""",
    r"://[^\s/:@]+:([^\s/@]+)@",
    r"(?i:bearer) +([A-Za-z0-9._~+/=-]+)",
)

MIN_LOG10_GUESSES = 8.0

_ANY_PATTERN = "|".join(
    [*(pattern for pattern, _ in BASE_PATTERNS.values()), *CONTEXT_PATTERNS]
)
_KINDS = [*BASE_PATTERNS, "credential"]
_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "value_start": pa.int32(),
        "log10_guesses": pa.float64(),
        "shape": pa.string(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"findings": pa.list_(_FINDING_TYPE), "redacted": pa.string()}
)


class Finding(NamedTuple):
    """A span of code points, end exclusive. Values in a credential context also have ``log10_guesses`` and ``shape``.

    An ``assign`` finding spans the whole assignment, including the name. The secret value begins at ``value_start``.
    """

    kind: str
    start: int
    end: int
    value_start: int
    log10_guesses: float | None = None
    shape: str | None = None


def get_frequent_words(
    docs: DataFrame, max_words: int = 30_000, min_count: int = 5
) -> list[str]:
    """Return the ``max_words`` most frequent standalone words in the corpus, for use as the attacker's dictionary."""
    word_pattern = rf"(?<!\S)\p{{L}}{{{MIN_WORD},{MAX_WORD}}}+(?![^\s.,;:!?])"
    case_sensitive_counts = (
        docs.select(explode(matches(col("text"), word_pattern)).alias("word"))
        .groupBy("word")
        .count()
    )
    word_counts = case_sensitive_counts.groupBy(lower("word").alias("word")).agg(
        F.sum("count").alias("count")
    )
    top_words = (
        word_counts.where(col("count") >= min_count)
        .orderBy(desc("count"), "word")
        .limit(max_words)
    )
    return [row.word for row in top_words.collect()]


def find_secrets(
    docs: DataFrame,
    words: Sequence[str] = (),
    min_log10_guesses: float = MIN_LOG10_GUESSES,
) -> DataFrame:
    """Scan the full text of each row and return its ``doc_id`` and ``findings``, sorted by start and then kind.

    ``BASE_PATTERNS`` matches are always reported. A ``CONTEXT_PATTERNS`` value is reported as a ``credential`` if it
    scores at least ``min_log10_guesses`` and is not already an ``assign`` finding.

    Null or empty text has no findings. Null ids and duplicate rows are preserved, empty input returns no rows, and
    other columns are ignored.
    """
    return docs.select(
        "doc_id", _scan(words, min_log10_guesses, None)["findings"].alias("findings")
    )


def redact_secrets(
    words: Sequence[str] = (),
    min_log10_guesses: float = MIN_LOG10_GUESSES,
    mask: str = "<SECRET>",
) -> Column:
    """Return ``text`` with each run of overlapping secret values replaced by ``mask``, or null if it has no findings."""
    return _scan(words, min_log10_guesses, mask)["redacted"]


def _scan(words: Sequence[str], min_log10_guesses: float, mask: str | None) -> Column:
    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        estimator = PasswordStrengthEstimator(words)

        def scan_text(text: str) -> tuple[list[Finding], str | None]:
            findings = _findings(text, estimator, min_log10_guesses)
            return findings, (
                _redact(text, findings, mask) if findings and mask is not None else None
            )

        for texts in batches:
            # Prefilter in one linear-time pass, since the vast majority of texts match no pattern.
            flagged_texts = zip(
                texts, pc.match_substring_regex(texts, _ANY_PATTERN).to_pylist()
            )
            yield pa.array(
                [
                    scan_text(text.as_py()) if has_match else ([], None)
                    for text, has_match in flagged_texts
                ],
                _SCAN_RESULT_TYPE,
            )

    return scan("text")


def _find_value_spans(pattern: str, text: str) -> list[tuple[int, int]]:
    return [
        match.span(match.lastindex) for match in re.finditer(pattern, text, re.ASCII)
    ]


def _findings(
    text: str, estimator: PasswordStrengthEstimator, min_log10_guesses: float
) -> list[Finding]:
    def score_finding(finding: Finding) -> Finding:
        log10_guesses, segments = estimator.cheapest(
            text[finding.value_start : finding.end]
        )
        return finding._replace(log10_guesses=log10_guesses, shape="+".join(segments))

    base_findings = (
        Finding(kind, *match.span(), match.start(match.lastindex))
        for kind, (pattern, min_length) in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[match.lastindex]) >= min_length
    )
    findings = [
        score_finding(finding) if finding.kind == "assign" else finding
        for finding in base_findings
    ]
    context_spans = {
        span
        for pattern in CONTEXT_PATTERNS
        for span in _find_value_spans(pattern, text)
    }
    context_spans -= {
        (finding.value_start, finding.end)
        for finding in findings
        if finding.kind == "assign"
    }
    candidates = (
        score_finding(Finding("credential", start, end, start))
        for start, end in context_spans
    )
    findings += [
        candidate
        for candidate in candidates
        if candidate.log10_guesses >= min_log10_guesses
    ]
    return sorted(
        findings,
        key=lambda finding: (finding.start, _KINDS.index(finding.kind), finding.end),
    )


def _redact(text: str, findings: list[Finding], mask: str) -> str:
    retained_parts, position = [], 0
    for start, end in sorted(
        (finding.value_start, finding.end) for finding in findings
    ):
        if start >= position:
            retained_parts.append(text[position:start])
        position = max(position, end)
    return mask.join([*retained_parts, text[position:]])
