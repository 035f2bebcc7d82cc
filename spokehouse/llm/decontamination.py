"""Benchmark decontamination by winnowing, in pure Spark SQL.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum k-gram hash of each sliding window. Equal windows
have equal minima, so joining on fingerprints finds every window that a document shares with a benchmark item.
Each hit is then expanded to the windows that selected its fingerprint, and those are compared word for word. Hashes
are therefore used only to generate candidates, and only documents with a hit go through exact verification.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from spokehouse.llm.expressions import (
    covered_positions,
    hash_elements,
    let,
    matches,
    positions,
    run_starts,
    sliding_reduce,
    span,
)
from spokehouse.llm.tables import (
    DOCUMENT_KEY,
    document_key,
    join_findings,
    materialize_for_join,
)
from spokehouse.operators.joins import lookup_join

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 13, min_percent: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` for each row of ``docs``.

    A word matches if it is part of ``window_size`` consecutive words of a benchmark item, or of a whole shorter item.
    Only A-Z are case-folded. ``spans`` are the maximal runs of matched words, and ``item_ids`` the distinct IDs of the
    matched items, sorted as strings. A document is contaminated if at least ``min_percent`` percent of its words match.

    Texts are not truncated, and null or empty ones have no words. Null IDs and duplicate rows are preserved. An item
    with a null ID still matches but is not listed. An empty benchmark matches nothing. Other columns are ignored.
    """
    joined = join_findings(
        docs, materialize_for_join(_find_overlaps(docs, benchmark, window_size)), "left"
    )
    doc_stats = joined.select(
        "doc.doc_id",
        size(matches(col("doc.text"), WORD_PATTERN)).cast("long").alias("n_words"),
        coalesce("found.n_hit", lit(0)).alias("n_hit"),
        coalesce("found.spans", array()).alias("spans"),
        coalesce("found.item_ids", array()).alias("item_ids"),
    )
    return doc_stats.withColumn("contaminated", _is_contaminated(min_percent))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows that ``find_contamination`` marks as contaminated, preserving all columns."""
    contaminated = (
        _find_overlaps(docs, benchmark, window_size)
        .where(_is_contaminated(min_percent))
        .select(*DOCUMENT_KEY)
    )
    return join_findings(docs, materialize_for_join(contaminated), "left_anti")


def _is_contaminated(min_percent: int) -> Column:
    return (col("n_hit") > 0) & (100 * col("n_hit") >= min_percent * col("n_words"))


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_size: int
) -> DataFrame:
    """Return one row for each document that shares a window with the benchmark."""
    benchmark_windows = materialize_for_join(
        _build_benchmark_windows(benchmark, window_size)
    )
    candidate_docs = join_findings(
        docs,
        materialize_for_join(
            _find_fingerprint_hits(docs, benchmark_windows, window_size)
        ),
        "inner",
    )
    candidate_windows = candidate_docs.select(
        "found.doc_id",
        "found.text_hash",
        inline(
            let(
                _words("doc.text"),
                lambda words: _expand_hits_to_windows(words, col("found.hits")),
            )
        ),
    )
    matched_windows = lookup_join(
        candidate_windows,
        benchmark_windows.select("wording", "item_id"),
        "wording",
        "inner",
    )
    overlaps = matched_windows.groupBy(*DOCUMENT_KEY, "n_words").agg(
        sort_array(covered_positions(collect_set("span"))).alias("hit_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    n_hit = size("hit_words").cast("long").alias("n_hit")
    return overlaps.select(
        *DOCUMENT_KEY,
        "n_words",
        n_hit,
        _merge_into_spans(col("hit_words")).alias("spans"),
        "item_ids"
    )


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Explode benchmark items into windows, each with the winnowing ``guarantee`` threshold needed to detect it.

    Lengths of short items are rounded down to a power of two to limit the number of winnowing passes per document.
    """

    def extract_window_texts(words: Column) -> Column:
        length = least(size(words), lit(window_size))
        starts = positions(when(length > 0, size(words) - length + 1))
        return array_distinct(
            transform(starts, lambda start: _window_text(words, start, length))
        )

    window_text = explode(let(_words("text"), extract_window_texts)).alias("wording")
    windows = benchmark.select(col("item_id").cast("string"), window_text)
    length = size(split("wording", " "))
    guarantees = lit(
        [window_size, *(2**power for power in range(window_size.bit_length()))]
    )
    return windows.withColumns(
        {
            "length": length,
            "guarantee": array_max(F.filter(guarantees, lambda n: n <= length)),
        }
    )


def _find_fingerprint_hits(
    docs: DataFrame, benchmark_windows: DataFrame, window_size: int
) -> DataFrame:
    """Find each document's ``hits``: ranges of candidate start positions for a benchmark window of some ``length``."""
    guarantees = sorted(
        row.guarantee
        for row in benchmark_windows.select("guarantee").distinct().collect()
    ) or [window_size]

    def explode_fingerprints(words: Column) -> Column:
        return inline(
            let(
                hash_elements(words),
                lambda hashes: concat(*(_winnow(hashes, n) for n in guarantees)),
            )
        )

    benchmark_fingerprints = benchmark_windows.select(
        "length",
        col("guarantee").alias("own"),
        explode_fingerprints(split("wording", " ")),
    )
    lookup = (
        benchmark_fingerprints.where("guarantee = own AND start = 0")
        .select("fingerprint", "guarantee", "length")
        .distinct()
    )
    doc_fingerprints = docs.select(*document_key(), "text").select(
        *DOCUMENT_KEY, explode_fingerprints(_words("text"))
    )
    hits = doc_fingerprints.join(
        materialize_for_join(lookup), ["fingerprint", "guarantee"]
    )
    return hits.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("start", "end", "length")).alias("hits")
    )


def _winnow(word_hashes: Column, guarantee: int) -> Column:
    """Return a text's fingerprints, each with the range of ``guarantee``-word windows in which it is the minimum."""
    k = guarantee // 2 + 1

    def run_length_encode(minima: Column) -> Column:
        def encode_run(start: Column, end: Column) -> Column:
            fingerprint = minima[start].alias("fingerprint")
            return struct(
                fingerprint,
                lit(guarantee).alias("guarantee"),
                start.alias("start"),
                end.alias("end"),
            )

        return sliding_reduce(
            run_starts(minima, lambda prev, curr: prev == curr), 2, encode_run
        )

    return let(
        sliding_reduce(
            sliding_reduce(word_hashes, k, xxhash64), guarantee - k + 1, least
        ),
        run_length_encode,
    )


def _expand_hits_to_windows(words: Column, hits: Column) -> Column:
    """Expand hits into full candidate windows, skipping any that extend past the end of the document."""
    n_words = size(words).cast("long").alias("n_words")

    def expand_hit(hit: Column) -> Column:
        def build_window(offset: Column) -> Column:
            start = hit["start"] + offset
            length = hit["length"]
            window_text = _window_text(words, start, length).alias("wording")
            return struct(
                window_text, span(start, start + length).alias("span"), n_words
            )

        return transform(
            positions(
                least(hit["end"], size(words) - hit["length"] + 1) - hit["start"]
            ),
            build_window,
        )

    return flatten(transform(hits, expand_hit))


def _merge_into_spans(sorted_positions: Column) -> Column:
    starts = run_starts(sorted_positions, lambda prev, curr: curr == prev + 1)
    return sliding_reduce(
        starts,
        2,
        lambda start, end: span(sorted_positions[start], sorted_positions[end - 1] + 1),
    )


def _words(text_col: str) -> Column:
    return matches(translate(text_col, ascii_uppercase, ascii_lowercase), WORD_PATTERN)


def _window_text(words: Column, start: Column, length: Column) -> Column:
    return concat_ws(
        " ", transform(sequence(start, start + length - 1), lambda i: words[i])
    )
