"""Test the named corpus queries against brute-force implementations on the smallest dataset."""

import re
from hashlib import sha256
from html import unescape

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from spokehouse.llm import queries
from spokehouse.llm.piece_model import read_tokenizer
from tests.llm.corpora import to_multiset
from tests.llm.test_decontamination import compute_expected_contamination
from tests.llm.test_quality import compute_expected_metrics
from tests.llm.test_repeats import (
    brute_force_remove_repeated_bytes,
    brute_force_remove_repeated_passages,
)
from tests.llm.test_secret_scan import find_base_spans
from tests.llm.test_simhash import compute_expected_clusters
from tests.llm.test_warc import digest


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def read_rows(folder, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def docs(folder):
    return read_rows(folder, "documents", "doc_id", "text")


def hexdigest(content):
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def test_simhash_near_dedup(spark, folder, docs):
    expected = (
        (doc_id, f"{fingerprint % 2**64:016x}", component)
        for doc_id, fingerprint, component in compute_expected_clusters(docs)
    )
    assert to_multiset(queries.simhash_near_dedup(spark, folder)) == to_multiset(
        expected
    )


def test_html_extraction(spark, folder):
    def extract_article(html):
        article_html = (html or "").partition("<article>")[2].partition("</article>")[0]
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(part).split())
                    for part in re.split("<[^>]*>", article_html)
                ),
            )
        )

    pages = read_rows(folder, "pages", "page_id", "html")
    expected = (
        (page_id, extract_article(html), len(extract_article(html)))
        for page_id, html in pages
    )
    assert to_multiset(
        queries.html_extraction(spark, folder).select("page_id", "text", "n_chars")
    ) == to_multiset(expected)


def test_sentencepiece_round_trip(spark, folder, docs):
    encode = SentencePieceProcessor(
        model_proto=read_tokenizer(queries.PIECE_MODEL)
    ).encode
    expected = (
        (doc_id, token_ids := encode(text or ""), len(token_ids), True)
        for doc_id, text in docs
    )
    assert to_multiset(queries.sentencepiece_round_trip(spark, folder)) == to_multiset(
        expected
    )


def test_quality_rules(spark, folder, docs):
    quality_df = queries.quality_rules(spark, folder)
    assert to_multiset(quality_df.drop("score", "kept")) == to_multiset(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in docs
    )
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_rows(folder, "labels", "doc_id", "quality")
        if quality
    }
    assert all(
        row.kept != row.base_failed
        for row in quality_df.collect()
        if row.doc_id in high_quality_ids
    )


def test_substring_dedup(spark, folder, docs):
    expected = (
        (*counts, hexdigest(deduped_text))
        for *counts, _, deduped_text in brute_force_remove_repeated_passages(docs, 35)
    )
    assert to_multiset(queries.substring_dedup(spark, folder)) == to_multiset(expected)


def test_secret_scan(spark, folder, docs):
    def summarize_spans(spans):
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return *counts, hexdigest(",".join(":".join(map(str, span)) for span in spans))

    result_df = queries.secret_scan(spark, folder).drop("spans", "max_log10_guesses")
    assert to_multiset(result_df) == to_multiset(
        (doc_id, *summarize_spans(find_base_spans(text))) for doc_id, text in docs
    )


def test_benchmark_decontamination(spark, folder, docs):
    results = compute_expected_contamination(
        docs, read_rows(folder, "benchmark", "item_id", "text")
    )
    expected = (
        (*counts, len(item_ids), hexdigest(",".join(item_ids)), contaminated)
        for *counts, _, item_ids, contaminated in results
    )
    assert to_multiset(queries.benchmark_decontamination(spark, folder)) == to_multiset(
        expected
    )


def test_warc_round_trip(spark, folder):
    pages = sorted(
        (page_id, html or "")
        for page_id, html in read_rows(folder, "pages", "page_id", "html")
    )
    max_id_by_html = {html: page_id for page_id, html in pages}
    record_info = {
        page_id: (
            ("response", None)
            if max_id_by_html[html] == page_id
            else ("revisit", max_id_by_html[html])
        )
        for page_id, html in pages
    }
    expected = (
        (page_id, len(html.encode()), digest(html), *record_info[page_id])
        for page_id, html in pages
    )
    assert to_multiset(queries.warc_round_trip(spark, folder)) == to_multiset(expected)


def test_suffix_array_dedup(spark, folder, docs):
    expected = (
        (*counts, len(spans), hexdigest(deduped_bytes))
        for *counts, spans, deduped_bytes in brute_force_remove_repeated_bytes(
            docs, 100
        )
    )
    assert to_multiset(queries.suffix_array_dedup(spark, folder)) == to_multiset(
        expected
    )
