"""Queries that run each corpus operator on its full input table, returning digests instead of large text columns."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    format_string,
    length,
    sha2,
    size,
    transform,
)

from spokehouse.llm import pieces, warc
from spokehouse.llm.decontamination import find_contamination
from spokehouse.llm.html_extraction import extract_main_text
from spokehouse.llm.quality import (
    assess_quality,
    fit_quality_model,
    select_trusted_documents,
)
from spokehouse.llm.secret_scan import BASE_PATTERNS, find_secrets, get_frequent_words
from spokehouse.llm.simhash import near_duplicate_groups
from spokehouse.llm.substring_dedup import remove_repeated_passages
from spokehouse.llm.suffix_dedup import remove_repeated_bytes
from spokehouse.llm.tables import read_documents, read_table
from spokehouse.sources.scratch import scratch_path

PIECE_MODEL = "piece_bpe_32k.model"

# The pages table has no fetch timestamps, so the archive uses the same date as the other named queries.
ARCHIVE_DATE = datetime(2026, 1, 1)


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, excluding site template boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_template_blocks",
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    return pieces.encode_and_verify(read_documents(spark, data_dir), PIECE_MODEL)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its similarity to documents labelled as good, and whether it is kept."""
    docs = read_documents(spark, data_dir)
    return assess_quality(
        docs,
        fit_quality_model(
            docs, select_trusted_documents(docs, read_table(spark, data_dir, "labels"))
        ),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per document, the number of words in duplicated 35-word passages and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts by kind."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    docs = read_documents(spark, data_dir)
    return find_secrets(docs, get_frequent_words(docs)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*BASE_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        array_max("findings.log10_guesses").alias("max_log10_guesses"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, a count and digest of the matched items, and a contamination flag."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive with deduplicated payloads, then read back their record metadata."""
    archive_dir = scratch_path(spark, "archive")
    warc.write_pages(read_table(spark, data_dir, "pages"), archive_dir, ARCHIVE_DATE)
    pages = warc.read_pages(spark, archive_dir, with_payloads=False)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per document, the number of bytes in previously seen 100-byte substrings and a digest of the rest."""
    deduplicated = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    n_spans = size("spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )
