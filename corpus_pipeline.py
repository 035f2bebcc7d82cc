"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve their input columns, including any extra ones. Every stage
processes the full document text and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from spokehouse.llm.decontamination import drop_contaminated
from spokehouse.llm.pieces import encode_and_verify
from spokehouse.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    select_trusted_documents,
)
from spokehouse.llm.queries import PIECE_MODEL
from spokehouse.llm.secret_scan import get_frequent_words, redact_secrets
from spokehouse.llm.simhash import drop_near_duplicates
from spokehouse.llm.tables import read_documents, read_table
from spokehouse.sources.scratch import IterationCheckpointer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null or empty text. Duplicate rows get the same result."""
    trusted_docs = select_trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, fit_quality_model(docs, trusted_docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) per near-duplicate group. Null and blank texts form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for the affected rows. Other rows pass through unchanged."""
    redacted_text = redact_secrets(get_frequent_words(docs))
    updates = {"text": redacted_text, "n_chars": length(redacted_text)}
    return docs.withColumns(
        {
            name: coalesce(expr, name)
            for name, expr in updates.items()
            if name in docs.columns
        }
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece token ids and a round-trip check. Null or empty text yields no tokens."""
    return encode_and_verify(docs, PIECE_MODEL)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is kept in the shared checkpoint directory until the next is written."""
    docs = read_documents(spark, sf_dir)
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
