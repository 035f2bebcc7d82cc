"""Utilities for reading corpus tables and joining results back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id, xxhash64

from spokehouse.sources.filesystem import FileSystem
from spokehouse.sources.scratch import materialize, scratch_path

MAX_BROADCAST_BYTES = 8 * 1024 * 1024

# Composite key that identifies a document even when ids are null or duplicated.
DOCUMENT_KEY = ("doc_id", "text_hash")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, partitioned so that narrow transformations can use every core.

    Parquet row groups are not splittable. If there are so few that at least three quarters of the cores would be idle,
    the table is first repartitioned and materialized as one file per core.
    """
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    non_empty_partitions = docs.select(spark_partition_id()).distinct().count()
    return (
        materialize(docs.repartition(parallelism))
        if 0 < 4 * non_empty_partitions <= parallelism
        else docs
    )


def document_key() -> list[Column]:
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join on ``DOCUMENT_KEY``, aliasing the sides as ``doc`` and ``found`` to avoid ambiguous column names."""
    join_condition = expr(
        "doc.doc_id <=> found.doc_id AND xxhash64(doc.text) = found.text_hash"
    )
    return docs.alias("doc").join(findings.alias("found"), join_condition, how)


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for a join with the corpus, adding a broadcast hint if it is small enough.

    Broadcasting avoids shuffling the document text; larger tables use a regular join with the same result. Compression
    and dictionary encoding are disabled so that the on-disk size bounds the in-memory size.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "side")
    df.write.option("parquet.enable.dictionary", False).parquet(
        path, compression="none"
    )
    materialized = spark.read.schema(df.schema).parquet(path)
    return (
        broadcast(materialized)
        if FileSystem(spark, path).size_bytes(path) <= MAX_BROADCAST_BYTES
        else materialized
    )
