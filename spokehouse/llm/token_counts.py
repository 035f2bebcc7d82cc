"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Totals are additive: an insert adds a document's counts, a delete subtracts them, and an update does both. Each batch
only processes its own rows plus one scan of the totals, so the corpus never needs a full recount.
"""

from base64 import b64decode
from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256
from pathlib import Path
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    octet_length,
)

from spokehouse.llm.expressions import null_to_empty
from spokehouse.llm.piece_model import PieceModel, read_tokenizer, iter_batch_slices
from spokehouse.sources.filesystem import FileSystem

DIMENSIONS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_tokens", "n_bytes")

# Pre-tokenization regex for the public byte-level BPE vocabularies. It is not included in their rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's native pre-tokenizer overflows its stack on about a million consecutive spaces.
_MAX_CHARS_TO_SPLIT_NATIVELY = 500_000

_TOTALS_SCHEMA = ", ".join(
    [*(f"{name} string" for name in DIMENSIONS), *(f"{name} long" for name in MEASURES)]
)

TokenCounter = Callable[[pa.Array], list[int]]


def count_tokens(docs: DataFrame, tokenizer_paths: Sequence[str]) -> DataFrame:
    """Return ``doc_id``, the ``DIMENSIONS``, ``n_tokens`` and ``n_bytes`` for each document and tokenizer.

    Each tokenizer is a SentencePiece ``.model`` or a ``.tiktoken`` rank file, versioned by name and content hash so
    that counts from a modified file never mix with earlier ones. Text is not truncated, and null text counts as empty.
    Null ids, sources and languages are preserved, as are duplicate rows. Other columns are ignored.
    """
    files = [(Path(path), read_tokenizer(path)) for path in tokenizer_paths]
    versions = [
        f"{path.stem}@{sha256(content).hexdigest()[:8]}" for path, content in files
    ]
    builders = {
        ".model": _build_sentencepiece_counter,
        ".tiktoken": _build_tiktoken_counter,
    }
    counter_specs = [(builders[path.suffix], content) for path, content in files]

    @arrow_udf("array<long>")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counters = [build(content) for build, content in counter_specs]
        for texts in batches:
            yield pa.array(
                zip(*(counter(texts) for counter in counters)), pa.list_(pa.int64())
            )

    text = null_to_empty("text")
    counts = docs.select(
        "doc_id",
        "source",
        "lang",
        octet_length(text).alias("n_bytes"),
        count_tokens_udf(text).alias("n"),
    )
    per_tokenizer = explode(map_from_arrays(lit(versions), "n")).alias(
        "tokenizer", "n_tokens"
    )
    return counts.select(
        "doc_id", "source", "lang", per_tokenizer, col("n_bytes").cast("long")
    )


def inserted(counts: DataFrame) -> DataFrame:
    """Return the deltas that add ``count_tokens`` rows to the totals."""
    return counts.select(
        *DIMENSIONS, lit(1).cast("long").alias("n_docs"), "n_tokens", "n_bytes"
    )


def deletion_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas that subtract rows from the totals. ``counts`` must match the rows originally inserted."""
    return inserted(counts).withColumns({name: -col(name) for name in MEASURES})


def revision_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas for updated rows. An update can change the counts and move a document to another group."""
    return deletion_deltas(before).union(inserted(after))


class TokenTotals:
    """Versioned token totals stored in a directory. Assumes a single writer.

    Each batch publishes a snapshot, named by its sequence number and batch id, with a single rename. The totals and
    the record that the batch was applied are therefore committed atomically.
    """

    def __init__(self, spark: SparkSession, directory: str):
        self._spark = spark
        self._folder = directory
        self._files = FileSystem(spark, directory)

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return [
            unquote(name.partition("-")[2]) for name in self._files.names(self._folder)
        ]

    def read(self) -> DataFrame:
        """Return the latest ``MEASURES`` by ``DIMENSIONS``. Null is a valid group key; all-zero groups are omitted."""
        versions = self._files.names(self._folder)
        if not versions:
            return self._spark.createDataFrame([], _TOTALS_SCHEMA).limit(0)
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{self._folder}/{versions[-1]}"
        )

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply ``deltas`` idempotently by ``batch_id`` and return whether they were applied. Suits ``foreachBatch``.

        Batches may arrive out of order, so a delete that precedes its insert leaves a temporarily negative total.
        Null counts are treated as zero, and empty batches are still recorded.
        """
        committed_ids = self.batches()
        if str(batch_id) in committed_ids:
            return False
        sums = (
            coalesce(F.sum(name), lit(0)).cast("long").alias(name) for name in MEASURES
        )
        totals = (
            self.read()
            .union(deltas.select(*DIMENSIONS, *MEASURES))
            .groupBy(*DIMENSIONS)
            .agg(*sums)
        )
        staging_path = f"{self._folder}/_staged-{uuid4().hex}"
        totals.where(" OR ".join(f"{name} != 0" for name in MEASURES)).write.parquet(
            staging_path
        )
        self._files.rename(
            staging_path,
            f"{self._folder}/{len(committed_ids):010d}-{quote(str(batch_id), safe='')}",
        )
        return True


def _build_sentencepiece_counter(model_file: bytes) -> TokenCounter:
    model = PieceModel(model_file)
    return lambda texts: [
        len(ids)
        for batch_slice in iter_batch_slices(texts)
        for ids in model.encode(texts[batch_slice])
    ]


def _build_tiktoken_counter(rank_file: bytes) -> TokenCounter:
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }

    def build_encoder(pattern: str) -> Callable[[str], list[int]]:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def count_text_tokens(text: str) -> int:
        if len(text) <= _MAX_CHARS_TO_SPLIT_NATIVELY:
            return len(encode_text(text))
        encode_piece = build_encoder("(?s).+")
        return sum(
            len(encode_piece(match[0])) for match in regex.finditer(SPLIT_PATTERN, text)
        )

    encode_text = build_encoder(SPLIT_PATTERN)
    return lambda texts: [count_text_tokens(text.as_py()) for text in texts]
