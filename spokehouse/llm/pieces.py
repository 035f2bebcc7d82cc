"""SentencePiece encoding and decoding, with long documents distributed across the cluster using a max-plus scan.

Long documents are split at fixed offsets, possibly mid-word. Each chunk yields a transfer matrix between the pieces
that can cover its two boundaries. The matrices are combined to select the piece at every boundary, and each chunk is
then backtraced independently (see ``lattice``). The token ids match those of the unsplit document.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    first,
    flatten,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
)

from spokehouse.llm.expressions import null_to_empty, positions
from spokehouse.llm.lattice import Chunk, find_best_states
from spokehouse.llm.piece_model import PieceModel, read_tokenizer, iter_batch_slices

Batches = Iterator[pa.RecordBatch]

CHUNK_CHARS = 16_384

_CHUNK_KEY_SCHEMA = "document string NOT NULL, index long NOT NULL"


def encode(
    docs: DataFrame,
    model_path: str,
    keep_cols: Sequence[str] = ("doc_id",),
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Return ``keep_cols`` and the ``token_ids`` of the full ``text`` for every row of ``docs``.

    Null or empty text yields no tokens, and no control tokens are added. Nulls in ``keep_cols`` and duplicate rows are
    preserved, empty input returns no rows, and other columns are ignored. Ties between unigram segmentations are broken
    deterministically.
    """
    return _encode(docs, model_path, keep_cols, chunk_chars, verify=False).drop(
        "round_trip"
    )


def decode(token_ids: Column, model_path: str) -> Column:
    """Decode token ids back to the original text, up to the model's normalization.

    A null or empty list yields an empty string. Control tokens are dropped, out-of-vocabulary ids decode as the unknown
    piece, and invalid UTF-8 bytes become U+FFFD.
    """
    model_file = read_tokenizer(model_path)

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = PieceModel(model_file)
        for batch in batches:
            yield pa.array(
                (model.decode(ids.values) if ids.is_valid else "" for ids in batch),
                pa.string(),
            )

    return decode_batches(token_ids)


def encode_and_verify(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the input text)."""
    encoded = _encode(docs, model_path, ["doc_id"], CHUNK_CHARS, verify=True)
    return encoded.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        "round_trip",
    )


def _encode(
    docs: DataFrame,
    model_path: str,
    keep_cols: Sequence[str],
    chunk_chars: int,
    verify: bool,
) -> DataFrame:
    """Encode ``docs``. Single-chunk texts skip the scan and are encoded and verified in the task that reads them."""
    model_file = read_tokenizer(model_path)
    if chunk_chars < PieceModel(model_file).longest:
        raise ValueError("chunk_chars must be at least the length of the longest piece")
    df = docs.select(
        struct(*keep_cols).alias("kept"), null_to_empty("text").alias("text")
    )
    is_long = length("text") > chunk_chars

    schema = (
        f"{df.select('kept').schema.toDDL()}, token_ids array<int>, round_trip boolean"
    )
    short_docs = df.where(~is_long).mapInArrow(
        partial(_encode_whole, model_file, verify), schema
    )
    with_digest = struct("kept", sha2("text", 256).alias("digest")).alias("kept")
    long_docs = _encode_by_scan(
        df.where(is_long).select(with_digest, "text"), model_file, chunk_chars
    )
    round_trip = (
        sha2(decode(col("token_ids"), model_path), 256) == col("kept.digest")
        if verify
        else lit(None)
    )
    return short_docs.union(
        long_docs.select("kept.kept", "token_ids", round_trip)
    ).select("kept.*", "token_ids", "round_trip")


def _encode_whole(model_file: bytes, verify: bool, batches: Batches) -> Batches:
    model = PieceModel(model_file)
    for sub_batch in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"])
    ):
        encoded = model.encode(sub_batch["text"])
        round_trip = [
            verify and model.decode(ids.values) == text.as_py()
            for ids, text in zip(encoded, sub_batch["text"])
        ]
        yield pa.record_batch(
            {
                "kept": sub_batch["kept"],
                "token_ids": encoded,
                "round_trip": pa.array(round_trip, pa.bool_()),
            }
        )


def _encode_by_scan(df: DataFrame, model_file: bytes, chunk_chars: int) -> DataFrame:
    @arrow_udf("array<int>")
    def scan(doc_matrices: pa.Array) -> pa.Array:
        states = (
            find_best_states([np.array(matrix) for matrix in matrices.as_py()])
            for matrices in doc_matrices
        )
        return pa.array(states, pa.list_(pa.int32()))

    passthrough_ddl = df.select("kept").schema.toDDL()
    documents = df.withColumn("document", md5(concat(to_json("kept"), "text")))
    chunks = documents.mapInArrow(
        partial(_split_into_chunks, model_file, chunk_chars),
        f"{_CHUNK_KEY_SCHEMA}, {passthrough_ddl}, text string, left_cut long, right_cut long",
    ).repartition("document", "index")

    # Collect into sets because duplicate rows share a document key. Each group holds one small matrix per chunk.
    matrices = chunks.mapInArrow(
        partial(_compute_transfer_matrices, model_file),
        f"{_CHUNK_KEY_SCHEMA}, matrix array<array<double>>",
    )
    matrices_by_doc = matrices.groupBy("document").agg(
        _collect_in_chunk_order("matrix").alias("matrices")
    )
    states = col("states")
    state_pairs = transform(
        positions(size(states) - 1),
        lambda index: array(states[index], states[index + 1]),
    )
    best_states = matrices_by_doc.select("document", scan("matrices").alias("states"))
    best_states = best_states.select(
        "document", posexplode(state_pairs).alias("index", "states")
    )

    parts = chunks.join(best_states, ["document", "index"])
    parts = parts.mapInArrow(
        partial(_backtrace, model_file),
        f"{_CHUNK_KEY_SCHEMA}, {passthrough_ddl}, ids array<int>",
    )
    encoded_docs = parts.groupBy("document").agg(
        first("kept").alias("kept"),
        flatten(_collect_in_chunk_order("ids")).alias("token_ids"),
        count_if(col("index") == 0).alias("copies"),
    )
    return encoded_docs.select(
        "kept", "token_ids", explode(sequence(lit(1), "copies")).alias("copy")
    ).drop("copy")


def _collect_in_chunk_order(column: str) -> Column:
    return sort_array(collect_set(struct("index", column)))[column]


def _split_into_chunks(
    model_file: bytes, chunk_chars: int, batches: Batches
) -> Batches:
    model = PieceModel(model_file)
    for batch in batches:
        for row_index, raw_text in enumerate(batch["text"]):
            text = model.normalize(raw_text.as_py())
            boundaries = np.arange(0, max(len(text), 1), chunk_chars)
            starts, ends = np.maximum(boundaries - model.longest, 0), np.minimum(
                boundaries + chunk_chars, len(text)
            )
            row_indices = np.full(len(boundaries), row_index)
            yield pa.record_batch(
                {
                    "document": batch["document"].take(row_indices),
                    "index": np.arange(len(boundaries)),
                    "kept": batch["kept"].take(row_indices),
                    "text": [
                        text[start : end + model.longest]
                        for start, end in zip(starts, ends)
                    ],
                    "left_cut": boundaries - starts,
                    "right_cut": ends - starts,
                }
            )


def _iter_chunks(model: PieceModel, batch: pa.RecordBatch) -> Iterator[Chunk]:
    for text, left_cut, right_cut in zip(
        batch["text"], batch["left_cut"], batch["right_cut"]
    ):
        yield Chunk(model, text.as_py(), left_cut.as_py(), right_cut.as_py())


def _compute_transfer_matrices(model_file: bytes, batches: Batches) -> Batches:
    model = PieceModel(model_file)
    for batch in batches:
        matrices = (
            chunk.transfer_matrix().tolist() for chunk in _iter_chunks(model, batch)
        )
        column = pa.array(matrices, pa.list_(pa.list_(pa.float64())))
        yield batch.select(["document", "index"]).append_column("matrix", column)


def _backtrace(model_file: bytes, batches: Batches) -> Batches:
    model = PieceModel(model_file)
    for batch in batches:
        ids = (
            chunk.backtrace(*states)
            for chunk, states in zip(
                _iter_chunks(model, batch), batch["states"].to_pylist()
            )
        )
        yield batch.select(["document", "index", "kept"]).append_column(
            "ids", pa.array(ids, pa.list_(pa.int32()))
        )
