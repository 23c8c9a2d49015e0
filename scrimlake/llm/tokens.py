"""Encode and decode text with a SentencePiece model.

Large documents are split into chunks that are distributed across the cluster. Each chunk yields a small
transition matrix, a max-plus scan over the document's matrices selects the piece at every chunk boundary,
and each chunk then backtraces its segment of the best path. The token IDs match those of unchunked encoding.
"""

from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrimlake.functions.expressions import alias_columns
from scrimlake.llm.corpus import (
    DOC_KEY,
    ROW_COLUMN,
    document_key,
    make_batched_udf,
    pack_rows,
    unpack_rows,
    sanitized_text,
)
from scrimlake.llm.max_plus import find_best_states, states_at, transfer_matrix
from scrimlake.llm.piece_model import PieceModel
from scrimlake.operators.joins import lookup
from scrimlake.sources.scratch import materialize

_CHUNKS_SCHEMA = (
    "array<struct<chunk_no: int, chunk: struct<text: string, start: int, stop: int>>>"
)
_BOUNDARY_STATES_SCHEMA = "array<struct<chunk_no: int, entry: int, leaving: int>>"


def encode(
    docs: DataFrame, model: PieceModel, chunk_chars: int = 1 << 15, verify: bool = False
) -> DataFrame:
    """Add a `token_ids` column, without BOS or EOS tokens.

    If `verify` is set, also add `round_trip`, which is true when the IDs decode to the original text.

    `chunk_chars` controls how the work is split and does not affect the result, except for tie-breaking
    between equally scored paths in a unigram model. A document that fits in one chunk has no boundaries
    to resolve, so it is tokenized without a shuffle.

    Null and empty texts produce no tokens. Duplicate rows are preserved and get the same IDs.
    """

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        raw_texts = texts.to_pylist()
        token_ids = model.best_pieces(
            [model.processor.normalize(text) for text in raw_texts]
        )
        round_trip_flags = [
            model.text_of(ids) == text if verify else None
            for ids, text in zip(token_ids, raw_texts)
        ]
        return pa.StructArray.from_arrays(
            [token_ids, pa.array(round_trip_flags, pa.bool_())],
            ["token_ids", "round_trip"],
        )

    is_large = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    tokenized = make_batched_udf(
        tokenize_batch, "token_ids array<int>, round_trip boolean"
    )(sanitized_text())
    encoded_small = pack_rows(docs.filter(~is_large), traced=tokenized).select(
        ROW_COLUMN, "traced.*"
    )

    large_docs = docs.filter(is_large)
    encoded_large = lookup(
        pack_rows(large_docs, **document_key()),
        _tokenize_large_documents(large_docs, model, chunk_chars),
        DOC_KEY,
        "inner",
    )
    round_trip = _decoded(model) == F.make_valid_utf8(F.col(ROW_COLUMN)["text"])
    encoded = encoded_small.unionByName(
        encoded_large.select(ROW_COLUMN, "token_ids", round_trip.alias("round_trip"))
    )
    return unpack_rows(
        encoded,
        token_ids="token_ids",
        **({"round_trip": "round_trip"} if verify else {})
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `token_ids` into `decoded`, which is null if the array is null or contains a null or invalid ID.

    The result is the original text after the model's normalisation. All models treat U+2581 as a space.
    """
    return df.withColumn("decoded", _decoded(model))


def _decoded(model: PieceModel) -> Column:
    return make_batched_udf(
        lambda id_lists: list(map(model.text_of, id_lists)), "string"
    )(F.col("token_ids"))


def _tokenize_large_documents(
    docs: DataFrame, model: PieceModel, chunk_chars: int
) -> DataFrame:
    """Return `token_ids` per DOC_KEY. Only a document's matrices and final IDs are aggregated in a single task."""
    split_udf = make_batched_udf(
        lambda texts: [
            _split_into_chunks(model, text, chunk_chars) for text in texts.to_pylist()
        ],
        _CHUNKS_SCHEMA,
    )
    chunks = docs.select(
        *alias_columns(**document_key(), chunks=split_udf(sanitized_text()))
    ).select(*DOC_KEY, F.inline("chunks"))
    matrix = make_batched_udf(
        partial(_compute_transition_matrices, model), "array<array<double>>"
    )(F.col("chunk"))
    chunks = materialize(chunks.distinct().withColumn("matrix", matrix))

    ordered_matrices = F.sort_array(F.collect_list(F.struct("chunk_no", "matrix")))[
        "matrix"
    ]
    boundary_states = make_batched_udf(
        _find_boundary_states, _BOUNDARY_STATES_SCHEMA, 1 << 10
    )(F.col("matrices"))
    doc_states = (
        chunks.groupBy(*DOC_KEY)
        .agg(ordered_matrices.alias("matrices"))
        .select(*DOC_KEY, boundary_states.alias("states"))
    )
    chunks_with_states = chunks.join(
        doc_states.select(*DOC_KEY, F.inline("states")).hint("shuffle_hash"),
        [*DOC_KEY, "chunk_no"],
    )

    chunk_tokens = make_batched_udf(partial(_backtrace, model), "array<int>")(
        F.struct("chunk.*", "entry", "leaving")
    )
    doc_tokens = F.flatten(
        F.sort_array(F.collect_list(F.struct("chunk_no", "ids")))["ids"]
    )
    return (
        chunks_with_states.select(*DOC_KEY, "chunk_no", chunk_tokens.alias("ids"))
        .groupBy(*DOC_KEY)
        .agg(doc_tokens.alias("token_ids"))
    )


def _split_into_chunks(model: PieceModel, text: str, chunk_chars: int) -> list[tuple]:
    """Normalise the text and split it into chunks, with enough overlap to cover any piece spanning a boundary."""
    text, chunks = model.processor.normalize(text), []
    for chunk_no, start in enumerate(range(0, max(len(text), 1), chunk_chars)):
        offset = max(start - model.longest, 0)
        stop = min(start + chunk_chars, len(text))
        chunks.append(
            (
                chunk_no,
                (text[offset : stop + model.longest], start - offset, stop - offset),
            )
        )
    return chunks


def _compute_transition_matrices(
    model: PieceModel, chunks: pa.Array
) -> list[list[list[float]]]:
    compute_matrix = cache(partial(transfer_matrix, model))
    return [compute_matrix(**chunk).tolist() for chunk in chunks.to_pylist()]


def _find_boundary_states(texts: pa.Array) -> list[list[tuple]]:
    paths = (
        find_best_states(list(map(np.array, matrices)))
        for matrices in texts.to_pylist()
    )
    return [list(zip(range(len(states)), states, states[1:])) for states in paths]


def _backtrace(model: PieceModel, chunks: pa.Array) -> pa.Array:
    """Return each chunk's token IDs, from its entry piece (exclusive) to its exit piece (inclusive)."""
    segments = []
    for chunk in chunks.to_pylist():
        text = chunk["text"]
        _, start = states_at(model, text, chunk["start"])[chunk["entry"]]
        _, end = states_at(model, text, chunk["stop"])[chunk["leaving"]]
        # Consecutive unknown characters form a single token, which belongs to the chunk where they start.
        while 0 < start < end and model.is_one_unknown(text[start - 1 : start + 1]):
            start += 1
        segments.append(text[start:end])
    return model.best_pieces(segments)
