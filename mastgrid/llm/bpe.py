"""Byte-level BPE tokenisation using overlapping chunks.

Long texts are split into overlapping chunks that are pre-tokenised in parallel. A chunk may start in the middle of
a pre-token, but its boundaries soon align with those of the full text, and it is joined to the previous chunk at
that point. BPE merges are then applied to each pre-token in rank order. Decoding concatenates the tokens' raw bytes.
"""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
)

from mastgrid.llm.arrays import (
    to_byte_buffer,
    list_array,
    slice_batches,
    ragged_indices,
)
from mastgrid.llm.documents import KEY_TYPE, document_key
from mastgrid.llm.vocabulary import Vocabulary

CHUNK_BYTES = 32_768
OVERLAP_BYTES = 256

# A chunk may end in the middle of a pre-token, so its last two pre-tokens are deferred to the next chunk.
_UNSTABLE_PRETOKENS = 2

# Duplicate pre-tokens within a slice are encoded only once, so larger slices are more efficient.
_SLICE_BYTES = 2 << 20

_ENCODED_SCHEMA = "doc_id long, ids array<int>"


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_bytes: int = CHUNK_BYTES,
    overlap_bytes: int = OVERLAP_BYTES,
) -> DataFrame:
    """Tokenise each row's full ``text`` and return its ``doc_id`` and token ``ids``, without special tokens.

    Null or empty text yields no token ids. Every input row produces one output row, including null ids, duplicate
    ids and duplicate rows. Other columns are ignored. The result does not depend on the chunk sizes. Texts that fit
    in a single chunk are encoded without a shuffle.
    """

    def encode_buffer(
        data: np.ndarray, offsets: np.ndarray, boundaries: np.ndarray
    ) -> pa.ListArray:
        piece_ids = vocabulary.encode_pieces(data, boundaries)
        return list_array(
            piece_ids.values,
            piece_ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def encode_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
            data, offsets = to_byte_buffer(batch["text"])
            ids = encode_buffer(data, offsets, vocabulary.boundaries(data, offsets))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    def encode_chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
            (data, offsets), boundaries = to_byte_buffer(batch["text"]), [
                np.zeros(1, np.int64)
            ]
            for start, end, chunk_deltas in zip(offsets, offsets[1:], batch["steps"]):
                chunk_boundaries = (
                    np.frombuffer(deltas, np.int32).cumsum()
                    for deltas in chunk_deltas.as_py()
                )
                boundaries.append(
                    start
                    + merge_chunk_boundaries(
                        data[start:end], chunk_boundaries, vocabulary
                    )[1:]
                )
            ids = encode_buffer(data, offsets, np.concatenate(boundaries))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "copies": batch["copies"]}
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    is_long = coalesce(octet_length("text"), lit(0)) > chunk_bytes
    long_ids = (
        _pretokenise_chunks(
            texts.where(is_long), vocabulary, chunk_bytes, overlap_bytes
        )
        .groupBy("doc_id", "key", "copies")
        .agg(
            sort_array(collect_list(struct("start", "own_text", "steps"))).alias(
                "chunks"
            )
        )
        .selectExpr(
            "doc_id",
            "copies",
            "array_join(chunks.own_text, '') AS text",
            "chunks.steps",
        )
        .mapInArrow(encode_chunked, f"{_ENCODED_SCHEMA}, copies long")
        .select("doc_id", "ids", explode(sequence(lit(1), "copies")))
    )
    return (
        texts.where(~is_long)
        .mapInArrow(encode_short, _ENCODED_SCHEMA)
        .unionByName(long_ids.select("doc_id", "ids"))
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a column of token ids to raw bytes, which may contain incomplete UTF-8 characters.

    Returns null if the list is null or contains a null or unknown id.
    """
    tokens = vocabulary.tokens
    unknown_id = len(vocabulary.tokens) - 1

    def decode_row(row: pa.ListScalar) -> bytes | None:
        token_ids = row.values.fill_null(unknown_id).to_numpy()
        token_bytes = tokens.take(
            np.where((token_ids < 0) | (token_ids > unknown_id), unknown_id, token_ids)
        )
        return (
            None if token_bytes.null_count else to_byte_buffer(token_bytes)[0].tobytes()
        )

    @arrow_udf("binary")
    def decode_batch(rows: pa.Array) -> pa.Array:
        return pa.array(
            (decode_row(row) if row.is_valid else None for row in rows),
            pa.binary(),
            size=len(rows),
        )

    return decode_batch(ids)


def token_ids_digest(ids: Column | str) -> Column:
    """Return the hex SHA-256 digest of each token id list, serialised as little-endian unsigned 32-bit integers."""

    @arrow_udf("string")
    def digest(rows: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest()
                for row in rows
            ],
            pa.string(),
        )

    return digest(ids)


def find_stable_boundaries(chunk: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Return the chunk's start offset and the pre-token boundaries that subsequent text cannot change."""
    boundaries = vocabulary.boundaries(chunk)
    return boundaries[: max(len(boundaries) - _UNSTABLE_PRETOKENS, 1)]


def merge_chunk_boundaries(
    text: np.ndarray, per_chunk: Iterable[np.ndarray], vocabulary: Vocabulary
) -> np.ndarray:
    """Merge the stable boundaries of each chunk into the pre-token byte boundaries of the full text.

    A chunk's boundaries are accepted once they align with the last confirmed boundary. If they do not align within
    the overlap, e.g. inside a very long word, the text is pre-tokenised again from that boundary.
    """
    parts, position = [np.zeros(1, np.int64)], 0
    for boundaries in per_chunk:
        if len(boundaries) > 1 and boundaries[-1] > position:
            if position not in boundaries:
                boundaries = position + find_stable_boundaries(
                    text[position : boundaries[-1]], vocabulary
                )
            parts.append(boundaries[boundaries > position])
            position = boundaries[-1]
    return np.concatenate(
        [*parts, position + vocabulary.boundaries(text[position:])[1:]]
    )


def _pretokenise_chunks(
    texts: DataFrame, vocabulary: Vocabulary, chunk_bytes: int, overlap_bytes: int
) -> DataFrame:
    """Split each distinct document into chunks, with their stable boundaries packed as int32 deltas in ``steps``."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            data, offsets = to_byte_buffer(batch["text"])
            char_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
            row, chunk = ragged_indices(-(-np.diff(offsets) // chunk_bytes))
            targets = (
                offsets[row]
                + chunk * chunk_bytes
                + np.array([[0], [chunk_bytes], [chunk_bytes + overlap_bytes]])
            )
            edges = char_starts[
                np.searchsorted(char_starts, np.minimum(targets, offsets[row + 1]))
            ]
            body, overlap = (
                pa.array(
                    [data[start:end].tobytes() for start, end in zip(*bounds)],
                    pa.string(),
                )
                for bounds in (edges[:2], edges[1:])
            )
            columns = [
                *batch.select(["doc_id", "key"]).take(row),
                pa.array(edges[0] - offsets[row]),
                body,
                overlap,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "key", "start", "own_text", "overlap"]
            )

    @arrow_udf("binary")
    def pretokenise(starts: pa.Array, chunks: pa.Array) -> pa.Array:
        stable = (
            find_stable_boundaries(
                np.frombuffer(chunk.as_buffer(), np.uint8), vocabulary
            )
            for chunk in chunks
        )
        chunk_deltas = (
            np.diff(start + boundaries, prepend=0)
            for start, boundaries in zip(starts.to_numpy(), stable)
        )
        return pa.array(
            [deltas.astype(np.int32).tobytes() for deltas in chunk_deltas], pa.binary()
        )

    chunks = texts.withColumn("key", document_key()).mapInArrow(
        split_into_chunks,
        f"doc_id long, key {KEY_TYPE}, start long, own_text string, overlap string",
    )
    distinct_chunks = chunks.groupBy(*chunks.columns).agg(count("*").alias("copies"))
    return distinct_chunks.withColumn(
        "steps", pretokenise("start", concat("own_text", "overlap"))
    )
