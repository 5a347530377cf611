"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and chunk boundaries are placed at word starts where the hash is a
local minimum. Boundaries depend only on nearby content, so a passage produces the same chunks at any position and
an insertion only shifts the adjacent boundaries. Chunks are deduplicated by digest: the first occurrence is the
original and the rest are duplicates.

This resolves most *windows*, the sliding spans of ``min_words`` words. A window inside a run of duplicate chunks is
a duplicate, while one inside that run's source, or one containing a unique chunk, is an original. The remaining
windows, mostly those crossing a run boundary, are hashed and compared individually to find exact passage boundaries.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    sort_array,
    struct,
    when,
)

from mastgrid.llm.arrays import (
    to_byte_buffer,
    list_array,
    run_start_mask,
    mix64,
    slice_batches,
    struct_array,
)
from mastgrid.llm.documents import (
    KEY_TYPE,
    document_key,
    temp_column_name,
    with_struct_fields,
)
from mastgrid.llm.words import WordSpans, hash_spans
from mastgrid.operators.skew import skew_join
from mastgrid.scratch import stored, workspace

MIN_WORDS = 50

# A boundary must have the minimum hash within this many words on either side, so chunks average nine words.
CUT_RADIUS = 4

# Periodic text has no local minimum, so chunk length is also capped. The cap is a multiple of short periods.
_MAX_CHUNK_WORDS = 24

# One random value per byte. Values are 16 bits wide, so the hash depends only on the last 16 bytes.
_GEAR_TABLE = mix64(np.arange(256)).astype(np.uint16)
_GEAR_WINDOW_BYTES = 8 * _GEAR_TABLE.itemsize

# Chinese and Japanese have no spaces, so each character with a UTF-8 lead byte in this range starts a word.
_UNSPACED_LEAD_BYTES = (0xE3, 0xE9)

_IS_SPACE = bytes(chr(byte) in string.whitespace for byte in range(256))
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_HASHED_SPAN_SCHEMA = f"key {KEY_TYPE}, start int, size int, digest long"


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = MIN_WORDS, cut_radius: int = CUT_RADIUS
) -> DataFrame:
    """Remove from ``text`` exactly those passages of at least ``min_words`` words that also occur earlier.

    "Earlier" means in a document with a smaller id, or at a smaller offset in the same document, so the first
    occurrence of a repeated phrase is kept. ``cut_radius`` affects performance only, never the result.
    ``removed_spans`` holds the ``start`` and ``end`` byte offsets of each removed span in the original text, and
    ``removed_bytes`` their total length.

    All rows are returned. Fully duplicated texts become empty, and null and empty texts are unchanged. Null ids sort
    last, and ties are broken by a hash of the text. Rows with the same id and text are treated as one document and
    get the same result. Other columns pass through unless their names collide with the output columns.
    """
    if min_words < 2:
        raise ValueError("A passage must have at least two words")
    texts = docs.select(document_key().alias("key"), "text")
    with workspace(docs.sparkSession) as materialize:
        with workspace(docs.sparkSession) as materialize_temp:
            runs = materialize(
                _find_duplicate_runs(
                    materialize_temp(content_defined_chunks(docs, cut_radius))
                )
            )
        duplicates = stored(
            _collect_duplicate_spans(
                materialize(
                    _find_candidate_spans(
                        texts.join(runs, "key", "left"), min_words, cut_radius
                    )
                )
            )
        )

    @arrow_udf(
        "text string, removed_spans array<struct<start long, end long>>, removed_bytes long"
    )
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        cleaned_texts = []
        removed_spans = []
        list_offsets = [0]
        removed_bytes = []
        for text, doc_spans in zip(texts, span_lists):
            merged_spans = (
                _merge_spans(*map(np.asarray, doc_spans.values.flatten()))
                if doc_spans.is_valid
                else []
            )
            cleaned_texts.append(
                _remove_spans(text.as_buffer().to_pybytes(), merged_spans)
                if merged_spans
                else None
            )
            removed_bytes.append(sum(end - start for start, end in merged_spans))
            removed_spans += merged_spans
            list_offsets.append(len(removed_spans))
        return struct_array(
            text=pa.array(cleaned_texts, pa.string()),
            removed_spans=list_array(pa.array(removed_spans, _SPAN_TYPE), list_offsets),
            removed_bytes=pa.array(removed_bytes, pa.int64()),
        )

    key_col = temp_column_name()
    spans_col = temp_column_name()
    joined = docs.join(
        duplicates.toDF(key_col, spans_col), document_key() == col(key_col), "left"
    )
    result = remove_spans_udf(when(col(spans_col).isNotNull(), col("text")), spans_col)
    result = result.withField("text", coalesce(result["text"], "text"))
    return with_struct_fields(
        joined, result, ["text", "removed_spans", "removed_bytes"]
    ).drop(key_col, spans_col)


def content_defined_chunks(docs: DataFrame, cut_radius: int = CUT_RADIUS) -> DataFrame:
    """Split each text into contiguous chunks with a document ``key``, byte ``start`` and ``size``, and ``digest``."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            data, text_offsets = to_byte_buffer(batch["text"])
            words = _words(data, text_offsets)
            boundaries = np.union1d(
                text_offsets,
                words.starts[
                    _find_chunk_boundaries(words, text_offsets, cut_radius)[0]
                ],
            )
            starts, ends = boundaries[:-1], boundaries[1:]
            yield _build_span_batch(
                batch["key"], text_offsets, starts, ends, hash_spans(data, starts, ends)
            )

    return docs.select(document_key().alias("key"), "text").mapInArrow(
        chunk_batches, _HASHED_SPAN_SCHEMA
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``(hash << 1) + gear[byte]`` after each byte by repeatedly doubling the window."""
    hashes = _GEAR_TABLE[data]
    for window in (1, 2, 4, 8):
        hashes[window:] += hashes[:-window] << np.uint16(window)
    return hashes


def _find_later_occurrences(spans: DataFrame) -> DataFrame:
    """Return the spans whose digest occurs earlier. ``spans`` must be materialized.

    ``source`` is the document key of the first occurrence, and ``shift`` is the relative offset to its start.
    """
    first_occurrences = (
        spans.groupBy("digest", "size")
        .agg(
            F.min(struct("key", "start")).alias("first"),
            count("*").alias("occurrences"),
        )
        .where("occurrences > 1")
    )
    return (
        skew_join(spans, first_occurrences, ["digest", "size"])
        .selectExpr(
            "key",
            "start",
            "size",
            "first.key AS source",
            "first.start - start AS shift",
        )
        .where("key != source OR shift != 0")
    )


def _find_duplicate_runs(chunks: DataFrame) -> DataFrame:
    """Collect each ``key``'s ``runs`` of contiguous chunks: duplicates (``copied``) and sources (not ``copied``)."""
    alignment_window = Window.partitionBy("key", "source", "shift").orderBy("start")
    copy_and_source_expr = """array(struct(key, start, end, true AS copied),
                           struct(source AS key, start + shift AS start, end + shift AS end, false AS copied))"""
    return (
        _find_later_occurrences(chunks)
        .distinct()
        .withColumn(
            "run", col("start") + col("size") - F.sum("size").over(alignment_window)
        )
        .groupBy("key", "source", "shift", "run")
        .agg(
            F.min("start").alias("start"),
            F.max(col("start") + col("size")).alias("end"),
        )
        .select(inline(expr(copy_and_source_expr)))
        .groupBy("key")
        .agg(collect_set(struct("start", "end", "copied")).alias("runs"))
    )


def _find_candidate_spans(texts: DataFrame, min_words: int, radius: int) -> DataFrame:
    """Return duplicate runs of at least ``min_words`` words (null digest) and unresolved windows (with a digest)."""

    def emit_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            data, text_offsets = to_byte_buffer(batch["text"])
            words, (*run_bounds, is_copy) = _words(data, text_offsets), map(
                np.asarray, batch["runs"].flatten().flatten()
            )
            run_counts = batch["runs"].value_lengths().fill_null(0).to_numpy()
            run_starts, run_stops = np.searchsorted(
                words.starts, run_bounds + text_offsets[:-1].repeat(run_counts)
            )
            is_removable = is_copy & (run_stops - run_starts >= min_words)
            yield _build_span_batch(
                batch["key"],
                text_offsets,
                words.starts[run_starts[is_removable]],
                words.ends[run_stops[is_removable] - 1],
                None,
            )

            window_starts = _find_unresolved_windows(
                words,
                _find_chunk_boundaries(words, text_offsets, radius),
                run_starts,
                run_stops,
                is_copy,
                min_words,
                radius,
            )
            starts = words.starts[window_starts]
            ends = words.ends[window_starts + min_words - 1]
            yield _build_span_batch(
                batch["key"],
                text_offsets,
                starts,
                ends,
                _window_hashes(words, window_starts, min_words),
            )

    return texts.mapInArrow(emit_candidates, _HASHED_SPAN_SCHEMA)


def _collect_duplicate_spans(candidates: DataFrame) -> DataFrame:
    """Collect the duplicate ``spans`` for each ``key``. Spans may overlap."""
    span_cols = ["key", "start", "size"]
    duplicate_windows = _find_later_occurrences(
        candidates.where("digest IS NOT NULL")
    ).select(*span_cols)
    spans = (
        candidates.where("digest IS NULL").select(*span_cols).union(duplicate_windows)
    )
    return spans.groupBy("key").agg(
        sort_array(collect_set(struct("start", "size"))).alias("spans")
    )


def _words(data: np.ndarray, text_offsets: np.ndarray) -> WordSpans:
    is_space = np.frombuffer(data.tobytes().translate(_IS_SPACE), bool)
    is_boundary = np.append(
        is_space
        | (data >= _UNSPACED_LEAD_BYTES[0]) & (data <= _UNSPACED_LEAD_BYTES[1]),
        True,
    )
    is_boundary[1:] |= is_space
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & ~is_space)
    return WordSpans(
        data,
        starts,
        np.flatnonzero(is_boundary[1:] & ~is_space) + 1,
        np.searchsorted(starts, text_offsets),
    )


def _find_chunk_boundaries(
    words: WordSpans, text_offsets: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index of each chunk boundary, and whether it is a local hash minimum rather than a size cap."""
    text_idx = words.texts
    candidates = np.flatnonzero(
        words.starts - text_offsets[text_idx] >= _GEAR_WINDOW_BYTES
    )
    text_idx = text_idx[candidates]
    hashes = gear_hashes(words.data)[words.starts[candidates] - 1]
    is_local_min = np.ones(len(candidates), bool)
    for step in range(1, radius + 1):
        different_text = text_idx[step:] != text_idx[:-step]
        is_local_min[step:] &= different_text | (hashes[step:] < hashes[:-step])
        is_local_min[:-step] &= different_text | (hashes[:-step] <= hashes[step:])
    positions = np.arange(len(candidates))
    words_since_min = positions - np.maximum.accumulate(
        np.where(is_local_min | run_start_mask(text_idx), positions, 0)
    )
    is_boundary = is_local_min | (words_since_min > 0) & (
        words_since_min % _MAX_CHUNK_WORDS == 0
    )
    return candidates[is_boundary], is_local_min[is_boundary]


def _find_unresolved_windows(
    words: WordSpans,
    boundaries: tuple[np.ndarray, np.ndarray],
    run_starts: np.ndarray,
    run_stops: np.ndarray,
    is_copy: np.ndarray,
    window_size: int,
    radius: int,
) -> np.ndarray:
    """Return the first word index of each window left unresolved by the runs ``run_starts[i]:run_stops[i]``.

    A window that contains a chunk and all the context its boundaries depend on produces that chunk at any position.
    If the chunk is an original, so is the window, and unless a run boundary falls inside the window, each of its
    duplicates lies within a single run.
    """
    boundary_idx, is_local_min = boundaries
    chunk_starts = boundary_idx[:-1][is_local_min[:-1]]
    chunk_stops = boundary_idx[1:][is_local_min[:-1]]
    context_starts = (
        words.starts[np.maximum(chunk_starts - radius, 0)] - _GEAR_WINDOW_BYTES
    )
    enclosing_windows = np.array(
        [
            chunk_stops + radius - window_size + 1,
            np.searchsorted(words.starts, context_starts, "right"),
        ]
    )

    def contains_chunk_outside(run_selector: np.ndarray | slice) -> np.ndarray:
        return _range_coverage_mask(
            words,
            *enclosing_windows[
                :,
                ~_range_coverage_mask(
                    words, run_starts[run_selector], run_stops[run_selector]
                )[chunk_starts],
            ],
        )

    def crosses_boundary(positions: np.ndarray) -> np.ndarray:
        return _range_coverage_mask(words, positions - window_size + 1, positions)

    is_unique = contains_chunk_outside(slice(None))
    is_original = contains_chunk_outside(is_copy) & ~crosses_boundary(
        np.append(run_starts[~is_copy], run_stops[~is_copy])
    )
    is_duplicate = _range_coverage_mask(
        words, run_starts[is_copy], np.maximum(run_stops[is_copy] - window_size + 1, 0)
    )
    return np.flatnonzero(
        ~(is_unique | is_original | is_duplicate | crosses_boundary(words.offsets))
    )


def _range_coverage_mask(
    words: WordSpans, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a mask of the words in any range ``starts[i]:stops[i]``. Ranges may be empty or start below zero."""
    num_bins = len(words.starts) + 1
    return (
        np.bincount(starts.clip(0, stops), minlength=num_bins)
        - np.bincount(stops, minlength=num_bins)
    ).cumsum()[:-1] > 0


def _window_hashes(
    words: WordSpans, window_starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Hash the bytes of ``window_size`` words from each window start. Overlapping windows share partial hashes."""
    tail_words = np.flatnonzero(
        _range_coverage_mask(words, window_starts + 1, window_starts + window_size)
    )
    hashes = hash_spans(words.data, words.ends[tail_words - 1], words.ends[tail_words])
    length = 1
    while step := min(length, window_size - 1 - length):
        hashes = mix64(hashes[:-step]) + hashes[step:]
        length = length + step
    first_word_hashes = hash_spans(
        words.data, words.starts[window_starts], words.ends[window_starts]
    )
    return first_word_hashes + mix64(
        hashes[np.searchsorted(tail_words, window_starts + 1)]
    )


def _build_span_batch(
    keys: pa.Array,
    text_offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    hashes: np.ndarray | None,
) -> pa.RecordBatch:
    row_idx = np.searchsorted(text_offsets, starts, "right") - 1
    return pa.record_batch(
        {
            "key": keys.take(row_idx),
            "start": (starts - text_offsets[row_idx]).astype(np.int32),
            "size": (ends - starts).astype(np.int32),
            "digest": (
                pa.nulls(len(row_idx), pa.int64())
                if hashes is None
                else hashes.view(np.int64)
            ),
        }
    )


def _merge_spans(starts: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int]]:
    """Merge sorted spans that overlap or are adjacent into ``(start, end)`` intervals."""
    max_ends = np.maximum.accumulate(starts + sizes)
    has_gap = starts[1:] > max_ends[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            max_ends[np.append(has_gap, True)].tolist(),
        )
    )


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
