"""Vectorized word splitting and hashing for batches of text, without allocating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from mastgrid.llm.arrays import (
    to_byte_buffer,
    sizes_to_offsets,
    row_sums,
    mix64,
    ragged_indices,
)

SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``offsets[t]:offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def texts(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def split_words(texts: pa.Array, separators: str = string.whitespace) -> WordSpans:
    """Split texts into words on ASCII separators and lowercase A-Z. Null texts produce no words."""
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    data, text_offsets = to_byte_buffer(texts)
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = data != SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return WordSpans(
        data,
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, text_offsets),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span, processing the whole span in 8-byte blocks."""
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )

    def hash_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64(uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(end - start, 8)])

    sizes = ends - starts
    hashes = hash_block(starts, ends) + sizes.astype(np.uint64)
    long_spans = np.flatnonzero(sizes > 8)
    extra_block_counts = (sizes[long_spans] - 1) // 8
    span_idx, block_idx = ragged_indices(extra_block_counts)
    block_hashes = hash_block(
        starts[long_spans][span_idx] + 8 * (block_idx + 1), ends[long_spans][span_idx]
    )
    hashes[long_spans] += row_sums(
        mix64(block_hashes + block_idx.astype(np.uint64)),
        sizes_to_offsets(extra_block_counts),
    )
    return hashes
