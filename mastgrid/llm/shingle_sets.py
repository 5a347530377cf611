"""Shingle sets and their partitioning into segments, used by the tasks of the Jaccard similarity join."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from mastgrid.llm.arrays import (
    to_byte_buffer,
    sizes_to_offsets,
    run_start_mask,
    mix64,
    ragged_indices,
)
from mastgrid.llm.words import split_words

# Growth factor between the upper bounds of consecutive size bands. A low threshold may require a larger one.
_BAND_GROWTH = Fraction(3, 2)

# Ratio of segments to the minimum the pigeonhole principle requires. The surplus lets a set skip empty or common ones.
_SEGMENT_SURPLUS = 1.25

_MAX_SET_SIZE = 2**31
_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TOKENS_PER_MATMUL = 4096


@dataclass(frozen=True)
class TokenSets:
    """Sets of 64-bit tokens, each sorted in ascending order and concatenated into one flat array."""

    tokens: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> "TokenSets":
        """Hash each text's distinct ``width``-word shingles. Shorter texts yield one shingle, or none without words."""
        words = split_words(texts)
        pad_offsets = np.arange(len(texts) + 1) * (width - 1)
        padded_hashes = np.zeros(len(words.starts) + pad_offsets[-1] + width, np.uint64)
        padded_hashes[np.arange(len(words.starts)) + pad_offsets[words.texts]] = (
            words.hashes()
        )
        rolling_hashes = padded_hashes[:-width]
        for shift in range(1, width):
            rolling_hashes = (
                rolling_hashes * _WORD_HASH_MULTIPLIER
                + padded_hashes[shift : shift - width]
            )

        shingle_counts = np.maximum(
            words.counts - width + 1, np.minimum(words.counts, 1)
        )
        text_ids, positions = ragged_indices(shingle_counts)
        tokens = mix64(
            rolling_hashes[(words.offsets + pad_offsets)[text_ids] + positions]
        )
        for start, end in pairwise(sizes_to_offsets(shingle_counts)):
            tokens[start:end].sort()
        is_first = run_start_mask(text_ids, tokens)
        return cls(
            tokens[is_first], np.bincount(text_ids[is_first], minlength=len(texts))
        )

    @classmethod
    def unpack(cls, packed: pa.Array) -> "TokenSets":
        """Deserialise the sets from a binary column produced by :meth:`pack`."""
        data, offsets = to_byte_buffer(packed)
        return cls(data.view(np.uint64), np.diff(offsets) // 8)

    def pack(self) -> list[bytes]:
        """Serialise each set to bytes."""
        return [
            self.tokens[start:end].tobytes()
            for start, end in pairwise(sizes_to_offsets(self.sizes))
        ]

    def where(self, mask: np.ndarray) -> "TokenSets":
        """Filter the sets with a boolean mask."""
        return TokenSets(self.tokens[np.repeat(mask, self.sizes)], self.sizes[mask])

    def overlaps(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the intersection size of each set in ``rows`` with each set in ``columns`` other than itself."""
        order = np.argsort(self.tokens)
        is_run_start = run_start_mask(self.tokens[order])
        is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
        set_ids = ragged_indices(self.sizes)[0][order][is_shared]
        token_ids = np.cumsum(is_run_start[is_shared]) - 1
        intersection_sizes = np.zeros((len(rows), len(columns)), np.int64)
        for start, end in pairwise(
            [
                *np.flatnonzero(run_start_mask(token_ids // _TOKENS_PER_MATMUL)),
                len(token_ids),
            ]
        ):
            incidence = np.zeros(
                (len(self.sizes), token_ids[end - 1] - token_ids[start] + 1), np.float32
            )
            incidence[set_ids[start:end], token_ids[start:end] - token_ids[start]] = 1
            intersection_sizes += (incidence[rows] @ incidence[columns].T).astype(
                np.int64
            )
        return intersection_sizes


@dataclass(frozen=True)
class SegmentedSets:
    """Token sets, each partitioned into the segments of one size band.

    A segment's signature is the sum of its tokens plus a seed derived from the band and segment index. The signature
    with one token deleted can therefore be computed with a single subtraction.
    """

    members: np.ndarray  # Per set: its index among the input sets.
    max_distance: (
        np.ndarray
    )  # Per set: the maximum number of tokens by which a similar set in the band can differ.
    segment_counts: np.ndarray  # Per set: its number of segments.
    owner: np.ndarray  # Per segment: the index of its set.
    signatures: np.ndarray  # Per segment: the signature of its tokens.
    filled: np.ndarray  # Per segment: whether it is non-empty.
    tokens: np.ndarray  # Per token: its value.
    token_segment: np.ndarray  # Per token: the index of its segment.


class JaccardPartitioning:
    """The size bands for a Jaccard threshold, and each band's partitioning of the token universe."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        upper_bounds = [4]
        while upper_bounds[-1] * self.threshold < _MAX_SET_SIZE:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(_BAND_GROWTH, 1 / self.threshold))
            )
        self.tops = np.array(upper_bounds)
        self.segment_counts = np.ceil(
            _SEGMENT_SURPLUS * (self._max_distance(2 * self.tops) + 1)
        ).astype(np.int64)

    def similar(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair meets the Jaccard threshold, using integer arithmetic."""
        return (
            intersection_sizes * self.threshold.denominator
            >= (size_sums - intersection_sizes) * self.threshold.numerator
        )

    def cut(self, sets: TokenSets) -> Iterator[SegmentedSets]:
        """Segment the non-empty sets for their own band, then for the next band if they could have a match there.

        This guarantees that two similar sets are both segmented for the band of the larger one.
        """
        band = np.searchsorted(self.tops, sets.sizes)
        yield self._cut(sets, sets.sizes > 0, band)
        yield self._cut(
            sets, self._largest_partner(sets.sizes) > self.tops[band], band + 1
        )

    def _cut(
        self, sets: TokenSets, mask: np.ndarray, band: np.ndarray
    ) -> SegmentedSets:
        sets, band = sets.where(mask), band[mask]
        counts = self.segment_counts[band]
        set_ids, positions = ragged_indices(counts)
        local_segment = (
            (sets.tokens >> np.uint64(34)).astype(np.int64)
            * np.repeat(counts, sets.sizes)
        ) >> 30
        token_segment = (
            np.repeat(sizes_to_offsets(counts)[:-1], sets.sizes) + local_segment
        )
        signatures = mix64(band[set_ids] << 40 | positions)
        np.add.at(signatures, token_segment, sets.tokens)
        non_empty = np.bincount(token_segment, minlength=len(set_ids)) > 0
        max_distance = self._max_distance(
            sets.sizes + np.minimum(self.tops[band], self._largest_partner(sets.sizes))
        )
        return SegmentedSets(
            np.flatnonzero(mask),
            max_distance,
            counts,
            set_ids,
            signatures,
            non_empty,
            sets.tokens,
            token_segment,
        )

    def _largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.threshold.denominator // self.threshold.numerator

    def _max_distance(self, size_sums: np.ndarray) -> np.ndarray:
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return size_sums * ratio.numerator // ratio.denominator
