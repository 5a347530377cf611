"""Byte-level BPE vocabulary with vectorized pre-tokenization and merging for batches of text."""

import base64
import heapq
import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from mastgrid.llm.arrays import (
    to_byte_buffer,
    list_array,
    sizes_to_offsets,
    run_start_mask,
)

# Pre-tokenization regex of the public 50,000-token byte-level vocabularies, and the contractions it splits off.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_NO_TOKEN = 2**30

# Pieces up to this size use the vectorized path (one merge per iteration). Longer ones would need too many iterations.
_SHORT_PIECE_BYTES = 256


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary loaded from a rank file. A token's rank is also its ID."""

    ranks: dict[bytes, int]
    tokens: pa.BinaryArray  # Token bytes by ID; null for unused IDs and for max ID + 1.
    pairs: pd.Index  # Mergeable token ID pairs, each packed into one integer.
    joined: np.ndarray  # Merged token ID for each entry in `pairs`.
    kinds: np.ndarray  # Character class of each code point in the split pattern.

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line. ``directory`` defaults to ``TOKENIZER_DIR``."""
        with open(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], name), "rb"
        ) as rank_file:
            entries = [
                line.rstrip().rpartition(b" ") for line in rank_file if line.strip()
            ]
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)],
            pa.binary(),
        )
        return cls(
            ranks,
            tokens,
            pd.Index(list(merges)),
            np.array([*merges.values(), _NO_TOKEN]),
            _build_char_class_table(),
        )

    def boundaries(
        self, data: np.ndarray, text_offsets: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the byte offset of each ``SPLIT_PATTERN`` match, followed by the end offset.

        ``data`` holds concatenated UTF-8 texts delimited by ``text_offsets``.
        """
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        code_points = np.frombuffer(
            (data.tobytes().decode() + "\0").encode("utf-32-le"), np.uint32
        )
        char_classes = self.kinds[code_points]
        is_text_start = np.zeros(len(code_points), bool)
        is_text_start[
            (
                [0, -1]
                if text_offsets is None
                else np.searchsorted(char_offsets, text_offsets)
            )
        ] = True
        is_piece_start = run_start_mask(char_classes) | is_text_start

        # Split off the last whitespace character before non-whitespace. A plain space then prefixes the next piece.
        last_spaces = np.flatnonzero(
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_text_start[1:]
        )
        is_piece_start[last_spaces] = True
        is_piece_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero(is_piece_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for i, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + i] == ord(letter))
                    & ~is_text_start[matches + i]
                ]
            is_piece_start[matches + 1], is_piece_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return char_offsets[is_piece_start]

    def encode_pieces(self, data: np.ndarray, boundaries: np.ndarray) -> pa.ListArray:
        """Return the token IDs of each piece delimited by ``boundaries``. Duplicate pieces are encoded only once."""
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        unique_pieces = pieces.dictionary.cast(pa.binary())
        exact_ids = pc.index_in(unique_pieces, self.tokens).fill_null(-1).to_numpy()
        is_long = pc.binary_length(unique_pieces).to_numpy() > _SHORT_PIECE_BYTES

        encoded = [(np.flatnonzero(exact_ids >= 0), exact_ids[exact_ids >= 0])]
        encoded += self._merge_side_by_side(
            unique_pieces, np.flatnonzero((exact_ids < 0) & ~is_long)
        )
        for index in np.flatnonzero((exact_ids < 0) & is_long):
            ids = self._merge_alone(unique_pieces[index].as_py())
            encoded.append((np.full(len(ids), index), ids))
        piece_idx, ids = (np.concatenate(column) for column in zip(*encoded))
        ordered_ids = ids[np.argsort(piece_idx, kind="stable")].astype(np.int32)
        return list_array(ordered_ids, sizes_to_offsets(np.bincount(piece_idx))).take(
            pieces.indices
        )

    def _merge_side_by_side(
        self, pieces: pa.BinaryArray, indices: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Apply vectorized BPE merges to the selected pieces and return (piece indices, token IDs) arrays.

        Each iteration merges the leftmost lowest-ranked pair in every piece.
        """
        data, offsets = to_byte_buffer(pieces.take(indices))
        piece_idx = np.repeat(indices, np.diff(offsets))
        ids = np.array([self.ranks[bytes([n])] for n in range(256)])[data]
        finished = []
        while len(ids):
            piece_starts = np.flatnonzero(run_start_mask(piece_idx))
            merged_ids = np.append(
                self.joined[self.pairs.get_indexer(ids[:-1] << 32 | ids[1:])], _NO_TOKEN
            )
            merged_ids[piece_starts - 1] = _NO_TOKEN
            best_pos = (
                np.minimum.reduceat(
                    merged_ids << 32 | np.arange(len(ids)), piece_starts
                )
                % 2**32
            )
            can_merge = merged_ids[best_pos] != _NO_TOKEN
            active = np.repeat(can_merge, np.diff(piece_starts, append=len(ids)))
            finished.append((piece_idx[~active], ids[~active]))
            best_pos = best_pos[can_merge]
            ids[best_pos], active[best_pos + 1] = merged_ids[best_pos], False
            piece_idx, ids = piece_idx[active], ids[active]
        return finished

    def _merge_alone(self, piece: bytes) -> list[int]:
        """Apply the same BPE merges to a single piece of any length, using a min-heap of candidate pairs."""
        size, heap = len(piece), []
        end_by_start = list(range(1, size + 2))
        start_by_end = list(range(-1, size))

        def push_candidate(start: int, end: int) -> None:
            if start >= 0 and end <= size and piece[start:end] in self.ranks:
                heapq.heappush(heap, (self.ranks[piece[start:end]], start, end))

        for start in range(size):
            push_candidate(start, start + 2)
        while heap:
            _, start, end = heapq.heappop(heap)
            if (middle := end_by_start[start]) and end_by_start[middle] == end:
                end_by_start[start], end_by_start[middle], start_by_end[end] = (
                    end,
                    0,
                    start,
                )
                push_candidate(start_by_end[start], end)
                push_candidate(start, end_by_start[end])
        return [
            self.ranks[piece[start : end_by_start[start]]]
            for start in range(size)
            if end_by_start[start]
        ]


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Uses tiktoken's own regex engine, because Unicode versions differ and the token IDs must match tiktoken's.
    """
    characters = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    char_classes = np.full(0x110000, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        matcher = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        char_classes[
            list(map(ord, bytes(matcher.encode_ordinary(characters)).decode()))
        ] = char_class
    return char_classes
