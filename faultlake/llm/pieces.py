"""SentencePiece BPE vocabulary and tokenizer with BPE-dropout.

A priority queue holds every pair of adjacent symbols that forms a piece. The highest-scoring pair,
leftmost on ties, is popped and merged, unless a keyed hash of its position selects it for dropout
(Provilkov et al., "BPE-Dropout", 2020). No merge can span two characters that are never adjacent
in a piece, so a text splits into runs with independent queues that are processed in lockstep.
"""

import heapq
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from faultlake.llm.arrays import (
    GOLDEN_GAMMA,
    build_list_array,
    lengths_to_offsets,
    mix64,
    mix64_scalar,
)

_SPACE_MARK = "▁"
_NO_PIECE = -1
# A queue entry packs a piece's rank into the high bits and its start position into the low bits.
_POSITION_BITS = 32
_NO_ENTRY = 1 << 62
# A run needs one vectorised step per merge, so runs longer than this use their own heap.
_LONG_RUN = 64


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a BPE model. The last entry of each is a sentinel for a missing piece."""

    spellings: pa.Array
    ranks: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    character_ids: np.ndarray
    byte_ids: np.ndarray
    letters: np.ndarray
    adjacent: np.ndarray

    @classmethod
    def from_model(cls, model: bytes) -> "Vocabulary":
        """Load a BPE model that has byte fallback, adds a leading space and does not normalise."""
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        byte_ids = processor.piece_to_id([f"<0x{value:02X}>" for value in range(256)])
        probe = "ﬁ  A "
        if processor.normalize(probe) != f" {probe}".replace(
            " ", _SPACE_MARK
        ) or not all(processor.is_byte(byte_ids)):
            raise ValueError(
                "Only a model with byte fallback and no normalisation is lossless"
            )

        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        piece_to_id = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        id_to_bytes = {
            piece_id: piece.encode() for piece, piece_id in piece_to_id.items()
        }
        id_to_bytes |= {
            piece_id: bytes([value]) for value, piece_id in enumerate(byte_ids)
        }
        _, ranks = np.unique(
            -np.array(processor.get_score(list(ids))), return_inverse=True
        )
        merges = {
            piece_to_id[piece[:split]] << 32 | piece_to_id[piece[split:]]: piece_id
            for piece, piece_id in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        }
        codepoint_to_id = {
            ord(piece): piece_id
            for piece, piece_id in piece_to_id.items()
            if len(piece) == 1
        }
        character_ids = np.full(max(codepoint_to_id) + 2, _NO_PIECE, np.int32)
        character_ids[list(codepoint_to_id)] = list(codepoint_to_id.values())
        return cls(
            pa.array(
                [id_to_bytes.get(piece_id, b"") for piece_id in range(len(ids) + 1)],
                pa.large_binary(),
            ),
            np.append(ranks << _POSITION_BITS, _NO_ENTRY),
            pd.Index(list(merges)),
            np.array([*merges.values(), _NO_PIECE]),
            character_ids,
            np.array(byte_ids),
            *_build_adjacency(piece_to_id, len(ids)),
        )

    @cached_property
    def merges(self) -> dict[int, tuple[int, int]]:
        """Mapping from each pair to its rank and merged piece id, for scalar lookups."""
        results = zip(
            self.ranks[self.merged].tolist(), self.merged.tolist(), strict=True
        )
        return dict(zip(self.pairs.tolist(), results, strict=False))

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair of piece ids."""
        return self.merged[self.pairs.get_indexer(left << 32 | right)]

    def encode(self, texts: list[str], keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode each text as piece ids. Its 64-bit key determines which merges are dropped."""
        texts = [text and f" {text}" for text in texts]
        lengths = np.array([len(text) for text in texts])
        offsets = lengths_to_offsets(lengths)
        codepoints = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        symbols = self.character_ids.take(codepoints, mode="clip").astype(np.int64)
        unknown = np.flatnonzero(symbols == _NO_PIECE)

        char_indices = self.letters[symbols]
        starts_run = np.ones(len(symbols) + 1, bool)
        starts_run[1:-1] = ~self.adjacent[char_indices[:-1], char_indices[1:]]
        starts_run[offsets] = True
        salts = np.repeat(keys.view(np.uint64) - offsets[:-1].view(np.uint64), lengths)
        _MergeQueue(self, symbols, starts_run, salts, dropout).work_off()

        # Out-of-vocabulary characters, and the space marker itself, fall back to UTF-8 bytes.
        token_counts = (symbols != _NO_PIECE).astype(np.int64)
        token_counts[unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], codepoints[unknown], "right"
        )
        ids = np.repeat(symbols.astype(np.int32), token_counts)
        fallback_bytes = codepoints[unknown].tobytes().decode("utf-32-le").encode()
        ids[ids == _NO_PIECE] = self.byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return build_list_array(ids, np.diff(lengths_to_offsets(token_counts)[offsets]))

    def decode(self, encoded: pa.Array) -> list[str]:
        """Decode each list of ids to text. Null, control and unknown ids produce no output."""
        ids = pc.fill_null(encoded.flatten(), _NO_PIECE).to_numpy().astype(np.uint64)
        piece_bytes = self.spellings.take(np.minimum(ids, len(self.spellings) - 1))
        lengths = pc.fill_null(pc.list_value_length(encoded), 0).to_numpy()
        joined = pc.binary_join(
            build_list_array(piece_bytes, lengths), pa.scalar(b"", pa.large_binary())
        )
        return [
            text.decode(errors="replace").removeprefix(" ")
            for text in joined.to_pylist()
        ]


def _build_adjacency(
    piece_to_id: dict[str, int], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return dense indices and an adjacency matrix for the characters of multi-character pieces."""
    pairs = {
        pair
        for piece in piece_to_id
        for pair in pairwise(piece)
        if set(pair) <= piece_to_id.keys()
    }
    ids = np.array([[piece_to_id[left], piece_to_id[right]] for left, right in pairs])
    char_indices = np.zeros(size + 1, np.int64)
    char_indices[ids] = 1 + np.unique(ids, return_inverse=True)[1].reshape(ids.shape)
    adjacent = np.zeros((char_indices.max() + 1,) * 2, bool)
    adjacent[char_indices[ids[:, 0]], char_indices[ids[:, 1]]] = True
    return char_indices, adjacent


class _MergeQueue:
    """Merges ``symbols`` in place. Each symbol is stored at the position of its first character."""

    def __init__(self, vocabulary, symbols, starts_run, salts, dropout):
        self.vocabulary = vocabulary
        self.symbols = symbols
        self.starts_run = starts_run
        self.salts = salts
        self.skip_below = int(dropout * 2**63)
        positions = np.arange(len(symbols) + 1)
        self.after = positions + 1
        self.before = positions - 1
        self.entries = np.full(len(symbols), _NO_ENTRY)
        self.offers = np.full(len(symbols), _NO_PIECE)
        self._offer(np.flatnonzero(~starts_run[1:]))

    def work_off(self) -> None:
        offsets = np.flatnonzero(self.starts_run)
        is_long = np.diff(offsets) > _LONG_RUN
        for run in np.flatnonzero(is_long):
            self._work_off_long_run(*offsets[run : run + 2].tolist())
        # A finished run has no entries, so it can safely be treated as part of the previous run.
        run_starts = offsets[:-1][~is_long]
        while len(run_starts):
            best_entries = np.minimum.reduceat(self.entries, run_starts)
            active = np.flatnonzero(best_entries < _NO_ENTRY)
            run_starts = run_starts[active]
            self._take(best_entries[active] & (2**_POSITION_BITS - 1))

    def _take(self, left: np.ndarray) -> None:
        """Pop the pairs that start at ``left`` and merge those not skipped by dropout."""
        self.entries[left] = _NO_ENTRY
        left = left[~self._skips(left, self.offers[left])]
        right = self.after[left]
        end = self.after[right]
        self.symbols[left], self.symbols[right] = self.offers[left], _NO_PIECE
        self.after[left], self.before[end], self.entries[right] = end, left, _NO_ENTRY
        self._offer(self.before[left[~self.starts_run[left]]])
        self._offer(left[~self.starts_run[end]])

    def _offer(self, left: np.ndarray) -> None:
        piece_ids = self.vocabulary.merge_of(
            self.symbols[left], self.symbols[self.after[left]]
        )
        self.offers[left], self.entries[left] = (
            piece_ids,
            self.vocabulary.ranks[piece_ids] | left,
        )

    def _skips(self, left: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return the dropout mask, hashing only the text's key, the position in it and the piece."""
        hashes = mix64(
            self.salts[left]
            + left.view(np.uint64)
            + piece_ids.view(np.uint64) * GOLDEN_GAMMA
        )
        return hashes >> 1 < self.skip_below

    def _work_off_long_run(self, first: int, end: int) -> None:
        """Apply the same merge steps to a single run using a heap, in O(n log n)."""
        symbols = self.symbols[first:end].tolist()
        salt = int(self.salts[first]) + first
        size = len(symbols)
        merges = self.vocabulary.merges
        heap = []
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))

        def push_pair(left: int) -> None:
            if left >= 0 and next_pos[left] < size:
                pair = symbols[left] << 32 | symbols[next_pos[left]]
                if pair in merges:
                    rank, piece_id = merges[pair]
                    heapq.heappush(heap, (rank, left, pair, piece_id))

        for position in range(size):
            push_pair(position)
        while heap:
            _, left, pair, piece_id = heapq.heappop(heap)
            right = next_pos[left]
            is_current = right < size and symbols[left] << 32 | symbols[right] == pair
            if (
                is_current
                and mix64_scalar(salt + left + piece_id * GOLDEN_GAMMA) >> 1
                >= self.skip_below
            ):
                symbols[left], symbols[right] = piece_id, _NO_PIECE
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_pair(prev_pos[left])
                push_pair(left)
        self.symbols[first:end], self.entries[first:end] = symbols, _NO_ENTRY
