"""Exact byte-pair encoding (BPE) merges: the lowest-ranked pair is merged first, leftmost on ties."""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from itertools import pairwise
from typing import Any

import numpy as np

from tallyhouse.llm.buffers import (
    as_list,
    to_binary_array,
    sizes_to_offsets,
    expand_ranges,
)
from tallyhouse.llm.tokens import TOKEN_ID_DTYPE

_MAX_VECTORISED_LENGTH = 40
_NO_PAIR = np.iinfo(np.int64).max


class BpeMergeTable:
    """Merge rules from the model section of a byte-level tokenizer file that uses an end-of-word suffix."""

    def __init__(self, model: Mapping[str, Any]) -> None:
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._by_pair = {
            vocabulary[left] << 32 | vocabulary[right]: (rank, vocabulary[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        table = sorted((pair, *rule) for pair, rule in self._by_pair.items())
        self._pairs, self._ranks, self._results = np.array(
            [*table, (_NO_PAIR, _NO_PAIR, 0)]
        ).T.copy()
        alphabet = [symbol for symbol in vocabulary if len(symbol) == 1]
        self._symbols = np.zeros((max(map(ord, alphabet)) + 1, 2), np.int64)
        for symbol in alphabet:
            self._symbols[ord(symbol)] = vocabulary[symbol], vocabulary[symbol + suffix]

    def apply(self, pieces: list[str]) -> list[bytes]:
        """Return the packed token ids of each pre-tokenised piece. Pieces must be non-empty."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        offsets = sizes_to_offsets(sizes)
        code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        starts = offsets[:-1]
        last_indices = offsets[1:] - 1
        ids = self._symbols[code_points, 0]
        ids[last_indices] = self._symbols[code_points[last_indices], 1]
        final_sizes = self._merge_in_bulk(ids, starts, sizes)
        for i in np.flatnonzero(sizes > _MAX_VECTORISED_LENGTH):
            merged = self._merge_by_heap(ids[starts[i] : offsets[i + 1]].tolist())
            ids[starts[i] : starts[i] + len(merged)], final_sizes[i] = merged, len(
                merged
            )
        return as_list(
            to_binary_array(
                ids[expand_ranges(starts, final_sizes)].astype(TOKEN_ID_DTYPE),
                sizes_to_offsets(final_sizes),
            )
        )

    def _merge_in_bulk(
        self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Merge short pieces in place, one matrix per size. Each merge moves a piece to the next smaller size."""
        final_sizes = sizes.copy()
        for size in range(_MAX_VECTORISED_LENGTH, 1, -1):
            piece_indices = np.flatnonzero(final_sizes == size)
            positions = starts[piece_indices, None] + np.arange(size - 1)
            left, right = ids[positions], ids[positions + 1]
            rule_indices = np.searchsorted(self._pairs, left << 32 | right)
            ranks = np.where(
                self._pairs[rule_indices] == left << 32 | right,
                self._ranks[rule_indices],
                _NO_PAIR,
            )
            rows = np.flatnonzero(ranks.min(axis=1) < _NO_PAIR)
            merge_cols = ranks[rows].argmin(axis=1)
            ids[positions[rows]] = np.where(
                np.arange(size - 1) < merge_cols[:, None], left[rows], right[rows]
            )
            ids[positions[rows, merge_cols]] = self._results[
                rule_indices[rows, merge_cols]
            ]
            final_sizes[piece_indices[rows]] -= 1
        return final_sizes

    def _merge_by_heap(self, ids: list[int]) -> list[int]:
        """Merge one long piece in O(n log n) time. Symbols consumed by a merge are marked with -1."""
        ids = [-1, *ids, -1]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        rules = (self._by_pair.get(left << 32 | right) for left, right in pairwise(ids))
        heap = sorted((rule, pos) for pos, rule in enumerate(rules) if rule)
        while heap:
            rule, pos = heapq.heappop(heap)
            if self._by_pair.get(ids[pos] << 32 | ids[next_pos[pos]]) != rule:
                continue
            ids[pos], ids[next_pos[pos]] = rule[1], -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if rule := self._by_pair.get(ids[left] << 32 | ids[next_pos[left]]):
                    heapq.heappush(heap, (rule, left))
        return [token_id for token_id in ids if token_id >= 0]
