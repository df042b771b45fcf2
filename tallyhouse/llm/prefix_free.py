"""Prefix-free parsing and suffix ordering for one partition of a corpus.

See Boucher et al., "Prefix-free parsing for building big BWTs" (2019). A rolling hash marks some windows of
``TRIGGER_BYTES`` bytes as triggers, and each trigger ends a phrase. A corpus suffix is then a phrase suffix
followed by a suffix of the parse, so its rank can be derived from their ranks. Suffixes are only sorted by
their first ``length`` bytes, the minimum repeat length. If ``length`` bytes contain no trigger, the window
with the minimum hash is used instead, which bounds the phrase size. In both cases, equal strings are split at
the same offset and have the same closing trigger, so phrases can be partitioned by trigger.

Phrase batch schema:

    doc_id, variant   document key
    start             byte offset of the phrase's first suffix in the document
    lead              number of bytes from ``start`` to the closing trigger
    phrase            bytes from ``start``, extended past the trigger until the last suffix has ``length`` bytes
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.buffers import (
    SLICE_BYTES,
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    find_run_starts,
)

TRIGGER_BYTES = 8

_TRIGGER_SPACING = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SUFFIXES_PER_STEP = 1 << 15
_PHRASES_PER_STEP = 1 << 12
_BYTES_PER_BATCH = 24 << 20
_NO_DOCUMENT = np.iinfo(np.int64).max


class Repeats(NamedTuple):
    """First offset, last offset and count of each phrase's suffixes that also occur in an earlier document."""

    first: np.ndarray
    last: np.ndarray
    count: np.ndarray


def parse_phrases(docs: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Parse ``text`` into size-bounded phrase batches. Each suffix of at least ``length`` bytes belongs to one phrase."""
    data, doc_offsets = flatten_bytes(docs["text"])
    batch_size = _BYTES_PER_BATCH // (2 * length)
    for chunk_start in range(0, len(data) - length + 1, SLICE_BYTES):
        chunk = data[chunk_start : chunk_start + SLICE_BYTES + length - 1]
        first, trigger = _find_closing_triggers(chunk, length)
        last = np.append(first[1:] - 1, len(chunk) - length)
        doc_idx = np.searchsorted(doc_offsets, chunk_start + trigger, "right") - 1
        first = np.maximum(first, doc_offsets[doc_idx] - chunk_start)
        last = np.minimum(last, doc_offsets[doc_idx + 1] - chunk_start - length)
        valid_indices = np.flatnonzero(first <= last)
        for batch_start in range(0, len(valid_indices), batch_size):
            indices = valid_indices[batch_start : batch_start + batch_size]
            yield _build_phrase_batch(
                docs.select(["doc_id", "variant"]).take(doc_idx[indices]),
                start=chunk_start + first[indices] - doc_offsets[doc_idx[indices]],
                lead=trigger[indices] - first[indices],
                phrase=_extract_byte_ranges(
                    chunk, first[indices], last[indices] + length
                ),
            )


def halves(
    phrases: pa.RecordBatch, length: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split phrases into suffixes far from and near their trigger, and yield each half with its partition keys.

    All strings in a half contain the trigger and half of their remaining bytes at a fixed position. Hashing
    that range spreads a frequent trigger across partitions while still co-locating equal strings.
    """
    data, offsets = flatten_bytes(phrases["phrase"])
    half_length = (length - TRIGGER_BYTES + 1) // 2
    phrase_start = offsets[:-1]
    last_suffix = offsets[1:] - length
    trigger = phrase_start + phrases["lead"].to_numpy()
    far = (
        phrase_start,
        np.minimum(last_suffix, trigger - half_length),
        trigger - half_length,
    )
    near = np.maximum(phrase_start, trigger - half_length + 1), last_suffix, trigger
    for first, last, key_start in (far, near):
        indices = np.flatnonzero(first <= last)
        half_batch = _build_phrase_batch(
            phrases.select(["doc_id", "variant"]).take(indices),
            start=(phrases["start"].to_numpy() + first - phrase_start)[indices],
            lead=(trigger - first)[indices],
            phrase=_extract_byte_ranges(data, first[indices], last[indices] + length),
        )
        yield half_batch, _hash_substrings(
            data, key_start[indices], TRIGGER_BYTES + half_length
        )


def hash_triggers(phrases: pa.RecordBatch) -> np.ndarray:
    """Hash each phrase's closing trigger."""
    data, offsets = flatten_bytes(phrases["phrase"])
    return _hash_substrings(
        data, offsets[:-1] + phrases["lead"].to_numpy(), TRIGGER_BYTES
    )


def is_duplicate_phrase(phrases: pa.RecordBatch) -> np.ndarray:
    """Return a mask of phrases that exactly duplicate a phrase from an earlier document in this batch."""
    data, offsets = flatten_bytes(phrases["phrase"])
    # Dictionary encoding copies its input, so only encode phrases whose first and last bytes match another's.
    fingerprints = (
        _rolling_hashes(data)[offsets[:-1]] * _HASH_MULTIPLIER
        ^ _rolling_hashes(data)[offsets[1:] - TRIGGER_BYTES]
    )
    _, group_ids, counts = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    candidates = np.flatnonzero(counts[group_ids] > 1)
    is_duplicate = np.zeros(len(phrases), bool)
    codes = phrases["phrase"].take(candidates).dictionary_encode().indices.to_numpy()
    is_duplicate[candidates] = _has_earlier_document(
        codes, phrases["doc_id"].to_numpy()[candidates]
    )
    return is_duplicate


def find_repeats(phrases: pa.RecordBatch, length: int) -> Repeats:
    """Find suffixes whose first ``length`` bytes also occur in an earlier document in this batch."""
    data, offsets = flatten_bytes(phrases["phrase"])
    lead = phrases["lead"].to_numpy().astype(np.int64)
    doc_ids = phrases["doc_id"].to_numpy()
    trigger = offsets[:-1] + lead
    tail_sizes = offsets[1:] - trigger
    # Sorting reversed phrases makes those with a common suffix adjacent, so one sort covers every suffix length.
    dictionary = _SuffixArray.of(
        _to_padded_matrix(
            data[::-1],
            len(data) - trigger - TRIGGER_BYTES,
            lead + TRIGGER_BYTES,
            length,
        )
    )
    continuations = _SuffixArray.of(
        _to_padded_matrix(data, trigger, tail_sizes, length)
    )

    max_lead = np.minimum(lead, dictionary.longest_match() - TRIGGER_BYTES)
    min_lead = length - np.minimum(tail_sizes, continuations.longest_match())
    candidates = np.flatnonzero(min_lead <= max_lead)
    dictionary = dictionary.only(candidates)
    continuations = continuations.only(candidates)
    min_lead = min_lead[candidates]
    max_lead = max_lead[candidates]

    repeats = Repeats(*np.zeros((3, len(lead)), np.int64))
    for suffix_lead in range(length - TRIGGER_BYTES + 1):
        active = np.flatnonzero((min_lead <= suffix_lead) & (suffix_lead <= max_lead))
        ranks = dictionary.ranks(
            suffix_lead + TRIGGER_BYTES, active
        ) << 32 | continuations.ranks(length - suffix_lead, active)
        rows = candidates[active]
        repeated = rows[
            _has_earlier_document(
                np.unique(ranks, return_inverse=True)[1], doc_ids[rows]
            )
        ]
        repeats.first[repeated] = lead[repeated] - suffix_lead
        repeats.last[repeated] = np.maximum(
            repeats.last[repeated], repeats.first[repeated]
        )
        repeats.count[repeated] += 1
    return repeats


class _SuffixArray(NamedTuple):
    """Index of sorted distinct strings.

    ``entry`` maps each occurrence to its sorted position. ``common`` holds the length of each entry's longest
    common prefix (LCP) with the previous entry.
    """

    entry: np.ndarray
    common: np.ndarray
    depth: int

    @classmethod
    def of(cls, rows: np.ndarray) -> _SuffixArray:
        depth = rows.shape[1]
        distinct, entry = np.unique(rows.view(f"S{depth}").ravel(), return_inverse=True)
        sorted_rows = distinct.view(np.uint8).reshape(-1, depth)
        return cls(
            entry,
            np.append(0, (sorted_rows[1:] != sorted_rows[:-1]).argmax(axis=1)),
            depth,
        )

    def longest_match(self) -> np.ndarray:
        """Return an upper bound on the prefix length each occurrence shares with any other."""
        neighbour_lcp = np.maximum(self.common, np.append(self.common[1:], 0))
        return np.where(np.bincount(self.entry) > 1, self.depth, neighbour_lcp)[
            self.entry
        ]

    def only(self, occurrences: np.ndarray) -> _SuffixArray:
        used_entries, entry = np.unique(self.entry[occurrences], return_inverse=True)
        lcp = np.minimum.reduceat(
            np.append(self.common, 0), np.append(0, used_entries + 1)
        )[:-1]
        return _SuffixArray(entry, lcp, self.depth)

    def ranks(self, depth: int, occurrences: np.ndarray) -> np.ndarray:
        """Rank the given occurrences by their first ``depth`` bytes."""
        return np.cumsum(self.common < depth)[self.entry[occurrences]]


def _find_closing_triggers(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and trigger offset of each run of strings that share a closing trigger.

    The closing trigger of a ``length``-byte string is its first trigger, or its minimum-hash window if it has none.
    """
    n_windows, runs = length - TRIGGER_BYTES + 1, []
    for chunk_start in range(0, len(data) - length + 1, _SUFFIXES_PER_STEP):
        hashes = (
            _rolling_hashes(
                data[chunk_start : chunk_start + _SUFFIXES_PER_STEP + length - 1]
            )
            * _HASH_MULTIPLIER
            >> 48
        ).astype(np.uint32)
        # Clamp all trigger hashes to the same minimum so the position in the low 16 bits selects the first one.
        minimizers = np.maximum(
            hashes, (1 << 16) // _TRIGGER_SPACING
        ) << 16 | np.arange(len(hashes), dtype=np.uint32)
        n_covered = 1
        while step := min(n_covered, n_windows - n_covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered = n_covered + step
        starts = find_run_starts(minimizers)
        runs.append(np.stack([starts, minimizers[starts] & 0xFFFF]) + chunk_start)
    first, trigger = np.concatenate(runs, axis=1)
    merged_run_starts = find_run_starts(trigger)
    return first[merged_run_starts], trigger[merged_run_starts]


def _rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Return a strided view of each 8-byte window as an integer, equivalent to a base-256 Karp-Rabin hash."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def _hash_substrings(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    windows = _rolling_hashes(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, size - 8, 8), size - 8):
        hashes = (hashes ^ windows[starts + offset]) * _HASH_MULTIPLIER
        hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER
    return (hashes >> 16).astype(np.int64)


def _has_earlier_document(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(len(group_ids), _NO_DOCUMENT)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _length_mask(sizes: np.ndarray, width: int) -> np.ndarray:
    return np.tri(width + 1, width, -1, bool)[np.minimum(sizes, width)]


def _suffix_windows(data: np.ndarray, width: int) -> np.ndarray:
    return sliding_window_view(np.concatenate([data, np.zeros(width, np.uint8)]), width)


def _to_padded_matrix(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    rows = _suffix_windows(data, width)[starts]
    rows *= _length_mask(sizes, width)
    return rows


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    sizes = ends - starts
    width = int(sizes.max(initial=1))
    offsets = sizes_to_offsets(sizes)
    suffixes = _suffix_windows(data, width)
    content = np.empty(offsets[-1], np.uint8)
    for chunk_start in range(0, len(sizes), _PHRASES_PER_STEP):
        chunk = slice(chunk_start, min(chunk_start + _PHRASES_PER_STEP, len(sizes)))
        content[offsets[chunk.start] : offsets[chunk.stop]] = suffixes[starts[chunk]][
            _length_mask(sizes[chunk], width)
        ]
    return to_binary_array(content, offsets)


def _build_phrase_batch(
    doc_keys: pa.RecordBatch, start: np.ndarray, lead: np.ndarray, phrase: pa.Array
) -> pa.RecordBatch:
    columns = [*doc_keys.columns, start.astype(np.int32), lead.astype(np.int16), phrase]
    return pa.record_batch(columns, ["doc_id", "variant", "start", "lead", "phrase"])
