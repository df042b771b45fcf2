"""A minimal acyclic finite-state transducer (FST) from words to byte strings, stored in a memory-mapped file.

See Mihov and Maurel, "Direct construction of minimal acyclic subsequential transducers" (2001). The output prefix
common to all words below a state is emitted as early as possible. Words with the same suffix can then share
states, which are stored only once.

    header    the magic bytes ``THLEXI01``, the number of arcs and the start state
    arcs      ascending keys (state * 256 + byte); then their target states; then the offsets of their outputs
    outputs   the concatenated arc outputs

Each word is terminated by an arc for the space character, which words cannot contain.
"""

from __future__ import annotations

import struct
from collections.abc import Mapping
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from tallyhouse.llm.buffers import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    expand_ranges,
)

MAX_WORD_BYTES = 100

_MAGIC = b"THLEXI01"
_HEADER = struct.Struct("<8sqq")
_WORD_END = b" "


def compile_transducer(outputs: Mapping[bytes, bytes]) -> bytes:
    """Compile a word-to-output mapping into a serialised transducer. Words are limited to ``MAX_WORD_BYTES`` bytes."""
    if any(len(word) > MAX_WORD_BYTES or _WORD_END in word for word in outputs):
        raise ValueError(
            f"a word must have no space and at most {MAX_WORD_BYTES} bytes"
        )
    states: dict[tuple, int] = {(): 0}

    def get_or_add_state(arcs: tuple) -> int:
        return states.setdefault(arcs, len(states))

    def build_arcs(
        entries: list[tuple[bytes, bytes]], depth: int
    ) -> list[tuple[int, bytes, int]]:
        by_byte = groupby(entries, key=lambda entry: entry[0][depth])
        return [
            (byte, *build_subtree(list(group), depth + 1)) for byte, group in by_byte
        ]

    def build_subtree(
        entries: list[tuple[bytes, bytes]], depth: int
    ) -> tuple[bytes, int]:
        """Return the common output prefix and the suffix state for words that share their first ``depth`` bytes."""
        if len(entries) == 1:
            ((word, output),), state = entries, 0
            for byte in reversed(word[depth:]):
                state = get_or_add_state(((byte, b"", state),))
            return output, state
        arcs = build_arcs(entries, depth)
        prefix = commonprefix([output for _, output, _ in arcs])
        return prefix, get_or_add_state(
            tuple(
                (byte, output[len(prefix) :], target) for byte, output, target in arcs
            )
        )

    start_state = get_or_add_state(
        tuple(
            build_arcs(
                sorted((word + _WORD_END, output) for word, output in outputs.items()),
                0,
            )
        )
    )
    keys = [state << 8 | byte for arcs, state in states.items() for byte, _, _ in arcs]
    targets = [target for arcs in states for _, _, target in arcs]
    arc_outputs = [output for arcs in states for _, output, _ in arcs]
    arc_table = np.array(
        [*keys, *targets, *sizes_to_offsets([len(output) for output in arc_outputs])],
        "<i8",
    )
    return b"".join(
        [
            _HEADER.pack(_MAGIC, len(keys), start_state),
            arc_table.tobytes(),
            *arc_outputs,
        ]
    )


class Transducer:
    """A compiled transducer. The file is memory-mapped, so all workers on a host share one copy."""

    def __init__(self, path: str) -> None:
        buffer = np.asarray(np.memmap(path, np.uint8, "r"))
        magic, self.n_arcs, self._start = _HEADER.unpack_from(buffer)
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a compiled transducer")
        arc_table = np.frombuffer(buffer, "<i8", 3 * self.n_arcs + 1, _HEADER.size)
        self._keys, self._targets, self._offsets = np.split(
            arc_table, [self.n_arcs, 2 * self.n_arcs]
        )
        self._outputs = buffer[_HEADER.size + arc_table.nbytes :]

    def translate(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of known words and their outputs. The lookup is vectorised over words, one byte per step."""
        data, offsets = flatten_bytes(words)
        data = np.insert(data, offsets[1:], ord(_WORD_END))
        offsets = offsets + np.arange(len(offsets))
        visited_arcs = np.zeros(len(data), np.int64)
        is_known = np.zeros(len(words), bool)
        active = np.arange(len(words) if self.n_arcs else 0)
        positions = offsets[active]
        state = np.full(len(active), self._start)
        while len(active):
            key = state << 8 | data[positions]
            visited_arcs[positions] = arc = np.minimum(
                np.searchsorted(self._keys, key), self.n_arcs - 1
            )
            has_arc = self._keys[arc] == key
            is_last = positions + 1 == offsets[active + 1]
            is_known[active[has_arc & is_last]] = True
            can_advance = has_arc & ~is_last
            active = active[can_advance]
            positions = positions[can_advance] + 1
            state = self._targets[arc[can_advance]]
        path_lengths = np.diff(offsets)[is_known]
        arcs = visited_arcs[expand_ranges(offsets[:-1][is_known], path_lengths)]
        sizes = self._offsets[arcs + 1] - self._offsets[arcs]
        return is_known, to_binary_array(
            self._outputs[expand_ranges(self._offsets[arcs], sizes)],
            sizes_to_offsets(sizes)[sizes_to_offsets(path_lengths)],
        )
