"""Dictionary-encode the words in texts so that expensive operations run once per distinct word."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.buffers import as_list, concat_binary_ranges

Value = TypeVar("Value")

_MAX_CACHED_WORDS = 690_000
_MAX_CACHED_WORD_LENGTH = 40


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded texts. The words of text i are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace and dictionary-encode the words. ``texts`` must not contain nulls."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        empty_indices = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence, in order. Hashes are stable across processes."""
        vocabulary_hashes = map(
            xxhash.xxh3_64_intdigest, as_list(self.vocabulary.cast(pa.binary()))
        )
        return np.fromiter(vocabulary_hashes, np.uint64, len(self.vocabulary))[
            self.codes
        ]

    def translated(self, replacements: pa.Array) -> pa.Array:
        """Map words to their binary ``replacements``, given in vocabulary order, and concatenate them per text."""
        return concat_binary_ranges(replacements.take(self.codes), self.offsets)


class WordCache(Generic[Value]):
    """Bounded cache of per-word results for a function that processes words in batches."""

    def __init__(self, compute: Callable[[list[str]], Sequence[Value]]) -> None:
        self._compute = compute
        self._known: dict[str, Value] = {}

    def __call__(self, words: list[str]) -> list[Value]:
        values = list(map(self._known.get, words))
        miss_indices = [i for i, value in enumerate(values) if value is None]
        if len(self._known) + len(miss_indices) > _MAX_CACHED_WORDS:
            self._known = {
                word: value for word, value in zip(words, values) if value is not None
            }
        for i, value in zip(
            miss_indices, self._compute([words[i] for i in miss_indices]), strict=True
        ):
            values[i] = value
            if len(words[i]) <= _MAX_CACHED_WORD_LENGTH:
                self._known[words[i]] = value
        return values
