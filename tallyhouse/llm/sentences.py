"""Sentence splitting and word normalization that reverses common obfuscations used to evade filters."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.buffers import (
    as_list,
    concat_binary_ranges,
    sizes_to_offsets,
    offsets_to_parent_indices,
    expand_ranges,
    find_run_starts,
)
from tallyhouse.llm.words import EncodedWords

MAX_SENTENCE_WORDS = 16
MAX_WORD_LETTERS = 40

_MIN_SPACED_LETTERS = 4


@dataclass(frozen=True)
class Sentences:
    """Tokenized sentences. ``words`` holds each one's distinct words; ``offsets[i]`` indexes text i's first sentence."""

    words: EncodedWords
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        """Split non-null texts at newlines and terminal punctuation, breaking up overlong sentences and words.

        Words are lowercased and reduced to letters and digits, and spaced-out letters are joined, so both
        "I.d-i.o.t" and "i d i o t" normalize to "idiot".
        """
        raw_words = _split_into_words(pc.replace_substring(texts, "\n", ". "))
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(raw_words.vocabulary), r"[^\pL\pM\pN]+", ""
        )
        vocabulary, codes = _join_spaced_letters(
            EncodedWords(normalized, raw_words.codes, raw_words.offsets)
        )
        encoded = vocabulary.dictionary_encode()
        codes = encoded.indices.to_numpy()[codes]

        ends_sentence = pc.match_substring_regex(
            raw_words.vocabulary, r"""[.!?。]["')]*$"""
        ).to_numpy(zero_copy_only=False)
        starts_sentence = np.append(True, ends_sentence[raw_words.codes])
        starts_sentence[raw_words.offsets] = True
        positions = np.arange(len(starts_sentence))
        starts_sentence = (
            positions - np.maximum.accumulate(positions * starts_sentence)
        ) % MAX_SENTENCE_WORDS == 0
        sentence_ids = np.cumsum(starts_sentence) - 1
        pairs = np.sort(sentence_ids[:-1] << 32 | codes)
        pairs = pairs[find_run_starts(pairs)]
        word_offsets = sizes_to_offsets(np.bincount(pairs >> 32))
        return cls(
            EncodedWords(encoded.dictionary, pairs & 0xFFFFFFFF, word_offsets),
            sentence_ids[raw_words.offsets],
        )

    def spelled(self, sentence_ids: np.ndarray) -> pa.Array:
        """Decode the given sentences into lists of words."""
        code_lists = pa.ListArray.from_arrays(
            self.words.offsets.astype(np.int32), self.words.codes
        ).take(sentence_ids)
        return pa.ListArray.from_arrays(
            code_lists.offsets, self.words.vocabulary.take(code_lists.flatten())
        )

    def words_by_text(self) -> list[set[str]]:
        """Return the distinct words of each text."""
        words = as_list(self.words.vocabulary.take(self.words.codes))
        text_offsets = self.words.offsets[self.offsets]
        return [
            set(words[start:end])
            for start, end in zip(text_offsets[:-1], text_offsets[1:])
        ]


def _split_into_words(texts: pa.Array) -> EncodedWords:
    words = EncodedWords.of(texts)
    if (pc.max(pc.utf8_length(words.vocabulary)).as_py() or 0) <= MAX_WORD_LETTERS:
        return words
    chunks = EncodedWords.of(
        pc.replace_substring_regex(
            words.vocabulary, f"(.{{{MAX_WORD_LETTERS}}})", r"\1 "
        )
    )
    sizes = np.diff(chunks.offsets)[words.codes]
    codes = chunks.codes[expand_ranges(chunks.offsets[words.codes], sizes)]
    return EncodedWords(
        chunks.vocabulary, codes, sizes_to_offsets(sizes)[words.offsets]
    )


def _join_spaced_letters(words: EncodedWords) -> tuple[pa.Array, np.ndarray]:
    """Return a vocabulary and codes that map each token in a text's run of single letters to the joined word."""
    is_single_letter = (pc.utf8_length(words.vocabulary).to_numpy() == 1)[words.codes]
    letter_positions = np.flatnonzero(is_single_letter)
    run_ids = (
        letter_positions
        - np.arange(len(letter_positions))
        + np.searchsorted(words.offsets, letter_positions, "right")
    )
    run_starts = find_run_starts(run_ids)
    run_starts = np.flatnonzero(
        (
            np.arange(len(run_ids))
            - run_starts[offsets_to_parent_indices(np.append(run_starts, len(run_ids)))]
        )
        % MAX_WORD_LETTERS
        == 0
    )
    sizes = np.diff(np.append(run_starts, len(run_ids)))
    starts = letter_positions[run_starts[sizes >= _MIN_SPACED_LETTERS]]
    sizes = sizes[sizes >= _MIN_SPACED_LETTERS]
    positions = expand_ranges(starts, sizes)
    codes = words.codes.copy()
    joined_words = concat_binary_ranges(
        words.vocabulary.take(codes[positions]), sizes_to_offsets(sizes)
    ).cast(pa.string())
    codes[positions] = len(words.vocabulary) + offsets_to_parent_indices(
        sizes_to_offsets(sizes)
    )
    return pa.concat_arrays([words.vocabulary, joined_words]), codes
