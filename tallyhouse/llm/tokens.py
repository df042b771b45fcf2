"""Encode text as token ids with the ``tokenizers`` library.

Throughout this package a sequence of ids is one binary value of little-endian unsigned 32-bit integers. Spark
can slice and hash it with built-in functions, and ``numpy.frombuffer(ids, "<u4")`` reads it without a copy.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.buffers import as_list
from tallyhouse.llm.words import WordCache, EncodedWords

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "word_bpe_49k.json"

_PLAIN_SCRIPTS_END = 0x530
_TRAILING_PUNCTUATION = ("", ".", ",", ";", ":", "!", "?")
_PROBE_TEXT = " It's 12  of\tthe,\n\nbest \r\n- -\x0b3\x0c4 'll "


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file as a JSON string. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from a JSON string, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def supports_per_word_encoding(tokenizer_json: str) -> bool:
    """Return whether the tokenizer marks word ends and drops whitespace, so words can be encoded independently."""
    config = json.loads(tokenizer_json)
    tokenizer = load_tokenizer(tokenizer_json)
    text_encoding = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False)
    per_word_encoding = tokenizer.encode(
        _PROBE_TEXT.split(), is_pretokenized=True, add_special_tokens=False
    )
    return (
        bool(config["model"].get("end_of_word_suffix"))
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
        and text_encoding.ids == per_word_encoding.ids
    )


class WordSplitter:
    """Normalises and pre-tokenises single words into the pieces passed to a tokenizer's model.

    In the library these steps take several times as long as the model itself. As a fast path, plain words use
    lookup tables precomputed for each Latin, Greek and Cyrillic letter and each trailing punctuation mark.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        probes = {
            char: self.pieces(f"a{char}a")
            for char in map(chr, range(_PLAIN_SCRIPTS_END))
        }
        char_map = {
            char: pieces[0][1:-1]
            for char, pieces in probes.items()
            if char.isalpha() and len(pieces) == 1
        }
        self._spelling = str.maketrans(char_map)
        self._closings = {
            mark: mark_pieces[1:]
            for mark in _TRAILING_PUNCTUATION
            if (mark_pieces := self.pieces(f"a{mark}"))[0] == "a"
        }
        self._plain = re.compile(f"([{''.join(char_map) or ' '}]+)(.?)")
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        is_context_independent = self.pieces("".join(char_map)) == [
            "".join(char_map.values())
        ]
        if not is_context_independent or any(
            set(token) <= {*char_map, *_TRAILING_PUNCTUATION} for token in added_tokens
        ):
            self._closings = {}

    def pieces(self, text: str) -> list[str]:
        """Normalise and pre-tokenise text that contains no added tokens."""
        normalised = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(normalised)]

    def plain_pieces(self, word: str) -> list[str] | None:
        """Return the pieces of a word of letters with at most one trailing punctuation mark, otherwise None."""
        if (match := self._plain.fullmatch(word)) and match[2] in self._closings:
            return [match[1].translate(self._spelling), *self._closings[match[2]]]
        return None


class DocumentEncoder:
    """Encodes each text as token ids, without special tokens, and appends ``end_id``.

    If the tokenizer supports per-word encoding, each distinct word is encoded once and cached.
    """

    def __init__(self, end_id: int, tokenizer_path: str | None = None) -> None:
        self.end_id = end_id
        self._definition = read_tokenizer(tokenizer_path)
        self._by_word = supports_per_word_encoding(self._definition)
        self._memo = WordCache(self._encode_words)

    def largest_id(self) -> int:
        """Return the largest token id that the encoder can emit."""
        return max(self.end_id, *load_tokenizer(self._definition).get_vocab().values())

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._by_word:
            words = EncodedWords.of(texts)
            token_ids = words.translated(
                pa.array(self._memo(as_list(words.vocabulary)), pa.binary())
            )
        else:
            encoded = (
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in as_list(texts)
            )
            token_ids = pa.array(
                [np.array(ids, TOKEN_ID_DTYPE).tobytes() for ids in encoded],
                pa.binary(),
            )
        return pc.binary_join_element_wise(
            token_ids, np.array(self.end_id, TOKEN_ID_DTYPE).tobytes(), b""
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return load_tokenizer(self._definition)

    @cached_property
    def _splitter(self) -> WordSplitter:
        return WordSplitter(self._tokenizer)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        plain_pieces = self._splitter.plain_pieces
        tokenize = self._tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            if pieces := plain_pieces(word):
                return [token.id for piece in pieces for token in tokenize(piece)]
            return self._tokenizer.encode(word, add_special_tokens=False).ids

        return [array("I", encode_word(word)).tobytes() for word in words]
