"""Byte-pair encoding (BPE) backed by a precomputed lexicon of the corpus's frequent words.

The lexicon is a memory-mapped transducer from raw words to token ids, so a known word needs only a lookup.
Other words go through full normalization, pre-tokenization and merging. The ids therefore match the
``tokenizers`` library regardless of the lexicon's contents.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.buffers import as_list, flatten_bytes
from tallyhouse.llm.corpus import coalesce_text
from tallyhouse.llm.merges import BpeMergeTable
from tallyhouse.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_batches,
    split_text_batches,
)
from tallyhouse.llm.tokens import (
    TOKEN_ID_DTYPE,
    WordSplitter,
    load_tokenizer,
    read_tokenizer,
    supports_per_word_encoding,
)
from tallyhouse.llm.transducer import MAX_WORD_BYTES, Transducer, compile_transducer
from tallyhouse.llm.words import WordCache, EncodedWords
from tallyhouse.scratch import get_shared_folder
from tallyhouse.sources.filesystem import Folder

LEXICON_WORDS = 200_000

_UNSUPPORTED_MODEL_SETTINGS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_SETTINGS = ("single_word", "normalized")


@dataclass(frozen=True)
class BpeCodec:
    """Spark UDFs that encode and decode text using a tokenizer and the ``lexicon`` file compiled for it."""

    definition: str
    lexicon: Folder

    @classmethod
    def for_corpus(
        cls,
        docs_df: DataFrame,
        tokenizer_path: str | None = None,
        n_words: int = LEXICON_WORDS,
    ) -> BpeCodec:
        """Build a codec whose lexicon holds the ``n_words`` most frequent words that occur more than once.

        Raises ValueError unless the tokenizer is byte-level BPE with end-of-word markers and no decoder.
        """
        spark = docs_df.sparkSession
        definition = read_tokenizer(tokenizer_path)
        _validate_tokenizer(definition)
        encode_udf = make_arrow_udf(spark, _WordMerger(definition).of_array, "binary")
        words_df = _get_frequent_words(docs_df, n_words).repartition(
            spark.sparkContext.defaultParallelism
        )
        entries = words_df.select(
            F.col("word").cast("binary"), encode_udf(F.col("word")).alias("ids")
        ).toArrow()
        # Executors that start later also fetch this file, so keep it outside the folders that a run cleans up.
        folder = get_shared_folder(spark).unique_child("lexicon")
        folder.write_file(
            folder.name, compile_transducer(dict(zip(*map(as_list, entries.columns))))
        )
        return cls(definition, folder / folder.name)

    def encode(self, text: Column) -> Column:
        """Encode text as token ids without adding special tokens. Null or empty text produces no ids."""
        return self._encode(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        """Decode ids to space-separated tokens, including special tokens.

        Unknown ids are skipped, and null decodes to an empty string.
        """
        return self._decode(F.coalesce(ids, F.lit(b"")))

    @cached_property
    def _encode(self) -> Callable[[Column], Column]:
        spark = self.lexicon.spark
        spark.sparkContext.addFile(self.lexicon.absolute_path())
        return make_arrow_udf(
            spark, _Encoder(self.definition, self.lexicon.name), "binary"
        )

    @cached_property
    def _decode(self) -> Callable[[Column], Column]:
        return make_arrow_udf(self.lexicon.spark, _Decoder(self.definition), "string")


class _WordMerger:
    """Encodes words as token ids by applying BPE merges directly, without a lexicon."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        tokenizer = load_tokenizer(definition)
        self._merges = BpeMergeTable(config["model"])
        self._splitter = WordSplitter(tokenizer)
        self._added = {
            token["content"]: np.array(token["id"], TOKEN_ID_DTYPE).tobytes()
            for token in config["added_tokens"]
        }
        token_patterns = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(token_patterns) or '(?!)'})")

    def __call__(self, words: list[str]) -> list[bytes]:
        pieces_per_word = [
            self._splitter.plain_pieces(word) or list(self._pieces(word))
            for word in words
        ]
        unique_pieces = list(
            {
                piece: None
                for pieces in pieces_per_word
                for piece in pieces
                if isinstance(piece, str)
            }
        )
        ids_by_piece = dict(zip(unique_pieces, self._merges.apply(unique_pieces)))
        return [
            b"".join([ids_by_piece.get(piece, piece) for piece in pieces])
            for pieces in pieces_per_word
        ]

    def of_array(self, words: pa.Array) -> pa.Array:
        return pa.array(self(as_list(words)), pa.binary())

    def _pieces(self, word: str) -> Iterator[str | bytes]:
        """Yield unmerged pieces (str), interleaved with the encoded ids of added tokens (bytes)."""
        for i, part in enumerate(self._added_pattern.split(word)):
            if i % 2:
                yield self._added[part]
            else:
                yield from self._splitter.pieces(part)


class _Encoder:
    def __init__(self, definition: str, lexicon_name: str) -> None:
        self._unseen = WordCache(_WordMerger(definition))
        self._lexicon_name = lexicon_name

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = EncodedWords.of(texts)
        in_lexicon, lexicon_ids = self._lexicon.translate(words.vocabulary)
        fallback_ids = pa.array(
            self._unseen(as_list(words.vocabulary.filter(~in_lexicon))), pa.binary()
        )
        indices = (
            np.where(
                in_lexicon,
                np.cumsum(in_lexicon),
                len(lexicon_ids) + np.cumsum(~in_lexicon),
            )
            - 1
        )
        return words.translated(
            pa.concat_arrays([lexicon_ids, fallback_ids]).take(indices)
        )

    @cached_property
    def _lexicon(self) -> Transducer:
        return Transducer(SparkFiles.get(self._lexicon_name))


class _Decoder:
    def __init__(self, definition: str) -> None:
        id_to_token = {
            token_id: token
            for token, token_id in load_tokenizer(definition).get_vocab().items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)]
        )

    def __call__(self, sequences: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(sequences)
        tokens = self._tokens.take(
            np.minimum(data.view(TOKEN_ID_DTYPE), len(self._tokens) - 1)
        )
        offsets = offsets // TOKEN_ID_DTYPE.itemsize
        offsets -= np.searchsorted(
            pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens.drop_null()), " "
        )


def _validate_tokenizer(definition: str) -> None:
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if not (
        model["type"] == "BPE"
        and pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        == "ByteLevel"
        and config["decoder"] is None
        and not any(model.get(name) for name in _UNSUPPORTED_MODEL_SETTINGS)
        and not any(
            token[name]
            for token in config["added_tokens"]
            for name in _UNSUPPORTED_TOKEN_SETTINGS
        )
        and supports_per_word_encoding(definition)
    ):
        raise ValueError(
            "a lexicon needs a plain byte-level BPE tokenizer with word ends and without a decoder"
        )


def _get_frequent_words(docs_df: DataFrame, n_words: int) -> DataFrame:
    def count_words(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            words = EncodedWords.of(batch["text"])
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            yield pa.record_batch({"word": words.vocabulary, "cnt": counts})

    partial_counts_df = map_batches(
        docs_df.select(coalesce_text().alias("text")),
        count_words,
        "word string, cnt long",
    )
    short_words_df = partial_counts_df.filter(F.octet_length("word") <= MAX_WORD_BYTES)
    word_counts_df = short_words_df.groupBy("word").agg(F.sum("cnt").alias("cnt"))
    return (
        word_counts_df.filter("cnt > 1")
        .orderBy(F.desc("cnt"), "word")
        .limit(n_words)
        .select("word")
    )
