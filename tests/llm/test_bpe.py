"""Tests for the BPE transducer, merge table and codec, using the tokenizers library as the reference."""

from __future__ import annotations

import json
import os
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.bpe import BpeCodec
from tallyhouse.llm.merges import BpeMergeTable
from tallyhouse.llm.tokens import read_tokenizer
from tallyhouse.llm.transducer import Transducer, compile_transducer
from tallyhouse.operators.frames import create_local_dataframe
from tests.comparison import collect_tuples
from tests.llm.corpora import (
    create_corpus,
    make_edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
)
from tests.llm.plainly import serialize_token_ids, encode_text, tokenizer

WORDS = st.text("abé", max_size=6).map(str.encode)


@pytest.fixture(scope="module")
def compiled(tmp_path_factory):
    def build_transducer(lexicon):
        path = tmp_path_factory.mktemp("lexicon") / "words"
        path.write_bytes(compile_transducer(lexicon))
        return Transducer(str(path))

    return build_transducer


@pytest.fixture(scope="module")
def merges():
    return BpeMergeTable(json.loads(read_tokenizer())["model"])


@settings(deadline=None)
@given(
    lexicon=st.dictionaries(WORDS, st.text("xy", max_size=4).map(str.encode)),
    extra_words=st.lists(WORDS),
)
def test_transducer_accepts_exactly_the_lexicon_words(compiled, lexicon, extra_words):
    words = [*extra_words, *lexicon]
    is_known, outputs = compiled(lexicon).translate(pa.array(words, pa.binary()))
    assert is_known.tolist() == [word in lexicon for word in words]
    assert outputs.to_pylist() == [lexicon[word] for word in words if word in lexicon]


def test_transducer_shares_states_for_common_suffixes(compiled):
    stems = {b"walk": b"1", b"talk": b"2", b"jump": b"3"}
    suffixes = {b"ing": b"8", b"ed": b"9"}
    transducer = compiled(
        {
            stem + suffix: stems[stem] + suffixes[suffix]
            for stem in stems
            for suffix in suffixes
        }
    )
    assert transducer.n_arcs == len("w" "t" "alk" "jump" "ing" "ed" " ")


@settings(deadline=None)
@given(
    pieces=st.lists(
        st.text("aeinstgh", min_size=1, max_size=90)
        | st.integers(1, 90).map("a".__mul__)
    )
)
def test_merges_match_reference_tokenizer_for_short_and_long_pieces(merges, pieces):
    assert merges.apply(pieces) == [
        serialize_token_ids(encode_text(piece)) for piece in pieces
    ]


@pytest.mark.parametrize("n_words", [0, 500])
def test_codec_matches_reference_on_edge_cases_regardless_of_lexicon_size(
    sharded_spark, n_words
):
    rows = make_edge_case_rows()
    docs_df = with_clashing_columns(create_corpus(sharded_spark, rows))
    codec = BpeCodec.for_corpus(docs_df, n_words=n_words)
    encoded = collect_tuples(docs_df.select("doc_id", codec.encode(F.col("text"))))
    assert Counter(encoded) == Counter(
        (doc_id, serialize_token_ids(encode_text(text))) for doc_id, text in rows
    )
    assert Transducer(codec.lexicon.path.removeprefix("file:")).translate(
        pa.array(["the"])
    )[0].all() == (n_words > 0)

    sequences = [[], [49407, 0, 320], [60_000, 518, 2**32 - 1], [60_000]]
    ids_df = create_local_dataframe(
        sharded_spark,
        [(None,), *((serialize_token_ids(ids),) for ids in sequences)],
        "ids binary",
    ).coalesce(1)
    decoded = [
        text for (text,) in collect_tuples(ids_df.select(codec.decode(F.col("ids"))))
    ]
    assert decoded == [
        "",
        *(tokenizer().decode(ids, skip_special_tokens=False) for ids in sequences),
    ]


def test_bpe_round_trip_query_matches_reference(spark, sample_dir):
    expected = []
    for doc_id, text in sorted(read_sample_rows(sample_dir)):
        ids = encode_text(text)
        decoded = tokenizer().decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(serialize_token_ids(ids)).hexdigest(),
                sha256(decoded.encode()).hexdigest(),
            )
        )
    assert sorted(collect_tuples(queries.bpe_round_trip(spark, sample_dir))) == expected


def test_codec_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        BpeCodec.for_corpus(
            create_corpus(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        )
