"""Tests for the string kernel and the toxicity model. The insults and their obfuscated variants are synthetic."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.sentences import MAX_SENTENCE_WORDS, MAX_WORD_LETTERS, Sentences
from tallyhouse.llm.string_kernel import (
    DEGREE,
    GAP_DECAY,
    MAX_SKIPPED,
    SubsequenceKernel,
)
from tallyhouse.llm.toxicity import (
    THRESHOLD,
    TrainingLimits,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tallyhouse.operators.frames import create_local_dataframe
from tests.comparison import collect_tuples
from tests.llm.corpora import (
    CLASHING_NAMES,
    create_corpus,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_clashing_columns,
)

INSULTS = ("nitwit", "blockhead", "dunce", "numbskull")


def create_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on labelled sentences, plus conflicting, invalid and orphan labels that must not affect it."""
    rows = [
        (i, f"{prose(i, 5)} {INSULTS[i // 5 % 4] if i % 5 == 0 else ''} {prose(-i, 4)}")
        for i in range(600)
    ]
    labels = [
        *((i, int(i % 5 == 0)) for i in range(600)),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (9999, 1),
    ]
    return train_toxicity(
        create_corpus(spark, [*rows, rows[0], (None, "x"), (3, None)]),
        create_labels_df(spark, labels),
    )


def subsequence_weights(word):
    padded, weights = f" {word} ", Counter()
    for first, second, third in combinations(range(len(padded)), 3):
        if third - first - 2 <= MAX_SKIPPED:
            weights[padded[first], padded[second], padded[third]] += GAP_DECAY ** (
                third - first - 2
            )
    return {
        key: weight / math.hypot(*weights.values()) for key, weight in weights.items()
    }


@settings(deadline=None)
@given(st.lists(st.text("abé中", max_size=9), min_size=1, max_size=6))
def test_kernel_matches_reference_implementation(words):
    vectors = [subsequence_weights(word) for word in words]
    expected = [
        sum(left[key] * right.get(key, 0) for key in left) ** DEGREE
        for left in vectors
        for right in vectors
    ]
    assert SubsequenceKernel(words)(words).ravel().tolist() == pytest.approx(
        expected, abs=1e-6
    )


def test_sentences_normalize_words_and_respect_document_boundaries():
    sentences = Sentences.of(
        pa.array(["Go, GO away! N.i-t wit\nd u n c e", "", "x y", "z w"])
    )
    sentence_words = [
        sorted(words) for words in sentences.spelled(pa.array(range(5))).to_pylist()
    ]
    assert sentence_words == [
        ["away", "go"],
        ["nit", "wit"],
        ["dunce"],
        ["x", "y"],
        ["w", "z"],
    ]
    assert sentences.offsets.tolist() == [0, 3, 3, 4, 5]


@given(
    st.lists(
        st.text(max_size=200) | st.text("a .\n", max_size=300), min_size=1, max_size=5
    )
)
def test_sentence_and_word_lengths_are_bounded(texts):
    sentences = Sentences.of(pa.array([*texts, "b" * 130, "c " * 130]))
    sentence_words = sentences.spelled(
        pa.array(range(sentences.offsets[-1]))
    ).to_pylist()
    assert all(0 < len(words) <= MAX_SENTENCE_WORDS for words in sentence_words)
    assert all(
        len(word) <= MAX_WORD_LETTERS for words in sentence_words for word in words
    )


@pytest.mark.parametrize(
    "insult",
    [
        "dunce",
        "NITWIT!",
        "n.i.t.w.i.t",
        "d u n c e",
        "block-head",
        "blockheaad",
        "numbxskull",
        "nitwwit",
    ],
)
def test_detects_obfuscated_insults_in_short_and_long_texts(model, insult):
    clean_text = prose(1000, 5000)
    clean_score, short_score, long_score = model(
        pa.array([clean_text, f"you {insult}", f"{clean_text} {insult}"])
    ).to_pylist()
    assert clean_score < THRESHOLD <= min(short_score, long_score)


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    rows = make_edge_case_rows()
    docs_df = with_clashing_columns(
        create_corpus(spark, [*rows, (5, "what a blockhead")])
    )
    scores = dict(
        collect_tuples(score_toxicity(docs_df, model).select("text", "score"))
    )
    assert scores[None] == scores[""] == 0 and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert Counter(collect_tuples(drop_toxic(docs_df, model))) == Counter(
        (*row, *CLASHING_NAMES) for row in rows
    )


def test_model_trained_on_single_class_predicts_non_toxic(spark):
    docs_df = create_corpus(spark, [(1, f"dunce {i}") for i in range(9)])
    single_class_model = train_toxicity(
        docs_df, create_labels_df(spark, [(1, 1)]), TrainingLimits(texts_per_class=2)
    )
    assert single_class_model(pa.array(["dunce"]))[0].as_py() < THRESHOLD


def test_held_out_recall_and_precision_are_at_least_90_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_rows = queries.toxicity_scores(spark, data_dir).collect()
    predictions = {row.doc_id: row.predicted for row in scored_rows if row.held_out}
    labels = read_sample_rows(data_dir, "labels", ["doc_id", "toxic"])
    confusion_matrix = Counter(
        (toxic, predictions[doc_id])
        for doc_id, toxic in labels
        if doc_id in predictions
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
