"""Tests for repeated passage detection and removal against a brute-force substring index."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import prefix_free, queries
from tallyhouse.llm.repeats import RepeatSearchConfig, mark_repeats, remove_repeats
from tests.comparison import collect_tuples
from tests.llm import plainly
from tests.llm.corpora import (
    CLASHING_NAMES,
    create_corpus,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_clashing_columns,
)


def assert_marks_every_repeat(spark, rows, config=RepeatSearchConfig()):
    marked = collect_tuples(mark_repeats(create_corpus(spark, rows), config))
    actual = [
        (doc_id, text, tuple((span["start"], span["end"]) for span in spans))
        for doc_id, text, spans in marked
    ]
    expected = [
        (*row, tuple(ranges))
        for row, ranges in zip(rows, plainly.find_repeated_ranges(rows, config.length))
    ]
    assert Counter(actual) == Counter(expected)


def run_prefix_free_parse(texts, length):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "variant": [0] * len(texts), "text": texts}
    )
    return list(prefix_free.parse_phrases(batch, length))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab\x00é", max_size=120), min_size=1, max_size=6),
    st.integers(9, 20),
)
def test_prefix_free_search_finds_exactly_the_repeated_bytes(texts, length):
    texts = [*texts, texts[0][3:] + texts[-1][:-2]]
    repeated_positions = set()
    for phrases in run_prefix_free_parse(texts, length):
        for phrase, first, last, count in zip(
            phrases.to_pylist(), *prefix_free.find_repeats(phrases, length)
        ):
            repeated_positions |= {
                (phrase["doc_id"], phrase["start"] + pos)
                for pos in range(first, last + length)
                if count
            }
    ranges = plainly.find_repeated_ranges(list(enumerate(texts)), length)
    assert repeated_positions == {
        (doc_id, pos)
        for doc_id, spans in enumerate(ranges)
        for span in spans
        for pos in range(*span)
    }


def test_phrases_cover_each_suffix_once_across_batches():
    text = random.Random(0).randbytes(2_500_000).hex()
    batches = run_prefix_free_parse([text], 50)
    next_offset = 0
    assert len(batches) > 1
    for batch in batches:
        for start, phrase in zip(
            batch["start"].to_pylist(), batch["phrase"].to_pylist()
        ):
            assert start == next_offset and text.startswith(phrase.decode(), start)
            next_offset += len(phrase) - 49
    assert next_offset == len(text) - 49


def test_repeated_passages_query_matches_reference(spark, sample_dir):
    rows, expected = read_sample_rows(sample_dir), []
    for (doc_id, text), ranges in zip(rows, plainly.find_repeated_ranges(rows)):
        deduped = b"".join(plainly.split_around_ranges(text, ranges))
        n_bytes = len(text.encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(deduped),
                len(ranges),
                sha256(deduped).hexdigest(),
            )
        )
    assert sorted(
        collect_tuples(queries.repeated_passages(spark, sample_dir))
    ) == sorted(expected)


def test_handles_edge_cases_and_minimum_repeat_length(sharded_spark):
    passage = random.Random(1).randbytes(25).hex()
    boundary_rows = [
        (20, f"<{passage}>"),
        (21, passage),
        (22, f"[{passage[:49]}]"),
        (23, passage[:25]),
        (24, passage[25:]),
    ]
    assert_marks_every_repeat(sharded_spark, [*make_edge_case_rows(), *boundary_rows])


def test_splits_oversized_buckets_to_fit_memory_limit(spark):
    shared_text = prose(0, 25)
    rows = [
        (i, f"{prose(i, 4)} {shared_text[i % 7 :]} {prose(-i, 4)}")
        for i in range(1, 150)
    ]
    rows += [(200, "z" * 400), (200, "z" * 300 + shared_text), (201, "z" * 60)]
    assert_marks_every_repeat(
        spark, rows, RepeatSearchConfig(bucket_bytes=600, fan_out=16)
    )


def test_remove_repeats_drops_partial_utf8_characters_and_preserves_other_columns(
    spark,
):
    passage = prose(7, 20)
    rows = [*make_edge_case_rows(), (30, f"é{passage}é"), (31, f"x©{passage}è, �")]
    expected = [
        (
            doc_id,
            text
            and "".join(
                segment.decode(errors="ignore")
                for segment in plainly.split_around_ranges(text, ranges)
            ),
        )
        for (doc_id, text), ranges in zip(rows, plainly.find_repeated_ranges(rows))
    ]
    actual = collect_tuples(
        remove_repeats(with_clashing_columns(create_corpus(spark, rows)))
    )
    assert (31, "x, �") in expected
    assert Counter(actual) == Counter((*row, *CLASHING_NAMES) for row in expected)


def test_config_rejects_length_too_short_for_trigger_window():
    with pytest.raises(ValueError, match="length"):
        RepeatSearchConfig(length=8)
