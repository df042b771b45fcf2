"""Tests for quality metrics against a pure-Python reference, and for filter decisions against labels."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.quality import (
    assess_quality,
    jensen_shannon_divergence,
    build_language_references,
)
from tallyhouse.operators.frames import create_local_dataframe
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

QUALITY_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def create_multilingual_df(spark, rows):
    return create_local_dataframe(spark, rows, "name string, lang string, text string")


def test_base_metrics_match_reference_on_edge_cases_and_repetitive_text(sharded_spark):
    rng = random.Random(0)
    repetitive_rows = [
        (i, "".join(rng.choices(["a ", "b ", "#", "\n", "\r\n", " "], k=i)))
        for i in range(200)
    ]
    rows = [
        *make_edge_case_rows(),
        *repetitive_rows,
        (1, "x x x"),
        (2, "x x x x"),
        (3, prose(1, 49)),
        (4, prose(1, 50)),
    ]
    docs_df = with_clashing_columns(create_corpus(sharded_spark, rows)).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assessed = assess_quality(docs_df).toArrow()
    assert Counter(
        collect_tuples(assessed.select(["doc_id", "text", *QUALITY_METRIC_COLUMNS]))
    ) == Counter((*row, *plainly.compute_base_metrics(row[1])) for row in rows)
    assert all(
        set(assessed[name].to_pylist()) == {name}
        for name in CLASHING_NAMES
        if name != "kept"
    )
    assert (True, True) not in collect_tuples(assessed.select(["base_failed", "kept"]))


def test_jensen_shannon_divergence(spark):
    cases = [([1, 1], [5, 5]), ([3, 0], [0, 2]), ([1, 0], [1, 1])]
    histograms_df = create_local_dataframe(spark, cases, "p array<long>, q array<long>")
    actual = [
        value
        for (value,) in collect_tuples(
            histograms_df.select(jensen_shannon_divergence(F.col("p"), F.col("q")))
        )
    ]
    assert actual == pytest.approx([0, 1, 1.5 - 0.75 * math.log2(3)])


def test_language_references_count_all_characters_and_words(spark):
    rows = [
        ("xx", "Bb aa"),
        ("xx", "bb, é"),
        ("xx", "#cc##"),
        ("xx", None),
        (None, "7"),
    ]
    docs_df = create_multilingual_df(spark, [("", *row) for row in rows])
    assert sorted(
        collect_tuples(build_language_references(docs_df, n_common_words=2))
    ) == [
        ("", [0, 0, 0, 0, 1000, 0, 0], None, None),
        ("xx", [600, 200, 0, 0, 0, 0, 0], ["bb", "aa"], [2, 1, 2]),
    ]


def test_character_and_word_divergence_reject_outliers_only_with_sufficient_data(spark):
    references_df = build_language_references(
        create_multilingual_df(
            spark, [("", "xx", prose(0, 5000)), ("", "rare", prose(0, 100))]
        )
    )
    text = prose(1, 300)
    keywords = " ".join(word for word in text.split() if len(word) > 5)
    cases = [
        ("prose", "xx", text),
        ("shouting", "xx", text.upper()),
        ("keywords", "xx", keywords),
        ("short", "xx", text[:100].upper()),
        ("thin reference", "rare", text.upper()),
        ("no reference", "yy", text.upper()),
    ]
    results = {
        row.name: row
        for row in assess_quality(
            create_multilingual_df(spark, cases), references_df
        ).collect()
    }
    assert {name for name, row in results.items() if row.kept} == {
        "prose",
        "thin reference",
        "no reference",
    }
    assert (
        results["shouting"].character_distance
        > 0.8
        > 0.25
        > results["keywords"].character_distance
    )
    assert results["keywords"].word_distance > 0.35 > results["shouting"].word_distance
    assert {
        results[name].word_distance
        for name in ("short", "thin reference", "no reference")
    } == {None}


def test_document_quality_query_agrees_with_labels_without_python_udfs(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    result_df = queries.document_quality(spark, data_dir)
    predictions = {
        row.doc_id: row.kept for row in result_df.collect() if not row.base_failed
    }
    labels = read_sample_rows(data_dir, "labels", ["doc_id", "quality"])
    confusion_matrix = Counter(
        (quality, predictions[doc_id])
        for doc_id, quality in labels
        if doc_id in predictions
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
