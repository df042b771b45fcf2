"""End-to-end tests for the corpus pipeline stages, plus empty-input tests for every LLM query."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tallyhouse.llm.corpus import read_table
from tallyhouse.registry import discover_queries
from tallyhouse.scratch import materialize
from tests.comparison import collect_tuples
from tests.llm.corpora import (
    make_edge_case_rows,
    prose,
    with_clashing_columns,
    write_corpus,
)
from tests.llm.plainly import encode_text

QUERIES = discover_queries(["llm"])


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    # The insult is synthetic test data.
    clean_docs = {i: prose(i, 120) for i in range(100, 160)}
    toxic_docs = {
        i: f"{prose(i, 60)} blockhead {prose(-i, 60)}" for i in range(200, 215)
    }
    passage = " ".join(clean_docs[102].split(" ")[:60])
    duplicate_docs = {
        300: clean_docs[100].replace(" ", "  "),
        301: clean_docs[101] + " postscript",
        302: f"{prose(302, 90)}|{passage}|",
    }
    labels = [
        *((doc_id, 0) for doc_id in range(100, 150)),
        *((doc_id, 1) for doc_id in range(200, 210)),
    ]
    data_dir = write_corpus(
        tmp_path,
        [*make_edge_case_rows(), *(clean_docs | toxic_docs | duplicate_docs).items()],
        labels,
    )

    docs_df = with_clashing_columns(read_table(spark, data_dir, "documents"))
    expected_dtypes, expected = docs_df.dtypes, clean_docs | toxic_docs | duplicate_docs
    expected_changes = [
        dict.fromkeys(toxic_docs),
        {300: None},
        {301: None},
        {302: f"{prose(302, 90)}||"},
    ]
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (_, stage), change in zip(cleaning_stages, expected_changes, strict=True):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        expected = {
            doc_id: text for doc_id, text in (expected | change).items() if text
        }
        assert docs_df.dtypes == expected_dtypes
        actual = collect_tuples(
            docs_df.filter("doc_id BETWEEN 100 AND 400").select(
                "doc_id", "text", "n_chars"
            )
        )
        assert sorted(actual) == [
            (doc_id, text, len(text)) for doc_id, text in expected.items()
        ]
    n_tokens = sum(
        len(encode_text(text)) + 1 for (text,) in collect_tuples(docs_df.select("text"))
    )
    assert (
        sum(chunk.length for chunk in packing_stage(spark, docs_df, data_dir).collect())
        == n_tokens
    )


@pytest.mark.parametrize(
    "query", [corpus_pipeline.run, *QUERIES.values()], ids=["pipeline", *QUERIES]
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, [])).collect() == []
