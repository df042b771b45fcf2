"""Tests for exact deduplication against a reference that groups rows by whitespace-normalized text."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb

from tallyhouse.definitions import definition
from tallyhouse.llm import queries
from tallyhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    CLASHING_NAMES,
    create_corpus,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.llm.plainly import min_doc_id


def group_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    return groups


def assert_exact_dedup_result(spark, rows):
    expected = [
        (
            doc_id,
            min_doc_id(ids),
            len(ids),
            i == ids.index(min_doc_id(ids)),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in group_duplicates(rows).items()
        for i, doc_id in enumerate(ids)
    ]
    assert Counter(
        row[:5]
        for row in collect_tuples(find_exact_duplicates(create_corpus(spark, rows)))
    ) == Counter(expected)


def test_exact_duplicates_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(definition("exact_duplicates")).to_arrow_table()
    assert_same_rows(queries.exact_duplicates(spark, sample_dir), expected)


def test_handles_edge_cases_and_normalizes_whitespace(sharded_spark):
    text_variants = [
        "a b",
        "a\x0bb",
        "a \r\n b",
        " a b",
        "\ta b",
        "a b ",
        "a b",
        "A b",
        "a b\x00",
    ]
    assert_exact_dedup_result(
        sharded_spark, [*make_edge_case_rows(), *enumerate(text_variants, 100)]
    )


def test_merges_duplicate_groups_across_range_partitions(spark):
    common_prefix = "the same sixteen bytes and then "
    rows = [
        (i, common_prefix + ("hot" if i % 2 else "warm" if i % 4 else str(i % 100)))
        for i in range(2000, 0, -1)
    ]
    assert_exact_dedup_result(
        spark,
        [*rows, *[(0, "one row, many times")] * 900, (None, common_prefix + "hot")],
    )


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_group(spark):
    rows = make_edge_case_rows()
    deduped = collect_tuples(
        drop_exact_duplicates(with_clashing_columns(create_corpus(spark, rows)))
    )
    assert all(row[:2] in rows and row[2:] == CLASHING_NAMES for row in deduped)
    assert group_duplicates(row[:2] for row in deduped) == {
        text: [min_doc_id(ids)] for text, ids in group_duplicates(rows).items()
    }
