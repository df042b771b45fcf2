"""Tests for near-duplicate detection against a brute-force, all-pairs reference."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.near_dedup import (
    BlockSize,
    drop_near_duplicates,
    find_near_duplicates,
)
from tallyhouse.llm.odd_sketch import (
    N_SAMPLES,
    Similarity,
    hamming_distances,
    estimate_jaccard,
)
from tallyhouse.llm.tiles import assign_block_pairs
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


def make_numbered_words(prefix, n_words):
    return " ".join(f"{prefix}w{i}" for i in range(n_words))


def expected_components(rows, threshold_percent):
    return Counter(
        (
            doc_id,
            len(plainly.build_shingle_set(text)),
            plainly.min_doc_id([rows[i][0] for i in members]),
        )
        for (doc_id, text), members in zip(
            rows, plainly.find_components(rows, threshold_percent)
        )
    )


@pytest.mark.parametrize("percent", [50, 80, 85, 95, 100])
def test_pairs_at_threshold_share_lsh_band_and_pass_sketch_filter(percent):
    similarity = Similarity(percent)
    texts = [
        make_numbered_words(pair_id, n_shingles + 4)
        for pair_id in range(300)
        for n_shingles in (100, percent)
    ]
    signatures = similarity.signatures(pa.array(texts)).to_pylist()
    assert all(
        set(left["bands"]) & set(right["bands"])
        for left, right in zip(signatures[::2], signatures[1::2])
    )
    sketches = np.array(
        [np.frombuffer(signature["sketch"], np.uint64) for signature in signatures]
    )
    distances = hamming_distances(sketches[::2], sketches[1::2])
    assert (
        distances.max()
        <= similarity.max_differing_bits
        < hamming_distances(sketches[0], sketches[2:]).min()
    )
    assert estimate_jaccard(distances).mean() == pytest.approx(percent / 100, abs=0.005)
    assert estimate_jaccard(distances).std() < 0.035
    assert np.prod(similarity.banding) <= N_SAMPLES


def test_near_duplicates_query_matches_reference(spark, sample_dir):
    actual = collect_tuples(queries.near_duplicates(spark, sample_dir))
    assert Counter(row[:3] for row in actual) == expected_components(
        read_sample_rows(sample_dir), 85
    )
    assert all(
        is_kept == (doc_id == component_id)
        for doc_id, _, component_id, is_kept in actual
    )


def test_handles_edge_cases_transitive_matches_and_multi_block_groups(sharded_spark):
    rng = random.Random(0)
    template = prose(9, 150).split()
    chain_words = make_numbered_words("chain", 200).split()

    def make_variant(index):
        edit_positions = rng.sample(range(0, 150, 10), index % 5)
        return " ".join(
            f"edit{rng.randrange(2)}" if i in edit_positions else word
            for i, word in enumerate(template)
        )

    boundary_texts = [
        make_numbered_words("x", 104),
        make_numbered_words("x", 89),
        make_numbered_words("y", 104),
        make_numbered_words("y", 88),
    ]
    texts = [
        *map(make_variant, range(250)),
        *(" ".join(chain_words[i : i + 100]) for i in range(0, 100, 6)),
        *boundary_texts,
    ]
    rng.shuffle(texts)
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    actual = collect_tuples(
        find_near_duplicates(
            create_corpus(sharded_spark, rows), Similarity(85), BlockSize(texts=12)
        )
    )
    assert Counter(row[:3] for row in actual) == expected_components(rows, 85)
    assert sum(row[3] for row in actual) == len(set(plainly.find_components(rows, 85)))


def test_block_pairs_cover_all_unconnected_pairs_with_bounded_replication(spark):
    members = [(1, node, 0.05, node if node < 10 else -1) for node in range(400)]
    nodes_by_block_pair = defaultdict(set)
    assignments_df = assign_block_pairs(
        create_local_dataframe(
            spark, members, "group long, node long, weight double, label long"
        )
    )
    for *block_pair, node, _ in collect_tuples(assignments_df):
        nodes_by_block_pair[tuple(block_pair)].add(node)
    covered_pairs = {
        pair
        for nodes in nodes_by_block_pair.values()
        for pair in combinations(sorted(nodes), 2)
    }
    assert covered_pairs >= {
        (isolated_node, node)
        for isolated_node in range(10)
        for node in range(isolated_node + 1, 400)
    }
    assert (
        max(map(len, nodes_by_block_pair.values())) < 50
        and sum(map(len, nodes_by_block_pair.values())) < 700
    )


def test_drop_near_duplicates_keeps_one_unchanged_row_per_component(spark):
    rows = [*make_edge_case_rows(), (11, "")]
    deduped = collect_tuples(
        drop_near_duplicates(with_clashing_columns(create_corpus(spark, rows)))
    )
    assert all(row[:2] in rows and row[2:] == CLASHING_NAMES for row in deduped)
    expected_ids = [
        plainly.min_doc_id([rows[i][0] for i in members])
        for members in set(plainly.find_components(rows, 80))
    ]
    assert Counter(row[0] for row in deduped) == Counter(expected_ids)
