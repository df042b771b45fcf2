"""Near-duplicate detection: MinHash LSH candidates, filtered by odd sketches and verified on full shingle sets.

Texts with identical shingle sets are deduplicated first. The rest are compared in two passes. The first groups
each text by the smallest node in any of its buckets and compares within those groups, which links most near
duplicates in linear time. The second compares all members of each bucket that are not yet connected. No bucket
is capped or skipped, and full texts are fetched only for candidates that pass the sketch filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.buffers import flatten_bytes
from tallyhouse.llm.corpus import (
    ROW_KEY,
    select_id_and_text,
    filter_kept_rows,
    row_key_columns,
)
from tallyhouse.llm.odd_sketch import SIGNATURE_SCHEMA, Similarity, hamming_distances
from tallyhouse.llm.tasks import Batches, make_arrow_udf, map_batches
from tallyhouse.llm.tiles import (
    TILE_KEY,
    assign_block_pairs,
    iter_tiles,
    assign_single_blocks,
    partition_by_tile,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join, lookup_join_broadcast_if_small
from tallyhouse.scratch import materialize

_TILE_MEMBER_SCHEMA = "group long, block long, other_block long, node long, label long"
_TILES_PER_BATCH = 200


@dataclass(frozen=True)
class BlockSize:
    """Block capacity, in number of texts and bytes of text. A task compares two blocks at a time."""

    texts: int = 512
    text_bytes: int = 2 << 20


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_size: BlockSize = BlockSize(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``ROW_KEY`` per row.

    ``component_id`` is the smallest id in the row's connected component, including its own. Exactly one row
    with that id is kept per component, even if the row is repeated. Texts with no words never match. Matching
    depends only on the text, not the id, and null ids sort last.
    """
    texts = select_id_and_text(docs).select("doc_id", "text", *row_key_columns())
    signature_udf = make_arrow_udf(
        docs.sparkSession, similarity.signatures, SIGNATURE_SCHEMA
    )
    signatures = materialize(
        texts.withColumn("signature", signature_udf(F.col("text"))).select(
            F.monotonically_increasing_id().alias("node"),
            "doc_id",
            *ROW_KEY,
            F.greatest(
                F.octet_length("text") / block_size.text_bytes,
                F.lit(1 / block_size.texts),
            ).alias("weight"),
            "signature.*",
        )
    )
    non_empty = signatures.filter("n_shingles > 0")
    duplicate_sets = _find_identical_sets(non_empty)
    distinct_sets = lookup_join_broadcast_if_small(
        non_empty, duplicate_sets.select("node"), "node", "left_anti"
    )
    members = _find_candidate_buckets(distinct_sets)

    initial_components = connected_components(
        _find_verified_edges(
            assign_single_blocks(_group_by_min_neighbour(members)),
            signatures,
            texts,
            similarity,
        )
    )
    remaining_edges = _find_verified_edges(
        assign_block_pairs(_find_unresolved_buckets(members, initial_components)),
        signatures,
        texts,
        similarity,
    )
    return _build_dedup_results(
        signatures,
        _compose_root_mappings(
            duplicate_sets,
            _compose_root_mappings(
                initial_components, connected_components(remaining_edges)
            ),
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return one row per component found by ``find_near_duplicates``, with all columns unchanged."""
    return filter_kept_rows(docs, find_near_duplicates(docs, similarity))


def _find_identical_sets(signatures: DataFrame) -> DataFrame:
    """Map each ``node`` that repeats an earlier node's shingle set to the smallest such node, its ``root``."""
    duplicate_sets = (
        signatures.groupBy("set_digest")
        .agg(F.min("node").alias("root"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    nodes = lookup_join(
        signatures.select("node", "set_digest"), duplicate_sets, "set_digest", "inner"
    )
    return materialize(nodes.filter("node != root").select("node", "root"))


def _find_candidate_buckets(signatures: DataFrame) -> DataFrame:
    """Return members of multi-node LSH buckets with the bucket's ``first`` node, deduplicating identical buckets."""
    banded = signatures.select(F.explode("bands").alias("group"), "node", "weight")
    fingerprint_aggs = [
        F.count("*").alias("size"),
        F.min("node").alias("first"),
        F.bit_xor(F.xxhash64("node")).alias("nodes"),
    ]
    candidate_buckets = (
        banded.groupBy("group").agg(*fingerprint_aggs).filter("size > 1")
    )
    distinct_buckets = materialize(
        candidate_buckets.groupBy("size", "first", "nodes").agg(
            F.min("group").alias("group")
        )
    )
    return materialize(
        lookup_join_broadcast_if_small(
            banded, distinct_buckets.select("group", "first"), "group", "inner"
        )
    )


def _group_by_min_neighbour(members: DataFrame) -> DataFrame:
    """Assign each node to a single group, keyed by the smallest node in any of its buckets."""
    return materialize(
        members.groupBy("node", "weight").agg(F.min("first").alias("group"))
    )


def _find_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, each with its component as ``label``."""
    labelled = lookup_join_broadcast_if_small(members, components, "node").withColumn(
        "label", F.coalesce("root", "node")
    )
    unresolved = (
        labelled.groupBy("group")
        .agg((F.min("label") < F.max("label")).alias("is_mixed"))
        .filter("is_mixed")
    )
    return materialize(
        lookup_join(labelled, unresolved, "group", "left_semi", skew_of=members)
    )


def _find_verified_edges(
    tile_members: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return verified edges between labels, reduced to a spanning forest per tile."""
    with_sketches = partition_by_tile(
        tile_members.join(signatures.select("node", "sketch"), "node")
    )
    candidates = materialize(
        map_batches(
            with_sketches, partial(_filter_candidates, similarity), _TILE_MEMBER_SCHEMA
        )
    )
    candidate_keys = materialize(
        signatures.select("node", *ROW_KEY).join(candidates, "node", "left_semi")
    )
    candidate_texts = (
        lookup_join_broadcast_if_small(texts, candidate_keys, ROW_KEY, "inner")
        .select("node", "text")
        .distinct()
    )
    enriched = candidates.join(candidate_texts, "node").join(
        signatures.select("node", "sketch"), "node"
    )
    return map_batches(
        partition_by_tile(enriched),
        partial(_verify_candidates, similarity),
        "label long, linked_label long",
    )


def _filter_candidates(similarity: Similarity, batches: Batches) -> Batches:
    """Keep rows whose sketch is within the Hamming threshold of a differently labelled row in the same tile."""

    def filter_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        is_candidate = np.zeros(len(tile), bool)
        for i, matches in _iter_sketch_matches(
            tile, tile["label"].to_numpy(), similarity
        ):
            is_candidate[i] = is_candidate[matches] = True
        return tile.select([*TILE_KEY, "node", "label"]).filter(is_candidate)

    return _concat_tile_results(map(filter_tile, iter_tiles(batches)))


def _verify_candidates(similarity: Similarity, batches: Batches) -> Batches:
    def build_spanning_forest(tile: pa.RecordBatch) -> pa.RecordBatch:
        labels = tile["label"].to_numpy()
        texts = tile["text"].cast(pa.binary())
        roots = labels.copy()
        get_shingles = cache(lambda index: similarity.shingles(texts[index].as_py()))
        for i, matches in _iter_sketch_matches(tile, roots, similarity):
            for j in matches.tolist():
                low, high = sorted((roots[i], roots[j]))
                if low != high and similarity.links(get_shingles(i), get_shingles(j)):
                    roots[roots == high] = low
        return pa.record_batch(
            {"label": labels[roots != labels], "linked_label": roots[roots != labels]}
        )

    return _concat_tile_results(map(build_spanning_forest, iter_tiles(batches)))


def _iter_sketch_matches(
    tile: pa.RecordBatch, roots: np.ndarray, similarity: Similarity
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index with the later rows that have a similar sketch and a different root.

    ``roots`` is re-read for every row, so the caller's in-place updates take effect.
    """
    sketches = flatten_bytes(tile["sketch"])[0].view(np.uint64).reshape(len(tile), -1)
    for i in range(len(tile) - 1):
        candidates = i + np.flatnonzero(roots[i:] != roots[i])
        matches = candidates[
            hamming_distances(sketches[i], sketches[candidates])
            <= similarity.max_differing_bits
        ]
        if len(matches):
            yield i, matches


def _concat_tile_results(results: Batches) -> Batches:
    while chunk := list(islice(results, _TILES_PER_BATCH)):
        yield pa.concat_batches(chunk)


def _compose_root_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two ``node``-to-``root`` mappings. ``second`` may only remap nodes that ``first`` leaves as roots."""
    remapped = lookup_join_broadcast_if_small(
        first, second.toDF("root", "new_root"), "root"
    )
    return materialize(
        remapped.select("node", F.coalesce("new_root", "root").alias("root")).union(
            second
        )
    )


def _select_representatives(signatures: DataFrame, components: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its component's representative, given as ``keeper_node`` and ``keeper_id``."""
    linked_nodes = components.union(
        components.select(F.col("root").alias("node"), "root").distinct()
    )
    precedence = F.struct(
        F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash", "node"
    )
    first_per_root = (
        linked_nodes.join(signatures, "node")
        .groupBy("root")
        .agg(F.min(precedence).alias("first"))
    )
    representatives = materialize(
        first_per_root.selectExpr(
            "root", "first.node AS keeper_node", "first.doc_id AS keeper_id"
        )
    )
    return lookup_join_broadcast_if_small(
        linked_nodes, representatives, "root", "inner"
    ).drop("root")


def _build_dedup_results(signatures: DataFrame, components: DataFrame) -> DataFrame:
    """Build the per-row results, joining on ``node`` to avoid skew from large components. Singletons are kept."""
    is_singleton = F.isnull("keeper_node")
    return signatures.join(
        _select_representatives(signatures, components), "node", "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.when(is_singleton, F.col("doc_id"))
        .otherwise(F.col("keeper_id"))
        .alias("component_id"),
        (is_singleton | (F.col("node") == F.col("keeper_node"))).alias("kept"),
        *ROW_KEY,
    )
