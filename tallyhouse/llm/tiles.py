"""Pairwise comparison within groups of any size, without materialising a row per pair.

Each group is split into blocks of bounded size. A tile is one block or a pair of blocks whose members a task
compares in memory. The task returns a spanning forest of the edges it finds, so its output is smaller than its input.

Member rows have ``group``, ``node`` and ``weight``; the weights in a block sum to about 1. Tile assignments have
``TILE_KEY``, ``node`` and ``label``. Nodes with the same label are known to be connected and are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.buffers import runs
from tallyhouse.llm.tasks import Batches
from tallyhouse.operators.joins import lookup_join, lookup_join_broadcast_if_small
from tallyhouse.operators.ordering import top_rows_per_group
from tallyhouse.scratch import materialize
from tallyhouse.session import get_shuffle_partitions

TILE_KEY = ["group", "block", "other_block"]

_N_PIVOTS = 4


def assign_single_blocks(members_df: DataFrame) -> DataFrame:
    """Assign each member to one block, replicating a few pivots to every block of their group to connect the blocks."""
    large_groups_df = _find_large_groups(members_df)
    sized_df = lookup_join_broadcast_if_small(
        members_df, large_groups_df, "group"
    ).withColumn("blocks", F.coalesce(F.ceil("total"), F.lit(1)))
    pivots_df = top_rows_per_group(
        sized_df.filter("blocks > 1"), ["group"], ["node"], _N_PIVOTS, "rank"
    )
    assignments_df = sized_df.select(
        "group", "node", _block(F.col("blocks")).alias("block")
    )
    replicated_df = pivots_df.select(
        "group",
        "node",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
    )
    return assignments_df.union(replicated_df).selectExpr(
        "group", "block", "block AS other_block", "node", "node AS label"
    )


def assign_block_pairs(members_df: DataFrame) -> DataFrame:
    """Assign members to tiles so that any two in a group with different ``label`` values share a tile.

    In a large group, blocks of the dominant label are not paired with each other. The cost for a group of
    near-duplicates is therefore proportional to its size times its few outliers, rather than quadratic.
    """
    large_groups_df = _find_large_groups(members_df)
    small_group_members_df = lookup_join_broadcast_if_small(
        members_df, large_groups_df, "group", "left_anti"
    )
    assignments_df = small_group_members_df.selectExpr(
        "group", "0L AS block", "0L AS other_block", "node", "label"
    )
    if large_groups_df.isEmpty():
        return assignments_df
    large_group_members_df = lookup_join_broadcast_if_small(
        members_df, large_groups_df, "group", "left_semi"
    )
    label_weights_df = large_group_members_df.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    block_counts_df = label_weights_df.groupBy("group").agg(
        F.max(F.struct("weight", "label"))["label"].alias("main_label"),
        F.ceil(F.max("weight")).alias("main_blocks"),
        F.greatest(F.ceil(F.sum("weight") - F.max("weight")), F.lit(1)).alias(
            "other_blocks"
        ),
    )
    is_main = F.col("label") == F.col("main_label")
    n_main = F.col("main_blocks")
    n_other = F.col("other_blocks")
    block_id = F.when(is_main, n_other + _block(n_main)).otherwise(_block(n_other))
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_main, n_other).otherwise(n_other + n_main) - 1
    )
    paired_df = lookup_join(
        large_group_members_df, materialize(block_counts_df), "group"
    ).withColumn("partner", F.explode(partner_blocks))
    return assignments_df.union(
        paired_df.select(
            "group",
            F.least(block_id, "partner"),
            F.greatest(block_id, "partner"),
            "node",
            "label",
        )
    )


def partition_by_tile(assignments_df: DataFrame) -> DataFrame:
    """Repartition and sort by tile so that each tile's rows are contiguous, as ``iter_tiles`` requires."""
    return assignments_df.repartition(
        get_shuffle_partitions(assignments_df.sparkSession), *TILE_KEY
    ).sortWithinPartitions(*TILE_KEY, "label", "node")


def iter_tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per tile in the partition."""
    chunks, current_key = [], None
    for batch in batches:
        keys = np.rec.fromarrays([batch[name].to_numpy() for name in TILE_KEY])
        for run in runs(keys):
            key = keys[run.start].item()
            if chunks and key != current_key:
                yield pa.concat_batches(chunks) if len(chunks) > 1 else chunks[0]
                chunks = []
            chunks.append(batch[run])
            current_key = key
    if chunks:
        yield pa.concat_batches(chunks)


def _find_large_groups(members_df: DataFrame) -> DataFrame:
    return materialize(
        members_df.groupBy("group")
        .agg(F.sum("weight").alias("total"))
        .filter("total > 1")
    )


def _block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)
