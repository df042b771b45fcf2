"""Exact item co-occurrence for baskets of any size, without enumerating every pair in a basket.

Narrow baskets are expanded into item pairs. Wide baskets generate pairs only where two of them overlap,
and their unions are computed with bitmaps. An item is never paired within its own largest wide basket, so
the largest basket overall is never expanded, even if it holds a third of the rows. This is the prefix
filter of Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning" (2006).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import Salting, lookup_join, repeated_lookup
from tallyhouse.operators.ordering import with_global_row_number
from tallyhouse.scratch import materialize
from tallyhouse.session import get_shuffle_partitions

_PAIRS_PER_TASK = 1_000_000
_WIDE_BASKET_THRESHOLD = 64
_STEPS_PER_PLAN = 4
# Items in exactly the same wide baskets form an equivalence group, identified by a 128-bit fingerprint.
_EQUIVALENCE_GROUP_COLUMNS = ["twins_1", "twins_2"]
# An item pair, ordered so that the item in fewer wide baskets comes first.
_PAIR_COLUMNS = ["rarer", "commoner"]


@dataclass(frozen=True)
class BasketIndex:
    """An index of baskets and their distinct items. Both use numeric IDs to reduce shuffle size.

    ``sizes`` has one row per basket. ``items`` has one row per ``item``, with its ``name`` and basket statistics.
    ``members`` has one row per ``basket`` and ``item``, with the basket's ``size`` and the item's statistics.
    """

    sizes: DataFrame
    items: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, basket_col: str, item_col: str) -> BasketIndex:
        """Build an index from the basket and item columns, dropping nulls and duplicates."""
        non_null = rows.select(
            F.col(basket_col).alias("label"), F.col(item_col).alias("name")
        ).dropna()
        deduplicated = non_null.distinct()
        sizes = _with_unique_id(
            deduplicated.groupBy("label").agg(F.count("*").alias("size")), "basket"
        )
        memberships = materialize(
            lookup_join(deduplicated, sizes, "label", "inner", skew_of=non_null).drop(
                "label"
            )
        )
        fingerprint = [
            F.bit_xor(
                F.when(_is_wide(), F.xxhash64(F.lit(column), "basket")).otherwise(0)
            ).alias(column)
            for column in _EQUIVALENCE_GROUP_COLUMNS
        ]
        item_stats = memberships.groupBy("name").agg(
            F.count("*").alias("baskets_cnt"),
            F.count_if(F.col("size") > 1).alias("shared_baskets_cnt"),
            F.count_if(_is_wide()).alias("wide_baskets_cnt"),
            F.sum(F.col("size") - 1).alias("weight"),
            F.max(F.struct("size", "basket")).alias("largest"),
            *fingerprint,
        )
        items = _with_unique_id(item_stats, "item")
        return cls(
            sizes,
            items,
            materialize(lookup_join(memberships, items, "name", "inner").drop("name")),
        )

    def repeated_pairs(self) -> DataFrame:
        """Return name pairs ``item_a`` < ``item_b`` sharing at least two baskets, with joint and per-item basket counts.

        Candidates are all pairs from narrow baskets, plus pairs that may co-occur in two wide baskets.
        """
        narrow_members = self.members.filter(
            ~_is_wide() & (F.col("baskets_cnt") > 1)
        ).select("basket", _item_sort_key("one"))
        cooccurrences = (
            narrow_members.join(narrow_members.toDF("basket", "other"), "basket")
            .filter("one < other")
            .select(*_ordered_pair_columns(), F.lit(True))
        )
        if self._wide_baskets_overlap:
            cooccurrences = cooccurrences.union(
                self._wide_candidates()
                .filter("one != other")
                .select(*_ordered_pair_columns(), F.lit(False))
            )
        pair_counts = (
            cooccurrences.toDF(*_PAIR_COLUMNS, "is_narrow")
            .groupBy(*_PAIR_COLUMNS)
            .agg(F.count_if("is_narrow").alias("narrow_cnt"))
        )
        candidates = materialize(pair_counts)
        pairs = (
            candidates.join(
                self._shared_wide_baskets(candidates), _PAIR_COLUMNS, "left"
            )
            .selectExpr(
                "rarer AS a",
                "commoner AS b",
                "narrow_cnt + coalesce(wide_cnt, 0) AS baskets_both",
            )
            .filter(F.col("baskets_both") >= 2)
        )
        unfiltered_pairs = candidates.selectExpr("rarer AS a", "commoner AS b")
        for side in ("a", "b"):
            item_details = self.items.select(
                F.col("item").alias(side),
                F.struct("name", "baskets_cnt").alias(f"end_{side}"),
            )
            pairs = lookup_join(
                pairs, item_details, side, "inner", skew_of=unfiltered_pairs
            )
        first = F.least("end_a", "end_b")
        second = F.greatest("end_a", "end_b")
        ordered_pairs = pairs.select(
            first["name"],
            second["name"],
            "baskets_both",
            first.baskets_cnt,
            second.baskets_cnt,
        )
        return ordered_pairs.toDF(
            "item_a", "item_b", "baskets_both", "baskets_a", "baskets_b"
        )

    def neighbour_counts(self) -> DataFrame:
        """Return each item's ``name`` and ``neighbours_cnt``, the number of other items it shares a basket with.

        Neighbours in an item's largest basket are counted from its size. Those from other wide baskets are
        counted once per equivalence group, and only narrow baskets are expanded per item.
        """
        non_largest = (
            self._lesser_memberships()
            .filter(~_is_wide())
            .select("basket", "largest", _item_sort_key("one"))
        )
        pairs = non_largest.join(
            self.members.filter(~_is_wide()).select("basket", _item_sort_key("other")),
            "basket",
        )
        pairs = pairs.select(
            "one.item",
            "largest.basket",
            F.col("other.item").alias("met"),
            *_ordered_pair_columns(),
        )
        pairs = materialize(pairs.distinct())
        narrow_neighbours = lookup_join(
            pairs,
            self.members.selectExpr("basket", "item AS met"),
            ["basket", "met"],
            "left_anti",
        )
        item_counts = self.items.withColumn("united_cnt", F.lit(0))
        if self._wide_baskets_overlap:
            narrow_neighbours = narrow_neighbours.join(
                self._shared_wide_baskets(pairs.select(*_PAIR_COLUMNS).distinct()),
                _PAIR_COLUMNS,
                "left_anti",
            )
            item_counts = lookup_join(
                self.items, self._beyond_largest(), _EQUIVALENCE_GROUP_COLUMNS
            )
        item_counts = item_counts.join(
            narrow_neighbours.groupBy("item").agg(F.count("*").alias("own_cnt")),
            "item",
            "left",
        )
        neighbour_count = (
            F.col("largest.size")
            - 1
            + F.zeroifnull("own_cnt")
            + F.zeroifnull("united_cnt")
        )
        return item_counts.select("name", neighbour_count.alias("neighbours_cnt"))

    def page_rank(self, iterations: int, damping: float) -> DataFrame:
        """Return ``name`` and PageRank ``score`` for items with a neighbour, weighting edges by shared basket count.

        The edge list is never built. Contributions are summed per basket and each total is propagated to all
        of the basket's members. A synthetic basket per item subtracts the item's own contribution.
        """
        connected_items = self.items.filter(F.col("weight") > 0)
        item_count = max(connected_items.count(), 1)
        shared_memberships = self.members.filter(F.col("size") > 1).selectExpr(
            "item", "weight", "basket", "1 AS payout"
        )
        self_corrections = connected_items.selectExpr(
            "item", "weight", "-1 - item AS basket", "-shared_baskets_cnt AS payout"
        )
        memberships = shared_memberships.unionByName(self_corrections)

        scores = connected_items.select("item", F.lit(1 / item_count).alias("score"))
        contribution_sum = F.sum(F.col("score") / F.col("weight")).alias("pot")
        updated_score = (
            (1 - damping) / item_count + damping * F.sum(F.col("pot") * F.col("payout"))
        ).alias("score")
        with repeated_lookup(memberships, "item") as join_on_item, repeated_lookup(
            memberships, "basket"
        ) as join_on_basket:
            for step in range(1, iterations + 1):
                basket_totals = (
                    join_on_item(scores).groupBy("basket").agg(contribution_sum)
                )
                scores = (
                    join_on_basket(basket_totals).groupBy("item").agg(updated_score)
                )
                if step % _STEPS_PER_PLAN == 0 or step == iterations:
                    scores = materialize(scores)
        return connected_items.join(scores, "item").select("name", "score")

    def _lesser_memberships(self) -> DataFrame:
        """Return each item's memberships, excluding its largest basket and single-item baskets."""
        return self.members.filter(
            (F.col("size") > 1) & (F.col("basket") != F.col("largest.basket"))
        )

    @cached_property
    def _wide_baskets_overlap(self) -> bool:
        return not self.items.filter(F.col("wide_baskets_cnt") > 1).isEmpty()

    def _shared_wide_baskets(self, pairs: DataFrame) -> DataFrame:
        """Return ``wide_cnt`` for the distinct pairs that share a wide basket. Only the rarer item's baskets are probed."""
        wide_members = self.members.filter(_is_wide()).select("basket", "item")
        candidate_baskets = lookup_join(
            pairs.select(*_PAIR_COLUMNS),
            wide_members.toDF("basket", "rarer"),
            "rarer",
            "inner",
        )
        shared_baskets = lookup_join(
            candidate_baskets,
            wide_members.toDF("basket", "commoner"),
            ["basket", "commoner"],
            "left_semi",
            skew_of=pairs,
        )
        return shared_baskets.groupBy(*_PAIR_COLUMNS).agg(
            F.count("*").alias("wide_cnt")
        )

    def _wide_candidates(self) -> DataFrame:
        """Return candidate pairs (``one``, ``other``), a superset of the pairs that share two wide baskets.

        Basket pairs are enumerated per item, and items are paired where two baskets have several in common. A hub
        item, which would generate more basket pairs than it has co-members, is paired with its co-members instead.
        """
        is_hub = F.pow("wide_baskets_cnt", 2) > F.col("weight") - F.col("largest.size")
        non_largest = self._lesser_memberships().filter(_is_wide())
        larger_baskets = self.members.filter(_is_wide() & ~is_hub).select(
            "item", F.struct("size", "basket").alias("larger")
        )
        basket_pairs = (
            non_largest.filter(~is_hub)
            .join(larger_baskets, "item")
            .filter(F.struct("size", "basket") < F.col("larger"))
        )
        overlaps = materialize(
            basket_pairs.groupBy("basket", "larger").count().filter(F.col("count") > 1)
        )
        costs = overlaps.groupBy("basket").agg(F.sum(F.pow("count", 2)).alias("cost"))
        shared_items = lookup_join(
            basket_pairs,
            lookup_join(overlaps, costs, "basket"),
            ["basket", "larger"],
            "inner",
            skew_of=non_largest,
        )
        # Merge a basket's overlaps into one group when that is cheaper than pairing each separately.
        group_key = F.xxhash64(
            "basket", F.when(F.col("cost") < F.pow("size", 2), F.col("larger.basket"))
        )
        overlap_members = materialize(
            shared_items.select(
                group_key.alias("basket"), _item_sort_key("one")
            ).distinct()
        )
        hubs, co_members = (
            df.select("basket", _item_sort_key("one"))
            for df in (non_largest.filter(is_hub), non_largest)
        )
        return _block_join_by_basket(
            overlap_members.union(hubs),
            overlap_members.union(co_members).toDF("basket", "other"),
        )

    def _beyond_largest(self) -> DataFrame:
        """Return ``united_cnt`` per equivalence group: the number of items in its wide baskets but not in its largest.

        Each basket is stored as one bitmap per chunk of item positions. Items are numbered by their largest basket so
        that a basket spans few chunks, and the largest basket is read only for chunks that the others also occupy.
        """
        wide_items = self.items.filter(F.col("wide_baskets_cnt") > 0).select(
            "item", "largest"
        )
        positions = with_global_row_number(
            wide_items, ["largest", "item"], "place"
        ).drop("largest")
        indexed_members = self.members.filter(_is_wide()).join(positions, "item")
        chunks = indexed_members.groupBy(
            "basket", F.bitmap_bucket_number("place").alias("chunk")
        )
        bitmaps = materialize(
            chunks.agg(
                F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap")
            )
        )
        # Force a sort-merge join: bitmaps compress so well that their on-disk size could wrongly trigger a broadcast.
        bitmaps = bitmaps.hint("merge")
        non_largest = self._lesser_memberships().filter(_is_wide())
        group_baskets = non_largest.select(
            *_EQUIVALENCE_GROUP_COLUMNS,
            "basket",
            F.col("largest.basket").alias("largest"),
        ).distinct()
        basket_salting, largest_salting = (
            Salting.detect(group_baskets, [key]) for key in ("basket", "largest")
        )
        other_bitmaps = basket_salting.join(
            basket_salting.spread(group_baskets), bitmaps, ["basket"], "inner"
        )
        largest_bitmaps = bitmaps.toDF("largest", "chunk", "known")
        combined_bitmaps = largest_salting.join(
            largest_salting.spread(other_bitmaps),
            largest_bitmaps,
            ["largest", "chunk"],
            "left",
        ).select(
            *_EQUIVALENCE_GROUP_COLUMNS,
            "chunk",
            F.bitmap_count("known").alias("known_cnt"),
            F.explode(F.array("bitmap", "known")),
        )
        added_count = F.bitmap_count(F.bitmap_or_agg("col")) - F.zeroifnull(
            F.max("known_cnt")
        )
        chunk_counts = combined_bitmaps.groupBy(
            *_EQUIVALENCE_GROUP_COLUMNS, "chunk"
        ).agg(added_count.alias("added"))
        return chunk_counts.groupBy(*_EQUIVALENCE_GROUP_COLUMNS).agg(
            F.sum("added").alias("united_cnt")
        )


def _is_wide() -> Column:
    return F.col("size") > _WIDE_BASKET_THRESHOLD


def _item_sort_key(name: str) -> Column:
    """Build a struct that sorts items by their number of wide baskets."""
    return F.struct("wide_baskets_cnt", "item").alias(name)


def _ordered_pair_columns() -> list[Column]:
    """Derive ``_PAIR_COLUMNS`` from the item sort keys ``one`` and ``other``."""
    return [
        F.least("one", "other")["item"].alias("rarer"),
        F.greatest("one", "other")["item"].alias("commoner"),
    ]


def _with_unique_id(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique ID column, materialized immediately so that retries cannot change the IDs."""
    return materialize(rows.withColumn(name, F.monotonically_increasing_id()))


def _block_join_by_basket(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join memberships on basket, splitting both sides into blocks and joining each block pair separately.

    Block counts are computed from the inputs, so a basket missing from either side is never replicated.
    """

    def count_blocks(rows: DataFrame, axis: str) -> DataFrame:
        return rows.groupBy("basket").agg(
            F.ceil(F.count("*") / math.isqrt(_PAIRS_PER_TASK)).alias(axis)
        )

    block_counts = materialize(
        count_blocks(left, "down").join(count_blocks(right, "across"), "basket")
    )
    join_keys = ["basket", "down", "across"]

    def partition_by_block(
        rows: DataFrame, split_axis: str, replicate_axis: str
    ) -> DataFrame:
        return (
            lookup_join(rows, block_counts, "basket", "inner")
            .withColumn(
                split_axis, F.pmod(F.xxhash64(*rows.columns), F.col(split_axis))
            )
            .withColumn(
                replicate_axis,
                F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1)),
            )
            .repartition(get_shuffle_partitions(rows.sparkSession), *join_keys)
        )

    # Spark plans a join from its input sizes, so by default it would broadcast one side or coalesce the partitions.
    return partition_by_block(left, "down", "across").join(
        partition_by_block(right, "across", "down").hint("merge"), join_keys
    )
