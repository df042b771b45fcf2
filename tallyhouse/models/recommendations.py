"""Item-to-item recommendations based on what other buyers purchased just before or after the same product.

Only a buyer's consecutive purchases are linked, so the model grows linearly rather than quadratically
with the number of purchases, and buyers are never cross-joined with the full catalogue.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import truncate_to_day
from tallyhouse.marts.building_blocks import get_buyer_orders
from tallyhouse.models.training import ScoringResult, report_metrics
from tallyhouse.operators.frames import explode_range, union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import top_rows_per_group, with_global_row_number
from tallyhouse.schema import INT, STRING, TableSpec
from tallyhouse.scratch import materialize
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.stored_table import StoredTable

RECOMMENDATIONS = TableSpec(
    "recommendations",
    {"customer_unique_id": STRING, "recommendation_rank": INT, "product_id": STRING},
    ("customer_unique_id", "recommendation_rank"),
)

_BUYER_KEY = "customer_unique_id"
# Pseudo-count used to smooth a product's link scores towards overall popularity.
_PRIOR_LINKS = 10


def get_purchases(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the buyer, product and purchase time of each item, dropping rows where any is null."""
    valid_items = items.select("order_id", "order_item_id", "product_id").dropna()
    buyer_items = lookup_join(
        valid_items, get_buyer_orders(orders, customers), "order_id", "inner"
    )
    return buyer_items.select(_BUYER_KEY, "product_id", "order_purchase_ts").dropna()


def recommend(
    all_purchases: DataFrame, scoring_start: date, folder: Folder, top_k: int = 5
) -> ScoringResult:
    """Save the ``top_k`` not-yet-purchased products for each buyer with a purchase before ``scoring_start``.

    A product's score is the greater of its popularity and its strongest link from the buyer's history.
    A hit is a buyer who later purchases a recommended product. The baseline ranks by popularity alone.
    """
    all_purchases = materialize(all_purchases)
    is_train = truncate_to_day("order_purchase_ts") < scoring_start
    history_df = (
        all_purchases.filter(is_train)
        .groupBy(_BUYER_KEY, "product_id")
        .agg(F.min("order_purchase_ts").alias("since"))
    )
    history_df = with_global_row_number(
        history_df, [_BUYER_KEY, "since", "product_id"], "step"
    )
    candidate_lists = _build_candidate_lists(history_df)
    baseline_recs = _recommend_by_popularity(history_df, candidate_lists, top_k)

    table = StoredTable(folder / RECOMMENDATIONS.name, RECOMMENDATIONS).create()
    table.replace(
        _refine_with_linked_products(baseline_recs, history_df, candidate_lists, top_k)
    )

    recs_by_metric = {
        "hits": table.read(),
        "baseline_hits": baseline_recs.drop("score"),
    }
    purchased_recs = union_all(
        df.withColumn("metric", F.lit(name)) for name, df in recs_by_metric.items()
    ).join(
        all_purchases.filter(~is_train).select(_BUYER_KEY, "product_id").distinct(),
        [_BUYER_KEY, "product_id"],
        "left_semi",
    )
    hits = dict(
        purchased_recs.groupBy("metric").agg(F.count_distinct(_BUYER_KEY)).collect()
    )
    return report_metrics(
        table.read(), {name: hits.get(name, 0) for name in recs_by_metric}, folder
    )


def _build_candidate_lists(history_df: DataFrame) -> DataFrame:
    """Build a ranked list of linked products per ``source`` product, plus a popularity list under a null source.

    Each list occupies a contiguous range of ``slot`` values, in descending score order.
    """
    purchases_cnt = history_df.agg(F.count("*")).scalar()
    popularity = (
        history_df.groupBy("product_id")
        .count()
        .select("product_id", (F.col("count") / purchases_cnt).alias("score"))
    )
    adjacent_step = F.explode(F.array(F.col("step") - 1, F.col("step") + 1)).alias(
        "step"
    )
    links = materialize(
        history_df.select(
            _BUYER_KEY, F.col("product_id").alias("source"), adjacent_step
        )
        .join(history_df, [_BUYER_KEY, "step"])
        .groupBy("source", "product_id")
        .count()
    )
    links_with_totals = lookup_join(
        links, links.groupBy("source").agg(F.sum("count").alias("links_cnt")), "source"
    )
    smoothed_score = (F.col("count") + _PRIOR_LINKS * F.col("score")) / (
        F.col("links_cnt") + _PRIOR_LINKS
    )
    scored_links = lookup_join(
        links_with_totals, popularity, "product_id", skew_of=links
    ).withColumn("score", smoothed_score)
    candidate_lists = scored_links.select("source", "product_id", "score").unionByName(
        popularity, allowMissingColumns=True
    )
    return with_global_row_number(
        candidate_lists, ["source", F.desc("score"), "product_id"], "slot"
    )


def _recommend_by_popularity(
    history_df: DataFrame, candidate_lists: DataFrame, top_k: int
) -> DataFrame:
    """Return the most popular unpurchased products per buyer. A buyer with n products needs only the top n + ``top_k``."""
    # The null source sorts first, so the popularity list starts at slot 1.
    catalogue_size = candidate_lists.filter(F.isnull("source")).count()
    last_slot = F.least(F.count("*") + top_k, F.lit(catalogue_size)).alias("last_slot")
    ranges = history_df.groupBy(_BUYER_KEY).agg(
        F.lit(1).cast("bigint").alias("first_slot"), last_slot
    )
    return _select_top_candidates(
        _get_candidates(ranges, history_df, candidate_lists), top_k
    )


def _refine_with_linked_products(
    top_recs: DataFrame, history_df: DataFrame, candidate_lists: DataFrame, top_k: int
) -> DataFrame:
    """Scan each purchased product's candidate list in growing batches until it can no longer change the top k."""
    list_bounds = candidate_lists.groupBy("source").agg(
        F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot")
    )
    ranges = lookup_join(
        history_df.select(_BUYER_KEY, F.col("product_id").alias("source")),
        list_bounds,
        "source",
        "inner",
    )
    batch_size = top_k
    while not (
        ranges := _prune_candidate_ranges(ranges, top_recs, candidate_lists, top_k)
    ).isEmpty():
        next_slot = F.col("first_slot") + batch_size
        candidates = _get_candidates(
            ranges.withColumn("last_slot", F.least("last_slot", next_slot - 1)),
            history_df,
            candidate_lists,
        )
        top_recs = _select_top_candidates(
            candidates.unionByName(top_recs.drop("recommendation_rank")), top_k
        )
        ranges = ranges.filter(next_slot <= F.col("last_slot")).withColumn(
            "first_slot", next_slot
        )
        batch_size = batch_size * 4
    return top_recs


def _prune_candidate_ranges(
    ranges: DataFrame, top_recs: DataFrame, candidate_lists: DataFrame, top_k: int
) -> DataFrame:
    """Keep slot ranges whose first candidate outranks the buyer's k-th recommendation, or whose buyer has fewer than k."""
    sort_key = F.struct((-F.col("score")).alias("score"), "product_id")
    slot_keys = candidate_lists.select(
        F.col("slot").alias("first_slot"), sort_key.alias("next")
    )
    thresholds = top_recs.filter(F.col("recommendation_rank") == top_k).select(
        _BUYER_KEY, sort_key.alias("to_beat")
    )
    joined_df = lookup_join(
        lookup_join(ranges, slot_keys, "first_slot"),
        thresholds,
        _BUYER_KEY,
        skew_of=ranges,
    )
    return materialize(
        joined_df.filter("coalesce(next < to_beat, true)").select(
            _BUYER_KEY, "first_slot", "last_slot"
        )
    )


def _get_candidates(
    ranges: DataFrame, history_df: DataFrame, candidate_lists: DataFrame
) -> DataFrame:
    """Return the products in each buyer's slot ranges, excluding those the buyer already purchased."""
    slots = explode_range(
        ranges, F.col("first_slot"), F.col("last_slot"), "slot"
    ).select(_BUYER_KEY, "slot")
    candidates = lookup_join(
        materialize(slots), candidate_lists, "slot", "inner"
    ).select(_BUYER_KEY, "product_id", "score")
    return candidates.join(history_df, [_BUYER_KEY, "product_id"], "left_anti")


def _select_top_candidates(candidates: DataFrame, top_k: int) -> DataFrame:
    max_scores = candidates.groupBy(_BUYER_KEY, "product_id").agg(
        F.max("score").alias("score")
    )
    order_by = [F.desc("score"), "product_id"]
    return materialize(
        top_rows_per_group(
            max_scores, [_BUYER_KEY], order_by, top_k, "recommendation_rank"
        )
    )
