"""Model tests: holdout accuracy, data leakage, and small or degenerate inputs."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.defaults import FORECAST_START, SCORING_START
from tallyhouse.definitions import definition
from tallyhouse.marts.buyers import buyer_profiles
from tallyhouse.models import (
    categories,
    delivery,
    demand,
    queries,
    recommendations,
    reviews,
    segments,
)
from tallyhouse.models.training import load_model
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, REVIEWS, SELLERS
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.stored_table import StoredTable
from tests.comparison import (
    assert_matches_reference_sql,
    run_sql,
    collect_sorted_tuples,
)
from tests.tables import batch

PAST = datetime(2025, 8, 31, 23, 59, 59)
LATER = datetime(2025, 9, 1)


@pytest.fixture(scope="module")
def staging(spark, data_root) -> Staging:
    return Staging(spark, str(data_root / "sf0.1"))


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_roc(df, label_col: str, probability_col: str) -> float:
    labelled = to_pandas(df.dropna(subset=label_col))
    positives = labelled[label_col].sum()
    rank_sum = labelled[probability_col].rank()[labelled[label_col]].sum()
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(labelled) - positives)
    )


def features_of(staging: Staging, orders=None):
    current_orders, items = staging.orders_with(ORDER_ITEMS)
    dimensions = map(staging.newest, (CUSTOMERS, SELLERS, PRODUCTS))
    return delivery.build_order_features(
        current_orders if orders is None else orders, items, *dimensions
    )


def test_delivery_time_model_beats_median_baseline(staging, folder):
    scored = delivery.predict_delivery_hours(
        features_of(staging), SCORING_START, folder
    )
    predictions = to_pandas(scored.rows)
    assert np.isfinite(predictions.predicted_hours).all()
    mae = (predictions.actual_hours - predictions.predicted_hours).abs().mean()
    assert mae == pytest.approx(scored.metrics["mean_absolute_error"])
    assert mae < 0.7 * scored.metrics["baseline_error"]
    assert folder.read_note("metrics.json") == scored.metrics
    assert load_model(folder).stages


def test_late_orders_get_higher_risk_scores(staging, folder):
    scored = delivery.predict_late_risk(features_of(staging), SCORING_START, folder)
    auc = area_under_roc(scored.rows, "is_late", "late_probability")
    assert auc > 0.8
    assert scored.metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_post_purchase_columns_do_not_leak_into_predictions(spark, sample_dir, folder):
    sample = Staging(spark, sample_dir)
    outcome_cols = [
        "order_status",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    ]
    is_training = F.col("order_purchase_ts").cast("date") < SCORING_START
    masked_orders = sample.newest(ORDERS).withColumns(
        {name: F.when(is_training, F.col(name)) for name in outcome_cols}
    )

    def predict(orders) -> dict[str, float]:
        scored = delivery.predict_delivery_hours(
            features_of(sample, orders), SCORING_START, folder.unique_child("run")
        )
        return {row.order_id: row.predicted_hours for row in scored.rows.collect()}

    assert predict(sample.newest(ORDERS)) == pytest.approx(predict(masked_orders))


def test_review_model_detects_negative_reviews(staging, folder):
    scored = reviews.predict_dissatisfaction(
        staging.newest(REVIEWS), SCORING_START, folder
    )
    assert area_under_roc(scored.rows, "is_negative", "negative_probability") > 0.9


# The review texts in the following tests are synthetic.
REVIEW_COLUMNS = "review_id review_score review_comment_message review_creation_date"


def test_review_model_ignores_case_and_does_not_truncate_text(spark, folder):
    train_rows = [
        ("a", 1, "awful thing", PAST),
        ("b", 5, "lovely thing", PAST),
        ("c", 9, "lovely awful", PAST),
    ]
    texts = {
        "lower": "awful",
        "upper": "AWFUL",
        "long": "filler " * 20_000 + "awful",
        "new": "zzz",
        "marks": "?!",
    }
    test_rows = [(name, None, text, LATER) for name, text in texts.items()] + [
        ("blank", 1, "", LATER)
    ]
    scored = reviews.predict_dissatisfaction(
        batch(spark, REVIEWS, REVIEW_COLUMNS, *train_rows, *test_rows),
        SCORING_START,
        folder,
    )
    assert {
        row.review_id: row.negative_probability for row in scored.rows.collect()
    } == pytest.approx(
        {"lower": 2 / 3, "upper": 2 / 3, "long": 2 / 3, "new": 0.5, "marks": 0.5}
    )


def test_review_model_keeps_rare_words_in_large_vocabulary(spark, folder):
    filler_texts = [" ".join(f"w{i}x{j}" for j in range(2700)) for i in range(100)]
    filler_rows = [
        (f"{i}-{score}", score, text, PAST)
        for i, text in enumerate(filler_texts)
        for score in (1, 5)
    ]
    rare_rows = [
        ("a", 1, "awful", PAST),
        ("b", 5, "lovely", PAST),
        ("c", 1, "awful", LATER),
    ]
    scored = reviews.predict_dissatisfaction(
        batch(spark, REVIEWS, REVIEW_COLUMNS, *filler_rows, *rare_rows),
        SCORING_START,
        folder,
    )
    assert scored.rows.first().negative_probability == pytest.approx(2 / 3)


def test_every_non_empty_complaint_is_assigned_a_topic(spark, folder):
    complaints = [(str(i), 1, f"word{i % 6000}", PAST) for i in range(12_000)]
    edge_cases = [
        ("once", 1, "unheard", PAST),
        ("common", 2, "fine", PAST),
        ("praise", 5, "fine", PAST),
    ]
    result = reviews.complaint_topics(
        batch(spark, REVIEWS, REVIEW_COLUMNS, *complaints, *edge_cases), folder
    )
    assert result.rows.dropna(subset=["topic", "topic_words"]).count() == 12_002


def test_single_class_training_data_yields_null_predictions(spark, folder):
    df = batch(
        spark,
        REVIEWS,
        REVIEW_COLUMNS,
        ("a", 5, "lovely", PAST),
        ("b", 1, "awful", LATER),
    )
    assert collect_sorted_tuples(
        reviews.predict_dissatisfaction(df, SCORING_START, folder).rows
    ) == [("b", None, True, None)]


def test_topic_model_separates_synthetic_complaint_topics(spark, folder):
    texts = {
        1: "the parcel late slow courier waiting",
        2: "the screen broken cracked scratched dented",
        5: "the best",
    }
    rows = [
        (f"{score}-{i}", score, text, PAST)
        for score, text in texts.items()
        for i in range(30)
    ]
    result = reviews.complaint_topics(
        batch(spark, REVIEWS, REVIEW_COLUMNS, *rows, ("vague", 1, "the", PAST)),
        folder,
        topics=2,
    )
    top_words = defaultdict(set)
    for row in result.rows.collect():
        top_words[row.review_id.partition("-")[0]].add(
            frozenset(row.topic_words.split()[:5])
        )
    assert top_words.pop("vague") < top_words["1"] | top_words["2"]
    assert top_words == {
        str(score): {frozenset(texts[score].split()[1:])} for score in (1, 2)
    }


def test_category_model_beats_majority_class_baseline(staging, folder):
    scored = categories.suggest_categories(staging.newest(PRODUCTS), folder)
    held_out = to_pandas(scored.rows.where("held_out"))
    accuracy = (held_out.product_category_name == held_out.predicted_category).mean()
    assert accuracy == pytest.approx(scored.metrics["accuracy"])
    assert accuracy > 4 * scored.metrics["baseline_accuracy"]


def test_products_with_all_null_features_get_a_training_category(spark, folder):
    category_by_product = {"p9": "toys", "p0": "books", "p1": "", "p5": None}
    products = batch(
        spark,
        PRODUCTS,
        "product_id product_category_name",
        *category_by_product.items(),
    )
    assert collect_sorted_tuples(
        categories.suggest_categories(products, folder).rows
    ) == [
        ("p0", "books", True, "toys"),
        ("p1", "", False, "toys"),
        ("p5", None, False, "toys"),
    ]


def test_segments_are_compact_and_centroids_are_saved(staging, folder):
    profiles = buyer_profiles(
        *staging.orders_with(ORDER_ITEMS), staging.newest(CUSTOMERS)
    )
    segmented = segments.segment_buyers(profiles, folder).rows
    assert_matches_reference_sql(
        segmented.drop("segment"), staging.folder.path, "buyer_profiles"
    )

    buyers = to_pandas(segmented)
    features = np.log1p(
        buyers[["recency_days", "orders_cnt", "revenue"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(buyers.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == buyers.segment).mean() > 0.97
    assert (
        distances[np.arange(len(buyers)), buyers.segment].sum()
        < 0.4 * (features**2).to_numpy().sum()
    )
    assert (
        StoredTable(folder / "segment_centres", segments.SEGMENT_CENTRES).read().count()
        == 15
    )


def test_identical_buyers_share_one_segment(spark, folder):
    profiles = create_local_dataframe(
        spark,
        [(3, 1, 5), (3, 1, 5)],
        "recency_days int, orders_cnt bigint, revenue decimal(22,2)",
    )
    assert [
        row.segment for row in segments.segment_buyers(profiles, folder).rows.collect()
    ] == [0, 0]


def test_forecast_beats_weekly_mean_baseline(staging, folder):
    scored = demand.forecast_demand(
        *staging.orders_with(ORDER_ITEMS),
        staging.newest(PRODUCTS),
        FORECAST_START,
        folder,
    )
    weekly_sales_sql = f"""
        SELECT product_category_name, date_trunc('week', order_purchase_ts)::DATE AS week_start, count(*)
        FROM ({definition("current_items")})
        JOIN ({definition("current_orders")}) USING (order_id)
        JOIN ({definition("newest_products")}) USING (product_id)
        WHERE product_category_name IS NOT NULL AND week_start - DATE '{FORECAST_START}' BETWEEN 0 AND 21
        GROUP BY ALL"""
    actual = scored.rows.where("actual_units > 0").drop("forecast_units")
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(
        run_sql(staging.folder.path, weekly_sales_sql)
    )
    assert scored.metrics["absolute_error"] < 0.6 * scored.metrics["baseline_error"]


def test_forecast_extrapolates_linear_trend_and_ignores_future_sales(spark, folder):
    first_monday = datetime(2025, 8, 18)
    timestamps = [
        first_monday + timedelta(weeks=week)
        for week in range(10)
        for _ in range(week + 1)
    ]
    timestamps += [datetime(2025, 10, 27)] * 99
    orders = batch(
        spark,
        ORDERS,
        "order_id order_purchase_ts",
        *[(str(i), ts) for i, ts in enumerate(timestamps)],
    )
    items = orders.selectExpr("order_id", "1 AS order_item_id", "'p' AS product_id")
    products = batch(spark, PRODUCTS, "product_id product_category_name", ("p", "toys"))
    forecast = demand.forecast_demand(
        orders, items, products, date(2025, 10, 27), folder, weeks=2
    )
    assert collect_sorted_tuples(forecast.rows) == [
        ("toys", date(2025, 10, 27), 99, pytest.approx(11)),
        ("toys", date(2025, 11, 3), 0, pytest.approx(12)),
    ]


def test_recommendations_beat_popularity_baseline(staging, folder):
    purchases = recommendations.get_purchases(
        *staging.orders_with(ORDER_ITEMS), staging.newest(CUSTOMERS)
    )
    scored = recommendations.recommend(purchases, SCORING_START, folder)

    history = to_pandas(purchases)
    train = history[history.order_purchase_ts < LATER]
    test = history[history.order_purchase_ts >= LATER]
    purchased, relevant, recommended = (
        pdf.groupby("customer_unique_id").product_id.agg(set).to_dict()
        for pdf in (train, test, to_pandas(scored.rows))
    )
    buyer_counts = train.groupby("product_id").customer_unique_id.nunique().to_dict()
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        buyer: [p for p in popular[: len(seen) + 5] if p not in seen][:5]
        for buyer, seen in purchased.items()
    }

    def count_hits(predictions) -> int:
        return sum(
            not relevant.get(buyer, set()).isdisjoint(products)
            for buyer, products in predictions.items()
        )

    assert {
        buyer: len(products - purchased[buyer])
        for buyer, products in recommended.items()
    } == dict.fromkeys(purchased, 5)
    assert scored.metrics == {
        "hits": count_hits(recommended),
        "baseline_hits": count_hits(baseline),
    }
    assert count_hits(recommended) > 1.3 * count_hits(baseline)


def test_recommends_remaining_products_when_most_are_already_purchased(
    sharded_spark, folder
):
    products_by_buyer = {"all": range(30), "most": range(28), "one": [0]}
    rows = [
        (buyer, f"p{i:02}", PAST)
        for buyer, product_ids in products_by_buyer.items()
        for i in product_ids
    ]
    ddl = (
        "customer_unique_id string, product_id string, order_purchase_ts timestamp_ntz"
    )
    purchases = create_local_dataframe(
        sharded_spark, [*rows, ("new", "p99", LATER)], ddl
    )
    actual = collect_sorted_tuples(
        recommendations.recommend(purchases, SCORING_START, folder).rows
    )
    assert actual == [
        ("most", 1, "p28"),
        ("most", 2, "p29"),
        *[("one", i, f"p{i:02}") for i in range(1, 6)],
    ]


def test_candidates_per_purchase_are_bounded_for_long_histories(
    spark, folder, stored_sizes
):
    row_counts = stored_sizes(recommendations)
    purchases = spark.range(20_000).select(
        F.expr("string(id div 200) AS customer_unique_id"),
        F.expr("string(pmod(xxhash64(id), 800)) AS product_id"),
        F.expr(
            "timestamp_ntz'2025-01-01 00:00:00' + make_dt_interval(0, 0, 0, id) AS order_purchase_ts"
        ),
    )
    assert (
        recommendations.recommend(purchases, SCORING_START, folder).rows.count() == 500
    )
    assert max(row_counts) <= 5 * 20_000


@pytest.mark.parametrize(
    ("query", "requirement"),
    [
        (queries.delivery_time_model, "predicted_hours BETWEEN 0 AND 1e6"),
        (queries.late_delivery_risk, "late_probability BETWEEN 0 AND 1"),
        (queries.review_text_model, "negative_probability BETWEEN 0 AND 1"),
        (
            queries.review_complaint_topics,
            "review_score IN (1, 2) AND isnull(topic) = isnull(topic_words)",
        ),
        (queries.product_category_fill, "predicted_category <> ''"),
        (queries.buyer_segments, "segment BETWEEN 0 AND 4"),
        (queries.category_demand_forecast, "forecast_units BETWEEN 0 AND 1e6"),
        (queries.product_recommendations, "recommendation_rank BETWEEN 1 AND 5"),
    ],
)
def test_models_handle_edge_case_data(spark, awkward_dir, query, requirement):
    assert set(
        collect_sorted_tuples(query(spark, awkward_dir).selectExpr(requirement))
    ) == {(True,)}
