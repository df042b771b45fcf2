"""Product category prediction from size, weight and listing features."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    IndexToString,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.training import ScoringResult, fit_and_save, report_metrics
from tallyhouse.schema import PRODUCTS
from tallyhouse.sources.filesystem import Folder

_CATEGORY_COLUMN = "product_category_name"
_NUMERIC_FEATURES = [name for name in PRODUCTS.attributes if name != _CATEGORY_COLUMN]
# Labelled products whose ID ends in one of these are held out from training to measure accuracy.
_HOLDOUT_SUFFIXES = ("0", "1", "2")


def suggest_categories(products: DataFrame, folder: Folder) -> ScoringResult:
    """Predict a category for unlabelled and held-out products.

    The model is Gaussian naive Bayes on log-transformed features, fitted in one pass. The
    baseline always predicts the most frequent training category.
    """
    is_labelled = F.coalesce(F.col(_CATEGORY_COLUMN) != "", F.lit(False))
    flagged_df = products.withColumn(
        "held_out",
        is_labelled & F.substring("product_id", -1, 1).isin(*_HOLDOUT_SUFFIXES),
    )
    is_train = is_labelled & ~F.col("held_out")
    train_df = flagged_df.filter(is_train)
    scoring_df = flagged_df.filter(~is_train)

    log_exprs = [
        f"CASE WHEN {name} >= 0 THEN log1p({name}) END" for name in _NUMERIC_FEATURES
    ]
    train_cnt, *means = train_df.selectExpr(
        "count(*)", *[f"avg({expr})" for expr in log_exprs]
    ).first()
    majority_category = None
    if train_cnt:
        imputed_exprs = [
            f"coalesce({expr}, {mean or 0}D) AS x{i}"
            for i, (expr, mean) in enumerate(zip(log_exprs, means))
        ]
        indexer = StringIndexer(inputCol=_CATEGORY_COLUMN, outputCol="label").fit(
            train_df
        )
        stages = [
            SQLTransformer(
                statement=f"SELECT *, {', '.join(imputed_exprs)} FROM __THIS__"
            ),
            VectorAssembler(
                inputCols=[f"x{i}" for i in range(len(imputed_exprs))],
                outputCol="features",
            ),
            NaiveBayes(modelType="gaussian", probabilityCol=""),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_category",
                labels=indexer.labels,
            ),
        ]
        scored_df = fit_and_save(stages, indexer.transform(train_df), folder).transform(
            scoring_df
        )
        majority_category = indexer.labels[0]
    else:
        scored_df = scoring_df.withColumn(
            "predicted_category", F.lit(None).cast("string")
        )

    predictions = scored_df.select(
        "product_id", _CATEGORY_COLUMN, "held_out", "predicted_category"
    )
    metrics_df = predictions.filter("held_out").agg(
        F.avg(
            (F.col(_CATEGORY_COLUMN) == F.col("predicted_category")).cast("int")
        ).alias("accuracy"),
        F.avg((F.col(_CATEGORY_COLUMN) == F.lit(majority_category)).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    return report_metrics(predictions, metrics_df.first().asDict(), folder)
