"""Shared helpers to fit and save models, score with the saved model, and report metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.filesystem import Folder

log = logging.getLogger(__name__)

Stages = Sequence[Estimator | Transformer]
# Takes the labelled training rows and returns the scoring set with predictions.
Learner = Callable[[DataFrame], DataFrame]


class ScoringResult(NamedTuple):
    """A model's predictions and evaluation metrics. A metric is None if it cannot be computed from the data."""

    rows: DataFrame
    metrics: Mapping[str, float | None]


def fit_and_save(stages: Stages, train_df: DataFrame, folder: Folder) -> PipelineModel:
    """Fit a pipeline, save it and return the reloaded model. ``folder`` must not already contain a model."""
    Pipeline(stages=list(stages)).fit(train_df).save((folder / "model").path)
    return load_model(folder)


def load_model(folder: Folder) -> PipelineModel:
    """Load the model saved in ``folder``."""
    return PipelineModel.load((folder / "model").path)


def report_metrics(
    predictions: DataFrame, metrics: Mapping[str, float | None], folder: Folder
) -> ScoringResult:
    """Log the metrics and keep them in ``folder`` as ``metrics.json``."""
    log.info("%s: %s", folder.path, dict(metrics))
    folder.write_note("metrics.json", dict(metrics))
    return ScoringResult(predictions, metrics)


def classify(
    stages: Stages,
    train_df: DataFrame,
    scoring_df: DataFrame,
    label_col: str,
    probability_col: str,
    folder: Folder,
) -> ScoringResult:
    """Run ``classify_with`` using an MLlib pipeline and save the fitted model in ``folder``."""

    def fit_and_score(labelled_df: DataFrame) -> DataFrame:
        model = fit_and_save(
            stages,
            labelled_df.withColumn("label", F.col(label_col).cast("double")),
            folder,
        )
        return model.transform(scoring_df).select(
            *scoring_df.columns,
            vector_to_array("probability")[1].alias(probability_col),
        )

    return classify_with(
        fit_and_score, train_df, scoring_df, label_col, probability_col, folder
    )


def classify_with(
    fit_and_score: Learner,
    train_df: DataFrame,
    scoring_df: DataFrame,
    label_col: str,
    probability_col: str,
    folder: Folder,
) -> ScoringResult:
    """Train on the boolean ``label_col`` of ``train_df`` and add its probability to ``scoring_df`` as ``probability_col``.

    The probability is null unless ``train_df`` contains both classes. The metric is the area under the ROC
    curve over the labelled rows of ``scoring_df``.
    """
    if not _has_both_classes(train_df, label_col):
        return report_metrics(
            scoring_df.withColumn(probability_col, F.lit(None).cast("double")),
            {"area_under_roc": None},
            folder,
        )
    scored_df = fit_and_score(train_df.dropna(subset=label_col))
    auc = None
    if _has_both_classes(scoring_df, label_col):
        eval_df = scored_df.dropna(subset=label_col).select(
            probability_col, F.col(label_col).cast("double").alias("label")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol=probability_col).evaluate(
            eval_df
        )
    return report_metrics(scored_df, {"area_under_roc": auc}, folder)


def _has_both_classes(df: DataFrame, label_col: str) -> bool:
    return bool(df.agg(F.min(label_col) != F.max(label_col)).first()[0])
