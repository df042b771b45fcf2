"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.training import ScoringResult, report_metrics
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.schema import DOUBLE, INT, STRING, TableSpec
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.stored_table import StoredTable

# ``centre`` is a z-score; ``mean`` and ``deviation`` are the parameters used to standardise ln(1 + measure).
SEGMENT_CENTRES = TableSpec(
    "segment_centres",
    {
        "segment": INT,
        "measure": STRING,
        "centre": DOUBLE,
        "mean": DOUBLE,
        "deviation": DOUBLE,
    },
    ("segment", "measure"),
)

_FEATURES = ("recency_days", "orders_cnt", "revenue")
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def segment_buyers(
    profiles: DataFrame, folder: Folder, num_segments: int = 5
) -> ScoringResult:
    """Add a k-means ``segment`` to each buyer profile and save the cluster centres in ``folder``.

    Features are log-transformed and standardised so that high spenders do not dominate the clustering.
    The metric is the ratio of within-cluster variance to total variance.
    """
    profiles = checkpoint(profiles)
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in _FEATURES]
    buyers_cnt, *feature_stats = profiles.agg(
        F.count("*"), *[F.struct(F.avg(x), F.stddev_pop(x)) for x in log_features]
    ).first()
    variance_mask = [
        buyers_cnt > 0 and stddev > _CONSTANT_FEATURE_TOLERANCE
        for _, stddev in feature_stats
    ]
    table = StoredTable(folder / SEGMENT_CENTRES.name, SEGMENT_CENTRES).create()
    if not any(variance_mask):
        return report_metrics(
            profiles.withColumn("segment", F.lit(0)),
            {"unexplained_variance": None},
            folder,
        )

    scaled_features = [
        (x - mean) / stddev if has_variance else F.lit(0.0)
        for x, (mean, stddev), has_variance in zip(
            log_features, feature_stats, variance_mask, strict=True
        )
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=num_segments, predictionCol="segment", maxIter=50, tol=0.01, seed=1
    ).fit(features_df)
    centres = [
        (segment, feature, float(coordinate), *stats)
        for segment, centre in enumerate(model.clusterCenters())
        for feature, coordinate, stats in zip(
            _FEATURES, centre, feature_stats, strict=True
        )
    ]
    table.replace(
        create_local_dataframe(folder.spark, centres, SEGMENT_CENTRES.ddl).coalesce(1)
    )
    unexplained_variance = model.summary.trainingCost / (
        buyers_cnt * sum(variance_mask)
    )
    return report_metrics(
        model.transform(features_df).drop("features"),
        {"unexplained_variance": unexplained_variance},
        folder,
    )
