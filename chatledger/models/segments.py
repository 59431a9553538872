"""Viewer segmentation by chat volume, channel count and spending."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.operators.joins import union_by_name
from chatledger.plans.audience import VIEWER
from chatledger.sources.reports import write_report
from chatledger.workspace import materialize

FEATURE_COLUMNS = ["chats", "channels", "totalSC"]


def segment_viewers(
    chats: DataFrame,
    payments: DataFrame,
    output_dir: str,
    num_segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Assign a ``segment`` to every viewer who has chatted or paid, using k-means on standardised log features.

    Each segment's size and centroid, in ln(1 + value), are written to ``segments.csv`` in ``output_dir``.
    """
    spending = payments.select(
        VIEWER, F.greatest("amountJPY", F.lit(0)).alias("totalSC")
    )
    viewers = materialize(
        union_by_name([chats.groupBy(VIEWER, "channelId").count(), spending])
        .groupBy(VIEWER)
        .agg(F.sum("count"), F.count("channelId"), F.sum("totalSC"))
        .toDF(VIEWER, *FEATURE_COLUMNS)
        .fillna(0)
    )
    log_cols = {f"{name}Log": F.log1p(name) for name in FEATURE_COLUMNS}
    features = viewers.withColumns(log_cols)
    stages = [
        VectorAssembler(inputCols=list(log_cols), outputCol="logs"),
        StandardScaler(inputCol="logs", outputCol="features", withMean=True),
        KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment"
        ),
    ]
    if viewers.select(*FEATURE_COLUMNS).distinct().count() < 2:
        clustered = features.withColumn("segment", F.lit(0))
    else:
        clustered = Pipeline(stages=stages).fit(features).transform(features)
    centroids = clustered.groupBy("segment").agg(
        F.count("*").alias("viewers"), *[F.avg(c).alias(c) for c in log_cols]
    )
    write_report(centroids, output_dir, "segments")
    return clustered.select(*viewers.columns, "segment")
