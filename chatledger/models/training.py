"""Shared helpers to fit, save, load, score and evaluate supervised models.

Examples have a boolean ``heldOut`` column. Held-out rows are excluded from training.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.sources import files
from chatledger.sources.reports import report_metrics
from chatledger.workspace import materialize


class ModelResult(NamedTuple):
    """A model's output rows and evaluation metrics."""

    rows: DataFrame
    metrics: dict[str, float | None]


def load_model(run_dir: str) -> PipelineModel:
    """Load the model saved in a training run's directory."""
    return PipelineModel.load(files.join(run_dir, "model"))


def predict_held_out(
    examples: DataFrame,
    stages: Sequence,
    run_dir: str,
    score: Column,
    default_score: float,
) -> DataFrame:
    """Fit and save a pipeline, then reload it to add a ``score`` to the held-out examples.

    A saved model is never overwritten, so each training run needs its own directory. If the
    training set is empty, no model is saved and every score is ``default_score``.
    """
    train_df = examples.filter(~F.col("heldOut"))
    held_out_df = examples.filter("heldOut")
    if train_df.isEmpty():
        return held_out_df.withColumn("score", F.lit(default_score))
    Pipeline(stages=list(stages)).fit(train_df).save(files.join(run_dir, "model"))
    return load_model(run_dir).transform(held_out_df).withColumn("score", score)


def classify(
    examples: DataFrame,
    feature_stages: Sequence[Transformer],
    output_cols: Sequence[str],
    run_dir: str,
    penalty: float,
) -> ModelResult:
    """Fit a logistic regression using ``label`` and optional ``weight``, and score the held-out examples."""
    classifier = LogisticRegression(
        family="binomial",
        labelCol="target",
        weightCol="weight",
        regParam=penalty,
        maxIter=25,
        tol=1e-4,
    )
    weight = F.col("weight") if "weight" in examples.columns else F.lit(1)
    prepared = materialize(
        examples.withColumns(
            {"target": F.col("label").cast("double"), "weight": weight}
        )
    )
    predictions = predict_held_out(
        prepared,
        [*feature_stages, classifier],
        run_dir,
        vector_to_array("probability")[1],
        0.5,
    )
    scored = materialize(predictions.select(*output_cols, "label", "score"))
    metrics = {"areaUnderROC": area_under_roc(scored)}
    report_metrics(examples.sparkSession, metrics, run_dir)
    return ModelResult(scored, metrics)


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the area under the ROC curve, or None unless ``label`` contains both classes."""
    labelled = scored.select(F.col("label").cast("double"), "score").dropna()
    if labelled.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        labelled
    )
