"""Stream revenue prediction from chat activity."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.functions.membership import has_badge
from chatledger.functions.times import MINUTE, utc_timestamp
from chatledger.models.training import ModelResult, predict_held_out
from chatledger.sources.reports import report_metrics
from chatledger.workspace import materialize

# Payment collection began on this date; earlier streams would appear to have zero revenue.
PAYMENTS_FROM = "2021-03-16 00:00:00"


def predict_video_revenue(
    chats: DataFrame,
    payments: DataFrame,
    holdout_start: str,
    output_dir: str,
    payments_from: str = PAYMENTS_FROM,
) -> ModelResult:
    """Return the actual and predicted revenue in yen of each stream that starts at or after ``holdout_start``.

    Revenue spans orders of magnitude, so the model is a ridge regression on ln(1 + yen). Its mean
    squared error is reported against a baseline that always predicts the training mean.
    """
    viewers = chats.groupBy("videoId", "authorChannelId").agg(
        F.count("*").alias("chats"),
        F.max(has_badge(F.col("membership"))).alias("member"),
        F.min("timestamp").alias("start"),
        F.max("timestamp").alias("end"),
    )
    features = {
        "volume": F.sum("chats"),
        "chatters": F.count("*"),
        "members": F.count_if("member"),
        "regulars": F.count_if(F.col("chats") > 1),
        "minutes": (F.unix_millis(F.max("end")) - F.unix_millis(F.min("start")))
        / MINUTE,
    }
    videos = (
        viewers.groupBy("videoId")
        .agg(
            F.min("start").alias("start"),
            *[F.log1p(feature).alias(name) for name, feature in features.items()]
        )
        .filter(F.col("start") >= utc_timestamp(payments_from))
    )
    positive_payments = payments.filter(F.col("amountJPY") > 0)
    revenue = positive_payments.groupBy("videoId").agg(
        F.sum("amountJPY").alias("totalSC")
    )
    examples = materialize(
        videos.join(revenue, "videoId", "left")
        .fillna({"totalSC": 0})
        .withColumns(
            {
                "target": F.log1p("totalSC"),
                "heldOut": F.col("start") >= utc_timestamp(holdout_start),
            }
        )
    )
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LinearRegression(labelCol="target", regParam=0.05),
    ]
    target = F.col("target")
    prediction = F.col("score")
    predicted = predict_held_out(
        examples, stages, output_dir, F.greatest("prediction", F.lit(0.0)), 0.0
    )
    train_mean = examples.filter(~F.col("heldOut")).agg(F.avg(target)).first()[0] or 0.0
    errors = predicted.agg(
        F.avg((prediction - target) ** 2).alias("meanSquaredError"),
        F.avg((target - train_mean) ** 2).alias("baselineMeanSquaredError"),
    )
    metrics = errors.first().asDict()
    report_metrics(chats.sparkSession, metrics, output_dir)
    return ModelResult(
        predicted.select(
            "videoId", "totalSC", F.expm1(prediction).alias("predictedSC")
        ),
        metrics,
    )
