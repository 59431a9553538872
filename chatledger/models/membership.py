"""Membership imputation for outages during which the collector recorded no badges."""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatledger.functions.membership import is_membership_known, is_member
from chatledger.functions.times import to_month_index
from chatledger.models.training import ModelResult, classify
from chatledger.plans.moderation import VIEWER_CHANNEL_KEYS


def impute_membership(
    chats: DataFrame, validation_period: str, output_dir: str
) -> ModelResult:
    """Estimate the membership probability for each viewer, channel and month with a chat during an outage.

    The model predicts a month's badge from the viewer's activity and their badges in other months.
    The badges of ``validation_period`` are held out and returned as labelled 'check' rows.
    """
    membership = F.col("membership")
    recorded = F.col("recorded")
    is_validation = F.col("period") == validation_period
    monthly_activity = (
        chats.groupBy(*VIEWER_CHANNEL_KEYS, "period")
        .agg(
            F.count("*").alias("chats"),
            F.max(is_member(membership)).alias("recorded"),
            F.max(~is_membership_known(membership)).alias("outage"),
        )
        .withColumn("month", to_month_index("period"))
        .withColumn("sign", F.when(~is_validation, recorded.cast("double") * 2 - 1))
    )
    # Each window partition has only one row per month.
    history_window = Window.partitionBy(*VIEWER_CHANNEL_KEYS).orderBy("month")
    past = history_window.rowsBetween(Window.unboundedPreceding, -1)
    future = history_window.rowsBetween(1, Window.unboundedFollowing)
    observation = F.when(F.col("sign").isNotNull(), F.struct("month", "sign"))
    example_kinds = [
        F.when(F.col("outage"), "outage"),
        F.when(
            recorded.isNotNull(), F.when(is_validation, "check").otherwise("training")
        ),
    ]
    in_outage = F.col("kind") == "outage"
    # If an outage covers only part of a month, the rest of that month is the nearest observation.
    same_month = F.when(in_outage, observation)
    features = {
        **_badge_features("before", F.coalesce(same_month, "before")),
        **_badge_features("after", F.coalesce(same_month, "after")),
        "volume": F.log("chats"),
        "loyalty": F.log("activeMonths"),
    }
    examples = (
        monthly_activity.withColumns(
            {
                "before": F.max(observation).over(past),
                "after": F.min(observation).over(future),
            }
        )
        .withColumn(
            "activeMonths", F.count("*").over(Window.partitionBy(*VIEWER_CHANNEL_KEYS))
        )
        .withColumn("kind", F.explode(F.array_compact(F.array(*example_kinds))))
        .withColumns(
            {
                "label": F.when(~in_outage, recorded),
                "heldOut": F.col("kind") != "training",
            }
        )
        .withColumns(features)
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return classify(
        examples,
        [assembler],
        ["kind", *VIEWER_CHANNEL_KEYS, "period"],
        output_dir,
        penalty=0.001,
    )


def _badge_features(prefix: str, nearest: Column) -> dict[str, Column]:
    inverse_distance = 1 / F.greatest(
        F.abs(F.col("month") - nearest["month"]), F.lit(1)
    )
    return {
        f"{prefix}Member": F.coalesce((nearest["sign"] > 0).cast("double"), F.lit(0.0)),
        f"{prefix}NonMember": F.coalesce(
            (nearest["sign"] < 0).cast("double"), F.lit(0.0)
        ),
        f"{prefix}Weighted": F.coalesce(nearest["sign"] * inverse_distance, F.lit(0.0)),
    }
