"""Classifiers trained on moderator actions to predict message deletions and viewer bans."""

from pyspark.ml.feature import HashingTF, SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.functions import text
from chatledger.functions.membership import has_badge
from chatledger.functions.times import DAY, SECOND, utc_timestamp
from chatledger.models.training import ModelResult, classify
from chatledger.operators.joins import lookup_join
from chatledger.operators.ranking import first_per_key
from chatledger.plans.moderation import VIEWER_VIDEO_KEYS, flag_banned, flag_deleted

# Tokenise a message into words and character trigrams, which also cover scripts without spaces. As a
# pipeline stage this is saved with the model, which can then score any table with a ``body`` column.
_TOKENIZE_SQL = r"""
    SELECT *, concat(regexp_extract_all(lower(body), r'\S+', 0),
                     regexp_extract_all(lower(body), r'(?s)(?=(.{3})).', 1)) AS tokens
    FROM __THIS__
"""


def score_toxicity(
    chats: DataFrame, deletions: DataFrame, holdout_start: str, output_dir: str
) -> ModelResult:
    """Predict the deletion probability of each chat from ``holdout_start`` onwards, using only its text."""
    unique_chats = first_per_key(
        chats.select("id", "timestamp", "body"), ["id"], ["timestamp", "body"]
    )
    is_held_out = F.col("timestamp") >= utc_timestamp(holdout_start)
    # Chat is repetitive, so drop the training ids and aggregate to one weighted example per text and label.
    examples = (
        flag_deleted(unique_chats, deletions)
        .groupBy(
            F.when(is_held_out, F.col("id")).alias("id"),
            "body",
            F.col("deleted_by_mod").alias("label"),
        )
        .agg(F.count("*").alias("weight"))
        .withColumn("heldOut", F.col("id").isNotNull())
    )
    stages = [
        SQLTransformer(statement=_TOKENIZE_SQL),
        HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=2**16, binary=True
        ),
    ]
    return classify(examples, stages, ["id"], output_dir, penalty=0.3)


def score_ban_risk(
    chats: DataFrame, bans: DataFrame, holdout_start: str, output_dir: str
) -> ModelResult:
    """Predict the ban probability of each visit (viewer-stream pair) from ``holdout_start`` onwards.

    Features come from the visit's own chats and from the time since the account was first seen.
    """
    body = F.col("body")
    first_ms = F.unix_millis("firstChat")
    last_ms = F.unix_millis("lastChat")
    is_privileged = F.col("isModerator") | F.col("isOwner") | F.col("isVerified")
    chat_features = {
        "linkShare": _fraction_where(body.contains("://")),
        "emojiShare": _fraction_where(body.contains(text.EMOJI_PLACEHOLDER)),
        "memberShare": _fraction_where(has_badge(F.col("membership"))),
        "privilegedShare": _fraction_where(is_privileged),
        "meanLength": F.log1p(F.avg(F.length(body))),
        "longest": F.log1p(F.max(F.length(body))),
        "repeats": F.log1p(
            F.count("*") - F.count_distinct(F.xxhash64(text.normalize_body(body)))
        ),
    }
    visits = chats.groupBy(*VIEWER_VIDEO_KEYS).agg(
        F.count("*").alias("chats"),
        F.min("timestamp").alias("firstChat"),
        F.max("timestamp").alias("lastChat"),
        *[feature.alias(name) for name, feature in chat_features.items()],
    )
    first_seen = chats.groupBy("authorChannelId").agg(
        F.min(F.unix_millis("timestamp")).alias("debut")
    )
    context_features = {
        "volume": F.log("chats"),
        "duration": F.log1p((last_ms - first_ms) / SECOND),
        "accountAge": F.log1p((first_ms - F.col("debut")) / DAY),
        "newAccount": (first_ms == F.col("debut")).cast("double"),
    }
    examples = (
        flag_banned(lookup_join(visits, first_seen, ["authorChannelId"]), bans)
        .withColumns(
            {
                **context_features,
                "heldOut": F.col("firstChat") >= utc_timestamp(holdout_start),
            }
        )
        .withColumnRenamed("banned", "label")
    )
    assembler = VectorAssembler(
        inputCols=[*chat_features, *context_features], outputCol="features"
    )
    return classify(
        examples, [assembler], [*VIEWER_VIDEO_KEYS, "chats"], output_dir, penalty=0.001
    )


def _fraction_where(condition: Column) -> Column:
    return F.count_if(condition) / F.count("*")
