"""Transformations from the private Complete tables to the public Standard tables."""

import hashlib
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger import schemas
from chatledger.functions import times
from chatledger.functions.membership import NON_MEMBER, UNKNOWN, is_member
from chatledger.functions.privacy import pseudonymize_id, secret
from chatledger.functions.text import body_length
from chatledger.operators.joins import union_by_name
from chatledger.schemas import Schema

TIME_UNITS = {
    "millisecond": 1,
    "second": times.SECOND,
    "minute": times.MINUTE,
    "hour": times.HOUR,
    "day": times.DAY,
}


@dataclass(frozen=True)
class PrivacyConfig:
    """Privacy settings for the public tables.

    ``salt`` is used to hash every pseudonym. Anyone who knows it can test guessed ids, so it has no
    default and is excluded from the repr. With ``linkable``, chats and deletions both include the hashed
    chat id; otherwise chats have no id. Timestamps are truncated to ``time_unit``.
    """

    salt: str = field(repr=False)
    linkable: bool = False
    time_unit: str = "millisecond"

    def __post_init__(self) -> None:
        if not self.salt:
            raise ValueError("Pseudonyms need a salt that is not empty.")
        if self.time_unit not in TIME_UNITS:
            raise ValueError(f"The time unit must be one of {', '.join(TIME_UNITS)}.")

    @cached_property
    def fingerprint(self) -> str:
        """A slow one-way digest for checking whether two runs use the same privacy settings."""
        return hashlib.pbkdf2_hmac(
            "sha256", self.salt.encode(), repr(self).encode(), 100_000
        ).hex()


def standard_chats(chats: DataFrame, privacy: PrivacyConfig) -> DataFrame:
    """Pseudonymize chats, dropping text, names and roles and reducing the membership level to a flag."""
    schema = schemas.LINKABLE_CHATS if privacy.linkable else schemas.STANDARD_CHATS
    member_flag = is_member(F.col("membership"))
    return _pseudonymize_rows(
        chats, schema, privacy, isMember=member_flag, bodyLength=body_length("body")
    )


def standard_superchats(superchats: DataFrame, privacy: PrivacyConfig) -> DataFrame:
    """Pseudonymize payments, dropping text, names, ids and colour."""
    length = body_length("body").cast("bigint")
    return _pseudonymize_rows(
        superchats, schemas.STANDARD_SUPERCHATS, privacy, bodylength=length
    )


def standard_bans(bans: DataFrame, privacy: PrivacyConfig) -> DataFrame:
    """Pseudonymize bans with the same pseudonyms as chats, so the two tables can still be joined."""
    return _pseudonymize_rows(bans, schemas.BANS, privacy)


def standard_deletions(deletions: DataFrame, privacy: PrivacyConfig) -> DataFrame:
    """Apply the privacy settings to deletions, which contain no viewer ids."""
    return _pseudonymize_rows(deletions, schemas.DELETIONS, privacy)


STANDARD_TRANSFORMS = {
    "chats": standard_chats,
    "superchats": standard_superchats,
    "ban_events": standard_bans,
    "deletion_events": standard_deletions,
}


def with_membership(public_chats: DataFrame) -> DataFrame:
    """Add a coarse ``membership`` column so public chats work in any analysis that needs no text."""
    member_flag = F.col("isMember")
    membership = (
        F.when(member_flag, "member").when(~member_flag, NON_MEMBER).otherwise(UNKNOWN)
    )
    return public_chats.withColumn("membership", membership)


def reidentification_risk(chats: DataFrame) -> DataFrame:
    """Count the chats whose author could be re-identified, per month and ``timeUnit``.

    Anyone watching a stream sees the time and length of each chat. If only one viewer has public chats
    with that video, time and length, these quasi-identifiers reveal their pseudonym and all their activity.
    The time units nest, so chats are grouped once and each coarser unit is rolled up from the previous one.
    """
    # Hash the ids to avoid the sort-based aggregation that strings would require.
    author_hash = F.xxhash64("authorChannelId")
    rollups = []
    buckets = chats.withColumns(
        {
            "length": body_length("body"),
            "chats": F.lit(1),
            "low": author_hash,
            "high": author_hash,
        }
    )
    for unit, unit_ms in TIME_UNITS.items():
        buckets = buckets.groupBy(
            "period",
            "videoId",
            "length",
            times.truncate_timestamp("timestamp", unit_ms).alias("timestamp"),
        ).agg(
            F.sum("chats").alias("chats"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        rollups.append(buckets.withColumn("timeUnit", F.lit(unit)))
    return (
        union_by_name(rollups)
        .withColumn("exposed", F.when(F.col("low") == F.col("high"), F.col("low")))
        .groupBy("period", "timeUnit")
        .agg(
            F.sum("chats").alias("chats"),
            F.sum(
                F.when(F.col("exposed").isNotNull(), F.col("chats")).otherwise(0)
            ).alias("exposedChats"),
            F.count_distinct("exposed").alias("exposedViewers"),
        )
    )


def _pseudonymize_rows(
    df: DataFrame, schema: Schema, privacy: PrivacyConfig, **derived_columns: Column
) -> DataFrame:
    salt = secret(df.sparkSession, privacy.salt)
    id_columns = ["authorChannelId", "id"] if privacy.linkable else ["authorChannelId"]
    column_exprs = {
        "timestamp": times.truncate_timestamp(
            "timestamp", TIME_UNITS[privacy.time_unit]
        ),
        **{name: pseudonymize_id(name, salt) for name in id_columns if name in schema},
        **derived_columns,
    }
    return df.withColumns(column_exprs).select(*schema)
