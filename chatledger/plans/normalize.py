"""Validate raw events and normalize them to the Complete edition's schemas.

All transformations are row-wise, so they work in both batch and streaming jobs. Duplicates are
preserved because the Complete edition records the data as collected.
"""

import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger import schemas
from chatledger.functions import money, text
from chatledger.functions.membership import NON_MEMBER, UNKNOWN
from chatledger.functions.times import (
    utc_timestamp,
    to_period,
    to_period_or_undated,
    object_id_to_timestamp,
    truncate_timestamp,
)
from chatledger.schemas import Schema
from chatledger.sources.documents import PRESENT_KEYS, parse_documents

# Maps each rejection reason to the predicate a valid row must satisfy; the first failure is reported.
Checks = Mapping[str, Column]


@dataclass(frozen=True)
class Coverage:
    """Collection start times and outages, in UTC. Outages are half-open intervals: [start, end)."""

    chats_from: str = "2021-01-15 05:15:33.293"
    superchats_from: str = "2021-03-01 00:00:00"
    membership_outages: tuple[tuple[str, str], ...] = (
        ("1970-01-01 00:00:00", "2021-03-13 21:23:14"),
        ("2022-01-20 23:47:21.029", "2022-01-22 06:07:07.305"),
    )


COVERAGE = Coverage()


@dataclass(frozen=True)
class ValidationResult:
    """Accepted rows in the target schema, and rejected rows in their raw form with a ``reason``.

    ``classified`` returns both in one DataFrame, for jobs that should scan their input only once. It has
    the target columns plus a ``_rejected`` struct that is null for accepted rows.
    """

    accepted: DataFrame
    rejected: DataFrame
    classified: Callable[[], DataFrame] | None = None

    def __iter__(self) -> Iterator[DataFrame]:
        return iter((self.accepted, self.rejected))


def normalize_chats(
    raw: DataFrame, coverage: Coverage = COVERAGE, keep: Sequence[str] = ()
) -> ValidationResult:
    """Scrub custom emoji and mask membership during outages. ``keep`` lists raw columns to pass through."""
    return _validate_chats(raw, _chat_checks(coverage), coverage, keep)


def normalize_chat_dump(
    dump: DataFrame, coverage: Coverage = COVERAGE
) -> ValidationResult:
    """Normalize chats from a JSON Lines dump, preserving ``lineId`` on accepted rows."""
    documents = parse_documents(dump, schemas.RAW_CHATS)
    checks = {
        "bad_timestamp": _all_not_null("timestamp") | ~F.col(PRESENT_KEYS)["timestamp"],
        **_chat_checks(coverage),
    }
    return _validate_chats(documents, checks, coverage, keep=["lineId"])


def normalize_superchats(
    raw: DataFrame, coverage: Coverage = COVERAGE
) -> ValidationResult:
    """Downcast the amount and tier. Messages are optional, and empty ones become null."""
    derived_cols = {
        "body": text.scrub_custom_emoji(text.empty_to_null(F.col("message"))),
        "amount": _purchase_amount(),
        "significance": F.col("significance").try_cast("tinyint"),
    }
    return _validate_rows(
        raw, _payment_checks(coverage), schemas.SUPERCHATS, derived_cols
    )


def normalize_legacy_superchats(
    legacy: DataFrame, coverage: Coverage = COVERAGE
) -> ValidationResult:
    """Convert legacy payments to the Complete edition's superchat schema, preserving ``_id``."""
    decoded = decode_legacy_fields()
    checks = {
        **_payment_checks(coverage),
        "invalid_runs": text.runs_are_valid("runs"),
        "unknown_tier": decoded["significance"].isNotNull(),
    }
    derived_cols = {
        **decoded,
        "body": text.empty_to_null(decoded["body"]),
        "amount": _purchase_amount(),
    }
    return _validate_rows(
        legacy, checks, schemas.SUPERCHATS, derived_cols, keep=["_id"]
    )


def decode_legacy_fields() -> dict[str, Column]:
    """Return expressions that decode the body, currency, color and significance of legacy payments."""
    significance = money.header_to_significance(F.col("headerBackgroundColor"))
    return {
        "body": text.flatten_runs("runs"),
        "currency": money.currency_code(F.col("currency")),
        "color": money.get_tier_field(significance, "color"),
        "significance": significance,
    }


def normalize_bans(raw: DataFrame) -> ValidationResult:
    """Rename ban fields; the raw ``channelId`` identifies the banned viewer. Null timestamps are allowed."""
    checks = {
        "missing_field": _all_not_null("channelId", "originVideoId", "originChannelId")
    }
    return _validate_rows(
        raw, checks, schemas.BANS, {"authorChannelId": F.col("channelId")}
    )


def normalize_deletions(raw: DataFrame) -> ValidationResult:
    """Rename deletion fields. Null timestamps are allowed."""
    checks = {
        "missing_field": _all_not_null("targetId", "originVideoId", "originChannelId")
    }
    return _validate_rows(raw, checks, schemas.DELETIONS, {"id": F.col("targetId")})


def extraction_period() -> Column:
    """Derive a raw row's extraction month from its event time, falling back to the ingestion time in ``_id``."""
    return to_period_or_undated(
        F.coalesce("timestamp", object_id_to_timestamp(F.col("_id")))
    )


class Collection(NamedTuple):
    """The source table, target table and normalization function for one event type."""

    raw_table: str
    table: str
    normalize: Callable[[DataFrame, Coverage], ValidationResult]

    def for_storing(self, raw: DataFrame, coverage: Coverage) -> ValidationResult:
        """Normalize rows for storage, keeping ``_id`` on chats so later merges can resolve duplicates."""
        return (
            normalize_chats(raw, coverage, ["_id"])
            if self.table == "chats"
            else self.normalize(raw, coverage)
        )


COLLECTIONS = {
    "chats": Collection("raw_chats", "chats", normalize_chats),
    "superchats": Collection("raw_superchats", "superchats", normalize_superchats),
    "bans": Collection("raw_bans", "ban_events", lambda raw, _: normalize_bans(raw)),
    "deletions": Collection(
        "raw_deletions", "deletion_events", lambda raw, _: normalize_deletions(raw)
    ),
}


def _validate_chats(
    raw: DataFrame, checks: Checks, coverage: Coverage, keep: Sequence[str]
) -> ValidationResult:
    timestamp = F.col("timestamp")
    raw_membership = F.col("membership")
    in_outage = F.lit(False)
    for start, end in coverage.membership_outages:
        in_outage |= (timestamp >= utc_timestamp(start)) & (
            timestamp < utc_timestamp(end)
        )
    # In schemaless input, only a missing key means "no badge". Typed tables represent this as null.
    is_schemaless = PRESENT_KEYS in raw.columns
    is_missing = (
        ~F.col(PRESENT_KEYS)["membership"] if is_schemaless else raw_membership.isNull()
    )
    derived_cols = {
        "body": text.scrub_custom_emoji(F.col("message")),
        "membership": F.when(in_outage, UNKNOWN)
        .when(is_missing, NON_MEMBER)
        .otherwise(raw_membership),
    }
    return _validate_rows(raw, checks, schemas.CHATS, derived_cols, keep)


def _chat_checks(coverage: Coverage) -> Checks:
    return {
        "missing_field": _has_required_fields(),
        "no_message": _all_not_null("message"),
        "before_coverage": F.col("timestamp") >= utc_timestamp(coverage.chats_from),
    }


def _payment_checks(coverage: Coverage) -> Checks:
    return {
        "missing_field": _has_required_fields()
        & _all_not_null("currency", "purchaseAmount"),
        "bad_amount": money.is_finite(_purchase_amount()),
        "before_coverage": F.col("timestamp")
        >= utc_timestamp(coverage.superchats_from),
    }


def _purchase_amount() -> Column:
    return F.col("purchaseAmount").cast("float")


def _has_required_fields() -> Column:
    return _all_not_null(
        "timestamp", "id", "authorChannelId", "originVideoId", "originChannelId"
    )


def _all_not_null(*columns: str) -> Column:
    return reduce(operator.and_, (F.col(column).isNotNull() for column in columns))


def _validate_rows(
    raw: DataFrame,
    checks: Checks,
    schema: Schema,
    derived_cols: Mapping[str, Column],
    keep: Sequence[str] = (),
) -> ValidationResult:
    if "wellFormed" in raw.columns:
        checks = {"malformed_json": F.col("wellFormed"), **checks}
    column_exprs = {
        "timestamp": truncate_timestamp("timestamp"),
        "videoId": F.col("originVideoId"),
        "channelId": F.col("originChannelId"),
        "period": to_period("timestamp"),
        **derived_cols,
    }
    output_cols = [
        column_exprs[name].alias(name) if name in column_exprs else name
        for name in schema
    ]
    # Filter on a plain conjunction rather than the reason column to allow predicate pushdown.
    accepted = raw.filter(reduce(operator.and_, checks.values())).select(
        *keep, *output_cols
    )
    reason = F.coalesce(
        *[F.when(~predicate, name) for name, predicate in checks.items()]
    )
    line = F.col("line") if "line" in raw.columns else F.lit(None).cast("string")
    annotated = raw.withColumns(
        {"reason": reason, "line": line, "period": extraction_period()}
    )
    is_rejected = F.col("reason").isNotNull()

    def classify_rows() -> DataFrame:
        return annotated.select(
            *keep, *output_cols, F.when(is_rejected, F.struct("*")).alias("_rejected")
        )

    return ValidationResult(accepted, annotated.filter(is_rejected), classify_rows)
