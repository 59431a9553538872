"""Build the channel index from a listing or crawl, and diff index snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger import schemas
from chatledger.functions.documents import has_type, parse_json_strict
from chatledger.functions.text import empty_to_null
from chatledger.operators.ranking import first_per_key
from chatledger.plans.normalize import ValidationResult

# Default affiliation for channels that don't specify one.
INDEPENDENTS = "Independents"

_COUNT_FIELDS = ("subscriber_count", "video_count")


def build_channel_index(
    listing: DataFrame, order_by: Sequence[str] = ("listIndex",)
) -> DataFrame:
    """Deduplicate the listing to each channel's first entry and apply defaults to null or empty fields."""
    fields = {name: empty_to_null(F.col(name)) for name in schemas.CHANNEL_LISTING}
    entries = first_per_key(listing.filter(F.col("id") != ""), ["id"], order_by)
    return entries.select(
        F.col("id").alias("channelId"),
        fields["name"].alias("name"),
        F.coalesce(fields["english_name"], fields["name"]).alias("englishName"),
        F.coalesce(fields["org"], F.lit(INDEPENDENTS)).alias("affiliation"),
        fields["group"].alias("group"),
        _parse_count(fields["subscriber_count"]).alias("subscriptionCount"),
        _parse_count(fields["video_count"]).alias("videoCount"),
        fields["photo"].alias("photo"),
    )


def build_index_from_pages(pages: DataFrame) -> ValidationResult:
    """Build the channel index from saved crawl responses, rejecting pages that cannot be parsed."""

    def parse_entries(body: Column) -> Column:
        return F.explode(F.array(parse_json_strict(body, "array<string>")))

    def extract_field(name: str) -> Column:
        value = F.col("declared")[name]
        # Check the type first: once cast to a string, a decimal such as 12.0 would look like a valid count.
        has_valid_type = (
            has_type(value, "string", "bigint")
            if name in _COUNT_FIELDS
            else F.lit(True)
        )
        return F.when(has_valid_type, value.cast("string")).alias(name)

    parsed = pages.withColumn("entries", parse_entries(F.col("body")))
    fields_ddl = ", ".join(f"`{name}`: variant" for name in schemas.CHANNEL_LISTING)
    listing = (
        # With escapes stripped, string entries contain no quotes, so stringified objects are filtered out.
        parsed.withColumn(
            "unescaped", parse_entries(F.regexp_replace("body", r"\\.", ""))
        )
        .select("fetchId", "unescaped", F.posexplode("entries").alias("place", "entry"))
        .filter(F.get("unescaped", "place").contains('"'))
        .withColumn(
            "declared",
            F.explode(
                F.array(parse_json_strict(F.col("entry"), f"struct<{fields_ddl}>"))
            ),
        )
        .select("fetchId", "place", *map(extract_field, schemas.CHANNEL_LISTING))
    )
    rejected = parsed.filter(F.col("entries").isNull()).select(
        *pages.columns, F.lit("not_a_json_array").alias("reason")
    )
    return ValidationResult(
        build_channel_index(listing, ["fetchId", "place"]), rejected
    )


def diff_channel_indexes(stored: DataFrame, crawled: DataFrame) -> DataFrame:
    """Return every channel in either index with its latest values and change type."""

    def pack_as_struct(index: DataFrame, name: str) -> DataFrame:
        return index.select("channelId", F.struct(*schemas.CHANNELS).alias(name))

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .when(old == new, "unchanged")
        .otherwise("changed")
    )
    return (
        pack_as_struct(stored, "old")
        .join(pack_as_struct(crawled, "new"), "channelId", "full")
        .select(F.coalesce(new, old).alias("newest"), change_type.alias("change"))
        .select("newest.*", "change")
    )


def _parse_count(raw_count: Column) -> Column:
    return F.when(
        raw_count.rlike(r"^[0-9]{1,9}\z"), raw_count.try_cast("int")
    ).otherwise(0)
