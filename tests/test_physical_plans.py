"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import functions as F

from chatledger.events import Events
from chatledger.jobs.extraction import select_months
from chatledger.jobs.release import package
from chatledger.months import Months
from chatledger.operators.joins import flag_matching_keys
from chatledger.plans import moderation, revenue, statistics
from chatledger.plans.normalize import normalize_chats
from chatledger.plans.standard import (
    PrivacyConfig,
    reidentification_risk,
    standard_chats,
)
from chatledger.session import session_settings
from chatledger.sources.editions import complete_edition
from tests.builders import create_df, collect_sorted_tuples

# Make a few megabytes behave like a table too large to broadcast or coalesce into one partition.
LARGE_DATA_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
}


@pytest.fixture(scope="module")
def events(spark, sample_dir) -> Events:
    return Events(spark, sample_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        with session_settings(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
        ):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_chat_stats_prunes_columns_and_partitions_and_avoids_joins(
    spark, events, tmp_path, plan_of
):
    table = complete_edition(spark, tmp_path)["chats"]
    table.refresh(events.chats)

    plan = plan_of(
        statistics.chat_stats(
            table.read(Months("2022-*")), events.bans, events.deletions
        )
    )

    assert (
        "ReadSchema: struct<authorChannelId:string,membership:string,channelId:string>"
        in plan
    )
    assert re.search(r"PartitionFilters: \[[^]]*RLIKE\(period", plan)
    assert plan.count("Exchange") == 2 and "Join" not in plan and "Python" not in plan


def test_superchat_stats_scans_payments_once(events, plan_of):
    assert (
        plan_of(statistics.superchat_stats(events.payments)).count("raw_superchats")
        == 1
    )


def test_extraction_month_filter_is_pushed_down(events, plan_of):
    june_df = select_months(
        events.export.read("raw_chats"), Months(first="2022-06", last="2022-06")
    )
    for df in normalize_chats(june_df):
        pushed_filters = plan_of(df).split("PushedFilters")[1]
        assert (
            "GreaterThanOrEqual(timestamp" in pushed_filters
            and "LessThan(timestamp" in pushed_filters
        )
        assert "GreaterThanOrEqual(_id,6296ac00)" in pushed_filters


def test_month_pattern_is_pushed_down_as_range_filter(events, plan_of):
    events_2022 = events.during(Months("2022-*"))
    for df in (events_2022.chats, events_2022.superchats, events_2022.bans):
        pushed_filters = plan_of(df).split("PushedFilters")[1]
        assert re.search(
            r"GreaterThanOrEqual\(timestamp,202(2-01-01|1-12-31)", pushed_filters
        )
        assert re.search(r"LessThan\(timestamp,202(3-01-01|2-12-31)", pushed_filters)


def test_reidentification_risk_scans_and_groups_chats_once(events, plan_of):
    risk_df = reidentification_risk(events.chats)
    risk_df.collect()
    plan = plan_of(risk_df).split("== Initial Plan ==")[0]
    assert (
        plan.count("FileScan") == 1
        and "SortAggregate" not in plan
        and "Generate" not in plan
    )


def test_normalisation_and_pseudonymisation_avoid_shuffles_and_python_udfs(
    events, plan_of
):
    plan = plan_of(standard_chats(events.chats, PrivacyConfig("made up")))
    assert "Exchange" not in plan and "Python" not in plan


def test_top_k_limits_groups_before_shuffle(events, plan_of):
    for df in (
        revenue.top_supporters(events.payments),
        moderation.ban_context(events.chats, events.bans),
    ):
        assert re.search("WindowGroupLimit .*Partial", plan_of(df))


def test_join_splits_skewed_partition(spark, plan_of):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(0, 60_000, 1, 8).select(
        key, F.sha1(F.col("id").cast("string")).alias("payload")
    )

    with session_settings(spark, LARGE_DATA_CONF):
        flagged_df = flag_matching_keys(
            skewed_df, spark.range(9).select(key), ["key"], "found"
        )
        assert flagged_df.toArrow()["found"].to_numpy().sum() == 20_006

    assert "skew=true" in plan_of(flagged_df)


def test_package_manifest_avoids_per_row_regex(spark, tmp_path, plan_of):
    table = complete_edition(spark, tmp_path / "store")["chats"]
    table.append(
        create_df(
            spark,
            table.schema,
            [{"channelId": channel, "period": "2022-05"} for channel in "AAB"],
        )
    )

    manifest_df = package({"chats": table}, str(tmp_path / "download"))

    assert "regexp" not in plan_of(manifest_df)
    assert collect_sorted_tuples(manifest_df) == [("chats_2022-05.parquet", 3, 2)]
