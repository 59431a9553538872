"""Tests for streaming jobs with late data, restarts and replayed batches. All chats are synthetic."""

from collections import Counter
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from chatledger.functions.times import DAY, HOUR, MINUTE, SECOND
from chatledger.plans.standard import PrivacyConfig
from chatledger.queries.extraction import EXTRACT_CHATS_SQL
from chatledger.queries.streams import stream_dedupe_chats
from chatledger.schemas import RAW_TABLES
from chatledger.session import session_settings
from chatledger.sources.editions import Folders, open_editions, quarantine_table
from chatledger.sources.loads import LoadLog
from chatledger.streaming.activity import LiveChatRate, LiveMemberships, LiveSessions
from chatledger.streaming.inbox import Inbox, Job
from chatledger.streaming.ingest import ingest, ingest_and_publish
from chatledger.streaming.moderation import LiveDeletedChats, LiveFloodAlerts
from chatledger.streaming.runner import Runner, await_all
from chatledger.streaming.statistics import LiveChatStats
from tests.builders import (
    at,
    ban,
    chat,
    deletion,
    create_df,
    superchat,
    collect_sorted_tuples,
)
from tests.comparison import run_sql
from tests.traffic import (
    generate_random_texts,
    measure_rows_read,
    measure_shuffle_bytes,
)

NEW_MONTH = "2022-04-01 00:00:00"


class StreamingJobHarness:
    """Writes input files to an inbox directory and runs a streaming job over them."""

    def __init__(self, spark, base_dir: Path) -> None:
        self.inbox = Inbox(spark, str(base_dir / "inbox"))
        self.progress = base_dir / "progress"
        for table_name in RAW_TABLES:
            Path(self.inbox.folder, table_name).mkdir(parents=True)

    def deliver(self, job: Job, **tables: list) -> None:
        for table_name, rows in tables.items():
            input_df = create_df(self.inbox.spark, RAW_TABLES[table_name], rows)
            input_df.write.parquet(f"{self.inbox.folder}/{table_name}", "append")
        await_all(job(self.inbox, Runner(str(self.progress), state_partitions=2)))

    def crash_and_restart(self, job: Job) -> None:
        """Restart the job as if it crashed between writing its last batch and committing it to the checkpoint."""
        for commits_dir in self.progress.glob("*/commits"):
            last_batch_id = max(
                int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
            )
            for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / filename).unlink()
        self.deliver(job)


@pytest.fixture
def collector(spark, tmp_path) -> StreamingJobHarness:
    return StreamingJobHarness(spark, tmp_path)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def test_deduplication_emits_one_source_row_per_chat_id(spark, awkward_dir):
    source_table = run_sql(EXTRACT_CHATS_SQL, awkward_dir)
    deduplicated_table = (
        stream_dedupe_chats(spark, awkward_dir).toArrow().cast(source_table.schema)
    )
    source_rows = source_table.to_pylist()

    assert Counter(deduplicated_table["id"].to_pylist()) == Counter(
        source_table["id"].unique().to_pylist()
    )
    assert all(row in source_rows for row in deduplicated_table.to_pylist())


def test_restart_restores_dedup_state_without_changelog_replay(
    spark, collector, output
):
    folders, queries = Folders.under(output), []

    def start_job(inbox, runner):
        queries[:] = ingest(inbox, runner, folders, "chats", unique_ids=True)
        return queries

    collector.deliver(start_job, raw_chats=[chat(id="a"), chat(id="b")])
    collector.deliver(start_job, raw_chats=[chat(id="a"), chat(id="c")])

    [state_operator] = queries[0].lastProgress.stateOperators
    assert (state_operator.numRowsTotal, state_operator.numRowsUpdated) == (3, 1)
    assert state_operator.customMetrics["rocksdbNumReplayChangelogFiles"] == 0


@pytest.mark.parametrize("change_logs", ["true", "false"])
def test_dedup_state_survives_invalid_chats_crash_and_checkpoint_format_change(
    spark, collector, output, change_logs
):
    folders = Folders.under(output)
    job = partial(ingest, folders=folders, collection="chats", unique_ids=True)
    duplicate = chat(id="a")
    missing_id = chat(id=None)
    changelog_config = {
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": change_logs
    }

    with session_settings(spark, changelog_config):
        collector.deliver(
            job,
            raw_chats=[
                duplicate,
                duplicate,
                missing_id,
                missing_id,
                chat(id="b", message=None),
            ],
        )
    collector.deliver(job, raw_chats=[duplicate, chat(id="b"), chat(id="", message="")])
    collector.crash_and_restart(job)
    collector.deliver(job, raw_chats=[])
    with session_settings(spark, changelog_config):
        collector.deliver(
            job, raw_chats=[chat(id=chat_id) for chat_id in ("a", "b", "", "A")]
        )

    accepted_df = open_editions(spark, folders)["complete"]["chats"].read()
    assert collect_sorted_tuples(accepted_df, "id", "body") == [
        ("", ""),
        ("A", "hi"),
        ("a", "hi"),
        ("b", "hi"),
    ]
    rejected_df = quarantine_table(spark, folders.quarantine, "raw_chats").read()
    assert collect_sorted_tuples(rejected_df, "reason") == [
        ("missing_field",),
        ("missing_field",),
        ("no_message",),
    ]


def test_query_failure_stops_other_queries_in_job(spark, collector, output):
    def fail_batch(batch_df, batch_id):
        raise RuntimeError("made-up failure")

    def start_job(inbox, runner):
        interval_runner = replace(runner, interval="1 second")
        healthy_queries = LiveSessions(spark, output).start(inbox, interval_runner)
        return [
            *healthy_queries,
            interval_runner.each_batch(
                "failing", inbox.events("chats").accepted, fail_batch
            ),
        ]

    with pytest.raises(StreamingQueryException, match="made-up failure"):
        collector.deliver(start_job, raw_chats=[chat()])
    assert not spark.streams.active


def test_ingest_writes_exactly_once_to_both_editions_and_quarantine(
    spark, collector, output
):
    folders = Folders.under(output)
    job = partial(
        ingest_and_publish,
        folders=folders,
        collection="superchats",
        privacy=PrivacyConfig("made up"),
    )
    duplicate = superchat()

    collector.deliver(
        job, raw_superchats=[duplicate, duplicate, superchat(currency=None)]
    )
    collector.crash_and_restart(job)
    collector.deliver(
        job, raw_superchats=[superchat(timestamp=at("2021-04-01 00:00:00"))]
    )

    for edition in ("complete", "standard"):
        superchats_df = open_editions(spark, folders)[edition]["superchats"].read()
        assert collect_sorted_tuples(superchats_df, "period") == [
            ("2021-04",),
            ("2022-03",),
            ("2022-03",),
        ]
    rejected_df = quarantine_table(spark, folders.quarantine, "raw_superchats").read()
    assert collect_sorted_tuples(rejected_df, "reason") == [("missing_field",)]


def test_chat_stats_defer_moderation_until_first_chat_and_replay_is_idempotent(
    spark, collector, output
):
    stats = LiveChatStats(spark, output)

    collector.deliver(stats.start, raw_bans=[ban("u1")])
    assert stats.read().isEmpty()

    collector.deliver(
        stats.start, raw_chats=[chat(), chat(membership="new")], raw_bans=[ban("u1")]
    )
    collector.crash_and_restart(stats.start)
    collector.deliver(stats.start, raw_deletions=[deletion("u1")])
    assert collect_sorted_tuples(stats.read()) == [("A", "2022-03", 2, 1, 1, 1, 1, 1)]


def test_late_chat_does_not_overwrite_newer_membership_status(spark, collector, output):
    memberships = LiveMemberships(spark, output)
    collector.deliver(memberships.start, raw_chats=[chat(timestamp=at(ms=HOUR))])
    collector.deliver(memberships.start, raw_chats=[chat(membership="new")])
    assert collect_sorted_tuples(memberships.read()) == [
        ("u1", "A", "non-member", at(ms=HOUR), at())
    ]
    assert len(list(collector.progress.glob("memberships/state/0/[0-9]*"))) == 2


def test_chat_rate_drops_only_chats_older_than_configured_watermark(
    spark, collector, output
):
    rates = LiveChatRate(spark, output)
    job = partial(rates.start, length="1 minute", give_up_after="1 hour")
    collector.deliver(job, raw_chats=[chat()])
    collector.deliver(
        job,
        raw_chats=[chat(timestamp=at(ms=-delay_ms)) for delay_ms in (MINUTE, 2 * HOUR)],
    )
    assert collect_sorted_tuples(rates.read(), "spanStart", "chats") == [
        (at(ms=-MINUTE), 1),
        (at(), 1),
    ]


def test_late_chat_merges_sessions_across_month_boundary(spark, collector, output):
    sessions = LiveSessions(spark, output)
    first_ts, middle_ts, last_ts = (
        at(NEW_MONTH, minutes * MINUTE) for minutes in (-31, -1, 29)
    )

    collector.deliver(
        sessions.start, raw_chats=[chat(timestamp=first_ts), chat(timestamp=last_ts)]
    )
    assert sessions.read().count() == 2

    collector.deliver(sessions.start, raw_chats=[chat(timestamp=middle_ts)])
    collector.crash_and_restart(sessions.start)
    collector.deliver(sessions.start, raw_chats=[chat(timestamp=middle_ts)])
    collector.deliver(sessions.start, raw_chats=[chat(message=None)])
    assert collect_sorted_tuples(sessions.read()) == [("u1", "A", first_ts, last_ts, 4)]


def test_out_of_order_deletion_matches_chat_across_month_boundary(
    spark, collector, output
):
    feed = LiveDeletedChats(spark, output)
    deleted_chat = chat(id="c", timestamp=at(NEW_MONTH))
    delays_ms = [-MINUTE - 1, -MINUTE, HOUR, HOUR + 1]
    deletions = [
        deletion("c", timestamp=at(NEW_MONTH, delay_ms)) for delay_ms in delays_ms
    ]

    collector.deliver(feed.start, raw_deletions=deletions[:2])
    collector.deliver(feed.start, raw_chats=[deleted_chat])
    collector.crash_and_restart(feed.start)
    collector.deliver(feed.start, raw_chats=[deleted_chat], raw_deletions=deletions)

    assert collect_sorted_tuples(feed.read(), "deletedAt") == [
        (at(NEW_MONTH, -MINUTE),),
        (at(NEW_MONTH, HOUR),),
    ]


def test_late_chat_moves_flood_alert_earlier(spark, collector, output):
    feed = LiveFloodAlerts(spark, output)
    spam_chats = [
        chat(message="Spam ", timestamp=at(NEW_MONTH, seconds * SECOND))
        for seconds in range(5)
    ]

    collector.deliver(feed.start, raw_chats=spam_chats + spam_chats)
    assert collect_sorted_tuples(feed.read()) == [
        ("u1", "v1", "spam", at(NEW_MONTH, 4 * SECOND))
    ]

    collector.deliver(
        feed.start,
        raw_chats=[chat(message="SPAM", timestamp=at(NEW_MONTH, -57 * SECOND))],
    )
    collector.crash_and_restart(feed.start)
    assert collect_sorted_tuples(feed.read()) == [
        ("u1", "v1", "spam", at(NEW_MONTH, 3 * SECOND))
    ]


def test_flood_detection_shuffles_only_repeated_texts(spark, output):
    feed = LiveFloodAlerts(spark, output)
    texts = generate_random_texts(1000, 1000)
    epoch_day = str(int(at().timestamp()) * SECOND // DAY)
    rows = [
        ("u1", "v1", text, f"c{i}", at(ms=i), epoch_day)
        for i, text in enumerate(["spam"] * 5 + texts)
    ]

    _, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: feed.add(create_df(spark, feed.posts.schema, rows), 0)
    )

    assert collect_sorted_tuples(feed.read()) == [("u1", "v1", "spam", at(ms=4))]
    assert shuffle_bytes < sum(map(len, texts)) / 4


def test_flood_detection_scans_new_daily_partition_only_twice(spark, output):
    feed = LiveFloodAlerts(spark, output)
    epoch_day = int(at().timestamp()) * SECOND // DAY
    spam = [
        ("u1", "v1", "spam", f"s{i}", at(ms=-7 * DAY), str(epoch_day - 7))
        for i in range(5)
    ]
    new_rows = [
        ("u1", "v1", text, f"c{i}", at(), str(epoch_day))
        for i, text in enumerate(generate_random_texts(1000, 20))
    ]

    feed.add(create_df(spark, feed.posts.schema, spam[:4]), 0)
    _, rows_read = measure_rows_read(
        spark,
        lambda: feed.add(create_df(spark, feed.posts.schema, new_rows + spam[4:]), 1),
    )

    assert collect_sorted_tuples(feed.read()) == [("u1", "v1", "spam", at(ms=-7 * DAY))]
    assert 2 * len(new_rows) <= rows_read < 3 * len(new_rows)


@pytest.mark.parametrize("partition", [DAY, 20 * SECOND])
def test_detects_floods_across_partitions_in_either_order_ignoring_invalid_chats(
    spark, collector, output, partition
):
    feed = LiveFloodAlerts(spark, output, partition=partition)
    feed.posts = replace(feed.posts, compact_after=1)
    start_ts = at(NEW_MONTH, -MINUTE + SECOND)
    end_ts = at(NEW_MONTH, SECOND)
    earlier_chats = [chat(message="onward", timestamp=start_ts) for _ in range(4)]
    later_chats = [
        chat(message="back", timestamp=at(NEW_MONTH, 9 * DAY + SECOND))
        for _ in range(4)
    ]
    duplicates = [chat(message="copied", timestamp=start_ts)] * 5
    invalid = [
        {"message": None},
        {"message": " "},
        {"authorChannelId": None},
        {"id": None},
        {"timestamp": None},
    ]

    collector.deliver(
        feed.start,
        raw_chats=earlier_chats
        + later_chats
        + duplicates
        + [chat(**fields) for fields in invalid * 5],
    )
    collector.deliver(feed.start, raw_chats=[chat(message=None)])
    assert feed.read().isEmpty()

    collector.deliver(
        feed.start,
        raw_chats=[
            chat(message="onward", timestamp=end_ts),
            chat(message="back", timestamp=at(NEW_MONTH, 9 * DAY - MINUTE + SECOND)),
        ],
    )
    collector.deliver(feed.start, raw_chats=duplicates)
    assert collect_sorted_tuples(feed.read(), "text", "alertAt") == [
        ("back", later_chats[0]["timestamp"]),
        ("onward", end_ts),
    ]


@pytest.mark.parametrize("live", [LiveSessions, LiveFloodAlerts, LiveDeletedChats])
def test_late_data_rescans_only_affected_daily_partitions(
    spark, collector, output, monkeypatch, live
):
    days = [at(ms=i * DAY) for i in range(12)]
    collector.deliver(
        live(spark, output).start,
        raw_chats=[chat(id="c", timestamp=day) for day in days],
    )
    scanned_partitions = set()
    original_read = LoadLog.read

    def read_and_track_partitions(*args, **kwargs):
        df = original_read(*args, **kwargs)
        scanned_partitions.update(file.split("/")[-3] for file in df.inputFiles())
        return df

    monkeypatch.setattr(LoadLog, "read", read_and_track_partitions)
    affected_days = [days[0], days[-1]]
    collector.deliver(
        live(spark, output).start,
        raw_chats=[chat(timestamp=day) for day in affected_days],
        raw_deletions=[deletion("c", timestamp=day) for day in affected_days],
    )
    assert scanned_partitions == {
        f"period={int(day.timestamp()) * SECOND // DAY}" for day in affected_days
    }
