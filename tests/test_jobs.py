"""Tests for the on-disk output of batch jobs, including failure recovery and reruns."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chatledger import schemas
from chatledger.events import Events
from chatledger.jobs import extraction, merges, publication, release
from chatledger.jobs.build import build_dataset
from chatledger.jobs.erasure import erase_viewers
from chatledger.jobs.incremental import ChatStatsStore
from chatledger.jobs.release import ReleaseError, reconcile
from chatledger.months import Months
from chatledger.plans.standard import STANDARD_TRANSFORMS, PrivacyConfig
from chatledger.queries import releases
from chatledger.sources.editions import (
    Folders,
    channel_history,
    open_editions,
    quarantine_table,
)
from chatledger.sources.export import Export
from chatledger.sources.monthly_files import list_stored_months
from tests.builders import (
    at,
    ban,
    chat,
    list_data_files,
    deletion,
    create_df,
    superchat,
    collect_sorted_tuples,
    write_export,
)
from tests.comparison import assert_matches_sql
from tests.traffic import (
    generate_random_texts,
    measure_rows_read,
    measure_shuffle_bytes,
)

# Dummy salts for testing only.
PRIVACY = PrivacyConfig("pepper-and-thyme")
OTHER_PRIVACY = PrivacyConfig("sage-and-onion")
MAY, JUNE, JULY = (at(f"2022-{month}-10 00:00:00") for month in ("05", "06", "07"))
# Synthetic viewer whose values share a marker, so PII leaks are easy to search for.
PII_FIELDS = {
    "authorChannelId": "private-id",
    "authorName": "private name",
    "message": "private text",
}


@pytest.fixture
def folders(tmp_path) -> Folders:
    return Folders.under(str(tmp_path / "dataset"))


@pytest.fixture
def export(spark, tmp_path) -> Export:
    folder = write_export(
        tmp_path / "export",
        raw_chats=[
            chat(timestamp=MAY, **PII_FIELDS),
            chat(timestamp=JUNE),
            chat(timestamp=None),
        ],
        raw_superchats=[superchat(timestamp=JUNE, **PII_FIELDS)],
        raw_bans=[ban("private-id", timestamp=MAY)],
        raw_deletions=[deletion("c1")],
        raw_channels=[(0, "A", "Alpha")],
        exchange_rates=[("JPY", 1.0)],
    )
    return Export(spark, folder)


def failing(rows, privacy):
    return rows.withColumn(
        "authorChannelId", F.raise_error("made-up failure").cast("string")
    )


def test_build_resumes_after_failure_and_rebuilds_only_stale_tables(
    export, folders, monkeypatch
):
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="made-up failure"
    ):
        patched.setitem(STANDARD_TRANSFORMS, "ban_events", failing)
        build_dataset(export, folders, PRIVACY)
    complete_files = list_data_files(folders.complete)
    standard_files = list_data_files(folders.standard)
    assert not Path(folders.standard, "ban_events.parquet").exists()

    resumed_manifest = collect_sorted_tuples(build_dataset(export, folders, PRIVACY))
    assert (
        list_data_files(folders.complete) == complete_files
        and list_data_files(folders.standard) > standard_files
    )
    assert ("standard", "ban_events", "all", 1, 1) in resumed_manifest and len(
        resumed_manifest
    ) == 13

    assert (
        collect_sorted_tuples(build_dataset(export, folders, OTHER_PRIVACY))
        == resumed_manifest
    )
    assert (
        list_data_files(folders.complete) == complete_files
        and not list_data_files(folders.standard) & standard_files
    )


def test_release_excludes_pii_and_fails_reconciliation_after_tampering(
    spark, export, folders
):
    build_dataset(export, folders, PRIVACY)
    public_contents = [
        pq.read_table(file).to_pylist() for file in list_data_files(folders.standard)
    ]
    public_contents += [file.read_text() for file in list_data_files(folders.elements)]
    output_files = [
        file for file in Path(folders.standard).parent.rglob("*") if file.is_file()
    ]

    assert "private" not in str(public_contents)
    assert not any(
        PRIVACY.salt.encode() in file.read_bytes() + bytes(file)
        for file in output_files
    )
    assert collect_sorted_tuples(
        reconcile(export, folders), "period", "rejectedRows", "balanced"
    ) == [
        ("2022-05", 0, True),
        ("2022-06", 0, True),
        ("none", 1, True),
    ]

    chats = open_editions(spark, folders)["standard"]["chats"]
    chats.append(chats.read(Months("2022-06")))
    with pytest.raises(ReleaseError, match="unaccounted for in 2022-06"):
        reconcile(export, folders)

    chats.read().withColumn("body", F.lit("leak")).write.parquet(
        chats.path, "append", "period"
    )
    with pytest.raises(ReleaseError, match="body"):
        reconcile(export, folders)


def test_salt_is_required_and_not_exposed_in_query_plan_or_repr(spark, capsys):
    bans = create_df(spark, schemas.BANS, [(None, "u1", "v1", "A")])
    # Dummy salt for testing only.
    public_bans = STANDARD_TRANSFORMS["ban_events"](bans, PrivacyConfig("test-salt"))

    assert (
        public_bans.collect()[0].authorChannelId
        == "583abdad1d679a45810720a07a1f19de6282b7fe"
    )
    public_bans.explain(extended=True)
    assert "test-salt" not in capsys.readouterr().out + repr(PrivacyConfig("test-salt"))
    with pytest.raises(ValueError, match="salt"):
        PrivacyConfig("")


def test_extract_recent_overwrites_only_previous_month(
    spark, export, folders, tmp_path
):
    output_dirs = folders.complete, folders.quarantine
    extraction.extract(export, *output_dirs)
    may_files = list_data_files(f"{folders.complete}/chats.parquet/period=2022-05")
    chats = [chat(timestamp=time) for time in (MAY, MAY, JUNE, JUNE, JULY)]
    chats += [
        chat(timestamp=None, _id=f"{int(inserted_at.timestamp()):08x}")
        for inserted_at in (JUNE, JULY)
    ]
    later_export = Export(
        spark,
        write_export(
            tmp_path / "later", raw_chats=chats, raw_bans=[ban("a"), ban("b")]
        ),
    )

    for _ in range(2):
        store = extraction.extract_recent(
            later_export, *output_dirs, as_of=date(2022, 7, 15)
        )
        assert collect_sorted_tuples(
            publication.build_manifest({"": store}), "tableName", "period", "rowCount"
        ) == [
            ("ban_events", "all", 2),
            ("chats", "2022-05", 1),
            ("chats", "2022-06", 2),
        ]
        rejects = quarantine_table(spark, folders.quarantine, "raw_chats")
        assert collect_sorted_tuples(rejects.read(), "period") == [
            ("2022-03",),
            ("2022-06",),
        ]
    assert (
        list_data_files(f"{folders.complete}/chats.parquet/period=2022-05") == may_files
    )


def test_extracting_repaired_month_clears_its_rejects_and_preserves_other_months(
    spark, folders, tmp_path
):
    initial_chats = [
        chat(timestamp=MAY, message=None),
        chat(timestamp=JUNE, message=None),
        chat(timestamp=JULY),
    ]
    for name, chats in {
        "broken": initial_chats,
        "repaired": [chat(timestamp=JUNE)],
    }.items():
        export = Export(spark, write_export(tmp_path / name, raw_chats=chats))
        store = extraction.extract(
            export, folders.complete, folders.quarantine, ["chats"]
        )

    assert collect_sorted_tuples(store["chats"].read(), "period") == [
        ("2022-06",),
        ("2022-07",),
    ]
    assert collect_sorted_tuples(
        quarantine_table(spark, folders.quarantine, "raw_chats").read(), "period"
    ) == [("2022-05",)]


def test_incremental_publish_is_idempotent_and_matches_full_publish(export, folders):
    staging = extraction.extract(export, folders.staging, folders.quarantine)
    inputs = staging, export.read("exchange_rates"), folders, PRIVACY
    publication.publish_editions(*inputs, Months("2022-05"))
    existing_files = list_data_files(folders.elements) | list_data_files(
        f"{folders.standard}/chats.parquet"
    )

    publication.publish_editions(*inputs, Months("2022-06"), append_only=True)
    incremental_manifest = collect_sorted_tuples(
        publication.publish_editions(*inputs, Months("2022-06"), append_only=True)
    )

    assert all(file.exists() for file in existing_files)
    assert incremental_manifest == collect_sorted_tuples(
        publication.publish_editions(*inputs)
    )


def test_publish_preserves_existing_months_missing_from_staging(export, folders):
    build_dataset(export, folders, PRIVACY)
    staging = extraction.extract(
        export, folders.staging, folders.quarantine, months=Months("2022-06")
    )

    manifest = publication.publish_editions(
        staging, export.read("exchange_rates"), folders, PRIVACY
    )

    assert collect_sorted_tuples(
        manifest.filter("period = '2022-05'"), "edition", "tableName"
    ) == [
        ("complete", "chats"),
        ("elements", "chat_stats"),
        ("standard", "chats"),
    ]


def test_reappending_month_overwrites_its_partial_statistics(spark, export, folders):
    events = Events(spark, export.folder)
    common_args = events.bans, events.deletions, folders.elements
    publication.publish_chat_stats(events.chats, *common_args)

    doubled_chats = events.chats.union(events.chats)
    table = publication.publish_chat_stats(
        doubled_chats, *common_args, Months("2022-06"), append_only=True
    )

    assert collect_sorted_tuples(table.read(), "period", "chats") == [
        ("2022-05", 1),
        ("2022-06", 2),
    ]


def test_dump_merge_keeps_first_occurrences_and_skips_unaffected_partitions(
    spark, folders, tmp_path
):
    stored_chats = [
        chat(_id="2", id="twice", timestamp=MAY),
        chat(_id="1", id="twice", timestamp=JUNE),
        chat(_id="3", id="once", timestamp=JULY),
    ]
    noon = {"$date": "2022-03-10T12:00:00Z"}
    dump_records = [("once", "x"), ("new", "y"), ("new", "z")]
    lines = [
        json.dumps(chat(id=chat_id, timestamp=noon, message=text))
        for chat_id, text in dump_records
    ]
    dump = create_df(spark, schemas.CHAT_DUMP, list(enumerate([*lines, "{"])))
    export = Export(spark, write_export(tmp_path / "export", raw_chats=stored_chats))
    table = extraction.extract(export, folders.complete, folders.quarantine, ["chats"])[
        "chats"
    ]
    july_files = list_data_files(f"{table.path}/period=2022-07")

    assert merges.merge_chat_dump(table, dump, folders.quarantine).count() == 1
    assert merges.merge_chat_dump(table, dump, folders.quarantine).isEmpty()
    assert collect_sorted_tuples(
        merges.read_chats_with_source(table), "id", "period", "body", "source"
    ) == [
        ("new", "2022-03", "y", "dump"),
        ("once", "2022-07", "hi", "store"),
        ("twice", "2022-06", "hi", "store"),
    ]
    assert list_data_files(f"{table.path}/period=2022-07") == july_files
    rejects = quarantine_table(spark, folders.quarantine, "chat_dump")
    assert collect_sorted_tuples(rejects.read()) == [(3, "{", "malformed_json")]


def test_dump_merge_shuffles_only_duplicate_chats_in_partition(
    spark, folders, tmp_path
):
    texts = generate_random_texts(1000, 1000)
    stored_chats = [chat(id=f"c{i}", message=text) for i, text in enumerate(texts)]
    export = Export(
        spark,
        write_export(
            tmp_path / "export",
            raw_chats=[*stored_chats, stored_chats[1], chat(id="c0")],
        ),
    )
    table = extraction.extract(export, folders.complete, folders.quarantine, ["chats"])[
        "chats"
    ]
    dump = export.read("chat_dump")

    _, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: merges.merge_chat_dump(table, dump, folders.quarantine)
    )

    assert collect_sorted_tuples(table.read(), "id", "body") == sorted(
        (row["id"], row["message"]) for row in stored_chats
    )
    assert shuffle_bytes < sum(map(len, texts)) / 4


def test_legacy_payments_are_inserted_once(spark, export, folders):
    table = extraction.extract(
        export, folders.complete, folders.quarantine, ["superchats"]
    )["superchats"]
    legacy_fields = {"currency": "CA$", "headerBackgroundColor": "4291821568"}
    documents = [
        superchat(id=table.read().first().id, **legacy_fields),
        superchat(id="new", runs=[{}], **legacy_fields),
        superchat(id="new", runs=[], **legacy_fields),
    ]
    legacy = create_df(spark, schemas.LEGACY_SUPERCHATS, documents)

    inserted = merges.merge_legacy_superchats(table, legacy, folders.quarantine)

    assert collect_sorted_tuples(inserted, "id", "body", "currency", "color") == [
        ("new", None, "CAD", "red")
    ]
    assert merges.merge_legacy_superchats(table, legacy, folders.quarantine).isEmpty()
    assert table.read().count() == 2


def test_channel_index_refresh_is_idempotent(spark, export, folders):
    index = channel_history(spark, folders.staging)
    channels = Events(spark, export.folder).channels

    assert collect_sorted_tuples(
        merges.refresh_channel_index(index, channels), "change"
    ) == [("added",)]
    assert collect_sorted_tuples(
        merges.refresh_channel_index(index, channels), "change"
    ) == [("unchanged",)]
    assert collect_sorted_tuples(index.read()) == collect_sorted_tuples(channels)


def test_late_arriving_ban_updates_only_its_month(spark, export, tmp_path):
    store = ChatStatsStore(spark, str(tmp_path / "store"))
    store.add(export, load=0)
    june_files = list_data_files(f"{store.stats.path}/period=2022-06")
    bans = [
        ban("private-id", timestamp=MAY),
        ban("u2", timestamp=MAY),
        ban("u3", timestamp=None),
    ]
    late_export = Export(spark, write_export(tmp_path / "late", raw_bans=bans))

    for _ in range(2):
        store.add(late_export, load=1)
        assert collect_sorted_tuples(
            store.changes(1), "period", "bannedChatters", "change"
        ) == [
            ("2022-05", 2, "updated"),
            ("2022-06", 0, "unchanged"),
        ]
    assert list_data_files(f"{store.stats.path}/period=2022-06") == june_files


def test_appending_single_month_export_preserves_files_of_other_months(
    spark, export, folders, tmp_path
):
    publication.publish_statistics(Events(spark, export.folder), folders)
    may_file = Path(folders.elements, "chat_stats.csv", "part-2022-05.csv")
    original_mtime = may_file.stat().st_mtime_ns
    june_events = Events(
        spark, write_export(tmp_path / "june", raw_chats=[chat(timestamp=JUNE)] * 3)
    )

    elements = publication.publish_statistics(
        june_events, folders, Months("2022-*"), append_only=True
    )

    assert collect_sorted_tuples(elements["chat_stats"].read(), "period", "chats") == [
        ("2022-05", 1),
        ("2022-06", 3),
    ]
    assert (
        elements["superchat_stats"].read().count() == 1
        and may_file.stat().st_mtime_ns == original_mtime
    )


def test_rejected_row_with_null_timestamp_does_not_clear_partitions(
    spark, folders, tmp_path
):
    undated_chat = chat(timestamp=None, _id=f"{int(JULY.timestamp()):08x}")
    july_chats = [chat(timestamp=JULY), chat(timestamp=JULY, message=None)]
    june_chats = [chat(timestamp=JUNE), undated_chat]
    for i, chats in enumerate([july_chats, june_chats, june_chats]):
        export = Export(spark, write_export(tmp_path / str(i), raw_chats=chats))
        store = extraction.extract(
            export, folders.complete, folders.quarantine, ["chats"]
        )

    assert collect_sorted_tuples(store["chats"].read(), "period") == [
        ("2022-06",),
        ("2022-07",),
    ]
    rejects = quarantine_table(spark, folders.quarantine, "raw_chats").read()
    assert collect_sorted_tuples(rejects, "period", "reason") == [
        ("2022-07", "missing_field"),
        ("2022-07", "no_message"),
    ]


def test_extraction_reads_each_raw_chat_once(spark, export, folders, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    raw_chats = export.read("raw_chats")

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        Export, "read", lambda *_: raw_chats.mapInArrow(count_rows, raw_chats.schema)
    )
    extraction.extract(export, folders.complete, folders.quarantine, ["chats"])
    assert rows_read.value == 3


@pytest.mark.parametrize("months", [None, Months("2022-06")])
def test_malformed_json_line_is_quarantined_with_raw_text(
    spark, folders, tmp_path, months
):
    # Synthetic JSON document, deliberately truncated.
    (tmp_path / "raw_chats.jsonl").write_text('{"id": "cut')
    extraction.extract(
        Export(spark, str(tmp_path)),
        folders.complete,
        folders.quarantine,
        ["chats"],
        months,
    )
    rejects = quarantine_table(spark, folders.quarantine, "raw_chats").read()
    assert collect_sorted_tuples(rejects, "reason", "line") == [
        ("malformed_json", '{"id": "cut')
    ]


def test_rebuild_detects_exchange_rate_change_and_preserves_table_on_failure(
    spark, export, folders, monkeypatch
):
    Path(export.folder, "exchange_rates.parquet").unlink()
    rate_file = Path(export.folder, "exchange_rates", "JPY")
    editions = open_editions(spark, folders)
    rate_file.parent.mkdir()
    for rate in (1, 2):
        rate_file.write_text(f"{rate}.0")
        build_dataset(export, folders, PRIVACY)
        assert collect_sorted_tuples(
            editions["elements"]["superchat_stats"].read(), "totalSC"
        ) == [(500 * rate,)]

    bans = collect_sorted_tuples(editions["standard"]["ban_events"].read())
    monkeypatch.setitem(STANDARD_TRANSFORMS, "ban_events", failing)
    with pytest.raises(Exception, match="made-up failure"):
        build_dataset(export, folders, OTHER_PRIVACY)
    assert (
        collect_sorted_tuples(
            spark.read.parquet(editions["standard"]["ban_events"].path)
        )
        == bans
        != []
    )


def test_salts_are_never_mixed(spark, export, folders):
    build_dataset(export, folders, PRIVACY)
    public_chats = open_editions(spark, folders)["standard"]["chats"]
    rates = export.read("exchange_rates")
    original_rows = collect_sorted_tuples(public_chats.read())
    staging = extraction.extract(export, folders.staging, folders.quarantine)

    with pytest.raises(publication.PrivacyError):
        publication.publish_editions(
            staging, rates, folders, OTHER_PRIVACY, Months("2022-06")
        )
    with pytest.raises(publication.PrivacyError):
        erase_viewers(folders, export.read("erasure_requests"), rates, OTHER_PRIVACY)
    assert collect_sorted_tuples(public_chats.read()) == original_rows

    publication.publish_editions(staging, rates, folders, OTHER_PRIVACY)
    assert collect_sorted_tuples(public_chats.read()) != original_rows
    build_dataset(export, folders, PRIVACY)
    assert collect_sorted_tuples(public_chats.read()) == original_rows


def test_interrupted_erasure_resumes_and_removes_all_viewer_data(
    spark, export, folders, monkeypatch
):
    build_dataset(export, folders, PRIVACY)
    editions = open_editions(spark, folders)
    june_files = list_data_files(f"{folders.complete}/chats.parquet/period=2022-06")
    inputs = (
        create_df(spark, "authorChannelId string", [("private-id",)]),
        export.read("exchange_rates"),
        PRIVACY,
    )

    def fail_on_complete_edition(rows):
        assert "body" not in rows.columns, "made-up failure"
        return rows

    with monkeypatch.context() as patched, pytest.raises(
        AssertionError, match="made-up failure"
    ):
        patched.setattr(
            "chatledger.jobs.erasure.balanced_by_month", fail_on_complete_edition
        )
        erase_viewers(folders, *inputs)
    erase_viewers(folders, *inputs)

    assert collect_sorted_tuples(
        publication.build_manifest(editions),
        "edition",
        "tableName",
        "period",
        "rowCount",
    ) == [
        ("complete", "chats", "2022-06", 1),
        ("complete", "deletion_events", "all", 1),
        ("elements", "channels", "all", 1),
        ("elements", "chat_stats", "all", 1),
        ("standard", "chats", "2022-06", 1),
        ("standard", "deletion_events", "all", 1),
    ]
    assert "private" not in str(
        [pq.read_table(file).to_pylist() for file in list_data_files(folders.complete)]
    )
    assert (
        list_data_files(f"{folders.complete}/chats.parquet/period=2022-06")
        == june_files
    )


def test_erasure_and_report_scan_unaffected_partition_once_per_edition(
    spark, folders, tmp_path
):
    unaffected_chats = [chat(timestamp=JUNE) for _ in range(2000)]
    folder = write_export(
        tmp_path / "export",
        raw_chats=[
            chat(timestamp=MAY, **PII_FIELDS),
            chat(timestamp=MAY),
            *unaffected_chats,
        ],
        erasure_requests=[(0, "private-id")],
    )

    _, build_rows_read = measure_rows_read(
        spark, lambda: build_dataset(Export(spark, folder), folders, PRIVACY)
    )
    report, total_rows_read = measure_rows_read(
        spark, lambda: collect_sorted_tuples(releases.erase_viewers(spark, folder))
    )

    assert ("standard", "chats", "2022-05", 2, 1, 2, 1) in report
    assert ("standard", "chats", "2022-06", 2000, 2000, 1, 1) in report
    assert (
        2 * len(unaffected_chats)
        <= total_rows_read - build_rows_read
        < 3 * len(unaffected_chats)
    )


@pytest.mark.parametrize(
    "requested",
    [[], [None, "unknown"], ["private-id", "private-id", None, "undated", "U1"]],
)
def test_erasure_report_handles_duplicates_null_timestamps_and_emptied_partitions(
    spark, tmp_path, requested
):
    duplicate_chat = chat(timestamp=MAY, **PII_FIELDS)
    folder = write_export(
        tmp_path / "export",
        raw_chats=[
            duplicate_chat,
            duplicate_chat,
            chat(timestamp=JUNE),
            chat(authorChannelId=None),
        ],
        raw_superchats=[superchat(timestamp=JUNE, **PII_FIELDS)],
        raw_bans=[
            ban("private-id", timestamp=JUNE),
            ban("undated", timestamp=None),
            ban("u1"),
            ban(None),
        ],
        raw_deletions=[deletion("c1")],
        erasure_requests=list(enumerate(requested)),
    )
    assert_matches_sql(
        releases.erase_viewers(spark, folder), releases.ERASE_VIEWERS_SQL, folder
    )


def test_erasure_covers_partition_present_only_in_standard_edition(
    spark, export, folders
):
    build_dataset(export, folders, PRIVACY)
    editions = open_editions(spark, folders)
    requests = create_df(spark, "authorChannelId string", [("private-id",)])
    chats = editions["complete"]["chats"]
    chats.replace(chats.read(Months("2022-06")))

    scan_report = erase_viewers(
        folders, requests, export.read("exchange_rates"), PRIVACY
    )

    assert collect_sorted_tuples(editions["standard"]["chats"].read(), "period") == [
        ("2022-06",)
    ]
    assert collect_sorted_tuples(scan_report.filter("tableName = 'chats'")) == [
        ("standard", "chats", "2022-05", True, 1, 1)
    ]


def test_erasure_counts_avoid_shuffling_every_chat_of_high_volume_viewer(
    spark, folders, tmp_path
):
    export = Export(
        spark,
        write_export(tmp_path / "export", raw_chats=[chat() for _ in range(100_000)]),
    )
    build_dataset(export, folders, PRIVACY)
    inputs = (
        create_df(spark, "authorChannelId string", [("unknown",)]),
        export.read("exchange_rates"),
        PRIVACY,
    )

    scan_report, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: erase_viewers(folders, *inputs, count_all=True)
    )

    assert (
        collect_sorted_tuples(scan_report, "affected", "rows", "viewers")
        == [(False, 100_000, 1)] * 2
    )
    assert shuffle_bytes < 10_000


def test_package_stays_in_sync_with_edition_and_is_valid_publish_source(
    spark, export, folders, tmp_path
):
    build_dataset(export, folders, PRIVACY)
    editions = open_editions(spark, folders)
    targets = Folders.under(str(tmp_path / "package"))
    release.package(editions["complete"], targets.staging)
    publication.publish_monthly_files(
        targets.staging, export.read("exchange_rates"), targets, PRIVACY, Months("*-05")
    )
    assert list_stored_months(spark, targets.standard, "chats") == ["2022-05"]
    assert (
        pq.read_table(f"{targets.staging}/chats_2022-05.parquet").column_names
        == list(schemas.CHATS)[:-1]
    )

    chats = editions["complete"]["chats"]
    chats.replace(chats.read(Months("2022-06")))
    assert ("chats_2022-05.parquet",) not in collect_sorted_tuples(
        release.package(editions["complete"], targets.staging), "fileName"
    )

    for _ in range(2):
        release.package_elements(editions["elements"], str(tmp_path / "csv"))
    lines = (tmp_path / "csv" / "chat_stats.csv").read_text().splitlines()
    assert lines == [
        ",".join(schemas.CHAT_STATS),
        "A,2022-05,1,0,1,0,1,0",
        "A,2022-06,1,0,1,0,0,0",
    ]
