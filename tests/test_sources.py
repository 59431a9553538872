"""Tests for data source readers and writers."""

import json
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chatledger import schemas
from chatledger.events import Events
from chatledger.functions.text import EMOJI_PLACEHOLDER
from chatledger.months import Months
from chatledger.queries.backfills import flatten_message_runs
from chatledger.sources import files
from chatledger.sources.editions import elements_edition
from chatledger.sources.export import Export, SchemaError
from chatledger.sources.loads import KeyedTable, LoadLog
from chatledger.sources.monthly_files import read_monthly_files, write_monthly_files
from chatledger.sources.tables import (
    CsvTable,
    MonthlyTable,
    ParquetTable,
    VersionedTable,
)
from chatledger.workspace import IntermediateTables, create_scratch_dir
from tests.builders import (
    at,
    ban,
    list_data_files,
    create_df,
    superchat,
    collect_sorted_tuples,
)

MONTHLY_SCHEMA = {"value": "int", "period": "string"}


@pytest.mark.parametrize(
    ("months", "chosen"),
    [
        (Months.recent(date(2022, 1, 15), 1, skip_unfinished=True), ["2021-12"]),
        (Months.recent(date(2022, 1, 1), 1), ["2021-12", "2022-01"]),
        (Months.recent(date(2022, 1, 31), 0, skip_unfinished=True), []),
        (Months.recent(date(2022, 1, 10)), ["2021-11", "2021-12", "2022-01"]),
        (Months("2022-*"), ["2022-01", "2022-02"]),
        (Months("202?-?[!1]"), ["2021-12", "2022-02"]),
        (Months("22-*"), []),
    ],
)
def test_month_filter_is_consistent_across_name_partition_and_timestamp(
    spark, months, chosen
):
    periods = ["2021-11", "2021-12", "2022-01", "2022-02"]
    df = create_df(
        spark,
        "period string, start timestamp",
        [(p, at(f"{p}-01 00:00:00")) for p in periods],
    )

    assert [period for period in periods if period in months] == chosen
    for condition in (
        months.has_period(F.col("period")),
        months.has_instant(F.col("start")),
    ):
        assert [
            period for period, _ in collect_sorted_tuples(df.filter(condition))
        ] == chosen


def test_export_raises_on_schema_mismatch_or_missing_table(spark, tmp_path):
    bans_df = create_df(spark, schemas.RAW_BANS, [ban("u1")])
    bans_df.drop("originVideoId").withColumn("channelId", F.lit(1)).write.parquet(
        f"{tmp_path}/raw_bans.parquet"
    )

    with pytest.raises(
        SchemaError,
        match="channelId is int, not string; column originVideoId is missing",
    ):
        Export(spark, tmp_path).read("raw_bans")
    with pytest.raises(FileNotFoundError, match="raw_chats"):
        Export(spark, tmp_path).read("raw_chats")


def test_export_reads_jsonl(spark, tmp_path):
    extended_json_fields = {
        "_id": {"$oid": "6229e840"},
        "timestamp": {"$date": "2022-03-10T12:00:00.250Z"},
    }
    ban_without_timestamp = {
        key: value for key, value in ban("u2").items() if key != "timestamp"
    }
    (tmp_path / "raw_superchats.jsonl").write_text(
        json.dumps(superchat(purchaseAmount=4.5, **extended_json_fields))
    )
    (tmp_path / "raw_bans.jsonl").write_text(json.dumps(ban_without_timestamp))
    events = Events(spark, tmp_path)

    assert collect_sorted_tuples(events.export.read("raw_superchats"), "_id") == [
        ("6229e840",)
    ]
    assert collect_sorted_tuples(
        events.superchats, "timestamp", "amount", "significance"
    ) == [(at(ms=250), 4.5, 3)]
    assert collect_sorted_tuples(events.bans) == [(None, "u2", "v1", "A")]


def test_export_reads_exchange_rates_and_channel_pages_from_individual_files(
    spark, tmp_path
):
    contents = {
        "exchange_rates/USD": "110.5\n",
        "exchange_rates/JPY": "1",
        "channel_pages/12.json": "[\n]",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(content)

    assert collect_sorted_tuples(Export(spark, tmp_path).read("exchange_rates")) == [
        ("JPY", 1.0),
        ("USD", 110.5),
    ]
    assert collect_sorted_tuples(Export(spark, tmp_path).read("channel_pages")) == [
        (12, None, "[\n]")
    ]


def test_reads_legacy_superchats_from_jsonl(spark, tmp_path):
    runs = [{"text": "hi"}, {"emoji": {"emojiId": "x", "isCustomEmoji": False}}]
    (tmp_path / "legacy_superchats.jsonl").write_text(
        json.dumps({"_id": "1", "runs": runs})
    )
    assert collect_sorted_tuples(flatten_message_runs(spark, tmp_path)) == [
        ("1", f"hi{EMOJI_PLACEHOLDER}", True)
    ]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(st.none() | st.text() | st.text(',"\\\r\n #\0'), min_size=30))
@example(texts=[None, "", '""', " a ", "a\r\nb", "\r", 'x\\"', "#x", "null", "名前😀"])
def test_csv_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    schema = {"first": "string", "place": "int", "last": "string"}
    df = create_df(
        spark, schema, [(text, index, text) for index, text in enumerate(texts)]
    )
    table = CsvTable(spark, str(tmp_path_factory.mktemp("csv")), schema)
    table.replace(df)
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(df)


def test_csv_writes_sorted_rows_and_appends_without_extra_header_rows(spark, tmp_path):
    table = CsvTable(spark, str(tmp_path), MONTHLY_SCHEMA, order=("period",))
    table.replace(create_df(spark, MONTHLY_SCHEMA, [(1, "2022-02"), (2, "2022-01")]))
    [csv_file] = list_data_files(tmp_path)
    table.append(create_df(spark, MONTHLY_SCHEMA, [(3, "2022-03")]))

    assert csv_file.read_text() == "value,period\n2,2022-01\n1,2022-02\n"
    assert collect_sorted_tuples(table.read(), "value") == [(1,), (2,), (3,)]


def test_reads_single_external_csv_file(spark, tmp_path):
    lines = [",".join(schemas.CHANNELS), 'A,"a, b",Alpha,Agency,,10,2,icon', ""]
    (tmp_path / "channels.csv").write_bytes("\r\n".join(lines).encode())
    channels_df = elements_edition(spark, tmp_path)["channels"].read()
    assert collect_sorted_tuples(channels_df) == [
        ("A", "a, b", "Alpha", "Agency", None, 10, 2, "icon")
    ]


def test_refresh_overwrites_or_clears_only_selected_partitions(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path), MONTHLY_SCHEMA)
    table.refresh(
        create_df(
            spark, MONTHLY_SCHEMA, [(1, "2021-12"), (2, "2022-01"), (3, "2022-02")]
        )
    )
    december_files = list_data_files(tmp_path / "period=2021-12")

    table.refresh(create_df(spark, MONTHLY_SCHEMA, [(4, "2022-01")]), Months("2022-*"))
    assert collect_sorted_tuples(table.read()) == [(1, "2021-12"), (4, "2022-01")]

    table.refresh(create_df(spark, MONTHLY_SCHEMA, []), Months("2022-*"))
    assert collect_sorted_tuples(table.read()) == [(1, "2021-12")]
    assert list_data_files(tmp_path / "period=2021-12") == december_files


def test_parquet_writes_utc_timestamps_and_preserves_session_config(spark, tmp_path):
    config_key = "spark.sql.parquet.outputTimestampType"
    original_value = spark.conf.get(config_key)
    ParquetTable(spark, str(tmp_path), {"t": "timestamp"}).replace(
        create_df(spark, "t timestamp", [(at(),)])
    )

    assert pq.read_table(tmp_path).to_pylist() == [{"t": at()}]
    assert spark.conf.get(config_key) == original_value


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(CsvTable(spark, str(tmp_path), {"id": "bigint"}))
    table.replace(spark.range(2))

    with pytest.raises(PySparkException, match="made-up failure"):
        table.replace(
            spark.range(99).filter(
                F.assert_true(F.col("id") < 98, "made-up failure").isNull()
            )
        )
    assert table.read().count() == 2

    table.replace(spark.range(3))
    assert table.read().count() == 3


def test_monthly_files_are_overwritten_by_period_and_selected_by_glob(spark, tmp_path):
    write_monthly_files(
        create_df(spark, MONTHLY_SCHEMA, [(1, "2021-12"), (2, "2022-01")]),
        tmp_path,
        "chats",
    )
    write_monthly_files(
        create_df(spark, MONTHLY_SCHEMA, [(3, "2022-01"), (3, "2022-01")]),
        tmp_path,
        "chats",
    )
    # Simulate a single Parquet file written by another tool, with an extra leading column.
    external_table = create_df(spark, "extra int, value int", [(0, 4)]).toArrow()
    pq.write_table(external_table, tmp_path / "chats_2022-02.parquet")

    def read_matching(pattern: str) -> list[tuple]:
        return collect_sorted_tuples(
            read_monthly_files(spark, tmp_path, pattern, MONTHLY_SCHEMA)
        )

    assert read_matching("chats_2022-*.parquet") == [
        (3, "2022-01"),
        (3, "2022-01"),
        (4, "2022-02"),
    ]
    assert read_matching("chats_2021-12.parquet") == [(1, "2021-12")]
    assert read_matching("superchats_*.parquet") == []


def test_upsert_keeps_latest_rows_across_compaction_and_replayed_loads(spark, tmp_path):
    schema = {"key": "string", "value": "int"}
    table = KeyedTable(spark, str(tmp_path), schema, ("key",), compact_after=2)
    loads = [
        (0, [("a", 0), ("b", 0)]),
        (1, [("a", 1)]),
        (2, [("c", 2)]),
        (2, [("c", 2)]),
        (3, [("c", 3)]),
    ]
    for load_id, rows in loads:
        table.upsert(create_df(spark, schema, rows), load_id)

    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 0), ("c", 3)]
    assert collect_sorted_tuples(table.read(before=2)) == [("a", 1), ("b", 0)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/compacted"), "key", "value"
    ) == [("a", 1), ("b", 0)]
    assert not any("load=0" in file for file in table.read().inputFiles())
    with pytest.raises(ValueError, match="checkpoint lost"):
        table.upsert(create_df(spark, schema, [("a", 9)]), 0)


def test_load_log_compacts_each_partition_independently(spark, tmp_path):
    log = LoadLog(spark, str(tmp_path), MONTHLY_SCHEMA, compact_after=3)
    for load_id in range(8):
        log.write(
            create_df(
                spark, MONTHLY_SCHEMA, [(load_id, "2022-02" if load_id else "2022-01")]
            ),
            load_id,
        )

    assert collect_sorted_tuples(log.read(), "value") == [
        (load_id,) for load_id in range(8)
    ]
    assert collect_sorted_tuples(log.read(["2022-02"], before=6), "value") == [
        (load_id,) for load_id in range(1, 6)
    ]
    assert len({file.rpartition("/")[0] for file in log.read().inputFiles()}) == 3


def test_read_falls_back_to_staged_data_after_interrupted_replace(
    spark, tmp_path, monkeypatch
):
    table = ParquetTable(spark, str(tmp_path / "table"), {"id": "bigint"})
    original_overwrite = ParquetTable._overwrite
    table.replace(spark.range(2))

    def fail_during_overwrite(self, df):
        original_overwrite(self, df.limit(0) if self == table else df)
        assert self != table, "made-up stop"

    with monkeypatch.context() as patch, pytest.raises(
        AssertionError, match="made-up stop"
    ):
        patch.setattr(ParquetTable, "_overwrite", fail_during_overwrite)
        table.replace(spark.range(3))
    assert table.read().count() == 3

    table.replace(table.read().filter("id = 2"))
    assert collect_sorted_tuples(table.read()) == [(2,)]
    assert (
        sum(pq.read_metadata(file).num_rows for file in list_data_files(tmp_path)) == 1
    )


def test_intermediate_tables_are_deleted_on_release_or_context_exit(spark):
    with IntermediateTables(spark) as intermediates:
        tables = [intermediates.store(spark.range(1)) for _ in range(2)]
        first_path, second_path = (table.inputFiles()[0] for table in tables)
        intermediates.release(tables[0])
        assert not files.exists(spark, first_path) and files.exists(spark, second_path)
    assert not files.exists(spark, second_path)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context), "step")
