"""Queries for publishing, packaging and comparing releases, and for erasing viewer data."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger import schemas
from chatledger.events import Events
from chatledger.jobs import build, erasure, publication, release
from chatledger.operators.joins import union_by_name, anti_join
from chatledger.plans.normalize import COLLECTIONS, COVERAGE
from chatledger.plans.standard import PrivacyConfig
from chatledger.plans.statistics import CHANNEL_MONTH_KEYS
from chatledger.queries.channels import BUILD_CHANNEL_INDEX_SQL
from chatledger.queries.defaults import FIRST_LATE_ID, TEST_SALT, create_scratch_dataset
from chatledger.queries.editions import (
    PUBLISH_STANDARD_BANS_SQL,
    PUBLISH_STANDARD_CHATS_SQL,
    PUBLISH_STANDARD_DELETIONS_SQL,
    PUBLISH_STANDARD_SUPERCHATS_SQL,
)
from chatledger.queries.extraction import EVENTS_SQL, exclude_late_arrivals
from chatledger.queries.statistics import CHAT_STATS_SQL, SUPERCHAT_STATS_SQL
from chatledger.session import write_concurrently
from chatledger.sources import files
from chatledger.sources.editions import (
    Edition,
    complete_edition,
    open_editions,
    standard_edition,
)
from chatledger.sources.export import Export
from chatledger.sources.monthly_files import read_monthly_files, write_monthly_files
from chatledger.workspace import materialize, create_scratch_dir

_PRIVACY = PrivacyConfig(TEST_SALT)
# Monthly table -> (statistics table, row count column, viewer count column).
_STATS_COLUMNS_BY_TABLE = {
    "chats": ("chat_stats", "chats", "uniqueChatters"),
    "superchats": ("superchat_stats", "superChats", "uniqueSuperChatters"),
}


def publish_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage events as flat monthly files, publish them, and compare counts across the three editions."""
    events = Events(spark, data_dir)
    folders = create_scratch_dataset(spark)
    staging_tables = complete_edition(spark, folders.staging)
    writes = [
        partial(write_monthly_files, events.chats, folders.staging, "chats"),
        partial(write_monthly_files, events.superchats, folders.staging, "superchats"),
        partial(staging_tables["ban_events"].replace, events.bans),
        partial(staging_tables["deletion_events"].replace, events.deletions),
    ]
    write_concurrently(spark, writes)
    publication.publish_monthly_files(
        folders.staging, events.export.read("exchange_rates"), folders, _PRIVACY
    )
    editions = open_editions(spark, folders)

    def compare_editions(name: str) -> DataFrame:
        complete, standard = (
            read_monthly_files(
                spark, folder, f"{name}_*.parquet", editions["standard"][name].schema
            )
            for folder in (folders.complete, folders.standard)
        )
        standard_aggs = F.count("*").alias("standardRows"), F.min(
            "authorChannelId"
        ).alias("firstPseudonym")
        stats_table, message_count_col, viewer_count_col = _STATS_COLUMNS_BY_TABLE[name]
        return (
            complete.groupBy(*CHANNEL_MONTH_KEYS)
            .agg(F.lit(name).alias("tableName"), F.count("*").alias("completeRows"))
            .join(
                standard.groupBy(*CHANNEL_MONTH_KEYS).agg(*standard_aggs),
                CHANNEL_MONTH_KEYS,
                "left",
            )
            .join(editions["elements"][stats_table].read(), CHANNEL_MONTH_KEYS, "left")
            .withColumnsRenamed(
                {message_count_col: "messages", viewer_count_col: "people"}
            )
        )

    summary_cols = [
        "completeRows",
        "standardRows",
        "firstPseudonym",
        "messages",
        "people",
    ]
    combined = union_by_name(map(compare_editions, _STATS_COLUMNS_BY_TABLE))
    return combined.select(
        "tableName",
        *CHANNEL_MONTH_KEYS,
        *summary_cols,
        "bannedChatters",
        "deletedChats",
        "totalSC",
    )


PUBLISH_MONTHLY_FILES_SQL = f"""
    SELECT tableName, channelId, period, messages AS completeRows, messages AS standardRows, firstPseudonym,
           messages, people, bannedChatters, deletedChats, totalSC
    FROM (WITH {EVENTS_SQL}
          SELECT tableName, channelId, period, min(sha1(authorChannelId || '{TEST_SALT}')) AS firstPseudonym,
                 count(*) AS messages, count(DISTINCT authorChannelId) AS people
          FROM (SELECT 'chats' AS tableName, * FROM chats
                UNION ALL BY NAME SELECT 'superchats' AS tableName, * FROM superchats)
          GROUP BY ALL)
    JOIN (SELECT 'chats' AS tableName, * FROM ({CHAT_STATS_SQL})
          UNION ALL BY NAME SELECT 'superchats' AS tableName, * FROM ({SUPERCHAT_STATS_SQL}))
    USING (tableName, channelId, period)
"""


def package_complete_and_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset, package the private Complete edition and the Elements edition, and summarise the outputs."""
    folders = create_scratch_dataset(spark)
    targets = create_scratch_dataset(spark)
    build.build_dataset(Export(spark, data_dir), folders, _PRIVACY)
    editions = open_editions(spark, folders)
    writes = [
        partial(release.package, editions["complete"], targets.complete),
        partial(release.package_elements, editions["elements"], targets.elements),
    ]
    _, elements = write_concurrently(spark, writes)

    def build_aggs(edition: str, df: DataFrame, file_name: Column) -> list[Column]:
        text_col = next(
            (column for column in ("body", "name") if column in df.columns), None
        )
        text_length = (
            F.coalesce(F.sum(F.length(text_col)), F.lit(0)) if text_col else F.lit(None)
        )
        return [
            F.lit(edition).alias("edition"),
            file_name.alias("fileName"),
            F.lit(",".join(df.columns)).alias("columnNames"),
            F.count("*").alias("rowCount"),
            F.count_distinct("channelId").alias("channels"),
            text_length.cast("bigint").alias("textLength"),
        ]

    unpartitioned = {
        ("elements", f"{name}.csv"): table.read() for name, table in elements.items()
    }
    for event_file in ("ban_events.parquet", "deletion_events.parquet"):
        unpartitioned["complete", event_file] = spark.read.parquet(
            files.join(targets.complete, event_file)
        )
    summaries = [
        df.agg(*build_aggs(edition, df, F.lit(name)))
        for (edition, name), df in unpartitioned.items()
    ]
    for name in _STATS_COLUMNS_BY_TABLE:
        if monthly_paths := list(
            files.glob_paths(spark, files.join(targets.complete, f"{name}_*.parquet"))
        ):
            df = spark.read.parquet(*monthly_paths)
            output_col = release.source_folder_name().alias("output")
            summaries.append(
                df.groupBy(output_col)
                .agg(*build_aggs("complete", df, F.col("output")))
                .drop("output")
            )
    return union_by_name(summaries)


def _output_sql(
    edition: str,
    name_sql: str,
    schema: schemas.Schema,
    from_sql: str,
    text_col: str | None = None,
) -> str:
    length_sql = f"coalesce(sum(length({text_col})), 0)" if text_col else "NULL"
    return f"""
        SELECT '{edition}' AS edition, {name_sql} AS fileName, '{",".join(schema)}' AS columnNames,
               count(*) AS rowCount, count(DISTINCT channelId) AS channels, {length_sql}::BIGINT AS textLength
        FROM {from_sql}"""


PACKAGE_COMPLETE_AND_ELEMENTS_SQL = f"WITH {EVENTS_SQL}" + " UNION ALL".join(
    [
        *(
            _output_sql(
                "complete",
                f"'{name}_' || period || '.parquet'",
                schemas.without_period(schema),
                f"{name} GROUP BY period",
                "body",
            )
            for name, schema in (
                ("chats", schemas.CHATS),
                ("superchats", schemas.SUPERCHATS),
            )
        ),
        _output_sql("complete", "'ban_events.parquet'", schemas.BANS, "bans"),
        _output_sql(
            "complete", "'deletion_events.parquet'", schemas.DELETIONS, "deletions"
        ),
        _output_sql(
            "elements",
            "'channels.csv'",
            schemas.CHANNELS,
            f"({BUILD_CHANNEL_INDEX_SQL})",
            "name",
        ),
        _output_sql(
            "elements", "'chat_stats.csv'", schemas.CHAT_STATS, f"({CHAT_STATS_SQL})"
        ),
        _output_sql(
            "elements",
            "'superchat_stats.csv'",
            schemas.SUPERCHAT_STATS,
            f"({SUPERCHAT_STATS_SQL})",
        ),
    ]
)


def erase_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset, apply erasure requests, and return row and viewer counts before and after."""
    export = Export(spark, data_dir)
    folders = create_scratch_dataset(spark)
    build.build_dataset(export, folders, _PRIVACY)
    editions = open_editions(spark, folders)
    keys = ["edition", "tableName", "period"]
    # The erasure job computes counts for tables with viewer IDs as it scans them, so only count the rest here.
    count_cols = ["rowsBefore", "viewersBefore"]
    non_personal_counts = materialize(
        _count_rows_and_viewers(
            editions, ~F.col("tableName").isin(*erasure.PERSONAL_TABLES)
        ).toDF(*keys, *count_cols)
    )
    personal_counts = erasure.erase_viewers(
        folders,
        export.read("erasure_requests"),
        export.read("exchange_rates"),
        _PRIVACY,
        count_all=True,
    ).toDF(*keys, "affected", *count_cols)
    # Avoid rereading files that the erasure did not modify.
    affected_partitions = [
        "/".join(row)
        for row in personal_counts.filter("affected").select(*keys).collect()
    ]
    needs_recount = F.concat_ws("/", *keys).isin(affected_partitions) | F.col(
        "tableName"
    ).isin("chat_stats", "superchat_stats")
    counts_after = _count_rows_and_viewers(editions, needs_recount).toDF(
        *keys, "rowsAfter", "viewersAfter"
    )

    def get_count_after(metric: str) -> Column:
        new_count = F.coalesce(f"{metric}After", F.lit(0))
        return (
            F.when(needs_recount, new_count)
            .otherwise(F.col(f"{metric}Before"))
            .alias(f"{metric}After")
        )

    counts = union_by_name([personal_counts, non_personal_counts]).join(
        counts_after, keys, "left"
    )
    return counts.select(
        *keys,
        "rowsBefore",
        get_count_after("rows"),
        "viewersBefore",
        get_count_after("viewers"),
    )


def exclude_erased_viewers(sql: str) -> str:
    """Wrap a SQL query to exclude the events of viewers who requested erasure."""
    viewer_id_cols = {
        "raw_chats": "authorChannelId",
        "raw_superchats": "authorChannelId",
        "raw_bans": "channelId",
    }
    filtered_ctes = ", ".join(
        f"{table} AS (FROM {table} r ANTI JOIN erasure_requests e ON r.{viewer_id_col} = e.authorChannelId)"
        for table, viewer_id_col in viewer_id_cols.items()
    )
    return f"WITH {filtered_ctes} FROM ({sql})"


_CENSUS_SQL = f"""
    WITH {EVENTS_SQL}
    SELECT unnest(['complete', 'standard']) AS edition, * FROM (
        SELECT 'chats' AS tableName, period, count(*) AS n, count(DISTINCT authorChannelId) AS viewers
        FROM chats GROUP BY period
        UNION ALL
        SELECT 'superchats', period, count(*), count(DISTINCT authorChannelId) FROM superchats GROUP BY period
        UNION ALL SELECT 'ban_events', 'all', count(*), count(DISTINCT authorChannelId) FROM bans
        UNION ALL SELECT 'deletion_events', 'all', count(*), NULL FROM deletions)
    UNION ALL SELECT 'elements', 'channels', 'all', count(*), NULL FROM ({BUILD_CHANNEL_INDEX_SQL})
    UNION ALL SELECT 'elements', 'chat_stats', period, count(*), sum(uniqueChatters)::BIGINT
              FROM ({CHAT_STATS_SQL}) GROUP BY period
    UNION ALL SELECT 'elements', 'superchat_stats', period, count(*), sum(uniqueSuperChatters)::BIGINT
              FROM ({SUPERCHAT_STATS_SQL}) GROUP BY period
"""
ERASE_VIEWERS_SQL = f"""
    SELECT edition, tableName, period, earlier.n AS rowsBefore, coalesce(later.n, 0) AS rowsAfter,
           earlier.viewers AS viewersBefore, coalesce(later.viewers, 0 * earlier.viewers) AS viewersAfter
    FROM ({_CENSUS_SQL}) earlier
    LEFT JOIN ({exclude_erased_viewers(_CENSUS_SQL)}) later USING (edition, tableName, period)
    WHERE earlier.n > 0
"""


def diff_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare an earlier public release with one that includes late events and excludes erased viewers."""
    old_dir = create_scratch_dir(spark, "old-release")
    new_dir = create_scratch_dir(spark, "new-release")
    exports = {
        old_dir: Export(spark, data_dir, before_id=FIRST_LATE_ID),
        new_dir: Export(spark, data_dir),
    }
    erasure_requests = exports[new_dir].read("erasure_requests")
    writes = []
    for folder, export in exports.items():
        for collection in COLLECTIONS.values():
            df = collection.normalize(
                export.read(collection.raw_table), COVERAGE
            ).accepted
            if folder == new_dir and "authorChannelId" in df.columns:
                df = anti_join(df, erasure_requests, ["authorChannelId"])
            writes.append(
                partial(
                    publication.publish_standard, collection.table, df, folder, _PRIVACY
                )
            )
    write_concurrently(spark, writes)
    return release.compare_releases(
        standard_edition(spark, old_dir), standard_edition(spark, new_dir)
    )


_RELEASE_SQL = f"""
    SELECT 'chats' AS tableName, * FROM ({PUBLISH_STANDARD_CHATS_SQL})
    UNION ALL BY NAME SELECT 'superchats' AS tableName, * FROM ({PUBLISH_STANDARD_SUPERCHATS_SQL})
    UNION ALL BY NAME SELECT 'ban_events' AS tableName, 'all' AS period, * FROM ({PUBLISH_STANDARD_BANS_SQL})
    UNION ALL BY NAME
    SELECT 'deletion_events' AS tableName, 'all' AS period, * FROM ({PUBLISH_STANDARD_DELETIONS_SQL})
"""
DIFF_RELEASES_SQL = f"""
    SELECT tableName, period, sum(earlier)::BIGINT AS oldRows, sum(later)::BIGINT AS newRows,
           sum(greatest(later - earlier, 0))::BIGINT AS added,
           sum(greatest(earlier - later, 0))::BIGINT AS removed, bool_or(earlier <> later) AS changed
    FROM (SELECT * EXCLUDE (isNew), count(*) FILTER (NOT isNew) AS earlier, count(*) FILTER (isNew) AS later
          FROM (SELECT *, false AS isNew FROM ({exclude_late_arrivals(_RELEASE_SQL)})
                UNION ALL SELECT *, true FROM ({exclude_erased_viewers(_RELEASE_SQL)}))
          GROUP BY ALL)
    GROUP BY ALL
"""


def _count_rows_and_viewers(
    editions: dict[str, Edition], predicate: Column
) -> DataFrame:
    """Count rows and viewers per edition, table and month matching ``predicate``; other event files are pruned."""
    viewer_count_cols = {
        stats_table: F.col(column)
        for stats_table, _, column in _STATS_COLUMNS_BY_TABLE.values()
    }
    combined = union_by_name(
        table.read().select(
            F.lit(edition).alias("edition"),
            F.lit(name).alias("tableName"),
            (F.col("period") if "period" in table.schema else F.lit("all")).alias(
                "period"
            ),
            viewer_count_cols.get(name, F.lit(None)).alias("people"),
            *table.schema.keys() & {"authorChannelId"},
        )
        for edition, tables in editions.items()
        for name, table in tables.items()
    )
    viewer_count = F.coalesce(
        F.sum("people"), F.nullifzero(F.count_distinct("authorChannelId"))
    )
    return (
        combined.filter(predicate)
        .groupBy("edition", "tableName", "period")
        .agg(F.count("*"), viewer_count)
    )
