"""Roster analysis based on the Elements edition's three CSV tables. No event-level data is required."""

from functools import partial

from pyspark.sql import DataFrame

from chatledger.plans import roster, statistics
from chatledger.plans.roster import STANDOUT_CHATTERS, Agency
from chatledger.session import write_concurrently
from chatledger.sources import files
from chatledger.sources.editions import elements_edition
from chatledger.sources.tables import ParquetTable


def read_panel(
    elements_path: str, excluded_channels: DataFrame, agency: Agency
) -> DataFrame:
    """Build an agency's channel-by-month panel from a stored or downloaded Elements folder."""
    tables = elements_edition(excluded_channels.sparkSession, elements_path)
    stats = statistics.combined_stats(
        tables["chat_stats"].read(), tables["superchat_stats"].read()
    )
    return roster.channel_panel(
        tables["channels"].read(), stats, excluded_channels, agency
    )


def analyze_elements(
    elements_path: str,
    output_path: str,
    excluded_channels: DataFrame,
    agency: Agency,
    period: str,
    standout_chatters: int = STANDOUT_CHATTERS,
) -> dict[str, DataFrame]:
    """Overwrite and return the ``panel``, ``rollup``, ``points`` and ``trend`` Parquet tables in ``output_path``.

    ``points`` and ``trend`` cover only the month given by ``period``.
    """
    spark = excluded_channels.sparkSession

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        table = ParquetTable(
            spark, files.join(output_path, f"{name}.parquet"), dict(df.dtypes)
        )
        table.replace(df)
        return table.read()

    panel = write_and_reload(
        "panel", read_panel(elements_path, excluded_channels, agency)
    )
    writes = [
        partial(write_and_reload, "rollup", roster.talent_rollup(panel)),
        partial(
            write_and_reload,
            "points",
            roster.population_points(panel, agency, period, standout_chatters),
        ),
    ]
    rollup, points = write_concurrently(spark, writes)
    trend = write_and_reload("trend", roster.population_trend(points))
    return {"panel": panel, "rollup": rollup, "points": points, "trend": trend}
