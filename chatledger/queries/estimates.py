"""Approximate queries based on data sketches."""

from pyspark.sql import DataFrame, SparkSession

from chatledger.events import Events
from chatledger.plans import sketches
from chatledger.sources import files
from chatledger.sources.tables import MonthlyTable, ParquetTable, balanced_by_month
from chatledger.workspace import create_scratch_dir


def approx_unique_chatters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sketch per channel and month, then estimate distinct chatters over any time range."""
    monthly_sketches = sketches.build_audience_sketches(
        Events(spark, data_dir).chats, ["channelId", "period"]
    )
    table = MonthlyTable(spark, _sketch_path(spark), dict(monthly_sketches.dtypes))
    table.refresh(balanced_by_month(monthly_sketches))
    return sketches.estimate_chatters(table.read())


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sketch per channel, then estimate pairwise audience overlap."""
    channel_sketches = sketches.build_audience_sketches(
        Events(spark, data_dir).chats, ["channelId"]
    )
    table = ParquetTable(spark, _sketch_path(spark), dict(channel_sketches.dtypes))
    table.replace(channel_sketches)
    return sketches.estimate_overlap(table.read())


def approx_superchat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and other quantiles of superchat amounts, per month and overall."""
    return sketches.estimate_payment_quantiles(Events(spark, data_dir).payments)


def approx_frequent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's most frequent messages, such as catchphrases and mass spam."""
    return sketches.estimate_frequent_messages(Events(spark, data_dir).chats)


def _sketch_path(spark: SparkSession) -> str:
    return files.join(create_scratch_dir(spark, "sketches"), "audiences.parquet")
