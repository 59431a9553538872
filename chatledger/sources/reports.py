"""Write CSV reports of job findings and metrics for pipeline operators."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chatledger.sources import files
from chatledger.sources.tables import CsvTable

logger = logging.getLogger(__name__)


def write_report(df: DataFrame, folder: str, name: str) -> CsvTable:
    """Write ``<name>.csv`` to ``folder``, overwriting any existing report."""
    report = CsvTable(
        df.sparkSession, files.join(folder, f"{name}.csv"), dict(df.dtypes)
    )
    report.replace(df)
    return report


def report_findings(findings: DataFrame, folder: str, name: str) -> int:
    """Write rows that need review, log a warning if there are any, and return the row count."""
    observation = Observation()
    report = write_report(
        findings.observe(observation, F.count("*").alias("rows")), folder, name
    )
    if observation.get["rows"]:
        logger.warning(
            "%s: %d found, listed in %s", name, observation.get["rows"], report.path
        )
    return observation.get["rows"]


def report_metrics(
    spark: SparkSession, metrics: Mapping[str, float | None], folder: str
) -> None:
    """Log a model's evaluation metrics and write them to ``metrics.csv``."""
    logger.info("Metrics of %s: %s", folder, dict(metrics))
    metric_columns = [
        F.lit(value).cast("double").alias(name) for name, value in metrics.items()
    ]
    write_report(spark.range(0, 1, 1, 1).select(*metric_columns), folder, "metrics")
