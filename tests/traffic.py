"""Helpers for measuring a job's input rows and shuffle size, and for generating large text payloads."""

import random
import string
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path
from unittest import mock

from pyspark.sql import SparkSession

from chatledger.session import session_settings


def generate_random_texts(count: int, length: int) -> list[str]:
    """Generate test strings of random letters and spaces that compress poorly."""
    rng = random.Random(0)
    return [
        "".join(rng.choices(string.ascii_lowercase + " " * 4, k=length))
        for _ in range(count)
    ]


def measure_rows_read(
    spark: SparkSession, job: Callable[[], object]
) -> tuple[object, int]:
    """Run a job and return its result and the number of rows its tasks read from files."""
    scala_sc = spark.sparkContext._jsc.sc()
    first_stage_id = scala_sc.dagScheduler().nextStageId()
    result = job()
    scala_sc.listenerBus().waitUntilEmpty()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, scala_sc.dagScheduler().nextStageId()),
    )
    return result, sum(
        scala_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def measure_shuffle_bytes(
    spark: SparkSession, job: Callable[[], object]
) -> tuple[object, int]:
    """Run a job with automatic broadcast joins disabled and return its result and total shuffle file size."""
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    file_sizes = {}
    finished = False
    shuffle_cleanup_disabled = mock.patch("chatledger.workspace._FREE_SHUFFLES", {})
    auto_broadcast_disabled = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with shuffle_cleanup_disabled, auto_broadcast_disabled, ThreadPoolExecutor(
        1
    ) as pool:
        future = pool.submit(job)
        # Spark can delete unreferenced shuffle files on any garbage collection, so poll their sizes while the job runs.
        while not finished:
            finished = bool(wait([future], timeout=0.05).done)
            for file in list_shuffle_files() - existing_files:
                with suppress(FileNotFoundError):
                    file_sizes[file] = file.stat().st_size
    return future.result(), sum(file_sizes.values())
