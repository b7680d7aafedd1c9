"""Helpers for Spark session setup, the cluster's shared scratch folder and concurrent Spark actions."""

import math
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# These settings affect performance only, not results.
RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics that let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A refresh runs many streams with similar plans. These two settings let them share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Without its native library, Hadoop forks a process for every local file that it creates or renames.
# These settings skip checksum files and symlink checks, and list local folders without a Spark job.
LOCAL_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.shuffle.partitions": "8",
}

# Spark sizes tasks by compressed bytes, but the feeds' short records expand about 25x when a task sorts them.
TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "24m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_INPUT_BYTES_PER_PARTITION = 4 << 20
_TASK_SIZING_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("tillworks").config(map=RECOMMENDED_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def set_default(spark: SparkSession, name: str, value: str) -> None:
    """Set a session config if it is unset. It is never reverted, since other threads may already rely on it."""
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, value)


def configure_task_sizes(spark: SparkSession, input_bytes: int) -> None:
    """Scale the task count, rather than the task size, with the input. Explicit task size settings are preserved.

    The initial shuffle partition count only increases; AQE coalesces the partitions for smaller feeds.
    """
    target_partitions = math.ceil(input_bytes / _INPUT_BYTES_PER_PARTITION)
    if target_partitions <= 1:
        return
    with _TASK_SIZING_LOCK:
        for name, value in TASK_SIZE_SETTINGS.items():
            set_default(spark, name, value)
        current_partitions = spark.conf.get(
            INITIAL_PARTITIONS_SETTING, None
        ) or spark.conf.get("spark.sql.shuffle.partitions")
        if target_partitions > int(current_partitions):
            spark.conf.set(INITIAL_PARTITIONS_SETTING, target_partitions)


def get_split_bytes(spark: SparkSession) -> int:
    """Return the session's maximum split size for file scans, in bytes."""
    size = spark.conf.get("spark.sql.files.maxPartitionBytes").strip().lower()
    number, unit = re.match(r"(\d+)([kmgtp])?", size).groups("b")
    return int(number) * 1024 ** "bkmgtp".index(unit)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder, which is accessible to all executors and survives executor loss.

    Only a local session may fall back to a temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_path:
        return configured_path
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that the whole cluster can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillworks-"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a folder or schema name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def scratch_folder(spark: SparkSession) -> str:
    """Return the subfolder of the shared folder that holds this library's intermediate results."""
    return f"{shared_folder(spark).rstrip('/')}/tillworks"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the scratch folder."""
    return f"{scratch_folder(spark)}/{unique_name(prefix)}"


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(targets), 1)) as pool:
        futures = [pool.submit(target) for target in targets]
    return [future.result() for future in futures]
