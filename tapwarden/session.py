"""Spark session setup and helpers for checkpointing, partitioning and concurrent actions."""

import logging
import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.resource import (
    ResourceProfile,
    ResourceProfileBuilder,
    TaskResourceRequests,
)
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_MAX_CONCURRENT_ACTIONS = 8


def build_session(
    name: str = "tapwarden", config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` or ``config``."""
    builder = SparkSession.builder.appName(name).config(
        map=_STARTUP_CONFIG | (config or {})
    )
    return tune_session(builder.getOrCreate())


def tune_session(spark: SparkSession) -> SparkSession:
    """Tune a session for 80-column tables without changing results or existing settings."""
    settings = {
        # The JVM does not JIT-compile larger methods, so Spark must split the code for wide rows.
        "spark.sql.codegen.hugeMethodLimit": 8000,
        # Let each task write several output partitions at once to avoid sorting wide rows.
        "spark.sql.maxConcurrentOutputFileWriters": 16,
        # Stores have one directory per batch, and by default each gets its own listing task.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": max(
            16, count_task_slots(spark)
        ),
        "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
        # A row can contain an entire histogram, and Python workers buffer several Arrow batches.
        "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    }
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def with_isolated_session(df: DataFrame, settings: dict[str, Any]) -> DataFrame:
    """Rebind ``df`` to a copy of its session so that ``settings`` do not affect other queries."""
    spark = df.sparkSession
    view_name = f"plan_{uuid.uuid4().hex}"
    session = spark.newSession()
    defaults = session.conf.getAll
    for key, value in (spark.conf.getAll | settings).items():
        if defaults.get(key) != value and session.conf.isModifiable(key):
            session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_folder(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors, set by ``spark.checkpoint.dir``.

    Falls back to a temporary directory only in local mode.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    active_dir = sc.getCheckpointDir()
    if configured_dir is not None:
        if (
            active_dir is None
            or f"{urlsplit(configured_dir).path.rstrip('/')}/" not in active_dir
        ):
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if active_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tapwarden-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path for a run under the shared scratch directory."""
    return f"{get_scratch_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, name: str, output: str | None = None
) -> str:
    """Log and return a query's output directory: ``output`` if given, otherwise a unique path."""
    folder = output or new_run_folder(spark, name)
    log.info("writing %s to %s", name, folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_scratch_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and evaluate aggregates over it in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(df.observe(observation, *metric_exprs)), observation.get


def count_task_slots(spark: SparkSession) -> int:
    """Return the number of task slots, taken from Spark's default parallelism."""
    return spark.sparkContext.defaultParallelism


def _executor_cores(spark: SparkSession) -> int:
    """Return the number of cores that every executor is known to have."""
    if _is_local(spark):
        return count_task_slots(spark)
    master_match = re.match(
        r"local-cluster\[\s*\d+\s*,\s*(\d+)", spark.sparkContext.master
    )
    return int(
        spark.conf.get("spark.executor.cores", master_match[1] if master_match else "1")
    )


def cores_per_task(spark: SparkSession, num_tasks: int) -> int:
    """Return the cores to request per task so that all ``num_tasks`` still run concurrently.

    Returns 1 under dynamic allocation, where a larger request would wait for dedicated executors,
    or if ``spark.task.cpus`` already provides multiple cores for matrix multiplication.
    """
    is_dynamic = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    if is_dynamic or int(spark.conf.get("spark.task.cpus", "1")) > 1:
        return 1
    executor_cores = _executor_cores(spark)
    num_executors = max(count_task_slots(spark) // executor_cores, 1)
    return max(executor_cores // math.ceil(num_tasks / num_executors), 1)


def max_concurrent_tasks(spark: SparkSession, task_cores: int) -> int:
    """Return the task concurrency at ``task_cores`` per task. A task cannot span executors."""
    task_cores = max(task_cores, int(spark.conf.get("spark.task.cpus", "1")))
    executor_cores = _executor_cores(spark)
    return count_task_slots(spark) // executor_cores * (executor_cores // task_cores)


def build_resource_profile(
    spark: SparkSession, task_cores: int
) -> ResourceProfile | None:
    """Return a profile reserving ``task_cores`` per task, or None for one core or local mode."""
    if task_cores == 1 or _is_local(spark):
        return None
    return (
        ResourceProfileBuilder().require(TaskResourceRequests().cpus(task_cores)).build
    )


def choose_partition_count(
    spark: SparkSession, num_rows: int, min_rows: int, max_rows: int
) -> int:
    """Choose a partition count to saturate the cluster, subject to rows-per-partition bounds."""
    target_partitions = min(math.ceil(num_rows / min_rows), count_task_slots(spark))
    return max(target_partitions, math.ceil(num_rows / max_rows), 1)


def count_scan_partitions(scan: DataFrame) -> int:
    """Return a scan's partition count without reading any data."""
    return scan.select().rdd.getNumPartitions()


def is_underpartitioned(scan: DataFrame, min_rows: int = 0) -> bool:
    """Check whether a scan has at least ``min_rows`` rows but uses at most half the task slots.

    Spark splits a small input into one partition per slot, but a Parquet row group is not
    splittable, so some may be empty. Rows are counted per partition unless partitions exceed slots.
    """
    num_slots = count_task_slots(scan.sparkSession)
    num_partitions = count_scan_partitions(scan)
    if num_partitions > num_slots or (num_partitions <= num_slots / 2 and not min_rows):
        return num_partitions <= num_slots
    partition_sizes = [
        size for _, size in scan.groupBy(F.spark_partition_id()).count().collect()
    ]
    return len(partition_sizes) <= num_slots / 2 and sum(partition_sizes) >= min_rows


def spread(scan: DataFrame, key: str = "flow_id") -> DataFrame:
    """Repartition an underpartitioned scan by a unique key ahead of expensive per-row work."""
    num_slots = count_task_slots(scan.sparkSession)
    return scan.repartition(num_slots, key) if is_underpartitioned(scan) else scan


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
