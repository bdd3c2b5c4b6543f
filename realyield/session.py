"""SparkSession setup, shared scratch storage and parallelism helpers."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, closing, contextmanager
from contextvars import ContextVar, copy_context
from functools import lru_cache
from pathlib import Path
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from realyield.filesystem import TemporaryFolder

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Spark estimates a source of unknown size at Long.MaxValue, which column pruning can scale down.
_UNKNOWN_SIZE_THRESHOLD = 1 << 55
# Roughly 500,000 daily records in Parquet.
SOURCE_BYTES_PER_TASK = 8 << 20

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One load overflows the default codegen cache, so a stream would recompile its classes for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs about a millisecond per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_current_scratch_scope: ContextVar[str | None] = ContextVar(
    "scratch_scope", default=None
)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("realyield").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def add_library_to_worker_path(spark: SparkSession) -> None:
    """In local mode, default the Python workers' PYTHONPATH to the driver's location of this library."""
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.environment.setdefault(
            "PYTHONPATH", str(Path(__file__).parents[1])
        )


@lru_cache(maxsize=8)
def _get_application_dir(context: SparkContext, shared_folder: str) -> str:
    return TemporaryFolder(context, shared_folder).path


def _get_scratch_dir(spark: SparkSession) -> str:
    if _current_scratch_scope.get():
        return _current_scratch_scope.get()
    context = spark.sparkContext
    shared_folder = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if not shared_folder and not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors share."
        )
    return _get_application_dir(context, shared_folder or tempfile.gettempdir())


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path accessible to all executors, valid until the `scratch_scope` or the application ends.

    The path is under ``spark.checkpoint.dir``. A checkpoint directory is optional only in local mode,
    where all tasks share the machine's temp directory.
    """
    return f"{_get_scratch_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit, so they do not accumulate in a long-running stream."""
    with closing(
        TemporaryFolder(spark.sparkContext, _get_scratch_dir(spark))
    ) as temp_dir:
        token = _current_scratch_scope.set(temp_dir.path)
        try:
            yield
        finally:
            _current_scratch_scope.reset(token)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, delete each write's shuffle files when it finishes rather than at garbage collection."""
    return configured(spark, {_SHUFFLE_CLEANUP_CONF: "true"})


def materialize(
    df: DataFrame, name: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write `df` to shared scratch storage and read it back, passing `options` to the Parquet writer.

    This truncates lineage, survives executor loss and gives the planner an accurate size for join selection.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    df.write.options(**options).parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)


def estimate_size_bytes(df: DataFrame) -> int | None:
    """Return the planner's file-based size estimate without running a job, or None if a source's size is unknown."""
    estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimate if estimate < _UNKNOWN_SIZE_THRESHOLD else None


def get_source_size_bytes(df: DataFrame) -> int:
    """Return the total size of the sources of `df`, which joins cannot inflate. Unknown sizes count as zero."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))
    return sum(size for size in sizes if size < _UNKNOWN_SIZE_THRESHOLD)


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` by `keys` for full parallelism before a step that increases the row count.

    Adaptive query execution (AQE) sizes tasks by their input, so a small input with a large output
    would run in a single task. Spark optimizes away a repartition that matches the preceding shuffle,
    so this requests one extra wave of tasks.
    """
    spark = df.sparkSession
    return df.repartition(
        get_target_parallelism(spark) + spark.sparkContext.defaultParallelism, *keys
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` by `keys` before a sort, scaling the partition count with the source size.

    AQE only coalesces partitions, and does so by compressed size. Daily series compress so well that a single
    task would sort millions of rows. AQE still chooses the partition count when one wave of tasks is enough.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_waves = math.ceil(
        get_source_size_bytes(df) / (SOURCE_BYTES_PER_TASK * num_cores)
    )
    return (
        df.repartition(num_waves * num_cores, *keys)
        if num_waves > 1
        else df.repartition(*keys)
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions before expensive per-row work. Large scans and streams are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or 2 * df.rdd.getNumPartitions() > num_cores
        else df.repartition(num_cores)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_once: int = 8
) -> list[T]:
    """Run independent Spark actions in a thread pool so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
