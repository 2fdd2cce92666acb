"""Spark session setup and the shared directory for intermediate data."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from rentlake.sources.files import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_ROWS_PER_TASK = 1_000_000

_SCRATCH_DIR: ContextVar[str | None] = ContextVar("scratch_folder", default=None)

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew from the skew join optimization.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Streaming queries keep one state row per property, which is too much state for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A build generates several hundred classes. Cache them to avoid recompiling across actions and batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Avoid rendering the full plan of every stage for the Spark UI, which is disabled. ``explain`` is not affected.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every expression doubles the time it takes to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project's default configuration, overridden by ``conf``."""
    builder = SparkSession.builder.appName("rentlake").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rentlake-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. Its contents are deleted when the application exits."""
    return f"{_SCRATCH_DIR.get() or _get_app_dir(spark, get_shared_dir(spark))}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place shared paths created in this context under a scratch directory that is deleted on exit."""
    scratch_dir = Folder(spark, new_shared_path(spark, "scratch"))
    token = _SCRATCH_DIR.set(scratch_dir.path)
    try:
        with scratch_dir.created_for_a_while():
            yield
    finally:
        _SCRATCH_DIR.reset(token)


def estimate_num_partitions(
    spark: SparkSession, row_count: int, min_rows_per_task: int
) -> int:
    """Return a partition count that uses all cores, for work that scales with row count rather than data size."""
    target_partitions = max(
        spark.sparkContext.defaultParallelism, ceil(row_count / MAX_ROWS_PER_TASK)
    )
    return max(1, min(target_partitions, ceil(row_count / min_rows_per_task)))


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle.

    Waits for all actions to finish, then returns their results or raises the first error in submission order.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


@cache
def _get_app_dir(spark: SparkSession, parent: str) -> str:
    app_dir = Folder(spark, f"{parent}/rentlake-{uuid.uuid4().hex}")
    app_dir.create_until_exit()
    return app_dir.path
