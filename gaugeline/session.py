"""SparkSession utilities and the shared directory for checkpoints and intermediate tables."""

from __future__ import annotations

import gc
import os
import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
MAX_COMPILED_METHOD_BYTES = 8_000

# Minimum interval between GC runs that clean up unused files, and the maximum fraction of time spent on them.
SWEEP_SECONDS, SWEEP_TIME_SHARE = 10.0, 0.03


def build_session(
    name: str, master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the project defaults. ``master`` defaults to the ``spark-submit`` value."""
    builder = SparkSession.builder.appName(name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="gaugeline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_run_path(spark: SparkSession, name: str) -> str:
    """Return a unique path for this run under the shared directory."""
    return f"{get_shared_folder(spark)}/gaugeline/{name}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files on query completion, for queries that are both built and run within this context."""
    return _override_setting(spark, SHUFFLE_CLEANUP_SETTING, "true")


def wide_row_codegen_limit(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the whole-stage codegen method size so wide schemas don't produce methods too large to JIT-compile."""
    return _override_setting(
        spark, METHOD_LIMIT_SETTING, str(MAX_COMPILED_METHOD_BYTES)
    )


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def unused_files_swept(spark: SparkSession) -> Iterator[None]:
    """Periodically trigger driver GC within this context so Spark deletes unreferenced shuffle files.

    Spark only detects these files after a driver GC, which may not run for 30 minutes on a large heap.
    """
    stop_event = threading.Event()

    def run_periodic_gc() -> None:
        interval_seconds = SWEEP_SECONDS
        while not stop_event.wait(interval_seconds):
            start_time = time.monotonic()
            gc.collect()
            spark._jvm.System.gc()
            interval_seconds = max(
                SWEEP_SECONDS, (time.monotonic() - start_time) / SWEEP_TIME_SHARE
            )

    gc_thread = threading.Thread(
        target=run_periodic_gc, name="gaugeline-sweeper", daemon=True
    )
    gc_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        gc_thread.join()


def ship_package_to_workers(spark: SparkSession) -> None:
    """Add the driver's package root to the Python workers' ``PYTHONPATH``, in case the package isn't installed."""
    worker_env = spark.sparkContext.environment
    package_root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if package_root not in paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*paths, package_root])


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if ``rows`` has at most half that many partitions."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if 2 * rows.rdd.getNumPartitions() > parallelism
        else rows.repartition(parallelism)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions. Lineage is preserved, so lost blocks can be recomputed.

    The cache is materialised eagerly; otherwise concurrent actions would each compute it on different executors.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, wait for all of them and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
