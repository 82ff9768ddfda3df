"""Spark session setup, the shared scratch directory, and helpers for jobs that run multiple actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Builds a DataFrame on demand. Query planning is slow enough to be worth running concurrently.
Planner = Callable[[], DataFrame]

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Tuning only: none of these settings affect results.
RECOMMENDED_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("pawledger").config(
        map=RECOMMENDED_CONFIG | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data that all executors can access.

    It must be configured on a cluster. Only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pawledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory, for use when the caller gives no output path."""
    return f"{get_shared_dir(spark)}/{uuid.uuid4().hex}-{name}"


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, where it survives executor loss."""
    sc = frame.sparkSession.sparkContext
    shared_dir = get_shared_dir(frame.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return frame.checkpoint()


def materialize_to_parquet(frame: DataFrame) -> DataFrame:
    """Like :func:`cut_lineage`, but write Parquet, which suits large DataFrames and iterative jobs.

    A checkpoint inherits the size estimate of its plan, and over repeated joins that estimate grows
    without bound. A table read back from Parquet reports its actual size.
    """
    path = new_scratch_path(frame.sparkSession, "table")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def persisted(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Lost blocks are recomputed from its lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def persisted_together(
    spark: SparkSession, planners: Iterable[Planner]
) -> Iterator[list[DataFrame]]:
    """Like :func:`persisted`, for several DataFrames that are planned concurrently."""
    with ExitStack() as stack:

        def build_and_persist(planner: Planner) -> DataFrame:
            return stack.enter_context(persisted(planner()))

        yield run_concurrently(
            spark, (partial(build_and_persist, planner) for planner in planners)
        )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to keep executors busy.

    Results are returned in input order. Errors are raised only after every action has finished.
    """
    with ThreadPoolExecutor(max_workers=16) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
