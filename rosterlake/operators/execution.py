"""Execution utilities: materializing intermediate results, tuning parallelism and running concurrent jobs."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.filesystem import FileSystem

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    """``spark.checkpoint.dir`` or, where none is set, a folder in the SQL warehouse."""
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise ValueError(
            f"set spark.checkpoint.dir to a folder that all executors share; {warehouse} may not be one"
        )
    return f"{warehouse}/_scratch"


def create_scratch_dir(spark: SparkSession) -> str:
    """Return a new directory shared by all executors, deleted with its scratch scope or else at application exit."""
    if scope_dir := _current_scope.get():
        return f"{scope_dir}/{uuid.uuid4().hex}"
    scratch_root = _get_scratch_root(spark)
    return FileSystem(spark, scratch_root).folder_until_exit(scratch_root)


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a temporary directory shared by all executors."""
    scratch_root = _get_scratch_root(spark)
    return FileSystem(spark, scratch_root).temporary_folder(scratch_root)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in the block on exit. Use for jobs that write out their result."""
    with temporary_folder(spark) as scope_dir:
        token = _current_scope.set(scope_dir)
        try:
            yield
        finally:
            _current_scope.reset(token)


def materialize(
    rows: DataFrame, folder: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to an empty ``folder`` (by default, a new scratch directory) and read them back.

    Unlike a cache, the copy survives executor loss and truncates the lineage. Parquet also
    allows column pruning and gives the planner an actual size, rather than an estimate,
    when deciding whether to broadcast.
    """
    spark = rows.sparkSession
    path = f"{folder or create_scratch_dir(spark)}/rows"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override Spark settings for the actions in a block. Use only for settings that don't affect results."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` across the cluster before a fan-out step such as an explode.

    Adaptive query execution (AQE) coalesces partitions by input size, leaving too few tasks when each
    row is about to become dozens. An explicit partition count prevents this. The count is
    ``spark.default.parallelism``, usually one task per core, since more would only produce more files.
    Pass ``keys`` only if the next step groups by them and the previous one didn't.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def compute_task_count(spark: SparkSession, rows: int, max_rows_per_task: int) -> int:
    """Return a task count that gives each task between 10% and 100% of ``max_rows_per_task``.

    This bounds task memory for large tables and avoids writing files from every core for small ones.
    The count is rounded up to a multiple of the core count where possible, so that no core is idle.
    """
    cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(
            10 * rows // max_rows_per_task,
            cores * ceil(rows / (cores * max_rows_per_task)),
        ),
    )


def prevent_filter_pushdown(rows: DataFrame, column: str) -> DataFrame:
    """Prevent a filter on an expensive ``column``, such as a parsed date, from evaluating it twice.

    Spark pushes a filter below a projection by copying the expression, but not below a generator.
    """
    return rows.withColumn(column, F.explode(F.array(column)))


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``job`` to independent ``items`` concurrently, so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent ``jobs`` concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
