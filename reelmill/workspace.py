"""Storage for intermediate results: the cluster's shared directory and small local DataFrames."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Maximum row count for keeping a result as a local DataFrame instead of writing it to storage.
LOCAL_ROWS = 50_000

# Maximum row count for broadcasting a narrow DataFrame in a join.
BROADCAST_ROWS = 200_000

# Maximum number of Spark job chains that run concurrently.
MAX_CONCURRENT_JOBS = 4

_materialized_paths: ContextVar[list[str]] = ContextVar("materialized")

Item = TypeVar("Item")
Result = TypeVar("Result")


class PartitionPlan(NamedTuple):
    """The row count (``size``), current partition count (``tasks``) and desired minimum (``wanted_tasks``)."""

    size: int
    tasks: int
    wanted_tasks: int


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _get_temp_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _get_temp_dir(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors of {master} share"
        )
    temp_dir = tempfile.mkdtemp(prefix="reelmill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's prefix in the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark).rstrip('/')}/reelmill-{app_id}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back: they are computed once and survive executor loss."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path, mode="errorifexists")
    _materialized_paths.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that :func:`materialize` created in this scope, so they don't accumulate.

    DataFrames built in the scope must be consumed before it exits.
    """
    created_paths: list[str] = []
    token = _materialized_paths.set(created_paths)
    try:
        yield
    finally:
        _materialized_paths.reset(token)
        remove_dirs(spark, created_paths)


def remove_dirs(spark: SparkSession, made: Iterable[str]) -> None:
    """Recursively delete directories. Pass only paths that the caller generated and wrote in this run."""
    for path in map(spark._jvm.org.apache.hadoop.fs.Path, made):
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize_summary(rows: DataFrame, label: str) -> DataFrame:
    """Collect a narrow, usually small result into a local DataFrame, falling back to :func:`materialize` if large."""
    # Cache so that the rows are computed once on either branch. Spark shares one cache entry between identical
    # plans, so the unique column stops this call from unpersisting another call's cache.
    cached = rows.withColumn("_owner", F.lit(uuid.uuid4().hex)).persist()
    try:
        arrow_table = cached.drop("_owner").limit(LOCAL_ROWS + 1).toArrow()
        if len(arrow_table) > LOCAL_ROWS:
            return materialize(cached.drop("_owner"), label)
        return rows.sparkSession.createDataFrame(arrow_table, rows.schema)
    finally:
        cached.unpersist()


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Hint a narrow, materialized DataFrame as the build side of a hash join.

    It is broadcast only if its row count is small enough. Spark would decide by file size, which is a poor
    estimate for highly compressed ids. Otherwise both sides are shuffled, and adaptive query execution splits
    any skewed partitions on the probe side.
    """
    is_small = rows.isLocal() or rows.count() <= BROADCAST_ROWS
    return rows.hint("broadcast" if is_small else "shuffle_hash")


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, truncating lineage and preserving partitioning."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def plan_partitions(
    rows: DataFrame, rows_per_task: int, weight: str = "1"
) -> PartitionPlan:
    """Count ``rows``, weighted by ``weight``, and choose a partition count for repeated passes over them.

    Aim for one task per core, subject to ``rows_per_task``, the minimum that justifies a task's launch overhead.
    """
    tagged = rows.selectExpr(f"{weight} AS weight", "spark_partition_id() + 1 AS task")
    size, tasks = tagged.selectExpr(
        "nvl(sum(weight), 0)", "nvl(max(task), 0)"
    ).collect()[0]
    return PartitionPlan(
        size,
        tasks,
        min(rows.sparkSession.sparkContext.defaultParallelism, size // rows_per_task),
    )


def get_max_parallelism(spark: SparkSession) -> int:
    """Return the partition count for a compute-heavy stage that Spark would otherwise size by its small input."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``work(item)`` for each item in a thread pool, submitting its Spark jobs under the caller's job group.

    A chain of jobs, such as a model fit, leaves cores idle between steps, which concurrent chains can use.
    """
    get_shared_dir(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(work), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def collect_if_small(rows: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows if there are at most ``limit``, otherwise return ``None``."""
    collected = rows.take(limit + 1)
    return collected if len(collected) <= limit else None


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of known size from small driver-side data, such as model coefficients or centres."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
