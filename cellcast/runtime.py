"""Spark runtime utilities: shared storage, checkpointing, size limits and concurrent actions."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from functools import lru_cache, partial, wraps
from statistics import median_low
from threading import Condition, Lock
from typing import Any

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellcast.filesystem import remove_at_exit

logger = logging.getLogger(__name__)

_CHECKPOINT_SETUP_LOCK = Lock()
_MAX_CONCURRENT_ACTIONS = 8

_CACHE_FREED = Condition()
_CACHE_RESERVATIONS: list[int] = []

# Feature columns are mostly dictionary-encoded, and Parquet's default codec compresses the indices poorly.
COMPACT_CODEC = "zstd"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a broadcast lookup. Larger lookups use a shuffle join."""
    return int(spark.conf.get("spark.cellcast.broadcastBytes", str(32 * 2**20)))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may process. Larger groups are split."""
    return int(spark.conf.get("spark.cellcast.taskRows", "100000"))


def get_max_plain_csv_rows(spark: SparkSession) -> int:
    """Return the row limit for exporting a matrix as uncompressed CSV. Larger exports use compressed part files."""
    return int(spark.conf.get("spark.cellcast.plainCsvRows", "1000000"))


def get_cache_capacity_bytes(spark: SparkSession) -> int:
    """Estimate the total executor storage memory for cached data.

    Spark's executor list includes the driver, which only runs tasks when there are no other executors.
    """
    memory_sizes = [
        executor.totalOnHeapStorageMemory()
        for executor in spark._jsc.sc().statusTracker().getExecutorInfos()
    ]
    return (
        median_low(memory_sizes) * (len(memory_sizes) - 1)
        if len(memory_sizes) > 1
        else sum(memory_sizes)
    )


@contextmanager
def room_in_cache(spark: SparkSession, size: int) -> Iterator[None]:
    """Reserve ``size`` bytes of cache, blocking until they fit alongside other threads' reservations.

    A reservation that exceeds the total capacity is granted only when no others are held.
    """
    with _CACHE_FREED:
        _CACHE_FREED.wait_for(
            lambda: not _CACHE_RESERVATIONS
            or sum(_CACHE_RESERVATIONS) + size <= get_cache_capacity_bytes(spark)
        )
        _CACHE_RESERVATIONS.append(size)
    try:
        yield
    finally:
        with _CACHE_FREED:
            _CACHE_RESERVATIONS.remove(size)
            _CACHE_FREED.notify_all()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_SETUP_LOCK:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if shared_dir is None:
            if not sc.master.startswith("local"):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder on storage that all executors share."
                )
            shared_dir = tempfile.mkdtemp(prefix="cellcast-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return ``output_dir`` if provided, otherwise a new path in the shared directory."""
    output_path = str(output_dir) if output_dir else new_shared_path(spark, prefix)
    logger.info("Writing to %s", output_path)
    return output_path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a narrow DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), codec: str | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Unlike :func:`checkpoint`, allows column and partition pruning."""
    spark = df.sparkSession
    path = new_shared_path(spark, "table")
    df.write.partitionBy(*partition_by).parquet(
        path, mode="errorifexists", compression=codec
    )
    remove_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input has at most half that many partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows, strict=True)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in columns], names=struct_type.names),
        struct_type,
    )


def once_per_context(build: Callable[[], Any]) -> Callable[[], Any]:
    """Memoize a function per SparkContext, since the JVM objects in its result share the context's lifetime."""
    cached_build = lru_cache(maxsize=1)(lambda sc: build())
    return wraps(build)(lambda: cached_build(SparkContext.getOrCreate()))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that one action's straggler tasks do not block the others.

    If an action fails, the others are cancelled and its exception is raised.
    """
    job_tag = f"cellcast-{uuid.uuid4().hex}"

    def run_with_job_tag(action: Callable[[], Any]) -> Any:
        spark.sparkContext.addJobTag(job_tag)
        return action()

    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_job_tag), action)
            for action in actions
        ]
        done, pending = wait(futures, return_when=FIRST_EXCEPTION)
        while pending:
            spark.sparkContext.cancelJobsWithTag(job_tag)
            pending = wait(
                [future for future in pending if not future.cancel()], timeout=0.5
            ).not_done
    return [future.result() for future in futures if future in done]


def map_concurrently(
    spark: SparkSession, action: Callable[[Any], Any], items: Iterable[Any]
) -> list[Any]:
    """Run one Spark action per item concurrently and return the results in input order."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
