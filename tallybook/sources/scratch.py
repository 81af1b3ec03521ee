"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallybook.errors import LocationError
from tallybook.sources.files import HadoopFileSystem

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_removals", default=None
)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir``, kept until the application or ``scratch_scope`` ends."""
    scratch_root = _get_scratch_root(spark)
    folder, cleanup = HadoopFileSystem(spark, scratch_root).temporary_folder(
        scratch_root, f"tallybook-{purpose}"
    )
    if (stack := _cleanup_stack.get()) is not None:
        stack.callback(cleanup)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created within the block on exit, so they do not accumulate in long runs."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make the session delete each action's shuffle files as soon as the action completes.

    Otherwise they remain until the driver runs garbage collection, and accumulate across a multi-step job.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, to avoid recomputing a reused result.

    The table survives executor loss, supports column pruning for each reader, and has a known size that
    Spark uses to decide whether to broadcast it.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise LocationError(
            "set spark.checkpoint.dir to a folder that the whole cluster shares"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='tallybook-')}"
