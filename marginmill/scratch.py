"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from contextvars import ContextVar
from functools import cache
from itertools import cycle
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from marginmill.files import TemporaryFolder, escape_glob
from marginmill.session import is_local_mode, overridden, override_if_unset

# Target Parquet bytes per task for ``scaled_shuffle_partitions``. The data is many times larger in a hash aggregate.
TASK_INPUT_BYTES = 8 << 20
_MAX_SHUFFLE_PARTITIONS = 2000

_application_folder = cache(TemporaryFolder)
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created inside the ``with`` block on exit, so they don't accumulate."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark))
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, valid until the scope or application ends."""
    scratch_root = _get_scratch_root(spark)
    folder = _scope_folder.get() or _application_folder(spark, scratch_root)
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex}"


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and truncate the lineage.

    Unlike a cache, the result survives executor loss, and its actual size is known when downstream joins
    are planned.
    """
    return overwrite_table(rows, scratch_path(rows.sparkSession, "table"))


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch tables.

    Each step's shuffle files are deleted as soon as its table is written, without waiting for garbage collection.
    """
    path = scratch_path(spark, "table")
    with scratch_scope(spark), overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        return overwrite_table(build_df(), path)


def scaled_shuffle_partitions(rows: DataFrame) -> AbstractContextManager[None]:
    """Scale the shuffle partition count to the input file size of ``rows`` within a ``with`` block.

    Use this for aggregations with nearly one group per row, where Spark's sizing by shuffle bytes underestimates memory.
    Scaling stops at ``_MAX_SHUFFLE_PARTITIONS``, above which Spark can't detect skew; the session config may go higher.
    """
    spark = rows.sparkSession
    paths = [escape_glob(unquote(uri)) for uri in rows.inputFiles()]
    input_bytes = (
        spark.read.format("binaryFile").load(paths).groupBy().sum("length").first()[0]
        if paths
        else 0
    )
    num_tasks = min((input_bytes or 0) // TASK_INPUT_BYTES, _MAX_SHUFFLE_PARTITIONS)
    if num_tasks < 2:
        return nullcontext()
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            num_tasks, shuffle_partitions
        ),
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": max(
            num_tasks, spark.sparkContext.defaultParallelism
        ),
    }
    return override_if_unset(spark, settings)


def make_iteration_materializer(
    spark: SparkSession,
) -> Callable[[DataFrame], DataFrame]:
    """Return a materializer that alternates between two tables; each iteration may read only the previous result."""
    paths = cycle([scratch_path(spark, "round") for _ in range(2)])
    return lambda rows: overwrite_table(rows, next(paths))
