"""Spark session configuration and concurrent execution of independent actions."""

import warnings
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings affect performance only, never query results.
TUNING_CONF = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every build-side partition is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM doesn't JIT-compile methods above this size, so such stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Above this many shuffle partitions, Spark records only the average block size, which hides skew
# from AQE. This setting records skewed block sizes accurately, but can only be set at startup.
_MAX_EXACT_STATS_PARTITIONS = 2000
_OUTLIER_SETTING = "spark.shuffle.accurateBlockSkewedFactor"
_OUTLIER_FACTOR = "5"

_DISK_SAVING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

CONCURRENT_ACTIONS = 8


def apply_tuning(spark: SparkSession) -> SparkSession:
    """Apply ``TUNING_CONF`` without overriding explicitly configured settings."""
    for key, value in TUNING_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if (
        shuffle_partitions > _MAX_EXACT_STATS_PARTITIONS
        and spark.conf.get(_OUTLIER_SETTING, None) is None
    ):
        warnings.warn(
            f"start Spark with {_OUTLIER_SETTING}={_OUTLIER_FACTOR}, or hot join keys won't be split"
        )
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session uses a ``local`` master, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_session() -> SparkSession:
    """Return the active session, or create one from the ``spark-submit`` configuration."""
    return apply_tuning(
        SparkSession.builder.appName("marginmill")
        .config(_OUTLIER_SETTING, _OUTLIER_FACTOR)
        .getOrCreate()
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def override_if_unset(
    spark: SparkSession, settings: Mapping[str, object]
) -> AbstractContextManager[None]:
    """Temporarily apply the settings not already set by the user or an enclosing block."""
    return overridden(
        spark,
        {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        },
    )


def disk_saving_mode(spark: SparkSession) -> AbstractContextManager[None]:
    """Within a ``with`` block, compress Parquet with zstd and delete shuffle files after each action.

    Shuffle files would otherwise accumulate until garbage collection.
    """
    return override_if_unset(spark, _DISK_SAVING_CONF)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small tables aren't blocked by large ones.

    Results preserve the order of ``items``. The actions inherit the caller's job group, scheduler pool and context.
    """
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame, such as a job report, from literals to avoid starting a Python worker."""
    records = F.array(*[F.struct(*map(F.lit, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(records.cast(f"array<struct<{schema}>>"))
    )
