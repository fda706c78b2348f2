"""Row numbering, ranking and running totals that scale to groups of any size.

A standard window function sorts each group in a single task. These operators split a group into slices,
sort the slices in parallel, and add a per-slice offset computed from one summary row per slice.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marginmill.functions.money import zero_if_null
from marginmill.operators.joins import lookup_join, filter_by_keys
from marginmill.scratch import materialize

# Surrogate keys depend on the bucket count: changing it changes the generated keys.
_KEY_BUCKETS = 16_384

# Approximate row count at which a key skews its range partition, and the sample hits needed to flag it as hot.
HOT_KEY_ROWS = 50_000
_HOT_KEY_SAMPLE_HITS = 25


def _sum_preceding(column: Column | str, window: WindowSpec) -> Column:
    return zero_if_null(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def with_surrogate_key(df: DataFrame, natural_key: str, output_col: str) -> DataFrame:
    """Add a deterministic, gap-free surrogate key starting at 1. ``natural_key`` must be unique."""
    bucketed_df = df.withColumn(
        "_bucket", F.pmod(F.xxhash64(natural_key), F.lit(_KEY_BUCKETS))
    )
    # The unpartitioned window processes at most _KEY_BUCKETS rows, regardless of input size.
    offsets_df = (
        bucketed_df.groupBy("_bucket")
        .count()
        .select(
            "_bucket",
            _sum_preceding("count", Window.orderBy("_bucket")).alias("_offset"),
        )
    )
    return (
        bucketed_df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy("_bucket").orderBy(natural_key)),
        )
        .join(offsets_df, "_bucket")
        .select((F.col("_offset") + F.col(output_col)).alias(output_col), *df.columns)
    )


def _with_range_slice(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows and add ``_slice``, a struct of the partition ID and grouping columns.

    Spark resamples range boundaries for each query plan, so the result is materialized to keep them stable.
    """
    slice_id = F.struct(F.spark_partition_id().alias("_number"), *by)
    return materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_slice", slice_id)
    )


def _group_slice_window(by: Sequence[str], *extra_cols: str) -> WindowSpec:
    return Window.partitionBy(*[f"_slice.{name}" for name in by], *extra_cols)


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total ``<name>`` and a group total ``final_<name>`` for each entry in ``values``.

    Running totals include the current row, so summing a constant 1 yields row numbers. ``order_by`` must
    have no ties within a group.
    """
    sliced_df = _with_range_slice(df.withColumns(dict(values)), by, order_by)
    group_window = _group_slice_window(by)
    offsets_df = (
        sliced_df.groupBy("_slice")
        .agg(*[F.sum(name).alias(name) for name in values])
        .select(
            "_slice",
            *[
                _sum_preceding(name, group_window.orderBy("_slice._number")).alias(
                    f"_before_{name}"
                )
                for name in values
            ],
            *[F.sum(name).over(group_window).alias(f"final_{name}") for name in values],
        )
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced_df.withColumns(
            {name: zero_if_null(F.sum(name).over(running_window)) for name in values}
        )
        .join(offsets_df, "_slice")
        .withColumns({name: F.col(f"_before_{name}") + F.col(name) for name in values})
        .drop("_slice", *[f"_before_{name}" for name in values])
    )


def with_rank(
    df: DataFrame, score: Column, output_col: str, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the rank as ``output_col`` (1 plus the number of lower-scoring rows in the group) and ``group_size``.

    Scores must not be null. ``key`` uniquely identifies rows, so large sets of ties can be split across slices.
    """
    sliced_df = _with_range_slice(
        df.drop("group_size").withColumn("_score", score), by, ["_score", key]
    )
    group_window = _group_slice_window(by).orderBy("_slice._number")
    max_score_window = _group_slice_window(by, "highest").orderBy("_slice._number")
    has_boundary_tie = F.lag("highest").over(group_window) == F.col("lowest")
    offsets_df = (
        sliced_df.groupBy("_slice", "_score")
        .count()
        .groupBy("_slice")
        .agg(
            F.sum("count").alias("size"),
            F.min("_score").alias("lowest"),
            F.max("_score").alias("highest"),
            F.max_by("count", "_score").alias("closing_ties"),
        )
        .withColumn("closing_ties", F.sum("closing_ties").over(max_score_window))
        .select(
            "_slice",
            _sum_preceding("size", group_window).alias("_before"),
            F.when(has_boundary_tie, F.lag("closing_ties").over(group_window))
            .otherwise(0)
            .alias("_tied_before"),
            F.sum("size").over(_group_slice_window(by)).alias("group_size"),
        )
    )
    preceding_tie_count = F.when(
        F.col(output_col) == 1, F.col("_tied_before")
    ).otherwise(0)
    return (
        sliced_df.withColumn(
            output_col, F.rank().over(Window.partitionBy("_slice").orderBy("_score"))
        )
        .join(offsets_df, "_slice")
        .withColumn(
            output_col, F.col("_before") + F.col(output_col) - preceding_tie_count
        )
        .drop("_slice", "_score", "_before", "_tied_before")
    )


def combine_by_key_range(
    df: DataFrame, key: str, combine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Reduce to one row per ``key`` with ``combine``, using a single shuffle that range-partitions by the key.

    Range partitioning co-locates adjacent keys, so the output compresses better than with hash partitioning.
    ``combine`` must preserve the columns and accept its own output, because it also pre-aggregates hot keys
    so that each task reduces them locally. Hot key detection affects only task skew, never the result.
    """
    sample_counts_df = (
        df.select(key)
        .sample(_HOT_KEY_SAMPLE_HITS / HOT_KEY_ROWS, seed=0)
        .groupBy(key)
        .count()
    )
    hot_keys_df = materialize(
        sample_counts_df.filter(F.col("count") >= _HOT_KEY_SAMPLE_HITS).select(key)
    )
    if not hot_keys_df.isEmpty():
        df = lookup_join(df, hot_keys_df, key, "left_anti").unionByName(
            combine(filter_by_keys(df, hot_keys_df))
        )
    return combine(df.repartitionByRange(key))


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with their row number in ``place``. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )
