"""Skew-resistant joins that stay parallel when one key holds a large share of the rows."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginmill.functions.dates import month_index

_CELLS_PER_BLOCK = 65_536


def union_all(dfs: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union DataFrames by column name. If ``pad`` is set, fill missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=pad), dfs)


def combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_all(single_row_dfs, pad=True)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def _reset_partitioning(df: DataFrame, key: str) -> DataFrame:
    """Recompute ``key`` without changing its values, so Spark no longer treats the data as partitioned by it."""
    return df.withColumn(key, F.greatest(key, key))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table that is unique on ``join_key``.

    Spark broadcasts the lookup table if its measured size is small enough. Otherwise AQE splits skewed
    keys across tasks, but only if both sides come directly from a shuffle. A table that was just
    grouped by the join key would skip that shuffle, so its partitioning is reset.
    """
    return df.join(_reset_partitioning(lookup_df, join_key), join_key, how)


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys_df``, which must have a single column of distinct keys.

    Partitioning is reset so a downstream aggregation can't reuse it, which would send a hot key to one task.
    """
    [join_key] = keys_df.columns
    return _reset_partitioning(
        lookup_join(df, keys_df, join_key, "left_semi"), join_key
    )


def disable_broadcast(exploded: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an exploded DataFrame, since Spark would use its pre-explode size estimate."""
    return exploded.hint("merge")


def as_of_join(
    events: DataFrame, history: DataFrame, join_key: str, date_col: str, value_col: str
) -> DataFrame:
    """Add the ``value_col`` in effect for each event's ``join_key`` on ``date_col``; null before the first version.

    ``history`` has ``join_key``, ``valid_from`` and ``value_col``, with one row per key and day. Closed
    periods are joined by calendar month, so each event is compared with at most 31 of them regardless
    of the length of the history.
    """
    periods = history.select(
        join_key,
        "valid_from",
        F.lead("valid_from")
        .over(Window.partitionBy(join_key).orderBy("valid_from"))
        .alias("valid_to"),
        value_col,
    )
    open_periods = periods.filter(F.isnull("valid_to")).select(
        join_key,
        F.col("valid_from").alias("_current_from"),
        F.col(value_col).alias("_current"),
    )
    closed_periods = periods.filter(F.isnotnull("valid_to")).select(
        F.col(join_key).alias("_key"),
        F.explode(F.sequence(month_index("valid_from"), month_index("valid_to"))).alias(
            "_month"
        ),
        F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"),
        F.col(value_col).alias("_closed"),
    )
    join_condition = [
        F.col(join_key) == F.col("_key"),
        month_index(date_col) == F.col("_month"),
        F.col(date_col) >= F.col("_from"),
        F.col(date_col) < F.col("_to"),
    ]
    effective_value = F.when(
        F.col(date_col) >= F.col("_current_from"), F.col("_current")
    ).otherwise(F.col("_closed"))
    joined = lookup_join(events, open_periods, join_key, "left").join(
        disable_broadcast(closed_periods), join_condition, "left"
    )
    return joined.select(*events.columns, effective_value.alias(value_col))


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    width: Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Range-join each integer ``point`` to the interval in its group where ``start <= point < end``.

    Values are binned into cells of size ``width``, starting at 0, and the cell is used as a join key.
    Each interval is exploded to one row per cell it overlaps. Long intervals are first split into
    blocks and repartitioned, so that no single task has to explode one in full.
    """

    def get_cell_index(position: Column) -> Column:
        return F.call_function("div", position, width)

    first_cell = get_cell_index(F.col("start"))
    last_cell = get_cell_index(F.col("end") - 1)
    block_end = F.least(F.col("_block") + (_CELLS_PER_BLOCK - 1), last_cell)
    binned_intervals = (
        intervals.withColumn(
            "_block",
            F.explode(F.sequence(first_cell, last_cell, F.lit(_CELLS_PER_BLOCK))),
        )
        .repartition(*group_cols, "start", "_block")
        .withColumn("_cell", F.explode(F.sequence("_block", block_end)))
    )
    return (
        points.withColumn("_cell", get_cell_index(F.col("point")))
        .join(disable_broadcast(binned_intervals), [*group_cols, "_cell"])
        .filter((F.col("point") >= F.col("start")) & (F.col("point") < F.col("end")))
        .drop("_block", "_cell")
    )
