"""Weighted sampling with replacement.

Each member is assigned a cumulative weight interval as wide as its integer ``weight``, and each draw
selects the interval containing a sampled point. Points are hashed from the seed and the draw's key, so
they are deterministic regardless of row order or task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginmill.operators.joins import interval_join
from marginmill.operators.ordering import with_running_totals
from marginmill.scratch import materialize

DEFAULT_SEED = 42


def _filter_positive_weights(members: DataFrame, *columns: str) -> DataFrame:
    return materialize(members.filter(F.col("weight") > 0).select(*columns, "weight"))


def _build_weight_intervals(
    members: DataFrame, order_by: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    cumulative = with_running_totals(
        members, order_by, {"end": F.col("weight")}, group_cols
    )
    return cumulative.withColumn(
        "start", F.col("end") - F.col("weight")
    ).withColumnRenamed("final_end", "length")


def _sample_point(seed: int, *key_cols: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), *key_cols), "length")


def weighted_sample(
    members: DataFrame,
    key: str,
    group_cols: Sequence[str],
    draws: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``draws`` members from each group, with probability proportional to weight."""
    members = _filter_positive_weights(members, key, *group_cols)
    points = (
        members.groupBy(*group_cols)
        .agg(F.sum("weight").alias("length"))
        .withColumn("draw_no", F.explode(F.sequence(F.lit(1), F.lit(draws), F.lit(1))))
        .withColumn("point", _sample_point(seed, *group_cols, "draw_no"))
    )
    bucket_width = F.ceil(F.col("length") / draws)
    sampled = interval_join(
        points,
        _build_weight_intervals(members, [key], group_cols),
        bucket_width,
        group_cols,
    )
    return sampled.select(*group_cols, "draw_no", key, "weight")


def sample_eligible_members(
    requests: DataFrame,
    request_key: str,
    date_col: str,
    members: DataFrame,
    key: str,
    start_col: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """For each request, sample one member by weight from those with ``start_col`` on or before its ``date_col``.

    Members are sorted by ``start_col``, so those eligible on a date form a prefix of the cumulative weight
    range. Returns the requests with ``drawn_<key>`` and ``drawn_<start_col>`` added. Requests with no
    eligible member are dropped.
    """
    members = _filter_positive_weights(members, key, start_col)
    # At most one row per calendar day, regardless of input size.
    eligible_weights = (
        members.select(F.col(start_col).alias(date_col), "weight")
        .unionByName(requests.select(date_col), allowMissingColumns=True)
        .groupBy(date_col)
        .agg(F.sum("weight").alias("weight"))
        .select(
            date_col, F.sum("weight").over(Window.orderBy(date_col)).alias("length")
        )
        .filter(F.isnotnull("length"))
    )
    points = requests.join(F.broadcast(eligible_weights), date_col).withColumn(
        "point", _sample_point(seed, request_key)
    )
    aliases = {name: f"drawn_{name}" for name in (key, start_col)}
    intervals = (
        _build_weight_intervals(members, [start_col, key])
        .select(*aliases, "start", "end")
        .withColumnsRenamed(aliases)
    )
    bucket_width = members.agg(F.ceil(F.avg("weight"))).first()[0] or 1
    return interval_join(points, intervals, F.lit(bucket_width)).select(
        *requests.columns, *aliases.values()
    )
