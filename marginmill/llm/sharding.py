"""Sharding by weighted rendezvous hashing (Schindelhauer and Schomaker, SPAA 2005), using only DataFrame functions.

Each record's key is scored against every shard and assigned to the highest-scoring one. A shard's scores do not
depend on other shards, so adding, retiring or reweighting a shard only moves records into or out of that shard.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginmill.files import escape_glob
from marginmill.llm.frames import (
    wrap_rows,
    quoted,
    unwrap_rows,
    get_shuffle_partitions,
    with_position,
)

# Slices are hash-partitioned across tasks; using several per task balances the load.
_SLICES_PER_TASK = 4


def _array_literal(values: Sequence[float]) -> Column:
    """Build an array literal whose values are sent to the JVM in a single call, regardless of shard count."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<double>")


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard for a key as an index into ``weights``. A weight of 0 retires a shard.

    Keys are hashed as strings, so widening their type does not change assignments. All null keys share one shard.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard), 12) + 0.5
        ) / 2.0**52
        return F.struct((weight / -F.log(uniform)).alias("score"), shard.alias("shard"))

    return F.array_max(F.transform(_array_literal(weights), score_shard))["shard"]


def assign_shards(
    records: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    identity: str | None = None,
) -> DataFrame:
    """Add each record's ``shard`` and its ``slot`` within the shard, contiguous from 0 in shuffled order.

    ``key`` determines the shard. If many records share a key, such as a host, pass a column that distinguishes
    them as ``identity``: it determines the order and distributes a shard's work across tasks.

    Null keys and duplicate rows are retained, each in its own slot; ties are broken by the remaining columns.
    Text is passed through, so null, empty and long texts get no special handling. Empty input produces empty
    output. Other columns are preserved unless overwritten by a result column.
    """
    wrapped_df = wrap_rows(
        records,
        shard=shard_for_key(quoted(key), weights),
        identity=quoted(identity or key).cast("string"),
    )
    # With skewed keys, any shard can receive most of the records regardless of its weight.
    expected_share = (
        F.lit(1) if identity else _array_literal(weights)[F.col("shard")] / sum(weights)
    )
    num_slices = F.ceil(
        expected_share * _SLICES_PER_TASK * get_shuffle_partitions(records)
    )
    positioned_df = with_position(
        wrapped_df, "shard", F.xxhash64("identity"), num_slices, size=F.lit(1)
    )
    return unwrap_rows(
        positioned_df.withColumnRenamed("position", "slot"), "shard", "slot"
    )


def write_shards(assigned_df: DataFrame, path: str) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory as ``shard=<n>/*.parquet`` and read it back.

    Each file is sorted by slot. A large shard spans multiple files, written by different tasks.
    """
    assigned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path, compression="zstd")
    written_df = assigned_df.sparkSession.read.schema(assigned_df.schema).parquet(
        escape_glob(path)
    )
    return written_df.select(*map(quoted, assigned_df.columns))


def find_moved_records(
    records: DataFrame,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the records reassigned by a change in shards or weights, with ``from_shard`` and ``to_shard``."""
    assignments_df = wrap_rows(
        records,
        from_shard=shard_for_key(quoted(key), old_weights),
        to_shard=shard_for_key(quoted(key), new_weights),
    )
    return unwrap_rows(
        assignments_df.filter("from_shard != to_shard"), "from_shard", "to_shard"
    )
