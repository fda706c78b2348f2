"""Compute one period of an earliest-deadline-first Pfair schedule, processing slot ranges in parallel.

Each range depends only on which blocks are pending at its start. The queue length before a slot has a closed
form: blocks released so far minus slots elapsed. Among blocks released up to a given slot, the number still
pending is bounded by the minimum queue length since that slot, and within those bounds the lowest-priority blocks
remain. The result therefore matches scheduling the whole period sequentially. The cost is O(slots * lanes).
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginmill.llm.frames import get_shuffle_partitions, integer_divide

SLOTS_PER_RANGE = 1000
# At or above this period, the product of two slot numbers may overflow a long.
WIDE_PERIOD = 2**31


class Lane(NamedTuple):
    """A group of ``members`` sources, each contributing ``parts`` blocks per period.

    Block ``j`` of member ``m`` is turn ``j * members + m``.
    """

    parts: int
    members: int = 1


def _multiply_divide(
    value: Column,
    multiplier: Column | int,
    divisor: Column | int,
    dtype: str,
    up: bool = False,
) -> Column:
    product = value * F.lit(multiplier).cast(dtype)
    return integer_divide(product + divisor - 1 if up else product, divisor)


def release(
    block: Column, parts: Column, period: int, dtype: str = "decimal(19)"
) -> Column:
    """Return the earliest slot a block is eligible for. Intermediate products are computed in ``dtype``."""
    return _multiply_divide(block, period, parts, dtype)


def deadline(
    block: Column, parts: Column, period: int, dtype: str = "decimal(19)"
) -> Column:
    """Return a block's deadline slot (exclusive)."""
    return _multiply_divide(block + 1, period, parts, dtype, up=True)


def _compute_range_start_states(
    spark: SparkSession, lanes: Sequence[Lane], period: int, range_size: int, dtype: str
) -> DataFrame:
    """Return each lane's most recently released block at the ``start`` of each range, lowest priority first.

    ``room`` is the minimum queue length since that release.
    """
    lanes_json = json.dumps(
        [{"lane": index, **lane._asdict()} for index, lane in enumerate(lanes)]
    )
    lanes_array = F.from_json(
        F.lit(lanes_json), "array<struct<lane: int, parts: long, members: long>>"
    )
    start = F.col("start")
    parts = F.col("parts")
    last_block = F.col("released") - 1
    num_partitions = max(
        2, min(period // range_size, get_shuffle_partitions(spark.range(0)))
    )

    def count_released_before(slot: Column, parts: Column) -> Column:
        return _multiply_divide(slot, parts, period, dtype, up=True)

    def count_queued_before(slot: Column) -> Column:
        return F.aggregate(
            lanes_array,
            -slot,
            lambda acc, lane: acc
            + lane.members * count_released_before(slot, lane.parts),
        )

    def with_last_release(lane: Column) -> Column:
        released_count = count_released_before(start, lane.parts)
        release_slot = release(released_count - 1, lane.parts, period, dtype)
        min_queue_length = F.array_min(
            F.slice(
                "queue", 1, F.least(start - release_slot, F.lit(range_size)).cast("int")
            )
        )
        return (
            lane.withField("released", released_count)
            .withField("release", release_slot)
            .withField("room", min_queue_length)
        )

    lookback_slots = F.sequence(
        start, F.greatest(start - range_size + 1, F.lit(0)), F.lit(-1)
    )
    lane_state = F.struct(
        "deadline", "lane", "release", "released", "parts", "members", "room"
    )
    return (
        spark.range(0, period, range_size, num_partitions)
        .toDF("start")
        # Use a generator to evaluate the queue once; a plain column could be inlined and recomputed per lane.
        .select(
            "start",
            F.explode(F.array(F.transform(lookback_slots, count_queued_before))).alias(
                "queue"
            ),
        )
        .select("start", F.inline_outer(F.transform(lanes_array, with_last_release)))
        .withColumn(
            "room",
            F.min("room").over(Window.partitionBy("lane", "released").orderBy("start")),
        )
        .withColumn("deadline", deadline(last_block, parts, period, dtype))
        # Set an explicit partition count so these few, compute-heavy rows are not coalesced into one task.
        .repartition(num_partitions, "start")
        .groupBy("start")
        .agg(F.sort_array(F.collect_list(lane_state), asc=False).alias("lanes"))
    )


def _count_pending_members(lanes: Column) -> Column:
    """Count the members of each lane whose most recently released block is still pending."""

    def accumulate_pending(state: Column, lane: Column) -> Column:
        def update_state(pending_count: Column) -> Column:
            def reduce_capacity(capacity: Column, other: Column) -> Column:
                return F.when(
                    other.release >= lane.release, capacity - pending_count
                ).otherwise(capacity)

            capacities = F.zip_with(state.room, lanes, reduce_capacity)
            return F.struct(
                capacities.alias("room"),
                F.array_append(state.waiting, pending_count).alias("waiting"),
            )

        bounds = F.zip_with(
            state.room,
            lanes,
            lambda capacity, other: F.when(other.release >= lane.release, capacity),
        )
        return F.transform(
            F.array(F.least(lane.members, F.array_min(bounds))), update_state
        )[0]

    initial_state = F.struct(lanes.room, F.array()).cast(
        "struct<room: array<long>, waiting: array<long>>"
    )
    return F.aggregate(lanes, initial_state, accumulate_pending).waiting


def schedule_period(spark: SparkSession, lanes: Sequence[Lane]) -> DataFrame:
    """Return the slot (``phase``) for each ``lane`` and ``turn``. Parts must be positive. Ties go to the first lane."""
    period = sum(parts * members for parts, members in lanes)
    range_size = max(SLOTS_PER_RANGE, len(lanes))
    dtype = "long" if period < WIDE_PERIOD else "decimal(19)"
    claims_type = "array<struct<deadline: long, lane: int, turn: long, release: long, parts: long, members: long>>"

    def build_claim(lane: Column, turn: Column) -> Column:
        block = integer_divide(turn, lane.members)
        return F.struct(
            deadline(block, lane.parts, period, dtype).alias("deadline"),
            lane.lane.alias("lane"),
            turn.alias("turn"),
            release(block, lane.parts, period, dtype).alias("release"),
            lane.parts.alias("parts"),
            lane.members.alias("members"),
        )

    def schedule_slot(state: Column, slot: Column) -> Column:
        def update_state(selected: Column) -> Column:
            def advance_claim(claim: Column) -> Column:
                return F.when(
                    claim.lane == selected.lane, build_claim(claim, claim.turn + 1)
                ).otherwise(claim)

            next_claims = F.transform(state.claims, advance_claim)
            return F.struct(
                next_claims.alias("claims"),
                F.array_append(state.order, selected).alias("order"),
            )

        return F.transform(
            F.array(
                F.array_min(F.filter(state.claims, lambda claim: claim.release <= slot))
            ),
            update_state,
        )[0]

    start = F.col("start")
    lane_states = F.col("lanes")
    initial_claims = F.zip_with(
        lane_states,
        _count_pending_members(lane_states),
        lambda lane, pending: build_claim(lane, lane.released * lane.members - pending),
    )
    slots = F.sequence(start, F.least(start + range_size, F.lit(period)) - 1)
    initial_state = F.struct(initial_claims, F.array()).cast(
        f"struct<claims: {claims_type}, order: {claims_type}>"
    )
    return (
        _compute_range_start_states(spark, lanes, period, range_size, dtype)
        .select(
            "start",
            F.posexplode_outer(
                F.aggregate(slots, initial_state, schedule_slot).order
            ).alias("offset", "served"),
        )
        .select((start + F.col("offset")).alias("phase"), "served.lane", "served.turn")
    )
