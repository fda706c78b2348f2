"""Mix sources to target weights with Pfair scheduling (Baruah et al., 1996), using only DataFrame functions.

Each source is shuffled and split into blocks. Block ``j`` (zero-based) of a source with weight ``w`` is released
at slot ``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Each slot is assigned to the released block
with the earliest deadline, so after ``t`` slots a source deviates from ``w * t`` by less than one block.

Weights are integer parts, so the schedule repeats with a period equal to their sum. ``pfair`` schedules a single
period; slots in later periods are derived arithmetically.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginmill.llm import pfair
from marginmill.llm.frames import (
    wrap_rows,
    quoted,
    unwrap_rows,
    get_shuffle_partitions,
    integer_divide,
    with_position,
)
from marginmill.operators.ordering import with_running_totals
from marginmill.scratch import materialize

MAX_PERIOD = 20_000
# Source and slot tables above this row count use a shuffle join instead of a broadcast join.
BROADCAST_ROWS = 200_000
RESULT_COLUMNS = (
    "target_weight",
    "position",
    "block",
    "release",
    "deadline",
    "slot",
    "selected",
)


@dataclass(frozen=True)
class MixtureRecipe:
    """A mixture of ``periods`` periods, where each source contributes ``parts`` blocks of ``block_size`` per period.

    Unlisted sources and the null source are pooled and contribute ``other_parts`` blocks per period.
    """

    parts: Mapping[str, int]
    periods: int
    block_size: int = 1
    other_parts: int = 0

    def __post_init__(self):
        if min(self.lanes) < 0 or not 0 < self.period <= MAX_PERIOD:
            raise ValueError(
                f"parts must not be negative, and must add up to between 1 and {MAX_PERIOD}"
            )
        if self.block_size < 1 or self.periods < 0:
            raise ValueError("block_size must be positive, and periods not negative")

    @property
    def lanes(self) -> list[int]:
        """The parts of each listed source, sorted by source name, followed by ``other_parts``."""
        return [*(self.parts[name] for name in sorted(self.parts)), self.other_parts]

    @property
    def period(self) -> int:
        return sum(self.lanes)


@dataclass(frozen=True)
class SourceQuotas:
    """Per-source mixture weights for any number of sources. Sources with equal weights share one of the ``lanes``.

    ``sources`` holds each source's ``name``, ``lane`` and index within the lane (``member``). Unlisted sources
    have weight 0.
    """

    sources: DataFrame
    lanes: Sequence[pfair.Lane]
    block_size: int = 1
    periods: int = 1

    @property
    def period(self) -> int:
        return sum(lane.parts * lane.members for lane in self.lanes)


def _source_join_key(source: str) -> Column:
    """Build a null-safe join key from the source column. Null maps to a distinct key that sorts last."""
    return F.coalesce(F.concat(F.lit("+"), quoted(source).cast("string")), F.lit("-"))


def _long_array_literal(values: Sequence[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<long>")


def _document_size(size: str | None) -> Column:
    return F.lit(1) if size is None else F.greatest(quoted(size).cast("long"), F.lit(0))


def build_temperature_recipe(
    documents: DataFrame,
    exponent: float = 0.5,
    block_size: int = 1,
    source: str = "source",
    size: str | None = None,
) -> SourceQuotas | MixtureRecipe:
    """Compute temperature sampling targets that downsample large sources without repeating any documents.

    Each source's share of the corpus is proportional to its size raised to ``exponent``, and its target is that
    share capped at its size. Every source, including the null source, gets its own target regardless of
    cardinality. Targets are only rounded up to a whole block, so the mixture is a single period and the
    scheduling cost scales with the number of blocks.
    """
    totals_df = materialize(
        documents.groupBy(_source_join_key(source).alias("name")).agg(
            F.sum(_document_size(size)).alias("amount")
        )
    )
    totals_df = totals_df.filter("amount > 0")
    weight = F.pow("amount", float(exponent))
    # Sum as decimals so the result does not depend on aggregation order.
    corpus_size, total_weight = totals_df.agg(
        F.sum("amount"), F.sum(weight.cast("decimal(38, 12)"))
    ).first()
    if not corpus_size:
        return MixtureRecipe({}, 1, block_size, other_parts=1)
    target = F.least(
        "amount", F.bround(corpus_size / float(total_weight) * weight).cast("long")
    )
    parts = integer_divide(target + block_size - 1, block_size)
    quotas_df = totals_df.select("name", parts.alias("parts")).filter("parts > 0")
    # Safe to collect: distinct parts values sum to at most the period, so there are fewer than sqrt(2 * period).
    lane_rows = (
        quotas_df.groupBy("parts")
        .agg(F.count("*").alias("members"), F.min("name").alias("first"))
        .collect()
    )
    lanes = [
        pfair.Lane(row.parts, row.members)
        for row in sorted(lane_rows, key=lambda row: row.first)
    ]
    lane_index = (
        F.array_position(
            _long_array_literal([lane.parts for lane in lanes]), F.col("parts")
        )
        - 1
    )
    ranked_df = with_running_totals(
        quotas_df, ["name"], {"place": F.lit(1)}, by=["parts"]
    )
    sources_df = ranked_df.select(
        "name",
        lane_index.cast("int").alias("lane"),
        (F.col("place") - 1).alias("member"),
    )
    return SourceQuotas(materialize(sources_df), lanes, block_size)


def _assign_lanes(
    documents: DataFrame,
    recipe: SourceQuotas | MixtureRecipe,
    seed: int,
    key: str,
    source: str,
    size: str | None,
) -> tuple[DataFrame, Sequence[pfair.Lane]]:
    """Return the documents with ``position``, ``lane`` and ``member``, plus the lanes. Weight 0 gets a null lane."""
    shuffle_hash = F.xxhash64(F.lit(seed), "key")
    num_slices = F.lit(get_shuffle_partitions(documents))

    def wrap_documents(name: Column) -> DataFrame:
        return wrap_rows(
            documents, name=name, key=quoted(key), amount=_document_size(size)
        )

    def with_shuffled_position(df: DataFrame) -> DataFrame:
        return with_position(df, "name", shuffle_hash, num_slices, F.col("amount"))

    if isinstance(recipe, SourceQuotas):
        wrapped_df = wrap_documents(_source_join_key(source))
        if sum(lane.members for lane in recipe.lanes) <= BROADCAST_ROWS:
            return (
                with_shuffled_position(wrapped_df).join(
                    F.broadcast(recipe.sources), "name", "left"
                ),
                recipe.lanes,
            )
        # Salt the join key to avoid skew from large sources.
        salted_df = wrapped_df.withColumn("salt", F.pmod(shuffle_hash, num_slices))
        sources_df = (
            salted_df.select("name", "salt").distinct().join(recipe.sources, "name")
        )
        return (
            with_shuffled_position(salted_df).join(
                sources_df, ["name", "salt"], "left"
            ),
            recipe.lanes,
        )
    source_names = F.lit(sorted(recipe.parts)).cast("array<string>")
    source_index = F.nullif(
        F.array_position(source_names, quoted(source).cast("string")), F.lit(0)
    )
    active_lanes = {
        index: pfair.Lane(parts) for index, parts in enumerate(recipe.lanes, 1) if parts
    }
    lane_index = (
        F.nullif(
            F.array_position(_long_array_literal(list(active_lanes)), F.col("name")),
            F.lit(0),
        )
        - 1
    )
    positioned_df = with_shuffled_position(
        wrap_documents(F.coalesce(source_index, F.lit(len(recipe.lanes))))
    )
    return positioned_df.withColumns(
        {"lane": lane_index.cast("int"), "member": F.lit(0)}
    ), list(active_lanes.values())


def mix_sources(
    documents: DataFrame,
    recipe: SourceQuotas | MixtureRecipe,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    size: str | None = None,
) -> DataFrame:
    """Schedule every document in the mixture. To read it, filter on ``selected`` and sort by ``slot``, ``position``.

    Adds the source's ``target_weight``, the document's ``position`` within its shuffled source, its ``block``,
    that block's ``release``, ``deadline`` and ``slot``, and ``selected``, which is true if the slot falls within
    the recipe's periods. An exhausted source leaves its remaining slots empty, and a source with weight 0 gets
    null slots. Block size is measured in documents, or in units of the ``size`` column (such as tokens) if given.
    In that case a document belongs to the block it starts in, and null or negative sizes count as 0.

    A ``MixtureRecipe`` pools null sources with unlisted ones. Null keys and duplicate rows each get a position;
    ties are broken by the remaining columns. Text is passed through, so null, empty and long texts get no special
    handling. Empty input produces empty output. Other columns are preserved unless overwritten by a result column.
    """
    assigned_df, lanes = _assign_lanes(documents, recipe, seed, key, source, size)
    phases_df = pfair.schedule_period(documents.sparkSession, lanes)
    parts, members = (
        _long_array_literal(values)[F.col("lane")] for values in zip(*lanes)
    )
    block, period = F.col("block"), recipe.period
    scheduled_df = (
        assigned_df.withColumn(
            "block", integer_divide(F.col("position"), recipe.block_size)
        )
        .withColumn("turn", block % parts * members + F.col("member"))
        .join(
            phases_df.hint("broadcast" if period <= BROADCAST_ROWS else "merge"),
            ["lane", "turn"],
            "left",
        )
        .withColumns(
            {
                "target_weight": F.coalesce(parts / period, F.lit(0.0)),
                "release": pfair.release(block, parts, period),
                "deadline": pfair.deadline(block, parts, period),
                "slot": integer_divide(block, parts) * period + F.col("phase"),
                "selected": F.coalesce(block < parts * recipe.periods, F.lit(False)),
            }
        )
    )
    return unwrap_rows(scheduled_df, *RESULT_COLUMNS)
