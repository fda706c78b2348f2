import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from marginmill.llm.mixing import MixtureRecipe, mix_sources, build_temperature_recipe
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_native_plan,
    assert_passed_through,
    table,
    with_conflicting_columns,
)


def make_corpus(spark, source_sizes):
    return table(
        spark, enumerate(Counter(source_sizes).elements()), "doc_id long, source string"
    )


def reference_schedule(parts, num_slots):
    weights = {
        name: Fraction(parts[name], sum(parts.values())) for name in sorted(parts)
    }
    scheduled_blocks = Counter()
    for slot in range(num_slots):
        windows = {
            name: (
                math.floor(scheduled_blocks[name] / weight),
                math.ceil((scheduled_blocks[name] + 1) / weight),
            )
            for name, weight in weights.items()
        }
        name = min(
            (name for name in weights if windows[name][0] <= slot),
            key=lambda name: windows[name][1],
        )
        yield slot, name, scheduled_blocks[name], *windows[name]
        scheduled_blocks[name] += 1


@pytest.mark.parametrize(
    "parts",
    [
        {"a": 5, "b": 3, "c": 2},
        {"hot": 12, **dict.fromkeys("abcdefghijk", 1)},
        {"a": 1},
    ],
)
def test_slots_follow_earliest_deadline_first_and_stay_within_one_block_of_target(
    spark, parts
):
    recipe = MixtureRecipe(parts, periods=4, block_size=3)
    mixed_df = mix_sources(make_corpus(spark, dict.fromkeys(parts, 200)), recipe)
    assert_native_plan(mixed_df)
    block_sizes = Counter(
        map(
            tuple,
            mixed_df.filter("selected")[
                "slot", "source", "block", "release", "deadline"
            ].collect(),
        )
    )
    assert block_sizes == dict.fromkeys(reference_schedule(parts, 4 * recipe.period), 3)
    scheduled_blocks = Counter()
    for slot, source, _, release, deadline in sorted(block_sizes):
        scheduled_blocks[source] += 1
        assert release <= slot < deadline
        assert all(
            abs(
                scheduled_blocks[name]
                - Fraction((slot + 1) * parts[name], recipe.period)
            )
            < 1
            for name in parts
        )


def test_exhausted_source_leaves_empty_slots_and_unlisted_source_gets_none(spark):
    rows = mix_sources(
        make_corpus(spark, {"a": 9, "b": 1, "c": 2, None: 1}),
        MixtureRecipe({"a": 1, "b": 1}, periods=3),
    ).collect()
    assert sorted((row.slot, row.source) for row in rows if row.selected) == [
        (0, "a"),
        (1, "b"),
        (2, "a"),
        (4, "a"),
    ]
    assert Counter(row.source for row in rows if row.slot is None) == {"c": 2, None: 1}


def test_blocks_can_be_sized_by_token_count(spark):
    token_count = F.when(
        F.col("doc_id") > 0, F.when(F.col("source") == "long", 50).otherwise(5)
    )
    docs_df = make_corpus(spark, {"long": 100, "short": 1000}).withColumn(
        "tokens", token_count
    )
    mixed_df = mix_sources(
        docs_df,
        MixtureRecipe({"long": 1, "short": 1}, periods=10, block_size=100),
        size="tokens",
    )
    assert dict(
        mixed_df.filter("selected").groupBy("source").sum("tokens").collect()
    ) == {"long": 1000, "short": 1000}


def test_temperature_sampling_downsamples_only_large_sources(spark):
    docs_df = make_corpus(spark, {"hot": 900, "a": 100, "b": 100, "tiny": 1, None: 3})
    target_counts = {
        "hot": round(1104 * 30 / (51 + math.sqrt(3))),
        "a": 100,
        "b": 100,
        "tiny": 1,
        None: 3,
    }
    rows = (
        mix_sources(docs_df, build_temperature_recipe(docs_df))
        .filter("selected")
        .collect()
    )
    assert Counter(row.source for row in rows) == target_counts
    assert all(
        row.target_weight == target_counts[row.source] / len(rows) for row in rows
    )
    coarse_mix_df = mix_sources(
        docs_df, build_temperature_recipe(docs_df, block_size=2)
    ).filter("selected")
    selected_counts = Counter(row.source for row in coarse_mix_df.collect())
    assert selected_counts == target_counts


def test_many_equal_sources_are_fully_selected_in_round_robin_order(spark):
    docs_df = make_corpus(spark, {f"{source_id:04}": 8 for source_id in range(1000)})
    mixed_df = mix_sources(docs_df, build_temperature_recipe(docs_df, block_size=4))
    assert_native_plan(mixed_df)
    rows = mixed_df.filter("selected").collect()
    assert len(rows) == 8000
    assert all(
        (row.target_weight, row.slot) == (0.001, 1000 * row.block + int(row.source))
        for row in rows
    )


def test_weights_are_accurate_to_one_block_in_large_corpus(spark):
    source_sizes = {"big": 90_000, "mid": 10_000, "tiny": 16}
    parts = {"big": math.ceil(round(100_016 * 300 / 404) / 4), "mid": 2500, "tiny": 4}
    docs_df = make_corpus(spark, source_sizes)
    period = sum(parts.values())
    rows = (
        mix_sources(docs_df, build_temperature_recipe(docs_df, block_size=4))
        .filter("selected")
        .collect()
    )
    assert {row.source: row.target_weight for row in rows} == {
        name: parts[name] / period for name in parts
    }
    block_sizes = Counter(
        (row.slot, row.source, row.block, row.release, row.deadline) for row in rows
    )
    assert block_sizes == dict.fromkeys(reference_schedule(parts, period), 4)


def test_skewed_source_spans_partitions_and_order_depends_only_on_seed(
    spark, spread_out
):
    spread_out.conf.set("spark.sql.shuffle.partitions", "24")
    recipe = MixtureRecipe({"hot": 1}, periods=5)
    partitioned_rows = (
        mix_sources(make_corpus(spread_out, {"hot": 3000}), recipe)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert max(Counter(row.task for row in partitioned_rows).values()) < 1000
    same_seed_rows, other_seed_rows = (
        sorted(mix_sources(make_corpus(spark, {"hot": 3000}), recipe, seed).collect())
        for seed in (0, 1)
    )
    assert (
        sorted(row[:-1] for row in partitioned_rows)
        == same_seed_rows
        != other_seed_rows
    )


def test_skewed_source_spans_partitions_when_sources_exceed_broadcast_limit(
    spark, spread_out, monkeypatch
):
    spread_out.conf.set("spark.sql.shuffle.partitions", "24")
    baseline_df, partitioned_df = (
        make_corpus(session, {"hot": 3000, "a": 5, "b": 5, None: 2})
        for session in (spark, spread_out)
    )
    expected = Counter(
        mix_sources(baseline_df, build_temperature_recipe(baseline_df)).collect()
    )
    monkeypatch.setattr("marginmill.llm.mixing.BROADCAST_ROWS", 0)
    partitioned_rows = (
        mix_sources(partitioned_df, build_temperature_recipe(partitioned_df))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert max(Counter(row.task for row in partitioned_rows).values()) < 1000
    assert Counter(row[:-1] for row in partitioned_rows) == expected


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (key, text, None, key and "web")
            for key in (None, 1, 1)
            for text in EDGE_CASE_TEXTS
        ],
    ],
)
def test_handles_empty_input_nulls_duplicates_and_conflicting_columns(spark, rows):
    input_df = with_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "slot", "amount"
    )
    mixed_df = mix_sources(input_df, build_temperature_recipe(input_df))
    assert_passed_through(mixed_df, input_df, "slot")
    assert len({row.slot for row in mixed_df.collect()}) == len(rows)


@pytest.mark.parametrize("parts", [{}, {"a": -1, "b": 2}, {"a": 10**6}])
def test_rejects_invalid_parts(parts):
    with pytest.raises(ValueError, match="parts"):
        MixtureRecipe(parts, periods=1)
