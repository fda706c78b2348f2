from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from marginmill.llm.sharding import (
    assign_shards,
    find_moved_records,
    shard_for_key,
    write_shards,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_native_plan,
    assert_passed_through,
    table,
    with_conflicting_columns,
)


@pytest.fixture
def records(spark):
    return spark.range(20_000).toDF("doc_id")


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_shard_sizes_follow_weights_and_slots_are_independent_of_partitioning(
    records, spread_out
):
    assigned_df = assign_shards(records, [1, 0, 2, 5])
    rows = assigned_df.collect()
    assert Counter(row.shard for row in rows) == pytest.approx(
        {0: 2500, 2: 5000, 3: 12_500}, rel=0.05
    )
    assert_contiguous_slots(rows)
    assert_native_plan(assigned_df)
    spread_out.conf.set("spark.sql.shuffle.partitions", "13")
    int_key_df = (
        spread_out.range(20_000)
        .select(F.col("id").cast("int").alias("doc_id"))
        .repartition(3)
    )
    assert sorted(assign_shards(int_key_df, [1, 0, 2, 5]).collect()) == sorted(rows)


@pytest.mark.parametrize(
    ("after", "side", "shard", "share"),
    [
        ([1] * 5, "to_shard", 4, 1 / 5),
        ([1, 0, 1, 1], "from_shard", 1, 1 / 4),
        ([1, 1, 3, 1], "to_shard", 2, 1 / 4),
    ],
)
def test_changing_one_shard_moves_only_its_share_of_records(
    records, after, side, shard, share
):
    moved_counts = Counter(
        row[side] for row in find_moved_records(records, [1] * 4, after).collect()
    )
    assert moved_counts == {shard: pytest.approx(20_000 * share, rel=0.05)}


def test_hot_key_maps_to_one_shard_but_spans_partitions(spread_out):
    skewed_df = spread_out.range(9000).withColumn("host", F.lit("hot"))
    rows = (
        assign_shards(skewed_df, [1] * 24, "host", identity="id")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len({row.shard for row in rows}) == 1
    assert max(Counter(row.task for row in rows).values()) < 4500
    assert_contiguous_slots(rows)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (key, text, None, None)
            for key in (None, 1, 1, 2)
            for text in EDGE_CASE_TEXTS
        ],
    ],
)
def test_written_shards_preserve_edge_case_rows_in_slot_order(spark, tmp_path, rows):
    input_df = with_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "slot", "position"
    )
    written_df = write_shards(
        assign_shards(input_df, [1] * 3), str(tmp_path / "shards")
    )
    assert_passed_through(written_df, input_df, "slot")
    assert_contiguous_slots(written_df.collect())
    assert Counter(written_df.collect()) == Counter(
        assign_shards(input_df.repartition(5), [1] * 3).collect()
    )
    for path in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.ParquetFile(path).read()["slot"].to_pylist()
        assert slots == sorted(slots)


def test_rejects_existing_output_path_and_invalid_weights(records, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(assign_shards(records, [1]), str(tmp_path))
    for weights in ([], [0], [1, -1], [float("nan")]):
        with pytest.raises(ValueError, match="weights"):
            shard_for_key(F.col("doc_id"), weights)
