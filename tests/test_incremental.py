"""Tests that incremental merges produce the same result as a full load."""

import shutil

import pytest

from marginmill.jobs.incremental import IncrementalFact, StoredDimension
from marginmill.jobs.views import build_views
from marginmill.operators.cleansing import stage_latest_records
from marginmill.plans.warehouse import dim_customer_upsert
from marginmill.schemas import CUSTOMER_DIM, CUSTOMERS, DIMENSIONS
from marginmill.sources.batch_table import BatchTable, sum_deltas
from marginmill.sources.extracts import read_extract, read_extracts
from marginmill.star import Star
from tests.datasets import DEFAULT_TIMESTAMP, worked_example, write_tables
from tests.support import as_text, as_tuples, assert_same_rows, make_df

pytestmark = pytest.mark.usefixtures("frequent_snapshots")

SURROGATE_KEYS = [dimension.key for dimension in DIMENSIONS]


def test_batch_table_supports_replay_time_travel_and_snapshots(spark, tmp_path):
    def open_table(path):
        return BatchTable(
            spark, str(path), "key string, amount bigint", ["key"], sum_deltas(["key"])
        )

    table = open_table(tmp_path / "all")
    assert (table.last_batch(), table.read().count()) == (-1, 0)
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        table.write(
            batch_id,
            make_df(spark, [("ones", 1), ("cancels", batch_id - 2)], table.schema),
        )
    assert as_text(table.read(2)) == ["cancels -3", "ones 3"]
    assert as_text(
        table.read(0, make_df(spark, [("ones",), ("ones",)], "key string"))
    ) == ["ones 1"]
    pruned_dir = shutil.copytree(
        table.folder, tmp_path / "pruned", ignore=shutil.ignore_patterns("batch-[0-3]")
    )
    assert as_text(table.read()) == as_text(open_table(pruned_dir).read()) == ["ones 5"]


@pytest.fixture
def files_read(monkeypatch):
    """Limit BatchTable files to ten rows and record the path of each file read."""
    paths, original_read = set(), BatchTable._read

    def spy_read(table, parts):
        paths.update(f"{table.folder}/{part}" for part in parts)
        return original_read(table, parts)

    monkeypatch.setattr("marginmill.sources.batch_table.ROWS_PER_FILE", 10)
    monkeypatch.setattr(BatchTable, "_read", spy_read)
    return paths


def test_lookups_and_compaction_prune_files_by_key_range(spark, tmp_path, files_read):
    table = BatchTable(
        spark, str(tmp_path), "key string, amount bigint", ["key"], sum_deltas(["key"])
    )
    table.write(0, make_df(spark, [(f"k{n:03}", 1) for n in range(200)], table.schema))
    initial_files = sorted(table.live_files())
    keys_df = make_df(
        spark, [("a",), ("k009",), ("k0195",), ("k190",), ("z",), (None,)], "key string"
    )
    assert as_text(table.read(keys=keys_df)) == ["k009 1", "k190 1"]
    assert files_read & set(initial_files) == {initial_files[0], initial_files[19]}

    for batch_id in (1, 2):
        table.write(batch_id, make_df(spark, [("k015", -1), ("new", 1)], table.schema))
    assert set(initial_files) - set(table.live_files()) == {initial_files[1]}
    assert as_text(table.read().groupBy("amount").count()) == ["-1 1", "1 199", "2 1"]


def test_single_row_merge_reads_small_fraction_of_stored_files(
    spark, tmp_path, files_read
):
    tables = worked_example()
    updated_at = DEFAULT_TIMESTAMP.replace(year=2025)
    tables["raw_orders"] = [
        (f"O{n:03}", "cus1", "2024-01-01", "reg1", "web", DEFAULT_TIMESTAMP)
        for n in range(150)
    ]
    tables["raw_order_lines"] = [
        (f"L{n:03}", f"O{n:03}", "prd1", 1, 10, 0, 5, DEFAULT_TIMESTAMP)
        for n in range(150)
    ]
    fact = IncrementalFact(spark, str(tmp_path / "stored"))
    fact.merge(read_extracts(spark, write_tables(tmp_path / "first", tables)))
    stored_files = set(map(str, tmp_path.glob("stored/*/batch-0/*.parquet")))

    files_read.clear()
    updates = {
        "raw_orders": [("O077", "cus2", "2024-02-02", "reg1", "web", updated_at)]
    }
    batch_id = fact.merge(
        read_extracts(spark, write_tables(tmp_path / "second", updates))
    )
    assert 0 < len(files_read & stored_files) < len(stored_files) / 10
    assert as_text(fact.fact.written_in(batch_id), "order_line_id", "customer_id") == [
        "L077 CUS2"
    ]


def test_out_of_order_merges_with_failure_match_full_load(
    spark, awkward_dir, tmp_path, monkeypatch
):
    extracts = read_extracts(spark, awkward_dir)
    splits = {
        source: raw_df.randomSplit([1.0, 1.0, 1.0], seed=3)
        for source, raw_df in extracts.items()
    }
    first_batch, second_batch, third_batch = (
        {source: dfs[n] for source, dfs in splits.items()} for n in range(3)
    )
    IncrementalFact(spark, str(tmp_path)).merge(first_batch)

    original_write = BatchTable.write

    def fail_on_fact_write(table, batch, changes):
        if table.folder.endswith("fact_sales"):
            raise OSError("stopped")
        return original_write(table, batch, changes)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(BatchTable, "write", fail_on_fact_write)
        IncrementalFact(spark, str(tmp_path)).merge(third_batch)

    fact = IncrementalFact(spark, str(tmp_path))
    assert [fact.merge(second_batch), fact.merge(third_batch)] == [1, 2]
    assert_same_rows(
        fact.read().drop(*SURROGATE_KEYS), Star.read(spark, awkward_dir).fact
    )
    assert as_text(fact.changes_in(2).select("merge_action").distinct()) == [
        "delete",
        "insert",
        "unchanged",
        "update",
    ]

    merged_rows = as_tuples(fact.read())
    assert as_text(
        fact.changes_in(fact.merge(third_batch)).select("merge_action").distinct()
    ) == ["unchanged"]
    assert as_tuples(fact.read()) == merged_rows


def test_new_customers_get_surrogate_keys_after_existing_ones(spark, sample_data):
    customers = dim_customer_upsert(spark, str(sample_data / "sf0.01")).collect()
    existing = [row for row in customers if row.merge_action != "insert"]
    assert 0 < len(existing) < len(customers)
    assert all(
        row.previous_key == (None if row.merge_action == "insert" else row.customer_key)
        for row in customers
    )
    for group in (existing, customers):
        assert sorted(row.customer_key for row in group) == list(
            range(1, len(group) + 1)
        )


def test_surrogate_keys_are_stable_across_restarts_and_replays(
    spark, awkward_dir, tmp_path
):
    raw_df = read_extract(spark, awkward_dir, CUSTOMERS)
    first_df, second_df = raw_df.randomSplit([1.0, 3.0], seed=1)
    key_mappings, snapshots = [], []
    for batch_df in (first_df, second_df, second_df):
        dimension = StoredDimension(spark, str(tmp_path), CUSTOMER_DIM)
        dimension.upsert(batch_df)
        key_mappings.append(
            set(as_tuples(dimension.table.read().select("customer_id", "customer_key")))
        )
        snapshots.append(as_tuples(dimension.table.read()))
    assert key_mappings[0] < key_mappings[1] == key_mappings[2]
    assert snapshots[1] == snapshots[2] and dimension.table.written_in(2).isEmpty()
    assert_same_rows(
        dimension.table.read().select(CUSTOMERS.columns),
        stage_latest_records(raw_df, CUSTOMERS),
    )
