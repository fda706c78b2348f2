"""Tests for job shuffle counts, output compression and temporary file cleanup."""

import re
from contextlib import redirect_stdout
from io import StringIO
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from marginmill import files
from marginmill.jobs import views
from marginmill.jobs.incremental import IncrementalFact
from marginmill.jobs.refresh import RefreshRun
from marginmill.models.margins import margin_effects
from marginmill.operators import metrics, products
from marginmill.operators.cleansing import stage_latest_records
from marginmill.operators.joins import union_all
from marginmill.plans import jobs, warehouse
from marginmill.schemas import ORDER_LINES, PRODUCT_DIM
from marginmill.scratch import materialize
from marginmill.sources.batch_table import BatchTable, sum_deltas
from marginmill.sources.extracts import read_extract, read_extracts
from marginmill.star import Star
from marginmill.streaming.base import read_feed
from marginmill.streaming.loss_alerts import LossAlerts
from marginmill.streaming.order_lines import OrderLineUpsert
from marginmill.streaming.unmatched_lines import UnmatchedLines
from tests.datasets import make_arrow_table, make_dirty_tables
from tests.support import as_text, assert_same_rows, executed_plan, make_df


def get_compression_codecs(directory: Path) -> set[str]:
    footers = map(pq.read_metadata, directory.rglob("part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_row_groups
    }


@pytest.fixture
def written(monkeypatch):
    """Capture DataFrames written as Parquet, keyed by output path."""
    dfs_by_path = {}
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        dfs_by_path[path] = writer._df
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return dfs_by_path


def test_refresh_enables_shuffle_cleanup_and_writes_zstd(
    spark, example_dir, tmp_path, monkeypatch
):
    session = spark.newSession()
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    conf_values = []
    monkeypatch.setattr(
        RefreshRun,
        "_load",
        lambda _: conf_values.append(session.conf.get(cleanup_key)) or {"items": 0},
    )
    RefreshRun(
        session, read_extracts(session, example_dir), str(tmp_path), "first"
    ).run(stop_after="load")
    assert (conf_values, get_compression_codecs(tmp_path)) == (["true"], {"ZSTD"})
    assert session.conf.get(cleanup_key, None) is None


def test_product_marts_share_one_sales_aggregation(
    spark, awkward_dir, awkward_sales, written
):
    products_df = materialize(Star.read(spark, awkward_dir).dimension(PRODUCT_DIM))
    marts = {
        "mart_product_profitability": products.product_profitability,
        "mart_loss_making_products": products.loss_making_products,
        "mart_loss_making_products_monthly": products.loss_making_product_months,
    }
    view_dfs = views.build_views(
        views.ViewInputs(awkward_sales, None, products_df, None), marts
    )
    sales_files = set(awkward_sales.inputFiles())
    assert (
        sum(
            not sales_files.isdisjoint(df.inputFiles())
            for df in (*written.values(), *view_dfs.values())
        )
        == 1
    )
    for name, build_mart in marts.items():
        expected_df = build_mart(awkward_sales, products_df)
        assert view_dfs[name].dtypes == expected_df.dtypes
        assert_same_rows(view_dfs[name], expected_df)


def get_shuffle_columns(df: DataFrame) -> list[str]:
    """Return the line listing the input columns of each Exchange in the formatted query plan."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return [
        line
        for header, line in pairwise(plan.getvalue().splitlines())
        if header.strip().endswith(") Exchange")
    ]


def test_sales_monthly_matches_with_and_without_is_stored(awkward_sales):
    stored_df = metrics.sales_monthly(awkward_sales, is_stored=True)
    joined_df = metrics.sales_monthly(awkward_sales)
    assert stored_df.dtypes == joined_df.dtypes
    assert_same_rows(stored_df, joined_df)


def test_full_key_lookup_shuffles_rows_once(spread_out, tmp_path):
    table = BatchTable(
        spread_out,
        str(tmp_path),
        "key string, amount bigint",
        ["key"],
        sum_deltas(["key"]),
    )
    for batch_id in range(2):
        table.write(batch_id, make_df(spread_out, [("a", 1), ("b", 2)], table.schema))
    result_df = table.read(
        keys=make_df(spread_out, [("b",), ("b",), (None,)], "key string")
    )
    assert (
        sum(
            "amount" in columns or "sum#" in columns
            for columns in get_shuffle_columns(result_df)
        )
        == 1
    )
    assert as_text(result_df) == ["b 4"]


def test_export_writes_zstd_and_removes_intermediate_files(
    spark, example_dir, tmp_path, written
):
    assert (
        jobs.mart_export(spark.newSession(), example_dir, str(tmp_path)).count() == 14
    )
    assert get_compression_codecs(tmp_path) == {"ZSTD"}
    assert all(
        path.startswith(str(tmp_path)) for path in written if files.exists(spark, path)
    )


def test_merge_writes_zstd(spark, example_dir, tmp_path):
    session = spark.newSession()
    IncrementalFact(session, str(tmp_path)).merge(read_extracts(session, example_dir))
    assert get_compression_codecs(tmp_path) == {"ZSTD"}


def test_loss_alerts_shuffle_daily_product_rows_once(
    spread_out, awkward_dir, tmp_path, written
):
    job = LossAlerts(spread_out, str(tmp_path))
    lines_df = read_extract(spread_out, awkward_dir, ORDER_LINES)
    for batch_id, batch_df in enumerate(lines_df.randomSplit([1.0, 1.0], seed=1)):
        job.apply(batch_df, batch_id)
    shuffles = get_shuffle_columns(written[f"{job.alerts.folder}/batch-1"])
    assert (
        sum(
            "received_day" in columns and "product_id" in columns
            for columns in shuffles
        )
        == 1
    )


@pytest.mark.parametrize(
    "mart", [products.product_profitability, products.loss_making_products]
)
def test_product_totals_partition_count_scales_with_input_size(
    spark, awkward_dir, written, monkeypatch, mart
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    tables = Star.read(session, awkward_dir).sales_with(PRODUCT_DIM)
    monkeypatch.setattr("marginmill.scratch.TASK_INPUT_BYTES", 4096)
    written.clear()
    mart(*tables)
    assert len(session.read.parquet(next(iter(written))).inputFiles()) > 1
    assert (
        session.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        is None
    )


@pytest.mark.parametrize(("chosen", "used"), [(None, "ZSTD"), ("gzip", "GZIP")])
def test_fact_sales_uses_zstd_unless_codec_is_configured(
    spark, example_dir, tmp_path, chosen, used
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    warehouse.fact_sales(session, example_dir, str(tmp_path))
    assert get_compression_codecs(tmp_path) == {used}


def test_month_close_restatement_scans_raw_lines_once(
    spread_out, awkward_dir, tmp_path, written
):
    jobs.month_close_restatement(spread_out, awkward_dir, str(tmp_path))
    comparison_df = next(iter(written.values()))
    assert executed_plan(comparison_df).count("FileScan parquet [order_line_id") == 1


def test_streaming_job_writes_zstd(spark, tmp_path):
    session = spark.newSession()
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    pq.write_table(
        make_arrow_table(
            make_dirty_tables()["raw_order_lines"], ORDER_LINES.raw_schema
        ),
        feed_dir / "lines.parquet",
    )
    job = OrderLineUpsert(session, str(tmp_path / "job"))
    job.start(
        {ORDER_LINES: read_feed(session, str(feed_dir), ORDER_LINES)}
    ).awaitTermination()
    assert get_compression_codecs(tmp_path / "job") == {"ZSTD"}


def test_margin_effects_iterations_do_not_reshuffle_customer_product_pairs(
    spread_out, monkeypatch
):
    shuffles = set()
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        if "/round-" in path:
            shuffles.update(get_shuffle_columns(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    lines = [
        ("A", "X", 100, 70),
        ("A", "Y", 100, 46),
        ("B", "X", 100, 34),
        ("B", "Y", 100, 10),
    ]
    sales_df = make_df(
        spread_out,
        lines,
        "customer_id string, product_id string, net_revenue int, gross_profit int",
    )
    effects = {row.member_id: row.effect for row in margin_effects(sales_df).collect()}
    assert effects == pytest.approx({"A": 3, "B": -3, "X": 2, "Y": -2})
    # Every plan also includes the initial shuffle that populated the cache.
    assert (
        sum(
            "customer_id" in columns and "product_id" in columns for columns in shuffles
        )
        == 1
    )


def test_hot_key_duplicates_are_partially_aggregated_before_range_partitioning(
    spread_out,
):
    exprs = ("if(id % 100 = 0, id, 0)", "id % 7", "id % 5", "1", "id % 1000", "0", "1")
    cast_exprs = [
        f"cast({expr} AS {field.raw_type}) AS {field.name}"
        for expr, field in zip(exprs, ORDER_LINES.fields)
    ]
    raw_df = spread_out.range(200_000).selectExpr(
        *cast_exprs, "TIMESTAMP_NTZ '2024-01-01' AS received_at"
    )
    staged_df = stage_latest_records(raw_df, ORDER_LINES, in_order=True)
    assert (
        "partial_max"
        in executed_plan(staged_df).partition("Exchange rangepartitioning")[2]
    )
    assert staged_df.dtypes == stage_latest_records(raw_df, ORDER_LINES).dtypes
    assert_same_rows(staged_df, stage_latest_records(raw_df, ORDER_LINES))


def test_unmatched_lines_job_shuffles_each_join_input_once(
    spread_out, awkward_dir, tmp_path, written
):
    job = UnmatchedLines(spread_out, str(tmp_path))
    extracts = read_extracts(spread_out, awkward_dir, job.sources)
    feed_df = union_all(
        (df.withColumn("feed", F.lit(source.name)) for source, df in extracts.items()),
        pad=True,
    )
    for batch_id, batch_df in enumerate(feed_df.randomSplit([1.0, 1.0], seed=1)):
        job.apply(batch_df, batch_id)
    # One shuffle for each side of the two joins, plus two to deduplicate and sort the changes.
    shuffles = get_shuffle_columns(written[f"{job.alerts.folder}/batch-1"])
    assert (
        sum("header_at" in columns for columns in shuffles) == 2 and len(shuffles) <= 6
    )
    assert all(path.startswith(str(tmp_path)) for path in written)


def test_upsert_shuffles_each_batch_once(spread_out, awkward_dir, tmp_path, written):
    job = OrderLineUpsert(spread_out, str(tmp_path))
    lines_df = read_extract(spread_out, awkward_dir, ORDER_LINES)
    for batch_id, batch_df in enumerate(lines_df.randomSplit([1.0, 1.0], seed=1)):
        job.apply(batch_df, batch_id)
        assert (
            len(get_shuffle_columns(written[f"{job.lines.folder}/batch-{batch_id}"]))
            == 1
        )
    assert_same_rows(job.result(), stage_latest_records(lines_df, ORDER_LINES))
