"""Test query plan properties that only matter at cluster scale, using small data and lowered thresholds."""

import re
from types import SimpleNamespace

import pytest

from marginmill import files
from marginmill.operators import metrics, products, uploads
from marginmill.operators.joins import filter_by_keys
from marginmill.plans import marts, staging
from marginmill.schemas import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS, REGIONS
from marginmill.scratch import (
    materialize,
    materialize_steps,
    make_iteration_materializer,
    scratch_path,
    scratch_scope,
)
from marginmill.session import TUNING_CONF, run_concurrently, apply_tuning
from marginmill.star import Star
from tests.support import executed_plan


@pytest.fixture
def skewed(spread_out):
    """Build a Star where one product and one order each have 1/3 of the lines, and one customer 1/3 of the orders."""
    spread_out.conf.set("spark.sql.shuffle.partitions", "24")
    spread_out.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    spread_out.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    spread_out.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "3")
    order_id_expr = "if(id % 3 = 0, 0, id div 3)"
    product_id_expr = "if(id % 3 = 1, 0, id % 5000)"
    table_specs = {
        REGIONS: (50, "id", "'name'", "'country'"),
        PRODUCTS: (5000, "id", "'name'", "'category'", "1", "2"),
        CUSTOMERS: (5000, "id", "'name'", "'segment'", "'2020-01-01'"),
        ORDERS: (
            30_000,
            "id",
            "if(id % 3 = 0, 0, id % 5000)",
            "date_add('2024-01-01', int(id % 99))",
            "id % 50",
            "''",
        ),
        ORDER_LINES: (
            90_000,
            "id",
            order_id_expr,
            product_id_expr,
            "1",
            "id",
            "0",
            "id",
        ),
    }

    def make_raw_df(source):
        row_count, *exprs = table_specs[source]
        cast_exprs = [
            f"cast({expr} AS {field.raw_type}) AS {field.name}"
            for expr, field in zip(exprs, source.fields)
        ]
        return spread_out.range(row_count).selectExpr(
            *cast_exprs, "TIMESTAMP_NTZ '2024-01-01' AS received_at"
        )

    apply_tuning(spread_out)
    return Star(make_raw_df)


def test_skew_join_applies_to_every_skewed_key(skewed):
    plan = executed_plan(metrics.sales_monthly(skewed.sales))
    skew_join_keys = set(re.findall(r"Join\(skew=true\) \[(\w+)#", plan))
    assert skew_join_keys >= {"customer_id", "product_id", "order_id"}


def test_rows_filtered_by_hot_key_are_partially_aggregated_before_shuffle(skewed):
    lines_df = skewed.staged(ORDER_LINES)
    filtered_df = filter_by_keys(lines_df, skewed.staged(PRODUCTS).select("product_id"))
    plan = executed_plan(filtered_df.groupBy("product_id").count())
    assert plan.index("Exchange") < plan.index("partial_count")


def test_distinct_order_count_adds_no_shuffle(spread_out, awkward_dir):
    sales_df = Star.read(spread_out, awkward_dir).sales
    assert executed_plan(metrics.order_totals(sales_df)).count(
        "Exchange"
    ) == executed_plan(sales_df).count("Exchange")


def test_staging_deduplicates_map_side_and_pushes_down_filters(spark, awkward_dir):
    plan = executed_plan(Star.read(spark, awkward_dir).staged(ORDER_LINES))
    assert plan.index("Exchange") < plan.index("partial_max")
    assert "PushedFilters: [IsNotNull(" in plan


def test_dimension_is_staged_once_for_surrogate_keys_and_sales(spark, awkward_dir):
    mart_df = marts.mart_loss_making_products_monthly(spark, awkward_dir)
    input_files = {path.rpartition("/")[2] for path in mart_df.inputFiles()}
    assert (
        "raw_orders.parquet" in input_files
        and "raw_products.parquet" not in input_files
    )


def test_top_products_uses_partial_window_group_limit(skewed):
    plan = executed_plan(products.top_products(skewed.sales, skewed.staged(PRODUCTS)))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_upload_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_data, monkeypatch
):
    # Materializing the parsed records would truncate the lineage and remove the scan from the plan.
    monkeypatch.setattr(uploads, "materialize", lambda df: df)
    plan = executed_plan(
        staging.upload_order_lines_read(spark, str(sample_data / "sf0.001"))
    )
    assert "EqualTo(source_name,order_lines)" in plan and "file_name" not in plan


def test_tuning_preserves_user_overrides(spark):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session.conf.set(conf_key, "false")
    apply_tuning(session)
    assert {key: session.conf.get(key) for key in TUNING_CONF} == TUNING_CONF | {
        conf_key: "false"
    }


def test_tuning_warns_when_config_prevents_skew_detection():
    conf = TUNING_CONF | {"spark.sql.shuffle.partitions": "2001"}
    with pytest.warns(UserWarning, match="accurateBlockSkewedFactor"):
        apply_tuning(SimpleNamespace(conf=conf))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    [unscoped_file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(
            spark, materialize, [spark.range(1, numPartitions=1)]
        )
        [scoped_file] = scoped_df.inputFiles()
        assert files.exists(spark, scoped_file)
    assert files.exists(spark, unscoped_file) and not files.exists(spark, scoped_file)


def test_iterations_reuse_two_dirs_and_materialize_steps_deletes_them(spark):
    scratch_dirs = set()

    def run_steps():
        materialize_iteration = make_iteration_materializer(spark)
        df = spark.range(1, numPartitions=1)
        for _ in range(4):
            df = materialize_iteration(df.selectExpr("id + 1 AS id"))
            scratch_dirs.add(df.inputFiles()[0].rpartition("/")[0])
        return df

    assert materialize_steps(spark, run_steps).first().id == 4
    assert [files.exists(spark, path) for path in scratch_dirs] == [False, False]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_raises_on_cluster_without_checkpoint_dir(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(stub_session, "table")
