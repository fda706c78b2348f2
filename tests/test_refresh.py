"""Tests for the landing zone and the refresh pipeline that reads from it."""

import shutil

import pytest
from pyspark.sql import functions as F

from marginmill.errors import DataError, MissingInputError
from marginmill.jobs import refresh
from marginmill.jobs.landing import LandingZone
from marginmill.jobs.refresh import RefreshRun
from marginmill.schemas import ORDERS
from marginmill.scratch import materialize
from marginmill.sources.extracts import read_extract, read_extracts
from marginmill.sources.warehouse import FACT, Warehouse
from tests.datasets import DEFAULT_TIMESTAMP, worked_example, write_tables
from tests.support import as_text, assert_same_rows, get_file_mtimes


def test_landed_batches_are_immutable_and_incomplete_batches_are_rewritten(
    spark, awkward_dir, tmp_path, caplog
):
    zone = LandingZone(spark, str(tmp_path))
    raw_df = read_extract(spark, awkward_dir, ORDERS)
    initial_df = raw_df.filter("year(received_at) = 2022")
    assert zone.land_source(ORDERS, initial_df) == ["2022-01"]
    batch_dir = tmp_path / "orders" / "batch_id=2022-01"
    mtimes_before = get_file_mtimes(batch_dir)

    shutil.copytree(batch_dir, tmp_path / "orders" / "batch_id=2023-02")
    assert_same_rows(initial_df, zone.read(ORDERS))

    assert zone.land_source(ORDERS, raw_df.union(initial_df)) == [
        "2023-02",
        "2023-03",
        "2024-03",
        "2025-06",
        "2025-07",
    ]
    assert zone.land_source(ORDERS, raw_df) == []
    assert caplog.messages == [
        "orders: batches ['2022-01'] have landed with other rows, and stay as they are"
    ]
    assert get_file_mtimes(batch_dir) == mtimes_before
    assert_same_rows(raw_df, zone.read(ORDERS))


def test_landing_raises_on_null_received_at(spark, example_dir, tmp_path):
    invalid_df = read_extract(spark, example_dir, ORDERS).withColumn(
        "received_at", F.lit(None).cast("timestamp_ntz")
    )
    with pytest.raises(DataError, match="6 rows"):
        LandingZone(spark, str(tmp_path)).land_source(ORDERS, invalid_df)


def test_read_extracts_raises_on_missing_column(spark, example_dir, tmp_path):
    read_extract(spark, example_dir, ORDERS).drop("region_id").write.parquet(
        f"{tmp_path}/raw_orders.parquet"
    )
    with pytest.raises(MissingInputError, match="no column region_id"):
        read_extracts(spark, str(tmp_path), [ORDERS])


def test_failed_run_resumes_without_rerunning_completed_stages(
    spark, example_dir, tmp_path, monkeypatch
):
    def create_attempt():
        session = spark.newSession()
        return RefreshRun(
            session, read_extracts(session, example_dir), str(tmp_path), "monday"
        )

    def raise_storage_error(*_):
        raise OSError("storage is down")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is down"
    ):
        patch.setattr(refresh, "export_marts", raise_storage_error)
        create_attempt().run()
    assert as_text(create_attempt().status())[-1] == "5 export pending 0 None"

    mtimes_before = get_file_mtimes(tmp_path)
    resumed_run = create_attempt()
    assert resumed_run.run()
    assert as_text(
        resumed_run.spark.sql("SELECT sum(net_revenue) FROM mart_monthly_trends")
    ) == ["1442.07"]
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    assert as_text(create_attempt().status()) == [
        "1 land done 1 25",
        "2 load done 1 7",
        "3 validate done 1 0",
        "4 publish done 1 13",
        "5 export done 1 30",
    ]


def test_duplicate_dimension_key_blocks_publish_and_export(
    spark, example_dir, tmp_path
):
    session = spark.newSession()
    run = RefreshRun(
        session, read_extracts(session, example_dir), str(tmp_path), "monday"
    )
    assert run.run(stop_after="load")
    warehouse = Warehouse.open(session, run.warehouse_root)
    regions_df = materialize(warehouse.table("dim_region"))
    warehouse.write("dim_region", regions_df.union(regions_df))

    assert not run.run() and not run.run()
    assert as_text(run.status())[2:] == [
        "3 validate done 1 0",
        "4 publish blocked 0 None",
        "5 export blocked 0 None",
    ]
    failed_checks_df = session.read.parquet(run.report_path).filter("NOT passed")
    assert as_text(failed_checks_df, "target") == [
        "dim_region.region_id",
        "dim_region.region_key",
    ]
    assert not (tmp_path / "exports").exists() and not session.catalog.tableExists(
        "mart_monthly_trends"
    )


def test_next_run_loads_late_arriving_rows_for_landed_month(spark, tmp_path):
    def run_load(run_id):
        extracts = read_extracts(spark, write_tables(tmp_path / run_id, tables))
        run = RefreshRun(spark, extracts, str(tmp_path / "lake"), run_id)
        assert run.run(stop_after="load")
        return (
            Warehouse.open(spark, run.warehouse_root).table(FACT).count(),
            as_text(run.status())[0],
        )

    tables = worked_example()
    assert run_load("monday") == (7, "1 land done 1 25")
    mtimes_before = get_file_mtimes(tmp_path / "lake" / "landing")
    tables["raw_order_lines"] += [
        ("ln8", "ord6", "prd1", 1, "10", None, "5", DEFAULT_TIMESTAMP),
        tables["raw_order_lines"][0],
    ]
    assert run_load("tuesday") == (8, "1 land done 1 27")
    assert (
        mtimes_before.items() < get_file_mtimes(tmp_path / "lake" / "landing").items()
    )

    tables["raw_order_lines"][1] = (
        "ln2",
        "ord1",
        "prd4",
        3,
        "19.99",
        "11.00",
        "12.50",
        DEFAULT_TIMESTAMP,
    )
    with pytest.raises(DataError, match="order_lines lacks rows that have landed"):
        run_load("wednesday")
