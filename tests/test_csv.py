import csv
import gzip
import io
import os

import pytest
from marginmill.jobs.exports import export_sources
from marginmill.schemas import REGIONS
from marginmill.star import Star
from tests.datasets import DEFAULT_TIMESTAMP, worked_example, write_tables

HEADER = ",".join(REGIONS.columns)


def session_with_block_size(spark, max_partition_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    return session


def test_export_overwrites_previous_output_and_logs_orphan_rows(
    spark, awkward_dir, tmp_path, caplog
):
    tables = worked_example()
    tables["raw_order_lines"].append(
        ("lost", "no order", "no product", 1, "1", "0", "1", DEFAULT_TIMESTAMP)
    )
    for data_dir in (awkward_dir, write_tables(tmp_path / "in", tables)):
        exported = export_sources(
            spark, Star.read(spark, data_dir).staging, str(tmp_path / "out")
        )
    assert [df.count() for df in exported.values()] == [2, 5, 5, 6, 8]
    assert "0 orders and 1 order lines" in caplog.messages[-1]
