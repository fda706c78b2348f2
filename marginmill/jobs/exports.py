"""File exports: marts for dashboards, and cleaned sources for downstream systems."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginmill.functions.money import zero_if_null, total
from marginmill.operators.quality import staging_orphans
from marginmill.schemas import ORDER_LINES, ORDERS, Source
from marginmill.scratch import overwrite_table
from marginmill.session import run_concurrently, create_literal_df
from marginmill.sources.csv_files import read_csv, write_csv

log = logging.getLogger(__name__)

_MANIFEST_SCHEMA = """
    mart_name string, file_format string, row_count bigint, gross_profit decimal(24,2), null_margin_rows bigint
"""


def _control_totals(mart: DataFrame) -> tuple:
    profit_col = (
        "gross_profit"
        if "gross_profit" in mart.columns
        else "total_profit_contribution"
    )
    return mart.agg(
        F.count("*"),
        zero_if_null(total(profit_col)),
        F.count_if(F.isnull("profit_margin_pct")),
    ).first()


def export_marts(
    spark: SparkSession, marts: Mapping[str, DataFrame], target: str
) -> DataFrame:
    """Overwrite ``<target>/<format>/<mart>`` for Parquet and CSV, then write and return a manifest.

    Each mart is computed once; its CSV is derived from the Parquet output. The manifest's control totals are
    computed by reading the exported files back.
    """

    def export_mart(name: str) -> list[tuple]:
        parquet_df = overwrite_table(marts[name], f"{target}/parquet/{name}")
        write_csv(parquet_df, f"{target}/csv/{name}")
        outputs = {
            "parquet": parquet_df,
            "csv": read_csv(spark, f"{target}/csv/{name}", parquet_df.schema),
        }
        return [
            (name, file_format, *_control_totals(df))
            for file_format, df in outputs.items()
        ]

    manifest_rows = [
        row for rows in run_concurrently(spark, export_mart, marts) for row in rows
    ]
    return overwrite_table(
        create_literal_df(spark, manifest_rows, _MANIFEST_SCHEMA), f"{target}/manifest"
    )


def export_sources(
    spark: SparkSession, staged: Mapping[Source, DataFrame], target: str
) -> dict[Source, DataFrame]:
    """Overwrite ``<target>/<source>`` with the public columns as CSV, and return them read back as strings.

    The output folder can be loaded as a delivery. Orphan rows, which reference a missing parent, are also
    exported, and their count is logged.
    """

    def export_source(source: Source) -> DataFrame:
        columns = source.public.columns
        path = f"{target}/{source.name}"
        write_csv(staged[source].select(columns), path)
        return read_csv(spark, path, ", ".join(f"{name} string" for name in columns))

    exported = dict(zip(staged, run_concurrently(spark, export_source, staged)))
    orphan_counts = dict(
        staging_orphans(staged)
        .groupBy("child_table")
        .agg(F.countDistinct("record_id"))
        .collect()
    )
    log.log(
        logging.WARNING if orphan_counts else logging.INFO,
        "exported %d orders and %d order lines that point to an unknown record",
        orphan_counts.get(ORDERS.staging_table, 0),
        orphan_counts.get(ORDER_LINES.staging_table, 0),
    )
    return exported
