"""Daily sales per region, updated incrementally from separate order header and order line streams."""

from pyspark.sql import DataFrame, SparkSession

from marginmill.functions.money import MONEY
from marginmill.jobs.incremental import ChildIndex, staging_table
from marginmill.operators.cleansing import stage_latest_records
from marginmill.operators.daily import daily_sales
from marginmill.operators.facts import build_sales_lines
from marginmill.operators.joins import union_all
from marginmill.schemas import ORDER_LINES, ORDERS, Source
from marginmill.scratch import materialize
from marginmill.session import run_concurrently
from marginmill.sources.batch_table import BatchTable, compute_deltas, sum_deltas
from marginmill.streaming.base import StreamJob, get_source_rows

_KEY = ("order_date", "region_id")
_SCHEMA = f"""
    order_date date, region_id string, net_revenue {MONEY}, gross_profit {MONEY},
    order_line_count bigint, order_count bigint
"""


class DailySales(StreamJob):
    """Retracts the previous contribution of each order affected by a batch and adds the updated one.

    This handles a line arriving before its header, a header moving to another day or region, and a
    line moving to another order. Staged customers, products and regions are static lookups, and must
    be the same when the job is resumed.
    """

    sources = (ORDERS, ORDER_LINES)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        customers: DataFrame,
        products: DataFrame,
        regions: DataFrame,
    ):
        super().__init__(spark, root)
        id_dfs = (
            customers.select("customer_id"),
            products.select("product_id"),
            regions.select("region_id"),
        )
        self.lookups = run_concurrently(spark, materialize, id_dfs)
        self.staging = {
            source: staging_table(spark, root, source) for source in self.sources
        }
        self.daily = BatchTable(
            spark, f"{root}/daily_sales", _SCHEMA, _KEY, sum_deltas(_KEY)
        )
        self.index = ChildIndex(spark, root, [(ORDER_LINES, ORDERS)])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def upsert(source: Source) -> DataFrame:
            return self.staging[source].write(
                batch_id,
                stage_latest_records(
                    get_source_rows(batch_df, source), source, in_order=True
                ),
            )

        updates = dict(
            zip(self.sources, run_concurrently(self.spark, upsert, self.sources))
        )
        self.index.add(batch_id, updates)
        previous_lines = self.staging[ORDER_LINES].changes(
            batch_id - 1, updates[ORDER_LINES].select("order_line_id")
        )
        affected_orders = union_all(
            df.select("order_id") for df in (*updates.values(), previous_lines)
        )
        order_ids = materialize(affected_orders.distinct())
        keys = {
            ORDERS: order_ids,
            ORDER_LINES: self.index.children(
                batch_id - 1, ORDER_LINES, {ORDERS: order_ids}
            ),
        }

        def read_previous_state(source: Source) -> DataFrame:
            return materialize(self.staging[source].read(batch_id - 1, keys[source]))

        def aggregate_sales(staged: dict[Source, DataFrame]) -> DataFrame:
            sales_df = build_sales_lines(
                staged[ORDER_LINES], staged[ORDERS], *self.lookups
            )
            return daily_sales(sales_df, ["region_id"]).drop("units_sold")

        before = dict(
            zip(
                self.sources,
                run_concurrently(self.spark, read_previous_state, self.sources),
            )
        )
        after = {
            source: self.staging[source].combined(before[source], updates[source])
            for source in self.sources
        }
        self.daily.write(
            batch_id,
            compute_deltas(aggregate_sales(after), aggregate_sales(before), _KEY),
        )

    def result(self) -> DataFrame:
        return self.daily.read()
