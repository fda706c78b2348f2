"""Streaming upsert of new, redelivered and corrected lines into the order line staging table."""

from pyspark.sql import DataFrame, SparkSession

from marginmill.jobs.incremental import staging_table
from marginmill.operators.cleansing import get_rejected_rows, stage_latest_records
from marginmill.schemas import ORDER_LINES
from marginmill.streaming.base import StreamJob


class OrderLineUpsert(StreamJob):
    """Upserts each batch of lines and quarantines invalid rows with their rejection reason."""

    sources = (ORDER_LINES,)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.lines = staging_table(spark, root, ORDER_LINES)
        self.quarantine_path = f"{root}/quarantine"

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        get_rejected_rows(batch_df, ORDER_LINES).write.mode("overwrite").parquet(
            f"{self.quarantine_path}/batch={batch_id}"
        )
        self.lines.write(
            batch_id, stage_latest_records(batch_df, ORDER_LINES, in_order=True)
        )

    def result(self) -> DataFrame:
        return self.lines.read_in_order()
