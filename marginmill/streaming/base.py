"""Base class and shared helpers for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginmill.operators.joins import union_all
from marginmill.schemas import RECEIVED_AT, Source
from marginmill.scratch import scratch_scope
from marginmill.session import disk_saving_mode, apply_tuning


def read_feed(
    spark: SparkSession,
    input_dir: str,
    source: Source,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream raw rows from the Parquet files that arrive in ``input_dir``."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(source.raw_schema).options(**options).parquet(input_dir)
    )


def get_source_rows(batch_df: DataFrame, source: Source) -> DataFrame:
    """Select one source's raw rows from a micro-batch of unioned feeds."""
    return batch_df.filter(F.col("feed") == source.name).select(
        *source.columns, RECEIVED_AT
    )


class StreamJob(ABC):
    """A streaming query with its checkpoint and tables under ``root``. Restart with the same root to resume.

    One query reads all of a job's feeds, so a single batch ID orders the changes to all its tables.
    """

    sources: tuple[Source, ...]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_tuning(spark)
        self.root = root

    def start(
        self, feeds: Mapping[Source, DataFrame], trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. Without a ``trigger_interval``, process the available data and stop."""
        tagged_feeds = [
            feeds[source].withColumn("feed", F.lit(source.name))
            for source in self.sources
        ]
        return (
            self.transform(union_all(tagged_feeds, pad=True))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(self._run_batch)
            .start()
        )

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The micro-batch DataFrame belongs to a cloned session with its own configuration.
        with scratch_scope(self.spark), disk_saving_mode(self.spark), disk_saving_mode(
            batch_df.sparkSession
        ):
            self.apply(batch_df, batch_id)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before it reaches ``foreachBatch``. The default is a no-op."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the job's tables. Spark may replay the last batch after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""
