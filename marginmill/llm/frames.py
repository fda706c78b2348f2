"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def wrap_rows(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``working_cols``."""
    return df.select(
        F.struct("*").alias("row"),
        *[expr.alias(name) for name, expr in working_cols.items()]
    )


def unwrap_rows(wrapped_df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the input columns and append ``result_cols``, which replace same-named columns (case-insensitive)."""
    input_cols = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return wrapped_df.select(
        *[F.col("row")[name].alias(name) for name in input_cols], *result_cols
    )


def fingerprint(value: Column) -> Column:
    """Return a 128-bit hash to use as the grouping key for identical texts or vectors."""
    return F.struct(
        F.xxhash64(F.lit(1), value).alias("high"),
        F.xxhash64(F.lit(2), value).alias("low"),
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the precision loss of doubles."""
    return F.call_function("div", dividend, F.lit(divisor))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_sample_candidate(
    sample_hash: Column, sample_size: int, row_count: Column | int
) -> Column:
    """Return a hash-based filter that keeps about ``2 * sample_size`` rows, or all rows if there are no more than that.

    Without this prefilter, a top-N by hash would send ``sample_size`` rows from every task to a single task.
    """
    return F.pmod(sample_hash, F.greatest(F.lit(row_count), F.lit(1))) < 2 * sample_size


def bounded_sample(df: DataFrame, sample_hash: Column, sample_size: int) -> DataFrame:
    """Return a deterministic sample of at most ``sample_size`` rows."""
    return (
        df.filter(is_sample_candidate(sample_hash, sample_size, df.count()))
        .orderBy(sample_hash)
        .limit(sample_size)
    )


def with_position(
    wrapped_df: DataFrame,
    group_col: str,
    sort_hash: Column,
    num_buckets: Column,
    size: Column,
) -> DataFrame:
    """Add ``position``, the cumulative ``size`` of the preceding rows in each group, ordered by ``sort_hash``.

    Each group is split into ``num_buckets`` hash ranges, which are sorted in parallel and then offset by the
    totals of the preceding ranges. No task has to hold a whole group, and the result doesn't depend on
    ``num_buckets``. Ties are broken by the content of ``row``, so task retries are deterministic.
    """
    sort_hash = F.shiftrightunsigned(sort_hash, 1)
    scaled_hash = F.shiftright(sort_hash, 31) * num_buckets
    bucketed_df = wrapped_df.withColumns(
        {"draw": sort_hash, "slice": F.shiftright(scaled_hash, 32), "size": size}
    )

    def sum_preceding_sizes(window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    offsets_df = (
        bucketed_df.groupBy(group_col, "slice")
        .agg(F.sum("size").alias("size"))
        .select(
            group_col,
            "slice",
            sum_preceding_sizes(Window.partitionBy(group_col).orderBy("slice")).alias(
                "shift"
            ),
        )
    )
    bucket_window = Window.partitionBy(group_col, "slice").orderBy(
        "draw", F.xxhash64(F.col("row").cast("string"))
    )
    return (
        bucketed_df.withColumn("position", sum_preceding_sizes(bucket_window))
        .join(offsets_df, [group_col, "slice"], "left")
        .select(
            *wrapped_df.columns, (F.col("shift") + F.col("position")).alias("position")
        )
    )
