"""Customer segmentation by recency, frequency, spend and discount usage."""

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginmill.operators.customers import customer_metrics
from marginmill.scratch import materialize

_CUSTOMERS_PER_TASK = 50_000
_MIN_TASKS, _MAX_TASKS = 8, 20_000


def _build_customer_profiles(sales: DataFrame) -> DataFrame:
    metric_cols = ("last_order_date", "order_count", "net_revenue", "avg_discount_pct")
    lifetime_metrics = materialize(
        customer_metrics(sales).select("customer_id", *metric_cols)
    )
    latest_order_day = lifetime_metrics.agg(
        F.unix_date(F.max("last_order_date"))
    ).first()[0]
    return lifetime_metrics.filter(F.col("net_revenue") > 0).select(
        "customer_id",
        (F.lit(latest_order_day) - F.unix_date("last_order_date")).alias(
            "recency_days"
        ),
        F.col("order_count").alias("total_orders"),
        F.col("net_revenue").alias("total_spend"),
        "avg_discount_pct",
    )


def _standardize_features(profiles: DataFrame) -> list[Column]:
    """Return the non-constant features, spend first, scaled to zero mean and unit variance."""
    discount = F.col("avg_discount_pct").cast("double")
    features = [
        F.log("total_spend"),
        F.log("total_orders"),
        F.log1p("recency_days"),
        discount,
    ]
    stats = profiles.agg(
        *[F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in features]
    ).first()
    return [
        (x - mean) / stddev
        for x, (mean, stddev, has_variance) in zip(features, stats)
        if has_variance
    ]


def cluster_customers(
    sales: DataFrame, num_clusters: int = 5, seed: int = 42, max_rounds: int = 200
) -> DataFrame:
    """Assign customers with positive spend to k-means clusters, numbered from 0 by ascending spend.

    Iterates until the centroids converge, and warns if ``max_rounds`` is reached.
    """
    profiles = _build_customer_profiles(sales)
    features = _standardize_features(profiles)
    if not features:
        return profiles.withColumn("cluster_id", F.lit(0))

    # k-means initialization depends on row position, so partitioning and row order must depend only on the data.
    num_partitions = min(
        _MIN_TASKS + profiles.count() // _CUSTOMERS_PER_TASK, _MAX_TASKS
    )
    features_df = (
        profiles.repartition(num_partitions, "customer_id")
        .sortWithinPartitions("customer_id")
        .select(array_to_vector(F.array(*features)).alias("features"))
    )
    model = KMeans(k=num_clusters, seed=seed, maxIter=max_rounds, tol=0.02).fit(
        features_df
    )
    if model.summary.numIter == max_rounds:
        warnings.warn(
            f"the customer clusters may not have settled within {max_rounds} rounds"
        )
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    distances = F.array(
        *[
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in centroids
        ]
    )
    nearest_cluster = F.array_position(distances, F.array_min(distances)) - 1
    return profiles.withColumn("cluster_id", nearest_cluster.cast("int"))
