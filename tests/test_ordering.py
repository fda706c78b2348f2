"""Test distributed ranking and row numbering against the equivalent window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marginmill.operators.ordering import (
    with_rank,
    with_running_totals,
    with_surrogate_key,
)
from marginmill.plans import marts, warehouse
from tests.support import as_tuples, assert_same_rows, make_df


@pytest.fixture
def scores(spread_out):
    """Return skewed data where most rows share a group and half share a score, so ties span partitions."""
    rng = random.Random(5)
    groups = ["big"] * 8 + ["small", None]
    rows = [
        (f"k{n}", rng.choice(groups), rng.choice([7, rng.randrange(15)]))
        for n in range(600)
    ]
    return make_df(
        spread_out, [*rows, ("only", "single", 1)], "key string, team string, score int"
    )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_rank(scores, by):
    window = Window.partitionBy(*by)
    expected_df = scores.withColumns(
        {
            "rank": F.rank().over(window.orderBy(F.desc("score"))),
            "group_size": F.count("*").over(window),
        }
    )
    assert_same_rows(with_rank(scores, -F.col("score"), "rank", "key", by), expected_df)


@pytest.mark.parametrize("by", [[], ["team"]])
def test_running_totals(scores, by):
    window = Window.partitionBy(*by)
    order = [F.desc("score"), "key"]
    expected_df = scores.withColumns(
        {
            "place": F.row_number().over(window.orderBy(*order)),
            "points": F.sum("score").over(window.orderBy(*order)),
            "final_place": F.count("*").over(window),
            "final_points": F.sum("score").over(window),
        }
    )
    assert_same_rows(
        with_running_totals(
            scores, order, {"place": F.lit(1), "points": F.col("score")}, by
        ),
        expected_df,
    )


def test_surrogate_keys_are_contiguous_and_independent_of_partitioning(scores):
    keyed_df = with_surrogate_key(scores, "key", "number")
    assert sorted(row.number for row in keyed_df.collect()) == list(range(1, 602))
    assert_same_rows(
        keyed_df, with_surrogate_key(scores.repartition(5), "key", "number")
    )


@pytest.mark.parametrize(
    ("query", "dimensions"),
    [
        (
            warehouse.fact_sales,
            [warehouse.dim_customer, warehouse.dim_product, warehouse.dim_region],
        ),
        (warehouse.dim_order, [warehouse.dim_channel]),
        (marts.mart_customer_profitability, [warehouse.dim_customer]),
        (marts.mart_loss_making_products_monthly, [warehouse.dim_product]),
    ],
)
def test_surrogate_keys_are_consistent_across_queries(
    spark, awkward_dir, query, dimensions
):
    result = query(spark, awkward_dir).toArrow()
    for dimension in dimensions:
        dim_keys = dimension(spark, awkward_dir).toArrow().select([0, 1])
        assert (
            set()
            < set(as_tuples(result.select(dim_keys.column_names)))
            <= set(as_tuples(dim_keys))
        )
