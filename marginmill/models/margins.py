"""Models of order line margin by customer, product and discount."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginmill.scratch import (
    materialize,
    materialize_steps,
    make_iteration_materializer,
)
from marginmill.session import disk_saving_mode

# Bounds task memory: a task holds one tile's customer and product aggregates, neither of which outnumber its cells.
CELLS_PER_TILE = 2_000_000


def line_margins(sales: DataFrame) -> DataFrame:
    """Return lines with positive net revenue, adding a ``margin`` percentage clamped to [-100, 100]."""
    # Whole cents are exact as doubles, so equal margins compare equal.
    profit, net = (
        (F.col(name) * 100).cast("double") for name in ("gross_profit", "net_revenue")
    )
    margin = F.greatest(
        F.lit(-100.0), F.least(F.lit(100.0), F.try_divide(profit, net) * 100)
    )
    return sales.filter(F.col("net_revenue") > 0).withColumn("margin", margin)


def discount_margin_slope(sales: DataFrame) -> DataFrame:
    """Fit a linear regression of margin on discount per category. Estimates are null if the discount is constant."""
    discount = F.col("discount_percent").cast("double")
    can_fit = F.min("discount_percent") < F.max("discount_percent")
    is_constant_margin = F.min("margin") == F.max("margin")

    def guard_estimate(estimate: Column, if_constant: Column | float | None) -> Column:
        return F.when(
            can_fit, F.when(is_constant_margin, if_constant).otherwise(estimate)
        )

    return (
        line_margins(sales)
        .groupBy("category")
        .agg(
            F.count("*").alias("order_line_count"),
            guard_estimate(F.regr_slope("margin", discount), 0.0).alias("slope"),
            guard_estimate(F.regr_intercept("margin", discount), F.min("margin")).alias(
                "intercept"
            ),
            guard_estimate(
                F.least(F.regr_r2("margin", discount), F.lit(1.0)), None
            ).alias("r_squared"),
        )
    )


@contextmanager
def _partition_into_tiles(cells: DataFrame, grid_size: int) -> Iterator[DataFrame]:
    """Split the customer-product matrix into a square grid and cache each ``tile`` as one partition.

    Each customer or product spans at most ``grid_size`` tiles, and a skewed key is spread over that many.
    """
    row, column = (
        F.pmod(F.xxhash64(key), F.lit(grid_size))
        for key in ("customer_id", "product_id")
    )
    tiles = (
        cells.withColumn("tile", (row * grid_size + column).cast("int"))
        .repartitionById(grid_size**2, "tile")
        .persist()
    )
    try:
        # Joins can only reuse a cache's partitioning once it is materialized.
        tiles.count()
        yield tiles
    finally:
        tiles.unpersist()


class _EffectEquations:
    """Normal equations for the effects, with one cell per observed customer-product pair.

    Given the product effects, each customer's optimal effect has a closed form. That leaves a symmetric
    positive definite system in the product effects alone. Cells stay partitioned by tile, and only
    per-customer and per-product values and subtotals are shuffled.
    """

    def __init__(
        self, cells: DataFrame, tile_count: int, base_margin: float, penalty: float
    ):
        self.cells = cells.withColumn(
            "excess", F.col("margin") - F.col("lines") * base_margin
        )
        self.tile_count = tile_count
        self.penalty = penalty

    def _cells_with(self, values: DataFrame, join_key: str) -> DataFrame:
        return self.cells.join(
            values.repartitionById(self.tile_count, "tile").hint("shuffle_hash"),
            ["tile", join_key],
        )

    def with_product_value(self, products: DataFrame, column: str) -> DataFrame:
        """Join a product column onto the cells, replicating it only to the tiles that contain the product."""
        return self._cells_with(
            products.select(F.explode("tiles").alias("tile"), "product_id", column),
            "product_id",
        )

    def customer_fit(self, cells: DataFrame, residual: Column) -> DataFrame:
        """Fit customer effects to the per-cell ``residual``, returning one row per customer and tile."""
        subtotals = cells.groupBy("tile", "customer_id").agg(
            F.sum("lines").alias("lines"), F.sum(residual).alias("unexplained")
        )
        line_count, residual_sum = (
            F.sum(name).over(Window.partitionBy("customer_id"))
            for name in ("lines", "unexplained")
        )
        effect = residual_sum / (line_count + self.penalty)
        return subtotals.select(
            "tile",
            "customer_id",
            line_count.alias("order_line_count"),
            effect.alias("fit"),
        )

    def _absorbed(self, customer_fit: DataFrame) -> DataFrame:
        """Aggregate each product's tiles, line count, excess margin and the part explained by customer effects."""
        measures = {
            "order_line_count": "lines",
            "excess": "excess",
            "absorbed": F.col("lines") * F.col("fit"),
        }
        return (
            self._cells_with(customer_fit, "customer_id")
            .groupBy("tile", "product_id")
            .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
            .groupBy("product_id")
            .agg(
                F.collect_list("tile").alias("tiles"),
                *[F.sum(name).alias(name) for name in measures],
            )
        )

    def start(self) -> DataFrame:
        """Return the initial solver state: zero product effects, with each equation's ``residual`` and ``diagonal``."""
        return self._absorbed(self.customer_fit(self.cells, F.col("excess"))).select(
            "product_id",
            "tiles",
            "order_line_count",
            (F.col("order_line_count") + self.penalty).alias("diagonal"),
            F.lit(0.0).alias("effect"),
            F.lit(0.0).alias("direction"),
            (F.col("excess") - F.col("absorbed")).alias("residual"),
        )

    def with_image(self, products: DataFrame) -> DataFrame:
        """Add ``image``, the system matrix multiplied by the ``direction`` vector."""
        cells_with_direction = self.with_product_value(products, "direction")
        absorbed = self._absorbed(
            self.customer_fit(cells_with_direction, F.col("lines") * F.col("direction"))
        )
        return (
            products.join(absorbed.select("product_id", "absorbed"), "product_id")
            .withColumn(
                "image", F.col("diagonal") * F.col("direction") - F.col("absorbed")
            )
            .drop("absorbed")
        )


def _solve_conjugate_gradient(
    equations: _EffectEquations, tolerance: float
) -> DataFrame:
    """Solve by conjugate gradient with a diagonal preconditioner, collecting only sums and maxima to the driver.

    The full system is diagonally dominant by the penalty, so the error in each effect is at most the
    largest residual divided by the penalty (Varah, 1975). That bound is the stopping criterion.
    """
    residual = F.col("residual")
    direction = F.col("direction")
    preconditioned = residual / F.col("diagonal")
    checkpoint = make_iteration_materializer(equations.cells.sparkSession)
    products = checkpoint(equations.start())
    previous_norm_sq = float("inf")
    while True:
        norm_sq, max_residual = products.agg(
            F.sum(residual * preconditioned), F.max(F.abs(residual))
        ).first()
        if max_residual is None or max_residual <= tolerance * equations.penalty:
            return products
        products = products.withColumn(
            "direction", preconditioned + direction * (norm_sq / previous_norm_sq)
        )
        products = checkpoint(equations.with_image(products))
        step_size = norm_sq / products.agg(F.sum(direction * F.col("image"))).first()[0]
        products = products.withColumns(
            {
                "effect": F.col("effect") + direction * step_size,
                "residual": residual - F.col("image") * step_size,
            }
        )
        previous_norm_sq = norm_sq


def _fit_effects(sales: DataFrame, penalty: float, tolerance: float) -> DataFrame:
    cells = materialize(
        line_margins(sales)
        .groupBy("customer_id", "product_id")
        .agg(F.count("*").alias("lines"), F.sum("margin").alias("margin"))
    )
    cell_count, mean_margin = cells.agg(
        F.count("*"), F.sum("margin") / F.sum("lines")
    ).first()
    base_margin = mean_margin or 0.0
    grid_size = math.ceil(
        math.sqrt(
            max(
                cell_count / CELLS_PER_TILE,
                cells.sparkSession.sparkContext.defaultParallelism,
            )
        )
    )
    with _partition_into_tiles(cells, grid_size) as tiles:
        equations = _EffectEquations(tiles, grid_size**2, base_margin, penalty)
        products = _solve_conjugate_gradient(equations, tolerance)
        cells_with_effect = equations.with_product_value(products, "effect")
        fit = equations.customer_fit(
            cells_with_effect, F.col("excess") - F.col("lines") * F.col("effect")
        )
        customers = materialize(fit.drop("tile").dropDuplicates(["customer_id"]))

    def format_effects(member_type: str, effects: DataFrame) -> DataFrame:
        return effects.select(
            F.lit(member_type).alias("member_type"),
            F.col(f"{member_type}_id").alias("member_id"),
            "order_line_count",
            F.lit(base_margin).alias("base_margin"),
            "effect",
        )

    return format_effects(
        "customer", customers.withColumnRenamed("fit", "effect")
    ).union(format_effects("product", products))


def margin_effects(
    sales: DataFrame, penalty: float = 10.0, tolerance: float = 0.04
) -> DataFrame:
    """Estimate the percentage points that each customer and each product adds to the mean margin.

    This is a ridge regression: the effects minimise the squared error over all lines plus ``penalty`` times
    the sum of squared effects. Each is within ``tolerance`` points of the exact solution.
    """
    with disk_saving_mode(sales.sparkSession):
        return materialize_steps(
            sales.sparkSession, lambda: _fit_effects(sales, penalty, tolerance)
        )
