"""Order line revenue and profit measures, margins and discount bands."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginmill.functions.money import percent

MEASURES = ("gross_revenue", "discount_amount", "net_revenue", "cogs", "gross_profit")

FACT_AMOUNT_TYPE = "decimal(14,2)"
UNROUNDED_AMOUNT_TYPE = "decimal(28,6)"

# Inclusive upper bounds of the discount bands, in percent.
BAND_EDGES = (5, 10, 20)


def line_measures(amount_type: str = FACT_AMOUNT_TYPE) -> dict[str, Column]:
    """Compute the five ``MEASURES`` from an order line's quantity, price, discount and cost.

    Each is computed exactly, then rounded independently to ``amount_type``, so the rounded values may not
    add up: 10.10 at 5% has a discount of 0.51 and a net revenue of 9.60. A measure that overflows is null.
    """
    gross = F.col("quantity") * F.col("unit_price")
    discount = gross * F.col("discount_percent") * Decimal("0.01")
    cost = F.col("quantity") * F.col("unit_cost")
    unrounded = (gross, discount, gross - discount, cost, gross - discount - cost)
    return {
        name: value.try_cast(amount_type) for name, value in zip(MEASURES, unrounded)
    }


def measures_fit_fact_type() -> Column:
    """Check that all of an order line's measures fit ``FACT_AMOUNT_TYPE``."""
    # Fast path: within these bounds no discount can push a measure past 1.2e11, so nearly all rows
    # skip the decimal arithmetic for measures that the query doesn't use.
    within_safe_bounds = (
        F.col("quantity").between(-10_000, 10_000)
        & F.col("unit_price").between(-1_000_000, 1_000_000)
        & F.col("unit_cost").between(-1_000_000, 1_000_000)
    )
    return within_safe_bounds | reduce(
        and_, [measure.isNotNull() for measure in line_measures().values()]
    )


def margin_pct() -> Column:
    """Return ``gross_profit`` as a percentage of ``net_revenue``, to two decimal places."""
    return percent("gross_profit", "net_revenue")


def band_labels(edges: Sequence[int] = BAND_EDGES) -> list[str]:
    """Return the discount band labels in ascending order."""
    return [f"{low}-{high}%" for low, high in pairwise((0, *edges))] + [
        f"{edges[-1]}%+"
    ]


def discount_band(edges: Sequence[int] = BAND_EDGES) -> Column:
    """Bucket ``discount_percent`` into bands; negative discounts fall in the lowest band."""
    *bounded_labels, top_label = band_labels(edges)
    cases = [
        F.when(F.col("discount_percent") <= edge, label)
        for edge, label in zip(edges, bounded_labels)
    ]
    return F.coalesce(*cases, F.lit(top_label)).alias("discount_band")
