"""Exact arithmetic on prices with three decimal places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.columns import PRICE


def parse_decimal_comma(text: Column | str, decimal_type: str) -> Column:
    """Parse a decimal like ``1,459``, rounding half away from zero. Invalid input yields null."""
    # Skip empty strings: most stations have an empty price, and a failed cast throws a costly
    # exception inside the JVM.
    return F.when(F.length(text) > 0, F.replace(text, F.lit(","), F.lit("."))).try_cast(
        decimal_type
    )


def to_thousandths(price_col: str = PRICE) -> Column:
    """Convert a price column to integer thousandths, which sum exactly and faster than decimals."""
    return F.rint(F.col(price_col).cast("double") * 1000).cast("long")


def mean_price(price_col: str = PRICE) -> Column:
    """Return an aggregate for the mean price as a double, independent of row order."""
    return F.try_divide(F.sum(to_thousandths(price_col)), F.count(price_col) * 1000)


def exact_mean(price_col: str = PRICE) -> Column:
    """Return an aggregate for the mean in thousandths, precise enough to compare means exactly.

    Unequal means of n and m prices differ by at least 1 / (n * m) thousandths, so 19 decimal
    places are enough to rank groups of up to three billion prices without false ties.
    """
    return F.sum(to_thousandths(price_col)).cast("decimal(19,0)") / F.count(
        price_col
    ).cast("decimal(18,0)")


def price_summary(count_alias: str) -> list[Column]:
    """Return the count (as ``count_alias``), mean, min and max price aggregates."""
    return [
        F.count(PRICE).alias(count_alias),
        mean_price().alias("avg_price"),
        F.min(PRICE).alias("min_price"),
        F.max(PRICE).alias("max_price"),
    ]


def direction(value: Column, previous: Column) -> Column:
    """Classify a change as ``up``, ``down`` or ``flat``; null if there is no previous value."""
    return (
        F.when(value > previous, "up")
        .when(value < previous, "down")
        .when(value == previous, "flat")
    )
