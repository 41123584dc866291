"""Exact money sums and half-up rounding.

Double sums depend on the order rows arrive in, and rounding a double to six
places is not half-up. Costs are therefore summed as decimals, divided and
rounded as decimals, and only then turned back into doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(28, 12)


def as_money(cost: Column) -> Column:
    return cost.cast(MONEY)


def money_sum(cost: Column) -> Column:
    """Exact decimal sum of a double cost column; NULL when every cost is NULL."""
    return F.sum(as_money(cost))


def money_sum_or_zero(cost: Column) -> Column:
    return F.coalesce(money_sum(cost), F.lit(0).cast(MONEY))


def to_usd(amount: Column) -> Column:
    return amount.cast("double")


def rounded_ratio(amount: Column, count: Column, places: int = 6) -> Column:
    """round(amount / count, places) half-up as a double; NULL when count is 0 or either is NULL."""
    return F.round(F.try_divide(amount, count.cast(DecimalType(20, 0))), places).cast("double")
