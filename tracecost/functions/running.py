"""Running sums over long ordered groups, worked out by many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(rows: DataFrame, keys: Sequence[str], order: str, width: int, value: Column, name: str) -> DataFrame:
    """Add `name`, the sum of `value` over a group's rows up to this one, by a whole number `order`.

    A window over the whole group would put a large group into one task. The order
    is cut into stretches of `width` instead: the sums of the stretches are carried
    on, one small row each, and rows are only ordered within their stretch. An order
    should not repeat within a group; keys may be NULL.
    """
    stretched = rows.withColumn("_stretch", F.floor(F.col(order) / width)).withColumn("_value", value)
    by_stretch = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = stretched.groupBy(*keys, "_stretch").agg(F.sum("_value").alias("_sum")).select(
        *(F.col(k).alias(f"_{k}") for k in keys), F.col("_stretch").alias("_at"), F.coalesce(F.sum("_sum").over(by_stretch), F.lit(0)).alias("_carried")
    )
    same = F.col("_stretch") == F.col("_at")
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"_{key}"))
    within = Window.partitionBy(*keys, "_stretch").orderBy(order)
    return stretched.join(carried, same).withColumn(name, F.col("_carried") + F.sum("_value").over(within)).select(*rows.columns, name)
