"""Pricing attempts from token counts and the price list.

Prices are looked up by model alone; the provider text of a span and of the
price list need not agree, so it is never a join key. Synthetic rows are
priced after their output is zeroed, so they pay for input only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracecost.config import Calibration
from tracecost.sources.rates import RateTables


def token_cost(input_tokens: Column, output_tokens: Column, input_price: Column, output_price: Column, null_tokens: str) -> Column:
    """input / 1e6 * input price + output / 1e6 * output price, unrounded.

    null_tokens='zero' counts a missing count as 0; 'null' makes the cost NULL.
    """
    if null_tokens == "zero":
        input_tokens = F.coalesce(input_tokens, F.lit(0))
        output_tokens = F.coalesce(output_tokens, F.lit(0))
    return input_tokens / F.lit(1e6) * input_price + output_tokens / F.lit(1e6) * output_price


def price_attempts(attempts: DataFrame, rates: RateTables, calib: Calibration, guard: bool = True) -> DataFrame:
    """Add execution_cost_usd; with guard=True an unpriced model fails the query."""
    joined = attempts.join(rates.price_dim(), "model_request", "left")
    input_price, output_price = F.col("input_price"), F.col("output_price")
    if guard:
        missing = input_price.isNull() | output_price.isNull()
        message = F.concat(F.lit("model without a complete price in model_prices: "), F.coalesce(F.col("model_request"), F.lit("NULL")))
        input_price = F.when(missing, F.raise_error(message)).otherwise(input_price)
    cost = token_cost(F.col("input_tokens"), F.col("output_tokens"), input_price, output_price, calib.null_tokens)
    return joined.withColumn("execution_cost_usd", cost)


def price_calls(scored: DataFrame, rates: RateTables, calib: Calibration, guard: bool = True) -> DataFrame:
    """Scored calls with their prices and the real call's cost (real_cost),
    for reports that compare injection variants without building attempts."""
    priced = price_attempts(scored, rates, calib, guard)
    return priced.withColumnRenamed("execution_cost_usd", "real_cost")
