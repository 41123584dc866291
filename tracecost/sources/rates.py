"""Failure-rate and price dimension tables.

The three tables are configuration-sized. They are validated once per job
(`RateTables.checked`), which also proves their row counts; only tables
within `MAX_BROADCAST_ROWS` are broadcast to the fact side, larger ones are
joined by shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracecost.sources.tables import read_table

MAX_BROADCAST_ROWS = 100_000


def lookup(df: DataFrame, rows: int | None) -> DataFrame:
    """A dimension ready to join: broadcast when its proven size allows."""
    if rows is not None and rows <= MAX_BROADCAST_ROWS:
        return F.broadcast(df)
    return df


@dataclass
class RateTables:
    """harness_rates(harness, failure_rate), model_rates(model, failure_rate),
    model_prices(model, provider, input_token_price_per_million,
    output_token_price_per_million, price_note)."""

    harness_rates: DataFrame
    model_rates: DataFrame
    model_prices: DataFrame
    mean_model_rate: float | None = None
    row_counts: dict = field(default_factory=dict)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "RateTables":
        return cls(
            read_table(spark, folder, "harness_rates").select("harness", "failure_rate"),
            read_table(spark, folder, "model_rates").select("model", "failure_rate"),
            read_table(spark, folder, "model_prices").select(
                "model", "provider", "input_token_price_per_million", "output_token_price_per_million"
            ),
        )

    def checked(self) -> "RateTables":
        """Validate the tables with one aggregate and keep their sizes and the
        mean model rate. Tables beyond MAX_BROADCAST_ROWS are later joined by
        shuffle rather than broadcast."""
        from tracecost.operators.checks import rate_table_summary, require_rate_tables

        summary = rate_table_summary(self.harness_rates, self.model_rates, self.model_prices).first().asDict()
        require_rate_tables(summary)
        self.mean_model_rate = summary["mean_model_rate"]
        self.row_counts = {
            "harness_rates": summary["harness_rows"],
            "model_rates": summary["model_rows"],
            "model_prices": summary["price_rows"],
        }
        return self

    def _require_checked(self) -> None:
        if self.mean_model_rate is None:
            raise RuntimeError("call RateTables.checked() before using the rates")

    def harness_dim(self) -> DataFrame:
        self._require_checked()
        dim = self.harness_rates.select("harness", F.col("failure_rate").alias("harness_rate"))
        return lookup(dim, self.row_counts["harness_rates"])

    def model_dim(self) -> DataFrame:
        self._require_checked()
        dim = self.model_rates.select(F.col("model").alias("model_request"), F.col("failure_rate").alias("model_rate"))
        return lookup(dim, self.row_counts["model_rates"])

    def price_dim(self) -> DataFrame:
        self._require_checked()
        dim = self.model_prices.select(
            F.col("model").alias("model_request"),
            F.col("input_token_price_per_million").alias("input_price"),
            F.col("output_token_price_per_million").alias("output_price"),
            F.lit(True).alias("price_listed"),
        )
        return lookup(dim, self.row_counts["model_prices"])
