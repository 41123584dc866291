"""Small hand-built sessions and rate tables for unit tests. All names,
ids and texts here are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tracecost.schemas import sessions_read_schema
from tracecost.sources.rates import RateTables

HARNESSES = [("h_fast", 0.3), ("h_slow", 0.02)]
MODELS = [("m_big", 0.2), ("m_small", 0.05), ("m_zero", 0.0)]
PRICES = [("m_big", "p1", 5.0, 25.0), ("m_small", "p2", 0.5, 2.0), ("m_zero", "p3", 1.0, 4.0)]


def span(span_id, start="2026-03-02T10:00:00.000000+00:00", end="2026-03-02T10:00:01.000000+00:00", code=1,
         model="m_big", response=None, input_tokens=1000, output_tokens=100, input_text="hi", output_text="ok",
         tools="[]", trace_id="t1", message=None):
    return {
        "span_id": span_id, "trace_id": trace_id, "parent_span_id": None, "name": f"chat {model}",
        "start_time": start, "end_time": end, "status": None if code is False else {"code": code, "message": message},
        "attributes": {
            "gen_ai.provider.name": "prov", "gen_ai.request.model": model,
            "gen_ai.response.model": model if response is None else response,
            "gen_ai.usage.input_tokens": input_tokens, "gen_ai.usage.output_tokens": output_tokens,
            "gen_ai.input.messages": input_text, "gen_ai.output.messages": output_text,
            "gen_ai.tool.definitions": tools,
        },
    }


def session(session_id, spans, harness="h_fast", success=True, run_id="r1", shard="s0", benchmark="b1"):
    return {
        "session_id": session_id, "run_id": run_id, "harness": harness, "benchmark": benchmark,
        "benchmark_subset": None, "success": success, "agent_cost": 1.0, "execution_time": 10.0,
        "spans": spans, "shard": shard,
    }


def sessions_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    schema = sessions_read_schema(True, [("shard", StringType())])
    return spark.createDataFrame(rows, schema)


def rates(spark: SparkSession, harnesses=HARNESSES, models=MODELS, prices=PRICES) -> RateTables:
    def rate(key: str) -> StructType:
        return StructType([StructField(key, StringType()), StructField("failure_rate", DoubleType())])

    price_schema = StructType([
        StructField("model", StringType()), StructField("provider", StringType()),
        StructField("input_token_price_per_million", DoubleType()), StructField("output_token_price_per_million", DoubleType()),
    ])
    return RateTables(
        spark.createDataFrame(harnesses, rate("harness")),
        spark.createDataFrame(models, rate("model")),
        spark.createDataFrame(prices, price_schema),
    )
