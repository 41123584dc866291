"""Sessions to calls: one row per LLM-call span.

The explode is a narrow transformation: no shuffle happens between the
sessions scan and the calls, and message text is reduced to its length in
the same projection, before anything is cached or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructType

from tracecost.functions.times import parse_iso
from tracecost.schemas import (
    ATTR_INPUT_MESSAGES,
    ATTR_INPUT_TOKENS,
    ATTR_OUTPUT_MESSAGES,
    ATTR_OUTPUT_TOKENS,
    ATTR_PROVIDER,
    ATTR_REQUEST_MODEL,
    ATTR_RESPONSE_MODEL,
    ATTR_TOOL_DEFINITIONS,
    CALL_COLUMNS,
)


def explode_spans(sessions: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per non-null span element with its 0-based position.

    NULL and empty arrays give no rows; a NULL element keeps its slot in the
    numbering but gives no row.
    """
    keep = [c for c in (keep or sessions.columns) if c != "spans"]
    return (
        sessions.select(*keep, F.posexplode("spans").alias("span_index", "span"))
        .where(F.col("span").isNotNull())
    )


def _struct_fields(schema: StructType, path: list[str]) -> set[str]:
    dtype = schema
    for name in path:
        if not isinstance(dtype, StructType) or name not in dtype.fieldNames():
            return set()
        dtype = dtype[name].dataType
        if hasattr(dtype, "elementType"):
            dtype = dtype.elementType
    return set(dtype.fieldNames()) if isinstance(dtype, StructType) else set()


def resolve_model(request: Column, response: Column) -> Column:
    """Request model unless NULL or empty text, else the response model."""
    return F.coalesce(F.nullif(request, F.lit("")), response)


def text_length(text: Column) -> Column:
    """Length in characters; 0 for NULL text."""
    return F.coalesce(F.length(text), F.lit(0)).cast(LongType())


def extract_calls(sessions: DataFrame) -> DataFrame:
    """Flatten spans into calls with session fields, resolved model, parsed times
    and payload sizes. Fields absent from the input schema come out NULL."""
    span_fields = _struct_fields(sessions.schema, ["spans"])
    attr_fields = _struct_fields(sessions.schema, ["spans", "attributes"])
    status_fields = _struct_fields(sessions.schema, ["spans", "status"])
    session_cols = set(sessions.columns)

    def session(name: str, dtype) -> Column:
        return F.col(name) if name in session_cols else F.lit(None).cast(dtype)

    def span(name: str, dtype=StringType()) -> Column:
        return F.col("span").getField(name) if name in span_fields else F.lit(None).cast(dtype)

    def attr(name: str, dtype=StringType()) -> Column:
        if name in attr_fields:
            return F.col("span").getField("attributes").getField(name)
        return F.lit(None).cast(dtype)

    def status(name: str, dtype) -> Column:
        if name in status_fields:
            return F.col("span").getField("status").getField(name)
        return F.lit(None).cast(dtype)

    keep = [c for c in sessions.columns if c != "spans"]
    exploded = explode_spans(sessions, keep)
    payload = ATTR_INPUT_MESSAGES in attr_fields
    request_model = attr(ATTR_REQUEST_MODEL)
    calls = exploded.select(
        F.col("session_id").alias("task_id"),
        session("run_id", StringType()),
        span("trace_id").alias("trace_id"),
        span("span_id").alias("call_id"),
        span("parent_span_id").alias("parent_span_id"),
        F.col("span_index").cast("int"),
        span("name").alias("span_name"),
        parse_iso(span("start_time")).alias("start_time"),
        parse_iso(span("end_time")).alias("end_time"),
        status("code", LongType()).cast("int").alias("status_code"),
        status("message", StringType()).alias("status_message"),
        resolve_model(request_model, attr(ATTR_RESPONSE_MODEL)).alias("model_request"),
        attr(ATTR_RESPONSE_MODEL).alias("model_response"),
        attr(ATTR_PROVIDER).alias("provider"),
        session("harness", StringType()),
        session("benchmark", StringType()),
        session("benchmark_subset", StringType()),
        attr(ATTR_INPUT_TOKENS, LongType()).cast("long").alias("input_tokens"),
        attr(ATTR_OUTPUT_TOKENS, LongType()).cast("long").alias("output_tokens"),
        (text_length(attr(ATTR_INPUT_MESSAGES)) if payload else F.lit(None).cast(LongType())).alias("input_message_length"),
        (text_length(attr(ATTR_OUTPUT_MESSAGES)) if payload else F.lit(None).cast(LongType())).alias("output_message_length"),
        (
            F.coalesce(F.length(attr(ATTR_TOOL_DEFINITIONS)) > 0, F.lit(False))
            if ATTR_TOOL_DEFINITIONS in attr_fields
            else F.lit(None).cast(BooleanType())
        ).alias("has_tool_definitions"),
        session("success", BooleanType()),
        session("agent_cost", "double"),
        session("execution_time", "double"),
        session("shard", StringType()),
        # kept for the model resolution report; dropped by the column list below
        (request_model.isNull() | (request_model == F.lit(""))).alias("request_model_missing"),
    )
    return calls


def calls_only(calls: DataFrame) -> DataFrame:
    """The published calls columns, in order."""
    return calls.select(*CALL_COLUMNS)
