"""Schemas of the sessions input and of the calls and attempts outputs."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STATUS = StructType([StructField("code", LongType()), StructField("message", StringType())])

# Span attributes the pipeline reads; the dots are part of each field name.
ATTR_INPUT_MESSAGES = "gen_ai.input.messages"
ATTR_OUTPUT_MESSAGES = "gen_ai.output.messages"
ATTR_PROVIDER = "gen_ai.provider.name"
ATTR_REQUEST_MODEL = "gen_ai.request.model"
ATTR_RESPONSE_MODEL = "gen_ai.response.model"
ATTR_TOOL_DEFINITIONS = "gen_ai.tool.definitions"
ATTR_INPUT_TOKENS = "gen_ai.usage.input_tokens"
ATTR_OUTPUT_TOKENS = "gen_ai.usage.output_tokens"
ATTR_SYSTEM_INSTRUCTIONS = "gen_ai.system_instructions"
ATTR_FINISH_REASONS = "gen_ai.response.finish_reasons"

LIGHT_ATTRIBUTES = [
    StructField(ATTR_PROVIDER, StringType()),
    StructField(ATTR_REQUEST_MODEL, StringType()),
    StructField(ATTR_RESPONSE_MODEL, StringType()),
    StructField(ATTR_INPUT_TOKENS, LongType()),
    StructField(ATTR_OUTPUT_TOKENS, LongType()),
]
PAYLOAD_ATTRIBUTES = [
    StructField(ATTR_INPUT_MESSAGES, StringType()),
    StructField(ATTR_OUTPUT_MESSAGES, StringType()),
    StructField(ATTR_TOOL_DEFINITIONS, StringType()),
]
# Read only where they are named: the calls don't carry them.
NAMED_ATTRIBUTES = [StructField(ATTR_SYSTEM_INSTRUCTIONS, StringType()), StructField(ATTR_FINISH_REASONS, ArrayType(StringType()))]


# Span fields and attributes that figures need: the model, the cost, and the day of a cost.
MODEL_FIELDS = (ATTR_REQUEST_MODEL, ATTR_RESPONSE_MODEL)
COST_FIELDS = ("span_id", "code", *MODEL_FIELDS, ATTR_INPUT_TOKENS, ATTR_OUTPUT_TOKENS)
DAILY_FIELDS = (*COST_FIELDS, "start_time")
# Fields of the text that a call sends, in its order, and of what places the call among others and prices it.
PROMPT_TEXTS = (ATTR_TOOL_DEFINITIONS, ATTR_SYSTEM_INSTRUCTIONS, ATTR_INPUT_MESSAGES)
PROMPT_FIELDS = (*PROMPT_TEXTS, *MODEL_FIELDS, ATTR_INPUT_TOKENS, "start_time")


def span_schema(payload: bool, only: Collection[str] | None = None) -> StructType:
    """The span fields the pipeline reads; payload adds message and tool text,
    `only` keeps the named fields, status parts and attributes."""

    def kept(fields: Iterable[StructField]) -> list[StructField]:
        return [f for f in fields if only is None or f.name in only]

    texts = ("span_id", "trace_id", "parent_span_id", "name", "start_time", "end_time")
    fields = kept(StructField(name, StringType()) for name in texts)
    attributes = LIGHT_ATTRIBUTES + (PAYLOAD_ATTRIBUTES if payload else []) + (NAMED_ATTRIBUTES if only else [])
    parts = {"status": kept(STATUS), "attributes": kept(attributes)}
    return StructType(fields + [StructField(name, StructType(inner)) for name, inner in parts.items() if inner])


# The top-level columns of a raw sessions table, in order.
SESSION_COLUMNS = [
    ("session_id", StringType()),
    ("run_id", StringType()),
    ("harness", StringType()),
    ("benchmark", StringType()),
    ("benchmark_subset", StringType()),
    ("schema_version", StringType()),
    ("config_path", StringType()),
    ("models", ArrayType(StringType())),
    ("score", DoubleType()),
    ("success", BooleanType()),
    ("status", StringType()),
    ("steps", LongType()),
    ("action_count", LongType()),
    ("agent_cost", DoubleType()),
    ("benchmark_cost", DoubleType()),
    ("execution_time", DoubleType()),
    ("total_tokens", LongType()),
    ("max_tokens", LongType()),
    ("collected_at", StringType()),
    ("spans", None),
    ("shard", StringType()),
]
SESSION_COLUMN_NAMES = [name for name, _ in SESSION_COLUMNS]

# Session columns the calls carry.
SESSION_FIELDS_FOR_CALLS = [
    ("session_id", StringType()),
    ("run_id", StringType()),
    ("harness", StringType()),
    ("benchmark", StringType()),
    ("benchmark_subset", StringType()),
    ("success", BooleanType()),
    ("agent_cost", DoubleType()),
    ("execution_time", DoubleType()),
]


def sessions_read_schema(payload: bool, extra: list[tuple[str, object]] | None = None, only: Collection[str] | None = None) -> StructType:
    """Narrow read schema: only the session and span fields the calls need.

    Declaring it keeps large message text out of the scan unless asked for,
    and turns a nested field missing from one file into NULL. Spark does not
    prune the fields of exploded spans by itself; `only` names those to read.
    """
    fields = [StructField(n, t) for n, t in SESSION_FIELDS_FOR_CALLS]
    fields.append(StructField("spans", ArrayType(span_schema(payload, only))))
    for name, dtype in extra or []:
        fields.append(StructField(name, dtype))
    return StructType(fields)


CALL_COLUMNS = [
    "task_id", "run_id", "trace_id", "call_id", "parent_span_id", "span_index", "span_name",
    "start_time", "end_time", "status_code", "status_message", "model_request", "model_response",
    "provider", "harness", "benchmark", "benchmark_subset", "input_tokens", "output_tokens",
    "input_message_length", "output_message_length", "has_tool_definitions", "success",
    "agent_cost", "execution_time", "shard",
]

ATTEMPT_COLUMNS = [
    "task_id", "run_id", "trace_id", "call_id", "attempt_id", "span_name", "span_index",
    "status_code", "start_time", "end_time", "status_message", "model_request", "model_response",
    "model", "provider", "harness", "benchmark", "error_type", "outcome_state", "input_tokens",
    "output_tokens", "input_message_length", "output_message_length", "has_tool_definitions",
    "success", "is_synthetic_retry", "agent_cost", "execution_time", "execution_cost_usd",
]

AUDIT_COLUMNS = [
    "call_id", "attempt_id", "harness", "model_request", "harness_rate", "model_rate",
    "relative_risk", "injection_probability", "hash_uniform", "is_selected_for_injection",
]

ANALYST_COLUMNS = [
    "task_id", "run_id", "harness", "benchmark", "model_request", "provider", "outcome_state",
    "execution_cost_usd", "is_synthetic_retry",
]

TIMESTAMP = TimestampType()
