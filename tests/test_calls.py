from factories import session, sessions_df, span

from tracecost.operators.calls import extract_calls


def test_null_empty_arrays_and_null_elements(spark):
    rows = [
        session("a", [span("s1"), None, span("s3")]),
        session("b", None),
        session("c", []),
    ]
    calls = extract_calls(sessions_df(spark, rows)).collect()
    assert sorted((r["task_id"], r["span_index"], r["call_id"]) for r in calls) == [("a", 0, "s1"), ("a", 2, "s3")]


def test_model_resolution_payload_and_flags(spark):
    rows = [session("a", [
        span("s1", model="", response="m_small", input_text="héllo\t  wörld", output_text=None, tools=""),
        span("s2", model=None, response="m_big", tools="[]"),
        span("s3", model="m_big", response="m_big-2026", tools=None),
    ])]
    calls = {r["call_id"]: r for r in extract_calls(sessions_df(spark, rows)).collect()}
    assert calls["s1"]["model_request"] == "m_small" and calls["s1"]["request_model_missing"]
    assert calls["s2"]["model_request"] == "m_big"
    assert calls["s3"]["model_request"] == "m_big" and calls["s3"]["model_response"] == "m_big-2026"
    assert calls["s1"]["input_message_length"] == len("héllo\t  wörld")
    assert calls["s1"]["output_message_length"] == 0
    assert [calls[k]["has_tool_definitions"] for k in ("s1", "s2", "s3")] == [False, True, False]


def test_status_and_times(spark):
    rows = [session("a", [
        span("s1", code=False),
        span("s2", code=2, start="2026-03-02T12:00:00+02:00", end="2026-03-03T24:00:00Z", message="boom"),
    ])]
    calls = {r["call_id"]: r for r in extract_calls(sessions_df(spark, rows)).collect()}
    assert calls["s1"]["status_code"] is None and calls["s1"]["status_message"] is None
    assert calls["s2"]["status_code"] == 2 and calls["s2"]["status_message"] == "boom"
    assert calls["s2"]["start_time"].hour == 10 and calls["s2"]["end_time"] is None


def test_nested_field_missing_from_one_shard_reads_as_null(spark, tmp_path):
    """Two shard files of one folder; the second was exported without tool
    definitions and output token counts in its span attributes."""
    from pyspark.sql import functions as F

    from tracecost.sources.tables import read_sessions

    full = sessions_df(spark, [session("a", [span("s1", tools="[{}]")], shard="s0")])
    full.write.parquet(str(tmp_path / "sessions" / "s0"))
    narrow = sessions_df(spark, [session("b", [span("s2")], shard="s1")]).withColumn(
        "spans", F.transform("spans", lambda sp: sp.withField("attributes", sp["attributes"].dropFields(
            "`gen_ai.tool.definitions`", "`gen_ai.usage.output_tokens`")))
    )
    assert "gen_ai.tool.definitions" not in narrow.schema["spans"].dataType.elementType["attributes"].dataType.names
    narrow.write.parquet(str(tmp_path / "sessions" / "s1"))
    calls = {r["call_id"]: r for r in extract_calls(read_sessions(spark, str(tmp_path / "sessions" / "*"))).collect()}
    assert calls["s1"]["has_tool_definitions"] and calls["s1"]["output_tokens"] == 100
    assert calls["s2"]["has_tool_definitions"] is False and calls["s2"]["output_tokens"] is None
    assert calls["s2"]["input_tokens"] == 1000


def test_shard_comes_from_the_file_name_without_a_shard_column(spark, tmp_path):
    from tracecost.sources.tables import read_sessions

    sessions_df(spark, [session("a", [span("s1")])]).drop("shard").coalesce(1).write.parquet(str(tmp_path / "raw"))
    assert read_sessions(spark, str(tmp_path / "raw")).select("shard").first()["shard"] is None
    rows = read_sessions(spark, str(tmp_path / "raw"), shard_from_file=True).select("session_id", "shard").collect()
    assert len(rows) == 1 and rows[0]["shard"].startswith("part-") and rows[0]["shard"].endswith(".parquet")
