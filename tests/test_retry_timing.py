"""Timing audit of synthetic retries on hand-built attempts (ids and times are made up)."""

import datetime as dt

from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampType

from tracecost.operators.reports import retry_overlap_report, retry_timing_audit

SCHEMA = StructType([
    StructField("attempt_id", StringType()), StructField("call_id", StringType()), StructField("task_id", StringType()),
    StructField("is_synthetic_retry", BooleanType()), StructField("start_time", TimestampType()),
    StructField("end_time", TimestampType()), StructField("real_start_time", TimestampType()),
])


def t(h, m, s):
    return dt.datetime(2026, 3, 2, h, m, s)


def test_gap_uses_only_strictly_earlier_real_calls(spark):
    rows = [
        ("a0_attempt_1", "a0", "s", False, t(10, 0, 0), t(10, 0, 30), t(10, 0, 0)),
        ("a1_attempt_1", "a1", "s", False, t(10, 0, 40), t(10, 0, 50), t(10, 0, 40)),
        ("a2_attempt_1", "a2", "s", False, t(10, 0, 40), t(10, 1, 0), t(10, 0, 40)),  # same start as a1: not earlier
        ("a3_attempt_1", "a3", "s", False, t(10, 0, 35), None, t(10, 0, 35)),  # no end: ignored
        ("a0_attempt_0", "a0", "s", True, t(9, 59, 50), t(9, 59, 55), t(10, 0, 0)),
        ("a1_attempt_0", "a1", "s", True, t(10, 0, 33), t(10, 0, 36), t(10, 0, 40)),
        ("m0_attempt_1", "m0", "m", False, t(0, 0, 2), t(0, 0, 9), t(0, 0, 2)),
        ("m0_attempt_0", "m0", "m", True, dt.datetime(2026, 3, 1, 23, 59, 55), t(0, 0, 0), t(0, 0, 2)),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    audit = {r["attempt_id"]: r for r in retry_timing_audit(df).collect()}
    assert set(audit) == {"a0_attempt_0", "a1_attempt_0", "m0_attempt_0"}
    a1 = audit["a1_attempt_0"]
    assert (a1["retry_duration_sec"], a1["buffer_sec"]) == (3.0, 4.0)
    assert a1["previous_real_end"] == t(10, 0, 30) and a1["gap_after_previous_sec"] == 3.0
    assert audit["a0_attempt_0"]["previous_real_end"] is None and audit["a0_attempt_0"]["gap_after_previous_sec"] is None
    assert audit["m0_attempt_0"]["crosses_midnight"] and not a1["crosses_midnight"]
    overlap = {r["attempt_id"]: r["overlaps_earlier_call"] for r in retry_overlap_report(df).collect()}
    assert overlap == {"a0_attempt_0": False, "a1_attempt_0": False, "m0_attempt_0": False}
