"""The Spark pipeline against the plain-Python version in brute.py, on the
given tables and on the copy with nulls, repeated rows and repeated keys."""

import math

import pytest

import brute
from tracecost.plans import queries as q


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_calls(spark, folder):
    expected = {(c["task_id"], c["span_index"]): c for c in brute.calls(folder)}
    got = {(r["task_id"], r["span_index"]): r.asDict() for r in q.extract_calls_query(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, e in expected.items():
        g = got[key]
        for col in ("call_id", "model_request", "status_code", "input_tokens", "output_tokens", "input_message_length",
                    "output_message_length", "has_tool_definitions", "shard"):
            assert g[col] == e[col], (key, col)
        for col in ("start_time", "end_time"):
            ge = g[col].replace(tzinfo=None) if g[col] else None
            ee = e[col].replace(tzinfo=None) if e[col] else None
            assert ge == ee, (key, col)


def test_attempts_and_cost_mart(spark, folder):
    rows = brute.attempts(folder)
    got = {r["attempt_id"]: r for r in q._attempts(spark, folder).collect()}
    assert set(got) == {r["attempt_id"] for r in rows}
    for e in rows:
        g = got[e["attempt_id"]]
        assert close(g["execution_cost_usd"], e["execution_cost_usd"], 1e-12)
        assert g["outcome_state"] == e["outcome_state"]
        if e["is_synthetic_retry"] and e["start_time"]:
            assert g["start_time"].replace(tzinfo=None) == e["start_time"].replace(tzinfo=None)
            assert g["end_time"].replace(tzinfo=None) == e["end_time"].replace(tzinfo=None)
    expected = brute.cost_per_success(rows)
    mart = {(r["model_request"], r["harness"]): r for r in q.cost_per_success_query(spark, folder).collect()}
    assert mart.keys() == expected.keys()
    for key, (t, s, ns, n, w, r1, r2) in expected.items():
        m = mart[key]
        assert (m["successful_calls"], m["total_calls"]) == (ns, n)
        assert close(m["total_cost_usd"], t) and close(m["successful_cost_usd"], s) and close(m["wasted_retry_cost_usd"], w)
        assert close(m["cost_per_successful_outcome_including_waste"], r1)
        assert close(m["cost_per_successful_outcome_success_only"], r2)


def test_daily_and_anomalies(spark, folder):
    rows = brute.attempts(folder)
    daily = brute.daily(rows)
    got = {(r["model_request"], r["call_date"]): r for r in q.cost_anomalies_query(spark, folder).collect()}
    assert got.keys() == daily.keys()
    flags = brute.anomalies(daily)
    for key, (t, n, ratio) in daily.items():
        g = got[key]
        assert close(g["daily_total_cost"], t) and g["daily_successful_calls"] == n and close(g["cost_per_success"], ratio)
        mean, sd, days, anomaly, unreliable = flags[key]
        assert close(g["rolling_7day_mean"], mean, 1e-9) and close(g["rolling_7day_stddev"], sd, 1e-7)
        assert (g["days_in_window"], g["is_anomaly"], g["baseline_unreliable"]) == (days, anomaly, unreliable)


def test_session_outcomes_and_reconciliation(spark, folder):
    expected = brute.session_outcomes(brute.attempts(folder))
    got = {r["task_id"]: tuple(r[1:]) for r in q.session_outcomes_query(spark, folder).collect()}
    assert got == expected
    rec = q.outcome_reconciliation_query(spark, folder).collect()[0]
    mismatched = sum(1 for v in expected.values() if not v[3])
    assert (rec["total_sessions"], rec["mismatched_sessions"]) == (len(expected), mismatched)
    assert close(rec["mismatch_rate_pct"], brute.ratio(brute.Decimal(100 * mismatched), len(expected), 2))
