"""Every check of the data-quality reports fails on rows made to break it, and only then."""

import datetime as dt

import pytest
from factories import rates, session, sessions_df, span
from pyspark.sql import functions as F

from tracecost.config import CLUSTER
from tracecost.operators import checks, marts, reports
from tracecost.operators.attempts import plan_attempts
from tracecost.operators.calls import extract_calls
from tracecost.plans import jobs
from tracecost.schemas import SESSION_COLUMN_NAMES


def failed(report, *keys):
    rows = report.collect()
    assert all(r["passed"] in (True, False) for r in rows)
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]] for r in rows if not r["passed"]}


def test_grain_check(spark):
    ids = lambda name, *values: spark.createDataFrame([(v,) for v in values], f"{name} string")
    sound = [SESSION_COLUMN_NAMES, ids("session_id", "a", "b"), ids("call_id", "a", "b"), ids("attempt_id", "a", "b")]
    assert failed(checks.grain_check(*sound), "object", "check") == set()
    faults = {
        ("sessions", "column_set"): (0, [*SESSION_COLUMN_NAMES[1:], "surplus"]),
        ("sessions", "session_id_key"): (1, ids("session_id", "a", "a")),
        ("calls", "call_id_key"): (2, ids("call_id", "a", None)),
        ("attempts", "attempt_id_key"): (3, ids("attempt_id", "b", "b", "a")),
    }
    for check, (place, fault) in faults.items():
        assert failed(checks.grain_check(*sound[:place], fault, *sound[place + 1 :]), "object", "check") == {check}


@pytest.mark.parametrize("cost, by_model, mart, check", [
    (2.0, 3.0, 3.0, None),
    (None, 1.0, 1.0, "no_null_cost"),
    (-0.5, 0.5, 0.5, "no_negative_cost"),
    (float("nan"), 1.0, 1.0, "no_nan_cost"),
    (2.0, 3.1, 3.0, "total_equals_sum_by_model"),
    (2.0, 3.0, 2.9, "mart_equals_attempts"),
])
def test_cost_integrity_check(spark, cost, by_model, mart, check):
    attempts = spark.createDataFrame([(1.0,), (cost,)], "execution_cost_usd double")
    report = checks.cost_integrity_check(attempts, spark.createDataFrame([(by_model,)], "cost_usd double"), spark.createDataFrame([(mart,)], "total_cost_usd double"))
    assert failed(report, "check") == ({check} if check else set())


def test_conservation_check(spark):
    sessions = sessions_df(spark, [session(f"s{i}", [span(f"{i}-{j}") for j in range(6)] + [None]) for i in range(4)])
    plan = plan_attempts(extract_calls(sessions), rates(spark).checked(), CLUSTER)
    real, picked = plan.attempts.filter("not is_synthetic_retry"), plan.synthetic
    assert picked.count() > 0
    assert failed(checks.conservation_check(sessions, plan.scored, plan.audit, plan.attempts), "check") == set()
    assert failed(checks.conservation_check(sessions.limit(3), plan.scored, plan.audit, plan.attempts), "check") == {"calls_equal_spans"}
    one = picked.first()["call_id"]
    short = checks.conservation_check(sessions, plan.scored, plan.audit.filter(F.col("call_id") != one), plan.attempts)
    assert failed(short, "check") == {"audit_equals_real_attempts", "attempts_equal_calls_plus_picks"}
    assert failed(checks.conservation_check(sessions, plan.scored, plan.audit, real), "check") == {"attempts_equal_calls_plus_picks"}


COST = "model_request string, harness string, total_cost_usd double, successful_cost_usd double, successful_calls long, total_calls long, wasted_retry_cost_usd double"
DAYS = "model_request string, call_date date, daily_successful_calls long, is_anomaly boolean, baseline_unreliable boolean, rolling_7day_stddev double"
SESSIONS = "total_sessions long, mismatched_sessions long, mismatch_rate_pct double"
DAY = dt.date(2026, 3, 2)


@pytest.mark.parametrize("mart, row, broken", [
    ("cost_per_success", ("m", "h", 3.0, 2.0, 1, 2, 1.0), set()),
    ("cost_per_success", (None, "h", 3.0, 2.0, 1, 2, 1.0), {"model_request_not_null"}),
    ("cost_per_success", ("m", None, 3.0, 2.0, 1, 2, 1.0), {"harness_not_null"}),
    ("cost_per_success", ("m", "h", None, 2.0, None, 2, 1.0), {"total_cost_usd_not_null", "successful_calls_not_null"}),
    ("cost_per_success", ("m", "h", 1.0, 2.0, 3, 2, -1.0), {"calls_within_total", "total_covers_success", "waste_non_negative"}),
    ("cost_anomalies", ("m", DAY, 0, True, False, 0.5), set()),
    ("cost_anomalies", (None, None, -1, False, True, None), {"model_request_not_null", "call_date_not_null", "successes_non_negative"}),
    ("cost_anomalies", ("m", DAY, 0, True, True, None), {"no_anomaly_on_unreliable", "no_anomaly_without_stddev"}),
    ("outcome_reconciliation", (5, 1, 20.0), set()),
    ("outcome_reconciliation", (None, 1, None), {"total_sessions_not_null", "mismatch_rate_pct_not_null"}),
    ("outcome_reconciliation", (5, 6, 120.0), {"rate_in_range", "mismatched_within_total"}),
    ("outcome_reconciliation", (4, 1, 25.0), {"sessions_expected"}),
])
def test_mart_data_tests(spark, mart, row, broken):
    sound = {"cost_per_success": (("m", "h", 3.0, 2.0, 1, 2, 1.0), COST), "cost_anomalies": (("m", DAY, 0, False, True, None), DAYS), "outcome_reconciliation": ((5, 1, 20.0), SESSIONS)}
    built = [spark.createDataFrame([row if name == mart else good], schema) for name, (good, schema) in sound.items()]
    assert failed(checks.mart_data_tests(*built, expected_sessions=5), "mart", "test") == {(mart, test) for test in broken}


def test_a_mart_that_lost_a_session_fails(spark):
    sessions = sessions_df(spark, [session("a", [span("a0")]), session("b", [None, span("b0")]), session("c", [None]), session("d", None)])
    assert checks.sessions_with_calls(sessions) == 2
    attempts = plan_attempts(extract_calls(sessions.filter("session_id != 'b'")), rates(spark).checked(), CLUSTER).attempts
    built = jobs.build_marts(attempts)
    report = checks.mart_data_tests(built["cost_per_success"], built["cost_anomalies"], built["outcome_reconciliation"], checks.sessions_with_calls(sessions))
    assert failed(report, "mart", "test") == {("outcome_reconciliation", "sessions_expected")}


def test_order_and_figures_of_the_dearest_groups(spark):
    rows = [("m2", "h", 5.0), ("m1", "k", 5.0), ("m1", "h", 5.0), ("m3", "h", 9.0), ("m4", "h", 1.0)]
    top = marts.top_cost_groups(spark.createDataFrame(rows, "model_request string, harness string, total_cost_usd double"), k=4)
    assert [tuple(r)[:3] for r in top.collect()] == [(1, "m3", "h"), (2, "m1", "h"), (3, "m1", "k"), (4, "m2", "h")]


def test_drift_by_model_by_hand(spark):
    """Ten calls of one model with probability 0.3 and four retries; five of a model that is never picked."""
    schema = "model_request string, model_rate double, relative_risk double, injection_probability double, is_synthetic_retry boolean"
    rows = [("m", 0.2, 2.0, 0.3, False)] * 10 + [("m", 0.2, 2.0, 0.3, True)] * 4 + [("n", 0.05, 1.0, 0.02, False)] * 5
    found = {r["model_request"]: tuple(r)[1:] for r in reports.drift_by_model(spark.createDataFrame(rows, schema), 0.05, CLUSTER).collect()}
    assert found["m"] == pytest.approx((10, 0.2, 4.0, 2.0, True, 0.4, 0.3, 0.1, True))
    assert found["n"] == pytest.approx((5, 0.05, 1.0, 1.0, False, 0.0, 0.02, -0.02, False))
