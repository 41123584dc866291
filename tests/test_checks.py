import pytest
from factories import rates, session, sessions_df, span
from pyspark.sql import functions as F

from tracecost.config import CLUSTER
from tracecost.operators import checks
from tracecost.operators.attempts import plan_attempts
from tracecost.operators.calls import extract_calls
from tracecost.plans.jobs import attempts_gate


def report(df):
    return {r["check"]: r.asDict() for r in df.collect()}


def test_rate_coverage_lists_missing_values_in_order(spark):
    rows = [
        session("a", [span("s1", model="m_big"), span("s2", model="m_unknown")], harness="h_fast"),
        session("b", [span("s3", model=None, response=None)], harness="h_new"),
        session("c", [span("s4")], harness=None),
    ]
    r = rates(spark)
    out = report(checks.rate_coverage_report(extract_calls(sessions_df(spark, rows)), r.harness_rates, r.model_rates))
    assert out["unknown_harness"]["missing"] == [None, "h_new"] and out["unknown_harness"]["violations"] == 2
    assert out["null_model"]["violations"] == 1 and out["null_model"]["missing"] == []
    assert out["unknown_model"]["missing"] == ["m_unknown"]
    assert [out[k]["position"] for k in ("unknown_harness", "null_model", "unknown_model")] == [1, 2, 3]
    with pytest.raises(checks.CheckFailed, match="unknown_harness"):
        checks.require(checks.rate_coverage_report(extract_calls(sessions_df(spark, rows)), r.harness_rates, r.model_rates))


def test_price_coverage_null_first_then_unpriced_then_incomplete(spark):
    rows = [session("a", [span("s1", model="m_big"), span("s2", model="m_small"), span("s3", model="m_zero"),
                          span("s4", model=None, response=None)])]
    r = rates(spark, prices=[("m_big", "p", 1.0, None), ("m_unused", "p", None, None)])
    out = report(checks.price_coverage_report(extract_calls(sessions_df(spark, rows)), r.model_prices))
    assert out["null_model"]["violations"] == 1
    assert out["unpriced_model"]["missing"] == ["m_small", "m_zero"]
    assert out["incomplete_price"]["missing"] == ["m_big"]
    with pytest.raises(checks.CheckFailed, match="null_model"):
        checks.require(checks.price_coverage_report(extract_calls(sessions_df(spark, rows)), r.model_prices))


def test_rate_table_check_and_validation(spark):
    bad = rates(spark, harnesses=[("h", 0.1), ("h", 0.2)], models=[("m", float("nan")), ("n", 1.5)],
                prices=[("m", "p", -1.0, 1.0)])
    out = report(checks.rate_table_check(bad.harness_rates, bad.model_rates, bad.model_prices))
    assert out["harness_key_unique"]["violations"] == 1
    assert out["rates_in_unit_interval"]["violations"] == 2
    assert out["prices_non_negative"]["violations"] == 1
    assert out["mean_model_rate_positive"]["violations"] == 1
    with pytest.raises(checks.CheckFailed):
        bad.checked()
    zero = rates(spark, models=[("m", 0.0)])
    assert report(checks.rate_table_check(zero.harness_rates, zero.model_rates, zero.model_prices))["mean_model_rate_positive"]["violations"] == 1
    good = rates(spark).checked()
    assert abs(good.mean_model_rate - 0.25 / 3) < 1e-12


def test_timing_inversion_counts_equality(spark):
    real = spark.createDataFrame([("c1", 10), ("c2", 10)], "call_id string, s int").select(
        "call_id", F.timestamp_seconds("s").alias("start_time"))
    synthetic = spark.createDataFrame([("c1", 1, 5), ("c2", 2, 10), ("c3", None, None)], "call_id string, a int, b int").select(
        "call_id", F.timestamp_seconds("a").alias("start_time"), F.timestamp_seconds("b").alias("end_time"))
    row = checks.timing_inversions(synthetic, real).first()
    assert (row["synthetic_rows"], row["null_timestamps"], row["inversions"], row["passed"]) == (3, 1, 1, False)


def test_gate_rejects_repeated_call_ids(spark):
    rows = [session("a", [span("dup")]), session("b", [span("dup")])]
    r = rates(spark).checked()
    plan = plan_attempts(extract_calls(sessions_df(spark, rows)), r, CLUSTER, guard=False)
    with pytest.raises(checks.CheckFailed, match="unique_call_id"):
        checks.require(attempts_gate(plan, r))


def test_lazy_guard_fails_unknown_model(spark):
    rows = [session("a", [span("s1", model="m_unknown")])]
    r = rates(spark).checked()
    plan = plan_attempts(extract_calls(sessions_df(spark, rows)), r, CLUSTER, guard=True)
    with pytest.raises(Exception, match="model without a failure rate"):
        plan.attempts.collect()


def test_bronze_constraints(spark):
    rows = [session("a", [], harness="h_fast"), session(None, [], harness="h_other", run_id=None)]
    r = rates(spark)
    out = {x["constraint_name"]: x["violations"] for x in checks.bronze_constraint_report(sessions_df(spark, rows), r.harness_rates).collect()}
    assert out == {"session_id_not_null": 1, "run_id_not_null": 1, "harness_known": 1}


def test_row_count_check(spark):
    df = spark.range(5)
    assert checks.row_count_check(df, 5).first()["passed"]
    with pytest.raises(checks.CheckFailed):
        checks.require(checks.row_count_check(df, 6))


def test_combined_and_ordered_attempts(spark):
    from tracecost.operators.attempts import combine_attempts, order_attempts

    rows = [session("a", [span(f"a{i}", start=f"2026-03-02T10:0{i}:00+00:00") for i in range(4)], harness="h_fast")]
    r = rates(spark, harnesses=[("h_fast", 1.0), ("h_slow", 0.02)]).checked()
    plan = plan_attempts(extract_calls(sessions_df(spark, rows)), r, CLUSTER)
    real = plan.attempts.where("not is_synthetic_retry")
    combined = combine_attempts(real, plan.synthetic)
    assert combined.count() == plan.attempts.count() == 8
    ordered = [x["attempt_id"] for x in order_attempts(combined).collect()]
    assert ordered[0] == "a0_attempt_0" and ordered[1] == "a0_attempt_1"
