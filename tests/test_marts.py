import datetime as dt

from pyspark.sql import functions as F

from tracecost.operators import marts


def daily(spark, values):
    rows = [("m", dt.date(2026, 3, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "model_request string, call_date date, cost_per_success double").withColumns(
        {"daily_total_cost": F.lit(1.0), "daily_successful_calls": F.lit(1).cast("long")})


def flags(spark, values):
    return [(r["days_in_window"], r["is_anomaly"], r["baseline_unreliable"]) for r in
            marts.cost_anomalies(daily(spark, values)).orderBy("call_date").collect()]


def test_flat_baseline_spike_is_not_anomaly(spark):
    out = flags(spark, [1.0, 1.0, 1.0, 1.0, 9.0])
    assert out[-1] == (4, False, False)


def test_spike_and_drop_beyond_two_deviations(spark):
    out = flags(spark, [1.0, 2.0, 1.0, 2.0, 9.0, -9.0])
    assert out[4][1] is True and out[5][1] is True
    assert [o[2] for o in out[:3]] == [True, True, True]
    assert all(not o[1] for o in out[:3])


def test_null_ratio_counts_in_window_but_not_in_mean(spark):
    rows = marts.cost_anomalies(daily(spark, [1.0, None, 3.0, 2.0, None])).orderBy("call_date").collect()
    assert rows[3]["days_in_window"] == 3 and rows[3]["rolling_7day_mean"] == 2.0
    assert rows[4]["is_anomaly"] is False


def test_frame_is_six_rows_not_days(spark):
    rows = marts.cost_anomalies(daily(spark, [1.0] * 9)).orderBy("call_date").collect()
    assert [r["days_in_window"] for r in rows] == [0, 1, 2, 3, 4, 5, 6, 6, 6]


def test_reconciliation_on_empty_input(spark):
    empty = spark.createDataFrame([], "task_id string, session_success boolean, total_calls bigint, successful_calls bigint, fully_aligned boolean")
    row = marts.outcome_reconciliation(empty).first()
    assert (row["total_sessions"], row["mismatched_sessions"], row["mismatch_rate_pct"]) == (0, None, None)


def test_cost_mart_without_successes_and_waste(spark):
    attempts = spark.createDataFrame(
        [("m", "h", 0.1, "FAILED", False), ("m", "h", 0.2, "FAILED", True), ("m", "h2", 0.3, "SUCCESS", False)],
        "model_request string, harness string, execution_cost_usd double, outcome_state string, is_synthetic_retry boolean")
    out = {r["harness"]: r for r in marts.cost_per_success(attempts).collect()}
    assert out["h"]["cost_per_successful_outcome_including_waste"] is None
    assert abs(out["h"]["wasted_retry_cost_usd"] - 0.2) < 1e-12 and out["h"]["successful_cost_usd"] == 0.0
    assert out["h2"]["cost_per_successful_outcome_success_only"] == 0.3


def test_session_alignment_null_success_is_mismatch(spark):
    attempts = spark.createDataFrame(
        [("t1", None, "SUCCESS", False), ("t2", True, "SUCCESS", False), ("t2", True, "FAILED", True),
         ("t3", False, "FAILED", False)],
        "task_id string, success boolean, outcome_state string, is_synthetic_retry boolean")
    out = {r["task_id"]: r["fully_aligned"] for r in marts.session_outcomes(attempts).collect()}
    assert out == {"t1": False, "t2": True, "t3": True}
