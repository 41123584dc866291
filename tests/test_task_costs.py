"""Task costs, failure episodes, session audits and calibration formulas against hand-worked rows and plain Python."""

import math
from collections import defaultdict

import pytest

from tracecost.operators import task_costs
from tracecost.plans import queries as q

ATTEMPT = "task_id string, harness string, model_request string, call_id string, span_index int, start int, status_code int, execution_cost_usd double, is_synthetic_retry boolean"


def attempts(spark, rows):
    return spark.createDataFrame(rows, ATTEMPT).selectExpr("*", "timestamp_seconds(start) start_time", "timestamp_seconds(start + 2) end_time")


def test_failure_episodes(spark):
    calls = [  # task t: fail fail ok fail other fail (no start, so last); task u: fail, never a success
        ("t", 0, 10, 2), ("t", 1, 11, 2), ("t", 2, 15, 1), ("t", 3, 20, 2), ("t", 4, 21, None), ("t", 5, None, 2), ("u", 0, 5, 2), ("u", 1, 4, 1),
    ]
    df = attempts(spark, [(t, "h", "m", f"{t}{i}", i, s, c, 0.25, False) for t, i, s, c in calls] + [("t", "h", "m", "t0", 0, 9, 2, 5.0, True)])
    got = {r["first_call_id"]: tuple(r)[2:] for r in task_costs.failure_episodes(df).collect()}
    assert got == {"t0": (2, 0.5, True, 5.0), "t3": (1, 0.25, False, None), "t5": (1, 0.25, False, None), "u0": (1, 0.25, False, None)}


def test_cost_per_successful_task(spark):
    df = attempts(spark, [
        ("a", "h", "m2", "a0", 0, 1, 1, 1.0, False), ("a", "h", "m1", "a1", 1, 2, 1, 2.0, False), ("a", "h", "m1", "a1", 1, 1, 2, 0.5, True),
        ("b", "h", "m1", "b0", 0, 1, 1, 4.0, False), ("b", "h", "m2", "b1", 0, 1, 1, 4.0, False),
    ])
    tasks = spark.createDataFrame([("a", "h", True), ("b", "h", False), ("c", "h", None)], "session_id string, harness string, success boolean")
    got = {r["models"]: tuple(r)[2:] for r in task_costs.cost_per_successful_task(tasks, df).collect()}
    assert got == {"m1 + m2": (2, 1, 11.5, 0.5, 11.5), "": (1, 0, 0.0, 0.0, None)}


def test_session_cost_audit(spark):
    df = attempts(spark, [("a", "h", "m", "a0", 0, 10, 1, 1.0, False), ("a", "h", "m", "a1", 1, 20, 1, 2.0, False), ("a", "h", "m", "a1", 1, 1, 2, 9.0, True), ("n", "h", "m", "n0", 0, None, 1, 1.0, False), ("z", "h", "m", "z0", 0, 1, 1, 1.0, False)])
    reported = [("a", 1.5, 7.0), ("none", 2.0, None), ("n", float("nan"), -1.0), ("z", 0.0, 1.0)]
    sessions = spark.createDataFrame(reported, "session_id string, agent_cost double, execution_time double")
    got = {r["task_id"]: tuple(r)[1:] for r in task_costs.session_cost_audit(sessions, df).collect()}
    assert got["a"] == (1.5, 3.0, 2.0, 7.0, 12.0) and got["none"] == (2.0, None, None, None, None) and got["z"][2] is None
    assert math.isnan(got["n"][0]) and math.isnan(got["n"][2]) and got["n"][3:] == (-1.0, None)


def test_calibration_formulas_against_plain_python(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    table = lambda name: spark.read.parquet(f"{folder}/{name}.parquet").collect()
    harness = {r["harness"]: r["failure_rate"] for r in table("harness_rates")}
    model = {r["model"]: r["failure_rate"] for r in table("model_rates")}
    price = {r["model"]: r["input_token_price_per_million"] for r in table("model_prices")}
    mean = sum(model.values()) / len(model)
    formulas = {
        "average": lambda h, m: (h + m) / 2,
        "unbounded": lambda h, m: min(h * m / mean, 0.95),
        "bounded": lambda h, m: min(h * min(max(m / mean, 0.5), 2.0), 0.95),
    }
    drawn = {r["call_id"]: r["u_select"] for r in q.retry_draws_query(spark, folder).collect()}
    expected = defaultdict(lambda: [0, 0, 0.0])
    for r in q.extract_calls_query(spark, folder).select("call_id", "harness", "model_request", "input_tokens").collect():
        for name, formula in formulas.items():
            found = expected[name, r["harness"], r["model_request"]]
            found[0] += 1
            if drawn[r["call_id"]] < formula(harness[r["harness"]], model[r["model_request"]]):
                found[1] += 1
                found[2] += (r["input_tokens"] or 0) / 1e6 * price[r["model_request"]]
    got = q.calibration_comparison_query(spark, folder).collect()
    assert len(got) == len(expected)
    for r in got:
        calls, picked, wasted = expected[r["formula"], r["harness"], r["model_request"]]
        assert (r["calls"], r["synthetic_rows"]) == (calls, picked) and r["wasted_retry_cost_usd"] == pytest.approx(wasted, abs=1e-9)
        assert r["injection_probability"] == pytest.approx(formulas[r["formula"]](harness[r["harness"]], model[r["model_request"]]))
    totals = {(r["model_request"], r["harness"]): r["total_cost_usd"] for r in q.cost_per_success_query(spark, folder).collect()}
    assert {(r["model_request"], r["harness"]): pytest.approx(r["total_cost_usd"], abs=1e-9) for r in got if r["formula"] == "bounded"} == totals


def test_task_costs_add_up_to_the_summary(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    tasks = q.cost_per_successful_task_query(spark, folder).agg({"tasks": "sum", "total_cost_usd": "sum"}).first()
    assert tasks["sum(tasks)"] == spark.read.parquet(f"{folder}/agent_sessions.parquet").count()
    assert tasks["sum(total_cost_usd)"] == pytest.approx(q.cost_summary_query(spark, folder).first()["total_cost_usd"])
    failed = q.extract_calls_query(spark, folder).where("status_code = 2").count()
    assert q.failure_episodes_query(spark, folder).agg({"failed_calls": "sum"}).first()[0] == failed
