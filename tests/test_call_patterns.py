"""Parallel calls, failure precursors and token estimates against plain Python."""

import itertools
import random
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from tracecost.functions.running import running_sum
from tracecost.operators import call_patterns, parallel_calls
from tracecost.plans import queries as q


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_running_sum_over_groups_and_stretches(spark):
    draw = random.Random(2)
    rows = [(draw.choice(["a", "b", None]), at, draw.randint(-5, 5)) for at in draw.sample(range(-500, 500), 300)]
    found = running_sum(spark.createDataFrame(rows, "k string, at long, v int"), ["k"], "at", 17, F.col("v"), "total").collect()
    assert len(found) == len(rows)
    assert all(r["total"] == sum(v for k, at, v in rows if k == r["k"] and at <= r["at"]) for r in found)


def sweep(calls):
    """Peak, since when, time at the peak and time with any call, from all moments of one run."""
    spans = [(s, e) for s, e in calls if s is not None and e is not None and s < e]
    moments = sorted({t for span in spans for t in span})
    levels = [(sum(s <= a < e for s, e in spans), a, b - a) for a, b in itertools.pairwise(moments)]
    peak = max((level for level, *_ in levels), default=0)
    if not peak:
        return 0, None, 0, 0
    return peak, min(a for level, a, _ in levels if level == peak), sum(d for level, _, d in levels if level == peak), sum(d for level, _, d in levels if level)


def test_peak_parallel_calls(spark, folder, monkeypatch):
    monkeypatch.setattr(parallel_calls, "STRETCH", 7_000_000)
    runs = defaultdict(list)
    for r in q.extract_calls_query(spark, folder).select("run_id", F.unix_micros("start_time"), F.unix_micros("end_time")).collect():
        runs[r[0]].append((r[1], r[2]))
    names = {r[0] for r in spark.read.parquet(f"{folder}/agent_sessions.parquet").select("run_id").collect()}
    expected = {run: (len(runs[run]), *sweep(runs[run][:400])) for run in names if len(runs[run]) <= 400}
    found = q.peak_parallel_calls_query(spark, folder).withColumn("peak_from", F.unix_micros("peak_from")).collect()
    assert {r["run_id"] for r in found} == names and len(found) == len(names) and len(expected) > 3
    for r in found:
        if r["run_id"] in expected:
            calls, peak, since, at_peak, busy = expected[r["run_id"]]
            assert tuple(r)[1:] == (calls, peak, since, at_peak / 1e6, busy / 1e6)


def test_calls_that_touch_do_not_overlap(spark):
    rows = [("r", 0, 10), ("r", 10, 20), ("r", 12, 12), ("r", 15, 14), ("r", None, 9), ("r", 30, 40), ("r", 35, 50), ("r", 60, 61), ("r", 60, 61), ("s", 5, None)]
    calls = spark.createDataFrame(rows, "run_id string, s int, e int").selectExpr("run_id", "timestamp_seconds(s) start_time", "timestamp_seconds(e) end_time")
    runs = spark.createDataFrame([("r",), ("s",), ("none",)], "run_id string")
    found = {r["run_id"]: tuple(r)[1:] for r in parallel_calls.peak_parallel_calls(runs, calls).withColumn("peak_from", F.unix_seconds("peak_from")).collect()}
    assert found == {"r": (9, 2, 35, 6.0, 41.0), "s": (1, 0, None, 0.0, 0.0), "none": (0, 0, None, 0.0, 0.0)}


def test_failure_precursors(spark, folder):
    starts = {(r[0], r[1]): r[2] for r in q.extract_calls_query(spark, folder).select("task_id", "span_index", F.unix_micros("start_time")).collect()}
    failures, calls, all_calls = Counter(), Counter(), [0, 0]
    for row in spark.read.parquet(f"{folder}/agent_sessions.parquet").select("session_id", "spans").collect():
        kinds = []
        spans = [(i, s) for i, s in enumerate(row["spans"] or []) if s is not None]
        for i, span in sorted(spans, key=lambda x: (starts[row["session_id"], x[0]] is None, starts[row["session_id"], x[0]] or 0, x[0])):
            failed = span["status"] is not None and span["status"]["code"] == 2
            reasons = [r for r in span["attributes"]["gen_ai.response.finish_reasons"] or [] if r is not None]
            history = kinds[-5:]
            patterns = {p for n in range(1, 6) for p in itertools.combinations(history, n)}
            calls.update(patterns)
            failures.update(patterns if failed else ())
            all_calls[0] += 1
            all_calls[1] += failed
            kinds.append("error" if failed else "+".join(reasons) or "none")
    share = all_calls[1] / all_calls[0]
    expected = {p: (n, calls[p], n / calls[p], n / calls[p] / share) for p, n in failures.items() if n >= 0.01 * all_calls[1]}
    found = {tuple(r["pattern"]): tuple(r)[1:] for r in q.failure_precursors_query(spark, folder).collect()}
    assert found.keys() == expected.keys() and len(found) > 5
    assert all(row == pytest.approx(expected[p]) for p, row in found.items())


def test_no_failed_calls_no_precursors(spark):
    histories = spark.createDataFrame([(False, ["stop"]), (False, [])], "failed boolean, history array<string>")
    assert call_patterns.failure_precursors(histories).collect() == []


def test_hidden_token_counts_are_found_again(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    calls = q.extract_calls_query(spark, folder).select("task_id", "span_index", "call_id", "model_request", "harness", "input_tokens", "input_message_length")
    hidden = (F.pmod(F.xxhash64("call_id"), F.lit(10)) == 0) & (F.col("input_tokens") > 0)
    prices = spark.read.parquet(f"{folder}/model_prices.parquet")
    found = call_patterns.missing_token_estimates(calls.withColumn("input_tokens", F.when(~hidden, F.col("input_tokens"))), prices)
    true = {r["call_id"]: r["input_tokens"] for r in calls.filter(hidden).collect()}
    estimates = {r["call_id"]: r["estimated_input_tokens"] for r in found.collect()}
    assert true.keys() <= estimates.keys() and len(true) > 1000
    assert median(abs(estimates[c] - n) / n for c, n in true.items()) <= 0.02
    assert all(e >= 0 for e in estimates.values())


def test_token_estimates_without_enough_to_learn_from(spark):
    schema = "task_id string, span_index int, call_id string, model_request string, harness string, input_tokens long, input_message_length long"
    rows = [("t", 0, "a", "m", "h", 100, 10), ("t", 1, "b", "m", "h", 200, 20), ("t", 2, "c", "m", "h", None, 30), ("t", 3, "d", None, "h", None, 0), ("t", 4, "e", "x", "new", None, 40), ("t", 5, "f", "m", None, None, 0)]
    prices = spark.createDataFrame([("m", 2e6)], "model string, input_token_price_per_million double")
    found = {r["call_id"]: tuple(r)[4:] for r in call_patterns.missing_token_estimates(spark.createDataFrame(rows, schema), prices).collect()}
    assert found == {"c": (300.0, 600.0), "d": (150.0, None), "e": (400.0, None), "f": (150.0, 300.0)}
    nothing = call_patterns.missing_token_estimates(spark.createDataFrame(rows[2:], schema), prices)
    assert {r["estimated_input_tokens"] for r in nothing.collect()} == {0.0}
