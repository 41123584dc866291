"""Weekly changes, lasting shifts, recovery times and intervals against plain Python."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracecost.operators import trends
from tracecost.plans import queries as q
from tracecost.schemas import DAILY_FIELDS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def attempts(spark, folder):
    columns = ["task_id", "model_request", "harness", "execution_cost_usd", "outcome_state", F.unix_micros("start_time").alias("micros")]
    return q._attempts(spark, folder, only=DAILY_FIELDS).select(*columns).collect()


def test_weekly_cost_change(spark, folder, attempts):
    weeks = defaultdict(lambda: defaultdict(list))
    for r in attempts:
        if r["micros"] is not None:
            day = dt.date(1970, 1, 1) + dt.timedelta(days=r["micros"] // 86_400_000_000)
            weeks[day - dt.timedelta(days=day.weekday())][r["model_request"]].append(r["execution_cost_usd"])
    expected = {}
    for before, after in itertools.pairwise(sorted(weeks)):
        old, new = weeks[before], weeks[after]
        all_n0, all_n = (sum(map(len, w.values())) for w in (old, new))
        for model in old.keys() | new.keys():
            n0, n = len(old.get(model, ())), len(new.get(model, ()))
            c0, c = (math.fsum(w[model]) / len(w[model]) if w.get(model) else None for w in (old, new))
            c0, c = c if c0 is None else c0, c0 if c is None else c
            expected[after, model] = (n0 * c0, n * c, (all_n - all_n0) * n0 / all_n0 * c0, (n - all_n * n0 / all_n0) * c0, n * (c - c0))
    found = {(r[0], r[1]): tuple(r)[2:] for r in q.weekly_cost_change_query(spark, folder).collect()}
    assert len(found) > 1 and found.keys() == expected.keys()
    for key, row in found.items():
        assert row == pytest.approx(expected[key], abs=1e-8) and sum(row[2:]) == pytest.approx(row[1] - row[0], abs=1e-9)


def test_a_model_that_comes_or_goes(spark):
    rows = [("a", 1, 1.0)] * 4 + [("b", 1, 2.0)] * 2 + [("a", 22, 3.0)] * 2 + [("c", 22, 5.0)]
    df = spark.createDataFrame(rows, "model_request string, day int, execution_cost_usd double").withColumn("start_time", F.timestamp_seconds(F.lit(1772409600) + (F.col("day") - 1) * 86400))
    found = {r["model_request"]: tuple(r)[2:] for r in trends.weekly_cost_change(df).collect()}  # the weeks between have no attempts
    assert found == {"a": (4.0, 6.0, -2.0, 0.0, 4.0), "b": (4.0, 0.0, -2.0, -2.0, 0.0), "c": (0.0, 5.0, 0.0, 5.0, 0.0)}


def every_cut(n, least=3):
    if n >= least:
        yield (0,)
    for last in range(least, n - least + 1):
        yield from ((*starts, last) for starts in every_cut(last, least))


def test_best_stretches_among_all_cuts():
    draw = random.Random(8)
    for _ in range(60):
        n = draw.randint(6, 13)
        values = [draw.choice([1, 2, 7]) + draw.choice([0, 0, 1]) for _ in range(n)]
        v = sum((b - a) ** 2 for a, b in itertools.pairwise(values)) / (n - 1) / 2

        def cost(starts):
            parts = [values[a:b] for a, b in zip(starts, [*starts[1:], n])]
            return round(sum(sum(x * x for x in p) - sum(p) ** 2 / len(p) for p in parts) + 3 * v * math.log(n) * len(parts), 9), len(parts), starts

        assert tuple(trends.best_stretches([float(x) for x in values])) == min(map(cost, every_cut(n)))[2]
        assert trends.best_stretches([x * 0.001 for x in map(float, values)]) == trends.best_stretches([float(x) for x in values])


def test_lasting_cost_shifts(spark):
    day = lambda i: dt.date(2026, 3, 2) + dt.timedelta(days=i)
    level = [1.0, 1.1, 0.9, 1.0, 5.0, 1.1, 0.9, 3.0, 3.1, 2.9, 3.0]  # one outlier, then a lasting rise
    rows = [("m", day(2 * i), v) for i, v in enumerate(level)] + [("m", day(3), None), ("m", None, 9.0), ("n", day(1), 2.0), (None, day(1), 4.0)]
    found = trends.lasting_cost_shifts(spark.createDataFrame(rows, "model_request string, call_date date, cost_per_success double").repartition(3)).collect()
    of_m = sorted((r for r in found if r["model_request"] == "m"), key=lambda r: r["from_date"])
    assert sum(r["days"] for r in of_m) == len(level) and of_m[0]["change"] is None
    assert {r["model_request"]: tuple(r)[1:] for r in found if r["model_request"] != "m"} == {None: (day(1), day(1), 1, 4.0, None), "n": (day(1), day(1), 1, 2.0, None)}
    starts = trends.best_stretches(level)
    assert [r["from_date"] for r in of_m] == [day(2 * i) for i in starts]


def test_recovery_times(spark, folder, attempts):
    latest, starts = defaultdict(int), {}
    calls = q.extract_calls_query(spark, folder).select("task_id", "call_id", "model_request", F.unix_micros("start_time").alias("micros")).collect()
    for r in calls:
        starts[r["call_id"]] = (r["micros"], r["model_request"])
        latest[r["task_id"]] = max(latest[r["task_id"]], r["micros"] or 0)
    lasted = defaultdict(list)
    for e in q.failure_episodes_query(spark, folder).collect():
        start, model = starts[e["first_call_id"]]
        seconds = round(e["recovery_seconds"] * 1e6) if e["recovery_seconds"] is not None else None
        if not e["recovered"] and start is not None:
            seconds = latest[e["task_id"]] - start
        if seconds is not None:
            lasted[model].append((seconds, e["recovered"]))
    expected = {}
    for model, times in lasted.items():
        left, reached = 1.0, {}
        for u in sorted({s for s, recovered in times if recovered}):
            left *= 1 - sum(t == (u, True) for t in times) / sum(s >= u for s, _ in times)
            for share in (0.5, 0.1):
                if left <= share + 1e-9:
                    reached.setdefault(share, u / 1e6)
        expected[model] = (len(times), sum(not r for _, r in times), reached.get(0.5), reached.get(0.1))
    found = {r[0]: tuple(r)[1:] for r in q.recovery_times_query(spark, folder).collect()}
    assert found == expected


def test_intervals_enclose_the_middle_of_an_independent_resampling(spark, folder, attempts):
    sums = defaultdict(lambda: defaultdict(lambda: [0.0, 0]))
    for r in attempts:
        total = sums[r["model_request"], r["harness"]][r["task_id"]]
        total[0] += r["execution_cost_usd"]
        total[1] += r["outcome_state"] == "SUCCESS"
    draw = np.random.default_rng(1)
    rows = q.cost_per_success_intervals_query(spark, folder).collect()
    assert {(r[0], r[1]) for r in rows} == sums.keys()
    for r in rows:
        tasks = np.array(list(sums[r[0], r[1]].values()))
        assert r["sessions"] == len(tasks) and r["successful_calls"] == tasks[:, 1].sum()
        if not r["successful_calls"]:
            assert r["low"] is None and r["high"] is None and r["cost_per_success"] is None
            continue
        cost, successes = (draw.poisson(1, (40_000, len(tasks))) @ tasks).T
        ratios = cost[successes > 0] / successes[successes > 0]
        near = 1e-6 * ratios
        assert (ratios <= r["low"] + near).mean() >= 0.01 and (ratios < r["low"] - near).mean() <= 0.04
        assert (ratios >= r["high"] - near).mean() >= 0.01 and (ratios > r["high"] + near).mean() <= 0.04


def test_intervals_do_not_depend_on_the_order_of_rows(spark, folder):
    attempts = q._attempts(spark, folder, only=DAILY_FIELDS)
    one, other = (trends.cost_per_success_intervals(df).orderBy("model_request", "harness").collect() for df in (attempts, attempts.orderBy(F.xxhash64("attempt_id")).repartition(5)))
    assert one == other


def test_poisson_weights_have_the_right_mean_and_spread():
    weights = trends.poisson_weights(np.arange(-300, 300) * 7919)
    assert weights.mean() == pytest.approx(1, abs=0.005) and weights.var() == pytest.approx(1, abs=0.01)
    assert abs(np.corrcoef(weights[0], weights[1])[0, 1]) < 0.1
