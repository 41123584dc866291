"""The pipeline against the plain-Python version on seeded random sessions.

Sessions, ids, models and times are made up for the test. They include the
odd rows real exports carry: null and empty span arrays, null elements,
missing request models, null or partial status, null tokens, times with and
without fractions or with non-UTC offsets, and hour-24 end times.
"""

import datetime as dt
import math
import random
import tempfile

import pytest
from factories import HARNESSES, MODELS, rates, session, sessions_df, span

import brute
from tracecost.operators import marts
from tracecost.plans import queries as q


def _time(rng: random.Random, base: dt.datetime) -> str:
    kind = rng.randrange(5)
    if kind == 0:
        return base.strftime("%Y-%m-%dT%H:%M:%S+00:00")
    if kind == 1:
        return base.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"
    if kind == 2:
        return (base + dt.timedelta(hours=2)).strftime("%Y-%m-%dT%H:%M:%S.%f+02:00")
    return base.strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")


def random_sessions(rng: random.Random, n: int) -> list[dict]:
    models = [m for m, _ in MODELS]
    rows = []
    for s in range(n):
        shape = rng.random()
        if shape < 0.08:
            spans = None
        elif shape < 0.15:
            spans = []
        else:
            spans = []
            t = dt.datetime(2026, 3, 2, 0, 0, 0) + dt.timedelta(seconds=rng.randrange(20 * 86400))
            for i in range(rng.randint(1, 8)):
                if rng.random() < 0.08:
                    spans.append(None)
                    continue
                t += dt.timedelta(microseconds=rng.randrange(1, 90_000_000))
                end = t + dt.timedelta(microseconds=rng.randrange(0, 30_000_000))
                model = rng.choice(models)
                request = model if rng.random() > 0.15 else rng.choice(["", None])
                end_text = _time(rng, end) if rng.random() > 0.05 else rng.choice([None, end.strftime("%Y-%m-%dT24:%M:%SZ")])
                spans.append(span(
                    f"{s:04d}{i:02d}{rng.randrange(16 ** 10):010x}", start=_time(rng, t), end=end_text,
                    code=rng.choice([1, 1, 1, 2, 0, None, False]), model=request, response=model,
                    input_tokens=rng.choice([None, rng.randrange(20_000)]),
                    output_tokens=rng.choice([None, rng.randrange(4_000)]),
                    input_text=rng.choice([None, "", "a\\tb  ü" * rng.randrange(5)]), tools=rng.choice([None, "", "[]"]),
                ))
        rows.append(session(
            f"sess-{s:04d}", spans, harness=rng.choice([h for h, _ in HARNESSES]),
            success=rng.choice([True, False, None]), run_id=f"run-{rng.randrange(4)}", shard=f"shard-{rng.randrange(3)}",
        ))
    return rows


def naive_utc(v):
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v is not None else None


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_attempts_and_cost_mart_match_plain_python(spark, seed):
    rng = random.Random(seed)
    folder = tempfile.mkdtemp(prefix="tracecost-random-")
    sessions_df(spark, random_sessions(rng, 80)).write.parquet(f"{folder}/agent_sessions.parquet")
    r = rates(spark)
    r.harness_rates.write.parquet(f"{folder}/harness_rates.parquet")
    r.model_rates.write.parquet(f"{folder}/model_rates.parquet")
    r.model_prices.write.parquet(f"{folder}/model_prices.parquet")

    expected = {a["attempt_id"]: a for a in brute.attempts(folder)}
    attempts = q._attempts(spark, folder)
    got = {a["attempt_id"]: a.asDict() for a in attempts.collect()}
    assert got.keys() == expected.keys()
    for key, e in expected.items():
        g = got[key]
        assert (g["start_time"], g["end_time"]) == (naive_utc(e["start_time"]), naive_utc(e["end_time"])), key
        for col in ("status_code", "outcome_state", "is_synthetic_retry", "output_tokens", "model_request", "success"):
            assert g[col] == e[col], (key, col)
        assert math.isclose(g["execution_cost_usd"], e["execution_cost_usd"], rel_tol=1e-12, abs_tol=1e-15), key

    mart = {(m["model_request"], m["harness"]): tuple(m)[2:] for m in marts.cost_per_success(attempts).collect()}
    want = brute.cost_per_success(list(expected.values()))
    assert mart.keys() == want.keys()
    for key, w in want.items():
        g = mart[key]
        assert all((x is None and y is None) or math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-12) for x, y in zip(g, w)), key


@pytest.mark.parametrize("seed", [4, 5])
def test_daily_anomaly_and_session_marts_match_plain_python(spark, seed):
    rng = random.Random(seed)
    folder = tempfile.mkdtemp(prefix="tracecost-random-")
    sessions_df(spark, random_sessions(rng, 150)).write.parquet(f"{folder}/agent_sessions.parquet")
    r = rates(spark)
    for name, df in (("harness_rates", r.harness_rates), ("model_rates", r.model_rates), ("model_prices", r.model_prices)):
        df.write.parquet(f"{folder}/{name}.parquet")
    rows = brute.attempts(folder)
    for a in rows:
        a["start_time"] = naive_utc(a["start_time"])
    attempts = q._attempts(spark, folder)

    want_daily = brute.daily(rows)
    daily = marts.daily_cost_per_success(attempts)
    got_daily = {(d["model_request"], d["call_date"]): (d["daily_total_cost"], d["daily_successful_calls"], d["cost_per_success"])
                 for d in daily.collect()}
    assert got_daily.keys() == want_daily.keys()
    for key, w in want_daily.items():
        g = got_daily[key]
        assert g[1] == w[1] and math.isclose(g[0], w[0], abs_tol=1e-12), key
        assert (g[2] is None and w[2] is None) or math.isclose(g[2], w[2], abs_tol=1e-12), key

    want_anomalies = brute.anomalies(want_daily)
    for a in marts.cost_anomalies(daily).collect():
        mean, sd, n, anomaly, unreliable = want_anomalies[(a["model_request"], a["call_date"])]
        assert (a["days_in_window"], a["is_anomaly"], a["baseline_unreliable"]) == (n, anomaly, unreliable)
        for x, y in ((a["rolling_7day_mean"], mean), (a["rolling_7day_stddev"], sd)):
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)

    want_sessions = brute.session_outcomes(rows)
    got_sessions = {s["task_id"]: (s["session_success"], s["total_calls"], s["successful_calls"], s["fully_aligned"])
                    for s in marts.session_outcomes(attempts).collect()}
    assert got_sessions == want_sessions
