"""Draw-dependent reports against the plain-Python pipeline in brute.py."""

import math
from collections import defaultdict
from decimal import Decimal

import numpy as np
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


@pytest.fixture(scope="module")
def attempts(folder):
    return brute.attempts(folder)


def test_retry_draws(spark, folder):
    got = q.retry_draws_query(spark, folder).collect()
    for r in got:
        u, d, b = brute.draws(r["call_id"])
        assert (r["u_select"], r["retry_duration_sec"], r["buffer_sec"]) == (u, d, b)


def test_calibration_figures_and_drift(spark, folder, attempts):
    real = [a for a in attempts if not a["is_synthetic_retry"]]
    synthetic = {a["call_id"] for a in attempts if a["is_synthetic_retry"]}
    by_harness = defaultdict(lambda: [0, 0, 0.0])
    for a in real:
        g = by_harness[a["harness"]]
        g[0] += 1
        g[1] += a["call_id"] in synthetic
        g[2] += a["injection_probability"]
    got = {r["harness"]: r for r in q.drift_by_harness_query(spark, folder).collect()}
    assert got.keys() == by_harness.keys()
    for h, (n, s, p) in by_harness.items():
        assert got[h]["n"] == n and close(got[h]["actual_rate"], s / n) and close(got[h]["expected_rate"], p / n)
    pairs = {(r["harness"], r["model_request"]): r for r in q.drift_by_pair_query(spark, folder).collect()}
    assert sum(r["n"] for r in pairs.values()) == len(real)


def test_summaries(spark, folder, attempts):
    total = sum(brute.money(a["execution_cost_usd"]) for a in attempts)
    synthetic = sum(brute.money(a["execution_cost_usd"]) for a in attempts if a["is_synthetic_retry"])
    row = q.cost_summary_query(spark, folder).first()
    assert close(row["total_cost_usd"], float(total)) and close(row["synthetic_cost_usd"], float(synthetic))
    inj = q.injection_summary_query(spark, folder).first()
    n_syn = sum(a["is_synthetic_retry"] for a in attempts)
    assert (inj["real_rows"], inj["synthetic_rows"]) == (len(attempts) - n_syn, n_syn)
    by_model = defaultdict(Decimal)
    for a in attempts:
        by_model[a["model_request"]] += brute.money(a["execution_cost_usd"])
    got = q.cost_by_model_query(spark, folder).collect()
    assert [r["model_request"] for r in got] == sorted(by_model, key=lambda m: (-by_model[m], m))
    assert all(close(r["cost_usd"], float(by_model[r["model_request"]])) for r in got)


def test_null_token_impact_and_quantiles(spark, folder, attempts):
    got = {r["model_request"]: r for r in q.null_token_impact_query(spark, folder).collect()}
    for m, r in got.items():
        rows = [a for a in attempts if a["model_request"] == m]
        assert r["attempts"] == len(rows)
        assert r["null_input"] == sum(a["input_tokens"] is None for a in rows)
        assert r["costless_if_null"] == sum(a["input_tokens"] is None or a["output_tokens"] is None for a in rows)
    for r in q.attempt_cost_quantiles_query(spark, folder).collect():
        costs = sorted(a["execution_cost_usd"] for a in attempts if a["model_request"] == r["model_request"])
        n = len(costs)
        assert r["n"] == n
        for qv, value in ((0.5, r["p50_cost"]), (0.9, r["p90_cost"]), (0.99, r["p99_cost"])):
            exact = math.ceil(qv * n)
            lo, hi = max(1, math.floor(exact - 0.01 * n)), min(n, math.ceil(exact + 0.01 * n))
            assert costs[lo - 1] - 1e-12 <= value <= costs[hi - 1] + 1e-12


def test_seed_spread_seed_42_equals_cost_mart(spark, folder):
    mart = {(r["model_request"], r["harness"]): r for r in q.cost_per_success_query(spark, folder).collect()}
    spread = {(r["model_request"], r["harness"]): r for r in q.seed_spread_cost_per_success_query(spark, folder).collect()}
    assert spread.keys() == mart.keys()
    seed43 = brute.cost_per_success(brute.attempts(folder, seed=43))
    for key, r in spread.items():
        ratio42 = mart[key]["cost_per_successful_outcome_including_waste"]
        ratio43 = seed43[key][5] if key in seed43 else None
        if ratio42 is not None:
            assert r["min_cost_per_success"] <= ratio42 <= r["max_cost_per_success"]
            assert r["min_cost_per_success"] <= ratio43 <= r["max_cost_per_success"]
        assert r["min_wasted_cost"] <= mart[key]["wasted_retry_cost_usd"] <= r["max_wasted_cost"]


def test_hash_mode_agreement_cluster_row(spark, folder, attempts):
    rows = {r["hash_mode"]: r for r in q.hash_mode_agreement_query(spark, folder).collect()}
    xx = rows["xxhash64"]
    n_syn = sum(a["is_synthetic_retry"] for a in attempts)
    assert xx["synthetic_rows"] == n_syn == xx["picked_in_common"]
    total = float(sum(brute.money(a["execution_cost_usd"]) for a in attempts))
    assert abs(xx["total_cost_usd"] - total) < 1e-6
    assert rows["crc32"]["picked_in_common"] <= min(rows["crc32"]["synthetic_rows"], n_syn)


def test_merge_adds_each_landed_session_once(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    expected = {a["attempt_id"] for a in brute.attempts(folder)} | {a["attempt_id"] for a in brute.attempts(folder, table="session_landing")}
    got = [r["attempt_id"] for r in q.merge_new_attempts_query(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_run_and_shard_rollups(spark, folder, attempts):
    sessions = brute.load(folder, "agent_sessions")
    runs = {r["run_id"]: r for r in q.cost_by_run_query(spark, folder).collect()}
    assert runs.keys() == {s["run_id"] for s in sessions}
    for run, r in runs.items():
        assert r["sessions"] == sum(s["run_id"] == run for s in sessions)
        assert r["attempts"] == sum(a["run_id"] == run for a in attempts)
    shards = {r["shard"]: r for r in q.shard_summary_query(spark, folder).collect()}
    for shard, r in shards.items():
        rows = [a for a in attempts if a["shard"] == shard]
        assert r["total_rows"] == len(rows) and r["synthetic_rows"] == sum(a["is_synthetic_retry"] for a in rows)
        assert close(r["cost_usd"], float(sum(brute.money(a["execution_cost_usd"]) for a in rows)))


def test_retry_overlap(spark, folder, attempts):
    real = [a for a in attempts if not a["is_synthetic_retry"]]
    by_call = {a["call_id"]: a for a in real}
    got = {r["attempt_id"]: r for r in q.retry_overlap_report_query(spark, folder).collect()}
    for a in attempts:
        if not a["is_synthetic_retry"]:
            continue
        call = by_call[a["call_id"]]
        start = a["start_time"]
        crosses = start is not None and start.date() != call["start_time"].date()
        overlaps = start is not None and any(
            o["task_id"] == a["task_id"] and o["start_time"] is not None and o["start_time"] < call["start_time"]
            and o["end_time"] is not None and o["end_time"] > start
            for o in real
        )
        assert (got[a["attempt_id"]]["crosses_midnight"], got[a["attempt_id"]]["overlaps_earlier_call"]) == (crosses, overlaps)


def test_inject_stage_with_crc32_draws_and_shift(spark, data_dir):
    import zlib
    from datetime import timedelta

    folder = f"{data_dir}/sf0.01"
    hr = {r["harness"]: r["failure_rate"] for r in brute.load(folder, "harness_rates")}
    mr = {r["model"]: r["failure_rate"] for r in brute.load(folder, "model_rates")}
    mean = sum(mr.values()) / len(mr)

    def crc(purpose, call_id):
        return zlib.crc32(f"42:{purpose}:{call_id}".encode())

    expected = {}
    for c in brute.calls(folder):
        p = min(hr[c["harness"]] * min(max(mr[c["model_request"]] / mean, 0.5), 2.0), 0.95)
        picked = crc("select", c["call_id"]) / 2**32 < p
        d = timedelta(microseconds=1_000_000 + 4_000_000 * crc("duration", c["call_id"]) // 2**32)
        b = timedelta(microseconds=1_000_000 + 9_000_000 * crc("buffer", c["call_id"]) // 2**32)
        shift = d if picked else timedelta(0)
        expected[c["call_id"] + "_attempt_1"] = (c["start_time"] + shift if c["start_time"] else None, None)
        if picked:
            kind = ["rate_limit", "timeout", "malformed_response"][min(3 * crc("error_type", c["call_id"]) // 2**32, 2)]
            expected[c["call_id"] + "_attempt_0"] = (c["start_time"] - d - b if c["start_time"] else None, kind)
    got = {r["attempt_id"]: (r["start_time"], r["error_type"]) for r in q.inject_stage_query(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for k, (start, kind) in expected.items():
        g_start = got[k][0]
        assert (g_start.replace(tzinfo=None) if g_start else None) == (start.replace(tzinfo=None) if start else None), k
        assert got[k][1] == kind
