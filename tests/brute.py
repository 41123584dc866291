"""A plain-Python version of the pipeline, row by row, used as the expected
result in tests. It shares no code with the library: timestamps are parsed
with datetime, draws hashed with the xxhash package, money summed with
decimal.Decimal."""

from __future__ import annotations

import math
import re
import struct
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import xxhash

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")


def parse(text):
    if text is None or not ISO.match(text):
        return None
    try:
        return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc)
    except ValueError:
        return None


def spark_xxhash64(text: str, k: int) -> int:
    """XXH64 chain: the text's UTF-8 bytes with seed 42, then the 32-bit k seeded by that."""
    h1 = xxhash.xxh64(text.encode("utf-8"), seed=42).intdigest()
    h2 = xxhash.xxh64(struct.pack("<i", k), seed=h1).intdigest()
    return h2 - (1 << 64) if h2 >= 1 << 63 else h2


def draws(call_id: str, seed: int = 42):
    u = (spark_xxhash64(call_id, seed) % 1_000_000) / 1e6
    d = 1 + (spark_xxhash64(call_id, seed + 1) % 4000) / 1000
    b = 1 + (spark_xxhash64(call_id, seed + 2) % 9000) / 1000
    return u, d, b


def money(x) -> Decimal:
    return Decimal(x).quantize(Decimal("1e-12"), rounding=ROUND_HALF_UP)


def ratio(total: Decimal, n: int, places: int = 6):
    if n == 0:
        return None
    return float((total / Decimal(n)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def calls(folder: str, table: str = "agent_sessions") -> list[dict]:
    out = []
    seen = set()
    for s in load(folder, table):
        if table != "agent_sessions":
            if s["session_id"] in seen:
                continue
            seen.add(s["session_id"])
        for i, sp in enumerate(s["spans"] or []):
            if sp is None:
                continue
            a = sp["attributes"] or {}
            req, resp = a.get("gen_ai.request.model"), a.get("gen_ai.response.model")
            st = sp["status"]
            out.append(
                {
                    "task_id": s["session_id"], "run_id": s["run_id"], "trace_id": sp["trace_id"], "call_id": sp["span_id"],
                    "span_index": i, "start_time": parse(sp["start_time"]), "end_time": parse(sp["end_time"]),
                    "status_code": None if st is None else st["code"],
                    "model_request": req if req not in (None, "") else resp, "model_response": resp,
                    "harness": s["harness"], "benchmark": s["benchmark"], "success": s["success"], "shard": s.get("shard"),
                    "input_tokens": a.get("gen_ai.usage.input_tokens"), "output_tokens": a.get("gen_ai.usage.output_tokens"),
                    "input_message_length": len(a.get("gen_ai.input.messages") or ""),
                    "output_message_length": len(a.get("gen_ai.output.messages") or ""),
                    "has_tool_definitions": bool(a.get("gen_ai.tool.definitions")),
                }
            )
    return out


def attempts(folder: str, seed: int = 42, table: str = "agent_sessions") -> list[dict]:
    hr = {r["harness"]: r["failure_rate"] for r in load(folder, "harness_rates")}
    mr = {r["model"]: r["failure_rate"] for r in load(folder, "model_rates")}
    pr = {r["model"]: r for r in load(folder, "model_prices")}
    mean = sum(mr.values()) / len(mr)

    def cost(row):
        p = pr[row["model_request"]]
        i, o = row["input_tokens"] or 0, row["output_tokens"] or 0
        return i / 1e6 * p["input_token_price_per_million"] + o / 1e6 * p["output_token_price_per_million"]

    out = []
    for c in calls(folder, table):
        risk = min(max(mr[c["model_request"]] / mean, 0.5), 2.0)
        p = min(hr[c["harness"]] * risk, 0.95)
        u, d, b = draws(c["call_id"], seed)
        real = dict(c, attempt_id=c["call_id"] + "_attempt_1", is_synthetic_retry=False, injection_probability=p, picked=u < p,
                    outcome_state="SUCCESS" if c["status_code"] == 1 else "FAILED")
        real["execution_cost_usd"] = cost(real)
        out.append(real)
        if u < p:
            start = c["start_time"] - timedelta(seconds=d + b) if c["start_time"] else None
            syn = dict(c, attempt_id=c["call_id"] + "_attempt_0", is_synthetic_retry=True, status_code=2, output_tokens=0,
                       output_message_length=0, outcome_state="FAILED", start_time=start,
                       end_time=start + timedelta(seconds=d) if start else None)
            syn["execution_cost_usd"] = cost(syn)
            out.append(syn)
    return out


def cost_per_success(rows: list[dict]) -> dict:
    g = defaultdict(lambda: {"t": Decimal(0), "s": Decimal(0), "w": Decimal(0), "ns": 0, "n": 0})
    for r in rows:
        k = g[(r["model_request"], r["harness"])]
        c = money(r["execution_cost_usd"])
        k["t"] += c
        k["n"] += 1
        if r["outcome_state"] == "SUCCESS":
            k["s"] += c
            k["ns"] += 1
        if r["is_synthetic_retry"]:
            k["w"] += c
    return {
        key: (float(v["t"]), float(v["s"]), v["ns"], v["n"], float(v["w"]), ratio(v["t"], v["ns"]), ratio(v["s"], v["ns"]))
        for key, v in g.items()
    }


def daily(rows: list[dict]) -> dict:
    g = defaultdict(lambda: [Decimal(0), 0])
    for r in rows:
        day = r["start_time"].date() if r["start_time"] else None
        k = g[(r["model_request"], day)]
        k[0] += money(r["execution_cost_usd"])
        k[1] += r["outcome_state"] == "SUCCESS"
    return {key: (float(t), n, ratio(t, n)) for key, (t, n) in g.items()}


def anomalies(daily_rows: dict) -> dict:
    by_model = defaultdict(list)
    for (m, day), v in daily_rows.items():
        by_model[m].append((day, v))
    out = {}
    for m, items in by_model.items():
        items.sort(key=lambda x: (x[0] is not None, x[0]))
        for i, (day, v) in enumerate(items):
            frame = [x[1][2] for x in items[max(0, i - 6):i]]
            vals = [x for x in frame if x is not None]
            mean = sum(vals) / len(vals) if vals else None
            sd = math.sqrt(sum((x - mean) ** 2 for x in vals) / (len(vals) - 1)) if len(vals) > 1 else None
            x = v[2]
            anomaly = len(frame) >= 3 and sd not in (None, 0) and x is not None and abs(x - mean) > 2 * sd
            out[(m, day)] = (mean, sd, len(frame), anomaly, len(frame) < 3)
    return out


def session_outcomes(rows: list[dict]) -> dict:
    g = defaultdict(lambda: {"succ": [], "n": 0, "ok": 0})
    for r in rows:
        if r["is_synthetic_retry"]:
            continue
        k = g[r["task_id"]]
        k["succ"].append(r["success"])
        k["n"] += 1
        k["ok"] += r["outcome_state"] == "SUCCESS"
    out = {}
    for t, k in g.items():
        vals = [v for v in k["succ"] if v is not None]
        s = True if any(vals) else (False if vals else None)
        aligned = (s is True and k["ok"] == k["n"]) or (s is False and k["ok"] == 0)
        out[t] = (s, k["n"], k["ok"], aligned)
    return out
