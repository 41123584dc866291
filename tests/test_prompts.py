"""Repeated prompt text against plain comparison, character by character. The texts are made up for the tests."""

import itertools
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tracecost.operators.prompts import common_beginning
from tracecost.plans import queries as q

TEXTS = ["", "a", "ab", "abc", "abd", "é", "éa", "😀b", "😀c", "x" * 1000, "x" * 999 + "y", "x" * 1001, "a" + "b" * 64, "a" + "b" * 63, "z" * 420_000 + "1", "z" * 420_000 + "23"]


def shared(a, b):
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_common_beginning(spark):
    pairs = list(itertools.product(TEXTS, TEXTS))
    found = spark.createDataFrame(pairs, "a string, b string").select("a", "b", common_beginning(F.col("a"), F.col("b")).alias("n")).collect()
    assert len(found) == len(pairs) and all(r["n"] == shared(r["a"], r["b"]) for r in found)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_savings_against_plain_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    prices = {r["model"]: r["input_token_price_per_million"] for r in spark.read.parquet(f"{folder}/model_prices.parquet").collect()}
    places = {(r["task_id"], r["span_index"]): r for r in q.extract_calls_query(spark, folder).collect()}
    chains, expected = defaultdict(list), defaultdict(lambda: [0, 0, 0, 0.0, 0.0])
    for row in spark.read.parquet(f"{folder}/agent_sessions.parquet").select("session_id", "spans").collect():
        for i, span in enumerate(row["spans"] or []):
            if span is not None:
                a, call = span["attributes"], places[row["session_id"], i]
                text = "".join(a[f"gen_ai.{part}"] or "" for part in ("tool.definitions", "system_instructions", "input.messages"))
                chains[row["session_id"], call["model_request"]].append((call["start_time"] is None, call["start_time"] or 0, i, text, call))
    for (_, model), calls in chains.items():
        before = ""
        for *_, text, call in sorted(calls, key=lambda c: c[:3]):
            total, same, cost = expected[call["harness"], model], shared(text, before), (call["input_tokens"] or 0) / 1e6 * prices.get(model, float("nan"))
            for place, value in enumerate((1, len(text), same, cost, cost * same / len(text) if text else 0)):
                total[place] += value
            before = text
    found = {(r[0], r[1]): list(r)[2:] for r in q.prompt_cache_savings_query(spark, folder).collect()}
    assert found.keys() == expected.keys()
    for key, row in found.items():
        assert [float("nan") if v is None else v for v in row] == pytest.approx(expected[key], rel=1e-9, nan_ok=True), key
