"""Properties of the whole pipeline on the given tables: results do not
depend on row order, partitioning or which other sessions are present, and
row and cost totals are conserved."""

import pytest
from pyspark.sql import functions as F

from tracecost.config import CLUSTER
from tracecost.operators import marts
from tracecost.operators.attempts import plan_attempts
from tracecost.operators.calls import extract_calls
from tracecost.sources.rates import RateTables
from tracecost.sources.tables import read_sessions


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    return read_sessions(spark, f"{folder}/agent_sessions.parquet", payload=False), RateTables.read(spark, folder).checked()


def attempts_of(sessions, rates):
    return plan_attempts(extract_calls(sessions), rates, CLUSTER).attempts


def keyed(df):
    return {r["attempt_id"]: tuple(r) for r in df.collect()}


def test_attempts_and_mart_ignore_order_and_partitioning(inputs):
    sessions, rates = inputs
    base = attempts_of(sessions, rates)
    expected, expected_mart = keyed(base), sorted(marts.cost_per_success(base).collect())
    for variant in (sessions.repartition(13, "session_id"), sessions.orderBy(F.rand(7)).repartition(5)):
        attempts = attempts_of(variant, rates)
        assert keyed(attempts) == expected
        assert sorted(marts.cost_per_success(attempts).collect()) == expected_mart


def test_a_subset_of_sessions_gives_their_share_of_attempts(inputs):
    sessions, rates = inputs
    expected = keyed(attempts_of(sessions, rates))
    half = sessions.where(F.pmod(F.hash("session_id"), F.lit(2)) == 0)
    kept = {r["session_id"] for r in half.select("session_id").collect()}
    got = keyed(attempts_of(half, rates))
    assert got == {k: v for k, v in expected.items() if v[0] in kept}


def test_rows_and_costs_are_conserved(inputs):
    sessions, rates = inputs
    plan = plan_attempts(extract_calls(sessions), rates, CLUSTER)
    calls = plan.scored.count()
    picks = plan.scored.where("is_selected_for_injection").count()
    attempts = plan.attempts
    assert attempts.count() == calls + picks
    total = attempts.agg(F.sum(F.col("execution_cost_usd").cast("decimal(28,12)"))).first()[0]
    mart_total = marts.cost_per_success(attempts).agg(F.sum(F.col("total_cost_usd").cast("decimal(28,12)"))).first()[0]
    assert abs(float(total) - float(mart_total)) < 1e-9
