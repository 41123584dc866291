"""Shape of the physical plans: pruned nested reads, broadcast lookups, no
Python UDFs, and no shuffle between the sessions scan and the attempts."""

import pytest

from tracecost.operators import marts
from tracecost.plans import queries as q


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_cost_mart_reads_no_message_text(spark, folder):
    text = plan_text(marts.cost_per_success(q._attempts(spark, folder)))
    scan = [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scan and all("gen_ai.input.messages" not in line and "gen_ai.tool.definitions" not in line for line in scan)
    assert "gen_ai.usage.input_tokens" in text


def test_no_python_udfs_and_broadcast_lookups(spark, folder):
    for df in (q._attempts(spark, folder), q.hash_mode_agreement_query(spark, folder), q.seed_spread_cost_per_success_query(spark, folder)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "BroadcastHashJoin" in plan_text(q._attempts(spark, folder))


def test_attempts_need_no_shuffle(spark, folder):
    text = plan_text(q._attempts(spark, folder))
    assert "Exchange hashpartitioning" not in text and "SortMergeJoin" not in text
