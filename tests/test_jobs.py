import os
import tempfile

import pytest
from factories import rates, session, sessions_df, span
from pyspark.sql import functions as F

from tracecost.operators.checks import CheckFailed
from tracecost.plans import jobs
from tracecost.sources.warehouse import WAREHOUSE_SETTING, Warehouse
from tracecost.streaming.ingest import ingest_incremental, read_ingested


@pytest.fixture()
def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="tracecost-wh-"))


def good_sessions(spark):
    return sessions_df(spark, [
        session("a", [span(f"a{i}", start=f"2026-03-02T10:0{i}:00+00:00", end=f"2026-03-02T10:0{i}:30+00:00") for i in range(5)]),
        session("b", [span(f"b{i}", model="m_small", code=2 if i == 0 else 1) for i in range(3)], harness="h_slow", success=False),
    ])


def test_materialize_attempts_publishes_and_reruns(spark, warehouse):
    r = rates(spark)
    n = jobs.materialize_attempts(good_sessions(spark), r, warehouse)
    audit = warehouse.read(jobs.AUDIT_TABLE)
    assert audit.count() == 8
    picks = audit.where("is_selected_for_injection").count()
    assert n == 8 + picks
    assert jobs.materialize_attempts(good_sessions(spark), r, warehouse) == n
    assert warehouse.read(jobs.ATTEMPTS_TABLE).count() == n
    assert jobs.publish_analyst_view(warehouse).columns == jobs.ANALYST_COLUMNS


def test_bad_input_publishes_nothing_and_keeps_previous(spark, warehouse):
    r = rates(spark)
    n = jobs.materialize_attempts(good_sessions(spark), r, warehouse)
    before = warehouse.current_tables(jobs.ATTEMPTS_TABLE), warehouse.current_tables(jobs.AUDIT_TABLE)
    bad = sessions_df(spark, [session("z", [span("z1", model="m_unknown")])])
    with pytest.raises(CheckFailed, match="unknown_model"):
        jobs.materialize_attempts(bad, r, warehouse)
    assert (warehouse.current_tables(jobs.ATTEMPTS_TABLE), warehouse.current_tables(jobs.AUDIT_TABLE)) == before
    assert warehouse.read(jobs.ATTEMPTS_TABLE).count() == n


def test_analyst_view_follows_republished_attempts(spark, warehouse):
    r = rates(spark)
    spark.conf.set(WAREHOUSE_SETTING, warehouse.root)
    try:
        jobs.materialize_attempts(good_sessions(spark), r, warehouse)
        smaller = sessions_df(spark, [session("a", [span("a0")])])
        n = jobs.materialize_attempts(smaller, r, warehouse)
        assert spark.table(jobs.ANALYST_VIEW).count() == n
    finally:
        spark.conf.unset(WAREHOUSE_SETTING)


def test_merge_is_insert_only_and_idempotent(spark, warehouse):
    r = rates(spark)
    n = jobs.materialize_attempts(good_sessions(spark), r, warehouse)
    landed = sessions_df(spark, [session("c", [span("c0"), span("c1")])]).withColumns(
        {"file_name": F.lit("f1.parquet"), "arrived_at": F.current_timestamp(), "collected_at": F.lit(None).cast("string")})
    copy = landed.withColumn("file_name", F.lit("f1 (copy).parquet"))
    inserted = jobs.merge_new_attempts(landed.unionByName(copy), r, warehouse)
    assert inserted >= 2
    assert warehouse.read(jobs.ATTEMPTS_TABLE).count() == n + inserted
    assert jobs.merge_new_attempts(copy, r, warehouse) == 0
    assert warehouse.read(jobs.ATTEMPTS_TABLE).select("attempt_id").distinct().count() == n + inserted


def test_marts_are_tested_before_publishing(spark, warehouse):
    r = rates(spark)
    jobs.materialize_attempts(good_sessions(spark), r, warehouse)
    attempts = warehouse.read(jobs.ATTEMPTS_TABLE)
    summary = {row["mart"]: row for row in jobs.materialize_marts(attempts, warehouse).collect()}
    assert all(row["published"] for row in summary.values())
    assert [summary[m]["tests_run"] for m in ("cost_per_success", "cost_anomalies", "outcome_reconciliation")] == [7, 5, 5]
    kept = warehouse.current_tables("outcome_reconciliation")
    failing = {row["mart"]: row for row in jobs.materialize_marts(attempts, warehouse, expected_sessions=99).collect()}
    assert failing["outcome_reconciliation"]["tests_failed"] == 1 and not failing["outcome_reconciliation"]["published"]
    assert warehouse.current_tables("outcome_reconciliation") == kept


def test_file_stages_one_output_per_shard(spark):
    out = tempfile.mkdtemp(prefix="tracecost-stage-")
    r = rates(spark)
    sessions = sessions_df(spark, [
        session("a", [span("a0"), span("a1")], shard="s0"),
        session("b", [span("b0", model="m_small")], shard="s1", harness="h_slow"),
        session("c", None, shard="s2"),
    ])
    jobs.run_flatten_stage(spark, sessions, f"{out}/calls")
    assert sorted(d for d in os.listdir(f"{out}/calls") if d.startswith("shard=")) == ["shard=s0", "shard=s1", "shard=s2"]
    jobs.run_flatten_stage(spark, sessions, f"{out}/calls")
    assert spark.read.parquet(f"{out}/calls").count() == 3
    counts = {row["shard"]: (row["sessions"], row["calls"]) for row in spark.read.parquet(f"{out}/calls_reports/shard_counts").collect()}
    assert counts == {"s0": (1, 2), "s1": (1, 1), "s2": (1, 0)}
    result = jobs.run_inject_stage(spark, f"{out}/calls", r, f"{out}/augmented")
    assert result.reports["timing_inversions"].first()["inversions"] == 0
    assert {row["harness"] for row in spark.read.parquet(f"{out}/augmented_reports/drift_by_harness").collect()} == {"h_fast", "h_slow"}
    priced = jobs.run_price_stage(spark, f"{out}/augmented", r, f"{out}/final")
    final = spark.read.parquet(f"{out}/final")
    assert final.where("execution_cost_usd is null").count() == 0
    total = spark.read.parquet(f"{out}/final_reports/cost_summary").first()["total_cost_usd"]
    assert abs(total - final.agg({"execution_cost_usd": "sum"}).first()[0]) < 1e-9
    assert priced.reports["cost_by_model"].count() == 2
    bad = rates(spark, prices=[("m_big", "p", 1.0, 2.0)])
    with pytest.raises(CheckFailed):
        jobs.run_price_stage(spark, f"{out}/augmented", bad, f"{out}/final2")
    assert not os.path.exists(f"{out}/final2")


def test_incremental_ingest(spark):
    root = tempfile.mkdtemp(prefix="tracecost-landing-")
    source, table = f"{root}/landing", f"{root}/table"
    def rows(ids):
        return sessions_df(spark, [session(i, [span(f"{i}-0")]) for i in ids])

    rows(["a", "b"]).write.parquet(f"{source}/f1")
    assert ingest_incremental(spark, f"{source}/*", table) == 2
    assert ingest_incremental(spark, f"{source}/*", table) == 0
    rows(["c"]).write.parquet(f"{source}/f2")
    assert ingest_incremental(spark, f"{source}/*", table) == 1
    rows(["c"]).write.parquet(f"{source}/f2-copy")
    assert ingest_incremental(spark, f"{source}/*", table) == 1
    assert read_ingested(spark, table).count() == 4
    assert ingest_incremental(spark, f"{source}/*", table, full_refresh=True) == 4
    # a backlog larger than one batch is taken in several micro-batches, with the same rows
    assert ingest_incremental(spark, f"{source}/*", table, full_refresh=True, max_files_per_batch=1) == 4


def test_a_write_failing_midway_keeps_the_published_version(spark, warehouse):
    warehouse.publish("t", spark.range(10).select((F.col("id") * 2).alias("v")))
    kept = warehouse.current_tables("t")
    # the failure is made up: one row raises while other tasks have already written theirs
    failing = spark.range(0, 10, 1, 4).select(
        F.when(F.col("id") == 7, F.raise_error(F.lit("simulated task failure"))).otherwise(F.col("id")).alias("v")
    )
    with pytest.raises(Exception):
        warehouse.publish("t", failing)
    assert warehouse.current_tables("t") == kept
    assert sorted(r["v"] for r in warehouse.read("t").collect()) == [2 * i for i in range(10)]
    with pytest.raises(Exception):
        warehouse.append("t", failing)
    assert sorted(r["v"] for r in warehouse.read("t").collect()) == [2 * i for i in range(10)]


def test_expected_row_counts_gate_publishing(spark, warehouse):
    r = rates(spark)
    r.checked()
    sessions = good_sessions(spark)
    assert jobs.ingest_bronze_sessions(sessions, r.harness_rates, warehouse, expected_rows=2) == 2
    kept = warehouse.current_tables(jobs.SESSIONS_TABLE)
    with pytest.raises(CheckFailed):
        jobs.ingest_bronze_sessions(sessions, r.harness_rates, warehouse, expected_rows=3)
    assert warehouse.current_tables(jobs.SESSIONS_TABLE) == kept
    n = jobs.materialize_attempts(sessions, r, warehouse)
    assert jobs.materialize_attempts(sessions, r, warehouse, expected_rows=n) == n
    kept = warehouse.current_tables(jobs.ATTEMPTS_TABLE), warehouse.current_tables(jobs.AUDIT_TABLE)
    with pytest.raises(CheckFailed):
        jobs.materialize_attempts(sessions, r, warehouse, expected_rows=n + 1)
    assert (warehouse.current_tables(jobs.ATTEMPTS_TABLE), warehouse.current_tables(jobs.AUDIT_TABLE)) == kept
