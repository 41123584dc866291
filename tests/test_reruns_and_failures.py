"""What a rerun replaces, and what stays readable when a step fails."""

import tempfile

import pytest
from factories import rates, session, sessions_df, span
from tracecost.plans import jobs, queries
from tracecost.streaming.ingest import ingest_incremental, read_ingested


def shard_counts(df):
    return {r["shard"]: r["count"] for r in df.groupBy("shard").count().collect()}


def test_a_shard_that_lost_its_calls_is_empty_in_every_stage(spark):
    out, r = tempfile.mkdtemp(prefix="tracecost-stages-"), rates(spark)

    def run(second):
        sessions = sessions_df(spark, [session("a", [span("a0")], shard="0001"), session("b", second, shard="0002")])
        jobs.run_flatten_stage(spark, sessions, f"{out}/calls")
        jobs.run_inject_stage(spark, f"{out}/calls", r, f"{out}/augmented")
        jobs.run_price_stage(spark, f"{out}/augmented", r, f"{out}/final")

    run([span("b0")])
    assert set(shard_counts(jobs.read_stage(spark, f"{out}/final"))) == {"0001", "0002"}
    run([])
    for stage in ("calls", "augmented", "final"):
        assert set(shard_counts(jobs.read_stage(spark, f"{out}/{stage}"))) == {"0001"}
        assert jobs._stage_shards(spark, f"{out}/{stage}") == {"0001", "0002"}


def test_mart_rows_are_returned_though_a_test_blocks_publishing(spark, monkeypatch):
    from tracecost.sources.warehouse import Warehouse

    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="tracecost-wh-"))
    monkeypatch.setattr(Warehouse, "for_session", classmethod(lambda cls, spark, name=None: warehouse))
    none = spark.createDataFrame([(0, None, None)], "total_sessions long, sessions_with_disagreement long, disagreement_pct double")
    monkeypatch.setattr(jobs, "publish_mart", lambda *a: {"published": False, "tests_failed": 1})
    assert [tuple(r) for r in queries._published_mart(spark, "outcome_reconciliation", none).collect()] == [(0, None, None)]
    assert not warehouse.exists("outcome_reconciliation")


def test_a_failed_full_refresh_hides_nothing(spark):
    root = tempfile.mkdtemp(prefix="tracecost-landing-")
    sessions_df(spark, [session("a", [span("a0")])]).write.parquet(f"{root}/landing/f1")
    assert ingest_incremental(spark, f"{root}/landing/*", f"{root}/table") == 1
    with open(f"{root}/landing/f1/part-broken.parquet", "w") as f:
        f.write("made up for the test: no Parquet file")
    with pytest.raises(Exception):
        ingest_incremental(spark, f"{root}/landing/*", f"{root}/table", schema=read_ingested(spark, f"{root}/table").schema, full_refresh=True)
    assert read_ingested(spark, f"{root}/table").count() == 1
