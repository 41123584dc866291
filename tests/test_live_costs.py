"""Live daily costs against the same sessions in one batch, and with late, repeated and faulty deliveries."""

import datetime as dt

import pytest
from factories import MODELS, rates, session, span
from pyspark.sql import functions as F

from tracecost.cli import main
from tracecost.config import CLUSTER
from tracecost.functions.times import utc_date
from tracecost.operators.attempts import plan_attempts
from tracecost.operators.calls import extract_calls
from tracecost.sources.rates import RateTables
from tracecost.streaming.live_costs import LANDED, count_landed_sessions, live_daily_costs


def arrival(hour: int) -> dt.datetime:
    return dt.datetime(2026, 3, 5, hour, tzinfo=dt.timezone.utc)


def land(spark, folder, file_name, hour, *sessions):
    rows = [{**{k: v for k, v in s.items() if k != "shard"}, "file_name": file_name, "arrived_at": arrival(hour)} for s in sessions]
    spark.createDataFrame(rows, LANDED).coalesce(1).write.mode("append").parquet(folder)


def figures(df):
    return {(r["model_request"], str(r["call_date"])): (r["attempts"], r["daily_successful_calls"], r["last_arrival"].astimezone(dt.timezone.utc).hour) for r in df.collect()}


@pytest.fixture
def quiet(spark):
    """Rates under which no retry is injected."""
    return rates(spark, harnesses=[("h_fast", 0.0)])


def test_first_delivery_counts_whenever_it_lands(spark, tmp_path, quiet):
    source, table = str(tmp_path / "landing"), str(tmp_path / "live")
    monday = {"start": "2026-03-02T10:00:00Z", "end": "2026-03-02T10:00:01Z"}
    land(spark, source, "b", 1, session("s1", [span("a", **monday), span("b", code=2, start=None)]))
    land(spark, source, "a", 1, session("s1", [span("a", **monday)]))  # the same hour, but an earlier name: this one counts
    assert figures(count_landed_sessions(spark, source, table, quiet)) == {("m_big", "2026-03-02"): (1, 1, 1)}
    land(spark, source, "c", 3, session("s1", [span("z", model="m_small")]), session("s2", [span("c", start=None)]), session("s3", None))
    land(spark, source, "d", 4, session("s2", [span("c", start=None)]), session("s4", [span("d", **monday)]))
    expected = {("m_big", "2026-03-02"): (2, 2, 4), ("m_big", "None"): (1, 1, 3)}
    assert figures(count_landed_sessions(spark, source, table, quiet, max_files_per_batch=1)) == expected
    assert figures(count_landed_sessions(spark, source, table, quiet)) == expected  # nothing new


def test_unknown_model_counts_nothing_until_it_has_rates(spark, tmp_path, quiet):
    source, table = str(tmp_path / "landing"), str(tmp_path / "live")
    land(spark, source, "a", 1, session("s1", [span("a")]))
    before = figures(count_landed_sessions(spark, source, table, quiet))
    land(spark, source, "b", 2, session("s2", [span("b")]), session("s3", [span("c", model="m_new")]))
    with pytest.raises(Exception, match="m_new"):
        count_landed_sessions(spark, source, table, quiet)
    assert figures(live_daily_costs(spark, table)) == before
    mended = rates(spark, [("h_fast", 0.0)], [*MODELS, ("m_new", 0.1)], [("m_big", "p", 1.0, 1.0), ("m_new", "p", 1.0, 1.0)])
    assert figures(count_landed_sessions(spark, source, table, mended)) == {("m_big", "2026-03-02"): (2, 2, 2), ("m_new", "2026-03-02"): (1, 1, 2)}


def test_batch_broken_off_after_its_sessions_were_written_counts_once(spark, tmp_path, quiet, monkeypatch):
    from tracecost.streaming import live_costs

    source, table = str(tmp_path / "landing"), str(tmp_path / "live")
    land(spark, source, "a", 1, session("s1", [span("a")]))
    count_landed_sessions(spark, source, table, quiet)
    land(spark, source, "b", 2, session("s2", [span("b")]))
    write = live_costs._replace

    def lost(rows, path, step, number):
        if step == "through":
            raise OSError("made up: the executor is gone")
        write(rows, path, step, number)

    monkeypatch.setattr(live_costs, "_replace", lost)
    with pytest.raises(Exception, match="made up"):
        count_landed_sessions(spark, source, table, quiet)
    monkeypatch.setattr(live_costs, "_replace", write)
    assert figures(count_landed_sessions(spark, source, table, quiet)) == {("m_big", "2026-03-02"): (2, 2, 2)}


def test_command(spark, data_dir, tmp_path, capsys):
    source, table = str(tmp_path / "landing"), str(tmp_path / "live")
    spark.read.parquet(f"{data_dir}/sf0.001/session_landing.parquet").write.parquet(source)
    assert main(["live", source, table, f"{data_dir}/sf0.001"], spark) == 0
    assert "daily_total_cost" in capsys.readouterr().out and live_daily_costs(spark, table).count() > 0


def test_same_figures_as_all_first_deliveries_together(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.01"
    landing, rate_tables = spark.read.parquet(f"{folder}/session_landing.parquet"), RateTables.read(spark, folder).checked()
    hours = [r["arrived_at"] for r in landing.select("arrived_at").distinct().orderBy("arrived_at").collect()]
    middle, source, table = hours[len(hours) // 2], str(tmp_path / "landing"), str(tmp_path / "live")
    for part in (F.col("arrived_at") < middle, F.col("arrived_at") >= middle):
        landing.filter(part).write.mode("append").parquet(source)
        found = count_landed_sessions(spark, source, table, rate_tables)
    first = landing.groupBy("session_id").agg(F.min(F.struct("arrived_at", "file_name")).alias("first"))
    sessions = landing.join(first, "session_id").filter("arrived_at = first.arrived_at AND file_name = first.file_name").dropDuplicates(["session_id"])
    attempts = plan_attempts(extract_calls(sessions), rate_tables, CLUSTER).attempts
    cost = F.sum(F.col("execution_cost_usd").cast("decimal(28,12)")).cast("double").alias("cost")
    expected = attempts.groupBy("model_request", utc_date(F.col("start_time")).alias("day")).agg(F.count("*").alias("n"), cost).collect()
    assert {(r[0], r[1]): (r["attempts"], r["daily_total_cost"]) for r in found.collect()} == {(r[0], r[1]): (r["n"], r["cost"]) for r in expected}


