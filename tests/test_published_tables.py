"""Published tables: what changes together, what every write must meet, and who sees it."""

import os
import shutil
import tempfile

import pytest
from factories import rates, session, sessions_df, span
from pyspark.sql import functions as F

from tracecost.cli import main
from tracecost.operators import marts
from tracecost.operators.checks import CheckFailed
from tracecost.plans import jobs
from tracecost.plans import queries as q
from tracecost.schemas import ANALYST_COLUMNS, COST_FIELDS
from tracecost.sources.warehouse import SCORED_ATTEMPTS, WAREHOUSE_SETTING, Warehouse, shared_folder


@pytest.fixture()
def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="tracecost-wh-"))


def landed(spark, *sessions):
    """Made-up landing rows, each file named after its arrival minute and session."""
    frames = [
        sessions_df(spark, [s]).drop("shard").withColumns({
            "file_name": F.lit(name), "arrived_at": F.lit(f"2026-03-0{day} 10:00:00").cast("timestamp"), "collected_at": F.lit(None).cast("string")})
        for name, day, s in sessions
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def audit_matches(warehouse):
    real = warehouse.read(jobs.ATTEMPTS_TABLE).where("not is_synthetic_retry").select("attempt_id")
    audit = warehouse.read(jobs.AUDIT_TABLE).select("attempt_id")
    return audit.count() == real.count() and audit.exceptAll(real).count() == 0


@pytest.fixture()
def configured(spark, warehouse):
    """The warehouse that the session's setting names."""
    spark.conf.set(WAREHOUSE_SETTING, warehouse.root)
    yield warehouse
    spark.conf.unset(WAREHOUSE_SETTING)


def test_attempts_kept_elsewhere_leave_the_analyst_view_alone(spark, configured, data_dir):
    jobs.materialize_attempts(sessions_df(spark, [session("a", [span("a0")])]), rates(spark), configured)
    seen = spark.table(jobs.ANALYST_VIEW).collect()
    spark.conf.unset(WAREHOUSE_SETTING)
    q.calibration_audit_query(spark, f"{data_dir}/sf0.001")
    assert spark.table(jobs.ANALYST_VIEW).collect() == seen


def test_a_merge_extends_the_audit_and_the_view_of_every_session(spark, configured):
    r, warehouse = rates(spark), configured
    jobs.materialize_attempts(sessions_df(spark, [session("a", [span("a0"), span("a1")])]), r, warehouse)
    other = spark.newSession()
    before = other.table(jobs.ANALYST_VIEW)
    assert before.columns == ANALYST_COLUMNS
    count = before.count()
    inserted = jobs.merge_new_attempts(landed(spark, ("f1", 3, session("c", [span("c0"), span("c1"), span("c2")]))), r, warehouse)
    assert inserted >= 3 and audit_matches(warehouse)
    assert other.table(jobs.ANALYST_VIEW).count() == count + inserted


def test_a_failed_write_leaves_attempts_and_audit_as_they_were(spark, warehouse):
    r = rates(spark)
    jobs.materialize_attempts(sessions_df(spark, [session("a", [span("a0"), span("a1")])]), r, warehouse)
    before = sorted(map(str, warehouse.read(jobs.ATTEMPTS_TABLE).collect()))
    scored = warehouse.read(SCORED_ATTEMPTS)
    failing = scored.withColumn("harness_rate", F.raise_error(F.lit("simulated task failure")).cast("double"))  # made up for the test
    for write in (warehouse.publish, warehouse.append):
        with pytest.raises(Exception, match="simulated task failure"):
            write(SCORED_ATTEMPTS, failing)
        assert audit_matches(warehouse) and warehouse.read(jobs.AUDIT_TABLE).count() == 2
        assert sorted(map(str, warehouse.read(jobs.ATTEMPTS_TABLE).collect())) == before
    with pytest.raises(Exception, match="harness_rate"):
        warehouse.append(SCORED_ATTEMPTS, scored.drop("harness_rate"))


def test_a_catalog_that_forgot_its_tables_learns_them_from_the_folder(spark, warehouse):
    r = rates(spark)
    jobs.ingest_bronze_sessions(sessions_df(spark, [session("a", None)]), r.harness_rates, warehouse)
    jobs.materialize_attempts(sessions_df(spark, [session("a", [span("a0")])]), r, warehouse)
    jobs.materialize_attempts(sessions_df(spark, [session("a", [span("a0"), span("a1")])]), r, warehouse)
    jobs.merge_new_attempts(landed(spark, ("f1", 3, session("c", [span("c0")]))), r, warehouse)
    warehouse.write(SCORED_ATTEMPTS, warehouse.read(SCORED_ATTEMPTS).limit(1))  # staged, never committed
    tables = (jobs.ATTEMPTS_TABLE, jobs.AUDIT_TABLE, jobs.SESSIONS_TABLE)
    before = [sorted(map(str, warehouse.read(t).collect())) for t in tables]
    moved = f"{tempfile.mkdtemp(prefix='tracecost-wh-')}/copy"  # another folder is unknown to the catalog, like one from an earlier session
    shutil.copytree(warehouse.root, moved)
    found = Warehouse(spark, moved)
    assert [sorted(map(str, found.read(t).collect())) for t in tables] == before
    assert found.constraints(jobs.SESSIONS_TABLE) == warehouse.constraints(jobs.SESSIONS_TABLE) != {}
    jobs.merge_new_attempts(landed(spark, ("f2", 4, session("d", [span("d0")]))), r, found)
    assert audit_matches(found) and found.read(jobs.AUDIT_TABLE).count() == 4


def test_a_relative_folder_holds_its_tables(spark):
    root = os.path.relpath(f"{tempfile.mkdtemp(prefix='tracecost-wh-')}/it's here")
    Warehouse(spark, root).publish("t", spark.range(3))
    assert len(os.listdir(root)) == 1 and Warehouse(spark, f"{os.path.abspath(root)}/").read("t").count() == 3
    assert spark.read.parquet(*Warehouse(spark, root).paths("t")).count() == 3


def test_refresh_after_landing_equals_marts_built_anew(spark, warehouse):
    r = rates(spark)
    day = "2026-03-0{}T10:00:00+00:00".format
    jobs.materialize_attempts(sessions_df(spark, [session("a", [span(f"a{i}", start=day(i), end=day(i)) for i in range(1, 6)])]), r, warehouse)
    jobs.materialize_marts(warehouse.read(jobs.ATTEMPTS_TABLE), warehouse)
    late = landed(spark, ("f1", 7, session("c", [span("c0", start=day(2), end=day(2), input_tokens=9000), span("c1", start=day(8), end=day(8))])))
    out = {str(x["call_date"]): x for x in jobs.refresh_after_landing(late, r, warehouse).collect()}
    assert out["2026-03-02"]["cost_after"] > out["2026-03-02"]["cost_before"] and out["2026-03-08"]["cost_before"] is None
    assert out["2026-03-04"]["cost_after"] == out["2026-03-04"]["cost_before"]
    anew = marts.cost_anomalies(marts.daily_cost_per_success(warehouse.read(jobs.ATTEMPTS_TABLE)))
    assert sorted(map(tuple, anew.collect())) == sorted(map(tuple, warehouse.read("cost_anomalies").collect()))
    again = jobs.refresh_after_landing(late, r, warehouse).collect()
    assert all(x["cost_before"] == x["cost_after"] for x in again) and len(again) == len(out)


def test_repricing_changes_costs_only(spark, warehouse):
    r = rates(spark)
    jobs.materialize_attempts(sessions_df(spark, [session("a", [span("a0"), span("a1", model="m_small")])]), r, warehouse)
    kept = {x["attempt_id"]: x for x in warehouse.read(jobs.ATTEMPTS_TABLE).collect()}
    cheaper = rates(spark, prices=[("m_big", "p1", 2.5, 12.5), ("m_small", "p2", 0.5, 2.0)]).checked()
    changes = {x["model_request"]: x for x in jobs.reprice_attempts(cheaper, warehouse).collect()}
    assert changes["m_big"]["new_cost_usd"] == changes["m_big"]["old_cost_usd"] / 2 and changes["m_small"]["new_cost_usd"] == changes["m_small"]["old_cost_usd"]
    after = {x["attempt_id"]: x for x in warehouse.read(jobs.ATTEMPTS_TABLE).collect()}
    assert after.keys() == kept.keys() and all(tuple(after[i])[:-1] == tuple(kept[i])[:-1] for i in kept) and audit_matches(warehouse)
    version = warehouse.current_tables(jobs.ATTEMPTS_TABLE)
    with pytest.raises(CheckFailed, match="unpriced_model"):
        jobs.reprice_attempts(rates(spark, prices=[("m_big", "p1", 2.5, 12.5)]).checked(), warehouse)
    assert warehouse.current_tables(jobs.ATTEMPTS_TABLE) == version


def test_constraints_hold_for_every_write_to_the_sessions(spark, warehouse):
    r = rates(spark, harnesses=[("h_fast", 0.3), ("it's \\ odd", 0.1)])
    good = sessions_df(spark, [session("a", None), session("b", None, harness="it's \\ odd")])
    jobs.ingest_bronze_sessions(good, r.harness_rates, warehouse)
    bad = sessions_df(spark, [session("c", None, harness="h_unknown"), session("d", None, run_id=None)])
    for write in (warehouse.append, warehouse.publish):
        with pytest.raises(CheckFailed, match="run_id_not_null.*harness_known"):
            write(jobs.SESSIONS_TABLE, bad)
    assert warehouse.read(jobs.SESSIONS_TABLE).count() == 2
    files = landed(
        spark, ("late", 5, session("e", None)), ("first", 3, session("f", None)), ("broken", 4, session("g", None, harness="h_unknown", run_id=None)), ("also", 3, session("h", None))
    )
    got = {x["file_name"]: tuple(x)[1:] for x in jobs.append_landing_files(files, warehouse).collect()}
    assert got == {
        "also": (1, 1, [], True, 3), "first": (2, 1, [], True, 4), "broken": (3, 1, ["harness_known", "run_id_not_null"], False, 4), "late": (4, 1, [], True, 5)
    }
    assert {x["session_id"] for x in warehouse.read(jobs.SESSIONS_TABLE).collect()} == {"a", "b", "e", "f", "h"}


def test_cost_queries_read_only_the_span_fields_they_use(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    narrow, whole = (marts.cost_per_success(q._attempts(spark, folder, only=only)) for only in (COST_FIELDS, None))
    scan = next(line for line in narrow._jdf.queryExecution().executedPlan().toString().splitlines() if "spans:" in line)
    assert all(name not in scan for name in ("trace_id", "parent_span_id", "name:", "start_time", "end_time", "message"))
    assert sorted(map(tuple, narrow.collect())) == sorted(map(tuple, whole.collect()))
    spans = [span("a0"), None, span("a1", model=None, response=None, input_tokens=None, output_tokens=None, code=False)]
    path = f"{tempfile.mkdtemp(prefix='tracecost-null-')}/s"
    sessions_df(spark, [session("a", spans)]).write.parquet(path)
    calls = q.extract_calls(q.read_sessions(spark, path, payload=False, only=q.MODEL_FIELDS))
    assert sorted(x["span_index"] for x in calls.collect()) == [0, 2]


def test_small_reports_leave_no_copy_behind(spark, data_dir):
    assert q.conservation_check_query(spark, f"{data_dir}/sf0.01").where("not passed").count() == 0
    folder = f"{shared_folder(spark)}/tracecost-scored".removeprefix("file:")
    assert os.listdir(folder) == []


def test_calibration_on_the_command_line(spark, data_dir):
    picks = []
    for seed in ("42", "7"):
        root = tempfile.mkdtemp(prefix="tracecost-cli-")
        assert main(["--warehouse", root, "refresh", f"{data_dir}/sf0.001", "--seed", seed], spark) == 0
        picks.append({x["call_id"] for x in Warehouse(spark, root).read(jobs.AUDIT_TABLE).where("is_selected_for_injection").collect()})
    spark.conf.unset("spark.tracecost.warehouse")
    assert picks[0] != picks[1]
