"""End-to-end jobs: validate first, then write, then publish.

Every job validates all of its input before it writes anything it
publishes, so bad input leaves the published tables as they were. Work
shared by several actions of a job (the checks and the writes) is persisted
once as narrow calls, without message text, instead of re-reading the
nested sessions for every action.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from tracecost.config import CLUSTER, LOCAL_SCRIPTS, Calibration
from tracecost.operators import checks, marts, reports
from tracecost.operators.attempts import AttemptPlan, plan_from_scored
from tracecost.operators.calls import calls_only, extract_calls
from tracecost.operators.pricing import price_attempts
from tracecost.operators.retries import inject_retries, score_calls
from tracecost.schemas import ANALYST_COLUMNS, ATTEMPT_COLUMNS, AUDIT_COLUMNS, CALL_COLUMNS
from tracecost.sources.rates import RateTables
from tracecost.sources.warehouse import SCORED_ATTEMPTS, Warehouse, list_folders

log = logging.getLogger(__name__)

ATTEMPTS_TABLE = "attempts"
AUDIT_TABLE = "calibration_audit"
# Columns of the one table behind both: attempts and audit change together.
SCORED_COLUMNS = list(dict.fromkeys(ATTEMPT_COLUMNS + AUDIT_COLUMNS))
SESSIONS_TABLE = "sessions"
ANALYST_VIEW = "analyst_attempts"
# Largest batch of new attempt ids broadcast by the insert-only merge.
MAX_BROADCAST_IDS = 1_000_000
# Characters that partition folder names keep as they are, beside letters and digits.
UNESCAPED = " !$&()+,;<>@`|}~-._"


def attempts_gate(plan: AttemptPlan, rates: RateTables) -> DataFrame:
    """Every check an attempts write needs, as one report in raising order:
    unknown harness, NULL model, unknown model, unpriced model, incomplete
    price, repeated call id, NULL synthetic times, timing inversions.

    The rate and price lookups are already on each attempt, so coverage and
    timing are one aggregate over the attempts; only the call-id check needs
    its own per-key aggregate.
    """
    a = plan.enriched
    real, synthetic = ~F.col("is_synthetic_retry"), F.col("is_synthetic_retry")
    model = F.col("model_request")
    row = a.agg(
        checks.sorted_set(F.col("harness"), real & F.col("harness_rate").isNull()).alias("unknown_harness"),
        F.count_if(real & model.isNull()).alias("null_models"),
        checks.sorted_set(model, real & model.isNotNull() & F.col("model_rate").isNull()).alias("unknown_model"),
        checks.sorted_set(model, real & model.isNotNull() & F.col("price_listed").isNull()).alias("unpriced_model"),
        checks.sorted_set(
            model, real & F.col("price_listed").isNotNull() & (F.col("input_price").isNull() | F.col("output_price").isNull())
        ).alias("incomplete_price"),
        F.count_if(synthetic & (F.col("start_time").isNull() | F.col("end_time").isNull())).alias("null_synthetic_times"),
        F.count_if(synthetic & F.coalesce(F.col("end_time") >= F.col("real_start_time"), F.lit(False))).alias("inversions"),
    )
    row = checks.combine_rows([row, checks.key_violations(plan.scored, "call_id").withColumnRenamed("violations", "repeated_calls")])
    none = checks.empty_strings()
    return checks.report_from_row(row, [
        checks.values_entry("unknown_harness", 1, "unknown_harness"),
        ("null_model", 2, F.col("null_models").cast("long"), none),
        checks.values_entry("unknown_model", 3, "unknown_model"),
        checks.values_entry("unpriced_model", 4, "unpriced_model"),
        checks.values_entry("incomplete_price", 5, "incomplete_price"),
        ("unique_call_id", 6, F.col("repeated_calls").cast("long"), none),
        ("null_synthetic_timestamps", 7, F.col("null_synthetic_times").cast("long"), none),
        ("timing_inversions", 8, F.col("inversions").cast("long"), none),
    ])


@dataclass
class PreparedAttempts:
    plan: AttemptPlan
    persisted: list = field(default_factory=list)

    def release(self) -> None:
        for df in self.persisted:
            df.unpersist()


def prepare_attempts(sessions: DataFrame, rates: RateTables, calib: Calibration = CLUSTER) -> PreparedAttempts:
    """Scored calls persisted once and validated; raises CheckFailed on bad input."""
    if rates.mean_model_rate is None:
        rates.checked()
    scored = score_calls(extract_calls(sessions), rates, calib, guard=False).persist(StorageLevel.MEMORY_AND_DISK)
    prepared = PreparedAttempts(plan_from_scored(scored, rates, calib, guard=False), [scored])
    try:
        checks.require(attempts_gate(prepared.plan, rates), "attempts checks")
    except Exception:
        prepared.release()
        raise
    return prepared


def materialize_attempts(
    sessions: DataFrame,
    rates: RateTables,
    warehouse: Warehouse,
    calib: Calibration = CLUSTER,
    expected_rows: int | None = None,
) -> int:
    """Sessions to the validated attempts table and its calibration audit.

    Checks run before any write; the audit and the attempts are views of one
    table, published only when its write succeeded and, with `expected_rows`,
    it holds exactly that many rows.
    Returns the attempt row count.
    """

    def validate(written: DataFrame) -> None:
        if expected_rows is not None:
            checks.require(checks.row_count_check(written, expected_rows, "attempts_row_count"), "attempts row count")

    prepared = prepare_attempts(sessions, rates, calib)
    try:
        warehouse.publish(SCORED_ATTEMPTS, prepared.plan.enriched.select(*SCORED_COLUMNS), validate)
        _update_analyst_view(warehouse)
    finally:
        prepared.release()
    return warehouse.read(ATTEMPTS_TABLE).count()


def publish_analyst_view(warehouse: Warehouse) -> DataFrame:
    """Create or replace the restricted view over the published attempts:
    nine columns, no ids, messages, tokens or times.

    It is a view of the session catalog, not a temporary one, so every session
    on that catalog sees it, and it follows later changes of those attempts. Jobs
    on the configured warehouse create it; attempts kept elsewhere reach it only by
    a call of this function.
    """
    spark = warehouse.spark
    spark.sql(f"CREATE OR REPLACE VIEW {ANALYST_VIEW} AS SELECT {', '.join(ANALYST_COLUMNS)} FROM {warehouse.database}.{ATTEMPTS_TABLE}")
    return spark.table(ANALYST_VIEW)


def _update_analyst_view(warehouse: Warehouse) -> None:
    """Let the view follow the configured warehouse, and leave it alone for any other."""
    if warehouse.configured:
        publish_analyst_view(warehouse)


def ingest_bronze_sessions(
    raw_sessions: DataFrame, harness_rates: DataFrame, warehouse: Warehouse, expected_rows: int | None = None
) -> int:
    """Copy raw sessions unchanged into the sessions table after checking its
    named constraints; a rerun replaces the table. The constraints stay with the
    table and hold for later appends too. With `expected_rows` the written rows
    must number exactly that many before they are published. Returns the row
    count."""
    checks.require(checks.bronze_constraint_report(raw_sessions, harness_rates), "sessions constraints")

    def validate(written: DataFrame) -> None:
        if expected_rows is not None:
            checks.require(checks.row_count_check(written, expected_rows, "sessions_row_count"), "sessions row count")

    warehouse.publish(SESSIONS_TABLE, raw_sessions, validate, constraints=checks.session_constraints(harness_rates))
    return warehouse.read(SESSIONS_TABLE).count()


# ---------------------------------------------------------------- marts

MART_SUMMARY = StructType(
    [
        StructField("mart", StringType()),
        StructField("rows", LongType()),
        StructField("tests_run", IntegerType()),
        StructField("tests_failed", IntegerType()),
        StructField("published", BooleanType()),
    ]
)


def build_marts(attempts: DataFrame) -> dict[str, DataFrame]:
    daily = marts.daily_cost_per_success(attempts)
    return {
        "cost_per_success": marts.cost_per_success(attempts),
        "cost_anomalies": marts.cost_anomalies(daily),
        "outcome_reconciliation": marts.outcome_reconciliation(marts.session_outcomes(attempts)),
    }


def mart_test_list(name: str, expected_sessions) -> list:
    if name == "cost_per_success":
        return checks.cost_mart_tests()
    if name == "cost_anomalies":
        return checks.anomaly_mart_tests()
    return checks.reconciliation_tests(expected_sessions)


def publish_mart(warehouse: Warehouse, name: str, mart: DataFrame, expected_sessions=None) -> Row:
    """Write a mart as a new table, test the written rows, and publish it
    only if every test passes; a failing mart stays invisible."""
    staged = warehouse.write(name, mart)
    written = warehouse.read(staged)
    tests = mart_test_list(name, expected_sessions)
    # the tests and the row count of the written rows are one aggregate
    row = written.agg(F.count(F.lit(1)).alias("rows"), *[agg.alias(f"test_{i}") for i, (_, agg) in enumerate(tests)]).first()
    failed = sum(1 for i in range(len(tests)) if row[f"test_{i}"] != 0)
    if failed == 0:
        warehouse.commit(staged)
    return Row(mart=name, rows=row["rows"], tests_run=len(tests), tests_failed=failed, published=failed == 0)


def materialize_marts(attempts: DataFrame, warehouse: Warehouse, expected_sessions: int | None = None) -> DataFrame:
    """Build, test and publish the three marts; returns one status row per mart.

    The expected session count of the reconciliation test defaults to the
    distinct sessions among real attempts.
    """
    if expected_sessions is None:
        expected_sessions = attempts.where(~F.col("is_synthetic_retry")).select("task_id").distinct().count()
    built = build_marts(attempts)
    summary = [publish_mart(warehouse, name, mart, expected_sessions) for name, mart in built.items()]
    return warehouse.spark.createDataFrame(summary, MART_SUMMARY)


# ---------------------------------------------------------------- refresh

STEP_SUMMARY = StructType(
    [
        StructField("step", StringType()),
        StructField("position", IntegerType()),
        StructField("status", StringType()),
        StructField("rows_written", LongType()),
    ]
)


def orchestrated_refresh(
    raw_sessions: DataFrame,
    rates: RateTables,
    warehouse: Warehouse,
    calib: Calibration = CLUSTER,
    retries: int = 1,
    reader=None,
) -> DataFrame:
    """Bronze ingest, then attempts from the sessions table it wrote, then
    marts with tests; each step starts only after the previous succeeded and
    may be retried `retries` times. Attempts are built once per run.

    `reader(warehouse)` turns the published sessions table into the narrow
    sessions the attempts job reads; by default the table as written.
    """
    spark = warehouse.spark

    def ingest() -> int:
        return ingest_bronze_sessions(raw_sessions, rates.harness_rates, warehouse)

    def attempts() -> int:
        sessions = reader(warehouse) if reader else warehouse.read(SESSIONS_TABLE)
        return materialize_attempts(sessions, rates, warehouse, calib)

    def build_and_test_marts() -> int:
        expected = checks.sessions_with_calls(warehouse.read(SESSIONS_TABLE))
        summary = materialize_marts(warehouse.read(ATTEMPTS_TABLE), warehouse, expected).collect()
        failed = [r["mart"] for r in summary if not r["published"]]
        if failed:
            raise checks.CheckFailed(f"mart tests failed: {failed}")
        return sum(r["rows"] for r in summary)

    steps = [("ingest_bronze_sessions", ingest), ("materialize_attempts", attempts), ("materialize_marts", build_and_test_marts)]
    out, stopped = [], False
    for position, (name, step) in enumerate(steps, start=1):
        if stopped:
            out.append(Row(step=name, position=position, status="skipped", rows_written=None))
            continue
        for attempt in range(retries + 1):
            try:
                rows = step()
                out.append(Row(step=name, position=position, status="succeeded", rows_written=rows))
                break
            except Exception:
                log.exception("%s failed (attempt %d of %d)", name, attempt + 1, retries + 1)
                if attempt == retries:
                    out.append(Row(step=name, position=position, status="failed", rows_written=None))
                    stopped = True
    return spark.createDataFrame(out, STEP_SUMMARY)


# ---------------------------------------------------------------- merge


def rows_not_in(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """The rows whose key is not in a table that is usually far larger.

    Only existing keys that also occur among the rows matter. When the counted
    size of the rows allows, their keys are broadcast and the table's key column
    is streamed past them without a shuffle; the matches are at most that many, so
    they are broadcast back as well. More rows are joined by shuffle.
    """
    keys = rows.select(key)
    small = keys.count() <= MAX_BROADCAST_IDS
    seen = table.select(key).join(F.broadcast(keys) if small else keys, key, "left_semi")
    return rows.join(F.broadcast(seen) if small else seen, key, "left_anti")


def merge_new_attempts(landing: DataFrame, rates: RateTables, warehouse: Warehouse, calib: Calibration = CLUSTER) -> int:
    """Insert-only merge of newly landed sessions into the attempts table.

    Landing copies repeat identical sessions under new file names; their
    calls are identical, so calls are de-duplicated on (task_id, span_index)
    before the attempts are built and checked. Only attempts whose id is not
    yet in the table are appended; existing rows are never touched, so a
    rerun or another file order gives the same table. The inserted calls join
    the calibration audit in the same commit. Returns the number of inserted
    rows.
    """
    sessions = landing.drop("file_name", "arrived_at", "collected_at")
    if rates.mean_model_rate is None:
        rates.checked()
    calls = extract_calls(sessions).dropDuplicates(["task_id", "span_index"])
    scored = score_calls(calls, rates, calib, guard=False).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        plan = plan_from_scored(scored, rates, calib, guard=False)
        checks.require(attempts_gate(plan, rates), "merge checks")
        candidates = plan.enriched
        new_rows = rows_not_in(candidates, warehouse.read(ATTEMPTS_TABLE), "attempt_id").select(*SCORED_COLUMNS)
        new_rows = new_rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            inserted = new_rows.count()
            if inserted:
                warehouse.append(SCORED_ATTEMPTS, new_rows)
                _update_analyst_view(warehouse)
        finally:
            new_rows.unpersist()
    finally:
        scored.unpersist()
    return inserted


def refresh_after_landing(landing: DataFrame, rates: RateTables, warehouse: Warehouse, calib: Calibration = CLUSTER) -> DataFrame:
    """Merge landed sessions, then rebuild, test and publish the three marts.

    Late calls also move the baselines of later days, so the marts are built
    from all attempts. Returns every model-day with its figures before and
    after the merge, whether or not the new marts passed their tests. A rerun
    without new sessions changes no row.
    """
    before = warehouse.read(ATTEMPTS_TABLE)  # stays as it is when the merge adds rows
    merge_new_attempts(landing, rates, warehouse, calib)
    after = warehouse.read(ATTEMPTS_TABLE)
    materialize_marts(after, warehouse)
    anomalies = [marts.cost_anomalies(marts.daily_cost_per_success(attempts)) for attempts in (before, after)]
    return marts.restated_days(*anomalies)


def reprice_attempts(rates: RateTables, warehouse: Warehouse, calib: Calibration = CLUSTER) -> DataFrame:
    """Price the published attempts anew by the given price list.

    Attempts are neither added nor removed, and only their cost changes. The
    list is checked against all attempts before anything is written; the marts
    that hold costs follow, each published only if it passes its tests. Returns
    the cost of every model before and after.
    """
    before = warehouse.read(ATTEMPTS_TABLE)
    checks.require(checks.price_coverage_report(before, rates.model_prices), "price coverage")
    unpriced = warehouse.read(SCORED_ATTEMPTS).drop("execution_cost_usd")
    warehouse.publish(SCORED_ATTEMPTS, price_attempts(unpriced, rates, calib).select(*SCORED_COLUMNS))
    _update_analyst_view(warehouse)
    after = warehouse.read(ATTEMPTS_TABLE)
    built = build_marts(after)
    for name in ("cost_per_success", "cost_anomalies"):
        publish_mart(warehouse, name, built[name])
    return reports.cost_changes(before, after)


def append_landing_files(landing: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append landing files to the sessions table, each whole or not at all.

    A file is rejected if any of its rows breaks a constraint of the table.
    Whether one is depends on its own rows alone, so all files are judged in one
    pass and the accepted ones appended in one write, with the file as their
    shard. Returns a row for each file: its sessions, the constraints broken,
    whether it was accepted, and the rows of the table once it and the files
    that arrived before it were handled.
    """
    table = warehouse.read(SESSIONS_TABLE)
    present = table.count()
    constraints = warehouse.constraints(SESSIONS_TABLE)
    files = reports.judged_files(landing, constraints, present).checkpoint()
    accepted = landing.join(files.where("accepted").select("file_name"), "file_name", "left_semi")
    if files.where("accepted").limit(1).count():
        warehouse.append(SESSIONS_TABLE, accepted.withColumn("shard", F.col("file_name")).select(*table.columns))
    return files


# ---------------------------------------------------------------- file stages


@dataclass
class StageResult:
    path: str
    reports: dict


def _write_per_shard(df: DataFrame, path: str, empty: set[str], order: list[str] | None = None) -> None:
    """One output folder for each of the input's shards, also for the `empty` ones,
    which give no rows; a rerun replaces them.

    With an order, rows are range-partitioned on (shard, order...) so a large
    shard is split over many tasks while its files stay in order.
    """
    data_schema = StructType([f for f in df.schema.fields if f.name != "shard"])
    if order:
        df = df.repartitionByRange("shard", *order).sortWithinPartitions("shard", *order)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("shard")
        .parquet(path)
    )
    for shard in sorted(empty):
        df.sparkSession.createDataFrame([], data_schema).write.mode("overwrite").parquet(f"{path}/shard={quote(shard, safe=UNESCAPED)}")


def _stage_shards(spark: SparkSession, path: str) -> set[str]:
    """Every shard of a stage's output, also those without rows."""
    return {unquote(c.split("=", 1)[1]) for c in list_folders(spark, path) if c.startswith("shard=")}


def _empty_shards(spark: SparkSession, path: str) -> set[str]:
    """Shards of a stage's output that hold no rows. Only the folder names are read: the next
    stage gives at least one row for each of these rows, so it need not run for this."""
    return _stage_shards(spark, path) - {r["shard"] for r in read_stage(spark, path, ["shard"]).distinct().collect()}


def _write_reports(spark: SparkSession, path: str, reports: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write a stage's reports beside its output, `<path>_reports/<name>`,
    replacing those of an earlier run, and return them as written.

    Reports are aggregates over shards, harnesses or models, so each is
    written as one file."""
    written = {}
    for name, report in reports.items():
        target = f"{path}_reports/{name}"
        report.coalesce(1).write.mode("overwrite").parquet(target)
        written[name] = spark.read.parquet(target)
    return written


def read_stage(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a stage output (all shards), optionally only some columns."""
    found = spark.read.parquet(path).schema
    text = StructType([StructField(f.name, StringType() if f.name == "shard" else f.dataType, f.nullable) for f in found])
    df = spark.read.schema(text).parquet(path)  # a shard named 0001 stays text
    return df.select(*columns) if columns else df


FLATTEN_COLUMNS = ["shard", "task_id", "run_id", "trace_id", "call_id", "attempt_id"] + [
    c for c in CALL_COLUMNS if c not in ("task_id", "run_id", "trace_id", "call_id", "shard")
]
INJECT_COLUMNS = [
    "shard", "task_id", "run_id", "trace_id", "call_id", "attempt_id", "span_index", "span_name", "start_time",
    "end_time", "status_code", "status_message", "model_request", "model_response", "provider", "harness",
    "benchmark", "input_tokens", "output_tokens", "input_message_length", "output_message_length",
    "has_tool_definitions", "success", "agent_cost", "execution_time", "is_synthetic_retry", "error_type",
]
PRICE_COLUMNS = INJECT_COLUMNS + ["execution_cost_usd"]


def run_flatten_stage(spark: SparkSession, sessions: DataFrame, path: str) -> StageResult:
    """First file stage: calls of every shard, one output per shard.

    Reports sessions and calls per shard.
    """
    calls = calls_only(extract_calls(sessions)).withColumn("attempt_id", F.concat(F.col("call_id"), F.lit("_attempt_1")))
    out = calls.select(*FLATTEN_COLUMNS)
    has_calls = F.bool_or(F.coalesce(F.exists("spans", lambda span: span.isNotNull()), F.lit(False)))
    shards = sessions.groupBy("shard").agg(has_calls.alias("filled")).collect()
    _write_per_shard(out, path, {r["shard"] for r in shards if not r["filled"]})
    written = read_stage(spark, path)
    per_shard = (
        sessions.select("shard", F.lit(1).alias("s"), F.lit(0).alias("c"))
        .unionByName(written.select("shard", F.lit(0).alias("s"), F.lit(1).alias("c")))
        .groupBy("shard")
        .agg(F.sum("s").cast("long").alias("sessions"), F.sum("c").cast("long").alias("calls"))
    )
    return StageResult(path, _write_reports(spark, path, {"shard_counts": per_shard}))


def run_inject_stage(spark: SparkSession, calls_path: str, rates: RateTables, path: str, calib: Calibration = LOCAL_SCRIPTS) -> StageResult:
    """Second file stage: synthetic retries with error types, picked real
    calls shifted later, one augmented output per shard ordered by
    task_id, start_time, attempt_id.

    Rate coverage is checked over all shards before any write. Inversions
    are counted against the original starts; they and the drift reports are
    written beside the output and returned with the result.
    """
    if rates.mean_model_rate is None:
        rates.checked()
    calls = read_stage(spark, calls_path)
    checks.require(checks.rate_coverage_report(calls, rates.harness_rates, rates.model_rates), "rate coverage")
    # the write and the three reports share the scored calls
    scored = score_calls(calls, rates, calib, guard=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        augmented = inject_retries(scored, calib, guard=False)
        _write_per_shard(augmented.select(*INJECT_COLUMNS), path, _empty_shards(spark, calls_path), ["task_id", "start_time", "attempt_id"])
        written = _write_reports(spark, path, {
            # each augmented row carries its call's original start, so the
            # count needs no join back to the calls
            "timing_inversions": checks.timing_gate(augmented),
            "drift_by_harness": reports.drift_by_harness(augmented, calib),
            "drift_by_model": reports.drift_by_model(augmented, rates.mean_model_rate, calib),
        })
    finally:
        scored.unpersist()
    return StageResult(path, written)


def run_price_stage(spark: SparkSession, augmented_path: str, rates: RateTables, path: str, calib: Calibration = LOCAL_SCRIPTS) -> StageResult:
    """Third file stage: price every augmented attempt after checking that
    every model present is fully priced; no shard is written on failure.
    Writes and returns the cost summary and cost by model."""
    if rates.mean_model_rate is None:
        rates.checked()
    augmented = read_stage(spark, augmented_path)
    checks.require(checks.price_coverage_report(augmented, rates.model_prices), "price coverage")
    priced = price_attempts(augmented, rates, calib, guard=True).select(*PRICE_COLUMNS)
    _write_per_shard(priced, path, _empty_shards(spark, augmented_path))  # rows keep the order of the stage before; nothing is shuffled
    written = read_stage(spark, path)
    return StageResult(
        path, _write_reports(spark, path, {"cost_summary": reports.cost_summary(written), "cost_by_model": reports.cost_by_model(written)})
    )
