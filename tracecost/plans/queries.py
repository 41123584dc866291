"""Named queries over a folder of trace tables.

Each function takes a SparkSession and the folder holding the tables
(agent_sessions, session_landing, harness_rates, model_rates, model_prices,
as `<name>.parquet`) and returns a DataFrame. Report queries are lazy plans
straight from the raw tables, except that small ones reading the attempts in
several branches are computed at once, from a passing copy of the scored calls; job queries write to the
session's shared folder (see `tracecost.sources.warehouse`) and return what
they published.

Every query validates the rate tables first (one small job). Lazy queries
guard the rate and price lookups inside the plan, so unknown harnesses or
models fail the query instead of getting default rates.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracecost.config import CLUSTER, LOCAL_SCRIPTS, Calibration
from tracecost.operators import call_patterns, checks, marts, parallel_calls, prompts, reports, task_costs, trends
from tracecost.operators.attempts import AttemptPlan, plan_attempts, plan_from_scored
from tracecost.operators.calls import calls_only, extract_calls
from tracecost.operators.pricing import price_calls
from tracecost.operators.retries import score_calls
from tracecost.plans import jobs
from tracecost.schemas import ANALYST_COLUMNS, ATTR_FINISH_REASONS, ATTR_INPUT_MESSAGES, COST_FIELDS, DAILY_FIELDS, MODEL_FIELDS, PROMPT_FIELDS
from tracecost.sources.rates import RateTables
from tracecost.sources.tables import read_landing, read_sessions, read_table, table_path
from tracecost.sources.warehouse import Warehouse, delete_folder, new_folder, shared_folder

SESSIONS = "agent_sessions"
LANDING = "session_landing"


def _rates(spark: SparkSession, folder: str) -> RateTables:
    return RateTables.read(spark, folder).checked()


def _sessions(spark: SparkSession, folder: str, payload: bool = False, only: Collection[str] | None = None) -> DataFrame:
    return read_sessions(spark, table_path(folder, SESSIONS), payload=payload, only=only)


def _calls(spark: SparkSession, folder: str, payload: bool = False, only: Collection[str] | None = None) -> DataFrame:
    return extract_calls(_sessions(spark, folder, payload, only))


def _plan(
    spark: SparkSession, folder: str, calib: Calibration = CLUSTER, payload: bool = False, only: Collection[str] | None = None
) -> tuple[AttemptPlan, RateTables]:
    rates = _rates(spark, folder)
    return plan_attempts(_calls(spark, folder, payload, only), rates, calib), rates


def _attempts(spark: SparkSession, folder: str, calib: Calibration = CLUSTER, only: Collection[str] | None = None) -> DataFrame:
    return _plan(spark, folder, calib, only=only)[0].attempts


def _small_report(spark: SparkSession, folder: str, report: Callable[[AttemptPlan], DataFrame], guard: bool = True) -> DataFrame:
    """A report of a few rows that reads the attempts in several branches.

    The scored calls (narrow, no message text) are written once under the
    session's shared folder, so each branch reads only the columns it needs
    instead of exploding the nested sessions again, and a lost executor's share
    is read back rather than recomputed. The copy is deleted once the report is
    there.
    """
    rates = _rates(spark, folder)
    copy = new_folder(spark, "tracecost-scored")
    try:
        score_calls(_calls(spark, folder), rates, CLUSTER, guard).write.parquet(f"{copy}/calls")
        rows = report(plan_from_scored(spark.read.parquet(f"{copy}/calls"), rates, CLUSTER, guard))
        return spark.createDataFrame(rows.collect(), rows.schema)
    finally:
        delete_folder(spark, copy)


# ---------------------------------------------------------------- calls and draws


def extract_calls_query(spark: SparkSession, folder: str) -> DataFrame:
    """One row per LLM-call span with session fields, resolved model, parsed
    times and payload sizes."""
    return calls_only(_calls(spark, folder, payload=True))


def retry_draws_query(spark: SparkSession, folder: str) -> DataFrame:
    """The selection, duration and buffer draws of every call (seed 42)."""
    return reports.retry_draws(_calls(spark, folder, only=["span_id"]), CLUSTER)


def synthetic_retries_query(spark: SparkSession, folder: str) -> DataFrame:
    """The synthetic failed predecessor of every picked call."""
    return _plan(spark, folder, payload=True)[0].synthetic


def calibration_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per real call, the rates, risk, probability, draw and pick; written by
    the attempts job only after its checks pass."""
    warehouse = Warehouse.for_session(spark)
    jobs.materialize_attempts(_sessions(spark, folder, payload=True), _rates(spark, folder), warehouse)
    return warehouse.read(jobs.AUDIT_TABLE)


def model_resolution_report_query(spark: SparkSession, folder: str) -> DataFrame:
    return reports.model_resolution_report(_calls(spark, folder, only=MODEL_FIELDS))


def timestamp_quality_report_query(spark: SparkSession, folder: str) -> DataFrame:
    return reports.timestamp_quality_report(_sessions(spark, folder, only=["start_time", "end_time"]))


# ---------------------------------------------------------------- attempts and jobs


def materialize_attempts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Validated, priced attempts, published with their calibration audit."""
    warehouse = Warehouse.for_session(spark)
    jobs.materialize_attempts(_sessions(spark, folder, payload=True), _rates(spark, folder), warehouse)
    return warehouse.read(jobs.ATTEMPTS_TABLE)


def attempts_export_iso_query(spark: SparkSession, folder: str) -> DataFrame:
    return reports.export_iso(_attempts(spark, folder))


def publish_analyst_view_query(spark: SparkSession, folder: str) -> DataFrame:
    """The nine-column analyst view over freshly published attempts."""
    warehouse = Warehouse.for_session(spark)
    jobs.materialize_attempts(_sessions(spark, folder, payload=True), _rates(spark, folder), warehouse)
    return jobs.publish_analyst_view(warehouse)


def ingest_bronze_sessions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sessions copied into the sessions table after its constraints pass."""
    warehouse = Warehouse.for_session(spark)
    jobs.ingest_bronze_sessions(read_table(spark, folder, SESSIONS), _rates(spark, folder).harness_rates, warehouse)
    return warehouse.read(jobs.SESSIONS_TABLE)


def merge_new_attempts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts of agent_sessions, then an insert-only merge of the landed sessions."""
    warehouse = Warehouse.for_session(spark)
    rates = _rates(spark, folder)
    jobs.materialize_attempts(_sessions(spark, folder, payload=True), rates, warehouse)
    jobs.merge_new_attempts(read_landing(spark, table_path(folder, LANDING), payload=True), rates, warehouse)
    return warehouse.read(jobs.ATTEMPTS_TABLE)


def materialize_marts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts, then the three marts built, tested and published."""
    warehouse = Warehouse.for_session(spark)
    jobs.materialize_attempts(_sessions(spark, folder, payload=True), _rates(spark, folder), warehouse)
    return jobs.materialize_marts(warehouse.read(jobs.ATTEMPTS_TABLE), warehouse)


def orchestrated_refresh_query(spark: SparkSession, folder: str, calib: Calibration = CLUSTER) -> DataFrame:
    """Bronze ingest, attempts and marts in order, stopping at the first failure."""
    warehouse = Warehouse.for_session(spark)

    def narrow_sessions(w: Warehouse) -> DataFrame:
        return read_sessions(spark, w.paths(jobs.SESSIONS_TABLE), payload=True)

    return jobs.orchestrated_refresh(read_table(spark, folder, SESSIONS), _rates(spark, folder), warehouse, calib, reader=narrow_sessions)


def flatten_stage_query(spark: SparkSession, folder: str) -> DataFrame:
    """First file stage: calls per shard, read back over all shards."""
    out = new_folder(spark, "tracecost-stages")
    jobs.run_flatten_stage(spark, _sessions(spark, folder, payload=True), f"{out}/calls")
    return jobs.read_stage(spark, f"{out}/calls", jobs.FLATTEN_COLUMNS)


def inject_stage_query(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten, then the CRC-32 injection stage with shifted real calls."""
    out = new_folder(spark, "tracecost-stages")
    rates = _rates(spark, folder)
    jobs.run_flatten_stage(spark, _sessions(spark, folder, payload=True), f"{out}/calls")
    jobs.run_inject_stage(spark, f"{out}/calls", rates, f"{out}/augmented")
    return jobs.read_stage(spark, f"{out}/augmented", jobs.INJECT_COLUMNS)


def price_stage_query(spark: SparkSession, folder: str) -> DataFrame:
    """All three file stages; the priced attempts of every shard."""
    out = new_folder(spark, "tracecost-stages")
    rates = _rates(spark, folder)
    jobs.run_flatten_stage(spark, _sessions(spark, folder, payload=True), f"{out}/calls")
    jobs.run_inject_stage(spark, f"{out}/calls", rates, f"{out}/augmented")
    jobs.run_price_stage(spark, f"{out}/augmented", rates, f"{out}/final")
    return jobs.read_stage(spark, f"{out}/final", jobs.PRICE_COLUMNS)


# ---------------------------------------------------------------- marts


def _published_mart(spark: SparkSession, name: str, mart: DataFrame, expected_sessions=None) -> DataFrame:
    """The mart's rows, published if they pass its data tests; otherwise the published table stays as it was."""
    warehouse = Warehouse.for_session(spark)
    status = jobs.publish_mart(warehouse, name, mart, expected_sessions)
    return warehouse.read(name) if status["published"] else mart


def cost_per_success_query(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship mart: cost per successful call by model and harness, published after its tests."""
    return _published_mart(spark, "cost_per_success", marts.cost_per_success(_attempts(spark, folder, only=COST_FIELDS)))


def cost_per_success_null_tokens_query(spark: SparkSession, folder: str) -> DataFrame:
    """The cost mart when missing token counts make an attempt's cost NULL."""
    return marts.cost_per_success_null_tokens(_attempts(spark, folder, CLUSTER.with_(null_tokens="null"), COST_FIELDS))


def daily_cost_per_success_query(spark: SparkSession, folder: str) -> DataFrame:
    return marts.daily_cost_per_success(_attempts(spark, folder, only=DAILY_FIELDS))


def cost_anomalies_query(spark: SparkSession, folder: str) -> DataFrame:
    """Daily anomaly mart, published after its tests."""
    anomalies = marts.cost_anomalies(marts.daily_cost_per_success(_attempts(spark, folder, only=DAILY_FIELDS)))
    return _published_mart(spark, "cost_anomalies", anomalies).orderBy("model_request", "call_date")


def session_outcomes_query(spark: SparkSession, folder: str) -> DataFrame:
    return marts.session_outcomes(_attempts(spark, folder, only=COST_FIELDS))


def outcome_reconciliation_query(spark: SparkSession, folder: str) -> DataFrame:
    """One-row reconciliation mart, published after its tests."""

    def publish(plan: AttemptPlan) -> DataFrame:
        expected = plan.attempts.where(~F.col("is_synthetic_retry")).select(F.count_distinct("task_id")).first()[0]
        return _published_mart(spark, "outcome_reconciliation", marts.outcome_reconciliation(marts.session_outcomes(plan.attempts)), expected)

    return _small_report(spark, folder, publish)


def top_cost_groups_query(spark: SparkSession, folder: str) -> DataFrame:
    return marts.top_cost_groups(marts.cost_per_success(_attempts(spark, folder, only=COST_FIELDS)))


def mart_data_tests_query(spark: SparkSession, folder: str) -> DataFrame:
    """The seventeen tests of the three marts on freshly built marts."""

    def tests(plan: AttemptPlan) -> DataFrame:
        built = jobs.build_marts(plan.attempts)
        expected = checks.sessions_with_calls(_sessions(spark, folder, only=["span_id"]))
        return checks.mart_data_tests(built["cost_per_success"], built["cost_anomalies"], built["outcome_reconciliation"], expected)

    return _small_report(spark, folder, tests)


def anomaly_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    return reports.anomaly_counts(marts.cost_anomalies(marts.daily_cost_per_success(_attempts(spark, folder, only=DAILY_FIELDS))))


def cost_per_success_intervals_query(spark: SparkSession, folder: str) -> DataFrame:
    """Cost per success of each model and harness with its 95 % interval."""
    shared_folder(spark)  # holds the sessions' sums
    return trends.cost_per_success_intervals(_attempts(spark, folder, only=COST_FIELDS))


def weekly_cost_change_query(spark: SparkSession, folder: str) -> DataFrame:
    """Why cost changed from one week to the next."""
    return trends.weekly_cost_change(_attempts(spark, folder, only=DAILY_FIELDS))


def lasting_cost_shifts_query(spark: SparkSession, folder: str) -> DataFrame:
    """The days from which a model's cost per success keeps a new level."""
    return trends.lasting_cost_shifts(daily_cost_per_success_query(spark, folder))


def refresh_after_landing_query(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts and marts of agent_sessions brought up to date with the landed
    sessions; every model-day before and after."""
    warehouse = Warehouse.for_session(spark)
    rates = _rates(spark, folder)
    jobs.materialize_attempts(_sessions(spark, folder, payload=True), rates, warehouse)
    jobs.materialize_marts(warehouse.read(jobs.ATTEMPTS_TABLE), warehouse)
    return jobs.refresh_after_landing(read_landing(spark, table_path(folder, LANDING), payload=True), rates, warehouse)


# ---------------------------------------------------------------- tasks


def cost_per_successful_task_query(spark: SparkSession, folder: str) -> DataFrame:
    sessions = read_table(spark, folder, SESSIONS).select("session_id", "harness", "success")
    return task_costs.cost_per_successful_task(sessions, _attempts(spark, folder, only=COST_FIELDS))


def session_cost_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    sessions = read_table(spark, folder, SESSIONS).select("session_id", "agent_cost", "execution_time")
    return task_costs.session_cost_audit(sessions, _attempts(spark, folder, only=[*DAILY_FIELDS, "end_time"]))


def failure_episodes_query(spark: SparkSession, folder: str) -> DataFrame:
    return task_costs.failure_episodes(_attempts(spark, folder, only=DAILY_FIELDS))


def prompt_cache_savings_query(spark: SparkSession, folder: str) -> DataFrame:
    """What caching the repeated beginnings of prompts could save at most."""
    calls = prompts.repeated_prompts(_sessions(spark, folder, payload=True, only=PROMPT_FIELDS))
    return prompts.prompt_cache_savings(calls, read_table(spark, folder, "model_prices"))


def missing_token_estimates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Probable input tokens and cost of the calls that report no count."""
    calls = _calls(spark, folder, payload=True, only=[*COST_FIELDS, ATTR_INPUT_MESSAGES])
    return call_patterns.missing_token_estimates(calls, read_table(spark, folder, "model_prices"))


def failure_precursors_query(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of calls that often come before a failed one."""
    return call_patterns.failure_precursors(call_patterns.call_histories(_sessions(spark, folder, only=["start_time", "code", ATTR_FINISH_REASONS])))


def recovery_times_query(spark: SparkSession, folder: str) -> DataFrame:
    """How long each model takes to recover from failed calls."""
    return trends.recovery_times(task_costs.watched_episodes(_attempts(spark, folder, only=DAILY_FIELDS)))


def peak_parallel_calls_query(spark: SparkSession, folder: str) -> DataFrame:
    """Model calls that each run had in progress at once."""
    sessions = _sessions(spark, folder, only=["span_id", "start_time", "end_time"])
    return parallel_calls.peak_parallel_calls(sessions.select("run_id"), extract_calls(sessions))


def calibration_comparison_query(spark: SparkSession, folder: str) -> DataFrame:
    return task_costs.calibration_comparison(_priced_calls(spark, folder), _rates(spark, folder).mean_model_rate, CLUSTER)


# ---------------------------------------------------------------- reports


def cost_by_model_query(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cost_by_model(_attempts(spark, folder, only=COST_FIELDS))


def cost_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cost_summary(_attempts(spark, folder, only=COST_FIELDS))


def cost_by_run_query(spark: SparkSession, folder: str) -> DataFrame:
    sessions = read_table(spark, folder, SESSIONS).select("run_id", "success")
    return reports.cost_by_run(sessions, _attempts(spark, folder, only=COST_FIELDS))


def shard_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    plan, _ = _plan(spark, folder, only=COST_FIELDS)
    return reports.shard_summary(read_table(spark, folder, SESSIONS).select("shard"), plan.enriched)


def null_token_impact_query(spark: SparkSession, folder: str) -> DataFrame:
    return reports.null_token_impact(_attempts(spark, folder, only=COST_FIELDS))


def attempt_cost_quantiles_query(spark: SparkSession, folder: str) -> DataFrame:
    return reports.attempt_cost_quantiles(_attempts(spark, folder, only=COST_FIELDS))


def cost_per_success_by_benchmark_query(spark: SparkSession, folder: str) -> DataFrame:
    """Analyst query using only the nine columns of the analyst view."""
    return reports.cost_per_success_by_benchmark(_attempts(spark, folder, only=COST_FIELDS).select(*ANALYST_COLUMNS))


def injection_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    plan, rates = _plan(spark, folder, only=COST_FIELDS)
    return reports.injection_summary(plan.attempts, rates.mean_model_rate)


def drift_by_harness_query(spark: SparkSession, folder: str) -> DataFrame:
    return reports.drift_by_harness(_plan(spark, folder, only=COST_FIELDS)[0].enriched, CLUSTER)


def drift_by_model_query(spark: SparkSession, folder: str) -> DataFrame:
    plan, rates = _plan(spark, folder, only=COST_FIELDS)
    return reports.drift_by_model(plan.enriched, rates.mean_model_rate, CLUSTER)


def drift_by_pair_query(spark: SparkSession, folder: str) -> DataFrame:
    return reports.drift_by_pair(_plan(spark, folder, only=COST_FIELDS)[0].enriched, CLUSTER)


def injection_probability_grid_query(spark: SparkSession, folder: str) -> DataFrame:
    rates = _rates(spark, folder)
    return reports.injection_probability_grid(rates.harness_dim(), rates.model_dim(), rates.mean_model_rate, CLUSTER)


def retry_overlap_report_query(spark: SparkSession, folder: str) -> DataFrame:
    return reports.retry_overlap_report(_plan(spark, folder)[0].enriched)


def retry_timing_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per synthetic retry: duration, buffer and gap after the session's earlier real calls."""
    return reports.retry_timing_audit(_plan(spark, folder)[0].enriched)


def error_type_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    """Error types of the file stages' CRC-32 retries with their duration range."""
    return reports.error_type_mix(_plan(spark, folder, LOCAL_SCRIPTS)[0].attempts)


def _priced_calls(spark: SparkSession, folder: str) -> DataFrame:
    rates = _rates(spark, folder)
    return price_calls(score_calls(_calls(spark, folder, only=COST_FIELDS), rates, CLUSTER), rates, CLUSTER)


def hash_mode_agreement_query(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hash_mode_agreement(_priced_calls(spark, folder), CLUSTER)


def seed_spread_cost_per_success_query(spark: SparkSession, folder: str) -> DataFrame:
    return reports.seed_spread_cost_per_success(_priced_calls(spark, folder), CLUSTER)


def landing_file_report_query(spark: SparkSession, folder: str) -> DataFrame:
    return reports.landing_file_report(read_landing(spark, table_path(folder, LANDING), payload=False))


# ---------------------------------------------------------------- checks


def rate_coverage_check_query(spark: SparkSession, folder: str) -> DataFrame:
    rates = _rates(spark, folder)
    return checks.rate_coverage_report(_calls(spark, folder, only=MODEL_FIELDS), rates.harness_rates, rates.model_rates)


def price_coverage_check_query(spark: SparkSession, folder: str) -> DataFrame:
    rates = _rates(spark, folder)
    return checks.price_coverage_report(_calls(spark, folder, only=MODEL_FIELDS), rates.model_prices)


def timing_inversions_query(spark: SparkSession, folder: str) -> DataFrame:
    """The synthetic-timing gate as a report: counts instead of a failure."""
    counts = _small_report(spark, folder, lambda plan: checks.timing_inversions(plan.synthetic, plan.scored), guard=False)
    return counts.drop("passed").withColumn("passed", (F.col("null_timestamps") == 0) & (F.col("inversions") == 0))


def bronze_constraint_report_query(spark: SparkSession, folder: str) -> DataFrame:
    sessions = read_table(spark, folder, SESSIONS)
    return checks.bronze_constraint_report(sessions, read_table(spark, folder, "harness_rates"))


def grain_check_query(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, SESSIONS)
    return _small_report(spark, folder, lambda plan: checks.grain_check(raw.columns, raw.select("session_id"), plan.scored, plan.attempts), guard=False)


def rate_table_check_query(spark: SparkSession, folder: str) -> DataFrame:
    rates = RateTables.read(spark, folder)
    return checks.rate_table_check(rates.harness_rates, rates.model_rates, rates.model_prices)


def cost_integrity_check_query(spark: SparkSession, folder: str) -> DataFrame:
    return _small_report(
        spark, folder, lambda plan: checks.cost_integrity_check(plan.attempts, reports.cost_by_model(plan.attempts), marts.cost_per_success(plan.attempts))
    )


def conservation_check_query(spark: SparkSession, folder: str) -> DataFrame:
    return _small_report(spark, folder, lambda plan: checks.conservation_check(_sessions(spark, folder), plan.scored, plan.audit, plan.attempts))
