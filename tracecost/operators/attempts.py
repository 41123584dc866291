"""Calls to priced attempts: scoring, injection and pricing chained lazily."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tracecost.config import Calibration
from tracecost.operators.pricing import price_attempts
from tracecost.operators.retries import calibration_audit, inject_retries, score_calls
from tracecost.schemas import ATTEMPT_COLUMNS
from tracecost.sources.rates import RateTables


@dataclass
class AttemptPlan:
    """Lazy plans of one injection run.

    scored    calls with rates, probability, draws and pick
    enriched  priced attempts keeping lineage columns (shard, rates, real start)
    """

    scored: DataFrame
    enriched: DataFrame

    @property
    def attempts(self) -> DataFrame:
        return self.enriched.select(*ATTEMPT_COLUMNS)

    @property
    def synthetic(self) -> DataFrame:
        return self.enriched.where("is_synthetic_retry").select(*ATTEMPT_COLUMNS)

    @property
    def audit(self) -> DataFrame:
        return calibration_audit(self.scored)


def plan_attempts(calls: DataFrame, rates: RateTables, calib: Calibration, guard: bool = True) -> AttemptPlan:
    """Build the lazy plans; rates must be checked first."""
    scored = score_calls(calls, rates, calib, guard)
    return plan_from_scored(scored, rates, calib, guard)


def plan_from_scored(scored: DataFrame, rates: RateTables, calib: Calibration, guard: bool = True) -> AttemptPlan:
    enriched = price_attempts(inject_retries(scored, calib, guard), rates, calib, guard)
    return AttemptPlan(scored, enriched)


def combine_attempts(real: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Bag union of separately built real and synthetic attempts, matched by name."""
    return real.select(*ATTEMPT_COLUMNS).unionByName(synthetic.select(*ATTEMPT_COLUMNS))


def order_attempts(attempts: DataFrame) -> DataFrame:
    """Attempts in session and time order; the attempt id breaks ties, so a
    synthetic retry comes before its real call when both start together."""
    return attempts.orderBy("task_id", "start_time", "attempt_id")
