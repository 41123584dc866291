"""Retry augmentation: calibrated, reproducible synthetic failed retries.

Failed retries were removed from the traces before publication, so each real
call is picked for one synthetic failed predecessor with probability

    relative_risk = clip(model_rate / mean_model_rate, risk_min, risk_max)
    p             = min(harness_rate * relative_risk, probability_cap)
    picked        = u_select < p

where the mean is the unweighted mean of the configured model rates, not a
data-weighted one. Every real call is eligible, failed ones included, and a
call is picked at most once.

Real and synthetic attempts are produced in one pass over the calls: a picked
call explodes into two rows, so the calls are scanned once and nothing is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracecost.config import Calibration
from tracecost.functions.draws import draws, error_type
from tracecost.functions.times import add_micros
from tracecost.schemas import AUDIT_COLUMNS
from tracecost.sources.rates import RateTables


def relative_risk(model_rate: Column, mean_rate: float, calib: Calibration) -> Column:
    """Model rate over the mean rate, clipped; NULL for a NULL rate."""
    raw = model_rate / F.lit(float(mean_rate))
    return F.when(model_rate.isNotNull(), F.least(F.greatest(raw, F.lit(calib.risk_min)), F.lit(calib.risk_max)))


def injection_probability(harness_rate: Column, risk: Column, calib: Calibration) -> Column:
    """min(harness_rate * risk, cap); NULL when either input is NULL."""
    product = harness_rate * risk
    return F.when(product.isNotNull(), F.least(product, F.lit(calib.probability_cap)))


def _guarded(value: Column, failure: Column, message: Column) -> Column:
    return F.when(failure, F.raise_error(message)).otherwise(value)


def attach_rates(calls: DataFrame, rates: RateTables, calib: Calibration, guard: bool = True) -> DataFrame:
    """Add harness_rate, model_rate, relative_risk and injection_probability.

    With guard=True a call whose harness or resolved model has no rate fails
    the query when its rate is used, instead of silently getting a clipped
    default: `least` and `greatest` skip NULLs.
    """
    joined = calls.join(rates.harness_dim(), "harness", "left").join(rates.model_dim(), "model_request", "left")
    harness_rate, model_rate = F.col("harness_rate"), F.col("model_rate")
    if guard:
        harness_rate = _guarded(
            harness_rate,
            harness_rate.isNull(),
            F.concat(F.lit("harness without a failure rate in harness_rates: "), F.coalesce(F.col("harness"), F.lit("NULL"))),
        )
        model_rate = F.when(
            F.col("model_request").isNull(), F.raise_error(F.lit("null model: a call has neither request nor response model"))
        ).otherwise(
            _guarded(
                model_rate,
                model_rate.isNull(),
                F.concat(F.lit("model without a failure rate in model_rates: "), F.col("model_request")),
            )
        )
    risk = relative_risk(model_rate, rates.mean_model_rate, calib)
    return joined.withColumns(
        {
            "harness_rate": harness_rate,
            "model_rate": model_rate,
            "relative_risk": risk,
            "injection_probability": injection_probability(harness_rate, risk, calib),
        }
    )


def add_draws(scored: DataFrame, calib: Calibration) -> DataFrame:
    """Add hash_uniform, retry_micros, buffer_micros, error_index and is_selected_for_injection."""
    d = draws(F.col("call_id"), calib)
    return scored.withColumns(
        {
            "hash_uniform": d.u_select,
            "retry_micros": d.duration_micros,
            "buffer_micros": d.buffer_micros,
            "error_index": d.error_index,
            "is_selected_for_injection": F.coalesce(d.u_select < F.col("injection_probability"), F.lit(False)),
        }
    )


def score_calls(calls: DataFrame, rates: RateTables, calib: Calibration, guard: bool = True) -> DataFrame:
    """Calls with their rates, probability, draws and pick."""
    return add_draws(attach_rates(calls, rates, calib, guard), calib)


def calibration_audit(scored: DataFrame) -> DataFrame:
    """Per real call, the figures that decided whether a retry was injected."""
    return scored.withColumn("attempt_id", F.concat(F.col("call_id"), F.lit("_attempt_1"))).select(*AUDIT_COLUMNS)


def inject_retries(scored: DataFrame, calib: Calibration, guard: bool = True) -> DataFrame:
    """Real attempts plus one synthetic failed predecessor per picked call.

    A synthetic row copies its call's input side, has status 2, message
    'synthetic_failure', zero output tokens and output length, and runs from
    start - (d + b) to start - b. With calib.shift_real the picked real call
    moves d later. Nothing here is priced yet.
    """
    picked = F.col("is_selected_for_injection")
    kinds = F.when(picked, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    rows = scored.withColumn("is_synthetic_retry", F.explode(kinds))
    synthetic = F.col("is_synthetic_retry")
    start, end = F.col("start_time"), F.col("end_time")
    retry, buffer = F.col("retry_micros"), F.col("buffer_micros")

    synthetic_start = add_micros(start, -(retry + buffer))
    synthetic_end = add_micros(start, -buffer)
    if guard:
        synthetic_end = F.when(
            synthetic & (synthetic_end >= start),
            F.raise_error(F.concat(F.lit("timing inversion: synthetic retry ends at or after its real call, call "), F.col("call_id"))),
        ).otherwise(synthetic_end)
    if calib.shift_real:
        real_start = F.when(picked, add_micros(start, retry)).otherwise(start)
        real_end = F.when(picked, add_micros(end, retry)).otherwise(end)
    else:
        real_start, real_end = start, end

    return rows.withColumns(
        {
            "attempt_id": F.concat(F.col("call_id"), F.when(synthetic, F.lit("_attempt_0")).otherwise(F.lit("_attempt_1"))),
            "status_code": F.when(synthetic, F.lit(2)).otherwise(F.col("status_code")),
            "status_message": F.when(synthetic, F.lit("synthetic_failure")).otherwise(F.col("status_message")),
            "start_time": F.when(synthetic, synthetic_start).otherwise(real_start),
            "end_time": F.when(synthetic, synthetic_end).otherwise(real_end),
            "output_tokens": F.when(synthetic, F.lit(0).cast("long")).otherwise(F.col("output_tokens")),
            "output_message_length": F.when(synthetic, F.lit(0).cast("long")).otherwise(F.col("output_message_length")),
            "error_type": F.when(synthetic, error_type(F.col("error_index"))),
            "model": F.col("model_request"),
            "outcome_state": add_outcome_state(synthetic, F.col("status_code")),
            # original start of the real call, for the inversion gate
            "real_start_time": start,
        }
    )


def add_outcome_state(synthetic: Column, status_code: Column) -> Column:
    """'SUCCESS' only for a real row with status 1; synthetic rows and status 0, 2 or NULL fail."""
    return F.when(~synthetic & (status_code == 1), F.lit("SUCCESS")).otherwise(F.lit("FAILED"))
