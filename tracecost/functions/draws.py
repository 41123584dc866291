"""Order-independent uniform draws keyed by call id.

A draw depends only on the seed, its purpose and the call id, never on row
order, partitioning or other rows, so injection is reproducible on any
cluster layout. Three families are offered:

xxhash64  the engine's multi-column 64-bit hash of (call_id, seed as INT);
          select, duration and buffer use seeds s, s + 1 and s + 2, the
          error type s + 3. Draws have a resolution of 1e-6 for selection
          and of a millisecond for durations.
crc32     CRC-32 of the text '{seed}:{purpose}:{call_id}' divided by 2^32.
md5       the first 32 bits of the MD5 of that same text divided by 2^32;
          easy to reproduce in any SQL engine.

For crc32 and md5 the duration and buffer are floored to the microsecond.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracecost.config import ERROR_TYPES, Calibration

TWO_POW_32 = 4294967296
SELECT_RESOLUTION = 1_000_000


@dataclass(frozen=True)
class Draws:
    """Columns of one call's draws."""

    u_select: Column
    duration_micros: Column
    buffer_micros: Column
    error_index: Column
    duration_sec: Column
    buffer_sec: Column


def _xx(call_id: Column, seed: int) -> Column:
    return F.xxhash64(call_id, F.lit(seed).cast("int"))


def _text_hash32(call_id: Column, seed: int, purpose: str, mode: str) -> Column:
    text = F.concat(F.lit(f"{seed}:{purpose}:"), call_id)
    if mode == "crc32":
        return F.crc32(text)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def _micros(seconds: float) -> int:
    return int(round(seconds * 1_000_000))


def draws(call_id: Column, calib: Calibration) -> Draws:
    seed = calib.seed
    d_min, d_span = _micros(calib.retry_min_sec), _micros(calib.retry_max_sec - calib.retry_min_sec)
    b_min, b_span = _micros(calib.buffer_min_sec), _micros(calib.buffer_max_sec - calib.buffer_min_sec)
    n_types = len(ERROR_TYPES)
    if calib.hash_mode == "xxhash64":
        u_select = F.pmod(_xx(call_id, seed), F.lit(SELECT_RESOLUTION)) / F.lit(float(SELECT_RESOLUTION))
        d_ms, b_ms = d_span // 1000, b_span // 1000
        duration = F.lit(d_min) + (F.pmod(_xx(call_id, seed + 1), F.lit(d_ms)) * 1000 if d_ms else F.lit(0))
        buffer = F.lit(b_min) + (F.pmod(_xx(call_id, seed + 2), F.lit(b_ms)) * 1000 if b_ms else F.lit(0))
        u_type = F.pmod(_xx(call_id, seed + 3), F.lit(SELECT_RESOLUTION))
        error_index = F.least((u_type * n_types / SELECT_RESOLUTION).cast("long"), F.lit(n_types - 1))
        # seconds as min + milliseconds / 1000, the way the draw is stated
        duration_sec = F.lit(calib.retry_min_sec) + (F.pmod(_xx(call_id, seed + 1), F.lit(d_ms)) / 1000.0 if d_ms else F.lit(0.0))
        buffer_sec = F.lit(calib.buffer_min_sec) + (F.pmod(_xx(call_id, seed + 2), F.lit(b_ms)) / 1000.0 if b_ms else F.lit(0.0))
    else:
        mode = calib.hash_mode
        h_select = _text_hash32(call_id, seed, "select", mode)
        u_select = h_select / F.lit(float(TWO_POW_32))
        # floor(min + span * h / 2^32) in whole microseconds: exact integer
        # arithmetic, as span * h stays below 2^63 and the division is a shift
        duration = F.lit(d_min) + F.shiftright(F.lit(d_span) * _text_hash32(call_id, seed, "duration", mode), 32)
        buffer = F.lit(b_min) + F.shiftright(F.lit(b_span) * _text_hash32(call_id, seed, "buffer", mode), 32)
        h_type = _text_hash32(call_id, seed, "error_type", mode)
        error_index = F.least(F.shiftright(F.lit(n_types) * h_type, 32), F.lit(n_types - 1))
        duration_sec, buffer_sec = duration / 1e6, buffer / 1e6
    return Draws(u_select, duration.cast("long"), buffer.cast("long"), error_index.cast("int"), duration_sec, buffer_sec)


def error_type(index: Column) -> Column:
    """Error label for a draw index."""
    return F.element_at(F.array(*[F.lit(t) for t in ERROR_TYPES]), index + 1)
