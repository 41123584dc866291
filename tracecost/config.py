"""Calibration settings for retry injection, drift reporting and pricing."""

from __future__ import annotations

from dataclasses import dataclass, replace

HASH_MODES = ("xxhash64", "crc32", "md5")
NULL_TOKEN_MODES = ("zero", "null")

# Labels a synthetic retry can carry, in the order the error-type draw indexes them.
ERROR_TYPES = ("rate_limit", "timeout", "malformed_response")


@dataclass(frozen=True)
class Calibration:
    """How synthetic retries are drawn and priced.

    seed            base seed of every draw
    risk_min/max    bounds of the model's relative risk (model rate / mean rate)
    probability_cap upper bound of the injection probability
    drift_threshold absolute drift above which a report flags a group
    retry_min/max   range of a retry's duration, seconds
    buffer_min/max  range of the gap between a retry's end and the real start, seconds
    hash_mode       'xxhash64' (cluster draws), 'crc32' (local-script draws) or 'md5'
    shift_real      move a picked real call later by the retry's duration
    null_tokens     'zero' counts a missing token count as 0, 'null' makes the cost null
    """

    seed: int = 42
    risk_min: float = 0.5
    risk_max: float = 2.0
    probability_cap: float = 0.95
    drift_threshold: float = 0.05
    retry_min_sec: float = 1.0
    retry_max_sec: float = 5.0
    buffer_min_sec: float = 1.0
    buffer_max_sec: float = 10.0
    hash_mode: str = "xxhash64"
    shift_real: bool = False
    null_tokens: str = "zero"

    def __post_init__(self) -> None:
        if self.hash_mode not in HASH_MODES:
            raise ValueError(f"hash_mode must be one of {HASH_MODES}, got {self.hash_mode!r}")
        if self.null_tokens not in NULL_TOKEN_MODES:
            raise ValueError(f"null_tokens must be one of {NULL_TOKEN_MODES}, got {self.null_tokens!r}")
        if not 0 < self.risk_min <= self.risk_max:
            raise ValueError("risk bounds must satisfy 0 < risk_min <= risk_max")
        if not 0 <= self.probability_cap <= 1:
            raise ValueError("probability_cap must lie in [0, 1]")
        if not 0 <= self.retry_min_sec <= self.retry_max_sec:
            raise ValueError("retry duration range must satisfy 0 <= min <= max")
        if not 0 < self.buffer_min_sec <= self.buffer_max_sec:
            raise ValueError("the buffer before the real call must be positive")
        if not -(2**31) <= self.seed <= 2**31 - 4:
            raise ValueError("seed must fit a 32-bit integer, with room for seed + 3")

    def with_(self, **changes) -> "Calibration":
        return replace(self, **changes)


CLUSTER = Calibration()
"""Settings of the cluster implementation: xxHash64 draws, unshifted real calls."""

LOCAL_SCRIPTS = Calibration(hash_mode="crc32", shift_real=True)
"""Settings of the local file stages: CRC-32 draws, picked real calls shifted later."""
