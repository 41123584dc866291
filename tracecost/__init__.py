"""tracecost: the cost of AI-agent traces, computed on Spark.

Agent sessions carry nested OpenTelemetry spans, one span per LLM call. The
package flattens them into calls, adds clearly flagged synthetic failed
retries drawn reproducibly from published failure rates, prices every
attempt, and builds marts for cost per successful call, daily cost anomalies
and the agreement between task success and call success, with data-quality
checks in front of every write.

All transforms are lazy functions from DataFrame to DataFrame; only checks,
sinks and jobs run Spark actions.
"""

from tracecost.config import Calibration

__all__ = ["Calibration"]
