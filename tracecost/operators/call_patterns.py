"""Which sequences of calls come before a failed one, and what calls without a token count probably sent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracecost.functions.times import parse_iso
from tracecost.schemas import ATTR_FINISH_REASONS


def call_histories(sessions: DataFrame, length: int = 5) -> DataFrame:
    """One row per call: whether it failed, and the kinds of the calls before it, `length` at most.

    A call's kind is 'error' if it failed (status 2), else its finish reasons joined
    with '+', or 'none'. Calls of a session follow each other by start time, those
    without one last, then by position. They come from one input row, so nothing is
    shuffled.
    """
    def call(span: Column, place: Column) -> Column:
        start, failed = F.unix_micros(parse_iso(span["start_time"])), F.coalesce(span["status"]["code"] == 2, F.lit(False))
        reasons = F.coalesce(F.array_compact(span["attributes"].getField(ATTR_FINISH_REASONS)), F.array().cast("array<string>"))
        kind = F.when(failed, F.lit("error")).when(F.size(reasons) > 0, F.array_join(reasons, "+")).otherwise("none")
        in_order = {"no_start": start.isNull(), "start": F.coalesce(start, F.lit(0)), "place": place, "kind": kind, "failed": failed}
        return F.when(span.isNotNull(), F.struct(*(c.alias(n) for n, c in in_order.items())))

    ordered = sessions.select(F.array_sort(F.array_compact(F.transform("spans", call))).alias("calls"))
    before = lambda place: F.slice("calls.kind", F.greatest(place - length, F.lit(0)) + 1, F.least(place, F.lit(length)))
    return ordered.filter(F.size("calls") > 0).select(F.inline(F.transform("calls", lambda c, i: F.struct(c["failed"].alias("failed"), before(i).alias("history")))))


def failure_precursors(histories: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Sequences of kinds found before at least `least_share` of all failed calls, with how often a call fails after them.

    A pattern is one or more kinds of a history in their order, gaps allowed. Equal
    histories are counted first, so patterns are drawn only once from each, however
    many calls share it.
    """
    counted = histories.groupBy("history").agg(F.count(F.lit(1)).alias("calls"), F.count_if("failed").alias("failures"))
    total = counted.agg(F.sum("calls").alias("all_calls"), F.sum("failures").alias("all_failures"))
    choices = F.when(F.size("history") > 0, F.sequence(F.lit(1), F.expr("shiftleft(1, size(history))") - 1))
    chosen = F.transform(choices, lambda bits: F.filter("history", lambda _, i: F.getbit(bits, i) == 1))
    patterns = counted.select(F.explode(F.array_distinct(chosen)).alias("pattern"), "calls", "failures").groupBy("pattern").agg(F.sum("failures").alias("failures"), F.sum("calls").alias("calls"))
    rate = F.col("failures") / F.col("calls")
    frequent = patterns.join(F.broadcast(total), (F.col("failures") > 0) & (F.col("failures") >= least_share * F.col("all_failures")))  # `total` is one row
    return frequent.select("pattern", "failures", "calls", rate.alias("failure_rate"), (rate / (F.col("all_failures") / F.col("all_calls"))).alias("lift"))


def missing_token_estimates(calls: DataFrame, prices: DataFrame) -> DataFrame:
    """Probable input tokens, and their cost, of every call that reports none.

    What a harness sends beside the messages (instructions, tools) is much the same in
    all its calls, and the rest grows with the length of the messages. So each harness
    gets a straight line of tokens over length, by least squares over its calls that
    report a count; a harness without one uses the line of all calls. A call whose
    messages are missing gets the harness's median. The sums are exact, so the order of
    rows changes no estimate.
    """
    x, y = (F.col(c).cast("decimal(38,0)") for c in ("input_message_length", "input_tokens"))
    told = F.col("input_message_length") > 0
    sums = {"n": F.count_if(told)} | {n: F.sum(F.when(told, v)) for n, v in {"x": x, "y": y, "xx": x * x, "xy": x * y}.items()}
    slope = F.coalesce(F.try_divide(F.col("n") * F.col("xy") - F.col("x") * F.col("y"), F.col("n") * F.col("xx") - F.col("x") * F.col("x")), F.lit(0.0))
    line = F.struct(slope.alias("slope"), F.try_divide(F.col("y") - slope * F.col("x"), "n").alias("base"), "typical")
    # a line for each harness and one for all, gathered in one row
    known = calls.filter("input_tokens > 0").withColumn("of", F.concat(F.lit("harness "), "harness")).rollup("of")
    fitted = known.agg(F.grouping("of").alias("all_calls"), *(v.cast("double").alias(n) for n, v in sums.items()), F.median("input_tokens").alias("typical"))
    named = F.struct(F.when(F.col("all_calls") == 1, F.lit("all")).otherwise(F.coalesce("of", F.lit("none"))), line)
    lines = fitted.agg(F.map_from_entries(F.collect_list(named)).alias("lines"))

    def by(name: Column) -> Column:
        found = F.try_element_at("lines", name)
        return F.coalesce(F.when(told, found["base"] + found["slope"] * F.col("input_message_length")), found["typical"])

    of = F.coalesce(F.concat(F.lit("harness "), "harness"), F.lit("none"))
    estimate = F.greatest(F.coalesce(by(of), by(F.lit("all")), F.lit(0.0)), F.lit(0.0))
    price = prices.select(F.col("model").alias("model_request"), F.col("input_token_price_per_million").alias("price"))
    rows = calls.filter("input_tokens IS NULL").join(F.broadcast(lines)).withColumn("estimated_input_tokens", estimate)
    return rows.join(price, "model_request", "left").select(
        "task_id", "span_index", "call_id", "model_request", "estimated_input_tokens", (F.col("estimated_input_tokens") / 1e6 * F.col("price")).alias("added_cost_usd")
    )
