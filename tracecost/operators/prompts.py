"""How much of each prompt repeats the beginning of the one before it.

All calls of a session come from one input row, so their prompts are compared
inside that row: no prompt is shuffled, and only lengths leave it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracecost.functions.money import MONEY, to_usd
from tracecost.functions.times import parse_iso
from tracecost.operators.calls import resolve_model
from tracecost.schemas import ATTR_INPUT_TOKENS, ATTR_REQUEST_MODEL, ATTR_RESPONSE_MODEL, PROMPT_TEXTS


def common_beginning(a: Column, b: Column) -> Column:
    """Length in characters of the longest beginning that two texts share.

    A longer text often continues the shorter one. Otherwise the length is built
    up from its highest binary digit: each step compares only the stretch that it
    would add, so long texts take few steps and no stretch is compared twice.
    """
    shorter = F.least(F.length(a), F.length(b))
    digits = F.sequence(F.ceil(F.log2(shorter + 1)).cast("int"), F.lit(0), F.lit(-1))

    def extend(same: Column, digit: Column) -> Column:
        more = F.call_function("shiftleft", F.lit(1), digit)
        stretch = lambda text: F.substr(text, same + 1, more)
        return same + F.when((same + more <= shorter) & (stretch(a) == stretch(b)), more).otherwise(0)

    return F.when(F.startswith(a, b) | F.startswith(b, a), shorter).otherwise(F.aggregate(digits, F.lit(0), extend))


def repeated_prompts(sessions: DataFrame) -> DataFrame:
    """One row per call: harness, model_request, input_tokens, and the characters of its prompt in all and repeated.

    A prompt is the tool definitions, the system instructions and the input
    messages, one after the other. It is compared with that of the session's
    previous call to the same model by start time, those without one last, then by
    position. `sessions` needs the span fields named in `PROMPT_FIELDS`.
    """
    attribute = lambda span, name: span["attributes"].getField(name)
    prompt = lambda span: F.concat(*(F.coalesce(attribute(span, name), F.lit("")) for name in PROMPT_TEXTS))

    def key(span: Column, place: Column) -> Column:
        model, start = resolve_model(attribute(span, ATTR_REQUEST_MODEL), attribute(span, ATTR_RESPONSE_MODEL)), F.unix_micros(parse_iso(span["start_time"]))
        in_order = [model.isNull(), F.coalesce(model, F.lit("")), start.isNull(), F.coalesce(start, F.lit(0)), place]
        return F.when(span.isNotNull(), F.struct(*(c.alias(n) for c, n in zip(in_order, ("no_model", "model", "no_start", "start", "place")))))

    def compared(call: Column, before: Column) -> Column:
        span, follows = F.get("spans", call["place"]), (before["no_model"] == call["no_model"]) & (before["model"] == call["model"])
        # in an array of one, so that both texts are put together only once
        texts = F.array(F.struct(prompt(span).alias("text"), F.when(follows, prompt(F.get("spans", before["place"]))).otherwise("").alias("before")))
        lengths = F.transform(texts, lambda t: F.struct(F.length(t["text"]).alias("all"), common_beginning(t["text"], t["before"]).alias("repeated")))[0]
        return F.struct(
            F.when(~call["no_model"], call["model"]).alias("model_request"),
            attribute(span, ATTR_INPUT_TOKENS).alias("input_tokens"),
            lengths["all"].alias("prompt_characters"),
            lengths["repeated"].alias("repeated_characters"),
        )

    ordered = sessions.select("harness", "spans", F.array_sort(F.array_compact(F.transform("spans", key))).alias("calls"))
    before = F.concat(F.array(F.lit(None)), F.slice("calls", 1, F.greatest(F.size("calls") - 1, F.lit(0))))
    pairs = F.zip_with("calls", before, compared)
    return ordered.filter(F.size("calls") > 0).select("harness", F.inline(pairs))


def prompt_cache_savings(calls: DataFrame, prices: DataFrame) -> DataFrame:
    """Per harness and model: prompt text, how much of it repeats, what the input cost and how much of that caching could save at most.

    Every character of a prompt is taken to cost the same. Costs are NULL for a
    model without an input price. Prices meet the sums, not the calls.
    """
    tokens = F.coalesce("input_tokens", F.lit(0))
    share = F.coalesce(F.try_divide("repeated_characters", "prompt_characters"), F.lit(0.0))
    sums = calls.groupBy("harness", "model_request").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("prompt_characters").cast("long").alias("prompt_characters"),
        F.sum("repeated_characters").cast("long").alias("repeated_characters"),
        F.sum(tokens).alias("tokens"),
        F.sum((tokens * share).cast(MONEY)).alias("repeated_tokens"),
    )
    price = prices.select(F.col("model").alias("model_request"), (F.col("input_token_price_per_million") / 1e6).alias("price"))
    return sums.join(price, "model_request", "left").select(
        "harness", "model_request", "calls", "prompt_characters", "repeated_characters",
        (F.col("tokens") * F.col("price")).alias("input_cost_usd"), (to_usd(F.col("repeated_tokens")) * F.col("price")).alias("avoidable_cost_usd"),
    )
