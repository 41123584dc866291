"""License notices in text, found by diagonal voting.

Every run of three words in a document votes, by its hash, for the places in
known notices where the same words stand. Votes for one notice with the same
offset (document place minus notice place) lie on one diagonal, as words do
that were copied together. Neighbouring diagonals are merged, so notices with
a few words added or left out are still one span, and a span counts only if
enough of the notice is covered.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracecost.llm.text import fold_ascii

GRAM = 3
#: ASCII characters that separate words; all others, also beyond ASCII, are parts of words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license by themselves; each place where one stands counts.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

#: Openings of longer notices, found also when some words differ.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "apache-2": "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
    "gpl-named": "licensed under the gnu general public license",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license",
    "cc-by": "licensed under a creative commons attribution",
    "reserved": "all rights reserved",
}

#: Share of a notice's word runs that a span must cover, and how far apart diagonals may lie to be merged.
COVERED, NEAR = 0.6, 3


def _templates(spark, phrases: Mapping[str, str], notices: Mapping[str, str]) -> DataFrame:
    """Every run of GRAM words in every notice: template, label, exact, place, size and the words."""
    rows = []
    for exact, texts in ((True, phrases), (False, notices)):
        for label, text in texts.items():
            words = text.split()
            if len(words) < GRAM:
                raise ValueError(f"{text!r} has fewer than {GRAM} words")
            rows += [(f"{label}:{exact}", label, exact, i, len(words) - GRAM + 1, *words[i : i + GRAM]) for i in range(len(words) - GRAM + 1)]
    table = spark.createDataFrame(rows, "template string, label string, exact boolean, place int, size int, w0 string, w1 string, w2 string")
    return table.withColumn("gram", F.xxhash64("w0", "w1", "w2"))


def _worded(docs: DataFrame) -> DataFrame:
    """doc_id, a key that is equal for equal rows only, and the words in lower case."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(fold_ascii(text), SEPARATORS), "")
    return docs.select("doc_id", F.xxhash64("doc_id", text).alias("row_key"), words.alias("words"))


def license_spans(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Spans of license notices: row_key, label, exact, first_word, last_word (start and last start of
    the span's word runs, counted from 0) and coverage (share of the notice's runs found).

    A phrase (exact) is found only where all its words stand together; each of
    its places is a span. The templates are a few hundred rows at most, which is
    why they are broadcast; votes are rare and small, and are grouped by
    document, so no group grows with the table.
    """
    words = F.col("words")
    grams = F.arrays_zip(words.alias("w0"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("w1"), F.slice(words, 3, F.greatest(F.size(words), F.lit(1))).alias("w2"))
    runs = _worded(docs).select("row_key", F.posexplode(grams).alias("at", "run")).select("row_key", "at", F.xxhash64("run.w0", "run.w1", "run.w2").alias("gram"), "run.*")
    templates = _templates(docs.sparkSession, phrases, notices)
    same_words = [runs[w] == templates[w] for w in ("w0", "w1", "w2")]
    votes = runs.join(F.broadcast(templates), [runs.gram == templates.gram, *same_words]).select("row_key", "template", "label", "exact", "size", "at", "place", (F.col("at") - F.col("place")).alias("diagonal"))
    lines = votes.groupBy("row_key", "template", "label", "exact", "size", "diagonal").agg(F.collect_set("place").alias("places"), F.min("at").alias("first_word"), F.max("at").alias("last_word"))
    order = Window.partitionBy("row_key", "template").orderBy("diagonal")
    apart = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > NEAR, F.lit(True))
    merged = lines.withColumn("span", F.sum(apart.cast("int")).over(order)).groupBy("row_key", "template", "label", "exact", "size", "span")
    spans = merged.agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("covered"), F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"))
    coverage = F.col("covered") / F.col("size")
    return spans.withColumn("coverage", coverage).filter(F.when(F.col("exact"), F.col("covered") == F.col("size")).otherwise(coverage >= COVERED)).select(
        "row_key", F.regexp_replace("label", "-named$", "").alias("label"), "exact", "first_word", "last_word", "coverage"
    )


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """License notices of every document, also of those without any.

    Returns doc_id, n_words, n_base (places of phrases), first_word and
    last_word (smallest and largest start of a phrase, NULL without one),
    base_labels, labels (those of longer notices too; both distinct, sorted and
    joined by commas, empty if none) and score (the best coverage of a notice, 0
    to 1). NULL text is empty text. Equal rows get equal results; a NULL id is
    handled like any other.
    """
    exact = lambda c: F.when(F.col("exact"), F.col(c))
    joined = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    found = license_spans(docs, phrases, notices).groupBy("row_key").agg(
        F.count(exact("label")).alias("n_base"),
        F.min(exact("first_word")).alias("first_word"),
        F.max(exact("first_word")).alias("last_word"),
        joined(exact("label")).alias("base_labels"),
        joined("label").alias("labels"),
        F.max("coverage").alias("score"),
    )
    counted = _worded(docs).select("doc_id", "row_key", F.size("words").cast("long").alias("n_words"))
    return counted.join(found, "row_key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"),
        F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
