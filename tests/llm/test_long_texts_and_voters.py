"""Very long strings and clashing columns through the operators and the pipeline's stages, and which words become
toxicity voters. Keys, insults and texts are made up for the tests."""

import os
import random

import corpus_pipeline
import numpy as np
import pytest

from tracecost.llm import secrets
from tracecost.llm.bpe import codec, read_ranks
from tracecost.llm.packing import pack_documents
from tracecost.llm.toxicity import telling_terms

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, lang_pred string"


@pytest.fixture(scope="module")
def docs(spark):
    """An embedded file of 100,000 characters, a million spaces, and columns named like results."""
    draw = random.Random(1)
    texts = ["See " + "".join(draw.choices(ALPHABET, k=100_000)) + " above.", "Before" + " " * 1_000_000 + "after it.", "A short text about the weather in spring."]
    return spark.createDataFrame([(i, t, "en", "web", len(t), 0.5, "?") for i, t in enumerate(texts)], SCHEMA).cache()


def test_secrets_in_a_very_long_string(docs):
    found = {r.doc_id: [tuple(s)[:2] for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    assert found == {0: [(4, 100_004)], 1: [], 2: []}


def test_packing_keeps_every_id_of_a_very_long_gap(docs):
    encoder, ids = codec(read_ranks(RANKS)), {}
    for r in sorted(pack_documents(docs, RANKS).collect(), key=lambda r: r.start):
        ids[r.doc_id] = ids.get(r.doc_id, b"") + r.ids
    assert ids == {r.doc_id: encoder.encode([r.text])[0] + np.uint32(0).tobytes() for r in docs.collect()}


def test_stages_take_columns_named_like_their_results(spark, docs):
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns, name
    rows = {r.doc_id: r for r in kept.collect()}
    assert rows.keys() == {0, 1, 2} and {r.score for r in rows.values()} == {0.5} and rows[0].text == "See [SECRET] above."


def test_rare_insults_get_a_voter_and_copies_do_not(spark):
    draw = random.Random(6)
    words = ["".join(draw.choices("aeiknorstu", k=7)) for _ in range(3000)]
    text = lambda *more: " ".join(draw.choices(words, k=40) + list(more))
    toxic = [text("blargish") for _ in range(980)] + [text("quonkhead") for _ in range(18)]  # 1.8 % of the toxic ones
    copied = text("unluckyword", "harmlessname")
    toxic += [copied + f" {i}" for i in range(40)]
    rows = [(i, t, 1) for i, t in enumerate(toxic)] + [(10_000 + i, text(), 0) for i in range(3000)]
    found = telling_terms(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert found == ["blar", "quon"]
