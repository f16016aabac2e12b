"""Toxicity, language and personal data: held-out accuracy, odd rows and brute-force spans."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from streakwise.llm import language, personal_data, queries, toxicity
from tests.conftest import data_root

ODD = [(1, None), (2, ""), (3, "123 !!"), (4, "\x00\n"), (4, "\x00\n")]


def test_toxicity_on_held_out_documents(spark):
    tables = os.path.join(data_root(), "sf0.1")
    scores = queries.toxicity_scores(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    share = scores.join(labels, "doc_id").where("held_out").groupBy("toxic").agg(F.avg("predicted").alias("p"))
    found = {r.toxic: r.p for r in share.collect()}
    assert found[1] > 0.9
    assert found[0] < 0.02


def test_toxicity_without_labels_and_odd_rows(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    out = toxicity.toxicity_scores(docs.withColumn("score", F.lit("old")), toxicity.fit(docs, labels)).collect()
    assert {(round(r.score, 2), r.predicted) for r in out} == {(0.09, 0)}


def test_features_stay_within_their_text():
    one, two = toxicity.text_features(["a b c", "d e"])
    assert np.array_equal(np.sort(one), np.sort(toxicity.text_features(["a b c"])[0]))
    assert np.array_equal(np.sort(two), np.sort(toxicity.text_features(["d e"])[0]))


def test_language_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = queries.language_predictions(spark, sf001).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_language_spans_scripts_and_odd_rows(spark):
    rows = [("the house and the garden with the trees", "en"), ("дом и сад и деревья", "ru"), (None, "en"), ("x", None)]
    model = language.learn(spark.createDataFrame(rows * 3, "text string, lang string"))
    assert model.languages == ["en", "ru"]
    spans = language.language_spans("the garden and the trees дом и сад и деревья", model)
    assert spans == [(0, 5, "en"), (5, 10, "ru")]
    out = language.predict_language(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()
    assert {(r.lang_pred, r.score) for r in out} == {("und", 0.0)}


def test_viterbi_equals_trying_every_labelling():
    rng = np.random.default_rng(5)
    for _ in range(40):
        scores = rng.normal(0, 3, (6, 2))
        labels = language.label_words(scores, np.array([0, 6]), 2.0)
        ways = [[n >> i & 1 for i in range(6)] for n in range(64)]
        value = lambda w, s=scores: s[np.arange(6), w].sum() - 2.0 * np.count_nonzero(np.diff(w))
        assert np.isclose(value(labels), max(map(value, ways)))


def test_base_spans_equal_plain_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    }
    rng = random.Random(4)
    for _ in range(20_000):
        text = "".join(rng.choices("ab.@-_ é12.", k=rng.randint(0, 16)))
        for kind, pattern in patterns.items():
            plain = [m.span() for m in re.finditer(pattern, text)]
            if kind == "ip":
                plain = [(a, b) for a, b in plain if max(map(int, text[a:b].split("."))) <= 255]
            assert plain == [(a, b) for k, a, b in personal_data.base_spans(text) if k == kind], text


def test_frequent_patterns_keep_their_share_of_the_training_rows(spark, monkeypatch):
    seen = []

    def count(patterns):
        numbers = (patterns.x[:, 0] == list(personal_data.GENERATORS).index("number")) & (patterns.x[:, 1] == 5)
        return np.array([patterns.n.sum(), patterns.n[numbers].sum()])

    monkeypatch.setattr(personal_data, "boost", lambda total: seen.append(total(count)))
    # the numbers and keys are made up for this test
    rows = [(i, f"at 12.50 or 12.50 or 12.50 with {'k3yPart' * 2}{i:06d}") for i in range(1000)]
    personal_data.fit(spark.createDataFrame(rows, "doc_id long, text string"))
    assert seen[0].tolist() == [5000, 3000]  # every candidate, and three of five are such numbers


def test_trees_learn_from_rare_candidates_however_the_corpus_is_split(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "TREES", 4)
    # the addresses are made up for this test; one document in a hundred has one
    rows = [(i, f"write to user{i}@mail.example.com" if i % 100 == 0 else f"costs {i} or 12.50") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one = personal_data.fit(docs.repartition(1))
    monkeypatch.setattr(personal_data, "FEW_PATTERNS", 0)
    many = personal_data.fit(docs.repartition(7))
    assert (one.splits == many.splits).all() and (one.leaves == many.leaves).all() and one.thresholds == many.thresholds
    assert one.thresholds[0] < 1


def test_long_secrets_are_redacted_whole():
    # the key is made up for this test; it holds a valid card number by chance
    secret = "9f3ab07c" * 120 + "a4111111111111111b" + "9f3ab07c" * 130
    text = f"token = {secret} end"
    always = personal_data.BoostedTrees(np.zeros((0, 7, 2), np.int64), np.zeros((0, 8)), 0.0, (2.0, 2.0, 0.5))
    [(base, every)] = personal_data.all_spans([text], always)
    assert [k for k, _, _ in base] == ["card"]
    assert personal_data.redact(text, every) == "token = [SECRET] end"


def test_personal_data_formats_and_redaction(spark):
    # made-up contact details, a well-known test card number
    text = "é mail a.b@mail.example.com, +1 (212) 555-0199, 4111 1111 1111 1111, 10.0.0.1, 999.1.1.1 end"
    kinds = [k for k, _, _ in personal_data.base_spans(text)]
    assert kinds == ["email", "phone", "card", "ip"]
    docs = spark.createDataFrame([(9, text), *ODD], "doc_id long, text string")
    model = personal_data.fit(docs)
    out = {r.doc_id: r for r in personal_data.personal_data(docs, model).collect()}
    assert (out[9].n_email, out[9].n_ip, out[9].n_card, out[9].n_phone) == (1, 1, 1, 1)
    assert out[9].spans.startswith("email:7:27")
    clean = {r.doc_id: r.text for r in personal_data.redacted(docs, model).collect()}
    assert "[EMAIL]" in clean[9] and "4111" not in clean[9]
    assert clean[2] == "" and clean[3] == "123 !!" and clean[9].startswith("é mail")


def test_boosted_trees_learn_an_interaction():
    x = np.random.default_rng(1).integers(0, 30, (4000, 3))
    x[:, 0] %= 3
    y = ((x[:, 1] > 12) & (x[:, 2] < 20)).astype(float)
    model = personal_data.fit_trees(x, y)
    assert ((model.probabilities(x) > 0.5) == y).mean() > 0.98


def test_very_long_number_is_read_once():
    assert personal_data.base_spans("1" * 300_000 + ".") == []


@pytest.mark.parametrize("texts", [[], [None, "", "only plain words here"]])
def test_texts_without_candidates_get_no_spans(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = personal_data.fit(docs)
    assert [r.spans for r in personal_data.personal_data(docs, model).collect()] == [""] * len(texts)
    assert [r.text for r in personal_data.redacted(docs, model).collect()] == texts


def test_many_spans_in_one_text_take_linear_time():
    always = personal_data.BoostedTrees(np.zeros((0, 7, 2), np.int64), np.zeros((0, 8)), 5.0, (0.5, 0.5, 0.5))
    text = "made.up@localhost " * 40_000  # no dot after the @, so only the model can add them
    began = time.monotonic()
    [(base, every)] = personal_data.all_spans([text], always)
    assert (len(base), len(every)) == (0, 40_000)
    assert time.monotonic() - began < 30
