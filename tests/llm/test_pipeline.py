"""The corpus pipeline from documents to token ids, on made-up texts with planted cases."""

from __future__ import annotations

import random

import corpus_pipeline
from streakwise.llm import bpe, queries
from tests.llm.test_matching import prose

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder: str, docs: list, labels: list, items: list) -> str:
    for name, rows, schema in (
        ("documents", docs, DOCS),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", items, "item_id long, text string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_planted_documents_go_and_clean_ones_stay(spark, tmp_path):
    rng = random.Random(11)
    texts = {i: prose(rng, 80) for i in range(400)}
    toxic = set(range(300, 400))
    for i in toxic:  # an invented insult stands for toxic language
        for at in range(0, 80, 8):
            texts[i][at] = "snorgwit"
    texts[500] = list(texts[7])  # an exact copy
    texts[501] = [*texts[8][:-1], "changed"]  # a near copy
    item = " ".join(prose(rng, 40))
    texts[502] = [*prose(rng, 50), item, *prose(rng, 50)]
    texts[503] = [*prose(rng, 40), "made.up@example.org", *prose(rng, 40)]
    rows = [(i, " ".join(t), "en", "web", 1) for i, t in texts.items()] + [(600, None, None, None, None), (601, "", "en", "web", 0)]
    labels = [(i, 1, int(i in toxic)) for i in range(400)]
    tables = write_tables(spark, str(tmp_path), rows, labels, [(1, item), (2, None)])

    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).collect()}
    assert kept.keys() == {*range(300), 503, 600, 601}
    vocabulary = bpe.load(queries.vocabulary_path(queries.WORD_VOCABULARY))
    assert kept[12].token_ids == vocabulary.encode([" ".join(texts[12])])[0].tolist()
    assert "made" not in vocabulary.decode(kept[503].token_ids)
    assert kept[600].token_ids == kept[601].token_ids == []


def test_empty_tables(spark, tmp_path):
    out = corpus_pipeline.run(spark, write_tables(spark, str(tmp_path), [], [], []))
    assert out.isEmpty() and "token_ids" in out.columns
