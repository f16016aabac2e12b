"""The corpus operators applied to a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.llm import (
    bpe,
    decontaminate,
    language,
    near_duplicates,
    neighbours,
    personal_data,
    pieces,
    shards,
    token_counts,
    toxicity,
    url_rules,
)
from streakwise.sources.tables import read_table

WORD_VOCABULARY, BYTE_VOCABULARY = "word_bpe_49k.json", "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = [f"shard-{i:03d}" for i in range(256)]
URL_RULES = [
    ("com/", url_rules.ALLOW),
    ("example.com/en/", url_rules.BLOCK),
    ("www.example.com/en/", url_rules.ALLOW),
    ("net/es/", url_rules.BLOCK),
    ("net/fr/", url_rules.BLOCK),
]


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a fixed quarter, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.round_trip_digests(docs, vocabulary_path(WORD_VOCABULARY)).drop("text")


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.SparseModel:
    """The toxicity model learned from the labelled documents that aren't held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    return toxicity.fit(read_table(spark, tables_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and prediction for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", held_out().alias("held_out"), "text")
    return toxicity.toxicity_scores(docs, toxicity_model(spark, tables_dir)).drop("text")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    found = near_duplicates.duplicate_groups(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "group_id", "kept")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return personal_data.personal_data(docs, personal_data.fit(docs)).drop("text")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on all page URLs; a page has the labels of the document with its id."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    labels = read_table(spark, tables_dir, "labels").withColumnRenamed("doc_id", "page_id")
    unwanted = F.coalesce((F.col("toxic") == 1) | (F.col("quality") == 0), F.lit(False))
    rules = url_rules.mine_rules(pages.join(labels, "page_id"), "url", unwanted)
    judged = url_rules.judge_urls(pages, url_rules.rule_index(rules), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "confidence")


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", held_out().alias("held_out"), "text", "lang")
    model = language.learn(docs.where("NOT held_out"))
    return language.predict_language(docs.drop("lang"), model).drop("text")


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "lang", "n_chars")
    return shards.assign_shards(docs, SHARDS)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that each document holds."""
    indexes = decontaminate.item_indexes(read_table(spark, tables_dir, "benchmark"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return decontaminate.contamination(docs, indexes).drop("text")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.token_counts(docs, vocabulary_path(BYTE_VOCABULARY)).drop("text")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's SentencePiece ids and decoded text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pieces.round_trip_digests(docs, vocabulary_path(PIECE_MODEL)).drop("text")
