"""Prepare a document corpus for training: filter, deduplicate, decontaminate, redact and encode.

``run(spark, tables_dir)`` applies the stages to the ``documents`` table.  Each
stage is written to the shared folder and read back before the next one, so a
lost executor costs a stage at most, not the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.llm import bpe, decontaminate, near_duplicates, personal_data, queries, toxicity
from streakwise.session import fresh_folder
from streakwise.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    model = queries.toxicity_model(spark, tables_dir)
    return docs.where(toxicity.score(spark, model, F.col("text")) < toxicity.THRESHOLD)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.without_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    indexes = decontaminate.item_indexes(read_table(spark, tables_dir, "benchmark"))
    return docs.where(F.size(decontaminate.leaked(spark, indexes, F.col("text"))) == 0)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced and ``n_chars`` counted anew."""
    clean = personal_data.redacted(docs, personal_data.fit(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their token ids."""
    return bpe.encode_texts(docs, queries.vocabulary_path(queries.WORD_VOCABULARY)).drop("text")


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_items),
    ("personal_data", without_personal_data),
    ("bpe_encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training-ready corpus: every document kept, with its token ids."""
    docs = read_table(spark, tables_dir, "documents")
    folder = fresh_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
