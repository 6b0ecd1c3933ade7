"""Prepare a corpus of documents for training, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all that the stage
before it kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm.contamination import find_benchmark_items
from halyard.llm.language import language_of, train_language_model
from halyard.llm.near_duplicates import near_duplicate_groups
from halyard.llm.personal_data import personal_data_of
from halyard.llm.pieces import encode_pieces
from halyard.llm.queries import held_out
from halyard.llm.words import stored, unused_name
from halyard.runtime import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in any language; a missing language is filled in."""
    found = unused_name(docs, "found")
    tagged = docs.withColumn(found, language_of(F.col("text"), train_language_model(docs.where(~held_out()))))
    known = tagged.where(F.col(found).lang_pred != "und")
    return known.withColumn("lang", F.coalesce("lang", F.col(found).lang_pred)).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, which share 80 % of their shingles or more."""
    return docs.join(near_duplicate_groups(docs, percent=80).where("kept"), "doc_id", "left_semi")


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    return docs.join(find_benchmark_items(docs, items), "doc_id", "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    found = unused_name(docs, "found")
    changed = docs.withColumn(found, personal_data_of(F.col("text"))).withColumn("text", F.col(found).masked)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn each text into SentencePiece ids."""
    return encode_pieces(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_documents),
    ("personal data", mask_personal_data),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one keeps."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
