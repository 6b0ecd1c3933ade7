"""The corpus operators applied to whole tables in a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm.alignment import align_tokens
from halyard.llm.archives import archived_pages
from halyard.llm.code_search import nearest_codes, sign_code
from halyard.llm.contamination import find_benchmark_items
from halyard.llm.language import predict_language, train_language_model
from halyard.llm.near_duplicates import near_duplicate_groups
from halyard.llm.personal_data import find_personal_data
from halyard.llm.pieces import encode_pieces
from halyard.llm.quality import score_quality, train_quality_model
from halyard.llm.recompression import remove_repeated_passages
from halyard.llm.spelling import group_spellings, word_counts
from halyard.llm.suffix_dedup import remove_earlier_strings
from halyard.llm.training_order import write_training_order
from halyard.runtime import run_folder, table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out() -> Column:
    """Documents that no model learns from: a quarter, by a hash of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def nearest_embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest sign codes of every fiftieth embedding, among all embeddings."""
    codes = _table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), sign_code("embedding").alias("code"))
    return nearest_codes(codes, codes.where("id % 50 = 0")).withColumnRenamed("id", "vec_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document and whether it was held out of training."""
    docs = _table(spark, data_dir, "documents")
    found = predict_language(docs, train_language_model(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def earlier_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the 50-byte strings that an earlier one holds, as counts and a digest."""
    return remove_earlier_strings(_table(spark, data_dir, "documents")).drop("kept")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without its repeated 35-word passages, as counts and a digest."""
    return remove_repeated_passages(_table(spark, data_dir, "documents")).drop("kept")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    return find_personal_data(_table(spark, data_dir, "documents")).drop("masked")


def pages_through_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """What web archives of all pages hold when they are read back."""
    return archived_pages(_table(spark, data_dir, "pages"), run_folder(spark, "archives"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies and whether it is the one to keep."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"))


def benchmark_items_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the number of edited words."""
    return find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def documents_in_training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index of the shards that hold all documents as shuffled token sequences."""
    return write_training_order(_table(spark, data_dir, "documents"), run_folder(spark, "training-order"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether decoding gives the text back."""
    return encode_pieces(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of each document, whether it was held out of training, and the verdict at 0.7."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    found = score_quality(docs, train_quality_model(docs, labels.where(~held_out()), ["n_chars"]))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent words of all documents, a letter lost in about one of 97, led back to the likely spelling."""
    return group_spellings(word_counts(_table(spark, data_dir, "documents"), slip_in=97))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers overlap in each document."""
    return align_tokens(_table(spark, data_dir, "documents"))
