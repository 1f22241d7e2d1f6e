"""Ready-to-run jobs of (spark, tables_dir) over whole tables of documents, pages and vectors."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import (
    bpe_automaton,
    jaccard,
    language,
    line_templates,
    minhash,
    mixture,
    quality,
    token_counts,
    token_files,
    voronoi,
    warc,
)
from logsift.llm.tables import read_table
from logsift.session import fresh_dir

VOCABULARY = "byte_bpe_50k.json"
MANY_LANGUAGES = "byte_bpe_multi_50k.tiktoken"


def tokenizer_path(name: str = VOCABULARY) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge_documents(read_table(spark, tables_dir, "documents"))


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them.

    `held_out` marks the fifth, by a checksum of doc_id, that the model never saw.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.fit_languages(docs.where(~held_out), tokenizer_path(MANY_LANGUAGES))
    return language.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mixture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    return mixture.mix_sources(read_table(spark, tables_dir, "documents"))


def bpe_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    return bpe_automaton.round_trip_digests(read_table(spark, tables_dir, "documents"), tokenizer_path())


def tokens_per_line_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens that each line of every document adds to the document's sequence."""
    return token_counts.tokens_per_line(read_table(spark, tables_dir, "documents"), tokenizer_path())


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files in a new folder and list their spans as read back."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_path(), path)
    return token_files.document_spans(spark, path)


def web_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in a new folder and list their captures as read back, in order of URL."""
    path = fresh_dir(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path, F.timestamp_seconds(F.lit(0)))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "key", "captured_at"]
    return warc.merge_captures(warc.read_captures(spark, path)).select(*columns)


def recurring_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(read_table(spark, tables_dir, "documents"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word sequences."""
    return jaccard.near_duplicate_classes(read_table(spark, tables_dir, "documents"), length=4, percent=85)


def sketched_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word sequences, and which one of each to keep."""
    found = minhash.minhash_classes(read_table(spark, tables_dir, "documents"), length=4, percent=80)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector.

    Components are scaled by 256 and rounded down first. Vectors that are null or
    hold a null, NaN or infinite component are left out.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    vectors = read_table(spark, tables_dir, "embeddings").where(finite).select("vec_id", scaled.alias("v"))
    return voronoi.top_by_inner_product(vectors, vectors.where("vec_id % 50 = 0"), k=5)
