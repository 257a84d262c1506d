"""Text-preparation jobs over the tables of one folder; each takes (spark, folder)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (bpe, fill_in_middle, imatch, line_dedup, main_text, packing, quality, simhash, token_counts, toxicity,
                           vector_codes, vector_search)
from tillhouse.llm import personal_data as personal_data_spans
from tillhouse.session import stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors of the highest inner product for every hundredth vector."""
    return vector_search.top_inner_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how well they survive an edit of a quarter of the text."""
    return imatch.compare_with_edits(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens packed into sequences of at most 1024."""
    return packing.pack_documents(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json")).drop("ids")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents and the bytes they decode to, as digests."""
    return bpe.encode_documents(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.tiktoken"), digests=True)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of all documents, and which have more than 512."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, learned from those that are not held out."""
    return toxicity.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned from heuristic votes alone."""
    return quality.score_documents(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, IP addresses, card and phone numbers in all documents."""
    return personal_data_spans.find_personal_data(_table(spark, folder, "documents"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all web pages."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all vectors with their errors, the error of each label, and the digest of the codebooks."""
    codes, books = vector_codes.compress_vectors(_table(spark, folder, "embeddings"))
    codes = stored(codes)
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, codes.label.eqNullSafe(labels.of)).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that later documents hold too, as digests."""
    kept = line_dedup.drop_shared_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents and the texts restored from them, as digests."""
    examples = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
