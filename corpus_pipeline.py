"""From raw documents to training sequences: filter, remove near-duplicates, mask personal data, pack.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet and
read again as the next stage's ``docs``. All but the last keep the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import packing, personal_data, quality, simhash, toxicity
from tillhouse.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str, threshold: float = 0.7) -> DataFrame:
    """Keeps the documents whose toxicity score, learned from the folder's labels, is below the threshold."""
    score = toxicity.toxicity_score(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(score(F.col("text")) < threshold)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str, threshold: float = 0.5) -> DataFrame:
    """Keeps the documents whose quality score, learned from heuristic votes, reaches the threshold."""
    return docs.where(quality.quality_score(docs)(F.col("text")) >= threshold)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: the one with the smallest doc_id, if any has one."""
    return simhash.first_of_each_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces each email, IP address, card and phone number by its kind, and corrects n_chars."""
    found = personal_data.with_personal_data(docs.select("text", F.struct(*docs.columns).alias("row")))
    text = personal_data.masked(F.col("text"), F.col("spans"))
    changed = {"text": text, "n_chars": F.char_length(text).cast("bigint")}
    return found.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs all tokens of the remaining documents into sequences of at most 1024."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each stage's rows are kept in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
