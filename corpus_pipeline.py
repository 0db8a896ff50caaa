"""Prepares a text corpus for language-model training, from raw documents to packed sequences.

Each stage works on everything that the one before it kept. All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm import lines, packing, personal, queries, quality, simhash
from sparkmart.session import scratch_path
from sparkmart.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the line classifier, trained on the folder's labels, finds bad."""
    return docs.where(quality.quality_score("text", queries.quality_model(spark, sf_dir)) >= queries.GOOD_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that occur elsewhere too, and documents of which nothing else remains."""
    left = lines.drop_repeated_lines(docs).where("lines_removed = 0 or trim(text) <> ''")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group with nearly equal SimHash fingerprints."""
    return simhash.drop_near_copies(docs, words=3, distance=3)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data, and words that give it away, by their kinds."""
    return personal.sanitise(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenizes the documents and packs them into training sequences of 4096 tokens."""
    return packing.pack_documents(docs, queries.tokenizer("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("PII", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents; each one's result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
