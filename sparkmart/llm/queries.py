"""The corpus operators applied to the tables of a dataset folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm import infill, lines, packing, passages, personal, pieces, quality, secrets, simhash, token_counts, vectors
from sparkmart.sources.tables import read_table


GOOD_SCORE = 0.7


def tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    return simhash.simhash_groups(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a context window."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), end_id=2)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, and digests of its ids and of the text they decode to."""
    model = tokenizer("piece_bpe_32k.model")
    decoded = pieces.decode_pieces(pieces.encode_pieces(read_table(spark, folder, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document, and of the words that give it away."""
    places = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    count = lambda kind: F.size(F.filter("base", lambda x: x.kind == kind)).cast("bigint").alias(f"n_{kind}")
    found = personal.find_personal(read_table(spark, folder, "documents"))
    return found.select("doc_id", *map(count, personal.KINDS), F.sha2(places("base"), 256).alias("base_sha256"), places(F.concat("base", "terms")).alias("spans"))


def held_out() -> Column:
    """Whether a document's label is kept for measuring the classifier: a quarter of all."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def quality_model(spark: SparkSession, folder: str) -> quality.LineModel:
    """A quality model from the labels that aren't held out."""
    return quality.fit_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(~held_out()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, and whether it is good enough to keep."""
    score = quality.quality_score("text", quality_model(spark, folder))
    return (read_table(spark, folder, "documents").select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without lines that other documents, or earlier lines, already have."""
    return lines.drop_repeated_lines(read_table(spark, folder, "documents")).select("doc_id", "text", "lines_removed")


def documents_without_known_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that earlier documents have."""
    left = passages.drop_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """How many other vectors each embedding is linked with, and the group it belongs to."""
    return vectors.near_vectors(read_table(spark, folder, "embeddings"))


def documents_to_fill_in(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for filling in its middle, with digests of the result and of the text restored from it."""
    made = infill.fill_in_middle(read_table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(infill.original_text(), 256).alias("restored_sha256"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of passwords, keys and other secrets in each document, and of strings that look random."""
    places = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    count = lambda kind: F.size(F.filter("base", lambda x: x.kind == kind)).cast("bigint").alias(f"n_{kind}")
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    every = F.array_sort(F.concat("base", "random"), lambda a, b: a.start - b.start)
    return found.select("doc_id", *map(count, secrets.KINDS), F.sha2(places("base"), 256).alias("base_sha256"), places(every).alias("spans"))
