"""Token counts of whole texts without tokenizing a word twice and without shuffling words."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.merges import CACHED_LENGTH, CACHED_WORDS
from sparkmart.llm.pieces import split_words

_CACHES: dict[str, "_Lengths"] = {}


class _Lengths(dict):
    """Token counts by word: the frequent words from the start, others once they are met."""

    def __init__(self, model: str, frequent: dict[str, int]):
        from sentencepiece import SentencePieceProcessor

        super().__init__(frequent)
        self._frequent = frequent
        self._encode = SentencePieceProcessor(model_file=model).encode

    def __missing__(self, word: str) -> int:
        count = len(self._encode(word)) or 1  # an empty word is a space mark of its own
        if len(word) <= CACHED_LENGTH:
            if len(self) > CACHED_WORDS:
                self.clear()
                self.update(self._frequent)
            self[word] = count
        return count


def frequent_words(documents: DataFrame, text: str = "text", rows: int = 5_000, words: int = 65_536) -> list[str]:
    """The most frequent words of about ``rows`` texts drawn from all over the table."""
    total = documents.count()
    if not total:
        return []
    drawn = documents.select(text).sample(min(1.0, rows / total), seed=1)
    word = F.explode(F.split(text, " ")).alias("word")
    counted = drawn.select(word).where(F.length("word").between(1, CACHED_LENGTH)).groupBy("word").count()
    return [row.word for row in counted.where("count > 1").orderBy(F.desc("count"), "word").limit(words).collect()]


def count_tokens(documents: DataFrame, model: str, key: str = "doc_id", text: str = "text", limit: int = 4096) -> DataFrame:
    """``key``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every row's whole text.

    Counts are those of the SentencePiece BPE model at ``model``, a path that every executor
    can open. Frequent words' counts are broadcast (65,536 at most, picked from a sample; they
    change the speed, never a count); each worker encodes and remembers the others. Null texts count as empty.
    """
    from sentencepiece import SentencePieceProcessor

    words = frequent_words(documents, text)
    lengths = [len(ids) for ids in SentencePieceProcessor(model_file=model).encode(words)] if words else []
    frequent = documents.sparkSession.sparkContext.broadcast(dict(zip(words, lengths)))

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if model not in _CACHES:
            _CACHES[model] = _Lengths(model, frequent.value)
        length = _CACHES[model].__getitem__
        for texts in batches:
            yield pd.Series([sum(map(length, split_words(text))) for text in texts], dtype="int64")

    whole = F.coalesce(text, F.lit(""))
    return (documents.select(key, F.octet_length(whole).cast("bigint").alias("n_bytes"), count(whole).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
