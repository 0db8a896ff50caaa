"""Secrets against a plain search for the same patterns, and random strings among words.

All texts, passwords and keys here are made up for the tests."""

import base64
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from sparkmart.llm import secrets, spans

NAMED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SCHEMA = "doc_id bigint, text string, kind string"


def _base(text):
    """The same finds by Python's own regular expressions."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(NAMED, text, re.I | re.A) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(secrets.KINDS[rank], start, end) for start, rank, end in sorted(found)]


def test_named_secrets_match_a_plain_search(spark):
    pick = random.Random(2)
    parts = ["token", "Password", "api_key", "APIKEY", "=", ": ", '"', "'", " ", "\n", "😀é", "abc.def-12", "0123456789abcdef", "AKIA", "Z9Z9Z9Z9Z9Z9Z9", "secret", "==", "x"]
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 60))) for _ in range(600)] + [None, "", "token=password: abcdefghijkl", "AKIA" * 9, "f" * 5000]
    frame = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], SCHEMA)
    for row in frame.select("text", secrets.secret_spans("text").alias("found")).collect():
        assert [(x.kind, x.start, x.end) for x in row.found] == _base(row.text or ""), row.text
        assert all(x.value == row.text[x.start : x.end] for x in row.found)


def test_random_strings_stand_out_from_words(spark):
    pick = random.Random(4)
    words = ["river", "Stone", "international", "2024", "update", "House", "v2", "thing", "Information", "12", "the", "copy"]
    joined = lambda: pick.choice(["-", "_", "/", ""]).join(pick.choices(words, k=6))
    clean = [" ".join([joined(), *pick.choices(words, k=9), "9" * pick.randint(20, 40), "ab" * 20, "a1B2c3D4" * 5]) for _ in range(400)]
    keys = [base64.b64encode(pick.randbytes(30)).decode() for _ in range(60)] + [pick.randbytes(20).hex().upper() for _ in range(60)]
    texts = clean + [f"é😀 the key is {key}, and {joined()} is not" for key in keys] + [None, ""]
    frame = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], SCHEMA)
    found = {row.doc_id: [x.value for x in row.random] for row in secrets.find_secrets(frame).collect()}
    assert len(found) == len(texts) and not found[len(texts) - 2] and not found[len(texts) - 1]
    wrong = [value for i, values in found.items() for value in values if i < 400 or value not in keys]
    hit = sum(keys[i - 400] in found[i] for i in range(400, 400 + len(keys)))
    assert hit >= 0.9 * len(keys) and len(wrong) <= 0.02 * hit
    assert secrets.find_secrets(frame.where("doc_id < 0")).count() == 0
    assert not any(row.random for row in secrets.find_secrets(frame.where("doc_id < 300")).collect())


def test_texts_full_of_secrets_take_linear_time(spark):
    text = "é token=abcdefghijkl0 " * 100_000
    began = time.time()
    found = spark.createDataFrame([(1, text, "x")], SCHEMA).select(F.explode(secrets.secret_spans("text")).alias("x")).select("x.*")
    assert found.count() == 100_000 and found.agg(F.max("end")).first()[0] == len(text) - 1
    assert time.time() - began < 60


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 1000])
def test_running_totals(spark, size):
    numbers = [i % 7 for i in range(size)]
    frame = spark.createDataFrame([(numbers,)], "x array<int>").select(F.expr(spans.running_totals("x")).alias("sums"))
    assert frame.first().sums == [sum(numbers[: i + 1]) for i in range(size)]
