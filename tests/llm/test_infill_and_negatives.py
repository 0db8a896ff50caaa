"""Fill-in-the-middle texts against an exact round trip, and hard negatives against a search through all pairs.

All texts and vectors are made up for the tests."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmart.llm import infill, negatives

TEXTS = [None, "", "\n", "one", "a\nb\n\nc", "é😀\r\n\x0b  x\n" * 40, "with <S> mark\nb", "< S>\n<", "<P\n><\nM\n>", "word " * 30_000, "x\n" * 50_000]


def test_filled_texts_follow_their_draws(spark):
    rows = [(i, text, "n") for i, text in enumerate(TEXTS * 3)] + [(None, "a\nb", "n"), (None, "a\nb", "n")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, n string")
    made = infill.fill_in_middle(frame).withColumn("again", infill.original_text())
    got = made.collect()
    assert len(got) == len(rows) and len({row.output for row in got if row.doc_id is None}) == 1
    for row in got:
        if row.doc_id is None:
            continue
        text = TEXTS[row.doc_id % len(TEXTS)] or ""
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{row.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
        a, b = sorted(len("".join(units[: x % (len(units) + 1)])) for x in h[:2])
        assert (row.n, row.again) == (len(units), text)
        if not text or re.search("<[PSM]>", text):
            assert (row.form, row.output, row.prefix_chars, row.middle_chars) == ("plain", text, None, None)
        else:
            parts = (f"<S>{text[b:]}<P>{text[:a]}" if h[3] % 100 < 50 else f"<P>{text[:a]}<S>{text[b:]}") + f"<M>{text[a:b]}"
            assert (row.output, row.prefix_chars, row.middle_chars) == (parts, a, b - a)
    assert {row.form for row in got} == {"plain", "psm", "spm"}


def test_share_of_texts_left_plain(spark):
    frame = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    forms = infill.fill_in_middle(frame, percent=40, suffix_first=0).groupBy("form").count().collect()
    assert {row[0] for row in forms} == {"plain", "psm"} and 330 < dict(forms)["psm"] < 470
    assert infill.fill_in_middle(frame.where("doc_id < 0")).count() == 0


@pytest.mark.parametrize("size", [1, 300, 2**27, 2**33, 10**30])
def test_inner_products_are_exact(size):
    pick = np.random.default_rng(1)
    a, b = (np.floor(pick.uniform(-size, size, (n, 7))) for n in (5, 21))
    true = [[max(-(2**62), min(2**62, sum(int(x) * int(y) for x, y in zip(u, v)))) for v in b] for u in a]
    assert negatives.inner_products(a, b).tolist() == true


def _searched(rows, every):
    """The same search, row by row."""
    rows = {key: (label, [int(np.floor(256 * float(np.float32(v)))) for v in x]) for key, label, x in rows}
    found = []
    for anchor in (key for key in rows if key % every == 0):
        label, x = rows[anchor]
        score = {key: sum(a * b for a, b in zip(x, y)) for key, (_, y) in rows.items() if key != anchor}
        order = sorted(score, key=lambda key: (-score[key], key))
        for positive in [key for key in order if rows[key][0] == label][:5]:
            near = [key for key in order if rows[key][0] != label and 50 * score[positive] <= 100 * score[key] <= 95 * score[positive]]
            found += [(anchor, positive, i + 1, key, score[positive], score[key]) for i, key in enumerate(near[:3])]
    return sorted(found)


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    pick = np.random.default_rng(3)
    centre = pick.normal(size=(6, 8))
    rows = [(i, int(pick.integers(0, 4)), [float(v) for v in np.round(centre[i % 6] + pick.normal(size=8) * 0.4, 1)]) for i in range(400)]
    odd = [(1000, None, [1.0] * 8), (1010, 1, None), (1020, 1, [None] * 8), (1030, 1, [float("nan")] * 8), (1040, 1, [float("inf")] * 8), (None, 1, [1.0] * 8)]
    frame = spark.createDataFrame([(*row, "x") for row in rows + odd + rows[:3]], "vec_id bigint, label int, embedding array<float>, score string")
    monkeypatch.setattr(negatives, "CANDIDATES", 90)
    monkeypatch.setattr(negatives, "ANCHORS", 15)
    found = negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(row) for row in found.collect()) == _searched(rows, 10) != []
    few = frame.where("vec_id < 3")
    assert negatives.hard_negatives(few, F.col("vec_id") == 0).count() == len(_searched(rows[:3], 3))
    assert negatives.hard_negatives(frame.where("vec_id < 0"), F.lit(True)).count() == 0
