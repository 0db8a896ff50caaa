"""The corpus operators against brute force, the tokenizer libraries and planted cases.

All texts and personal data here are made up for the tests."""

import hashlib
import itertools
import math
import os
import random
import re
import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmart.llm import components, lines, packing, passages, personal, pieces, quality, simhash, sketches, token_counts, vectors
from sparkmart.session import scratch_path

SCHEMA = "doc_id bigint, text string, lang string, fingerprint string"
ODD = [None, "", " ", "a", "  two  words ", "é😀 ▁ <s> \t\r\n", "ab" * 4000, "word " * 3000, "same text here for all\n" * 3]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _texts(count, seed=5):
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(400)]
    return ["\n".join(" ".join(pick.choices(words, k=pick.randint(6, 25))) + "." for _ in range(pick.randint(1, 5))) for _ in range(count)]


@pytest.fixture(scope="module")
def corpus(spark):
    texts = _texts(30)
    texts += [texts[0], texts[1] + " extra", "start " + texts[2][:200] + " end", *ODD]
    frame = spark.createDataFrame([(i * 3, text, "xx", None) for i, text in enumerate(texts)], SCHEMA).repartition(3).checkpoint()
    return frame, {i * 3: text or "" for i, text in enumerate(texts)}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = dict(components.connected(spark.createDataFrame(links, "a long, b long")).collect())
    assert all(found[i] == (0 if i < 100 else 100) for i in found) and len(found) == 51


def test_simhash_groups_match_all_pairs(corpus, empty):
    frame, texts = corpus
    rows = {row.doc_id: row for row in simhash.simhash_groups(frame).collect()}
    marks = {key: int(row.fingerprint, 16) for key, row in rows.items()}
    assert len(rows) == len(texts) and marks[3 * 33] == 0
    group = {key: key for key in rows}
    for _ in rows:
        group = {a: min(group[b] for b in rows if (marks[a] ^ marks[b]).bit_count() <= 3) for a in rows}
    assert {key: row.component_id for key, row in rows.items()} == group
    assert simhash.drop_near_copies(frame).count() == len(set(group.values()))
    assert simhash.simhash_groups(empty).count() == 0


def test_counts_and_pieces_are_the_library_s(corpus):
    from sentencepiece import SentencePieceProcessor

    frame, texts = corpus
    library = SentencePieceProcessor(model_file=_path("piece_bpe_32k.model"))
    for row in token_counts.count_tokens(frame, _path("piece_bpe_32k.model"), limit=100).collect():
        tokens = len(library.encode(texts[row.doc_id]))
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (tokens, len(texts[row.doc_id].encode()), tokens > 100)
    encoded = pieces.encode_pieces(frame, _path("piece_bpe_32k.model"))
    for row in pieces.decode_pieces(encoded, _path("piece_bpe_32k.model")).collect():
        assert row.ids == library.encode(texts[row.doc_id]) and row.text == library.decode(row.ids)


def test_packed_pieces_hold_every_token_once(corpus):
    from tokenizers import Tokenizer

    frame, texts = corpus
    library = Tokenizer.from_file(_path("word_bpe_49k.json"))
    rows = packing.pack_documents(frame, _path("word_bpe_49k.json"), end_id=2, length=256).collect()
    for key, text in texts.items():
        own = sorted((row.start, np.frombuffer(row.ids, "<i4").tolist()) for row in rows if row.doc_id == key)
        assert sum((ids for _, ids in own), []) == [*library.encode(text, add_special_tokens=False).ids, 2]
    sequences = {}
    for row in sorted(rows, key=lambda row: row.offset):
        assert sequences.get(row.sequence_id, 0) == row.offset
        sequences[row.sequence_id] = row.offset + row.length
    padding = sum(256 - n for n in sequences.values() if n & n - 1)
    assert max(sequences.values()) <= 256 and padding < 0.06 * sum(sequences.values())


def test_cuts_are_the_cheapest():
    pick = random.Random(3)
    for _ in range(30):
        ends = np.cumsum([pick.randint(1, 9) for _ in range(9)])
        costs = np.array([pick.choice([0.0, 2.0, 5.0]) for _ in ends])
        price = lambda cuts: sum(12 - (b - a) for a, b in zip([0, *cuts], cuts)) + sum(costs[ends.tolist().index(c)] for c in cuts)
        fits = lambda cuts: all(b - a <= 12 for a, b in zip([0, *cuts], cuts))
        every = [[int(e) for i, e in enumerate(ends[:-1]) if n >> i & 1] + [int(ends[-1])] for n in range(2 ** (len(ends) - 1))]
        assert price(packing.choose_cuts(ends, costs, 12)) == min(price(cuts) for cuts in every if fits(cuts))


def test_passages_go_byte_by_byte(corpus, empty):
    frame, texts = corpus
    seen = set()
    rows = {row.doc_id: row for row in passages.drop_passages(frame).collect()}
    for key in sorted(texts):
        whole = texts[key].encode()
        own = [whole[i : i + 50] for i in range(len(whole) - 49)]
        gone = np.zeros(len(whole), bool)
        for i, part in enumerate(own):
            if part in seen:
                gone[i : i + 50] = True
        seen.update(own)
        assert bytes(rows[key].kept) == bytes(np.frombuffer(whole, np.uint8)[~gone]), key
        assert rows[key].n_spans == (np.diff(np.r_[0, gone.astype(int)]) == 1).sum()
    assert passages.drop_passages(empty).count() == 0


def test_repetitive_texts_keep_what_differs_in_the_middle(spark):
    texts = [fill * 70 + middle + fill * 70 for fill in "iE5j}`#" for middle in ("x", "y", "qrs", "tuv")]
    texts += ["".join(f"row {n:03} of the table is empty; " for n in range(at, at + 40)) for at in (0, 20, 500)]
    frame = spark.createDataFrame([(i, text, "xx", None) for i, text in enumerate(texts)], SCHEMA)
    seen = set()
    for row in passages.drop_passages(frame).orderBy("doc_id").collect():
        whole = texts[row.doc_id].encode()
        own = [whole[i : i + 50] for i in range(len(whole) - 49)]
        gone = {i + n for i, part in enumerate(own) if part in seen for n in range(50)}
        seen.update(own)
        assert bytes(row.kept) == bytes(byte for i, byte in enumerate(whole) if i not in gone), row.doc_id


def test_repeated_lines_go_but_one(spark):
    line = "the quick brown fox jumps over the lazy dog near the old river bank today"
    texts = [f"{line}\nshort line", f"Only here is this rather plain sentence.\n{line.upper()}!", line, None, "", "short line"]
    frame = spark.createDataFrame([(i, text, "xx", None) for i, text in enumerate(texts)], SCHEMA)
    rows = {row.doc_id: row for row in lines.drop_repeated_lines(frame).collect()}
    assert [rows[i].text for i in range(6)] == [texts[0], texts[1].split("\n")[0], "", None, "", ""]
    assert [rows[i].lines_removed for i in range(6)] == [0, 1, 1, 0, 0, 1]
    assert lines.edit_similarity([b"a", b"b", b"c"], [b"a", b"x", b"c", b"d"]) == 0.5


def test_short_lines_repeat_only_equal_ones(spark):
    texts = ["All rights reserved.\n\n***\n这是一行没有空格的文字", "all rights  reserved\n\n---\n***", "All rights deserved.\n \n这是一行没有空格的文字\n这是另一行文字"]
    frame = spark.createDataFrame([(i, text, "xx", None) for i, text in enumerate(texts)], SCHEMA)
    rows = {row.doc_id: row.text for row in lines.drop_repeated_lines(frame).collect()}
    assert rows == {0: texts[0], 1: "\n---", 2: "All rights deserved.\n \n这是另一行文字"}


def _edited(words, edits, pick):
    out = list(words)
    for at in pick.sample(range(len(out)), edits):
        out[at] = f"new{pick.randrange(10**9)}"
    return out


def test_every_edited_line_is_found(spark):
    pick, texts = random.Random(4), []
    vocabulary = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(3000)]
    for size, edits in [(5, 1), (10, 1), (10, 2), (20, 1), (20, 2), (20, 4), (50, 1), (50, 10), (100, 1), (100, 20)] * 20:
        words = pick.choices(vocabulary, k=size)
        texts += [" ".join(words), " ".join(_edited(words, edits, pick))]
    frame = spark.createDataFrame([(i, text, "xx", None) for i, text in enumerate(texts)], SCHEMA)
    removed = {row.doc_id: row.lines_removed for row in lines.drop_repeated_lines(frame).collect()}
    assert removed == {i: i % 2 for i in range(len(texts))}


def test_lines_in_a_crowded_bucket_match_all_pairs(spark):
    pick = random.Random(6)
    base = [f"w{i}" for i in range(40)]
    texts = [" ".join(_edited(base, pick.choice([3, 5, 7]), pick)) for _ in range(120)]
    words = [text.encode().split() for text in texts]
    group = list(range(len(texts)))
    near = [[j for j, b in enumerate(words) if lines.edit_similarity(a, b) >= 0.8] for a in words]
    for _ in texts:
        group = [min(group[j] for j in found) for found in near]
    frame = spark.createDataFrame([(i, text, "xx", None) for i, text in enumerate(texts)], SCHEMA)
    removed = {row.doc_id: row.lines_removed for row in lines.drop_repeated_lines(frame).collect()}
    assert removed == {i: int(first != i) for i, first in enumerate(group)}


def test_repeated_lines_leave_no_large_tables_behind(spark):
    frame = spark.createDataFrame([(1, "one two three four five six"), (2, "one two three four five seven\nother")], "doc_id long, text string")
    scratch = Path(scratch_path(spark, "x")).parent
    before = set(scratch.glob("rows-*"))
    assert lines.repeated_lines(frame).collect() == [(2, [0])]
    left = [spark.read.parquet(str(path)).columns for path in set(scratch.glob("rows-*")) - before]
    assert left and not [columns for columns in left if "rare" in columns or "words" in columns]


def test_alike_lines_share_a_rare_pair_of_words():
    rng, none = np.random.default_rng(5), (np.zeros(1, np.uint64), np.zeros(1, np.int64))
    for _ in range(2000):
        a = [b"%d" % x for x in rng.integers(0, 12, rng.integers(5, 40))]
        b = list(a)
        for _ in range(rng.integers(1, 9)):
            at = rng.integers(0, len(b))
            b[at : at + rng.integers(0, 2)] = [b"%d" % x for x in rng.integers(0, 12, rng.integers(0, 2))]
            if len(b) < 5:
                break
        if len(b) >= 5 and lines.edit_similarity(a, b) >= 0.8:
            found = [lines.rarest_features(np.array([hash(x) & 2**64 - 1 for x in line], np.uint64), np.array([len(line)]), none, 0.8)[0] for line in (a, b)]
            assert set(found[0].tolist()) & set(found[1].tolist())

def test_word_classes_tell_long_unlike_lines_apart():
    rng = np.random.default_rng(6)
    line = rng.integers(0, 2**63, 60).astype(np.uint64)
    edited = np.r_[line[:50], rng.integers(0, 2**63, 10).astype(np.uint64)]
    others = rng.integers(0, 2**63, 60 * 200).astype(np.uint64)
    found = lines.word_bags(np.r_[line, edited, others], np.full(202, 60))
    apart = np.bitwise_count(found ^ found[0]).reshape(202, -1).sum(axis=1)
    assert apart[1] <= 2 * 10
    assert (apart[2:] > 2 * 0.2 * 60).all()


def test_personal_data_and_telling_words(spark, empty):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    texts = [f"{word} asks Zebulon, at jo@mail.test, or +1 (555) 010-{i:04}. é😀 a@b.c_d@e.f" for i, word in enumerate(_texts(6, 9))]
    texts += ["card 4111 1111 1111 1111 and 4111 1111 1111 1112, ip 1.2.3.4 and 1.2.3.400", None, ""]
    frame = spark.createDataFrame([(i, text, "xx", None) for i, text in enumerate(texts)], SCHEMA)
    rows = {row.doc_id: row for row in personal.find_personal(frame).collect()}
    for i, text in enumerate(texts[:6]):
        for kind, pattern in patterns.items():
            assert [(x.start, x.end) for x in rows[i].base if x.kind == kind] == [m.span() for m in re.finditer(pattern, text)]
        assert "zebulon" in [x.value for x in rows[i].terms]
    assert [x.value for x in rows[6].base] == ["1.2.3.4", "4111 1111 1111 1111"]
    clean = {row.doc_id: row.text for row in personal.sanitise(frame).collect()}
    assert "<email>" in clean[0] and "Zebulon" not in clean[0] and "@" not in clean[0] and clean[7] is None and clean[8] == ""
    assert personal.find_personal(empty).count() == 0


def test_telling_words_are_weighed_over_whole_texts(spark):
    filler = _texts(40, 21)
    texts = [f"Quillon wrote.\n{filler[i]}\n{filler[i + 1]}\nreach him: jo.{i}@quill{i % 2}.test" for i in range(8)]
    texts += [f"{filler[i]} Zebulon" + (" mail ann@other.test" if i < 24 else "") for i in range(10, 40)]
    texts += [texts[0]] * 5
    frame = spark.createDataFrame([(i, text, "xx", None) for i, text in enumerate(texts)], SCHEMA)
    found = {row.doc_id: row.terms for row in personal.find_personal(frame).collect()}

    # Every word against every entity, over distinct texts.
    words = {text: {word.lower() for word in re.findall(r"(?<!\S)[^\W\d_]{3,}(?![^\s.,;:!?])", text)} for text in texts}
    holds = {text: {part for owner, domain in re.findall(r"([\w.]+)@([\w.]+)", text) for part in (f"{owner}@{domain}", "@" + domain, *re.findall("^[a-z]{3,}", owner))} for text in texts}
    tells = set()
    for entity in set().union(*holds.values()):
        holders = [text for text in words if entity in holds[text]]
        for word in set().union(*(words[text] for text in holders)):
            together, everywhere = sum(word in words[text] for text in holders), sum(word in known for known in words.values())
            if together >= 3 and 1 - math.log(together / everywhere) / math.log(len(holders) / (len(texts) + 1)) >= 0.7:
                tells.add((entity, word))
    want = {i: {word for entity, word in tells if entity in holds[text] and word in words[text]} for i, text in enumerate(texts)}
    assert {i: {x.value for x in terms} for i, terms in found.items()} == want
    assert all("quillon" in want[i] for i in range(8)) and not any("zebulon" in known for known in want.values())
    assert all(texts[i][x.start : x.end].lower() == x.value for i, terms in found.items() for x in terms)


def test_texts_full_of_numbers_take_little_time(spark):
    text = " ".join(f"x+1555{i:07}" for i in range(100_000))
    spans = spark.createDataFrame([(text,)], "text string").select(F.explode(personal.personal_spans("text")).alias("x")).select("x.*").where("kind = 'phone'")
    started = time.monotonic()
    assert tuple(spans.agg(F.count("*"), F.max("end")).first()) == (100_000, len(text))
    assert time.monotonic() - started < 60


def test_quality_is_learned_from_document_labels(spark):
    good, pick = _texts(120), random.Random(1)
    bad = ["\n".join(line.upper().replace(" ", "!! ") for line in text.split("\n")) for text in _texts(120, 8)]
    rows = [(i, text, "xx", None) for i, text in enumerate(x for pair in zip(good, bad) for x in pair)]
    frame = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(120)], "doc_id long, quality int")
    model = quality.fit_quality(frame, labels)
    scores = [row.score for row in frame.select(quality.quality_score("text", model).alias("score"), "doc_id").orderBy("doc_id").collect()]
    held_out = scores[120:]
    assert np.mean([(score >= 0.7) == (i % 2 == 0) for i, score in enumerate(held_out)]) > 0.95
    assert all(0 <= score <= 1 for score in model.score(ODD))


def test_quality_without_two_kinds_of_labels(spark, empty):
    score = lambda frame, model: [row[0] for row in frame.select(quality.quality_score("text", model)).collect()]
    frame = spark.createDataFrame([(i, text, "xx", None) for i, text in enumerate(ODD)], SCHEMA).withColumn("good", F.lit("x")).withColumn("labelled", F.lit(1))
    for labels, kept in (([], True), ([(1, 1), (2, 1), (3, None)], True), ([(1, 0), (4, 0)], False), ([(1, 0), (1, 1)], True)):
        known = spark.createDataFrame(labels, "doc_id long, quality int")
        assert all((x >= 0.7) == kept and 0 <= x <= 1 for x in score(frame, quality.fit_quality(frame, known)))
        assert score(empty, quality.fit_quality(empty, known)) == []


def test_line_marginals_match_all_labelings():
    draw = np.random.default_rng(4)
    model = quality.LineModel(draw.normal(size=3), 0.2, draw.normal(size=(2, 2)))
    features, counts = draw.normal(size=(9, 3)), np.array([1, 5, 3])
    want = []
    for at, count in zip(np.cumsum(counts) - counts, counts):
        scores = features[at : at + count] @ model.weights + model.bias
        weight = {labels: math.exp(sum(x for x, good in zip(scores, labels) if good) + sum(model.steps[pair] for pair in zip(labels, labels[1:])))
                  for labels in itertools.product((0, 1), repeat=int(count))}
        want += [sum(w for labels, w in weight.items() if labels[i]) / sum(weight.values()) for i in range(count)]
    assert np.allclose(model.good_lines(features, counts), want)


def test_sketches_compare_unequal_texts():
    short, long = " ".join(_texts(10)), " ".join(_texts(10) + _texts(90, 6))
    a, b, both = sketches.sketches([short, long, short + " " + long])
    assert len(np.intersect1d(a, b)) / len(a) > 0.95 and len(np.setdiff1d(both, np.union1d(a, b))) <= 4
    assert [len(x) for x in sketches.sketches([None, "", "one"])] == [0, 0, 1]
    assert (sketches.sketches([short])[0] == a).all()


def test_near_vectors_match_all_pairs(spark):
    pick = np.random.default_rng(2)
    base = pick.normal(size=(60, 16))
    x = np.concatenate([base, base[:20] + 0.1 * pick.normal(size=(20, 16)), base[:5], base[:1] + 0.05 * pick.normal(size=(30, 16))])
    rows = [(i, row.tolist()) for i, row in enumerate(x)] + [(500, None), (501, [0.0] * 16), (502, [float("nan")] * 16), (503, [None] * 16)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    unit = x.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    found = vectors.near_vectors(frame)
    got = {row.vec_id: row for row in found.collect()}
    assert [got[i].n_links for i in range(len(x))] == (near.sum(1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in (500, 501, 502, 503))
    group = np.arange(len(x))
    for _ in x:
        group = np.where(near, group, len(x)).min(1)
    assert [got[i].component_id for i in range(len(x))] == group.tolist()
    assert vectors.link_recall(frame.where("vec_id < 500"), found) == 1.0
