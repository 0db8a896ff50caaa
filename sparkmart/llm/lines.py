"""Removes lines that repeat, also with small edits, anywhere in a collection of documents."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.llm.components import connected
from sparkmart.llm.frames import by_batch, join_by_key, removable, saved
from sparkmart.llm.simhash import BITS, majority

LEAST_WORDS = 5
BLOCKS, WHOLE = 4, 2  # fingerprints that differ in up to 2 bits share 2 of 4 blocks, and many others do too
NEIGHBOURS = 2
PASSES = 4  # parts in which lines are joined and compared; only one part is on disk at a time
SAMPLE = 5_000  # texts in which pairs of words are counted, to know the frequent ones
BAG = ["bag", "more"]  # the columns of a line's word classes
_MARKS = bytes(set(range(33, 127)) - set(b"abcdefghijklmnopqrstuvwxyz0123456789"))


def normal_lines(text: str | None) -> list[list[bytes]]:
    """The words of each line in lower case, without ASCII punctuation unless the line has nothing else."""
    return [line.translate(None, _MARKS).split() or line.split() for line in (text or "").lower().encode("utf-8", "surrogatepass").split(b"\n")]


def edit_similarity(a: list[bytes], b: list[bytes]) -> float:
    """1 minus the word edits that turn ``a`` into ``b`` over the longer's words (bit-parallel)."""
    if a == b or not a or not b:
        return float(a == b)
    longer, same, tail = max(len(a), len(b)), 0, 0
    shorter = min(len(a), len(b))
    while same < shorter and a[same] == b[same]:
        same += 1
    while tail < shorter - same and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    a, b = a[same : len(a) - tail], b[same : len(b) - tail]  # equal ends need no edits
    if not a or not b:
        return 1 - max(len(a), len(b)) / longer
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full, last = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, edits = full, 0, len(a)
    for word in b:
        same = places.get(word, 0)
        across = (((same & up) + up) ^ up) | same | down
        more, less = down | ~(across | up) & full, up & across
        edits += bool(more & last) - bool(less & last)
        more, less = more << 1 | 1, less << 1
        same |= down
        up, down = (less | ~(same | more)) & full, more & same & full
    return 1 - edits / longer


def are_alike(a: list[bytes], b: list[bytes], similarity: float) -> bool:
    """Whether the edit similarity is at least ``similarity``; too few words in common settle it early."""
    least = similarity * max(len(a), len(b)) - 1e-9
    if min(len(a), len(b)) < least or sum(map(set(a).__contains__, b)) < least:
        return False
    return edit_similarity(a, b) >= similarity


def word_bags(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each line, in which of 128 classes of their hashes the number of its words is odd, a bit each."""
    places = np.repeat(np.arange(len(counts)) * 128, counts) + (hashes & np.uint64(127)).astype(np.int64)
    odd = np.bincount(places, minlength=128 * len(counts)) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64).reshape(-1, len(BAG))


def _may_be_alike(similarity: float) -> Column:
    """False only where ``x`` and ``y`` have too few words in common, as the classes of their words show.

    A word that only one line has changes one class; lines of equal size have two such words for an edit."""
    apart = sum((F.bit_count(F.col(f"x.{part}").bitwiseXOR(F.col(f"y.{part}"))) for part in BAG), F.lit(0))
    return apart + F.abs(F.col("x.size") - F.col("y.size")) <= 2 * (1 - similarity) * F.greatest("x.size", "y.size") + 1e-6


def words_in_row(similarity: float) -> int:
    """How many words in a row make a feature: two, unless lines may be alike without any two in common."""
    return 2 if similarity > 0.6 else 1


def features(hashes: np.ndarray, counts: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the adjacent words of each line (see :func:`words_in_row`), and how many these are."""
    if words_in_row(similarity) == 1 or not len(hashes):
        return hashes, counts
    inside = np.ones(len(hashes), bool)
    inside[np.cumsum(counts) - 1] = False
    mixed = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + np.roll(hashes, -1)
    return mixed[inside], counts - 1


def frequent_features(documents: DataFrame, text: str, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, in order, and counts of the most frequent features in a sample of the texts."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        from xxhash import xxh64_intdigest

        rows = [words for text in batch.column(0).to_pylist() for words in normal_lines(text) if words]
        hashes = np.array([xxh64_intdigest(word) for words in rows for word in words], np.uint64)
        found, times = np.unique(features(hashes, np.array([len(words) for words in rows], np.int64), similarity)[0], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], names=["feature", "times"])

    some = documents.select(text).sample(min(1.0, SAMPLE / max(documents.count(), 1)), seed=3)
    rows = (by_batch(some, work, "feature bigint, times bigint").groupBy("feature").agg(F.sum("times").alias("times"))
            .where("times > 2").orderBy(F.desc("times")).limit(100_000).collect())
    found = np.array([0, *(row.feature for row in rows)], np.int64).view(np.uint64)
    order = found.argsort()
    return found[order], np.array([0, *(row.times for row in rows)])[order]


def rarest_features(hashes: np.ndarray, counts: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The rarest features of each line, and how many these are: as many as edits may take from it, and one.

    Two alike lines have one of them in common: with all features in one order, whatever it is,
    the first that both have comes after at most as many others as the edits change. An edit
    changes two pairs of words. A feature's second place in a line counts as another feature.
    """
    known, times = frequent
    most = np.floor(words_in_row(similarity) * (1 - similarity) * counts + 1e-6).astype(np.int64) + 1
    hashes, counts = features(hashes, counts, similarity)
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    line = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((hashes, np.where(known[place] == hashes, times[place], 0), line))
    found, at = hashes[order], np.arange(len(hashes))
    again = at - np.maximum.accumulate(np.where(np.r_[True, (found[1:] != found[:-1]) | (line[1:] != line[:-1])][:len(at)], at, 0))
    taken = np.minimum(most, counts)
    rank = at - np.repeat(np.cumsum(counts) - counts, counts)
    return (found + again.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[rank < np.repeat(taken, counts)], taken


def line_marks(documents: DataFrame, key: str, text: str, similarity: float) -> DataFrame:
    """A row for each line that isn't blank.

    It has ``key``, ``line`` (its number), ``same`` (hash of its words), ``mark`` (SimHash of its
    words), ``size`` (its number of words), ``bag`` and ``more`` (see :func:`word_bags`) and
    ``rare`` (hashes of its :func:`rarest_features`).
    """
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_features(documents, text, similarity))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        from xxhash import xxh64_intdigest

        keys, numbers, same, sizes = [], [], [], []
        marks, bags, rare, rares = [np.zeros(0, np.uint64)], [np.zeros((0, len(BAG)), np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for at in range(0, batch.num_rows, 200):
            hashes, counts = [], []
            for name, text in zip(*(column.slice(at, 200).to_pylist() for column in batch.columns)):
                for i, words in enumerate(normal_lines(text)):
                    if words:
                        keys.append(name)
                        numbers.append(i)
                        same.append(xxh64_intdigest(b" ".join(words)))
                        hashes += map(xxh64_intdigest, words)
                        counts.append(len(words))
            if counts:
                flat, count = np.array(hashes, np.uint64), np.array(counts)
                marks.append(majority(flat, count))
                bags.append(word_bags(flat, count))
                sizes += counts
                for into, found in zip((rare, rares), rarest_features(flat, count, frequent.value, similarity)):
                    into.append(found)
        words = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(rares)), pa.int32()), pa.array(np.concatenate(rare).astype(np.uint32).view(np.int32)))
        return pa.RecordBatch.from_arrays([pa.array(keys, batch.column(0).type), pa.array(numbers, pa.int32()), pa.array(np.array(same, np.uint64).view(np.int64)),
                                           pa.array(np.concatenate(marks).view(np.int64)), pa.array(sizes, pa.int32()), *(pa.array(part) for part in np.concatenate(bags).view(np.int64).T.copy()), words],
                                          names=[key, "line", "same", "mark", "size", *BAG, "rare"])

    kind = documents.schema[key].dataType.simpleString()
    return by_batch(documents.select(key, text), work, f"`{key}` {kind}, line int, same bigint, mark bigint, size int, bag bigint, more bigint, rare array<int>")


def _near_lines(distinct: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` of lines that share blocks of their fingerprints and may have most words in common.

    In each bucket a line meets the first one and its nearest predecessors by fingerprint,
    which joins up a large family of variants without all of its pairs. What this misses is
    left to :func:`_sharing_words`.
    """
    width = BITS // BLOCKS
    block = [F.shiftrightunsigned("mark", i * width).bitwiseAND(F.lit((1 << width) - 1)) for i in range(BLOCKS)]
    buckets = [sum((F.shiftleft(block[i], n * width) for n, i in enumerate(chosen)), F.lit(number).cast("bigint") * (1 << WHOLE * width))
               for number, chosen in enumerate(combinations(range(BLOCKS), WHOLE))]
    order = Window.partitionBy("bucket").orderBy("mark", "same")
    line = F.struct("same", "size", *BAG)
    met = [F.lag(line, n).over(order) for n in range(1, NEIGHBOURS + 1)] + [F.first(line).over(order)]
    return (distinct.select("same", "mark", "size", *BAG, F.explode(F.array(*buckets)).alias("bucket"))
            .select(line.alias("x"), F.array(*met).alias("met")).where("met[0] is not null")
            .select("x", F.explode("met").alias("y")).where("x.same <> y.same").where(_may_be_alike(similarity))
            .select(F.least("x.same", "y.same").alias("a"), F.greatest("x.same", "y.same").alias("b")).distinct())


def _sharing_words(lines: DataFrame, similarity: float) -> DataFrame:
    """All pairs ``a``, ``b`` of lines of different families (null: of none) that may be alike.

    Lines meet by each of their rarest features. These are joined in parts, so that the disk
    holds a part of them at a time.
    """
    rows = lines.select("same", "family", "size", *BAG, F.explode("rare").alias("feature"))
    meet = F.expr("x.feature = y.feature and x.same < y.same and coalesce(x.family <> y.family, true)") & _may_be_alike(similarity)
    pairs = []
    for part in range(PASSES):
        some = rows.where(F.expr(f"pmod(feature, {PASSES}) = {part}"))
        pairs.append(saved(some.alias("x").join(some.alias("y"), meet).select(F.col("x.same").alias("a"), F.col("y.same").alias("b")).distinct()))
    return reduce(DataFrame.union, pairs).distinct()


def _alike(near: DataFrame, firsts: DataFrame, documents: DataFrame, key: str, text: str, similarity: float) -> DataFrame:
    """The pairs of ``near`` whose lines are alike, by their words.

    A line's words go with each of its pairs, so pairs are compared in parts, like those of :func:`_sharing_words`."""
    wanted = (near.select(F.explode(F.array("a", "b")).alias("wanted")).distinct()
              .join(firsts, F.col("wanted") == F.col("same")).groupBy(F.col(f"first.{key}").alias("owner"))
              .agg(F.collect_list(F.struct("first.line", "same")).alias("lines")))

    @F.udf("array<struct<same: bigint, words: string>>", useArrow=False)
    def pick(text: str, lines: list) -> list:
        found = normal_lines(text)
        return [(x.same, b" ".join(found[x.line]).decode("utf-8", "replace")) for x in lines if x.line < len(found)]

    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([are_alike(a.split(), b.split(), similarity) for a, b in zip(left, right)], dtype=bool)

    places, remove_places = removable(wanted)
    found = join_by_key(documents.select(key, text), places, key, "owner").select(F.explode(pick(text, "lines")).alias("x")).select("x.*")
    words, remove_words = removable(found.dropDuplicates(["same"]))
    remove_places()
    pairs = []
    for part in range(PASSES):
        some = lambda name: F.expr(f"pmod({name}, {PASSES}) = {part}")
        pairs.append(saved(near.where(some("a")).join(words.where(some("same")).select(F.col("same").alias("a"), F.col("words").alias("left")), "a")
                           .join(words.select(F.col("same").alias("b"), F.col("words").alias("right")), "b")
                           .where(alike("left", "right")).select("a", "b")))
    remove_words()
    return reduce(DataFrame.union, pairs)


def repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """``key`` and ``gone``, the numbers (from 0) of the lines that repeat another one.

    Lines are alike if at most a fifth of their words need an edit; of all lines connected by
    likeness the one in the document with the smallest key stays, the first there. Lines under
    five words repeat only those with the same words; blank lines never do.

    Similar fingerprints join up most families of lines. Then lines of different families
    that share two rare words in a row are compared, which finds every alike pair that is left.
    """
    marks, remove_marks = removable(line_marks(documents.where(F.col(key).isNotNull()), key, text, similarity))
    places = saved(marks.select(key, "line", "same"))
    firsts = saved(places.groupBy("same").agg(F.min(F.struct(key, "line")).alias("first")))
    long, remove_long = removable(marks.where(F.col("size") >= LEAST_WORDS).groupBy("same").agg(*(F.min(name).alias(name) for name in ("mark", "size", *BAG, "rare"))))
    remove_marks()
    links = _alike(saved(_near_lines(long, similarity)), firsts, documents, key, text, similarity)
    families, remove_families = removable(long.join(connected(links), F.col("same") == F.col("node"), "left")
                                          .select("same", F.col("component").alias("family"), "size", *BAG, "rare"))
    remove_long()
    near = saved(_sharing_words(families, similarity))
    remove_families()
    more = _alike(near, firsts, documents, key, text, similarity)
    groups = connected(links.union(more))
    kept = saved(firsts.join(groups, F.col("same") == F.col("node"), "left")
                  .select("same", "first", F.coalesce("component", "same").alias("family")))
    stays = saved(kept.groupBy("family").agg(F.min("first").alias("stays")))
    named = saved(kept.select("same", "family").join(stays, "family").select(F.col("same").alias("known"), "stays"))
    return (places.join(named, F.col("same") == F.col("known")).where(F.struct(key, "line") != F.col("stays"))
            .groupBy(key).agg(F.collect_set("line").alias("gone")))


def drop_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """The documents without their repeated lines, and ``lines_removed``; other columns stay as they are.

    Texts without repeats, null texts and rows without a key are unchanged. A document of which no line is
    left has an empty text. Rows that share a key count as one document.
    """
    gone = saved(repeated_lines(documents, key, text, similarity).select(F.col(key).alias("_owner"), "gone"))
    joined = join_by_key(documents, gone.withColumnRenamed("gone", "_gone"), key, "_owner", "left")
    left = F.array_join(F.filter(F.split(text, "\n", -1), lambda line, i: ~F.array_contains("_gone", i)), "\n")
    keep = F.when(F.col("_gone").isNull(), F.col(text)).otherwise(left)
    others = [name for name in documents.columns if name != "lines_removed"]
    return joined.select(*(keep.alias(text) if name == text else F.col(name) for name in others),
                         F.coalesce(F.size("_gone"), F.lit(0)).alias("lines_removed"))
