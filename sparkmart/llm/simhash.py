"""Near-duplicate documents by SimHash fingerprints, searched with multi-index hashing."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.components import connected
from sparkmart.llm.frames import by_batch, join_by_key, stored

BITS = 64
_SPREAD = np.array([sum((byte >> bit & 1) << 8 * bit for bit in range(8)) for byte in range(256)], np.uint64)


def majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each group of 64-bit hashes laid one after another, the bits set in over half of them.

    ``counts`` are the groups' sizes, all over zero. Each bit is summed in a byte of its own,
    eight to an integer, over at most 255 hashes at a time.
    """
    runs = -(-counts // 255)
    within = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    starts = np.repeat(np.cumsum(counts) - counts, runs) + 255 * within
    lanes = _SPREAD[hashes.astype("<u8").view(np.uint8).reshape(-1, 8)]
    sums = np.add.reduceat(lanes, starts, axis=0).view(np.uint8).astype(np.int64)
    ones = np.add.reduceat(sums, np.cumsum(runs) - runs, axis=0)
    return np.packbits(ones * 2 > counts[:, None], axis=1, bitorder="little").view("<u8").ravel()


def text_fingerprints(texts: list[str | None], words: int = 3) -> np.ndarray:
    """The 64-bit SimHash of each text's word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII white space. A bit is set if it is set in over
    half of the shingles' XXH64 values. A text of fewer words is one shingle; no words give 0.
    """
    from xxhash import xxh64_intdigest

    hashes: list[int] = []
    counts = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        found = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if found:
            line = b" ".join(found)
            lengths = list(map(len, found))
            ends = [at - 1 for at in accumulate(lengths, lambda at, n: at + n + 1, initial=0)][1:]
            starts = [0, *(at + 1 for at in ends)]
            ends = ends[min(words, len(found)) - 1 :]
            counts[i] = len(ends)
            hashes += [xxh64_intdigest(line[a:b], 42) for a, b in zip(starts, ends)]
    marks = np.zeros(len(texts), np.uint64)
    if hashes:
        marks[counts > 0] = majority(np.array(hashes, np.uint64), counts[counts > 0])
    return marks


def fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """``key`` and ``fingerprint`` (a signed 64-bit integer) of every row's whole text; null texts count as empty."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = [text_fingerprints(batch.column(1).slice(at, 200).to_pylist(), words) for at in range(0, batch.num_rows, 200)]
        marks = pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))
        return pa.RecordBatch.from_arrays([batch.column(0), marks], names=[key, "fingerprint"])

    kind = documents.schema[key].dataType.simpleString()
    return by_batch(documents.select(key, text), work, f"`{key}` {kind}, fingerprint bigint")


def near_fingerprints(marks: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct ``fingerprint`` values that differ in 1 to ``distance`` bits.

    Fingerprints are cut into ``distance // 2 + 1`` segments, so a pair differs by at most one
    bit in one of them. Each segment is looked up as it is and with each of its set bits
    cleared (the other side of a one-bit difference), and the matches' whole distance is checked.
    """
    segments = distance // 2 + 1
    width = -(-BITS // segments)
    part = lambda i: F.shiftrightunsigned("fingerprint", i * width).bitwiseAND(F.lit((1 << width) - 1 if width < BITS else -1))
    table = marks.select("fingerprint", F.posexplode(F.array(*(part(i) for i in range(segments)))).alias("segment", "value"))
    cleared = F.expr(f"filter(transform(sequence(0, {width - 1}), i -> value & ~shiftleft(1L, i)), v -> v <> value)")
    probes = table.select(F.col("fingerprint").alias("other"), F.col("segment").alias("at"), F.explode(F.concat(F.array("value"), cleared)).alias("probe"))
    return (probes.join(table, (F.col("segment") == F.col("at")) & (F.col("value") == F.col("probe")) & (F.col("fingerprint") != F.col("other")))
            .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= distance)
            .select(F.least("fingerprint", "other").alias("a"), F.greatest("fingerprint", "other").alias("b")).distinct())


def simhash_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, distance: int = 3) -> DataFrame:
    """Groups documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns ``key``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest key of
    the group, for each row with a key; a repeated key gives repeated rows. Texts without words share
    fingerprint 0 and so are one group. Keys are integers.
    """
    marks = stored(fingerprints(documents.where(F.col(key).isNotNull()), key, text, words))
    classes = stored(marks.groupBy("fingerprint").agg(F.min(key).alias("lowest")))
    near = stored(near_fingerprints(classes, distance))
    groups = connected(near)
    lowest = stored(groups.join(classes, F.col("node") == F.col("fingerprint")).groupBy("component").agg(F.min("lowest").alias("component_id")))
    named = stored(classes.join(groups, F.col("fingerprint") == F.col("node"), "left").join(lowest, "component", "left")
                   .select(F.col("fingerprint").alias("mark"), F.coalesce("component_id", "lowest").alias("component_id")))
    return (marks.join(named, F.col("fingerprint") == F.col("mark"))
            .select(key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, distance: int = 3) -> DataFrame:
    """Keeps the document with the smallest key of each group; rows without a key stay, repeated rows of a kept key too."""
    groups = simhash_groups(documents, key, text, words, distance)
    gone = stored(groups.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("copy")).distinct())
    return join_by_key(documents, gone, key, "copy", "left_anti")
