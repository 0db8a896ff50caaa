"""Removes passages that an earlier document already has, byte by byte, anywhere in a corpus.

Positions get names for the bytes that follow them, first 24 and then all 50, and leave as soon
as a name is met in one document only: prefix doubling with hashes for ranks. The short
names are looked at only at the lowest one of each window, which equal windows share, and
neighbouring windows with the same one are named together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.frames import by_batch, passes, saved, sieve
from sparkmart.llm.sketches import mix

LENGTH = 50
SHORT = 24
TEXTS = 50  # read at once, so that their arrays stay in the processor's cache


def _joined(left: DataFrame, right: DataFrame, key: str, other: str, how: str = "inner") -> DataFrame:
    return left.join(right, left[key] == right[other], how)


def _names(data: bytes, length: int, some: np.ndarray | slice = slice(None)) -> np.ndarray:
    """A 64-bit name for the ``length`` bytes from each position, or some (``data`` ends with 64 spare bytes)."""
    at = lambda offset: np.ndarray((len(data) - 64,), "<u8", data, offset, (1,))[some]
    names = mix(at(0) + np.uint64(length))
    for offset in [*range(8, length - 7, 8), *([length - 8] if length % 8 else [])]:
        names = mix(names + at(offset))
    return names


def _run_names(data: bytes, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit name for all bytes of the windows that start in each run.

    Most runs are shorter than a window, so their first and last one cover them. In repetitive
    text they can be of any length; there, every 50th window counts too.
    """
    names = mix(_names(data, LENGTH, first) + mix(_names(data, LENGTH, end - 1) + (end - first).view(np.uint64)))
    inside = (end - first - 1) // LENGTH
    run = np.repeat(np.arange(len(first)), inside)
    step = np.arange(len(run)) - np.repeat(np.cumsum(inside) - inside, inside) + 1
    np.add.at(names, run, mix(_names(data, LENGTH, first[run] + LENGTH * step) + mix(step.astype(np.uint64))))
    return names


def _windows(texts: list[str | None]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes one after another, where each begins, and runs of positions with 50 bytes ahead.

    The windows that start in a run share their lowest short name. Runs have a text number,
    a first and an end position (exclusive) in all bytes, and that name.
    """
    coded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    sizes = np.array([len(x) for x in coded], np.int64)
    begins = np.cumsum(sizes) - sizes
    data = b"".join([*coded, bytes(64)])
    if sizes.max(initial=0) < LENGTH:
        none = np.zeros(0, np.int64)
        return data, begins, none, none, none, none.view(np.uint64)
    low = _names(data, SHORT)
    span, width = LENGTH - SHORT + 1, 1
    while width * 2 <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if span > width:
        low = np.minimum(low[: width - span], low[span - width :])
    new = np.r_[True, low[1:] != low[:-1]]
    new[begins[sizes >= LENGTH]] = True
    first = np.flatnonzero(new)
    owner = np.searchsorted(begins, first, "right") - 1
    end = np.minimum(np.r_[first[1:], len(low)], (begins + sizes - LENGTH + 1)[owner])
    some = end > first
    return data, begins, owner[some], first[some], end[some], low[first[some]]


def repeated_windows(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``start`` and ``end`` of ranges of positions whose 50-byte strings also start in a document with a smaller key.

    Equal passages have equal runs inside, so whole runs are compared first. Only where runs
    differ, at the edges of passages, are single positions compared, in the first document of each run.
    """
    kind = documents.schema[key].dataType.simpleString()
    texts = documents.select(key, text)

    def shorts(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, _, owner, _, _, low = _windows(batch.column(1).to_pylist())
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(low.view(np.int64))], names=[key, "short"])

    def named_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, begins, *found = _windows(batch.column(1).to_pylist())
        met = passes(shorts_met.value, found[3])
        owner, first, end, low = (x[met] for x in found)
        run = _run_names(data, first, end) if len(first) else low
        place = first - begins[owner]
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(low.view(np.int64)), pa.array(run.view(np.int64)),
                                           pa.array(place.astype(np.int32)), pa.array((place + end - first).astype(np.int32))],
                                          names=[key, "short", "run", "start", "end"])

    def positions(batch: pa.RecordBatch) -> pa.RecordBatch:
        coded = [text.encode("utf-8", "surrogatepass") for text in batch.column(1).to_pylist()]
        sizes = np.array([len(x) for x in coded], np.int64)
        found = batch.column(2).flatten()
        run, start, end = (found.field(i).to_numpy() for i in range(3))
        owner = np.repeat(np.arange(len(coded)), batch.column(2).value_lengths().to_numpy())
        size = (end - start).astype(np.int64)
        step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        at = np.repeat((np.cumsum(sizes) - sizes)[owner] + start, size) + step
        names = _names(b"".join([*coded, bytes(64)]), LENGTH, at)
        met = passes(names_met.value, names) if names_met else slice(None)
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.repeat(owner, size)[met])), pa.array(np.repeat(run, size)[met]), pa.array(step.astype(np.int32)[met]),
                                           pa.array(names[met].view(np.int64))], names=["owner", "of", "step", "name"])

    share, names_met = documents.sparkSession.sparkContext.broadcast, None
    short = by_batch(texts, shorts, f"`{key}` {kind}, short bigint", rows=TEXTS)
    shared = saved(short.groupBy("short").agg(F.min(key).alias("low"), F.max(key).alias("high")).where("low < high").select(F.col("short").alias("known")))
    shorts_met = share(sieve(shared))  # leaves most names of one document out, before any join
    runs = saved(_joined(by_batch(texts, named_runs, f"`{key}` {kind}, short bigint, run bigint, start int, end int", rows=TEXTS), shared, "short", "known")
                  .select(key, "short", "run", "start", "end"))
    firsts = saved(runs.groupBy("run").agg(F.min(F.struct(key, "start", "end", "short")).alias("x")).select(F.col("run").alias("same"), F.col(f"x.{key}").alias("low"), "x.start", "x.end", "x.short"))
    mixed = saved(firsts.groupBy("short").agg(F.min("low").alias("lowest"), F.max("low").alias("highest")).where("lowest < highest").select(F.col("short").alias("known")))
    edges = saved(_joined(firsts, mixed, "short", "known").groupBy(F.col("low").alias("_owner")).agg(F.collect_list(F.struct("same", "start", "end")).alias("_runs")))
    single = lambda: by_batch(_joined(texts, edges, key, "_owner").select(key, text, "_runs"), positions, f"owner {kind}, of bigint, step int, name bigint", rows=TEXTS)
    known = saved(single().groupBy("name").agg(F.min("owner").alias("before"), F.max("owner").alias("last")).where("before < last").select(F.col("name").alias("known"), "before"))
    names_met = share(sieve(known))
    parts = saved(_joined(single(), known, "name", "known").where("owner > before").select("of", "owner", "step"))
    whole = runs.join(firsts.select("same", "low"), F.col("run") == F.col("same")).where(F.col(key) > F.col("low")).select(key, "start", "end")
    return whole.union(runs.join(parts, (F.col("run") == F.col("of")) & (F.col(key) == F.col("owner")))
                       .select(key, F.col("start") + F.col("step"), F.col("start") + F.col("step") + 1))


def drop_passages(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the remaining UTF-8 bytes) of every document.

    Every byte covered by a 50-byte string that also starts in a document with a smaller key
    goes. Null and short texts lose nothing. Keys are unique; rows without one lose nothing.
    """
    marked = documents.select(key, text).where(F.col(key).isNotNull())
    hashed = marked.select(key, F.xxhash64(text).alias("same"), F.octet_length(text).alias("size")).where(F.col("size") >= LENGTH)
    firsts = saved(hashed.groupBy("same", "size").agg(F.min(key).alias("first"), F.count("*").alias("copies")).where("copies > 1"))
    copies = saved(hashed.join(firsts.select(F.col("same").alias("known"), F.col("size").alias("length"), "first"), (F.col("same") == F.col("known")) & (F.col("size") == F.col("length")))
                    .where(F.col(key) > F.col("first")).select(F.col(key).alias("_copy")))
    single = _joined(marked, copies, key, "_copy", "left_anti")

    @F.pandas_udf("array<int>")
    def runs(ranges: pd.Series) -> pd.Series:
        out = []
        for found in ranges:
            found = np.sort(found)
            start, stop = found >> 32, np.maximum.accumulate((found & 0xFFFFFFFF) + LENGTH - 1)
            new = np.flatnonzero(np.r_[True, start[1:] > stop[:-1]])  # strings that touch are one run
            out.append(np.column_stack([start[new], stop[np.r_[new[1:] - 1, len(stop) - 1]]]).ravel().astype(np.int32))
        return pd.Series(out, dtype=object)

    both = F.shiftleft(F.col("start").cast("bigint"), 32) + F.col("end")
    gone = saved(repeated_windows(single, key, text).groupBy(F.col(key).alias("_owner")).agg(F.collect_list(both).alias("ranges"))
                  .select("_owner", runs("ranges").alias("_runs"))
                  .union(copies.select("_copy", F.array(F.lit(0), F.lit(2**31 - 1)))))
    kind = documents.schema[key].dataType.simpleString()

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            whole = (text or "").encode("utf-8", "surrogatepass")
            ends = [0, *(runs or []), len(whole)]
            kept = b"".join(whole[a:b] for a, b in zip(ends[::2], ends[1::2]))
            rows.append((len(whole), len(whole) - len(kept), len(runs or []) // 2, kept))
        columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
        return pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[key, "n_bytes", "n_removed", "n_spans", "kept"])

    return by_batch(_joined(documents.select(key, text), gone, key, "_owner", "left").select(key, text, "_runs"), cut,
                    f"`{key}` {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
