"""Mines hard negatives: vectors that are nearly as close to an anchor as its positives, but have another label."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.llm.frames import stored

CANDIDATES, ANCHORS = 8_192, 4_096  # rows that meet in one task
SLICE = 256  # anchors multiplied at once
MOST = 2**62
MATCH = "anchor bigint, place int, id bigint, score bigint"


def padded(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Lists as the rows of a matrix; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < np.diff(vectors.offsets.to_numpy())[:, None]] = vectors.flatten().to_numpy()
    return out


def inner_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of every anchor with every candidate; all components are whole numbers.

    Components are shifted to be at least zero, and those of several candidates are put side by side
    in one wide integer, in fields that no sum can leave. One multiplication by an anchor's
    component then serves all of them. The wide integers are the 53-bit ones that doubles hold
    exactly, or Python's where one field needs more. Products beyond 2**62 either way count as that.
    """
    low_a, low_c = int(anchors.min(initial=0)), int(candidates.min(initial=0))
    width = anchors.shape[1]
    bits = (width * (int(anchors.max(initial=0)) - low_a) * (int(candidates.max(initial=0)) - low_c)).bit_length() + 1
    small = bits <= 53
    fields = 53 // bits if small else 8
    if not small:
        anchors, candidates = (np.array([[int(v) for v in row] for row in x], object).reshape(x.shape) for x in (anchors, candidates))
    a, c = anchors - low_a, candidates - low_c
    c = np.concatenate([c, np.zeros((-len(c) % fields, width), c.dtype)]).reshape(-1, fields, width)
    wide = a @ sum(c[:, field] * 2 ** (bits * field) for field in range(fields)).T
    whole = (lambda x: x.astype(np.int64)) if small else (lambda x: x)
    apart = np.stack([whole(wide) >> bits * field & 2**bits - 1 for field in range(fields)], axis=2).reshape(len(a), -1)
    found = apart[:, : len(candidates)] + whole(low_c * a.sum(1)[:, None] + low_a * candidates.sum(1)[None, :])
    return found if small else np.clip(found, -MOST, MOST).astype(np.int64)


def first_columns(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``count`` highest allowed scores; of equal ones, those further left."""
    kept = np.where(allowed, scores, -2 * MOST)
    least = np.partition(kept, -min(count, kept.shape[1]), axis=1)[:, -min(count, kept.shape[1])][:, None]
    above, tied = kept > least, allowed & (kept == least)
    return np.nonzero(above | tied & (np.cumsum(tied, axis=1) <= count - above.sum(1)[:, None]))


def _best(anchors: DataFrame, rows: DataFrame, parts: tuple[int, int], count: int, low: int, high: int, scale: int) -> DataFrame:
    """Each anchor's ``count`` best rows of its own label or, if it has scores to come close to in ``near``, of other labels.

    All anchors meet all rows, in blocks: both are dealt out by a hash of their ids, so that a task
    holds one part of each, of bounded size, and returns the best of its part. ``place`` is the
    position in ``near``, and ``rank`` counts from 1 for each anchor and place.
    """
    deal = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    own = lambda *names: [F.col(name).alias(name) for name in names]  # both sides come from the same table
    left = anchors.select(*own("id", "label", "x", "near"), deal(parts[0]).alias("a"), each(parts[1]).alias("c"))
    right = rows.select(*own("id", "label", "x"), deal(parts[1]).alias("c"), each(parts[0]).alias("a"))

    def meet(asked: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(others):
            others = others.sort_by("id")
            x, y = (t["x"].combine_chunks() for t in (asked, others))
            width = int(max(np.diff(v.offsets.to_numpy()).max() for v in (x, y)))
            x, y = (np.floor(scale * padded(v, width)) for v in (x, y))
            ids, labels, near = others["id"].to_numpy(), others["label"].to_numpy(), asked["near"].to_pylist()
            for at in range(0, len(asked), SLICE):
                own = asked["id"].to_numpy()[at : at + SLICE]
                scores = inner_products(x[at : at + SLICE], y)
                same = asked["label"].to_numpy()[at : at + SLICE, None] == labels
                goals = near[at : at + SLICE]
                for place in range(max(1 if goal is None else len(goal) for goal in goals)):
                    if goals[0] is None:
                        allowed = same & (own[:, None] != ids)
                    else:
                        ends = [(-(-low * goal[place] // 100), high * goal[place] // 100) if place < len(goal) else (1, 0) for goal in goals]
                        least, most = np.array(ends, np.int64).T[:, :, None]
                        allowed = ~same & (scores >= least) & (scores <= most)
                    row, column = first_columns(scores, allowed, count)
                    found.append(pa.table({"anchor": own[row], "place": np.full(len(row), place, np.int32), "id": ids[column], "score": scores[row, column]}))
        return pa.concat_tables(found) if found else pa.table({name: pa.array([], kind) for name, kind in (("anchor", "int64"), ("place", "int32"), ("id", "int64"), ("score", "int64"))})

    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    matches = left.groupBy("a", "c").cogroup(right.groupBy("a", "c")).applyInArrow(meet, MATCH)
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """For each row that ``anchors`` marks and each of its positives, the best rows of other labels that are a bit less close.

    Scores are exact inner products of the components times ``scale``, rounded down; the highest come
    first, of equal ones those with the smaller key. Positives are the first ``positives`` other rows
    with the anchor's label. Negatives score from ``low`` to ``high`` percent of the positive's score; the
    first ``negatives`` are returned: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Labels and keys are whole numbers. Rows with a null key, label or vector take no part, nor do those with
    null or non-finite components; of rows that share a key, the least by label and vector does. Shorter vectors count as ending in zeros.
    """
    sound = F.col(vector).isNotNull() & F.forall(vector, lambda v: F.coalesce(F.abs(v.cast("double") * scale) < float("inf"), F.lit(False)))
    rows = (vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & sound)
            .select(F.col(key).cast("bigint").alias("id"), F.struct(F.col(label).cast("bigint").alias("label"), F.col(vector).cast("array<double>").alias("x"),
                                                                    F.coalesce(anchors, F.lit(False)).alias("asked")).alias("row")))
    rows = stored(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    sizes = rows.agg(F.count_if("asked"), F.count("*")).first()
    parts = tuple(max(1, -(-size // most)) for size, most in zip(sizes, (ANCHORS, CANDIDATES)))
    asked = rows.where("asked")
    first = stored(_best(asked.withColumn("near", F.lit(None).cast("array<bigint>")), rows, parts, positives, low, high, scale))
    goals = first.groupBy("anchor").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda x: x.score).alias("near"))
    found = _best(asked.join(goals, F.col("id") == F.col("anchor")), rows, parts, negatives, low, high, scale)
    known = first.select("anchor", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(known, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
