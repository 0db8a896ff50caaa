"""Groups near-equal embedding vectors by searching robust-pruned graphs of overlapping clusters."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.components import connected
from sparkmart.llm.frames import stored

SAMPLE = 20_000  # vectors that the cluster centres are fitted on
SHARD = 1_000  # vectors of a cluster, or of a part of a large one
OVERLAP = 2
CENTRES = 4_096
DEGREE, NEAREST, RANDOM, BEAM = 24, 40, 16, 32


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def centres(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means."""
    rng = np.random.default_rng(7)
    found = sample[rng.choice(len(sample), min(count, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([(sample[at : at + 2_000] @ found.T).argmax(1) for at in range(0, len(sample), 2_000)])
        total = np.zeros_like(found)
        np.add.at(total, nearest, sample)
        size = np.linalg.norm(total, axis=1, keepdims=True)
        found = np.where(size > 1e-9, total / np.maximum(size, 1e-9), found)
    return found


def pruned_graph(x: np.ndarray, slack: float = 1.2) -> np.ndarray:
    """Edges (rows of two positions): each vector's nearest and some random ones, without those that a kept one leads to."""
    n = len(x)
    rng = np.random.default_rng(n)
    edges = []
    for at in range(0, n, 500):
        own = np.arange(at, min(at + 500, n))
        near = x[own] @ x.T
        near[np.arange(len(own)), own] = -2
        k = min(NEAREST, n - 1)
        some = np.concatenate([np.argpartition(-near, k - 1, axis=1)[:, :k], rng.integers(0, n, (len(own), RANDOM))], axis=1)
        far = 1 - np.take_along_axis(near, some, 1)
        order = far.argsort(1)
        some, far = np.take_along_axis(some, order, 1), np.take_along_axis(far, order, 1)
        between = 1 - np.einsum("nid,njd->nij", x[some], x[some])
        open_, kept = some != own[:, None], np.zeros(some.shape, bool)
        for i in range(some.shape[1]):
            kept[:, i] = open_[:, i] & (kept.sum(1) < DEGREE)
            open_ &= ~(kept[:, i, None] & (slack * between[:, i] <= far))
        row, column = np.nonzero(kept)
        edges.append(np.column_stack([own[row], some[row, column]]))
    return np.concatenate(edges)


def range_search(x: np.ndarray, edges: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions with a cosine of ``least`` or more that a greedy search finds.

    Every vector is searched for from the medoid. The search goes on from the best vectors
    seen, ``BEAM`` of them and all that are in range, until none of those is left.
    """
    n = len(x)
    both = np.unique(np.concatenate([edges, edges[:, ::-1]]), axis=0)
    degree = np.bincount(both[:, 0], minlength=n)
    first, target = np.cumsum(degree) - degree, both[:, 1]
    medoid = int((x @ x.sum(0)).argmax())
    found = []
    for at in range(0, n, 250):
        query = x[at : at + 250]
        near = np.full((len(query), n), -2, np.float32)
        near[:, medoid] = query @ x[medoid]
        done = np.zeros(near.shape, bool)
        active = np.arange(len(query))
        while len(active):
            seen = near[active]
            last = np.minimum(np.partition(seen, n - min(BEAM, n), axis=1)[:, n - min(BEAM, n)], least - 1e-4)
            row, node = np.nonzero((seen >= np.maximum(last, -1.5)[:, None]) & ~done[active])
            active, row = active[np.unique(row)], active[row]
            done[row, node] = True
            size = degree[node]
            new = target[np.repeat(first[node] - np.cumsum(size) + size, size) + np.arange(size.sum())]
            row = np.repeat(row, size)
            pair = np.unique((row * n + new)[near[row, new] < -1.5])
            row, new = np.divmod(pair, n)
            for a in range(0, len(row), 100_000):
                some = slice(a, a + 100_000)
                near[row[some], new[some]] = np.einsum("nd,nd->n", query[row[some]], x[new[some]])
        row, node = np.nonzero(near >= least - 1e-4)
        found.append(np.column_stack([row + at, node]))
    pairs = np.concatenate(found)
    pairs = np.unique(np.sort(pairs[pairs[:, 0] != pairs[:, 1]], axis=1), axis=0)
    return pairs[:, 0], pairs[:, 1]


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.9) -> DataFrame:
    """Links vectors whose cosine is at least ``least`` and groups what is linked.

    Returns ``key``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest key
    reachable) and ``kept`` (whether that is the row's own). Null and zero vectors, and those with
    null or non-finite components, link with nothing. Equal vectors are searched for once.
    Each vector joins its two nearest clusters; a large cluster is cut into parts that meet in pairs.
    Keys are unique; a row without one is left out.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("x"))
    sound = F.expr("coalesce(size(x) > 0 and forall(x, v -> v is not null and abs(v) < double('infinity')) and exists(x, v -> v <> 0), false)")
    named = stored(rows.select("id", F.when(sound, F.xxhash64("x")).alias("same"), F.when(sound, F.col("x")).alias("x")))
    classes = stored(named.where("same is not null").groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("x").alias("x")))
    total = classes.count()
    if total:
        links, counts = _linked(classes, total, least)
        groups = connected(links)
        classes = (classes.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
                   .select(F.col("same").alias("known"), (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    else:
        classes = classes.select(F.col("same").alias("known"), F.lit(0).alias("n_links"), F.col("id").alias("component_id"))
    return (named.select("id", "same").join(stored(classes), F.col("same") == F.col("known"), "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))


def _linked(classes: DataFrame, total: int, least: float) -> tuple[DataFrame, DataFrame]:
    """Links (``a``, ``b``) that join up what is near, and each vector's ``linked`` number of others."""
    spark = classes.sparkSession
    sample = np.array([row.x for row in classes.select("x").sample(min(1.0, SAMPLE / total), seed=3).limit(2 * SAMPLE).collect()] or [classes.first().x])
    middle = spark.sparkContext.broadcast(centres(unit(sample), max(1, min(CENTRES, total // SHARD))))

    @F.pandas_udf("array<int>")
    def clusters(x: pd.Series) -> pd.Series:
        near = unit(np.stack(x)) @ middle.value.T
        return pd.Series(list(np.argsort(-near, axis=1)[:, :OVERLAP].astype(np.int32)))

    placed = stored(classes.select("id", "copies", "x", clusters("x").alias("near")))
    sizes = placed.select(F.explode("near").alias("cluster")).groupBy("cluster").agg(F.ceil(F.count("*") / (2 * SHARD)).cast("int").alias("parts"))
    dealt = (placed.select("*", F.explode("near").alias("cluster")).join(F.broadcast(sizes), "cluster")  # at most CENTRES rows
             .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
             .withColumn("shard", F.expr("transform(sequence(0, parts - 1), p -> concat_ws(':', cluster, least(part, p), greatest(part, p)))")))
    members = stored(dealt.groupBy("id").agg(F.any_value("copies").alias("copies"), F.any_value("x").alias("x"), F.flatten(F.collect_list("shard")).alias("shards")))
    shards = members.select("id", "copies", "x", "shards", F.explode("shards").alias("shard"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["id"].to_numpy()
        edges = pruned_graph(unit(np.stack(rows["x"]))) if len(ids) > 1 else np.zeros((0, 2), int)
        return pd.DataFrame({"id": ids, "next": [ids[x] for x in np.split(edges[:, 1], np.searchsorted(edges[:, 0], np.arange(1, len(ids))))]})

    graph = stored(shards.groupBy("shard").applyInPandas(build, "id bigint, next array<bigint>")
                   .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("next"))).alias("next")))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        ids, copies, x = rows["id"].to_numpy(), rows["copies"].to_numpy(), unit(np.stack(rows["x"]))
        near, shard = np.concatenate(list(rows["next"])).astype(np.int64), rows["shard"].iloc[0]
        start = np.repeat(np.arange(len(ids)), rows["next"].map(len))
        place = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
        a, b = range_search(x, np.column_stack([start, place])[ids[place] == near], least) if len(ids) > 1 else (np.zeros(0, int),) * 2
        cosine = np.concatenate([np.zeros(0), *(np.einsum("nd,nd->n", x[a[i : i + 50_000]], x[b[i : i + 50_000]]) for i in range(0, len(a), 50_000))])
        a, b = a[cosine >= least], b[cosine >= least]
        shared = [sorted(map(str, x)) for x in rows["shards"]]  # a pair that meets in several shards counts in the first
        mine = np.array([min(set(shared[i]).intersection(shared[j])) == shard for i, j in zip(a, b)], bool)
        linked = np.bincount(a[mine], copies[b[mine]], len(ids)) + np.bincount(b[mine], copies[a[mine]], len(ids))
        low = np.arange(len(ids))
        while len(a):  # the lowest position that each one reaches
            new = low.copy()
            np.minimum.at(new, a, low[b])
            np.minimum.at(new, b, low[a])
            new = new[new]
            if (new == low).all():
                break
            low = new
        return pd.DataFrame({"id": ids, "linked": linked.astype(np.int64), "low": ids[low]})

    found = stored(shards.join(graph, "id").groupBy("shard").applyInPandas(search, "id bigint, linked bigint, low bigint"))
    return found.where("low < id").select(F.col("low").alias("a"), F.col("id").alias("b")), found.groupBy("id").agg(F.sum("linked").alias("linked"))


def link_recall(vectors: DataFrame, found: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.9, queries: int = 500) -> float:
    """The share of true links that ``found`` counts for a sample of vectors, each compared with all others in blocks."""
    drawn = vectors.where(F.col(vector).isNotNull()).orderBy(F.xxhash64(key)).select(key, vector).limit(queries).collect()
    asked = np.array([row[1] for row in drawn], float)
    good = np.isfinite(asked).all(1) & (asked != 0).any(1)
    ids, asked = [row[0] for row, ok in zip(drawn, good) if ok], unit(asked[good])

    @F.pandas_udf("array<bigint>")
    def near(x: pd.Series) -> pd.Series:
        block = np.stack(x).astype(float)
        ok = np.isfinite(block).all(1) & (block != 0).any(1)
        hits = unit(np.where(ok[:, None], block, 1)) @ asked.T >= least
        return pd.Series([np.array(ids, np.int64)[row] if good else np.zeros(0, np.int64) for row, good in zip(hits, ok)])

    true = vectors.where(F.col(vector).isNotNull()).select(F.explode(near(vector)).alias("asked")).groupBy("asked").agg((F.count("*") - 1).alias("links"))
    both = true.join(found, F.col("asked") == F.col(key)).agg(F.sum("n_links"), F.sum("links")).first()
    return both[0] / both[1] if both[1] else 1.0
