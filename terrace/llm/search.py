"""Exact top-k by inner product: ball-tree branch and bound per shard.

Vectors are dealt into shards, and each shard builds a ball tree in its task. A
query visits the tree's balls by the greatest inner product that each could
hold, and stops when that is below its k-th best score so far. Queries first
search one shard; the k-th score found there is handed to all other shards,
which then skip most of their balls.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.llm.common import saved

SHARD_ROWS = 4096
BLOCK_QUERIES = 4096
LEAF_ROWS = 128
EXACT = 2.0**53  # integers up to here are exact as doubles


def whole_components(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of every component; null if the vector is null or holds a
    null or non-finite component."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~F.coalesce(bad, F.lit(True)), F.transform(wide, lambda x: F.floor(x * scale)))


def _matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Vectors as rows, shorter ones filled with zeros."""
    rows = column.to_pylist()
    width = max([width, *map(len, rows)])
    return np.array([row + [0] * (width - len(row)) for row in rows], np.int64).reshape(len(rows), width)


def ball_tree(vectors: np.ndarray) -> tuple[np.ndarray, list[slice], np.ndarray, np.ndarray]:
    """Order of the vectors, and the leaves with their centres and radii. A ball is
    halved across the line between two distant members."""
    order, leaves, todo = np.arange(len(vectors)), [], [(0, len(vectors))]
    while todo:
        low, high = todo.pop()
        if high - low <= LEAF_ROWS:
            leaves.append(slice(low, high))
            continue
        own = vectors[order[low:high]]
        one = own[np.square(own - own[0]).sum(axis=1).argmax()]
        other = own[np.square(own - one).sum(axis=1).argmax()]
        order[low:high] = order[low:high][np.argsort(own @ (other - one), kind="stable")]
        middle = (low + high) // 2
        todo += [(low, middle), (middle, high)]
    centres = np.array([vectors[order[leaf]].mean(axis=0) for leaf in leaves])
    radii = np.array([np.sqrt(np.square(vectors[order[leaf]] - c).sum(axis=1).max()) for leaf, c in zip(leaves, centres)])
    return order, leaves, centres, radii


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> Iterator[tuple]:
    """(query, id, score) of each query's k best other rows that score at least
    ``floor``; ties go to the smaller id."""
    small = float(np.abs(vectors.astype(float)).max(initial=0)) * float(np.abs(queries.astype(float)).max(initial=0)) * vectors.shape[1] < EXACT
    kind = np.float64 if small else np.int64  # doubles multiply much faster
    order, leaves, centres, radii = ball_tree(vectors.astype(np.float64))
    vectors, ids, asked = vectors[order].astype(kind), ids[order], queries.astype(kind)
    bounds = queries @ centres.T + np.linalg.norm(queries.astype(float), axis=1)[:, None] * radii
    bounds += 1e-6 * (1 + np.abs(bounds))  # rounding must not hide a tie
    visit = np.argsort(-bounds, axis=1, kind="stable")
    best = [(np.zeros(0, np.int64), np.zeros(0, kind))] * len(queries)
    kth, active = floor.astype(float), np.arange(len(queries))
    for turn in range(len(leaves)):
        leaf_of = visit[active, turn]
        open_ = bounds[active, leaf_of] >= kth[active]
        active, leaf_of = active[open_], leaf_of[open_]  # later balls have lower bounds still
        if not len(active):
            break
        for leaf in np.unique(leaf_of):
            who, part = active[leaf_of == leaf], leaves[leaf]
            for query, scores in zip(who, asked[who] @ vectors[part].T):
                good = np.flatnonzero((scores >= kth[query]) & (ids[part] != query_ids[query]))
                if len(good):
                    found, values = (np.concatenate(x) for x in zip(best[query], (ids[part][good], scores[good])))
                    first = np.lexsort((found, -values))[:k]
                    best[query] = found[first], values[first]
                    if len(first) == k:
                        kth[query] = max(kth[query], float(values[first[-1]]))
    for query, (found, values) in zip(query_ids.tolist(), best):
        yield from ((query, int(i), int(v)) for i, v in zip(found, values))


def top_k(vectors: DataFrame, queries: Column, id: str = "vec_id", vector: str = "vector", k: int = 20) -> DataFrame:
    """query_id, rank, ``id`` and score of the k best other rows for each row where
    ``queries`` holds (all, if there are fewer).

    ``vector`` holds integers, as from ``whole_components``; null vectors take no part and
    shorter ones count as filled with zeros. All queries meet all shards, in
    blocks: the work grows with queries times rows, its memory does not.
    """
    rows = saved(vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector"), queries.alias("asks")).where("vector is not null"))
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    asked = rows.where("asks").select("id", "vector", "shard")
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)))

    def search(key, shard: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if len(shard) and len(block):
            own = _matrix(shard["vector"])
            want = _matrix(block["vector"], own.shape[1])
            own = np.pad(own, ((0, 0), (0, want.shape[1] - own.shape[1])))
            found = list(search_shard(shard["id"].to_numpy(), own, block["id"].to_numpy(), want, block["floor"].to_numpy(), k))
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("query_id", "id", "score"), columns)})

    up_to = lambda n: F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))
    dealt = rows.select("id", "vector", "shard", F.explode(up_to(blocks)).alias("block")).groupBy("shard", "block")

    def run(questions: DataFrame) -> DataFrame:
        questions = questions.toDF(*questions.columns)  # both sides come from the same rows
        return saved(dealt.cogroup(questions.groupBy("shard", "block")).applyInArrow(search, "query_id long, id long, score long"))

    least = -(2.0**63)
    first = run(asked.withColumn("floor", F.lit(least)))
    floors = first.groupBy("query_id").agg(F.min("score").alias("low"), F.count("*").alias("n"))
    informed = asked.join(floors, asked["id"] == floors["query_id"], "left").select(
        "id", "vector", "block", F.when(F.col("n") >= k, F.col("low").cast("double")).otherwise(least).alias("floor"),
        F.explode(F.filter(up_to(shards), lambda s: s != F.col("shard"))).alias("shard"),
    )
    found = first.unionByName(run(informed)) if shards > 1 else first
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id), "score")
