"""Exact batch nearest-neighbour retrieval with a metadata filter.

Every vector is a query; candidates are the other vectors that share its
group (the metadata filter) and its length. Similarity is cosine; ties go
to the smaller id.

Emitting every candidate pair as a row would grow with the square of a
group. Instead each group is cut into hash blocks of at most ``block_rows``
vectors; every (query block, candidate block) pair of a group meets in one
cogrouped pandas task that computes the block's similarity matrix with
numpy and keeps only each query's best ``k``. A final per-query window
merges the per-block winners (at most ``k`` per block). A hot group just
has more blocks: no task ever holds more than two blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUT_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("vec_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def _block_top_k(k: int):
    def run(queries: pd.DataFrame, cands: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or cands.empty:
            return pd.DataFrame({"query_id": pd.Series([], dtype="int64"), "vec_id": pd.Series([], dtype="int64"), "score": pd.Series([], dtype="float64")})
        q = np.vstack(queries["unit"].to_numpy()).astype(np.float64)
        c = np.vstack(cands["c_unit"].to_numpy()).astype(np.float64)
        qid = queries["id"].to_numpy(dtype=np.int64)
        cid = cands["c_id"].to_numpy(dtype=np.int64)
        sims = q @ c.T
        sims[qid[:, None] == cid[None, :]] = -np.inf
        take = min(k, len(cid))
        out_q, out_c, out_s = [], [], []
        # Order candidates by id once; a stable sort on -score then keeps the
        # smaller id first among equal scores.
        order = np.argsort(cid, kind="stable")
        cid_sorted = cid[order]
        sims = sims[:, order]
        for i in range(len(qid)):
            row = sims[i]
            best = np.argsort(-row, kind="stable")[:take]
            best = best[np.isfinite(row[best])]
            out_q.append(np.full(len(best), qid[i], dtype=np.int64))
            out_c.append(cid_sorted[best])
            out_s.append(row[best])
        return pd.DataFrame({"query_id": np.concatenate(out_q), "vec_id": np.concatenate(out_c), "score": np.concatenate(out_s)})

    return run


def retrieve_top_k(df: DataFrame, id_col: str, vector_col: str, group_col: str, k: int = 5, block_rows: int = 2048) -> DataFrame:
    """(query_id, rank, vec_id, score) for the ``k`` most similar candidates
    of every vector. Rows with a NULL or empty vector, zero norm or NULL
    group take no part."""
    norm = F.sqrt(F.aggregate(F.col("v"), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    valid = (
        df.select(F.col(id_col).alias("id"), F.col(group_col).alias("grp"), F.col(vector_col).alias("v"))
        .filter(F.col("v").isNotNull() & (F.size("v") > 0) & F.col("grp").isNotNull())
        .withColumn("norm", norm)
        .filter(F.col("norm") > 0)
        .select("id", "grp", F.size("v").alias("dim"), F.transform("v", lambda x: x.cast("double") / F.col("norm")).alias("unit"))
    )
    # Blocks per (group, length): one small aggregate, joined back after a size check.
    sizes = valid.groupBy("grp", "dim").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.withColumn("nb", F.greatest(F.ceil(F.col("n") / F.lit(block_rows)), F.lit(1)).cast("int"))
    from terrace.operators.relational import bounded_broadcast

    blocked = valid.join(bounded_broadcast(sizes.select("grp", "dim", "nb")), ["grp", "dim"]).withColumn(
        "blk", F.pmod(F.xxhash64("id"), F.col("nb")).cast("int")
    )
    partner = F.explode(F.sequence(F.lit(0), F.col("nb") - 1))
    queries = blocked.select("grp", "dim", F.col("blk").alias("qb"), partner.alias("cb"), "id", "unit")
    # Fresh names on the candidate side keep the two sides of this
    # self-cogroup apart for the analyzer.
    cands = blocked.select(
        F.col("grp").alias("c_grp"), F.col("dim").alias("c_dim"), partner.alias("c_qb"), F.col("blk").alias("c_cb"),
        F.col("id").alias("c_id"), F.col("unit").alias("c_unit"),
    )
    partial = (
        queries.groupBy("grp", "dim", "qb", "cb")
        .cogroup(cands.groupBy("c_grp", "c_dim", "c_qb", "c_cb"))
        .applyInPandas(_block_top_k(k), OUT_SCHEMA)
    )
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("vec_id").asc())
    return (
        partial.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )

