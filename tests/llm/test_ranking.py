"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np

from terrace.llm import ranking

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(CAPITALS))


def plain_rank(documents, queries, k):
    counts = [(id, Counter(terms(text))) for id, text in documents if id is not None]
    counts = [(id, c, c.total()) for id, c in counts if c]
    df = Counter(t for _, c, _ in counts for t in c)
    size, words = len(counts), sum(n for *_, n in counts)
    out = []
    for query, text in queries:
        scores = []
        for id, c, n in counts:
            m = 100 - 90 + 90 * n * size // words
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) & set(c))
            scores += [(-score, id)] if score > 0 else []
        out += [(query, rank, id, -score) for rank, (score, id) in enumerate(sorted(scores)[:k], 1) if query is not None]
    return sorted(out)


def test_ranks_equal_brute_force(spark, tmp_path, monkeypatch):
    rnd = random.Random(13)
    vocabulary = [f"W{i}" if i % 3 else f"é{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    sentence = lambda n: " -\x1f".join(rnd.choices(vocabulary, weights, k=n))
    documents = [(0, None), (1, ""), (2, "..!"), (3, "w1 W1\x7fw1"), (3, "w1 W1\x7fw1"), (None, "w1"), (4, "w1 " * 70_000)]
    documents += [(id, sentence(rnd.choice((1, 5, 60, 300)))) for id in range(5, 1500)]
    documents += [(id + 5000, documents[id][1]) for id in range(400, 700)]  # ties
    queries = [(0, None), (1, "?"), (2, "nowhere"), (None, "w1"), (3, "w1"), (3, "é0 é3 w7")] + [(id, sentence(rnd.choice((1, 4, 30)))) for id in range(4, 60)]
    monkeypatch.setattr(ranking, "SHARD_TEXTS", 150)
    monkeypatch.setattr(ranking, "QUERIES_AT_ONCE", 25)
    rnd.shuffle(documents)
    table = spark.createDataFrame([(*row, "x") for row in documents], "doc_id long, text string, score string").repartition(3)
    index = ranking.build_index(table, f"{tmp_path}/index")
    assert index.count() > 10
    got = ranking.rank(index, spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, doc_id int"), k=7)
    assert sorted(map(tuple, got.collect())) == plain_rank(documents, queries, 7)


def test_index_files_hold_few_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ranking, "SHARD_TEXTS", 10)
    table = spark.range(300).selectExpr("id as doc_id", "'some text' as text").coalesce(1)
    index = ranking.build_index(table, f"{tmp_path}/index")
    per_file = index.groupBy("_metadata.file_path").count().collect()
    assert sum(r["count"] for r in per_file) == 30 and max(r["count"] for r in per_file) <= ranking.FILE_SHARDS


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    ask = some.withColumnRenamed("doc_id", "item_id")
    assert ranking.rank(ranking.build_index(none, f"{tmp_path}/none"), ask).count() == 0
    assert ranking.rank(ranking.build_index(some, f"{tmp_path}/some"), ask.limit(0)).count() == 0


def test_blocks_that_cannot_matter_stay_compressed(monkeypatch):
    # One rare term settles the query; of the frequent term only blocks near its documents are read.
    texts = [f"common {'rare ' * 9 if i in (3, 5000) else 'filler'}" for i in range(8000)]
    row = ranking.index_shard(list(range(8000)), texts)
    values = {name: c[0].values if name not in ("docs", "counts") else c[0] for name, c in zip(row.schema.names, row.columns)}
    shard = ranking.Shard(values, lambda count, length: 10**9 * count // (1000 * count + 80 * length))
    place = {t: i for i, t in enumerate(values["terms"].to_pylist())}
    read, postings = [], shard.postings
    monkeypatch.setattr(shard, "postings", lambda blocks: read.append(len(blocks)) or postings(blocks))
    ask = np.array([place["common"], place["rare"]]), np.array([1, 5000])
    docs, scores = shard.search(*ask, least=10**9)
    assert docs.tolist() == [3, 5000] and sum(read) == 3 and len(set(scores.tolist())) == 1
