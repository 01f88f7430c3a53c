"""Operators on whole tables against brute force over small rows."""

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from terrace.llm.mixing import curriculum, mix, source_targets
from terrace.llm.queries import source_mix
from terrace.llm.search import top_k, whole_components
from terrace.llm.simhash import fingerprint, golay_keys, near_duplicates, near_links


def test_fingerprints_within_three_bits_share_a_key():
    rng = np.random.default_rng(1)
    one = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    other = one.copy()
    for _ in range(3):
        other ^= np.uint64(1) << rng.integers(0, 64, 3000, dtype=np.uint64)
    keys = {}
    for row, key in zip(*map(np.ndarray.tolist, golay_keys(np.concatenate([one, other])))):
        keys.setdefault(row, set()).add(key)
    assert all(keys[i] & keys[i + 3000] for i in range(3000))


def test_links_count_the_top_bit_like_any_other():
    for bits in ([63], [63, 0], [63, 0, 40]):
        pair = np.array([0x1234, 0x1234 ^ sum(1 << b for b in bits)], np.uint64).view(np.int64)
        assert len(list(near_links(pair, 3))) == 1
    assert not list(near_links(np.array([0, 1 << 63 | 0b111], np.uint64).view(np.int64), 3))


def test_near_duplicates_equal_all_pairs(spark):
    rnd = random.Random(6)
    base = [[rnd.choice("abcdefghij") * 3 for _ in range(rnd.randint(0, 150))] for _ in range(15)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One word"), (4, "one WORD")]
    for id in range(5, 120):
        words = list(rnd.choice(base))
        if words and rnd.random() < 0.6:
            words[rnd.randrange(len(words))] = "new"
        rows.append((id, " ".join(words)))
    prints = {i: fingerprint(t) for i, t in rows}
    root = {i: i for i in prints}
    for i in prints:
        for j in prints:
            if (prints[i] ^ prints[j]).bit_count() <= 3 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    df = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, print int")
    assert {r.doc_id: r.component for r in near_duplicates(df).collect()} == root


def test_targets_share_the_total_and_respect_the_limit(spark):
    sizes = {"a": 10, "b": 1000, "c": 0, "d": 5, None: 300}
    sized = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r.source: r.target for r in source_targets(sized, (1, 2, 3), 3).collect()}
    assert abs(sum(got.values()) - 1315) < 1e-6 and got["a"] == 30 and got["c"] == 0 and got["d"] == 15
    assert abs(got[None] - min(900, got["b"])) < 1e-6  # both weigh 2


def test_mix_comes_near_its_targets(spark):
    rnd = random.Random(8)
    rows = [(i, rnd.choice(["x", "y", "y", "y", None]), " w" * rnd.randint(0, 40), "z") for i in range(3000)] + [(9999, "x", None, "z")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, row string")
    mixed = mix(df)
    sources = mixed.groupBy("rank").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most"))
    assert all(abs(r.taken - r.target) <= 40 and r.most <= 3 for r in sources.collect())
    trained = curriculum(mixed)
    assert trained.columns == df.columns and trained.count() == mixed.agg(F.sum("copies")).first()[0]


def test_source_mix_places_documents_as_the_curriculum_does(spark, scratch):
    rnd = random.Random(9)
    rows = [(i, rnd.choice(["x", "y", "y", "y", "z", None]), "w " * rnd.randint(1, 40)) for i in range(2000)]  # empty texts could tie
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{scratch}/documents.parquet")
    order = [r.doc_id for r in curriculum(mix(spark.read.parquet(f"{scratch}/documents.parquet"))).collect()]
    got = source_mix(spark, scratch).collect()
    assert len(got) == 2000 and all(r.taken == r.size * len(r.training_places) for r in got)
    assert sorted((place, r.doc_id) for r in got for place in r.training_places) == list(enumerate(order))


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(9)
    rows = [(i, rng.normal(size=8).round(1).tolist()) for i in range(5000)]
    rows += [(5000, None), (5001, [1.0, None] + [0.0] * 6), (5002, [float("nan")] * 8), (5003, [float("inf")] * 8), (5020, rows[20][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", whole_components(F.col("embedding")).alias("v"))
    got = {}
    for r in top_k(df, F.col("vec_id") % 500 == 20, vector="v", k=7).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows if i < 5000 or i == 5020}
    for query in (i for i in whole if i % 500 == 20):
        best = sorted(((-int(whole[query] @ v), i) for i, v in whole.items() if i != query))[:7]
        assert got.pop(query) == {n + 1: (i, -s) for n, (s, i) in enumerate(best)}
    assert not got


def test_pipeline_on_odd_documents(spark, scratch):
    text = "the quick brown fox jumps over the lazy dog near the old river bank"
    rows = [(1, text, "en", "a", 1), (2, text, "en", "b", 1), (3, None, None, None, None), (4, "", "en", "a", 0), (5, "der alte mann und das meer token: abcdefgh", "de", None, 9)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    kept = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in kept} <= {1, 5} and all(r.n_tokens == len(r.tokens) > 0 for r in kept)


def test_unlabelled_documents_stay_if_they_have_letters(spark):
    rows = [(1, "some words", None), (2, "12 !? 34", None), (3, None, None), (4, "", None), (5, "слово", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 5}


def test_documents_go_by_their_predicted_language(spark):
    texts = {"en": "the old man looked at the river and then he went home with his friend", "de": "der alte Mann ging mit seinem Freund über die Brücke und dann nach Hause"}
    rows = [(i, texts[lang] + f" {i}", lang if i < 30 else None) for i, lang in enumerate(["en", "de"] * 20)] + [(99, "?!", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert found == {i: ("en", "de")[i % 2] for i in range(40)}
    german = corpus_pipeline.keep_known_languages(spark, docs, "", languages=["de"]).collect()
    assert {r.doc_id for r in german} == set(range(1, 40, 2))


def test_one_row_of_each_near_duplicate_group_stays(spark):
    text = "the quick brown fox jumps over the lazy dog near the old river bank"
    other = "completely different words about ships and harbours in a northern winter storm"
    rows = [(5, text, 1), (5, text, 1), (5, other, 2), (4, other, 3), (None, text, 4), (None, "a third one without any id stays", 5), (7, None, 6), (6, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.key for r in kept.collect()) == [1, 3, 5, 7]


def test_tokens_keep_the_order_of_the_written_files(spark, scratch):
    rows = [(i, "word " * (1 + 400 * (i // 100 % 3)), "a") for i in range(900)]  # files of very different size
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartitionByRange(9, "doc_id").sortWithinPartitions("doc_id")
    docs.write.option("maxRecordsPerFile", 40).parquet(f"{scratch}/mix")
    tokens = corpus_pipeline.tokenize(spark, spark.read.parquet(f"{scratch}/mix"), "")
    tokens.write.parquet(f"{scratch}/tokens")
    assert [r.doc_id for r in spark.read.parquet(f"{scratch}/tokens").orderBy("position").collect()] == list(range(900))


def test_stages_keep_columns_of_any_name_and_accept_empty_tables(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long, row string, key int, _lang int, print int, size string"
    rows = [(1, "some words to keep here", "en", "a", 23, "r", 1, 2, 3, "s"), (2, "wenige andere Worte", "de", None, None, None, None, None, None, None)]
    for given in (rows, []):
        docs = spark.createDataFrame(given, schema)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, "")
            assert out.columns == docs.columns and (given or not out.count())
        assert corpus_pipeline.tokenize(spark, docs, "").count() == len(given)
