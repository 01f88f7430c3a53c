"""The quality query's counts and rules against a plain version."""

import random
import re

import numpy as np

from terrace.llm.quality import FEATURES, learn_quality
from terrace.llm.queries import document_quality

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words, seen, lines = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            lines += line in seen
            seen.add(line)
    places = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i : i + 5]), []).append(i)
    repeated = {i + j for found in places.values() if len(found) > 1 for i in found for j in range(5)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, lines, len(repeated), failed


def test_counts_and_rules(spark, scratch):
    rnd = random.Random(1)
    texts = [None, "", " \n\t", "a b c d e " * 40, "é\xa0ß " * 12, "same line here\n" * 9, "x" * 200_000, "#*$ <a> | b&c %\n\n \n"]
    for _ in range(150):
        words = [rnd.choice(("one", "two", "#x", "ü", "\n", "\n\n", "w%d" % rnd.randrange(50))) for _ in range(rnd.randrange(90))]
        texts.append(" ".join(words + words[: rnd.choice((0, 0, 7))]))
    rows = [(i, text, -1) for i, text in enumerate(texts)] + [(0, None, -1), (None, "some words " * 8, -1)]
    spark.createDataFrame(rows, "doc_id long, text string, label int").write.parquet(f"{scratch}/documents.parquet")
    for name, labels in (("some", [(i, i % 2, 0) for i in range(0, 150, 3)] + [(3, None, 0), (999, 1, 0)]), ("none", [])):
        folder = f"{scratch}/{name}"
        spark.read.parquet(f"{scratch}/documents.parquet").write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        got = document_quality(spark, folder).collect()
        columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
        assert sorted((str(r.doc_id), *(r[c] for c in columns)) for r in got) == sorted((str(i), *plain_counts(t)) for i, t, _ in rows)
        assert all(r.kept is not None and not (r.kept and r.base_failed) for r in got)
        assert labels or all(r.kept != r.base_failed for r in got)


def test_every_labelled_row_counts(spark):
    # The bad rows stand out by their share of symbols; 30 of 40,000 good ones do, too.
    part = lambda n, label, share: spark.range(n).selectExpr(f"array({share}{', id % 7 / 7D' * (len(FEATURES) - 1)}) as features", f"{label} as label")
    rows = part(39_970, 1, "0.1D").union(part(30, 1, "0.9D")).union(part(10_000, 0, "0.9D"))
    model, limit = learn_quality(rows)
    assert np.isclose(model.start, np.log(40_001 / 10_001))
    scores = model.score(np.array([[share] + [0.5] * (len(FEATURES) - 1) for share in (0.1, 0.9)]))
    assert scores[0] > 0.95 and scores[1] < 0.05
    # 30 of 40,000 good rows have the lower score: less than one in 500.
    assert scores[1] < limit < scores[0] + 0.01


def test_empty_tables(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert document_quality(spark, scratch).count() == 0
