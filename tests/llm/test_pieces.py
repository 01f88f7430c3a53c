"""Token counts against the sentencepiece library's own tokens."""

import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from terrace.llm.pieces import PieceCounter, default_model, token_count
from terrace.llm.queries import token_counts


@pytest.fixture(scope="module")
def library():
    processor = sentencepiece.SentencePieceProcessor(model_file=default_model())
    return lambda texts: [len(ids) for ids in processor.encode([text or "" for text in texts])]


def test_counts_equal_the_library(library):
    rnd = random.Random(12)
    mixed = lambda alphabet, size: "".join(rnd.choice(alphabet) for _ in range(rnd.randrange(size)))
    texts = [None, "", " ", "\0", "▁", "a", "<s></s><unk><0x41>", "①" * 5, "日本語のテキスト" * 9, "ÁÁﬁ"]
    texts += [" " * n + word for n in range(70) for word in ("", "a", "erm", "①")]
    texts += [mixed("  ▁aeinrstho-=_.0123ABéßж日①\n\t\U0001f600", 60) for _ in range(4000)]
    texts += [mixed("aeinrsthol", 200) for _ in range(1000)] + [mixed(list(map(chr, range(0x20, 0x2000))), 60) for _ in range(1000)]
    counter = PieceCounter(default_model())
    assert counter.count(texts) == library(texts)
    assert counter.count(texts[:500]) == library(texts[:500])  # now from remembered words


def test_very_long_texts_and_words(library):
    rnd = random.Random(13)
    words = " ".join("".join(rnd.choices("aeinrst", k=rnd.randrange(1, 9))) for _ in range(300_000))
    texts = [words, " " * 200_000, "a" * 200_000, "-" * 200_000, " word" * 300_000, "".join(rnd.choices("aeinrsthol", k=20_000))]
    assert PieceCounter(default_model()).count(texts) == library(texts)


def test_columns_and_tables(spark, library, tmp_path):
    rows = [(1, "x", "some words"), (1, "x", "some words"), (None, None, None), (4, "y", "")]
    table = spark.createDataFrame(rows, "doc_id long, n_tokens string, text string")
    assert [r[0] for r in table.select(token_count()(F.col("text"))).collect()] == library([r[2] for r in rows])
    table.write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, token_counts(spark, str(tmp_path), limit=1).collect()), key=str)
    assert got == [(1, 10, 2, True), (1, 10, 2, True), (4, 0, 0, False), (None, 0, 0, False)]
    table.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert token_counts(spark, f"{tmp_path}/none").count() == 0
