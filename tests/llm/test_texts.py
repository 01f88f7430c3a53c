"""Operators on single texts against plain versions of the same rules."""

import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from terrace.llm import bpe, language, quality
from terrace.llm.secrets import find_secrets, redacted, scanner

# Made up for these tests; none is a real credential.
PARTS = ["token", "secret", "PassWord", "api_key", " ", ":", "=", "'", '"', "abc", "deadbeef0123456789abcdef", "AKIA", "ABCDEFGH12345678", "é", "0123", "K", "\n"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def plain_secrets(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(found)]


def test_secrets_equal_regular_expressions():
    rnd = random.Random(1)
    for _ in range(5000):
        text = "".join(rnd.choice(PARTS) for _ in range(rnd.randint(0, 14)))
        assert scanner().spans(text) == plain_secrets(text)


def test_secrets_column_and_redaction(spark):
    rows = [(1, None), (2, ""), (3, "é token: abcdef ok"), (4, "gh" + "p_" + "A1b2" * 10)]
    df = spark.createDataFrame(rows, "id long, spans string").select("id", find_secrets()(F.col("spans")).alias("s"))
    got = {r.id: (len(r.s.spans), r.s.clean) for r in df.collect()}
    assert got == {1: (0, None), 2: (0, ""), 3: (1, "é [assign] ok"), 4: (1, "[code_host]")}
    assert redacted("abcdef", [("x", 1, 4), ("y", 2, 5)]) == "a[x]f"


def test_private_keys_are_redacted_whole():
    # Made up for this test: random characters in the form of a key, not a real one.
    rnd = random.Random(5)
    line = lambda n: "".join(rnd.choice("ABCDwxyz0189+/") for _ in range(n))
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    body = "\n".join([*(line(64) for _ in range(12)), line(20) + "=="])
    clean = lambda text: redacted(text, scanner().spans(text))
    for between in (f"\n{body}\n", f"\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n{body}\n", "\\n" + body.replace("\n", "\\n") + "\\n", "\n> " + body.replace("\n", "\n> ") + "\n> "):
        assert clean(f"é before {begin}{between}{end} after {begin}{between}{end}.") == "é before [private_key] after [private_key]."
    assert clean(f"cut: {begin}\n{body}") == "cut: [private_key]"
    assert clean(f"cut: {begin}\n{body[:300]}\n\n-- \nnext") == "cut: [private_key]\n\n-- \nnext"
    assert clean(f"the line {begin} opens a key") == "the line [private_key] opens a key"


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.vocabulary(bpe.default_vocabulary())


def test_tokens_equal_the_library_and_survive_edits(vocabulary):
    other = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})
    rnd = random.Random(2)
    parts = ["a", "b", "ing", "  ", " ", "\n", "é", "漢", "🙂", "0", "the", "'s", "'", "!", "==", "th", "er", "<|endoftext|>"]
    for _ in range(1500):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 25)))
        ids = vocabulary.encode(text)
        assert ids.tolist() == other.encode_ordinary(text) and vocabulary.decode(ids) == text.encode()
        encoding = bpe.EditableEncoding(vocabulary, text)
        for _ in range(3):
            a = rnd.randint(0, len(text))
            b, new = rnd.randint(a, min(len(text), a + 3)), rnd.choice(["", " ", "the", "!!", "'s", " x"])
            encoding.replace(a, b, new)
            text = text[:a] + new + text[b:]
            assert encoding.ids == other.encode_ordinary(text)


def test_appending_to_a_long_piece_continues_it(vocabulary, monkeypatch):
    other = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})
    work, extend = [], vocabulary.extend
    monkeypatch.setattr(vocabulary, "extend", lambda data, last, *a: (work.append(len(data) - len(last)), extend(data, last, *a)))
    rnd, text, encoding = random.Random(3), "", bpe.EditableEncoding(vocabulary)
    for _ in range(300):
        new = "".join(rnd.choice("abcdeinghté") for _ in range(10))
        encoding.append(new)
        text += new
        assert encoding.ids == other.encode_ordinary(text)
    assert sum(work) == len(text.encode())
    for new in rnd.choices(["a", "ing", " ", "  ", "\n", "!", "'", "s", "0", "é x", ""], k=500):
        encoding.append(new)
        text += new
        assert encoding.ids == other.encode_ordinary(text)


def test_languages_of_held_out_texts(spark):
    rnd = random.Random(4)
    syllables = {"en": ["the", "ing", "and", "er", "ou"], "de": ["sch", "ung", "ei", "ü", "cht"], "ru": ["про", "ст", "ова", "ние"]}
    rows = [(k, " ".join("".join(rnd.choice(s) for _ in range(3)) for _ in range(30))) for k, s in syllables.items() for _ in range(40)]
    df = spark.createDataFrame(rows, "lang string, text string")
    predict = language.identify(language.learn_profiles(df.limit(100)))
    odd = spark.createDataFrame([("und", None), ("und", ""), ("und", "12 !? 34")], "lang string, text string")
    got = df.unionByName(odd).select("lang", predict(F.col("text")).alias("p")).collect()
    assert all(r.lang == r.p.lang_pred and 0 <= r.p.score <= 1 for r in got)


def test_nothing_to_learn_languages_from(spark):
    assert language.learn_profiles(spark.createDataFrame([(None, "a")], "lang string, text string")) == {}


def test_statistics_of_odd_texts(spark):
    texts = [None, "", " \n\n ", "a b c d e f a b c d e", "x\nx\n\n\n#y"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = [tuple(r.s)[:5] for r in df.select("i", quality.text_statistics(F.col("text")).alias("s")).orderBy("i").collect()]
    assert got == [(0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (11, 11, 0, 0, 10), (3, 4, 1, 1, 0)]


def test_trees_learn_and_keep_their_constraints():
    rng = np.random.default_rng(0)
    x = rng.random((6000, 3))
    y = (rng.random(6000) < 1 / (1 + np.exp(12 * (x[:, 0] - 0.5) - 6 * np.sin(6 * x[:, 1])))).astype(float)
    model = quality.BoostedTrees([-1, 0, 0]).fit(x[:4000], y[:4000])
    assert ((model.score(x[4000:]) > 0.5) == (y[4000:] > 0.5)).mean() > 0.8
    line = np.tile(x[:200, None], (1, 50, 1))
    line[:, :, 0] = np.linspace(0, 1, 50)
    scores = model.score(line.reshape(-1, 3)).reshape(200, 50)
    assert (np.diff(scores, axis=1) <= 1e-12).all()
