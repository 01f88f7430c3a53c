"""Repeated strings against a plain scan over all starts."""

import random

from terrace.llm.repeats import without_repeats


def plain(rows, depth):
    seen, out = set(), {}
    for id, text in sorted(rows):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - depth + 1):
            if data[at : at + depth] in seen:
                covered[at : at + depth] = b"\1" * depth
            seen.add(data[at : at + depth])
        spans = sum(covered[i] and (i == 0 or not covered[i - 1]) for i in range(len(data)))
        out[id] = (len(data), sum(covered), spans, bytes(b for b, c in zip(data, covered) if not c))
    return out


def test_removes_exactly_what_started_earlier(spark):
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdeé ") for _ in range(rnd.randint(1, 9)))
    base = [" ".join(word() for _ in range(rnd.randint(0, 90))) for _ in range(12)]
    rows = [(0, None), (1, ""), (2, "x" * 99), (3, "x" * 100), (4, "x" * 350), (5, "ab" * 400)]
    for id in range(6, 90):
        text = rnd.choice(base)
        if rnd.random() < 0.7:  # a changed copy, made up for this test
            at = rnd.randint(0, len(text))
            text = text[:at] + word() + text[at + rnd.randint(0, 3) :] + rnd.choice(base)[: rnd.randint(0, 300)]
        rows.append((id, text))
    df = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, low string").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(df).collect()}
    assert got == plain(rows, 100)


def test_no_rows(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
