"""Text indexes, chunks and retrieval against plain-Python brute force."""

import math

import numpy as np

from terrace.operators.retrieval import retrieve_top_k

# Made-up documents with odd rows: NULL text, empty text, repeated words, mixed case.
DOCS = [
    (1, "The data and THE Data and the\nthe", "en"),
    (2, None, "en"),
    (3, "", "de"),
    (4, "  der Daten und der   und  ", "de"),
    (5, "dataset thethe the.", "en"),
]


def _docs(spark):
    return spark.createDataFrame(DOCS, "doc_id bigint, text string, lang string")


def _chunks(tokens, size=200, overlap=50):
    step, out, i = size - overlap, [], 0
    while i * step < len(tokens):
        if i > 0 and min(i * step + size, len(tokens)) <= (i - 1) * step + size:
            break
        out.append(tokens[i * step : i * step + size])
        i += 1
    return out


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(120):
        dim = 8 if i % 17 else 6
        rows.append((i, [float(x) for x in rng.normal(size=dim)], int(i % 3)))
    rows += [(200, None, 1), (201, [], 1), (202, [0.0] * 8, 1), (203, [1.0] * 8, None), (204, rows[5][1], rows[5][2])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in retrieve_top_k(df, "vec_id", "embedding", "label", k=5, block_rows=16).collect()}
    valid = [(i, np.array(v), lab) for i, v, lab in rows if v and lab is not None and np.linalg.norm(v) > 0]
    for qi, qv, ql in valid:
        cands = [(ci, float(qv @ cv / (np.linalg.norm(qv) * np.linalg.norm(cv)))) for ci, cv, cl in valid if cl == ql and ci != qi and len(cv) == len(qv)]
        cands.sort(key=lambda t: (-t[1], t[0]))
        for rank, (ci, s) in enumerate(cands[:5], start=1):
            gi, gs = got[(qi, rank)]
            assert gi == ci and math.isclose(gs, s, abs_tol=1e-9)
    assert not any(q in (200, 201, 202, 203) for q, _ in got)
