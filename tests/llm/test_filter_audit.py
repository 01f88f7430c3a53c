"""The filter audit against applying every order of the filters to every document."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import permutations

from terrace.llm.filter_audit import audit, shapley_weights

TYPES = "doc_id long, source string, text string, n int"
LABELS = "doc_id long, quality int, toxic int, source string"


def plain_audit(rows, labels):
    """{(part, order, step): the seven counts}, one document and order at a time."""
    good, toxic = ({i for i, *marks in labels if marks[column] == 1} for column in (0, 1))
    seen, fails = set(), {}
    for id, part, text in sorted(rows, key=lambda r: r[0]):
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        rules = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search("[#$%&*|]", text), "E": text in seen,
        }
        seen.add(text)
        fails[id] = part or "", {f for f, failed in rules.items() if failed}
    out, shares = Counter(), Counter()
    for order in map("".join, permutations("ABCDE")):
        for id, (part, failed) in fails.items():
            first = min((order.index(f) for f in failed), default=5)
            for step, f in enumerate(order):
                here = first == step
                add = (first > step, here, f in failed and first < step, failed == {f}, here and id in good, here and id in toxic)
                for name, value in enumerate(add):
                    out[part, order, step + 1, name] += value
                shares[part, f] += here
    keys = {k[:3] for k in out}
    return {k: (*(out[*k, name] for name in range(6)), shares[k[0], k[1][k[2] - 1]]) for k in keys}


def test_every_order_and_step_equals_brute_force(spark):
    rnd = random.Random(11)
    rows = [(0, None, None), (1, "", ""), (2, "a", "\x0b \n"), (3, "a", "A" * 5000), (4, "b", "é\xa0ß " * 60)]
    for id in range(5, 150):
        words = [rnd.choice(("one", "Two", "x$", "ü")) if rnd.random() < 0.4 else f"w{rnd.randrange(300)}" for _ in range(rnd.choice((3, 49, 50, 80)))]
        rows.append((id, rnd.choice("ab"), rnd.choice((" ".join(words), rows[rnd.randrange(id)][2]))))
    labels = [(id, rnd.choice((0, 1, None)), rnd.choice((0, 1, None))) for id in range(0, 170, 2)]
    rnd.shuffle(rows)
    table = spark.createDataFrame([(*row[:2], row[2], 7) for row in rows], TYPES)
    got = audit(table, spark.createDataFrame([(*label, "x") for label in labels], LABELS)).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == plain_audit(rows, labels)
    assert len(got) == 3 * 600


def test_repeated_rows_null_ids_and_empty_tables(spark):
    labels = spark.createDataFrame([], LABELS)
    assert audit(spark.createDataFrame([], TYPES), labels).count() == 0
    # Of a repeated row one stays; a null id comes after all others.
    table = spark.createDataFrame([(1, "a", "t", 0), (1, "a", "t", 0), (None, "b", "t", 0)], TYPES)
    first = {r.part: (r.removed, r.kept) for r in audit(table, labels).where("filter_order = 'EABCD' and step = 1").collect()}
    assert first == {"a": (1, 1), "b": (1, 0)}


def test_least_squares_give_mean_marginal_gains():
    for players in (2, 3, 5):
        rnd = random.Random(players)
        worth = [0, *(rnd.randrange(100) for _ in range(2**players - 1))]
        gains = [Fraction(0)] * players
        orders = list(permutations(range(players)))
        for order in orders:
            done = 0
            for i in order:
                gains[i] += Fraction(worth[done | 1 << i] - worth[done], len(orders))
                done |= 1 << i
        assert [sum(w * v for w, v in zip(ws, worth)) for ws in shapley_weights(players)] == gains
