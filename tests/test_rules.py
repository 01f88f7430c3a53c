"""Discovered keys and dependencies against trying every set on every row."""

import random
from itertools import combinations

import pytest

from terrace.operators import rules


def plain_rules(rows, columns):
    rows = list(set(rows))
    if len(rows) < 2:
        return set()
    values = lambda s: len({tuple(row[columns.index(c)] for c in s) for row in rows})
    sets = [s for size in range(3) for s in combinations(sorted(columns), size)]
    keys = [s for s in sets if s and values(s) == len(rows)]
    keys = [s for s in keys if not any(set(k) < set(s) for k in keys)]
    holds = {(s, c) for s in sets for c in columns if c not in s and values(s) == values((*s, c)) and not any(set(k) <= set(s) for k in keys)}
    return {(s, None) for s in keys} | {(s, c) for s, c in holds if not any((t, c) in holds for t in sets if set(t) < set(s))}


@pytest.mark.parametrize("sample", [3, 10_000])
def test_equals_brute_force(spark, monkeypatch, sample):
    monkeypatch.setattr(rules, "SAMPLE_ROWS", sample)
    rnd = random.Random(9)
    rows = []
    for i in range(200):
        a, b = rnd.choice((None, *range(5))), rnd.choice((None, "", "x", "é"))
        rows.append((a, b, str(a)[:1], f"{a}{b}", "same", i // 2, i % 2, None))
    rows += rows[:20]
    columns = list("abcdefgh")
    df = spark.createDataFrame(rows, "a int, b string, c string, d string, e string, f int, g int, h string")
    assert {(tuple(sorted(s)), c) for s, c in rules.discover_rules(df, columns)} == plain_rules(rows, columns)
    assert rules.discover_rules(df.limit(1), columns) == [] == rules.discover_rules(df.limit(0), columns)


def test_all_rows_are_checked_once_for_each_set(spark, monkeypatch):
    checked, everything, plain, hashed = [], [], rules.unbroken, rules.hashed_rows
    monkeypatch.setattr(rules, "unbroken", lambda rows, columns, claims: checked.append((rows, claims)) or plain(rows, columns, claims))
    monkeypatch.setattr(rules, "hashed_rows", lambda *args: everything.append(hashed(*args)) or everything[-1])
    columns = ["id", *"abcdef"]
    table = spark.range(400).selectExpr("id div 2 as id", *(f"(id div 2) % {n} as {c}" for n, c in enumerate("abcde", 3)), "id % 2 as f")
    assert {(frozenset({"id"}), c) for c in "abcde"} <= set(rules.discover_rules(table, columns))
    whole = [claims for rows, claims in checked if rows is everything[0]]
    assert whole and all(len({s for s, _ in claims}) == len(claims) for claims in whole)


def test_a_broken_rule_is_checked_on_all_rows_once(spark, monkeypatch):
    checked, plain = [], rules.unbroken
    monkeypatch.setattr(rules, "unbroken", lambda rows, columns, claims: checked.extend(claims) or plain(rows, columns, claims))
    columns = list("abc")
    rows = rules.hashed_rows(spark.createDataFrame([(1, 1, 1), (1, 1, 2), (2, 1, 1)], "a int, b int, c int"), columns)
    a, b, c = map(frozenset, columns)
    tried = [(a, None), (a, "b"), (b, "c"), (c, "a"), (c, "b")]
    assert rules.holding_together(rows, columns, tried) == [(a, "b"), (c, "b")]
    assert len(checked) == len(set(checked)) == 6


def test_rows_alike_at_the_start_hide_no_other_rows(spark):
    table = spark.range(0, 50, 1, 1).selectExpr("if(id < 49, null, 1) as a", "'x' as b")
    assert set(rules.discover_rules(table, ["a", "b"])) == {(frozenset({"a"}), None), (frozenset(), "b")}
    assert rules.discover_rules(table.where("a is null"), ["a", "b"]) == []
