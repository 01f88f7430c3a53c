"""Rules that hold in a table: its keys and column dependencies."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.session import ensure_checkpoint_dir

#: A set of columns and the column it determines; None for all of them, which makes it a key.
Rule = tuple[frozenset, str | None]
SAMPLE_ROWS = 2_000  # for the first look; the second takes a hundred times as many


def hashed_rows(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows as two hashes of each value; NULL is a value of its own."""
    hashes = lambda seed: F.array(*(F.xxhash64(F.lit(seed), F.col(c), F.isnull(c)) for c in columns))
    return table.select(hashes(0).alias("a"), hashes(1).alias("b"))


def alike_rows(rows: DataFrame, share: int, size: int) -> DataFrame:
    """A stored part of the hashed rows, ``size`` at most. It takes all rows of one in ``share`` values of
    each column, as rows that agree in a column are the ones that break rules."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.where(F.exists("a", lambda h: F.pmod(h, F.lit(share)) == 0)).limit(size).repartition(32).checkpoint()


def unbroken(rows: DataFrame, columns: Sequence[str], claims: list[tuple[frozenset, frozenset]]) -> list[bool]:
    """For each pair of column sets, whether rows that agree in the first agree in the second, in one pass."""
    places = lambda s: [i for i, c in enumerate(columns) if c in s]
    listed = F.from_json(F.lit(json.dumps([{"of": places(s), "to": places(to)} for s, to in claims])), "array<struct<of: array<int>, to: array<int>>>")
    joint = lambda side, part: F.xxhash64(F.transform(f"claim.{part}", lambda i: F.col(side)[i]))
    each = rows.select("a", "b", F.posexplode(listed).alias("i", "claim")).select("i", joint("a", "of").alias("key_a"), joint("b", "of").alias("key_b"), joint("a", "to").alias("to"))
    broken = each.groupBy("i", "key_a", "key_b").agg(F.min("to").alias("least"), F.max("to").alias("most")).where("least < most")
    found = {r["i"] for r in broken.select("i").distinct().collect()}
    return [i not in found for i in range(len(claims))]


def claimed(rule: Rule, columns: Sequence[str]) -> tuple[frozenset, frozenset]:
    """The rule as a pair of column sets: a key determines all columns."""
    return rule[0], frozenset(columns if rule[1] is None else [rule[1]])


def holding(rows: DataFrame, columns: Sequence[str], rules: list[Rule]) -> list[Rule]:
    """Those of the rules that hold in the hashed rows."""
    return [rule for rule, holds in zip(rules, unbroken(rows, columns, [claimed(rule, columns) for rule in rules])) if holds] if rules else []


def holding_together(rows: DataFrame, columns: Sequence[str], rules: list[Rule]) -> list[Rule]:
    """The same for rules that most likely hold: those of one set are checked as one, and
    one by one only if that fails, so that each row is shuffled once for a set. A key, or
    the only rule of its set, says the same as all rules of the set and is not checked again."""
    sets = list(dict.fromkeys(s for s, _ in rules))
    together = [(s, frozenset(columns if (s, None) in rules else [c for t, c in rules if t == s])) for s in sets]
    whole = {s for s, holds in zip(sets, unbroken(rows, columns, together)) if holds} if rules else set()
    single = set(holding(rows, columns, [rule for rule in rules if rule[0] not in whole and claimed(rule, columns) not in together]))
    return [rule for rule in rules if rule[0] in whole or rule in single]


def discover_rules(table: DataFrame, columns: Sequence[str], most: int = 2) -> list[Rule]:
    """All minimal keys and dependencies of up to ``most`` columns.

    Sets grow by a column a level, and what a smaller set already decides is not tried
    again. A rule that some rows break does not hold, so a few rows rule out most
    candidates; the others are checked on all rows, one pass a level. Repeated rows count
    once. Fewer than two distinct rows give no rules.
    """
    rows = hashed_rows(table, columns)
    # Some of the first rows mostly differ; only if they don't, all rows are looked at.
    if all(holding(part, columns, [(frozenset(), None)]) for part in (rows.limit(10), rows)):
        return []
    values = rows.count() * len(columns)
    few, more = (alike_rows(rows, max(1, values // size), size) for size in (SAMPLE_ROWS, 100 * SAMPLE_ROWS))
    found: list[Rule] = []

    def open_set(s: frozenset) -> bool:
        """Neither a key nor larger than it need be."""
        return not any(known <= s and (column is None or column in s) for known, column in found)

    for size in range(most + 1):
        sets = [s for s in map(frozenset, combinations(columns, size)) if open_set(s)]
        decided = lambda s, column: any(known <= s and column == other for known, other in found)
        rules = [(s, None) for s in sets if s] + [(s, c) for s in sets for c in columns if c not in s and not decided(s, c)]
        rules = holding_together(rows, columns, holding(more, columns, holding(few, columns, rules)))
        keys = {s for s, column in rules if column is None}
        found += [rule for rule in rules if rule[1] is None or rule[0] not in keys]
    return found


def rules_report(tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """One row per rule of each named table: ``table_name``, ``kind`` (key or dependency),
    ``column_set`` (sorted, comma-joined) and ``determines`` (NULL for a key)."""
    spark = next(iter(tables.values()))[0].sparkSession
    rows = [
        (name, "key" if column is None else "dependency", ",".join(sorted(s)), column)
        for name, (table, columns) in tables.items()
        for s, column in discover_rules(table, columns)
    ]
    return spark.createDataFrame(rows, "table_name string, kind string, column_set string, determines string")
