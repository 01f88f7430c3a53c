"""What each of five text filters removes, alone and in any order.

A filter that runs late finds fewer documents left to remove, so its count says
little about it. The Shapley value shares the removals out fairly: it is the mean of
what a filter removes over all orders. Here it comes from the 32 coalitions of
filters: one pass counts what each coalition removes, and the additive model that
fits these counts best under the Shapley kernel's weights, while adding up to the
removals of all five, has the Shapley values as its coefficients. The least squares
are solved once, in fractions, for all parts of the corpus.
"""

from __future__ import annotations

import json
from fractions import Fraction
from functools import reduce
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.common import saved

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
ALL = 2 ** len(FILTERS) - 1  # the coalition of all filters; filter i is bit i
ORDERS = factorial(len(FILTERS))


def failures(text: Column) -> Column:
    """The filters that a text fails on its own, as bits: A too few words, B too few
    distinct ones, C too many capitals, D symbols. E needs the other texts."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[ \t\n\x0B\f\r]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    rules = [
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        100 * capitals.cast("long") > MAX_CAPITALS_PERCENT * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum(F.when(rule, 1 << i).otherwise(0) for i, rule in enumerate(rules))


def solve(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """X of matrix * X = right, by Gauss-Jordan elimination."""
    rows = [[Fraction(x) for x in [*a, *b]] for a, b in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next(j for j in range(i, len(rows)) if rows[j][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        rows = [row if j == i else [x - row[i] * y for x, y in zip(row, rows[i])] for j, row in enumerate(rows)]
    return [row[len(matrix) :] for row in rows]


def shapley_weights(players: int = len(FILTERS)) -> list[list[Fraction]]:
    """For each player, the weight of every coalition's worth in its Shapley value.

    Minimises sum of k(S) * (worth(S) - sum of values in S)**2 over the coalitions
    between none and all, k being the Shapley kernel, where all values must add up to
    worth(all). The normal equations with the constraint's multiplier are linear in
    the worths, so one solution serves every table of worths. worth(none) is 0.
    """
    everyone = 2**players - 1
    inside = lambda s, i: s >> i & 1
    kernel = {s: Fraction(players - 1, comb(players, s.bit_count()) * s.bit_count() * (players - s.bit_count())) for s in range(1, everyone)}
    matrix = [[sum(k * inside(s, i) * inside(s, j) for s, k in kernel.items()) for j in range(players)] + [1] for i in range(players)]
    right = [[kernel.get(s, 0) * inside(s, i) for s in range(everyone + 1)] for i in range(players)]
    return solve([*matrix, [1] * players + [0]], [*right, [int(s == everyone) for s in range(everyone + 1)]])[:players]


STEP_TYPE = "array<struct<filter_order string, step int, filter int, alone int, before int, after int>>"


def steps() -> list[dict]:
    """Each step of each order: its filter, and the coalitions of this filter alone,
    of those before it and of those up to it."""
    out = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            name = "".join(FILTERS[j] for j in order)
            out.append({"filter_order": name, "step": step, "filter": i, "alone": 1 << i, "before": before, "after": before | 1 << i})
            before |= 1 << i
    return out


def audit(texts: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter
    does there: ``kept`` after it, ``removed`` by it, ``redundant`` (it would remove
    them, but they are gone), ``unique_fails`` (only it removes them), ``good_lost`` and
    ``toxic_lost`` (removed by it and labelled so) and ``shapley``, its removals summed
    over all 120 orders.

    ``labels`` has ``id``, ``quality`` and ``toxic``; documents without a label, or with
    null ones, are neither good nor toxic, and one 1 among several labels of a document
    counts. Null texts are empty, null parts are the part ''. Of equal texts the one with
    the smallest id passes filter E (null ids come last, and of rows equal in id and text
    one passes). An empty table has no parts and gives no rows.
    """
    marks = labels.groupBy(F.col(id).alias("id")).agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    rows = texts.select(
        F.col(id).alias("id"), F.coalesce(part, F.lit("")).alias("part"), failures(F.col(text)).alias("fails"),
        F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("digest"),
    )
    rows = saved(rows.join(marks, "id", "left").withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")}))

    # Every row fails E but for the first of each text, so the firsts move from one count to the other.
    kinds = ["part", "fails", "good", "toxic"]
    firsts = rows.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull(), "id", *kinds)).alias("row")).select("row.*")
    count = lambda df, bit, sign: df.groupBy(*kinds).agg((F.count("*") * sign).alias("n")).withColumn("fails", F.col("fails") + bit)
    repeat = 1 << FILTERS.index("E")
    counts = count(rows, repeat, 1).unionByName(count(firsts, repeat, -1)).unionByName(count(firsts, 0, 1))

    # What each coalition removes, per part: of all documents, of the good and of the toxic ones.
    removes = lambda where: F.array(*(F.sum(F.when(where & (F.col("fails").bitwiseAND(s) != 0), F.col("n")).otherwise(0)) for s in range(ALL + 1)))
    worths = counts.groupBy("part").agg(
        F.sum("n").alias("n"), removes(F.lit(True)).alias("all"), removes(F.col("good")).alias("good"), removes(F.col("toxic")).alias("toxic")
    )
    shares = [reduce(Column.__add__, (F.col("all")[s] * int(ORDERS * w) for s, w in enumerate(ws) if w)) for ws in shapley_weights()]
    worths = worths.select("*", F.array(*shares).alias("shares"), F.explode(F.from_json(F.lit(json.dumps(steps())), STEP_TYPE)).alias("s")).select("*", "s.*")
    gain = lambda worth: F.col(worth)[F.col("after")] - F.col(worth)[F.col("before")]
    return worths.select(
        "part", "filter_order", "step", (F.col("n") - F.col("all")[F.col("after")]).alias("kept"), gain("all").alias("removed"),
        (F.col("all")[F.col("alone")] - gain("all")).alias("redundant"), (F.col("all")[ALL] - F.col("all")[ALL - F.col("alone")]).alias("unique_fails"),
        gain("good").alias("good_lost"), gain("toxic").alias("toxic_lost"), F.col("shares")[F.col("filter")].alias("shapley"),
    )
