"""Data-quality rules: expectations, quarantine, profiles and reconciliation.

A rule is a named boolean Column. A row *fails* a rule when the rule is
false or NULL. Every report here evaluates all rules in one scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class ExpectationFailed(Exception):
    """A blocking rule failed; nothing was published."""


def failed(rule: Column) -> Column:
    """True when the rule is false or NULL."""
    return ~F.coalesce(rule, F.lit(False))


def expectation_report(df: DataFrame, rules: dict, rows_name: str = "n_rows") -> DataFrame:
    """One row per rule: (rule, n_rows, n_failed), from ONE aggregation."""
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count_if(failed(r)).alias(f"_f{i}") for i, r in enumerate(rules.values())]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("rule"), F.col("_n").alias(rows_name), F.col(f"_f{i}").alias("n_failed")) for i, name in enumerate(rules)]
    return one.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def expectation_measures(rules: dict) -> list[Column]:
    """Aggregates for ``n_rows`` and the violations of each rule."""
    return [F.count(F.lit(1)).alias("n_rows")] + [F.count_if(failed(r)).alias(rule) for rule, r in rules.items()]


def observe_expectations(df: DataFrame, rules: dict, name: str):
    """Attach violation counters to ``df`` without an extra pass.

    Returns ``(df, observation)``; the counts (``n_rows`` and one per rule)
    are filled in when an action over ``df`` completes. Rows are kept.
    """
    obs = Observation(name)
    return df.observe(obs, *expectation_measures(rules)), obs


def expect_or_drop(df: DataFrame, rules: dict, name: str = "expect_or_drop"):
    """Keep rows passing every rule; returns ``(df, observation)`` where the
    observation counts the dropped rows (``n_dropped``) once an action runs."""
    ok = reduce(lambda a, b: a & b, [F.coalesce(r, F.lit(False)) for r in rules.values()])
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("n_rows"), F.count_if(~ok).alias("n_dropped"))
    return observed.filter(ok), obs


def expect_or_fail(df: DataFrame, rules: dict) -> DataFrame:
    """Return ``df`` unchanged when every row passes every rule; otherwise
    raise ``ExpectationFailed`` naming the failed rules. The check is one
    aggregation; the caller writes only after it returns."""
    counts = df.agg(*[F.count_if(failed(r)).alias(f"_f{i}") for i, r in enumerate(rules.values())]).first()
    bad = [name for i, name in enumerate(rules) if counts[f"_f{i}"]]
    if bad:
        raise ExpectationFailed(f"rules failed: {', '.join(bad)}")
    return df


def quarantine(df: DataFrame, rules: dict, failed_col: str = "failed_rules", flag_col: str = "is_quarantined") -> DataFrame:
    """Tag each row with the names of the rules it fails (in rule order) and
    whether it is quarantined; good and quarantined rows partition the input."""
    names = F.array_compact(F.array(*[F.when(failed(r), F.lit(name)) for name, r in rules.items()]))
    return df.withColumn(failed_col, names).withColumn(flag_col, F.size(failed_col) > 0)


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Per column in table order: rows, NULLs and whether ``not_null`` passes."""
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_z{i}") for i, c in enumerate(cols)])
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col("_n").alias("n_rows"),
            F.col(f"_z{i}").alias("n_nulls"),
            (F.col(f"_z{i}") == 0).alias("passes_not_null"),
        )
        for i, c in enumerate(cols)
    ]
    return one.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def column_tests(df: DataFrame, spec: list) -> DataFrame:
    """Declarative column tests; ``spec`` holds (test, column, arg) tuples
    with tests ``not_null``, ``unique`` and ``accepted_values`` (arg: list).

    One row per test: (test_name, column_name, n_failing, passed). Unique
    counts every row whose non-NULL value occurs more than once; it is a
    grouped count (a shuffle by value), not a collect.
    """
    parts = []
    for test, col, arg in spec:
        c = F.col(col)
        if test == "not_null":
            n = df.agg(F.count_if(c.isNull()).alias("n"))
        elif test == "accepted_values":
            n = df.agg(F.count_if(c.isNotNull() & ~c.isin(*arg)).alias("n"))
        elif test == "unique":
            n = (
                df.filter(c.isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("k")).filter("k > 1")
                .agg(F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("n"))
            )
        else:
            raise ValueError(f"unknown column test {test}")
        parts.append(n.select(F.lit(test).alias("test_name"), F.lit(col).alias("column_name"), F.col("n").cast("bigint").alias("n_failing")))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.col("n_failing") == 0)


def reconcile_counts(actual: DataFrame, expected: dict) -> DataFrame:
    """Actual (table_name, actual_rows) beside expected counts; ``matches``
    is false when no expectation is listed."""
    spark = actual.sparkSession
    exp = spark.createDataFrame([(k, int(v)) for k, v in expected.items()], "table_name string, expected_rows bigint")
    # The expectation list is a parameter with one row per table: broadcast.
    out = actual.join(F.broadcast(exp), "table_name", "left")
    return out.select(
        "table_name", "actual_rows", "expected_rows", F.coalesce(F.col("actual_rows") == F.col("expected_rows"), F.lit(False)).alias("matches")
    )


def freshness_report(control: DataFrame, as_of, max_days: int = 1, ts_col: str = "last_load_timestamp") -> DataFrame:
    """Tables whose last load is more than ``max_days`` whole days before ``as_of``, stalest first."""
    days = F.datediff(F.lit(as_of).cast("date"), F.to_date(F.col(ts_col))).cast("int")
    return (
        control.select("table_name", ts_col, days.alias("days_since_load"))
        .filter(F.col("days_since_load") > max_days)
        .orderBy(F.col("days_since_load").desc())
    )
