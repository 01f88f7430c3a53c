"""Small relational, catalog and governance helpers."""

import datetime as dt

from pyspark.sql import functions as F

from terrace.operators.governance import audit_lookup, usage_summary
from terrace.operators.quality import observe_expectations
from terrace.operators.relational import cast_columns, lookup_with_default
from terrace.sources.tables import lookup_table, read_table, save_table, sql_over_views


def test_cast_and_lookup_default(spark):
    df = spark.createDataFrame([("1", "x"), ("two", "y"), (None, None)], "n string, k string")
    assert [r.n for r in cast_columns(df, {"n": "int"}).collect()] == [1, None, None]
    lookup = spark.createDataFrame([("x", "X"), ("x", "X"), ("z", None)], "k string, v string")
    out = {r.k: r.v for r in lookup_with_default(df, lookup, ["k"], {"v": "none"}).collect()}
    assert out == {"x": "X", "y": "none", None: "none"}


def test_lookup_table_flattens_nested_dicts(spark):
    rows = lookup_table(spark, {"IN": {"Delhi": "North"}, "US": {"Texas": "South", "Ohio": "East"}}, "country string, state string, region string")
    assert sorted(tuple(r) for r in rows.collect()) == [("IN", "Delhi", "North"), ("US", "Ohio", "East"), ("US", "Texas", "South")]


def test_sql_over_views_and_tables(spark, scratch):
    a = spark.createDataFrame([(1, 10), (2, 20)], "id int, v int")
    out = sql_over_views(spark, "WITH t AS (SELECT * FROM a WHERE v > 10) SELECT id FROM t", a=a)
    assert [r.id for r in out.collect()] == [2]
    save_table(a, "helpers_table", path=f"{scratch}/helpers_table")
    assert read_table(spark, "helpers_table").count() == 2


def test_observed_expectations_count_without_dropping(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x int")
    observed, obs = observe_expectations(df, {"x_present": F.col("x").isNotNull()}, "x_rules")
    assert observed.count() == 3
    assert obs.get["n_rows"] == 3 and obs.get["x_present"] == 1


def test_audit_lookup_and_usage(spark):
    # Made-up audit events.
    log = spark.createDataFrame(
        [("ana", "SELECT", "gold.sales", dt.datetime(2025, 1, 2)), ("bo", "SELECT", "gold.sales", dt.datetime(2025, 1, 3)),
         ("ana", "SELECT", "gold.sales", dt.datetime(2025, 1, 5)), ("ana", "UPDATE", "silver.x", dt.datetime(2025, 1, 4))],
        "user_name string, action_name string, table_name string, event_time timestamp_ntz",
    )
    rows = audit_lookup(log, "gold.sales", since="2025-01-03").collect()
    assert [r.user_name for r in rows] == ["ana", "bo"]
    usage = {(r.user_name, r.action_name): r.n_events for r in usage_summary(log, "gold.sales").collect()}
    assert usage == {("ana", "SELECT"): 2, ("bo", "SELECT"): 1}


def test_global_rank_matches_single_task_rank(spark):
    from pyspark.sql import Window

    from terrace.operators.window import global_rank

    rows = [(f"c{i}", None if i % 11 == 0 else (i % 37) * 10**12) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v bigint")
    expected = {r.k: r.r for r in df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last()))).collect()}
    for parts in (1, 7, 40):
        assert {r.k: r.rank for r in global_rank(df, "v", "rank", parts).collect()} == expected
