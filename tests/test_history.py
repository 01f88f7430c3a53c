"""Laws of the keyed merges and change-capture operators."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from terrace.operators.history import current_with_deletes, scd2_history, scd2_merge, scd6_merge, upsert, upsert_columns
from terrace.operators.relational import latest_per_key

SCHEMA = "k string, seq bigint, v int, op string"
changes_st = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(1, 40), st.one_of(st.none(), st.integers(0, 3)), st.sampled_from(["INSERT", "UPDATE", "delete"])),
    max_size=25,
    unique_by=lambda t: t[1],
)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=15, deadline=None)
@given(changes_st)
def test_upsert_is_idempotent_and_keeps_latest(spark, rows):
    src = spark.createDataFrame(rows, SCHEMA)
    once = upsert(None, src, ["k"], ["seq"])
    twice = upsert(once, src, ["k"], ["seq"])
    assert _rows(once) == _rows(twice)
    expected = {}
    for k, seq, v, op in rows:
        if k is not None and (k not in expected or seq > expected[k][1]):
            expected[k] = (k, seq, v, op)
    assert _rows(once) == sorted(expected.values(), key=repr)


@settings(max_examples=15, deadline=None)
@given(changes_st, st.integers(0, 1000))
def test_cdc_ignores_arrival_order_and_batches(spark, rows, seed):
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    cut = len(shuffled) // 2
    full = current_with_deletes(spark.createDataFrame(rows, SCHEMA), ["k"], ["seq"], "op")
    state = latest_per_key(spark.createDataFrame(shuffled[:cut], SCHEMA).dropna(subset=["k"]), ["k"], ["seq"])
    state = latest_per_key(state.unionByName(spark.createDataFrame(shuffled[cut:], SCHEMA).dropna(subset=["k"])), ["k"], ["seq"])
    assert _rows(full) == _rows(state.filter(F.upper("op") != "DELETE"))


def test_late_update_does_not_revive_a_delete(spark):
    rows = [("p1", 1, 10, "INSERT"), ("p1", 3, None, "DELETE"), ("p1", 2, 12, "UPDATE")]  # seq 2 arrives last
    assert current_with_deletes(spark.createDataFrame(rows, SCHEMA), ["k"], ["seq"], "op").count() == 0


@settings(max_examples=10, deadline=None)
@given(changes_st)
def test_scd2_intervals_never_overlap(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).filter(F.col("k").isNotNull()).withColumn("d", F.col("seq"))
    hist = scd2_history(df, ["k"], ["d", "seq"], ["k", "v"], "d", "op").collect()
    by_key = {}
    for r in hist:
        by_key.setdefault(r.k, []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r.version)
        assert [r.version for r in versions] == list(range(1, len(versions) + 1))
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to is not None and a.valid_to <= b.valid_from
        assert sum(1 for r in versions if r.is_current) <= 1


def test_scd2_history_scenario(spark):
    # Insert, premium change, unchanged repeat, delete, re-insert.
    rows = [("p", 1, 100, "INSERT"), ("p", 2, 120, "UPDATE"), ("p", 3, 120, "UPDATE"), ("p", 4, None, "DELETE"), ("p", 5, 120, "INSERT")]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("d", F.col("seq"))
    hist = sorted(scd2_history(df, ["k"], ["d", "seq"], ["k", "v"], "d", "op").collect(), key=lambda r: r.version)
    assert [(r.v, r.valid_from, r.valid_to, r.is_current) for r in hist] == [(100, 1, 2, False), (120, 2, 4, False), (120, 5, None, True)]


def test_scd2_and_scd6_merges(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    dim = spark.createDataFrame(
        [(1, "Ann", "N", t0, None, True), (2, "Bo", "S", t0, None, True), (3, "Cy", None, t0, None, True)],
        "id int, name string, city string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean",
    )
    staging = spark.createDataFrame([(1, "Ann", "E"), (2, "Bob", "S"), (3, "Cy", "W"), (4, "Di", "N")], "id int, name string, city string")
    m2 = {(r.id, r.valid_from): r for r in scd2_merge(dim, staging, ["id"], ["name", "city"], t1).collect()}
    assert m2[(1, t0)].valid_to == t1 and not m2[(1, t0)].is_current and m2[(1, t1)].city == "E"
    assert m2[(2, t1)].name == "Bob"  # a type 2 change of name
    assert m2[(3, t1)].city == "W"  # NULL -> value is a change
    assert m2[(4, t1)].is_current and len(m2) == 7
    m6 = {(r.id, r.valid_from): r for r in scd6_merge(dim, staging, ["id"], ["name"], ["city"], t1).collect()}
    assert m6[(2, t0)].name == "Bob" and m6[(2, t0)].is_current and (2, t1) not in m6
    assert m6[(1, t0)].name == "Ann" and m6[(1, t1)].is_current


def test_upsert_columns_updates_only_named_columns(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, n int, s string")
    source = spark.createDataFrame([("a", 9, "zz"), ("c", 3, "w")], "k string, n int, s string")
    assert _rows(upsert_columns(target, source, ["k"], ["n"])) == sorted([("a", 9, "x"), ("b", 2, "y"), ("c", 3, "w")], key=repr)
