"""The streamed type 2 history equals the batch one, however changes arrive."""

import datetime as dt
import random

from pyspark.sql import functions as F

from terrace.operators.history import scd2_history
from terrace.plans import claims as C
from terrace.plans import claims_streaming as CS
from terrace.sources.tables import read_source
from terrace.streaming.history import HistoryTable
from tests.test_history import _rows


def test_policy_history_in_any_cut_and_order(spark, tiny_dir, scratch):
    raw = read_source(spark, tiny_dir, "policy_changes")
    expected = _rows(C.policy_history_scd2(C.lowercase_columns(raw)))
    # Files in no order of time, a part of the rows in two of them, and a restart in between.
    raw.where("change_seq % 3 > 0").repartition(2, "POLICYTYPE").write.parquet(f"{scratch}/landing")
    CS.policy_history_stream(spark, f"{scratch}/landing", scratch, 1)
    raw.where("change_seq % 3 < 2").coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    assert _rows(CS.policy_history_stream(spark, f"{scratch}/landing", scratch, 1)) == expected


def test_late_changes_split_join_and_close_intervals(spark, scratch):
    # Made-up changes of three items, arriving one day late, early or twice.
    day = lambda n: dt.date(2025, 1, n)
    changes = [("a", day(1), 1, "x", "INSERT"), ("a", day(9), 4, "y", "UPDATE"), ("a", day(5), 3, "z", "UPDATE"), ("a", day(7), 9, "y", "UPDATE")]
    changes += [("a", day(3), 2, "x", "UPDATE"), ("b", day(2), 5, "x", "INSERT"), ("b", day(4), 6, "x", "DELETE"), ("b", day(6), 7, "x", "INSERT")]
    changes += [("c", day(2), 8, None, "DELETE"), (None, day(2), 10, "x", "INSERT")]
    kind = "item string, day date, seq int, value string, change_op string"
    versions = lambda df: scd2_history(df, ["item"], ["day", "seq"], ["value"], "day")
    expected = _rows(versions(spark.createDataFrame(changes[:-1], kind)))
    for seed in range(2):
        random.Random(seed).shuffle(changes)
        table = HistoryTable(spark, f"{scratch}/{seed}", "item", versions, buckets=4, compact_every=2)
        for batch_id, cut in enumerate((changes[:4], changes[3:7], changes[7:])):
            table.append(spark.createDataFrame(cut, kind), batch_id)
        assert _rows(table.history()) == expected
        table.append(spark.createDataFrame(changes[:1], kind).withColumn("value", F.lit("new")), 1)  # a replayed batch
        assert _rows(table.history()) == expected


def test_a_batch_writes_and_reads_only_what_it_touches(spark, scratch):
    kind = "item string, day date, seq int, value string, change_op string"
    rows = [(f"i{n}", dt.date(2025, 1, 1), n, "x", "INSERT") for n in range(100)]
    table = HistoryTable(spark, scratch, "item", lambda df: scd2_history(df, ["item"], ["day", "seq"], ["value"], "day"), buckets=16)
    table.append(spark.createDataFrame(rows, kind), 0)
    late = spark.createDataFrame([("i7", dt.date(2024, 1, 1), 200, "w", "INSERT")], kind)
    opened = table.table.rows_of(late)
    filters = opened._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    assert "bucket#" in filters
    table.append(late, 1)
    assert spark.read.parquet(table.table.changes).where("batch_id = 1").count() == 1
    assert table.history().count() == 101
