"""Incremental loads, bronze loads, file layouts and governed reads."""

import glob
import os
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from terrace.operators.governance import DimensionNotAllowed
from terrace.operators.incremental import ControlTable, incremental_load
from terrace.plans import claims as C
from terrace.plans import retail as R
from terrace.sources import layout
from terrace.sources.tables import Lakehouse
from tests.test_history import _rows


def test_incremental_load_marks_restart_and_empty_delta(spark, tiny_dir, scratch):
    src = C.policy_changes(spark, tiny_dir)
    lake, control = Lakehouse(spark, scratch), ControlTable(Lakehouse(spark, scratch))
    first = incremental_load(src.filter(F.col("ingested_at") <= "2024-01-01"), lake, control, "policy", ["policy_no"], "pol_issue_date", ["pol_issue_date", "change_seq"])
    assert first.load_type == "FULL" and first.row_count > 0
    second = incremental_load(src, lake, control, "policy", ["policy_no"], "pol_issue_date", ["pol_issue_date", "change_seq"])
    assert second.load_type == "INCREMENTAL"
    table = _rows(second.target)
    again = incremental_load(src, lake, control, "policy", ["policy_no"], "pol_issue_date", ["pol_issue_date", "change_seq"])
    assert again.row_count == 0 and _rows(again.target) == table
    rows = control.rows().orderBy("last_updated").collect()
    assert [r.load_type for r in rows] == ["FULL", "INCREMENTAL"]
    # A run stopped after writing its rows but before saving its mark: the rerun gives the same table.
    stopped = ControlTable(lake, "stopped")
    stopped.record("policy", "pol_issue_date", rows[0].watermark_value, rows[0].row_count, "FULL", rows[0].target_path)
    rerun = incremental_load(src, lake, stopped, "policy", ["policy_no"], "pol_issue_date", ["pol_issue_date", "change_seq"])
    assert rerun.row_count == second.row_count and _rows(rerun.target) == table


def test_bronze_loads_keep_every_row(spark, tiny_dir):
    counts = {r.table_name: r.row_count for r in R.retail_bronze_load_job(spark, tiny_dir).collect()}
    for name in R.RETAIL_SOURCES:
        assert counts[name] == spark.read.parquet(f"{tiny_dir}/{name}.parquet").count()
    claims = {r.table_name: (r.row_count, r.column_names) for r in C.claims_bronze_load_job(spark, tiny_dir).collect()}
    assert claims["policy"][0] == spark.read.parquet(f"{tiny_dir}/policy_changes.parquet").count()
    assert "driver_age" in claims["claim"][1] and claims["customer"][1] == sorted(claims["customer"][1])


def test_compaction_reads_much_less_than_it_writes(spark, tiny_dir):
    written = [urlparse(f).path for f in R.compacted_fact_write_job(spark, tiny_dir).inputFiles()]
    read = glob.glob(f"{os.path.dirname(written[0])}_lines/*.parquet")
    size = lambda files: sum(map(os.path.getsize, files))
    assert len(written) <= 4 and 0 < size(read) < 0.75 * size(written)


def test_layouts_round_trip(spark, tiny_dir, scratch):
    fact = R.fact_view(spark, tiny_dir)
    expected = _rows(fact)
    part = layout.write_partitioned(fact.withColumns({"txn_year": F.year("transaction_date"), "txn_month": F.month("transaction_date")}), f"{scratch}/p", ["txn_year", "txn_month"])
    assert _rows(part.drop("txn_year", "txn_month")) == expected
    plan = part.filter((F.col("txn_year") == 2024) & (F.col("txn_month") == 3))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "txn_month" in plan
    hashed = layout.write_hashed(fact, f"{scratch}/h", ["customer_id"], 16)
    files = glob.glob(f"{scratch}/h/*.parquet")
    assert len(files) <= 16 and _rows(hashed) == expected
    per_file = hashed.select("customer_id", F.input_file_name().alias("f")).distinct().groupBy("customer_id").count()
    assert per_file.filter("count > 1").count() == 0
    assert glob.glob(f"{scratch}/h_parts/_file=*/*.parquet")  # the rows come from stored columns, not from a shuffle
    compacted = layout.write_compacted(fact, f"{scratch}/c", 4)
    assert len(glob.glob(f"{scratch}/c/*.parquet")) <= 4 and _rows(compacted) == expected
    clustered = layout.write_clustered(fact, f"{scratch}/r", ["customer_id"], 4)
    ranges = clustered.groupBy(F.input_file_name().alias("f")).agg(F.min("customer_id").alias("lo"), F.max("customer_id").alias("hi")).orderBy("lo").collect()
    for a, b in zip(ranges, ranges[1:]):
        assert a.hi is None or b.lo is None or a.hi <= b.lo
    assert _rows(clustered) == expected


def test_schema_evolution_rejects_type_change(spark):
    existing = spark.createDataFrame([("a", 1)], "k string, n int")
    with pytest.raises(layout.SchemaChangeRejected):
        layout.evolve_and_append(existing, spark.createDataFrame([("b", "2")], "k string, n string"))
    out = layout.evolve_and_append(existing, spark.createDataFrame([("b", 2, "new")], "k string, n int, note string"))
    assert out.columns == ["k", "n", "note"] and _rows(out) == sorted([("a", 1, None), ("b", 2, "new")], key=repr)


def test_metric_refuses_other_dimensions(spark, tiny_dir):
    with pytest.raises(DimensionNotAllowed):
        R.net_sales_metric().evaluate(R.star_view(spark, tiny_dir), ["customer_id"])


def test_row_filter_without_entitlement_sees_nothing(spark, tiny_dir):
    sales = R.star_view(spark, tiny_dir)
    assert R.region_row_filter(sales, R.REGION_ENTITLEMENTS, "nobody").count() == 0
    both = R.region_row_filter(sales, list(R.REGION_ENTITLEMENTS) * 2, "analyst_a").count()
    assert both == sales.filter(F.col("region").isin("West Zone", "Other")).count()


def test_row_filter_sends_the_entitlements_to_the_rows(spark):
    sales = spark.createDataFrame([(1, "West"), (2, None), (3, ""), (4, "west"), (5, "East"), (5, "East")], "id int, region string")
    allowed = [("a", "West"), ("a", "East"), ("a", "East"), ("a", None), ("b", ""), (None, "west")]
    shown = R.region_row_filter(sales, allowed, "a")
    assert sorted(r.id for r in shown.collect()) == [1, 5, 5] and R.region_row_filter(sales, [], "a").count() == 0
    plan = shown._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning(region" not in plan


def test_confidential_filter_for_members(spark, tiny_dir):
    policies = C.silver_policies(C.policy_changes(spark, tiny_dir))
    assert C.confidential_policy_filter(policies, "lead_a", [("lead_a", "claims_admin")]).count() == policies.count()
    assert C.confidential_policy_filter(policies, "x", [("lead_a", "claims_admin")]).filter(F.col("sum_insured") >= 50000).count() == 0


def test_star_view_is_stored_and_follows_the_target(spark, tiny_dir, odd_dir, scratch):
    first = R.sales_denormalized_job(spark, tiny_dir, scratch).count()
    assert spark.table("sales_denormalized").count() == first
    second = R.sales_denormalized_job(spark, odd_dir, scratch).count()
    assert spark.table("sales_denormalized").count() == second != first


def test_jobs_refresh_their_tables_at_a_given_place(spark, tiny_dir, odd_dir, scratch):
    for folder in (tiny_dir, odd_dir):  # changed input, same tables
        mart = C.claims_by_month_job(spark, folder, target=scratch)
        assert _rows(Lakehouse(spark, scratch).read("gold", "claims_by_month")) == _rows(mart) == _rows(C.claims_by_month(C.silver_claims(C.claim_changes(spark, folder))))
    log = [C.policy_scd_type4_history_job(spark, folder, target=scratch).count() for folder in (tiny_dir, tiny_dir)]
    assert log[0] == log[1]


def test_row_ids_are_unique_and_table_is_external(spark, tiny_dir, scratch):
    import datetime as dt

    items = R._read(spark, tiny_dir, "retail_order_items")
    folder = f"{scratch}/raw_items"
    table = R.ingest_with_row_ids(items, folder, "raw_items_external", dt.datetime(2025, 1, 1))
    assert table.count() == items.count() == table.select("row_id").distinct().count()
    assert table.filter(F.col("source_file") != F.col("file_name")).count() == 0
    spark.sql("DROP TABLE raw_items_external")
    assert spark.read.parquet(folder).count() == items.count()


def test_landed_versions_need_one_sort_and_no_hash_table(spark):
    names = ["order_id", "item_seq", "ingest_timestamp", "file_name", "quantity"]
    rows = [("a", "1", 2, "f", None), ("a", "1", 2, "f", None), ("a", "1", 1, "g", "3"), (None, "1", 1, "f", "3"), (None, "1", 1, "f", "4")]
    out = R.order_item_versions(spark.createDataFrame(rows, "order_id string, item_seq string, ingest_timestamp int, file_name string, quantity string"))
    assert sorted((r.order_id or "", r.version, r.is_latest, r.quantity) for r in out.select(*names, "version", "is_latest").collect()) == [
        ("", 1, False, "3"), ("", 2, True, "4"), ("a", 1, False, "3"), ("a", 2, True, None)
    ]
    plan = out._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in plan
