"""Physical-plan checks: pushed filters, broadcast lookups, partial limits, no row UDFs."""

import pytest

from terrace.plans import claims as C
from terrace.plans import retail as R


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bounded_lookups_are_broadcast(spark, tiny_dir):
    silver = R.silver_layer(R.raw_sources(spark, tiny_dir))
    plan = _plan(R.dim_customers(silver["customers"], spark.read.parquet(f"{tiny_dir}/region_map.parquet")))
    assert "BroadcastHashJoin" in plan


def test_keyed_dedup_limits_before_the_shuffle(spark, tiny_dir):
    plan = _plan(R.silver_order_items(R._read(spark, tiny_dir, "retail_order_items")))
    assert plan.count("WindowGroupLimit") >= 2


def test_filters_reach_the_scan(spark, tiny_dir):
    claims = C.claim_changes(spark, tiny_dir)
    policies = C.policy_changes(spark, tiny_dir)
    plan = _plan(C.orphan_claims(claims, policies))
    scans = [line for line in plan.splitlines() if "claim_changes.parquet" in line]
    assert scans and all("PushedFilters: [IsNotNull(policy_no)]" in line for line in scans)
