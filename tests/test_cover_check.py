"""The live cover check across late changes, restarts and expiring state."""

import datetime as dt

from pyspark.sql import functions as F

from terrace.plans import claims_streaming as CS
from terrace.sources.tables import read_source
from tests.test_history import _rows


def test_any_order_of_arrival_gives_the_same_table(spark, tiny_dir, scratch):
    expected = _rows(CS.claim_cover_check_job(spark, tiny_dir))
    claims, policies = (read_source(spark, tiny_dir, name) for name in ("claim_changes", "policy_changes"))
    # All claims first and half of the policy changes only after a restart.
    claims.repartition(2, "claim_no").write.parquet(f"{scratch}/claims")
    policies.where("change_seq % 2 = 0").coalesce(1).write.parquet(f"{scratch}/policies")
    run = lambda: CS.claim_cover_check(spark, f"{scratch}/claims", f"{scratch}/policies", f"{scratch}/out", max_files_per_trigger=1)
    assert _rows(run()) != expected
    policies.where("change_seq % 2 = 1").repartition(2, "POLICYTYPE").write.mode("append").parquet(f"{scratch}/policies")
    assert _rows(run()) == expected and _rows(run()) == expected


def test_closed_terms_leave_the_state(spark, scratch):
    # Made-up policies: one term of a month for each of forty, one after the other, and a claim in each.
    start = F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") * 30).cast("int"))
    rows = spark.range(40).select(
        F.concat(F.lit("p"), "id").alias("policy_no"), F.col("id").alias("change_seq"), start.alias("pol_issue_date"), start.alias("pol_eff_date"),
        F.date_add(start, 30).alias("pol_expiry_date"), start.cast("timestamp_ntz").alias("ingested_at"), F.lit(9.0).alias("sum_insured"), F.lit(1).alias("deductable"),
        F.concat(F.lit("c"), "id").alias("claim_no"), start.alias("claim_date"), F.date_add(start, 3).alias("date"),
    )
    for first in range(0, 40, 10):
        part = rows.where(F.col("change_seq").between(first, first + 9)).coalesce(1)
        for name in ("claims", "policies"):
            part.write.mode("append").parquet(f"{scratch}/{name}")
    progress = []
    for lateness in (None, "60 days"):
        root = f"{scratch}/{"bounded" if lateness else "unbounded"}"
        got = CS.claim_cover_check(spark, f"{scratch}/claims", f"{scratch}/policies", root, lateness, max_files_per_trigger=1)
        assert got.where("cover = 'covered'").count() == 40
        state = spark.read.format("statestore").option("stateVarName", "policy").load(f"{root}/_checkpoints/claim_cover")
        progress.append(state.count())
    assert progress[0] == 40 and progress[1] < 15
