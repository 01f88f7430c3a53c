"""Streams give the batch answer across micro-batches, restarts and replays."""

from pyspark.sql import functions as F

from terrace.plans import claims as C
from terrace.plans import claims_streaming as CS
from terrace.plans import telematics as TM
from terrace.sources.tables import read_source, source_path
from terrace.streaming.keyed import batch_ids
from tests.test_history import _rows


def test_policy_stream_in_many_batches_equals_batch(spark, tiny_dir, scratch):
    raw = read_source(spark, tiny_dir, "policy_changes")
    landing = f"{scratch}/landing"
    raw.repartitionByRange(5, "ingested_at", "change_seq").write.parquet(landing)
    table = CS.policy_cdc_stream(spark, landing, f"{scratch}/cdc", max_files_per_trigger=1)
    keyed = CS.silver_table(spark, "policies", f"{scratch}/cdc")
    assert len(batch_ids(spark, keyed.changes)) == 5
    expected = _rows(C.silver_policies(C.policy_changes(spark, tiny_dir)))
    assert _rows(table) == expected
    # Replaying a batch id changes nothing, nor does storing the current rows.
    keyed.append(C.prepare_policies(C.lowercase_columns(raw)).limit(3), batch_ids(spark, keyed.changes)[0])
    assert _rows(keyed.current()) == expected
    keyed.compact()
    assert _rows(keyed.current()) == expected
    # A later batch of a few rows adds these only, and counts over the stored ones.
    later = table.limit(2).withColumns({"premium": F.lit(1.0), "change_seq": F.col("change_seq") + 10**9})
    keyed.append(later, 99)
    assert spark.read.parquet(keyed.changes).where("batch_id = 99").count() == 2
    assert keyed.current().where("premium = 1.0 and change_seq > 1000000000").count() == 2 and keyed.current().count() == len(expected)


def test_restart_picks_up_only_new_files(spark, tiny_dir, scratch):
    raw = read_source(spark, tiny_dir, "claim_changes")
    landing = f"{scratch}/landing"
    early = raw.filter(F.col("ingested_at") < "2024-01-01")
    early.write.mode("append").parquet(landing)
    root = f"{scratch}/flow"
    first, _ = CS.stream_keyed_flow(spark, "claims", landing, root)
    assert _rows(first) == _rows(C.silver_claims(C.normalize_claims(early)))
    raw.filter(F.col("ingested_at") >= "2024-01-01").write.mode("append").parquet(landing)
    second, metrics = CS.stream_keyed_flow(spark, "claims", landing, root)
    assert _rows(second) == _rows(C.silver_claims(C.claim_changes(spark, tiny_dir)))
    assert metrics.agg(F.sum("n_rows")).first()[0] == raw.count()


def test_telematics_stream_equals_batch_decode(spark, tiny_dir, scratch):
    out = TM.stream_bronze(spark, source_path(tiny_dir, "telematics_records"), scratch)
    records = read_source(spark, tiny_dir, "telematics_records")
    batch = TM.silver_telematics(records)
    silver, metrics = TM.stream_silver(spark, scratch)
    assert out["bronze"].count() == records.count()
    assert _rows(silver.select("chassis_no", "latitude", "longitude", "event_timestamp", "speed")) == _rows(
        batch.select("chassis_no", "latitude", "longitude", "event_timestamp", "speed")
    )
    bad = batch.filter(~F.coalesce(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180), F.lit(False))).count()
    assert metrics.agg(F.sum("valid_coordinates")).first()[0] == bad


def test_stream_join_matches_batch_join(spark, tiny_dir, scratch):
    joined = CS.stream_join_claims_policies(spark, source_path(tiny_dir, "claim_changes"), source_path(tiny_dir, "policy_changes"), scratch)
    cl = C.claim_changes(spark, tiny_dir).dropDuplicates(["change_seq"]).filter(F.col("policy_no").isNotNull())
    po = C.policy_changes(spark, tiny_dir).dropDuplicates(["change_seq"]).filter(F.col("policy_no").isNotNull())
    batch = cl.alias("c").join(po.alias("p"), "policy_no").select(
        "c.claim_no", "policy_no", F.col("c.change_seq").alias("claim_change_seq"), F.col("p.change_seq").alias("policy_change_seq"),
        "c.claim_date", "p.pol_issue_date", "c.total", "p.premium",
    )
    assert _rows(joined) == _rows(batch)


def test_bounded_stream_join_pairs_changes_within_the_bound(spark, scratch):
    # Made-up changes: one claim and one policy change a day over forty days.
    day = F.expr("timestamp_ntz'2025-01-01 00:00:00' + make_dt_interval(cast(id as int))")
    days = spark.range(40).withColumn("ingested_at", day)
    claims = days.selectExpr("'c' || id as claim_no", "'p' as policy_no", "id as change_seq", "date'2025-01-01' as claim_date", "1 as total", "ingested_at")
    policies = days.selectExpr("'p' as POLICY_NO", "id as CHANGE_SEQ", "date'2025-01-01' as POL_ISSUE_DATE", "1.0D as PREMIUM", "ingested_at as INGESTED_AT")
    for name, df in (("claims", claims), ("policies", policies)):
        for start in range(0, 40, 10):  # one file after the other, as they would land
            df.where(F.col(df.columns[2 if name == "claims" else 1]).between(start, start + 9)).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
    joined = CS.stream_join_claims_policies(spark, f"{scratch}/claims", f"{scratch}/policies", f"{scratch}/out", "3 days", max_files_per_trigger=1)
    assert {(r.claim_change_seq, r.policy_change_seq) for r in joined.collect()} == {(a, b) for a in range(40) for b in range(40) if abs(a - b) <= 3}


def test_fleet_monitor_corrects_late_quarters(spark, tiny_dir, scratch):
    records = read_source(spark, tiny_dir, "telematics_records")
    records.repartition(4, "sequenceNumber").write.parquet(f"{scratch}/landing")
    whole = TM.telematics_fleet_monitor_job(spark, tiny_dir, f"{scratch}/whole")
    for _ in range(2):  # the second run finds nothing new
        assert _rows(TM.stream_fleet_monitor(spark, f"{scratch}/landing", f"{scratch}/out", 1).drop("mean_speed")) == _rows(whole.drop("mean_speed"))
