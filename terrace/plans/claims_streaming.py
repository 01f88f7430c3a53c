"""Streaming claims pipeline: change feeds and the telematics stream to
enriched claims, restartable from checkpoints.

Each change table is read as a file stream. Every micro-batch is merged into
its keyed silver table by ``terrace.streaming.keyed`` (greatest change per
key wins, batch ids appended once), with its expectation counts beside it. Gold tables are rebuilt in batch from the current silver
snapshots, so they never join tables that are being updated in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators.quality import expectation_measures
from terrace.plans import claims as C
from terrace.plans import telematics as TM
from terrace.session import run_folder, session_with
from terrace.sources.tables import Lakehouse, read_source, source_path
from terrace.streaming.cover import checked_claims
from terrace.streaming.history import HistoryTable
from terrace.streaming.keyed import (
    KeyedTable,
    batch_handler,
    deduplicate_stream,
    file_stream,
    finish,
    run_available,
    start_available,
)

# Keyed state of any size needs a store on disk.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COVER_COLUMNS = ["claim_no", "policy_no", "incident_date", "cover", "term_start", "term_end", "sum_insured", "deductable"]
# Per flow: source table, key and ordering. Rows without the first key column stay out of the target.
FLOWS = {
    "policies": ("policy_changes", ("policy_no",), ("pol_issue_date", "change_seq")),
    "claims": ("claim_changes", ("claim_no", "policy_no"), ("claim_date", "change_seq")),
    "policyholders": ("policyholder_changes", ("customer_id",), ("ingested_at", "change_seq")),
}


def _prepare(flow: str, df: DataFrame) -> DataFrame:
    if flow == "policies":
        return C.prepare_policies(C.lowercase_columns(df))
    if flow == "claims":
        return C.prepare_claims(C.normalize_claims(df))
    return C.prepare_policyholders(df)


def _rules(flow: str) -> dict:
    return {"policies": C.policy_rules, "claims": C.claim_rules, "policyholders": C.holder_rules}[flow]()


def silver_table(spark: SparkSession, flow: str, root: str) -> KeyedTable:
    """The keyed silver table that a flow maintains below ``root``."""
    _, keys, order = FLOWS[flow]
    return KeyedTable(spark, f"{root}/silver/{flow}", keys, order)


def start_keyed_flow(spark: SparkSession, flow: str, source: str, root: str, max_files_per_trigger: int | None = None, schema=None):
    """Start one change flow into its keyed silver table; returns the stream query.

    ``source`` is a Parquet file or folder of change files. Expectations are
    counted on every incoming row; rows without a key never reach the
    target. Rerunning with the same ``root`` resumes from the checkpoint.
    ``schema`` defaults to the schema of the files already there.
    """
    schema = schema or spark.read.parquet(source).schema
    prepared = _prepare(flow, file_stream(spark, source, schema, max_files_per_trigger))
    table = silver_table(spark, flow, root)
    append = lambda batch, batch_id: table.append(batch.where(F.col(table.keys[0]).isNotNull()), batch_id)
    handler = batch_handler(append, f"{root}/quality/{flow}", expectation_measures(_rules(flow)))
    return start_available(prepared, f"{root}/_checkpoints/{flow}", handler=handler)


def stream_keyed_flow(spark: SparkSession, flow: str, source: str, root: str, max_files_per_trigger: int | None = None, schema=None):
    """Run one change flow to completion; returns the silver table and the
    expectation counts of all batches so far."""
    finish(start_keyed_flow(spark, flow, source, root, max_files_per_trigger, schema))
    empty = _prepare(flow, spark.read.parquet(source)).schema
    return silver_table(spark, flow, root).current(empty), spark.read.parquet(f"{root}/quality/{flow}")


def run_flow(spark: SparkSession, source_dir: str, flow: str, target: str | None = None) -> DataFrame:
    root = target or run_folder(spark, f"stream_{flow}")
    return stream_keyed_flow(spark, flow, source_path(source_dir, FLOWS[flow][0]), root)[0]


def silver_policies_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Policy changes streamed into the keyed silver policy table."""
    return run_flow(spark, source_dir, "policies", target)


def silver_claims_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Claim changes streamed into the keyed silver claim table."""
    return run_flow(spark, source_dir, "claims", target)


def silver_policyholders_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Policyholder changes streamed into the keyed silver customer table."""
    return run_flow(spark, source_dir, "policyholders", target)


def policy_cdc_stream(spark: SparkSession, change_files: str, root: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Maintain the keyed silver policy table from a folder of change files,
    one file per micro-batch; restart-safe and idempotent on replay."""
    table, _ = stream_keyed_flow(spark, "policies", change_files, root, max_files_per_trigger)
    return table


def policy_history_stream(spark: SparkSession, changes: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the type 2 policy history below ``root`` from a file or folder of policy
    changes. Running it again takes up the changes that arrived since."""
    table = HistoryTable(spark, f"{root}/silver/policy_history", "policy_no", C.policy_history_scd2)
    stream = C.lowercase_columns(file_stream(spark, changes, spark.read.parquet(changes).schema, max_files_per_trigger))
    run_available(stream, f"{root}/_checkpoints/policy_history", handler=table.append)
    return table.history()


def claim_cover_check(spark: SparkSession, claims: str, policies: str, root: str, lateness: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the table of checked claims below ``root`` from files or folders of claim
    and policy changes. Running it again takes up the changes that arrived since, and a
    late policy change corrects claims checked before."""
    session = session_with(spark, spark__sql__streaming__stateStore__providerClass=ROCKSDB)
    stream = lambda path: file_stream(session, path, spark.read.parquet(path).schema, max_files_per_trigger)
    checked = checked_claims(C.normalize_claims(stream(claims)), C.lowercase_columns(stream(policies)), lateness)
    table = KeyedTable(spark, f"{root}/silver/checked_claims", ["claim_no", "policy_no"], ["claim_date", "change_seq", "batch_id"])
    run_available(checked, f"{root}/_checkpoints/claim_cover", handler=table.append, output_mode="update")
    return table.current(checked.schema).drop("claim_date", "change_seq").select(*COVER_COLUMNS)


def claim_cover_check_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Each claim with the policy term that was in force on the day of its incident."""
    root = target or run_folder(spark, "claim_cover")
    return claim_cover_check(spark, source_path(source_dir, "claim_changes"), source_path(source_dir, "policy_changes"), root)


# ------------------------------------------------------------------ joins


def stream_join_claims_policies(spark: SparkSession, claims_source: str, policies_source: str, root: str, watermark: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream-stream inner join of claim and policy changes on policy_no.

    Repeated rows are dropped first (a change is identified by its
    change_seq). Without ``watermark`` both sides' state is kept for the
    life of the query. With one (such as '30 days') only changes ingested within
    that time of each other are paired, and older state is dropped.
    """
    cl = C.normalize_claims(file_stream(spark, claims_source, spark.read.parquet(claims_source).schema, max_files_per_trigger))
    po = C.lowercase_columns(file_stream(spark, policies_source, spark.read.parquet(policies_source).schema, max_files_per_trigger))
    # Watermarks need an instant; landing times are UTC wall time.
    cl, po = (df.withColumn("ingested_at", F.col("ingested_at").cast("timestamp")) for df in (cl, po))
    cl, po = (deduplicate_stream(df, ["change_seq"], "ingested_at" if watermark else None, watermark) for df in (cl, po))
    left = cl.filter(F.col("policy_no").isNotNull()).select(
        "claim_no", "policy_no", F.col("change_seq").alias("claim_change_seq"), "claim_date", "total", F.col("ingested_at").alias("claim_ingested_at")
    )
    right = po.filter(F.col("policy_no").isNotNull()).select(
        F.col("policy_no").alias("p_policy_no"), F.col("change_seq").alias("policy_change_seq"), "pol_issue_date", "premium",
        F.col("ingested_at").alias("policy_ingested_at"),
    )
    cond = left["policy_no"] == right["p_policy_no"]
    if watermark:
        bound = F.expr(f"INTERVAL {watermark}")
        cond &= F.col("claim_ingested_at").between(F.col("policy_ingested_at") - bound, F.col("policy_ingested_at") + bound)
    joined = left.join(right, cond, "inner").select(
        "claim_no", "policy_no", "claim_change_seq", "policy_change_seq", "claim_date", "pol_issue_date", "total", "premium"
    )
    run_available(joined, f"{root}/_checkpoints/claim_policy_join", sink_path=f"{root}/silver/claim_policy_join")
    return spark.read.parquet(f"{root}/silver/claim_policy_join")


def claim_policy_stream_join_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream-stream join of claim changes with policy changes on the policy number."""
    root = run_folder(spark, "claim_policy_join")
    return stream_join_claims_policies(spark, source_path(source_dir, "claim_changes"), source_path(source_dir, "policy_changes"), root)


# --------------------------------------------------------------------- gold


def geocode_policyholders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each policyholder's address with gazetteer coordinates (NULL when unknown)."""
    holders = C.silver_policyholders(C.holder_changes(spark, source_dir))
    return TM.geocode_policyholders(holders, read_source(spark, source_dir, "gazetteer"))


def geocode_misspelt_addresses_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each policyholder's address with the gazetteer address within two spelling errors."""
    holders = C.silver_policyholders(C.holder_changes(spark, source_dir))
    return TM.geocode_misspelt(holders, read_source(spark, source_dir, "gazetteer"))


def claims_with_telematics_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Claims with a known borough, geocoded and joined to their vehicle's telematics summary."""
    s = C.silver_tables(spark, source_dir)
    ccp = C.customer_claim_policy(s["claims"], s["policies"], s["holders"])
    summary = TM.telematics_summary(TM.silver_telematics(read_source(spark, source_dir, "telematics_records")))
    lake = Lakehouse(spark, target or run_folder(spark, "claims_gold"))
    return lake.write(TM.claims_with_telematics(ccp, summary, read_source(spark, source_dir, "gazetteer")), "gold", "claims_with_telematics")


def claims_streaming_refresh(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Whole streaming job; rerunning with the same ``root`` resumes every
    flow from its checkpoint and rebuilds gold from the silver snapshots."""
    lake = Lakehouse(spark, root)
    # The record stream's bronze and dead-letter flows and the three change
    # flows are independent: they run side by side.
    started = TM.start_bronze(spark, source_path(source_dir, "telematics_records"), root)
    flows = [start_keyed_flow(spark, flow, source_path(source_dir, table), root) for flow, (table, _, _) in FLOWS.items()]
    finish(*started, *flows)
    silver = {flow: silver_table(spark, flow, root).current() for flow in FLOWS}
    silver_tm, _ = TM.stream_silver(spark, root)
    summary = lake.write(TM.telematics_summary(silver_tm), "gold", "telematics_summary")
    ccp = lake.write(C.customer_claim_policy(silver["claims"], silver["policies"], silver["policyholders"]), "gold", "customer_claim_policy")
    return lake.write(TM.claims_with_telematics(ccp, summary, read_source(spark, source_dir, "gazetteer")), "gold", "claims_with_telematics")


def claims_streaming_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return claims_streaming_refresh(spark, source_dir, run_folder(spark, "claims_streaming"))
