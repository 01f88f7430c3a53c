"""Motor insurance claims: change capture, history, marts, quality and governance.

Sources are change rows exported from an operational database:
``policy_changes`` (upper-case column names), ``claim_changes`` and
``policyholder_changes``, each with ``change_op``, ``change_seq`` (capture
order), ``ingested_at`` and ``source_file``.

The silver builders here are plain DataFrame transforms; the same functions
run per micro-batch in ``terrace.plans.claims_streaming`` and in one batch pass, so the
streaming tables equal the batch answer. Functions ending in ``_job`` take
``(spark, source_dir)``.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions import change_hash, concat_fields, name_token, parse_date, person_name
from terrace.operators.aggregate import describe_columns, exact_percentile, summarize_columns, union_row_counts
from terrace.operators.history import (
    change_feed,
    current_with_deletes,
    is_delete,
    scd2_history,
    scd2_merge,
    scd6_merge,
    scd_type0,
    scd_type3,
    snapshot_as_of,
    update_where,
    upsert,
    upsert_columns,
)
from terrace.operators.quality import (
    column_tests,
    expect_or_fail,
    expectation_report,
    freshness_report,
    null_counts,
    reconcile_counts,
)
from terrace.operators.relational import latest_per_key, lowercase_columns, rename_columns
from terrace.session import run_folder
from terrace.sources.tables import Lakehouse, read_source

POLICY_COLUMNS = [
    "policy_no", "cust_id", "policytype", "pol_issue_date", "pol_eff_date", "pol_expiry_date", "make", "model",
    "model_year", "chassis_no", "use_of_vehicle", "product", "sum_insured", "premium", "deductable",
]
META_COLUMNS = ["change_op", "change_seq", "ingested_at", "source_file"]
# Raw claim column names and the names the claim tables use.
CLAIM_RENAMES = {
    "age": "driver_age",
    "date": "incident_date",
    "hour": "incident_hour",
    "type": "incident_type",
    "severity": "incident_severity",
}
CLAIM_COLUMNS = [
    "claim_no", "policy_no", "claim_date", "months_as_customer", "injury", "property", "vehicle", "total",
    "collision_type", "number_of_vehicles_involved", "driver_age", "insured_relationship", "license_issue_date",
    "incident_date", "incident_hour", "incident_type", "incident_severity", "number_of_witnesses", "suspicious_activity",
]
HOLDER_COLUMNS = ["customer_id", "date_of_birth", "borough", "neighborhood", "zip_code", "firstname", "lastname", "name", "address"]

def policy_rules() -> dict:
    """Counted expectations on incoming policy changes."""
    return {"valid_policy_no": F.col("policy_no").isNotNull()}


def claim_rules() -> dict:
    """Counted expectations on incoming claim changes (claim column names)."""
    return {
        "valid_claim_number": F.col("claim_no").isNotNull(),
        "valid_incident_hour": F.col("incident_hour").between(0, 23),
    }


def holder_rules() -> dict:
    """Counted expectations on incoming policyholder changes."""
    return {"valid_customer_id": F.col("customer_id").isNotNull()}


# ---------------------------------------------------------------- raw access


def policy_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policy change rows with lower-case names."""
    return lowercase_columns(read_source(spark, source_dir, "policy_changes"))


def claim_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim change rows with the claim table's column names."""
    return normalize_claims(read_source(spark, source_dir, "claim_changes"))


def holder_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "policyholder_changes")


def normalize_claims(df: DataFrame) -> DataFrame:
    return rename_columns(df, CLAIM_RENAMES)


# -------------------------------------------------------------------- silver


def prepare_policies(changes: DataFrame) -> DataFrame:
    """Per-row policy cleansing (lower-cased names expected): |premium|."""
    return changes.withColumn("premium", F.abs("premium")).select(*POLICY_COLUMNS, *META_COLUMNS)


def silver_policies(changes: DataFrame) -> DataFrame:
    """One row per policy_no: the change with the greatest (pol_issue_date, change_seq)."""
    prepared = prepare_policies(changes).filter(F.col("policy_no").isNotNull())
    return latest_per_key(prepared, ["policy_no"], ["pol_issue_date", "change_seq"])


def prepare_claims(changes: DataFrame) -> DataFrame:
    return changes.select(*CLAIM_COLUMNS, *META_COLUMNS)


def silver_claims(changes: DataFrame) -> DataFrame:
    """One row per (claim_no, policy_no) with a claim_no: greatest (claim_date, change_seq)."""
    prepared = prepare_claims(changes).filter(F.col("claim_no").isNotNull())
    return latest_per_key(prepared, ["claim_no", "policy_no"], ["claim_date", "change_seq"])


def prepare_policyholders(changes: DataFrame) -> DataFrame:
    """Parse birth dates, normalise names, build the address."""
    name = person_name("name")
    return changes.select(
        "customer_id",
        parse_date("date_of_birth", "dd-MM-yyyy").alias("date_of_birth"),
        "borough",
        "neighborhood",
        "zip_code",
        name_token(name, 0).alias("firstname"),
        name_token(name, 1).alias("lastname"),
        name.alias("name"),
        concat_fields(["borough", "zip_code"], ", ").alias("address"),
        *META_COLUMNS,
    )


def silver_policyholders(changes: DataFrame) -> DataFrame:
    """One row per customer_id: the latest by (ingested_at, change_seq)."""
    prepared = prepare_policyholders(changes.filter(F.col("customer_id").isNotNull()))
    return latest_per_key(prepared, ["customer_id"], ["ingested_at", "change_seq"])


def silver_tables(spark: SparkSession, source_dir: str) -> dict:
    return {
        "policies": silver_policies(policy_changes(spark, source_dir)),
        "claims": silver_claims(claim_changes(spark, source_dir)),
        "holders": silver_policyholders(holder_changes(spark, source_dir)),
    }


# ---------------------------------------------------------------------- gold


def claims_by_month(claims: DataFrame) -> DataFrame:
    """Claims per month of claim_date: counts, totals, mean and distinct policies."""
    return claims.groupBy(F.date_trunc("month", F.col("claim_date")).alias("claim_month")).agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.sum("total").cast("bigint").alias("total_claim_amount"),
        F.avg("total").alias("avg_claim_amount"),
        F.sum("injury").cast("bigint").alias("total_injury_amount"),
        F.sum("property").cast("bigint").alias("total_property_amount"),
        F.sum("vehicle").cast("bigint").alias("total_vehicle_amount"),
        F.count_distinct("policy_no").alias("unique_policies"),
    )


def policy_summary(policies: DataFrame) -> DataFrame:
    """Policies per (product, policytype), largest premium first."""
    return (
        policies.groupBy("product", "policytype")
        .agg(
            F.count(F.lit(1)).alias("policy_count"),
            F.sum("sum_insured").alias("total_sum_insured"),
            F.sum("premium").alias("total_premium"),
            F.avg("premium").alias("avg_premium"),
            F.avg("deductable").alias("avg_deductable"),
            F.count_distinct("make").alias("distinct_makes"),
        )
        .orderBy(F.col("total_premium").desc_nulls_last())
    )


def _policy_claim_stats(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Per policy: its holder, premium and pre-aggregated claim figures.

    Claims are aggregated per policy before the join, so each premium is
    counted once however many claims the policy has.
    """
    per_policy = claims.groupBy("policy_no").agg(
        F.count(F.lit(1)).alias("n_claims"),
        F.sum("total").alias("claimed"),
        F.count_if(F.col("suspicious_activity")).alias("n_suspicious"),
        F.count_if(F.col("incident_hour").between(0, 4)).alias("n_night"),
    )
    return policies.select("policy_no", "cust_id", "premium").join(per_policy, "policy_no", "left")


def _holder_stats(policies: DataFrame, claims: DataFrame) -> DataFrame:
    return (
        _policy_claim_stats(policies, claims)
        .filter(F.col("cust_id").isNotNull())
        .groupBy("cust_id")
        .agg(
            F.count_distinct("policy_no").alias("total_policies"),
            F.sum("premium").alias("total_premium_paid"),
            F.coalesce(F.sum("n_claims"), F.lit(0)).alias("total_claims"),
            F.coalesce(F.sum("claimed"), F.lit(0)).alias("total_claimed_amount"),
            F.coalesce(F.sum("n_suspicious"), F.lit(0)).alias("n_suspicious"),
            F.coalesce(F.sum("n_night"), F.lit(0)).alias("n_night"),
        )
    )


def _join_holder(holders: DataFrame, stats: DataFrame) -> DataFrame:
    # cust_id is a double holding integer customer ids: compare numerically.
    return holders.join(stats, holders["customer_id"].cast("double") == stats["cust_id"], "left")


RISK_BANDS = [(0, 0, "No Claims"), (1, 2, "Low Risk"), (3, 5, "Medium Risk")]


def risk_category(n_claims) -> F.Column:
    c = F.col(n_claims) if isinstance(n_claims, str) else n_claims
    expr = None
    for lo, hi, label in RISK_BANDS:
        cond = c.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("High Risk"))


def customer_risk_profile(holders: DataFrame, policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Per policyholder: policies, premium (each policy once), claims and claimed amount, with a risk band."""
    joined = _join_holder(holders.select("customer_id", "name", "borough", "neighborhood"), _holder_stats(policies, claims))
    n_claims = F.coalesce(F.col("total_claims"), F.lit(0)).cast("bigint")
    return joined.select(
        "customer_id",
        "name",
        "borough",
        "neighborhood",
        F.coalesce(F.col("total_policies"), F.lit(0)).cast("bigint").alias("total_policies"),
        F.col("total_premium_paid").cast("double").alias("total_premium_paid"),
        n_claims.alias("total_claims"),
        F.coalesce(F.col("total_claimed_amount"), F.lit(0)).cast("bigint").alias("total_claimed_amount"),
        risk_category(n_claims).alias("risk_category"),
    )


def top_claims_with_policy(claims: DataFrame, policies: DataFrame, k: int = 20) -> DataFrame:
    """The k largest claims with their policy's type, vehicle and premium.

    Top-k runs per partition then merges (no global sort); the k policy
    numbers then select the matching policies with a broadcast semi join, so
    only k claims and at most k policies meet in the final join.
    """
    top = claims.filter(F.col("total").isNotNull()).orderBy(F.col("total").desc(), "claim_no", "policy_no").limit(k)
    top = top.select("claim_no", "policy_no", "claim_date", "total", "incident_severity")
    wanted = policies.join(F.broadcast(top.select("policy_no").distinct()), "policy_no", "left_semi")
    pol = wanted.select("policy_no", "policytype", "make", "model", "premium")
    return top.join(F.broadcast(pol), "policy_no", "left").select(
        "claim_no", "policy_no", "claim_date", "total", "incident_severity", "policytype", "make", "model", "premium"
    )


def claimed_policies(policies: DataFrame, claims: DataFrame) -> DataFrame:
    return policies.join(claims.select("policy_no"), "policy_no", "left_semi")


def orphan_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Claims whose non-NULL policy_no matches no policy."""
    return (
        claims.filter(F.col("policy_no").isNotNull())
        .join(policies.select("policy_no"), "policy_no", "left_anti")
        .select("claim_no", "policy_no", "claim_date", "total")
    )


def policy_claim_full_join(policies: DataFrame, claims: DataFrame) -> DataFrame:
    p = policies.select("policy_no", "premium", F.lit(True).alias("_p"))
    c = claims.select(F.col("policy_no").alias("c_policy_no"), "claim_no", "total", F.lit(True).alias("_c"))
    j = p.join(c, p["policy_no"] == c["c_policy_no"], "full_outer")
    return j.select(
        F.coalesce("policy_no", "c_policy_no").alias("policy_no"),
        "claim_no",
        "premium",
        "total",
        F.col("_p").isNotNull().alias("has_policy"),
        F.col("_c").isNotNull().alias("has_claim"),
    )


def customer_claim_policy(claims: DataFrame, policies: DataFrame, holders: DataFrame) -> DataFrame:
    """Each claim with its policy and the policy's holder; claims missing either drop out."""
    pol = policies.select(*POLICY_COLUMNS)
    hold = holders.select(*HOLDER_COLUMNS)
    j = claims.join(pol, "policy_no", "inner")
    j = j.join(hold, j["cust_id"] == hold["customer_id"].cast("double"), "inner")
    return j.select(
        *CLAIM_COLUMNS, *META_COLUMNS, *[c for c in POLICY_COLUMNS if c != "policy_no"], *HOLDER_COLUMNS
    )


def policy_lifecycle_snapshot(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """One row per policy with milestone dates and its claim count."""
    per = claims.groupBy("policy_no").agg(
        F.min("claim_date").alias("first_claim_date"), F.max("claim_date").alias("last_claim_date"), F.count(F.lit(1)).alias("claim_count")
    )
    j = policies.join(per, "policy_no", "left")
    return j.select(
        "policy_no",
        "pol_issue_date",
        "pol_eff_date",
        "first_claim_date",
        "last_claim_date",
        "pol_expiry_date",
        F.coalesce("claim_count", F.lit(0)).cast("bigint").alias("claim_count"),
        F.datediff("first_claim_date", "pol_eff_date").cast("int").alias("days_to_first_claim"),
    )


def monthly_policy_snapshot(policies: DataFrame) -> DataFrame:
    """Policies and premium in force at each month start.

    Instead of pairing every policy with every month (a range join), each
    policy emits +1 at the first month start on or after its effective date
    and -1 at the first month start after its expiry; the per-month deltas
    are aggregated (map-side) and a running sum over the month spine - one
    row per month - gives the in-force figures.
    """
    p = policies.filter(F.col("pol_eff_date").isNotNull())
    eff = F.col("pol_eff_date")
    start = F.when(F.dayofmonth(eff) == 1, eff).otherwise(F.add_months(F.trunc(eff, "month"), 1))
    end = F.add_months(F.trunc(F.col("pol_expiry_date"), "month"), 1)
    # A policy that expires before its first month start is never in force.
    events_of = p.filter(F.col("pol_expiry_date").isNull() | (end > start))
    # Premiums are summed as decimals so the running total is exact and
    # months without policies read exactly 0.
    prem = F.coalesce(F.col("premium"), F.lit(0.0)).cast("decimal(38,10)")
    events = events_of.select(start.alias("m"), F.lit(1).alias("dn"), prem.alias("dp")).unionByName(
        events_of.filter(F.col("pol_expiry_date").isNotNull()).select(end.alias("m"), F.lit(-1).alias("dn"), (-prem).alias("dp"))
    )
    deltas = events.groupBy("m").agg(F.sum("dn").alias("dn"), F.sum("dp").alias("dp"))
    bounds = p.agg(F.trunc(F.min("pol_eff_date"), "month").alias("lo"), F.trunc(F.max("pol_eff_date"), "month").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    from pyspark.sql import Window

    # The series holds one row per month of the policy span: a bounded input.
    series = spine.join(deltas, spine["month_start"] == deltas["m"], "full_outer").select(
        F.coalesce("month_start", "m").alias("m"), F.col("month_start"), F.coalesce("dn", F.lit(0)).alias("dn"), F.coalesce("dp", F.lit(0).cast("decimal(38,10)")).alias("dp")
    )
    w = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    running = series.withColumns({"n": F.sum("dn").over(w), "pr": F.sum("dp").over(w)})
    return running.filter(F.col("month_start").isNotNull()).select(
        "month_start", F.col("n").cast("bigint").alias("policies_in_force"), F.col("pr").cast("double").alias("premium_in_force")
    )


def premium_distribution_drift(policies: DataFrame, split_date="2022-01-01", width: int = 100, buckets: int = 20) -> DataFrame:
    """Bucket-by-bucket comparison of recent and older premium distributions (PSI terms)."""
    p = policies.filter(F.col("premium").isNotNull() & F.col("pol_issue_date").isNotNull())
    bucket = F.least(F.floor(F.col("premium") / width), F.lit(buckets)).cast("int")
    is_current = F.col("pol_issue_date") >= F.lit(split_date).cast("date")
    counts = p.groupBy(bucket.alias("bucket")).agg(
        F.count_if(~is_current).alias("baseline_count"), F.count_if(is_current).alias("current_count")
    )
    spark = policies.sparkSession
    spine = spark.range(0, buckets + 1).select(F.col("id").cast("int").alias("bucket"))
    j = spine.join(counts, "bucket", "left").fillna(0, subset=["baseline_count", "current_count"])
    from pyspark.sql import Window

    # Twenty-one buckets: the share denominators come from a window over a fixed-size input.
    w = Window.partitionBy(F.lit(1))
    base_total = F.sum("baseline_count").over(w)
    cur_total = F.sum("current_count").over(w)
    b = F.when(base_total > 0, F.col("baseline_count") / base_total).otherwise(F.lit(0.0))
    c = F.when(cur_total > 0, F.col("current_count") / cur_total).otherwise(F.lit(0.0))
    out = j.withColumns({"baseline_share": b, "current_share": c})
    psi = (F.col("current_share") - F.col("baseline_share")) * F.ln(
        F.greatest(F.col("current_share"), F.lit(0.0001)) / F.greatest(F.col("baseline_share"), F.lit(0.0001))
    )
    return out.select(
        "bucket", F.col("baseline_count").cast("bigint"), F.col("current_count").cast("bigint"), "baseline_share", "current_share", psi.alias("psi_term")
    )


def masked_policyholders(holders: DataFrame) -> DataFrame:
    """Personal data masked: hashed name, birth year, two-digit zip prefix."""
    return holders.select(
        "customer_id",
        F.sha2(F.col("name"), 256).alias("name_hash"),
        F.year("date_of_birth").alias("birth_year"),
        F.when(F.col("zip_code").isNotNull(), F.concat(F.substring("zip_code", 1, 2), F.lit("***"))).alias("zip_prefix"),
        "borough",
    )


def confidential_policy_filter(policies: DataFrame, principal: str, memberships, allowed_group: str = "claims_admin", threshold: float = 50000) -> DataFrame:
    """Members of ``allowed_group`` see every policy; others only policies
    with sum_insured below ``threshold`` (NULL counts as confidential)."""
    member = any(p == principal and g == allowed_group for p, g in memberships)
    if member:
        return policies
    return policies.filter(F.coalesce(F.col("sum_insured") < threshold, F.lit(False)))


def policyholder_features(holders: DataFrame, policies: DataFrame, claims: DataFrame) -> DataFrame:
    stats = _holder_stats(policies, claims)
    j = _join_holder(holders.select("customer_id"), stats)
    n = F.coalesce(F.col("total_claims"), F.lit(0))

    def share(c):
        return F.when(n > 0, F.coalesce(F.col(c), F.lit(0)) / n).otherwise(F.lit(0.0))

    return j.select(
        "customer_id",
        F.coalesce(F.col("total_policies"), F.lit(0)).cast("bigint").alias("n_policies"),
        n.cast("bigint").alias("n_claims"),
        share("n_suspicious").cast("double").alias("suspicious_share"),
        share("n_night").cast("double").alias("night_share"),
    )


def feature_rules() -> dict:
    """Blocking checks on the feature table: complete and bounded scores."""
    return {
        "customer_id_present": F.col("customer_id").isNotNull(),
        "n_policies_present": F.col("n_policies").isNotNull(),
        "n_claims_present": F.col("n_claims").isNotNull(),
        "suspicious_share_in_range": F.col("suspicious_share").between(0, 1),
    "night_share_in_range": F.col("night_share").between(0, 1),
    }


def publish_feature_table(features: DataFrame, lake: Lakehouse, name: str = "policyholder_features") -> DataFrame:
    """Test the key (not NULL, unique) and every score, then upsert by
    customer_id; any failure raises before anything is written."""
    tests = column_tests(features, [("not_null", "customer_id", None), ("unique", "customer_id", None)])
    bad = tests.filter(~F.col("passed")).collect()
    if bad:
        from terrace.operators.quality import ExpectationFailed

        raise ExpectationFailed(f"key tests failed: {[r['test_name'] for r in bad]}")
    checked = expect_or_fail(features, feature_rules())
    previous = lake.read("gold", name) if lake.exists("gold", name) else None
    merged = upsert(previous, checked, ["customer_id"])
    return lake.write(merged, "gold", name)


# ------------------------------------------------------------- history jobs


def _clean_policy_log(spark, source_dir) -> DataFrame:
    return policy_changes(spark, source_dir).filter(F.col("policy_no").isNotNull())


def policy_history_scd2(changes: DataFrame) -> DataFrame:
    log = changes.filter(F.col("policy_no").isNotNull()).distinct()
    return scd2_history(log, ["policy_no"], ["pol_issue_date", "change_seq"], POLICY_COLUMNS, "pol_issue_date")


def policy_history_scd2_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Full type 2 policy history with validity intervals; deletes close the last version."""
    lake = Lakehouse(spark, target or run_folder(spark, "policy_history"))
    return lake.write(policy_history_scd2(policy_changes(spark, source_dir)), "silver", "policy_history")


def policy_current_with_deletes(changes: DataFrame) -> DataFrame:
    return current_with_deletes(changes.select(*POLICY_COLUMNS, *META_COLUMNS), ["policy_no"], ["pol_issue_date", "change_seq"])


def policy_current_with_deletes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current policies under change capture that honours deletes."""
    return policy_current_with_deletes(policy_changes(spark, source_dir))


def _policy_snapshot(changes: DataFrame, version) -> DataFrame:
    return snapshot_as_of(changes.select(*POLICY_COLUMNS, *META_COLUMNS), ["policy_no"], ["pol_issue_date", "change_seq"], "change_seq", version)


def policy_snapshot_as_of_job(spark: SparkSession, source_dir: str, quantile: float = 0.25) -> DataFrame:
    """The policy table as it stood at a version (a change sequence number)."""
    changes = policy_changes(spark, source_dir)
    version = exact_percentile(changes, "change_seq", quantile)
    return _policy_snapshot(changes, version)


def policy_change_feed_job(spark: SparkSession, source_dir: str, quantile: float = 0.25) -> DataFrame:
    """Inserts, updates and deletes between the policy table at its 25th-percentile version and now."""
    changes = policy_changes(spark, source_dir)
    v1 = exact_percentile(changes, "change_seq", quantile)
    v2 = changes.agg(F.max("change_seq")).first()[0]
    before, after = _policy_snapshot(changes, v1), _policy_snapshot(changes, v2)
    business = [c for c in POLICY_COLUMNS if c != "policy_no"]
    return change_feed(before, after, ["policy_no"], business, ["premium", "pol_issue_date"]).select(
        "policy_no", "change_type", "premium_before", "premium_after", "pol_issue_date_before", "pol_issue_date_after"
    )


def policy_scd_type0_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each policy with the values first recorded for it."""
    changes = policy_changes(spark, source_dir).select(*POLICY_COLUMNS, *META_COLUMNS)
    return scd_type0(changes, ["policy_no"], ["pol_issue_date", "change_seq"])


def policy_scd_type3_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current policies with the previous differing premium."""
    changes = _clean_policy_log(spark, source_dir).filter(~F.coalesce(is_delete(), F.lit(False)))
    out = scd_type3(changes, ["policy_no"], ["pol_issue_date", "change_seq"], "premium", "current_premium", "previous_premium")
    return out.select("policy_no", "product", "policytype", "pol_issue_date", "current_premium", "previous_premium")


def policy_scd_type4(changes: DataFrame, lake: Lakehouse) -> DataFrame:
    """Type 4: a current table plus an appended history of every distinct change."""
    log = changes.filter(F.col("policy_no").isNotNull()).select(*POLICY_COLUMNS, *META_COLUMNS).distinct()
    current = lake.write(policy_current_with_deletes(log), "gold", "policy_current")
    if lake.exists("gold", "policy_history_log"):
        known = lake.read("gold", "policy_history_log")
        new_rows = log.join(known.select("change_seq"), "change_seq", "left_anti").select(*log.columns)
        history = lake.append(new_rows, "gold", "policy_history_log")
    else:
        history = lake.write(log, "gold", "policy_history_log")
    flags = current.select("change_seq").distinct().withColumn("is_current", F.lit(True))
    return history.join(flags, "change_seq", "left").select(*POLICY_COLUMNS, *META_COLUMNS, F.coalesce("is_current", F.lit(False)).alias("is_current"))


def policy_scd_type4_history_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Current policy table plus the appended history of every distinct change."""
    return policy_scd_type4(policy_changes(spark, source_dir), Lakehouse(spark, target or run_folder(spark, "policy_scd4")))


def row_change_hash(policies: DataFrame) -> DataFrame:
    return policies.select("policy_no", change_hash(["premium", "sum_insured", "deductable", "use_of_vehicle", "product"]).alias("row_hash"))


def row_change_hash_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A change-detection hash per policy over its tracked columns."""
    return row_change_hash(silver_policies(policy_changes(spark, source_dir)))


def partial_column_upsert(changes: DataFrame, split_seq) -> DataFrame:
    """Target from changes up to ``split_seq``; later changes update only
    premium and sum_insured of existing policies and insert new ones whole."""
    target = silver_policies(changes.filter(F.col("change_seq") <= split_seq))
    later = prepare_policies(changes.filter(F.col("change_seq") > split_seq)).filter(F.col("policy_no").isNotNull())
    source = latest_per_key(later, ["policy_no"], ["pol_issue_date", "change_seq"])
    return upsert_columns(target, source, ["policy_no"], ["premium", "sum_insured"])


def partial_column_upsert_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    changes = policy_changes(spark, source_dir)
    split = exact_percentile(changes, "change_seq", 0.5)
    lake = Lakehouse(spark, target or run_folder(spark, "partial_upsert"))
    return lake.write(partial_column_upsert(changes, split), "silver", "policies")


PREMIUM_RULE_PRODUCT, PREMIUM_RULE_TYPE = "Motor Elite", "Comprehensive"


def premium_update_where_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Raise the premium of one product and policy type by 10%, as a new table version."""
    policies = silver_policies(policy_changes(spark, source_dir))
    cond = (F.col("product") == PREMIUM_RULE_PRODUCT) & (F.col("policytype") == PREMIUM_RULE_TYPE)
    updated = update_where(policies, cond, {"premium": F.round(F.col("premium") * 1.1, 2)})
    lake = Lakehouse(spark, target or run_folder(spark, "premium_update"))
    return lake.write(updated, "silver", "policies_v2")


HOLDER_TRACKED = ["name", "date_of_birth", "borough", "neighborhood", "zip_code", "address"]
HOLDER_DIM_COLUMNS = ["customer_id", "name", "date_of_birth", "borough", "neighborhood", "zip_code", "address"]


def _holder_dimension_inputs(spark, source_dir, cutoff):
    changes = holder_changes(spark, source_dir)
    t = F.lit(cutoff).cast("timestamp_ntz")
    initial = silver_policyholders(changes.filter(F.col("ingested_at") < t))
    staging = silver_policyholders(changes.filter(F.col("ingested_at") >= t)).select(*HOLDER_DIM_COLUMNS)
    dim = initial.select(
        *HOLDER_DIM_COLUMNS,
        F.col("ingested_at").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    return dim, staging


def policyholder_scd2_merge_job(spark: SparkSession, source_dir: str, cutoff: str = "2025-01-01", target: str | None = None) -> DataFrame:
    """Type 2 merge of policyholder changes after a cutoff into the dimension built before it."""
    dim, staging = _holder_dimension_inputs(spark, source_dir, cutoff)
    merged = scd2_merge(dim, staging, ["customer_id"], HOLDER_TRACKED, _dt.datetime.fromisoformat(cutoff))
    return Lakehouse(spark, target or run_folder(spark, "holder_scd2")).write(merged, "gold", "dim_policyholder")


def policyholder_scd6_merge_job(spark: SparkSession, source_dir: str, cutoff: str = "2025-01-01", target: str | None = None) -> DataFrame:
    """Hybrid merge: names and birth dates overwrite every version, address columns keep history."""
    dim, staging = _holder_dimension_inputs(spark, source_dir, cutoff)
    merged = scd6_merge(
        dim, staging, ["customer_id"], ["name", "date_of_birth"], ["borough", "neighborhood", "zip_code", "address"], _dt.datetime.fromisoformat(cutoff)
    )
    return Lakehouse(spark, target or run_folder(spark, "holder_scd6")).write(merged, "gold", "dim_policyholder")


# ------------------------------------------------------------------ mart jobs


def claims_by_month_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    lake = Lakehouse(spark, target or run_folder(spark, "claims_marts"))
    return lake.write(claims_by_month(silver_claims(claim_changes(spark, source_dir))), "gold", "claims_by_month")


def policy_summary_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    lake = Lakehouse(spark, target or run_folder(spark, "claims_marts"))
    lake.write(policy_summary(silver_policies(policy_changes(spark, source_dir))), "gold", "policy_summary")
    return lake.read("gold", "policy_summary").orderBy(F.col("total_premium").desc_nulls_last())


def customer_risk_profile_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    s = silver_tables(spark, source_dir)
    lake = Lakehouse(spark, target or run_folder(spark, "claims_marts"))
    return lake.write(customer_risk_profile(s["holders"], s["policies"], s["claims"]), "gold", "customer_risk_profile")


def top_claims_with_policy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return top_claims_with_policy(s["claims"], s["policies"])


def claimed_policies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver policies with at least one silver claim."""
    s = silver_tables(spark, source_dir)
    return claimed_policies(s["policies"], s["claims"])


def orphan_claims_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return orphan_claims(s["claims"], s["policies"])


def policy_claim_full_join_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full outer pairing of silver policies and claims."""
    s = silver_tables(spark, source_dir)
    return policy_claim_full_join(s["policies"], s["claims"])


def customer_claim_policy_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    s = silver_tables(spark, source_dir)
    lake = Lakehouse(spark, target or run_folder(spark, "claims_gold"))
    return lake.write(customer_claim_policy(s["claims"], s["policies"], s["holders"]), "gold", "customer_claim_policy")


def policy_lifecycle_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return policy_lifecycle_snapshot(s["policies"], s["claims"])


def monthly_policy_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_policy_snapshot(silver_policies(policy_changes(spark, source_dir)))


def premium_distribution_drift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return premium_distribution_drift(silver_policies(policy_changes(spark, source_dir)))


def masked_policyholders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return masked_policyholders(silver_policyholders(holder_changes(spark, source_dir)))


def confidential_policy_filter_job(spark: SparkSession, source_dir: str, principal: str = "adjuster_b", memberships=(("lead_a", "claims_admin"),)) -> DataFrame:
    """Shown for a caller outside the allowed group; members see every row."""
    return confidential_policy_filter(silver_policies(policy_changes(spark, source_dir)), principal, memberships)


def policyholder_feature_table_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Checked, keyed feature table of policyholder claim behaviour."""
    s = silver_tables(spark, source_dir)
    lake = Lakehouse(spark, target or run_folder(spark, "features"))
    return publish_feature_table(policyholder_features(s["holders"], s["policies"], s["claims"]), lake)


# ------------------------------------------------------------- quality jobs


def claim_expectation_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the claim-number and incident-hour rules over all incoming claim changes."""
    return expectation_report(claim_changes(spark, source_dir), claim_rules())


def policy_blocking_rules() -> dict:
    """Rules every published silver policy must pass."""
    return {
        "valid_policy_no": F.col("policy_no").isNotNull(),
        "positive_sum_insured": F.col("sum_insured") > 0,
    }


def policies_expect_or_fail_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Publish silver policies only when every row passes the blocking rules."""
    lake = Lakehouse(spark, target or run_folder(spark, "policies_checked"))
    policies = lake.write(silver_policies(policy_changes(spark, source_dir)), "staging", "policies")
    checked = expect_or_fail(policies, policy_blocking_rules())
    return lake.write(checked, "silver", "policies")


def null_count_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and NULLs per column of the order-line and policy change tables."""
    parts = [null_counts(read_source(spark, source_dir, t), t) for t in ("retail_order_items", "policy_changes")]
    return reduce(DataFrame.unionByName, parts)


# Country codes the retail customer table may carry.
ACCEPTED_COUNTRY_CODES = ["IN", "US", "GB", "AE", "CA", "AU", "SG"]


def column_test_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declarative not-null, unique and accepted-values tests on retail customers."""
    spec = [("not_null", "customer_id", None), ("unique", "customer_id", None), ("accepted_values", "country_code", ACCEPTED_COUNTRY_CODES)]
    return column_tests(read_source(spark, source_dir, "retail_customers"), spec)


RECONCILED_TABLES = (
    "retail_order_items", "retail_products", "retail_customers", "retail_brands", "retail_categories", "retail_calendar",
    "region_map", "policy_changes", "claim_changes", "policyholder_changes", "telematics_records", "gazetteer",
)


def reconcile_row_counts_job(spark: SparkSession, source_dir: str, expected: dict | None = None) -> DataFrame:
    """Actual counts beside expectations. Without ``expected`` the check is
    demonstrated with each table's own count, except retail_brands at 50."""
    actual = union_row_counts({t: read_source(spark, source_dir, t) for t in RECONCILED_TABLES})
    if expected is None:
        expected = {r["table_name"]: r["actual_rows"] for r in actual.collect()}
        expected["retail_brands"] = 50
    return reconcile_counts(actual, expected)


def load_control(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per change table: its largest ingested_at as the last load time."""
    parts = [
        read_source(spark, source_dir, t).agg(F.max("ingested_at").alias("last_load_timestamp")).select(F.lit(t).alias("table_name"), "last_load_timestamp")
        for t in ("policy_changes", "claim_changes", "policyholder_changes")
    ]
    return reduce(DataFrame.unionByName, parts)


def load_freshness_report_job(spark: SparkSession, source_dir: str, as_of: str = "2026-04-01", max_days: int = 1) -> DataFrame:
    """Change tables not loaded for over a day before ``as_of``, stalest first."""
    return freshness_report(load_control(spark, source_dir), as_of, max_days)


PROFILED_CLAIM_COLUMNS = ["total", "injury", "property", "vehicle", "driver_age"]


def claim_amount_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sample deviation, least and greatest of claim amounts and driver age."""
    return describe_columns(silver_claims(claim_changes(spark, source_dir)), PROFILED_CLAIM_COLUMNS)


def claim_amount_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The claim amount profile plus approximate quartiles."""
    return summarize_columns(silver_claims(claim_changes(spark, source_dir)), PROFILED_CLAIM_COLUMNS)


# ------------------------------------------------------ bronze and batch loads


def claims_bronze(spark: SparkSession, source_dir: str, lake: Lakehouse) -> dict:
    """Land the three sources as bronze tables: policy names lower-cased,
    five claim columns renamed, every row and value kept."""
    return {
        "policy": lake.write(policy_changes(spark, source_dir), "bronze", "policy"),
        "claim": lake.write(claim_changes(spark, source_dir), "bronze", "claim"),
        "customer": lake.write(holder_changes(spark, source_dir), "bronze", "customer"),
    }


def claims_bronze_load_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Land the policy, claim and customer sources as bronze tables; one row per table."""
    lake = Lakehouse(spark, target or run_folder(spark, "claims_bronze"))
    tables = claims_bronze(spark, source_dir, lake)
    rows = [(name, df.count(), sorted(df.columns)) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_names array<string>")


# Keyed incremental loads of the claim sources: (key columns, mark column).
LOAD_SPECS = {
    "policy": (["policy_no"], "pol_issue_date"),
    "claim": (["claim_no"], "claim_date"),
    "customer": (["customer_id"], "ingested_at"),
}


def load_silver(bronze: dict, lake: Lakehouse, control, tables=("policy", "claim", "customer")) -> dict:
    """One incremental load per table; the latest (mark, change_seq) per key wins."""
    from terrace.operators.incremental import incremental_load

    out = {}
    for name in tables:
        keys, mark = LOAD_SPECS[name]
        out[name] = incremental_load(bronze[name], lake, control, name, keys, mark, order=[mark, "change_seq"])
    return out


def read_silver(spark: SparkSession, control, name: str) -> DataFrame:
    from terrace.operators.incremental import read_target

    return read_target(spark, control, name, LOAD_SPECS[name][0])


def claims_incremental_load_job(spark: SparkSession, source_dir: str, cutoff: str = "2024-01-01 00:00:00", target: str | None = None) -> DataFrame:
    """Two runs: the first sees rows ingested up to ``cutoff`` (a full load),
    the second sees every row but loads only those above the first run's
    mark. Returns the silver policy table after the second run."""
    from terrace.operators.incremental import ControlTable

    lake = Lakehouse(spark, target or run_folder(spark, "claims_incremental"))
    control = ControlTable(lake)
    t = F.lit(cutoff).cast("timestamp_ntz")
    sources = {"policy": policy_changes(spark, source_dir), "claim": claim_changes(spark, source_dir)}
    load_silver({k: v.filter(F.col("ingested_at") <= t) for k, v in sources.items()}, lake, control, ("policy", "claim"))
    load_silver(sources, lake, control, ("policy", "claim"))
    return read_silver(spark, control, "policy")


def claims_batch_refresh(spark: SparkSession, source_dir: str, root: str) -> dict:
    """Bronze load, keyed incremental silver loads, then the three marts
    rebuilt in full over the silver tables."""
    from terrace.operators.incremental import ControlTable

    lake = Lakehouse(spark, root)
    bronze = claims_bronze(spark, source_dir, lake)
    control = ControlTable(lake)
    load_silver(bronze, lake, control)
    policies, claims, customers = (read_silver(spark, control, n) for n in ("policy", "claim", "customer"))
    return {
        "claims_by_month": lake.write(claims_by_month(claims), "gold", "claims_by_month"),
        "policy_summary": lake.write(policy_summary(policies), "gold", "policy_summary"),
        "customer_risk_profile": lake.write(customer_risk_profile(customers, policies, claims), "gold", "customer_risk_profile"),
    }


def claims_batch_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return claims_batch_refresh(spark, source_dir, run_folder(spark, "claims_batch"))["claims_by_month"]


def refresh_claims_by_month(mart: DataFrame, silver: DataFrame, delta: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Recompute only the months that ``delta`` touches.

    Touched months are those of the delta's claim dates and of the silver
    rows the delta replaces. Returns (new mart, new silver); untouched
    months' mart rows are carried over unchanged.
    """
    keys = ["claim_no", "policy_no"]
    month = F.date_trunc("month", F.col("claim_date"))
    d = prepare_claims(delta).filter(F.col("claim_no").isNotNull())
    replaced = silver.join(d.select(*keys).distinct(), keys, "left_semi")
    touched = d.select(month.alias("claim_month")).unionByName(replaced.select(month.alias("claim_month"))).distinct()
    new_silver = latest_per_key(silver.unionByName(d), keys, ["claim_date", "change_seq"])
    # One row per touched month: bounded by the calendar span, so broadcast.
    t = touched.withColumn("_t", F.lit(True))
    rows = new_silver.withColumn("claim_month", month)
    in_touched = rows.join(F.broadcast(t), rows["claim_month"].eqNullSafe(t["claim_month"]), "left_semi").drop("claim_month")
    recomputed = claims_by_month(in_touched)
    carried = mart.join(F.broadcast(t), mart["claim_month"].eqNullSafe(t["claim_month"]), "left_anti")
    return carried.unionByName(recomputed), new_silver


def claims_by_month_refresh_job(spark: SparkSession, source_dir: str, cutoff: str = "2024-06-01", target: str | None = None) -> DataFrame:
    """Build the monthly claims mart before a cutoff, then refresh only the months later changes touch."""
    changes = claim_changes(spark, source_dir)
    t = F.lit(cutoff).cast("timestamp_ntz")
    lake = Lakehouse(spark, target or run_folder(spark, "claims_by_month_refresh"))
    silver = lake.write(silver_claims(changes.filter(F.col("ingested_at") < t)), "silver", "claims")
    mart = lake.write(claims_by_month(silver), "gold", "claims_by_month")
    new_mart, new_silver = refresh_claims_by_month(mart, silver, changes.filter(F.col("ingested_at") >= t))
    lake.write(new_silver, "silver", "claims")
    return lake.write(new_mart, "gold", "claims_by_month")


# --------------------------------------------------------------- modelling

FRAUD_NUMERIC = [
    "incident_hour", "number_of_witnesses", "number_of_vehicles_involved", "months_as_customer", "driver_age",
    "total", "injury", "property", "vehicle",
]
FRAUD_CATEGORICAL = ["incident_type", "incident_severity", "collision_type"]


def claim_fraud_forest_search_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Grid search of random forests predicting the investigator's flag;
    the best model, refitted on all rows, is saved beside the results."""
    from terrace.operators.ml import grid_search_forest

    claims = silver_claims(claim_changes(spark, source_dir))
    results, model = grid_search_forest(claims, FRAUD_NUMERIC, FRAUD_CATEGORICAL, "suspicious_activity")
    lake = Lakehouse(spark, target or run_folder(spark, "fraud_model"))
    model.write().save(lake.base("models", "claim_fraud_forest"))
    return lake.write(results, "gold", "claim_fraud_grid")


# --------------------------------------------------------------- monitoring

# Business date of each change table, the date a row describes.
BUSINESS_DATES = {"policy_changes": "POL_ISSUE_DATE", "claim_changes": "claim_date"}


def late_arrival_report(tables: dict, max_days: int = 7) -> DataFrame:
    """Per change table and ingest day: rows landed, rows whose business
    date lies more than ``max_days`` before their ingest time, and the
    largest such lag. One grouped aggregate per table, unioned."""
    parts = []
    for name, (df, date_col) in tables.items():
        lag = F.datediff(F.to_date("ingested_at"), F.col(date_col))
        parts.append(
            df.groupBy(F.to_date("ingested_at").alias("ingest_date"))
            .agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(lag > max_days).alias("n_late"),
                F.max(F.when(lag > max_days, lag)).cast("int").alias("max_lag_days"),
            )
            .select(F.lit(name).alias("table_name"), "ingest_date", "n_rows", "n_late", "max_lag_days")
        )
    return reduce(DataFrame.unionByName, parts)


def late_arrival_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_arrival_report({t: (read_source(spark, source_dir, t), c) for t, c in BUSINESS_DATES.items()})


def policy_renewal_chain(policies: DataFrame) -> DataFrame:
    """Per vehicle, its successive policies by effective date: renewal
    number, the previous policy, and the days between the previous expiry
    and this effective date (negative when they overlap)."""
    from pyspark.sql import Window

    p = policies.filter(F.col("chassis_no").isNotNull() & F.col("pol_eff_date").isNotNull())
    w = Window.partitionBy("chassis_no").orderBy("pol_eff_date", "policy_no")
    return p.select(
        "chassis_no",
        "policy_no",
        "pol_eff_date",
        "pol_expiry_date",
        F.row_number().over(w).cast("int").alias("renewal_no"),
        F.lag("policy_no").over(w).alias("previous_policy_no"),
        F.datediff("pol_eff_date", F.lag("pol_expiry_date").over(w)).cast("int").alias("gap_days"),
    )


def policy_renewal_chain_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return policy_renewal_chain(silver_policies(policy_changes(spark, source_dir)))


def claim_reporting_lag(claims: DataFrame, late_days: int = 30) -> DataFrame:
    """Per claim month and incident severity: claims, and the days from
    incident to claim - mean, least, greatest - with the claims reported
    more than ``late_days`` after the incident."""
    lag = F.datediff("claim_date", "incident_date")
    return claims.groupBy(F.date_trunc("month", "claim_date").alias("claim_month"), "incident_severity").agg(
        F.count(F.lit(1)).alias("n_claims"),
        F.avg(lag).alias("mean_lag_days"),
        F.min(lag).cast("int").alias("min_lag_days"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.count_if(lag > late_days).alias("n_late"),
    )


def claim_reporting_lag_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return claim_reporting_lag(silver_claims(claim_changes(spark, source_dir)))
