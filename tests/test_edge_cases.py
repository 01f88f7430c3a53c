"""Cases that once gave wrong rows: each states the rule it guards."""

import datetime as dt

from pyspark.sql import functions as F

from terrace.functions.records import is_json_object
from terrace.functions.text import path_class_label
from terrace.operators.window import global_rank
from terrace.plans import claims_streaming
from terrace.plans.claims import monthly_policy_snapshot


def test_json_must_be_one_whole_object(spark):
    cases = {'{"a": 1}': True, ' {"a": {"b": [1]}} ': True, "{}": True, '{"a": 1} x': False, '{"a": 1}{"b": 2}': False, '{"a":1},{"b":2}': False,
             "{'a': 1}": False, '{"a": NaN}': False, "[1]": False, "null": False, '{"a": 1': False, "": False}
    df = spark.createDataFrame([(k,) for k in cases], "t string").select("t", is_json_object("t").alias("ok"))
    assert {r.t: r.ok for r in df.collect()} == cases


def test_folder_names_the_image_class(spark):
    paths = {"/minor/front-left.png": "minor", "/12-minor (1).png": "minor", "/major/3.png": "major",
             "/training/00/7-Total-Loss (2).png": "total-loss", "/claims/00/claim 0000218_4.jpg": None}
    df = spark.createDataFrame([(p,) for p in paths], "p string").select("p", path_class_label("p").alias("c"))
    assert {r.p: r.c for r in df.collect()} == paths


def test_large_totals_rank_exactly_beside_a_null(spark):
    big = 2**53
    df = spark.createDataFrame([(big,), (big + 1,), (None,), (big + 1,)], "total long")
    got = sorted((r["rank"], r.total) for r in global_rank(df, "total").collect())
    assert got == [(1, big + 1), (1, big + 1), (3, big), (4, None)]


def test_policies_that_expire_before_they_start_are_never_in_force(spark):
    rows = [(dt.date(2024, 1, 1), dt.date(2024, 6, 30), 10.0), (dt.date(2024, 5, 1), dt.date(2024, 2, 1), 99.0)]
    df = spark.createDataFrame(rows, "pol_eff_date date, pol_expiry_date date, premium double")
    assert {(r.policies_in_force, r.premium_in_force) for r in monthly_policy_snapshot(df).collect()} == {(1, 10.0)}


def test_stream_expectations_count_each_row_once(spark, tiny_dir, scratch):
    changes = spark.read.parquet(f"{tiny_dir}/claim_changes.parquet")
    changes.repartition(5).write.parquet(f"{scratch}/landing")
    for _ in range(2):  # the second run finds nothing new
        _, metrics = claims_streaming.stream_keyed_flow(spark, "claims", f"{scratch}/landing", f"{scratch}/out", max_files_per_trigger=2)
        bad = changes.filter(~F.coalesce(F.col("hour").between(0, 23), F.lit(False))).count()
        assert metrics.agg(F.count("*"), F.sum("n_rows"), F.sum("valid_incident_hour")).first() == (3, changes.count(), bad)
