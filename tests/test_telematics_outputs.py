"""Telematics outputs against plain-Python versions and round trips."""

import json
import math

import pandas as pd
from pyspark.sql import functions as F

from terrace.operators.aggregate import summarize_columns
from terrace.plans import claims as C
from terrace.plans import claims_streaming as CS
from terrace.plans import telematics as TM
from terrace.sources.tables import read_source
from tests.test_history import _rows


def test_moving_average_matches_pandas(spark, tiny_dir):
    silver = TM.silver_telematics(read_source(spark, tiny_dir, "telematics_records"))
    got = TM.speed_moving_average(silver).toPandas()
    rows = silver.filter(F.col("chassis_no").isNotNull() & F.col("event_timestamp").isNotNull()).select(
        "chassis_no", "event_timestamp", F.col("stream_metadata.sequenceNumber").alias("sequence_number"), "speed"
    ).toPandas()
    rows = rows.sort_values(["chassis_no", "event_timestamp", "sequence_number"], kind="stable")
    rows["expected"] = rows.groupby("chassis_no")["speed"].transform(lambda s: s.rolling(11, min_periods=1).mean())
    merged = got.sort_values(["chassis_no", "event_timestamp", "sequence_number", "moving_avg_speed"]).reset_index(drop=True)
    expected = rows.sort_values(["chassis_no", "event_timestamp", "sequence_number", "expected"]).reset_index(drop=True)
    assert len(merged) == len(expected)
    for a, b in zip(merged["moving_avg_speed"], expected["expected"]):
        assert (pd.isna(a) and pd.isna(b)) or math.isclose(a, b, rel_tol=1e-9)


def test_publish_round_trip(spark, tiny_dir):
    silver = TM.silver_telematics(read_source(spark, tiny_dir, "telematics_records"))
    records = TM.publish_records(silver).collect()
    fields = silver.select("chassis_no", "latitude", "longitude", F.date_format("event_timestamp", "yyyy-MM-dd HH:mm:ss").alias("t"), "speed").collect()
    decoded = sorted((json.loads(r.value) for r in records), key=repr)
    expected = []
    for f in fields:
        d = {"chassis_no": f.chassis_no, "latitude": f.latitude, "longitude": f.longitude, "event_timestamp": f.t, "speed": f.speed}
        expected.append({k: v for k, v in d.items() if v is not None})
    assert decoded == sorted(expected, key=repr)
    assert all(r.key == json.loads(r.value).get("chassis_no") for r in records)


def test_quartiles_are_within_rank_tolerance(spark, tiny_dir):
    claims = C.silver_claims(C.claim_changes(spark, tiny_dir))
    summary = {r.summary: r for r in summarize_columns(claims, C.PROFILED_CLAIM_COLUMNS).collect()}
    for col in C.PROFILED_CLAIM_COLUMNS:
        values = sorted(v[0] for v in claims.select(col).collect() if v[0] is not None)
        n = len(values)
        for label, p in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
            q = getattr(summary[label], col)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks)


def test_streaming_refresh_equals_batch_enrichment(spark, tiny_dir, scratch):
    streamed = CS.claims_streaming_refresh(spark, tiny_dir, scratch)
    batch = CS.claims_with_telematics_job(spark, tiny_dir)
    assert _rows(streamed) == _rows(batch)
    # Running again from the same checkpoints adds nothing and gives the same table.
    again = CS.claims_streaming_refresh(spark, tiny_dir, scratch)
    assert _rows(again) == _rows(batch)


def test_ranged_windows_split_a_hot_key(spark):
    import datetime as dt

    from pyspark.sql import Window

    from terrace.operators.window import moving_average_ranged, sessions_ranged

    # Made-up readings: one vehicle holds most rows, with gaps and NULL speeds.
    rows = []
    t0 = dt.datetime(2025, 6, 1)
    for i in range(3000):
        step = 3600 if i % 97 == 0 else 60
        t0 = t0 + dt.timedelta(seconds=step)
        rows.append(("HOT", t0, f"{i:08d}", None if i % 13 == 0 else float(i % 50)))
    for v in range(20):
        for i in range(15):
            rows.append((f"V{v:02d}", dt.datetime(2025, 6, 2) + dt.timedelta(minutes=45 * i), f"{i:08d}", float(v + i)))
    df = spark.createDataFrame(rows, "chassis_no string, event_timestamp timestamp, sequence_number string, speed double")
    w = Window.partitionBy("chassis_no").orderBy("event_timestamp", "sequence_number")
    expected_avg = df.withColumn("m", F.avg("speed").over(w.rowsBetween(-10, 0)))
    got_avg = moving_average_ranged(df, "speed", "chassis_no", ["event_timestamp", "sequence_number"], 10, "m", block_rows=100)
    assert _rows(got_avg.select(*expected_avg.columns)) == _rows(expected_avg)
    gap = F.col("event_timestamp").cast("long") - F.lag(F.col("event_timestamp").cast("long")).over(w)
    expected_s = df.withColumn("_n", F.when(gap.isNull() | (gap > 1800), 1).otherwise(0)).withColumn(
        "s", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    ).drop("_n")
    got_s = sessions_ranged(df, "chassis_no", "event_timestamp", ["sequence_number"], 1800, "s")
    assert _rows(got_s) == _rows(expected_s)
    assert not any("Python" in df._jdf.queryExecution().executedPlan().toString() for df in (got_avg, got_s))


def test_publish_stream_equals_batch_publish(spark, tiny_dir, scratch):
    from terrace.sources.tables import source_path

    streamed = TM.publish_stream(spark, source_path(tiny_dir, "telematics_records"), scratch)
    batch = TM.publish_records(TM.silver_telematics(read_source(spark, tiny_dir, "telematics_records")))
    assert _rows(streamed) == _rows(batch)
    again = TM.publish_stream(spark, source_path(tiny_dir, "telematics_records"), scratch)
    assert again.count() == batch.count()
