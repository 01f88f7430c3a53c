"""Rules, quarantine, contracts and dead letters on made-up rows."""

import json

import pytest
from pyspark.sql import functions as F

from terrace.operators.quality import ExpectationFailed, expect_or_drop, expect_or_fail, quarantine
from terrace.plans import claims as C
from terrace.plans import retail as R
from terrace.streaming.records import contract_violations, dead_letters, decode_records

ENVELOPE = "data binary, partitionKey string, stream string, shardId string, sequenceNumber string, approximateArrivalTimestamp timestamp_ntz"


def _records(spark, payloads):
    import datetime as dt

    rows = [(p, "k", "s", "shard-1", str(i), dt.datetime(2025, 6, 1)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE)


# Made-up telematics payloads: valid, numeric strings, out of range, truncated, not UTF-8, not an object, no keys.
PAYLOADS = [
    json.dumps({"chassis_no": "VX1", "latitude": 52.1, "longitude": 4.3, "event_timestamp": "2025-06-01 01:02:03", "speed": 10}).encode(),
    json.dumps({"chassis_no": "VX2", "latitude": "91", "longitude": "-200", "event_timestamp": "01-06-2025 01:02", "speed": "-1"}).encode(),
    b'{"chassis_no":"VX3","latitude":"52.0"',
    b"\xff\xfe{not utf8}",
    b"[1, 2, 3]",
    json.dumps({"ping": "ok"}).encode(),
    json.dumps({"chassis_no": 123, "latitude": None, "longitude": 4.0, "event_timestamp": "2025-06-01 00:00:00", "speed": 0}).encode(),
]


def test_contract_violations(spark):
    got = [(r.violations, r.is_valid) for r in contract_violations(_records(spark, PAYLOADS)).orderBy(F.col("sequenceNumber").cast("int")).collect()]
    assert got == [
        ([], True),
        (["event_timestamp", "latitude", "longitude", "speed"], False),
        (["payload"], False),
        (["payload"], False),
        (["payload"], False),
        (["chassis_no", "event_timestamp", "latitude", "longitude", "speed"], False),
        (["chassis_no", "latitude"], False),
    ]


def test_dead_letters_and_decode(spark):
    df = _records(spark, PAYLOADS)
    reasons = {r.sequenceNumber: r.reason for r in dead_letters(df).collect()}
    assert reasons == {"2": "invalid_json", "3": "invalid_utf8", "4": "invalid_json"}
    dec = {r.stream_metadata.sequenceNumber: r for r in decode_records(df).collect()}
    assert (dec["0"].chassis_no, dec["0"].latitude, dec["0"].speed) == ("VX1", "52.1", "10")
    assert dec["3"].chassis_no is None and dec["5"].chassis_no is None and dec["6"].latitude is None


def test_payloads_that_are_not_one_object_decode_to_nothing(spark):
    # Made-up payloads: text after the object, two objects, single quotes, and speeds that are no numbers.
    bad = [b'{"chassis_no":"B","speed":3} trailing', b'{"chassis_no":"B"}{"chassis_no":"C"}', b"{'chassis_no':'B'}"]
    df = _records(spark, bad)
    assert dead_letters(df).count() == 3
    assert all(r.chassis_no is None and r.speed is None for r in decode_records(df).collect())
    whole = {"chassis_no": "V", "latitude": 1, "longitude": 1, "event_timestamp": "2025-06-01 00:00:00"}
    odd = _records(spark, [json.dumps(whole | {"speed": speed}).encode() for speed in ("NaN", "Infinity", "1e3")])
    assert [r.violations for r in contract_violations(odd).orderBy("sequenceNumber").collect()] == [["speed"], ["speed"], []]


def test_quarantine_partitions_rows(spark, tiny_dir):
    items = R.silver_order_items(R._read(spark, tiny_dir, "retail_order_items"))
    tagged = quarantine(items, R.order_line_rules())
    good, bad = tagged.filter(~F.col("is_quarantined")).count(), tagged.filter(F.col("is_quarantined")).count()
    assert good + bad == items.count() and bad > 0
    names = set(R.order_line_rules())
    assert all(set(r.failed_rules) <= names for r in tagged.filter(F.col("is_quarantined")).select("failed_rules").collect())


def test_expect_or_fail_and_drop(spark):
    df = spark.createDataFrame([(1,), (None,), (-5,)], "x int")
    with pytest.raises(ExpectationFailed, match="positive"):
        expect_or_fail(df, {"positive": F.col("x") > 0})
    kept, obs = expect_or_drop(df, {"positive": F.col("x") > 0})
    assert kept.count() == 1 and obs.get["n_dropped"] == 2


def test_blocking_rules_fail_odd_policies(spark, odd_dir):
    with pytest.raises(ExpectationFailed):
        C.policies_expect_or_fail_job(spark, odd_dir)


def _contract_in_python(data: bytes):
    import datetime as dt

    try:
        obj = json.loads(data.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return ["payload"]
    if not isinstance(obj, dict):
        return ["payload"]

    def number(v, lo, hi):
        if isinstance(v, bool) or v is None:
            return False
        try:
            x = float(v)
        except (TypeError, ValueError):
            return False
        return lo <= x <= hi

    def stamp(v):
        if not isinstance(v, str):
            return False
        try:
            dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
            return True
        except ValueError:
            return False

    ok = {
        "chassis_no": isinstance(obj.get("chassis_no"), str) and len(obj["chassis_no"]) > 0,
        "latitude": number(obj.get("latitude"), -90, 90),
        "longitude": number(obj.get("longitude"), -180, 180),
        "event_timestamp": stamp(obj.get("event_timestamp")),
        "speed": number(obj.get("speed"), 0, float("inf")),
    }
    return sorted(k for k, v in ok.items() if not v)


def test_contract_check_matches_python_on_landed_records(spark, tiny_dir, odd_dir):
    from terrace.sources.tables import read_source

    for folder in (tiny_dir, odd_dir):
        records = read_source(spark, folder, "telematics_records")
        got = sorted((r.sequenceNumber, tuple(r.violations)) for r in contract_violations(records).collect())
        expected = sorted((r.sequenceNumber, tuple(_contract_in_python(bytes(r.data)))) for r in records.select("sequenceNumber", "data").collect())
        assert got == expected
