"""Record-stream payloads: decode, dead-letter, contract checks, publishing.

Every function is a stateless DataFrame transform, usable on a streaming or
a batch DataFrame alike.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions import is_json_object, is_utf8, json_fields, pack_struct, parse_timestamp

ENVELOPE_COLUMNS = ["partitionKey", "stream", "shardId", "sequenceNumber", "approximateArrivalTimestamp"]
# Payload keys of a telematics record, in publishing order.
TELEMATICS_FIELDS = ["chassis_no", "latitude", "longitude", "event_timestamp", "speed"]
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def decode_records(records: DataFrame, fields=TELEMATICS_FIELDS) -> DataFrame:
    """Payload fields as text plus the record envelope as ``stream_metadata``.

    All fields are NULL when the payload is not valid UTF-8 or not one JSON
    object; a missing key or JSON null gives NULL for that field.
    """
    text = F.col("data").cast("string")
    parsed = F.when(is_utf8("data") & is_json_object(text), json_fields(text, fields))
    return records.select(
        parsed.alias("_p"), pack_struct({c: F.col(c) for c in ENVELOPE_COLUMNS}).alias("stream_metadata")
    ).select(*[F.col(f"_p.{f}").alias(f) for f in fields], "stream_metadata")


def dead_letters(records: DataFrame) -> DataFrame:
    """Records whose payload is not valid UTF-8 ('invalid_utf8') or, being
    UTF-8, not one JSON object ('invalid_json'). UTF-8 is checked first."""
    reason = F.when(~is_utf8("data"), F.lit("invalid_utf8")).when(~is_json_object(F.col("data").cast("string")), F.lit("invalid_json"))
    return records.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select("data", *ENVELOPE_COLUMNS, "reason")


def coordinate_rule():
    """Latitude in [-90, 90] and longitude in [-180, 180]; NULL fails."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def cleanse_telematics(bronze: DataFrame) -> DataFrame:
    """Typed coordinates, speed and event time (UTC); other columns unchanged."""
    return bronze.select(
        "chassis_no",
        F.col("latitude").try_cast("double").alias("latitude"),
        F.col("longitude").try_cast("double").alias("longitude"),
        parse_timestamp("event_timestamp", (EVENT_TIME_FORMAT,)).alias("event_timestamp"),
        F.col("speed").try_cast("double").alias("speed"),
        "stream_metadata",
    )


def contract_violations(records: DataFrame) -> DataFrame:
    """Check each payload against the telematics record contract.

    Returns (sequenceNumber, shardId, violations, is_valid): violations are
    the failing field names sorted ascending, or just 'payload' when the
    payload is not valid UTF-8 or not a JSON object.
    """
    text = F.col("data").cast("string")
    ok_payload = is_utf8("data") & is_json_object(text)
    f = json_fields(text, TELEMATICS_FIELDS)
    chassis_type = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), "$.chassis_no", "variant"))

    def num(name):
        return f[name].try_cast("double")

    checks = {
        "chassis_no": (chassis_type == "STRING") & (F.length(f["chassis_no"]) > 0),
        "event_timestamp": F.try_to_timestamp(f["event_timestamp"], F.lit(EVENT_TIME_FORMAT)).isNotNull(),
        "latitude": num("latitude").between(-90, 90),
        "longitude": num("longitude").between(-180, 180),
        "speed": num("speed").between(0, sys.float_info.max),  # neither NaN nor infinite
    }
    failed = F.array_compact(F.array(*[F.when(~F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in sorted(checks.items())]))
    violations = F.when(ok_payload, failed).otherwise(F.array(F.lit("payload")))
    return records.select("sequenceNumber", "shardId", violations.alias("violations")).withColumn("is_valid", F.size("violations") == 0)


def publish_records(rows: DataFrame, key: str = "chassis_no", fields=TELEMATICS_FIELDS) -> DataFrame:
    """(key, value) records: value is a JSON object of ``fields`` in order,
    event time as text, numbers as JSON numbers, NULL fields omitted."""
    payload = F.struct(
        *[
            (F.date_format(F.col(c), EVENT_TIME_FORMAT) if c == "event_timestamp" else F.col(c)).alias(c)
            for c in fields
        ]
    )
    return rows.select(F.col(key).alias("key"), F.to_json(payload).alias("value"))
