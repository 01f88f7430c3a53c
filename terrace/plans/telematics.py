"""Vehicle telematics: record stream to bronze, silver and gold tables.

``telematics_records`` holds the records as a record stream delivers them:
a binary JSON payload plus the envelope (partition key, stream, shard,
sequence number, arrival time). The streaming jobs read it with Structured
Streaming from the earliest record, write exactly-once Parquet sinks with
checkpoints, and can stop and restart anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators.fuzzy import closest
from terrace.operators.quality import expect_or_drop, expectation_measures
from terrace.operators.relational import bounded_broadcast
from terrace.operators.spatial import hex_cell_counts
from terrace.session import run_folder
from terrace.sources.tables import Lakehouse, read_source, source_path
from terrace.streaming.keyed import KeyedTable, append_once, batch_handler, file_stream, finish, run_available, start_available
from terrace.streaming.records import (
    cleanse_telematics,
    contract_violations,
    coordinate_rule,
    dead_letters,
    decode_records,
    publish_records,
)


def telematics_rules() -> dict:
    return {"valid_coordinates": coordinate_rule()}


# ------------------------------------------------------------------- streams


def start_bronze(spark: SparkSession, records_path: str, root: str) -> tuple:
    """Start the bronze decode and dead-letter streams side by side.

    Two queries over the same source, each with its own checkpoint and
    exactly-once file sink, so dead letters never enter bronze's lineage.
    """
    schema = spark.read.parquet(records_path).schema
    bronze = start_available(decode_records(file_stream(spark, records_path, schema)), f"{root}/_checkpoints/bronze", sink_path=f"{root}/bronze/telematics")
    letters = start_available(
        dead_letters(file_stream(spark, records_path, schema)), f"{root}/_checkpoints/dead_letters", sink_path=f"{root}/quarantine/telematics_dead_letters"
    )
    return bronze, letters


def stream_bronze(spark: SparkSession, records_path: str, root: str) -> dict:
    """Decode the record stream into bronze and set dead letters aside."""
    finish(*start_bronze(spark, records_path, root))
    return {
        "bronze": spark.read.parquet(f"{root}/bronze/telematics"),
        "dead_letters": spark.read.parquet(f"{root}/quarantine/telematics_dead_letters"),
    }


def stream_silver(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Cleanse bronze as a stream; returns silver and, per micro-batch, the rows and
    the violations of valid_coordinates."""
    bronze, silver, counts = (f"{root}/{name}" for name in ("bronze/telematics", "silver/telematics", "quality/telematics"))
    rows = cleanse_telematics(file_stream(spark, bronze, spark.read.parquet(bronze).schema))
    handler = batch_handler(lambda batch, batch_id: append_once(batch, silver, batch_id), counts, expectation_measures(telematics_rules()))
    run_available(rows, f"{root}/_checkpoints/silver", handler=handler)
    return spark.read.schema(rows.schema).parquet(silver).drop("batch_id"), spark.read.parquet(counts)


def telematics_bronze_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode the telematics record stream into bronze rows."""
    root = run_folder(spark, "telematics")
    return stream_bronze(spark, source_path(source_dir, "telematics_records"), root)["bronze"]


def telematics_dead_letters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Telematics records whose payload is not valid UTF-8 or not a JSON object."""
    root = run_folder(spark, "telematics")
    return stream_bronze(spark, source_path(source_dir, "telematics_records"), root)["dead_letters"]


def silver_telematics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = run_folder(spark, "telematics")
    stream_bronze(spark, source_path(source_dir, "telematics_records"), root)
    return stream_silver(spark, root)[0]


# --------------------------------------------------------------------- batch


def silver_telematics(records: DataFrame) -> DataFrame:
    """The silver rows as one batch transform (equal to the streaming result)."""
    return cleanse_telematics(decode_records(records))


def _silver(spark, source_dir) -> DataFrame:
    return silver_telematics(read_source(spark, source_dir, "telematics_records"))


def telematics_summary(silver: DataFrame) -> DataFrame:
    """Mean speed, latitude and longitude per chassis (NULL is a group)."""
    return silver.groupBy("chassis_no").agg(
        F.avg("speed").alias("telematics_speed"), F.avg("latitude").alias("telematics_latitude"), F.avg("longitude").alias("telematics_longitude")
    )


def telematics_summary_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    lake = Lakehouse(spark, target or run_folder(spark, "telematics_gold"))
    return lake.write(telematics_summary(_silver(spark, source_dir)), "gold", "telematics_summary")


def speed_moving_average(silver: DataFrame, preceding: int = 10) -> DataFrame:
    """Per vehicle, mean speed over the current and ``preceding`` earlier
    readings (by event time, then sequence number); every reading kept.

    A vehicle that sends a large share of all readings is split across
    tasks, each with a copy of the few readings just before its first one.
    """
    from terrace.operators.window import moving_average_ranged

    rows = silver.filter(F.col("chassis_no").isNotNull() & F.col("event_timestamp").isNotNull()).select(
        "chassis_no", "event_timestamp", F.col("stream_metadata.sequenceNumber").alias("sequence_number"), "speed"
    )
    return moving_average_ranged(rows, "speed", "chassis_no", ["event_timestamp", "sequence_number"], preceding, "moving_avg_speed")


def telematics_speed_moving_average_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vehicle, the moving average speed over the current and ten previous readings."""
    return speed_moving_average(_silver(spark, source_dir))


def telematics_expect_or_drop_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Valid-coordinate rows only; the dropped count is recorded beside the table."""
    lake = Lakehouse(spark, target or run_folder(spark, "telematics_checked"))
    kept, obs = expect_or_drop(_silver(spark, source_dir), telematics_rules(), "telematics_expect_or_drop")
    out = lake.write(kept, "silver", "telematics_valid")
    dropped = obs.get.get("n_dropped", 0)
    lake.write(spark.createDataFrame([("valid_coordinates", int(dropped))], "rule string, n_dropped bigint"), "quality", "dropped")
    return out


def telematics_contract_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each telematics payload checked against its record contract."""
    return contract_violations(read_source(spark, source_dir, "telematics_records"))


def telematics_publish_job(spark: SparkSession, source_dir: str, num_partitions: int | None = None, target: str | None = None) -> DataFrame:
    """Keyed JSON records, written so each key's records share one partition."""
    records = publish_records(_silver(spark, source_dir))
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    lake = Lakehouse(spark, target or run_folder(spark, "telematics_publish"))
    return lake.write(records.repartition(n, "key"), "out", "telematics_records")


# Hexagon edge length (metres) of the telematics density grid, about that of
# resolution-8 cells in common hexagonal grid systems.
HEX_EDGE_METRES = 461.0


def telematics_hex_cells_job(spark: SparkSession, source_dir: str, edge_metres: float = HEX_EDGE_METRES) -> DataFrame:
    """Telematics points per hexagonal cell of about 461 m edge."""
    silver = _silver(spark, source_dir)
    return hex_cell_counts(silver, "longitude", "latitude", edge_metres)


# ------------------------------------------------------------- geocoding


def geocode(df: DataFrame, gazetteer: DataFrame, address: str = "address", name: str = "lat_long") -> DataFrame:
    """Attach (latitude, longitude) of the gazetteer entry whose address
    equals ``address`` exactly; both fields NULL when there is none.

    The gazetteer is a reference list; it is broadcast only after its size is
    checked, otherwise the lookup is a shuffle join.
    """
    g = gazetteer.select(F.col("address").alias("_g_address"), "latitude", "longitude").dropDuplicates(["_g_address"])
    j = df.join(bounded_broadcast(g), df[address] == F.col("_g_address"), "left")
    return j.withColumn(name, F.struct(F.col("latitude").alias("latitude"), F.col("longitude").alias("longitude"))).drop(
        "_g_address", "latitude", "longitude"
    )


def geocode_policyholders(holders: DataFrame, gazetteer: DataFrame) -> DataFrame:
    return geocode(holders.select("customer_id", "address"), gazetteer)


def geocode_misspelt(holders: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Coordinates for addresses as people write them, with up to two spelling errors:
    the address found, its number of edits and its ``lat_long``, NULL without a match."""
    found = closest(holders, "address", gazetteer, "address")
    place = F.struct(F.col("match.latitude").alias("latitude"), F.col("match.longitude").alias("longitude"))
    return holders.select("customer_id", "address").join(found, "address", "left").select(
        "customer_id", "address", F.col("match.address").alias("matched_address"), "n_edits", place.alias("lat_long")
    )


def claims_with_telematics(claim_policy: DataFrame, summary: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Claims with a known borough, geocoded, joined to their vehicle's telematics summary."""
    known = claim_policy.filter(F.col("borough").isNotNull())
    located = geocode(known, gazetteer)
    return located.join(summary.filter(F.col("chassis_no").isNotNull()), "chassis_no", "inner").select(
        *claim_policy.columns, "lat_long", "telematics_speed", "telematics_latitude", "telematics_longitude"
    )


def geocode_with(df: DataFrame, geocoder_factory, address: str = "address", name: str = "lat_long") -> DataFrame:
    """Geocode through a caller-supplied service instead of a gazetteer:
    each distinct address is looked up once, in Arrow batches, with one
    client per task."""
    from pyspark.sql import types as T

    from terrace.operators.enrich import enrich_distinct

    schema = T.StructType([T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())])
    return enrich_distinct(df, address, geocoder_factory, schema, name)


def trip_sessions(silver: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per vehicle, readings split into trips wherever consecutive readings
    are more than ``gap_minutes`` apart: trip number, start, end, readings,
    mean and maximum speed.

    Trip numbers come from ``sessions_ranged``, which spreads a vehicle
    with a large share of all readings over several tasks; the per-trip
    figures are then a grouped aggregate with map-side partial aggregation.
    """
    from terrace.operators.window import sessions_ranged

    rows = silver.filter(F.col("chassis_no").isNotNull() & F.col("event_timestamp").isNotNull()).select(
        "chassis_no", "event_timestamp", F.col("stream_metadata.sequenceNumber").alias("sequence_number"), "speed"
    )
    trips = sessions_ranged(rows, "chassis_no", "event_timestamp", ["sequence_number"], gap_minutes * 60, "trip_no")
    return trips.groupBy("chassis_no", "trip_no").agg(
        F.min("event_timestamp").alias("trip_start"),
        F.max("event_timestamp").alias("trip_end"),
        F.count(F.lit(1)).alias("n_readings"),
        F.avg("speed").alias("mean_speed"),
        F.max("speed").alias("max_speed"),
    )


def telematics_trip_sessions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vehicle, trips split at gaps of over 30 minutes, with their figures."""
    return trip_sessions(_silver(spark, source_dir))


def publish_stream(spark: SparkSession, records_path: str, root: str) -> DataFrame:
    """Publish cleansed telematics as keyed JSON records from the record
    stream itself: decode, cleanse and encode per micro-batch into an
    exactly-once sink with a checkpoint, so a restart neither loses nor
    repeats a record."""
    schema = spark.read.parquet(records_path).schema
    records = publish_records(cleanse_telematics(decode_records(file_stream(spark, records_path, schema))))
    run_available(records, f"{root}/_checkpoints/publish", sink_path=f"{root}/out/telematics_records")
    return spark.read.parquet(f"{root}/out/telematics_records")


# ------------------------------------------------------------- fleet monitor

MONITOR_SECONDS = 15 * 60


def fleet_windows(readings: DataFrame) -> DataFrame:
    """Vehicles, readings and speeds per ``window_start``; a sequence number counts once."""
    return readings.dropDuplicates(["sequence_number"]).groupBy("window_start").agg(
        F.count_distinct("chassis_no").alias("n_vehicles"), F.count("*").alias("n_readings"), F.avg("speed").alias("mean_speed"), F.max("speed").alias("max_speed")
    )


def stream_fleet_monitor(spark: SparkSession, records_path: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the fleet monitor from the record stream, however late records come.

    Each micro-batch appends its readings by day and then renews only the quarters of an
    hour they fall in, reading back only the days of these. Both steps happen once per
    batch id, so a restart neither loses nor repeats a record.
    """
    readings, monitor = f"{root}/silver/fleet_readings", KeyedTable(spark, f"{root}/gold/fleet_monitor", ["window_start"], ["batch_id"])
    start = F.timestamp_seconds(F.floor(F.unix_timestamp("event_timestamp") / MONITOR_SECONDS) * MONITOR_SECONDS)
    records = file_stream(spark, records_path, spark.read.parquet(records_path).schema, max_files_per_trigger)
    rows = cleanse_telematics(decode_records(records)).where("event_timestamp is not null").select(
        start.alias("window_start"), "chassis_no", "speed", F.col("stream_metadata.sequenceNumber").alias("sequence_number")
    )

    def renew(batch: DataFrame, batch_id: int) -> None:
        append_once(batch.withColumn("day", F.to_date("window_start")), readings, batch_id, by=["day"])
        touched = batch.select("window_start").distinct()
        days = [row.day for row in touched.select(F.to_date("window_start").alias("day")).distinct().collect()]
        if days:
            stored = spark.read.parquet(readings).where(F.col("day").isin(days))
            monitor.append(fleet_windows(stored.join(touched, "window_start", "left_semi")), batch_id)

    run_available(rows, f"{root}/_checkpoints/fleet_monitor", handler=renew)
    return monitor.current(fleet_windows(spark.createDataFrame([], rows.schema)).schema)


def telematics_fleet_monitor_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Vehicles, readings and speeds per quarter of an hour, from the record stream."""
    return stream_fleet_monitor(spark, source_path(source_dir, "telematics_records"), target or run_folder(spark, "fleet_monitor"))
