"""Exactly-once ingestion of newly arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrace.streaming.keyed import run_available


def ingest_new_files(spark: SparkSession, landing: str, schema, target: str, checkpoint: str, file_format: str = "parquet") -> DataFrame:
    """Ingest every file under ``landing`` not seen before into ``target``.

    A file stream with a declared schema and a checkpoint: each run takes
    the files that arrived since the last one (``availableNow``), appends
    them exactly once through the file sink's log, and stops. Files in
    nested folders are found too.
    """
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").format(file_format).load(landing)
    run_available(stream, checkpoint, sink_path=target)
    return spark.read.parquet(target)
