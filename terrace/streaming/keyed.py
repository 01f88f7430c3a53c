"""Tables fed by streams: appended batches, and keyed tables on top of them.

Every micro-batch becomes one partition of a Parquet folder, written once under
its batch id. A replay after a failure finds the partition and changes nothing.

A keyed table keeps its change batches and takes the greatest change per key on
reading. That rule is associative, commutative and idempotent, so the result
depends neither on arrival order nor on where batch boundaries fall.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terrace.operators.relational import latest_per_key
from terrace.sources import fs


def append_once(rows: DataFrame, table: str, batch_id: int, by: Sequence[str] = ()) -> None:
    """Append ``rows`` to the Parquet folder ``table`` as partition ``batch_id``.

    A batch that is already there is left as it is. Spark stages a partition and
    moves it into place when the whole write is done, so a partition that exists is
    complete, and a write that stopped halfway can simply be repeated. With ``by``, a
    batch has one partition for each value of these columns, so that readers open only
    those they need; a note written after the last one says that it is complete.
    """
    spark = rows.sparkSession
    done = f"{table}/_batches/{batch_id}" if by else f"{table}/batch_id={batch_id}"
    if not fs.exists(spark, done):
        writer = rows.withColumn("batch_id", F.lit(batch_id)).write.partitionBy("batch_id", *by)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table)
        if by:
            fs.write_text(spark, done, "")


def batch_ids(spark: SparkSession, table: str) -> list[int]:
    """The batches appended to ``table``, in order."""
    names = fs.list_names(spark, table)
    if "_batches" in names:
        return sorted(int(name) for name in fs.list_names(spark, f"{table}/_batches") if name.isdigit())
    return sorted(int(name.split("=")[1]) for name in names if name.startswith("batch_id="))


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All appended rows with their ``batch_id``; an empty table if there are none."""
    if any(name.startswith("batch_id=") for name in fs.list_names(spark, table)):
        return spark.read.parquet(table)
    return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0))


class KeyedTable:
    """Change batches under ``path``, of which the greatest row per key by ``order`` counts.

    ``order`` may name ``batch_id``, the batch a row came with. A batch writes its
    own rows only; ``current`` reduces them on reading. After every ``compact_every``
    batches the result is stored, and later reads start from it. ``buckets`` divides
    the table by a hash of the first key column, and ``rows_of`` then opens
    only the buckets that it needs.
    """

    def __init__(self, spark: SparkSession, path: str, keys, order, compact_every: int = 50, buckets: int | None = None):
        self.spark, self.path, self.keys, self.order = spark, path.rstrip("/"), list(keys), list(order)
        self.changes, self.compacted = f"{self.path}/changes", f"{self.path}/compacted"
        self.compact_every, self.buckets, self.by = compact_every, buckets, ["bucket"] if buckets else []

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch, reduced to one row per key. A batch id seen before changes nothing."""
        order = [c for c in self.order if c != "batch_id"]
        self._write(latest_per_key(rows, self.keys, order), self.changes, batch_id)
        # A run that stopped before or during this finds the same batches and does it again.
        stored = batch_ids(self.spark, self.compacted)
        if sum(batch > (stored[-1] if stored else -1) for batch in batch_ids(self.spark, self.changes)) >= self.compact_every:
            self.compact()

    def _write(self, rows: DataFrame, table: str, batch_id: int) -> None:
        if self.buckets:
            rows = rows.withColumn("bucket", self.bucket()).repartition("bucket")
        append_once(rows, table, batch_id, self.by)

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(self.buckets)).cast("int")

    def current(self, schema: StructType | None = None, where: Column | None = None) -> DataFrame | None:
        """One row per key. Without any row so far: an empty table of ``schema``, or None."""
        if not any(name.startswith("batch_id=") for name in fs.list_names(self.spark, self.changes)):
            return self.spark.createDataFrame([], schema) if schema else None
        rows, done = self.spark.read.parquet(self.changes), batch_ids(self.spark, self.compacted)
        if done:
            stored = self.spark.read.parquet(self.compacted).where(F.col("batch_id") == done[-1])
            rows = rows.where(F.col("batch_id") > done[-1]).unionByName(stored)
        if where is not None:
            rows = rows.where(where)
        return latest_per_key(rows, self.keys, self.order).drop("batch_id", *self.by)

    def rows_of(self, wanted: DataFrame) -> DataFrame | None:
        """The current rows whose first key column occurs in ``wanted``."""
        key = self.keys[0]
        wanted = wanted.select(key).distinct()
        buckets = [row[0] for row in wanted.select(self.bucket()).distinct().collect()] if self.buckets else None
        rows = self.current(where=F.col("bucket").isin(buckets) if self.buckets else None)
        return None if rows is None else rows.join(wanted, key, "left_semi")

    def compact(self) -> None:
        """Store the current rows; batches up to now are not read again. Run it while
        no batch is being appended."""
        batches = batch_ids(self.spark, self.changes)
        if batches:
            self._write(self.current(), self.compacted, batches[-1])


def batch_handler(append: Callable[[DataFrame, int], None], counts: str | None = None, measures: Sequence[Column] = ()):
    """A ``foreachBatch`` function that hands each micro-batch to ``append``.

    ``measures`` are aggregates taken once per batch and appended to the folder
    ``counts`` under its id, so neither a restart nor a replay counts a row twice.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if measures:
            append_once(batch.agg(*measures), counts, batch_id)
        append(batch, batch_id)

    return handle


def start_available(stream: DataFrame, checkpoint: str, handler=None, sink_path: str | None = None, query_name: str | None = None, output_mode: str = "append"):
    """Start a stream over everything available now; it stops by itself.

    Either ``handler`` (a foreachBatch function) or ``sink_path`` (a Parquet
    file sink, exactly-once through its own log) receives the rows. Several
    started streams run side by side; ``finish`` waits for them.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    if handler is not None:
        return writer.foreachBatch(handler).outputMode(output_mode).start()
    return writer.format("parquet").option("path", sink_path).outputMode("append").start()


def finish(*queries):
    """Wait for started streams; raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception():
            raise q.exception()
    return queries


def run_available(stream: DataFrame, checkpoint: str, handler=None, sink_path: str | None = None, query_name: str | None = None, output_mode: str = "append"):
    """Run one stream over everything available now and wait for it.
    Returns the finished query."""
    return finish(start_available(stream, checkpoint, handler, sink_path, query_name, output_mode))[0]


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream, from the earliest file.

    ``path`` may also name a single file: its folder is streamed with a
    filter on the file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def deduplicate_stream(df: DataFrame, key_cols, watermark_col: str | None = None, bound: str | None = None) -> DataFrame:
    """Drop repeated rows of a stream. With a watermark the state is bounded:
    keys older than the watermark are forgotten."""
    if watermark_col and bound:
        return df.withWatermark(watermark_col, bound).dropDuplicatesWithinWatermark(list(key_cols))
    return df.dropDuplicates(list(key_cols))
