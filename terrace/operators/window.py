"""Window operators: ranks, moving averages, version numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.session import ensure_checkpoint_dir


def moving_average(df: DataFrame, value: str, partition, order, preceding: int = 10, name: str = "moving_avg") -> DataFrame:
    """Mean of ``value`` over the current row and up to ``preceding`` rows
    before it, per partition in ``order``; every row is kept, NULLs ignored."""
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(-preceding, 0)
    return df.withColumn(name, F.avg(value).over(w))


def version_numbers(df: DataFrame, keys, order, version: str = "version", latest: str = "is_latest") -> DataFrame:
    """Number the rows of each key 1, 2, ... in ``order`` and mark the last. Rows that are
    equal in ``order`` are copies, of which one is kept. All of it needs one sort."""
    w = Window.partitionBy(*keys).orderBy(*order)
    numbered = df.withColumn(version, F.dense_rank().over(w).cast("int"))
    once = numbered.withColumn("_before", F.lag(version).over(w)).where(~F.col("_before").eqNullSafe(F.col(version))).drop("_before")
    return once.withColumn(latest, F.lead(version).over(w).isNull())


def rank_small(df: DataFrame, order_col: str, name: str = "rank") -> DataFrame:
    """Rank with gaps, descending, over an input already bounded in size
    (such as a top-k result); runs in one task."""
    return df.withColumn(name, F.rank().over(Window.orderBy(F.col(order_col).desc_nulls_last())).cast("int"))


def global_rank(df: DataFrame, value: str, name: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Rank all rows by ``value`` descending, with gaps (100, 90, 90, 80 rank
    1, 2, 2, 4); NULL values share the rank after all others.

    A plain ``rank().over(Window.orderBy(...))`` moves every row into one
    task. Here rows are range-partitioned by value, so equal values stay together,
    and ranked within their range; the rows in earlier ranges are added.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    desc = F.col(value).desc_nulls_last()
    # The checkpoint fixes which range a row is in.
    ranges = df.repartitionByRange(n, desc).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")  # over one row per range
    offsets = ranges.groupBy("_range").agg(F.count("*").alias("_n")).select("_range", before.alias("_before"))
    local = F.rank().over(Window.partitionBy("_range").orderBy(desc))
    ranked = ranges.withColumn("_local", local).join(F.broadcast(offsets), "_range")
    return ranked.select(*df.columns, (F.col("_local") + F.col("_before")).cast("int").alias(name))


# Windows over one key's rows in time order, for keys that may hold a large share
# of all rows: the rows are cut into hours, and what an hour needs to know of those
# before it comes from one row per key and hour.


def moving_average_ranged(df: DataFrame, value: str, key: str, order, preceding: int = 10, name: str = "moving_avg", block_rows: int = 10_000) -> DataFrame:
    """``moving_average`` that also splits a hot key across tasks.

    ``order`` starts with a timestamp. Each row gets its position among its key's rows;
    blocks of ``block_rows`` positions are then averaged separately, each with a copy
    of the ``preceding`` rows before it. Rows with a NULL key or time should be
    filtered first.
    """
    hour = Window.partitionBy(key, "_hour")
    rows = df.withColumn("_hour", F.date_trunc("hour", order[0])).withColumn("_at", F.row_number().over(hour.orderBy(*order)))
    earlier = F.sum("_n").over(Window.partitionBy(key).orderBy("_hour")) - F.col("_n")
    hours = rows.groupBy(key, "_hour").agg(F.count("*").alias("_n")).select(key, "_hour", earlier.alias("_earlier"))
    block = lambda at: F.floor(at / block_rows)
    placed = rows.join(hours, [key, "_hour"]).withColumn("_at", F.col("_at") + F.col("_earlier"))
    copies = placed.withColumn("_block", F.explode(F.sequence(block(F.col("_at")), block(F.col("_at") + preceding))))
    mean = F.avg(value).over(Window.partitionBy(key, "_block").orderBy("_at").rowsBetween(-preceding, 0))
    return copies.withColumn(name, mean).where(F.col("_block") == block(F.col("_at"))).select(*df.columns, name)


def sessions_ranged(df: DataFrame, key: str, time_col: str, order, gap_seconds: int, name: str = "session_no") -> DataFrame:
    """Number each key's sessions: a row starts a new session when it is the
    key's first row or comes more than ``gap_seconds`` after the previous
    row (in ``time_col`` then ``order``). Session numbers start at 1.
    """
    seconds = F.col(time_col).cast("long")
    hour = Window.partitionBy(key, "_hour").orderBy(time_col, *order)
    rows = df.withColumn("_hour", F.date_trunc("hour", time_col)).withColumn("_starts", F.when(seconds - F.lag(seconds).over(hour) > gap_seconds, 1).otherwise(0))
    rows = rows.withColumn("_starts", F.sum("_starts").over(hour.rowsBetween(Window.unboundedPreceding, 0)))
    hours = rows.groupBy(key, "_hour").agg(F.min(seconds).alias("_first"), F.max(seconds).alias("_last"), F.max("_starts").alias("_n"))
    across = Window.partitionBy(key).orderBy("_hour")
    continued = F.col("_first") - F.lag("_last").over(across) <= gap_seconds
    hours = hours.withColumn("_n", F.col("_n") + F.when(continued, 0).otherwise(1)).withColumn("_new", F.when(continued, 0).otherwise(1))
    earlier = F.sum("_n").over(across) - F.col("_n") + F.col("_new")
    counted = rows.join(hours.select(key, "_hour", earlier.alias("_earlier")), [key, "_hour"])
    return counted.select(*df.columns, (F.col("_starts") + F.col("_earlier")).cast("int").alias(name))
