"""File layouts for large fact tables: partitioned, clustered, hashed, compacted.

Each writer creates a new folder (it never replaces one) and returns a read
of what it wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrace.functions.curves import hilbert_key


def write_partitioned(df: DataFrame, path: str, cols, max_rows: int = 20_000_000) -> DataFrame:
    """One folder per value combination of ``cols`` (NULL gets its own
    folder), so filters on those columns open only matching folders.

    Rows are brought together by those columns before writing, so a task writes
    few folders. Adaptive execution splits a large folder over as many tasks
    as its size asks for, and no file gets more than ``max_rows`` rows.
    """
    writer = df.hint("rebalance", *cols).write.mode("errorifexists").partitionBy(*cols)
    writer.option("maxRecordsPerFile", max_rows).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_clustered(df: DataFrame, path: str, cols, num_files: int | None = None, split_by=()) -> DataFrame:
    """Range-partition by ``cols`` and sort within each file, so each file
    covers a narrow, ordered key range and Parquet min/max statistics let
    readers skip files. Ranges of adjacent files meet only at boundaries.

    ``split_by`` columns extend the range key (not the clustering): a very
    frequent value of ``cols`` is then cut across several files instead of
    landing whole in one task.
    """
    n = num_files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*cols, *split_by]
    df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def range_cells(df: DataFrame, col: str, cells: int) -> Column:
    """A column that numbers ``cells`` ranges of ``col`` with about as many distinct values
    each, NULL in the first. Only the ranges' lower bounds come to the driver."""
    values = df.select(col).where(F.col(col).isNotNull()).distinct().repartitionByRange(cells, col)
    bounds = [r[0] for r in values.groupBy(F.spark_partition_id()).agg(F.min(col)).select(f"min({col})").collect()]
    return sum((F.when(F.col(col) >= F.lit(bound), 1).otherwise(0) for bound in sorted(bounds)[1:]), F.lit(0))


def write_multi_clustered(df: DataFrame, path: str, cols, num_files: int, split_by=(), bits: int = 4) -> DataFrame:
    """Cluster by several columns at once: rows follow a Hilbert curve through the grid of
    their columns' ranges, and each file takes a stretch of it. A file then spans a part of
    every column, so a filter on any one of them skips most files.

    The curve has 2**(bits * columns) places. ``split_by`` columns divide the rows of one
    place, such as those of a very frequent value, over several files.
    """
    key = hilbert_key([range_cells(df, c, 2**bits) for c in cols], bits)
    rows = df.withColumn("_place", key).repartitionByRange(num_files, "_place", *split_by)
    rows.sortWithinPartitions("_place", *cols).drop("_place").write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def file_number() -> Column:
    """The number of the task that wrote the file which holds a row."""
    return F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("int")


def write_hashed(df: DataFrame, path: str, cols, num_files: int) -> DataFrame:
    """One file for each of ``num_files`` hash values of ``cols`` that occurs: every row
    of a key (NULL keys included) in the same file.

    The rows are first stored by hash value below ``path``_parts, in many compressed
    files. The task that must write a very frequent key then reads far less than if its
    rows were shuffled.
    """
    spark, parts = df.sparkSession, f"{path}_parts"
    hashed = df.withColumn("_file", F.pmod(F.hash(*cols), F.lit(num_files)))
    hashed.write.mode("errorifexists").option("compression", "zstd").partitionBy("_file").parquet(parts)
    stored = spark.read.schema(hashed.schema).parquet(parts)
    files = [stored.where(F.col("_file") == i).drop("_file").coalesce(1) for i in range(num_files)]
    reduce(DataFrame.unionAll, files).write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_compacted(df: DataFrame, path: str, max_files: int) -> DataFrame:
    """At most ``max_files`` files, merging partitions without a shuffle. ``df`` should
    read stored files: whatever computes it would run in ``max_files`` tasks, too."""
    df.coalesce(max_files).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


class SchemaChangeRejected(Exception):
    """An incoming batch changes the type of an existing column."""


def evolve_and_append(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union of the existing rows and an incoming batch whose new columns are
    added at the end (NULL on existing rows). A type change on an existing
    column raises ``SchemaChangeRejected`` before anything is written."""
    old = {f.name: f.dataType for f in existing.schema.fields}
    for f in incoming.schema.fields:
        if f.name in old and old[f.name] != f.dataType and not isinstance(f.dataType, T.NullType):
            raise SchemaChangeRejected(f"column {f.name}: {old[f.name].simpleString()} -> {f.dataType.simpleString()}")
    new_cols = [f for f in incoming.schema.fields if f.name not in old]
    left = existing.select(*existing.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in new_cols])
    right = incoming.select(*[F.col(c) if c in incoming.columns else F.lit(None).cast(old[c]).alias(c) for c in existing.columns], *[f.name for f in new_cols])
    return left.unionByName(right)
