"""Relational databases over JDBC: partitioned reads, pushed-down deltas,
batched appends and truncate-and-reload.

Values never enter SQL text: filters are DataFrame predicates that Spark's
JDBC source pushes into the database's WHERE clause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None, partition_column: str | None = None, num_partitions: int = 8) -> DataFrame:
    """Full scan of a table; with ``partition_column`` (numeric, date or
    timestamp) the scan is split into ``num_partitions`` parallel range
    queries between the column's bounds, found with one small query."""
    props = dict(properties or {})
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if partition_column is None:
        return reader.load()
    bounds = (
        spark.read.format("jdbc").option("url", url).options(**props)
        .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
        .load().first()
    )
    if bounds["lo"] is None:
        return reader.load()
    return (
        reader.option("partitionColumn", partition_column)
        .option("lowerBound", str(bounds["lo"]))
        .option("upperBound", str(bounds["hi"]))
        .option("numPartitions", num_partitions)
        .load()
    )


def read_jdbc_delta(spark: SparkSession, url: str, table: str, mark_col: str, mark, properties: dict | None = None, **kw) -> DataFrame:
    """Rows strictly above ``mark`` (all rows without one); the predicate is
    evaluated by the database."""
    df = read_jdbc(spark, url, table, properties, **kw)
    if mark is None:
        return df
    return df.filter(F.col(mark_col) > F.lit(mark).cast(df.schema[mark_col].dataType))


def write_jdbc_batches(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 1000) -> int:
    """Append rows in batches of ``batch_size``; empty input writes nothing
    and leaves the table untouched. Returns the number of rows written."""
    n = df.count()
    if n == 0:
        return 0
    df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size).options(**(properties or {})).mode("append").save()
    return n


def reload_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 1000) -> dict:
    """Truncate the table (keeping its definition), load every row, and
    compare the count the database reports with the source count."""
    spark = df.sparkSession
    source_rows = df.count()
    (
        df.write.format("jdbc").option("url", url).option("dbtable", table).option("truncate", "true")
        .option("batchsize", batch_size).options(**(properties or {})).mode("overwrite").save()
    )
    loaded = (
        spark.read.format("jdbc").option("url", url).options(**(properties or {}))
        .option("query", f"SELECT COUNT(*) AS n FROM {table}").load().first()[0]
    )
    return {"table_name": table, "source_rows": source_rows, "loaded_rows": int(loaded), "matches": int(loaded) == source_rows}


def incremental_jdbc_load(spark: SparkSession, url: str, specs, lake, control, properties: dict | None = None, num_partitions: int = 8) -> dict:
    """High-water-mark loads of database tables.

    ``specs`` holds (table, keys, mark column, partition column or None).
    Each table's delta predicate is a DataFrame filter that Spark pushes into
    the database; the delta is landed once and the new mark taken from the
    landed rows. Read errors propagate. Marks are keyed by the full table
    name.
    """
    from terrace.operators.incremental import incremental_load

    results = {}
    for table, keys, mark_col, partition_column in specs:
        source = read_jdbc(spark, url, table, properties, partition_column, num_partitions)
        results[table] = incremental_load(source, lake, control, table, keys, mark_col, order=[mark_col, *keys])
    return results
