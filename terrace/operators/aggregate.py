"""Aggregations: grouped measures, totals, facets, profiles, reshaping."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys, count_name: str = "n_rows") -> DataFrame:
    """Keys seen on more than one row, with how many rows carry each.

    NULL parts group together, as in any GROUP BY.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1)


def collect_by_key(df: DataFrame, key: str, value: str, list_name: str, count_name: str | None = None) -> DataFrame:
    """Values per key as a sorted array, duplicates kept; NULL keys left out.

    The whole list of a key lives in one output row, so a key's list is
    bounded by that key's row count.
    """
    out = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(list_name))
    if count_name:
        out = out.withColumn(count_name, F.size(list_name).cast("int"))
    return out


def grouping_set_totals(df: DataFrame, row: str, col: str, measure, measure_name: str, level_name: str = "grouping_level") -> DataFrame:
    """Cells, both margins and a grand total in one aggregation.

    ``level`` tells the sets apart: 0 cells, 1 the ``row`` margin (``col``
    rolled up), 2 the ``col`` margin, 3 the grand total; a NULL in the data
    stays distinguishable from a margin.
    """
    return df.cube(row, col).agg(measure.alias(measure_name), F.grouping_id().cast("int").alias(level_name)).select(
        row, col, level_name, measure_name
    )


def facet_counts(df: DataFrame, facets: dict) -> DataFrame:
    """Per value of each facet column, the rows passing the other filters.

    ``facets`` maps a column to the predicate of every *other* active filter;
    returns (facet, value, n_rows) with value as text.
    """
    parts = []
    for column, others in facets.items():
        parts.append(
            df.groupBy(F.col(column).alias("_v"))
            .agg(F.count_if(F.coalesce(others, F.lit(False))).alias("n_rows"))
            .select(F.lit(column).alias("facet"), F.col("_v").cast("string").alias("value"), "n_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def pivot_wide(df: DataFrame, keys, pivot_col, values, measure: str, name_fmt: str = "{}", fill=0) -> DataFrame:
    """Sum ``measure`` per key and pivot value, one column per listed value.

    The values are given, so no extra job discovers them; every listed value
    gets its column even when it never occurs. Empty cells become ``fill``.
    """
    pc = F.col(pivot_col) if isinstance(pivot_col, str) else pivot_col
    aggs = [F.sum(F.when(pc == v, F.col(measure))).alias(name_fmt.format(v)) for v in values]
    out = df.groupBy(*keys).agg(*aggs)
    if fill is not None:
        out = out.fillna(fill, subset=[name_fmt.format(v) for v in values])
    return out


def unpivot_long(df: DataFrame, ids, columns: dict, variable: str, value: str) -> DataFrame:
    """Chosen columns back to (variable, value) rows; ``columns`` maps a
    column to its label. NULL values are kept."""
    renamed = df.select(*ids, *[F.col(c).alias(label) for c, label in columns.items()])
    return renamed.unpivot(list(ids), list(columns.values()), variable, value)


def union_row_counts(tables: dict) -> DataFrame:
    """(table_name, actual_rows) for each named DataFrame, as one relation."""
    parts = [t.agg(F.count(F.lit(1)).alias("actual_rows")).select(F.lit(name).alias("table_name"), "actual_rows") for name, t in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def describe_columns(df: DataFrame, cols) -> DataFrame:
    """count, mean, stddev (sample), min, max per column in ONE aggregation,
    returned as rows labelled by statistic with one double column per input."""
    stats = {
        "count": lambda c: F.count(c).cast("double"),
        "mean": lambda c: F.avg(c),
        "stddev": lambda c: F.stddev_samp(c),
        "min": lambda c: F.min(c).cast("double"),
        "max": lambda c: F.max(c).cast("double"),
    }
    return _stat_rows(df, cols, stats)


def summarize_columns(df: DataFrame, cols, quantiles=(0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """``describe_columns`` plus approximate quartiles (rank error 1/accuracy)."""
    stats = {
        "count": lambda c: F.count(c).cast("double"),
        "mean": lambda c: F.avg(c),
        "stddev": lambda c: F.stddev_samp(c),
        "min": lambda c: F.min(c).cast("double"),
    }
    for q in quantiles:
        stats[f"{int(q * 100)}%"] = lambda c, q=q: F.percentile_approx(c, q, accuracy).cast("double")
    stats["max"] = lambda c: F.max(c).cast("double")
    return _stat_rows(df, cols, stats)


def _stat_rows(df: DataFrame, cols, stats: dict) -> DataFrame:
    aggs = [fn(F.col(c)).alias(f"{s}__{c}") for s, fn in stats.items() for c in cols]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(s).alias("summary"), *[F.col(f"`{s}__{c}`").cast("double").alias(c) for c in cols]) for s in stats]
    return one.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def kth_smallest(df: DataFrame, col: str, k: int, num_partitions: int | None = None):
    """The k-th smallest (0-based) non-NULL value of ``col``, found without
    moving the column to one task: values are range-partitioned, partition
    sizes (one number per partition) locate the partition holding rank k, and
    only that partition is ranked."""
    from pyspark.sql import Window

    from terrace.session import ensure_checkpoint_dir

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.select(col).filter(F.col(col).isNotNull())
        .repartitionByRange(n, F.col(col).asc())
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    counts = sorted((r["_part"], r["n"]) for r in ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    seen = 0
    for part, cnt in counts:
        if k < seen + cnt:
            local = k - seen
            w = Window.partitionBy("_part").orderBy(F.col(col).asc())
            row = (
                ordered.filter(F.col("_part") == part)
                .withColumn("_rn", F.row_number().over(w))
                .filter(F.col("_rn") == local + 1)
                .select(col)
                .first()
            )
            return row[0]
        seen += cnt
    return None


def exact_percentile(df: DataFrame, col: str, p: float):
    """Exact percentile with linear interpolation between closest ranks (the
    semantics of SQL ``percentile``/``quantile_cont``), computed distributed."""
    import math

    n = df.filter(F.col(col).isNotNull()).count()
    if n == 0:
        return None
    h = (n - 1) * p
    lo, hi = math.floor(h), math.ceil(h)
    a = kth_smallest(df, col, lo)
    if hi == lo:
        return a
    b = kth_smallest(df, col, hi)
    return a + (h - lo) * (b - a)
