"""Volume monitoring over daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_counts(df: DataFrame, date_col: str, name: str = "n") -> DataFrame:
    """Rows per day over every day from the first to the last date (missing
    days count 0). The count is a grouped aggregate; the day spine has one
    row per day of the span, so later steps work on a bounded series."""
    counts = df.filter(F.col(date_col).isNotNull()).groupBy(date_col).agg(F.count(F.lit(1)).alias(name))
    bounds = counts.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias(date_col))
    return spine.join(counts, date_col, "left").select(date_col, F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name))


def volume_anomalies(series: DataFrame, date_col: str, value: str, lookback: int = 28, min_history: int = 7, threshold: float = 3.0) -> DataFrame:
    """Trailing mean and population standard deviation over up to
    ``lookback`` preceding days (NULL with fewer than ``min_history``), and
    a flag when the day departs from the mean by more than ``threshold``
    deviations. The input is one row per day, so the single ordered window
    runs over a series bounded by the calendar span, not by the data."""
    w = Window.orderBy(date_col).rowsBetween(-lookback, -1)
    n = F.count(F.col(value)).over(w)
    mean = F.when(n >= min_history, F.avg(F.col(value)).over(w))
    std = F.when(n >= min_history, F.stddev_pop(F.col(value)).over(w))
    out = series.withColumns({"trailing_mean": mean, "trailing_stddev": std})
    flag = F.coalesce(F.abs(F.col(value) - F.col("trailing_mean")) > F.lit(threshold) * F.col("trailing_stddev"), F.lit(False))
    return out.withColumn("is_anomaly", flag)
