"""Small jobs around the data platform: audit log, image listing, film catalogue.

Functions ending in ``_job`` take ``(spark, source_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.functions import format_thousands
from terrace.operators.governance import audit_lookup, label_image_paths
from terrace.operators.relational import latest_per_key
from terrace.sources.tables import read_source


def audit_lookup_job(spark: SparkSession, source_dir: str, subject: str = "finance.sales") -> DataFrame:
    """Who used a table or metric, and when, newest first.

    Names are compared whole and in any case. An event delivered twice counts once.
    """
    log = read_source(spark, source_dir, "platform_audit_log").withColumn("subject", F.lower(F.coalesce("table_name", "metric_name")))
    events = log.select("event_id", F.lower("user_name").alias("user_name"), F.upper("action_name").alias("action_name"), "subject", "event_time")
    return audit_lookup(events, subject.lower(), "subject").distinct().orderBy(F.desc("event_time"), "event_id")


def image_path_labels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class label and file name of each accident image, as last modified.

    Images of claims have no label yet; theirs is NULL.
    """
    images = latest_per_key(read_source(spark, source_dir, "accident_images"), ["path"], ["modification_time", "length"])
    return label_image_paths(images, "path")


def top_profit(films: DataFrame, min_year: int, min_revenue: int, k: int) -> DataFrame:
    """The ``k`` most profitable films released after ``min_year`` with over ``min_revenue``
    in revenue, ties included. Money stored as 0 was not reported, so no profit is known."""
    profit = F.col("revenue") - F.col("budget")
    known = films.where((F.year("release_date") > min_year) & (F.col("revenue") > min_revenue) & (F.col("budget") > 0))
    # Spark keeps the best k of each partition before the one task that ranks them.
    ranked = known.withColumn("profit", profit).withColumn("rank", F.rank().over(Window.orderBy(F.desc("profit")))).where(F.col("rank") <= k)
    money = [format_thousands(c).alias(c) for c in ("revenue", "budget", "profit")]
    return ranked.select("rank", "id", "title", F.year("release_date").alias("year"), *money).orderBy("rank", "id")


def top_profit_job(spark: SparkSession, source_dir: str, min_year: int = 2000, min_revenue: int = 1_000_000, k: int = 20) -> DataFrame:
    """The most profitable films after year and revenue thresholds, money with thousands separators."""
    return top_profit(read_source(spark, source_dir, "movies"), min_year, min_revenue, k)
