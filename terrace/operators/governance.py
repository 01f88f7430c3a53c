"""Governed reads: row filters, governed metrics and audit lookups.

These shape what a caller sees; they are not a security boundary (anyone
who can read the files can bypass them).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DimensionNotAllowed(ValueError):
    """A metric was asked for over a dimension it does not allow."""


def row_filter(df: DataFrame, entitlements: DataFrame, principal: str, column: str, principal_col: str = "principal", value_col: str = "value") -> DataFrame:
    """Rows whose ``column`` equals a value the principal is entitled to.

    A left semi join: repeated entitlements change nothing, NULL values never
    match, and a principal without entitlements sees no rows.
    """
    allowed = entitlements.filter(F.col(principal_col) == F.lit(principal)).select(F.col(value_col).alias("_allowed"))
    return df.join(allowed, df[column] == allowed["_allowed"], "left_semi")


class Metric:
    """A named measure with the dimensions it may be grouped by."""

    def __init__(self, name: str, measure, allowed_dimensions):
        self.name = name
        self.measure = measure
        self.allowed = list(allowed_dimensions)

    def evaluate(self, df: DataFrame, dimensions) -> DataFrame:
        """One row per distinct combination of ``dimensions`` (NULL is a value), then the measure."""
        dims = list(dimensions)
        bad = [d for d in dims if d not in self.allowed]
        if bad:
            raise DimensionNotAllowed(f"{self.name} does not allow {bad}; allowed: {self.allowed}")
        measure: Column = self.measure() if callable(self.measure) else self.measure
        return df.groupBy(*dims).agg(measure.alias(self.name))


def audit_lookup(log: DataFrame, subject: str, subject_col: str = "table_name", time_col: str = "event_time", since=None, until=None) -> DataFrame:
    """Who used ``subject`` and when: its audit rows, newest first.

    Predicates are on bare columns, so they reach the scan of a Parquet log.
    """
    rows = log.filter(F.col(subject_col) == F.lit(subject))
    if since is not None:
        rows = rows.filter(F.col(time_col) >= F.lit(since).cast("timestamp_ntz"))
    if until is not None:
        rows = rows.filter(F.col(time_col) < F.lit(until).cast("timestamp_ntz"))
    return rows.orderBy(F.col(time_col).desc())


def usage_summary(log: DataFrame, subject: str, user_col: str = "user_name", subject_col: str = "table_name", time_col: str = "event_time", action_col: str = "action_name") -> DataFrame:
    """Per user and action on ``subject``: how often, first and last use."""
    return (
        log.filter(F.col(subject_col) == F.lit(subject))
        .groupBy(user_col, action_col)
        .agg(F.count(F.lit(1)).alias("n_events"), F.min(time_col).alias("first_used"), F.max(time_col).alias("last_used"))
    )


def label_image_paths(df: DataFrame, path_col: str = "path") -> DataFrame:
    """Class label and file name of each image path, for image tables."""
    from terrace.functions import path_class_label, path_file_name

    return df.withColumns({"class_label": path_class_label(path_col), "file_name": path_file_name(path_col)})
