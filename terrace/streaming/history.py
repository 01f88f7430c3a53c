"""Type 2 history that a stream of changes keeps up to date."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.streaming.keyed import KeyedTable, batch_ids


class HistoryTable:
    """Per key, its distinct changes so far and the versions they make, in one stored row.

    A change may arrive after later ones of its key. It then splits an interval that is
    already stored, or makes a version equal to the one before it, so a batch makes
    the versions of the keys it touches anew from all their changes, by ``versions_of``,
    and writes only these keys. The history therefore depends neither on arrival order nor
    on where batches are cut, and a replayed batch changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, versions_of: Callable[[DataFrame], DataFrame], buckets: int = 32, compact_every: int = 50):
        self.key, self.versions_of = key, versions_of
        self.table = KeyedTable(spark, path, [key], ["batch_id"], compact_every, buckets)

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Put a batch of changes in place; those without a key are left out."""
        if batch_id in batch_ids(changes.sparkSession, self.table.changes):
            return
        changes = changes.where(F.col(self.key).isNotNull())
        stored = self.table.rows_of(changes)
        if stored is not None:
            changes = stored.select(F.inline("changes")).unionByName(changes)
        changes = changes.distinct()
        gather = lambda df, name: df.groupBy(self.key).agg(F.collect_list(F.struct("*")).alias(name))
        self.table.append(gather(changes, "changes").join(gather(self.versions_of(changes), "versions"), self.key, "left"), batch_id)

    def history(self) -> DataFrame | None:
        """All versions of all keys; None before the first batch."""
        rows = self.table.current()
        return None if rows is None else rows.select(F.inline("versions"))
