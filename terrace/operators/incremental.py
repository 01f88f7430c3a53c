"""High-water-mark incremental loads with a control table.

One load of one table:

1. read the table's last mark and current target from the control table
   (no mark, or a missing target, forces a full load);
2. select the delta - rows strictly above the mark - and land it once;
3. take the batch's row count and new mark from the landed delta (never
   from the live source, which may have moved on);
4. an empty delta changes nothing;
5. append the delta to the target as a batch, one row per key; on reading, a
   key's latest batch counts, and nothing is deleted;
6. append one control row: mark, row count, FULL or INCREMENTAL, load time,
   and the target's folder.

A run that stops after step 5 but before step 6 is repeated from the same mark,
and its rows replace themselves. Only the
mark and the count (scalars) reach the driver.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators.history import filter_since_watermark
from terrace.operators.relational import latest_per_key
from terrace.sources import fs
from terrace.sources.tables import Lakehouse
from terrace.streaming.keyed import KeyedTable, batch_ids

CONTROL_SCHEMA = (
    "table_name string, watermark_column string, watermark_value string, last_updated timestamp_ntz, "
    "row_count bigint, load_type string, target_path string"
)


@dataclass
class LoadResult:
    table_name: str
    load_type: str
    row_count: int
    watermark_value: str | None
    target: DataFrame | None


class ControlTable:
    """Append-only load progress, one row per successful load."""

    def __init__(self, lake: Lakehouse, name: str = "load_control"):
        self.lake = lake
        self.name = name

    def rows(self) -> DataFrame | None:
        return self.lake.read("control", self.name) if self.lake.exists("control", self.name) else None

    def last(self, table_name: str) -> dict | None:
        rows = self.rows()
        if rows is None:
            return None
        r = rows.filter(F.col("table_name") == table_name).orderBy(F.col("last_updated").desc(), F.col("target_path").desc()).first()
        return r.asDict() if r else None

    def record(self, table_name: str, mark_col: str, mark, count: int, load_type: str, target_path: str, when=None) -> None:
        when = when or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        row = [(table_name, mark_col, None if mark is None else str(mark), when, int(count), load_type, target_path)]
        self.lake.append(self.lake.spark.createDataFrame(row, CONTROL_SCHEMA), "control", self.name)

    def current(self) -> DataFrame | None:
        """The latest control row per table."""
        rows = self.rows()
        if rows is None:
            return None
        return latest_per_key(rows, ["table_name"], ["last_updated", "target_path"])


def incremental_load(source: DataFrame, lake: Lakehouse, control: ControlTable, table_name: str, keys, mark_col: str, order=None, layer: str = "silver", lookback: str | None = None) -> LoadResult:
    """Load ``source`` into ``lake``'s ``layer.table_name`` by high-water mark
    and keyed upsert. ``order`` picks the surviving row per key within a load
    (default: the mark column); rows with a NULL key are left out.

    A load writes as many rows as its delta has keys, however large the target is.
    """
    spark, keys = source.sparkSession, list(keys)
    last = control.last(table_name)
    known = last is not None and last["target_path"] and fs.exists(spark, last["target_path"])
    mark = last["watermark_value"] if known else None
    load_type = "INCREMENTAL" if mark is not None else "FULL"
    # A full load starts a new target; readers follow the control table.
    path = last["target_path"] if mark is not None else f"{lake.base(layer, table_name)}/load-{uuid.uuid4().hex[:12]}"
    table = KeyedTable(spark, path, keys, ["batch_id", *(order or [mark_col])])

    # Rows with a NULL key are never loaded, so they take no part in the mark.
    delta = filter_since_watermark(source.dropna(subset=keys), mark_col, mark, lookback)
    landed = lake.write(delta, "staging", f"{table_name}_delta")
    stats = landed.agg(F.count(F.lit(1)).alias("n"), F.max(mark_col).alias("m")).first()
    if stats["n"] == 0:
        return LoadResult(table_name, load_type, 0, mark, table.current(source.schema))
    table.append(landed, max(batch_ids(spark, table.changes), default=-1) + 1)
    new_mark = stats["m"] if stats["m"] is not None else mark
    control.record(table_name, mark_col, new_mark, stats["n"], load_type, path)
    return LoadResult(table_name, load_type, stats["n"], None if new_mark is None else str(new_mark), table.current())


def read_target(spark: SparkSession, control: ControlTable, table_name: str, keys) -> DataFrame | None:
    """The current target of ``table_name`` as the control table records it."""
    last = control.last(table_name)
    return None if last is None else KeyedTable(spark, last["target_path"], keys, ["batch_id"]).current()
