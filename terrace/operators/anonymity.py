"""Groups large enough to hide their members, as small as that allows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from terrace.session import ensure_checkpoint_dir


def best_cut(order: np.ndarray, n: np.ndarray, k: int) -> tuple[int, int] | None:
    """(imbalance, last value of the lower part) of the most even cut between values that
    leaves ``k`` members on both sides, or None."""
    below = np.cumsum(np.bincount(order, n)).astype(np.int64)
    values = np.flatnonzero((below >= k) & (below[-1] - below >= k))
    if not len(values):
        return None
    uneven = np.abs(2 * below[values] - below[-1])
    return int(uneven.min()), int(values[uneven.argmin()])


def divide(ranks: list[np.ndarray], n: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """The rows of each final group: cut in two, in the most even way, until no cut is left."""
    todo = [np.arange(len(n))]
    while todo:
        rows = todo.pop()
        cuts = [(*cut, i) for i, rank in enumerate(ranks) if (cut := best_cut(rank[rows], n[rows], k))]
        if cuts:
            _, value, i = min(cuts)
            lower = ranks[i][rows] <= value
            todo += [rows[lower], rows[~lower]]
        else:
            yield rows


def _halve(cells: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Cut each ``part`` once, in the most even way over all columns; uncut ones are ``done``."""
    cuts = None
    for i, column in enumerate(columns):
        values = cells.groupBy("part", F.col(column).alias("value")).agg(F.sum("n").alias("n"))
        by_part = Window.partitionBy("part")
        values = values.withColumns({"below": F.sum("n").over(by_part.orderBy(F.col("value").asc_nulls_first())), "all": F.sum("n").over(by_part)})
        cut = F.struct(F.abs(2 * F.col("below") - F.col("all")).alias("uneven"), F.lit(i).alias("column"), F.struct(F.col("value").cast("string").alias("text")).alias("at"))
        found = values.where((F.col("below") >= k) & (F.col("all") - F.col("below") >= k)).select("part", cut.alias("cut"))
        cuts = found if cuts is None else cuts.unionByName(found)
    marked = cells.join(cuts.groupBy("part").agg(F.min("cut").alias("cut")), "part", "left")
    above = F.lit(False)
    for i, column in enumerate(columns):
        limit = F.col("cut.at.text").cast(cells.schema[column].dataType)
        above = F.when(F.col("cut.column") == i, F.col(column).isNotNull() & F.coalesce(F.col(column) > limit, F.lit(True))).otherwise(above)
    return marked.select(*cells.columns[:-2], (2 * F.col("part") + F.when(above, 1).otherwise(0)).alias("part"), F.col("cut").isNull().alias("done"))


def hiding_groups(people: DataFrame, columns: Sequence[str], k: int, sums: Sequence[str] = (), cells_at_once: int = 50_000) -> DataFrame:
    """Divide ``people`` by ``columns`` into groups of at least ``k`` (Mondrian partitioning).

    One row per group: for each column the least and greatest value among its members
    (``_from``, ``_to``; NULL is below every value), their number ``n`` and the totals of
    ``sums``. No group could be cut further, at a value of one column, with ``k`` members
    on both sides. Fewer than ``k`` people give no row.

    People with equal values count as one cell. Parts of more than ``cells_at_once`` cells
    are cut by Spark, all at the same time; smaller ones are then finished one a task.
    """
    totals = ["n", *sums]
    cells = people.groupBy(*columns).agg(F.count("*").alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in sums))
    cells = cells.withColumns({"part": F.lit(1).cast("long"), "done": F.lit(False)})
    ensure_checkpoint_dir(people.sparkSession)
    while True:
        sizes = cells.where("not done").groupBy("part").count().where(F.col("count") > cells_at_once)
        if sizes.isEmpty():
            break
        large = cells.join(sizes.select("part"), "part", "left_semi").select(*cells.columns)
        small = cells.join(sizes.select("part"), "part", "left_anti").select(*cells.columns)
        # Parts keep their numbers apart: those that are not cut move down a level, too.
        small = small.withColumn("part", F.col("part") * 2)
        cells = _halve(large, columns, k).unionByName(small).checkpoint()

    def finish(part: pd.DataFrame) -> pd.DataFrame:
        ranks, values = zip(*(pd.factorize(part[c].convert_dtypes(), sort=True) for c in columns))  # NULL has rank -1
        out = []
        for rows in divide([rank + 1 for rank in ranks], part["n"].to_numpy(), k):
            row = {}
            for column, rank, value in zip(columns, ranks, values):
                for end, at in (("from", rank[rows].min()), ("to", rank[rows].max())):
                    row[f"{column}_{end}"] = value[at] if at >= 0 else None
            out.append(row | {c: int(part[c].to_numpy()[rows].sum()) for c in totals})
        return pd.DataFrame([row for row in out if row["n"] >= k], columns=[f.name for f in schema]).astype(object)

    ends = [StructField(f"{c}_{end}", people.schema[c].dataType) for c in columns for end in ("from", "to")]
    schema = StructType([*ends, *(StructField(c, LongType()) for c in totals)])
    return cells.groupBy("part").applyInPandas(finish, schema)
