"""Projections, row cleansing, keyed reduction and joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest lookup that the operators here will ship to every task.
BROADCAST_ROW_LIMIT = 100_000
BROADCAST_BYTE_LIMIT = 16 * 1024 * 1024


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name in one projection."""
    return df.toDF(*[c.lower() for c in df.columns])


def rename_columns(df: DataFrame, mapping: dict) -> DataFrame:
    """Rename the columns that exist; absent names are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def cast_columns(df: DataFrame, types: dict) -> DataFrame:
    """Convert types; values that do not convert become NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def drop_null_keys(df: DataFrame, keys) -> DataFrame:
    return df.dropna(subset=list(keys))


def recode_values(col, mapping: dict) -> Column:
    """Exact whole-value recode; other values (and NULL) pass through."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for old, new in mapping.items():
        expr = F.when(c == old, F.lit(new)) if expr is None else expr.when(c == old, F.lit(new))
    return expr.otherwise(c) if expr is not None else c


def _reduce_per_key(df: DataFrame, keys, order, descending: bool, tiebreak: bool) -> DataFrame:
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    cols = order + (rest if tiebreak else []) or keys
    # NULL ordering values sort lowest. With ``tiebreak`` the whole row breaks
    # remaining ties, so the survivor is deterministic; without it, columns
    # the caller never reads are pruned before the shuffle. Filtering on
    # row_number() = 1 lets Spark keep only the best row per key within each
    # partition before shuffling (a partial window group limit), so a hot key
    # is reduced map-side instead of landing whole in one task.
    sort = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in cols]
    w = Window.partitionBy(*keys).orderBy(*sort)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_per_key(df: DataFrame, keys, order, tiebreak: bool = False) -> DataFrame:
    """One row per key: the greatest by ``order``."""
    return _reduce_per_key(df, keys, order, True, tiebreak)


def first_per_key(df: DataFrame, keys, order, tiebreak: bool = False) -> DataFrame:
    """One row per key: the smallest by ``order``."""
    return _reduce_per_key(df, keys, order, False, tiebreak)


def plan_size_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df``'s optimized plan, in bytes.

    Without cost-based statistics the estimate never shrinks through
    filters, aggregates or windows, so for such plans over files it bounds
    the real size from above. No job runs.
    """
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(size if isinstance(size, int) else size.toString())
    except Exception:
        return None


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when its size is bounded: Catalyst's plan-size
    estimate (an upper bound, computed without running anything) is at most
    ``max_bytes``; when no estimate is available, a count of at most
    ``max_rows`` rows. Otherwise the input is returned unhinted and the
    planner, with adaptive execution and runtime sizes, picks a shuffle join.
    """
    size = plan_size_bytes(df)
    if size is not None:
        return F.broadcast(df) if size <= max_bytes else df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup_with_default(df: DataFrame, lookup: DataFrame, keys, defaults: dict, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left lookup on ``keys``; misses (and NULL values) take ``defaults``.

    The lookup is reduced to one row per key first, so the join can never
    multiply rows.
    """
    keys = list(keys)
    one = lookup.dropDuplicates(keys) if set(lookup.columns) - set(keys) else lookup.distinct()
    joined = df.join(bounded_broadcast(one, max_rows), keys, "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})
