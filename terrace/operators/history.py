"""Incremental loads, change data capture and slowly changing dimensions.

Without a table format every mutation is a DataFrame -> DataFrame transform:
the new state is computed from the old state and the changes, then written
to a new location. All operators here are keyed shuffles (joins, grouped
reductions, windows per key); nothing reaches the driver but scalars such as
a high-water mark.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.operators.relational import first_per_key, latest_per_key


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_delete(op_col="change_op") -> Column:
    """A DELETE change, case-insensitive."""
    return F.upper(F.trim(_c(op_col))) == "DELETE"


def null_safe_equal(cols, left: str = "l", right: str = "r") -> Column:
    """All columns equal, NULL equal only to NULL."""
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols], F.lit(True))


# ----------------------------------------------------------- high-water marks


def filter_since_watermark(df: DataFrame, col: str, mark, lookback=None) -> DataFrame:
    """Rows strictly above the mark; all rows when there is no mark.

    ``lookback`` (a SQL interval string such as '2 days') widens the window to
    pick up back-dated rows; the keyed upsert makes the overlap harmless.
    """
    if mark is None:
        return df
    bound = F.lit(mark).cast(df.schema[col].dataType)
    if lookback:
        bound = bound - F.expr(f"INTERVAL {lookback}")
        return df.filter(F.col(col) >= bound)
    return df.filter(F.col(col) > bound)


def upsert(target: DataFrame | None, source: DataFrame, keys, order=None) -> DataFrame:
    """Type 1 merge: source rows replace matching target rows, new keys are
    inserted, nothing is deleted. The source is first reduced to one row per
    key by ``order`` (greatest wins); NULL keys are left out."""
    keys = list(keys)
    src = source.dropna(subset=keys)
    if order:
        src = latest_per_key(src, keys, order)
    if target is None:
        return src
    kept = target.join(src.select(*keys), keys, "left_anti")
    return kept.unionByName(src.select(*target.columns) if set(target.columns) <= set(src.columns) else src, allowMissingColumns=True)


def upsert_columns(target: DataFrame, source: DataFrame, keys, update_cols) -> DataFrame:
    """Matched rows take only ``update_cols`` from the source; unmatched
    source rows are inserted whole; other target rows stay; nothing is deleted."""
    keys = list(keys)
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    joined = t.join(s, keys, "full_outer")
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in update_cols:
            cols.append(F.when(F.col("s._in_s"), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.when(F.col("t._in_t"), F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    return joined.select(*cols)


def update_where(df: DataFrame, condition: Column, assignments: dict) -> DataFrame:
    """Set columns on rows where ``condition`` is true; false or NULL keeps them."""
    cond = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in assignments.items()})


# ------------------------------------------------------------------------ CDC


def apply_changes_scd1(changes: DataFrame, keys, sequence_by) -> DataFrame:
    """Latest change per key by sequence, whatever the arrival order; change
    operations are not interpreted (a delete row is a change like any other)."""
    return latest_per_key(changes.dropna(subset=list(keys)), keys, sequence_by)


def current_with_deletes(changes: DataFrame, keys, sequence_by, op_col: str = "change_op") -> DataFrame:
    """Type 1 state honouring deletes: the latest change per key decides; a
    latest DELETE hides the key. The delete row stays in the reduced state
    (a tombstone) until the final filter, so an older update arriving later
    never revives the key."""
    latest = apply_changes_scd1(changes, keys, sequence_by)
    return latest.filter(~is_delete(op_col))


def snapshot_as_of(changes: DataFrame, keys, sequence_by, version_col: str, version, op_col: str = "change_op") -> DataFrame:
    """The keyed table as it stood at ``version``: only changes up to it count."""
    return current_with_deletes(changes.filter(F.col(version_col) <= F.lit(version)), keys, sequence_by, op_col)


def change_feed(before: DataFrame, after: DataFrame, keys, compare_cols, carry_cols) -> DataFrame:
    """Inserts, updates and deletes between two states of a keyed table.

    Rows whose ``compare_cols`` are equal (NULL-safe) do not appear.
    ``carry_cols`` are returned as ``<col>_before`` and ``<col>_after``.
    """
    keys = list(keys)
    b = before.withColumn("_b", F.lit(True)).alias("b")
    a = after.withColumn("_a", F.lit(True)).alias("a")
    j = b.join(a, keys, "full_outer")
    same = reduce(lambda x, y: x & y, [F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")) for c in compare_cols])
    change_type = (
        F.when(F.col("b._b").isNull(), F.lit("insert"))
        .when(F.col("a._a").isNull(), F.lit("delete"))
        .when(~same, F.lit("update"))
    )
    out = j.withColumn("change_type", change_type).filter(F.col("change_type").isNotNull())
    carried = []
    for c in carry_cols:
        carried += [F.col(f"b.{c}").alias(f"{c}_before"), F.col(f"a.{c}").alias(f"{c}_after")]
    return out.select(*keys, "change_type", *carried)


def scd2_history(changes: DataFrame, keys, order, business_cols, valid_col: str, op_col: str = "change_op") -> DataFrame:
    """Full type 2 history from a change log.

    Per key, in ``order``: deletes create no version but close the open one;
    a change equal (NULL-safe) to the latest version with no delete between
    is dropped; every other change opens a version. ``valid_to`` is the next
    version's (or delete's) ``valid_col``; intervals are half-open.
    The work is windows partitioned by key, so one key's changes stay
    together and different keys spread across tasks.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    packed = F.struct(*[F.col(c) for c in business_cols])
    prev_packed = F.lag(packed).over(w)
    dele = F.coalesce(is_delete(op_col), F.lit(False))
    prev_delete = F.lag(dele).over(w)
    # A non-delete change opens a version unless the previous change was a
    # non-delete with equal business columns (then it repeats that version).
    opens = (~dele) & (prev_packed.isNull() | F.coalesce(prev_delete, F.lit(False)) | ~packed.eqNullSafe(prev_packed))
    marked = changes.withColumn("_opens", opens).withColumn("_delete", dele)
    boundaries = marked.filter(F.col("_opens") | F.col("_delete"))
    w2 = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    with_next = boundaries.withColumn("_next_valid", F.lead(valid_col).over(w2)).withColumn("_next_exists", F.lead(F.lit(True)).over(w2))
    versions = with_next.filter(F.col("_opens"))
    wv = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return versions.select(
        *keys,
        *[c for c in business_cols if c not in keys],
        F.row_number().over(wv).cast("int").alias("version"),
        F.col(valid_col).alias("valid_from"),
        F.col("_next_valid").alias("valid_to"),
        F.col("_next_exists").isNull().alias("is_current"),
    )


def scd2_merge(dim: DataFrame, staging: DataFrame, keys, tracked, as_of, valid_from="valid_from", valid_to="valid_to", current="is_current") -> DataFrame:
    """Type 2 merge: expire current rows whose tracked columns changed
    (NULL-safe) and open a new version at ``as_of``; new keys get a version
    from ``as_of``; unchanged and absent keys stay as they are."""
    keys = list(keys)
    attrs = [c for c in dim.columns if c not in keys and c not in (valid_from, valid_to, current)]
    stage = staging.select(*keys, *attrs)
    cur = dim.filter(F.col(current)).select(*keys, *attrs)
    changed_keys = cur.alias("l").join(stage.alias("r"), keys, "inner").filter(~null_safe_equal(tracked)).select(*keys)
    new_keys = stage.join(cur.select(*keys), keys, "left_anti").select(*keys)
    ts = F.lit(as_of).cast(dim.schema[valid_from].dataType)
    dim_marked = dim.join(changed_keys.withColumn("_chg", F.lit(True)), keys, "left")
    closed = dim_marked.withColumns(
        {
            valid_to: F.when(F.col("_chg") & F.col(current), ts).otherwise(F.col(valid_to)),
            current: F.when(F.col("_chg") & F.col(current), F.lit(False)).otherwise(F.col(current)),
        }
    ).drop("_chg")
    opened = stage.join(changed_keys.unionByName(new_keys), keys, "left_semi").select(
        *keys, *attrs, ts.alias(valid_from), F.lit(None).cast(dim.schema[valid_to].dataType).alias(valid_to), F.lit(True).alias(current)
    )
    return closed.select(*dim.columns).unionByName(opened.select(*dim.columns))


def scd6_merge(dim: DataFrame, staging: DataFrame, keys, overwrite_cols, tracked, as_of, **kw) -> DataFrame:
    """Hybrid merge: ``tracked`` columns keep type 2 history (as
    ``scd2_merge``), ``overwrite_cols`` take the staged value on every
    version of the key, even when no tracked column changed."""
    keys = list(keys)
    merged = scd2_merge(dim, staging, keys, tracked, as_of, **kw)
    staged = staging.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in overwrite_cols]).withColumn("_st", F.lit(True))
    out = merged.join(staged, keys, "left")
    return out.withColumns({c: F.when(F.col("_st"), F.col(f"_new_{c}")).otherwise(F.col(c)) for c in overwrite_cols}).select(*merged.columns)


def scd_type0(changes: DataFrame, keys, order) -> DataFrame:
    """Insert-only dimension: each key keeps its first recorded values."""
    return first_per_key(changes.dropna(subset=list(keys)), keys, order)


def scd_type3(changes: DataFrame, keys, order, col: str, current_name: str, previous_name: str) -> DataFrame:
    """Current values plus a previous-value column: the latest earlier value
    of ``col`` that differs (NULL-safe) from the current one."""
    keys = list(keys)
    w_all = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order]).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last_val = F.last(F.col(col), ignorenulls=False).over(w_all)
    marked = changes.withColumn("_cur", last_val)
    w_rn = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    ranked = marked.withColumn("_rn", F.row_number().over(w_rn))
    prev = (
        ranked.filter(~F.col(col).eqNullSafe(F.col("_cur")))
        .withColumn("_rp", F.row_number().over(w_rn))
        .filter(F.col("_rp") == 1)
        .select(*keys, F.struct(F.col(col)).alias("_prev"))
    )
    latest = ranked.filter(F.col("_rn") == 1).drop("_rn", "_cur")
    return latest.join(prev, keys, "left").withColumn(previous_name, F.col(f"_prev.{col}")).drop("_prev").withColumnRenamed(col, current_name)
