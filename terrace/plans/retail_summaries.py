"""Questions about any two periods, answered from small monthly summaries.

A summary is a sketch: of bounded size, mergeable with those of other months, and
right within a known error. New order lines renew only the summaries of their own
months; no question reads the sales again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.plans import retail as R
from terrace.session import run_folder
from terrace.streaming.keyed import KeyedTable, batch_ids

#: Errors of distinct counts are about 0.4% of all customers concerned; a sketch has at most 512 kB.
CUSTOMER_SKETCH_SIZE = 16
#: Ranks of values are right within about 0.3%.
VALUE_SKETCH_SIZE = 1000
QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def months(first: str, last: str) -> list[str]:
    """The calendar months (``yyyy-MM``) from ``first`` to ``last``, both included."""
    numbers = [int(m[:4]) * 12 + int(m[5:]) - 1 for m in (first, last)]
    return [f"{n // 12:04d}-{n % 12 + 1:02d}" for n in range(numbers[0], numbers[1] + 1)]


def add_summaries(table: KeyedTable, fresh: DataFrame, merged: Sequence[Column], run: int) -> None:
    """Merge the summaries of newly landed lines into the stored ones of their months.
    A run that was stopped is repeated under its number and then counts once."""
    if run not in batch_ids(table.spark, table.changes):
        stored = table.rows_of(fresh)
        if stored is not None:
            fresh = fresh.unionByName(stored)
        table.append(fresh.groupBy(*table.keys).agg(*merged), run)


def _month() -> Column:
    return F.date_format("transaction_date", "yyyy-MM").alias("month")


# ------------------------------------------------------------------ customers


def customer_summaries(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/gold/monthly_customers", ["month", "region"], ["batch_id"])


def add_customers(sales: DataFrame, root: str, run: int) -> None:
    """Add sold lines (``transaction_date``, ``region``, ``customer_id``) to the monthly
    summaries. Lines that were added before change nothing."""
    fresh = sales.where("transaction_date is not null").groupBy(_month(), "region").agg(F.theta_sketch_agg("customer_id", CUSTOMER_SKETCH_SIZE).alias("customers"))
    add_summaries(customer_summaries(sales.sparkSession, root), fresh, [F.theta_union_agg("customers", CUSTOMER_SKETCH_SIZE).alias("customers")], run)


def compare_customers(spark: SparkSession, root: str, before: Sequence[str], after: Sequence[str]) -> DataFrame:
    """Customers kept, lost and won between two sets of months, per region with a line in either."""
    period = lambda chosen: F.theta_union_agg(F.when(F.col("month").isin(*chosen), F.col("customers")), CUSTOMER_SKETCH_SIZE)
    stored = customer_summaries(spark, root).current().where(F.col("month").isin(*before, *after))
    both = stored.groupBy("region").agg(period(before).alias("b"), period(after).alias("a"))
    figures = {
        "before": F.col("b"), "after": F.col("a"), "kept": F.theta_intersection("b", "a"), "lost": F.theta_difference("b", "a"),
        "won": F.theta_difference("a", "b"), "total": F.theta_union("b", "a", CUSTOMER_SKETCH_SIZE),
    }
    return both.select("region", *(F.theta_sketch_estimate(sketch).cast("long").alias(f"customers_{name}") for name, sketch in figures.items()))


def customers_across_periods_job(spark: SparkSession, source_dir: str, before=months("2024-01", "2024-12"), after=months("2025-01", "2025-12"), target: str | None = None) -> DataFrame:
    """Customers kept, lost and won between two periods, per region."""
    root = target or run_folder(spark, "monthly_customers")
    add_customers(R.star_view(spark, source_dir), root, 1)
    return compare_customers(spark, root, before, after)


# --------------------------------------------------------------------- values


def value_summaries(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/gold/monthly_line_values", ["month"], ["batch_id"])


def add_line_values(lines: DataFrame, root: str, run: int) -> None:
    """Add order lines (``transaction_date``, ``net_amount_inr``), each once, to the monthly summaries."""
    sketch = F.kll_sketch_agg_double(F.col("net_amount_inr").cast("double"), VALUE_SKETCH_SIZE)
    known = lines.where("transaction_date is not null and net_amount_inr is not null")
    fresh = known.groupBy(_month()).agg(F.count("*").alias("n"), sketch.alias("line_values"))
    merged = [F.sum("n").alias("n"), F.kll_merge_agg_double("line_values", VALUE_SKETCH_SIZE).alias("line_values")]
    add_summaries(value_summaries(lines.sparkSession, root), fresh, merged, run)


def compare_line_values(spark: SparkSession, root: str, before: Sequence[str], after: Sequence[str], quantiles: Sequence[float] = QUANTILES) -> DataFrame:
    """The line values at each quantile of two sets of months, NULL for one without lines."""
    stored = value_summaries(spark, root).current()

    def period(chosen: Sequence[str], name: str) -> DataFrame:
        whole = stored.where(F.col("month").isin(*chosen)).agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias(f"n_{name}"), F.kll_merge_agg_double("line_values", VALUE_SKETCH_SIZE).alias("s")
        )
        value = lambda q: F.when(F.col(f"n_{name}") > 0, F.kll_sketch_get_quantile_double("s", F.lit(q)))
        rows = F.explode(F.array(*(F.struct(F.lit(q).alias("quantile"), value(q).alias(f"value_{name}")) for q in quantiles))).alias("r")
        return whole.select(f"n_{name}", rows).select(f"n_{name}", "r.*")

    both = period(before, "before").join(period(after, "after"), "quantile")
    return both.select("quantile", "n_before", "n_after", "value_before", "value_after")


def order_value_drift_job(spark: SparkSession, source_dir: str, before=months("2024-07", "2024-12"), after=months("2025-07", "2025-12"), target: str | None = None) -> DataFrame:
    """How the spread of order line values shifted between two periods."""
    root = target or run_folder(spark, "monthly_line_values")
    add_line_values(R.fact_view(spark, source_dir), root, 1)
    return compare_line_values(spark, root, before, after)
