"""Monthly summaries against exact figures, in one load or several."""

import os

from pyspark.sql import functions as F

from terrace.plans import retail as R
from terrace.plans import retail_summaries as S
from tests.conftest import data_root
from tests.test_history import _rows


def test_months_cross_years():
    assert S.months("2024-11", "2025-02") == ["2024-11", "2024-12", "2025-01", "2025-02"]


def test_customers_of_two_periods(spark, scratch):
    source = os.path.join(data_root(), "sf0.01")
    sales = R.star_view(spark, source).select("transaction_date", "region", "customer_id").where("transaction_date is not null").cache()
    exact = {}
    for r in sales.select("region", "customer_id", (F.year("transaction_date") == 2024).alias("early")).distinct().collect():
        exact.setdefault(r.region, {True: set(), False: set()})[r.early].add(r.customer_id)
    # The sales arrive in two parts, one of them twice.
    first = F.month("transaction_date") % 2 == 0
    for run, part in ((1, sales.where(first)), (2, sales.where(~first)), (2, sales), (3, sales.where(first))):
        S.add_customers(part, scratch, run)
    rows = S.compare_customers(spark, scratch, S.months("2024-01", "2024-12"), S.months("2025-01", "2025-12")).collect()
    assert {r.region for r in rows} == set(exact)
    for r in rows:
        b, a = exact[r.region][True], exact[r.region][False]
        for got, want in zip(r[1:], (b, a, b & a, b - a, a - b, a | b)):
            assert abs(got - len(want)) <= 0.03 * len(a | b)
    # Any other periods, such as one without sales, need no more than the stored summaries.
    none = S.compare_customers(spark, scratch, ["1999-01"], ["2025-03"]).collect()
    assert none and all(r.customers_before == r.customers_kept == r.customers_lost == 0 < r.customers_won == r.customers_total for r in none)


def test_line_values_of_two_periods(spark, scratch):
    source = os.path.join(data_root(), "sf0.01")
    lines = R.fact_view(spark, source).select("transaction_date", "net_amount_inr").cache()
    half = F.coalesce(F.col("net_amount_inr") % 2 == 0, F.lit(True))
    for run, part in ((1, lines.where(half)), (2, lines.where(~half)), (2, lines)):
        S.add_line_values(part, scratch, run)
    periods = S.months("2024-07", "2024-12"), S.months("2025-07", "2025-12")
    rows = S.compare_line_values(spark, scratch, *periods).collect()
    assert sorted(r["quantile"] for r in rows) == list(S.QUANTILES)
    for side, chosen in zip(("before", "after"), periods):
        month = F.date_format("transaction_date", "yyyy-MM")
        values = [r[0] for r in lines.where(month.isin(*chosen)).where("net_amount_inr is not null").select("net_amount_inr").collect()]
        for r in rows:
            value = r[f"value_{side}"]
            assert r[f"n_{side}"] == len(values) and value in values
            assert sum(v < value for v in values) <= (r["quantile"] + 0.01) * len(values)
            assert sum(v <= value for v in values) >= (r["quantile"] - 0.01) * len(values)
    assert {(r.n_before, r.value_before) for r in S.compare_line_values(spark, scratch, ["1999-01"], ["2025-07"]).collect()} == {(0, None)}


def test_jobs_agree_with_their_parts(spark, tiny_dir):
    assert S.customers_across_periods_job(spark, tiny_dir).count() > 0
    assert len(_rows(S.order_value_drift_job(spark, tiny_dir))) == 6
