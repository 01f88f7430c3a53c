"""Scalar helpers on small inputs, including odd values."""

import datetime as dt


from terrace.functions import change_hash, convert_currency, line_amounts, name_token, person_name
from terrace.plans import claims as C
from terrace.plans import retail as R


def test_worked_order_line(spark):
    # Made-up order line: quantity word, dollar price, percent discount, lower-case padded currency.
    raw = spark.createDataFrame(
        [("2024-03-01", "2024-03-01 10:00:00", "C1", "O1", "1", "P1", "Two", " usd", "$12.50", "10%", "1.25", "web", " SAVE10 ", "f", dt.datetime(2024, 3, 2))],
        R.DECLARED_SCHEMAS["retail_order_items"],
    )
    fact = R.fact_order_items(R.silver_order_items(raw)).first()
    assert (fact.gross_amount, fact.discount_amount, fact.net_amount, fact.net_amount_inr) == (25.0, 3, 23.25, 2053)
    assert fact.coupon_flag == 1 and fact.coupon_code == "save10" and fact.channel == "Website" and fact.date_id == 20240301


def test_discount_ceiling_keeps_double_arithmetic(spark):
    row = spark.createDataFrame([(1, 100.0, 7.0, 0.0)], "q int, p double, d double, t double").select(
        *[c.alias(k) for k, c in line_amounts("q", "p", "d", "t").items()]
    ).first()
    assert row.discount_amount == 8  # 100 * (7 / 100.0) is just above 7 in binary


def test_unknown_currency_gives_null(spark):
    rows = spark.createDataFrame([(10.0, "EUR"), (10.0, None), (10.0, " inr ")], "a double, c string").select(convert_currency("a", "c").alias("x")).collect()
    assert [r.x for r in rows] == [None, None, 10]


def test_person_names(spark):
    # Made-up names in the layouts the landing data uses.
    df = spark.createDataFrame([("doe, jane",), ("Doe, Mary Ann",), ("Doe",), ("LAST,FIRST",), ("a, b, c",), (None,), ("  Pia   Castellan ",)], "name string")
    n = person_name("name")
    rows = df.select(n.alias("n"), name_token(n, 0).alias("f"), name_token(n, 1).alias("l")).collect()
    assert [(r.n, r.f, r.l) for r in rows] == [
        ("Jane Doe", "Jane", "Doe"),
        ("Mary Ann Doe", "Mary", "Ann"),
        ("Doe", "Doe", None),
        ("First Last", "First", "Last"),
        ("A, B, C", "A,", "B,"),
        (None, None, None),
        ("Pia   Castellan", "Pia", ""),
    ]


def test_change_hash_law(spark):
    rows = [
        ("a", "bc"), ("ab", "c"), (None, "x"), ("", "x"), ("NULL", "x"), (None, None), ("a", "bc"),
    ]
    df = spark.createDataFrame(rows, "x string, y string").select(change_hash(["x", "y"]).alias("h"))
    h = [r.h for r in df.collect()]
    assert len(set(h[:6])) == 6 and h[0] == h[6]
    assert all(len(v) == 64 and v == v.lower() for v in h)


def test_claim_columns_renamed(spark, tiny_dir):
    cols = C.claim_changes(spark, tiny_dir).columns
    assert {"driver_age", "incident_date", "incident_hour", "incident_type", "incident_severity"} <= set(cols)
    assert not {"age", "date", "hour", "type", "severity"} & set(cols)


def test_calendar_labels(spark):
    df = spark.createDataFrame([("05-08-2025", 2025, " MONDAY ", 3, -31), ("31-02-2025", 2025, "x", 1, 1), ("06-08-2025", None, "tuesday", None, 32)],
                               R.DECLARED_SCHEMAS["retail_calendar"])
    rows = {r.date.isoformat(): r for r in R.silver_calendar(df).collect()}
    assert set(rows) == {"2025-08-05", "2025-08-06"}
    assert (rows["2025-08-05"].day_name, rows["2025-08-05"].quarter, rows["2025-08-05"].week) == ("Monday", "Q3-2025", "Week31-2025")
    assert (rows["2025-08-06"].quarter, rows["2025-08-06"].week) == ("", "")
