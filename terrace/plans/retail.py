"""Retail medallion: landed order files to a star schema and dashboard reports.

Layers:

* bronze - the six landed sources, every row as landed, with landing file and
  load time;
* silver - cleansed, typed, one row per business key;
* gold - product, customer and date dimensions and the order-line fact;
* star view - the fact joined to its dimensions, which every report reads.

The builders are DataFrame -> DataFrame functions, so one report can run as a
single lazy plan (Catalyst prunes every column the report does not need) and
the full refresh can write each layer as a table. Functions ending in ``_job``
take ``(spark, source_dir)``: the folder holding the landed tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrace.functions import (
    clean_code,
    convert_currency,
    date_key,
    line_amounts,
    month_name,
    normalize_text,
    parse_date,
    parse_number,
    parse_quantity,
    parse_timestamp,
    period_label,
    weekend_flag,
)
from terrace.operators.aggregate import collect_by_key, facet_counts, grouping_set_totals, pivot_wide, unpivot_long
from terrace.operators.relational import bounded_broadcast, latest_per_key, lookup_with_default, recode_values
from terrace.operators.window import global_rank
from terrace.session import run_folder
from terrace.sources.tables import Lakehouse, read_source

# Long category codes some brand rows carry, mapped to the short codes used elsewhere.
CATEGORY_RECODE = {"GROCERY": "GRCY", "BOOKS": "BKS", "TOYS": "TOY"}
# Misspelt product materials and their corrections.
MATERIAL_RECODE = {"Coton": "Cotton", "Alumium": "Aluminum", "Ruber": "Rubber"}
# Landed sales-channel codes and their report names; other values pass unchanged.
CHANNEL_RECODE = {"web": "Website", "app": "Mobile"}
# Order timestamps arrive in either of these layouts, tried in this order.
ORDER_TS_FORMATS = ("yyyy-MM-dd HH:mm:ss", "dd-MM-yyyy HH:mm")
# Quantity words seen in landed files.
QUANTITY_WORDS = {"Two": 2}

RETAIL_SOURCES = (
    "retail_brands",
    "retail_categories",
    "retail_products",
    "retail_customers",
    "retail_calendar",
    "retail_order_items",
)

# Declared landing schemas: no inference, text stays text.
_S, _I, _F, _TS = T.StringType(), T.IntegerType(), T.FloatType(), T.TimestampNTZType()
DECLARED_SCHEMAS = {
    "retail_brands": T.StructType([T.StructField(n, _S) for n in ("brand_code", "brand_name", "category_code")]),
    "retail_categories": T.StructType([T.StructField(n, _S) for n in ("category_code", "category_name")]),
    "retail_products": T.StructType(
        [T.StructField(n, _S) for n in ("product_id", "sku", "category_code", "brand_code", "color", "size", "material", "weight_grams", "length_cm")]
        + [T.StructField("width_cm", _F), T.StructField("height_cm", _F), T.StructField("rating_count", _I)]
        + [T.StructField("file_name", _S), T.StructField("ingest_timestamp", _TS)]
    ),
    "retail_customers": T.StructType(
        [T.StructField(n, _S) for n in ("customer_id", "phone", "country_code", "country", "state", "file_name")]
        + [T.StructField("ingest_timestamp", _TS)]
    ),
    "retail_calendar": T.StructType(
        [T.StructField("date", _S), T.StructField("year", _I), T.StructField("day_name", _S), T.StructField("quarter", _I), T.StructField("week_of_year", _I)]
    ),
    "retail_order_items": T.StructType(
        [
            T.StructField(n, _S)
            for n in (
                "dt", "order_ts", "customer_id", "order_id", "item_seq", "product_id", "quantity",
                "unit_price_currency", "unit_price", "discount_pct", "tax_amount", "channel", "coupon_code", "file_name",
            )
        ]
        + [T.StructField("ingest_timestamp", _TS)]
    ),
}

FACT_COLUMNS = [
    "date_id", "transaction_date", "transaction_ts", "transaction_id", "customer_id", "seq_no", "product_id",
    "channel", "coupon_code", "coupon_flag", "unit_price_currency", "quantity", "unit_price", "gross_amount",
    "discount_percent", "discount_amount", "tax_amount", "net_amount", "net_amount_inr",
]


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source(spark, source_dir, name, DECLARED_SCHEMAS.get(name))


# --------------------------------------------------------------------- bronze


def bronze_table(df: DataFrame, load_time) -> DataFrame:
    """Keep every landed row and value; add the landing file and load time
    where the source does not carry them already."""
    t = F.lit(load_time).cast("timestamp_ntz")
    out = {
        "file_name": F.coalesce(F.col("file_name"), F.col("_metadata.file_path")) if "file_name" in df.columns else F.col("_metadata.file_path"),
        "ingest_timestamp": F.coalesce(F.col("ingest_timestamp"), t) if "ingest_timestamp" in df.columns else t,
    }
    return df.withColumns(out)


def retail_bronze(sources: dict, lake: Lakehouse, load_time=None) -> dict:
    """Land the six sources as bronze tables, replacing earlier ones."""
    load_time = load_time or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return {name: lake.write(bronze_table(sources[name], load_time), "bronze", name) for name in RETAIL_SOURCES}


# --------------------------------------------------------------------- silver


def silver_brands(brands: DataFrame) -> DataFrame:
    """Trim names, strip punctuation from and upper-case codes, recode three long category codes."""
    return brands.select(
        clean_code("brand_code").alias("brand_code"),
        F.trim("brand_name").alias("brand_name"),
        recode_values(normalize_text("category_code", "upper"), CATEGORY_RECODE).alias("category_code"),
    )


def silver_categories(categories: DataFrame) -> DataFrame:
    """Normalise codes first, then keep one row per code (smallest name)."""
    return (
        categories.select(normalize_text("category_code", "upper").alias("category_code"), "category_name")
        .filter(F.col("category_code").isNotNull())
        .groupBy("category_code")
        .agg(F.min("category_name").alias("category_name"))
    )


def silver_products(products: DataFrame) -> DataFrame:
    """Parse weight and length, normalise codes, fix materials, repair rating counts."""
    return products.select(
        "product_id",
        "sku",
        normalize_text("category_code", "upper").alias("category_code"),
        clean_code("brand_code").alias("brand_code"),
        "color",
        "size",
        recode_values("material", MATERIAL_RECODE).alias("material"),
        parse_number("weight_grams", strip="g", dtype="int").alias("weight_grams"),
        F.translate("length_cm", ",", ".").try_cast("float").alias("length_cm"),
        F.col("width_cm").cast("float").alias("width_cm"),
        F.col("height_cm").cast("float").alias("height_cm"),
        F.coalesce(F.abs("rating_count"), F.lit(0)).cast("int").alias("rating_count"),
        "file_name",
        "ingest_timestamp",
    )


def silver_customers(customers: DataFrame) -> DataFrame:
    """Drop rows without an id, keep the latest row per customer, default missing phones."""
    kept = latest_per_key(customers.filter(F.col("customer_id").isNotNull()), ["customer_id"], ["ingest_timestamp", "file_name"], tiebreak=True)
    return kept.select(
        "customer_id",
        F.coalesce("phone", F.lit("Not Available")).alias("phone"),
        "country_code",
        "country",
        "state",
        "file_name",
        "ingest_timestamp",
    )


def silver_calendar(calendar: DataFrame) -> DataFrame:
    """Parse and deduplicate dates, title-case day names, repair weeks, label quarter and week."""
    typed = calendar.select(
        parse_date("date", "dd-MM-yyyy").alias("date"),
        "year",
        normalize_text("day_name", "title").alias("day_name"),
        period_label("Q", F.col("quarter"), F.col("year")).alias("quarter"),
        period_label("Week", F.abs("week_of_year"), F.col("year")).alias("week"),
    ).filter(F.col("date").isNotNull())
    return latest_per_key(typed, ["date"], [], tiebreak=True)


def silver_order_items(items: DataFrame, processed_time=None, keep=()) -> DataFrame:
    """One row per (order_id, item_seq) as landed - the latest landing - with
    numbers, dates and times parsed and channel and coupon normalised. Columns
    in ``keep`` pass unchanged."""
    latest = latest_per_key(items, ["order_id", "item_seq"], ["ingest_timestamp", "file_name"], tiebreak=True)
    ptime = F.current_timestamp() if processed_time is None else F.lit(processed_time).cast("timestamp")
    return latest.select(
        parse_date("dt", "yyyy-MM-dd").alias("dt"),
        parse_timestamp("order_ts", ORDER_TS_FORMATS).alias("order_ts"),
        "customer_id",
        "order_id",
        F.col("item_seq").try_cast("int").alias("item_seq"),
        "product_id",
        parse_quantity("quantity", QUANTITY_WORDS).alias("quantity"),
        "unit_price_currency",
        parse_number("unit_price", strip="$").alias("unit_price"),
        parse_number("discount_pct", strip="%").alias("discount_pct"),
        parse_number("tax_amount", keep_only_numeric=True).alias("tax_amount"),
        recode_values("channel", CHANNEL_RECODE).alias("channel"),
        F.lower(F.trim("coupon_code")).alias("coupon_code"),
        "file_name",
        "ingest_timestamp",
        ptime.alias("processed_time"),
        *keep,
    )


# ----------------------------------------------------------------------- gold


def dim_products(products: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with the brand's name and the brand's category name; misses
    read 'Not Available'. Brands and categories are fixed-size lookups."""
    paired = (
        brands.join(categories, "category_code", "inner")
        .select("brand_code", "brand_name", "category_name")
        .filter(F.col("brand_code").isNotNull())
    )
    paired = latest_per_key(paired, ["brand_code"], ["brand_name", "category_name"])
    joined = products.join(bounded_broadcast(paired), "brand_code", "left")
    return joined.select(
        "product_id",
        "sku",
        "category_code",
        F.coalesce("category_name", F.lit("Not Available")).alias("category_name"),
        "brand_code",
        F.coalesce("brand_name", F.lit("Not Available")).alias("brand_name"),
        "color",
        "size",
        "material",
        "weight_grams",
        "length_cm",
        "width_cm",
        "height_cm",
        "rating_count",
        "file_name",
        "ingest_timestamp",
    )


def dim_customers(customers: DataFrame, region_map: DataFrame) -> DataFrame:
    """Customers with the sales region of their exact (country, state), else 'Other'."""
    regions = region_map.select("country", "state", "region")
    joined = lookup_with_default(customers, regions, ["country", "state"], {"region": "Other"})
    return joined.select("customer_id", "phone", "country_code", "country", "state", "region")


def dim_date(calendar: DataFrame) -> DataFrame:
    """Integer date key, month name and weekend flag for every calendar date."""
    return calendar.select(
        date_key("date").alias("date_id"),
        "date",
        "year",
        month_name("date").alias("month_name"),
        "day_name",
        weekend_flag("day_name").cast("int").alias("is_weekend"),
        "quarter",
        "week",
    )


def fact_order_items(items: DataFrame, keep=()) -> DataFrame:
    """Order-line fact: amounts, coupon flag, date key and net amount in rupees."""
    amounts = line_amounts("quantity", "unit_price", "discount_pct", "tax_amount")
    return items.select(
        date_key("dt").alias("date_id"),
        F.col("dt").alias("transaction_date"),
        F.col("order_ts").alias("transaction_ts"),
        F.col("order_id").alias("transaction_id"),
        "customer_id",
        F.col("item_seq").alias("seq_no"),
        "product_id",
        "channel",
        "coupon_code",
        F.when(F.col("coupon_code").isNotNull(), 1).otherwise(0).cast("int").alias("coupon_flag"),
        "unit_price_currency",
        "quantity",
        "unit_price",
        amounts["gross_amount"].alias("gross_amount"),
        F.col("discount_pct").alias("discount_percent"),
        amounts["discount_amount"].cast("bigint").alias("discount_amount"),
        "tax_amount",
        amounts["net_amount"].alias("net_amount"),
        convert_currency(amounts["net_amount"], "unit_price_currency").cast("bigint").alias("net_amount_inr"),
        *keep,
    )


def sales_denormalized(fact: DataFrame, dates: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Star view: facts with their date, product and customer; facts missing
    any of them drop out. The fact is written first (largest side); the date
    dimension is calendar-sized and broadcast after a size check, product and
    customer dimensions grow with the data, so the planner picks the join
    from runtime sizes (adaptive execution also splits a hot customer)."""
    d = dates.select("date_id", "year", "month_name", "day_name", "is_weekend", "quarter", "week")
    p = products.select("product_id", "sku", "category_code", "category_name", "brand_code", "brand_name", "color", "size", "rating_count")
    c = customers.select("customer_id", "country", "state", "region")
    return (
        fact.join(bounded_broadcast(d), "date_id", "inner")
        .join(p, "product_id", "inner")
        .join(c, "customer_id", "inner")
        .select(*FACT_COLUMNS, "year", "month_name", "day_name", "is_weekend", "quarter", "week",
                "sku", "category_code", "category_name", "brand_code", "brand_name", "color", "size", "rating_count",
                "country", "state", "region", F.hour("transaction_ts").alias("hour_of_day"))
    )


# ------------------------------------------------------------------- layering


def silver_layer(raw: dict) -> dict:
    """Silver tables from raw (or bronze) DataFrames keyed by source name."""
    return {
        "brands": silver_brands(raw["retail_brands"]),
        "categories": silver_categories(raw["retail_categories"]),
        "products": silver_products(raw["retail_products"]),
        "customers": silver_customers(raw["retail_customers"]),
        "calendar": silver_calendar(raw["retail_calendar"]),
        "order_items": silver_order_items(raw["retail_order_items"]),
    }


def gold_layer(silver: dict, region_map: DataFrame) -> dict:
    return {
        "dim_products": dim_products(silver["products"], silver["brands"], silver["categories"]),
        "dim_customers": dim_customers(silver["customers"], region_map),
        "dim_date": dim_date(silver["calendar"]),
        "fact_order_items": fact_order_items(silver["order_items"]),
    }


def star_from_gold(gold: dict) -> DataFrame:
    return sales_denormalized(gold["fact_order_items"], gold["dim_date"], gold["dim_products"], gold["dim_customers"])


def raw_sources(spark: SparkSession, source_dir: str) -> dict:
    return {name: _read(spark, source_dir, name) for name in RETAIL_SOURCES}


def star_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star view as one lazy plan over the landed tables."""
    raw = raw_sources(spark, source_dir)
    silver = silver_layer(raw)
    gold = gold_layer(silver, read_source(spark, source_dir, "region_map"))
    return star_from_gold(gold)


def fact_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_order_items(silver_order_items(_read(spark, source_dir, "retail_order_items")))


STAR_VIEW_SQL = """
SELECT f.*, d.year, d.month_name, d.day_name, d.is_weekend, d.quarter, d.week,
       p.sku, p.category_code, p.category_name, p.brand_code, p.brand_name, p.color, p.size, p.rating_count,
       c.country, c.state, c.region, hour(f.transaction_ts) AS hour_of_day
FROM parquet.`{fact_order_items}` f
JOIN parquet.`{dim_date}` d ON f.date_id = d.date_id
JOIN parquet.`{dim_products}` p ON f.product_id = p.product_id
JOIN parquet.`{dim_customers}` c ON f.customer_id = c.customer_id
"""


def store_star(spark: SparkSession, lake: Lakehouse, gold: dict, view_name: str = "sales_denormalized") -> DataFrame:
    """Write the gold tables and define the stored star view over them."""
    for name, df in gold.items():
        lake.write(df, "gold", name)
    spark.sql(f"CREATE OR REPLACE VIEW `{view_name}` AS {STAR_VIEW_SQL.format(**{name: lake.path('gold', name) for name in gold})}")
    view = spark.table(view_name)
    return view.select(*FACT_COLUMNS, *[c for c in view.columns if c not in FACT_COLUMNS])


def retail_refresh(spark: SparkSession, source_dir: str, root: str, load_time=None, view_name: str = "sales_denormalized") -> DataFrame:
    """Whole retail batch job: bronze, silver, gold, then the star view.

    Every layer is written as a table below ``root`` (replacing the previous
    run's), so each layer reads stored tables and reports read the view.
    """
    lake = Lakehouse(spark, root)
    bronze = retail_bronze(raw_sources(spark, source_dir), lake, load_time)
    silver = {name: lake.write(df, "silver", name) for name, df in silver_layer(bronze).items()}
    return store_star(spark, lake, gold_layer(silver, read_source(spark, source_dir, "region_map")), view_name)


# -------------------------------------------------------------------- reports


def net_inr_by(sales: DataFrame, *cols) -> DataFrame:
    """Net rupee sales per group; NULL is a group of its own."""
    return sales.groupBy(*cols).agg(F.sum("net_amount_inr").alias("total_net_amount_inr"))


def sales_by_week(sales: DataFrame) -> DataFrame:
    return net_inr_by(sales, "week")


def sales_by_region(sales: DataFrame) -> DataFrame:
    return net_inr_by(sales, "region").orderBy(F.col("total_net_amount_inr").desc_nulls_last())


def sales_by_channel(sales: DataFrame) -> DataFrame:
    return net_inr_by(sales, "channel")


def sales_heatmap(sales: DataFrame) -> DataFrame:
    return grouping_set_totals(sales, "day_name", "hour_of_day", F.sum("net_amount_inr"), "total_net_amount_inr")


def sales_kpis(sales: DataFrame) -> DataFrame:
    return sales.agg(F.sum("net_amount_inr").alias("total_net_amount_inr"), F.count(F.lit(1)).alias("line_count"))


def _date_filter(from_date, to_date):
    return F.col("transaction_date").between(F.lit(from_date).cast("date"), F.lit(to_date).cast("date"))


def _category_filter(categories):
    return F.col("category_name").isin(*categories) if categories is not None else F.lit(True)


def sales_filtered(sales: DataFrame, from_date, to_date, categories=None) -> DataFrame:
    """The dashboard's global filters: inclusive date range and optional category set."""
    return sales.filter(_date_filter(from_date, to_date) & _category_filter(categories))


def sales_facet_counts(sales: DataFrame, from_date, to_date, categories=None) -> DataFrame:
    """Per category and per date, the rows passing the other active filter."""
    # A date cast to text is yyyy-MM-dd, the facet's value format.
    return facet_counts(
        sales,
        {
            "category_name": _date_filter(from_date, to_date),
            "transaction_date": _category_filter(categories),
        },
    )


def customer_sales_rank(sales: DataFrame) -> DataFrame:
    """Every customer ranked by total net rupee sales, largest first, with gaps."""
    totals = sales.groupBy("customer_id").agg(F.sum("net_amount_inr").alias("total_net_inr"))
    return global_rank(totals, "total_net_inr", "sales_rank").select("customer_id", "total_net_inr", "sales_rank")


MONTHS = list(range(1, 13))


def monthly_category_sales_pivot(sales: DataFrame) -> DataFrame:
    """Net rupee sales per category and year, one column per calendar month (0 when empty)."""
    rows = sales.filter(F.col("transaction_date").isNotNull()).withColumns(
        {"_year": F.year("transaction_date"), "_month": F.month("transaction_date")}
    )
    wide = pivot_wide(rows, [F.col("category_name"), F.col("_year").alias("year")], "_month", MONTHS, "net_amount_inr", "{}_month_sales", fill=0)
    return wide.select("category_name", F.col("year").cast("int"), *[F.col(f"{m}_month_sales").cast("bigint") for m in MONTHS])


def monthly_category_sales_unpivot(pivot: DataFrame, months=(2, 8, 9, 10)) -> DataFrame:
    """Chosen month columns of the pivot back into (month, sales) rows."""
    return unpivot_long(pivot, ["category_name", "year"], {f"{m}_month_sales": str(m) for m in months}, "month", "sales")


def products_by_brand(products: DataFrame) -> DataFrame:
    return collect_by_key(products, "brand_code", "product_id", "product_ids", "n_products")


def duplicate_order_item_keys(items: DataFrame) -> DataFrame:
    from terrace.operators.aggregate import duplicate_keys

    return duplicate_keys(items, ["order_id", "item_seq"])


# ------------------------------------------------------------------ job entry

DASHBOARD_FROM, DASHBOARD_TO = "2024-11-01", "2025-01-31"
DASHBOARD_CATEGORIES = ("Electronics", "Books", "Not Available")


def sales_by_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net rupee sales per customer region, largest first."""
    return sales_by_region(star_view(spark, source_dir))


def sales_by_week_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net rupee sales per week label."""
    return sales_by_week(star_view(spark, source_dir))


def sales_by_channel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net rupee sales per sales channel."""
    return sales_by_channel(star_view(spark, source_dir))


def sales_heatmap_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net rupee sales by weekday and hour, with both margins and the grand total."""
    return sales_heatmap(star_view(spark, source_dir))


def sales_kpis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total net rupee sales and the number of sold lines."""
    return sales_kpis(star_view(spark, source_dir))


def sales_filtered_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_filtered(star_view(spark, source_dir), DASHBOARD_FROM, DASHBOARD_TO, DASHBOARD_CATEGORIES)


def sales_facet_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_facet_counts(star_view(spark, source_dir), DASHBOARD_FROM, DASHBOARD_TO, DASHBOARD_CATEGORIES)


def customer_sales_rank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_sales_rank(star_view(spark, source_dir))


def monthly_category_sales_pivot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_category_sales_pivot(star_view(spark, source_dir))


def monthly_category_sales_unpivot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_category_sales_unpivot(monthly_category_sales_pivot(star_view(spark, source_dir)))


def sales_denormalized_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the gold tables and return the stored star view over them."""
    gold = gold_layer(silver_layer(raw_sources(spark, source_dir)), read_source(spark, source_dir, "region_map"))
    return store_star(spark, Lakehouse(spark, target or run_folder(spark, "retail_star")), gold)


def retail_medallion_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole retail refresh into a new run folder; returns the star view over the stored gold tables."""
    return retail_refresh(spark, source_dir, run_folder(spark, "retail_refresh"))


def retail_bronze_load_job(spark: SparkSession, source_dir: str, load_time=None, target: str | None = None) -> DataFrame:
    """Land the six sources; one row per bronze table with its row count."""
    lake = Lakehouse(spark, target or run_folder(spark, "retail_bronze"))
    tables = retail_bronze(raw_sources(spark, source_dir), lake, load_time)
    rows = [(name, tables[name].count()) for name in RETAIL_SOURCES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def _silver_job(spark, source_dir, source, builder, name, target=None):
    lake = Lakehouse(spark, target or run_folder(spark, f"retail_{name}"))
    return lake.write(builder(_read(spark, source_dir, source)), "silver", name)


def silver_brands_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return _silver_job(spark, source_dir, "retail_brands", silver_brands, "brands", target)


def silver_categories_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return _silver_job(spark, source_dir, "retail_categories", silver_categories, "categories", target)


def silver_products_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return _silver_job(spark, source_dir, "retail_products", silver_products, "products", target)


def silver_customers_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return _silver_job(spark, source_dir, "retail_customers", silver_customers, "customers", target)


def silver_calendar_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return _silver_job(spark, source_dir, "retail_calendar", silver_calendar, "calendar", target)


def silver_order_items_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return _silver_job(spark, source_dir, "retail_order_items", silver_order_items, "order_items", target)


def _gold_job(spark, source_dir, name, target=None):
    raw = raw_sources(spark, source_dir)
    silver = silver_layer(raw)
    builders = {
        "dim_products": lambda: dim_products(silver["products"], silver["brands"], silver["categories"]),
        "dim_customers": lambda: dim_customers(silver["customers"], read_source(spark, source_dir, "region_map")),
        "dim_date": lambda: dim_date(silver["calendar"]),
        "fact_order_items": lambda: fact_order_items(silver["order_items"]),
    }
    lake = Lakehouse(spark, target or run_folder(spark, f"retail_{name}"))
    return lake.write(builders[name](), "gold", name)


def dim_products_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return _gold_job(spark, source_dir, "dim_products", target)


def dim_customers_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return _gold_job(spark, source_dir, "dim_customers", target)


def dim_date_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return _gold_job(spark, source_dir, "dim_date", target)


def fact_order_items_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return _gold_job(spark, source_dir, "fact_order_items", target)


def products_by_brand_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cleansed brand code, the sorted product ids carrying it."""
    return products_by_brand(silver_products(_read(spark, source_dir, "retail_products")))


def duplicate_order_item_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line keys (raw text) landed on more than one row, with their row counts."""
    return duplicate_order_item_keys(_read(spark, source_dir, "retail_order_items"))


# ------------------------------------------------------------ landed lines


def order_item_versions(items: DataFrame) -> DataFrame:
    """Number the distinct landed versions of each (order_id, item_seq) by
    ingest time then file name, marking the latest."""
    from terrace.operators.window import version_numbers

    keys, order = ["order_id", "item_seq"], ["ingest_timestamp", "file_name"]
    # Remaining columns break ties between different rows landed together.
    rest = [c for c in items.columns if c not in keys + order]
    return version_numbers(items, keys, [F.col(c).asc_nulls_first() for c in order + rest])


def order_item_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_item_versions(_read(spark, source_dir, "retail_order_items"))


# Accepted order-line currencies (those with a rupee rate).
KNOWN_CURRENCIES = ("INR", "AED", "AUD", "CAD", "GBP", "SGD", "USD")


def order_line_rules() -> dict:
    """Row rules for cleansed order lines, in reporting order."""
    return {
        "quantity_positive": F.col("quantity") > 0,
        "price_present": F.col("unit_price").isNotNull(),
        "currency_known": F.upper(F.trim("unit_price_currency")).isin(*KNOWN_CURRENCIES),
        "ts_parsed": F.col("order_ts").isNotNull(),
        "date_parsed": F.col("dt").isNotNull(),
    }


def order_items_quarantine(items: DataFrame) -> DataFrame:
    from terrace.operators.quality import quarantine

    return quarantine(items, order_line_rules())


def order_items_quarantine_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Tag every cleansed line; good lines go to silver, the rest to quarantine."""
    lake = Lakehouse(spark, target or run_folder(spark, "order_items_quarantine"))
    tagged = lake.write(order_items_quarantine(silver_order_items(_read(spark, source_dir, "retail_order_items"))), "staging", "order_items_tagged")
    lake.write(tagged.filter(~F.col("is_quarantined")).drop("failed_rules", "is_quarantined"), "silver", "order_items")
    lake.write(tagged.filter(F.col("is_quarantined")), "quarantine", "order_items")
    return tagged


def order_volume_anomalies(items: DataFrame) -> DataFrame:
    from terrace.operators.monitoring import daily_counts, volume_anomalies

    return volume_anomalies(daily_counts(items, "dt", "n_lines"), "dt", "n_lines").select(
        "dt", "n_lines", "trailing_mean", "trailing_stddev", "is_anomaly"
    )


def order_volume_anomalies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days whose order-line count departs from the trailing 28-day mean by over three deviations."""
    return order_volume_anomalies(silver_order_items(_read(spark, source_dir, "retail_order_items")))


def ingest_with_row_ids(df: DataFrame, folder: str, table_name: str, load_time) -> DataFrame:
    """Write ``df`` to ``folder`` with a unique row id, its source file and
    the load time, and register an external table over the folder (dropping
    the table leaves the files). ``uuid()`` is seeded per partition, so a
    retried task regenerates the same ids."""
    out = df.withColumns(
        {"row_id": F.expr("uuid()"), "source_file": F.col("file_name"), "ingested_at": F.lit(load_time).cast("timestamp_ntz")}
    )
    out.write.mode("errorifexists").option("path", folder).format("parquet").saveAsTable(table_name)
    return df.sparkSession.table(table_name)


def order_items_with_row_ids_job(spark: SparkSession, source_dir: str, load_time=None) -> DataFrame:
    """Land order lines as an external table with a unique row id, source file and load time."""
    import uuid as _uuid

    folder = run_folder(spark, "order_items_raw")
    load_time = load_time or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return ingest_with_row_ids(_read(spark, source_dir, "retail_order_items"), folder, f"order_items_raw_{_uuid.uuid4().hex[:8]}", load_time)


def _fact_layout_job(spark, source_dir, kind, **kw) -> DataFrame:
    from terrace.sources import layout

    fact = fact_view(spark, source_dir)
    path = f"{run_folder(spark, 'fact_layout')}/{kind}"
    if kind == "partitioned":
        fact = fact.withColumns({"txn_year": F.year("transaction_date"), "txn_month": F.month("transaction_date")})
        return layout.write_partitioned(fact, path, ["txn_year", "txn_month"])
    if kind == "clustered":
        return layout.write_clustered(fact, path, ["customer_id"], split_by=["transaction_id", "seq_no"])
    if kind == "hashed":
        return layout.write_hashed(fact, path, ["customer_id"], kw["num_files"])
    # Each of the few writing tasks reads its share of the rows, so only what the fact is worked out from is stored.
    lines = silver_order_items(_read(spark, source_dir, "retail_order_items")).drop("file_name", "ingest_timestamp", "processed_time")
    lines.write.mode("errorifexists").option("compression", "zstd").parquet(f"{path}_lines")
    stored = spark.read.schema(lines.schema).parquet(f"{path}_lines")
    return layout.write_compacted(fact_order_items(stored), path, kw["max_files"])


def partitioned_fact_write_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the order-line fact in one folder per transaction year and month."""
    return _fact_layout_job(spark, source_dir, "partitioned")


def clustered_fact_write_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the order-line fact range-clustered and sorted by customer, so files cover narrow customer ranges."""
    return _fact_layout_job(spark, source_dir, "clustered")


def repartitioned_fact_write_job(spark: SparkSession, source_dir: str, num_files: int = 16) -> DataFrame:
    """Write the order-line fact hash-distributed by customer into ``num_files`` files."""
    return _fact_layout_job(spark, source_dir, "hashed", num_files=num_files)


def compacted_fact_write_job(spark: SparkSession, source_dir: str, max_files: int = 4) -> DataFrame:
    """Rewrite the order-line fact as at most ``max_files`` files without a shuffle."""
    return _fact_layout_job(spark, source_dir, "compacted", max_files=max_files)


# ------------------------------------------------------------- governed reads

NET_SALES_DIMENSIONS = ("region", "channel", "category_name", "year", "month_name")


def net_sales_metric():
    """The governed measure net_sales: net rupee sales over allowed dimensions."""
    from terrace.operators.governance import Metric

    return Metric("net_sales", lambda: F.sum("net_amount_inr"), NET_SALES_DIMENSIONS)


def net_sales_metric_job(spark: SparkSession, source_dir: str, dimensions=("region", "channel")) -> DataFrame:
    return net_sales_metric().evaluate(star_view(spark, source_dir), dimensions)


# Example entitlements: the regions each principal may see.
REGION_ENTITLEMENTS = (("analyst_a", "West Zone"), ("analyst_a", "Other"))


def region_row_filter(sales: DataFrame, entitlements, principal: str) -> DataFrame:
    from terrace.operators.governance import row_filter

    # The planner can't tell the size of rows made from a list. Without the hint it would sort
    # all sales by region, of which there are few, so a task would hold a whole region.
    ent = F.broadcast(sales.sparkSession.createDataFrame(list(entitlements), "principal string, value string"))
    return row_filter(sales, ent, principal, "region")


def region_row_filter_job(spark: SparkSession, source_dir: str, principal: str = "analyst_a") -> DataFrame:
    """The star view rows of the regions a principal is entitled to."""
    return region_row_filter(star_view(spark, source_dir), REGION_ENTITLEMENTS, principal)


def order_item_reload_diff(items: DataFrame) -> DataFrame:
    """Order lines landed again from a reload file, with the earlier and the
    reloaded quantity and price side by side: the latest landing outside
    reload files against the latest reload landing of the same line."""
    reload = F.col("file_name").contains("/reload/")
    keys, order = ["order_id", "item_seq"], ["ingest_timestamp", "file_name"]
    cols = ["quantity", "unit_price", "file_name", "ingest_timestamp"]
    earlier = latest_per_key(items.filter(~reload), keys, order, tiebreak=True).select(*keys, *[F.col(c).alias(f"{c}_before") for c in cols])
    later = latest_per_key(items.filter(reload), keys, order, tiebreak=True).select(*keys, *[F.col(c).alias(f"{c}_after") for c in cols])
    return later.join(earlier, keys, "inner").select(
        *keys, "quantity_before", "quantity_after", "unit_price_before", "unit_price_after",
        "file_name_before", "file_name_after", "ingest_timestamp_before", "ingest_timestamp_after",
    )


def order_item_reload_diff_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_item_reload_diff(_read(spark, source_dir, "retail_order_items"))
