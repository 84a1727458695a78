"""Star model tables, analytic views, report marts and top-k reports.

Each public function takes ``(spark, data_dir)``: it reads the raw sales
table under ``data_dir``, builds (once per session) the star model, and
returns the report as a DataFrame.  Views inner-join and group by labels,
so facts without a key drop out and namesakes merge; marts left-join and
group by surrogate key, so every fact is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.aggregates import (
    exact_mean,
    items,
    mean_total,
    merged_totals,
    partial_totals,
    pearson,
    revenue,
    sales_count,
)
from dimforge.plans.catalog import Model
from dimforge.plans.star import star_model

# ------------------------------------------------------------------ tables


def star_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers: first-seen attributes per (customer id, e-mail) key."""
    return star_model(spark, data_dir)["dim_customer"]


def star_dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers, independent of the store they sell in."""
    return star_model(spark, data_dir)["dim_seller"]


def star_dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores with their geography inline."""
    return star_model(spark, data_dir)["dim_store"]


def star_dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers with their geography inline."""
    return star_model(spark, data_dir)["dim_supplier"]


def star_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products keyed on fourteen product columns, typed attributes."""
    return star_model(spark, data_dir)["dim_product"]


def star_dim_pet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pets; the owner is part of the key but not a column."""
    return star_model(spark, data_dir)["dim_pet"]


def star_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact per raw row with six surrogate keys and typed measures."""
    return star_model(spark, data_dir)["fact_sales"]


# ------------------------------------------------------------------- views


def _dim(model: Model, table: str, *cols: str) -> DataFrame:
    return model[table].select(*cols)


def _by_labels(
    model: Model, table: str, key: str, labels: list[str], extra_keys: list[str] = ()
) -> DataFrame:
    """Fact totals per ``labels`` of one dimension, inner join on ``key``.

    Aggregates the fact by key first, then joins the per-key totals to the
    dimension and merges the groups that share labels.
    """
    fact = model["fact_sales"].where(F.col(key).isNotNull())
    per_key = partial_totals(fact, [key, *extra_keys])
    joined = per_key.join(_dim(model, table, key, *labels), key, "inner")
    return joined.groupBy(*labels, *extra_keys).agg(*merged_totals())


def _desc_nulls_first(col: str, *ties: str) -> list:
    return [F.col(col).desc_nulls_first(), *[F.col(t).asc_nulls_last() for t in ties]]


def top_products_view(model: Model) -> DataFrame:
    labels = ["product_name", "product_category_name", "brand_name"]
    g = _by_labels(model, "dim_product", "product_key", labels)
    return g.select(*labels, items("total_quantity"), revenue()).orderBy(
        *_desc_nulls_first("total_quantity", *labels)
    )


def star_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and revenue per product name, category and brand, by quantity."""
    return top_products_view(star_model(spark, data_dir))


def star_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spend and average check per customer identity, by spend."""
    labels = ["customer_email", "customer_first_name", "customer_last_name", "customer_country"]
    g = _by_labels(star_model(spark, data_dir), "dim_customer", "customer_key", labels)
    return g.select(*labels, revenue("total_spent"), mean_total("avg_check")).orderBy(
        *_desc_nulls_first("total_spent", *labels)
    )


def with_year_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn("sale_year", F.year("sale_date").cast("int")).withColumn(
        "sale_month", F.month("sale_date").cast("int")
    )


def star_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales count, revenue and average order value per calendar month."""
    fact = with_year_month(star_model(spark, data_dir)["fact_sales"])
    g = partial_totals(fact, ["sale_year", "sale_month"])
    return g.select(
        "sale_year", "sale_month", sales_count(), revenue(), mean_total("avg_order_value")
    ).orderBy(F.col("sale_year").asc_nulls_last(), F.col("sale_month").asc_nulls_last())


def category_view(model: Model) -> DataFrame:
    labels = ["product_category_name", "pet_category_name"]
    g = _by_labels(model, "dim_product", "product_key", labels)
    return g.select(*labels, sales_count(), items("items_sold"), revenue()).orderBy(
        *_desc_nulls_first("revenue", *labels)
    )


def star_revenue_by_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per product category and pet category, NULL categories kept."""
    return category_view(star_model(spark, data_dir))


def star_supplier_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per supplier name and country."""
    labels = ["supplier_name", "supplier_country"]
    g = _by_labels(star_model(spark, data_dir), "dim_supplier", "supplier_key", labels)
    return g.select(*labels, sales_count(), items("items_sold"), revenue()).orderBy(
        *_desc_nulls_first("revenue", *labels)
    )


def star_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per store name, city and country; namesake stores merge."""
    labels = ["store_name", "store_city", "store_country"]
    g = _by_labels(star_model(spark, data_dir), "dim_store", "store_key", labels)
    return g.select(*labels, sales_count(), items("items_sold"), revenue()).orderBy(
        *_desc_nulls_first("revenue", *labels)
    )


def revenue_by_store_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per store country and sale month (store dimension x calendar)."""
    model = star_model(spark, data_dir)
    fact = with_year_month(model["fact_sales"]).where(F.col("store_key").isNotNull())
    per_key = partial_totals(fact, ["store_key", "sale_year", "sale_month"])
    joined = per_key.join(_dim(model, "dim_store", "store_key", "store_country"), "store_key")
    g = joined.groupBy("store_country", "sale_year", "sale_month").agg(*merged_totals())
    return g.select(
        "store_country", "sale_year", "sale_month", sales_count(), items("items_sold"), revenue()
    )


def supplier_pet_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per supplier country and pet category of the product sold."""
    model = star_model(spark, data_dir)
    fact = model["fact_sales"].where(
        F.col("supplier_key").isNotNull() & F.col("product_key").isNotNull()
    )
    per_key = partial_totals(fact, ["supplier_key", "product_key"])
    joined = per_key.join(
        _dim(model, "dim_supplier", "supplier_key", "supplier_country"), "supplier_key"
    ).join(_dim(model, "dim_product", "product_key", "pet_category_name"), "product_key")
    g = joined.groupBy("supplier_country", "pet_category_name").agg(*merged_totals())
    return g.select(
        "supplier_country", "pet_category_name", sales_count(), items("items_sold"), revenue()
    )


# ------------------------------------------------------------------- marts


def _label(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit("")).alias(col)


def _per_key_left(model: Model, table: str, key: str, cols: list[str]) -> DataFrame:
    """Fact totals per surrogate key (NULL key included) with dimension columns."""
    per_key = partial_totals(model["fact_sales"], [key])
    return per_key.join(_dim(model, table, key, *cols), key, "left")


def product_sales_mart(model: Model) -> DataFrame:
    g = _per_key_left(
        model,
        "dim_product",
        "product_key",
        ["product_name", "product_category_name", "brand_name", "product_rating", "product_reviews"],
    )
    return g.select(
        F.col("product_key").cast("int"),
        _label("product_name"),
        _label("product_category_name"),
        _label("brand_name"),
        sales_count(),
        items("total_quantity"),
        revenue(as_double=True),
        F.round(F.col("product_rating"), 2).cast("double").alias("avg_rating"),
        F.coalesce(F.col("product_reviews").cast("bigint"), F.lit(0).cast("bigint")).alias(
            "product_reviews"
        ),
    )


def customer_sales_mart(model: Model) -> DataFrame:
    labels = ["customer_first_name", "customer_last_name", "customer_email", "customer_country"]
    g = _per_key_left(model, "dim_customer", "customer_key", labels)
    return g.select(
        F.col("customer_key").cast("int"),
        *[_label(c) for c in labels],
        sales_count(),
        items("items_bought"),
        revenue("total_spent", as_double=True),
        mean_total("avg_check", as_double=True),
    )


def time_sales_mart(model: Model) -> DataFrame:
    g = partial_totals(with_year_month(model["fact_sales"]), ["sale_year", "sale_month"])
    return g.select(
        "sale_year",
        "sale_month",
        sales_count(),
        items("items_sold"),
        revenue(as_double=True),
        mean_total("avg_order_value", as_double=True),
    )


def store_sales_mart(model: Model) -> DataFrame:
    labels = ["store_name", "store_city", "store_country"]
    g = _per_key_left(model, "dim_store", "store_key", labels)
    return g.select(
        F.col("store_key").cast("int"),
        *[_label(c) for c in labels],
        sales_count(),
        items("items_sold"),
        revenue(as_double=True),
        mean_total("avg_check", as_double=True),
    )


def supplier_sales_mart(model: Model) -> DataFrame:
    """Per supplier; list price averaged over the supplier's sale rows."""
    per_pair = partial_totals(model["fact_sales"], ["supplier_key", "product_key"])
    priced = per_pair.join(
        _dim(model, "dim_product", "product_key", "product_price"), "product_key", "left"
    )
    g = priced.groupBy("supplier_key").agg(
        *merged_totals(),
        F.sum(F.col("product_price") * F.col("_n")).alias("_price_sum"),
        F.sum(F.when(F.col("product_price").isNotNull(), F.col("_n"))).alias("_price_n"),
    )
    g = g.join(
        _dim(model, "dim_supplier", "supplier_key", "supplier_name", "supplier_country"),
        "supplier_key",
        "left",
    )
    return g.select(
        F.col("supplier_key").cast("int"),
        _label("supplier_name"),
        _label("supplier_country"),
        sales_count(),
        items("items_sold"),
        revenue(as_double=True),
        F.round(exact_mean("_price_sum", "_price_n"), 2)
        .cast("double")
        .alias("avg_product_price"),
    )


def product_quality_mart(model: Model) -> DataFrame:
    """Every product with its own rating and reviews, sales totals and one
    table-wide correlation of rating (NULL as 0) with items sold."""
    fact = model["fact_sales"].where(F.col("product_key").isNotNull())
    per_key = partial_totals(fact, ["product_key"])
    products = model["dim_product"].select(
        "product_key", "product_name", "product_category_name", "product_rating", "product_reviews"
    )
    rows = products.join(per_key, "product_key", "left").select(
        F.col("product_key").cast("int"),
        _label("product_name"),
        _label("product_category_name"),
        F.col("product_rating").cast("double").alias("avg_rating"),
        F.col("product_reviews").cast("bigint").alias("total_reviews"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("sales_count"),
        F.coalesce(F.col("_q"), F.lit(0)).cast("bigint").alias("items_sold"),
        F.coalesce(F.round(F.col("_r"), 2), F.lit(0)).cast("double").alias("revenue"),
    )
    # One aggregate row, broadcast to every product row.
    corr = rows.agg(
        F.round(pearson(F.coalesce(F.col("avg_rating"), F.lit(0.0)), "items_sold"), 6).alias(
            "rating_sales_correlation"
        )
    )
    return rows.crossJoin(F.broadcast(corr))


def report_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product sales mart (sort key: total_quantity, revenue, product_key)."""
    return product_sales_mart(star_model(spark, data_dir))


def report_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer sales mart (sort key: total_spent, customer_key)."""
    return customer_sales_mart(star_model(spark, data_dir))


def report_time_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales mart (sort key: sale_year, sale_month)."""
    return time_sales_mart(star_model(spark, data_dir))


def report_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-store sales mart (sort key: revenue, store_key)."""
    return store_sales_mart(star_model(spark, data_dir))


def report_supplier_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-supplier sales mart (sort key: revenue, supplier_key)."""
    return supplier_sales_mart(star_model(spark, data_dir))


def report_product_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product quality mart (sort key: avg_rating, product_key)."""
    return product_quality_mart(star_model(spark, data_dir))


# Mart name -> (builder, sort key, revenue column).
MARTS = {
    "report_product_sales": (
        product_sales_mart,
        ["total_quantity", "revenue", "product_key"],
        "revenue",
    ),
    "report_customer_sales": (customer_sales_mart, ["total_spent", "customer_key"], "total_spent"),
    "report_time_sales": (time_sales_mart, ["sale_year", "sale_month"], "revenue"),
    "report_store_sales": (store_sales_mart, ["revenue", "store_key"], "revenue"),
    "report_supplier_sales": (supplier_sales_mart, ["revenue", "supplier_key"], "revenue"),
    "report_product_quality": (product_quality_mart, ["avg_rating", "product_key"], "revenue"),
}

#: The columns that each published mart promises its readers.
MART_SCHEMAS = {
    "report_product_sales": "product_key int, product_name string, product_category_name string, brand_name string, "
    "sales_count bigint, total_quantity bigint, revenue double, avg_rating double, product_reviews bigint",
    "report_customer_sales": "customer_key int, customer_first_name string, customer_last_name string, "
    "customer_email string, customer_country string, sales_count bigint, items_bought bigint, total_spent double, avg_check double",
    "report_time_sales": "sale_year int, sale_month int, sales_count bigint, items_sold bigint, revenue double, avg_order_value double",
    "report_store_sales": "store_key int, store_name string, store_city string, store_country string, "
    "sales_count bigint, items_sold bigint, revenue double, avg_check double",
    "report_supplier_sales": "supplier_key int, supplier_name string, supplier_country string, "
    "sales_count bigint, items_sold bigint, revenue double, avg_product_price double",
    "report_product_quality": "product_key int, product_name string, product_category_name string, avg_rating double, "
    "total_reviews bigint, sales_count bigint, items_sold bigint, revenue double, rating_sales_correlation double",
}

# ------------------------------------------------------------------- top-k


def _top(df: DataFrame, k: int, by: str, key: str, cols: list[str]) -> DataFrame:
    return df.orderBy(F.col(by).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k).select(
        *cols
    )


def top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best-selling products by quantity."""
    return _top(
        report_product_sales(spark, data_dir),
        k,
        "total_quantity",
        "product_key",
        ["product_key", "product_name", "product_category_name", "total_quantity", "revenue"],
    )


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k customers with the highest total spend."""
    return _top(
        report_customer_sales(spark, data_dir),
        k,
        "total_spent",
        "customer_key",
        ["customer_key", "customer_email", "total_spent", "avg_check"],
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and average order value per month, in date order."""
    return (
        report_time_sales(spark, data_dir)
        .select("sale_year", "sale_month", "revenue", "avg_order_value")
        .orderBy(F.col("sale_year").asc_nulls_last(), F.col("sale_month").asc_nulls_last())
    )


def top_stores(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k stores with the highest revenue."""
    return _top(
        report_store_sales(spark, data_dir),
        k,
        "revenue",
        "store_key",
        ["store_key", "store_name", "store_city", "store_country", "revenue", "avg_check"],
    )


def top_suppliers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k suppliers with the highest revenue."""
    return _top(
        report_supplier_sales(spark, data_dir),
        k,
        "revenue",
        "supplier_key",
        ["supplier_key", "supplier_name", "supplier_country", "revenue", "avg_product_price"],
    )


def top_rated_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k highest-rated products with reviews and the rating-sales correlation."""
    return _top(
        report_product_quality(spark, data_dir),
        k,
        "avg_rating",
        "product_key",
        [
            "product_key",
            "product_name",
            "product_category_name",
            "avg_rating",
            "total_reviews",
            "rating_sales_correlation",
        ],
    )

