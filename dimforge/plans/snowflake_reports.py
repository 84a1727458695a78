"""Snowflake model tables, analytic views and their top-k reports.

Views walk fact -> entity -> lookup with inner joins (left joins where a
missing lookup must stay as a NULL group), aggregate the fact by surrogate
key before joining, and order by revenue descending with NULL first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.aggregates import items, merged_totals, partial_totals, revenue, sales_count
from dimforge.plans.catalog import Model
from dimforge.plans.snowflake import snowflake_model


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return snowflake_model(spark, data_dir)[name]


def snow_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries named by customers, sellers, stores or suppliers."""
    return _t(spark, data_dir, "dim_country")


def snow_dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and supplier cities with their country key."""
    return _t(spark, data_dir, "dim_city")


def snow_dim_pet_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pet types."""
    return _t(spark, data_dir, "dim_pet_type")


def snow_dim_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product categories."""
    return _t(spark, data_dir, "dim_product_category")


def snow_dim_pet_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pet categories."""
    return _t(spark, data_dir, "dim_pet_category")


def snow_dim_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands, case-sensitive."""
    return _t(spark, data_dir, "dim_brand")


def snow_dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers linked to city and country."""
    return _t(spark, data_dir, "dim_supplier")


def snow_dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores linked to city and country."""
    return _t(spark, data_dir, "dim_store")


def snow_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with typed id and age, linked to country."""
    return _t(spark, data_dir, "dim_customer")


def snow_dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers at a store, linked to country and to their first row's store."""
    return _t(spark, data_dir, "dim_seller")


def snow_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products from a supplier, linked to category, pet category, brand, supplier."""
    return _t(spark, data_dir, "dim_product")


def snow_dim_pet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pets linked to pet type and owning customer."""
    return _t(spark, data_dir, "dim_pet")


def snow_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact per raw row with five keys, strict measures and load time."""
    return _t(spark, data_dir, "fact_sales")


def _side(m: Model, table: str, *cols: str) -> DataFrame:
    return m[table].select(*cols)


def _per_key(m: Model, key: str) -> DataFrame:
    fact = m["fact_sales"].where(F.col(key).isNotNull())
    return partial_totals(fact, [key])


def _finish(g: DataFrame, labels: list[str], qty_name: str = "items_sold") -> DataFrame:
    out = g.groupBy(*labels).agg(*merged_totals())
    return out.select(*labels, sales_count(), items(qty_name), revenue()).orderBy(
        F.col("revenue").desc_nulls_first(), *[F.col(c).asc_nulls_last() for c in labels]
    )


def store_country_view(m: Model) -> DataFrame:
    g = (
        _per_key(m, "store_key")
        .join(_side(m, "dim_store", "store_key", "store_country_key"), "store_key")
        .join(
            _side(m, "dim_country", "country_key", "country_name").withColumnRenamed(
                "country_key", "store_country_key"
            ),
            "store_country_key",
        )
    )
    return _finish(g, ["country_name"])


def brand_view(m: Model) -> DataFrame:
    g = (
        _per_key(m, "product_key")
        .join(_side(m, "dim_product", "product_key", "brand_key"), "product_key")
        .join(_side(m, "dim_brand", "brand_key", "brand_name"), "brand_key")
    )
    return _finish(g, ["brand_name"])


def product_category_view(m: Model) -> DataFrame:
    g = (
        _per_key(m, "product_key")
        .join(
            _side(m, "dim_product", "product_key", "product_category_key", "pet_category_key"),
            "product_key",
        )
        .join(
            _side(m, "dim_product_category", "product_category_key", "product_category_name"),
            "product_category_key",
            "left",
        )
        .join(
            _side(m, "dim_pet_category", "pet_category_key", "pet_category_name"),
            "pet_category_key",
            "left",
        )
    )
    return _finish(g, ["product_category_name", "pet_category_name"])


def top_customers_view(m: Model) -> DataFrame:
    g = (
        _per_key(m, "customer_key")
        .join(
            _side(
                m,
                "dim_customer",
                "customer_key",
                "customer_email",
                "customer_first_name",
                "customer_last_name",
                "customer_country_key",
            ),
            "customer_key",
        )
        .join(
            _side(m, "dim_country", "country_key", "country_name").select(
                F.col("country_key").alias("customer_country_key"),
                F.col("country_name").alias("customer_country"),
            ),
            "customer_country_key",
            "left",
        )
    )
    labels = ["customer_email", "customer_first_name", "customer_last_name", "customer_country"]
    return _finish(g, labels, "items_bought")


def pet_type_view(m: Model) -> DataFrame:
    g = (
        _per_key(m, "pet_key")
        .join(_side(m, "dim_pet", "pet_key", "pet_type_key"), "pet_key")
        .join(_side(m, "dim_pet_type", "pet_type_key", "pet_type_name"), "pet_type_key")
    )
    return _finish(g, ["pet_type_name"])


def snow_revenue_by_store_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per store country."""
    return store_country_view(snowflake_model(spark, data_dir))


def snow_revenue_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per brand; products without a brand drop out."""
    return brand_view(snowflake_model(spark, data_dir))


def snow_revenue_by_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per product category and pet category, NULL categories kept."""
    return product_category_view(snowflake_model(spark, data_dir))


def snow_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per customer identity (e-mail, names, country), all customers."""
    return top_customers_view(snowflake_model(spark, data_dir))


def snow_revenue_by_pet_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per pet type."""
    return pet_type_view(snowflake_model(spark, data_dir))


def _first(df: DataFrame, k: int, ties: list[str]) -> DataFrame:
    return df.orderBy(
        F.col("revenue").desc_nulls_first(), *[F.col(c).asc_nulls_last() for c in ties]
    ).limit(k)


def top_store_countries(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The first k store countries by revenue."""
    return _first(snow_revenue_by_store_country(spark, data_dir), k, ["country_name"])


def top_brands(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The first k brands by revenue."""
    return _first(snow_revenue_by_brand(spark, data_dir), k, ["brand_name"])


def top_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The first k (product category, pet category) pairs by revenue."""
    return _first(
        snow_revenue_by_product_category(spark, data_dir),
        k,
        ["product_category_name", "pet_category_name"],
    )
