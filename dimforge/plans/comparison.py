"""Differences between what the star and the snowflake model say of the same sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.plans.catalog import Model
from dimforge.plans.snowflake import snowflake_model
from dimforge.plans.star import star_model

ATTRIBUTES = (
    "sale_unit_price",
    "product_rating",
    "product_reviews",
    "seller_country",
    "store_city",
    "supplier_name",
    "supplier_city",
)
NUMBERS = ("sale_unit_price", "product_rating", "product_reviews")


def _plain(name: str) -> Column:
    """A value as text; decimals lose the zeros that end their fraction."""
    text = F.col(name).cast("string")
    if name not in NUMBERS:
        return text
    return F.when(text.contains("."), F.regexp_replace(text, r"\.?0+$", "")).otherwise(text)


def _described(fact: DataFrame, sides: list[tuple[str, DataFrame]]) -> DataFrame:
    """``source_row_id`` and the attributes as text, each side left-joined by its key."""
    for key, side in sides:
        fact = fact.join(side, key, "left")
    return fact.select("source_row_id", *[_plain(c).alias(c) for c in ATTRIBUTES])


def star_values(m: Model) -> DataFrame:
    return _described(
        m["fact_sales"],
        [
            ("product_key", m["dim_product"].select("product_key", "product_rating", "product_reviews")),
            ("seller_key", m["dim_seller"].select("seller_key", "seller_country")),
            ("store_key", m["dim_store"].select("store_key", "store_city")),
            ("supplier_key", m["dim_supplier"].select("supplier_key", "supplier_name", "supplier_city")),
        ],
    )


def snowflake_values(m: Model) -> DataFrame:
    """The same attributes through the snowflake's longer paths; products lead to suppliers."""

    def named(table: str, key: str, name: str, as_key: str, as_name: str) -> DataFrame:
        return m[table].select(F.col(key).alias(as_key), F.col(name).alias(as_name))

    supplier_city = named("dim_city", "city_key", "city_name", "supplier_city_key", "supplier_city")
    suppliers = m["dim_supplier"].join(supplier_city, "supplier_city_key", "left")
    suppliers = suppliers.select("supplier_key", "supplier_name", "supplier_city")
    products = m["dim_product"].select("product_key", "product_rating", "product_reviews", "supplier_key")
    store_city = named("dim_city", "city_key", "city_name", "store_city_key", "store_city")
    stores = m["dim_store"].join(store_city, "store_city_key", "left").select("store_key", "store_city")
    country = named("dim_country", "country_key", "country_name", "seller_country_key", "seller_country")
    sellers = m["dim_seller"].join(country, "seller_country_key", "left").select("seller_key", "seller_country")
    return _described(
        m["fact_sales"],
        [
            ("product_key", products.join(suppliers, "supplier_key", "left").drop("supplier_key")),
            ("seller_key", sellers),
            ("store_key", stores),
        ],
    )


def model_differences(star: Model, snowflake: Model) -> DataFrame:
    """One row for each sale and attribute on which the models disagree."""
    s, w = star_values(star).alias("s"), snowflake_values(snowflake).alias("w")
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("attribute"),
                F.col(f"s.{c}").alias("star_value"),
                F.col(f"w.{c}").alias("snowflake_value"),
            )
            for c in ATTRIBUTES
        ]
    )
    differing = F.filter(pairs, lambda p: ~p["star_value"].eqNullSafe(p["snowflake_value"]))
    return s.join(w, "source_row_id").select("source_row_id", F.inline(differing))


def compare_star_and_snowflake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales that the two models of the raw table report differently."""
    return model_differences(star_model(spark, data_dir), snowflake_model(spark, data_dir))
