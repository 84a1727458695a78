"""Snowflake model: six lookups, six entity dimensions linked to them, one fact.

Typing is strict: a kept row holding a non-blank value that does not parse
fails the job.  Lookup names compare exactly (case-sensitive) and are ranked
in binary order; entity dimensions keep the first raw row of each natural
key, and links to parents come from that first row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.columns import (
    clean,
    to_date,
    to_decimal,
    to_int,
)
from dimforge.operators.keys import dense_key_by_number, dense_key_by_text, lookup_key
from dimforge.plans.catalog import Model, build_in_levels, cached_model
from dimforge.plans.entities import (
    SNOW_CUSTOMER,
    SNOW_PET,
    SNOW_PRODUCT,
    SNOW_SELLER,
    SNOW_STORE,
    SNOW_SUPPLIER,
    EntitySpec,
    entity_dimension,
    lookup_entities,
    lookup_entity,
)
from dimforge.plans.star import Sink, scratch_sink
from dimforge.sources.tables import read_raw_sales

COUNTRY_COLUMNS = ("customer_country", "seller_country", "store_country", "supplier_country")
CITY_PAIRS = (("store_city", "store_country"), ("supplier_city", "supplier_country"))
# Lookup table -> (key column, name column, raw column).
SINGLE_LOOKUPS = {
    "dim_pet_type": ("pet_type_key", "pet_type_name", "customer_pet_type"),
    "dim_product_category": (
        "product_category_key",
        "product_category_name",
        "product_category",
    ),
    "dim_pet_category": ("pet_category_key", "pet_category_name", "pet_category"),
    "dim_brand": ("brand_key", "brand_name", "product_brand"),
}
SNOW_ENTITIES = (SNOW_CUSTOMER, SNOW_SELLER, SNOW_PRODUCT, SNOW_STORE, SNOW_PET)

SNOW_FACT_COLUMNS = (
    "sale_key",
    "source_row_id",
    "source_sale_id",
    "sale_date",
    "customer_key",
    "seller_key",
    "product_key",
    "store_key",
    "pet_key",
    "sale_quantity",
    "sale_total_price",
    "sale_unit_price",
    "loaded_at",
)


def distinct_values(raw: DataFrame, columns: tuple[str, ...], name: str) -> DataFrame:
    """Distinct non-blank clean values of several columns taken together.

    One scan: the columns are exploded into one value column, then
    deduplicated with a map-side combined aggregation.
    """
    values = F.explode(F.array(*[clean(c) for c in columns])).alias(name)
    return raw.select(values).where(F.col(name).isNotNull()).distinct()


def lookup_table(raw: DataFrame, key: str, name: str, columns: tuple[str, ...]) -> DataFrame:
    """A name lookup: distinct values ranked in binary order from 1."""
    return dense_key_by_text(distinct_values(raw, columns, name), key, [name]).select(key, name)


def city_lookup(raw: DataFrame, country: DataFrame) -> DataFrame:
    """Distinct (city, country key) of stores and suppliers; a city without a
    country is dropped."""
    pair = F.explode(
        F.array(
            *[
                F.struct(clean(city).alias("city_name"), clean(ctry).alias("country_name"))
                for city, ctry in CITY_PAIRS
            ]
        )
    ).alias("p")
    pairs = (
        raw.select(pair)
        .select("p.city_name", "p.country_name")
        .where(F.col("city_name").isNotNull() & F.col("country_name").isNotNull())
        .distinct()
    )
    keyed = lookup_key(pairs, country, "country_name", "country_key")
    keyed = keyed.where(F.col("country_key").isNotNull()).select("city_name", "country_key")
    return dense_key_by_text(keyed.distinct(), "city_key", ["city_name", "country_key"]).select(
        "city_key", "city_name", "country_key"
    )


def _link(df: DataFrame, model_tables: dict, table: str, on: list[str], key: str,
          left_on: list[str], as_name: str) -> DataFrame:
    return lookup_key(
        df, model_tables[table], on, key, as_name=as_name, left_on=left_on
    )


def _entity(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    return entity_dimension(raw, spec, strict=True)


def supplier_dimension(raw: DataFrame, t: dict) -> DataFrame:
    d = _entity(raw, SNOW_SUPPLIER)
    d = _link(d, t, "dim_country", ["country_name"], "country_key",
              ["_link_supplier_country"], "supplier_country_key")
    d = _link(d, t, "dim_city", ["city_name", "country_key"], "city_key",
              ["_link_supplier_city", "supplier_country_key"], "supplier_city_key")
    return d.select(
        "supplier_key", "supplier_natural_key", "supplier_name", "supplier_contact",
        "supplier_email", "supplier_phone", "supplier_address", "supplier_city_key",
        "supplier_country_key",
    )


def store_dimension(raw: DataFrame, t: dict) -> DataFrame:
    d = _entity(raw, SNOW_STORE)
    d = _link(d, t, "dim_country", ["country_name"], "country_key",
              ["_link_store_country"], "store_country_key")
    d = _link(d, t, "dim_city", ["city_name", "country_key"], "city_key",
              ["_link_store_city", "store_country_key"], "store_city_key")
    return d.select(
        "store_key", "store_natural_key", "store_name", "store_location", "store_city_key",
        "store_state", "store_country_key", "store_phone", "store_email",
    )


def customer_dimension(raw: DataFrame, t: dict) -> DataFrame:
    d = _entity(raw, SNOW_CUSTOMER)
    d = _link(d, t, "dim_country", ["country_name"], "country_key",
              ["_link_customer_country"], "customer_country_key")
    return d.select(
        "customer_key", "customer_natural_key", "source_customer_id", "customer_first_name",
        "customer_last_name", "customer_email", "customer_age", "customer_country_key",
        "customer_postal_code",
    )


def seller_dimension(raw: DataFrame, t: dict) -> DataFrame:
    d = _entity(raw, SNOW_SELLER)
    d = _link(d, t, "dim_country", ["country_name"], "country_key",
              ["_link_seller_country"], "seller_country_key")
    d = lookup_entity(d, t["dim_store"], SNOW_STORE)
    return d.select(
        "seller_key", "seller_natural_key", "source_seller_id", "seller_first_name",
        "seller_last_name", "seller_email", "seller_country_key", "seller_postal_code",
        "store_key",
    )


def product_dimension(raw: DataFrame, t: dict) -> DataFrame:
    d = _entity(raw, SNOW_PRODUCT)
    for table, raw_col in (
        ("dim_product_category", "product_category"),
        ("dim_pet_category", "pet_category"),
        ("dim_brand", "product_brand"),
    ):
        key, name, _ = SINGLE_LOOKUPS[table]
        d = _link(d, t, table, [name], key, [f"_link_{raw_col}"], key)
    d = lookup_entity(d, t["dim_supplier"], SNOW_SUPPLIER)
    return d.select(
        "product_key", "product_natural_key", "source_product_id", "product_name",
        "product_category_key", "pet_category_key", "brand_key", "supplier_key",
        "product_price", "product_quantity", "product_weight", "product_color", "product_size",
        "product_material", "product_description", "product_rating", "product_reviews",
        "product_release_date", "product_expiry_date",
    )


def pet_dimension(raw: DataFrame, t: dict) -> DataFrame:
    d = _entity(raw, SNOW_PET)
    d = _link(d, t, "dim_pet_type", ["pet_type_name"], "pet_type_key",
              ["_link_customer_pet_type"], "pet_type_key")
    d = lookup_entity(d, t["dim_customer"], SNOW_CUSTOMER)
    return d.select("pet_key", "pet_natural_key", "pet_name", "pet_type_key", "pet_breed",
                    "customer_key")


def snow_fact(raw: DataFrame, t: dict, loaded_at=None) -> DataFrame:
    """One fact per raw row with five keys, strict measures and load time.

    The unit price divides the unrounded total (kept at ten places) and
    rounds once, half up.
    """
    total = to_decimal(clean("sale_total_price"), 28, 10, strict=True, what="sale_total_price")
    staged = raw.select(
        "source_row_id",
        to_int(clean("id"), strict=True, what="id").alias("source_sale_id"),
        to_date(clean("sale_date"), strict=True, what="sale_date").alias("sale_date"),
        to_int(clean("sale_quantity"), strict=True, what="sale_quantity").alias("sale_quantity"),
        total.alias("_total"),
        *[s.digest_expr() for s in SNOW_ENTITIES],
    )
    staged = staged.select(
        "*",
        F.round(F.col("_total"), 2).cast("decimal(12,2)").alias("sale_total_price"),
        F.round(F.try_divide(F.col("_total"), F.col("sale_quantity")), 2)
        .cast("decimal(12,2)")
        .alias("sale_unit_price"),
    ).drop("_total")
    staged = lookup_entities(staged, t, SNOW_ENTITIES)
    # Numbered last, when rows are narrow; counted in the raw rows, which joins nothing.
    staged = dense_key_by_number(staged, "sale_key", "source_row_id", 1, raw).select(
        "*",
        (F.lit(loaded_at).cast("timestamp_ntz") if loaded_at is not None
         else F.localtimestamp()).alias("loaded_at"),
    )
    return staged.select(*SNOW_FACT_COLUMNS)


# Tables in dependency order: parents before children.
SNOW_BUILD_ORDER = (
    "dim_country",
    "dim_city",
    "dim_pet_type",
    "dim_product_category",
    "dim_pet_category",
    "dim_brand",
    "dim_supplier",
    "dim_store",
    "dim_customer",
    "dim_seller",
    "dim_product",
    "dim_pet",
    "fact_sales",
)


# The same tables grouped so that each level needs only earlier levels.
SNOW_BUILD_LEVELS = (
    ("dim_country", "dim_pet_type", "dim_product_category", "dim_pet_category", "dim_brand"),
    ("dim_city", "dim_customer"),
    ("dim_supplier", "dim_store", "dim_pet"),
    ("dim_seller", "dim_product"),
    ("fact_sales",),
)


def snow_table(raw: DataFrame, name: str, t: dict) -> DataFrame:
    """The plan of one snowflake table, given its already built parents."""
    if name == "dim_country":
        return lookup_table(raw, "country_key", "country_name", COUNTRY_COLUMNS)
    if name == "dim_city":
        return city_lookup(raw, t["dim_country"])
    if name in SINGLE_LOOKUPS:
        key, col_name, raw_col = SINGLE_LOOKUPS[name]
        return lookup_table(raw, key, col_name, (raw_col,))
    builders = {
        "dim_supplier": supplier_dimension,
        "dim_store": store_dimension,
        "dim_customer": customer_dimension,
        "dim_seller": seller_dimension,
        "dim_product": product_dimension,
        "dim_pet": pet_dimension,
        "fact_sales": snow_fact,
    }
    return builders[name](raw, t)


def build_snowflake(spark: SparkSession, raw: DataFrame, sink: Sink | None = None) -> Model:
    """Build every snowflake table, parents first, each through ``sink``."""
    sink = sink or scratch_sink(spark, "snowflake")
    return build_in_levels(
        [list(level) for level in SNOW_BUILD_LEVELS],
        lambda name, tables: snow_table(raw, name, tables),
        sink,
    )


def snowflake_model(spark: SparkSession, data_dir: str) -> Model:
    """The snowflake model of ``data_dir``'s raw table, built once per session."""
    return cached_model(
        spark,
        "snowflake",
        data_dir,
        lambda: build_snowflake(spark, read_raw_sales(spark, data_dir)),
    )
