"""Star model: six independent dimensions and one fact, one row per sale line.

Typing is lenient: a value that does not parse becomes NULL, and integer
text with a fraction keeps its integer part.  Every dimension keeps the first
raw row (lowest ``source_row_id``) of each natural key and ranks natural keys
ascending for dense surrogate keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.columns import clean, to_date, to_decimal, to_int, unit_price
from dimforge.operators.keys import dense_key_by_number
from dimforge.plans.entities import STAR_BUILD_ORDER, STAR_ENTITIES, EntitySpec, entity_dimension, lookup_entities
from dimforge.plans.catalog import Model, build_in_levels, cached_model
from dimforge.sources.storage import materialize
from dimforge.sources.tables import read_raw_sales

FACT_COLUMNS = (
    "sale_key",
    "source_row_id",
    "source_sale_id",
    "sale_date",
    "customer_key",
    "seller_key",
    "product_key",
    "store_key",
    "supplier_key",
    "pet_key",
    "sale_quantity",
    "sale_total_price",
    "sale_unit_price",
)


def star_dimension(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """A star dimension over ``raw`` (lazy; nothing is computed)."""
    return entity_dimension(raw, spec, strict=False)


def sale_measures(raw: DataFrame) -> DataFrame:
    """Typed sale measures of every raw row (lenient typing).

    Columns: source_row_id, source_sale_id, sale_date, sale_quantity,
    sale_total_price decimal(18,2) and sale_unit_price, the rounded total
    over the quantity rounded half up to cents.
    """
    total = to_decimal(clean("sale_total_price"), 18, 2)
    qty = to_int(clean("sale_quantity"))
    return raw.select(
        "source_row_id",
        to_int(clean("id")).alias("source_sale_id"),
        to_date(clean("sale_date")).alias("sale_date"),
        qty.alias("sale_quantity"),
        total.alias("sale_total_price"),
    ).withColumn(
        "sale_unit_price",
        unit_price("sale_total_price", "sale_quantity").cast("decimal(18,2)"),
    )


def natural_keys(raw: DataFrame, specs: tuple[EntitySpec, ...] = STAR_ENTITIES) -> DataFrame:
    """source_row_id and each entity's natural key (NULL when not identified)."""
    return raw.select(
        "source_row_id", *[s.natural_key_expr().alias(s.natural_key) for s in specs]
    )


def star_fact(raw: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One fact per raw row: six surrogate keys, typed measures, unit price.

    Keys are resolved by left joins on natural keys, so a row whose entity is
    not identified keeps a NULL key and is never dropped.
    """
    # Measures and natural keys come from one projection of the raw scan.
    staged = raw.select(
        "source_row_id",
        to_int(clean("id")).alias("source_sale_id"),
        to_date(clean("sale_date")).alias("sale_date"),
        to_int(clean("sale_quantity")).alias("sale_quantity"),
        to_decimal(clean("sale_total_price"), 18, 2).alias("sale_total_price"),
        *[s.digest_expr() for s in STAR_ENTITIES],
    )
    staged = lookup_entities(staged, dims, STAR_ENTITIES)
    # Numbered last, when rows are narrow; counted in the raw rows, which joins nothing.
    staged = dense_key_by_number(staged, "sale_key", "source_row_id", 1, raw).withColumn(
        "sale_unit_price", unit_price("sale_total_price", "sale_quantity").cast("decimal(18,2)")
    )
    return staged.select(*FACT_COLUMNS)


Sink = Callable[[str, DataFrame], tuple[DataFrame, int]]


def scratch_sink(spark: SparkSession, label: str) -> Sink:
    """Write each table to the shared scratch area and read it back."""

    def sink(name: str, df: DataFrame) -> tuple[DataFrame, int]:
        m = materialize(spark, df, label, name, compression="zstd")
        return m.df, m.rows

    return sink


def build_star(spark: SparkSession, raw: DataFrame, sink: Sink | None = None) -> Model:
    """Build the star model: dimensions first, then the fact from them.

    Each table goes through ``sink``, which writes it and returns the
    written table, so the fact and every report read the dimensions back
    instead of recomputing them.  The default sink is the scratch area.
    """
    sink = sink or scratch_sink(spark, "star")
    specs = {spec.table: spec for spec in STAR_BUILD_ORDER}

    def plan(name: str, tables: dict) -> DataFrame:
        if name == "fact_sales":
            return star_fact(raw, tables)
        return star_dimension(raw, specs[name])

    return build_in_levels([list(specs), ["fact_sales"]], plan, sink)


def star_model(spark: SparkSession, data_dir: str) -> Model:
    """The star model of ``data_dir``'s raw table, built once per session."""
    return cached_model(
        spark, "star", data_dir, lambda: build_star(spark, read_raw_sales(spark, data_dir))
    )
