"""Audits of the raw table and of both models.

Row-count summaries, fact-to-raw reconciliation, constraint checks, exact
duplicate detection, natural-key conflicts and type validation.  Every
audit is one DataFrame; several checks are stacked with ``unionByName``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.columns import (
    SALE_COLUMNS,
    clean,
    is_valid_date,
    is_valid_decimal,
    is_valid_integer,
    to_date,
    to_decimal,
    to_int,
    unit_price,
)
from dimforge.operators.dedup import earliest_per_group, exact_duplicate_groups
from dimforge.operators.quality import duplicate_values, null_counts, orphan_count, union_all
from dimforge.plans.catalog import Model
from dimforge.plans.entities import STAR_ENTITIES
from dimforge.plans.snowflake import SINGLE_LOOKUPS, SNOW_BUILD_ORDER, snowflake_model
from dimforge.plans.star import natural_keys, star_model
from dimforge.sources.tables import read_delta_sales, read_raw_sales

RAW_NAME = "mock_data"
STAR_TABLES = (
    "dim_customer",
    "dim_seller",
    "dim_product",
    "dim_store",
    "dim_supplier",
    "dim_pet",
    "fact_sales",
)


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count"
    )


def raw_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the staged raw table, repeated rows included."""
    return read_raw_sales(spark, data_dir).agg(
        F.count(F.lit(1)).cast("bigint").alias("raw_rows")
    )


def schema_summary(raw: DataFrame, model: Model, tables: tuple[str, ...]) -> DataFrame:
    return union_all([_count(raw, RAW_NAME), *[_count(model[t], t) for t in tables]])


def star_schema_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each star table and the raw table."""
    return schema_summary(read_raw_sales(spark, data_dir), star_model(spark, data_dir), STAR_TABLES)


def snow_schema_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each snowflake table and the raw table, by table name."""
    return schema_summary(
        read_raw_sales(spark, data_dir), snowflake_model(spark, data_dir), SNOW_BUILD_ORDER
    ).orderBy("table_name")


def fact_quality(raw: DataFrame, fact: DataFrame, entities: list[str]) -> DataFrame:
    """One row reconciling the fact with the raw rows, and facts per missing link."""
    raw_rows = raw.agg(F.count(F.lit(1)).cast("bigint").alias("raw_rows"))
    fact_agg = fact.agg(
        F.count(F.lit(1)).cast("bigint").alias("fact_rows"),
        *[
            F.count_if(F.col(f"{e}_key").isNull()).cast("bigint").alias(f"rows_without_{e}")
            for e in entities
        ],
    )
    return raw_rows.crossJoin(fact_agg).select(
        "raw_rows",
        "fact_rows",
        (F.col("raw_rows") - F.col("fact_rows")).alias("not_loaded_rows"),
        *[f"rows_without_{e}" for e in entities],
    )


def star_fact_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star fact against raw rows, with facts missing each of six links."""
    return fact_quality(
        read_raw_sales(spark, data_dir),
        star_model(spark, data_dir)["fact_sales"],
        ["customer", "seller", "product", "store", "supplier", "pet"],
    )


def snow_fact_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snowflake fact against raw rows, with facts missing each of five links."""
    return fact_quality(
        read_raw_sales(spark, data_dir),
        snowflake_model(spark, data_dir)["fact_sales"],
        ["customer", "seller", "product", "store", "pet"],
    )


# ------------------------------------------------------------- constraints

STAR_ENTITY_NAMES = ("customer", "seller", "store", "supplier", "product", "pet")
SNOW_ENTITY_NAMES = ("supplier", "store", "customer", "seller", "product", "pet")
REQUIRED = {
    "customer": "customer_email",
    "seller": "seller_email",
    "store": "store_name",
    "supplier": "supplier_name",
    "product": "product_name",
    "pet": "pet_name",
}
SNOW_LOOKUPS = {
    "dim_country": ("country_key", ["country_name"]),
    "dim_city": ("city_key", ["city_name", "country_key"]),
    **{t: (k, [n]) for t, (k, n, _) in SINGLE_LOOKUPS.items()},
}


def unique_constraints(model_name: str) -> list[tuple[str, list[str]]]:
    """(table, columns) of every primary-key and unique constraint of a model."""
    out: list[tuple[str, list[str]]] = []
    if model_name == "snowflake":
        for table, (key, names) in SNOW_LOOKUPS.items():
            out += [(table, [key]), (table, names)]
    entities = STAR_ENTITY_NAMES if model_name == "star" else SNOW_ENTITY_NAMES
    for e in entities:
        out += [(f"dim_{e}", [f"{e}_key"]), (f"dim_{e}", [f"{e}_natural_key"])]
    out += [("fact_sales", ["sale_key"]), ("fact_sales", ["source_row_id"])]
    return out


def not_null_constraints(model_name: str) -> list[tuple[str, list[str]]]:
    out: list[tuple[str, list[str]]] = []
    if model_name == "snowflake":
        for table, (key, names) in SNOW_LOOKUPS.items():
            out.append((table, [key, names[0]]))
    entities = STAR_ENTITY_NAMES if model_name == "star" else SNOW_ENTITY_NAMES
    for e in entities:
        out.append((f"dim_{e}", [f"{e}_key", f"{e}_natural_key", REQUIRED[e]]))
    out.append(("fact_sales", ["sale_key", "source_row_id"]))
    return out


def reference_constraints(model_name: str) -> list[tuple[str, str, str, str]]:
    """(child table, child column, parent table, parent key) of every foreign key."""
    if model_name == "star":
        refs = [("fact_sales", f"{e}_key", f"dim_{e}", f"{e}_key") for e in
                ("customer", "seller", "product", "store", "supplier", "pet")]
    else:
        refs = [("fact_sales", f"{e}_key", f"dim_{e}", f"{e}_key") for e in
                ("customer", "seller", "product", "store", "pet")]
        refs += [
            ("dim_city", "country_key", "dim_country", "country_key"),
            ("dim_supplier", "supplier_city_key", "dim_city", "city_key"),
            ("dim_supplier", "supplier_country_key", "dim_country", "country_key"),
            ("dim_store", "store_city_key", "dim_city", "city_key"),
            ("dim_store", "store_country_key", "dim_country", "country_key"),
            ("dim_customer", "customer_country_key", "dim_country", "country_key"),
            ("dim_seller", "seller_country_key", "dim_country", "country_key"),
            ("dim_seller", "store_key", "dim_store", "store_key"),
            ("dim_product", "product_category_key", "dim_product_category",
             "product_category_key"),
            ("dim_product", "pet_category_key", "dim_pet_category", "pet_category_key"),
            ("dim_product", "brand_key", "dim_brand", "brand_key"),
            ("dim_product", "supplier_key", "dim_supplier", "supplier_key"),
            ("dim_pet", "pet_type_key", "dim_pet_type", "pet_type_key"),
            ("dim_pet", "customer_key", "dim_customer", "customer_key"),
        ]
    refs.append(("fact_sales", "source_row_id", RAW_NAME, "source_row_id"))
    return refs


def _models(spark: SparkSession, data_dir: str) -> dict[str, Model]:
    return {"star": star_model(spark, data_dir), "snowflake": snowflake_model(spark, data_dir)}


def unique_key_violations(models: dict[str, Model]) -> DataFrame:
    frames = []
    for name, model in models.items():
        for table, cols in unique_constraints(name):
            frames.append(
                duplicate_values(model[table], cols).select(
                    F.lit(name).alias("model"), F.lit(table).alias("table_name"), "*"
                )
            )
    return union_all(frames)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicated values of every primary-key and unique constraint of both models."""
    return unique_key_violations(_models(spark, data_dir))


def not_null_violations(models: dict[str, Model]) -> DataFrame:
    frames = []
    for name, model in models.items():
        for table, cols in not_null_constraints(name):
            frames.append(
                null_counts(model[table], cols).select(
                    F.lit(name).alias("model"), F.lit(table).alias("table_name"), "*"
                )
            )
    return union_all(frames)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the mandatory columns of both models (0 included)."""
    return not_null_violations(_models(spark, data_dir))


def reference_violations(models: dict[str, Model], raw: DataFrame) -> DataFrame:
    frames = []
    for name, model in models.items():
        for child, col, parent, key in reference_constraints(name):
            parent_df = raw if parent == RAW_NAME else model[parent]
            frames.append(
                orphan_count(model[child], col, parent_df, key).select(
                    F.lit(name).alias("model"),
                    F.lit(child).alias("child_table"),
                    F.lit(col).alias("child_column"),
                    "orphan_count",
                )
            )
    return union_all(frames)


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL foreign keys without a parent row, per model and column."""
    return reference_violations(_models(spark, data_dir), read_raw_sales(spark, data_dir))


# --------------------------------------------------------- raw-row audits


def find_repeated_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of raw rows equal in all fifty columns, with size and first/last ids."""
    groups = exact_duplicate_groups(
        read_raw_sales(spark, data_dir), list(SALE_COLUMNS), "source_row_id"
    )
    return groups.where(F.col("copies") >= 2).select(
        F.col("first_id").alias("first_source_row_id"),
        F.col("copies").cast("bigint"),
        F.col("last_id").alias("last_source_row_id"),
    )


def dedupe_resent_delta_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One delta row per set of rows equal in all fifty columns: the first to arrive."""
    first = earliest_per_group(
        read_delta_sales(spark, data_dir),
        list(SALE_COLUMNS),
        ["received_at", "source_row_id"],
        ["source_row_id", "received_at"],
    )
    return first.select(
        "source_row_id",
        "received_at",
        (F.col("group_size") - 1).cast("bigint").alias("resent_copies"),
    )


def natural_keys_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six star natural keys of every raw row (NULL when not identified)."""
    return natural_keys(read_raw_sales(spark, data_dir)).select(
        "source_row_id",
        "customer_natural_key",
        "seller_natural_key",
        "product_natural_key",
        "store_natural_key",
        "supplier_natural_key",
        "pet_natural_key",
    )


def clean_raw_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw text column trimmed of spaces, blanks as NULL."""
    raw = read_raw_sales(spark, data_dir)
    return raw.select("source_row_id", *[clean(c).alias(c) for c in SALE_COLUMNS])


def typed_measures(raw: DataFrame) -> DataFrame:
    """Lenient typing of the sale measures of every row."""
    typed = raw.select(
        "source_row_id",
        to_date(clean("sale_date")).alias("sale_date"),
        to_int(clean("sale_quantity")).alias("sale_quantity"),
        to_decimal(clean("sale_total_price"), 18, 2).alias("sale_total_price"),
    )
    return typed.select(
        "source_row_id",
        "sale_date",
        F.year("sale_date").cast("int").alias("sale_year"),
        F.month("sale_date").cast("int").alias("sale_month"),
        "sale_quantity",
        "sale_total_price",
        unit_price("sale_total_price", "sale_quantity").cast("decimal(18,2)").alias(
            "sale_unit_price"
        ),
    )


def type_sale_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed date, year, month, quantity, total and unit price of every raw row."""
    return typed_measures(read_raw_sales(spark, data_dir))


INTEGER_COLUMNS = (
    "customer_age",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
    "product_quantity",
    "product_reviews",
    "id",
)
DECIMAL_COLUMNS = ("product_price", "sale_total_price", "product_weight", "product_rating")
DATE_COLUMNS = ("sale_date", "product_release_date", "product_expiry_date")


def invalid_values(df: DataFrame) -> DataFrame:
    """(source_row_id, column_name, raw_value) of every value that does not parse."""
    checks = (
        [(c, is_valid_integer) for c in INTEGER_COLUMNS]
        + [(c, is_valid_decimal) for c in DECIMAL_COLUMNS]
        + [(c, is_valid_date) for c in DATE_COLUMNS]
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).alias("raw_value"),
                valid(clean(c)).alias("ok"),
            )
            for c, valid in checks
        ]
    )
    return (
        df.select("source_row_id", F.explode(entries).alias("e"))
        .where(~F.col("e.ok"))
        .select("source_row_id", "e.column_name", "e.raw_value")
    )


#: Types of the snowflake columns that hold decimals; larger numbers do not fit.
STORED_DECIMALS = {
    "product_price": "decimal(12,2)",
    "sale_total_price": "decimal(12,2)",
    "product_weight": "decimal(12,2)",
    "product_rating": "decimal(3,1)",
}


def with_failed_columns(df: DataFrame) -> DataFrame:
    """Add ``failed_columns``: the typed columns whose value does not parse or fit, in column order."""

    def fits(c: str) -> F.Column:
        value = clean(c)
        if c in INTEGER_COLUMNS:
            return is_valid_integer(value)
        if c in DATE_COLUMNS:
            return is_valid_date(value)
        stored = value.try_cast(STORED_DECIMALS[c])
        return value.isNull() | (is_valid_decimal(value) & stored.isNotNull())

    typed = [c for c in SALE_COLUMNS if c in (*INTEGER_COLUMNS, *DECIMAL_COLUMNS, *DATE_COLUMNS)]
    failed = F.array_compact(F.array(*[F.when(~fits(c), F.lit(c)) for c in typed]))
    return df.withColumn("failed_columns", failed)


def validate_delta_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delta value that does not parse for its column's type."""
    return invalid_values(read_delta_sales(spark, data_dir))


def _entity_columns() -> dict[str, list[str]]:
    return {s.entity: list(dict.fromkeys(a.source for a in s.attributes)) for s in STAR_ENTITIES}


def natural_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys whose raw rows disagree on an attribute column.

    For each (entity, key, column) with more than one distinct clean value
    (NULL is a value), the number of distinct values and the value on the
    key's first row, the one the dimension keeps.
    """
    raw = read_raw_sales(spark, data_dir)
    columns = _entity_columns()
    attrs = sorted({c for cols in columns.values() for c in cols})
    # Keys and clean values are computed once per row, then one explode
    # emits every (entity, key, column, value) of the row.
    staged = raw.select(
        "source_row_id",
        *[s.natural_key_expr().alias(f"_nk_{s.entity}") for s in STAR_ENTITIES],
        *[clean(c).alias(f"_v_{c}") for c in attrs],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(spec.entity).alias("entity"),
                F.col(f"_nk_{spec.entity}").alias("natural_key"),
                F.lit(c).alias("column_name"),
                F.col(f"_v_{c}").alias("v"),
            )
            for spec in STAR_ENTITIES
            for c in columns[spec.entity]
        ]
    )
    values = (
        staged.select("source_row_id", F.explode(entries).alias("e"))
        .where(F.col("e.natural_key").isNotNull())
        .select("e.entity", "e.natural_key", "source_row_id", "e.column_name", "e.v")
    )
    # Distinct values per key and column first (map-side combined), then count them.
    per_value = values.groupBy("entity", "natural_key", "column_name", "v").agg(
        F.min("source_row_id").alias("first_row")
    )
    return (
        per_value.groupBy("entity", "natural_key", "column_name")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("distinct_values"),
            F.min_by("v", "first_row").alias("kept_value"),
        )
        .where(F.col("distinct_values") > 1)
    )


def late_rows_by_arrival_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delta lines that arrive a week or more late, or without a sale date, by the Monday of their arrival."""
    sold = to_date(clean("sale_date"))
    late = sold.isNull() | (F.col("received_at") >= F.date_add(sold, 8))
    total = to_decimal(clean("sale_total_price"), 18, 2)
    return (
        read_delta_sales(spark, data_dir)
        .where(late)
        .groupBy(F.date_trunc("week", "received_at").cast("date").alias("arrival_week"))
        .agg(F.count(F.lit(1)).alias("late_rows"), F.sum(total).cast("decimal(28,2)").alias("revenue"))
    )


def profile_columns(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Per text column: missing, blank and padded values, and what its clean values hold.

    Rows are first counted by column and clean value, so a frequent value
    reaches the second aggregation as one row for each task.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in columns])
    per_value = (
        df.select(F.inline(values))
        .groupBy("column_name", clean("raw").alias("value"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("raw").isNull()).alias("nulls"),
            F.count_if(F.trim("raw") != F.col("raw")).alias("padded"),
        )
    )
    # One row for each column, so that an empty table has a profile too.
    named = df.sparkSession.createDataFrame([(c, 0, 0, 0) for c in columns], "column_name string, rows bigint, nulls bigint, padded bigint")
    per_value = per_value.unionByName(named.withColumn("value", F.lit(None).cast("string")))
    present = F.col("value").isNotNull()
    top = F.min(F.when(present, F.struct((-F.col("rows")).alias("order"), "value", "rows")))
    return per_value.groupBy("column_name").agg(
        F.sum("nulls").alias("null_rows"),
        F.sum(F.when(present, 0).otherwise(F.col("rows") - F.col("nulls"))).alias("blank_rows"),
        F.sum(F.when(present, F.col("padded")).otherwise(0)).alias("padded_rows"),
        F.count("value").alias("distinct_values"),
        top["value"].alias("top_value"),
        F.coalesce(top["rows"], F.lit(0)).cast("bigint").alias("top_rows"),
        F.coalesce(F.max(F.char_length("value")), F.lit(0)).alias("longest_value"),
    )


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the 50 text columns of the raw table."""
    return profile_columns(read_raw_sales(spark, data_dir), SALE_COLUMNS)
