"""The models as databases: their tables, and reports as views, under names for SQL.

A model's tables are views over its live files, which :func:`register_model`
points at the newest build.  The report views are stored as SQL over those names, so
they give the new data as soon as the tables do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.quality import union_all
from dimforge.sources.storage import model_segments, segment_path

RAW_NAME = "mock_data"

SALES = "CAST(SUM(n) AS BIGINT) AS sales_count"
REVENUE = "CAST(ROUND(SUM(r), 2) AS DECIMAL(28,2)) AS"
# Twelve places, so that rounding to cents afterwards is right.
MEAN = "CAST(ROUND(TRY_DIVIDE(CAST(SUM(r) AS DECIMAL(30,4)), SUM(rn)), 2) AS DECIMAL(28,2)) AS"


def _items(name: str) -> str:
    return f"CAST(SUM(q) AS BIGINT) AS {name}"


def _report(by: str, joins: str, labels: str, measures: list[str], first: str | None) -> str:
    """Sales by labels: the fact is added up by key before it is joined; highest ``first``, then by label."""
    totals = "COUNT(*) AS n, SUM(sale_quantity) AS q, SUM(sale_total_price) AS r, COUNT(sale_total_price) AS rn"
    order = [f"{first} DESC NULLS FIRST"] if first else []
    order += [f"{label} ASC NULLS LAST" for label in labels.split(", ")]
    return (
        f"SELECT {', '.join([labels, *measures])} FROM (SELECT {by}, {totals} FROM {{db}}.fact_sales GROUP BY ALL) AS sales "
        f"{joins} GROUP BY {labels} ORDER BY {', '.join(order)}"
    )


def _summary(tables: list[str]) -> str:
    parts = [f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {{db}}.{t}" for t in (RAW_NAME, *tables)]
    return " UNION ALL ".join(parts)


def _quality(links: list[str]) -> str:
    missing = [f"COUNT_IF({e}_key IS NULL) AS rows_without_{e}" for e in links]
    columns = ", ".join(f"rows_without_{e}" for e in links)
    return (
        f"SELECT raw_rows, fact_rows, raw_rows - fact_rows AS not_loaded_rows, {columns} "
        f"FROM (SELECT COUNT(*) AS raw_rows FROM {{db}}.{RAW_NAME}) "
        f"CROSS JOIN (SELECT COUNT(*) AS fact_rows, {', '.join(missing)} FROM {{db}}.fact_sales)"
    )


SOLD = [SALES, _items("items_sold"), f"{REVENUE} revenue"]
CUSTOMER = "customer_email, customer_first_name, customer_last_name, customer_country"
ENTITIES = ["customer", "seller", "product", "store", "supplier", "pet"]
LOOKUPS = ["brand", "city", "country", "pet_category", "pet_type", "product_category"]

#: SQL of every report view by model; {db} stands for the model's database.
VIEWS = {
    "star": {
        "view_schema_summary": _summary([*[f"dim_{e}" for e in ENTITIES], "fact_sales"]),
        "view_fact_quality": _quality(ENTITIES),
        "view_top_products": _report(
            "product_key", "JOIN {db}.dim_product USING (product_key)", "product_name, product_category_name, brand_name",
            [_items("total_quantity"), f"{REVENUE} revenue"], "total_quantity",
        ),
        "view_top_customers": _report(
            "customer_key", "JOIN {db}.dim_customer USING (customer_key)", CUSTOMER,
            [f"{REVENUE} total_spent", f"{MEAN} avg_check"], "total_spent",
        ),
        "view_sales_by_month": _report(
            "YEAR(sale_date) AS sale_year, MONTH(sale_date) AS sale_month", "", "sale_year, sale_month",
            [SALES, f"{REVENUE} revenue", f"{MEAN} avg_order_value"], None,
        ),
        "view_revenue_by_product_category": _report(
            "product_key", "JOIN {db}.dim_product USING (product_key)", "product_category_name, pet_category_name", SOLD, "revenue"
        ),
        "view_supplier_sales": _report(
            "supplier_key", "JOIN {db}.dim_supplier USING (supplier_key)", "supplier_name, supplier_country", SOLD, "revenue"
        ),
        "view_store_sales": _report(
            "store_key", "JOIN {db}.dim_store USING (store_key)", "store_name, store_city, store_country", SOLD, "revenue"
        ),
    },
    "snowflake": {
        "view_schema_summary": _summary([f"dim_{e}" for e in (*ENTITIES, *LOOKUPS)] + ["fact_sales"]) + " ORDER BY table_name",
        "view_fact_quality": _quality([e for e in ENTITIES if e != "supplier"]),
        "view_revenue_by_store_country": _report(
            "store_key", "JOIN {db}.dim_store USING (store_key) JOIN {db}.dim_country ON store_country_key = country_key",
            "country_name", SOLD, "revenue",
        ),
        "view_revenue_by_brand": _report(
            "product_key", "JOIN {db}.dim_product USING (product_key) JOIN {db}.dim_brand USING (brand_key)", "brand_name", SOLD, "revenue"
        ),
        "view_revenue_by_product_category": _report(
            "product_key",
            "JOIN {db}.dim_product USING (product_key) LEFT JOIN {db}.dim_product_category USING (product_category_key) "
            "LEFT JOIN {db}.dim_pet_category USING (pet_category_key)",
            "product_category_name, pet_category_name", SOLD, "revenue",
        ),
        "view_top_customers": _report(
            "customer_key",
            "JOIN {db}.dim_customer USING (customer_key) LEFT JOIN "
            "(SELECT country_key, country_name AS customer_country FROM {db}.dim_country) ON customer_country_key = country_key",
            CUSTOMER, [SALES, _items("items_bought"), f"{REVENUE} revenue"], "revenue",
        ),
        "view_revenue_by_pet_type": _report(
            "pet_key", "JOIN {db}.dim_pet USING (pet_key) JOIN {db}.dim_pet_type USING (pet_type_key)", "pet_type_name", SOLD, "revenue"
        ),
    },
}


def register_model(spark: SparkSession, model: str, target: str, raw_paths: list[str], database: str | None = None) -> None:
    """Make the live tables under ``target`` and all report views of a ``model`` those of a database.

    ``model`` is ``star`` or ``snowflake`` and names the database too unless
    another is given.  ``raw_paths`` hold the raw table, there ``mock_data``.
    Call it after each rebuild; views that exist are replaced.
    """
    db = database or model
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    files = {name: [segment_path(target, name, s) for s in segments] for name, segments in model_segments(spark, target).items()}
    for name, paths in {**files, RAW_NAME: raw_paths}.items():
        parts = " UNION ALL ".join(f"SELECT * FROM parquet.`{path}`" for path in paths)
        spark.sql(f"CREATE OR REPLACE VIEW {db}.{name} AS {parts}")
    for name, query in VIEWS[model].items():
        spark.sql(f"CREATE OR REPLACE VIEW {db}.{name} AS {query.format(db=db)}")


def view_sizes(spark: SparkSession, databases: dict[str, str]) -> DataFrame:
    """Read every report view by name and count its rows: model, view_name, row_count."""
    return union_all(
        [
            spark.table(f"{databases[model]}.{name}")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(model).alias("model"), F.lit(name).alias("view_name"), "row_count")
            for model, views in VIEWS.items()
            for name in views
        ]
    )
