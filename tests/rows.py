"""Small raw sales tables built in tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimforge.functions.columns import SALE_COLUMNS

BASE = {
    "id": "1",
    "customer_first_name": "Ann",
    "customer_last_name": "Lee",
    "customer_age": "30",
    "customer_email": "a@x.io",
    "customer_country": "Peru",
    "customer_pet_type": "cat",
    "customer_pet_name": "Tom",
    "customer_pet_breed": "Siamese",
    "seller_first_name": "Sam",
    "seller_last_name": "Ray",
    "seller_email": "s@x.io",
    "seller_country": "Chile",
    "product_name": "Bowl",
    "product_category": "Food",
    "product_price": "10.5",
    "product_quantity": "5",
    "sale_date": "1/5/2021",
    "sale_customer_id": "7",
    "sale_seller_id": "3",
    "sale_product_id": "11",
    "sale_quantity": "2",
    "sale_total_price": "21.00",
    "store_name": "Paws",
    "store_city": "Lima",
    "store_country": "Peru",
    "store_phone": "555-1",
    "pet_category": "Cats",
    "product_brand": "Acme",
    "product_rating": "4.0",
    "product_reviews": "10",
    "product_release_date": "1/1/2020",
    "product_expiry_date": "1/1/2025",
    "supplier_name": "Sup",
    "supplier_city": "Quito",
    "supplier_country": "Ecuador",
}


def raw_rows(spark: SparkSession, changes: list[dict]) -> DataFrame:
    """One raw row per dict: the base row with the given columns replaced.

    Values are made up for the tests."""
    rows = []
    for i, change in enumerate(changes, start=1):
        values = {**BASE, **change}
        rows.append((int(values.pop("source_row_id", i)), *[values.get(c) for c in SALE_COLUMNS]))
    schema = "source_row_id bigint, " + ", ".join(f"{c} string" for c in SALE_COLUMNS)
    return spark.createDataFrame(rows, schema)

