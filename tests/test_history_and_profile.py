"""Customer versions, column profiles, quarantined rows and differences between the models."""

import uuid

import pytest
from pyspark.sql import functions as F

from dimforge.plans import history
from dimforge.plans.audits import profile_columns, with_failed_columns
from dimforge.plans.comparison import model_differences
from dimforge.plans.snowflake import build_snowflake
from dimforge.plans.star import build_star
from dimforge.plans.warehouse import append_snowflake, load_snowflake
from dimforge.sources.storage import read_published, scratch_path
from tests.rows import raw_rows


@pytest.mark.parametrize("stretch", [2, 1_000_000])
def test_versions_follow_load_order_across_stretches(spark, monkeypatch, stretch):
    monkeypatch.setattr(history, "ROWS_PER_STRETCH", stretch)
    ages = ["30", "30", "31", "31", "30", None]
    raw = raw_rows(spark, [{"customer_age": a} for a in ages] + [{"customer_email": " "}])
    # The later id arrives first.
    delta = raw_rows(
        spark, [{"source_row_id": 101, "customer_age": "40"}, {"source_row_id": 102, "customer_age": None}]
    )
    hours = F.when(F.col("source_row_id") == 101, "2025-01-02 10:00:00").otherwise("2025-01-01 10:00:00")
    delta = delta.withColumn("received_at", F.to_timestamp(hours))
    found = history.customer_versions(raw, delta).orderBy("version").collect()
    assert [
        (r.version, r.customer_age, r.first_source_row_id, r.last_source_row_id, r.is_current) for r in found
    ] == [(1, 30, 1, 2, False), (2, 31, 3, 4, False), (3, 30, 5, 5, False), (4, None, 6, 102, False), (5, 40, 101, 101, True)]


def test_profile_counts_clean_values(spark):
    values = [(None, None), ("", None), ("  ", None), (" b", None), ("b ", None), ("a", None), ("a", None), ("\tlong", None)]
    rows = {r.column_name: tuple(r)[1:] for r in profile_columns(
        spark.createDataFrame(values, "x string, y string"), ("x", "y")).collect()}
    assert rows == {"x": (1, 2, 2, 3, "a", 2, 5), "y": (8, 0, 0, 0, None, 0, 0)}


def test_failed_columns_cover_text_and_size(spark):
    rows = raw_rows(
        spark,
        [
            {},
            {"sale_total_price": "9999999999.994", "product_rating": "99.94", "customer_age": " "},
            {"sale_total_price": "9999999999.995", "product_rating": "99.95"},
            {"customer_age": "3000000000", "sale_date": "2/30/2025", "product_price": "$1"},
        ],
    )
    found = with_failed_columns(rows).orderBy("source_row_id").collect()
    assert [r.failed_columns for r in found] == [
        [],
        [],
        ["sale_total_price", "product_rating"],
        ["customer_age", "product_price", "sale_date"],
    ]


def test_an_oversized_price_is_set_aside_and_the_rest_loads(spark):
    target = scratch_path(spark, "tests", uuid.uuid4().hex)
    model, _ = load_snowflake(spark, raw_rows(spark, [{}]), target, check=False)
    delta = raw_rows(spark, [{"source_row_id": 50, "product_price": "12345678901.00"}, {"source_row_id": 51}])
    counts = {r.table_name: r.rows_after for r in append_snowflake(spark, model, delta, target).collect()}
    assert counts["fact_sales"] == 2
    [row] = read_published(spark, target, "quarantine").collect()
    assert (row.source_row_id, row.product_price, row.failed_columns) == (50, "12345678901.00", ["product_price"])


def test_models_differ_where_a_city_has_no_country(spark):
    raw = raw_rows(spark, [{}, {"store_name": "Far", "store_country": None}])
    found = model_differences(build_star(spark, raw), build_snowflake(spark, raw)).collect()
    assert [tuple(r) for r in found] == [(2, "store_city", "Lima", None)]


def test_an_empty_table_has_a_profile(spark):
    rows = profile_columns(raw_rows(spark, [{}]).limit(0), ("customer_email", "store_name")).collect()
    assert sorted(r[:] for r in rows) == [(c, 0, 0, 0, 0, None, 0, 0) for c in ("customer_email", "store_name")]
