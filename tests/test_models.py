"""Star and snowflake semantics on small tables with planted edge cases."""

import pytest
from pyspark.sql import functions as F

from dimforge.operators.aggregates import pearson
from dimforge.plans import entities, snowflake
from dimforge.plans import star as star_plans
from dimforge.plans.snowflake import build_snowflake
from dimforge.plans.star import build_star
from dimforge.plans.star_reports import (
    customer_sales_mart,
    product_quality_mart,
    product_sales_mart,
    store_sales_mart,
    supplier_sales_mart,
    time_sales_mart,
)
from dimforge.plans.warehouse import StrictTypingError, load_snowflake
from dimforge.sources.storage import scratch_path
from tests.rows import raw_rows


@pytest.fixture(scope="module")
def edge_raw(spark):
    return raw_rows(
        spark,
        [
            {"customer_email": "A@X.io", "product_rating": "4.0"},
            {"customer_email": " a@x.io ", "product_rating": "2.0", "customer_age": "31"},
            {"product_brand": "acme", "product_price": "10.50"},
            {"store_name": "", "sale_total_price": "0.025", "sale_quantity": "2"},
            {"sale_quantity": "0", "store_phone": "555-2"},
            {"sale_quantity": "", "store_country": "", "sale_date": ""},
            {"customer_pet_name": "  ", "supplier_name": ""},
        ],
    )


@pytest.fixture(scope="module")
def star(spark, edge_raw):
    return build_star(spark, edge_raw)


def test_fact_keeps_every_raw_row(star):
    assert star.rows["fact_sales"] == 7
    assert star["fact_sales"].select("source_row_id").distinct().count() == 7


def test_first_row_wins_and_case_does_not_split(star):
    customers = star["dim_customer"].collect()
    assert len(customers) == 1
    assert customers[0].customer_email == "A@X.io" and customers[0].customer_age == 30


def test_text_keys_split_price_variants_and_keep_first_rating(star):
    products = star["dim_product"].orderBy("product_key").collect()
    prices = sorted(str(p.product_price) for p in products)
    assert prices == ["10.50", "10.50"]
    ratings = {str(p.product_rating) for p in products if p.brand_name == "Acme"}
    assert ratings == {"4.0000"}


def test_blank_store_keeps_fact_with_null_key(star):
    fact = star["fact_sales"].where("source_row_id = 4").first()
    assert fact.store_key is None
    assert str(fact.sale_unit_price) == "0.02"


def test_snowflake_divides_unrounded_total(spark, edge_raw):
    snow = build_snowflake(spark, edge_raw)
    fact = snow["fact_sales"].where("source_row_id = 4").first()
    assert str(fact.sale_unit_price) == "0.01"
    assert fact.loaded_at is not None
    brands = sorted(r.brand_name for r in snow["dim_brand"].collect())
    assert brands == ["Acme", "acme"]
    # A store whose country is blank loses its city link in the snowflake.
    stores = {r.store_phone: r for r in snow["dim_store"].collect()}
    assert all(r.store_city_key is None for r in stores.values() if r.store_country_key is None)


def test_marts_reconcile_with_the_fact(star):
    total = star["fact_sales"].agg(F.sum("sale_total_price")).first()[0]
    for build, col in [
        (product_sales_mart, "revenue"),
        (customer_sales_mart, "total_spent"),
        (time_sales_mart, "revenue"),
        (store_sales_mart, "revenue"),
        (supplier_sales_mart, "revenue"),
    ]:
        assert abs(build(star).agg(F.sum(col)).first()[0] - float(total)) < 1e-6


def test_store_mart_has_one_null_key_row(star):
    rows = store_sales_mart(star).where(F.col("store_key").isNull()).collect()
    assert len(rows) == 1 and rows[0].store_name == ""


def test_quality_mart_keeps_unsold_products(spark, star):
    mart = product_quality_mart(star)
    assert mart.count() == star.rows["dim_product"]


def test_correlation_treats_null_rating_as_zero(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 3), (3.0, 2), (None, 9)], "r double, s long")
    r = df.agg(pearson(F.coalesce("r", F.lit(0.0)), "s")).first()[0]
    assert round(r, 4) == -0.6825
    const = spark.createDataFrame([(2.0, 1), (2.0, 5)], "r double, s long")
    assert const.agg(pearson("r", "s")).first()[0] == 0.0


def test_strict_load_fails_before_writing(spark):
    raw = raw_rows(spark, [{"sale_quantity": "1.5"}])
    target = scratch_path(spark, "tests", "strict")
    with pytest.raises(StrictTypingError):
        load_snowflake(spark, raw, target)
    from dimforge.sources.storage import path_exists

    assert not path_exists(spark, target)


def test_only_digests_are_ranked_and_carried_through_joins(spark, edge_raw, monkeypatch):
    ranked, numbered = [], []

    def by_digest(df, *args):
        ranked.append(df.columns)
        return rank(df, *args)

    def by_number(df, *args):
        numbered.append({f.name for f in df.schema if f.dataType.simpleString() == "string"})
        return number(df, *args)

    rank, number = entities.dense_key_by_digest, star_plans.dense_key_by_number
    monkeypatch.setattr(entities, "dense_key_by_digest", by_digest)
    for plans in (star_plans, snowflake):
        monkeypatch.setattr(plans, "dense_key_by_number", by_number)
    build_star(spark, edge_raw)
    build_snowflake(spark, edge_raw)
    assert len(ranked) == 12 and all(len(columns) == 1 for columns in ranked)
    assert numbered == [set(), set()]


def test_sales_are_numbered_after_their_digests_are_gone(spark, monkeypatch):
    raw = raw_rows(spark, [{"source_row_id": i, "customer_email": f"c{i}@x.io"} for i in (4, 9, 2, 700)])
    seen = []

    def by_number(df, *args):
        seen.append({f.dataType.simpleString() for f in df.schema})
        return number(df, *args)

    number = star_plans.dense_key_by_number
    for plans in (star_plans, snowflake):
        monkeypatch.setattr(plans, "dense_key_by_number", by_number)
    for model in (build_star(spark, raw), build_snowflake(spark, raw)):
        facts = {r.source_row_id: r.sale_key for r in model["fact_sales"].collect()}
        assert facts == {2: 1, 4: 2, 9: 3, 700: 4}
    assert len(seen) == 2 and not any("binary" in types for types in seen)


@pytest.mark.parametrize("alike", [False, True])
def test_members_are_told_apart_even_if_their_hashes_are_equal(spark, monkeypatch, alike):
    raw = raw_rows(spark, [{"customer_email": f"c{i}@x.io"} for i in range(5)] + [{"customer_email": ""}])
    carried = []

    def lookup(df, *args):
        carried.append(df.schema["_customer_digest"].dataType.simpleString())
        return look_up(df, *args)

    model = build_star(spark, raw)
    look_up = entities.lookup_entity
    monkeypatch.setattr(entities, "lookup_entity", lookup)
    if alike:
        monkeypatch.setattr(entities, "digest_hash", lambda digest: F.when(digest.isNotNull(), F.lit(1).cast("long")))
    digests = raw.select("source_row_id", entities.STAR_CUSTOMER.digest_expr())
    got = entities.lookup_entities(digests, model.tables, (entities.STAR_CUSTOMER,))
    emails = got.join(model["dim_customer"], "customer_key", "left").select("source_row_id", "customer_email")
    assert {tuple(r) for r in emails.collect()} == {(i + 1, f"c{i}@x.io") for i in range(5)} | {(6, None)}
    assert carried == ["binary" if alike else "bigint"]
