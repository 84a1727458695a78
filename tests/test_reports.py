"""Every report, mart and dimension over four sales lines, against values worked out by hand.

The lines are made up: Ann buys a bowl and a bone at Paws, Bo a bowl at Tails
and a leash that has no brand, category, rating, date or store.
"""

import uuid
from decimal import Decimal

import pytest

from dimforge.plans import audits, star_reports
from dimforge.plans import snowflake_reports as snow
from dimforge.plans.catalog import Model
from dimforge.plans.star import star_model
from dimforge.plans.star_reports import MART_SCHEMAS, product_quality_mart
from dimforge.sources.storage import scratch_path
from tests.rows import raw_rows

BO = {
    "sale_customer_id": "8", "customer_email": "b@x.io", "customer_first_name": "Bo", "customer_last_name": "Kim",
    "customer_age": "40", "customer_country": "Chile", "customer_pet_name": "Rex", "customer_pet_type": "dog", "customer_pet_breed": "Pug",
}
BONE = {
    "sale_product_id": "12", "product_name": "Bone", "product_category": "Toys", "pet_category": "Dogs", "product_brand": "Bolt",
    "product_price": "4", "product_rating": "5.0", "product_reviews": "3",
}
LEASH = {
    "sale_product_id": "13", "product_name": "Leash", "product_category": "", "pet_category": " ", "product_brand": "",
    "product_price": "9", "product_rating": "", "product_reviews": "",
}
TAILS = {
    "store_name": "Tails", "store_city": "Arica", "store_country": "Chile", "store_phone": "555-2",
    "sale_seller_id": "4", "seller_first_name": "Sue", "seller_last_name": "Fox", "seller_email": "u@x.io", "seller_country": "Peru",
    "supplier_name": "Top", "supplier_city": "Lima", "supplier_country": "Peru",
}
LINES = [
    {},
    {**BONE, "sale_quantity": "5", "sale_total_price": "20.00", "sale_date": "2/9/2021"},
    {**BO, **TAILS, "sale_quantity": "1", "sale_total_price": "10.50", "sale_date": "1/7/2021"},
    {**BO, **LEASH, "sale_quantity": "3", "sale_total_price": "27.00", "sale_date": "", "store_name": ""},
]

D = Decimal


@pytest.fixture(scope="module")
def folder(spark):
    path = scratch_path(spark, "tests", uuid.uuid4().hex)
    raw_rows(spark, LINES).write.parquet(f"{path}/pet_sales_raw.parquet")
    return path


def rows(df):
    return [tuple(r) for r in df.collect()]


#: Reports whose rows come in a promised order.
ORDERED = {
    star_reports.star_top_products: [
        ("Bone", "Toys", "Bolt", 5, D("20.00")), ("Bowl", "Food", "Acme", 3, D("31.50")), ("Leash", None, None, 3, D("27.00")),
    ],
    star_reports.star_top_customers: [
        ("a@x.io", "Ann", "Lee", "Peru", D("41.00"), D("20.50")), ("b@x.io", "Bo", "Kim", "Chile", D("37.50"), D("18.75")),
    ],
    star_reports.star_sales_by_month: [
        (2021, 1, 2, D("31.50"), D("15.75")), (2021, 2, 1, D("20.00"), D("20.00")), (None, None, 1, D("27.00"), D("27.00")),
    ],
    star_reports.star_revenue_by_product_category: [
        ("Food", "Cats", 2, 3, D("31.50")), (None, None, 1, 3, D("27.00")), ("Toys", "Dogs", 1, 5, D("20.00")),
    ],
    star_reports.star_supplier_sales: [("Sup", "Ecuador", 3, 10, D("68.00")), ("Top", "Peru", 1, 1, D("10.50"))],
    star_reports.star_store_sales: [("Paws", "Lima", "Peru", 2, 7, D("41.00")), ("Tails", "Arica", "Chile", 1, 1, D("10.50"))],
    snow.snow_revenue_by_store_country: [("Peru", 2, 7, D("41.00")), ("Chile", 1, 1, D("10.50"))],
    snow.snow_revenue_by_brand: [("Acme", 2, 3, D("31.50")), ("Bolt", 1, 5, D("20.00"))],
    snow.snow_revenue_by_product_category: [
        ("Food", "Cats", 2, 3, D("31.50")), (None, None, 1, 3, D("27.00")), ("Toys", "Dogs", 1, 5, D("20.00")),
    ],
    snow.snow_top_customers: [("a@x.io", "Ann", "Lee", "Peru", 2, 7, D("41.00")), ("b@x.io", "Bo", "Kim", "Chile", 2, 4, D("37.50"))],
    snow.snow_revenue_by_pet_type: [("cat", 2, 7, D("41.00")), ("dog", 2, 4, D("37.50"))],
    star_reports.monthly_trend: [(2021, 1, 31.5, 15.75), (2021, 2, 20.0, 20.0), (None, None, 27.0, 27.0)],
}


@pytest.mark.parametrize("report", ORDERED, ids=lambda f: f.__name__)
def test_ordered_reports(spark, folder, report):
    assert rows(report(spark, folder)) == ORDERED[report]


#: Marts without their surrogate key, which ranks hashes.
MARTS = {
    star_reports.report_product_sales: {
        ("Bowl", "Food", "Acme", 2, 3, 31.5, 4.0, 10), ("Bone", "Toys", "Bolt", 1, 5, 20.0, 5.0, 3),
        ("Leash", "", "", 1, 3, 27.0, None, 0),
    },
    star_reports.report_customer_sales: {
        ("Ann", "Lee", "a@x.io", "Peru", 2, 7, 41.0, 20.5), ("Bo", "Kim", "b@x.io", "Chile", 2, 4, 37.5, 18.75),
    },
    star_reports.report_store_sales: {
        ("Paws", "Lima", "Peru", 2, 7, 41.0, 20.5), ("Tails", "Arica", "Chile", 1, 1, 10.5, 10.5), ("", "", "", 1, 3, 27.0, 27.0),
    },
    # The mean list price counts each sale: (10.5 + 4 + 9) / 3.
    star_reports.report_supplier_sales: {("Sup", "Ecuador", 3, 10, 68.0, 7.83), ("Top", "Peru", 1, 1, 10.5, 10.5)},
    # Ratings 5, 4 and 0 against 5, 3 and 3 items: 4 / sqrt(14 * 8 / 3).
    star_reports.report_product_quality: {
        ("Bone", "Toys", 5.0, 3, 1, 5, 20.0, 0.654654), ("Bowl", "Food", 4.0, 10, 2, 3, 31.5, 0.654654),
        ("Leash", "", None, None, 1, 3, 27.0, 0.654654),
    },
}


@pytest.mark.parametrize("mart", MARTS, ids=lambda f: f.__name__)
def test_marts(spark, folder, mart):
    found = mart(spark, folder)
    got = rows(found)
    assert {r[1:] for r in got} == MARTS[mart] and len(got) == len(MARTS[mart])
    assert len({r[0] for r in got}) == len(got)
    assert ", ".join(f"{name} {kind}" for name, kind in found.dtypes) == MART_SCHEMAS[mart.__name__]


def test_month_mart(spark, folder):
    found = star_reports.report_time_sales(spark, folder)
    assert set(rows(found)) == {(2021, 1, 2, 3, 31.5, 15.75), (2021, 2, 1, 5, 20.0, 20.0), (None, None, 1, 3, 27.0, 27.0)}
    assert ", ".join(f"{name} {kind}" for name, kind in found.dtypes) == MART_SCHEMAS["report_time_sales"]


def test_products_without_sales_stay_in_the_quality_mart(spark, folder):
    model = star_model(spark, folder)
    bone = model["dim_product"].where("product_name = 'Bone'").first().product_key
    fact = model["fact_sales"].where(f"product_key != {bone}")
    found = {r.product_name: r for r in product_quality_mart(Model({**model.tables, "fact_sales": fact}, {})).collect()}
    assert (found["Bone"].sales_count, found["Bone"].items_sold, found["Bone"].revenue) == (0, 0, 0.0)
    assert (found["Bowl"].sales_count, found["Bowl"].items_sold, found["Bowl"].revenue) == (2, 3, 31.5)
    # Ratings 5, 4 and 0 against 0, 3 and 3 items: -6 / sqrt(14 * 6).
    assert {r.rating_sales_correlation for r in found.values()} == {-0.654654}


#: Top lists cut to two rows, without the surrogate key where there is one.
TOP = {
    star_reports.top_customers: [("a@x.io", 41.0, 20.5), ("b@x.io", 37.5, 18.75)],
    star_reports.top_stores: [("Paws", "Lima", "Peru", 41.0, 20.5), ("", "", "", 27.0, 27.0)],
    star_reports.top_suppliers: [("Sup", "Ecuador", 68.0, 7.83), ("Top", "Peru", 10.5, 10.5)],
    star_reports.top_rated_products: [("Bone", "Toys", 5.0, 3, 0.654654), ("Bowl", "Food", 4.0, 10, 0.654654)],
    snow.top_store_countries: [("Peru", 2, 7, D("41.00")), ("Chile", 1, 1, D("10.50"))],
    snow.top_brands: [("Acme", 2, 3, D("31.50")), ("Bolt", 1, 5, D("20.00"))],
    snow.top_categories: [("Food", "Cats", 2, 3, D("31.50")), (None, None, 1, 3, D("27.00"))],
}


@pytest.mark.parametrize("top", TOP, ids=lambda f: f.__name__)
def test_top_lists(spark, folder, top):
    skip = 1 if top.__module__ == star_reports.__name__ else 0
    assert [r[skip:] for r in rows(top(spark, folder, 2))] == TOP[top]


def test_equal_quantities_are_listed_by_product_key(spark, folder):
    found = rows(star_reports.top_products(spark, folder))
    assert found[0][1:] == ("Bone", "Toys", 5, 20.0)
    assert {r[1:] for r in found[1:]} == {("Bowl", "Food", 3, 31.5), ("Leash", "", 3, 27.0)}
    assert found[1][0] < found[2][0]


def test_small_lookups_rank_their_names(spark, folder):
    assert sorted(rows(snow.snow_dim_country(spark, folder))) == [(1, "Chile"), (2, "Ecuador"), (3, "Peru")]
    assert sorted(rows(snow.snow_dim_city(spark, folder))) == [(1, "Arica", 1), (2, "Lima", 3), (3, "Quito", 2)]
    assert sorted(rows(snow.snow_dim_pet_type(spark, folder))) == [(1, "cat"), (2, "dog")]
    assert sorted(rows(snow.snow_dim_product_category(spark, folder))) == [(1, "Food"), (2, "Toys")]
    assert sorted(rows(snow.snow_dim_pet_category(spark, folder))) == [(1, "Cats"), (2, "Dogs")]
    assert sorted(rows(snow.snow_dim_brand(spark, folder))) == [(1, "Acme"), (2, "Bolt")]


def described(df, *columns):
    return sorted(rows(df.select(*columns)), key=repr)


def test_snowflake_entities_link_to_their_lookups(spark, folder):
    customers = snow.snow_dim_customer(spark, folder)
    names = ["source_customer_id", "customer_first_name", "customer_last_name", "customer_email", "customer_age", "customer_country_key"]
    assert described(customers, *names, "customer_postal_code") == [
        (7, "Ann", "Lee", "a@x.io", 30, 3, None), (8, "Bo", "Kim", "b@x.io", 40, 1, None),
    ]
    stores = {r.store_key: r.store_name for r in snow.snow_dim_store(spark, folder).collect()}
    # Sam sells at Paws and, in the last line, at no store: two sellers.
    sellers = snow.snow_dim_seller(spark, folder).collect()
    assert sorted(
        ((r.source_seller_id, r.seller_first_name, r.seller_last_name, r.seller_email, r.seller_country_key, stores.get(r.store_key)) for r in sellers),
        key=repr,
    ) == [(3, "Sam", "Ray", "s@x.io", 1, "Paws"), (3, "Sam", "Ray", "s@x.io", 1, None), (4, "Sue", "Fox", "u@x.io", 3, "Tails")]
    owners = {r.customer_key: r.customer_email for r in customers.collect()}
    pets = snow.snow_dim_pet(spark, folder).collect()
    assert sorted((r.pet_name, r.pet_type_key, r.pet_breed, owners[r.customer_key]) for r in pets) == [
        ("Rex", 2, "Pug", "b@x.io"), ("Tom", 1, "Siamese", "a@x.io"),
    ]


def test_snowflake_products_are_split_by_supplier(spark, folder):
    suppliers = {r.supplier_key: r.supplier_name for r in snow.snow_dim_supplier(spark, folder).collect()}
    products = snow.snow_dim_product(spark, folder).collect()
    assert sorted(
        (
            (r.source_product_id, r.product_name, r.product_category_key, r.pet_category_key, r.brand_key,
             suppliers[r.supplier_key], r.product_price, r.product_quantity, r.product_rating, r.product_reviews)
            for r in products
        ),
        key=repr,
    ) == [
        (11, "Bowl", 1, 1, 1, "Sup", D("10.50"), 5, D("4.0"), 10),
        (11, "Bowl", 1, 1, 1, "Top", D("10.50"), 5, D("4.0"), 10),
        (12, "Bone", 2, 2, 2, "Sup", D("4.00"), 5, D("5.0"), 3),
        (13, "Leash", None, None, None, "Sup", D("9.00"), 5, None, None),
    ]
    assert {str(r.product_release_date) for r in products} == {"2020-01-01"}
    assert {str(r.product_expiry_date) for r in products} == {"2025-01-01"}


def test_star_entities(spark, folder):
    sellers = ["source_seller_id", "seller_first_name", "seller_last_name", "seller_email", "seller_country", "seller_postal_code"]
    assert described(star_reports.star_dim_seller(spark, folder), *sellers) == [
        (3, "Sam", "Ray", "s@x.io", "Chile", None), (4, "Sue", "Fox", "u@x.io", "Peru", None),
    ]
    suppliers = ["supplier_name", "supplier_contact", "supplier_email", "supplier_phone", "supplier_address", "supplier_city", "supplier_country"]
    assert described(star_reports.star_dim_supplier(spark, folder), *suppliers) == [
        ("Sup", None, None, None, None, "Quito", "Ecuador"), ("Top", None, None, None, None, "Lima", "Peru"),
    ]
    assert described(star_reports.star_dim_pet(spark, folder), "pet_name", "pet_type_name", "pet_breed") == [
        ("Rex", "dog", "Pug"), ("Tom", "cat", "Siamese"),
    ]


def test_summaries_and_missing_links(spark, folder):
    assert dict(rows(audits.star_schema_summary(spark, folder))) == {
        "mock_data": 4, "dim_customer": 2, "dim_seller": 2, "dim_product": 3, "dim_store": 2, "dim_supplier": 2, "dim_pet": 2, "fact_sales": 4,
    }
    assert rows(audits.snow_schema_summary(spark, folder)) == [
        ("dim_brand", 2), ("dim_city", 3), ("dim_country", 3), ("dim_customer", 2), ("dim_pet", 2), ("dim_pet_category", 2),
        ("dim_pet_type", 2), ("dim_product", 4), ("dim_product_category", 2), ("dim_seller", 3), ("dim_store", 2), ("dim_supplier", 2),
        ("fact_sales", 4), ("mock_data", 4),
    ]
    # Raw, loaded and lost rows; then facts without customer, seller, product, store, (supplier,) pet.
    assert rows(audits.star_fact_quality(spark, folder)) == [(4, 4, 0, 0, 0, 0, 1, 0, 0)]
    assert rows(audits.snow_fact_quality(spark, folder)) == [(4, 4, 0, 0, 0, 0, 1, 0)]


def test_missing_required_values_are_counted(spark, folder):
    model = star_model(spark, folder)
    broken = model["dim_pet"].selectExpr("pet_key", "pet_natural_key", "if(pet_name = 'Tom', null, pet_name) AS pet_name")
    found = audits.not_null_violations({"star": Model({**model.tables, "dim_pet": broken}, {})}).where("null_count > 0")
    assert rows(found.select("model", "table_name", "column_name", "null_count")) == [("star", "dim_pet", "pet_name", 1)]
