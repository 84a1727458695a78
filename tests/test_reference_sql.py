"""Queries that have reference SQL give the same rows as DuckDB does."""

import pytest

from dimforge.plans import audits, history, snowflake_reports, star_reports
from dimforge.plans.sql import reference_sql
from tests.oracle import assert_same

QUERIES = {
    "star_dim_customer": star_reports.star_dim_customer,
    "star_dim_store": star_reports.star_dim_store,
    "star_revenue_by_product_category": star_reports.star_revenue_by_product_category,
    "snow_dim_country": snowflake_reports.snow_dim_country,
    "snow_dim_brand": snowflake_reports.snow_dim_brand,
    "raw_row_count": audits.raw_row_count,
    "find_repeated_raw_rows": audits.find_repeated_raw_rows,
    "type_sale_measures": audits.type_sale_measures,
    "profile_raw_columns": audits.profile_raw_columns,
    "customer_history": history.customer_history,
}


def test_every_reference_sql_has_a_query():
    assert set(reference_sql()) <= set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(QUERIES[name](spark, data_dir), data_dir, reference_sql()[name])
