"""Report views by name, and marts that follow uploads."""

import uuid

import pytest
from pyspark.sql import functions as F

from dimforge.plans import audits, refresh, snowflake_reports, star_reports
from dimforge.plans.views import VIEWS, register_model
from dimforge.plans.warehouse import load_star, query_views_by_name
from dimforge.sources.storage import materialize, read_published, scratch_path
from dimforge.sources.tables import read_raw_sales, read_upload_files
from tests.rows import raw_rows


@pytest.fixture(scope="module")
def views(spark, sf0001):
    return {(r.model, r.view_name): r.row_count for r in query_views_by_name(spark, sf0001).collect()}


@pytest.mark.parametrize("model,name", [(model, name) for model, named in VIEWS.items() for name in named])
def test_every_view_equals_its_report(spark, sf0001, views, model, name):
    report = {"star": "star_", "snowflake": "snow_"}[model] + name.removeprefix("view_")
    modules = (star_reports, snowflake_reports, audits)
    expected = next(getattr(m, report) for m in modules if hasattr(m, report))(spark, sf0001)
    found = spark.table(f"{model}.{name}")
    assert found.dtypes == expected.dtypes
    rows = expected.collect()
    assert views[model, name] == len(rows)
    if name == "view_schema_summary":
        rows, got = sorted(rows), sorted(found.collect())
    else:
        got = found.collect()
    assert got == rows  # the order is promised too


def test_views_show_a_rebuilt_model(spark):
    target, name = scratch_path(spark, "tests", uuid.uuid4().hex), f"pets_{uuid.uuid4().hex[:8]}"
    for n in (1, 3):
        raw = materialize(spark, raw_rows(spark, [{}] * n), "tests")
        load_star(spark, raw.df, target)
        register_model(spark, "star", target, [raw.path], database=name)
        assert spark.sql(f"SELECT sales_count, revenue FROM {name}.view_store_sales").first()[:] == (n, 21 * n)
        assert spark.sql(f"SELECT raw_rows FROM {name}.view_fact_quality").first()[0] == n


def test_refresh_loads_batches_once_and_a_withdrawn_one_stays_out(spark, sf0001):
    target = scratch_path(spark, "tests", uuid.uuid4().hex)
    first = refresh.refresh_marts_from_uploads(spark, sf0001, target)
    before = {r.mart_name: r for r in first.collect()}
    fact = read_published(spark, target, "fact_sales")
    raw_rows_, loaded = read_raw_sales(spark, sf0001).count(), read_published(spark, target, "loaded_rows")
    assert fact.count() == raw_rows_ + loaded.count() > raw_rows_
    total = float(fact.agg(F.sum("sale_total_price")).first()[0])
    assert [r.revenue_total for name, r in before.items() if name != "report_product_quality"] == [total] * 5
    assert {r.mart_name: r for r in refresh.refresh_marts_from_uploads(spark, sf0001, target).collect()} == before

    batch = loaded.agg(F.max_by("batch_id", "source_row_id")).first()[0]
    size = loaded.where(F.col("batch_id") == batch).count()
    changes = refresh.withdraw_batch(spark, target, first).collect()
    assert all(r.revenue_before == before[r.mart_name].revenue_total for r in changes)
    assert read_published(spark, target, "fact_sales").count() == fact.count() - size
    after = {r.mart_name: (r.rows_after, r.revenue_after) for r in changes}
    again = refresh.refresh_marts_from_uploads(spark, sf0001, target).collect()
    assert {r.mart_name: (r.row_count, r.revenue_total) for r in again} == after
    assert read_upload_files(spark, sf0001).where(F.col("batch_id") == batch).count() > 0
