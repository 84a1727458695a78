"""Published tables, rebuilds and incremental loads."""

import uuid

import pytest
from pyspark.sql import functions as F

from dimforge.functions.columns import SALE_COLUMNS
from dimforge.plans.snowflake import SNOW_BUILD_ORDER
from dimforge.plans.warehouse import (
    ConstraintError,
    SchemaError,
    StrictTypingError,
    append_snowflake,
    assert_constraints,
    load_snowflake,
    load_star,
    with_declared_schema,
)
from dimforge.sources.builds import Build
from dimforge.sources.storage import materialize, path_exists, publish, read_published, scratch_path
from dimforge.sources.tables import read_delta_sales, read_raw_sales
from tests.rows import raw_rows


def test_publish_replaces_and_keeps_previous_until_commit(spark):
    target = scratch_path(spark, "tests", uuid.uuid4().hex)
    publish(spark, spark.range(3), target, "t", "v1")
    assert read_published(spark, target, "t").count() == 3

    def crash(name):
        raise RuntimeError("stop")

    try:
        publish(spark, spark.range(5), target, "t", "v2", before_commit=crash)
    except RuntimeError:
        pass
    assert read_published(spark, target, "t").count() == 3
    publish(spark, spark.range(7), target, "t", "v3")
    assert read_published(spark, target, "t").count() == 7


def test_a_stopped_rebuild_keeps_nothing_from_before_it(spark):
    target = scratch_path(spark, "tests", uuid.uuid4().hex)
    raw = raw_rows(spark, [{}])
    raw = materialize(spark, raw, "tests").df  # files, so that a restart knows its input again
    load_star(spark, raw, target)
    more = Build.upon(spark, target)
    more.add("fact_sales", more.read("fact_sales"))
    more.commit()
    assert read_published(spark, target, "fact_sales").count() == 2
    written = []

    def stop(name):
        written.append(name)
        if len(written) == 7:
            raise RuntimeError("stop")

    with pytest.raises(RuntimeError):
        load_star(spark, raw, target, before_finish=stop)
    assert read_published(spark, target, "fact_sales").count() == 2  # readers keep the old model until the switch
    load_star(spark, raw, target, before_finish=written.append)
    assert read_published(spark, target, "fact_sales").count() == 1
    assert written[7:] == ["fact_sales"]  # the dimensions were finished before the stop


def test_a_total_that_does_not_fit_fails_before_anything_is_live(spark):
    target = scratch_path(spark, "tests", uuid.uuid4().hex)
    with pytest.raises(StrictTypingError, match="sale_total_price"):
        load_snowflake(spark, raw_rows(spark, [{}, {"sale_total_price": "12345678901.00"}]), target)
    assert not path_exists(spark, target)


def test_marts_have_declared_columns(spark):
    with pytest.raises(SchemaError, match="report_x"):
        with_declared_schema("report_x", spark.range(1), "id int")


def test_star_rebuild_twice_gives_same_tables(spark, sf0001):
    raw = read_raw_sales(spark, sf0001)
    t1 = scratch_path(spark, "tests", uuid.uuid4().hex)
    m1, c1 = load_star(spark, raw, t1)
    m2, c2 = load_star(spark, raw, t1, resume=False)
    assert sorted(c1.collect()) == sorted(c2.collect())
    for name in m1.tables:
        assert m1[name].exceptAll(m2[name]).count() == 0


def test_append_adds_only_unseen_keys_and_rerun_adds_nothing(spark, sf0001):
    target = scratch_path(spark, "tests", uuid.uuid4().hex)
    raw = read_raw_sales(spark, sf0001)
    model, _ = load_snowflake(spark, raw, target, check=False)
    before = {n: model[n].collect() for n in ("dim_customer", "dim_product")}
    delta = read_delta_sales(spark, sf0001).select("source_row_id", *SALE_COLUMNS)
    first = {r.table_name: r for r in append_snowflake(spark, model, delta, target).collect()}
    assert first["fact_sales"].rows_after > first["fact_sales"].rows_before
    # Existing rows never change.
    for name, rows in before.items():
        now = read_published(spark, target, name)
        assert spark.createDataFrame(rows, now.schema).exceptAll(now).count() == 0
    from dimforge.plans.catalog import Model

    current = Model(
        {n: read_published(spark, target, n) for n in SNOW_BUILD_ORDER},
        {n: first[n].rows_after for n in SNOW_BUILD_ORDER},
    )
    second = append_snowflake(spark, current, delta, target).collect()
    assert all(r.rows_before == r.rows_after for r in second)
    keys = read_published(spark, target, "dim_customer")
    assert keys.select("customer_key").distinct().count() == keys.count()
    assert keys.agg(F.max("customer_key")).first()[0] == keys.count()


def test_new_customer_age_does_not_update(spark):
    target = scratch_path(spark, "tests", uuid.uuid4().hex)
    model, _ = load_snowflake(spark, raw_rows(spark, [{}]), target, check=False)
    delta = raw_rows(spark, [{"source_row_id": 100, "customer_age": "44"}])
    append_snowflake(spark, model, delta, target)
    customers = read_published(spark, target, "dim_customer").collect()
    assert [(c.customer_key, c.customer_age) for c in customers] == [(1, 30)]


def test_broken_constraints_are_counted(spark):
    raw = raw_rows(spark, [{}])
    model, _ = load_snowflake(spark, raw, scratch_path(spark, "tests", uuid.uuid4().hex))
    brands = model["dim_brand"]
    model.tables["dim_brand"] = brands.unionByName(brands)
    with pytest.raises(ConstraintError, match="column_names='brand_key', repeated_values=1"):
        assert_constraints(model, raw)
