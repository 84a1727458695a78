"""Rebuilds replace whatever stood there; links, means and ids hold at their edges."""

import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from dimforge.operators.aggregates import mean_total
from dimforge.operators.components import connected_components
from dimforge.plans.audits import late_rows_by_arrival_week, not_null_constraints
from dimforge.plans.warehouse import load_star
from dimforge.sources.storage import scratch_path
from tests.rows import raw_rows


def test_a_chain_is_one_component(spark):
    chain = spark.range(200).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    pair = spark.createDataFrame([(901, 900), (905, 905), (907, None)], "src bigint, dst bigint")
    rows = {r.node: r.component for r in connected_components(spark, chain.unionByName(pair)).collect()}
    assert rows == {**dict.fromkeys(range(201), 0), 900: 900, 901: 900}


def test_a_rebuild_replaces_a_finished_model(spark):
    target = scratch_path(spark, "rebuild_test", uuid.uuid4().hex)
    load_star(spark, raw_rows(spark, [{}, {}, {}]), target)
    model, _ = load_star(spark, raw_rows(spark, [{}]), target)
    assert model["fact_sales"].count() == 1


def test_the_mean_of_many_sales_rounds_once(spark):
    totals = spark.createDataFrame([(Decimal("100.00"), 20001)], "_r decimal(38,2), _rn bigint")
    assert totals.select(mean_total("m")).first().m == Decimal("0.00")


def test_city_lookup_needs_its_key_and_name_only():
    assert dict(not_null_constraints("snowflake"))["dim_city"] == ["city_key", "city_name"]


def test_late_rows_count_from_the_eighth_day(spark, tmp_path):
    dates = ["1/5/2025", "1/5/2025", "2/30/2025", "1/6/2025"]
    arrived = ["2025-01-13 00:00:00", "2025-01-12 23:59:59", "2025-01-14 08:00:00", "2025-01-20 08:00:00"]
    rows = raw_rows(spark, [{"sale_date": d, "sale_total_price": "2.50"} for d in dates])
    times = spark.createDataFrame(list(enumerate(arrived, 1)), "source_row_id bigint, at string")
    rows = rows.join(times, "source_row_id").withColumn("received_at", F.to_timestamp("at")).drop("at")
    rows.write.parquet(f"{tmp_path}/pet_sales_delta.parquet")
    found = late_rows_by_arrival_week(spark, str(tmp_path)).orderBy("arrival_week").collect()
    assert [(str(r.arrival_week), r.late_rows, r.revenue) for r in found] == [
        ("2025-01-13", 2, Decimal("5.00")),
        ("2025-01-20", 1, Decimal("2.50")),
    ]
