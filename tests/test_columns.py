"""Cleaning, typing and keying rules on edge values."""

import pytest
from pyspark.sql import functions as F

from dimforge.functions.columns import (
    clean,
    natural_key,
    to_date,
    to_decimal,
    to_int,
    unit_price,
)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr.alias("r")).first()["r"]


def test_clean_trims_spaces_only(spark):
    assert one(spark, clean("v"), None) is None
    assert one(spark, clean("v"), "") is None
    assert one(spark, clean("v"), "   ") is None
    assert one(spark, clean("v"), "\tx ") == "\tx"
    assert one(spark, clean("v"), "  a b  ") == "a b"


def test_clean_is_idempotent(spark):
    df = spark.createDataFrame([(" a ",), ("\t",), ("",)], "v string")
    once = df.select(clean("v").alias("v"))
    twice = once.select(clean("v").alias("v"))
    assert once.collect() == twice.collect()


def test_natural_key_of_id_and_blank(spark):
    df = spark.createDataFrame([("7", "  ")], "a string, b string")
    assert df.select(natural_key("a", "b")).first()[0] == "0a78f1373192c1bd284daf7247ac0cfa"


def test_natural_key_ignores_case_padding_and_literal_null(spark):
    df = spark.createDataFrame(
        [("A@X.io", " 7"), (" a@x.io ", "7")], "e string, i string"
    )
    keys = {r[0] for r in df.select(natural_key("i", "e")).collect()}
    assert len(keys) == 1
    df2 = spark.createDataFrame([("<null>",), ("",)], "v string")
    assert len({r[0] for r in df2.select(natural_key("v")).collect()}) == 1


def test_key_hashes_text_before_typing(spark):
    df = spark.createDataFrame([("10.5",), ("10.50",)], "p string")
    assert len({r[0] for r in df.select(natural_key("p")).collect()}) == 2


@pytest.mark.parametrize(
    "text,lenient",
    [("12", 12), ("1.5", 1), ("abc", None), ("3O", None), ("#4471", None), ("-4", -4), ("27.5", 27)],
)
def test_lenient_integers(spark, text, lenient):
    assert one(spark, to_int("v"), text) == lenient


def test_strict_integer_fails_on_bad_text(spark):
    with pytest.raises(Exception):
        one(spark, to_int("v", strict=True), "1.5")
    assert one(spark, to_int("v", strict=True), None) is None


def test_dates(spark):
    assert str(one(spark, to_date("v"), "1/5/2021")) == "2021-01-05"
    assert str(one(spark, to_date("v"), "01/05/2021")) == "2021-01-05"
    for bad in ["2/30/2021", "3/7/25", "2025-02-11", "13/01/2025"]:
        assert one(spark, to_date("v"), bad) is None
    with pytest.raises(Exception):
        one(spark, to_date("v", strict=True), "2/30/2021")


def test_money_rounds_half_up_and_rejects_junk(spark):
    assert str(one(spark, to_decimal("v", 18, 2), "10.555")) == "10.56"
    for bad in ["12,50", "$15.00", "1e2"]:
        assert one(spark, to_decimal("v", 18, 2), bad) is None


def test_unit_price_cases(spark):
    df = spark.createDataFrame(
        [("10.01", 2), ("10.01", 0), ("10.01", None)], "t string, q int"
    ).select(F.col("t").cast("decimal(18,2)").alias("t"), "q")
    got = [r[0] for r in df.select(unit_price("t", "q")).collect()]
    assert [str(g) if g is not None else None for g in got] == ["5.01", None, None]


def test_unrounded_total_divides_before_rounding(spark):
    df = spark.createDataFrame([("0.025", 2)], "t string, q int")
    snow = df.select(F.round(F.try_divide(to_decimal("t", 28, 10), F.col("q")), 2)).first()[0]
    star = df.select(unit_price(to_decimal("t", 18, 2), "q")).first()[0]
    assert (str(snow), str(star)) == ("0.01", "0.02")
