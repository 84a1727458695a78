"""Sales aggregations shared by views, marts and audits.

Reports over a fact and its dimensions aggregate the fact by surrogate key
first (a map-side combined aggregation), then join the small per-key result
to the dimension and regroup by labels.  The fact is never shuffled whole for
a join, and a hot key costs one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QTY = "sale_quantity"
TOTAL = "sale_total_price"


def partial_totals(fact: DataFrame, by: list[str | Column]) -> DataFrame:
    """Per-group partial totals that can be re-aggregated at any coarser grain.

    ``_n`` rows, ``_q`` sum of quantity, ``_r`` sum of total, ``_rn`` count of
    non-NULL totals (for means).
    """
    return fact.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(QTY).alias("_q"),
        F.sum(TOTAL).alias("_r"),
        F.count(TOTAL).alias("_rn"),
    )


def merged_totals() -> list[Column]:
    """Aggregates that merge :func:`partial_totals` rows (sum of sums)."""
    return [
        F.sum("_n").alias("_n"),
        F.sum("_q").alias("_q"),
        F.sum("_r").alias("_r"),
        F.sum("_rn").alias("_rn"),
    ]


def sales_count(name: str = "sales_count") -> Column:
    return F.col("_n").cast("bigint").alias(name)


def items(name: str) -> Column:
    return F.col("_q").cast("bigint").alias(name)


def revenue(name: str = "revenue", as_double: bool = False) -> Column:
    value = F.round(F.col("_r"), 2).cast("decimal(28,2)")
    return (value.cast("double") if as_double else value).alias(name)


def exact_mean(total: str, count: str) -> Column:
    """``total / count`` with twelve places, so that rounding to cents afterwards is right.

    A summed decimal is as wide as decimals get and would leave the quotient
    six places; no total of sales needs more than 26 digits before the point.
    """
    return F.try_divide(F.col(total).cast("decimal(30,4)"), F.col(count))


def mean_total(name: str, as_double: bool = False) -> Column:
    """Mean sale total, half up to cents, from merged partial totals."""
    value = F.round(exact_mean("_r", "_rn"), 2).cast("decimal(28,2)")
    return (value.cast("double") if as_double else value).alias(name)


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation aggregate; 0.0 when undefined (constant or one row)."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    xd, yd = xc.cast("double"), yc.cast("double")
    denom = F.stddev_pop(xd) * F.stddev_pop(yd)
    r = F.when(denom > F.lit(0.0), F.covar_pop(xd, yd) / denom)
    return F.coalesce(r, F.lit(0.0))


def least_squares(x: str | Column, y: str | Column) -> list[Column]:
    """Ordinary least squares of y on x as aggregates: slope, intercept, r².

    A constant x gives slope 0, the mean of y as intercept and r² 0.
    """
    xc = (F.col(x) if isinstance(x, str) else x).cast("double")
    yc = (F.col(y) if isinstance(y, str) else y).cast("double")
    var_x = F.var_pop(xc)
    var_y = F.var_pop(yc)
    cov = F.covar_pop(xc, yc)
    slope = F.when(var_x > F.lit(0.0), cov / var_x).otherwise(F.lit(0.0))
    intercept = F.avg(yc) - slope * F.avg(xc)
    r2 = F.when((var_x > F.lit(0.0)) & (var_y > F.lit(0.0)), cov * cov / (var_x * var_y)).otherwise(
        F.lit(0.0)
    )
    return [slope.alias("slope"), intercept.alias("intercept"), r2.alias("r_squared")]
