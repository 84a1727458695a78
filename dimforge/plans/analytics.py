"""Customer, product and time analytics over the star model.

Sketch-based summaries (distinct customers, quantiles) use Spark's mergeable
aggregates, so they combine map-side like sums.  Identity linking runs a
label propagation over a bipartite customer-attribute graph, writing each
round to the shared scratch area to cut lineage.  Segmentation uses Spark ML
k-means, and the revenue forecast fits a trend and monthly seasonality with
aggregates over the monthly history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.operators.aggregates import least_squares
from dimforge.operators.components import connected_components
from dimforge.plans.star import star_model
from dimforge.plans.star_reports import (
    with_year_month,
    product_quality_mart,
    time_sales_mart,
)
from dimforge.sources.storage import materialize

# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Products selling more than this share of all items are heavy hitters.
HEAVY_HITTER_SHARE = 0.005


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per sale month (undated sales in a NULL row)."""
    fact = with_year_month(star_model(spark, data_dir)["fact_sales"])
    return fact.groupBy("sale_year", "sale_month").agg(
        F.approx_count_distinct("customer_key", DISTINCT_RSD).cast("bigint").alias("customers")
    )


def approx_store_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of sale totals per store."""
    fact = star_model(spark, data_dir)["fact_sales"].where(
        F.col("store_key").isNotNull() & F.col("sale_total_price").isNotNull()
    )
    q = F.percentile_approx(
        F.col("sale_total_price").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY
    )
    return (
        fact.groupBy("store_key")
        .agg(F.count(F.lit(1)).cast("bigint").alias("sales_count"), q.alias("_q"))
        .select(
            "store_key",
            "sales_count",
            F.col("_q")[0].alias("median_total"),
            F.col("_q")[1].alias("p90_total"),
        )
    )


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products each selling more than half a percent of all items.

    Per-product sums combine map-side, so the shuffle carries at most one
    row per product per task; the result is exact, which satisfies any
    approximation bound.
    """
    fact = star_model(spark, data_dir)["fact_sales"].where(F.col("product_key").isNotNull())
    per_product = fact.groupBy("product_key").agg(F.sum("sale_quantity").alias("q"))
    total = per_product.agg(F.sum("q").alias("total"))
    return (
        per_product.crossJoin(F.broadcast(total))
        .where(F.col("q") > F.col("total") * F.lit(HEAVY_HITTER_SHARE))
        .select("product_key", F.col("q").cast("bigint").alias("est_quantity"))
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers and revenue per cohort month and months since joining.

    The fact is first reduced to one row per (customer, month); cohorts and
    activity come from that table, so the fact is never joined whole.
    """
    fact = star_model(spark, data_dir)["fact_sales"].where(
        F.col("sale_date").isNotNull() & F.col("customer_key").isNotNull()
    )
    month_index = F.year("sale_date") * 12 + F.month("sale_date") - 1
    per_month = fact.groupBy("customer_key", month_index.alias("m")).agg(
        F.sum("sale_total_price").alias("r")
    )
    cohorts = per_month.groupBy("customer_key").agg(F.min("m").alias("c"))
    joined = per_month.join(cohorts, "customer_key")
    g = joined.groupBy("c", (F.col("m") - F.col("c")).alias("months_since")).agg(
        F.count(F.lit(1)).cast("bigint").alias("active_customers"),
        F.sum("r").alias("revenue"),
    )
    cohort_month = F.format_string(
        "%04d-%02d", F.floor(F.col("c") / 12).cast("int"), (F.col("c") % 12 + 1).cast("int")
    )
    return g.select(
        cohort_month.alias("cohort_month"),
        F.col("months_since").cast("int"),
        "active_customers",
        F.round("revenue", 2).cast("decimal(28,2)").alias("revenue"),
    )


def fit_items_sold_on_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of items sold on product rating (NULL rating as 0)."""
    rows = product_quality_mart(star_model(spark, data_dir))
    x = F.coalesce(F.col("avg_rating"), F.lit(0.0))
    return rows.agg(*least_squares(x, "items_sold"), F.count(F.lit(1)).alias("products"))


# ------------------------------------------------------- identity linking

def link_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers grouped into identities sharing a customer id or an e-mail."""
    customers = star_model(spark, data_dir)["dim_customer"]
    nk = F.col("customer_natural_key")
    email = F.lower(F.trim(F.col("customer_email")))
    by_id = customers.where(F.col("source_customer_id").isNotNull()).select(
        nk.alias("node"), F.concat(F.lit("id:"), F.col("source_customer_id").cast("string")).alias("hub")
    )
    by_email = customers.where(email.isNotNull() & (email != "")).select(
        nk.alias("node"), F.concat(F.lit("email:"), email).alias("hub")
    )
    shared = by_id.unionByName(by_email)
    # Whoever shares an id or address is tied to one of them, not to each other.
    least = shared.groupBy("hub").agg(F.min("node").alias("dst"))
    found = connected_components(spark, shared.join(least, "hub").select(F.col("node").alias("src"), "dst"))
    comps = customers.select(nk.alias("node")).join(found, "node", "left")
    comps = comps.select("node", F.coalesce("component", "node").alias("component"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("identity_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("customer_natural_key"),
        F.col("component").alias("identity_key"),
        "identity_size",
    )


# ------------------------------------------------------------ segments

SEGMENTS = 4


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: number of sales, total spend and average check."""
    fact = star_model(spark, data_dir)["fact_sales"].where(F.col("customer_key").isNotNull())
    return fact.groupBy("customer_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("sales_count"),
        F.round(F.sum("sale_total_price"), 2).cast("double").alias("total_spent"),
        F.round(F.try_divide(F.sum("sale_total_price"), F.count("sale_total_price")), 2)
        .cast("double")
        .alias("avg_check"),
    )


def cluster_customers(spark: SparkSession, feats: DataFrame, k: int = SEGMENTS, seed: int = 7) -> DataFrame:
    """``feats`` (of :func:`customer_features`) with each customer's ``segment``, from 0 by ascending mean spend.

    The measures, null as 0, are divided by their population standard deviation
    (a constant one is left out) and clustered with k-means until no customer moves.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    feats = materialize(spark, feats, "customer_features").df
    value = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("sales_count", "total_spent", "avg_check")}
    spread = feats.agg(*[F.stddev_pop(v).alias(c) for c, v in value.items()]).first().asDict()
    used = [c for c in value if spread[c]]
    if not used:  # no customers, or no difference between them
        return feats.withColumn("segment", F.lit(0))
    scaled = feats.select("*", *[(value[c] / spread[c]).alias(f"_{c}") for c in used])
    points = VectorAssembler(inputCols=[f"_{c}" for c in used], outputCol="_x").transform(scaled)
    k = min(k, points.select("_x").distinct().limit(k).count())  # no more segments than different customers
    if k < 2:
        return feats.withColumn("segment", F.lit(0))
    model = KMeans(k=k, seed=seed, maxIter=500, tol=0.0, featuresCol="_x", predictionCol="_c").fit(points)
    assigned = model.transform(points)
    order = assigned.groupBy("_c").agg(F.avg(value["total_spent"]).alias("_m"))
    # One row per segment.
    order = order.select("_c", (F.row_number().over(Window.orderBy("_m", "_c")) - 1).alias("segment"))
    return assigned.join(F.broadcast(order), "_c").select(*feats.columns, F.col("segment").cast("int"))


def cluster_customers_by_spending(spark: SparkSession, data_dir: str, k: int = SEGMENTS) -> DataFrame:
    """Behaviour segments of customers by frequency, spend and average check."""
    return cluster_customers(spark, customer_features(spark, data_dir), k)


def customer_segment_summary(spark: SparkSession, data_dir: str, k: int = SEGMENTS) -> DataFrame:
    """Size of each customer segment and its mean frequency, spend and average check."""
    means = {"mean_frequency": "sales_count", "mean_spend": "total_spent", "mean_average_check": "avg_check"}
    return (
        cluster_customers_by_spending(spark, data_dir, k)
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            *[F.avg(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(name) for name, c in means.items()],
        )
    )


# ------------------------------------------------------------ forecast

FORECAST_MONTHS = 6


def forecast_monthly_revenue(
    spark: SparkSession, data_dir: str, horizon: int = FORECAST_MONTHS
) -> DataFrame:
    """Revenue forecast for the months after the history: linear trend times
    the mean seasonal ratio of each calendar month."""
    history = time_sales_mart(star_model(spark, data_dir)).where(
        F.col("sale_year").isNotNull() & F.col("revenue").isNotNull()
    )
    history = history.select(
        (F.col("sale_year") * 12 + F.col("sale_month") - 1).alias("t"),
        "sale_month",
        F.col("revenue").cast("double").alias("y"),
    )
    fit = history.agg(*least_squares("t", "y"), F.max("t").alias("last_t"))
    trend = F.col("intercept") + F.col("slope") * F.col("t")
    seasonal = (
        history.crossJoin(F.broadcast(fit))
        .select("sale_month", F.when(trend > 0, F.col("y") / trend).alias("ratio"))
        .groupBy("sale_month")
        .agg(F.avg("ratio").alias("season"))
    )
    future = fit.select(
        "slope", "intercept", F.explode(F.sequence(F.col("last_t") + 1, F.col("last_t") + horizon)).alias("t")
    ).select(
        "*",
        F.floor(F.col("t") / 12).cast("int").alias("sale_year"),
        (F.col("t") % 12 + 1).cast("int").alias("sale_month"),
    )
    return (
        future.join(F.broadcast(seasonal), "sale_month", "left")
        .select(
            "sale_year",
            "sale_month",
            F.round(trend * F.coalesce(F.col("season"), F.lit(1.0)), 2).alias("forecast_revenue"),
            F.round(trend, 2).alias("trend_revenue"),
        )
        .orderBy("sale_year", "sale_month")
    )
