"""Products that customers buy together.

Pairs of products are counted over shared customers.  A customer with very many
products would alone make more pairs than all others, and says the same about
each of them.  Such large customers are therefore never turned into pairs:
products bought by the same set of them form a class, classes are compared with
each other, and each needs only its first few names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.plans.star import star_model
from dimforge.sources.storage import materialize

#: Different products from which on a customer counts as large.
LARGE = 1000


def _best(rows: DataFrame, of: str, most: int) -> DataFrame:
    """For each ``of`` the ``most`` partners with the most customers, ties by name, with their rank."""
    order = Window.partitionBy(of).orderBy(F.col("shared_customers").desc(), "also_bought_name")
    return rows.withColumn("partner_rank", F.row_number().over(order)).where(F.col("partner_rank") <= most)


def also_bought(spark: SparkSession, bought: DataFrame, partners: int = 10, large: int = LARGE) -> DataFrame:
    """The products that most customers of each product also bought.

    ``bought`` has customer_key and product_name; repeated rows count once and
    rows with a null are left out.  Returns product_name, partner_rank,
    also_bought_name and shared_customers, ties in order of the name.  ``large``
    sets how a customer is counted, not the result.
    """
    bought = materialize(spark, bought.select("customer_key", "product_name").dropna().distinct(), "bought").df
    sizes = bought.groupBy("customer_key").agg(F.count(F.lit(1)).alias("n"))
    many = materialize(spark, sizes.where(F.col("n") > large).select("customer_key"), "large_customers").df

    few = bought.join(many, "customer_key", "left_anti")
    other = few.select("customer_key", F.col("product_name").alias("also_bought_name"))
    half = few.join(other, "customer_key").where("product_name < also_bought_name").groupBy("product_name", "also_bought_name")
    half = materialize(spark, half.agg(F.count(F.lit(1)).alias("shared_customers")), "bought_together").df
    pairs = half.unionByName(half.select(F.col("also_bought_name").alias("product_name"), F.col("product_name").alias("also_bought_name"), "shared_customers"))

    buyers = bought.join(many, "customer_key").groupBy("product_name").agg(F.sort_array(F.collect_set("customer_key")).alias("buyers"))
    buyers = materialize(spark, buyers, "large_buyers").df
    both = F.coalesce(F.size(F.array_intersect("buyers", "their_buyers")), F.lit(0))
    theirs = buyers.select(F.col("product_name").alias("also_bought_name"), F.col("buyers").alias("their_buyers"))
    shared = F.col("shared_customers") + F.when(F.col("buyers").isNotNull() & F.col("their_buyers").isNotNull(), both).otherwise(0)
    pairs = pairs.join(buyers, "product_name", "left").join(theirs, "also_bought_name", "left")
    pairs = pairs.select("product_name", "also_bought_name", shared.alias("shared_customers"))

    # One name more than wanted, as a product is no partner of its own.
    first = Window.partitionBy("buyers").orderBy("product_name")
    names = buyers.withColumn("place", F.row_number().over(first)).where(F.col("place") <= partners + 1)
    member = buyers.select("buyers").distinct().withColumn("customer_key", F.explode("buyers"))
    match = member.join(member.withColumnRenamed("buyers", "their_buyers"), "customer_key")
    match = match.groupBy("buyers", "their_buyers").agg(F.count(F.lit(1)).alias("shared_customers"))
    named = names.select(F.col("buyers").alias("their_buyers"), F.col("product_name").alias("also_bought_name"))
    by_class = _best(match.join(named, "their_buyers"), "buyers", partners + 1).drop("partner_rank", "their_buyers")
    more = buyers.join(by_class, "buyers").where("product_name != also_bought_name").drop("buyers")

    found = pairs.unionByName(more).groupBy("product_name", "also_bought_name").agg(F.max("shared_customers").alias("shared_customers"))
    return _best(found, "product_name", partners).select("product_name", F.col("partner_rank").cast("int"), "also_bought_name", "shared_customers")


def also_bought_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product name, the ten others that most of its customers also bought."""
    model = star_model(spark, data_dir)
    sales = model["fact_sales"].select("customer_key", "product_key").dropna().distinct()
    return also_bought(spark, sales.join(model["dim_product"].select("product_key", "product_name"), "product_key"))
