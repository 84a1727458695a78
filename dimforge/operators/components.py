"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.sources.storage import materialize


def _to_least(edges: DataFrame, smaller_too: bool) -> DataFrame:
    """Tie the neighbours of every node to the least node around it.

    With ``smaller_too`` only neighbours below the node are moved, along with
    the node itself; otherwise only those above it.
    """
    if smaller_too:
        around = edges  # every edge points from the larger node to the smaller
    else:
        around = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = around.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("least"))
    moved = around.join(least, "src")
    if smaller_too:
        moved = moved.select(F.col("dst").alias("a"), "least").unionByName(least.select(F.col("src").alias("a"), "least"))
    else:
        moved = moved.where("dst > src").select(F.col("dst").alias("a"), "least")
    return moved.where("a != least").select(F.col("a").alias("src"), F.col("least").alias("dst")).distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The component of every node in ``edges`` (src, dst): columns node and component.

    A component is named by its least node.  Edges have no direction; those
    with a null end and loops are ignored, so a node without another neighbour
    has no row.  Every round ties neighbourhoods to their least node, which
    shortens a chain to a fraction of its length, and is written to the shared
    scratch folder.  Rounds end when nothing changes.
    """
    ends = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"), F.expr("src != dst").alias("real"))
    now = materialize(spark, ends.where("real").drop("real").distinct(), "components").df
    seen = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
                now.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
            )
        seen = state
        now = materialize(spark, _to_least(_to_least(now, False), True), "components").df
