"""Connected components of a large graph, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.session import new_work_dir


def stored(spark: SparkSession, df: DataFrame, purpose: str = "components") -> DataFrame:
    # A written table cuts the lineage, survives lost executors and tells the
    # optimizer its size, so that later joins broadcast it only when small.
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Columns (node, component) for every node of ``edges`` (a, b); the
    component is its least node. Self-links and nulls are ignored.

    Every node hangs below its least neighbour; each round replaces that
    parent with its own parent, so a chain halves per round and the number of
    rounds grows with the logarithm of the longest path.
    """
    links = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = stored(spark, links.distinct())
    while True:
        parent = stored(spark, links.groupBy("b").agg(F.min("a").alias("p"), F.count("*").alias("n")))
        above = parent.select(F.col("b").alias("p"), F.col("p").alias("pp"))
        root = stored(spark, parent.join(above, "p", "left").select("b", F.coalesce("pp", "p").alias("r"), "n", "pp"))
        if not root.where("pp is not null or n > 1").limit(1).count():
            return root.select(F.col("b").alias("node"), F.col("r").alias("component")).union(
                root.select("r", "r").distinct()
            )
        joined = links.join(root.select("b", "r"), "b")
        pairs = F.explode(F.array(F.struct(F.col("r").alias("a"), F.col("b")), F.struct(F.col("r").alias("a"), F.col("a").alias("b"))))
        links = stored(spark, joined.select(pairs.alias("e")).select("e.a", "e.b").where("a < b").distinct())
