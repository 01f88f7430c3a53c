"""Connected components of a table of links, wholly inside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each node with a link; ``root`` is the component's least.

    ``links`` has two columns of one type; direction, repeats and links of a node
    with itself don't matter. Each round ties every node to the least node among
    its neighbours, first from the larger side, then from the smaller one; a few
    rounds turn each component into a star. No component is ever gathered in
    one place.
    """
    a, b = links.columns
    stars = saved(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return stars
        before = state
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = saved(small.unionByName(least.withColumnRenamed("least", "root")).distinct())
