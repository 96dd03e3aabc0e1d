"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlog.llm.texts import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node reachable from it.

    ``links`` has the columns ``a`` and ``b`` (whole numbers); direction,
    repeated links and links of a node to itself do not matter.  Each step
    re-attaches neighbours to the smallest node next to them, which halves
    long chains, until every component is a star around its smallest node.
    Only minima are gathered per node, never its list of neighbours.
    """
    stars = saved(links.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
                  .filter("low < high").distinct(), "links")
    if stars.isEmpty():
        return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    state = None
    while True:
        # every node's larger neighbours move to the smallest node next to it
        both = stars.union(stars.select("high", "low")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        wide = both.filter("other > node").join(least, "node").select(F.col("least").alias("low"), F.col("other").alias("high")).distinct()
        # every node and its smaller neighbours move to the smallest of them
        least = wide.groupBy("high").agg(F.min("low").alias("least"))
        near = wide.join(least, "high").filter("low > least").select(F.col("least").alias("low"), F.col("low").alias("high"))
        stars = saved(near.union(least.select("least", "high")).distinct(), "links")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = now
