"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatline.llm.storage import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``smallest``, the smallest node reachable over the links ``u``, ``v`` (longs) in either direction.

    Every node points at the smallest node it knows of. In each round the nodes of a link tell each other
    and each other's target what they point at, and every node then takes over its target's target. The
    pointers reach the ends of long chains in few rounds, each written to the shared folder. All joins are
    sort-merge joins, so that no table of nodes passes through one machine.
    """
    links = links.where("u != v")
    links = stored(links.union(links.select("v", "u")).distinct(), "component-links")
    now = stored(links.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("v"))
                 .select("node", F.least("node", "v").alias("smallest")), "components")
    while True:
        at_u = now.select(F.col("node").alias("u"), F.col("smallest").alias("from_u"))
        at_v = now.select(F.col("node").alias("v"), F.col("smallest").alias("from_v"))
        told = (links.hint("merge").join(at_u, "u").hint("merge").join(at_v, "v").where("from_v < from_u")
                .select(F.explode(F.array("u", "from_u")).alias("node"), "from_v")
                .groupBy("node").agg(F.min("from_v").alias("told")))
        better = stored(now.hint("merge").join(told, "node", "left").select(
            "node", F.col("smallest").alias("before"), F.least("smallest", "told").alias("smallest")), "components")
        target = better.select(F.col("node").alias("smallest"), F.col("smallest").alias("next"))
        after = stored(better.hint("merge").join(target, "smallest", "left")
                       .select("node", "before", F.least("smallest", "next").alias("smallest")), "components")
        now = after.select("node", "smallest")
        if after.where("smallest < before").isEmpty():
            return now
