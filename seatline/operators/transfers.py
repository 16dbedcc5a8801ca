"""Seat transfers in the archive: a zero-total order whose parent is an earlier order
moved seats of that purchase to another class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seatline.config import LEGACY_PAID_STATUSES
from seatline.functions.columns import grows

MAX_STEPS = 5


def ticket_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    kinds = products.select("woo_product_id", "product_kind")
    return lines.join(grows(kinds.where("product_kind = 'ticket'")), "woo_product_id")


def transfer_roots(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each transfer order's root purchase, walking parent pointers through transfers only.

    All transfers walk at once, one equi-join with the table of roots and transfers per step. A missing
    parent, a non-transfer in between, a cycle or more than five steps leaves root and depth NULL.
    """
    seats = ticket_lines(lines, products).groupBy("order_key").agg(
        F.sum(F.coalesce("quantity", F.lit(1))).cast("bigint").alias("ticket_seats"), F.bool_or(F.col("line_total") > 0).alias("_valued"))
    paid = F.col("status").isin(*LEGACY_PAID_STATUSES)
    is_root = paid & (F.col("total") > 0)
    is_transfer = paid & (F.col("total") == 0) & F.col("parent_order_key").isNotNull() & F.coalesce("_valued", F.lit(False))
    kinds = orders.join(grows(seats), "order_key", "left").withColumn("n_kind", F.when(is_root, "root").when(is_transfer, "transfer"))
    nodes = grows(kinds.where("n_kind is not null").select(F.col("order_key").alias("n_key"), "n_kind", F.col("parent_order_key").alias("n_parent")))
    walk = kinds.where("n_kind = 'transfer'").select(
        "order_key", "parent_order_key", F.lit(None).cast("string").alias("root_order_key"), F.lit(None).cast("int").alias("depth"),
        F.coalesce("paid_at", "created_at").alias("transferred_at"), "ticket_seats", F.col("parent_order_key").alias("_at"))
    found, passed = F.col("n_kind") == "root", F.col("n_kind") == "transfer"
    for step in range(1, MAX_STEPS + 1):
        # Whoever has arrived, or can't go on, stays where it is: without a place they would all meet in one task.
        walk = walk.join(nodes, F.col("_at") == F.col("n_key"), "left").withColumns({
            "root_order_key": F.coalesce("root_order_key", F.when(found, F.col("n_key"))),
            "depth": F.coalesce("depth", F.when(found, F.lit(step))),
            "_at": F.when(passed, F.col("n_parent")).otherwise(F.col("_at")),
        }).drop(*nodes.columns)
    return walk.drop("_at")


def hold_seats(roots: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Which transfer lines still hold seats of their root purchase.

    Lines of transfers sharing a root rank newest first (then numeric order id
    descending, then line key); each takes seats until the root's are used up, a
    running sum over the earlier ranks. A transfer that was itself transferred on
    holds nothing and has no rank.
    """
    tl = ticket_lines(lines, products).select(
        "order_item_key", "order_key", F.coalesce("quantity", F.lit(1)).alias("seats")
    )
    parents = roots.select(F.col("parent_order_key").alias("order_key"), F.lit(True).alias("_moved_on")).distinct()
    root_seats = tl.groupBy(F.col("order_key").alias("_claim")).agg(F.sum("seats").alias("root_seats"))
    ranks = F.col("root_order_key").isNotNull() & F.col("_moved_on").isNull()
    t = (
        roots.select("order_key", "root_order_key", "transferred_at", F.coalesce("root_order_key", "order_key").alias("_claim"))
        .join(grows(tl), "order_key").join(grows(parents), "order_key", "left").join(grows(root_seats), "_claim", "left")
        .withColumns({"_num": F.regexp_extract("order_key", r"(\d+)$", 1).try_cast("bigint"), "_ranks": ranks})
    )
    w = Window.partitionBy("_claim", "_ranks").orderBy(
        F.col("transferred_at").desc_nulls_last(), F.col("_num").desc_nulls_last(), F.col("order_item_key")
    )
    before = F.coalesce(F.sum("seats").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.greatest(F.lit(0), F.least(F.col("seats"), F.col("root_seats") - F.col("_before")))
    held = t.withColumns({"_rank": F.row_number().over(w), "_before": before}).withColumn(
        "seats_held", F.when(F.col("_moved_on"), 0).when(F.col("_ranks") & F.col("root_seats").isNotNull(), left).otherwise(F.col("seats")))
    return held.select(
        "order_item_key", "order_key", "root_order_key", F.col("seats").cast("bigint"),
        F.when(F.col("_ranks"), F.col("_rank")).alias("hold_rank"), F.col("seats_held").cast("bigint"),
        (F.col("root_order_key").isNotNull() & (F.col("seats_held") == 0)).alias("superseded"),
    )
