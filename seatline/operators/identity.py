"""Who bought: a customer hash for every order of both systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatline.functions.columns import grows, join_known


def resolve_identity(orders: DataFrame, legacy_orders: DataFrame, ledger: DataFrame, matched: DataFrame, roots: DataFrame) -> DataFrame:
    """Current orders use their own hash. Archive orders use the latest matched charge's
    hash, else the imported copy's minimum hash, else the account's most frequent hash,
    else a hashed account surrogate. A rooted transfer takes its root's result."""
    cur = orders.select(
        "order_key", F.lit("current").alias("source_system"),
        F.col("customer_hash").alias("direct_hash"),
        F.when(F.col("customer_hash").isNotNull(), "cms").alias("direct_source"),
        F.lit(None).cast("string").alias("account"),
    )
    charge_hash = (
        matched.where(F.col("order_key").isNotNull() & F.col("customer_hash").isNotNull())
        .join(grows(ledger.where(F.col("source_object") == "charge").select("txn_id", "created_at")), "txn_id")
        .groupBy(F.col("order_key").alias("_sk"))
        .agg(F.max_by("customer_hash", F.struct("created_at", "txn_id")).alias("stripe_hash"))
    )
    imported = (
        orders.where((F.col("source") == "wordpressImport") & F.col("wordpress_order_id").isNotNull()
                     & F.col("customer_hash").isNotNull())
        .groupBy(F.concat(F.lit("woo-"), F.col("wordpress_order_id")).alias("_ik"))
        .agg(F.min("customer_hash").alias("import_hash"))
    )
    acct = F.trim(F.col("woo_customer_id"))
    leg = (
        legacy_orders.select("order_key", F.when((acct != "") & (acct != "0"), F.col("woo_customer_id")).alias("account"))
        .join(grows(charge_hash), F.col("order_key") == F.col("_sk"), "left")
        .join(grows(imported), F.col("order_key") == F.col("_ik"), "left")
        .select(
            "order_key", F.lit("legacy").alias("source_system"),
            F.coalesce("stripe_hash", "import_hash").alias("direct_hash"),
            F.when(F.col("stripe_hash").isNotNull(), "stripe")
            .when(F.col("import_hash").isNotNull(), "cms_import").alias("direct_source"),
            "account",
        )
    )
    direct = cur.unionByName(leg)
    propagated = (
        direct.where(F.col("account").isNotNull() & F.col("direct_hash").isNotNull())
        .groupBy("account", "direct_hash").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("account")
        .agg(F.min(F.struct((-F.col("n")).alias("_n"), F.col("direct_hash").alias("h"))).alias("_b"))
        .select("account", F.col("_b.h").alias("propagated_hash"))
    )
    surrogate = F.concat(
        F.lit("woo-cust-"),
        F.substring(F.sha2(F.concat(F.lit("woo-customer:"), F.col("account")), 256), 1, 32),
    )
    resolved = join_known(direct, propagated, "account").select(
        "order_key", "source_system",
        F.coalesce("direct_hash", "propagated_hash", F.when(F.col("account").isNotNull(), surrogate)).alias("customer_hash"),
        F.when(F.col("direct_hash").isNotNull(), F.col("direct_source"))
        .when(F.col("propagated_hash").isNotNull(), "woo_propagated")
        .when(F.col("account").isNotNull(), "woo_surrogate")
        .otherwise("unresolved").alias("identity_source"),
    )
    rooted = roots.where(F.col("root_order_key").isNotNull()).select(
        F.col("order_key").alias("_tk"), "root_order_key"
    )
    root_res = resolved.select(
        F.col("order_key").alias("_rk"), F.col("customer_hash").alias("_rh"), F.col("identity_source").alias("_rs")
    )
    root_known = rooted.join(grows(root_res), F.col("root_order_key") == F.col("_rk"), "left")
    r = resolved.join(grows(root_known), F.col("order_key") == F.col("_tk"), "left")
    return r.select(
        "order_key", "source_system",
        F.when(F.col("_tk").isNull(), F.col("customer_hash"))
        .when(F.col("_rs") == "unresolved", F.lit(None).cast("string"))
        .otherwise(F.col("_rh")).alias("customer_hash"),
        F.when(F.col("_tk").isNull(), F.col("identity_source"))
        .when(F.col("_rs") == "unresolved", "unresolved")
        .otherwise("transfer_parent").alias("identity_source"),
    )
