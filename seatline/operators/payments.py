"""Payment ledger: personal data stripped on the way in, a typed ledger, and the
waterfall that ties each charge (and its refunds and disputes) to one order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatline.config import CURRENT_PAID_STATUSES
from seatline.functions.columns import as_bool, as_long, finite, grows, join_known, json_object, text_struct, ws_trim
from seatline.operators.staging import latest_entity

# Loader entity to object kind.
ENTITY_KIND = {
    "balance_transactions": "balance_transaction",
    "refunds": "refund",
    "disputes": "dispute",
    "payouts": "payout",
}
# Fields kept per object kind; everything else (names, emails, phones, addresses,
# card details, credentials) is dropped.
KEPT = {
    "balance_transaction": ["id", "object", "type", "reporting_category", "created", "available_on",
                            "amount", "fee", "net", "currency", "source"],
    "charge": ["id", "object", "amount", "amount_captured", "amount_refunded", "created", "currency",
               "status", "paid", "refunded", "disputed", "payment_intent", "metadata",
               "customer_hash", "order_ref"],
    "refund": ["id", "object", "amount", "created", "currency", "status", "reason", "charge", "payment_intent"],
    "dispute": ["id", "object", "amount", "created", "currency", "status", "reason", "charge", "payment_intent"],
    "payout": ["id", "object", "amount", "created", "arrival_date", "currency", "status", "type", "method"],
}
# Fields holding another object's id; an expanded object collapses to its id.
ID_FIELDS = {"payment_intent", "charge"}
NUMBER_FIELDS = {"created", "available_on", "amount", "fee", "net", "amount_captured",
                 "amount_refunded", "arrival_date"}
BOOL_FIELDS = {"paid", "refunded", "disputed"}
# Charge metadata keys that may be stored (values containing '@' are dropped).
METADATA_KEYS = ["CheckoutSessionKey", "OrderNumber", "EventKey", "TicketCount", "AdHocChargeGuid", "Type", "order_id"]

OBJECT_FIELDS = sorted(
    {f for fs in KEPT.values() for f in fs} - {"customer_hash", "order_ref"}
    | {"description", "receipt_email", "billing_details"}
)
OBJECT_SCHEMA = text_struct(OBJECT_FIELDS)
METADATA_SCHEMA = T.MapType(T.StringType(), T.StringType())


def _obj(text: Column) -> Column:
    return json_object(text, OBJECT_SCHEMA)


def _id_of(text: Column) -> Column:
    t = F.ltrim(text)
    found = F.when(t.startswith("{"), F.get_json_object(text, "$.id")).when(~t.startswith("["), text)
    return F.when(~found.contains("@"), found)


def _metadata(m: Column) -> Column:
    """What may be stored of a charge's parsed metadata."""
    kept = F.map_filter(m, lambda k, v: k.isin(*METADATA_KEYS) & (v.isNull() | _scalar(v).isNotNull()))
    return F.when(m.isNotNull(), kept)


def customer_hash(o: Column, m: Column) -> Column:
    """SHA-256 of the first non-blank email among receipt, billing and metadata emails; ``m`` is the parsed metadata."""
    billing = F.get_json_object(o["billing_details"], "$.email")
    candidates = [o["receipt_email"], billing, m["customer_email"], m["Customer Email"]]
    cleaned = [F.nullif(F.lower(ws_trim(c)), F.lit("")) for c in candidates]
    return F.sha2(F.coalesce(*cleaned), 256)


def order_ref(o: Column) -> Column:
    return F.nullif(F.regexp_extract(o["description"], r"Order #?(\d+)", 1), F.lit(""))


def _field(o: Column, name: str) -> Column:
    if name in NUMBER_FIELDS:
        return as_long(o[name])
    if name in BOOL_FIELDS:
        return as_bool(o[name])
    if name in ID_FIELDS:
        return _id_of(o[name])
    return _scalar(o[name])


def _scalar(c: Column) -> Column:
    """Text that may be stored: no object or array, and nothing that could be an email address."""
    t = F.ltrim(c)
    return F.when(~(t.startswith("{") | t.startswith("[") | t.contains("@")), c)


def _clean_fields(o: Column, kind: str, **ready: Column) -> list[Column]:
    """The kept fields of an object but its source; those in ``ready`` are taken from there."""
    return [(ready[f] if f in ready else _field(o, f)).alias(f) for f in KEPT[kind] if f != "source"]


def _clean_struct(o: Column, kind: str, **ready: Column) -> Column:
    return F.struct(*_clean_fields(o, kind, **ready))


def _clean_source_variant(src_text: Column, so: Column, **of_charge: Column) -> Column:
    """A balance transaction's source: NULL, an id, or an object (parsed as ``so``) cleaned by its kind."""
    kind = so["object"]
    as_json = F.when(kind == "charge", F.to_json(_clean_struct(so, "charge", **of_charge)))
    for k in ("refund", "dispute", "payout"):
        as_json = as_json.when(kind == k, F.to_json(_clean_struct(so, k)))
    as_json = as_json.otherwise(F.to_json(F.struct(_scalar(so["id"]).alias("id"), _scalar(so["object"]).alias("object"))))
    is_object = F.ltrim(src_text).startswith("{")
    text_variant = F.try_variant_get(F.try_parse_json(F.to_json(F.array(src_text))), "$[0]", "variant")
    return F.when(is_object, F.try_parse_json(as_json)).when(
        _scalar(src_text).isNotNull(), text_variant
    )


def with_clean_payload(rows: DataFrame) -> DataFrame:
    """``rows`` with the JSON text of the stored payment object as ``payload``, NULL for one that is not an object.

    ``customer_hash`` and ``order_ref`` are added; only balance transactions of charges have them. Every JSON text is
    parsed in a step of its own: inside one expression, Spark would parse it again for each field.
    """
    o, so, m = F.col("_object"), F.col("_source"), F.col("_metadata")
    is_charge = (F.col("entity") == "balance_transactions") & (so["object"] == "charge")
    parsed = (
        rows.withColumn("_object", _obj(F.col("payload")))
        .withColumn("_source", _obj(o["source"]))
        .withColumn("_metadata", F.when(is_charge, json_object(so["metadata"], METADATA_SCHEMA)))
        .withColumns({"customer_hash": F.when(is_charge, customer_hash(so, m)), "order_ref": F.when(is_charge, order_ref(so))})
    )
    source = _clean_source_variant(
        o["source"], so, metadata=_metadata(m), customer_hash=F.col("customer_hash"), order_ref=F.col("order_ref"))
    out = F.when(F.col("entity") == "balance_transactions",
                 F.to_json(F.struct(*_clean_fields(o, "balance_transaction"), source.alias("source"))))
    for entity, kind in ENTITY_KIND.items():
        if kind != "balance_transaction":
            out = out.when(F.col("entity") == entity, F.to_json(_clean_struct(o, kind)))
    return parsed.withColumn("payload", F.when(o.isNotNull(), out)).drop("_object", "_source", "_metadata")


def sanitize_payments(rows: DataFrame) -> DataFrame:
    """One sanitized row per received payment row, with hashed customer and order reference."""
    return with_clean_payload(rows.select("entity", "key", "updated_at", "payload"))


LEDGER_COLUMNS = [
    "txn_id", "type", "reporting_category", "created_at", "amount", "fee", "net", "currency",
    "source_id", "source_object", "charge_id", "refund_id", "payment_intent_id",
    "checkout_session_key", "order_number", "woo_order_id", "order_ref", "adhoc_charge_key",
    "customer_hash",
]


def stage_ledger(balance_rows: DataFrame) -> DataFrame:
    """Typed ledger: newest version per transaction, read through the sanitizing rules.

    The payload is parsed once; each field is taken as sanitization would store it
    (reference objects collapse to ids, only allowlisted metadata without '@' is kept,
    metadata and order reference exist only on charges), so the ledger equals a
    parse of the stored sanitized payload without a second JSON round trip.
    """
    latest = latest_entity(balance_rows)
    parsed = latest.select(F.col("key").alias("txn_id"), _obj(F.col("payload")).alias("o"))
    parsed = parsed.select("txn_id", "o", _obj(F.col("o.source")).alias("so"))
    parsed = parsed.withColumn("m", json_object(F.col("so.metadata"), METADATA_SCHEMA))
    o, so, m = F.col("o"), F.col("so"), F.col("m")
    src_text = o["source"]
    src_is_obj = F.ltrim(src_text).startswith("{")
    kind = F.when(src_is_obj, _scalar(so["object"]))
    is_charge = kind == "charge"
    meta = F.when(is_charge, _metadata(m))
    money = lambda c: finite(o[c].try_cast("double")) / F.lit(100.0)
    return parsed.select(
        "txn_id",
        _scalar(o["type"]).alias("type"),
        _scalar(o["reporting_category"]).alias("reporting_category"),
        F.timestamp_seconds(as_long(o["created"])).alias("created_at"),
        money("amount").alias("amount"),
        money("fee").alias("fee"),
        money("net").alias("net"),
        _scalar(o["currency"]).alias("currency"),
        F.when(src_is_obj, _scalar(so["id"])).otherwise(_scalar(src_text)).alias("source_id"),
        kind.alias("source_object"),
        F.when(is_charge, _scalar(so["id"]))
        .when(kind.isin("refund", "dispute"), _id_of(so["charge"])).alias("charge_id"),
        F.when(kind == "refund", _scalar(so["id"])).alias("refund_id"),
        F.when(kind.isin("charge", "refund", "dispute"), _id_of(so["payment_intent"])).alias("payment_intent_id"),
        F.lower(meta["CheckoutSessionKey"]).alias("checkout_session_key"),
        meta["OrderNumber"].alias("order_number"),
        meta["order_id"].alias("woo_order_id"),
        F.when(is_charge, order_ref(so)).alias("order_ref"),
        F.lower(meta["AdHocChargeGuid"]).alias("adhoc_charge_key"),
        F.when(is_charge, customer_hash(so, m)).alias("customer_hash"),
    )


def stage_payment_refunds(refund_rows: DataFrame) -> DataFrame:
    """Typed refunds of the payment provider, one per refund id; the shop's own refunds are staged elsewhere."""
    o = F.col("o")
    return latest_entity(refund_rows).select(F.col("key").alias("refund_id"), _obj(F.col("payload")).alias("o")).select(
        "refund_id",
        F.timestamp_seconds(as_long(o["created"])).alias("created_at"),
        (finite(o["amount"].try_cast("double")) / F.lit(100.0)).alias("amount"),
        *(_scalar(o[c]).alias(c) for c in ("currency", "status", "reason")),
        _id_of(o["charge"]).alias("charge_id"),
        _id_of(o["payment_intent"]).alias("payment_intent_id"),
    )


def match_payments(ledger: DataFrame, orders: DataFrame) -> DataFrame:
    """Order of every transaction via a waterfall on its charge's first charge transaction.

    Checkout session (paid orders first, then newest, then lowest key), order number
    (newest, then lowest key), archive id in metadata, archive id in the description,
    ad hoc charge, else none. Lookups are de-duplicated to one order per join key
    before joining, so no join can fan out.
    """
    charges = ledger.where((F.col("source_object") == "charge") & F.col("charge_id").isNotNull())
    deciding = charges.groupBy("charge_id").agg(
        F.min(F.struct(
            F.col("created_at").isNull().alias("_n"), "created_at", "txn_id", "checkout_session_key",
            "order_number", "woo_order_id", "order_ref", "adhoc_charge_key", "customer_hash",
        )).alias("d")
    ).select("charge_id", "d.*").drop("_n", "created_at", "txn_id")

    paid_first = F.when(F.col("status").isin(*CURRENT_PAID_STATUSES), 0).otherwise(1)
    newest_first = F.coalesce(-F.unix_micros("created_at"), F.lit(2**63 - 1))  # undated orders come last
    by_session = (
        orders.where(F.col("checkout_session_key").isNotNull())
        .groupBy("checkout_session_key")
        .agg(F.min(F.struct(paid_first.alias("_p"), newest_first.alias("_t"),
                            F.col("order_key"))).alias("_b"))
        .select("checkout_session_key", F.col("_b.order_key").alias("_by_session"))
    )
    by_number = (
        orders.where(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(F.min(F.struct(newest_first.alias("_t"), F.col("order_key"))).alias("_b"))
        .select("order_number", F.col("_b.order_key").alias("_by_number"))
    )
    d = join_known(join_known(deciding, by_session, "checkout_session_key"), by_number, "order_number")
    method = (
        F.when(F.col("_by_session").isNotNull(), "checkout_session")
        .when(F.col("_by_number").isNotNull(), "order_number")
        .when(F.col("woo_order_id").isNotNull(), "woo_metadata")
        .when(F.col("order_ref").isNotNull(), "woo_description")
        .when(F.col("adhoc_charge_key").isNotNull(), "adhoc")
        .otherwise("none")
    )
    order_key = (
        F.when(F.col("_by_session").isNotNull(), F.col("_by_session"))
        .when(F.col("_by_number").isNotNull(), F.col("_by_number"))
        .when(F.col("woo_order_id").isNotNull(), F.concat(F.lit("woo-"), F.col("woo_order_id")))
        .when(F.col("order_ref").isNotNull(), F.concat(F.lit("woo-"), F.col("order_ref")))
    )
    decided = d.select(
        F.col("charge_id").alias("_cid"), order_key.alias("order_key"), method.alias("match_method"),
        F.col("customer_hash"),
    )
    # Transactions without a charge are set aside: their missing keys would meet in one task.
    charged = ledger.where("charge_id is not null").select("txn_id", "charge_id").join(
        grows(decided), F.col("charge_id") == F.col("_cid"), "left").drop("_cid")
    return charged.unionByName(ledger.where("charge_id is null").select("txn_id", "charge_id"), allowMissingColumns=True).select(
        "txn_id", "charge_id", "order_key",
        F.coalesce("match_method", F.lit("none")).alias("match_method"),
        "customer_hash",
    )


def audit_order_payments(ledger: DataFrame) -> DataFrame:
    """Per order reference, straight from the ledger: charges, charged, refunded, fees."""
    ref = (
        F.when(F.col("order_number").isNotNull(), F.concat(F.lit("num:"), F.col("order_number")))
        .when(F.col("woo_order_id").isNotNull(), F.concat(F.lit("woo-"), F.col("woo_order_id")))
        .when(F.col("order_ref").isNotNull(), F.concat(F.lit("woo-"), F.col("order_ref")))
    )
    charges = ledger.where(F.col("source_object") == "charge").select(
        ref.alias("order_ref_key"), "charge_id", "amount", "fee"
    ).where(F.col("order_ref_key").isNotNull())
    per_charge = charges.groupBy("order_ref_key", "charge_id").agg(
        F.sum("amount").alias("charged"), F.sum("fee").alias("fees")
    )
    followers = ledger.where(
        F.col("source_object").isin("refund", "dispute") & F.col("charge_id").isNotNull()
    ).groupBy(F.col("charge_id").alias("_cid")).agg(
        (F.lit(0.0) - F.sum(F.when(F.col("reporting_category").isin("refund", "refund_failure"), F.col("amount")).otherwise(0.0))).alias("refunded"),
        F.sum(F.when(F.col("source_object") == "refund", F.col("fee")).otherwise(0.0)).alias("refund_fees"),
    )
    joined = per_charge.join(followers, F.col("charge_id") == F.col("_cid"), "left")
    return joined.groupBy("order_ref_key").agg(
        F.count_distinct("charge_id").alias("charges"),
        F.sum("charged").alias("charged"),
        F.coalesce(F.sum("refunded"), F.lit(0.0)).alias("refunded"),
        F.sum("fees").alias("fees"),
        F.coalesce(F.sum("refund_fees"), F.lit(0.0)).alias("refund_fees"),
    )


def payment_key_coverage(ledger: DataFrame) -> DataFrame:
    """Yearly share of charges carrying any order join key; failing below 97%."""
    has_key = (
        F.col("checkout_session_key").isNotNull() | F.col("order_number").isNotNull()
        | F.col("woo_order_id").isNotNull() | F.col("order_ref").isNotNull()
        | F.col("adhoc_charge_key").isNotNull()
    )
    g = ledger.where(F.col("source_object") == "charge").groupBy(
        F.year("created_at").alias("year")
    ).agg(F.count(F.lit(1)).alias("charges"), F.count_if(has_key).alias("with_key"))
    return g.select(
        "year", "charges", "with_key",
        (F.col("with_key") / F.col("charges")).alias("rate"),
        ((F.col("with_key") / F.col("charges")) < 0.97).alias("failing"),
    )
