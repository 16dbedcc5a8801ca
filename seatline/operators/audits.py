"""Data-quality audits. Each returns the violating rows (empty when all is well) with a
severity, so a build can stop on errors and report warnings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatline.config import CURRENT_PAID_STATUSES
from seatline.functions.columns import business_date, grows, is_json_object
from seatline.operators.web import is_phantom

ORDER_STATUSES = ("Pending", "Paid", "Abandoned", "Failed", "Refunded", "Partial Refund", "On Hold", "Draft", "Cancelled")
ORDER_SOURCES = ("webapp", "wordpressImport")
ITEM_TYPES = ("ticket", "giftCard", "other")
TICKET_STATUSES = ("Held", "Pending", "Paid", "Active", "Used", "Transferred", "Expired", "Failed", "Refunded", "Cancelled")
REFUND_STATUSES = ("Pending", "Succeeded", "Failed")
VIOLATION = "rule string, table_name string, column_name string, key_value string, bad_value string, severity string"


def _v(df: DataFrame, rule: str, table: str, column: str, key: Column, bad: Column, severity: str) -> DataFrame:
    return df.select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                     key.cast("string").alias("key_value"), bad.cast("string").alias("bad_value"), F.lit(severity).alias("severity"))


def unique(df: DataFrame, table: str, key: str) -> DataFrame:
    d = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return _v(d, "unique", table, key, F.col(key), F.col("n"), "error")


def not_null(df: DataFrame, table: str, key: str, column: str) -> DataFrame:
    return _v(df.where(F.col(column).isNull()), "not_null", table, column, F.col(key), F.lit(None), "error")


def accepted(df: DataFrame, table: str, key: str, column: str, values: Sequence[str]) -> DataFrame:
    bad = df.where(F.col(column).isNull() | ~F.col(column).isin(*values))
    return _v(bad, "accepted", table, column, F.col(key), F.col(column), "error")


def relationship(df: DataFrame, table: str, key: str, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    p = parent.select(F.col(parent_key).alias("_pk")).distinct()
    bad = df.where(F.col(column).isNotNull()).join(p, F.col(column) == F.col("_pk"), "left_anti")
    return _v(bad, "relationship", table, column, F.col(key), F.col(column), "warn")


def check_constraints(orders, items, tickets, refunds, events) -> DataFrame:
    """Key, null, accepted-value and reference checks on the staged shop tables."""
    parts = [
        unique(orders, "stage_orders", "order_key"),
        unique(items, "stage_order_items", "order_item_key"),
        unique(tickets, "stage_tickets", "ticket_key"),
        unique(refunds, "stage_refunds", "refund_key"),
        not_null(items, "stage_order_items", "order_item_key", "order_key"),
        not_null(tickets, "stage_tickets", "ticket_key", "order_key"),
        not_null(refunds, "stage_refunds", "refund_key", "order_key"),
        accepted(orders, "stage_orders", "order_key", "status", ORDER_STATUSES),
        accepted(orders, "stage_orders", "order_key", "source", ORDER_SOURCES),
        accepted(items, "stage_order_items", "order_item_key", "item_type", ITEM_TYPES),
        accepted(tickets, "stage_tickets", "ticket_key", "status", TICKET_STATUSES),
        accepted(refunds, "stage_refunds", "refund_key", "status", REFUND_STATUSES),
        relationship(items, "stage_order_items", "order_item_key", "order_key", orders, "order_key"),
        relationship(tickets, "stage_tickets", "ticket_key", "order_key", orders, "order_key"),
        relationship(refunds, "stage_refunds", "refund_key", "order_key", orders, "order_key"),
        relationship(tickets, "stage_tickets", "ticket_key", "event_key", events, "event_key"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_payloads(logs: DataFrame, as_of: dt.date) -> DataFrame:
    """'@' in any stored payment payload; recent payloads that are not JSON objects."""
    cols = ["source", "entity", "key", "updated_at", "_loaded_at"]
    email = logs.where((F.col("source") == "payments") & F.coalesce(F.col("payload").contains("@"), F.lit(False))).select(
        F.lit("email_in_payment").alias("rule"), *cols)
    start = dt.datetime.combine(as_of - dt.timedelta(days=3), dt.time())
    recent = logs.where((F.col("_loaded_at") >= F.lit(start)) & (F.col("_loaded_at") < F.lit(dt.datetime.combine(as_of, dt.time()))))
    not_obj = recent.where(~is_json_object(F.col("payload"))).select(F.lit("not_object").alias("rule"), *cols)
    return email.unionByName(not_obj).withColumn("severity", F.lit("error"))


def check_freshness(spark, raw: DataFrame, hits: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Stale or empty data relative to the run time: orders 1 day, search 2, sessions 3."""
    orders = raw.where((F.col("source") == "shop") & (F.col("entity") == "orders")).agg(F.max("_loaded_at").alias("newest")).select(
        F.lit("orders").alias("check_name"), "newest", F.lit(1).alias("limit_days"))
    search = raw.where(F.col("source") == "search").agg(F.max("_loaded_at").alias("newest")).select(
        F.lit("search").alias("check_name"), "newest", F.lit(2).alias("limit_days"))
    sid = F.get(F.filter("event_params", lambda p: p["key"] == F.lit("ga_session_id")), 0)["value"]
    has_sid = F.coalesce(sid["int_value"], F.trim(sid["string_value"]).try_cast("bigint")).isNotNull()
    sessions = hits.where(F.col("shard").rlike(r"^\d{8}$") & has_sid).agg(
        F.timestamp_micros(F.max("event_timestamp")).alias("newest")).select(
        F.lit("sessions").alias("check_name"), "newest", F.lit(3).alias("limit_days"))
    u = orders.unionByName(search).unionByName(sessions)
    run = F.lit(as_of).cast("timestamp")
    age = F.timestamp_diff("HOUR", F.col("newest"), run).cast("bigint")
    age_micros = F.unix_micros(run) - F.unix_micros("newest")
    limit_micros = F.col("limit_days").cast("bigint") * F.lit(86_400_000_000)
    return u.select("check_name", "newest", age.alias("age_hours"), F.col("limit_days").cast("int"),
                    (F.col("newest").isNull() | (age_micros > limit_micros)).alias("stale"))


def check_economics(economics: DataFrame, orders_c: DataFrame, items_inputs: DataFrame, held: DataFrame,
                    bills: DataFrame) -> DataFrame:
    """Conservation per root order and per line.

    - allocated refunds, disputes and actual fees equal what the order's bill says, and realized
      revenue what its lines had before transfers (within a cent, transfer lines credited to their root);
    - realized revenue of a paid order of either shop equals its recorded total (a warning, as shops charge taxes and postage too);
    - transferred seats: seats kept by root lines plus seats held by transfers equal the
      seats the root bought;
    - shares sum to net on every line.
    """
    root = F.coalesce("transfer_root_order_key", "order_key")
    alloc = economics.groupBy(root.alias("order_key")).agg(
        F.sum("realized_revenue").alias("realized"), F.sum("refunded_amount").alias("refunded"),
        F.sum("disputed_amount").alias("disputed"), F.sum("processing_fee").alias("fee"),
        F.sum(F.when(F.col("item_kind") == "ticket", F.col("seats")).otherwise(0)).alias("seats_now"),
        F.sum("seats_purchased").alias("seats_bought"),
    )
    src = items_inputs.groupBy(F.col("order_key").alias("_o")).agg(
        F.sum("realized_revenue").alias("s_realized"),
        F.sum(F.when(F.col("item_kind") == "ticket", F.col("seats")).otherwise(0)).alias("s_seats"),
    ).join(bills.select(
        F.col("order_key").alias("_o"), F.when(~F.col("returned_in_full"), F.col("order_refunded")).alias("s_refunded"),
        F.col("order_disputed").alias("s_disputed"), F.when(F.col("charged"), F.col("actual_fee")).alias("s_fee")), "_o")
    rooted = held.where("root_order_key is not null")
    moved = rooted.select(F.col("order_key").alias("_t"), F.lit(True).alias("moved")).distinct()
    passed_on = rooted.select(F.col("root_order_key").alias("_r"), F.lit(True).alias("passed_on")).distinct()
    # What the customer was charged, as the shops recorded it; an archive order without a total was not paid for.
    priced = orders_c.where(~F.col("is_transfer") & ((F.col("era") == "current") | (F.col("gross_revenue") > 0))).select(
        F.col("order_key").alias("_co"), (F.col("gross_revenue") + F.coalesce("gift_card_applied", F.lit(0.0))).alias("s_total"))
    # All amounts of an order stand side by side, so that one pass makes every comparison.
    orders = alloc
    for table, key in ((src, "_o"), (moved, "_t"), (passed_on, "_r"), (priced, "_co")):
        orders = orders.join(grows(table), F.col("order_key") == F.col(key), "left")

    def broken(check: str, measure: str, test, source: str, now: str):
        return F.when(test, F.struct(F.lit(check).alias("check_name"), F.lit(measure).alias("measure"),
                                     F.col(source).cast("double").alias("expected"), F.col(now).cast("double").alias("actual")))

    own = F.col("moved").isNull()
    off = lambda now, source: F.abs(F.col(now) - F.col(source)) > 0.01
    measures = [("realized_revenue", "realized", "s_realized"), ("refunded_amount", "refunded", "s_refunded"),
                ("disputed_amount", "disputed", "s_disputed"), ("processing_fee", "fee", "s_fee")]
    found = F.array_compact(F.array(
        *(broken("allocation_conserves", name, own & off(now, source), source, now) for name, now, source in measures),
        broken("transfer_seats_conserve", "seats", own & F.col("passed_on") & (F.col("s_seats") > 0) & (F.col("seats_now") != F.col("s_seats")),
               "s_seats", "seats_now"),
        broken("realized_matches_total", "realized_revenue", off("realized", "s_total"), "s_total", "realized")))
    shares = economics.where(F.abs(F.col("platform_share") + F.col("instructor_share") - F.col("net_distributable")) > 0.01).select(
        F.lit("shares_sum_to_net").alias("check_name"), F.col("order_item_key").alias("order_key"), F.lit("shares").alias("measure"),
        F.col("net_distributable").alias("expected"), (F.col("platform_share") + F.col("instructor_share")).alias("actual"))
    out = orders.select("order_key", F.inline(found)).unionByName(shares).select("check_name", "order_key", "measure", "expected", "actual")
    return out.withColumn("severity", F.when(F.col("check_name") == "realized_matches_total", "warn").otherwise("error"))


def check_invariants(orders_c, economics, stage_orders, repaired, reconciliation, latest_raw, stage_keys, as_of: dt.date) -> DataFrame:
    """Cross-table invariants; one row per violating key."""
    def v(df, name, key, detail, severity="error"):
        return df.select(F.lit(name).alias("check_name"), key.cast("string").alias("key"), detail.cast("string").alias("detail"),
                         F.lit(severity).alias("severity"))

    net = v(orders_c.where((F.col("net_revenue") > F.col("gross_revenue") + 0.005) | (F.col("net_revenue") < -0.005)),
            "net_within_gross", F.col("order_key"), F.concat_ws("/", F.col("net_revenue"), F.col("gross_revenue")))
    fee = v(economics.where((F.col("fee_source") == "actual") & (F.col("processing_fee") > 0.1 * F.abs(F.col("realized_revenue")) + 1.0)),
            "fee_plausible", F.col("order_item_key"), F.col("processing_fee"), "warn")
    settled = v(economics.where((F.col("era") == "current") & (F.col("fee_source") == "estimated")
                                & (F.col("purchase_date") < F.lit(as_of - dt.timedelta(days=2)))),
                "no_estimated_fee_once_settled", F.col("order_item_key"), F.col("purchase_date"), "warn")
    imported = stage_orders.where((F.col("source") == "webapp") & F.col("wordpress_order_id").isNotNull()).select(
        F.concat(F.lit("woo-"), F.col("wordpress_order_id")).alias("_lk"), F.col("order_key").alias("_ck"))
    both = v(orders_c.join(imported, F.col("order_key") == F.col("_lk")), "order_in_both_systems", F.col("order_key"), F.col("_ck"))
    phantom = v(repaired.where(is_phantom(F.col("source"))), "phantom_source_left", F.col("session_key"), F.col("source"))
    half = v(repaired.where(F.col("phantom_repaired") & (F.col("source").isNull() | (F.col("source") == "(direct)"))),
             "phantom_half_repaired", F.col("session_key"), F.col("source"))
    stale = latest_raw.join(stage_keys, ["entity", "key"]).where(F.col("staged_version") != F.col("updated_at"))
    stale_v = v(stale, "staging_holds_newest", F.col("key"), F.col("entity"))
    recent = v(reconciliation.where(F.col("flagged") & (F.col("business_date") >= F.lit(as_of - dt.timedelta(days=30)))),
               "recent_flagged_variance", F.col("business_date"), F.col("variance_pct"), "warn")
    out = net
    for p in [fee, settled, both, phantom, half, stale_v, recent]:
        out = out.unionByName(p)
    return out


def check_expected(actual: DataFrame, expected: DataFrame, keys: Sequence[str], tolerance: float = 0.01) -> DataFrame:
    """Compare ``actual`` with pinned values or ranges.

    ``expected`` has the key columns plus, per measure ``m``, any of ``m`` (pinned value,
    within ``tolerance``), ``m__min`` and ``m__max``. A missing actual row fails.
    """
    measures = sorted({c.split("__")[0] for c in expected.columns if c not in keys})
    a = actual.select(*[F.col(k).alias("_a_" + k) for k in keys], *[F.col(m).alias("_a_" + m) for m in measures])
    cond = [F.col(k).eqNullSafe(F.col("_a_" + k)) for k in keys]
    j = expected.join(a, cond, "left").withColumn("_missing", F.col("_a_" + keys[0]).isNull() & F.col(keys[0]).isNotNull())
    rows = []
    for m in measures:
        act = F.col("_a_" + m).cast("double")
        fails = []
        if m in expected.columns:
            fails.append(F.coalesce(F.abs(act - F.col(m).cast("double")) > tolerance, act.isNull() != F.col(m).isNull()))
        if f"{m}__min" in expected.columns:
            fails.append(F.coalesce(act < F.col(f"{m}__min"), F.lit(False)))
        if f"{m}__max" in expected.columns:
            fails.append(F.coalesce(act > F.col(f"{m}__max"), F.lit(False)))
        bad = F.col("_missing")
        for f in fails:
            bad = bad | f
        rows.append(j.where(bad).select(
            F.to_json(F.struct(*keys)).alias("key"), F.lit(m).alias("measure"),
            (F.col(m).cast("double") if m in expected.columns else F.lit(None).cast("double")).alias("expected"),
            act.alias("actual"),
            F.when(F.col("_missing"), "missing_row").otherwise("out_of_range").alias("failure"),
        ))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def coverage_audit(orders_c: DataFrame, items_c: DataFrame, transactions: DataFrame, as_of: dt.date) -> DataFrame:
    """Yearly share of paid orders with a known customer and a matched charge, and of ticket lines with an actual fee.

    Payments settle within two days, so newer orders are left out of the last two. Seats passed on were paid
    for by the order that first bought them.
    """
    charged = transactions.where("source_object = 'charge' and order_key is not null").select(
        "order_key", F.lit(True).alias("charged")).distinct()
    orders = orders_c.where("business_date is not null").select(
        "order_key", "era", F.year("business_date").alias("year"), (F.col("gross_revenue") > 0).alias("priced"),
        (F.col("business_date") < F.lit(as_of - dt.timedelta(days=2))).alias("settled"),
        (F.col("customer_hash").isNotNull() & ~F.col("customer_hash").startswith("woo-cust-")).alias("known"),
        F.coalesce("transfer_root_order_key", "order_key").alias("payer"),
    ).join(charged, "order_key", "left")
    payers = orders_c.where("gross_revenue > 0").select(F.col("order_key").alias("payer")).join(
        charged.withColumnsRenamed({"order_key": "payer", "charged": "fee_known"}), "payer", "left")
    tickets = items_c.where("item_kind = 'ticket'").groupBy("order_key").agg(F.count("*").alias("lines"))
    lines = orders.where("settled").join(tickets, "order_key").join(payers, "payer")
    one = F.lit(1).cast("bigint")
    counted = (
        orders.select(F.lit("identity").alias("check_name"), "era", "year", one.alias("n"), F.col("known").alias("ok"))
        .unionByName(orders.where("settled and priced").select(
            F.lit("payment_match").alias("check_name"), "era", "year", one.alias("n"), F.col("charged").alias("ok")))
        .unionByName(lines.select(
            F.lit("actual_fee").alias("check_name"), "era", "year", F.col("lines").alias("n"), F.col("fee_known").alias("ok")))
    )
    rate = F.col("covered") / F.col("counted")
    return counted.groupBy("check_name", "era", "year").agg(
        F.sum("n").alias("counted"), F.sum(F.when(F.col("ok"), F.col("n")).otherwise(0)).alias("covered")
    ).select("*", rate.alias("rate"), (rate < 0.98).alias("failing"))


TOTAL_CHECKS = ("curve", "event_money", "kpi_orders", "spend")


def compare_totals(curve, event_econ, bookings, daily_kpis, orders_c, allocation, spend) -> DataFrame:
    """Derived results (left) and their sources (right) per event or day, one row per check and key."""
    def side(df: DataFrame, check: str, key: str, measure: Column, name: str) -> DataFrame:
        return df.select(F.lit(check).alias("check_name"), F.col(key).cast("string").alias("key"),
                         measure.cast("double").alias(name))

    closed = curve.where("days_until_event = 0")
    booked = bookings.where("event_key is not null")
    sides = [
        side(closed, "curve", "event_key", F.col("cumulative_seats"), "left"),
        side(booked.join(closed, "event_key", "left_semi"), "curve", "event_key", F.col("net_seats"), "right"),
        side(event_econ, "event_money", "event_key", F.col("realized_revenue"), "left"),
        side(booked, "event_money", "event_key", F.col("realized_revenue"), "right"),
        side(daily_kpis, "kpi_orders", "business_date", F.col("orders"), "left"),
        side(orders_c.where(~F.col("is_transfer")), "kpi_orders", "business_date", F.lit(1), "right"),
        side(allocation, "spend", "date", F.col("spend"), "left"),
        side(spend, "spend", "date", F.col("spend"), "right"),
    ]
    values = sides[0]
    for other in sides[1:]:
        values = values.unionByName(other, allowMissingColumns=True)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0)).alias(c)
    money = F.col("check_name").isin("event_money", "spend")
    return values.groupBy("check_name", "key").agg(total("left"), total("right")).withColumn(
        "differs", F.round(F.abs(F.col("left") - F.col("right")), 6) > F.when(money, 0.01).otherwise(0.0))


def totals_audit(compared: DataFrame) -> DataFrame:
    """One row per check of ``compare_totals``, also where nothing was compared."""
    total = lambda c: F.round(F.coalesce(F.sum(c), F.lit(0.0)), 2)
    rows = [
        compared.where(F.col("check_name") == check).agg(
            F.count("*").alias("keys"), total("left").alias("left_total"), total("right").alias("right_total"),
            F.count_if("differs").alias("mismatches")).select(F.lit(check).alias("check_name"), "*")
        for check in TOTAL_CHECKS
    ]
    return reduce(DataFrame.unionByName, rows)


# Parts of column names that point to personal data, and names that contain one but hold none.
PERSONAL_NAMES = ("email", "e_mail", "phone", "first_name", "firstname", "last_name", "lastname", "full_name", "fullname",
                  "street", "address", "card", "last4", "purchaser", "attendee")
HARMLESS_NAMES = ("gift_card_applied", "gift_card_key")


def seems_personal(name: str) -> bool:
    """Whether a column's own name points to personal data."""
    name = name.lower()
    return name not in HARMLESS_NAMES and any(part in name for part in PERSONAL_NAMES)


def _text_test(kind: T.DataType, steps: Sequence[str]) -> Callable[[Column], Column]:
    """A test whether the text reached from a value of type ``kind`` by the field names ``steps`` holds an '@'."""
    if isinstance(kind, T.ArrayType):
        inner = _text_test(kind.elementType, steps)
        return lambda value: F.coalesce(F.exists(value, lambda item: inner(item)), F.lit(False))
    if isinstance(kind, T.StructType):
        inner = _text_test(kind[steps[0]].dataType, steps[1:])
        return lambda value: inner(value[steps[0]])
    if isinstance(kind, T.StringType):
        return lambda value: F.coalesce(value.contains("@"), F.lit(False))
    return lambda value: F.lit(False)


def _paths(kind: T.DataType) -> Iterator[list[str]]:
    """Field names that lead to each value inside ``kind``, also within lists."""
    if isinstance(kind, T.ArrayType):
        yield from _paths(kind.elementType)
    elif isinstance(kind, T.StructType):
        for field in kind:
            yield from ([field.name, *rest] for rest in _paths(field.dataType))
    else:
        yield []


def personal_names(tables: dict[str, DataFrame]) -> list[tuple[str, str]]:
    """Table and column wherever a column's name suggests personal data; reads no rows."""
    return [(table, ".".join([field.name, *steps])) for table, df in tables.items()
            for field in df.schema for steps in _paths(field.dataType) if seems_personal([field.name, *steps][-1])]


def check_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Columns whose name or text suggests personal data; each table is read once."""
    found = []
    for table, df in tables.items():
        columns = [
            F.struct(F.lit(".".join([field.name, *steps])).alias("column_name"),
                     F.lit(seems_personal([field.name, *steps][-1])).alias("suspicious_name"),
                     F.count_if(_text_test(field.dataType, steps)(F.col(f"`{field.name}`"))).alias("rows_with_at"))
            for field in df.schema for steps in _paths(field.dataType)
        ]
        found.append(df.agg(F.array(*columns).alias("columns")).select(F.lit(table).alias("table_name"), F.inline("columns")))
    return reduce(DataFrame.unionByName, found).where("suspicious_name or rows_with_at > 0")


# ---------------------------------------------------------------- months and restated days

def _dated_sales(orders: DataFrame) -> DataFrame:
    """Paid orders of the current shop with their ``order_date``; undated ones are left out."""
    return orders.where((F.col("source") == "webapp") & F.col("status").isin(*CURRENT_PAID_STATUSES)).withColumn(
        "order_date", business_date(F.coalesce("paid_at", "created_at"))).where("order_date is not null")


def monthly_order_checks(orders: DataFrame, items: DataFrame, transactions: DataFrame, as_of: dt.date, least: int = 50,
                         most: float = 0.02) -> DataFrame:
    """Per month, ticket lines whose processing fee is only estimated, and orders whose lines don't add up to what was paid.

    A fee is estimated as long as the ledger has no charge for the order; the last two days may still get theirs. A month
    fails if more than ``most`` of at least ``least`` are wrong.
    """
    amount = lambda c: F.coalesce(c, F.lit(0.0))
    sales = _dated_sales(orders).select("order_key", F.trunc("order_date", "month").alias("month"), "order_date", *(
        amount(c).alias(c) for c in ("total", "discount", "service_fee", "gift_card_applied")))
    lost = F.coalesce(F.col("status").isin("Transferred", "Expired"), F.lit(False))
    lines = items.groupBy("order_key").agg(
        F.sum(F.when(lost, 0.0).otherwise(amount("line_total"))).alias("listed"), F.count_if(F.col("item_type") == "ticket").alias("tickets"))
    charged = transactions.where("source_object = 'charge' and order_key is not null").select("order_key", F.lit(True).alias("charged")).distinct()
    found = sales.join(lines, "order_key").join(charged, "order_key", "left")
    expected = F.col("listed") - F.least("discount", "listed") + F.col("service_fee")
    off = F.abs(F.round(expected - F.col("total") - F.col("gift_card_applied"), 2)) > 0.01
    due = (F.col("total") > 0) & (F.col("order_date") < F.lit(as_of - dt.timedelta(days=2)))
    checks = F.array(
        F.struct(F.lit("estimated_fee").alias("check_name"), F.when(due, F.col("tickets")).otherwise(0).alias("n"), F.col("charged").isNull().alias("bad")),
        F.struct(F.lit("amount_mismatch").alias("check_name"), F.lit(1).cast("bigint").alias("n"), off.alias("bad")))
    share = F.col("wrong") / F.col("counted")
    return found.select("month", F.inline(checks)).groupBy("check_name", "month").agg(
        F.sum("n").alias("counted"), F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).alias("wrong")).where("counted > 0").withColumns(
        {"share": share, "failing": (F.col("counted") >= least) & (share > most)})


def order_figures(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """``order_key``, ``order_date`` and ``net`` (total less refunds) of all paid orders of the current shop."""
    returned = refunds.where("status = 'Succeeded'").groupBy("order_key").agg(F.sum("amount").alias("returned"))
    net = F.round(F.coalesce("total", F.lit(0.0)) - F.coalesce("returned", F.lit(0.0)), 2)
    return _dated_sales(orders).join(returned, "order_key", "left").select("order_key", "order_date", net.alias("net"))


def restated_days(before: DataFrame, after: DataFrame, until: dt.date) -> DataFrame:
    """Days before ``until`` on which two snapshots of ``order_figures`` differ, with both sums.

    An order that moved to another day changes both days.
    """
    sides = before.withColumn("side", F.lit("before")).unionByName(after.withColumn("side", F.lit("after")))
    net = {side: F.max(F.when(F.col("side") == side, F.col("net"))).alias(f"net_{side}") for side in ("before", "after")}
    orders = sides.where(F.col("order_date") < F.lit(until)).groupBy("order_date", "order_key").agg(*net.values())
    return orders.groupBy("order_date").agg(
        F.count("net_before").alias("orders_before"), F.count("net_after").alias("orders_after"),
        *(F.round(F.coalesce(F.sum(f"net_{side}"), F.lit(0.0)), 2).alias(f"net_{side}") for side in net),
        F.count_if(~F.col("net_before").eqNullSafe(F.col("net_after"))).alias("changed_orders")).where("changed_orders > 0")
