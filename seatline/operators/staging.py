"""Staged tables: newest version per key of each change log, typed from its JSON payload,
and the typed archive of the old shop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatline.functions.columns import (
    as_bool,
    as_double,
    as_long,
    cents,
    iso_date,
    iso_ts,
    json_object,
    text_struct,
    url_path,
)
from seatline.operators.dedupe import latest_per_key

ENVELOPE_ORDER = ["updated_at", "_loaded_at", "payload"]


def latest_versions(logs: DataFrame) -> DataFrame:
    """Newest version of every (source, entity, key): latest updated_at, then _loaded_at,
    then greatest payload text (NULL lowest). Exact duplicates collapse."""
    slim = logs.select("source", "entity", "key", "updated_at", "payload", "_loaded_at")
    return latest_per_key(slim, ["source", "entity", "key"], ENVELOPE_ORDER).select(
        "source", "entity", "key", "updated_at", "payload", "_loaded_at"
    )


def latest_entity(rows: DataFrame) -> DataFrame:
    """Newest version per key of one entity's raw rows."""
    slim = rows.select("key", "updated_at", "payload", "_loaded_at")
    return latest_per_key(slim, ["key"], ENVELOPE_ORDER)


# Field tables: (output column, payload field, kind). Kinds: text, lower, ts, cents,
# long, double, bool, date. The envelope key and version are added by ``stage``.
ORDER_FIELDS = [
    ("order_number", "orderNumber", "text"),
    ("status", "status", "text"),
    ("source", "source", "text"),
    ("currency", "currency", "text"),
    ("created_at", "createdAt", "ts"),
    ("paid_at", "paidAt", "ts"),
    ("subtotal", "subtotalCents", "cents"),
    ("discount", "discountCents", "cents"),
    ("service_fee", "serviceFeeCents", "cents"),
    ("gift_card_applied", "giftCardAmountCents", "cents"),
    ("total", "totalCents", "cents"),
    ("promo_code", "promoCode", "text"),
    ("customer_hash", "customerHash", "text"),
    ("billing_zip", "billingZip", "text"),
    ("checkout_session_key", "checkoutSessionKey", "lower"),
    ("stripe_checkout_session_id", "stripeCheckoutSessionId", "text"),
    ("wordpress_order_id", "wordpressOrderId", "text"),
]
ORDER_COLUMNS = [
    "order_key", "order_number", "status", "source", "currency", "created_at", "paid_at",
    "updated_at", "subtotal", "discount", "service_fee", "gift_card_applied", "total",
    "promo_code", "customer_hash", "billing_zip", "checkout_session_key",
    "stripe_checkout_session_id", "wordpress_order_id",
]

ITEM_FIELDS = [
    ("order_key", "orderKey", "text"),
    ("checkout_session_key", "checkoutSessionKey", "lower"),
    ("item_type", "itemType", "text"),
    ("ticket_key", "ticketKey", "text"),
    ("gift_card_key", "giftCardKey", "text"),
    ("event_key", "eventKey", "text"),
    ("status", "status", "text"),
    ("quantity", "quantity", "long"),
    ("unit_price", "unitPriceCents", "cents"),
    ("line_total", "lineTotalCents", "cents"),
    ("created_at", "createdAt", "ts"),
]
ITEM_COLUMNS = [
    "order_item_key", "order_key", "checkout_session_key", "item_type", "ticket_key",
    "gift_card_key", "event_key", "status", "quantity", "unit_price", "line_total",
    "created_at", "updated_at",
]

TICKET_FIELDS = [
    ("order_key", "orderKey", "text"),
    ("order_item_key", "orderItemKey", "text"),
    ("event_key", "eventKey", "text"),
    ("status", "status", "text"),
    ("transferred_from_ticket_key", "transferredFromTicketKey", "text"),
    ("created_at", "createdAt", "ts"),
]
TICKET_COLUMNS = [
    "ticket_key", "order_key", "order_item_key", "event_key", "status",
    "transferred_from_ticket_key", "created_at", "updated_at",
]

REFUND_FIELDS = [
    ("order_key", "orderKey", "text"),
    ("ticket_key", "ticketKey", "text"),
    ("amount", "amountCents", "cents"),
    ("currency", "currency", "text"),
    ("reason", "reason", "text"),
    ("status", "status", "text"),
    ("stripe_refund_id", "stripeRefundId", "text"),
    ("created_at", "createdAt", "ts"),
    ("completed_at", "completedAt", "ts"),
]
REFUND_COLUMNS = [
    "refund_key", "order_key", "ticket_key", "amount", "currency", "reason", "status",
    "stripe_refund_id", "created_at", "completed_at", "updated_at",
]

EVENT_FIELDS = [
    ("title", "title", "text"),
    ("url_path", "urlPath", "text"),
    ("event_date", "eventDate", "date"),
    ("start_time", "startTime", "text"),
    ("end_time", "endTime", "text"),
    ("time_zone", "timeZone", "text"),
    ("start_at_utc", "startAtUtc", "ts"),
    ("end_at_utc", "endAtUtc", "ts"),
    ("venue_key", "venueKey", "text"),
    ("metro_key", "metroKey", "text"),
    ("instructor_key", "instructorKey", "text"),
    ("category", "category", "text"),
    ("event_type", "eventType", "text"),
    ("theme", "theme", "text"),
    ("status", "status", "text"),
    ("capacity", "capacity", "long"),
    ("ticket_price", "ticketPriceCents", "cents"),
    ("is_virtual", "isVirtual", "bool"),
    ("no_tickets", "noTickets", "bool"),
    ("wordpress_source_id", "wordpressSourceId", "text"),
    ("created_at", "createdAt", "ts"),
]
EVENT_COLUMNS = [
    "event_key", "title", "url_path", "event_date", "start_time", "end_time", "time_zone",
    "start_at_utc", "end_at_utc", "venue_key", "metro_key", "instructor_key", "category",
    "event_type", "theme", "status", "capacity", "ticket_price", "is_virtual", "no_tickets",
    "wordpress_source_id", "created_at", "updated_at",
]

VENUE_FIELDS = [
    ("name", "name", "text"),
    ("city", "city", "text"),
    ("state", "state", "text"),
    ("zip", "zip", "text"),
    ("latitude", "latitude", "double"),
    ("longitude", "longitude", "double"),
    ("metro_key", "metroKey", "text"),
    ("capacity", "capacity", "long"),
    ("time_zone", "timeZone", "text"),
    ("wordpress_source_id", "wordpressSourceId", "text"),
    ("created_at", "createdAt", "ts"),
]
VENUE_COLUMNS = [
    "venue_key", "name", "city", "state", "zip", "latitude", "longitude", "metro_key",
    "capacity", "time_zone", "wordpress_source_id", "created_at", "updated_at",
]

METRO_FIELDS = [
    ("name", "name", "text"),
    ("slug", "slug", "text"),
    ("url_path", "urlPath", "text"),
    ("state", "state", "text"),
    ("center_place", "centerPlace", "text"),
    ("center_latitude", "centerLatitude", "double"),
    ("center_longitude", "centerLongitude", "double"),
    ("radius_miles", "radiusMiles", "long"),
    ("created_at", "createdAt", "ts"),
]
METRO_COLUMNS = [
    "metro_key", "name", "slug", "url_path", "state", "center_place", "center_latitude",
    "center_longitude", "radius_miles", "created_at", "updated_at",
]

INSTRUCTOR_FIELDS = [
    ("name", "name", "text"),
    ("url_path", "urlPath", "text"),
    ("city", "city", "text"),
    ("state", "state", "text"),
    ("start_date", "startDate", "date"),
    ("no_longer_teaches", "noLongerTeaches", "bool"),
    ("wordpress_source_id", "wordpressSourceId", "text"),
    ("created_at", "createdAt", "ts"),
]
INSTRUCTOR_COLUMNS = [
    "instructor_key", "name", "url_path", "city", "state", "start_date", "no_longer_teaches",
    "wordpress_source_id", "created_at", "updated_at",
]


def _typed(field: Column, kind: str) -> Column:
    if kind == "text":
        return field
    if kind == "lower":
        return F.lower(field)
    if kind == "ts":
        return iso_ts(field)
    if kind == "cents":
        return cents(field)
    if kind == "long":
        return as_long(field)
    if kind == "double":
        return as_double(field)
    if kind == "bool":
        return as_bool(field)
    if kind == "date":
        return iso_date(field)
    raise ValueError(kind)


def typed_payload(latest: DataFrame, fields, key_name: str) -> DataFrame:
    """Type the payload fields of already de-duplicated rows."""
    schema = text_struct(sorted({f for _, f, _ in fields}))
    parsed = latest.select(
        F.col("key").alias(key_name),
        F.col("updated_at"),
        json_object("payload", schema).alias("_p"),
    )
    return parsed.select(
        key_name,
        *[_typed(F.col(f"_p.{f}"), kind).alias(out) for out, f, kind in fields],
        "updated_at",
    )


def stage(rows: DataFrame, fields, key_name: str, columns: list[str]) -> DataFrame:
    """Newest version per key, typed from the payload, in the given column order."""
    return typed_payload(latest_entity(rows), fields, key_name).select(*columns)


def stage_orders(rows: DataFrame) -> DataFrame:
    return stage(rows, ORDER_FIELDS, "order_key", ORDER_COLUMNS)


def stage_order_items(rows: DataFrame) -> DataFrame:
    return stage(rows, ITEM_FIELDS, "order_item_key", ITEM_COLUMNS)


def stage_tickets(rows: DataFrame) -> DataFrame:
    return stage(rows, TICKET_FIELDS, "ticket_key", TICKET_COLUMNS)


def stage_refunds(rows: DataFrame) -> DataFrame:
    return stage(rows, REFUND_FIELDS, "refund_key", REFUND_COLUMNS)


def stage_events(rows: DataFrame) -> DataFrame:
    return stage(rows, EVENT_FIELDS, "event_key", EVENT_COLUMNS)


def stage_venues(rows: DataFrame) -> DataFrame:
    return stage(rows, VENUE_FIELDS, "venue_key", VENUE_COLUMNS)


def stage_metros(rows: DataFrame) -> DataFrame:
    return stage(rows, METRO_FIELDS, "metro_key", METRO_COLUMNS)


def stage_instructors(rows: DataFrame) -> DataFrame:
    return stage(rows, INSTRUCTOR_FIELDS, "instructor_key", INSTRUCTOR_COLUMNS)


# ---------------------------------------------------------------- archive of the old shop

LEGACY_PREFIX = "woo-"


def stage_legacy_orders(orders: DataFrame) -> DataFrame:
    """One row per archive order id, keys prefixed, parent 0 or NULL meaning none."""
    cols = [
        "id", "status", "date_created_gmt", "date_paid_gmt", "date_updated_gmt", "currency",
        "total", "discount_total", "customer_id", "parent_id", "billing_city", "billing_state",
        "billing_postcode",
    ]
    one = latest_per_key(orders.select(*cols), ["id"], ["date_updated_gmt"])
    pid = F.col("parent_id")
    return one.select(
        F.concat(F.lit(LEGACY_PREFIX), F.col("id").cast("string")).alias("order_key"),
        F.col("id").cast("string").alias("woo_order_id"),
        "status",
        F.col("date_created_gmt").alias("created_at"),
        F.col("date_paid_gmt").alias("paid_at"),
        F.col("date_updated_gmt").alias("updated_at"),
        "currency",
        "total",
        F.col("discount_total").alias("discount"),
        F.col("customer_id").cast("string").alias("woo_customer_id"),
        F.when(pid.isNotNull() & (pid != 0), F.concat(F.lit(LEGACY_PREFIX), pid.cast("string"))).alias(
            "parent_order_key"
        ),
        "billing_city",
        "billing_state",
        F.col("billing_postcode").alias("billing_zip"),
    )


def stage_legacy_lines(lines: DataFrame) -> DataFrame:
    """One row per archive line id, with unit price = line total / quantity."""
    cols = ["id", "order_id", "product_id", "name", "quantity", "total", "subtotal"]
    one = latest_per_key(lines.select(*cols), ["id"], [])
    q = F.col("quantity")
    return one.select(
        F.concat(F.lit("woo-li-"), F.col("id").cast("string")).alias("order_item_key"),
        F.concat(F.lit(LEGACY_PREFIX), F.col("order_id").cast("string")).alias("order_key"),
        F.col("product_id").cast("string").alias("woo_product_id"),
        F.col("name").alias("item_name"),
        "quantity",
        F.col("total").alias("line_total"),
        F.when(q.isNotNull() & (q != 0), F.col("total") / q).alias("unit_price"),
        "subtotal",
    )


def stage_legacy_products(products: DataFrame) -> DataFrame:
    """Archive products classified as ticket (linked to an event), gift card or materials."""
    lname = F.lower(F.col("name"))
    return products.select(
        F.col("id").cast("string").alias("woo_product_id"),
        "name",
        "type",
        F.col("venue_id").cast("string").alias("woo_venue_id"),
        F.col("tribe_wooticket_for_event").cast("string").alias("woo_event_id"),
        "ticket_capacity",
        "regular_price",
        F.when(F.col("tribe_wooticket_for_event").isNotNull(), "ticket")
        .when(lname.contains("gift card") | lname.contains("gift certificate"), "gift_card")
        .otherwise("materials")
        .alias("product_kind"),
    )


def stage_legacy_events(events: DataFrame) -> DataFrame:
    """Archive events with local calendar date, zone (blank is NULL) and venue id."""
    local = F.try_to_timestamp(F.col("event_start_date"), F.lit("yyyy-MM-dd HH:mm:ss"))
    return events.select(
        F.col("id").cast("string").alias("woo_event_id"),
        "title",
        "status",
        "url",
        F.col("event_utc_start_date").alias("start_at"),
        "event_cost",
        F.col("venue.venue_id").cast("string").alias("woo_venue_id"),
        F.col("organizer_id").cast("string").alias("woo_organizer_id"),
        F.to_date(local).alias("event_date"),
        F.when(F.trim(F.col("event_timezone")) != "", F.col("event_timezone")).alias("event_timezone"),
    )


# ---------------------------------------------------------------- search statistics

SEARCH_FIELDS = ["property", "date", "page", "query", "device", "country", "clicks", "impressions", "ctr", "position"]


def _search_latest(rows: DataFrame, objects_only: bool = True) -> DataFrame:
    latest = latest_entity(rows)
    parsed = latest.select(
        "key", "updated_at", json_object("payload", text_struct(SEARCH_FIELDS)).alias("_p")
    )
    return parsed.where(F.col("_p").isNotNull()) if objects_only else parsed


def _metric(name: str) -> Column:
    return F.coalesce(as_long(F.col(f"_p.{name}")), F.lit(0).cast("bigint"))


def search_totals_daily(rows: DataFrame) -> DataFrame:
    """Daily clicks and impressions per property from the complete totals set."""
    return _search_latest(rows).select(
        F.col("_p.property").alias("property"),
        iso_date(F.col("_p.date")).alias("date"),
        _metric("clicks").alias("clicks"),
        _metric("impressions").alias("impressions"),
        as_double(F.col("_p.ctr")).alias("ctr"),
        as_double(F.col("_p.position")).alias("position"),
    )


def search_page_daily(rows: DataFrame) -> DataFrame:
    """Daily statistics per property and page, with the URL path."""
    return _search_latest(rows).select(
        F.col("_p.property").alias("property"),
        iso_date(F.col("_p.date")).alias("date"),
        F.col("_p.page").alias("page"),
        url_path(F.col("_p.page")).alias("page_path"),
        _metric("clicks").alias("clicks"),
        _metric("impressions").alias("impressions"),
        as_double(F.col("_p.position")).alias("position"),
    )


def search_device_country_daily(rows: DataFrame) -> DataFrame:
    """Daily clicks and impressions per property, device and country."""
    return _search_latest(rows).select(
        F.col("_p.property").alias("property"),
        iso_date(F.col("_p.date")).alias("date"),
        F.col("_p.device").alias("device"),
        F.col("_p.country").alias("country"),
        _metric("clicks").alias("clicks"),
        _metric("impressions").alias("impressions"),
        as_double(F.col("_p.position")).alias("position"),
    )


def stage_search_page_query(rows: DataFrame) -> DataFrame:
    """Page-by-query statistics; a partial fact, never summed into totals."""
    return _search_latest(rows, objects_only=False).select(
        "key",
        F.col("_p.property").alias("property"),
        iso_date(F.col("_p.date")).alias("date"),
        F.col("_p.page").alias("page"),
        url_path(F.col("_p.page")).alias("page_path"),
        F.col("_p.query").alias("query"),
        _metric("clicks").alias("clicks"),
        _metric("impressions").alias("impressions"),
        as_double(F.col("_p.position")).alias("position"),
    )
