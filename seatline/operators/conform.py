"""One dimension or fact across the current shop and the archive of the old shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatline.config import BUSINESS_ZONE, LEGACY_PAID_STATUSES
from seatline.functions.columns import as_double, business_date, grows, join_known
from seatline.operators.spatial import max_radius, points_in_circles

CURRENT, LEGACY = "current", "legacy"
EVENT_COLUMNS = [
    "event_key", "title", "url_path", "event_date", "start_at", "end_at", "time_zone", "venue_key", "metro_key",
    "instructor_key", "category", "event_type", "theme", "status", "capacity", "ticket_price", "is_virtual", "no_tickets",
    "wordpress_source_id", "updated_at", "seats_sold", "event_source", "capacity_source", "seats_available",
    "has_event_date", "era",
]


# ---------------------------------------------------------------- metros and venues

def nearest_metro(points: DataFrame, metros: DataFrame, *, key: str, lat: str, lon: str) -> DataFrame:
    """For each point, the nearest metro whose circle contains it (ties to lowest key).

    Returns ``key``, ``metro_key`` and ``distance_miles``; a point in no circle gets NULLs.
    """
    circles = metros.select(
        F.col("metro_key").alias("_m_key"),
        F.col("center_latitude").alias("_m_lat"),
        F.col("center_longitude").alias("_m_lon"),
        F.col("radius_miles").cast("double").alias("_m_miles"),
    )
    max_miles = max_radius(circles, "_m_miles")
    pts = points.select(F.col(key).alias("_p_key"), F.col(lat).alias("_p_lat"), F.col(lon).alias("_p_lon"))
    pairs = points_in_circles(
        pts, circles, point_lat="_p_lat", point_lon="_p_lon", circle_lat="_m_lat",
        circle_lon="_m_lon", circle_miles="_m_miles", max_miles=max_miles,
    )
    best = pairs.groupBy("_p_key").agg(
        F.min(F.struct("distance_miles", "_m_key")).alias("_b")
    )
    return (
        points.select(key).distinct()
        .join(best, F.col(key).eqNullSafe(F.col("_p_key")), "left")
        .select(key, F.col("_b._m_key").alias("metro_key"), F.col("_b.distance_miles").alias("distance_miles"))
    )


def conform_venues(venues: DataFrame, legacy_events: DataFrame, metros: DataFrame) -> DataFrame:
    """Current venues plus archive venues never imported, each with a metro."""
    current = venues.select(
        "venue_key", "name", "city", "state", "zip", "latitude", "longitude",
        F.col("metro_key").alias("assigned_metro_key"), "capacity", "time_zone",
        "wordpress_source_id", F.lit("cms").alias("venue_source"),
    )
    archived = (
        legacy_events.where(F.col("venue").isNotNull() & F.col("venue.venue_id").isNotNull())
        .groupBy(F.col("venue.venue_id").alias("venue_id"))
        .agg(F.min_by("venue", "id").alias("v"))
    )
    imported = venues.where(F.col("wordpress_source_id").isNotNull()).select(
        F.col("wordpress_source_id").alias("_wid")
    )
    legacy = (
        archived.join(imported, F.col("venue_id").cast("string") == F.col("_wid"), "left_anti")
        .select(
            F.concat(F.lit("woo-venue-"), F.col("venue_id").cast("string")).alias("venue_key"),
            F.col("v.name").alias("name"),
            F.col("v.city").alias("city"),
            F.col("v.state").alias("state"),
            F.col("v.zip_code").alias("zip"),
            as_double(F.trim(F.col("v.latitude"))).alias("latitude"),
            as_double(F.trim(F.col("v.longitude"))).alias("longitude"),
            F.lit(None).cast("string").alias("assigned_metro_key"),
            F.lit(None).cast("bigint").alias("capacity"),
            F.lit(None).cast("string").alias("time_zone"),
            F.col("venue_id").cast("string").alias("wordpress_source_id"),
            F.lit("woo_archive").alias("venue_source"),
        )
    )
    allv = current.unionByName(legacy)
    near = nearest_metro(
        allv.where(F.col("assigned_metro_key").isNull()), metros,
        key="venue_key", lat="latitude", lon="longitude",
    ).select(F.col("venue_key").alias("_vk"), F.col("metro_key").alias("_near"))
    return (
        allv.join(near, F.col("venue_key") == F.col("_vk"), "left")
        .withColumn("metro_key", F.coalesce("assigned_metro_key", "_near"))
        .drop("_vk", "_near")
    )


def conform_instructors(instructors: DataFrame, legacy_events: DataFrame) -> DataFrame:
    """Current instructors plus archive organizers never imported."""
    current = instructors.select(
        "instructor_key", "name", "city", "state", "wordpress_source_id",
        F.lit("cms").alias("instructor_source"),
    )
    organizers = (
        legacy_events.where(F.col("organizer_id").isNotNull())
        .select(F.col("organizer_id").cast("string").alias("oid")).distinct()
    )
    imported = instructors.where(F.col("wordpress_source_id").isNotNull()).select(
        F.col("wordpress_source_id").alias("_wid")
    )
    legacy = organizers.join(imported, F.col("oid") == F.col("_wid"), "left_anti").select(
        F.concat(F.lit("woo-org-"), F.col("oid")).alias("instructor_key"),
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("string").alias("state"),
        F.col("oid").alias("wordpress_source_id"),
        F.lit("woo_archive").alias("instructor_source"),
    )
    return current.unionByName(legacy)


def event_candidates(events: DataFrame, legacy_events: DataFrame, legacy_products: DataFrame) -> DataFrame:
    """Current events carrying an archive id, then one event for every other id that an archive event or product names."""
    current = events.where(F.col("wordpress_source_id").isNotNull()).select(
        F.col("event_key").alias("key"), F.col("wordpress_source_id").alias("legacy_id"),
        F.lit(0).alias("pref"),
    )
    ids = legacy_events.select(F.col("id").cast("string").alias("legacy_id")).union(
        legacy_products.select("woo_event_id")).where("legacy_id is not null").distinct()
    legacy = ids.join(current.select("legacy_id"), "legacy_id", "left_anti").select(
        F.concat(F.lit("woo-ev-"), F.col("legacy_id")).alias("key"), "legacy_id", F.lit(1).alias("pref")
    )
    return current.unionByName(legacy)


def crosswalk(candidates: DataFrame, dimension: str) -> DataFrame:
    """One key per legacy id: current system first, then lowest key."""
    return candidates.groupBy("legacy_id").agg(
        F.min(F.struct("pref", "key")).alias("_b"), F.count(F.lit(1)).alias("candidates")
    ).select(
        F.lit(dimension).alias("dimension"), "legacy_id", F.col("_b.key").alias("key"), "candidates"
    )


def legacy_crosswalk(venues_c: DataFrame, instructors_c: DataFrame, events: DataFrame, legacy_events: DataFrame,
                     legacy_products: DataFrame) -> DataFrame:
    """Every archive id of venues, instructors and events mapped to exactly one key."""
    v = venues_c.where(F.col("wordpress_source_id").isNotNull()).select(
        F.col("venue_key").alias("key"), F.col("wordpress_source_id").alias("legacy_id"),
        F.when(F.col("venue_source") == "cms", 0).otherwise(1).alias("pref"),
    )
    i = instructors_c.where(F.col("wordpress_source_id").isNotNull()).select(
        F.col("instructor_key").alias("key"), F.col("wordpress_source_id").alias("legacy_id"),
        F.when(F.col("instructor_source") == "cms", 0).otherwise(1).alias("pref"),
    )
    e = event_candidates(events, legacy_events, legacy_products)
    return (
        crosswalk(v, "venue")
        .unionByName(crosswalk(i, "instructor"))
        .unionByName(crosswalk(e, "event"))
    )


# ---------------------------------------------------------------- event instants

def zone_table(spark: SparkSession) -> DataFrame:
    """Valid IANA zone names (a bounded list of about 600 rows).

    Java's list has old System V names that are no zones, and lacks three that are.
    """
    known = {str(z) for z in spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds()}
    names = {z for z in known if not z.startswith("SystemV/")} | {"EST", "HST", "MST"}
    return spark.createDataFrame([(n,) for n in sorted(names)], "zone string")


def _wall_time(date_col, time_col):
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    t2 = F.when(t.rlike(r"^\d{2}:\d{2}$"), F.concat(t, F.lit(":00"))).otherwise(t)
    ok = t2.rlike(r"^\d{2}:\d{2}:\d{2}$")
    parsed = F.try_to_timestamp(F.concat(F.date_format(date_col, "yyyy-MM-dd"), F.lit(" "), t2),
                                F.lit("yyyy-MM-dd HH:mm:ss"))
    midnight = F.to_timestamp(F.date_format(date_col, "yyyy-MM-dd"), "yyyy-MM-dd")
    return F.when(ok & parsed.isNotNull(), parsed).otherwise(midnight)


def localize_events(spark: SparkSession, events: DataFrame) -> DataFrame:
    """UTC start and end: exported instants, else local date and time in the event's zone
    (NULL or unknown zones use New York; bad times are midnight)."""
    zones = F.broadcast(zone_table(spark))
    e = events.select("event_key", "event_date", "start_time", "end_time", "time_zone", "start_at_utc", "end_at_utc")
    z = e.join(zones, F.col("time_zone") == F.col("zone"), "left").withColumn(
        "_zone", F.coalesce(F.col("zone"), F.lit(BUSINESS_ZONE))
    )
    start_local = F.to_utc_timestamp(_wall_time(F.col("event_date"), "start_time"), F.col("_zone"))
    end_local = F.to_utc_timestamp(_wall_time(F.col("event_date"), "end_time"), F.col("_zone"))
    return z.select(
        "event_key",
        F.coalesce("start_at_utc", F.when(F.col("event_date").isNotNull(), start_local)).alias("start_at"),
        F.coalesce("end_at_utc", F.when(F.col("event_date").isNotNull(), end_local)).alias("end_at"),
        F.when(F.col("start_at_utc").isNull() & F.col("event_date").isNotNull(), F.col("_zone")).alias("zone_used"),
    )


# ---------------------------------------------------------------- events

def era_of_date(d, cutover) -> F.Column:
    return F.when(d < F.lit(cutover), LEGACY).otherwise(CURRENT)


def archive_event_facts(legacy_orders: DataFrame, legacy_lines: DataFrame, legacy_products: DataFrame,
                        legacy_events: DataFrame) -> DataFrame:
    """What the archive knows about each of its events, one row per piece of evidence: ticket products (capacity,
    regular price), paid lines (seats, list value) and the event's own cost."""
    products = legacy_products.where((F.col("product_kind") == "ticket") & F.col("woo_event_id").isNotNull())
    paid = legacy_orders.where(F.col("status").isin(*LEGACY_PAID_STATUSES)).select("order_key")
    lines = legacy_lines.join(grows(products.select("woo_product_id", "woo_event_id")), "woo_product_id").join(grows(paid), "order_key", "left_semi")
    return (
        products.select("woo_event_id", F.lit(True).alias("on_sale"), F.col("ticket_capacity").alias("seats_offered"),
                        "regular_price", F.col("name").alias("product_name"))
        .unionByName(lines.select("woo_event_id", F.col("quantity").alias("archive_seats"),
                                  F.col("subtotal").alias("list_value")), allowMissingColumns=True)
        .unionByName(legacy_events.select("woo_event_id", "event_cost"), allowMissingColumns=True)
    )


def conform_events(
    spark: SparkSession,
    events: DataFrame,
    tickets: DataFrame,
    orders: DataFrame,
    legacy_orders: DataFrame,
    legacy_lines: DataFrame,
    legacy_products: DataFrame,
    legacy_events: DataFrame,
    venues_c: DataFrame,
    xwalk: DataFrame,
    cutover,
) -> DataFrame:
    """Every event of both shops under one key, described by the shop that knows it best.

    Sales and offers of both shops are stacked and summed once per archive id or event. One set of rules
    then settles capacity, price and seats, whichever shop an event comes from. Archive events count only if
    tickets were on sale for them.

    Capacity: imported events dated before the cutover (or undated) take the archive's; others their own
    unless it is zero. Price: the event's own unless it is zero, else the archive's average list price sold,
    regular price or event cost. Seats sold: live tickets of current orders plus paid archive seats.
    """
    offers = archive_event_facts(legacy_orders, legacy_lines, legacy_products, legacy_events).groupBy("woo_event_id").agg(
        F.sum("archive_seats").alias("archive_seats"),
        F.nullif(F.sum("seats_offered"), F.lit(0)).alias("archive_capacity"),
        F.coalesce(F.try_divide(F.sum("list_value"), F.sum("archive_seats")), F.max("regular_price"),
                   F.max("event_cost")).alias("archive_price"),
        F.min("product_name").alias("product_name"), F.max("on_sale").alias("on_sale"),
    ).where("on_sale").withColumnRenamed("woo_event_id", "wordpress_source_id")
    live = tickets.where(F.col("status").isin("Active", "Paid", "Used")).join(
        grows(orders.where(F.col("source") == "webapp").select("order_key")), "order_key", "left_semi",
    ).groupBy("event_key").agg(F.count(F.lit(1)).alias("shop_seats"))

    current = events.join(localize_events(spark, events), "event_key", "left").join(live, "event_key", "left").select(
        "event_key", "title", "url_path", "event_date", "start_at", "end_at", "time_zone", "venue_key", "metro_key",
        "instructor_key", "category", "event_type", "theme", "status", "capacity", "ticket_price", "is_virtual", "no_tickets",
        "wordpress_source_id", "updated_at", "shop_seats", F.lit("cms").alias("event_source"))
    key_of = {d: xwalk.where(F.col("dimension") == d).select(F.col("legacy_id").alias(f"woo_{n}_id"), F.col("key").alias(f"{d}_key"))
              for d, n in (("venue", "venue"), ("instructor", "organizer"))}
    archived = legacy_events.join(key_of["venue"], "woo_venue_id", "left").join(key_of["instructor"], "woo_organizer_id", "left").select(
        F.col("woo_event_id").alias("wordpress_source_id"), "title", F.col("url").alias("url_path"), "event_date", "start_at",
        F.col("event_timezone").alias("time_zone"), "venue_key", "instructor_key", "status")
    imported = events.where(F.col("wordpress_source_id").isNotNull()).select("wordpress_source_id")
    archive_only = offers.select("wordpress_source_id", "product_name").join(imported, "wordpress_source_id", "left_anti").join(
        archived, "wordpress_source_id", "left").select(
        F.concat(F.lit("woo-ev-"), "wordpress_source_id").alias("event_key"), F.coalesce("title", "product_name").alias("title"),
        *[c for c in archived.columns if c != "title"], F.lit("woo_archive").alias("event_source"))

    metro_of = venues_c.select("venue_key", F.col("metro_key").alias("venue_metro_key"))
    own = F.nullif(F.col("capacity"), F.lit(0))
    archive_first = F.col("wordpress_source_id").isNotNull() & F.coalesce(F.col("event_date") < F.lit(cutover), F.lit(True))
    from_archive = F.col("archive_capacity").isNotNull() & (archive_first | own.isNull())
    return (
        current.unionByName(archive_only, allowMissingColumns=True)
        .join(offers.drop("product_name", "on_sale"), "wordpress_source_id", "left").join(metro_of, "venue_key", "left")
        .withColumns({
            "time_zone": F.coalesce("time_zone", F.lit(BUSINESS_ZONE)),
            "metro_key": F.coalesce("metro_key", "venue_metro_key"),
            "capacity": F.when(from_archive, F.col("archive_capacity")).otherwise(own),
            "capacity_source": F.when(from_archive, "woo_products").when(own.isNotNull(), "cms").otherwise("none"),
            "ticket_price": F.coalesce(F.nullif("ticket_price", F.lit(0.0)), "archive_price", "ticket_price"),
            "seats_sold": F.coalesce("shop_seats", F.lit(0)) + F.coalesce("archive_seats", F.lit(0)),
            "has_event_date": F.col("event_date").isNotNull(),
            "era": F.when(F.col("event_date").isNull() & F.col("wordpress_source_id").isNotNull(), LEGACY)
            .otherwise(era_of_date(F.col("event_date"), cutover)),
        })
        .withColumn("seats_available", F.when(F.col("capacity") > F.col("seats_sold"), F.col("capacity") - F.col("seats_sold"))
                    .when(F.col("capacity").isNotNull(), F.lit(0)))
        .select(*EVENT_COLUMNS)
    )


# ---------------------------------------------------------------- order lines, seats, refunds

def conform_order_items(items: DataFrame, legacy_lines: DataFrame, legacy_products: DataFrame, xwalk: DataFrame) -> DataFrame:
    """All lines of both systems; archive lines reach events through product and crosswalk."""
    cur = items.select(
        "order_item_key", "order_key", F.lit(CURRENT).alias("era"),
        F.when(F.col("item_type") == "ticket", "ticket")
        .when(F.col("item_type") == "giftCard", "gift_card")
        .when(F.col("item_type") == "other", "other").alias("item_kind"),
        "event_key", "quantity", "unit_price", "line_total",
    )
    ex = xwalk.where(F.col("dimension") == "event").select(F.col("legacy_id").alias("woo_event_id"), F.col("key").alias("_ekey"))
    prods = legacy_products.select("woo_product_id", "product_kind", "woo_event_id")
    leg = (
        join_known(legacy_lines, join_known(prods, ex, "woo_event_id"), "woo_product_id")
        .select(
            "order_item_key", "order_key", F.lit(LEGACY).alias("era"),
            F.col("product_kind").alias("item_kind"), F.col("_ekey").alias("event_key"),
            "quantity", "unit_price", "line_total",
        )
    )
    return cur.unionByName(leg)


def conform_tickets(tickets: DataFrame, orders: DataFrame) -> DataFrame:
    """Seats with the era and business date of their order."""
    o = orders.select(F.col("order_key").alias("_ok"), F.col("source").alias("_src"), F.col("created_at").alias("_oc"))
    return tickets.join(o, F.col("order_key") == F.col("_ok"), "left").select(
        "ticket_key", "order_key", "event_key", "status",
        F.when(F.col("_src") == "wordpressImport", LEGACY).otherwise(CURRENT).alias("era"),
        business_date(F.col("_oc")).alias("business_date"),
    )


def conform_refunds(refunds: DataFrame, orders: DataFrame) -> DataFrame:
    """Shop refunds with era from their order and their own business date."""
    o = orders.select(F.col("order_key").alias("_ok"), F.col("source").alias("_src"))
    return refunds.join(o, F.col("order_key") == F.col("_ok"), "left").select(
        "refund_key", "order_key", "amount", "status",
        F.when(F.col("_src") == "wordpressImport", LEGACY).otherwise(CURRENT).alias("era"),
        business_date(F.coalesce("completed_at", "created_at")).alias("business_date"),
    )
