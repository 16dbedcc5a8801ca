"""Web analytics: flattened hits, sessions, attribution repair, channels, and the link
from purchases to the sessions that led to them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatline.config import CHANNELS, PHANTOM_REFERRERS
from seatline.functions.columns import (
    GUID_PATTERN,
    blank_or_not_set,
    business_date,
    lenient_url_decode,
    query_param,
    url_path,
)

FLAT_COLUMNS = [
    "event_date", "event_timestamp", "event_name", "user_pseudo_id", "ga_session_id",
    "page_location", "ep_source", "ep_medium", "ep_campaign", "session_engaged", "transaction_id",
    "lc_source", "lc_medium", "lc_campaign", "gads_campaign_id", "gads_campaign_name", "gclid",
    "device_category", "country", "region", "city",
]


def _param(name: str) -> Column:
    """Value struct of the first parameter with that key, in list order."""
    return F.get(F.filter("event_params", lambda p: p["key"] == F.lit(name)), 0)["value"]


def _int_param(name: str) -> Column:
    v = _param(name)
    return F.coalesce(v["int_value"], F.trim(v["string_value"]).try_cast("bigint"))


def flatten_web_events(hits: DataFrame, since: dt.date, extra: bool = False) -> DataFrame:
    """One typed row per daily-shard hit on or after ``since``; intraday copies are ignored.

    The shard and date filters are plain predicates on scan columns, so they reach
    the Parquet reader (and prune date partitions in a partitioned layout).
    """
    since_text = since.strftime("%Y%m%d")
    h = hits.where(F.col("shard").rlike(r"^\d{8}$") & (F.col("event_date") >= F.lit(since_text)))
    lc = F.col("session_traffic_source_last_click")
    cols = [
        F.to_date("event_date", "yyyyMMdd").alias("event_date"),
        F.timestamp_micros("event_timestamp").alias("event_timestamp"),
        "event_name",
        "user_pseudo_id",
        _int_param("ga_session_id").alias("ga_session_id"),
        _param("page_location")["string_value"].alias("page_location"),
        blank_or_not_set(_param("source")["string_value"]).alias("ep_source"),
        blank_or_not_set(_param("medium")["string_value"]).alias("ep_medium"),
        blank_or_not_set(_param("campaign")["string_value"]).alias("ep_campaign"),
        _int_param("session_engaged").alias("session_engaged"),
        _param("transaction_id")["string_value"].alias("transaction_id"),
        blank_or_not_set(lc["manual_campaign"]["source"]).alias("lc_source"),
        blank_or_not_set(lc["manual_campaign"]["medium"]).alias("lc_medium"),
        blank_or_not_set(lc["manual_campaign"]["campaign_name"]).alias("lc_campaign"),
        lc["google_ads_campaign"]["campaign_id"].alias("gads_campaign_id"),
        lc["google_ads_campaign"]["campaign_name"].alias("gads_campaign_name"),
        F.col("collected_traffic_source.gclid").alias("gclid"),
        F.col("device.category").alias("device_category"),
        blank_or_not_set(F.col("geo.country")).alias("country"),
        blank_or_not_set(F.col("geo.region")).alias("region"),
        blank_or_not_set(F.col("geo.city")).alias("city"),
    ]
    if extra:
        v = _param("value")
        cols += [
            F.col("ecommerce.transaction_id").alias("ecommerce_transaction_id"),
            F.coalesce(v["double_value"], v["int_value"].cast("double"),
                       F.trim(v["string_value"]).try_cast("double")).alias("value"),
        ]
    return h.select(*cols)


def _first_by_time(value: str) -> Column:
    """Value of the earliest hit having one (ties: smallest value)."""
    return F.min(F.when(F.col(value).isNotNull(), F.struct("event_timestamp", value)))[value]


def session_key(user: Column, sid: Column) -> Column:
    return F.concat(user, F.lit("."), sid.cast("string"))


def sessionize(flat: DataFrame) -> DataFrame:
    """One row per (user, supplied session id); no inactivity gap splits a session.

    A grouped aggregate with partial aggregation: each task pre-combines its hits,
    so a user with millions of hits still shuffles one partial row per session and task.
    """
    f = flat.where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())
    g = f.groupBy("user_pseudo_id", "ga_session_id").agg(
        F.min("event_timestamp").alias("session_start_at"),
        F.min("event_date").alias("session_date"),
        _first_by_time("page_location").alias("landing_page"),
        F.coalesce(F.max("lc_source"), _first_by_time("ep_source")).alias("raw_source"),
        F.coalesce(F.max("lc_medium"), _first_by_time("ep_medium")).alias("raw_medium"),
        F.coalesce(F.max("lc_campaign"), _first_by_time("ep_campaign")).alias("campaign"),
        F.max("gads_campaign_id").alias("google_ads_campaign_id"),
        F.max("gads_campaign_name").alias("google_ads_campaign_name"),
        F.max("gclid").alias("gclid"),
        F.coalesce(F.bool_or(F.col("session_engaged") == 1), F.lit(False)).alias("engaged"),
        F.count_if(F.col("event_name") == "page_view").alias("page_views"),
        F.min("device_category").alias("device_category"),
        F.min("country").alias("country"),
        F.min("region").alias("region"),
        F.min("city").alias("city"),
    )
    return g.select(
        session_key(F.col("user_pseudo_id"), F.col("ga_session_id")).alias("session_key"),
        "user_pseudo_id", "session_start_at", "session_date", "landing_page", "raw_source",
        "raw_medium", "campaign", "google_ads_campaign_id", "google_ads_campaign_name", "gclid",
        "engaged", "page_views", "device_category", "country", "region", "city",
    )


def is_phantom(source: Column) -> Column:
    s = F.lower(source)
    return F.coalesce(s.isin(*PHANTOM_REFERRERS) | s.endswith(".stripe.com"), F.lit(False))


# A phantom session may inherit only from a session that started under 31 minutes earlier.
INHERIT_SECONDS = 31 * 60


def repair_attribution(sessions: DataFrame) -> DataFrame:
    """Click ids become paid search; phantom referrals inherit the immediately preceding
    session's source when it qualifies, else direct; gaps become (direct) / (none).

    The predecessor lookup is an equi-join on (user, 31-minute bucket) from the few
    phantom sessions to the sessions of the same and the previous bucket, instead of a
    window over each user's whole history: a single very active user cannot pile into
    one task. Only a session under 31 minutes older can qualify, so when the immediate
    predecessor lies outside that window the outcome (direct) is the same.
    """
    untagged = F.col("gclid").isNotNull() & (F.coalesce(F.lower("raw_medium"), F.lit("organic")) == "organic")
    s = sessions.select(
        "session_key", "user_pseudo_id", "session_start_at", "session_date", "gclid",
        F.when(untagged, F.lit("google")).otherwise(F.col("raw_source")).alias("src"),
        F.when(untagged, F.lit("cpc")).otherwise(F.col("raw_medium")).alias("med"),
        F.when(untagged, F.col("google_ads_campaign_name")).otherwise(F.col("campaign")).alias("camp"),
    ).withColumn("_phantom", is_phantom(F.col("src"))).withColumn(
        "_bucket", F.floor(F.unix_seconds("session_start_at") / INHERIT_SECONDS)
    )
    phantoms = s.where("_phantom").select(
        F.col("session_key").alias("p_key"), F.col("user_pseudo_id").alias("p_user"),
        F.col("session_start_at").alias("p_start"),
        F.explode(F.array(F.col("_bucket"), F.col("_bucket") - 1)).alias("p_bucket"),
    )
    cands = s.select(
        F.col("user_pseudo_id").alias("c_user"), F.col("_bucket").alias("c_bucket"),
        F.col("session_key").alias("c_key"), F.col("session_start_at").alias("c_start"),
        F.col("src").alias("c_src"), F.col("med").alias("c_med"), F.col("camp").alias("c_camp"),
        F.col("_phantom").alias("c_phantom"),
    )
    before = (F.col("c_start") < F.col("p_start")) | (
        (F.col("c_start") == F.col("p_start")) & (F.col("c_key") < F.col("p_key"))
    )
    prev = (
        phantoms.join(cands, (F.col("p_user") == F.col("c_user")) & (F.col("p_bucket") == F.col("c_bucket")))
        .where(before)
        .groupBy("p_key", "p_start")
        .agg(F.max(F.struct("c_start", "c_key", "c_src", "c_med", "c_camp", "c_phantom")).alias("prev"))
        .select(
            "p_key",
            (F.col("prev.c_src").isNotNull() & ~F.col("prev.c_phantom")
             & (F.timestamp_diff("MINUTE", F.col("prev.c_start"), F.col("p_start")) <= 30)).alias("_inherit"),
            F.col("prev.c_src").alias("_psrc"), F.col("prev.c_med").alias("_pmed"), F.col("prev.c_camp").alias("_pcamp"),
        )
    )
    j = s.join(prev, F.col("session_key") == F.col("p_key"), "left")
    inherit = F.coalesce(F.col("_inherit"), F.lit(False))
    src = F.when(inherit, F.col("_psrc")).when(F.col("_phantom"), F.lit("(direct)")).otherwise(F.col("src"))
    med = F.when(inherit, F.col("_pmed")).when(F.col("_phantom"), F.lit("(none)")).otherwise(F.col("med"))
    camp = F.when(inherit, F.col("_pcamp")).when(F.col("_phantom"), F.lit(None).cast("string")).otherwise(F.col("camp"))
    return j.select(
        "session_key", "user_pseudo_id", "session_start_at", "session_date",
        F.coalesce(src, F.lit("(direct)")).alias("source"),
        F.coalesce(med, F.lit("(none)")).alias("medium"),
        camp.alias("campaign"),
        "gclid",
        inherit.alias("phantom_repaired"),
    )


def channel(source: Column, medium: Column, gclid: Column) -> Column:
    """Marketing channel: the first rule that matches, in the order of ``CHANNELS``."""
    s, m = F.lower(source), F.lower(medium)
    engines = ["google", "bing", "yahoo", "duckduckgo"]
    return (
        F.when(gclid.isNotNull() | (m.isin("cpc", "ppc", "paidsearch", "paid_search") & s.isin(*engines)), CHANNELS[0])
        .when(m.isin("cpc", "ppc", "paid", "paidsocial", "paid_social", "paid-social", "social_paid"), CHANNELS[1])
        .when(s.isin("facebook", "instagram", "fb", "ig", "m.facebook.com", "l.facebook.com", "l.instagram.com",
                     "pinterest", "pinterest.com", "tiktok", "linkedin", "twitter", "t.co", "youtube"), CHANNELS[2])
        .when((m == "organic") | s.isin(*engines, "ecosia"), CHANNELS[3])
        .when(m.isin("email", "e-mail", "newsletter") | s.contains("klaviyo"), CHANNELS[4])
        .when(source.isNull() | (s == "(direct)"), CHANNELS[5])
        .when(m == "referral", CHANNELS[6])
        .otherwise(CHANNELS[7])
    )


def classify_sessions(repaired: DataFrame, sessions: DataFrame, cutover: dt.date) -> DataFrame:
    """Channel, landing path, decoded search term and era per repaired session."""
    lp = sessions.select(F.col("session_key").alias("_k"), "landing_page")
    j = repaired.join(lp, F.col("session_key") == F.col("_k"), "left")
    return j.select(
        "session_key", "session_date",
        channel(F.col("source"), F.col("medium"), F.col("gclid")).alias("channel"),
        url_path(F.col("landing_page"), bare="/").alias("landing_path"),
        lenient_url_decode(query_param(F.col("landing_page"), "q")).alias("search_term"),
        F.when(F.col("session_date") < F.lit(cutover), "legacy").otherwise("current").alias("era"),
    )


def purchase_order_key(tid: Column) -> Column:
    """Order key from a purchase's transaction id: GUIDs lower-cased, digits prefixed."""
    t = F.trim(tid)
    return F.when(t.rlike(GUID_PATTERN), F.lower(t)).when(t.rlike(r"^\d+$"), F.concat(F.lit("woo-"), t))


def bridge_orders(flat_extra: DataFrame) -> DataFrame:
    """Each purchased order linked to the session of its earliest purchase hit."""
    p = flat_extra.where(
        (F.col("event_name") == "purchase") & F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()
    ).select(
        purchase_order_key(F.coalesce("ecommerce_transaction_id", "transaction_id")).alias("order_key"),
        session_key(F.col("user_pseudo_id"), F.col("ga_session_id")).alias("session_key"),
        F.col("event_timestamp"),
    ).where(F.col("order_key").isNotNull())
    g = p.groupBy("order_key").agg(
        F.min(F.struct("event_timestamp", "session_key")).alias("_first"),
        F.count(F.lit(1)).alias("purchase_hits"),
    )
    return g.select(
        "order_key", F.col("_first.session_key").alias("session_key"),
        F.col("_first.event_timestamp").alias("purchased_at"), "purchase_hits",
    )


def dedupe_purchases(flat_extra: DataFrame, classified: DataFrame, repaired: DataFrame) -> DataFrame:
    """Purchases counted once per transaction and group, revenue averaged over repeat fires."""
    sess = classified.select("session_key", "session_date", "channel").join(
        repaired.select(F.col("session_key").alias("_rk"), "source"), F.col("session_key") == F.col("_rk")
    )
    counts = sess.where(F.col("source") != "accounts.google.com").groupBy("session_date", "channel").agg(
        F.count(F.lit(1)).alias("sessions")
    )
    tid = F.coalesce(F.col("transaction_id"), F.col("ecommerce_transaction_id"))
    t = F.lower(F.trim(tid))
    hits = flat_extra.where(
        (F.col("event_name") == "purchase") & F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()
    ).select(
        session_key(F.col("user_pseudo_id"), F.col("ga_session_id")).alias("hk"),
        F.when((t != "") & (t != "(not set)"), tid).alias("tid"),
        F.coalesce(F.col("value"), F.lit(0.0)).alias("value"),
    ).where(F.col("tid").isNotNull())
    per_tid = (
        hits.join(sess.select("session_key", F.col("session_date").alias("d"), F.col("channel").alias("c")),
                  F.col("hk") == F.col("session_key"))
        .groupBy("d", "c", "tid").agg((F.sum("value") / F.count(F.lit(1))).alias("rev"))
        .groupBy("d", "c").agg(F.count(F.lit(1)).alias("purchases"), F.sum("rev").alias("revenue"))
    )
    j = counts.join(per_tid, (F.col("session_date") == F.col("d")) & (F.col("channel") == F.col("c")), "full_outer")
    return j.select(
        F.coalesce("session_date", "d").alias("session_date"),
        F.coalesce("channel", "c").alias("channel"),
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def top_landing_pages(classified: DataFrame, bridge: DataFrame, items_c: DataFrame,
                      start: dt.date, end: dt.date, k: int) -> DataFrame:
    """Top ``k`` landing paths by distinct sessions, with distinct ticket orders they led to."""
    s = classified.where(F.col("session_date").between(F.lit(start), F.lit(end))).select("session_key", "landing_path")
    ticket_orders = items_c.where(F.col("item_kind") == "ticket").select("order_key").distinct()
    b = bridge.join(ticket_orders, "order_key", "left_semi").select(F.col("session_key").alias("_sk"), "order_key")
    g = s.join(b, F.col("session_key") == F.col("_sk"), "left").groupBy("landing_path").agg(
        F.count_distinct("session_key").alias("sessions"), F.count_distinct("order_key").alias("ticket_orders")
    )
    ranked = g.orderBy(F.col("sessions").desc(), F.col("landing_path").asc_nulls_last()).limit(k)
    from pyspark.sql.window import Window

    w = Window.orderBy(F.col("sessions").desc(), F.col("landing_path").asc_nulls_last())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "landing_path", "sessions", "ticket_orders")


def channel_rollup(spark, classified: DataFrame, bridge: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Sessions, bridged orders and CVR per channel, zero-filled to all channels."""
    s = classified.where(F.col("session_date").between(F.lit(start), F.lit(end))).groupBy("channel").agg(
        F.count_distinct("session_key").alias("sessions")
    )
    o = (
        bridge.where(business_date(F.col("purchased_at")).between(F.lit(start), F.lit(end)))
        .join(classified.select(F.col("session_key").alias("_sk"), F.col("channel").alias("_ch")),
              F.col("session_key") == F.col("_sk"))
        .groupBy("_ch").agg(F.count_distinct("order_key").alias("orders"))
    )
    chans = spark.createDataFrame([(c,) for c in CHANNELS], "channel string")
    j = chans.join(s, "channel", "left").join(o, F.col("channel") == F.col("_ch"), "left")
    sessions = F.coalesce("sessions", F.lit(0)).cast("bigint")
    orders = F.coalesce("orders", F.lit(0)).cast("bigint")
    return j.select(
        "channel", sessions.alias("sessions"), orders.alias("orders"),
        F.when(sessions > 0, orders / sessions).alias("cvr"),
    )
