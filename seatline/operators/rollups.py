"""Rollups over purchases: by order type and metro, by campaign, by cohort, by day and by instructor.

A purchase is a paid order that is not a transfer of seats bought earlier. Missing amounts count as 0.
Ratios are always taken from the summed values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seatline.config import CHANNELS
from seatline.functions.columns import join_known
from seatline.operators.orders import booking_money_by_root, event_metros
from seatline.operators.web import session_key

FUNNEL_STEPS = ("session", "view_item", "begin_checkout", "purchase")


def purchases(orders_c: DataFrame) -> DataFrame:
    """Paid orders without transfers: total, net and attributes."""
    total = F.coalesce("gross_revenue", F.lit(0.0))
    return orders_c.where(~F.col("is_transfer")).select(
        "order_key", "business_date", "order_type", "customer_hash", "billing_metro_key", total.alias("total"),
        (total - F.coalesce("refunded_amount", F.lit(0.0))).alias("net"))


def in_range(df: DataFrame, date: str, since: dt.date | None, until: dt.date | None) -> DataFrame:
    """Rows dated within the inclusive range; an open end does not restrict."""
    if since is not None:
        df = df.where(F.col(date) >= F.lit(since))
    if until is not None:
        df = df.where(F.col(date) <= F.lit(until))
    return df


def sales_rollup(orders_c: DataFrame, items_c: DataFrame, events_c: DataFrame,
                 since: dt.date | None = None, until: dt.date | None = None) -> DataFrame:
    """Purchases, net revenue and average order value, once by order type and once by metro.

    An order counts in the metro of its first ticketed event, else in that of its billing address.
    """
    sold = in_range(purchases(orders_c), "business_date", since, until).join(
        event_metros(items_c, events_c), "order_key", "left")
    entry = lambda name, value: F.struct(F.lit(name).alias("dimension"), value.alias("value"))
    return (
        sold.select("net", F.inline(F.array(
            entry("order_type", F.col("order_type")), entry("metro", F.coalesce("metro_key", "billing_metro_key")))))
        .groupBy("dimension", "value")
        .agg(F.count("*").alias("orders"), F.sum("net").alias("net_revenue"))
        .withColumn("aov", F.col("net_revenue") / F.col("orders"))
    )


def credit_ad_clicks(sessions: DataFrame, clicks: DataFrame, bridge: DataFrame) -> DataFrame:
    """Sessions from search ads with the campaign of their click, else the one that the session names.

    Of several exported rows of one click, the latest counts, then the lowest campaign.
    """
    click = clicks.groupBy("gclid").agg(
        F.max(F.struct("date", (-F.col("campaign_id")).alias("rank"))).alias("last")
    ).select("gclid", F.col("last.date").alias("click_date"), (-F.col("last.rank")).alias("click_campaign"))
    orders = bridge.groupBy("session_key").agg(F.count("*").alias("orders"))
    from_ads = sessions.where("gclid is not null or google_ads_campaign_id is not null").select(
        "session_key", "session_date", "gclid", "google_ads_campaign_id")
    return join_known(from_ads, click, "gclid").join(orders, "session_key", "left").select(
        "session_key", "session_date", "gclid",
        F.coalesce("click_campaign", "google_ads_campaign_id").alias("campaign_id"),
        F.when(F.col("click_campaign").isNotNull(), "click")
        .when(F.col("google_ads_campaign_id").isNotNull(), "session").alias("credited_by"),
        "click_date", F.coalesce("orders", F.lit(0)).alias("orders"))


def spend_campaign() -> Column:
    """What identifies a campaign in spend rows: its id, else its name without case and outer spaces."""
    return F.coalesce("campaign_id", F.lower(F.trim("campaign_name")))


def campaign_sessions(credited: DataFrame, repaired: DataFrame, classified: DataFrame) -> DataFrame:
    """Sessions from ads by day, platform and campaign.

    Search-ad sessions belong to the campaign of their click, social ones to the campaign that they name.
    """
    search = credited.where("campaign_id is not null").select(
        "session_key", F.col("session_date").alias("date"), F.lit("google").alias("platform"),
        F.col("campaign_id").cast("string").alias("campaign"))
    social = classified.where("channel = 'Paid Social'").select("session_key").join(repaired, "session_key").select(
        "session_key", F.col("session_date").alias("date"),
        F.when(F.lower("source").contains("pinterest"), "pinterest").otherwise("meta").alias("platform"),
        F.lower(F.trim("campaign")).alias("campaign"))
    return search.unionByName(social)


def campaign_rollup(spend: DataFrame, visits: DataFrame, bridge: DataFrame, orders_c: DataFrame,
                    since: dt.date | None = None, until: dt.date | None = None) -> DataFrame:
    """Spend, sessions, purchases and their ratios per platform and campaign.

    ``visits`` are ``campaign_sessions``. A session counts only if its campaign spent money on its day.
    """
    paid = in_range(spend, "date", since, until).withColumn("campaign", spend_campaign())
    bought = bridge.join(purchases(orders_c), "order_key").groupBy("session_key").agg(
        F.count("*").alias("orders"), F.sum("net").alias("net"))
    results = (
        visits.join(paid, ["platform", "campaign", "date"], "left_semi")
        .join(bought, "session_key", "left").groupBy("platform", "campaign")
        .agg(F.count("*").alias("sessions"), F.sum("orders").alias("orders"), F.sum("net").alias("net_revenue"))
    )
    totals = paid.groupBy("platform", "campaign").agg(*[F.sum(c).alias(c) for c in ("spend", "impressions", "clicks")])
    ratio = lambda a, b: F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))
    return totals.join(results, ["platform", "campaign"], "left").fillna(
        0, ["spend", "impressions", "clicks", "sessions", "orders", "net_revenue"]
    ).select("*", ratio("orders", "sessions").alias("cvr"), ratio("net_revenue", "spend").alias("roas"),
             ratio("spend", "orders").alias("cpa"))


def paid_performance(spend: DataFrame, mapped: DataFrame, visits: DataFrame, bridge: DataFrame, orders_c: DataFrame,
                     bookings: DataFrame, cutover: dt.date) -> DataFrame:
    """Every spend row with the sessions, orders, seats and money that its campaign brought that day.

    ``visits`` are ``campaign_sessions``. Where a campaign has several spend rows on a day, the first by name gets
    the credit, so that nothing counts twice. Money of transferred seats belongs to the order that bought them.
    """
    money = booking_money_by_root(bookings).select(F.col("m_order").alias("order_key"), F.col("m_share").alias("platform_share"))
    bought = ~F.col("is_transfer")
    per_order = orders_c.join(money, "order_key", "left").select(
        "order_key", bought.cast("int").alias("orders"), F.when(bought, F.col("seats")).alias("seats"),
        F.when(bought, F.col("net_revenue")).alias("net_revenue"), "platform_share")
    measures = ["orders", "seats", "net_revenue", "platform_share"]
    sums = [F.sum(c).alias(c) for c in measures]
    per_session = bridge.join(per_order, "order_key").groupBy("session_key").agg(*sums)
    day = ["platform", "campaign", "date"]
    credit = visits.join(per_session, "session_key", "left").groupBy(*day).agg(F.count("*").alias("sessions"), *sums)
    metros = mapped.select("campaign_name", "metro_key").where("campaign_name is not null").distinct()
    rank = F.row_number().over(Window.partitionBy(*day).orderBy("campaign_name"))
    rows = join_known(spend, metros, "campaign_name").withColumn("campaign", spend_campaign()).withColumn("place", rank)
    known = rows.join(credit.withColumn("place", F.lit(1)), [*day, "place"], "left").fillna(0, ["sessions", *measures])
    return known.select(
        "date", "platform", "campaign_id", "campaign_name", F.lower(F.trim("campaign_name")).alias("campaign_name_norm"),
        "metro_key", "spend", "impressions", "clicks", "sessions", *measures,
        (F.col("platform_share") - F.col("spend")).alias("contribution"),
        F.try_divide("net_revenue", "spend").alias("roas"), F.try_divide("spend", "orders").alias("cpa"),
        F.when(F.col("date") < F.lit(cutover), "legacy").otherwise("current").alias("era"))


def customer_cohorts(orders_c: DataFrame) -> DataFrame:
    """Customers by month of first purchase, and how many of them buy again in each later month.

    Purchases are summed per customer and month first, so the window sees at most one row a month.
    """
    monthly = (
        purchases(orders_c).where("customer_hash is not null and business_date is not null")
        .groupBy("customer_hash", F.trunc("business_date", "month").alias("month"))
        .agg(F.count("*").alias("orders"), F.sum("net").alias("net"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_hash")))
    )
    active = monthly.groupBy("cohort_month", "month").agg(
        F.count("*").alias("customers"), F.sum("orders").alias("orders"), F.sum("net").alias("net_revenue"))
    newest = active.agg(F.max("month")).scalar()
    grid = active.where("month = cohort_month").select(
        "cohort_month", F.col("customers").alias("cohort_size"),
        F.explode(F.sequence("cohort_month", newest, F.expr("interval 1 month"))).alias("month"))
    return grid.join(active, ["cohort_month", "month"], "left").fillna(0, ["customers", "orders", "net_revenue"]).select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_size",
        "customers", "orders", "net_revenue", (F.col("customers") / F.col("cohort_size")).alias("retention"))


def checkout_funnel(flat_hits: DataFrame, classified: DataFrame) -> DataFrame:
    """Sessions per channel that view a class, then begin a checkout, then purchase, in this order.

    Only the checkout needs a second look at the hits: a session purchases in order if its last purchase hit
    is not before its first checkout after a view.
    """
    at = F.col("event_timestamp")
    hits = flat_hits.where("user_pseudo_id is not null and ga_session_id is not null").select(
        session_key(F.col("user_pseudo_id"), F.col("ga_session_id")).alias("session_key"), "event_name", "event_timestamp")
    seen = hits.groupBy("session_key").agg(
        F.min(F.when(F.col("event_name") == "view_item", at)).alias("viewed"),
        F.max(F.when(F.col("event_name") == "purchase", at)).alias("last_purchase"))
    begun = hits.where("event_name = 'begin_checkout'").join(seen, "session_key").where(at >= F.col("viewed")).groupBy(
        "session_key").agg(F.min(at).alias("begun"))
    reached = (
        seen.join(begun, "session_key", "left").join(classified.select("session_key", "channel"), "session_key")
        .groupBy("channel").agg(
            F.count("*").alias("s1"), F.count("viewed").alias("s2"), F.count("begun").alias("s3"),
            F.count_if(F.col("last_purchase") >= F.col("begun")).alias("s4"))
    )
    every = flat_hits.sparkSession.createDataFrame([(c,) for c in CHANNELS], "channel string")
    counts = F.array(*[F.coalesce(f"s{i}", F.lit(0)) for i in range(1, 5)])
    steps = every.join(reached, "channel", "left").select(
        "channel", counts.alias("counts"), F.posexplode(F.array(*map(F.lit, FUNNEL_STEPS))).alias("before", "step_name"))
    sessions = F.get("counts", F.col("before"))
    return steps.select(
        "channel", (F.col("before") + 1).alias("step"), "step_name", sessions.alias("sessions"),
        F.try_divide(sessions.cast("double"), F.get("counts", F.col("before") - 1)).alias("of_previous"),
        F.try_divide(sessions.cast("double"), F.get("counts", F.lit(0))).alias("of_all"))


def payment_exceptions(orders_c: DataFrame, transactions: DataFrame) -> DataFrame:
    """Purchases without a charge or with another amount charged, and charges without a purchase."""
    cents = lambda c: F.round(F.col(c) * 100).cast("bigint")
    paid = purchases(orders_c).select("order_key", "total")
    charges = transactions.where("type = 'charge'").select(
        "txn_id", "order_key", "match_method", F.coalesce("amount", F.lit(0.0)).alias("amount"))
    linked = charges.where("order_key is not null").groupBy("order_key").agg(F.sum(cents("amount")).alias("cents"))
    by_order = paid.join(linked, "order_key", "left").select(
        F.when(F.col("cents").isNull() & (F.col("total") > 0), "order_without_charge")
        .when(F.col("cents") != cents("total"), "amount_differs").alias("rule"),
        "order_key", F.lit(None).cast("string").alias("txn_id"), F.col("total").alias("order_total"),
        F.coalesce(F.col("cents") / 100, F.lit(0.0)).alias("charged")).where("rule is not null")
    foreign = charges.where("not match_method <=> 'adhoc'")
    loose = foreign.where("order_key is not null").join(paid, "order_key", "left_anti").unionByName(
        foreign.where("order_key is null"))
    return by_order.unionByName(loose.select(
        F.lit("charge_without_order").alias("rule"), "order_key", "txn_id", F.lit(None).cast("double").alias("order_total"),
        F.col("amount").alias("charged")))


def tracking_reliability(sessions: DataFrame, orders_c: DataFrame, bridge: DataFrame, flags: DataFrame) -> DataFrame:
    """Sessions, purchases and the tracked share per day; no conversion rate on days with unreliable tracking."""
    sold = purchases(orders_c).where("business_date is not null").join(
        bridge.select("order_key", F.lit(1).alias("linked")).distinct(), "order_key", "left")
    bad = F.col("flag") == "unreliable_ga4"
    facts = (
        sessions.select(F.col("session_date").alias("date"), F.lit(1).alias("session"))
        .unionByName(sold.select(F.col("business_date").alias("date"), F.lit(1).alias("sale"), "linked"), allowMissingColumns=True)
        .unionByName(flags.select("date", bad.alias("bad"), F.when(bad, F.col("note")).alias("note")), allowMissingColumns=True)
    )
    days = facts.groupBy("date").agg(
        F.count("session").alias("sessions"), F.count("sale").alias("orders"), F.count("linked").alias("tracked_orders"),
        F.coalesce(F.bool_or("bad"), F.lit(False)).alias("unreliable"), F.max("note").alias("note"))
    tracked = F.col("tracked_orders").cast("double")
    return days.select(
        "date", "sessions", "orders", "tracked_orders", F.try_divide(tracked, F.col("orders")).alias("tracked_share"),
        "unreliable", "note", F.when(~F.col("unreliable"), F.try_divide(tracked, F.col("sessions"))).alias("cvr"))


def instructor_statements(event_econ: DataFrame, instructors_c: DataFrame, as_of: dt.date) -> DataFrame:
    """What each instructor taught and earned per month, from classes held before ``as_of``.

    Called-off classes are not counted as taught, but their money (such as fees kept) stays in the statement.
    """
    held = event_econ.where((F.col("event_date") < F.lit(as_of)) & F.col("instructor_key").isNotNull())
    taught = (F.col("seats_sold") > 0) & ~F.coalesce(F.lower("status").isin("cancelled", "canceled"), F.lit(False))
    monthly = held.groupBy("instructor_key", F.trunc("event_date", "month").alias("month")).agg(
        F.count_if(taught).alias("classes"), F.sum("seats_sold").alias("seats"),
        *[F.round(F.sum(c), 2).alias(c) for c in ("realized_revenue", "refunded_amount", "net_distributable", "instructor_share")])
    return monthly.join(instructors_c.select("instructor_key", "name"), "instructor_key", "left").select(
        "instructor_key", "name", *monthly.columns[1:])
