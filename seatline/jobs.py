"""Named jobs: each reads the landed tables under a folder and returns one DataFrame.

A job wires readers to operators; the operators hold the logic. Every job takes the
Spark session and the folder of landed tables, plus optional parameters.
"""

from __future__ import annotations

from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatline.config import BUSINESS_ZONE, Params
from seatline.operators import rollups
from seatline.operators import staging as st
from seatline.sources.tables import Tables, landed_version

DEFAULT = Params()


# ---------------------------------------------------------------- change logs and staging

def latest_versions(spark: SparkSession, base: str) -> DataFrame:
    return st.latest_versions(Tables(spark, base).change_logs())


def stage_orders(spark: SparkSession, base: str) -> DataFrame:
    return st.stage_orders(Tables(spark, base).entity_log("shop", "orders"))


def stage_order_items(spark: SparkSession, base: str) -> DataFrame:
    return st.stage_order_items(Tables(spark, base).entity_log("shop", "order_items"))


def stage_tickets(spark: SparkSession, base: str) -> DataFrame:
    return st.stage_tickets(Tables(spark, base).entity_log("shop", "tickets"))


def stage_refunds(spark: SparkSession, base: str) -> DataFrame:
    return st.stage_refunds(Tables(spark, base).entity_log("shop", "refunds"))


def stage_events(spark: SparkSession, base: str) -> DataFrame:
    return st.stage_events(Tables(spark, base).entity_log("shop", "events"))


def stage_venues(spark: SparkSession, base: str) -> DataFrame:
    return st.stage_venues(Tables(spark, base).entity_log("shop", "venues"))


def stage_metros(spark: SparkSession, base: str) -> DataFrame:
    return st.stage_metros(Tables(spark, base).metro_log())


def stage_instructors(spark: SparkSession, base: str) -> DataFrame:
    return st.stage_instructors(Tables(spark, base).entity_log("shop", "instructors"))


def stage_legacy_orders(spark: SparkSession, base: str) -> DataFrame:
    return st.stage_legacy_orders(Tables(spark, base).read("legacy_orders"))


def stage_legacy_lines(spark: SparkSession, base: str) -> DataFrame:
    return st.stage_legacy_lines(Tables(spark, base).read("legacy_lines"))


def stage_legacy_products(spark: SparkSession, base: str) -> DataFrame:
    return st.stage_legacy_products(Tables(spark, base).read("legacy_products"))


def stage_legacy_events(spark: SparkSession, base: str) -> DataFrame:
    return st.stage_legacy_events(Tables(spark, base).read("legacy_events"))


def search_totals_daily(spark: SparkSession, base: str) -> DataFrame:
    return st.search_totals_daily(Tables(spark, base).entity_log("search", "totals"))


def search_page_daily(spark: SparkSession, base: str) -> DataFrame:
    return st.search_page_daily(Tables(spark, base).entity_log("search", "page"))


def stage_search_page_query(spark: SparkSession, base: str) -> DataFrame:
    return st.stage_search_page_query(Tables(spark, base).entity_log("search", "page_query"))


def search_device_country_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily search clicks and impressions per property, device and country."""
    return st.search_device_country_daily(Tables(spark, base).entity_log("search", "device_country"))


def stage_payment_refunds(spark: SparkSession, base: str) -> DataFrame:
    """Typed refunds of the payment provider, without personal data."""
    from seatline.operators.payments import stage_payment_refunds as op

    return op(Tables(spark, base).entity_log("payments", "refunds"))


def connector_spend(spark: SparkSession, base: str, account_id: str = "4100200300") -> DataFrame:
    """Daily spend per campaign of the business's own social-ads account."""
    from seatline.operators.spend import connector_spend as op

    return op(Tables(spark, base).read("connector_spend"), account_id)


# ---------------------------------------------------------------- payments, conform, transfers

_CORES: dict = {}


def _core(spark: SparkSession, base: str, params: Params | None = None):
    """The warehouse graph for these tables, shared by the jobs of one Spark application.

    Shared core tables are stored once and reused by every later job over the same folder and
    parameters, until a loader changes the landed tables.
    """
    from seatline.plans.core import Core

    params = params or DEFAULT
    key = (spark.sparkContext.applicationId, base, params)
    version = landed_version(spark, base)
    if key not in _CORES or _CORES[key][0] != version:
        _CORES[key] = version, Core(spark, base, params)
    return _CORES[key][1]


def sanitize_payments(spark: SparkSession, base: str) -> DataFrame:
    from seatline.operators.payments import sanitize_payments as op

    return op(Tables(spark, base).raw_log().where("source = 'payments'"))


def stage_ledger(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).ledger


def match_payments(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).matched_payments


def audit_order_payments(spark: SparkSession, base: str) -> DataFrame:
    from seatline.operators.payments import audit_order_payments as op

    return op(_core(spark, base).ledger)


def payment_key_coverage(spark: SparkSession, base: str) -> DataFrame:
    from seatline.operators.payments import payment_key_coverage as op

    return op(_core(spark, base).ledger)


def conform_venues(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).venues_c


def conform_instructors(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).instructors_c


def legacy_crosswalk(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).crosswalk


def localize_events(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).localized_events


def conform_events(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).events_c


def conform_order_items(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).order_items_c


def conform_tickets(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).tickets_c


def conform_refunds(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).refunds_c


def nearest_metro_zips(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).zip_metros


def transfer_roots(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).transfer_roots


def hold_seats(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).held_seats


def resolve_identity(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).identity


# ---------------------------------------------------------------- web

def flatten_web_events(spark: SparkSession, base: str) -> DataFrame:
    from seatline.operators import web

    return web.flatten_web_events(Tables(spark, base).read("web_hits"), DEFAULT.web_since)


def sessionize(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).sessions


def repair_attribution(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).repaired_sessions


def classify_sessions(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).classified_sessions


def bridge_orders(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).bridge


def dedupe_purchases(spark: SparkSession, base: str) -> DataFrame:
    from seatline.operators import web

    c = _core(spark, base)
    return web.dedupe_purchases(c.flat_hits, c.classified_sessions, c.repaired_sessions)


def top_landing_pages(spark: SparkSession, base: str, start=None, end=None, k: int = 10) -> DataFrame:
    import datetime as dt

    from seatline.operators import web

    c = _core(spark, base)
    end = end or dt.date(2026, 10, 31)
    start = start or end - dt.timedelta(days=27)
    return web.top_landing_pages(c.classified_sessions, c.bridge, c.order_items_c, start, end, k)


def channel_rollup(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    import datetime as dt

    from seatline.operators import web

    c = _core(spark, base)
    return web.channel_rollup(
        spark, c.classified_sessions, c.bridge, start or dt.date(2026, 10, 4), end or dt.date(2026, 10, 31)
    )


# ---------------------------------------------------------------- advertising spend

def ingest_spend_csv(spark: SparkSession, base: str) -> DataFrame:
    from seatline.sources import spend_csv

    return spend_csv.ingest_spend_csv(Tables(spark, base).read("spend_csv_lines"))


def spend_file_report(spark: SparkSession, base: str) -> DataFrame:
    from seatline.sources import spend_csv

    return spend_csv.spend_file_report(Tables(spark, base).read("spend_csv_lines"))


def load_spend_files(spark: SparkSession, base: str) -> DataFrame:
    """Load the landed spend files in two runs, as if half of them came later; returns the stored spend table."""
    from seatline.session import scratch_path
    from seatline.sources import spend_csv

    lines = Tables(spark, base).read("spend_csv_lines")
    path = scratch_path(spark, "spend")
    for arrived in (lines.where(F.crc32(F.concat_ws("|", "file_name", "generation").cast("binary")) % 2 == 0), lines):
        spend_csv.load_spend_files(spark, arrived, path)
    return spend_csv.spend_table(spark, path).read().drop("line_number")


def unify_spend(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).spend


def map_campaigns(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).mapped_spend


def spend_conservation_audit(spark: SparkSession, base: str) -> DataFrame:
    from seatline.operators import spend as sp

    c = _core(spark, base)
    return sp.spend_conservation_audit(c.spend, c.ad_stats, c.csv_spend)


# ---------------------------------------------------------------- economics

def order_item_economics(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).item_economics


def bookings(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).bookings


def allocate_spend(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).allocation


def booking_curve(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).curve


def event_economics(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).event_econ


def peer_benchmarks(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).peers


def conform_orders(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).orders_c


def customers(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).customers


def daily_kpis(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).daily_kpis


def paid_performance(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).paid_performance


def reconcile_orders(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).reconciliation


# ---------------------------------------------------------------- reports

def campaign_pacing(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    from seatline.operators import reports as rep

    return rep.campaign_pacing(Tables(spark, base).read("ad_stats"), as_of or DEFAULT.as_of)


def top_search_terms(spark: SparkSession, base: str, as_of=None, k: int = 12) -> DataFrame:
    from seatline.operators import reports as rep

    return rep.top_search_terms(_core(spark, base).search_queries, as_of or DEFAULT.as_of, k)


def daily_series(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    from seatline.operators import reports as rep

    c = _core(spark, base)
    return rep.daily_series(spark, c.classified_sessions, c.bridge, c.spend, as_of or DEFAULT.as_of)


def compare_periods(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    from seatline.operators import reports as rep

    return rep.compare_periods(spark, _core(spark, base).daily_kpis, as_of or DEFAULT.as_of)


def segment_events(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).segments


def sellout_scorecard(spark: SparkSession, base: str, min_events: int = 1) -> DataFrame:
    """Fill and sell-out figures by year, market, class type and every other grouping."""
    from seatline.operators import reports as rep

    return rep.sellout_scorecard(_core(spark, base).segments, min_events=min_events)


def sellout_timing(spark: SparkSession, base: str) -> DataFrame:
    from seatline.operators import reports as rep

    return rep.sellout_timing(_core(spark, base).segments)


def room_size_contrast(spark: SparkSession, base: str) -> DataFrame:
    from seatline.operators import reports as rep

    return rep.room_size_contrast(_core(spark, base).segments)


def search_consistency_audit(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    from seatline.operators import reports as rep

    c = _core(spark, base)
    return rep.search_consistency_audit(c.search_totals, c.search_pages, c.search_queries, as_of or DEFAULT.as_of)


# ---------------------------------------------------------------- geographic targeting

def bookable_inventory(spark: SparkSession, base: str) -> DataFrame:
    return _core(spark, base).inventory


def circle_coverage(spark: SparkSession, base: str) -> DataFrame:
    from seatline.operators import geo

    c = _core(spark, base)
    return geo.circle_coverage(c.inventory, c.geo_targets)


def cluster_points(spark: SparkSession, base: str) -> DataFrame:
    from seatline.operators import geo

    c = _core(spark, base)
    return geo.cluster_points(geo.uncovered_listings(c.inventory, c.geo_targets), c.params.cluster_miles)


def plan_radii(spark: SparkSession, base: str) -> DataFrame:
    from seatline.operators import geo

    c = _core(spark, base)
    return geo.plan_radii(c.inventory, c.geo_targets, c.params)


def promotion_streaks(spark: SparkSession, base: str) -> DataFrame:
    from seatline.operators import geo

    return geo.promotion_streaks(Tables(spark, base).read("geo_targets"), DEFAULT)


def radius_sync_plan(spark: SparkSession, base: str, previous_count: int | None = None) -> DataFrame:
    from seatline.operators import geo

    c = _core(spark, base)
    return geo.radius_sync_plan(spark, c.inventory, c.geo_targets, c.params, previous_count)


def next_geo_targets(spark: SparkSession, base: str, previous_count: int | None = None) -> DataFrame:
    """The ad account's targets after this week's run, stored for the next one; unchanged if too few classes are left."""
    from seatline.operators import geo
    from seatline.session import materialize

    c = _core(spark, base)
    allowed = geo.inventory_verdict(spark, c.inventory, previous_count, c.params).first()["verdict"] == "allowed"
    return materialize(geo.next_geo_targets(c.inventory, c.geo_targets, c.params, allowed), "geo-targets")


# ---------------------------------------------------------------- rollups over purchases

def sales_rollup(spark: SparkSession, base: str, since=None, until=None) -> DataFrame:
    """Purchases, net revenue and average order value by order type and by metro."""
    c = _core(spark, base)
    return rollups.sales_rollup(c.orders_c, c.order_items_c, c.events_c, since, until)


def ad_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Sessions from search ads, credited to the campaign of their click."""
    return _core(spark, base).credited_sessions


def campaign_rollup(spark: SparkSession, base: str, since=None, until=None) -> DataFrame:
    """Spend, sessions, purchases and their ratios per ad campaign."""
    c = _core(spark, base)
    return rollups.campaign_rollup(c.spend, c.campaign_sessions, c.bridge, c.orders_c, since, until)


def customer_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Retention by month of first purchase."""
    return rollups.customer_cohorts(_core(spark, base).orders_c)


def checkout_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Sessions per channel that go on from a class page to checkout and purchase."""
    c = _core(spark, base)
    return rollups.checkout_funnel(c.flat_hits, c.classified_sessions)


def payment_exceptions(spark: SparkSession, base: str) -> DataFrame:
    """Purchases and charges that do not fit together."""
    c = _core(spark, base)
    return rollups.payment_exceptions(c.orders_c, c.transactions)


def date_flags(spark: SparkSession, base: str) -> DataFrame:
    """How far web tracking can be trusted, day by day."""
    c = _core(spark, base)
    return rollups.tracking_reliability(c.sessions, c.orders_c, c.bridge, c.t.read("date_flags"))


def instructor_statements(spark: SparkSession, base: str) -> DataFrame:
    """Monthly classes, seats, money and share per instructor."""
    c = _core(spark, base)
    return rollups.instructor_statements(c.event_econ, c.instructors_c, c.params.as_of)


# ---------------------------------------------------------------- audits

def coverage_audit(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Yearly coverage of customers, payments and actual fees."""
    from seatline.operators import audits

    c = _core(spark, base)
    return audits.coverage_audit(c.orders_c, c.order_items_c, c.transactions, as_of or DEFAULT.as_of)


def totals_audit(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Whether derived results keep the totals of their sources.

    Every compared key is written to ``out`` with both values, so that the mismatches can be looked up there.
    """
    from seatline.operators import audits
    from seatline.session import scratch_path

    c = _core(spark, base)
    out = out or scratch_path(spark, "totals-audit")
    audits.compare_totals(c.curve, c.event_econ, c.bookings, c.daily_kpis, c.orders_c, c.allocation, c.spend).write.parquet(out)
    return audits.totals_audit(spark.read.parquet(out))


LANDED = ("raw_log", "metro_log", "web_hits", "legacy_orders", "legacy_lines", "legacy_products", "legacy_events",
          "spend_csv_lines", "ad_stats", "zip_points", "campaign_prefixes", "geo_targets", "date_flags", "ad_clicks",
          "connector_spend")


def check_columns(spark: SparkSession, base: str) -> DataFrame:
    """Columns of the landed tables that hold, or seem to hold, personal data."""
    from seatline.operators import audits

    t = Tables(spark, base)
    return audits.check_columns({name: t.read(name) for name in LANDED})


def monthly_order_checks(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Monthly shares of estimated fees and of orders that don't add up."""
    from seatline.operators import audits

    c = _core(spark, base)
    return audits.monthly_order_checks(c.orders, c.order_items, c.transactions, as_of or DEFAULT.as_of)


def restated_days(spark: SparkSession, base: str, earlier: str = "2026-10-01", later: str = "2026-11-01") -> DataFrame:
    """Past days whose orders changed between two builds (UTC); each build stores its figures and knows only what had landed."""
    import datetime as dt

    from seatline.operators import audits
    from seatline.session import materialize

    def snapshot(at: str) -> DataFrame:
        known = [Tables(spark, base).entity_log("shop", e).where(F.col("_loaded_at") < F.lit(at).cast("timestamp")) for e in ("orders", "refunds")]
        return materialize(audits.order_figures(st.stage_orders(known[0]), st.stage_refunds(known[1])), f"order-figures-{at[:10]}")

    until = dt.datetime.fromisoformat(earlier).replace(tzinfo=dt.UTC).astimezone(ZoneInfo(BUSINESS_ZONE)).date()
    return audits.restated_days(snapshot(earlier), snapshot(later), until)


def check_constraints(spark: SparkSession, base: str) -> DataFrame:
    from seatline.operators import audits

    c = _core(spark, base)
    return audits.check_constraints(c.orders, c.order_items, c.tickets, c.refunds, c.events)


def check_payloads(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    from seatline.operators import audits

    return audits.check_payloads(Tables(spark, base).change_logs(), as_of or DEFAULT.as_of)


def check_freshness(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    from seatline.operators import audits

    t = Tables(spark, base)
    return audits.check_freshness(spark, t.raw_log(), t.read("web_hits"), as_of or DEFAULT.as_of_ts)


def check_economics(spark: SparkSession, base: str) -> DataFrame:
    from seatline.operators import audits

    c = _core(spark, base)
    return audits.check_economics(c.item_economics, c.orders_c, c.allocated_lines, c.held_seats, c.order_bills)


def check_invariants(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    from pyspark.sql import functions as F

    from seatline.operators import audits

    c = _core(spark, base)
    latest = st.latest_versions(c.t.change_logs()).where("source = 'shop' and entity in ('orders', 'order_items')")
    staged = c.orders.select(F.lit("orders").alias("entity"), F.col("order_key").alias("key"),
                             F.col("updated_at").alias("staged_version")).unionByName(
        c.order_items.select(F.lit("order_items").alias("entity"), F.col("order_item_key").alias("key"),
                             F.col("updated_at").alias("staged_version")))
    return audits.check_invariants(c.orders_c, c.item_economics, c.orders, c.repaired_sessions, c.reconciliation,
                                   latest, staged, as_of or DEFAULT.as_of)


def check_expected(spark: SparkSession, base: str, expected: DataFrame | None = None) -> DataFrame:
    """Event outcomes against pinned values; by default the pins are recomputed straight
    from the bookings (seats and net per event) with utilisation bounded to [0, 1]."""
    from pyspark.sql import functions as F

    from seatline.operators import audits

    c = _core(spark, base)
    if expected is None:
        expected = c.bookings.where(F.col("event_key").isNotNull()).groupBy("event_key").agg(
            F.sum("net_seats").alias("seats_sold"), F.round(F.sum("net_distributable"), 6).alias("net_distributable"),
        ).withColumn("utilisation__min", F.lit(0.0)).withColumn("utilisation__max", F.lit(1.0e9))
    return audits.check_expected(c.event_econ, expected, ["event_key"])


# ---------------------------------------------------------------- loaders

def _landed_shop(t: Tables) -> DataFrame:
    from pyspark.sql import functions as F

    return t.change_logs().where(F.col("source") == "shop").select("entity", "key", "updated_at", "payload")


def ingest_shop_exports(spark: SparkSession, base: str, run_at=None) -> DataFrame:
    """A first loader run (empty state) over every landed shop export; returns the stored rows."""
    import datetime as dt

    from seatline.session import scratch_path
    from seatline.sources import ingest

    t = Tables(spark, base)
    root = scratch_path(spark, "ingest-shop")
    ingest.ingest_shop_exports(spark, _landed_shop(t), f"{root}/raw", f"{root}/state", run_at or dt.datetime(2026, 11, 1, 6))
    return spark.read.parquet(f"{root}/raw").select(*ingest.RAW_COLUMNS)


def ingest_payments(spark: SparkSession, base: str, run_at=None) -> DataFrame:
    """A full payment load: every received object sanitized before it is stored."""
    import datetime as dt

    from pyspark.sql import functions as F

    from seatline.session import scratch_path
    from seatline.sources import ingest

    t = Tables(spark, base)
    root = scratch_path(spark, "ingest-payments")
    landed = t.raw_log().where(F.col("source") == "payments").select("entity", "key", "updated_at", "payload")
    ingest.ingest_payments(spark, landed, f"{root}/raw", f"{root}/state", "full", run_at or dt.datetime(2026, 11, 1, 6))
    return spark.read.parquet(f"{root}/raw").select(*ingest.RAW_COLUMNS)


def ingest_search_stats(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """A first search-statistics load over the default window; returns the stored rows."""
    import datetime as dt

    from pyspark.sql import functions as F

    from seatline.session import scratch_path
    from seatline.sources import ingest

    t = Tables(spark, base)
    root = scratch_path(spark, "ingest-search")
    landed = t.raw_log().where(F.col("source") == "search").select("entity", "key", "updated_at", "payload")
    as_of = as_of or DEFAULT.as_of
    ingest.ingest_search_stats(spark, landed, f"{root}/raw", f"{root}/state", as_of, dt.datetime.combine(as_of, dt.time(7)))
    return spark.read.parquet(f"{root}/raw").select("entity", "key", "updated_at", "payload")


# ---------------------------------------------------------------- streams and incremental refresh

def latest_versions_stream(spark: SparkSession, base: str, files_per_batch: int = 64) -> DataFrame:
    """Both change logs land in load order and are merged as they arrive."""
    from seatline.session import scratch_path
    from seatline.streaming import latest

    root = scratch_path(spark, "latest-stream")
    latest.land_change_logs(Tables(spark, base).change_logs(), f"{root}/landed")
    versions = latest.merge_change_logs(spark, [f"{root}/landed"], f"{root}/newest", files_per_batch)
    return versions.read().select("source", "entity", "key", "updated_at", "payload", "_loaded_at")


def _refresh_dates(end, days: int):
    import datetime as dt

    return [end - dt.timedelta(days=i) for i in range(days - 1, -1, -1)]


def web_sessions_incremental(spark: SparkSession, base: str, as_of=None, runs: int = 3) -> DataFrame:
    """An initial build of the stored sessions, then daily refresh runs (and a replay of
    the last), as the scheduled job does; returns the stored table."""
    import datetime as dt

    from seatline.session import scratch_path
    from seatline.streaming import incremental

    as_of = as_of or DEFAULT.as_of
    hits = Tables(spark, base).read("web_hits")
    path = scratch_path(spark, "sessions")
    last = as_of - dt.timedelta(days=1)
    first_run = last - dt.timedelta(days=runs)
    span = (first_run - DEFAULT.web_since).days
    incremental.refresh_sessions(spark, hits, path, first_run, span, DEFAULT.web_since, DEFAULT.cutover)
    for d in _refresh_dates(last, runs) + [last]:
        incremental.refresh_sessions(spark, hits, path, d, DEFAULT.lookback_days, DEFAULT.web_since, DEFAULT.cutover)
    return spark.read.parquet(path)


def order_bridge_incremental(spark: SparkSession, base: str, as_of=None, runs: int = 3) -> DataFrame:
    """Purchase hits land up to a few days before the run date, then day by day; each time the new ones are merged.

    A last run finds nothing new. Returns the stored bridge.
    """
    import datetime as dt

    from seatline.session import scratch_path
    from seatline.streaming import incremental

    as_of = as_of or DEFAULT.as_of
    purchases = Tables(spark, base).read("web_hits").where("event_name = 'purchase'")
    root = scratch_path(spark, "bridge")
    day = F.to_date("event_date", "yyyyMMdd")
    last = as_of - dt.timedelta(days=1)
    first = last - dt.timedelta(days=runs)
    for landed in (day <= first, *(day == d for d in _refresh_dates(last, runs)), None):
        if landed is not None:
            purchases.where(landed).repartitionByRange("event_timestamp").sortWithinPartitions("event_timestamp").write.mode(
                "append").parquet(f"{root}/landed")
        links = incremental.merge_bridge(spark, f"{root}/landed", f"{root}/bridge", DEFAULT.web_since)
    return links.read().select("order_key", "session_key", "purchased_at")


# ---------------------------------------------------------------- whole runs

def nightly_build(spark: SparkSession, base: str) -> DataFrame:
    from seatline.plans import builds

    return builds.nightly_build(spark, base, DEFAULT)


def hourly_build(spark: SparkSession, base: str) -> DataFrame:
    from seatline.plans import builds

    return builds.hourly_build(spark, base, DEFAULT)


def morning_brief(spark: SparkSession, base: str) -> DataFrame:
    from seatline.plans import builds

    return builds.morning_brief(spark, base, DEFAULT)
