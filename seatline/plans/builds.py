"""Whole-warehouse runs: the nightly build, the hourly refresh and the morning brief.

A build writes each table once, as Parquet in a new folder, and builds later tables from what it wrote, so
that every stage plans over a short lineage. The result is a run summary: one row per table
with its row count, seconds, status and path, plus audit violation counts.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatline.config import Params
from seatline.operators import audits, reports, web
from seatline.plans.core import Core
from seatline.session import scratch_path
from seatline.sources.tables import read_if_written
from seatline.streaming import incremental
from seatline.streaming import latest as newest

SUMMARY_SCHEMA = "step string, kind string, rows long, seconds double, status string, detail string"

# Tables refreshed every hour, each after those it is built from; the rest are daily.
HOURLY = [
    "orders", "order_items", "tickets", "refunds", "events", "metros", "legacy_orders", "legacy_lines", "ledger", "matched_payments",
    "transactions", "venues_c", "crosswalk", "events_c", "order_items_c", "refunds_c", "zip_metros", "transfer_roots", "held_seats",
    "identity", "orders_c", "allocated_lines", "item_economics", "bookings", "daily_kpis", "reconciliation",
]
NIGHTLY = HOURLY + [
    "instructors_c", "tickets_c", "spend", "mapped_spend", "allocation", "curve", "event_econ", "peers", "customers",
    "repaired_sessions", "paid_performance", "segments", "inventory", "search_totals", "search_pages", "search_queries",
]


def _write(core: Core, name: str, folder: str, rows: list) -> None:
    """Write one table, and let every later one read it from there."""
    t0 = time.time()
    path = f"{folder}/{name}"
    try:
        getattr(core, name).write.parquet(path)
        table = core.spark.read.parquet(path)
        setattr(core, name, table)
        rows.append((name, "table", table.count(), round(time.time() - t0, 3), "ok", path))
    except Exception as exc:  # a failed table is reported and the run goes on, as the scheduler does
        rows.append((name, "table", None, round(time.time() - t0, 3), "error", str(exc)[:500]))


def refresh_web(core: Core, out: str, rows: list) -> None:
    """Bring the stored sessions and order links up to date, and let every later table read them.

    A run reads the days since the last stored session, and a few before them for late hits. Links come first, so
    that a run that breaks off between the two is made good by the next.
    """
    spark, params = core.spark, core.params
    sessions_path = f"{out}/sessions"
    last = params.as_of - dt.timedelta(days=1)
    stored = read_if_written(spark, sessions_path)
    latest = params.web_since if stored is None else stored.agg(F.max("session_date")).first()[0]
    days = max((last - latest).days, 0) + params.lookback_days

    t0 = time.time()
    links = incremental.merge_bridge(spark, core.t.path("web_hits"), f"{out}/session_orders", params.web_since).read()
    if links is not None:
        core.bridge = links
    rows.append(("session_orders", "incremental", links.count() if links else 0, round(time.time() - t0, 3), "ok", f"{out}/session_orders"))

    t0 = time.time()
    written = incremental.refresh_sessions(spark, core.web_hits, sessions_path, last, days, params.web_since, params.cutover)
    rows.append(("sessions", "incremental", written, round(time.time() - t0, 3), "ok", sessions_path))
    sessions = read_if_written(spark, sessions_path)
    if sessions is not None:
        core.sessions = sessions.drop("channel", "landing_path", "search_term", "era")
        core.classified_sessions = sessions.select("session_key", "session_date", "channel", "landing_path", "search_term", "era")


def refresh_versions(core: Core, out: str, rows: list) -> None:
    """Merge newly landed change rows into the stored newest versions, and stage every table from those."""
    t0 = time.time()
    path = f"{out}/newest_versions"
    versions = newest.merge_change_logs(core.spark, [core.t.path("raw_log"), core.t.path("metro_log")], path).read()
    metros = (F.col("source") == "shop") & (F.col("entity") == "metros")
    core.t.replace("raw_log", versions.where(~metros))
    core.t.replace("metro_log", versions.where(metros).drop("source", "entity"))
    rows.append(("newest_versions", "incremental", versions.count(), round(time.time() - t0, 3), "ok", path))


def _summary(spark: SparkSession, rows: list) -> DataFrame:
    """One row per step; fails if a table could not be written, after all others were."""
    failed = {r[0]: r[5] for r in rows if r[1] == "table" and r[4] == "error"}
    if failed:
        raise RuntimeError(f"tables that could not be built: {failed}")
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def _build(core: Core, names: list[str], out: str, rows: list) -> None:
    refresh_web(core, out, rows)
    folder = f"{out}/tables-{uuid.uuid4().hex[:12]}"
    for name in names:
        _write(core, name, folder, rows)
    found = audits.personal_names({r[0]: core.spark.read.parquet(r[5]) for r in rows if r[1] == "table" and r[4] == "ok"})
    rows.append(("personal_names", "audit", len(found), 0.0, "fail" if found else "pass", ", ".join(map(".".join, found)) or None))


def _audit(name: str, df: DataFrame, rows: list) -> None:
    t0 = time.time()
    try:
        sev = df.groupBy("severity").count().collect() if "severity" in df.columns else [("error", df.count())]
        counts = {r[0]: r[1] for r in sev if r[1]}
        errors = counts.get("error", 0)
        rows.append((name, "audit", int(sum(counts.values())), round(time.time() - t0, 3),
                     "fail" if errors else ("warn" if counts else "pass"), None))
    except Exception as exc:
        rows.append((name, "audit", None, round(time.time() - t0, 3), "error", str(exc)[:500]))


def hourly_build(spark: SparkSession, base: str, params: Params | None = None, out: str | None = None) -> DataFrame:
    """Refresh the hourly tables and all they are built from after loaders appended rows.

    Runs that share ``out`` read only change rows and web hits that landed since the last one.
    """
    core = Core(spark, base, params, keep=False)
    rows: list = []
    out = out or scratch_path(spark, "hourly-build")
    refresh_versions(core, out, rows)
    _build(core, HOURLY, out, rows)
    _audit("check_constraints", audits.check_constraints(core.orders, core.order_items, core.tickets, core.refunds, core.events), rows)
    return _summary(spark, rows)


def nightly_build(spark: SparkSession, base: str, params: Params | None = None, out: str | None = None) -> DataFrame:
    """Full daily build: core tables, marts, reports and audits.

    Runs that share ``out`` share the stored sessions and order links, which each only brings up to date.
    """
    params = params or Params()
    core = Core(spark, base, params, keep=False)
    rows: list = []
    _build(core, NIGHTLY, out or scratch_path(spark, "nightly-build"), rows)
    _audit("check_constraints", audits.check_constraints(core.orders, core.order_items, core.tickets, core.refunds, core.events), rows)
    _audit("check_economics", audits.check_economics(core.item_economics, core.orders_c, core.allocated_lines, core.held_seats,
                                                    core.order_bills), rows)
    _audit("check_payloads", audits.check_payloads(core.t.change_logs(), params.as_of), rows)
    _audit("check_freshness", audits.check_freshness(spark, core.t.raw_log(), core.web_hits, params.as_of_ts).where("stale"), rows)
    _audit("search_consistency", reports.search_consistency_audit(core.search_totals, core.search_pages, core.search_queries,
                                                                   params.as_of), rows)
    return _summary(spark, rows)


BRIEF_SCHEMA = "section string, item string, measure string, value double, text string"


def _long(df: DataFrame, section: str, item, numeric: list[str], texts: list[str] | None = None) -> DataFrame:
    item_col = item if not isinstance(item, str) else F.col(item).cast("string")
    base = df.select(item_col.alias("item"), *[F.col(c).cast("double").alias(c) for c in numeric],
                     *[F.col(c).cast("string").alias(c) for c in (texts or [])])
    parts = []
    if numeric:
        parts.append(base.unpivot(["item"], numeric, "measure", "value").select(
            F.lit(section).alias("section"), "item", "measure", "value", F.lit(None).cast("string").alias("text")))
    for t in texts or []:
        parts.append(base.select(F.lit(section).alias("section"), "item", F.lit(t).alias("measure"),
                                 F.lit(None).cast("double").alias("value"), F.col(t).alias("text")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def morning_brief(spark: SparkSession, base: str, params: Params | None = None) -> DataFrame:
    """The daily brief's numbers as one long table: period comparison, channel and metro
    rollups, landing pages, daily series, purchases, campaign pacing and top terms."""
    params = params or Params()
    core = Core(spark, base, params)
    as_of = params.as_of
    start28, end = as_of - dt.timedelta(days=28), as_of - dt.timedelta(days=1)
    start7 = as_of - dt.timedelta(days=7)
    cmp = reports.compare_periods(spark, core.daily_kpis, as_of)
    chan = web.channel_rollup(spark, core.classified_sessions, core.bridge, start28, end)
    metro = core.daily_kpis.where(F.col("business_date").between(F.lit(start7), F.lit(end)) & F.col("metro_key").isNotNull()).groupBy(
        "metro_key").agg(F.sum("ticket_orders").alias("ticket_orders"), F.sum("ticket_net_revenue").alias("net_revenue"))
    pages = web.top_landing_pages(core.classified_sessions, core.bridge, core.order_items_c, start28, end, 10)
    series = reports.daily_series(spark, core.classified_sessions, core.bridge, core.spend, as_of)
    purchases = web.dedupe_purchases(core.flat_hits, core.classified_sessions, core.repaired_sessions).where(
        F.col("session_date").between(F.lit(start7), F.lit(end))).groupBy("channel").agg(
        F.sum("sessions").alias("sessions"), F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))
    pacing = reports.campaign_pacing(core.ad_stats, as_of)
    terms = reports.top_search_terms(core.search_queries, as_of, 12)
    parts = [
        _long(cmp, "compare_periods", F.concat_ws(":", "comparison", "measure"), ["current_value", "prior_value"], ["change"]),
        _long(chan, "channels", "channel", ["sessions", "orders", "cvr"]),
        _long(metro, "metros", "metro_key", ["ticket_orders", "net_revenue"]),
        _long(pages, "landing_pages", "landing_path", ["rank", "sessions", "ticket_orders"]),
        _long(series, "daily_series", "date", ["sessions", "orders", "spend", "ad_clicks"]),
        _long(purchases, "purchases", "channel", ["sessions", "purchases", "revenue"]),
        _long(pacing, "campaign_pacing", F.coalesce(F.col("campaign_id").cast("string"), F.lit("total")),
              ["cost_yesterday", "cost_7d", "clicks_7d", "ctr_7d", "cpc_7d"], ["flag"]),
        _long(terms, "top_search_terms", "query", ["rank", "clicks", "impressions"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
