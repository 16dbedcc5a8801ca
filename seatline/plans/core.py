"""The warehouse as a graph of lazily built DataFrames.

``Core`` names every staged, core and mart table once. Each property composes
operators over the landed tables; nothing runs until an action, and a table used by
several outputs is one subplan that Catalyst can reuse (or that a build writes once).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from seatline.config import Params
from seatline.functions.columns import grows
from seatline.operators import conform as cf
from seatline.operators import economics as econ
from seatline.operators import geo
from seatline.operators import identity as idn
from seatline.operators import marts
from seatline.operators import orders as ords
from seatline.operators import payments as pay
from seatline.operators import reports as rep
from seatline.operators import rollups
from seatline.operators import staging as st
from seatline.operators import transfers as tr
from seatline.operators import spend as sp
from seatline.operators import web
from seatline.sources import spend_csv
from seatline.session import materialize
from seatline.sources.tables import Tables


class Core:
    def __init__(self, spark: SparkSession, base: str, params: Params | None = None, keep: bool = True):
        self.spark = spark
        self.params = params or Params()
        self.t = Tables(spark, base)
        self.keep = keep

    def _keep(self, df: DataFrame) -> DataFrame:
        """Materialize a shared table (see ``session.materialize``) when keeping is on."""
        return materialize(df) if self.keep else df

    # ------------------------------------------------------------ staged shop
    @cached_property
    def orders(self) -> DataFrame:
        return self._keep(st.stage_orders(self.t.entity_log("shop", "orders")))

    @cached_property
    def order_items(self) -> DataFrame:
        return self._keep(st.stage_order_items(self.t.entity_log("shop", "order_items")))

    @cached_property
    def tickets(self) -> DataFrame:
        return self._keep(st.stage_tickets(self.t.entity_log("shop", "tickets")))

    @cached_property
    def refunds(self) -> DataFrame:
        return self._keep(st.stage_refunds(self.t.entity_log("shop", "refunds")))

    @cached_property
    def events(self) -> DataFrame:
        return self._keep(st.stage_events(self.t.entity_log("shop", "events")))

    @cached_property
    def venues(self) -> DataFrame:
        return st.stage_venues(self.t.entity_log("shop", "venues"))

    @cached_property
    def metros(self) -> DataFrame:
        return self._keep(st.stage_metros(self.t.metro_log()))

    @cached_property
    def instructors(self) -> DataFrame:
        return st.stage_instructors(self.t.entity_log("shop", "instructors"))

    # ------------------------------------------------------------ staged archive
    @cached_property
    def legacy_events_raw(self) -> DataFrame:
        return self.t.read("legacy_events")

    @cached_property
    def legacy_orders(self) -> DataFrame:
        return self._keep(st.stage_legacy_orders(self.t.read("legacy_orders")))

    @cached_property
    def legacy_lines(self) -> DataFrame:
        return self._keep(st.stage_legacy_lines(self.t.read("legacy_lines")))

    @cached_property
    def legacy_products(self) -> DataFrame:
        return st.stage_legacy_products(self.t.read("legacy_products"))

    @cached_property
    def legacy_events(self) -> DataFrame:
        return st.stage_legacy_events(self.legacy_events_raw)

    # ------------------------------------------------------------ payments
    @cached_property
    def ledger(self) -> DataFrame:
        return self._keep(pay.stage_ledger(self.t.entity_log("payments", "balance_transactions")))

    @cached_property
    def matched_payments(self) -> DataFrame:
        return pay.match_payments(self.ledger, self.orders)

    @cached_property
    def transactions(self) -> DataFrame:
        """Ledger rows with their matched order."""
        m = self.matched_payments.select("txn_id", "order_key", "match_method", "customer_hash")
        return self.ledger.drop("customer_hash").join(grows(m), "txn_id", "left")

    # ------------------------------------------------------------ conformed dimensions
    @cached_property
    def venues_c(self) -> DataFrame:
        return self._keep(cf.conform_venues(self.venues, self.legacy_events_raw, self.metros))

    @cached_property
    def instructors_c(self) -> DataFrame:
        return cf.conform_instructors(self.instructors, self.legacy_events_raw)

    @cached_property
    def crosswalk(self) -> DataFrame:
        return self._keep(cf.legacy_crosswalk(
            self.venues_c, self.instructors_c, self.events, self.legacy_events_raw, self.legacy_products))

    @cached_property
    def localized_events(self) -> DataFrame:
        return cf.localize_events(self.spark, self.events)

    @cached_property
    def events_c(self) -> DataFrame:
        return self._keep(cf.conform_events(
            self.spark, self.events, self.tickets, self.orders, self.legacy_orders, self.legacy_lines,
            self.legacy_products, self.legacy_events, self.venues_c, self.crosswalk, self.params.cutover,
        ))

    @cached_property
    def order_items_c(self) -> DataFrame:
        return self._keep(cf.conform_order_items(self.order_items, self.legacy_lines, self.legacy_products, self.crosswalk))

    @cached_property
    def tickets_c(self) -> DataFrame:
        return cf.conform_tickets(self.tickets, self.orders)

    @cached_property
    def refunds_c(self) -> DataFrame:
        return cf.conform_refunds(self.refunds, self.orders)

    @cached_property
    def zip_metros(self) -> DataFrame:
        return cf.nearest_metro(
            self.t.read("zip_points"), self.metros, key="zip_code",
            lat="internal_point_lat", lon="internal_point_lon",
        )

    # ------------------------------------------------------------ transfers and identity
    @cached_property
    def transfer_roots(self) -> DataFrame:
        return self._keep(tr.transfer_roots(self.legacy_orders, self.legacy_lines, self.legacy_products))

    @cached_property
    def held_seats(self) -> DataFrame:
        return self._keep(tr.hold_seats(self.transfer_roots, self.legacy_orders, self.legacy_lines, self.legacy_products))

    @cached_property
    def identity(self) -> DataFrame:
        return self._keep(idn.resolve_identity(
            self.orders, self.legacy_orders, self.ledger, self.matched_payments, self.transfer_roots
        ))

    # ------------------------------------------------------------ web
    @cached_property
    def web_hits(self) -> DataFrame:
        return self.t.read("web_hits")

    @cached_property
    def flat_hits(self) -> DataFrame:
        """Flattened hits with the ecommerce id and value kept for purchase work.

        Never stored: each reader scans only the columns of the landed hits that it needs.
        """
        return web.flatten_web_events(self.web_hits, self.params.web_since, extra=True)

    @cached_property
    def sessions(self) -> DataFrame:
        return self._keep(web.sessionize(self.flat_hits))

    @cached_property
    def repaired_sessions(self) -> DataFrame:
        return self._keep(web.repair_attribution(self.sessions))

    @cached_property
    def classified_sessions(self) -> DataFrame:
        return self._keep(web.classify_sessions(self.repaired_sessions, self.sessions, self.params.cutover))

    @cached_property
    def bridge(self) -> DataFrame:
        return self._keep(web.bridge_orders(self.flat_hits))

    # ------------------------------------------------------------ advertising
    @cached_property
    def ad_stats(self) -> DataFrame:
        return self.t.read("ad_stats")

    @cached_property
    def spend_lines(self) -> DataFrame:
        return self.t.read("spend_csv_lines")

    @cached_property
    def csv_spend(self) -> DataFrame:
        return spend_csv.ingest_spend_csv(self.spend_lines, keep_line=True)

    @cached_property
    def spend(self) -> DataFrame:
        return self._keep(sp.unify_spend(self.ad_stats, self.spend_lines))

    @cached_property
    def mapped_spend(self) -> DataFrame:
        return self._keep(sp.map_campaigns(self.spend, self.t.read("campaign_prefixes"), self.metros))

    # ------------------------------------------------------------ economics
    @cached_property
    def order_bills(self) -> DataFrame:
        return econ.order_bills(self.orders, self.refunds, self.legacy_orders, self.transactions)

    @cached_property
    def allocated_lines(self) -> DataFrame:
        """Lines with order amounts allocated, before transfers move money."""
        lines = econ.priced_lines(self.order_items_c, self.order_items, self.tickets, self.legacy_lines)
        return self._keep(econ.allocate_order_amounts(lines, self.order_bills, self.params))

    @cached_property
    def item_economics(self) -> DataFrame:
        return self._keep(econ.finish(
            econ.settle_transfers(self.allocated_lines, self.held_seats, self.transfer_roots), self.params
        ))

    @cached_property
    def bookings(self) -> DataFrame:
        return self._keep(econ.bookings(self.item_economics, self.events_c, self.identity))

    # ------------------------------------------------------------ marts
    @cached_property
    def allocation(self) -> DataFrame:
        return self._keep(marts.allocate_spend(self.mapped_spend, self.bookings, self.events_c))

    @cached_property
    def curve(self) -> DataFrame:
        return self._keep(marts.booking_curve(self.events_c, self.bookings, self.allocation, self.params))

    @cached_property
    def event_econ(self) -> DataFrame:
        return self._keep(marts.event_economics(self.spark, self.events_c, self.bookings, self.curve, self.params))

    @cached_property
    def peers(self) -> DataFrame:
        return marts.peer_benchmarks(self.event_econ, self.params.as_of, self.params)

    @cached_property
    def orders_c(self) -> DataFrame:
        return self._keep(ords.conform_orders(
            self.orders, self.order_items, self.refunds, self.legacy_orders, self.legacy_lines,
            self.legacy_products, self.zip_metros, self.identity, self.transfer_roots,
        ))

    @cached_property
    def customers(self) -> DataFrame:
        return ords.customers(self.orders_c, self.bookings, self.events_c, self.bridge, self.classified_sessions)

    @cached_property
    def daily_kpis(self) -> DataFrame:
        return ords.daily_kpis(
            self.sessions, self.classified_sessions, self.orders_c, self.bridge,
            self.order_items_c, self.events_c, self.bookings, self.t.read("date_flags"),
        )

    @cached_property
    def credited_sessions(self) -> DataFrame:
        return rollups.credit_ad_clicks(self.sessions, self.t.read("ad_clicks"), self.bridge)

    @cached_property
    def campaign_sessions(self) -> DataFrame:
        return rollups.campaign_sessions(self.credited_sessions, self.repaired_sessions, self.classified_sessions)

    @cached_property
    def paid_performance(self) -> DataFrame:
        return rollups.paid_performance(
            self.spend, self.mapped_spend, self.campaign_sessions, self.bridge, self.orders_c, self.bookings,
            self.params.cutover,
        )

    @cached_property
    def reconciliation(self) -> DataFrame:
        return ords.reconcile_orders(self.orders_c, self.transactions, self.refunds_c, self.params.cutover)

    # ------------------------------------------------------------ reports
    @cached_property
    def segments(self) -> DataFrame:
        return self._keep(rep.segment_events(self.event_econ, self.venues_c))

    @cached_property
    def search_totals(self) -> DataFrame:
        return st.search_totals_daily(self.t.entity_log("search", "totals"))

    @cached_property
    def search_pages(self) -> DataFrame:
        return st.search_page_daily(self.t.entity_log("search", "page"))

    @cached_property
    def search_queries(self) -> DataFrame:
        return st.stage_search_page_query(self.t.entity_log("search", "page_query"))

    # ------------------------------------------------------------ geographic targeting
    @cached_property
    def geo_targets(self) -> DataFrame:
        return self.t.read("geo_targets")

    @cached_property
    def inventory(self) -> DataFrame:
        return self._keep(geo.bookable_inventory(self.events, self.tickets, self.venues_c, self.params.as_of))
