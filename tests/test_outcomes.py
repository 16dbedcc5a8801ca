"""Daily figures, class outcomes and checks on hand-computed rows (all made up for the tests)."""

import datetime as dt
from seatline.operators.audits import check_invariants
from seatline.operators.rollups import paid_performance

MONEY = "net_distributable double, platform_share double"
ORDERS = ("order_key string, business_date date, era string, order_type string, is_transfer boolean, seats bigint, gross_revenue double, "
          "net_revenue double, is_first_order boolean, billing_metro_key string")


def july(day):
    return dt.date(2026, 7, day)


def table(spark, columns, *rows):
    """Rows of ``columns``; what a row leaves out at its end is NULL."""
    width = columns.count(",") + 1
    return spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], columns)


def rounded(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


def test_what_campaigns_brought(spark):
    spend = table(spark, "date date, platform string, campaign_id string, campaign_name string, spend double, impressions bigint, clicks bigint",
                  (july(1), "google", "7", "Denver A", 10.0, 100, 5), (july(1), "google", "7", "Denver B", 30.0, 50, 2), (july(1), "meta", None, " Boulder ", 20.0, 9, 1))
    mapped = table(spark, "campaign_name string, metro_key string", ("Denver A", "m1"), ("Denver A", "m1"), (" Boulder ", None))
    visits = table(spark, "session_key string, date date, platform string, campaign string", ("s1", july(1), "google", "7"), ("s2", july(1), "google", "7"),
                   ("s3", july(1), "meta", "boulder"), ("s4", july(2), "meta", "boulder"))
    bridge = table(spark, "order_key string, session_key string", ("a", "s1"), ("moved", "s1"), ("b", "s4"))
    orders = table(spark, ORDERS, ("a", july(1), "current", "ticket", False, 2, 100.0, 80.0), ("moved", july(1), "current", "ticket", True, 1, 0.0, 0.0),
                   ("b", july(2), "current", "ticket", False, 1, 9.0, 9.0))
    sold = table(spark, f"order_key string, transfer_root_order_key string, {MONEY}", ("a", None, 40.0, 16.0), ("moved", "a", 40.0, 16.0))
    found = paid_performance(spend, mapped, visits, bridge, orders, sold, july(1)).select(
        "campaign_name_norm", "metro_key", "sessions", "orders", "seats", "net_revenue", "platform_share", "contribution", "roas", "cpa", "era")
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        "denver a": ("m1", 2, 1, 2, 80.0, 32.0, 22.0, 8.0, 10.0, "current"), "denver b": (None, 0, 0, 0, 0.0, 0.0, -30.0, 0.0, None, "current"),
        "boulder": (None, 1, 0, 0, 0.0, 0.0, -20.0, 0.0, None, "current")}


def test_each_invariant_names_its_violations(spark):
    orders = table(spark, "order_key string, gross_revenue double, net_revenue double", ("fine", 10.0, 10.0), ("above", 10.0, 10.1), ("below", 10.0, -1.0), ("woo-5", 1.0, 1.0))
    lines = table(spark, "order_item_key string, era string, fee_source string, processing_fee double, realized_revenue double, purchase_date date",
                  ("fine", "current", "actual", 2.0, 10.0, july(1)), ("dear", "current", "actual", 2.1, 10.0, july(1)), ("open", "current", "estimated", 9.0, 10.0, july(1)),
                  ("new", "current", "estimated", 1.0, 10.0, july(30)), ("archive", "legacy", "estimated", 1.0, 10.0, july(1)))
    shop = table(spark, "order_key string, source string, wordpress_order_id string", ("x", "webapp", "5"), ("y", "wordpressImport", "5"), ("z", "webapp", "6"))
    visits = table(spark, "session_key string, source string, phantom_repaired boolean", ("fine", "google", True), ("left", "stripe.com", False), ("half", "(direct)", True),
                   ("direct", "(direct)", False))
    days = table(spark, "business_date date, flagged boolean, variance_pct double", (july(20), True, 0.2), (july(21), False, 0.0), (dt.date(2026, 5, 1), True, 0.3))
    version = lambda day: dt.datetime(2026, 7, day)
    newest = table(spark, "entity string, key string, updated_at timestamp", ("orders", "k1", version(2)), ("orders", "k2", version(2)))
    staged = table(spark, "entity string, key string, staged_version timestamp", ("orders", "k1", version(1)), ("orders", "k2", version(2)))
    got = {(r.check_name, r.key, r.severity) for r in check_invariants(orders, lines, shop, visits, days, newest, staged, july(31)).collect()}
    assert got == {
        ("net_within_gross", "above", "error"), ("net_within_gross", "below", "error"), ("fee_plausible", "dear", "warn"),
        ("no_estimated_fee_once_settled", "open", "warn"), ("order_in_both_systems", "woo-5", "error"), ("phantom_source_left", "left", "error"),
        ("phantom_half_repaired", "half", "error"), ("staging_holds_newest", "k1", "error"), ("recent_flagged_variance", "2026-07-20", "warn")}
