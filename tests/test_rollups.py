"""Rollups and audits over small hand-computed rows (all made up for the tests)."""

import datetime as dt

import pytest

from seatline.operators import audits, rollups

ORDERS = ("order_key string, business_date date, era string, order_type string, customer_hash string, "
          "billing_metro_key string, gross_revenue double, refunded_amount double, is_transfer boolean, "
          "transfer_root_order_key string")
BRIDGE = "order_key string, session_key string"


def day(month, number=1, year=2026):
    return dt.date(year, month, number)


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame([
        ("a", day(1, 5), "current", "ticket", "ann", "m1", 100.0, 20.0, False, None),
        ("b", day(3, 5), "current", "other", "ann", "m1", 50.0, 0.0, False, None),
        ("c", day(3, 6), "current", "ticket", "bob", None, None, None, False, None),
        ("d", day(3, 6), "current", "ticket", None, None, 10.0, 0.0, False, None),
        ("t", day(3, 7), "current", "ticket", "bob", "m1", 0.0, 0.0, True, "a"),
    ], ORDERS)


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_sales_by_type_and_metro_have_equal_totals(spark, orders):
    items = spark.createDataFrame([("a", "ticket", "e2"), ("a", "ticket", "e1"), ("c", "ticket", None)],
                                  "order_key string, item_kind string, event_key string")
    events = spark.createDataFrame([("e1", "m2"), ("e2", "m3")], "event_key string, metro_key string")
    got = rows(rollups.sales_rollup(orders, items, events), "dimension", "value", "orders", "net_revenue", "aov")
    assert got == {("order_type", "ticket", 3, 90.0, 30.0), ("order_type", "other", 1, 50.0, 50.0),
                   ("metro", "m2", 1, 80.0, 80.0), ("metro", "m1", 1, 50.0, 50.0), ("metro", None, 2, 10.0, 5.0)}
    march = rollups.sales_rollup(orders, items, events, since=day(3), until=day(3, 5))
    assert rows(march, "dimension", "orders") == {("order_type", 1), ("metro", 1)}


def test_cohorts_fill_months_without_purchases(orders):
    got = rows(rollups.customer_cohorts(orders), "cohort_month", "months_since", "cohort_size", "customers", "net_revenue")
    assert got == {(day(1), 0, 1, 1, 80.0), (day(1), 1, 1, 0, 0.0), (day(1), 2, 1, 1, 50.0), (day(3), 0, 1, 1, 0.0)}


def test_repeated_clicks_credit_a_session_once(spark):
    sessions = spark.createDataFrame([("s1", day(3), "X", 7), ("s2", day(3), "x", 7), ("s3", day(3), None, 8), ("s4", day(3), None, None)],
                                     "session_key string, session_date date, gclid string, google_ads_campaign_id bigint")
    clicks = spark.createDataFrame([("X", 5, day(2)), ("X", 4, day(3)), ("X", 3, day(3)), ("X", 3, day(3))],
                                   "gclid string, campaign_id bigint, date date")
    bridge = spark.createDataFrame([("a", "s1"), ("b", "s1")], BRIDGE)
    got = rows(rollups.credit_ad_clicks(sessions, clicks, bridge), "session_key", "campaign_id", "credited_by", "click_date", "orders")
    assert got == {("s1", 3, "click", day(3), 2), ("s2", 7, "session", None, 0), ("s3", 8, "session", None, 0)}


def test_campaign_sessions_count_only_on_days_with_spend(spark, orders):
    spend = spark.createDataFrame([(day(3), "google", "7", "G", 10.0, 5, 2), (day(3), "meta", None, " Spring ", 4.0, 9, 1)],
                                  "date date, platform string, campaign_id string, campaign_name string, spend double, impressions bigint, clicks bigint")
    credited = spark.createDataFrame([("s1", day(3), 7), ("s2", day(4), 7)], "session_key string, session_date date, campaign_id bigint")
    repaired = spark.createDataFrame([("s3", day(3), "facebook", "SPRING"), ("s4", day(3), "Pinterest", "spring")],
                                     "session_key string, session_date date, source string, campaign string")
    classified = spark.createDataFrame([("s3", "Paid Social"), ("s4", "Paid Social")], "session_key string, channel string")
    bridge = spark.createDataFrame([("a", "s1"), ("b", "s1"), ("t", "s3")], BRIDGE)
    got = rows(rollups.campaign_rollup(spend, rollups.campaign_sessions(credited, repaired, classified), bridge, orders),
               "platform", "campaign", "sessions", "orders", "net_revenue", "cvr", "roas", "cpa")
    assert got == {("google", "7", 1, 2, 130.0, 2.0, 13.0, 5.0), ("meta", "spring", 1, 0, 0.0, 0.0, 0.0, None)}


def test_funnel_steps_must_follow_each_other(spark):
    hits = [("u", 1, 10, "page_view"), ("u", 1, 20, "view_item"), ("u", 1, 15, "begin_checkout"), ("u", 1, 30, "begin_checkout"),
            ("u", 1, 30, "purchase"), ("v", 1, 10, "begin_checkout"), ("v", 1, 20, "view_item"), ("v", 1, 30, "purchase"),
            ("w", 1, 5, "view_item"), ("w", 1, 6, "purchase"), ("w", 1, 7, "begin_checkout"), (None, 1, 1, "purchase")]
    flat = spark.createDataFrame(hits + hits, "user_pseudo_id string, ga_session_id bigint, event_timestamp bigint, event_name string")
    classified = spark.createDataFrame([(f"{u}.1", "Email") for u in "uvw"], "session_key string, channel string")
    funnel = rollups.checkout_funnel(flat, classified)
    assert funnel.count() == 32
    assert rows(funnel.where("channel = 'Email'"), "step", "sessions", "of_all") == {
        (1, 3, 1.0), (2, 3, 1.0), (3, 2, 2 / 3), (4, 1, 1 / 3)}
    assert rows(funnel.where("channel = 'Direct'"), "sessions", "of_previous") == {(0, None)}


def test_payments_that_do_not_fit_orders(spark, orders):
    ledger = spark.createDataFrame([
        ("x1", "a", "charge", None, 60.0), ("x2", "a", "charge", None, 40.0), ("x3", "b", "charge", None, 49.99),
        ("x4", None, "charge", None, 5.0), ("x5", None, "charge", "adhoc", 6.0), ("x6", "t", "charge", None, 7.0),
        ("x7", None, "refund", None, -5.0)], "txn_id string, order_key string, type string, match_method string, amount double")
    assert rows(rollups.payment_exceptions(orders, ledger), "rule", "order_key", "txn_id", "order_total", "charged") == {
        ("amount_differs", "b", None, 50.0, 49.99), ("order_without_charge", "d", None, 10.0, 0.0),
        ("charge_without_order", None, "x4", None, 5.0), ("charge_without_order", "t", "x6", None, 7.0)}


def test_unreliable_days_have_no_conversion_rate(spark, orders):
    sessions = spark.createDataFrame([(day(3, 5),), (day(3, 5),), (day(3, 6),)], "session_date date")
    flags = spark.createDataFrame([(day(3, 5), "unreliable_ga4", "tag missing"), (day(3, 6), "promotion", "sale"),
                                   (day(3, 5), "promotion", "sale")], "date date, flag string, note string")
    bridge = spark.createDataFrame([("b", "s"), ("c", "s")], BRIDGE)
    got = rows(rollups.tracking_reliability(sessions, orders, bridge, flags),
               "date", "sessions", "orders", "tracked_orders", "tracked_share", "unreliable", "note", "cvr")
    assert got == {(day(1, 5), 0, 1, 0, 0.0, False, None, None), (day(3, 5), 2, 1, 1, 1.0, True, "tag missing", None),
                   (day(3, 6), 1, 2, 1, 0.5, False, None, 1.0)}


def test_transferred_seats_are_covered_by_the_order_that_paid(spark, orders):
    items = spark.createDataFrame([("a", "ticket"), ("a", "ticket"), ("t", "ticket"), ("d", "ticket"), ("b", "other")],
                                  "order_key string, item_kind string")
    ledger = spark.createDataFrame([("a", "charge"), ("a", "charge"), (None, "charge"), ("d", "refund")],
                                   "order_key string, source_object string")
    got = rows(audits.coverage_audit(orders, items, ledger, day(4)), "check_name", "counted", "covered", "failing")
    assert got == {("identity", 5, 4, True), ("payment_match", 3, 1, True), ("actual_fee", 4, 3, True)}


def test_an_altered_total_is_one_mismatch(spark, orders):
    curve = spark.createDataFrame([("e", 0, 3), ("e", 1, 2)], "event_key string, days_until_event int, cumulative_seats bigint")
    econ = spark.createDataFrame([("e", 30.0)], "event_key string, realized_revenue double")
    bookings = spark.createDataFrame([("e", 1, 10.0), ("e", 2, 20.0)], "event_key string, net_seats bigint, realized_revenue double")
    kpis = spark.createDataFrame([(day(1, 5), 1), (day(3, 5), 1), (day(3, 6), 2)], "business_date date, orders bigint")
    spend = spark.createDataFrame([(day(1), 5.0)], "date date, spend double")
    right = audits.totals_audit(audits.compare_totals(curve, econ, bookings, kpis, orders, spend, spend))
    assert rows(right, "check_name", "mismatches") == {(c, 0) for c in audits.TOTAL_CHECKS}
    wrong = audits.compare_totals(curve, econ.selectExpr("event_key", "realized_revenue + 1 as realized_revenue"),
                                  bookings, kpis, orders, spend.limit(0), spend)
    assert rows(audits.totals_audit(wrong), "check_name", "left_total", "right_total", "mismatches") == {
        ("curve", 3.0, 3.0, 0), ("event_money", 31.0, 30.0, 1), ("kpi_orders", 4.0, 4.0, 0), ("spend", 0.0, 5.0, 1)}


def test_personal_data_is_found_by_name_and_by_text(spark):
    table = spark.createDataFrame(
        [([("x", "a@b.example"), ("y", "c@d.example")], "k", 1), (None, None, None), ([("z", None)], "@", 2)],
        "params array<struct<key string, text string>>, gift_card_key string, Phone_Number int")
    assert rows(audits.check_columns({"hits": table}), "column_name", "suspicious_name", "rows_with_at") == {
        ("params.text", False, 1), ("gift_card_key", False, 1), ("Phone_Number", True, 0)}


def test_a_cent_lost_between_bill_and_lines_is_reported(spark, orders):
    lines = spark.createDataFrame(
        [("l", "d", "ticket", 1, 1, 10.0, 0.0, 0.0, 0.58, 3.77, 5.65, 9.42, None)],
        "order_item_key string, order_key string, item_kind string, seats bigint, seats_purchased bigint, realized_revenue double, "
        "refunded_amount double, disputed_amount double, processing_fee double, platform_share double, instructor_share double, "
        "net_distributable double, transfer_root_order_key string")
    held = spark.createDataFrame([], "order_key string, root_order_key string")
    bill = "order_key string, returned_in_full boolean, order_refunded double, order_disputed double, charged boolean, actual_fee double"
    priced = orders.selectExpr("*", "0D as gift_card_applied")
    for fee, found in ((0.58, set()), (0.60, {("processing_fee", 0.60, 0.58)})):
        bills = spark.createDataFrame([("d", False, 0.0, 0.0, True, fee)], bill)
        assert rows(audits.check_economics(lines, priced, lines, held, bills), "measure", "expected", "actual") == found


def test_archive_lines_are_held_against_the_order_total(spark):
    line = ("order_item_key string, order_key string, item_kind string, seats bigint, seats_purchased bigint, realized_revenue double, refunded_amount double, "
            "disputed_amount double, processing_fee double, platform_share double, instructor_share double, net_distributable double, transfer_root_order_key string")
    lines = spark.createDataFrame([(k, k, "ticket", 1, 1, 10.0, 0.0, 0.0, 0.0, 4.0, 6.0, 10.0, None) for k in ("right", "short", "unpaid")], line)
    totals = spark.createDataFrame([("right", 10.0), ("short", 12.0), ("unpaid", 0.0)], "order_key string, gross_revenue double").selectExpr(
        "*", "'legacy' as era", "false as is_transfer", "null as gift_card_applied")
    bills = totals.selectExpr("order_key", "false as returned_in_full", "0D as order_refunded", "0D as order_disputed", "false as charged", "0D as actual_fee")
    held = spark.createDataFrame([], "order_key string, root_order_key string")
    got = audits.check_economics(lines, totals, lines, held, bills)
    assert rows(got, "check_name", "order_key", "expected", "actual", "severity") == {("realized_matches_total", "short", 12.0, 10.0, "warn")}
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()
