"""Monthly checks and restated days on hand-computed orders."""

import datetime as dt

from seatline.operators.audits import monthly_order_checks, order_figures, restated_days

ORDER = ("order_key string, source string, status string, paid_at timestamp, created_at timestamp, total double, discount double, "
         "service_fee double, gift_card_applied double")


def order(key, day, total, status="Paid", source="webapp", discount=0.0, fee=None, gift=None):
    at = None if day is None else dt.datetime(2026, *day, 15)
    return key, source, status, None, at, total, discount, fee, gift


def test_monthly_checks(spark):
    orders = spark.createDataFrame([
        order("exact", (7, 1), 95.0, discount=10.0, fee=5.0), order("off", (7, 2), 90.0), order("gift", (7, 3), 60.0, gift=40.0),
        order("free", (7, 4), 0.0, discount=500.0), order("new", (10, 31), 100.0), order("copy", (7, 1), 1.0, source="wordpressImport"),
        order("open", (7, 1), 1.0, status="Pending"), order("undated", None, 1.0), order("no lines", (7, 1), 5.0)], ORDER)
    items = spark.createDataFrame(
        [(k, "ticket", "Active", 50.0) for k in ("exact", "off", "gift", "free", "new", "copy", "open", "undated") for _ in range(2)]
        + [("exact", "ticket", "Transferred", 50.0), ("off", "other", None, None)],
        "order_key string, item_type string, status string, line_total double")
    ledger = spark.createDataFrame([("exact", "charge"), ("exact", "charge"), ("off", "refund"), (None, "charge")], "order_key string, source_object string")
    got = {(r.check_name, str(r.month)): tuple(r)[2:] for r in monthly_order_checks(orders, items, ledger, dt.date(2026, 11, 1), least=4).collect()}
    assert got == {
        ("estimated_fee", "2026-07-01"): (7, 4, 4 / 7, True),  # three lines of a charged order, four of two others
        ("amount_mismatch", "2026-07-01"): (4, 1, 0.25, True), ("amount_mismatch", "2026-10-01"): (1, 0, 0.0, False)}


def test_restated_days(spark):
    def figures(orders, refunds=()):
        return order_figures(spark.createDataFrame(orders, ORDER), spark.createDataFrame(
            list(refunds), "order_key string, status string, amount double"))

    before = figures([order("same", (7, 1), 10.0), order("moved", (7, 1), 20.0), order("refunded", (7, 3), 30.0), order("gone", (7, 4), 5.0)])
    after = figures([order("same", (7, 1), 10.0), order("moved", (7, 2), 20.0), order("refunded", (7, 3), 30.0), order("late", (7, 5), 1.0),
                     order("gone", (7, 4), 5.0, status="Cancelled"), order("recent", (9, 30), 1.0)],
                    [("refunded", "Succeeded", 12.5), ("same", "Failed", 9.0)])
    got = {str(r.order_date)[5:]: tuple(r)[1:] for r in restated_days(before, after, dt.date(2026, 9, 30)).collect()}
    assert got == {"07-01": (2, 1, 30.0, 10.0, 1), "07-02": (0, 1, 0.0, 20.0, 1), "07-03": (1, 1, 30.0, 17.5, 1),
                   "07-04": (1, 0, 5.0, 0.0, 1), "07-05": (0, 1, 0.0, 1.0, 1)}
    assert restated_days(after, after, dt.date(2027, 1, 1)).isEmpty()
