import datetime as dt

from seatline.operators.transfers import hold_seats, transfer_roots


def test_transfers_find_their_roots_without_broadcasts(spark):
    day = lambda n: dt.datetime(2024, 5, n)
    # Two purchases, a chain of two transfers, a later transfer, one whose parent is missing, and two that point at each other.
    orders = spark.createDataFrame(
        [("woo-1", "completed", 90.0, None, day(1)), ("woo-2", "completed", 0.0, "woo-1", day(2)), ("woo-3", "completed", 0.0, "woo-2", day(3)),
         ("woo-4", "completed", 0.0, "woo-1", day(4)), ("woo-5", "completed", 0.0, "woo-99", day(5)), ("woo-6", "completed", 0.0, "woo-7", day(6)),
         ("woo-7", "completed", 0.0, "woo-6", day(7)), ("woo-8", "completed", 40.0, None, day(8))],
        "order_key string, status string, total double, parent_order_key string, paid_at timestamp").selectExpr("*", "paid_at as created_at")
    lines = spark.createDataFrame(
        [(f"line-{n}", f"woo-{n}", "p", seats, 30.0) for n, seats in enumerate((3, 2, 2, 2, 1, 1, 1, None), 1)],
        "order_item_key string, order_key string, woo_product_id string, quantity long, line_total double")
    products = spark.createDataFrame([("p", "ticket")], "woo_product_id string, product_kind string")

    roots = transfer_roots(orders, lines, products)
    found = {r.order_key: (r.root_order_key, r.depth, r.ticket_seats) for r in roots.collect()}
    assert found == {"woo-2": ("woo-1", 1, 2), "woo-3": ("woo-1", 2, 2), "woo-4": ("woo-1", 1, 2), "woo-5": (None, None, 1),
                     "woo-6": (None, None, 1), "woo-7": (None, None, 1)}

    held = hold_seats(roots, orders, lines, products)
    assert {r.order_key: (r.hold_rank, r.seats_held, r.superseded) for r in held.collect()} == {
        "woo-2": (None, 0, True), "woo-3": (2, 1, False), "woo-4": (1, 2, False), "woo-5": (None, 1, False),
        "woo-6": (None, 0, False), "woo-7": (None, 0, False)}
    assert "Broadcast" not in held._jdf.queryExecution().executedPlan().toString()
