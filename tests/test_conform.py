import datetime as dt

from seatline.operators.conform import conform_events, conform_order_items, legacy_crosswalk, localize_events


def test_local_wall_time_and_zone_fallback(spark):
    rows = [
        ("chi", dt.date(2026, 1, 15), "19:00:00", "21:00", "America/Chicago", None, None),
        ("bad", dt.date(2026, 1, 15), "19:00:00", "oops", "Mars/Olympus", None, None),
        ("nul", dt.date(2026, 1, 15), "19:00:00", None, None, None, None),
        ("exp", None, None, None, None, dt.datetime(2026, 3, 1, 2, 0), None),
    ]
    df = spark.createDataFrame(rows, "event_key string, event_date date, start_time string, end_time string, "
                                     "time_zone string, start_at_utc timestamp, end_at_utc timestamp")
    got = {r["event_key"]: r for r in localize_events(spark, df).collect()}
    assert got["chi"]["start_at"] == dt.datetime(2026, 1, 16, 1, 0)
    assert got["chi"]["end_at"] == dt.datetime(2026, 1, 16, 3, 0)
    assert got["bad"]["start_at"] == dt.datetime(2026, 1, 16, 0, 0)
    assert got["bad"]["end_at"] == dt.datetime(2026, 1, 15, 5, 0)  # bad time is local midnight
    assert got["bad"]["zone_used"] == "America/New_York"
    assert got["nul"]["zone_used"] == "America/New_York"
    assert got["exp"]["start_at"] == dt.datetime(2026, 3, 1, 2, 0) and got["exp"]["zone_used"] is None


EVENT = ("event_key string, wordpress_source_id string, event_date date, capacity bigint, ticket_price double, venue_key string, "
         "metro_key string, title string, url_path string, start_time string, end_time string, time_zone string, start_at_utc timestamp, "
         "end_at_utc timestamp, instructor_key string, category string, event_type string, theme string, status string, "
         "is_virtual boolean, no_tickets boolean, updated_at timestamp")


def test_archive_and_own_facts_settle_an_event(spark):
    def table(columns, *rows):
        names = [c.split()[0] for c in columns.split(", ")]
        return spark.createDataFrame([dict(zip(names, r)) for r in rows], columns)

    before, after = dt.date(2026, 3, 1), dt.date(2026, 8, 1)
    events = table(EVENT, ("old", "1", before, 20, 0.0, "v1"), ("new", "2", after, 10, 30.0, "v1", "m9"), ("own", None, after, 0, 0.0),
                   ("undated", "3", None, 6, 15.0))
    tickets = table("order_key string, event_key string, status string", ("web", "old", "Active"), ("web", "old", "Used"),
                    ("web", "old", "Refunded"), ("copy", "old", "Active"))
    orders = table("order_key string, source string", ("web", "webapp"), ("copy", "wordpressImport"))
    legacy_orders = table("order_key string, status string", ("paid", "completed"), ("failed", "failed"))
    products = table("woo_product_id string, product_kind string, woo_event_id string, ticket_capacity bigint, regular_price double, name string",
                     ("p1", "ticket", "1", 5, 60.0, "A"), ("p1b", "ticket", "1", 7, 60.0, "B"), ("p2", "ticket", "2", 8, 60.0, "C"),
                     ("p7", "ticket", "7", 2, 45.0, "Only a product"), ("p8", "gift_card", "8", 9, 9.0, "D"))
    lines = table("order_key string, woo_product_id string, quantity bigint, subtotal double", ("paid", "p1", 3, 150.0),
                  ("failed", "p1", 4, 4.0), ("paid", "p7", 3, None))
    archive = table("woo_event_id string, title string, status string, url string, event_date date, start_at timestamp, "
                    "event_timezone string, woo_venue_id string, woo_organizer_id string, event_cost double", ("1", "A"), ("8", "No tickets"))
    venues = table("venue_key string, metro_key string", ("v1", "m1"))
    crosswalk = table("dimension string, legacy_id string, key string", ("event", "1", "old"))
    found = conform_events(spark, events, tickets, orders, legacy_orders, lines, products, archive, venues, crosswalk, dt.date(2026, 6, 19))
    got = {r[0]: tuple(r)[1:] for r in found.select(
        "event_key", "capacity", "capacity_source", "ticket_price", "seats_sold", "seats_available", "metro_key", "era").collect()}
    assert got == {
        "old": (12, "woo_products", 50.0, 5, 7, "m1", "legacy"),
        "new": (10, "cms", 30.0, 0, 10, "m9", "current"),
        "own": (None, "none", 0.0, 0, None, None, "current"),
        "undated": (6, "cms", 15.0, 0, 6, None, "legacy"),
        "woo-ev-7": (2, "woo_products", 45.0, 3, 0, None, "legacy"),
    }


def test_an_event_known_only_from_its_tickets_reaches_its_lines(spark):
    none = lambda columns: spark.createDataFrame([], columns)
    events = spark.createDataFrame([("new", "1")], "event_key string, wordpress_source_id string")
    products = spark.createDataFrame([("p1", "ticket", "1"), ("p7", "ticket", "7"), ("p7b", "ticket", "7"), ("g", "gift_card", None)],
                                     "woo_product_id string, product_kind string, woo_event_id string")
    xwalk = legacy_crosswalk(
        none("venue_key string, wordpress_source_id string, venue_source string"),
        none("instructor_key string, wordpress_source_id string, instructor_source string"), events,
        spark.createDataFrame([(1,), (8,)], "id long"), products)
    assert {tuple(r) for r in xwalk.collect()} == {("event", "1", "new", 1), ("event", "7", "woo-ev-7", 1), ("event", "8", "woo-ev-8", 1)}
    lines = spark.createDataFrame([("l1", "o", "p7", 1, 5.0, 5.0), ("l2", "o", "g", 1, 5.0, 5.0)],
                                  "order_item_key string, order_key string, woo_product_id string, quantity long, unit_price double, line_total double")
    items = none("order_item_key string, order_key string, item_type string, event_key string, quantity long, unit_price double, line_total double")
    assert {r.order_item_key: r.event_key for r in conform_order_items(items, lines, products, xwalk).collect()} == {"l1": "woo-ev-7", "l2": None}
