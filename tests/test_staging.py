import datetime as dt

from seatline.operators.dedupe import latest_per_key
from seatline.operators.staging import latest_versions, stage_orders

T = dt.datetime


def test_latest_per_key_orders_and_null_payload_lowest(spark):
    rows = [
        ("k", T(2026, 1, 1), "a", T(2026, 1, 2)),
        ("k", T(2026, 1, 1), None, T(2026, 1, 2)),
        ("k", T(2025, 1, 1), "z", T(2026, 1, 9)),  # late load of an older version
        ("j", T(2026, 1, 1), None, T(2026, 1, 2)),
    ]
    df = spark.createDataFrame(rows, "key string, updated_at timestamp, payload string, _loaded_at timestamp")
    got = {r["key"]: r["payload"] for r in latest_per_key(df, ["key"], ["updated_at", "_loaded_at", "payload"]).collect()}
    assert got == {"k": "a", "j": None}


def test_latest_versions_collapses_duplicates(spark):
    row = ("shop", "orders", "K", T(2026, 1, 1), "{}", T(2026, 1, 1), "r1")
    df = spark.createDataFrame([row, row, row[:6] + ("r2",)],
                               "source string, entity string, key string, updated_at timestamp, payload string, _loaded_at timestamp, _run_id string")
    assert latest_versions(df).count() == 1


def test_stage_orders_types_payload(spark):
    p = ('{"orderNumber": "7", "status": "Paid", "totalCents": 12345, "discountCents": NaN, '
         '"checkoutSessionKey": "ABC-D", "createdAt": "2026-06-19T11:51:55.1234567Z"}')
    rows = [("o1", T(2026, 6, 19), p, T(2026, 6, 19)), ("o2", T(2026, 6, 19), "[]", T(2026, 6, 19))]
    df = spark.createDataFrame(rows, "key string, updated_at timestamp, payload string, _loaded_at timestamp")
    got = {r["order_key"]: r for r in stage_orders(df).collect()}
    assert got["o1"]["total"] == 123.45
    assert got["o1"]["discount"] is None
    assert got["o1"]["checkout_session_key"] == "abc-d"
    assert got["o1"]["created_at"] == T(2026, 6, 19, 11, 51, 55, 123456)
    assert got["o2"]["status"] is None and got["o2"]["total"] is None
