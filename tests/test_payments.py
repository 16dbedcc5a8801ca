import datetime as dt
import hashlib
import json

from seatline.operators.payments import sanitize_payments


def test_personal_values_do_not_survive(spark):
    # Invented charge with planted personal values, made up for this test.
    secret = ["Planted Name", "+15550001111", "1 Planted Road", "fp_planted", "wc_order_planted"]
    charge = {
        "id": "ch_1", "object": "charge", "amount": 5000, "created": 1700000000, "status": "succeeded",
        "description": "Class - Order #1234", "receipt_email": None,
        "billing_details": {"email": "  Planted@Example.COM\t", "name": secret[0], "phone": secret[1],
                            "address": {"line1": secret[2]}},
        "payment_method_details": {"card": {"fingerprint": secret[3]}},
        "metadata": {"order_id": "1234", "order_key": secret[4], "Customer Email": "planted@example.com",
                     "OrderNumber": "x@y"},
        "payment_intent": {"id": "pi_1", "client_secret": "planted"},
    }
    txn = {"id": "txn_1", "object": "balance_transaction", "type": "charge", "amount": NaN_PLACEHOLDER, "source": charge}
    payload = json.dumps(txn).replace('"NaN_PLACEHOLDER"', "NaN")
    rows = [("balance_transactions", "txn_1", dt.datetime(2026, 1, 1), payload, "payments"),
            ("refunds", "re_1", dt.datetime(2026, 1, 1), "[]", "payments")]
    df = spark.createDataFrame(rows, "entity string, key string, updated_at timestamp, payload string, source string")
    got = {r["key"]: r for r in sanitize_payments(df).collect()}
    stored = got["txn_1"]["payload"]
    assert "@" not in stored and all(s not in stored for s in secret) and "planted" not in stored
    assert got["txn_1"]["customer_hash"] == hashlib.sha256(b"planted@example.com").hexdigest()
    assert got["txn_1"]["order_ref"] == "1234"
    doc = json.loads(stored)
    assert doc["source"]["payment_intent"] == "pi_1" and doc["source"]["metadata"] == {"order_id": "1234"}
    assert "amount" not in doc or doc["amount"] is None
    assert got["re_1"]["payload"] is None


NaN_PLACEHOLDER = "NaN_PLACEHOLDER"


def test_undated_orders_come_last_and_refunds_hold_no_addresses(spark):
    from seatline.operators.payments import LEDGER_COLUMNS, match_payments, stage_payment_refunds

    day = dt.datetime(2026, 1, 1)
    ledger = spark.createDataFrame(
        [("t1", "charge", "ch1", "9", day), ("t2", None, None, None, day)],
        "txn_id string, source_object string, charge_id string, order_number string, created_at timestamp")
    for name in set(LEDGER_COLUMNS) - set(ledger.columns):
        ledger = ledger.selectExpr("*", f"cast(null as string) {name}")
    orders = spark.createDataFrame([("a", "9", None), ("b", "9", day), ("c", "9", day - dt.timedelta(1))],
                                   "order_key string, order_number string, created_at timestamp")
    orders = orders.selectExpr("*", "'paid' status", "cast(null as string) checkout_session_key")
    assert {r.txn_id: (r.order_key, r.match_method) for r in match_payments(ledger, orders).collect()} == {
        "t1": ("b", "order_number"), "t2": (None, "none")}

    # A made-up refund with an address in its reason and an expanded charge.
    refund = {"id": "re_1", "object": "refund", "amount": 1250, "created": 1700000000, "reason": "ask planted@example.com",
              "status": {"x": 1}, "currency": "usd", "charge": {"id": "ch_1", "receipt_email": "planted@example.com"}}
    rows = spark.createDataFrame([("re_1", day, json.dumps(refund), day), ("re_2", day, '{"id": "re_2", "amou', day)],
                                 "key string, updated_at timestamp, payload string, _loaded_at timestamp").selectExpr(
        "*", "'payments' source", "'refunds' entity", "'r' _run_id")
    got = {r.refund_id: r for r in stage_payment_refunds(rows).collect()}
    assert (got["re_1"].amount, got["re_1"].charge_id, got["re_1"].reason, got["re_1"].status) == (12.5, "ch_1", None, None)
    assert got["re_2"].amount is None and got["re_2"].created_at is None


def test_each_payment_text_is_parsed_once(spark, capsys):
    from seatline.operators.payments import sanitize_payments

    rows = spark.createDataFrame([("refunds", "re_1", None, "{}")], "entity string, key string, updated_at timestamp, payload string")
    sanitize_payments(rows).explain()
    # The object, its source and the source's metadata.
    assert capsys.readouterr().out.count("from_json(") == 3
