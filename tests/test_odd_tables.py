"""On tables with nulls, repeated rows and repeated keys, keyed outputs stay one row per key."""

import os

import pytest

from seatline import jobs

KEYS = {
    "latest_versions": ["source", "entity", "key"],
    "stage_orders": ["order_key"],
    "stage_tickets": ["ticket_key"],
    "stage_events": ["event_key"],
    "stage_legacy_orders": ["order_key"],
    "stage_legacy_lines": ["order_item_key"],
    "stage_ledger": ["txn_id"],
    "match_payments": ["txn_id"],
    "conform_venues": ["venue_key"],
    "legacy_crosswalk": ["dimension", "legacy_id"],
    "conform_order_items": ["order_item_key"],
    "sessionize": ["session_key"],
    "bridge_orders": ["order_key"],
    "unify_spend": ["date", "platform", "campaign_id", "campaign_name"],
    "transfer_roots": ["order_key"],
    "resolve_identity": ["order_key"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_one_row_per_key_on_odd_tables(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "odd"))
    n = df.count()
    assert n > 0
    assert df.select(*KEYS[name]).distinct().count() == n
