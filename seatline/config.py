"""Business parameters, in one frozen object.

``as_of`` replaces every read of the clock, so a run is reproducible.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The business day and local wall time of the company.
BUSINESS_ZONE = "America/New_York"

# Paid statuses of each shop system.
CURRENT_PAID_STATUSES = ("Paid", "Partial Refund", "Refunded")
LEGACY_PAID_STATUSES = ("completed", "processing", "refunded")

# Referrers that interrupt a visit (sign-in and payment pages), not real traffic sources.
PHANTOM_REFERRERS = ("accounts.google.com", "checkout.stripe.com", "stripe.com")

# Event statuses that are never peers in benchmarks.
NON_PEER_STATUSES = ("trash", "pending", "private", "draft", "auto-draft", "cancelled", "canceled")

# Marketing channels, in the order the classification rules are tried.
CHANNELS = (
    "Paid Search",
    "Paid Social",
    "Organic Social",
    "Organic Search",
    "Email",
    "Direct",
    "Referral",
    "Other",
)

# Earth radius used by every distance in miles.
EARTH_RADIUS_MILES = 3958.8


@dataclass(frozen=True)
class Params:
    """Run parameters with the business defaults."""

    as_of: dt.date = dt.date(2026, 11, 1)
    cutover: dt.date = dt.date(2026, 6, 19)
    web_since: dt.date = dt.date(2025, 1, 1)
    lookback_days: int = 3
    platform_share: float = 0.40
    instructor_share: float = 0.60
    fee_rate: float = 0.029
    fee_fixed: float = 0.30
    materials_per_seat: float = 6.00
    curve_days: int = 60
    peer_window_days: int = 365
    min_peers: int = 5
    # geographic targeting
    add_at: int = 1
    drop_at: int = 0
    promote_at: int = 13
    promote_runs: int = 4
    history_runs: int = 12
    cluster_miles: float = 40.0
    radius_floor_miles: float = 10.0
    min_inventory: int = 100
    max_inventory_drop: float = 0.5
    # social-ads connector account; None means no connector feed is present
    connector_account: int | None = None

    @property
    def as_of_ts(self) -> dt.datetime:
        return dt.datetime.combine(self.as_of, dt.time(0, 0))
