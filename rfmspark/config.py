"""Default business rules of the customer value model.

Every rule is a frozen dataclass so callers can pass their own variant; the
defaults below are the labels and thresholds the reports are defined with.
Labels are output values: their repeated spaces and en dashes are intended.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Band:
    """One rule of a first-match-wins banding: ``value >= floor`` (or
    ``value <= ceiling``) gives ``label``; ``None`` marks the catch-all."""

    bound: Decimal | int | None
    label: str
    action: str | None = None


# Segment rules on the total score (3-12), tested top to bottom.
SEGMENT_RULES: tuple[Band, ...] = (
    Band(10, "Champion", "Reward heavily. They are your best customers."),
    Band(8, "Loyal", "Nurture with loyalty program and early access."),
    Band(6, "Potential Loyal", "Engage with personalised offers to convert."),
    Band(4, "At Risk", "Win-back campaign before they go cold."),
    Band(None, "Lost", "Last-chance offer. Accept churn if no response."),
)

SEGMENT_ORDER: tuple[str, ...] = tuple(b.label for b in SEGMENT_RULES)

# Lifetime spend tiers, lower bounds tested top to bottom.
VALUE_TIERS: tuple[Band, ...] = (
    Band(Decimal("3000"), "High Value   (>= $3,000)"),
    Band(Decimal("1500"), "Mid Value    ($1,500–$2,999)"),
    Band(Decimal("500"), "Low Value    ($500–$1,499)"),
    Band(None, "Minimal Value (< $500)"),
)

# Days since the last order, upper bounds (inclusive) tested top to bottom.
RECENCY_BANDS: tuple[Band, ...] = (
    Band(90, "0–90 days   (Active)"),
    Band(180, "91–180 days (Warm)"),
    Band(365, "181–365 days (Cooling)"),
    Band(730, "366–730 days (Cold)"),
    Band(None, "730+ days   (Dormant)"),
)

ONE_TIME_BUYER = "One-Time Buyer"
REPEAT_BUYER = "Repeat Buyer"
NO_COUPON = "NO COUPON"
AT_RISK_SCENARIO = "At Risk + Lost Customers"
NEW_SEGMENT = "New"
TOTAL_LINE = "Total"

# Canonical spellings used when cleaning order text.
CANONICAL_STATUSES: tuple[str, ...] = ("Delivered", "Shipped", "Pending", "Cancelled", "Returned")
#: The status changes that orders can go through.
STATUS_CHANGES: tuple[tuple[str, str], ...] = (
    ("Pending", "Shipped"), ("Pending", "Cancelled"), ("Shipped", "Delivered"), ("Delivered", "Returned"),
)
LOST_STATUSES = ("Cancelled", "Returned")
CANONICAL_CHANNELS: tuple[str, ...] = (
    "Instagram", "Google", "Facebook", "Email", "Friend Referral", "Organic", "TikTok",
)

# The thirteen marketplace CSV columns, bound by header name.
CSV_COLUMNS: tuple[str, ...] = (
    "orderid", "date", "customerid", "product", "quantity", "unitprice", "totalprice",
    "orderstatus", "couponcode", "referralsource", "paymentmethod", "trackingnumber",
    "itemsincart",
)

# Analysis dates and campaign parameters used by the standard reports.
AS_OF = dt.date(2025, 12, 31)
SNAPSHOT_AS_OF = dt.date(2025, 6, 30)
INCREMENTAL_CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
CAMPAIGN_START = dt.date(2026, 1, 5)
RESPONSE_DAYS = 14
AB_SALT = "coupon-test-2026"
FORECAST_LEARNS_FROM = dt.date(2024, 12, 31)
FOLLOW_UP = (dt.date(2025, 7, 1), dt.date(2026, 1, 1))
HISTORY_RANGE = (dt.date(2022, 1, 31), dt.date(2025, 12, 31))
FUTURE_AFTER = dt.date(2025, 12, 31)

RECOVERY_RATES = (Decimal("0.20"), Decimal("0.35"))
RETENTION_RATES = (Decimal("0.15"), Decimal("0.25"), Decimal("0.40"))
LOYALTY_TIERS: tuple[str, ...] = ("Silver", "Gold", "Platinum")
HIGH_VALUE_SEGMENTS = ("Champion", "Loyal")
LOW_QUALITY_SEGMENTS = ("At Risk", "Lost")
RETENTION_SEGMENTS = ("Champion", "Loyal", "At Risk")
WINBACK_SEGMENTS = ("At Risk", "Potential Loyal")
