"""Coupon, channel and repeat-purchase reports on a few made-up orders, with results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from rfmspark.plans import channels


def rows(df):
    """Rows in order, decimals as floats."""
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in df.collect()]


@pytest.fixture(scope="module")
def segments(spark):
    customers = [(1, "Champion", Decimal(100)), (2, "Lost", Decimal(10)), (3, "Loyal", Decimal(7))]
    return spark.createDataFrame(customers, "customerid bigint, segment string, monetary decimal(18,2)")


@pytest.fixture(scope="module")
def orders(spark):
    found = [
        (1, "Email", "SAVE10", "Delivered", 40), (1, "Email", None, "Delivered", 60), (1, "Ads", "FREESHIP", "Returned", None),
        (2, "Email", "FREESHIP", "Delivered", 10), (2, None, "NO COUPON", "Shipped", 5), (2, None, None, "Shipped", 3),
        (3, "Ads", "", "Pending", 7), (None, "Ads", "FREESHIP", "Returned", 1),
    ]
    return spark.createDataFrame(
        [(*order, None if price is None else Decimal(price)) for *order, price in found],
        "customer_id bigint, referral_source string, coupon_code string, order_status string, total_price decimal(18,2)",
    )


def test_channels(segments, orders):
    assert set(rows(channels.channel_segment_mix(segments, orders))) == {
        ("Email", "Champion", 1), ("Email", "Lost", 1), ("Ads", "Champion", 1), ("Ads", "Loyal", 1), (None, "Lost", 1),
    }
    assert rows(channels.channel_quality(segments, orders)) == [
        ("Ads", 2, 2, 100, 0, 0, 53.5), ("Email", 2, 1, 50, 1, 50, 70), (None, 1, 0, 0, 1, 100, 10),
    ]
    assert [r[-1] for r in rows(channels.channel_quality(segments, orders, weight="customer"))] == [53.5, 55, 10]
    assert rows(channels.top_channel_segments(segments, orders)) == [
        ("Ads", "Champion", 1, 100, 100), ("Email", "Champion", 1, 100, 200), ("Email", "Lost", 1, 10, 10),
        (None, "Lost", 1, 10, 20), ("Ads", "Loyal", 1, 7, 7),
    ]
