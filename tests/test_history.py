"""Segment transitions per channel on a few hand-made customers."""

from __future__ import annotations

import datetime as dt

from rfmspark.plans.history import channel_transitions


def test_channel_transitions(spark):
    jan, feb, mar = dt.date(2022, 1, 31), dt.date(2022, 2, 28), dt.date(2022, 3, 31)
    history = spark.createDataFrame(
        [(jan, 1, "Loyal"), (feb, 1, "At Risk"), (mar, 1, "Lost"), (mar, 2, "Loyal"), (feb, None, "Loyal")],
        "monthend date, customerid bigint, segment string",
    )
    orders = spark.createDataFrame(
        [
            (1, dt.date(2022, 1, 3), "Email"), (1, dt.date(2022, 1, 9), " email"), (1, dt.date(2022, 3, 1), None),
            (2, dt.date(2022, 3, 5), "Email"), (2, None, "Referral"), (None, jan, "Email"),
        ],
        "customer_id bigint, order_date date, referral_source string",
    )
    got = {tuple(r) for r in channel_transitions(history, orders, jan).collect()}
    assert got == {
        (feb, "Email", "Loyal", "At Risk", 1), (mar, "Email", "At Risk", "Lost", 1),
        (mar, None, "At Risk", "Lost", 1), (mar, "Email", "New", "Loyal", 1),
    }
