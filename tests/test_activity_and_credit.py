"""Estimated customers against exact ones, and campaign credit against a chain worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from compare import duckdb_over
from rfmspark import jobs
from rfmspark.functions.text import canonical_channel_sql
from rfmspark.plans.attribution import campaign_path_credit, removal_effects
from rfmspark.plans.model import CURRENT_ORDERS_SQL

ACTIVE_SQL = f"""
WITH o AS (SELECT order_date, customer_id, {canonical_channel_sql('referral_source').replace('btrim', 'trim')} AS channel
           FROM ({CURRENT_ORDERS_SQL}) WHERE order_date IS NOT NULL)
SELECT CAST(d AS DATE), channel, count(*), count(DISTINCT customer_id)
FROM generate_series(DATE '2022-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d) JOIN o ON order_date BETWEEN CAST(d AS DATE) - 90 AND CAST(d AS DATE)
GROUP BY ALL
"""


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_active_customers_stay_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.activedate, r.referralsource): r for r in jobs.active_customers_by_channel_job(spark, folder).collect()}
    exact = duckdb_over(folder).execute(ACTIVE_SQL).fetchall()
    assert len(got) == len(exact)
    for day, channel, orders, customers in exact:
        found = got[day, channel]
        assert found.orders == orders
        assert abs(found.approxcustomers - customers) <= 0.05 * customers


def plain_effect(moves, removed):
    """Chance of an order from the start, if everyone who reaches ``removed`` leaves instead, by following the chain step by step."""
    now, ordered = {None: 1.0}, 0.0
    for _ in range(2000):
        later = {}
        for state, share in now.items():
            mine = [m for m in moves if m[0] == state]
            for _, after, done, n in mine:
                part = share * n / sum(m[3] for m in mine)
                if after is None:
                    ordered += part * done
                elif after != removed:
                    later[after] = later.get(after, 0) + part
        now = later
    return ordered


def test_removal_effects_equal_following_the_chain():
    moves = [
        (None, "a", True, 5), (None, "b", False, 4), ("a", "b", True, 3), ("a", "a", True, 2), ("b", "a", False, 2), ("a", None, True, 3),
        ("b", None, True, 2), ("a", None, False, 1), ("b", None, False, 3), (None, "c", False, 1), ("c", None, False, 1),
    ]
    effects = removal_effects(moves, ["a", "b", "c", "d"])
    whole = plain_effect(moves, "none of them")
    for name in "abcd":
        assert effects[name] == pytest.approx(1 - plain_effect(moves, name) / whole, abs=1e-9)


def test_credit_of_a_small_chain(spark):
    # Made-up clicks: customer 1 orders twice on one day after a and b, customer 2 orders after b, customer 3 only clicks.
    day = dt.datetime(2025, 12, 1, 12)
    clicks = [(1, "a", 0), (1, "b", 1), (2, "b", 0), (3, "a", 0), (3, "b", 40), (1, "a", 30)]
    numbers = itertools.count(1)
    responses = [(next(numbers), c, name, "email", " Click", day + dt.timedelta(days=d)) for c, name, d in clicks]
    responses += [(next(numbers), 4, "silent", "email", "open", day)]
    schema = "response_id long, customer_id long, campaign string, channel string, response_type string, response_at timestamp"
    orders = spark.createDataFrame(
        [(1, dt.date(2025, 12, 3), 10.0), (1, dt.date(2025, 12, 3), None), (2, dt.date(2025, 12, 14), 20.0), (2, dt.date(2025, 12, 15), 99.0), (None, None, 5.0)],
        "customer_id long, order_date date, total_price double",
    )
    got = {r.campaign: r for r in campaign_path_credit(spark.createDataFrame(responses, schema), orders).collect()}
    # Journeys: a b order (twice), b order, a b none, a none. An order is reached by 0.6 of all: 0.8 start with a, of whom
    # 0.75 go on to b, and 0.2 start with b, from where 0.75 order. Without a only the latter 0.15 are left.
    assert {name: r.journeys for name, r in got.items()} == {"a": 4, "b": 4, "silent": 0}
    assert {name: round(r.removaleffect, 9) for name, r in got.items()} == {"a": 0.75, "b": 1, "silent": 0}
    assert {name: round(r.creditedrevenue, 6) for name, r in got.items()} == {"a": round(30 * 0.75 / 1.75, 6), "b": round(30 / 1.75, 6), "silent": 0}
