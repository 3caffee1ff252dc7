"""The purchase-and-dropout model finds the parameters of simulated customers, and its outlook equals theirs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from rfmspark.plans import lifetime

TRUE = np.log([0.8, 60.0, 0.9, 2.5])


def simulate(rng, customers, observed, later=0, parameters=TRUE):
    """Order days after the first, the day of the last, whether still active, and order days in the ``later`` days after."""
    r, alpha, a, b = np.exp(parameters)
    rate, leaves = rng.gamma(r, 1 / alpha, customers), rng.beta(a, b, customers)
    now, again, active, more = np.zeros(customers), np.zeros(customers, int), np.zeros(customers), np.zeros(customers, int)
    here = rng.random(customers) >= leaves
    still = here.copy()
    while here.any():
        now = now + rng.exponential(1 / np.maximum(rate, 1e-12))
        seen = here & (now <= observed)
        again[seen] += 1
        active[seen] = now[seen]
        more[here & (now > observed) & (now <= observed + later)] += 1
        stays = rng.random(customers) >= leaves
        still &= ~seen | stays
        here &= (now <= observed + later) & stays
    return again, active, still, more


def test_finds_the_parameters_and_the_outlook():
    rng = np.random.default_rng(5)
    observed = rng.integers(300, 1400, 200_000)
    again, active, still, more = simulate(rng, len(observed), observed, 180)
    some = slice(0, 60_000)
    found = lifetime.highest(lambda points: np.array([lifetime.log_likelihood(p, again[some], active[some], observed[some]).sum() for p in points]))
    assert np.exp(found) == pytest.approx(np.exp(TRUE), rel=0.15)
    here, expected = map(np.concatenate, zip(*(
        lifetime.outlook(TRUE, again[k : k + 5000], active[k : k + 5000], observed[k : k + 5000], 180) for k in range(0, len(again), 5000)
    ), strict=True))
    for group in (again == 0, again == 1, (again > 1) & (again < 6), again > 5):
        assert here[group].mean() == pytest.approx(still[group].mean(), abs=0.012)
        assert expected[group].mean() == pytest.approx(more[group].mean(), rel=0.06)


def test_outlook_equals_a_fine_sum_over_all_probabilities():
    for parameters in (TRUE, np.log([0.3, 5.0, 0.02, 0.5]), np.log([3.0, 900.0, 40.0, 90.0])):
        r, alpha, a, b = np.exp(parameters)
        again, active, observed = np.array([0, 3, 400]), np.array([0, 500, 1300]), np.array([0, 800, 1301])
        here, expected = lifetime.outlook(parameters, again, active, observed, 180)
        # With p = u ** (1 / power) the density has no pole at 0.
        u, power = (np.arange(2_000_000) + 0.5) / 2_000_000, min(a, 1)
        p = np.maximum(u ** (1 / power), 1e-300)
        for k in range(3):
            weight = p ** (a - power) * (1 - p) ** (b + again[k])
            orders = -np.expm1(-(r + again[k]) * np.log1p(p * 180 / (alpha + observed[k]))) / p
            assert expected[k] / here[k] == pytest.approx((orders * weight).sum() / weight.sum(), rel=2e-3)


def test_forecast_of_a_table(spark):
    until, rng = dt.date(2025, 12, 31), np.random.default_rng(2)
    again, _, _, _ = simulate(rng, 400, np.full(400, 900))
    rows = [(c, until - dt.timedelta(days=900 - 30 * k), None if k else 10.0) for c, n in enumerate(again.tolist()) for k in range(min(n, 25) + 1)]
    rows += [(0, rows[0][1], 5.0), (None, until, 1.0), (1, None, 1.0), (1, until + dt.timedelta(days=1), 1.0), (9999, until, 3.0)]
    orders = spark.createDataFrame(rows, "customer_id long, order_date date, total_price double")
    got = {r.customerid: r for r in lifetime.customer_value_forecast(orders).collect()}
    assert len(got) == 401 and got[1].orderdays == min(again[1], 25) + 1
    assert all(0 < r.activeprobability < 1 and r.expectedorderdays >= 0 for r in got.values())
    assert got[0].expectedrevenue == pytest.approx(got[0].expectedorderdays * 15 / got[0].orderdays)
    assert len({r.activeprobability for r in got.values() if r.orderdays == 1 and r.customerid != 9999}) == 1
    assert lifetime.customer_value_forecast(orders.limit(0)).count() == 0
