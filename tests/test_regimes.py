"""Regimes and the backtest on small series made up for the tests."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import assert_same_rows
from voltext.operators.backtest import volatility_backtest
from voltext.operators.regimes import regime_starts, volatility_regimes
from voltext.operators.returns import yearly_volatility

RETURNS = "symbol string, year_month string, monthly_return double"


def months(n: int) -> list[str]:
    return [f"{2000 + i // 12}-{i % 12 + 1:02d}" for i in range(n)]


def cheapest_split(values: list[float]) -> list[int]:
    """Every split into regimes of six months or more, tried out."""
    n, splits = len(values), []
    for size in range(n // 6):
        for inner in combinations(range(6, n - 5), size):
            bounds = [0, *inner, n]
            runs = [values[a:b] for a, b in zip(bounds, bounds[1:])]
            if min(map(len, runs)) < 6:
                continue
            cost = 0.0
            for run in runs:
                mean = math.fsum(run) / len(run)
                variance = math.fsum((v - mean) ** 2 for v in run) / len(run)
                cost += len(run) * math.log(max(variance, 1e-8)) + 3 * math.log(n)
            splits.append((cost, len(runs), bounds[:-1]))
    least = min(splits)[0]
    return min((regimes, starts) for cost, regimes, starts in splits if cost <= least + 1e-6)[1]


@pytest.mark.parametrize("seed", range(12))
def test_regimes_equal_an_exhaustive_search(seed):
    pick = random.Random(seed)
    values = [pick.gauss(0, pick.choice([0.01, 0.3])) if seed % 3 else 0.01 * (i // 9 % 2) for i in range(12 + 2 * seed)]
    assert regime_starts(np.array(values))[0] == cheapest_split(values)


def test_regimes_cover_all_months_and_skip_incomplete_symbols(spark):
    pick = random.Random(1)
    rows = [("calm", m, pick.gauss(0, 0.01 if i < 20 else 0.5)) for i, m in enumerate(months(40))]
    rows += [("short", m, 0.1) for m in months(5)] + [("gap", m, None if i == 3 else 0.1) for i, m in enumerate(months(9))]
    rows += [("flat", m, 0.25) for m in months(7)]
    found = volatility_regimes(spark.createDataFrame(rows, RETURNS).repartition(3)).orderBy("symbol", "regime_no").collect()
    assert {r.symbol for r in found} == {"calm", "flat"}
    calm = [r for r in found if r.symbol == "calm"]
    assert sum(r.n_months for r in calm) == 40 and [r.regime_no for r in calm] == list(range(1, len(calm) + 1))
    assert len(calm) == 2 and calm[0].volatility < 0.05 < calm[1].volatility
    assert found[-1].volatility == 0 and found[-1].last_month == "2000-07"


def test_later_prices_never_change_an_earlier_choice(spark):
    pick = random.Random(2)
    rows = [(f"s{s:02d}", m, pick.gauss(0, 0.01 * s)) for s in range(1, 26) for m in months(36)]
    until = lambda last: spark.createDataFrame([r for r in rows if r[1] <= last], RETURNS)
    backtest = lambda returns: [tuple(r) for r in volatility_backtest(returns, yearly_volatility(returns)).collect()]
    whole, known = backtest(until("2002-12")), backtest(until("2001-12"))
    assert len(known) == 24
    assert_same_rows(known, [r for r in whole if r[1] <= "2001-12"])
