"""Calm and turbulent periods: the cheapest split of a symbol's returns into
regimes, each with a volatility of its own."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_MONTHS = 6
#: What a further regime costs, in logarithms of the number of months.
PENALTY = 3.0
LEAST_VARIANCE = 1e-8
TIE = 1e-6


def squared_deviations(values: np.ndarray) -> np.ndarray:
    """For each start and length the sum of squared deviations from the run's
    own mean, in cell (start, end); updated value by value, which stays exact
    to rounding where differences of prefix sums would not."""
    n = len(values)
    sums = np.zeros((n, n + 1))
    mean, total = values.copy(), np.zeros(n)
    for length in range(2, n + 1):
        starts = n - length + 1
        mean, total = mean[:starts], total[:starts]
        off = values[length - 1 :] - mean
        mean = mean + off / length
        total = total + off * (values[length - 1 :] - mean)
        sums[np.arange(starts), np.arange(starts) + length] = total
    return sums


def regime_starts(values: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Where each regime of the cheapest split begins, and the sums of squares
    of all runs.

    ``rest[k][i]`` is the least cost of the months from i on in k regimes.  Of
    nearly equal splits the one with the fewest regimes wins, then the one
    whose second regime starts first, then the third, and so on.
    """
    n = len(values)
    sums = squared_deviations(values)
    lengths = np.arange(n + 1) - np.arange(n)[:, None]
    allowed = lengths >= LEAST_MONTHS
    size = np.where(allowed, lengths, 1)
    cost = np.where(allowed, size * np.log(np.maximum(sums / size, LEAST_VARIANCE)) + PENALTY * np.log(n), np.inf)
    rest = [np.r_[np.full(n, np.inf), 0.0]]
    for _ in range(n // LEAST_MONTHS):
        rest.append(np.r_[(cost + rest[-1]).min(axis=1), np.inf])
    limit = min(r[0] for r in rest) + TIE
    left = next(k for k, r in enumerate(rest) if r[0] <= limit)
    starts, spent = [0], 0.0
    while left > 1:
        left -= 1
        totals = spent + cost[starts[-1]] + rest[left]
        following = int(np.flatnonzero(totals <= limit)[0])
        spent += cost[starts[-1], following]
        starts.append(following)
    return starts, sums


def _regimes(months: pd.DataFrame) -> pd.DataFrame:
    months = months.sort_values("year_month")
    names = months["year_month"].to_numpy()
    starts, sums = regime_starts(months["monthly_return"].to_numpy(float))
    ends = [*starts[1:], len(names)]
    return pd.DataFrame(
        {
            "symbol": months["symbol"].iloc[0],
            "regime_no": range(1, len(starts) + 1),
            "first_month": names[starts],
            "last_month": [names[end - 1] for end in ends],
            "n_months": [end - start for start, end in zip(starts, ends)],
            "volatility": [float(np.sqrt(sums[start, end] / (end - start - 1))) for start, end in zip(starts, ends)],
        }
    )


def volatility_regimes(returns: DataFrame) -> DataFrame:
    """Split each symbol's monthly returns into regimes of six months or more:
    ``symbol, regime_no, first_month, last_month, n_months, volatility``.

    A regime of n months costs n times the logarithm of its variance, plus a
    fixed price, and the cheapest of all splits is taken.  Symbols with fewer
    months or an undefined return have no rows.  A task holds one symbol's
    months at a time, a number that the calendar bounds.
    """
    complete = returns.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), F.count("monthly_return").alias("defined"))
    complete = complete.where((F.col("n") == F.col("defined")) & (F.col("n") >= LEAST_MONTHS)).select("symbol")
    return returns.join(complete, "symbol", "left_semi").groupBy("symbol").applyInPandas(
        _regimes, "symbol string, regime_no long, first_month string, last_month string, n_months long, volatility double"
    )
