"""Forecasts, models and anomaly flags checked against brute-force versions
written with pandas, exact round trips and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from voltext.operators import models
from voltext.plans import reports

RETURN_SCHEMA = "symbol string, year_month string, monthly_return double"


def _brute_forecast(rets: pd.DataFrame, decay: float, min_history: int) -> list[tuple]:
    rets = rets[rets.monthly_return.notna() & np.isfinite(rets.monthly_return.astype(float))].copy()
    rets["m"] = rets.year_month.str[:4].astype(int) * 12 + rets.year_month.str[5:7].astype(int) - 1
    out = []
    for symbol, g in rets.groupby("symbol"):
        years = sorted(set(g.m // 12))
        for target in years + [years[-1] + 1]:
            hist = g[g.m < target * 12]
            n = len(hist)
            if n == 0:
                continue
            r = hist.monthly_return.to_numpy(float)
            sd = float(np.std(r, ddof=1)) if n >= 2 else None
            w = decay ** (target * 12 - 1 - hist.m.to_numpy())
            ewma = math.sqrt(float(np.sum(w * r * r) / np.sum(w)))
            own = g[g.m // 12 == target].monthly_return.to_numpy(float)
            realized = float(np.std(own, ddof=1)) if len(own) >= 2 else None
            if n < min_history:
                sd = ewma = None
            out.append((symbol, int(target), n, sd, ewma, len(own), realized))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_volatility_forecast_matches_brute_force(spark, data_root, folder):
    rets = reports.monthly_returns(spark, f"{data_root}/{folder}")
    expected = _brute_forecast(rets.toPandas(), models.DEFAULT_DECAY, models.DEFAULT_MIN_HISTORY)
    actual = [tuple(r) for r in models.volatility_forecast(rets).collect()]
    assert expected
    assert_same_rows(actual, expected, rel=1e-7)


def test_volatility_forecast_small_series(spark):
    rows = [("A", f"2020-{m:02d}", 0.01 * m) for m in range(1, 13)] + [("A", "2021-02", -0.05), ("A", "2021-03", None)]
    rows += [("B", "2020-01", 0.1), ("B", "2022-05", 0.2), ("B", "2022-06", float("nan"))]
    df = spark.createDataFrame(rows, RETURN_SCHEMA)
    expected = _brute_forecast(df.toPandas(), 0.9, 1)
    assert_same_rows([tuple(r) for r in models.volatility_forecast(df, decay=0.9, min_history=1).collect()], expected)


def test_forecast_of_equal_returns_is_zero(spark):
    rows = [("A", f"{2018 + m // 12}-{m % 12 + 1:02d}", 0.1) for m in range(30)]
    got = models.volatility_forecast(spark.createDataFrame(rows, RETURN_SCHEMA)).collect()
    assert [r.n_history_months for r in got] == [12, 24, 30]
    assert all(r.historical_volatility < 1e-15 for r in got)


def test_forecast_error_matches_brute_force(spark, data_root):
    forecasts = models.volatility_forecast(reports.monthly_returns(spark, f"{data_root}/sf0.01"))
    rows = forecasts.toPandas()
    expected = []
    for method in ("historical", "ewma"):
        error = (rows[f"{method}_volatility"] - rows.realized_volatility).dropna()
        expected.append((method, len(error), error.mean(), error.abs().mean(), math.sqrt((error**2).mean())))
    assert expected[0][1] > 0
    assert_same_rows([tuple(r) for r in models.volatility_forecast_error(forecasts).collect()], expected, rel=1e-7)


def _alternating(spark, n_symbols=30, months=48):
    rng = np.random.default_rng(3)
    rows = []
    for s in range(n_symbols):
        sign = 1 if s % 2 else -1
        for i in range(months):
            year, month = 2000 + i // 12, i % 12 + 1
            size = float(rng.uniform(0.01, 0.2))
            rows.append((f"S{s}", f"{year}-{month:02d}", sign * size if i % 2 else -sign * size))
    return spark.createDataFrame(rows, RETURN_SCHEMA)


def test_return_sign_model_learns_alternation(spark):
    scored = models.return_sign_model(_alternating(spark)).toPandas()
    test = scored[scored.split == "test"]
    assert len(test) > 100 and (scored.split == "train").sum() > len(test)
    assert (test.predicted == test.actual).mean() > 0.95
    assert ((test.probability > 0.5) == test.predicted).all()


def test_return_sign_model_probability_round_trip(spark):
    feats = models.return_sign_features(_alternating(spark))
    model = models.fit_return_sign_model(feats)
    lr = model.stages[-1]
    got = model.transform(feats).select("lag_1", "lag_2", "lag_3", "probability").toPandas()
    z = got[["lag_1", "lag_2", "lag_3"]].to_numpy() @ lr.coefficients.toArray() + lr.intercept
    assert np.allclose(got.probability.map(lambda v: v[1]).to_numpy(), 1 / (1 + np.exp(-z)))


def test_return_sign_features_need_consecutive_months(spark):
    rows = [("A", "2020-01", 0.1), ("A", "2020-02", -3.0), ("A", "2020-03", 0.2), ("A", "2020-04", -0.1)]
    rows += [("A", "2020-06", 0.3), ("A", "2020-07", 0.1), ("A", "2020-08", 0.1), ("A", "2020-09", None)]
    got = [tuple(r) for r in models.return_sign_features(spark.createDataFrame(rows, RETURN_SCHEMA)).collect()]
    lags = (math.log1p(0.2), -math.log1p(3.0), math.log1p(0.1))
    assert got == [("A", "2020-04", 2020 * 12 + 3, *(pytest.approx(lag, rel=1e-12) for lag in lags), 0.0)]


def test_return_sign_model_without_earlier_months_leaves_rows_unscored(spark):
    rows = [(symbol, f"2020-0{month}", 0.1) for symbol in "AB" for month in range(1, 5)]
    scored = models.return_sign_model(spark.createDataFrame(rows, RETURN_SCHEMA)).collect()
    assert [(row.symbol, row.year_month, row.probability) for row in sorted(scored)] == [("A", "2020-04", None), ("B", "2020-04", None)]


def test_symbol_clusters_recovers_separated_groups(spark):
    rng = np.random.default_rng(11)
    centres = [(0.01, 0.05, 1.0), (0.05, 0.30, 2.5), (-0.02, 0.12, -0.5)]
    rows = []
    for g, (m, v, b) in enumerate(centres):
        for i in range(40):
            rows.append((f"G{g}-{i}", m + rng.normal(0, 0.002), v * math.exp(rng.normal(0, 0.05)), b + rng.normal(0, 0.05)))
    profiles = spark.createDataFrame(rows, "symbol string, mean_return double, volatility double, beta double")
    profiles = profiles.withColumn("log_volatility", F.log("volatility"))
    got = models.symbol_clusters(profiles, k=3).toPandas()
    got["group"] = got.symbol.str[:2]
    assert got.groupby("group").cluster.nunique().max() == 1
    assert got.groupby("cluster").group.nunique().max() == 1
    assert (got.distance >= 0).all() and len(got) == 120


def _brute_anomalies(prices: pd.DataFrame) -> list[tuple]:
    out = []
    for symbol, g in prices.sort_values("trade_date").groupby("symbol"):
        p = g.adj_close.to_numpy(float)
        dates = g.trade_date.tolist()
        for i in range(len(p)):
            prev = p[i - 1] if i > 0 else None
            nxt = p[i + 1] if i + 1 < len(p) else None
            recent = sorted(x for x in p[max(0, i - models.HISTORY_DAYS) : i] if x > 0)
            ref = None
            if recent:
                k = len(recent)
                ref = (recent[(k + 1) // 2 - 1] + recent[k // 2]) / 2
            has_ref = len(recent) >= models.MIN_HISTORY_DAYS and ref is not None and ref > 0
            ratio = p[i] / ref if has_ref and p[i] > 0 else None
            f = models.SPIKE_FACTOR
            reason = None
            if p[i] <= 0:
                reason = models.ZERO_PRICE
            elif prev and nxt and prev > 0 and nxt > 0 and (
                (p[i] >= prev * f and p[i] >= nxt * f) or (p[i] * f <= prev and p[i] * f <= nxt)
            ):
                reason = models.ISOLATED_SPIKE
            elif ratio is not None and (ratio >= models.JUMP_FACTOR or ratio <= 1 / models.JUMP_FACTOR):
                reason = models.HISTORY_JUMP
            if reason:
                out.append((symbol, dates[i], p[i], prev, nxt, ref if has_ref else None, ratio, reason))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_anomalies_match_brute_force(spark, data_root, folder):
    prices = reports.read_prices(spark, f"{data_root}/{folder}")
    expected = _brute_anomalies(prices.toPandas())
    assert expected
    assert_same_rows([tuple(r) for r in models.price_anomalies(prices).collect()], expected)


def test_price_anomalies_small_series(spark):
    day = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(12)]
    prices = [10, 10.5, 0, 10.2, 40, 10.1, 10, 10.3, 60, 61, 59, 60]
    df = spark.createDataFrame([("X", d, float(p)) for d, p in zip(day, prices)], "symbol string, trade_date date, adj_close double")
    got = {(r.trade_date.day, r.reason) for r in models.price_anomalies(df).collect()}
    assert got == {(3, "zero_price"), (5, "isolated_spike"), (9, "history_jump"), (10, "history_jump"), (11, "history_jump"), (12, "history_jump")}


def test_symbol_clusters_small_universe(spark):
    schema = "symbol string, mean_return double, volatility double, beta double, log_volatility double"
    one = spark.createDataFrame([("A", 0.01, 0.1, 1.0, math.log(0.1)), ("B", 0.01, 0.1, 1.0, math.log(0.1))], schema)
    got = models.symbol_clusters(one, k=4).collect()
    assert sorted((r.symbol, r.cluster) for r in got) == [("A", 0), ("B", 0)]
    assert models.symbol_clusters(one.limit(0), k=4).count() == 0
