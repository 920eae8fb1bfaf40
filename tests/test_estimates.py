"""Reports without reference SQL, checked against brute-force versions
(pandas) or against the error bounds their estimators promise."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd

from voltext.operators import market
from voltext.plans import reports

SEPARATORS = re.compile(r"[ \t\n\r\f]+")


def _words(spark, tables):
    lines = spark.read.parquet(f"{tables}/text_lines.parquet").toPandas().drop_duplicates(["file_name", "line_no"])
    return Counter(w for line in lines["line"] for w in SEPARATORS.split(line) if w)


def test_word_count_casefold_matches_brute_force(spark, sf001):
    expected = Counter()
    for word, n in _words(spark, sf001).items():
        expected[word.replace("Σ", "σ").lower()] += n
    got = {r.word: r.n for r in reports.word_count_casefold(spark, sf001).collect()}
    assert got == dict(expected)


def test_approx_words_within_their_bounds(spark, sf001):
    exact = _words(spark, sf001)
    n_words = reports.approx_distinct_words(spark, sf001).first().n_words
    assert abs(n_words - len(exact)) <= 0.02 * len(exact)
    total = sum(exact.values())
    top = reports.approx_top_words(spark, sf001).collect()
    assert len(top) == 100
    for r in top:
        assert exact[r.word] - total / 20_001 <= r.n_est <= exact[r.word]
    true_top = {w for w, _ in exact.most_common(20)}
    assert true_top <= {r.word for r in top}


def _returns(spark, tables):
    return reports.monthly_returns(spark, tables).toPandas().dropna(subset=["monthly_return"])


def test_robust_volatility_matches_brute_force(spark, sf001):
    expected = {}
    # A symbol with an undefined (NULL) monthly return is skipped whole.
    for symbol, g in reports.monthly_returns(spark, sf001).toPandas().groupby("symbol"):
        if g.monthly_return.isna().any() or len(g) < 3:
            continue
        values = g.monthly_return.to_numpy(float)
        kept = values
        while True:
            out = np.abs(kept - kept.mean()) > 3 * kept.std(ddof=1)
            if out.sum() == 0 or len(kept) - out.sum() < 3:
                break
            kept = kept[~out]
        expected[symbol] = (len(kept), len(values) - len(kept), float(kept.std(ddof=1)))
    got = {r.symbol: (r.n_kept, r.n_removed, r.volatility) for r in reports.robust_volatility(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for s, (k, rm, v) in expected.items():
        assert got[s][:2] == (k, rm) and np.isclose(got[s][2], v, rtol=1e-9, atol=1e-15)


def _brute_pairs(rets: pd.DataFrame, min_months: int, threshold: float) -> dict:
    wide = rets.pivot_table(index="year_month", columns="symbol", values="monthly_return", aggfunc="first")
    out = {}
    cols = sorted(wide.columns)
    for i, a in enumerate(cols):
        for b in cols[i + 1 :]:
            both = wide[[a, b]].dropna()
            if len(both) < min_months or both[a].std() == 0 or both[b].std() == 0:
                continue
            c = float(np.corrcoef(both[a], both[b])[0, 1])
            if c >= threshold:
                out[(a, b)] = (len(both), c)
    return out


def test_correlation_pairs_and_groups_match_brute_force(spark, sf001):
    rets_df = reports.monthly_returns(spark, sf001)
    rets = _returns(spark, sf001)
    expected = _brute_pairs(rets, 24, 0.3)
    assert expected
    pairs = market.return_correlation_pairs(rets_df, min_months=24, threshold=0.3)
    got = {(r.symbol_a, r.symbol_b): (r.n_months, r.correlation) for r in pairs.collect()}
    assert got.keys() == expected.keys()
    for key, (n, c) in expected.items():
        assert got[key][0] == n and np.isclose(got[key][1], c, rtol=1e-9)
    # Groups are the connected components of the pair graph.
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in expected:
        parent[find(a)] = find(b)
    components = {}
    for s in parent:
        components.setdefault(find(s), set()).add(s)
    groups = market.connected_groups(pairs).collect()
    by_group = {}
    for r in groups:
        by_group.setdefault(r.group_id, set()).add(r.symbol)
    assert sorted(map(sorted, by_group.values())) == sorted(map(sorted, components.values()))
    assert all(r.group_size == len(by_group[r.group_id]) for r in groups)


def _rank_ok(values: np.ndarray, q: float, p: float, slack: int) -> bool:
    values = np.sort(values)
    target = int(np.ceil(p * len(values)))
    lo = np.searchsorted(values, q, side="left") + 1
    hi = np.searchsorted(values, q, side="right")
    return lo - slack <= target <= hi + slack


def test_approx_quantiles_within_rank_error(spark, sf001):
    vols = np.array([r.volatility for r in reports.eligible_volatility(spark, sf001).collect()])
    rows = reports.approx_volatility_quantiles(spark, sf001).collect()
    assert rows and all(_rank_ok(vols, r.volatility, r.p, 1 + len(vols) // 10_000) for r in rows)
    rets = _returns(spark, sf001)
    by_month = {m: g.monthly_return.to_numpy(float) for m, g in rets.groupby("year_month")}
    for r in reports.approx_monthly_return_quantiles(spark, sf001).collect():
        values = by_month[r.year_month]
        assert r.n_symbols == len(values)
        assert _rank_ok(values, r.median_return, 0.5, 1) and _rank_ok(values, r.p90_return, 0.9, 1)
