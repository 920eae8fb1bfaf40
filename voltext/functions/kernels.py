"""Pandas functions that Spark runs inside tasks (``applyInPandas`` and
``mapInPandas``).

They are used only where built-in expressions cannot state the work: an
iterative per-group trim, blocked all-pairs correlation, and a bounded
heavy-hitter summary.  Each sees one bounded group or one stream of Arrow
batches, never a whole table.

The module depends on numpy and pandas only and is pickled by value, so
executors can run these functions without the package being installed on
their Python path.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def trim_outliers(pdf: pd.DataFrame) -> pd.DataFrame:
    """One symbol's returns: drop all returns more than three sample standard
    deviations from the mean at once, and repeat while at least three would
    remain.  Returns the kept and removed counts and the kept volatility."""
    values = pdf["monthly_return"].to_numpy(dtype="float64")
    kept = values
    while True:
        mean = kept.mean()
        sd = kept.std(ddof=1)
        out = np.abs(kept - mean) > 3 * sd
        n_out = int(out.sum())
        if n_out == 0 or len(kept) - n_out < 3:
            break
        kept = kept[~out]
    return pd.DataFrame(
        {
            "symbol": [pdf["symbol"].iloc[0]],
            "n_kept": [len(kept)],
            "n_removed": [len(values) - len(kept)],
            "volatility": [float(kept.std(ddof=1))],
        }
    )


def pair_correlations(min_months: int, threshold: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Kernel for one block pair of centred monthly return series.

    The group holds rows ``symbol, m, x, block, pair_lo, pair_hi`` for the
    symbols of blocks ``pair_lo`` and ``pair_hi``.  With the series as a
    matrix (missing months as 0 plus a presence mask), the count, sums,
    sums of squares and cross products over the common months of every
    pair are six matrix products.  Pairs with enough common months are returned
    if their correlation reaches the threshold or is numerically doubtful; the
    caller measures them exactly.
    """

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"symbol_a": pd.Series(dtype=object), "symbol_b": pd.Series(dtype=object)})
        left_block, right_block = int(pdf["pair_lo"].iloc[0]), int(pdf["pair_hi"].iloc[0])
        wide = pdf.pivot_table(index="symbol", columns="m", values="x", aggfunc="first")
        blocks = pdf.drop_duplicates("symbol").set_index("symbol")["block"].reindex(wide.index)
        symbols = wide.index.to_numpy(dtype=object)
        x = wide.to_numpy(dtype="float64")
        present = ~np.isnan(x)
        x0 = np.where(present, x, 0.0)
        mask = present.astype("float64")
        a_idx = np.flatnonzero((blocks == left_block).to_numpy())
        b_idx = np.flatnonzero((blocks == right_block).to_numpy())
        if len(a_idx) == 0 or len(b_idx) == 0:
            return empty
        xa, xb = x0[a_idx], x0[b_idx]
        ma, mb = mask[a_idx], mask[b_idx]
        n = ma @ mb.T
        sx = xa @ mb.T
        sy = ma @ xb.T
        sxx = (xa * xa) @ mb.T
        syy = ma @ (xb * xb).T
        sxy = xa @ xb.T
        with np.errstate(divide="ignore", invalid="ignore"):
            vx = n * sxx - sx * sx
            vy = n * syy - sy * sy
            corr = (n * sxy - sx * sy) / np.sqrt(vx * vy)
        # Sums of squares cannot tell a very small variance from none, so such
        # pairs are passed on; all-zero returns have none for certain.
        doubtful = ((vx <= 1e-9 * n * sxx) | (vy <= 1e-9 * n * syy)) & (sxx > 0) & (syy > 0)
        ok = (n >= min_months) & ((corr >= threshold) | doubtful)
        ia, ib = np.nonzero(ok)
        sa, sb = symbols[a_idx[ia]], symbols[b_idx[ib]]
        keep = sa != sb
        sa, sb = sa[keep], sb[keep]
        if len(sa) == 0:
            return empty
        first = np.array([min(p, q) for p, q in zip(sa, sb)], dtype=object)
        second = np.array([max(p, q) for p, q in zip(sa, sb)], dtype=object)
        return pd.DataFrame({"symbol_a": first, "symbol_b": second}).drop_duplicates()

    return kernel


def misra_gries(capacity: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per-partition heavy-hitter summary with at most ``capacity`` counters.

    Each Arrow batch of words is counted exactly and merged into the
    summary; when the summary outgrows ``capacity`` every counter drops by
    the (capacity+1)-th largest count and non-positive counters go.  Each
    estimate undercounts its word's occurrences in the partition by at most
    (partition tokens) / (capacity + 1).
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["word"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        yield pd.DataFrame({"word": summary.index.astype(object), "n": summary.to_numpy(dtype="int64")})

    return summarize
