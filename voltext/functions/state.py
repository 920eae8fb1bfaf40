"""Per-symbol state functions for ``applyInPandasWithState``.

The state of one symbol is its month endpoints: for every calendar month
the first and last trade day seen so far and their prices.  A symbol has at
most one entry per calendar month, so the state is bounded by the calendar
no matter how many lines arrive.

Like :mod:`voltext.functions.kernels`, this module needs only numpy and
pandas and is pickled by value.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENDPOINT_STATE_SCHEMA = (
    "months array<int>, first_day array<int>, first_close array<double>, "
    "last_day array<int>, last_close array<double>"
)
WATERMARK_STATE_SCHEMA = ENDPOINT_STATE_SCHEMA + ", late_months array<int>, late_counts array<bigint>, max_day int"
VOLATILITY_OUTPUT_SCHEMA = "symbol string, volatility double, eligible boolean"
WATERMARK_OUTPUT_SCHEMA = "symbol string, year_month string, monthly_return double, n_late bigint, late_lines array<struct<file_name:string,line_no:bigint>>"

_EPOCH = np.datetime64("1970-01-01", "D")
#: An epoch day before every trade day: nothing has arrived yet.
NO_DAY = -(10**9)


def _month_of(days: np.ndarray) -> np.ndarray:
    """Running month number (year * 12 + month - 1) of epoch days."""
    months = (_EPOCH + days.astype("timedelta64[D]")).astype("datetime64[M]").astype(np.int64)
    return months + 1970 * 12


def _month_label(month: int) -> str:
    return f"{month // 12:04d}-{month % 12 + 1:02d}"


def _load(state) -> dict[int, list]:
    if not state.exists:
        return {}
    saved = state.get
    return {
        int(m): [int(fd), float(fc), int(ld), float(lc)]
        for m, fd, fc, ld, lc in zip(saved[0], saved[1], saved[2], saved[3], saved[4])
    }


def _merge(book: dict[int, list], month: int, first: tuple, last: tuple) -> None:
    """Fold one month's endpoints ``(day, price)`` into the book; on equal
    days the larger price wins at both ends."""
    entry = book.get(month)
    if entry is None:
        book[month] = [first[0], first[1], last[0], last[1]]
        return
    if first[0] < entry[0] or (first[0] == entry[0] and first[1] > entry[1]):
        entry[0], entry[1] = first
    if last[0] > entry[2] or (last[0] == entry[2] and last[1] > entry[3]):
        entry[2], entry[3] = last


def _fold(book: dict[int, list], days: np.ndarray, prices: np.ndarray) -> None:
    """Fold observations into the book a month at a time: the observations
    are first reduced to each month's endpoints with vectorized sorts, so the
    Python loop runs over months, never over lines."""
    if len(days) == 0:
        return
    days, prices = days.astype(np.int64), prices.astype("float64")
    months = _month_of(days)
    ends = []
    for day_order in (days, -days):
        order = np.lexsort((-prices, day_order, months))
        found, at = np.unique(months[order], return_index=True)
        ends.append(zip(days[order][at].tolist(), prices[order][at].tolist()))
    for month, first, last in zip(found.tolist(), *ends):
        _merge(book, month, first, last)


def _month_end_days(months: np.ndarray) -> np.ndarray:
    """Epoch day of the last day of each running month number."""
    starts = (months - 1970 * 12 + 1).astype("datetime64[M]").astype("datetime64[D]")
    return (starts - _EPOCH).astype(np.int64) - 1


def _return(entry: list) -> float | None:
    first, last = entry[1], entry[3]
    return None if first == 0 else (last - first) / first


def _endpoint_state(book: dict[int, list]) -> tuple:
    months = sorted(book)
    return (
        months,
        [book[m][0] for m in months],
        [book[m][1] for m in months],
        [book[m][2] for m in months],
        [book[m][3] for m in months],
    )


def round9(value: float) -> float:
    """Half-to-even rounding to nine decimals of the value's shortest decimal
    text, the way Spark's ``bround`` rounds a double."""
    return float(Decimal(repr(value)).quantize(Decimal("1e-9"), rounding=ROUND_HALF_EVEN))


def symbol_volatility(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Update one symbol's month endpoints with newly arrived valid lines
    (``trade_day`` as epoch days, ``adj_close``) and emit its current
    eligibility and rounded volatility."""
    book = _load(state)
    for pdf in batches:
        _fold(book, pdf["trade_day"].to_numpy(), pdf["adj_close"].to_numpy())
    state.update(_endpoint_state(book))
    rets = [_return(book[m]) for m in sorted(book)]
    volatility = None
    if len(rets) >= 2 and all(r is not None for r in rets):
        values = np.array(rets, dtype="float64")
        sd = 0.0 if values.min() == values.max() else float(values.std(ddof=1))
        if np.isfinite(sd) and sd > 0:
            volatility = round9(sd)
    yield pd.DataFrame({"symbol": [key[0]], "volatility": [volatility], "eligible": [volatility is not None]})


def watermarked_returns(lateness_days: int):
    """State function for monthly returns under a per-symbol watermark.

    Lines are processed in arrival order, lines of one arrival instant
    together.  The watermark is the latest trade day among the symbol's
    lines received strictly earlier, minus ``lateness_days``; a line whose
    trade month ends before the watermark is dropped and counted as late.
    Emits every month touched in this batch with its return from the kept
    lines, its count of dropped lines and the lines dropped in this batch.
    """

    def update(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        book = _load(state)
        late: dict[int, int] = {}
        max_day = None
        dropped: dict[int, list[dict]] = {}
        if state.exists:
            saved = state.get
            late = {int(m): int(n) for m, n in zip(saved[5], saved[6])}
            max_day = None if saved[7] is None else int(saved[7])
        # A micro-batch's lines of one symbol are bounded by the trigger size
        # (files or bytes per trigger); arrival order needs them together.
        parts = list(batches)
        rows = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
        names, line_nos = rows["file_name"].to_numpy(dtype=object), rows["line_no"].to_numpy()
        # Copies of a line share their arrival instant, so they arrive in the
        # same batch and are dropped here.
        lines = dict(zip(zip(names.tolist(), line_nos.tolist()), range(len(rows))))
        once = np.fromiter(lines.values(), dtype=np.int64, count=len(lines))
        days, prices, arrived = (rows[c].to_numpy()[once] for c in ("trade_day", "adj_close", "received_at"))
        names, line_nos, months = names[once], line_nos[once], _month_of(days)
        touched = set(months.tolist())
        # A line is late if lines of earlier instants had moved the newest day too far on.
        start = NO_DAY if max_day is None else max_day
        instants, at = np.unique(arrived, return_inverse=True)
        newest = np.full(len(instants) + 1, start, dtype=np.int64)
        np.maximum.at(newest, at + 1, days)
        newest = np.maximum.accumulate(newest)
        kept = _month_end_days(months) >= newest[at] - lateness_days
        for m, name, line_no in zip(months[~kept].tolist(), names[~kept], line_nos[~kept].tolist()):
            late[m] = late.get(m, 0) + 1
            dropped.setdefault(m, []).append({"file_name": name, "line_no": line_no})
        _fold(book, days[kept], prices[kept])
        max_day = int(newest[-1])
        late_months = sorted(late)
        state.update(_endpoint_state(book) + (late_months, [late[m] for m in late_months], max_day))
        out = sorted(touched)
        yield pd.DataFrame(
            {
                "symbol": [key[0]] * len(out),
                "year_month": [_month_label(m) for m in out],
                "monthly_return": [_return(book[m]) if m in book else None for m in out],
                "n_late": [late.get(m, 0) for m in out],
                "late_lines": [dropped.get(m, []) for m in out],
            }
        )

    return update
