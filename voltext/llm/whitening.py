"""Whitening of embeddings with an exact, bit-sliced scatter matrix.

Each entry becomes a whole number.  A block of rows is stored by bit planes:
one plane holds the same bit of one dimension for all rows of the block,
packed into words.  The product sum of two dimensions is then the sum, over
all pairs of their planes, of the set bits that both planes share, weighted by
the planes' powers of two.  The sums are exact whole numbers, so they can be
added up in any order and centred without loss; only the eigenvectors of the
centred matrix and the projections are floating-point numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, SHIFT = 1024, 100_000
#: Entries beyond this are taken as this, so that a shifted entry fits 62 bits.
LARGEST = 2.0**51
BLOCK_ROWS = 1 << 16
#: Sums travel in parts of so many bits, so that adding up any number of them
#: stays within a long.
PART_BITS, PARTS = 40, [f"part_{k}" for k in range(4)]
SUMS = pa.schema([("dimensions", pa.int32()), ("cell", pa.int32()), *((name, pa.int64()) for name in PARTS)])


def whole_numbers(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The usable vectors of a batch as matrices of whole numbers, one for
    each length of vector, with the places of their rows."""
    vectors = batch.column("embedding")
    lengths = np.diff(vectors.offsets.to_numpy()) * ~np.asarray(vectors.is_null())
    values = vectors.flatten().to_numpy(zero_copy_only=False)  # a null entry reads as NaN
    starts = np.r_[0, np.cumsum(lengths)]
    for length in np.unique(lengths[lengths > 0]):
        places = np.flatnonzero(lengths == length)
        matrix = values[starts[places][:, None] + np.arange(length)]
        usable = np.isfinite(matrix).all(axis=1)
        scaled = np.floor(np.clip(matrix[usable], -LARGEST, LARGEST) * SCALE)
        yield places[usable], scaled.astype(np.int64) + SHIFT


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bits, dimensions and packed words of the columns of non-negative numbers."""
    rows, dimensions = values.shape
    planes = np.zeros((int(values.max()).bit_length(), dimensions, -(-rows // 64) * 8), np.uint8)
    for bit, plane in enumerate(planes):
        packed = np.packbits((values >> bit & 1).astype(bool), axis=0)
        plane[:, : len(packed)] = packed.T
    return planes.view(np.uint64)


def scatter(values: np.ndarray) -> np.ndarray:
    """The exact product sums of all pairs of columns, as Python integers.  The
    last row and column hold the columns' sums and the number of rows."""
    rows, dimensions = values.shape
    least = values.min(axis=0)
    planes = bit_planes(values - least)
    fits = 2 * len(planes) + rows.bit_length() < 62
    shared = np.zeros((dimensions, dimensions), np.int64 if fits else object)
    for bit, of_bit in enumerate(planes):
        for other_bit, of_other in enumerate(planes):
            weight = 1 << bit + other_bit
            for column in range(dimensions):
                common = np.bitwise_count(of_bit[column] & of_other[column:]).sum(axis=1, dtype=np.int64)
                shared[column, column:] += common.astype(shared.dtype) * weight
    shared = np.triu(shared).astype(object)
    offset, sums = least.astype(object), (values - least).sum(axis=0, dtype=object)
    whole = np.zeros((dimensions + 1, dimensions + 1), object)
    whole[:-1, :-1] = np.triu(shared + np.outer(offset, sums) + np.outer(sums, offset) + rows * np.outer(offset, offset))
    whole[:-1, -1] = sums + rows * offset
    whole[-1, -1] = rows
    return whole


def _scatter_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[int, list[np.ndarray]] = {}
    totals: dict[int, np.ndarray] = {}

    def add(length: int) -> None:
        totals[length] = totals.get(length, 0) + scatter(np.concatenate(held.pop(length)))

    for batch in batches:
        for _, values in whole_numbers(batch):
            length = values.shape[1]
            if len(values):
                held.setdefault(length, []).append(values)
                if sum(map(len, held[length])) >= BLOCK_ROWS:
                    add(length)
    for length in list(held):
        add(length)
    for length, total in totals.items():
        upper = total[np.triu_indices(length + 1)]
        parts = [[value >> PART_BITS * k & (1 << PART_BITS) - 1 for value in upper] for k in range(len(PARTS) - 1)]
        parts.append([value >> PART_BITS * (len(PARTS) - 1) for value in upper])
        columns = [np.full(len(upper), length), np.arange(len(upper)), *parts]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SUMS)], schema=SUMS)


@dataclass
class Whitening:
    """What the fit leaves: the number of vectors, the exact sums of their
    entries, and the components by falling variance."""

    rows: int
    sums: list[int]
    projection: np.ndarray
    explained: list[float | None]
    identity_error: float | None


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Exact scatter of all usable vectors, centred as whole numbers, and its
    leading eigenvectors.  The driver receives one row per pair of dimensions."""
    sums = vectors.mapInArrow(_scatter_sums, "dimensions int, cell int, " + ", ".join(f"{name} long" for name in PARTS))
    totals = sums.groupBy("dimensions", "cell").agg(*(F.sum(name).alias(name) for name in PARTS)).toArrow().to_pylist()
    cells: dict[int, dict[int, int]] = {}
    for row in totals:
        value = sum(row[name] << PART_BITS * k for k, name in enumerate(PARTS))
        cells.setdefault(row["dimensions"], {})[row["cell"]] = value
    if not cells:
        return None
    length, upper = max(cells.items(), key=lambda item: (item[1][len(item[1]) - 1], item[0]))
    whole = np.zeros((length + 1, length + 1), object)
    whole[np.triu_indices(length + 1)] = [upper[k] for k in range(len(upper))]
    products, column_sums, rows = whole[:-1, :-1], whole[:-1, -1], whole[-1, -1]
    products = products + np.triu(products, 1).T
    # Python divides whole numbers of any size with a single rounding.
    covariance = ((rows * products - np.outer(column_sums, column_sums)) / rows**2).astype(float)
    variances, directions = np.linalg.eigh(covariance)
    leading = np.argsort(-variances, kind="stable")[:components]
    variances, directions, total = variances[leading], directions[:, leading], float(np.trace(covariance))
    varied = variances > length * np.finfo(float).eps * max(variances.max(), 0)
    projection = np.full(directions.shape, np.nan)
    projection[:, varied] = directions[:, varied] / np.sqrt(variances[varied])
    kept = projection[:, varied]
    error = float(np.abs(kept.T @ covariance @ kept - np.eye(kept.shape[1])).max()) if varied.any() else None
    explained = [float(max(v, 0) / total) if total else None for v in variances]
    return Whitening(rows, list(column_sums), projection, explained, error)


def _deviations(values: np.ndarray, fitted: Whitening, centred: np.ndarray) -> pa.Array:
    # Arithmetic modulo 2**64 is exact wherever the result fits a long.
    sums = np.array([total % 2**64 for total in fitted.sums], np.uint64).view(np.int64)
    with np.errstate(over="ignore"):
        exact = ((values * np.int64(fitted.rows) - sums) ** 2).sum(axis=1)
    return pa.array(exact, mask=(centred**2).sum(axis=1) * float(fitted.rows) ** 2 >= 2.0**63)


def _project(fitted: Whitening, schema: pa.Schema):
    means = np.array([total / fitted.rows for total in fitted.sums])
    components = len(fitted.explained)

    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in incoming:
            for places, values in whole_numbers(batch):
                if values.shape[1] != len(means) or not len(values):
                    continue
                centred = values - means
                whitened = (centred @ fitted.projection).ravel()
                each = np.repeat(np.arange(len(values)), components)
                columns = [
                    batch.column("vec_id").take(pa.array(places[each])),
                    np.tile(np.arange(1, components + 1), len(values)),
                    np.full(len(each), fitted.rows),
                    _deviations(values, fitted, centred).take(pa.array(each)),
                    pa.array(whitened, mask=np.isnan(whitened)),
                    fitted.explained * len(values),
                    [fitted.identity_error] * len(each),
                ]
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema
                )

    return batches


def whiten(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """Project every vector on the leading principal components of all, each
    scaled to unit variance.

    An entry c counts as the whole number floor(1024 * c) + 100,000.  Returns
    one row per usable vector and component: vec_id, component (from 1, by
    falling variance), n (vectors fitted), deviation (the exact squared
    distance from the mean, times n squared; null where a long can't hold it),
    whitened, explained (the component's share of all variance) and
    identity_error (largest deviation of the whitened values' covariance from
    the identity, from the exact covariance of the vectors).

    Vectors that are null or empty, or hold null or non-finite entries, are
    left out, and so are those of another length than most vectors have.
    Repeated rows count each time.  A component without variance has null as
    its whitened values.  Entries beyond 2**51 are taken as 2**51.  All other
    columns are left behind; an empty table gives no rows.
    """
    vectors = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    vectors = vectors.withColumn("vec_id", F.col("vec_id").cast("long"))
    fitted = fit(vectors, components)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)
    types = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64()}
    arrow = pa.schema([(name, types[kind]) for name, kind in (field.split() for field in schema.split(", "))])
    return vectors.mapInArrow(_project(fitted, arrow), schema)
