"""Toxicity severity by cumulative-link ordinal regression.

Labels only say whether a text is toxic.  Grades come from them: 0 for clean
texts, and 1 to 3 for toxic ones by how many of their words are typical of
toxic texts, cut at thirds.  One weight per feature is shared by all three
thresholds: P(grade > k) = logistic(score - threshold k).  Features are the
distinct words of a text and their first four letters.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltext.llm.tables import batches_of, rows_of, text_or_empty, unused_name
from voltext.session import stored

EDGES = ".,;:!?\"'()[]{}<>|*_-…«»“”„¿¡"
STEM = 4


def features(text: bytes) -> set[str]:
    words = {word.strip(EDGES) for word in set(text.decode("utf-8", "replace").lower().split())}
    return words | {word[:STEM] + "*" for word in words if len(word) > STEM}


@dataclass
class SeverityModel:
    weights: dict[str, float]
    thresholds: np.ndarray

    def above(self, text: bytes) -> np.ndarray:
        """P(grade > k) for each threshold k."""
        found = self.weights.keys() & features(text)
        score = sum(self.weights[name] for name in found)
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -30, 30)))


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for toxic, text in rows_of(batches, "toxic", "text"):
        counts[toxic].update(features(text))
    schema = pa.schema([("feature", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())])
    rows = ((name, counts[1][name], counts[0][name]) for name in counts[0].keys() | counts[1].keys())
    yield from batches_of(rows, schema)


def _selected(names: set[str]):
    schema = pa.schema([("toxic", pa.int32()), ("found", pa.list_(pa.string()))])
    rows = lambda batches: ((toxic, sorted(names & features(text))) for toxic, text in rows_of(batches, "toxic", "text"))
    return lambda batches: batches_of(rows(batches), schema)


def fit_ordinal(found: list[list[int]], grades: np.ndarray, n_features: int, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of the cumulative-link model, by Adam on
    the penalized likelihood."""
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    col = np.array([i for f in found for i in f], np.int64)
    levels = int(grades.max())
    # Thresholds are the first one plus positive gaps, so they stay in order.
    params = np.r_[np.zeros(n_features), 1.0, np.zeros(levels - 1)]
    mean, square = np.zeros_like(params), np.zeros_like(params)
    logistic = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for step in range(1, steps + 1):
        gaps = np.exp(params[n_features + 1 :])
        thresholds = params[n_features] + np.r_[0.0, np.cumsum(gaps)]
        score = np.bincount(row, params[col], len(found))
        edges = np.c_[np.zeros(len(found)), logistic(thresholds - score[:, None]), np.ones(len(found))]
        slopes = edges * (1 - edges)
        at = np.arange(len(found))
        chance = np.maximum(edges[at, grades + 1] - edges[at, grades], 1e-9)
        upper, lower = slopes[at, grades + 1] / chance, slopes[at, grades] / chance
        by_threshold = np.bincount(grades, lower, levels + 1)[1:] - np.bincount(grades, upper, levels + 1)[:levels]
        by_score = upper - lower
        gradient = np.r_[
            np.bincount(col, by_score[row], n_features) + 0.5 * params[:n_features],
            by_threshold.sum(),
            np.cumsum(by_threshold[::-1])[::-1][1:] * gaps,
        ] / len(found)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        params -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return params[:n_features], params[n_features] + np.r_[0.0, np.cumsum(np.exp(params[n_features + 1 :]))]


def train(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, max_features: int = 4_000) -> SeverityModel:
    """Fit the model on at most ``max_labels`` labelled documents, chosen by a
    hash of their doc_id.  Without both toxic and clean examples, every text
    gets severity 0."""
    chosen = (
        labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    )
    texts = docs.select(F.col("doc_id"), text_or_empty().cast("binary").alias("text"))
    # The chosen labels are bounded, so they can go to every task.
    sample = stored(texts.join(F.broadcast(chosen), "doc_id").select("toxic", "text"), "labelled-sample")
    totals = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return SeverityModel({}, np.array([np.inf]))
    counts = sample.mapInArrow(_feature_counts, "feature string, toxic long, clean long")
    toxic_share, clean_share = (F.sum("toxic") + 0.5) / (totals[1] + 1), (F.sum("clean") + 0.5) / (totals[0] + 1)
    telling = (
        counts.groupBy("feature").agg(F.log(toxic_share / clean_share).alias("odds"), F.sum("toxic").alias("n"))
        .where("n >= 3 AND odds > 1.5").orderBy(F.desc(F.col("odds") * F.sqrt("n")), "feature").limit(max_features)
    )
    names = [row.feature for row in telling.collect()]
    if not names:
        return SeverityModel({}, np.array([np.inf]))
    place = {name: i for i, name in enumerate(names)}
    rows = sample.mapInArrow(_selected(set(names)), "toxic int, found array<string>").collect()
    found, toxic = [[place[name] for name in row.found] for row in rows], np.array([row.toxic for row in rows])
    amount = np.array([len(f) for f in found])
    grades = np.where(toxic == 1, 1 + np.searchsorted(np.quantile(amount[toxic == 1], [1 / 3, 2 / 3]), amount), 0)
    weights, thresholds = fit_ordinal(found, np.unique(grades, return_inverse=True)[1], len(names))
    return SeverityModel(dict(zip(names, weights.tolist())), thresholds)


def _scores(model: SeverityModel):
    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in incoming:
            above = [model.above(text) for (text,) in rows_of([batch], "_bytes")]
            severity = pa.array([float(p.sum()) for p in above], pa.float64())
            toxic = pa.array([bool(p[0] >= 0.5) for p in above], pa.bool_())
            kept = batch.drop_columns(["_bytes"])
            yield pa.RecordBatch.from_arrays([*kept.columns, severity, toxic], names=[*kept.schema.names, "severity", "toxic"])

    return batches


def severity(docs: DataFrame, labels: DataFrame, **bounds: int) -> DataFrame:
    """Per document: doc_id, severity (the expected grade, 0 to 3) and toxic
    (a grade above 0 is at least as likely as not).  Null counts as empty."""
    model = train(docs, labels, **bounds)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().cast("binary").alias("_bytes"))
    return texts.mapInArrow(_scores(model), "doc_id long, severity double, toxic boolean")


def drop_toxic(docs: DataFrame, labels: DataFrame, **bounds: int) -> DataFrame:
    """The documents that are not toxic, unchanged, with all their columns."""
    model = train(docs, labels, **bounds)

    @F.pandas_udf("boolean")
    def is_toxic(texts):
        return texts.map(lambda text: bool(model.above(bytes(text))[0] >= 0.5))

    flag = unused_name(docs, "toxic")
    return docs.withColumn(flag, is_toxic(text_or_empty().cast("binary"))).where(~F.col(flag)).select(*docs.columns)
