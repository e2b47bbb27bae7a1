"""Text quality from document statistics, by gradient-boosted trees.

Trees are grown on histograms of the statistics and kept as flat arrays, so a
batch of documents goes down all of them with a few NumPy operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labelled import fold, training_sample
from tessera.llm.text_arrays import LOWER, shingle_sets, span_hashes, text_blocks, word_spans
from tessera.operators.staging import checkpoint
from tessera.sources.tables import read_table

FOLDS, HELD_OUT, THRESHOLD = 4, 2, 0.7
#: Labelled documents that the trees are fitted on, at most.
SAMPLE = 20_000
BINS, DEPTH, TREES, RATE, LEAST_WEIGHT = 64, 4, 80, 0.15, 1.0

_BYTE_CLASSES = {
    "upper": range(65, 91), "digits": range(48, 58), "beyond_ascii": range(128, 256), "lines": [10],
    "stops": [46, 44], "marks": [b for b in range(33, 127) if not chr(b).isalnum() and b not in (44, 46)]}


def document_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics for each document of a block; all zero for an empty text."""
    size = np.maximum(np.diff(offsets), 1)
    columns = [np.log1p(np.diff(offsets))]
    for members in _BYTE_CLASSES.values():
        table = np.zeros(256, dtype=np.int64)
        table[list(members)] = 1
        sums = np.concatenate(([0], np.cumsum(table[data])))
        columns.append((sums[offsets[1:]] - sums[offsets[:-1]]) / size)
    starts, ends, _ = word_spans(data, offsets)
    first = np.searchsorted(starts, offsets)
    words = np.maximum(np.diff(first), 1)
    lengths = np.concatenate(([0], np.cumsum(ends - starts)))
    squares = np.concatenate(([0], np.cumsum((ends - starts) ** 2)))
    hashes = span_hashes(LOWER[data], starts, ends)
    distinct = [len(np.unique(hashes[a:b])) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
    runs = [len(s) for s in shingle_sets(data, offsets, 3)]
    mean = (lengths[first[1:]] - lengths[first[:-1]]) / words
    columns += [mean, (squares[first[1:]] - squares[first[:-1]]) / words - mean ** 2,
                np.array(distinct) / words, np.array(runs) / words, np.log1p(np.diff(first))]
    return np.stack(columns, axis=1).astype(np.float64)


@dataclass
class Trees:
    """Complete binary trees as arrays: split statistic and threshold by node, value by leaf."""

    split: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        inner = self.split.shape[1]
        for split, threshold, value in zip(self.split, self.threshold, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range((inner + 1).bit_length() - 1):
                node = 2 * node + 1 + (x[rows, split[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def grow_trees(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH, rate: float = RATE) -> Trees:
    """Fit trees to labels 0 and 1 by gradient boosting on histograms of each statistic."""
    if not len(y) or y.min() == y.max():
        even = np.zeros((0, 2 ** depth - 1))
        return Trees(even.astype(int), even, even, 0.0 if not len(y) else 4.0 * (2 * float(y[0]) - 1))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], axis=1)
    rate_of_ones = y.mean()
    start = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    total, inner = np.full(len(y), start), 2 ** depth - 1
    splits, thresholds, values = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        split, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            base, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-9)
            for f, e in enumerate(edges):
                if not len(e):
                    continue
                cell = (node - base) * BINS + binned[:, f]
                g, h = (np.bincount(cell, v, width * BINS).reshape(width, BINS) for v in (gradient, weight))
                gl, hl = g.cumsum(axis=1)[:, :len(e)], h.cumsum(axis=1)[:, :len(e)]
                gt, ht = g.sum(axis=1)[:, None], h.sum(axis=1)[:, None]
                gain = gl ** 2 / (hl + 1) + (gt - gl) ** 2 / (ht - hl + 1) - gt ** 2 / (ht + 1)
                gain[(hl < LEAST_WEIGHT) | (ht - hl < LEAST_WEIGHT)] = 0
                at = gain.argmax(axis=1)
                better = gain[np.arange(width), at] > best
                best[better] = gain[np.arange(width), at][better]
                split[base:base + width][better] = f
                threshold[base:base + width][better] = e[at[better]]
            node = 2 * node + 1 + (x[np.arange(len(y)), split[node]] > threshold[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        total += value[leaf]
        splits.append(split), thresholds.append(threshold), values.append(value)
    return Trees(np.array(splits), np.array(thresholds), np.array(values), start)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [document_statistics(data, offsets) for _, data, offsets in text_blocks(batch["text"])]
        flat = np.concatenate(rows) if rows else np.empty((0, 1))
        lists = pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1], flat.ravel())
        yield pa.record_batch([batch["doc_id"], lists], names=["doc_id", "statistics"])


def _scored(docs: DataFrame, labels: DataFrame, sample: int) -> tuple[DataFrame, bool]:
    """The result of ``score_quality``, and whether the labels tell good documents from poor ones."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = checkpoint(texts.mapInArrow(_statistics, "doc_id long, statistics array<double>"), "statistics")
    known = training_sample(rows, labels, "quality", FOLDS, HELD_OUT, sample).toPandas()
    model = grow_trees(np.stack(known["statistics"]) if len(known) else np.empty((0, 1)), known["label"].to_numpy(np.float64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["statistics"].flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.record_batch([batch["doc_id"], pa.array(model.scores(x))], names=["doc_id", "score"])

    scores = rows.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
    return scores, known["label"].nunique() == 2


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Score each whole text of ``docs`` (doc_id, text) by what ``labels`` (doc_id, quality) calls good.

    Labels of the held-out fold are never learned from, and at most ``sample``
    others are. Returns one row per row: doc_id, held_out, score (0 to 1) and
    predicted (1 from a score of 0.7). Null and empty texts get the score of a
    text without words. Without labels every score is 0.5.
    """
    return _scored(docs, labels, sample)[0]


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't predicted to be poor; rows without doc_id stay.

    All rows stay where the labels don't have both good and poor documents to learn from.
    """
    scores, learned = _scored(docs, labels, SAMPLE)
    if not learned:
        return docs
    poor = scores.where("predicted = 0").select("doc_id").distinct()
    return docs.join(poor, "doc_id", "left_anti").select(docs.columns)
