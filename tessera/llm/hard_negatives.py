"""Hard negatives: rows of another label that come close to an anchor's positives.

An anchor's positives are the best rows of its own label; a row of another
label is a hard negative for one of them if its score lies within a window
below the positive's.

Anchors and rows are dealt to units of bounded size: a task holds the anchors of
a unit and lets the rows pass in batches. The first pass finds the positives. The
second keeps, for each window, the best rows of other labels in a unit. These
candidates and the positives are sorted by (anchor, falling score, id) while
they are shuffled. One pass over the sorted rows opens a window at each positive
and gives out its negatives, and holds nothing of an anchor but its open windows.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tessera.operators.staging import checkpoint
from tessera.sources.tables import read_table

POSITIVES, NEGATIVES = 5, 3
#: A negative has from 50% to 95% of the positive's score.
LOWEST_PERCENT, HIGHEST_PERCENT = 50, 95
ANCHORS_AT_ONCE = 16_384
ROWS_AT_ONCE, MOST_ROWS_OF_UNIT = 8_192, 1 << 20
#: Scores are taken for so many anchors and rows in one product.
TILE = 1_024
#: Packed keys compare as bytes: whole numbers are moved to be positive.
_MOVED = 1 << 63


def _units(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Every row meets every anchor in one unit; a unit's anchors come before its rows."""
    n_rows, n_anchors = rows.count(), anchors.count()
    groups = n_anchors // ANCHORS_AT_ONCE + 1
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_unit = min(max(n_rows * groups // tasks, ROWS_AT_ONCE), MOST_ROWS_OF_UNIT)
    splits = n_rows // per_unit + 1
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))
    columns = ["vec_id", "label", "vector", "reach"]
    sent = (anchors.select(F.explode(F.transform(every(splits), lambda k: part(groups) * splits + k)).alias("unit"), F.lit(0).alias("is_row"), *columns)
            .unionByName(rows.withColumn("reach", F.lit(None).cast("array<bigint>"))
                         .select(F.explode(F.transform(every(groups), lambda k: k * splits + part(splits))).alias("unit"), F.lit(1).alias("is_row"), *columns)))
    return sent.repartition(groups * splits, "unit").sortWithinPartitions("unit", "is_row")


class _Best:
    """The best rows for each of some lists, of all that have been offered."""

    def __init__(self, lists: int, most: int):
        self.most = most
        self.of, self.ids, self.scores, self.rows = (np.empty(0, np.int64) for _ in range(4))
        self.least = np.full(lists, np.iinfo(np.int64).min)

    def offer(self, of: np.ndarray, ids: np.ndarray, scores: np.ndarray, rows: np.ndarray) -> None:
        of, ids, scores, rows = (np.concatenate(pair) for pair in (
            (self.of, of), (self.ids, ids), (self.scores, scores), (self.rows, rows)))
        order = np.lexsort((ids, -scores, of))
        of = of[order]
        place = np.arange(len(of)) - np.searchsorted(of, of)
        kept = order[place < self.most]
        self.of, self.ids, self.scores, self.rows = of[place < self.most], ids[kept], scores[kept], rows[kept]
        full = place == self.most - 1
        self.least[of[full]] = scores[order[full]]


def _scan(positives: bool, most: int, lowest: int, highest: int):
    """Of the rows of each unit, the best for each anchor, or for each window of it."""

    def found(anchors: dict, best: _Best) -> pa.RecordBatch:
        windows = 1 if positives else anchors["reach"].shape[1]
        of = best.of // windows
        # A row in several windows of an anchor is sent once.
        _, first = np.unique(np.stack([of, best.rows]), axis=1, return_index=True)
        return pa.record_batch({"anchor_id": anchors["ids"][of[first]], "vec_id": best.ids[first], "score": best.scores[first]})

    def offer(anchors: dict, best: _Best, ids, labels, vectors, start: int) -> None:
        # Products of doubles are exact below 2**53.
        exact = (np.abs(anchors["vectors"]).max(initial=0).astype(float) * np.abs(vectors).max(initial=0) * vectors.shape[1]) < 2.0 ** 53
        kind = np.float64 if exact else np.int64
        for a in range(0, len(anchors["ids"]), TILE):
            some = slice(a, a + TILE)
            scores = (anchors["vectors"][some].astype(kind) @ vectors.T.astype(kind)).astype(np.int64)
            same = anchors["labels"][some, None] == labels
            if positives:
                of, row = np.nonzero(same & (anchors["ids"][some, None] != ids) & (scores >= best.least[some, None]))
                best.offer(of + a, ids[row], scores[of, row], row + start)
                continue
            reach = anchors["reach"][some]
            for k in range(reach.shape[1]):
                limit = reach[:, k, None]
                least = best.least[a * reach.shape[1] + k:(a + len(reach)) * reach.shape[1]:reach.shape[1], None]
                # Where there are fewer positives than windows, the limits leave nothing.
                of, row = np.nonzero(~same & (100 * scores <= highest * limit) & (100 * scores >= lowest * limit) & (scores >= least))
                best.offer((of + a) * reach.shape[1] + k, ids[row], scores[of, row], row + start)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, waiting, anchors, best, seen = None, [], None, None, 0
        for batch in batches:
            units, is_row = batch["unit"].to_numpy(), batch["is_row"].to_numpy()
            cuts = np.flatnonzero((np.diff(units) != 0) | (np.diff(is_row) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(units)]):
                if end == start:
                    continue
                if units[start] != unit:
                    if best is not None:
                        yield found(anchors, best)
                    unit, waiting, anchors, best, seen = units[start], [], None, None, 0
                part = batch.slice(start, end - start)
                if not is_row[start]:
                    waiting.append(part)
                    continue
                if not waiting and anchors is None:
                    continue
                if anchors is None:
                    table = pa.Table.from_batches(waiting)
                    anchors = {"ids": table["vec_id"].to_numpy(), "labels": table["label"].to_numpy(),
                               "vectors": np.stack(table["vector"].to_numpy())}
                    if not positives:
                        anchors["reach"] = np.stack(table["reach"].to_numpy())
                    waiting = []
                    best = _Best(len(anchors["ids"]) * (1 if positives else anchors["reach"].shape[1]), most)
                for at in range(0, part.num_rows, TILE):
                    few = part.slice(at, TILE)
                    offer(anchors, best, few["vec_id"].to_numpy(), few["label"].to_numpy(),
                          np.stack(few["vector"].to_numpy(zero_copy_only=False)), seen)
                    seen += few.num_rows
        if best is not None:
            yield found(anchors, best)
    return scan


def _key(anchor: int, score: int, is_negative: int, vec_id: int) -> bytes:
    return struct.pack(">QQBQ", anchor + _MOVED, _MOVED - 1 - score, is_negative, vec_id + _MOVED)


def _windows(negatives: int, lowest: int, highest: int):
    """Go through sorted keys: open a window at each positive, give out the negatives that fall into open ones."""

    def negatives_of(keys: Iterator[tuple[bytes, None]]) -> Iterator[tuple[int, int, int, int, int, int]]:
        anchor, windows = None, []
        for key, _ in keys:
            own, score, is_negative, vec_id = struct.unpack(">QQBQ", key)
            own, score, vec_id = own - _MOVED, _MOVED - 1 - score, vec_id - _MOVED
            if own != anchor:
                anchor, windows = own, []
            if not is_negative:
                windows.append([vec_id, score, 0])
                continue
            for window in windows:
                positive, best, given = window
                if lowest * best <= 100 * score <= highest * best:
                    window[2] += 1
                    yield anchor, positive, given + 1, vec_id, best, score
            windows = [w for w in windows if w[2] < negatives and 100 * score >= lowest * w[1]]
    return negatives_of


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        lowest: int = LOWEST_PERCENT, highest: int = HIGHEST_PERCENT) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels in the window below.

    ``rows`` needs vec_id (long), label (whole number) and vector (array of long,
    all of one length); other columns are ignored. Scores are inner products and
    must stay below 2**56; of equal ones the smaller vec_id comes first. Rows with
    a null in any of the three, or in a vector, take no part. Of anchors that repeat
    a vec_id the one with the smallest label and vector counts; repeated rows each
    take part, but never for the anchor with their own vec_id. Positives without
    negatives in their window, and anchors without positives, have no rows.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    spark = rows.sparkSession
    usable = rows.where("vec_id is not null and label is not null and size(vector) > 0 and not exists(vector, x -> x is null)").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "vector")
    anchors = usable.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("of")).select("vec_id", "of.*")
    pairs = "anchor_id long, vec_id long, score long"
    best = W.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = checkpoint(
        _units(usable, anchors.withColumn("reach", F.lit(None).cast("array<bigint>")))
        .mapInArrow(_scan(True, positives, lowest, highest), pairs)
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).drop("place"), "positives")
    # A limit of -1 stands for a window that isn't there: no score lies between its bounds.
    reach = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list("score"), asc=False).alias("scores")).select(
        F.col("anchor_id").alias("vec_id"),
        F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda k: F.coalesce(F.get("scores", k), F.lit(-1))).alias("reach"))
    others = _units(usable, anchors.join(reach, "vec_id")).mapInArrow(_scan(False, negatives, lowest, highest), pairs)
    keyed = near.withColumn("other", F.lit(0)).unionByName(others.withColumn("other", F.lit(1))).rdd.map(
        lambda row: (_key(row.anchor_id, row.score, row.other, row.vec_id), None))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = keyed.repartitionAndSortWithinPartitions(tasks, lambda key: zlib.crc32(key[:8]))
    return spark.createDataFrame(in_order.mapPartitions(_windows(negatives, lowest, highest)),
                                 "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, in steps of 1/256; one label in seven is moved on as noise."""
    rows = read_table(spark, tables_dir, "embeddings").where(
        "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))").select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return mine_hard_negatives(rows, F.col("vec_id") % 50 == 0)
