"""Hard negatives against a plain search through all rows."""

import random

from pyspark.sql import functions as F

from tessera.llm.hard_negatives import embedding_hard_negatives, mine_hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, unit string"


def plain(rows, is_anchor, positives=5, negatives=3, lowest=50, highest=95):
    rows = [r[:3] for r in rows if None not in r[:3] and None not in r[2]]
    out = []
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [(i, s) for s, i, other in scored if other != label and -lowest * score <= -100 * s <= -highest * score]
            out += [(anchor, positive, k + 1, i, -score, -s) for k, (i, s) in enumerate(near[:negatives])]
    return sorted(out)


def found(df):
    return sorted(tuple(row) for row in df.collect())


def test_random_vectors_with_ties_and_odd_rows(spark):
    pick = random.Random(5)
    rows = [(i - 40, pick.randrange(3), [pick.randrange(-3, 9) for _ in range(4)], "u") for i in range(400)]
    rows += [(900, None, [1, 2, 3, 4], "u"), (901, 1, None, "u"), (902, 1, [1, None, 3, 4], "u"), (None, 1, [1, 2, 3, 4], None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert found(mine_hard_negatives(table, F.col("vec_id") % 7 == 0)) == plain(rows, lambda i: i % 7 == 0)
    assert found(mine_hard_negatives(table, F.col("vec_id") % 9 == 0, 2, 6, 10, 100)) == plain(
        rows, lambda i: i % 9 == 0, 2, 6, 10, 100)


def test_one_label_holds_most_rows(spark):
    rows = [(i, 0 if i % 20 else 1, [i % 13, i % 7, 1], "u") for i in range(3000)]
    assert found(mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 500 == 0)) == plain(
        rows, lambda i: i % 500 == 0)


def test_repeated_rows(spark):
    rows = [(1, 0, [10], "u"), (1, 0, [10], "u"), (2, 0, [10], "u"), (3, 1, [8], "u"), (3, 1, [8], "u")]
    assert found(mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 1)) == [
        (1, 2, 1, 3, 100, 80), (1, 2, 2, 3, 100, 80)]


def test_empty_table(spark):
    assert found(mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True))) == []


def test_embeddings_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = []
    for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        if r.label is not None and r.embedding is not None:
            rows.append((r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, [int(256 * x // 1) for x in r.embedding]))
    assert found(embedding_hard_negatives(spark, folder)) == plain(rows, lambda i: i % 50 == 0)
