"""Exact search for the vectors with the highest inner products.

Vectors are stored in blocks. A block keeps, for each dimension, its vectors
sorted by that component. For a query the lists are read from their better
ends, a few entries of each at a time, and every vector met is scored in
full. What the query would get from the next entry of every list bounds all
vectors not yet met; once the kth best score so far is higher, the block is
done. Vectors that are fewer than the entries to be read next are scored without
reading on. The best of each block are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

BLOCK = 8192
#: Blocks of large tables hold up to so many times as many vectors, since each block meets every query.
BLOCK_GROWTH = 8
QUERY_BLOCK = 1024
QUERY_EVERY = 50
TOP = 5
#: Entries read from each list before the bound is looked at; doubled each time.
FIRST_DEPTH = 32


def _packed(numbers: np.ndarray) -> pa.Array:
    """A matrix of integers as one value, in the narrowest type that holds them all."""
    low, high = numbers.min(initial=0), numbers.max(initial=0)
    kind = next(k for k in (np.int16, np.int32, np.int64) if np.iinfo(k).min <= low and high <= np.iinfo(k).max)
    return pa.array([numbers.astype(kind).tobytes()], pa.binary())


def _unpacked(packed: bytes, rows: int, columns: int) -> np.ndarray:
    return np.frombuffer(packed, f"i{len(packed) // (rows * columns)}").reshape(rows, columns).astype(np.int64)


def _sorted_block(table: pa.Table) -> pa.Table:
    ids = table["vec_id"].to_numpy()
    vectors = np.stack(table["vector"].to_numpy()) if len(ids) else np.empty((0, 0))
    by = np.lexsort((ids,))
    ids, vectors = ids[by], vectors[by].astype(np.int64)
    lists = np.argsort(vectors, axis=0, kind="stable")
    return pa.table({"dim": pa.array([vectors.shape[1]], pa.int32()), "block": table["block"][:1],
                     "ids": pa.array([ids.tobytes()], pa.binary()), "vectors": _packed(vectors), "lists": _packed(lists)})


def best_of_block(query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, lists: np.ndarray,
                  top: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``top`` best vectors of a block, ties to the smaller id."""
    n = len(ids)
    used = np.flatnonzero(query)
    weights = query[used]
    met = np.zeros(n, dtype=bool)
    met[ids == own] = True
    found, scores = np.empty(0, np.int64), np.empty(0, vectors.dtype)
    depth, step = 0, FIRST_DEPTH
    while depth < n:
        until = min(depth + step, n)
        # Where the lists' next entries outnumber the vectors not yet met, these are scored at once.
        if len(used) and (until - depth) * len(used) < n - np.count_nonzero(met):
            rows = np.arange(depth, until)[:, None]
            entries = lists[np.where(weights > 0, n - 1 - rows, rows), used]
            new = np.zeros(n, dtype=bool)
            new[entries.ravel()] = True
            new = np.flatnonzero(new & ~met)
            bound = weights @ vectors[entries[-1], used]
        else:
            until, bound = n, 0
            new = np.flatnonzero(~met)
        met[new] = True
        found = np.concatenate([found, new])
        scores = np.concatenate([scores, vectors[new] @ query])
        best = np.lexsort((ids[found], -scores))[:top]
        found, scores = found[best], scores[best]
        if len(found) == top and scores[-1] > bound:
            break
        depth, step = until, 2 * step
    return ids[found], scores


def _search(top: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch[name][row].as_py() for name in ("dim", "block", "query_ids", "queries")}
                if held != (one["dim"], one["block"]):
                    held = (one["dim"], one["block"])
                    ids = np.frombuffer(batch["ids"][row].as_py(), np.int64)
                    vectors, lists = (_unpacked(batch[c][row].as_py(), len(ids), one["dim"]) for c in ("vectors", "lists"))
                    # Products of doubles are exact below 2**53.
                    small = one["dim"] and np.abs(vectors).max(initial=0) ** 2 * one["dim"] < 2 ** 50
                    block = (ids, vectors.astype(np.float64) if small else vectors, lists)
                names = np.frombuffer(one["query_ids"], np.int64)
                queries = _unpacked(one["queries"], len(names), one["dim"])
                exact = np.abs(queries).max(initial=0) < 2 ** 20
                data = block if exact else (block[0], block[1].astype(np.int64), block[2])
                results = [best_of_block(q, i, *data, top) for i, q in zip(names, queries.astype(data[1].dtype))]
                yield pa.record_batch({
                    "query_id": np.repeat(names, [len(r[0]) for r in results]),
                    "vec_id": np.concatenate([r[0] for r in results]).astype(np.int64),
                    "score": np.concatenate([r[1] for r in results]).astype(np.int64)})
    return search


def _packed_queries(table: pa.Table) -> pa.Table:
    vectors = np.stack(table["vector"].to_numpy()).astype(np.int64)
    return pa.table({"dim": pa.array([vectors.shape[1]], pa.int32()),
                     "query_ids": pa.array([table["vec_id"].to_numpy().tobytes()], pa.binary()),
                     "queries": _packed(vectors)})


def highest_products(vectors: DataFrame, queries: DataFrame, top: int = TOP, block: int = BLOCK) -> DataFrame:
    """For each query the ``top`` vectors with the highest inner products, its own id left out.

    Both tables need vec_id (long) and vector (array of long). Rows with a null
    id, a null or empty vector or a null component take no part; vectors of
    different length aren't compared. Inner products must fit in a long. Ties
    go to the smaller vec_id. Returns query_id, rank, vec_id and score; a query
    without other vectors has no rows. Of rows that repeat an id, each takes part.
    """
    usable = lambda df: df.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").where(
        "vec_id is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
    vectors, queries = usable(vectors), usable(queries)
    n_vectors = vectors.count()
    n_blocks = n_vectors // min(max(block, n_vectors // 64), BLOCK_GROWTH * block) + 1
    n_queries = queries.count() // QUERY_BLOCK + 1
    stored = (vectors.withColumns({"length": F.size("vector"), "block": F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")})
              .groupBy("length", "block").applyInArrow(_sorted_block, "dim int, block int, ids binary, vectors binary, lists binary"))
    asked = (queries.withColumns({"length": F.size("vector"), "part": F.pmod(F.xxhash64("vec_id"), F.lit(n_queries)).cast("int")})
             .groupBy("length", "part").applyInArrow(_packed_queries, "dim int, query_ids binary, queries binary")
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))))
    # The queries are repeated for every block, far more than their size before tells, so they are never broadcast.
    found = asked.hint("merge").join(stored, ["dim", "block"]).mapInArrow(_search(top), "query_id long, vec_id long, score long")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others, in steps of 1/256."""
    embeddings = read_table(spark, tables_dir, "embeddings").where(
        "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    vectors = embeddings.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return highest_products(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
