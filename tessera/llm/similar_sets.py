"""Documents whose sets of word shingles nearly agree.

The documents and their shingles form a sparse 0/1 matrix. Its product with
its own transpose holds the size of every intersection. The product is taken
block by block, and only over documents that can reach the similarity asked
for:

1. Each document is reduced to the sorted hashes of its distinct shingles.
   Equal sets are one row of the matrix from here on.
2. All shingles are put in one order, those of few documents first. Two sets
   of similar size that differ in at most ``d`` shingles share one within the
   first ``d + 1`` of each. Each set emits these as its keys; sets with a key in
   common form a group. A passage that many otherwise different documents share
   comes last in the order, so it brings few together. So do sequences of common
   words, which different documents share by chance, the more so the larger the corpus.
3. Within a group, the product's rows are accumulated from the columns, and
   pairs whose overlap lies below the bound that follows from both sizes are
   discarded. Large groups are cut into blocks of sets of similar size, and each
   pair of blocks whose sizes can be linked is multiplied on its own. Only the
   texts of sets in a group are moved.
4. The remaining links are joined to components.

No step is approximate, and none lists the pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.text_arrays import hashed_words, least_of_shingles, mix, sets_of_words, shingle_sets, text_blocks
from tessera.operators.staging import checkpoint
from tessera.sources.tables import read_table

WORDS = 4
PERCENT = 85

#: Keys that a task gathers before it combines and emits them.
_KEYS_AT_ONCE = 1_000_000
#: Documents are counted for 2 ** 22 cells of shingle hashes and occurrences for as many of word hashes, whatever the
#: size of the corpus, in so many segments.
_CELL_BITS = 22
_SEGMENTS = 128
_CELLS = 2 << _CELL_BITS
#: Texts to compare are marked by 2 ** 25 bits for hashes of their ids, in rows of as many as Spark's bitmaps hold.
_MARK_BITS = 25
_BITMAP = 1 << 15
#: Shingles of a group's documents that one task multiplies at once.
BLOCK_SHINGLES = 2_000_000


class SizeClasses:
    """Classes of set sizes; two sets that can be linked lie in one class or in neighbouring ones."""

    def __init__(self, percent: int):
        self.percent = percent
        self.lower = np.array([1, 2], dtype=np.int64)

    def of(self, size: int) -> int:
        while self.lower[-1] <= size:
            following = max((int(self.lower[-1]) - 1) * 100 // self.percent + 1, int(self.lower[-1]) + 1)
            self.lower = np.append(self.lower, following)
        return int(np.searchsorted(self.lower, size, side="right")) - 1


def _cells(own: np.ndarray) -> np.ndarray:
    return (own >> np.uint64(64 - _CELL_BITS)).astype(np.int64)


def _word_cells(hashes: np.ndarray) -> np.ndarray:
    return _cells(hashes) + (1 << _CELL_BITS)


def _cell_counts(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """How many of a task's documents have a shingle in each cell, and how many words lie there, packed by segment."""
    counts = np.zeros(_CELLS, dtype=np.uint32)
    for batch in batches:
        for _, data, offsets in text_blocks(batch["text"]):
            hashes, first = hashed_words(data, offsets)
            np.add.at(counts, _word_cells(hashes), np.uint32(1))
            for own in sets_of_words(hashes, first, words):
                counts[_cells(own)] += np.uint32(1)
    codec = pa.Codec("zstd")
    # Low bytes first: the high ones are nearly all zero and take no room.
    packed = [codec.compress(part.view(np.uint8).reshape(-1, 4).T.tobytes(), asbytes=True)
              for part in np.split(counts, _SEGMENTS)]
    yield pa.record_batch({"segment": pa.array(range(_SEGMENTS), pa.int32()), "packed": pa.array(packed, pa.binary())})


def _levels(table: pa.Table) -> pa.Table:
    """One byte for each cell of a segment, which grows with the logarithm of its count."""
    codec, cells = pa.Codec("zstd"), _CELLS // _SEGMENTS
    total = np.zeros(cells, dtype=np.int64)
    for packed in table["packed"]:
        planes = np.frombuffer(codec.decompress(packed.as_py(), 4 * cells, asbytes=True), dtype=np.uint8)
        total += np.ascontiguousarray(planes.reshape(4, -1).T).view(np.uint32)[:, 0]
    levels = np.minimum(8 * np.log2(total + 1), 255).astype(np.uint8)
    return pa.table({"segment": table["segment"][:1], "levels": pa.array([levels.tobytes()], pa.binary())})


def shingle_levels(docs: DataFrame, words: int) -> np.ndarray:
    """How common the shingles, then the words, of each cell of hash values are: 8 MB for a corpus of any size.

    Those that share a cell share its level. That only makes the order of
    shingles less sharp; every order finds the same links.
    """
    counts = docs.mapInArrow(partial(_cell_counts, words=words), "segment int, packed binary")
    levels = np.zeros((_SEGMENTS, _CELLS // _SEGMENTS), dtype=np.uint8)

    def levels_of(table: pa.Table) -> pa.Table:
        return _levels(table)

    for row in counts.groupBy("segment").applyInArrow(levels_of, "segment int, levels binary").collect():
        levels[row.segment] = np.frombuffer(row.levels, dtype=np.uint8)
    return levels.reshape(-1)


def _levelled_sets(column: pa.Array, words: int, levels: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each document's set with the level of the rarest word of each shingle."""
    for _, data, offsets in text_blocks(column):
        hashes, first = hashed_words(data, offsets)
        yield from least_of_shingles(hashes, first, words, levels[_word_cells(hashes)])


def range_keys(own: np.ndarray, classes: SizeClasses, levels: np.ndarray | None = None,
               rarest: np.ndarray | None = None) -> np.ndarray:
    """The keys of a set: the range of its shingles that come first in the common order, for its size class and the next.

    The order is by level, then by hash. No shingle is in more documents than its
    cell counts, nor in more than its ``rarest`` word occurs in; the smaller of both
    levels counts. Large corpora fill the cells of shingles evenly, while those of
    words still tell common from rare ones. Of the shingles that two linked sets
    share, the first is followed in both by all others they share. So it lies
    within the first ``size - shared + 1`` of each. A set meets larger ones of the
    next class there, with which it must share more.
    """
    size, percent, home = len(own), classes.percent, classes.of(len(own))
    if levels is not None:
        level = levels[_cells(own)]
        own = own[np.argsort(level if rarest is None else np.minimum(level, rarest), kind="stable")]
    shared = -(-percent * size // 100)
    shared_with_larger = -(-percent * (size + int(classes.lower[home + 1])) // (100 + percent))
    return np.concatenate([mix(own[:size - shared + 1] + np.uint64(home)),
                           mix(own[:max(size - shared_with_larger + 1, 0)] + np.uint64(home + 1))])


def _digest(own: np.ndarray, salt: int) -> int:
    """A 64-bit digest of a set; 0 for the empty set."""
    total = mix(own + np.uint64(salt)).sum(dtype=np.uint64, keepdims=True)
    return int(mix(total + np.uint64(len(own))).view(np.int64)[0]) if len(own) else 0


def _sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    for _, data, offsets in text_blocks(column):
        yield from shingle_sets(data, offsets, words)


def _mark(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(1 << _MARK_BITS))


def marked_ids(ids: DataFrame) -> np.ndarray:
    """A bit for each hash value of a doc_id in ``ids``: 4 MB for any number of them."""
    marks = np.zeros(((1 << _MARK_BITS) // _BITMAP, _BITMAP // 8), dtype=np.uint8)
    rows = (ids.select(_mark("doc_id").alias("mark")).groupBy(F.floor(F.col("mark") / _BITMAP).alias("row"))
            .agg(F.bitmap_construct_agg(F.col("mark") % _BITMAP).alias("bits")))
    for row in rows.collect():
        marks[row.row] = np.frombuffer(row.bits, dtype=np.uint8)
    return marks.reshape(-1)


def _compressed(batches: Iterator[pa.RecordBatch], marks: Broadcast) -> Iterator[pa.RecordBatch]:
    """Marked texts as they travel to their groups: most of a shuffle's bytes are theirs."""
    codec = pa.Codec("zstd")
    for batch in batches:
        mark = batch["mark"].to_numpy()
        batch = batch.filter(pa.array(marks.value[mark >> 3] >> (mark & 7) & 1 == 1))
        raw = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
        yield pa.record_batch({"doc_id": batch["doc_id"], "size": pa.array(map(len, raw), pa.int64()),
                               "packed": pa.array([codec.compress(text, asbytes=True) for text in raw], pa.binary())})


def _texts(table: pa.Table) -> pa.Array:
    codec = pa.Codec("zstd")
    return pa.array([codec.decompress(packed, size, asbytes=True) for packed, size in
                     zip(table["packed"].to_pylist(), table["size"].to_pylist())], pa.large_binary())


def _summaries(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(len(s), _digest(s, 1), _digest(s, 2)) for s in _sets(batch["text"], words)]
        n, node, proof = (np.array(rows, dtype=np.int64).reshape(-1, 3).T)
        yield pa.record_batch({"doc_id": batch["doc_id"], "n_shingles": n, "node": node, "proof": proof})


def _stars(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each key with its least node, and an edge from there to each other node of the key."""
    order = np.argsort(keys, kind="stable")
    keys, nodes = keys[order], nodes[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
    least = np.minimum.reduceat(nodes, first) if len(first) else nodes
    hubs = np.repeat(least, np.diff(np.append(first, len(keys))))
    apart = hubs != nodes
    return keys[first], least, hubs[apart], nodes[apart]


def _key_blocks(batches: Iterator[pa.RecordBatch], words: int, percent: int, blocks: int,
                levels: Broadcast) -> Iterator[pa.RecordBatch]:
    """Keys and nodes as one row of packed arrays for each block of keys; equal keys are combined first."""
    classes = SizeClasses(percent)
    keys: list[np.ndarray] = []
    nodes: list[np.ndarray] = []
    held = 0

    def combined() -> pa.RecordBatch:
        key, least, a, b = _stars(np.concatenate(keys), np.concatenate(nodes))
        block = (key % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        at = np.searchsorted(block[order], np.arange(blocks + 1))
        key, least = key[order], least[order]
        edges = np.unique(np.stack([a, b], axis=1), axis=0) if len(a) else np.empty((0, 2), np.int64)
        cut = np.linspace(0, len(edges), blocks + 1).astype(np.int64)
        return pa.record_batch({
            "block": pa.array(np.arange(blocks), pa.int32()),
            "keys": pa.array([key[i:j].tobytes() for i, j in zip(at, at[1:])], pa.binary()),
            "nodes": pa.array([least[i:j].tobytes() for i, j in zip(at, at[1:])], pa.binary()),
            "edges": pa.array([edges[i:j].tobytes() for i, j in zip(cut, cut[1:])], pa.binary())})

    for batch in batches:
        for own, rarest in _levelled_sets(batch["text"], words, levels.value):
            if len(own):
                found = range_keys(own, classes, levels.value, rarest)
                keys.append(found)
                nodes.append(np.full(len(found), _digest(own, 1), dtype=np.int64))
                held += len(found)
                if held >= _KEYS_AT_ONCE:
                    yield combined()
                    keys, nodes, held = [], [], 0
    if held:
        yield combined()


def _block_edges(table: pa.Table) -> pa.Table:
    joined = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), dtype=kind)
    _, _, a, b = _stars(joined("keys", np.uint64), joined("nodes", np.int64))
    edges = np.unique(np.concatenate([np.stack([a, b], axis=1), joined("edges", np.int64).reshape(-1, 2)]), axis=0)
    return pa.table({"a": edges[:, 0], "b": edges[:, 1]})


def overlapping_pairs(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of the product of the sets' matrix with its transpose: each set with the later ones it is linked to."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    row = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    column = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    order = np.argsort(column, kind="stable")
    row, sorted_columns = row[order], column[order]
    new = np.concatenate(([True], sorted_columns[1:] != sorted_columns[:-1])) if len(column) else np.empty(0, bool)
    ends = np.append(np.flatnonzero(new)[1:], len(column)) if len(column) else np.empty(0, np.int64)
    end_of = np.empty(len(column), dtype=np.int64)
    place = np.empty(len(column), dtype=np.int64)
    if len(column):
        end_of[order] = ends[np.cumsum(new) - 1]
    place[order] = np.arange(len(column))
    starts = np.concatenate(([0], np.cumsum(sizes)))
    for i in range(len(sets)):
        # The entries after this one in each of its columns are the later sets that share the column.
        begin, end = place[starts[i]:starts[i + 1]] + 1, end_of[starts[i]:starts[i + 1]]
        width = end - begin
        some = width > 0
        if not some.any():
            continue
        begin, width = begin[some], width[some]
        shift = np.repeat(begin - np.concatenate(([0], np.cumsum(width)[:-1])), width)
        overlap = np.bincount(row[shift + np.arange(len(shift))], minlength=0)
        other = np.flatnonzero(overlap)
        overlap = overlap[other]
        linked = other[100 * overlap >= percent * (sizes[i] + sizes[other] - overlap)]
        if len(linked):
            yield i, linked


def _links(words: int, percent: int, table: pa.Table) -> pa.Table:
    """Links within one task's blocks: a spanning forest as (a, b), and each document's number of links.

    A pair of different blocks is compared where both meet, a pair within a
    block only where the block meets itself.
    """
    doc, group = table["doc_id"].to_numpy(), table["group_id"].to_numpy()
    part, low, high = (table[c].to_numpy() for c in ("part", "low", "high"))
    copies = table["copies"].to_numpy()
    sets = list(_sets(_texts(table), words))
    parent = list(range(len(sets)))
    count = np.zeros(len(sets), dtype=np.int64)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    order = np.lexsort((high, low, group))
    new = np.any([np.diff(key[order]) != 0 for key in (group, low, high)], axis=0)
    for rows in np.split(order, np.flatnonzero(new) + 1):
        for i, others in overlapping_pairs([sets[row] for row in rows], percent):
            i, others = rows[i], rows[others]
            others = others[(part[others] != part[i]) | (low[i] == high[i])]
            count[i] += copies[others].sum()
            count[others] += copies[i]
            for j in others.tolist():
                parent[root(j)] = root(i)
    top = np.array([root(i) for i in range(len(sets))], dtype=np.int64)
    least = doc.copy()
    np.minimum.at(least, top, doc)
    some = count > 0
    return pa.table({"a": doc[some], "b": least[top[some]], "n": count[some]})


def _block_pairs(grouped: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Each set once for every pair of blocks of its group that it belongs to.

    Small groups are one block. Large ones are cut by size class and, within a
    class, by hash. The sizes of linked sets lie in one class or in neighbouring ones.
    """
    size_class = F.floor(F.log("n_shingles") / (math.log(100 / min(percent, 99)) * (1 + 1e-9))).cast("int")
    sized = grouped.withColumn("class", size_class)
    # Few groups are large, so hot ones aren't moved to meet these rows.
    large = grouped.groupBy("group_id").agg(F.sum("n_shingles").alias("n")).where(F.col("n") > block_shingles)
    blocks = (sized.groupBy("group_id", "class").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("n"))
              .join(large.select("group_id"), "group_id", "left_semi")
              .groupBy("group_id").agg(F.collect_list(F.struct("class", "n")).alias("blocks")))
    name = lambda of_class, number: of_class.cast("long") * (1 << 32) + number
    near = F.filter("blocks", lambda x: F.abs(x["class"] - F.col("class")) <= 1)
    partners = F.flatten(F.transform(near, lambda x: F.transform(
        F.sequence(F.lit(0), x["n"] - 1), lambda k: name(x["class"], k))))
    own = F.filter("blocks", lambda x: x["class"] == F.col("class"))[0]["n"]
    alone = F.lit(0).cast("long")
    return (sized.join(blocks, "group_id", "left")
            .withColumn("part", F.coalesce(name(F.col("class"), F.pmod(F.xxhash64("rep"), own)), alone))
            .withColumn("other", F.explode(F.coalesce(partners, F.array(alone))))
            .select("group_id", "copies", "part", F.least("part", "other").alias("low"),
                    F.greatest("part", "other").alias("high"), F.col("rep").alias("doc_id"), "n_shingles"))


def link_similar_sets(docs: DataFrame, words: int = WORDS, percent: int = PERCENT,
                      block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group documents whose shingle sets have at least ``percent`` / 100 of their union in common.

    ``docs`` needs doc_id (long) and text; other columns are ignored. Words are
    runs of characters other than ASCII white space, with A-Z in lower case.
    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the
    least doc_id that links reach, its own included) and n_links (how many
    other rows it is linked to). A null or blank text has an empty set, no
    links and its own id as component. Rows without doc_id link nothing and
    have a null component. Rows that repeat a doc_id are treated as copies of
    one document where their texts agree, else one of the texts is compared. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    rows = checkpoint(docs.mapInArrow(partial(_summaries, words=words),
                                      "doc_id long, n_shingles long, node long, proof long"), "set_sizes")
    levels = spark.sparkContext.broadcast(shingle_levels(docs, words))
    keyed = docs.where("doc_id is not null").mapInArrow(
        partial(_key_blocks, words=words, percent=percent, blocks=blocks, levels=levels),
        "block int, keys binary, nodes binary, edges binary")
    groups = connected_components(keyed.groupBy("block").applyInArrow(_block_edges, "a long, b long"))

    filled = rows.where("n_shingles > 0 and doc_id is not null")
    distinct = filled.groupBy("node", "proof", "n_shingles").agg(
        F.min("doc_id").alias("rep"), F.count("*").alias("copies"))
    grouped = checkpoint(distinct.join(groups.withColumnRenamed("component", "group_id"), "node"), "grouped_sets")
    placed = _block_pairs(grouped, percent, block_shingles)
    # Texts of sets without a group stay where they are. The few that share a mark with another are dropped by the join.
    marks = spark.sparkContext.broadcast(marked_ids(grouped.select(F.col("rep").alias("doc_id"))))
    texts = (docs.where("doc_id is not null").withColumn("mark", _mark("doc_id"))
             .mapInArrow(partial(_compressed, marks=marks), "doc_id long, size long, packed binary")
             .dropDuplicates(["doc_id"]))
    shingles = placed.agg(F.sum("n_shingles")).first()[0] or 0
    tasks = placed.drop("n_shingles").join(texts, "doc_id").withColumn(
        "task", F.pmod(F.xxhash64("group_id", "low", "high"), F.lit(max(4 * blocks, shingles // block_shingles))))

    def links_of(table: pa.Table) -> pa.Table:
        return _links(words, percent, table)

    links = checkpoint(tasks.groupBy("task").applyInArrow(links_of, "a long, b long, n long"), "links")

    labels = connected_components(links.select("a", "b"))
    counts = links.groupBy("a").agg(F.sum("n").alias("n"))
    named = (distinct.join(labels, distinct.rep == labels.node, "left").drop(labels.node)
             .join(counts, F.col("rep") == F.col("a"), "left")
             .select("node", "proof", "n_shingles", F.coalesce("component", "rep").alias("component_id"),
                     (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links")))
    alone = rows.where("n_shingles = 0 or doc_id is null").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("n_links"))
    return (filled.join(named, ["node", "proof", "n_shingles"])
            .select("doc_id", "n_shingles", "component_id", "n_links").unionByName(alone))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return link_similar_sets(read_table(spark, tables_dir, "documents"))


def keep_one_of_similar(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` without those whose group has a document with a smaller id.

    Rows without doc_id stay.
    """
    dropped = link_similar_sets(docs, words, percent).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
