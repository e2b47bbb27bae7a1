"""How probable texts are, given the whole corpus, from both sides of every word.

Each word is predicted from its left and its right neighbour: by how often it
stands beside just these words elsewhere in the corpus. What rare neighbours
leave open is filled in by a small network. It predicts the word's class from
the classes of both neighbours; frequent words are classes of their own, others
share one with words of the same shape. The sum of the logarithms of the
probabilities scores a text.

Counts are kept for every word and every pair of neighbours, so they grow with
the corpus. Texts are stored in blocks of word keys. A block asks once for the
count of each key it holds, and the keys of all blocks are dealt out by value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_arrays import LOWER, mix, span_hashes, text_blocks, word_spans
from tessera.operators.staging import checkpoint
from tessera.sources.tables import read_table

SHAPES, SHAPE_BITS = 48, 6
OWN_CLASSES = 79
#: Class 0 stands beyond both ends of a text.
CLASSES = 1 + OWN_CLASSES + SHAPES
EMBEDDING, EPOCHS, BATCH, RATE = 32, 40, 512, 0.01
#: Bytes of text that are split into words at once.
TEXT_BYTES = 1 << 19
#: Words in a block, if no text has more, and words of the corpus for each share of its keys.
BLOCK_WORDS, SHARE_WORDS = 1 << 18, 1 << 19
#: A word that occurs n times has about n to this power different neighbours.
VARIETY = 0.8


def word_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Key and document of each word: a hash, with the word's shape (its length and last letter, from 1) in the low bits."""
    data = LOWER[data]
    starts, ends, docs = word_spans(data, offsets)
    last = data[ends - 1].astype(np.int64) if len(ends) else np.empty(0, np.int64)
    shape = 1 + (np.minimum(ends - starts, 12) // 3 * 13 + last) % SHAPES
    return (span_hashes(data, starts, ends) << np.uint64(SHAPE_BITS)) | shape.astype(np.uint64), docs


def _packed(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, so that compression finds the zeros of small numbers."""
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as sequences of words, with key 0 before, between and after those that have any."""
    ids, sizes, words, held = [], [], [np.zeros(1, np.uint64)], 0

    def block() -> pa.RecordBatch:
        vocabulary, places = np.unique(np.concatenate(words), return_inverse=True)
        return pa.record_batch({"doc_id": pa.array([ids], pa.list_(pa.int64())),
                                "n_words": [np.concatenate(sizes)], "vocabulary": [_packed(vocabulary)],
                                "places": [_packed(places.astype(np.int32))], "length": [len(places)]})

    for batch in batches:
        for row, data, offsets in text_blocks(batch["text"], TEXT_BYTES):
            keys, docs = word_keys(data, offsets)
            ids += batch["doc_id"].slice(row, len(offsets) - 1).to_pylist()
            sizes.append(np.bincount(docs, minlength=len(offsets) - 1))
            words.append(np.insert(keys, np.cumsum(sizes[-1][sizes[-1] > 0]), 0))
            held += len(keys)
            if held >= BLOCK_WORDS:
                yield block()
                ids, sizes, words, held = [], [], [np.zeros(1, np.uint64)], 0
    if ids:
        yield block()


def _sequence(block: dict) -> tuple[np.ndarray, np.ndarray]:
    return _unpacked(block["vocabulary"], np.uint64), _unpacked(block["places"], np.int32)


def _one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Blocks are large, so only one is copied at a time."""
    for batch in batches:
        for row in range(len(batch)):
            yield batch.slice(row, 1).to_pylist()[0]


def _tally(blocks: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Columns key, n: how often ``measure`` has each value over all blocks."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _one_by_one(batches):
            key, n = np.unique(measure(*_sequence(block)), return_counts=True)
            yield pa.record_batch({"key": key.view(np.int64), "n": n})
    return blocks.select("vocabulary", "places").mapInArrow(tally, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _asked_keys(words: np.ndarray) -> np.ndarray:
    """Keys of all words but the last, then those of each of them with the next."""
    return np.concatenate([words[:-1], mix(words[:-1] * np.uint64(3) + words[1:])])


def _corpus_counts(blocks: DataFrame, shares: int) -> DataFrame:
    """How often the words and pairs of each block occur in the corpus, in the order of their keys.

    Every share of the keys is counted apart. A block sends a key once, however often it has it.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _one_by_one(batches):
            vocabulary, places = _sequence(block)
            keys, n = np.unique(_asked_keys(vocabulary[places]), return_counts=True)
            n = n.astype(np.int32)
            share = ((keys >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)).astype(np.int64)
            first = np.flatnonzero(np.diff(share, prepend=-1))
            cuts = list(zip(first, [*first[1:], len(keys)]))
            yield pa.record_batch({"block": np.full(len(first), block["block"]), "share": share[first],
                                   "keys": pa.array([_packed(keys[a:b]) for a, b in cuts], pa.binary()),
                                   "n": pa.array([_packed(n[a:b]) for a, b in cuts], pa.binary())})

    def answer(asked: pa.Table) -> pa.Table:
        keys = [_unpacked(x, np.uint64) for x in asked["keys"].to_pylist()]
        n = np.concatenate([_unpacked(x, np.int32) for x in asked["n"].to_pylist()])
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(place, n).astype(np.int64)[place]
        parts = np.split(total, np.cumsum([len(x) for x in keys])[:-1])
        return pa.table({"block": asked["block"], "share": asked["share"], "total": pa.array([_packed(x) for x in parts], pa.binary())})

    return (blocks.select("block", "vocabulary", "places").mapInArrow(ask, "block long, share long, keys binary, n binary")
            .groupBy("share").applyInArrow(answer, "block long, share long, total binary"))


def train_network(triples: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> np.ndarray:
    """Fit the network to counts (left, right, word) and return its log-probabilities for every pair of neighbours."""
    counts = triples.reshape(CLASSES ** 2, CLASSES).astype(np.float64)
    weight = counts.sum(axis=1)
    seen = np.flatnonzero(weight)
    rng = np.random.default_rng(seed)
    scale = EMBEDDING ** -0.5
    left, right, out = (rng.normal(0, scale, (CLASSES, EMBEDDING)) for _ in range(3))
    overall = np.log((counts.sum(axis=0) + 0.1) / (counts.sum() + 0.1 * CLASSES))
    weights = [left, right, out, np.zeros(EMBEDDING), overall]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]

    def forward(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(weights[0][pairs // CLASSES] + weights[1][pairs % CLASSES] + weights[3])
        logits = hidden @ weights[2].T + weights[4]
        logits -= logits.max(axis=1, keepdims=True)
        return hidden, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    step = 0
    for _ in range(epochs if len(seen) else 0):
        # Pairs are drawn as often as they occur in the corpus.
        drawn = rng.choice(seen, size=max(len(seen), BATCH), p=weight[seen] / weight[seen].sum())
        for at in range(0, len(drawn), BATCH):
            step += 1
            pairs = drawn[at:at + BATCH]
            hidden, logs = forward(pairs)
            error = (np.exp(logs) - counts[pairs] / weight[pairs, None]) / len(pairs)
            back = error @ weights[2] * (1 - hidden ** 2)
            gradients = [np.zeros_like(left), np.zeros_like(right), error.T @ hidden, back.sum(axis=0), error.sum(axis=0)]
            np.add.at(gradients[0], pairs // CLASSES, back)
            np.add.at(gradients[1], pairs % CLASSES, back)
            for w, g, (m, v) in zip(weights, gradients, moments):  # Adam
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return np.concatenate([forward(np.arange(at, at + CLASSES))[1] for at in range(0, CLASSES ** 2, CLASSES)]).astype(np.float32)


def score_likelihood(docs: DataFrame) -> DataFrame:
    """Score each whole text of ``docs`` (doc_id, text) by the words that all of them have side by side.

    A word's own occurrence is left out of the counts it is predicted from, so a
    text isn't usual for what only it contains. Returns one row per row: doc_id,
    n_words, log_likelihood (the sum over its words) and score (their mean; higher
    is more usual). A null or empty text has no words, sum 0 and a null score.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks = checkpoint(texts.mapInArrow(
        _word_blocks, "doc_id array<long>, n_words array<long>, vocabulary binary, places binary, length long").withColumn(
        "block", F.monotonically_increasing_id()), "word_blocks")
    words = _tally(blocks, lambda vocabulary, places: vocabulary[places]).where("key != 0")
    frequent = checkpoint(words.orderBy(F.desc("n"), "key").limit(OWN_CLASSES), "frequent_words").orderBy(F.desc("n"), "key")
    own = np.array([row.key for row in frequent.collect()], np.int64).view(np.uint64)

    def classes_of(vocabulary: np.ndarray) -> np.ndarray:
        shape = (vocabulary & np.uint64((1 << SHAPE_BITS) - 1)).astype(np.int64)
        classes = np.where(shape > 0, OWN_CLASSES + shape, 0)
        _, here, rank = np.intersect1d(vocabulary, own, assume_unique=True, return_indices=True)
        classes[here] = 1 + rank
        return classes

    def triples(vocabulary: np.ndarray, places: np.ndarray) -> np.ndarray:
        classes = classes_of(vocabulary)[places]
        return ((classes[:-2] * CLASSES + classes[2:]) * CLASSES + classes[1:-1])[classes[1:-1] > 0]

    rows = checkpoint(_tally(blocks, triples), "neighbour_classes").toArrow()
    counts = np.zeros(CLASSES ** 3, dtype=np.int64)
    counts[rows["key"].to_numpy()] = rows["n"].to_numpy()
    network, in_class = train_network(counts), np.maximum(counts.reshape(-1, CLASSES).sum(axis=0), 1)
    shares = 1 + (blocks.agg(F.sum("length")).first()[0] or 0) // SHARE_WORDS
    totals = checkpoint(_corpus_counts(blocks, shares), "word_counts")

    def beside(pair: np.ndarray, neighbour: np.ndarray, guess: np.ndarray) -> np.ndarray:
        """Probability of a word beside a neighbour, from all their other occurrences and, for what these leave open, the guess."""
        open_part = neighbour ** VARIETY
        return (pair - 1 + open_part * guess) / (neighbour - 1 + open_part)

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        vocabulary, places = _sequence(row)
        sizes = np.array(row["n_words"])
        total = np.zeros(len(sizes))
        if len(places) > 1:
            _, asked = np.unique(_asked_keys(vocabulary[places]), return_inverse=True)
            found = np.concatenate([_unpacked(x, np.int64) for x in answers.sort_by("share")["total"].to_pylist()])
            n, pairs = np.split(found[asked].astype(np.float64), 2)
            n = np.append(n, n[0])
            classes = classes_of(vocabulary)[places]
            at = np.flatnonzero(classes)
            own_class = classes[at]
            guess = np.exp(network[classes[at - 1] * CLASSES + classes[at + 1], own_class]) * n[at] / in_class[own_class]
            chance = (beside(pairs[at - 1], n[at - 1], guess) + beside(pairs[at], n[at + 1], guess)) / 2
            total = np.bincount(np.repeat(np.arange(len(sizes)), sizes), np.log(chance), len(sizes))
        return pa.table({"doc_id": pa.array(row["doc_id"], pa.int64()), "n_words": sizes, "log_likelihood": total})

    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        score, "doc_id long, n_words long, log_likelihood double").withColumn(
        "score", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean conditional log-probability of the words of every document."""
    return score_likelihood(read_table(spark, tables_dir, "documents"))
