"""Toxicity of texts, also where insults are spaced out or have characters put in.

Words are compared with landmark words by how many letter triples they share
in order, where gaps are allowed and cost weight (a subsequence string
kernel). In a word that begins and ends like the landmark, further letters count
only as gaps, so an insult with letters put in stays close. The landmarks are the words that tell toxic labelled texts from
others. A text is described by its closest word to each landmark, so one
insult counts however long the text is. The landmarks' own kernel matrix turns
these values into features (Nyström's method) for a linear support vector machine.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labelled import fold, training_sample
from tessera.llm.text_arrays import LOWER, SPACE, span_hashes, text_blocks, word_spans
from tessera.operators.staging import checkpoint
from tessera.sources.tables import read_table

FOLDS, HELD_OUT, THRESHOLD = 5, 0, 0.5
#: Labelled documents that landmarks and machine are fitted on, at most.
SAMPLE = 20_000
LANDMARKS = 160
#: Log-likelihood ratio from which a word's link to toxic texts isn't put down to chance.
LEAST_RATIO = 12.0
FEW = 12
ORDER, DECAY = 3, 0.9
#: Power of the closeness: near matches stay close, chance ones vanish.
SHARPNESS = 5
#: Longer runs of letters are compared in overlapping windows of this many bytes.
WINDOW = 32
#: Share of a landmark's letter pairs that a word must have, with at most two letters between, to be compared at all.
PAIRS_SHARED = 0.75
_PAIRS_AT_ONCE = 4_000

_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = True
_LETTER[128:] = True


def letters_only(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and white space of a block; marks and digits inside words are left out."""
    data = LOWER[data]
    keep = _LETTER[data] | SPACE[data]
    return data[keep], np.concatenate(([0], np.cumsum(keep)))[offsets]


def candidate_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, starts, ends and documents of words, with runs of single letters also as one word."""
    data, offsets = letters_only(data, offsets)
    starts, ends, docs = word_spans(data, offsets)
    single = (ends - starts == 1) | ((ends - starts == 2) & (data[starts] >= 0xC0)) if len(starts) else np.empty(0, bool)
    new = np.flatnonzero(single & np.concatenate(([True], ~single[:-1] | (docs[1:] != docs[:-1]))[:len(single)]))
    stop = np.flatnonzero(single & np.concatenate((~single[1:] | (docs[1:] != docs[:-1]), [True]))[:len(single)]) + 1
    spelled = [(int(docs[a]), b"".join(data[starts[k]:ends[k]].tobytes() for k in range(a, b)))
               for a, b in zip(new.tolist(), stop.tolist()) if b - a >= 3]
    long = np.flatnonzero(ends - starts > WINDOW)
    pieces = [(s, min(s + WINDOW, e), d) for s0, e, d in zip(starts[long].tolist(), ends[long].tolist(), docs[long].tolist())
              for s in range(s0, e - WINDOW // 2, WINDOW // 2)]
    base = len(data)
    for doc, word in spelled:
        pieces += [(base + s, base + min(s + WINDOW, len(word)), doc) for s in range(0, max(len(word) - WINDOW // 2, 1), WINDOW // 2)]
        base += len(word)
    data = np.concatenate([data, np.frombuffer(b"".join(w for _, w in spelled), np.uint8)])
    rest = np.ones(len(starts), dtype=bool)
    rest[long] = False
    more = np.array(pieces, dtype=np.int64).reshape(-1, 3).T
    return (data, *(np.concatenate([a[rest], b]) for a, b in zip((starts, ends, docs), more)))


def padded(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, filler: int) -> np.ndarray:
    """Spans of bytes as rows of equal width."""
    at = starts[:, None] + np.arange(int((ends - starts).max(initial=1)))
    return np.where(at < ends[:, None], data[np.minimum(at, max(len(data) - 1, 0))].astype(np.int16), np.int16(filler))


def subsequence_kernel(s: np.ndarray, t: np.ndarray, order: int = ORDER, decay: float = 0.6) -> np.ndarray:
    """The kernel of each row of ``s`` with the same row of ``t``: common subsequences, weighted by the room they take."""
    m = t.shape[1]
    steps = np.arange(m)
    fade = np.where(steps[None, :] >= steps[:, None], decay ** (steps[None, :] - steps[:, None]).clip(0), 0)
    fade = fade.astype(np.float32)
    partial = [np.full((len(s), m + 1), k == 0, dtype=np.float32) for k in range(order)]
    total = np.zeros(len(s), dtype=np.float32)
    for i in range(s.shape[1]):
        same = (s[:, i:i + 1] == t) * np.float32(decay ** 2)
        total += np.einsum("ij,ij->i", same, partial[-1][:, :-1])
        for k in range(order - 1, 0, -1):
            partial[k] *= decay
            partial[k][:, 1:] += (same * partial[k - 1][:, :-1]) @ fade
    return total


def _pair_bits(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, gaps: tuple[int, ...]) -> np.ndarray:
    """For each span a set of its letter pairs, hashed to 64 bits."""
    bits = np.zeros(len(starts), dtype=np.uint64)
    if not len(starts):
        return bits
    rows = padded(data, starts, ends, -1).astype(np.int64)
    for gap in gaps:
        a, b = rows[:, :-gap], rows[:, gap:]
        for k in range(a.shape[1]):
            code = ((a[:, k] * 31 + b[:, k] * 7) % 61).astype(np.uint64)
            bits |= np.where(b[:, k] >= 0, np.uint64(1) << code, np.uint64(0))
    return bits


class Landmarks:
    """Landmark words and the closeness of texts to them."""

    def __init__(self, words: list[bytes]):
        self.words = words
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        starts = np.concatenate(([0], ends[:-1])).astype(np.int64) if words else ends
        self.rows = padded(data, starts, ends, -2) if words else np.empty((0, 1), np.int16)
        self.bits = _pair_bits(data, starts, ends, (1,))
        self.own = subsequence_kernel(np.where(self.rows == -2, -1, self.rows), self.rows, decay=DECAY)

    def closeness(self, words: np.ndarray, which: np.ndarray, landmark: np.ndarray) -> np.ndarray:
        """Sharpened kernel of rows of ``words`` with landmarks, 1 for the landmark itself.

        It is normalised by both words, or by the landmark alone where both ends agree.
        """
        out = np.zeros(len(which))
        lengths, widths = (words >= 0).sum(axis=1), (self.rows >= 0).sum(axis=1)
        selves = np.zeros(len(words))
        by_length = np.argsort(lengths, kind="stable")
        for at in range(0, len(words), _PAIRS_AT_ONCE):
            w = by_length[at:at + _PAIRS_AT_ONCE]
            own = words[w, :max(lengths[w].max(), 1)]
            selves[w] = subsequence_kernel(own, np.where(own == -1, -2, own), decay=DECAY)
        order = np.lexsort((widths[landmark], lengths[which]))
        for at in range(0, len(which), _PAIRS_AT_ONCE):
            part = order[at:at + _PAIRS_AT_ONCE]
            w, k = which[part], landmark[part]
            shared = subsequence_kernel(words[w, :max(lengths[w].max(), 1)], self.rows[k, :widths[k].max()], decay=DECAY)
            ends = (words[w, 0] == self.rows[k, 0]) & (words[w, lengths[w] - 1] == self.rows[k, widths[k] - 1])
            out[part] = shared / np.maximum(np.where(ends, self.own[k], np.sqrt(selves[w] * self.own[k])), 1e-12)
        return np.clip(out, 0, 1) ** SHARPNESS

    def kernel(self) -> np.ndarray:
        """The landmarks' normalised kernel with each other, sharpened like the closeness."""
        n = len(self.words)
        a, b = np.repeat(np.arange(n), n), np.tile(np.arange(n), n)
        shared = np.concatenate([np.empty(0), *(
            subsequence_kernel(np.where(self.rows[a[at:at + _PAIRS_AT_ONCE]] == -2, -1, self.rows[a[at:at + _PAIRS_AT_ONCE]]),
                               self.rows[b[at:at + _PAIRS_AT_ONCE]], decay=DECAY) for at in range(0, n * n, _PAIRS_AT_ONCE))])
        return (shared / np.maximum(np.sqrt(self.own[a] * self.own[b]), 1e-12)).reshape(n, n) ** SHARPNESS

    def with_letters_put_in(self, text: str) -> str:
        """``text`` with one or two letters put into each landmark word, at places that depend on the text."""
        known, seed = set(self.words), zlib.crc32(text.encode())

        def change(found: re.Match) -> str:
            word = found[0]
            if word.lower().encode() not in known:
                return word
            for k in range(1 + seed % 2):
                draw = zlib.crc32(word.encode(), seed + found.start() + k)
                at = 1 + draw % (len(word) - 1)
                word = word[:at] + chr(97 + draw // 64 % 26) + word[at:]
            return word

        return re.sub(r"[^\W\d_]+", change, text)

    def describe(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each document of a block its closest word to each landmark."""
        result = np.zeros((len(offsets) - 1, len(self.words)), dtype=np.float32)
        data, starts, ends, docs = candidate_words(data, offsets)
        fit = ends - starts >= ORDER
        starts, ends, docs = starts[fit], ends[fit], docs[fit]
        if not len(starts) or not self.words:
            return result
        _, first, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        bits = _pair_bits(data, starts[first], ends[first], (1, 2, 3))
        pairs = [np.flatnonzero(np.bitwise_count(bits & b) >= PAIRS_SHARED * np.bitwise_count(b)) for b in self.bits]
        landmark = np.repeat(np.arange(len(pairs)), [len(p) for p in pairs])
        hit, which = np.unique(np.concatenate(pairs), return_inverse=True)
        if not len(hit):
            return result
        close = np.zeros((len(hit), len(self.words)), dtype=np.float32)
        close[which, landmark] = self.closeness(padded(data, starts[first[hit]], ends[first[hit]], -1), which, landmark)
        place = np.full(len(first), -1)
        place[hit] = np.arange(len(hit))
        seen = np.flatnonzero(place[word] >= 0)
        seen = seen[np.argsort(docs[seen], kind="stable")]
        own, begin = np.unique(docs[seen], return_index=True)
        result[own] = np.maximum.reduceat(close[place[word[seen]]], begin, axis=0)
        return result


@dataclass
class Machine:
    """A linear support vector machine on Nyström features, with a probability for its margin."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def scores(self, close: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (close @ self.weights + self.bias) + self.shift, -30, 30)))


def fit_machine(close: np.ndarray, labels: np.ndarray, kernel: np.ndarray, cost: float = 10.0) -> Machine:
    """Fit the machine to closeness values; both classes weigh the same in the margin."""
    n = len(labels)
    if not n or labels.min() == labels.max():
        rate = (labels.sum() + 1) / (n + 2)
        return Machine(np.zeros(close.shape[1]), 0.0, 1.0, float(np.log(rate / (1 - rate))))
    values, vectors = np.linalg.eigh(kernel + 1e-3 * np.eye(len(kernel)))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    x = np.hstack([close @ whiten, np.ones((n, 1))])
    y = np.where(labels == 1, 1.0, -1.0)
    c = cost * np.where(y > 0, 0.5 / (y > 0).mean(), 0.5 / (y < 0).mean()) / n
    w = np.zeros(x.shape[1])
    ridge = 1e-3 * np.eye(len(w))
    for _ in range(50):  # Newton steps on the squared hinge loss
        inside = y * (x @ w) < 1
        xi, ci = x[inside], c[inside]
        following = np.linalg.solve(ridge + (xi * ci[:, None]).T @ xi, (xi * ci[:, None]).T @ y[inside])
        if np.allclose(following, w, atol=1e-9):
            break
        w = following
    margin, slope, shift = x @ w, 1.0, 0.0
    target = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / (n - labels.sum() + 2))
    for _ in range(50):  # Newton steps of a logistic fit to the margins
        p = 1 / (1 + np.exp(-np.clip(slope * margin + shift, -30, 30)))
        h = p * (1 - p) + 1e-9
        g = np.array([((target - p) * margin).sum(), (target - p).sum()])
        step = np.linalg.solve([[(h * margin ** 2).sum() + 1e-3, (h * margin).sum()], [(h * margin).sum(), h.sum() + 1e-3]], g)
        slope, shift = slope + np.clip(step[0], -2, 2), shift + np.clip(step[1], -2, 2)
    return Machine(whiten @ w[:-1], float(w[-1]), float(slope), float(shift))


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for _, data, offsets in text_blocks(batch["text"]):
            data, offsets = letters_only(data, offsets)
            raw = data.tobytes()
            found += [sorted({w for w in raw[a:b].split() if ORDER <= len(w) <= WINDOW})
                      for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        yield pa.record_batch([batch["label"], pa.array(found, pa.list_(pa.binary()))], names=["label", "words"])


def choose_landmarks(texts: DataFrame, most: int = LANDMARKS) -> list[bytes]:
    """Words that occur in more toxic texts (label, text) than chance explains, by the likelihood ratio.

    Texts with the same words count once. Where all such words are rare, the
    best few stand in, so that small samples have landmarks too.
    """
    texts = texts.select("label", "text").mapInArrow(_distinct_words, "label int, words array<binary>").dropDuplicates()
    texts = checkpoint(texts, "labelled_words")
    n, toxic = texts.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < n:
        return []
    counts = texts.select("label", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("label").alias("a"), F.count("*").alias("b")).withColumn("expected", F.col("b") * toxic / n)
    ratio = F.expr("a * ln(a / expected) + if(b > a, (b - a) * ln((b - a) / (b - expected)), 0)")
    ranked = (counts.where("a >= 3 and a > 2 * expected").select("word", ratio.alias("ratio"))
              .orderBy(F.desc("ratio"), "word").limit(most).collect())
    return [bytes(r["word"]) for k, r in enumerate(ranked) if r["ratio"] > LEAST_RATIO or k < FEW]


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Score each whole text of ``docs`` (doc_id, text) by what ``labels`` (doc_id, toxic) calls toxic.

    Labels of the held-out fold are never learned from, and at most ``sample``
    others are. Returns one row per row: doc_id, held_out, score (0 to 1) and
    predicted (1 from a score of 0.5). Null and empty texts get the score of a
    text that is close to no landmark. Without labels of both kinds, every
    score is the labels' smoothed mean.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = training_sample(texts.select("doc_id"), labels, "toxic", FOLDS, HELD_OUT, sample)
    landmarks = Landmarks(choose_landmarks(texts.join(F.broadcast(known), "doc_id")))  # at most ``sample`` ids

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"]):
                rows = landmarks.describe(data, offsets)
                lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())
                yield pa.record_batch([batch["doc_id"].slice(row, len(rows)), lists], names=["doc_id", "close"])

    rows = checkpoint(texts.mapInArrow(describe, "doc_id long, close array<float>"), "closeness")
    fitted = training_sample(rows, labels, "toxic", FOLDS, HELD_OUT, sample).toPandas()

    def describe_changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return describe(pa.record_batch({"doc_id": b["doc_id"], "text": pa.array(
            [landmarks.with_letters_put_in(t or "") for t in b["text"].to_pylist()], pa.string())}) for b in batches)

    # Toxic texts are learned from as they are and with letters put into their insults.
    changed = (texts.join(F.broadcast(known.where("label = 1").select("doc_id")), "doc_id").select("doc_id", "text")
               .mapInArrow(describe_changed, "doc_id long, close array<float>").toPandas())
    n = len(landmarks.words)
    both = [*fitted["close"], *changed["close"]]
    close = np.stack(both).astype(np.float64) if both else np.empty((0, n))
    machine = fit_machine(close, np.concatenate([fitted["label"].to_numpy(np.int64), np.ones(len(changed), np.int64)]), landmarks.kernel())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = batch["close"].flatten().to_numpy().reshape(batch.num_rows, n)
            yield pa.record_batch([batch["doc_id"], pa.array(machine.scores(close))], names=["doc_id", "score"])

    return rows.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
