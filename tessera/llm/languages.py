"""Languages of texts, also of texts that mix them.

Every word gets a score for each language from its letter triples. The
scripts a word is written in narrow the languages down. The best sequence of
languages, where each change costs a penalty, labels spans of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labelled import fold
from tessera.llm.text_arrays import LOWER, SPACE, text_blocks, word_spans
from tessera.sources.tables import read_table

FOLDS, HELD_OUT = 5, 0
TRIPLES = 1 << 14
SWITCH_PENALTY = 8.0
UNKNOWN = "und"

#: Scripts by their lead bytes in UTF-8: Latin letters beyond ASCII, Greek, Cyrillic, Hebrew, Arabic, Indic, Thai and
#: Georgian to Ethiopic, East Asian, Hangul. ASCII letters and marks are common to all.
SCRIPT_LEADS = [range(0xC3, 0xCA), range(0xCD, 0xD0), range(0xD0, 0xD4), range(0xD6, 0xD8), range(0xD8, 0xDC),
                [0xE0], [0xE1], range(0xE3, 0xEA), range(0xEA, 0xEE)]
_SCRIPT_BITS = np.zeros(256, dtype=np.uint16)
for _bit, _leads in enumerate(SCRIPT_LEADS):
    _SCRIPT_BITS[list(_leads)] = 1 << _bit
_SCRIPT_BITS[list(range(65, 91)) + list(range(97, 123))] = 1 << len(SCRIPT_LEADS)
#: A script counts as a language's own from this share of its words.
_OWN_SCRIPT = 0.002


def _triples(data: np.ndarray) -> np.ndarray:
    """For each byte a bucket for it and its two neighbours, with all white space alike."""
    plain = np.where(SPACE[data], 32, LOWER[data]).astype(np.uint32)
    before, after = np.full_like(plain, 32), np.full_like(plain, 32)
    before[1:], after[:-1] = plain[:-1], plain[1:]
    mixed = (before * np.uint32(0x9E3779B1)) ^ (plain * np.uint32(0x85EBCA77)) ^ (after * np.uint32(0xC2B2AE3D))
    return ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F)) >> np.uint32(32 - 14)


def _word_scripts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduceat(_SCRIPT_BITS[data], starts) if len(starts) else np.empty(0, np.uint16)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter triples and, from TRIPLES on, scripts of words by language."""
    width = TRIPLES + 16
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), dtype=object)
        for first, data, offsets in text_blocks(batch["text"]):
            own = langs[first:first + len(offsets) - 1]
            starts, _, docs = word_spans(data, offsets)
            buckets, scripts = _triples(data), _word_scripts(data, starts)
            names, which = np.unique(own.astype(str), return_inverse=True)
            for k, name in enumerate(names):
                total = totals.setdefault(name, np.zeros(width, dtype=np.int64))
                mask = np.repeat(which == k, np.diff(offsets))
                total[:TRIPLES] += np.bincount(buckets[mask], minlength=TRIPLES)
                words = scripts[which[docs] == k]
                total[TRIPLES:] += [np.count_nonzero(words & np.uint16(1 << b)) for b in range(16)]
    for name, total in totals.items():
        some = np.flatnonzero(total)
        yield pa.record_batch({"lang": pa.array([name] * len(some), pa.string()), "feature": some, "n": total[some]})


class LanguageModel:
    """Scores of letter triples by language, and the scripts each language uses."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.langs = sorted(counts)
        table = np.array([counts[x] for x in self.langs], dtype=np.float64).reshape(len(self.langs), TRIPLES + 16)
        triples = table[:, :TRIPLES] + 0.5
        self.scores = np.log(triples / triples.sum(axis=1, keepdims=True)).astype(np.float32)
        self.scores -= self.scores.mean(axis=0)
        scripts = table[:, TRIPLES:]
        own = scripts > _OWN_SCRIPT * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
        self.scripts = (own * (1 << np.arange(scripts.shape[1]))).sum(axis=1).astype(np.uint16)

    def word_scores(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One row for each word; languages that don't use a word's script are out where another does."""
        buckets, scripts = _triples(data), _word_scripts(data, starts)
        result = np.empty((len(starts), len(self.langs)))
        for k, scores in enumerate(self.scores):
            sums = np.concatenate(([0.0], np.cumsum(scores[buckets], dtype=np.float64)))
            result[:, k] = sums[ends] - sums[starts]
        foreign = (scripts[:, None] & ~self.scripts) != 0
        result[foreign & ~foreign.all(axis=1, keepdims=True)] -= 4 * SWITCH_PENALTY
        return result


def best_languages(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the best path of its document (Viterbi), for all documents of a block at once.

    ``first`` has the first word of each document, and the number of words at the end.
    """
    n_words, n = scores.shape
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = first[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=0) + 1), side="right")
    number = np.min_scalar_type(n)
    came, path = np.empty((n_words, n), dtype=number), np.empty(n_words, dtype=number)
    state = np.zeros((len(sizes), n))
    for t, m in enumerate(active.tolist()):
        top = state[:m].argmax(axis=1)
        switched = state[np.arange(m), top][:, None] - penalty
        stay = state[:m] >= switched
        at = begin[:m] + t
        came[at] = np.where(stay, np.arange(n), top[:, None])
        state[:m] = np.where(stay, state[:m], switched) + scores[at]
    now = state.argmax(axis=1) if n else np.zeros(len(sizes), dtype=int)
    for t in range(len(active) - 1, -1, -1):
        m = active[t]
        at = begin[:m] + t
        path[at] = now[:m]
        now[:m] = came[at, now[:m]]
    return path


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Count letter triples and scripts of all texts of ``docs`` (text, lang) by language."""
    rows = (docs.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
            .where("lang is not null and text is not null").mapInArrow(_counts, "lang string, feature long, n long")
            .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    counts = {}
    for lang, own in rows.groupby("lang"):
        counts[lang] = np.zeros(TRIPLES + 16)
        counts[lang][own["feature"]] = own["n"]
    return LanguageModel(counts)


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Label spans of each whole text of ``docs`` (doc_id, text).

    Returns one row per row: doc_id, lang_pred (the language of most of its
    bytes, ties to the first by name), score (their share) and spans (lang,
    first_word, n_words). A text that is null or has no letter, and any text
    where nothing was learned, is "und" with score 0 and no spans.
    """
    span = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))
    names = np.array([*model.langs, UNKNOWN], dtype=object)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"]):
                n = len(offsets) - 1
                starts, ends, docs_of = word_spans(data, offsets)
                first = np.searchsorted(starts, offsets)
                lettered = np.zeros(len(data) + 1, dtype=np.int64)
                np.cumsum((_SCRIPT_BITS[data] >> len(SCRIPT_LEADS)) > 0, out=lettered[1:])
                lettered = lettered[offsets[1:]] > lettered[offsets[:-1]]
                for i in np.flatnonzero(~lettered & (np.diff(offsets) > 0)).tolist():
                    lettered[i] = any(map(str.isalpha, batch["text"][row + i].as_py()))
                lettered &= bool(model.langs)
                pred, share, spans = np.full(n, len(model.langs)), np.zeros(n), [[] for _ in range(n)]
                if len(starts) and model.langs:
                    path = best_languages(model.word_scores(data, starts, ends), first, penalty)
                    sizes = np.bincount(docs_of * len(model.langs) + path, ends - starts,
                                        n * len(model.langs)).reshape(n, -1)
                    pred = np.where(lettered, sizes.argmax(axis=1), pred)
                    share = np.where(lettered, sizes.max(axis=1) / np.maximum(sizes.sum(axis=1), 1), 0.0)
                    new = np.flatnonzero(np.concatenate(([True], (path[1:] != path[:-1]) | (docs_of[1:] != docs_of[:-1]))))
                    for at, until in zip(new.tolist(), np.append(new[1:], len(path)).tolist()):
                        if lettered[d := docs_of[at]]:
                            spans[d].append({"lang": model.langs[path[at]], "first_word": at - int(first[d]), "n_words": until - at})
                yield pa.record_batch([batch["doc_id"].slice(row, n), pa.array(names[pred], pa.string()), pa.array(share),
                                       pa.array(spans, span)], names=["doc_id", "lang_pred", "score", "spans"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(label, "doc_id long, lang_pred string, score double, "
                               "spans array<struct<lang: string, first_word: long, n_words: long>>"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document, and its spans."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_languages(docs.where(fold(F.col("doc_id"), FOLDS) != HELD_OUT))
    return label_languages(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "lang_pred", "score", "spans")
