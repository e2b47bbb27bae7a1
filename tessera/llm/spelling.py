"""Spelling variants: words that differ by one letter from a far more frequent one.

A vocabulary is indexed by position and letter: one bitset for each pair, with a
bit for each word that has the letter there. A word is compared with the whole
index at once. While its letters are read from left to right, four bitsets follow
the words that agree with it so far, and those that agree but for one letter
replaced, put in or left out. The latter two are looked up one position on or
back. All of a block's words are read in step.

Two words at most one letter apart share their first half or their last half.
So the vocabulary is dealt by halves, and an index covers a block of some groups
with a common half.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.staging import checkpoint
from tessera.sources.tables import read_table

SHORTEST, FEWEST = 7, 2
#: A word is a variant of a near one that is so many times as frequent.
TIMES = 10
#: One run of letters in so many loses a letter.
SLIP_EVERY = 31
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words in a block, if no group is larger; groups are split beyond the second number.
BLOCK_WORDS, MOST_OF_GROUP = 1_024, 16_384


def words_with_slips(docs: DataFrame, shortest: int = SHORTEST, slip_every: int = SLIP_EVERY) -> DataFrame:
    """Column word: the runs of Latin letters of all texts, A-Z in lower case, some of them one letter short.

    The CRC-32 of ``<doc_id>:<run>`` decides: where ``slip_every`` divides it, it names the
    letter that is left out. Results under ``shortest`` letters are dropped. Null texts have no words.
    """
    text = F.translate("text", CAPITALS, CAPITALS.lower())
    runs = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("of"), F.explode(
        F.regexp_extract_all(text, F.lit(f"[a-z\\u00C0-\\u00FF]{{{shortest},}}"), F.lit(0))).alias("run"))
    keyed = runs.withColumn("key", F.crc32(F.concat("of", F.lit(":"), "run").cast("binary")))
    return keyed.select(F.when(F.col("key") % slip_every != 0, F.col("run")).otherwise(F.expr(
        "concat(left(run, cast(key % length(run) as int)), substring(run, cast(key % length(run) as int) + 2))")).alias("word")).where(
        F.length("word") >= shortest)


def near_words(words: np.ndarray, lengths: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row, row) of words of the same group that are one replaced, added or missing letter apart.

    ``words`` has the letters of a word in a row, with zeros after its end.
    """
    n, longest = len(words), words.shape[1]
    width = -(-n // 64)

    def bits(rows: np.ndarray) -> np.ndarray:
        packed = np.zeros((len(rows), width * 8), np.uint8)
        packed[:, :-(-n // 8)] = np.packbits(rows, axis=1, bitorder="little")
        return packed.view(np.uint64)

    letters, codes = np.unique(words, return_inverse=True)
    codes = codes.reshape(words.shape)
    # Index by position and letter; one more position on either side where no word has a letter.
    index = np.zeros((longest + 2, len(letters), width), np.uint64)
    for at in range(longest):
        index[at + 1] = bits((codes[:, at] == np.arange(len(letters))[:, None]) & (letters[:, None] != 0))
    of_length = {length: bits((lengths == length)[None])[0] for length in range(int(lengths.min()) - 1, int(lengths.max()) + 2)}
    names, own = np.unique(groups, return_inverse=True)
    of_group = bits(own == np.arange(len(names))[:, None])
    left, right = [], []
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        equal = of_group[own[rows]]
        replaced, missing = np.zeros_like(equal), np.zeros_like(equal)
        added = equal
        for at in range(length):
            letter = codes[rows, at]
            here, on, back = index[at + 1, letter], index[at + 2, letter], index[at, letter]
            replaced = (replaced & here) | (equal & ~here)
            missing = (missing & back) | equal
            equal = equal & here
            added = (added & on) | equal
        near = (replaced & of_length[length]) | (added & of_length[length + 1]) | (missing & of_length[length - 1])
        row, word = np.nonzero(near)
        found, bit = np.nonzero(np.unpackbits(near[row, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        left.append(rows[row[found]])
        right.append(word[found] * 64 + bit)
    return np.concatenate(left), np.concatenate(right)


def _letters_of(words: list[str], width: int) -> np.ndarray:
    return np.array(words, dtype=f"<U{width}").view(np.uint32).reshape(len(words), width)


def _best_near(block: pa.Table) -> pa.RecordBatch:
    """For each word how many near ones the block has, and the most frequent of them."""
    names, n, half = block["word"].to_pylist(), block["n"].to_numpy(), block["half"].to_numpy()
    lengths = block["length"].to_numpy().astype(np.int64)
    words = _letters_of(names, int(lengths.max()))
    a, b = near_words(words, lengths, block["unit"].to_numpy())
    roles, last = block["role"].to_numpy(), block["last"].to_numpy(zero_copy_only=False)
    # Each pair counts in the group of its shorter word only, and by last halves only if the first ones differ.
    fits = (roles[a] != 1) & (roles[b] != 2) & (np.minimum(lengths[a], lengths[b]) == 2 * half[a] + block["odd"].to_numpy()[a])
    a, b = a[fits], b[fits]
    if len(a):
        within = np.arange(words.shape[1]) < half[a, None]
        again = last[a] & ((words[a] == words[b]) | ~within).all(axis=1)
        a, b = a[~again], b[~again]
    by_name = np.empty(len(names), np.int64)
    by_name[np.argsort(np.array(names, dtype=object), kind="stable")] = np.arange(len(names))
    order = np.lexsort((by_name[b], -n[b], a))
    a, b = a[order], b[order]
    rows, first, count = np.unique(a, return_index=True, return_counts=True)
    return pa.record_batch({"word": pa.array([names[i] for i in rows], pa.string()), "n_near": count.astype(np.int64),
                            "form": pa.array([names[i] for i in b[first]], pa.string()), "form_n": n[b[first]]})


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole groups together, until a block has enough words."""
    held, rows = [], 0
    for batch in batches:
        units = batch["unit"].to_numpy()
        starts = np.concatenate([[0], np.flatnonzero(np.diff(units)) + 1]) if len(units) else []
        done = 0
        for start in starts:
            before = held[-1]["unit"][-1].as_py() if start == done and held else units[start - 1] if start else None
            if rows + start - done >= BLOCK_WORDS and before != units[start]:
                yield _best_near(pa.Table.from_batches([*held, batch.slice(done, start - done)]))
                held, rows, done = [], 0, start
        held.append(batch.slice(done))
        rows += len(units) - done
    if rows:
        yield _best_near(pa.Table.from_batches(held))


def _by_halves(words: DataFrame) -> DataFrame:
    """Each word in the groups where it can meet a near one; large groups in parts, every two of which meet once."""
    length = F.length("word")
    # A group holds words of some length and those one letter longer; the half is that of the shorter ones.
    shorter = words.withColumn("length", length).withColumn("shorter", F.explode(F.array(length, length - 1)))
    half = F.floor(F.col("shorter") / 2).cast("int")
    sides = F.explode(F.array(*[F.struct(F.lit(last).alias("last"), F.expr(side).alias("part")) for last, side in (
        (False, "left(word, half)"), (True, "right(word, half)"))]))
    keyed = (shorter.withColumns({"half": half, "odd": F.col("shorter") % 2}).withColumn("side", sides)
             .select("word", "n", "length", "half", "odd", "side.last", F.xxhash64("shorter", "side.last", "side.part").alias("group")))
    large = keyed.groupBy("group").agg(F.count("*").alias("size")).where(F.col("size") > 1).select(
        F.col("group").alias("of"), F.floor(F.col("size") / MOST_OF_GROUP).alias("more"))
    parts = F.col("more")
    own = F.pmod(F.xxhash64("word"), parts + 1)
    # Role 0: both compared and compared with; 1: only compared with; 2: only compared.
    places = F.flatten(F.transform(F.sequence(F.lit(0).cast("long"), parts), lambda other: F.when(
        other == own, F.array(F.struct(own.alias("index"), own.alias("asked"), F.lit(0).alias("role")))).otherwise(F.array(
            F.struct(own.alias("index"), other.alias("asked"), F.lit(1).alias("role")),
            F.struct(other.alias("index"), own.alias("asked"), F.lit(2).alias("role"))))))
    return (keyed.join(large, F.col("group") == F.col("of")).withColumn("place", F.explode(places))
            .select("word", "n", "length", "half", "odd", "last", "place.role",
                    F.xxhash64("group", "place.index", "place.asked").alias("unit")))


def _roots(forms: DataFrame, most: int, times: int) -> DataFrame:
    """Follow word, form to the end. Frequencies grow at each step, which bounds the steps; each join doubles them."""
    steps = math.log(max(most, 1), times) + 1
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        onward = roots.select(F.col("word").alias("_from"), F.col("root").alias("_to"))
        roots = checkpoint(roots.join(onward, F.col("root") == F.col("_from"), "left")
                           .select("word", F.coalesce("_to", "root").alias("root")), "roots")
    return roots


def group_spellings(words: DataFrame, fewest: int = FEWEST, times: int = TIMES) -> DataFrame:
    """Each distinct word that occurs ``fewest`` times or more, with the word it is probably a variant of.

    ``words`` has one row for each occurrence, in column word; nulls and empty
    words are ignored, and other columns too. Two words are near if one replaced,
    added or missing code point turns one into the other. A word's form is the most
    frequent near word (of equally frequent ones the first by code points) if that is
    ``times`` (2 or more) times as frequent as the word, else null. The root is where
    following the forms ends, the word itself if it has none.

    Returns word, form, root, n, n_near and form_n.
    """
    counted = checkpoint(words.where(F.length("word") > 0).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest), "words")
    found = (_by_halves(counted).repartition("unit").sortWithinPartitions("half", "odd", "unit")
             .mapInArrow(_in_blocks, "word string, n_near long, form string, form_n long"))
    best = found.groupBy(F.col("word").alias("_of")).agg(F.sum("n_near").alias("n_near"), F.min(
        F.struct((-F.col("form_n")).alias("minus"), "form")).alias("best"))
    is_form = -F.col("best.minus") >= times * F.col("n")
    told = checkpoint(counted.join(best, F.col("word") == F.col("_of"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.form")).alias("form"),
        F.when(is_form, -F.col("best.minus")).alias("form_n")), "forms")
    roots = _roots(told.where("form is not null"), told.agg(F.max("n")).first()[0] or 1, times)
    return told.join(roots.withColumnRenamed("word", "_of"), F.col("word") == F.col("_of"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the longer words of all documents."""
    return group_spellings(words_with_slips(read_table(spark, tables_dir, "documents")))
