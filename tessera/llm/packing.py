"""Packing of tokenized documents into sequences of one length.

A document's ids are cut into full sequences and one shorter rest. The order in
which the documents are stored is kept: it is cut into stretches of some
thousand pieces, and each stretch is packed alone, so a corpus that mixes its
sources by weight has the same weights in its sequences. Within a stretch the
rests are packed by their histogram: lengths are placed longest first, each into
the shortest packs that have room, and packs alike are counted, not listed.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tessera.operators.row_ids import assign_row_ids
from tessera.operators.staging import checkpoint
from tessera.sources.tables import read_table

CAPACITY = 1024
END_OF_TEXT = 0
#: Pieces that are packed together: enough to fill sequences well, few enough to stay near their place in the corpus.
STRETCH = 4096
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The text that the vocabulary's tokenizer turns into one id of its own, which follows those of the ranks.
SPECIAL = "<|endoftext|>"
#: White space as the split pattern has it, in runs too long for its search, which steps back from their ends.
LONG_SPACE = re.compile(r"[^\S\x1C-\x1F]{10000,}")
_CACHED_CHUNKS = 400_000


class ChunkIds(dict):
    """Token ids, as packed 32-bit integers, of chunks of text that begin with a space.

    A space before a character that isn't white space always begins a new
    piece of the tokenizer's split, so a text's ids are those of its chunks,
    one after the other, and repeated chunks need no second look.
    """

    def __init__(self, path: str):
        super().__init__()
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary
        self.encode_space = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=ranks,
                                              special_tokens={}).encode_ordinary
        self.special = len(ranks)

    def packed(self, text: str) -> bytes:
        ids: list[int] = []
        for n, part in enumerate(text.split(SPECIAL)):
            ids += [self.special] if n else []
            at = 0
            for run in LONG_SPACE.finditer(part):
                # The last space before a word belongs to the word.
                end = run.end() - (run.end() < len(part))
                ids += self.encode(part[at:run.start()]) + self.encode_space(part[run.start():end])
                at = end
            ids += self.encode(part[at:])
        return np.array(ids, dtype="<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= _CACHED_CHUNKS:
            self.clear()
        ids = self[chunk] = self.packed(" " + chunk)
        return ids

    def of_text(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if "" in rest or any(c[0].isspace() for c in rest if c[0] < "!" or c[0] > "~"):
            return self.packed(text)
        return self.packed(first) + b"".join([self[c] for c in rest])


_tokenizers: dict[str, ChunkIds] = {}


def with_stored_place(docs: DataFrame) -> DataFrame:
    """doc_id and text with ``file`` and ``row``, where each row is stored; both are null if ``docs`` isn't read from files."""
    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")]
    try:
        return docs.select(*columns, F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    except AnalysisException:
        return docs.select(*columns, F.lit(None).cast("string").alias("file"), F.lit(None).cast("long").alias("row"))


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize whole texts and cut them into pieces of ``capacity`` ids and a rest.

    ``vocabulary`` is the path of a rank file that every executor can read. An
    id 0 ends each document, so a null or empty text has one id. Returns
    doc_id, start, length, doc_tokens, ids (packed little-endian unsigned
    32-bit integers), and the file and row that hold the document. Rows with a null or repeated doc_id are documents of their own.
    """
    end = np.array([END_OF_TEXT], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizers.get(vocabulary) or _tokenizers.setdefault(vocabulary, ChunkIds(vocabulary))
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                rows = []
                for doc_id, text, *place in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "file", "row"))):
                    ids = tokenizer.of_text(text or "") + end
                    n = len(ids) // 4
                    rows += [(doc_id, s, min(capacity, n - s), n, ids[4 * s:4 * (s + capacity)], *place)
                             for s in range(0, n, capacity)]
                columns = list(zip(*rows))
                kinds = [pa.int64()] * 4 + [pa.binary(), pa.string(), pa.int64()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=["doc_id", "start", "length", "doc_tokens", "ids", "file", "row"])

    return with_stored_place(docs).mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary, file string, row long")


def plan_packs(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place all lengths of a histogram: (length, first rank, count, first sequence, offset).

    A run of sequences with equal contents is kept as (first sequence, count)
    under the room left in them.
    """
    room: dict[int, list[tuple[int, int]]] = {}
    plan, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        left, rank, filled = histogram[length], 0, []
        while left:
            most = max(room, default=0)
            if most >= length:
                first, count = room[most].pop()
                placed = min(left, count)
                if count > placed:
                    room[most].append((first + placed, count - placed))
                if not room[most]:
                    del room[most]
            else:
                most, first, placed = capacity, sequences, left
                sequences += left
            plan.append((length, rank, placed, first, capacity - most))
            if most > length:
                room.setdefault(most - length, []).append((first, placed))
            rank += placed
            left -= placed
    return plan


def _pack_stretch(capacity: int, names: list[str], table: pa.Table) -> pa.Table:
    """Pack one stretch; its sequences are numbered from 0 by their earliest pieces."""
    table = table.sort_by("_place")
    lengths = table["length"].to_numpy()
    by_length = np.argsort(lengths, kind="stable")
    values, first_of, counts = np.unique(lengths[by_length], return_index=True, return_counts=True)
    begin = dict(zip(values.tolist(), first_of.tolist()))
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for length, first, count, opened, at in plan_packs(dict(zip(values.tolist(), counts.tolist())), capacity):
        own = by_length[begin[length] + first:begin[length] + first + count]
        sequence[own] = opened + np.arange(count)
        offset[own] = at
    _, earliest, which = np.unique(sequence, return_index=True, return_inverse=True)
    number = np.empty(len(earliest), np.int64)
    number[np.argsort(earliest)] = np.arange(len(earliest))
    return (table.select([*names, "_stretch"]).append_column("_sequence", pa.array(number[which]))
            .append_column("offset", pa.array(offset)))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, stretch: int = STRETCH) -> DataFrame:
    """Give each piece its sequence_id and its offset there; all other columns but file and row stay.

    ``pieces`` needs doc_id, start, length (1 to ``capacity``), file and row.
    Each ``stretch`` pieces that follow each other in the stored files share
    their sequences, and sequences are numbered in that order; pieces that
    come from no file are ordered by doc_id. No two pieces overlap, and a
    sequence has no gap before its last id. An empty table gives an empty result.
    """
    # Writers number their files; a longer name has a higher number.
    placed = assign_row_ids(pieces, [F.length("file"), "file", "row", "doc_id", "start"], "_place").drop("file", "row")
    names = [c for c in placed.columns if c != "_place"]
    fields = [*placed.select(names).schema.fields, *(T.StructField(c, T.LongType()) for c in ("_stretch", "_sequence", "offset"))]

    def pack(table: pa.Table) -> pa.Table:
        return _pack_stretch(capacity, names, table)

    packed = checkpoint(placed.withColumn("_stretch", F.floor((F.col("_place") - 1) / stretch)).groupBy("_stretch")
                        .applyInArrow(pack, T.StructType(fields)), "packed_stretches")
    counts = packed.groupBy("_stretch").agg((F.max("_sequence") + 1).alias("_n"))
    # One row for each stretch of some thousand pieces.
    before = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_stretch", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    return (packed.join(starts, "_stretch")
            .withColumn("sequence_id", F.col("_first") + F.col("_sequence")).drop("_stretch", "_first", "_sequence"))


def packed_sequences(packed: DataFrame, capacity: int = CAPACITY, padding: int = END_OF_TEXT) -> DataFrame:
    """Training sequences from packed pieces with ids: sequence_id, n_tokens and tokens.

    Sequences are padded to ``capacity``, except those whose length is a power of two.
    """
    parts = packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"),
                                              F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b"").cast("binary"), lambda a, x: F.concat(a, x["ids"]))
    pad = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(capacity - F.col("n_tokens")).cast("int")
    fill = F.unhex(F.repeat(F.lit(np.array([padding], dtype="<u4").tobytes().hex()), pad))
    return parts.select("sequence_id", "n_tokens", F.concat(joined, fill).alias("tokens"))


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY,
                   stretch: int = STRETCH) -> DataFrame:
    """The packing plan of ``docs``: where each piece lies, with a checksum of its ids.

    Sequences follow the order in which ``docs`` is stored, stretch by stretch.
    ``vocabulary`` defaults to the public byte-level vocabulary in the folder TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = token_pieces(docs, path, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(checkpoint(pieces, "pieces"), capacity, stretch).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
