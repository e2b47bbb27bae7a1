"""Spelling variants against plain comparisons of all pairs of words."""

import random
import re
import zlib
from collections import Counter

from tessera.llm import spelling
from tessera.llm.spelling import document_spellings, group_spellings, words_with_slips


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def plain(counts, fewest=2, times=10):
    n = {word: count for word, count in counts.items() if count >= fewest and word}
    near = {word: [other for other in n if one_apart(word, other)] for word in n}
    form = {}
    for word in n:
        best = min(near[word], key=lambda other: (-n[other], other), default=None)
        form[word] = best if best and n[best] >= times * n[word] else None
    out = []
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word] or "", root, n[word], len(near[word]), n.get(form[word], 0)))
    return sorted(out)


def found(df):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in df.collect())


def occurrences(spark, counts):
    rows = [(word, 1) for word, n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "word string, unit int")


def random_words(pick, letters, lengths, n):
    return Counter({"".join(pick.choices(letters, k=pick.choice(lengths))): pick.choice([1, 2, 3, 25, 40]) for _ in range(n)})


def test_short_and_long_words(spark):
    pick = random.Random(11)
    counts = random_words(pick, "ab", range(1, 12), 500) + random_words(pick, "aé𝒳", range(3, 7), 300) + Counter(
        {"x" * 300: 2, "x" * 299: 30, "x" * 298: 400})
    assert found(group_spellings(occurrences(spark, counts))) == plain(counts)


def test_large_groups_meet_in_parts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "MOST_OF_GROUP", 20)
    counts = random_words(random.Random(12), "abc", [7, 8], 600)
    assert found(group_spellings(occurrences(spark, counts))) == plain(counts)


def test_nulls_and_empty_tables(spark):
    assert found(group_spellings(spark.createDataFrame([(None,), ("",), ("",), ("once",)], "word string"))) == []
    assert words_with_slips(spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")).count() == 0


def test_documents_table(spark, data_dir):
    folder, counts = f"{data_dir}/sf0.001", Counter()
    capitals = str.maketrans(spelling.CAPITALS, spelling.CAPITALS.lower())
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""):
            run = run.translate(capitals)
            key = zlib.crc32(f"{r.doc_id}:{run}".encode())
            if key % 31 == 0:
                run = run[:key % len(run)] + run[key % len(run) + 1:]
            if len(run) >= 7:
                counts[run] += 1
    assert found(document_spellings(spark, folder)) == plain(counts)
