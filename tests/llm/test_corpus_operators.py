"""Corpus operators against brute force on small tables. All texts are made up for the tests."""

import base64
import json
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tessera.llm import (exact_copies, languages, mixing, packing, pseudo_likelihood, quality, secret_scan, similar_sets,
                         toxicity, vector_search)
from tessera.operators.staging import checkpoint

SCHEMA = "doc_id long, text string, lang string, source string, slot_note string"
WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "so") for b in ("n", "la", "ver", "dit", "x", "mon")]


def _documents():
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    rows = [(i, text(rng.choice([1, 3, 4, 5, 30, 80, 400])), "aa", f"s{i % 3}", "x") for i in range(60)]
    base = text(200).split()
    for i in range(60, 90):  # near copies, each with its own changes
        own = list(base)
        for _ in range(i % 5):
            own[rng.randrange(200)] = "changed" + str(i)
        rows.append((i, " ".join(own), "aa", "s0", "x"))
    rows += [(90 + i, rows[5][1].replace(" ", "\n\t"), None, None, None) for i in range(8)]
    rows += [(100, None, None, None, None), (101, "", "aa", "s1", ""), (102, " \n ", "aa", "s1", ""),
             (103, "a" * 30_000, "aa", "s1", ""), (104, text(20_000), "aa", "s2", ""), (105, "é ß 漢字 A", "bb", "s2", "")]
    return rows


@pytest.fixture(scope="module")
def rows():
    return _documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text, n=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} if words else set()


@pytest.mark.parametrize("block", [similar_sets.BLOCK_SHINGLES, 500])
def test_similar_sets_equal_all_pairs(docs, rows, block):
    sets = {r[0]: _shingles(r[1]) for r in rows}
    links = defaultdict(set)
    for a, s in sets.items():
        for b, t in sets.items():
            if a != b and s and 100 * len(s & t) >= 85 * len(s | t):
                links[a].add(b)
    component = {i: i for i in sets}
    for _ in sets:
        component = {i: min([component[i], *(component[j] for j in links[i])]) for i in sets}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links)
           for r in similar_sets.link_similar_sets(docs, block_shingles=block).collect()}
    assert got == {i: (len(s), component[i], len(links[i])) for i, s in sets.items()}


def test_linked_sets_always_share_a_key():
    rng = np.random.default_rng(1)
    classes = similar_sets.SizeClasses(85)
    for _ in range(2000):
        n = int(rng.integers(1, 90))
        own = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64))
        other = np.unique(np.concatenate([own[rng.random(len(own)) > rng.choice([0, .08, .15])],
                                          rng.integers(0, 1 << 63, int(rng.integers(0, 1 + n // 7)), dtype=np.uint64)]))
        both = len(np.intersect1d(own, other))
        if len(own) != both and 100 * both >= 85 * (len(own) + len(other) - both):
            assert np.isin(similar_sets.range_keys(own, classes), similar_sets.range_keys(other, classes)).any()


def test_linked_sets_share_a_key_in_any_order_of_shingles():
    rng = np.random.default_rng(2)
    classes = similar_sets.SizeClasses(80)
    levels = rng.integers(0, 256, 1 << 22, dtype=np.uint8)
    linked = 0
    for _ in range(2000):
        own = np.unique(rng.integers(0, 1 << 63, int(rng.integers(1, 300)), dtype=np.uint64) * np.uint64(2))
        other = np.unique(np.concatenate([own[rng.random(len(own)) > rng.choice([0, .1, .2])],
                                          rng.integers(0, 1 << 63, int(rng.integers(0, 1 + len(own) // 5)), dtype=np.uint64)]))
        both = len(np.intersect1d(own, other))
        if 100 * both >= 80 * (len(own) + len(other) - both):
            linked += 1
            assert np.isin(similar_sets.range_keys(own, classes, levels), similar_sets.range_keys(other, classes, levels)).any()
    assert linked > 500


def test_common_passage_brings_no_documents_together(spark):
    passage = " ".join(f"common{k}" for k in range(60))
    texts = [passage + "".join(f" own{i}x{k}" for k in range(40 + i % 30)) for i in range(300)]
    levels = similar_sets.shingle_levels(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4)
    classes = similar_sets.SizeClasses(85)
    keys = Counter(key for own in similar_sets._sets(pa.array(texts), 4)
                   for key in similar_sets.range_keys(own, classes, levels).tolist())
    assert max(keys.values()) == 1


def test_sequences_of_common_words_bring_no_documents_together(spark):
    phrase = "of the one and to the other in a way".split()
    texts = [" ".join(w for k in range(12) for w in [f"own{i}x{k}", *phrase[k % 6:k % 6 + 4]]) for i in range(300)]
    levels = similar_sets.shingle_levels(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4)
    levels[:1 << 22] = 100  # as in a corpus so large that all cells of shingles are equally full
    classes = similar_sets.SizeClasses(85)
    keys = Counter(key for own, rarest in similar_sets._levelled_sets(pa.array(texts), 4, levels)
                   for key in similar_sets.range_keys(own, classes, levels, rarest).tolist())
    assert max(keys.values()) == 1


def test_only_texts_with_a_possible_partner_are_moved(spark, monkeypatch):
    near = " ".join(f"near{k}" for k in range(100))
    texts = [" ".join(f"own{i}x{k}" for k in range(50)) for i in range(500)] + [near, near + " end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    moved, compressed = spark.sparkContext.accumulator(0), similar_sets._compressed

    def counted(batches, **settings):
        for batch in compressed(batches, **settings):
            moved.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(similar_sets, "_compressed", counted)
    linked = similar_sets.link_similar_sets(docs).where("n_links > 0").collect()
    assert {(r.doc_id, r.component_id) for r in linked} == {(500, 500), (501, 500)}
    assert 2 <= moved.value < 10


@pytest.mark.parametrize("digest", [exact_copies.sha256_of, lambda text: F.length(text).cast("string")])
def test_exact_copies(docs, rows, digest):
    """Also with a digest on which different texts collide: full texts decide."""
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub("[\x20\x09-\x0D]+", " ", r[1] or "")].append(r[0])
    found = exact_copies.find_exact_copies(docs, digest).select("row.doc_id", "keep_id", "group_size", "kept").collect()
    assert {tuple(r) for r in found} == {(i, min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    assert len(found) == len(rows)


def test_repeated_rows_keep_one(spark):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "same text"), (None, "other")], "doc_id long, text string")
    assert sorted(map(str, exact_copies.drop_exact_copies(docs).collect())) == [
        "Row(doc_id=1, text='same text')", "Row(doc_id=None, text='other')"]


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in rows}
    pieces = packing.token_pieces(docs, os.path.join(folder, packing.VOCABULARY))
    packed = packing.pack_pieces(pieces).cache()
    placed = packed.collect()
    back, sequences = defaultdict(dict), defaultdict(list)
    for r in placed:
        back[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {d: sum((p[s] for s in sorted(p)), []) for d, p in back.items()} == ids
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    assert sum(map(len, ids.values())) > 0.9 * packing.CAPACITY * len(sequences)
    for r in packing.packed_sequences(packed).collect():
        n = r.n_tokens
        assert len(r.tokens) == 4 * (n if n & (n - 1) == 0 else packing.CAPACITY)


def test_ids_equal_the_tokenizer():
    """Texts with the special token and with long runs of white space."""
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = packing.ChunkIds(os.path.join(folder, packing.VOCABULARY))
    end, space = "<|endoftext|>", " " * 12_000
    texts = [end, f"a {end} b", f"a{end}{end} b  {end}", f"{end}  x", f"a b{end}c d", "<|endoftext |>", " " * 1_000_000 + "a",
             f"one{space}two", f"one{space}", f"{space}\n1", f"a{space}\x1c{space}b", f"a {space}{end}{space} b", f"\t{space}\u3000!"]
    for text in texts:
        assert np.frombuffer(ids.of_text(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_secrets():
    """Keys and tokens here are made up and open nothing."""
    header = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    der = bytes([0x30, 46, 2, 1, 0, 0x30, 5, 6, 3, 43, 101, 112, 4, 34, 4, 32]) + bytes(range(32))
    key = base64.b64encode(der).decode()
    hidden = base64.b64encode(b"password=hunter2222").decode()
    text = f"é {header}.e30.c2ln PASSWORD: 'abc123' token=short AKIA{'A' * 16} {'ab12' * 6} x {key} y {hidden} {der.hex()}"
    base, more = secret_scan.find_secrets(text)
    assert [(secret_scan.KINDS[k], text[s:e]) for s, k, e in base] == [
        ("assign", "PASSWORD: 'abc123"), ("access", "AKIA" + "A" * 16), ("hex", "ab12" * 6), ("hex", der.hex())]
    assert [(secret_scan.KINDS[k], text[s:e]) for s, k, e in more] == [
        ("signed_token", f"{header}.e30.c2ln"), ("private_key", key), ("encoded", hidden), ("private_key", der.hex())]
    assert secret_scan.find_secrets("a" * 5000 + " eyJhbGciOiJ4.a.b") == ([(0, 2, 5000)], [])


def test_secrets_with_line_breaks():
    """Keys and passwords here are made up and open nothing."""
    der = bytes([0x30, 46, 2, 1, 0, 0x30, 5, 6, 3, 43, 101, 112, 4, 34, 4, 32]) + bytes(range(32))
    body = base64.b64encode(der).decode()
    key = "\n".join(["-----BEGIN PRIVATE KEY-----", body[:40], body[40:], "-----END PRIVATE KEY-----", ""])
    for secret in ("password=hunter2222\n", "# café\r\nHOST=example\r\n\tapi_key=abcdef123\r\n", key):
        for value in (base64.b64encode(secret.encode()).decode(), secret.encode().hex()):
            assert (2, 5, 2 + len(value)) in secret_scan.find_secrets(f"x {value} y")[1]
    harmless = base64.b64encode(b"nothing to see here\nand nothing there\n").decode()
    assert secret_scan.find_secrets(harmless)[1] == []
    for text in (json.dumps({"k": key}), json.dumps(json.dumps({"k": key})), key):
        assert [text[s:e][-25:] for s, k, e in secret_scan.find_secrets(text)[1] if k == 4] == ["-----END PRIVATE KEY-----"]


@pytest.mark.parametrize("before", ["", "key1=", "cfg-2=", "/", "/etc/conf/", "see "])
def test_encoded_secrets_after_names(before):
    """The passwords are made up for this test."""
    for secret in ("password=abc123", "token=abc123", "my password = correct-horse-battery"):
        value = base64.b64encode(secret.encode()).decode()
        assert (len(before), 5, len(before) + len(value)) in secret_scan.find_secrets(before + value + " end")[1]


def test_repeated_token_headers_take_linear_time():
    import time
    token = base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode().rstrip("=") + ".e30.c2ln"  # made up, signs nothing
    text = "eyJ" * 1_000_000 + " " + token
    begin = time.process_time()
    assert secret_scan.signed_tokens(text) == [(3_000_001, len(text))]
    assert time.process_time() - begin < 5


def test_vector_search(spark):
    rng = np.random.default_rng(2)
    table = [(i, rng.integers(-3, 4, 6).tolist()) for i in range(300)] + [(300, None), (301, [1, None, 2, 0, 0, 0]), (302, [1, 2])]
    vectors = spark.createDataFrame(table, "vec_id long, vector array<long>")
    got = {tuple(r) for r in vector_search.highest_products(vectors, vectors.where("vec_id % 10 = 0"), block=64).collect()}
    expected = set()
    for q, v in table[:300:10]:
        best = sorted((-int(np.dot(v, w)), i) for i, w in table[:300] if i != q)[:5]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert got == expected


def test_vector_search_never_broadcasts_the_repeated_queries(spark):
    table = [(i, [i % 7, i % 5, -i % 3]) for i in range(600)]
    vectors = spark.createDataFrame(table, "vec_id long, vector array<long>")
    found = vector_search.highest_products(vectors, vectors.where("vec_id % 10 = 0"), block=8)
    assert len(found.collect()) == 300
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_mixing_stays_within_a_block(docs, rows):
    blocks = mixing.quotas({"a": 5, "b": 3, "c": 1.5}, 64)
    seen = Counter()
    for slot, source in enumerate(mixing.earliest_deadline_first(blocks), 1):
        seen[source] += 1
        assert all(abs(seen[s] - slot * n / sum(blocks.values())) < 1 for s, n in blocks.items())
    placed = mixing.schedule_sources(docs, block_bytes=500).collect()
    assert sorted(r.doc_id for r in placed) == sorted(r[0] for r in rows)
    assert all(len({r.source for r in placed if r.slot == s}) == 1 for s in {r.slot for r in placed})


@pytest.mark.parametrize("seed", range(40))
def test_sources_keep_their_weights_until_one_runs_out(seed):
    rng = random.Random(seed)
    names = "abcdefgh"[:rng.randrange(1, 9)]
    available = {s: rng.choice([1, 5, 90, 900, 20_000]) for s in names}
    weights = {s: rng.choice([1, 2, 0.3, 7, rng.random(), 0.00001]) for s in names}
    period = rng.choice([50, 1000, mixing.PERIOD])
    first = Counter()
    for phase in mixing.plan_phases(available, weights, period):
        assert phase["first_blocks"] == {s: first[s] for s in phase["blocks"]}
        whole, seen = sum(phase["blocks"].values()), Counter()
        order = list(mixing.earliest_deadline_first(phase["blocks"]))
        for slot in range(phase["length"]):
            seen[order[slot % whole]] += 1
            assert all(abs(seen[s] * whole - (slot + 1) * n) < whole for s, n in phase["blocks"].items())
            if slot + 1 < phase["length"]:
                assert all(first[s] + seen[s] < available[s] for s in phase["blocks"])
        assert all(seen[s] == n for s, n in phase["served"].items())
        first += seen
    assert first == available


def test_weights_as_whole_numbers():
    assert mixing.quotas({"a": 1, "b": 2}) == {"a": 1, "b": 2}
    assert mixing.quotas({"a": 0.2, "b": 0.3, "c": 0.5}) == {"a": 2, "b": 3, "c": 5}
    rare = mixing.quotas({"a": 2 ** 0.5, "b": 0.00001})
    assert rare["b"] / sum(rare.values()) == pytest.approx(0.00001 / 2 ** 0.5, abs=1e-6)


def test_mixed_order_keeps_all_rows(docs, rows, spark):
    """Also repeated rows, rows without id and columns named like those of the schedule."""
    odd = rows + rows[:3] + [(None, "a b", "aa", "s1", "x"), (None, "c", "aa", None, "y"), (None, None, None, None, None)]
    odd = spark.createDataFrame(odd, docs.schema).withColumnRenamed("lang", "slot").withColumnRenamed("slot_note", "place")
    mixed = mixing.in_mixed_order(odd)
    assert mixed.columns == odd.columns
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, odd.collect()))


def test_sequences_keep_the_mixed_order(spark):
    """The small source has a third of the bytes until it runs out, though only a fifth of all."""
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices(WORDS, k=rng.randrange(100, 700))), "small" if i % 5 == 0 else "large") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = checkpoint(mixing.schedule_sources(docs, block_bytes=8192, period=16).orderBy("slot", "place", "doc_id"))
    source = {r[0]: r[2] for r in rows}
    packed = packing.pack_documents(mixed, stretch=256).collect()
    last = max(r.sequence_id for r in packed) + 1
    assert {r.sequence_id for r in packed} == set(range(last))
    for part in range(5):  # each a tenth of the sequences
        tokens = Counter()
        for r in packed:
            if part <= 10 * r.sequence_id / last < part + 1:
                tokens[source[r.doc_id]] += r.length
        assert tokens["small"] / tokens.total() == pytest.approx(1 / 3, abs=0.06)


def _labelled(spark, good, bad, column, n=400):
    rng = random.Random(3)
    rows = [(i, (bad if i % 4 == 0 else good)(rng)) for i in range(n)]
    labels = [(i, int((i % 4 == 0) == (column == "toxic"))) for i in range(n)]
    return (spark.createDataFrame(rows + [(n, None), (n + 1, "")], "doc_id long, text string"),
            spark.createDataFrame(labels, f"doc_id long, {column} int"), dict(labels))


def _held_out_accuracy(result, truth):
    rows = [r for r in result.collect() if r.doc_id in truth]
    assert len(rows) == len(truth) and all(0 <= r.score <= 1 for r in rows)
    return np.mean([r.predicted == truth[r.doc_id] for r in rows if r.held_out])


def test_quality(spark):
    plain = lambda rng: " ".join(rng.choice(WORDS) for _ in range(60))
    docs, labels, truth = _labelled(spark, plain, lambda rng: " ".join(rng.choice(WORDS).upper() + "!!" for _ in range(40)), "quality")
    result = quality.score_quality(docs, labels)
    assert _held_out_accuracy(result, truth) > 0.95
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in result.collect())


@pytest.mark.parametrize("known", [[], [(1, None), (2, None)], [(5000, 1), (5001, 0)]])
def test_all_stay_without_usable_labels(docs, rows, spark, known):
    labels = spark.createDataFrame(known, "doc_id long, quality int")
    assert quality.drop_poor_documents(docs, labels).count() == len(rows)


def test_toxicity_with_gaps(spark):
    """The insult is an invented word."""
    plain = lambda rng: " ".join(rng.choice(WORDS) for _ in range(40))
    docs, labels, truth = _labelled(spark, plain, lambda rng: plain(rng) + " grufnak " + plain(rng), "toxic")
    odd = spark.createDataFrame([(1000, "ban g.r-u.f.n-a.k kola"), (1001, "ban g r u f n a k kola"), (1002, "ban grufxnak"), (1003, "ban kola")],
                                "doc_id long, text string")
    result = toxicity.score_toxicity(docs.union(odd), labels)
    assert _held_out_accuracy(result, truth) > 0.95
    scores = {r.doc_id: r.score for r in result.where("doc_id >= 1000").collect()}
    assert min(scores[1000], scores[1001]) >= 0.5 and scores[1002] > scores[1003]


def test_toxicity_with_letters_put_in(spark):
    """The insults are invented words, some with letters put in for the test."""
    plain = lambda rng: " ".join(rng.choice(WORDS) for _ in range(40))
    docs, labels, _ = _labelled(spark, plain, lambda rng: f"{plain(rng)} {rng.choice(['grufnak', 'plozed'])} {plain(rng)}", "toxic")
    words = ["grufxnak", "gruefnaok", "grxxufnak", "ploxzed", "pleozaed", "ploqqzed"]
    odd = spark.createDataFrame([(1000 + i, f"ban kola {w} miver") for i, w in enumerate([*words, "kola", "tuver"])], "doc_id long, text string")
    got = {r.doc_id - 1000: r.predicted for r in toxicity.score_toxicity(docs.union(odd), labels).where("doc_id >= 1000").collect()}
    assert [got[i] for i in range(len(got))] == [1] * len(words) + [0, 0]


def test_subsequence_kernel_equals_definition():
    from itertools import combinations

    def slow(s, t):
        u = defaultdict(float)
        for i in combinations(range(len(s)), 3):
            u[tuple(s[k] for k in i)] += 0.6 ** (i[-1] - i[0] + 1)
        return sum(u[tuple(t[k] for k in j)] * 0.6 ** (j[-1] - j[0] + 1) for j in combinations(range(len(t)), 3) if tuple(t[k] for k in j) in u)

    for s, t in (("grufnak", "gruxfnak"), ("abcabc", "abc"), ("aaaa", "aaa"), ("xyz", "abc")):
        a, b = (np.frombuffer(x.encode(), np.uint8)[None].astype(np.int16) for x in (s, t))
        assert toxicity.subsequence_kernel(a, b)[0] == pytest.approx(slow(s, t), rel=1e-4)


def test_languages(spark):
    rng = random.Random(4)
    kinds = {"aa": ["wolken", "zeit", "schnell", "und"], "bb": ["nuvola", "tempo", "presto", "che"], "cc": ["облако", "время", "быстро"]}
    text = lambda lang, n: " ".join(rng.choice(kinds[lang]) for _ in range(n))
    docs = spark.createDataFrame([(i, text(lang, 20), lang) for i, lang in enumerate(list(kinds) * 20)], "doc_id long, text string, lang string")
    model = languages.learn_languages(docs)
    asked = [(0, text("aa", 9) + " " + text("bb", 30)), (1, text("cc", 5)), (2, None), (3, "12 !?"), (4, "")]
    got = {r.doc_id: r for r in languages.label_languages(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["bb", "cc", "und", "und", "und"]
    assert [(s.lang, s.first_word, s.n_words) for s in got[0].spans] == [("aa", 0, 9), ("bb", 9, 30)]


def test_best_languages_equal_all_paths():
    from itertools import product
    rng = np.random.default_rng(6)
    scores = rng.normal(0, 2, (11, 3))
    first = np.array([0, 5, 5, 11])
    path = languages.best_languages(scores, first, 1.5)
    value = lambda own, p: sum(own[i, k] for i, k in enumerate(p)) - 1.5 * sum(a != b for a, b in zip(p, p[1:]))
    for a, b in ((0, 5), (5, 11)):
        assert value(scores[a:b], path[a:b]) == pytest.approx(max(value(scores[a:b], p) for p in product(range(3), repeat=b - a)))


def test_more_languages_than_a_byte_counts():
    scores = np.zeros((3, 1000))
    scores[:, 280] = 9
    assert languages.best_languages(scores, np.array([0, 2, 3]), 2.0).tolist() == [280] * 3


def test_likelihood_prefers_usual_texts(spark):
    rng = random.Random(8)
    usual = lambda: " ".join(["ban", "kola", "miver"] * 10)
    rows = [(i, usual()) for i in range(80)] + [(80, " ".join(rng.sample(["ban", "kola", "miver"] * 10, 30))), (81, None)]
    got = {r.doc_id: r for r in pseudo_likelihood.score_likelihood(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].score > got[80].score and got[0].n_words == 30
    assert got[81].score is None and got[81].log_likelihood == 0


def test_likelihood_of_every_word_depends_on_its_neighbours(spark, monkeypatch):
    # Invented words of one shape, far more than have a class of their own, in pairs that stay together.
    monkeypatch.setattr(pseudo_likelihood, "BLOCK_WORDS", 1_000)
    monkeypatch.setattr(pseudo_likelihood, "SHARE_WORDS", 700)
    rng = random.Random(9)
    pairs = [(f"k{i:03}a", f"m{i:03}a") for i in range(400)]
    together = lambda: " ".join(word for pair in rng.sample(pairs, 30) for word in pair)
    apart = [word for pair in pairs[:60] for word in pair]
    once, twice = (" ".join(f"{letter}{rng.randrange(10 ** 9):09}" for _ in range(60)) for letter in "xy")
    rows = [(i, together()) for i in range(300)] + [(300, " ".join(apart[::2])), (301, once), (302, twice), (303, twice), (304, " ")]
    got = {r.doc_id: r for r in pseudo_likelihood.score_likelihood(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    assert len(got) == 305 and got[304].n_words == 0
    assert min(got[i].score for i in range(300)) > got[300].score + 2
    assert got[302].score == pytest.approx(got[303].score) and got[302].score > got[301].score + 2

    # The same by plain counting: words that stand beside a neighbour, but for the occurrence itself.
    beside, n = Counter(), Counter()
    for _, text in rows:
        words = text.split()
        beside.update(zip(words, words[1:]))
        n.update(words)
    for doc in (0, 302):
        words = rows[doc][1].split()
        least = [((beside[a, b] - 1) / (n[a] - 1 + n[a] ** pseudo_likelihood.VARIETY)
                  + (beside[b, c] - 1) / (n[c] - 1 + n[c] ** pseudo_likelihood.VARIETY)) / 2 for a, b, c in zip(words, words[1:], words[2:])]
        # The network's guess adds a little; the first and the last word have the text's end beside them.
        assert sum(map(math.log, least)) + 2 * math.log(1e-6) < got[doc].log_likelihood < sum(math.log(p + 0.05) for p in least)


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    for result in (similar_sets.link_similar_sets(empty), exact_copies.find_exact_copies(empty), packing.pack_documents(empty),
                   secret_scan.scan_secrets(empty), mixing.schedule_sources(empty), quality.score_quality(empty, labels),
                   toxicity.score_toxicity(empty, labels), languages.label_languages(empty, languages.learn_languages(empty)),
                   pseudo_likelihood.score_likelihood(empty), vector_search.highest_products(vectors, vectors)):
        assert result.count() == 0


def test_operators_take_odd_rows(docs, spark):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(60)], "doc_id long, quality int, toxic int")
    odd = docs.union(docs.where("doc_id < 3")).union(spark.createDataFrame([(None, "ban kola", None, None, None)], SCHEMA))
    n = odd.count()
    for result in (similar_sets.link_similar_sets(odd), exact_copies.find_exact_copies(odd), secret_scan.scan_secrets(odd),
                   mixing.schedule_sources(odd), quality.score_quality(odd, labels), toxicity.score_toxicity(odd, labels),
                   languages.label_languages(odd, languages.learn_languages(odd)), pseudo_likelihood.score_likelihood(odd)):
        assert result.count() == n
