"""Secrets in texts: patterns, and encodings that prove what they hold.

Patterns find assignments, access key ids and long hexadecimal values. Runs
of base64 or hexadecimal characters are also decoded, and reported only if
their structure holds: a signed token whose header is JSON that names an
algorithm, a private key whose nested lengths add up, or an encoded text that
itself contains an assignment, access key id or private key.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: In the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "signed_token", "private_key", "encoded"]

ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Access key ids, hexadecimal values and encoded keys all lie in such runs.
RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Values that may be encoded: the shortest secret with its name has 12 bytes, which are 16 letters of base64.
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{16,}=*")
BETWEEN_SLASHES = re.compile(r"[A-Za-z0-9+_-]{16,}=*")
#: How the header of a signed token begins, and its parts.
HEADER = "eyJ"
TOKEN_PART = re.compile(r"[A-Za-z0-9_-]+")
TOKEN_REST = re.compile(r"\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: Line breaks of a key may be escaped, as in JSON.
ARMOURED = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----((?:[A-Za-z0-9+/=\s]|\\+[nrt])+)-----END \1-----")
BREAK = re.compile(r"\s+|\\+[nrt]")
OPENSSH = b"openssh-key-v1\0"

Span = tuple[int, int, int]


def decoded(value: str) -> list[bytes]:
    """What ``value`` is as hexadecimal and as base64 of either alphabet."""
    found = []
    if re.fullmatch(r"(?:[0-9a-fA-F]{2})+", value):
        found.append(bytes.fromhex(value))
    body = value.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        found.append(base64.b64decode(body + "=" * (-len(body) % 4), validate=True))
    except (binascii.Error, ValueError):
        pass
    return found


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of the DER elements that fill ``data`` exactly, or None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            n = length & 0x7F
            if not 0 < n <= 4 or at + n > len(data):
                return None
            length, at = int.from_bytes(data[at:at + n], "big"), at + n
        if at + length > len(data):
            return None
        found.append((tag, data[at:at + length]))
        at += length
    return found


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is a private key whose nested lengths add up."""
    if data.startswith(OPENSSH):
        at = len(OPENSSH)
        for _ in range(3):  # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at + 4 < len(data) and 0 < int.from_bytes(data[at:at + 4], "big") < 16
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = _elements(outer[0][1]) or []
    tags = [tag for tag, _ in inner]
    if tags[:3] == [0x02, 0x30, 0x04]:  # version, algorithm, key
        algorithm = _elements(inner[1][1])
        return bool(algorithm) and algorithm[0][0] == 0x06
    return tags[:2] == [0x02, 0x04] and inner[0][1] == b"\x01" or len(tags) >= 9 and set(tags[:9]) == {0x02}


def is_signed_token(value: str) -> bool:
    """Whether the first part of ``value`` is a JSON header that names an algorithm."""
    for data in decoded(value.split(".")[0]):
        try:
            header = json.loads(data)
        except (ValueError, RecursionError):
            continue
        if isinstance(header, dict) and isinstance(header.get("alg"), str):
            return True
    return False


def armoured_keys(text: str) -> list[tuple[int, int]]:
    """Start and end of each private key between its BEGIN and END lines."""
    return [m.span() for m in ARMOURED.finditer(text) if any(map(is_private_key, decoded(BREAK.sub("", m[2]))))]


def _holds_secret(data: bytes) -> bool:
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return False
    return "".join(text.split()).isprintable() and (
        bool(ACCESS.search(text)) or any(len(m[2]) >= 6 for m in ASSIGN.finditer(text)) or bool(armoured_keys(text)))


def encoded_secret(text: str, start: int, end: int) -> list[Span]:
    """The span from ``start`` to ``end`` if it is an encoded key or an encoded text with a secret."""
    for data in decoded(text[start:end]):
        if is_private_key(data):
            return [(start, 4, end)]
        if _holds_secret(data):
            return [(start, 5, end)]
    return []


def signed_tokens(text: str) -> list[tuple[int, int]]:
    """Start and end of each signed token. Each part is read once, however often a header seems to begin in it."""
    found, start = [], text.find(HEADER)
    while start >= 0:
        end = TOKEN_PART.match(text, start).end()
        rest = TOKEN_REST.match(text, end)
        if rest and is_signed_token(text[start:rest.end()]):
            found.append((start, rest.end()))
            end = rest.end()
        start = text.find(HEADER, end)
    return found


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Spans found by patterns, and those that decoding confirms: (start, index of the kind, end)."""
    base = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    more = []
    for run in RUN.finditer(text):
        start, end = run.span()
        base += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text, start, end)]
        base += [(m.start(), 2, m.end()) for m in HEX.finditer(text, start, end)]
        for value in ENCODED.finditer(text, start, end):
            found = encoded_secret(text, *value.span())
            more += found or [span for part in BETWEEN_SLASHES.finditer(text, *value.span()) if part.span() != value.span()
                              for span in encoded_secret(text, *part.span())]
    more += [(start, 3, end) for start, end in signed_tokens(text)]
    more += [(start, 4, end) for start, end in armoured_keys(text)]
    return sorted(base), sorted(more)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Find secrets in each whole text of ``docs`` (doc_id, text).

    Returns one row per row: doc_id and two arrays of (kind, start, end), with
    positions in characters and the end excluded: ``pattern_spans`` and
    ``decoded_spans``, both by start. A null or empty text has none.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(t.as_py() or "") for t in batch["text"]]
            columns = [pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in both[i]] for both in found], span)
                       for i in (0, 1)]
            yield pa.record_batch([batch["doc_id"], *columns], names=["doc_id", "pattern_spans", "decoded_spans"])

    kind = "array<struct<kind: string, start: long, end: long>>"
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(scan, f"doc_id long, pattern_spans {kind}, decoded_spans {kind}"))


def _listed(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document: counts by kind, a digest of the pattern spans, and all spans."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long")
    order = F.array(*[F.lit(k) for k in KINDS])
    both = F.array_sort(F.transform(
        F.concat("pattern_spans", "decoded_spans"),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("order"),
                           s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(_listed(F.col("pattern_spans")).cast("binary"), 256).alias("base_sha256"), _listed(both).alias("spans"))
