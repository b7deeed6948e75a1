"""Secrets in text: patterns, and encoded values confirmed by decoding their structure.

Three patterns find values that are written like secrets: assignments to a name such as
``password``, access key ids, and long hexadecimal runs. Beyond them, base64 and
hexadecimal candidates are decoded, and reported only if their content parses whole:

- ``token``: a signed token, whose header is a JSON object that names an algorithm;
- ``key``: a key in DER (nested lengths that add up, with the integers or object
  identifiers of a key inside) or in the OpenSSH private format.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.stored import documents_of

ASSIGN = re.compile(
    r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
PEM = re.compile(r"-----BEGIN ([A-Z0-9 ]*KEY)-----([A-Za-z0-9+/=\s]+)-----END \1-----")
# A DER sequence starts with the byte 0x30, an OpenSSH private key with its magic text.
ENCODED = re.compile(r"(?<![A-Za-z0-9+/])(?:M[A-P]|b3BlbnNzaC1rZXktdjEA)[A-Za-z0-9+/]{30,}={0,2}")
HEX_SEQUENCE = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{62,}(?![0-9A-Fa-f])")
OPENSSH_MAGIC = b"openssh-key-v1\x00"
KINDS = ("assign", "access", "hex", "token", "key")
BASE_KINDS = KINDS[:3]
PLACEHOLDER = "[secret]"

Span = tuple[int, int, str]


def _unpadded(text: str, urlsafe: bool = False) -> bytes:
    text = text.rstrip("=")
    text += "=" * (-len(text) % 4)
    try:
        return base64.b64decode(text, altchars=b"-_" if urlsafe else None, validate=True)
    except (binascii.Error, ValueError):
        return b""


def is_signed_token(text: str) -> bool:
    """Whether the first part decodes to a JSON object with an ``alg`` entry."""
    try:
        header = json.loads(_unpadded(text.split(".")[0], urlsafe=True))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _der_items(data: bytes, start: int, end: int) -> list[tuple[int, int, int]] | None:
    """Tag and content bounds of the elements that fill the range exactly, or None."""
    items = []
    while start < end:
        if start + 2 > end:
            return None
        tag, length, at = data[start], data[start + 1], start + 2
        if length >= 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > end:
                return None
            length, at = int.from_bytes(data[at:at + size], "big"), at + size
        if at + length > end:
            return None
        items.append((tag, at, at + length))
        start = at + length
    return items


def is_der_key(data: bytes) -> bool:
    """Whether the bytes are one DER sequence that holds the parts of a key."""
    top = _der_items(data, 0, len(data)) if data[:1] == b"\x30" else None
    if not top or len(top) != 1:
        return False
    parts = _der_items(data, *top[0][1:])
    if not parts or len(parts) < 2:
        return False
    tags = [tag for tag, _, _ in parts]
    if tags[0] == 0x30:  # an algorithm, then the public key as a bit string
        inner = _der_items(data, *parts[0][1:])
        return bool(inner) and inner[0][0] == 0x06 and tags[1] == 0x03
    if tags[0] != 0x02:
        return False
    # Version and numbers; version, algorithm and key octets; or version and key octets.
    return all(tag == 0x02 for tag in tags) or tags[1] == 0x04 or (
        tags[1] == 0x30 and len(tags) > 2 and tags[2] == 0x04)


def is_key(data: bytes) -> bool:
    return data.startswith(OPENSSH_MAGIC) or is_der_key(data)


def base_spans(text: str) -> list[Span]:
    """Pattern matches as ``start, end, kind``; lengths are tested after matching."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return _sorted(found)


def confirmed_spans(text: str) -> list[Span]:
    """Encoded values whose decoded structure is that of a signed token or a key."""
    found = []
    if "eyJ" in text:
        found += [(m.start(), m.end(), "token") for m in SIGNED.finditer(text) if is_signed_token(m[0])]
    if "-----BEGIN" in text:
        found += [(m.start(), m.end(), "key") for m in PEM.finditer(text) if is_key(_unpadded(re.sub(r"\s", "", m[2])))]
    covered = [(s, e) for s, e, kind in found if kind == "key"]
    for m in ENCODED.finditer(text):
        if is_key(_unpadded(m[0])) and not any(s <= m.start() < e for s, e in covered):
            found.append((m.start(), m.end(), "key"))
    for m in HEX_SEQUENCE.finditer(text):
        if len(m[0]) % 2 == 0 and is_key(bytes.fromhex(m[0])):
            found.append((m.start(), m.end(), "key"))
    return _sorted(found)


def _sorted(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Every secret of every whole text, as offsets in code points (end exclusive).

    Returns one row per input row: ``doc_id``, the number of matches of each pattern,
    ``base_sha256`` (a digest of the pattern spans), ``spans`` (all spans, written
    ``kind:start:end`` in order of start) and ``n_confirmed``. A null text counts as
    empty and has no spans; repeated rows are repeated. Other columns are not read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(6)]
            for value in batch.column(1):
                text = value.as_py() or ""
                base, confirmed = base_spans(text), confirmed_spans(text)
                for column, kind in zip(columns, BASE_KINDS):
                    column.append(sum(s[2] == kind for s in base))
                columns[3].append(hashlib.sha256(_written(base).encode()).hexdigest())
                columns[4].append(_written(_sorted(base + confirmed)))
                columns[5].append(len(confirmed))
            types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_confirmed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_confirmed long")


def redact_text(text: str, placeholder: str = PLACEHOLDER) -> str:
    """Replace every secret by a placeholder; an assignment keeps its name and loses its value."""
    spans = [(m.start(1), m.end(1)) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    spans += [(s, e) for s, e, kind in base_spans(text) + confirmed_spans(text) if kind != "assign"]
    parts, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            parts += [text[at:start], placeholder]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """The same rows and columns with secrets replaced in ``text``; a null text stays null."""
    at = docs.columns.index("text")

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (value.as_py() for value in batch.column(at))
            clean = pa.array([None if t is None else redact_text(t, placeholder) for t in texts], batch.column(at).type)
            yield batch.set_column(at, batch.schema.field(at), clean)

    return docs.mapInArrow(redact, docs.schema)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every row of ``documents``."""
    return find_secrets(documents_of(spark, folder))
