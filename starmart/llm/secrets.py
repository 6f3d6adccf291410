"""Find secrets in texts and confirm keys and tokens by their structure.

Patterns alone find values assigned to secret-sounding names, access key ids and
long hex values. Private keys and signed tokens are reported only after decoding:
a key's nested lengths must fit together, a token's header must name its algorithm.
Keys are found in PEM lines, in those lines indented or inside a string literal, in base64 of
a whole PEM text, and in hex.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import text_slices

# Kinds in the order in which findings at the same place are listed.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token")

_NAMES = (b"password", b"passwd", b"secret", b"token", b"api_key", b"apikey")
_ASSIGN = re.compile(
    rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(rb"[0-9a-f]{16,}")
# Lines of base64 may be broken as in PEM files, indented as in YAML, or joined by a written \n as in JSON.
_BREAK = rb"(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*+"
_LINES = rb"[A-Za-z0-9+/]{30,}+(?:" + _BREAK + rb"[A-Za-z0-9+/]{1,76}+)*+={0,2}"
# Base64 of a DER sequence starts with M and C to I, and not inside a word. Each pattern starts with plain
# letters and looks back only after them, which lets the search skip quickly.
_KEYS = (
    re.compile(rb"M(?:(?<![A-Za-z0-9+/]M)|(?<=\\nM))[C-I]" + _LINES),
    re.compile(rb"b3BlbnNzaC1rZXktdjE" + _LINES),
)
# A whole PEM text in base64 starts with that of its first dashes and BEGIN.
_PEM = re.compile(rb"LS0tLS1CRUdJTiB" + _LINES)
# The first bytes of both forms of key in hex of either case.
_HEX_KEY = re.compile(rb"(?:30(?<![0-9A-Fa-f]30)|6[Ff]70656[Ee]737368)[0-9A-Fa-f]{30,}+")
_TOKEN = re.compile(rb"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+")


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the DER element at ``at``; None if it does not fit."""
    if at + 2 > len(data):
        return None
    tag, length, start = data[at], data[at + 1], at + 2
    if length >= 0x80:
        size = length & 0x7F
        if not 1 <= size <= 4 or start + size > len(data):
            return None
        length, start = int.from_bytes(data[start : start + size], "big"), start + size
    return (tag, start, start + length) if start + length <= len(data) else None


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key in DER or OpenSSH form.

    In DER, a sequence holds a small version number and then the key's integers,
    its algorithm or its octets, and the inner lengths add up to the outer one.
    """
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 4 <= len(data) and 1 <= int.from_bytes(data[at : at + 4], "big") <= 16
    outer = _element(data, 0)
    if not outer or outer[0] != 0x30:
        return False
    at, end, tags = outer[1], outer[2], []
    while at < end:
        inner = _element(data[:end], at)
        if not inner:
            return False
        tags.append(inner[0])
        if len(tags) == 1 and (inner[0] != 0x02 or inner[2] - inner[1] != 1 or data[inner[1]] > 3):
            return False
        at = inner[2]
    return len(tags) >= 3 and tags[1] in (0x02, 0x30, 0x04) or tags == [0x02, 0x04]


def _json_part(part: bytes) -> object:
    return json.loads(base64.urlsafe_b64decode(part + b"=" * (-len(part) % 4)))


def is_signed_token(token: bytes) -> bool:
    """Whether the token's header is a JSON object naming its algorithm and its body is one too."""
    header, body, _ = token.split(b".")
    try:
        header, body = _json_part(header), _json_part(body)
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(body, dict)


def _decode(found: bytes) -> bytes:
    """Bytes of base64 with line breaks, real or written; a last character that stands for no byte is left out."""
    data = re.sub(_BREAK + rb"|=", b"", found)
    data = data[: len(data) - (len(data) % 4 == 1)]
    return base64.b64decode(data + b"=" * (-len(data) % 4))


def _base64_keys(text: bytes) -> Iterator[re.Match]:
    return (m for pattern in _KEYS for m in pattern.finditer(text) if is_private_key(_decode(m[0])))


def find_in_text(text: bytes) -> Iterator[tuple[int, str, int, int]]:
    """Findings in UTF-8 text as (kind's rank, kind, first byte, end byte), in no order."""
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        for m in _ASSIGN.finditer(text):
            if len(m[1]) >= 12:
                yield 0, "assign", m.start(), m.end()
    for m in _ACCESS.finditer(text):
        yield 1, "access", m.start(), m.end()
    for m in _HEX.finditer(text):
        yield 2, "hex", m.start(), m.end()
    for m in _HEX_KEY.finditer(text):
        if is_private_key(binascii.unhexlify(m[0][: len(m[0]) // 2 * 2])):
            yield 3, "private_key", m.start(), m.end()
    for m in _base64_keys(text):
        yield 3, "private_key", m.start(), m.end()
    for m in _PEM.finditer(text):
        if any(_base64_keys(_decode(m[0]))):
            yield 3, "private_key", m.start(), m.end()
    for m in _TOKEN.finditer(text):
        if is_signed_token(m[0]):
            yield 4, "signed_token", m.start(), m.end()


def _in_characters(text: bytes, found: list[tuple[int, str, int, int]]) -> list[dict]:
    """Findings by place, with byte offsets turned into code points."""
    if not text.isascii():
        at, done, places = 0, 0, {}
        for place in sorted({p for f in found for p in f[2:]}):
            at, done = at + len(text[done:place].decode()), place
            places[place] = at
        found = [(rank, kind, places[a], places[b]) for rank, kind, a, b in found]
    found = sorted(found, key=lambda f: (f[2], f[0], f[3]))
    return [{"kind": kind, "start": a, "end": b} for _, kind, a, b in found]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(<id_col>, findings)``, one row per row of ``docs``.

    ``findings`` lists (kind, start, end) by start, then kind in the order of
    ``KINDS``; offsets count code points and ends are exclusive. Null and empty
    texts have none. Findings of different kinds may overlap. Repeated rows give
    repeated results, and other columns are ignored.
    """
    finding = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches):
        for part in text_slices(batches):
            texts = (t or b"" for t in part.column("text").cast(pa.binary()).to_pylist())
            found = [_in_characters(t, f) if (f := list(find_in_text(t))) else [] for t in texts]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, finding)], ["id", "findings"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(scan, f"id {kind}, findings array<struct<kind:string,start:bigint,end:bigint>>")
    return found.withColumnRenamed("id", id_col)
