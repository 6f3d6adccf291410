"""Private keys in the forms in which they leak, and the plain patterns against a brute-force version."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import textwrap

import pytest

from starmart.llm import jobs
from starmart.llm.secrets import find_in_text
from starmart.sources.tables import read_table
from support import data_dir

# A made-up key: a sequence of version 0 and eight invented numbers, in nested lengths like a real one.
_NUMBERS = b"".join(bytes([0x02, 0x20, *range(i + 1, i + 33)]) for i in range(8))
_BODY = b"\x02\x01\x00" + _NUMBERS
KEY = b"\x30\x82" + len(_BODY).to_bytes(2, "big") + _BODY
BROKEN = b"\x30\x82" + (len(_BODY) + 9).to_bytes(2, "big") + _BODY


def _pem(key: bytes) -> str:
    lines = "\n".join(textwrap.wrap(base64.b64encode(key).decode(), 64))
    return f"-----BEGIN RSA PRIVATE KEY-----\n{lines}\n-----END RSA PRIVATE KEY-----\n"


FORMS = {
    "PEM": _pem,
    "carriage returns": lambda key: _pem(key).replace("\n", "\r\n"),
    "JSON": lambda key: json.dumps({"private": _pem(key)}),
    "JSON in JSON": lambda key: json.dumps(json.dumps({"private": _pem(key)})),
    "JSON with carriage returns": lambda key: json.dumps(_pem(key).replace("\n", "\r\n")),
    "YAML": lambda key: "private: |\n" + textwrap.indent(_pem(key), "    ") + "next: value\n",
    "base64 of PEM": lambda key: "key=" + base64.b64encode(_pem(key).encode()).decode(),
    "base64 of PEM in lines": lambda key: base64.encodebytes(_pem(key).encode()).decode(),
    "lower-case hex": lambda key: f"key {key.hex()}.",
    "upper-case hex": lambda key: f"key {key.hex().upper()}.",
}


def _keys(text: str) -> list[tuple[int, int]]:
    return [(start, end) for _, kind, start, end in find_in_text(text.encode()) if kind == "private_key"]


@pytest.mark.parametrize("form", FORMS)
def test_private_keys_are_found_once_in_every_form(form):
    text = FORMS[form](KEY)
    (start, end), = _keys(f"before {text} after")
    assert end - start >= len(KEY) * 4 // 3
    assert not _keys(f"before {FORMS[form](BROKEN)} after")


PATTERNS = {
    "assign": (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_plain_patterns_equal_brute_force(spark, folder):
    expected = []
    for row in read_table(spark, data_dir(folder), "documents").select("doc_id", "text").collect():
        found = [(m.start(), rank, m.end(), kind) for rank, (kind, (pattern, least)) in enumerate(PATTERNS.items())
                 for m in re.finditer(pattern, row.text or "") if len(m[1]) >= least]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))
        counts = [sum(f[3] == kind for f in found) for kind in PATTERNS]
        expected.append((row.doc_id, *counts, hashlib.sha256(listed.encode()).hexdigest()))
    rows = jobs.secrets(spark, data_dir(folder)).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect()
    in_order = lambda rows: sorted(rows, key=lambda r: (r[0] is None, r))
    assert in_order(map(tuple, rows)) == in_order(expected)
