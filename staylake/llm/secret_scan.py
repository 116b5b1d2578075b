"""Secrets in text: pattern candidates, and structure checks that decode what they look like."""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from staylake.llm.common import blocks

#: Kinds in the order in which spans with one start are listed. The first three are patterns alone.
KINDS = ("assign", "access", "hex", "jwt", "der", "ssh")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_HEX_LONG = re.compile(r"[0-9a-f]{32}")
_SIGNED = re.compile(r"(?<![\w-])([\w-]{10,})\.([\w-]{2,})\.([\w-]*)", re.A)
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/])(?:[A-Za-z0-9+/]{4}(?:\r?\n)?){6,}(?:[A-Za-z0-9+/]{2,3}={0,2})?")
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){24,}(?![0-9A-Fa-f])")
#: First bytes of an OpenSSH private key, and the key type names that open a length-prefixed public key.
_SSH_PRIVATE = b"openssh-key-v1\0"
_SSH_TYPES = (b"ssh-rsa", b"ssh-dss", b"ssh-ed25519", b"ecdsa-sha2-")
#: Length-prefixed fields of a public key of each type, its name included.
_SSH_FIELDS = (3, 5, 2, 3)


def _unpad64(text: str) -> bytes:
    text = text.rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), altchars=b"-_" if "-" in text or "_" in text else None, validate=True)
    except (binascii.Error, ValueError):
        return b""


def _length(data: bytes, at: int) -> tuple[int, int] | None:
    """Length of an ASN.1 value and where it starts, from the length bytes at ``at``."""
    if at >= len(data):
        return None
    n = data[at]
    if n < 0x80:
        return n, at + 1
    k = n & 0x7F
    if not 1 <= k <= 4 or at + 1 + k > len(data):
        return None
    return int.from_bytes(data[at + 1 : at + 1 + k], "big"), at + 1 + k


def is_der_key(data: bytes) -> bool:
    """Whether bytes hold one ASN.1 sequence, filled to its end by nested values, as keys and certificates are."""
    if len(data) < 24 or data[0] != 0x30 or (head := _length(data, 1)) is None:
        return False
    size, at = head
    if at + size != len(data):
        return False
    parts = 0
    while at < len(data):
        tag = data[at]
        if tag not in (0x02, 0x03, 0x04, 0x05, 0x06, 0x30, 0x31, 0xA0, 0xA1, 0xA3) or (part := _length(data, at + 1)) is None:
            return False
        at = part[1] + part[0]
        parts += 1
    return at == len(data) and parts >= 2


def is_ssh_key(data: bytes) -> bool:
    """Whether bytes are an OpenSSH private key, or a public key whose length-prefixed fields end with the data."""
    if data.startswith(_SSH_PRIVATE):
        return True
    if not data[4:].startswith(_SSH_TYPES):
        return False
    at = 0
    while at + 4 <= len(data):
        at += 4 + int.from_bytes(data[at : at + 4], "big")
    return at == len(data)


def _stated_size(data: bytes, rest: int) -> int:
    """Bytes of the key that ``data`` begins with, by its own lengths, or as many as it takes to read on; 0 for no key.

    A private OpenSSH key takes the ``rest`` of the candidate.
    """
    if data.startswith(_SSH_PRIVATE):
        return rest
    if data[:1] == b"\x30":
        return sum(_length(data, 1) or (0,))
    at = 0
    for _ in range(next((n for name, n in zip(_SSH_TYPES, _SSH_FIELDS) if data[4:].startswith(name)), 0)):
        if at + 4 > len(data):
            return at + 4
        at += 4 + int.from_bytes(data[at : at + 4], "big")
    return at


def _keys_in_lines(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of keys that take only some lines of a base64 candidate, between lines of other text."""
    lines = [m.span() for m in re.finditer(r"[^\r\n=]+", text)]
    rest = sum(b - a for a, b in lines)
    first = 0
    while first < len(lines):
        end, chars, size, parts = first, 0, 24, []
        kind = ""
        while 0 < size <= rest * 3 // 4:
            while chars * 3 // 4 < size:
                parts.append(text[slice(*lines[end])])
                chars += len(parts[-1])
                end += 1
            data = _unpad64("".join(parts))
            if (stated := _stated_size(data, rest * 3 // 4)) <= size or stated == len(data):
                kind = "der" if is_der_key(data) else "ssh" if is_ssh_key(data) else ""
                break
            size = stated
        if kind:
            yield kind, lines[first][0], re.compile("=*").match(text, lines[end - 1][1]).end()
        after = end if kind else first + 1
        rest -= sum(b - a for a, b in lines[first:after])
        first = after


def is_signed_token(header: str, payload: str) -> bool:
    """Whether two parts of a dotted token decode to JSON objects, the first naming its signature algorithm."""
    try:
        head, body = json.loads(_unpad64(header)), json.loads(_unpad64(payload))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in a text, by start, then kind; ends are exclusive, in code points.

    ``assign``, ``access`` and ``hex`` are what their patterns match. Longer
    candidates are decoded and reported only if their structure holds: ``jwt``
    (signed tokens), ``der`` (ASN.1 keys, in base64 or hex) and ``ssh``.
    """
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    at = 0
    while m := _HEX_LONG.search(text, at):  # the first hit in a run is at its start
        at = _HEX.match(text, m.start()).end()
        found.append(("hex", m.start(), at))
    if "." in text and "ey" in text:
        found += [("jwt", *m.span()) for m in _SIGNED.finditer(text) if m[1].startswith("ey") and is_signed_token(m[1], m[2])]
    for pattern, decode in ((_BASE64, lambda s: _unpad64(re.sub(r"\s", "", s))), (_HEX_KEY, bytes.fromhex)):
        for m in pattern.finditer(text):
            data = decode(m[0])
            kind = "der" if is_der_key(data) else "ssh" if is_ssh_key(data) else ""
            if kind:
                found.append((kind, *m.span()))
            elif pattern is _BASE64 and "\n" in m[0]:
                found += [(k, m.start() + a, m.start() + b) for k, a, b in _keys_in_lines(m[0])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def scan_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of every document; a null text counts as empty.

    Returns the id, the number of each pattern's matches, ``base_sha256`` (of
    the pattern matches, written ``kind:start:end`` and joined by commas),
    ``spans`` (all secrets, written likewise) and ``n_confirmed`` (those whose
    structure was decoded). Rows are independent: nothing is shuffled.
    """
    schema = f"{doc_id} {docs.schema[doc_id].dataType.simpleString()}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_confirmed long"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            out: list[list] = [[] for _ in range(6)]
            for body in block.column(text).to_pylist():
                spans = find_secrets(body or "")
                base = [s for s in spans if s[0] in KINDS[:3]]
                counts = [sum(s[0] == k for s in base) for k in KINDS[:3]]
                row = (*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans), len(spans) - len(base))
                for column, value in zip(out, row):
                    column.append(value)
            types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays([block.column(doc_id), *[pa.array(c, t) for c, t in zip(out, types)]], names=names)

    names = [doc_id, "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_confirmed"]
    return docs.select(doc_id, text).mapInArrow(scan, schema)
