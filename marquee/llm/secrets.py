"""Secrets in texts: patterns first, then confirmation by structure.

Three patterns find assigned credentials, cloud access keys and long hex
strings. Encoded candidates that no pattern can judge are decoded and parsed:
base64 or hex that holds a private key, with every nested length in place, and
signed tokens whose header names an algorithm. Certificates, public keys and
encoded data of other kinds parse differently and are not reported.
"""

from __future__ import annotations

import json
import re
from base64 import b64decode, urlsafe_b64decode
from binascii import Error
from bisect import bisect_left

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with one start are listed.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "key", "signed")
#: What an assignment needs; a text without these words is not searched.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Also one written as \n, and with the indents and quote marks that mail, YAML and code put around it.
LINE_BREAK = re.compile(r"""(?:(?:\\r)?\\n)?(?:["'][\x20\t]*[+,\\]?)?[\x20\t]*\r?\n[\x20\t>"']*|(?:\\r)?\\n[\x20\t]*""")
#: Base64 over one or more lines; the n of a \n before it is no part of it.
BASE64 = re.compile(rf"(?!(?<=\\)n)[A-Za-z0-9+/]{{32,}}(?:(?:{LINE_BREAK.pattern})[A-Za-z0-9+/]+)*={{0,2}}")
#: How a DER sequence and an OpenSSH key begin in base64.
KEY_START = re.compile(r"M[A-P]|b3Blbn")
LONG_HEX = re.compile(r"[0-9A-Fa-f]{64,}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(e[A-Za-z0-9_-]{8,})\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")

#: ASN.1 tags, by their standard names.
INTEGER, OCTETS, OID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
#: The parts of an elliptic-curve key that may follow its number.
CURVE, PUBLIC = 0xA0, 0xA1
#: How the names of ciphers that take a password begin (PKCS#5 and PKCS#12).
PASSWORD_BASED = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
OPENSSH = b"openssh-key-v1\0"
#: Enough to tell how long a key is; OpenSSH keys say so after their public part.
HEAD_BYTES = 16_384


def der_value(data: bytes, at: int = 0) -> tuple[int, int, int] | None:
    """Tag, start and end of the DER value at ``at``, or None if it doesn't fit."""
    if at + 2 > len(data):
        return None
    tag, length, start = data[at], data[at + 1], at + 2
    if length & 0x80:
        size = length & 0x7F
        length, start = int.from_bytes(data[start:start + size], "big"), start + size
        if not 1 <= size <= 4 or length < 0x80:
            return None
    return (tag, start, start + length) if start + length <= len(data) else None


def der_members(data: bytes, start: int, end: int) -> list[tuple[int, int, int]] | None:
    """The values that fill a DER value exactly, or None if their lengths don't."""
    found = []
    while start < end:
        value = der_value(data, start)
        if not value or value[2] > end:
            return None
        found.append(value)
        start = value[2]
    return found


def _tags(data: bytes, value: tuple[int, int, int]) -> tuple[list[int], list[tuple[int, int, int]]]:
    """The tags of the values within a DER value, and the values; none if they don't fill it."""
    members = der_members(data, *value[1:]) or []
    return [m[0] for m in members], members


def _is_bare_key(data: bytes, value: tuple[int, int, int]) -> bool:
    """Whether a DER value is an RSA key (version, then eight numbers) or an elliptic-curve one."""
    tags, members = _tags(data, value)
    if value[0] != SEQUENCE or tags[:1] != [INTEGER] or members[0][2] - members[0][1] != 1:
        return False
    version = data[members[0][1]]
    rsa = version in (0, 1) and set(tags[:9]) == {INTEGER} and tags[9:] == [SEQUENCE] * version and len(tags) > 8
    return rsa or version == 1 and tags[1:2] == [OCTETS] and len(tags) > 2 and set(tags[2:]) <= {CURVE, PUBLIC}


def _is_wrapped_key(data: bytes, value: tuple[int, int, int]) -> bool:
    """Whether a DER value is a PKCS#8 key: plain, with a whole key inside, or encrypted."""
    tags, members = _tags(data, value)
    if tags == [SEQUENCE, OCTETS]:
        named, parts = _tags(data, members[0])
        return named == [OID, SEQUENCE] and data[parts[0][1]:parts[0][2]].startswith(PASSWORD_BASED) and bool(_tags(data, parts[1])[0])
    if tags[:3] != [INTEGER, SEQUENCE, OCTETS] or _tags(data, members[1])[0][:1] != [OID]:
        return False
    _, start, end = members[2]
    inner = der_value(data[:end], start)
    # Edwards curves keep their key as octets, DSA and Diffie-Hellman as a number.
    return bool(inner) and inner[2] == end and (inner[0] in (OCTETS, INTEGER) and inner[2] - inner[1] >= 16 or _is_bare_key(data, inner))


def _openssh_fields(data: bytes) -> list[tuple[int, int]] | None:
    """Where the fields of an OpenSSH key lie: cipher, derivation, its options, the
    public and the private part. None if the data ends before the last one starts."""
    at, fields = len(OPENSSH), []
    for field in range(5):
        at += 4 * (field == 3)  # the number of keys
        if at + 4 > len(data):
            return None
        start = at + 4
        at = start + int.from_bytes(data[at:start], "big")
        fields.append((start, at))
    return fields


def key_length(head: bytes) -> int:
    """Bytes that a key with this beginning has; 0 if no private key begins so."""
    if head.startswith(OPENSSH):
        fields = _openssh_fields(head)
        return fields[-1][1] if fields else 0
    if len(head) < 8 or head[0] != SEQUENCE:
        return 0
    long = head[1] & 0x7F if head[1] & 0x80 else 0
    size = int.from_bytes(head[2:2 + long], "big") if long else head[1]
    # What follows is a version of one byte or the name of a cipher.
    inner = head[2 + long:]
    return 2 + long + size if long <= 4 and (inner[:2] == b"\x02\x01" and inner[2:3] <= b"\x01" or inner[:1] == b"\x30") else 0


def private_key_length(data: bytes) -> int:
    """Bytes of the private key that ``data`` begins with; 0 if there is none.

    Knows RSA (PKCS#1), elliptic-curve (SEC 1), PKCS#8 plain and encrypted, and
    OpenSSH keys. Every nested value must fit and be of the right kind.
    """
    if data.startswith(OPENSSH):
        fields = _openssh_fields(data)
        if not fields or fields[-1][1] > len(data):
            return 0
        cipher, *_, public, private = (data[start:end] for start, end in fields)
        named = 4 + int.from_bytes(public[:4], "big") <= len(public)
        # A plain private part begins with one number, said twice.
        return fields[-1][1] if named and len(private) >= 8 and (cipher != b"none" or private[:4] == private[4:8]) else 0
    outer = der_value(data)
    return outer[2] if outer and outer[0] == SEQUENCE and (_is_bare_key(data, outer) or _is_wrapped_key(data, outer)) else 0


def _decoded(code: str, start: int, size: int) -> bytes:
    """Up to ``size`` bytes of the base64 text ``code`` from ``start`` on."""
    part = code[start:start + -(-size * 4 // 3)]
    part = part[:len(part) - (len(part) % 4 == 1)]
    return b64decode(part + "=" * (-len(part) % 4))


def _key_spans(text: str) -> list[tuple[str, int, int]]:
    found = []
    for match in BASE64.finditer(text):
        # Lines as (start in the text, start in the joined code), so that each key is decoded alone.
        lines, parts, start, length = [], [], match.start(), 0
        for line in (*LINE_BREAK.finditer(text, match.start(), match.end()), None):
            part = text[start:line.start() if line else match.end()].rstrip("=")
            lines.append((start, length))
            parts.append(part)
            length += len(part)
            start = line.end() if line else start
        code, done = "".join(parts), 0
        for start, at in lines:  # a key may begin on any line
            if at < done or not KEY_START.match(text, start):
                continue
            size = key_length(_decoded(code, at, HEAD_BYTES))
            if not size or -(-size * 4 // 3) > length - at or private_key_length(_decoded(code, at, size)) != size:
                continue
            # Words that follow the key are no part of it: find where its last character stands.
            done = at + -(-size * 4 // 3)
            line_start, line_at = lines[bisect_left(lines, done, key=lambda line: line[1]) - 1]
            end = line_start + done - line_at
            while end < match.end() and text[end] == "=":
                end += 1
            found.append(("key", start, end))
    for match in LONG_HEX.finditer(text):
        if size := private_key_length(bytes.fromhex(match[0][:len(match[0]) // 2 * 2])):
            found.append(("key", match.start(), match.start() + 2 * size))
    return found


def _is_signed_header(code: str) -> bool:
    try:
        header = json.loads(urlsafe_b64decode(code + "=" * (-len(code) % 4)))
    except (Error, ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in order of start, then of ``KINDS``.

    Positions count code points, the end is exclusive. Spans of different kinds
    may overlap. A NULL text has none.
    """
    if not text:
        return []
    lowered, found = text.lower(), []
    if any(name in lowered for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += _key_spans(text)
    found += [("signed", *m.span()) for m in SIGNED.finditer(text) if _is_signed_header(m[1])]
    return sorted(set(found), key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def secrets_column(text: Column) -> Column:
    """``find_secrets`` as a column: array of struct(kind, start, end)."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t)] for t in texts])

    return of(text)


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns (doc_id, spans) for every row; ``spans`` is empty where there is no secret."""
    return docs.select(F.col(id_col).alias("doc_id"), secrets_column(F.col(text_col)).alias("spans"))
