"""Secret spans against a scan by character, and keys by structure.

All keys and credentials here are made up for the tests.
"""

import hashlib
import random
import time
from base64 import b64encode

from marquee.llm import jobs, secrets


def der(tag, *parts):
    body = b"".join(parts)
    size = len(body)
    return bytes([tag, size] if size < 128 else [tag, 0x82, size >> 8, size & 255]) + body


def number(value):
    return der(2, value)


RSA = der(0x30, number(b"\0"), *(number(bytes([i]) * 40) for i in range(1, 9)))
EDWARDS_NAME, RSA_NAME = der(0x30, der(6, b"\x2b\x65\x70")), der(0x30, der(6, bytes.fromhex("2a864886f70d010101")), der(5))
PASSWORD_NAME = der(0x30, der(6, bytes.fromhex("2a864886f70d01050d")), der(0x30, der(0x30, der(4, b"salt")), der(0x30, der(6, b"\x60"))))


def openssh(check_again=b"\1\2\3\4"):
    field = lambda b: len(b).to_bytes(4, "big") + b
    return secrets.OPENSSH + field(b"none") * 2 + field(b"") + b"\0\0\0\1" + field(field(b"ssh-ed25519") + field(b"p" * 32)) + field(b"\1\2\3\4" + check_again + b"k" * 120)


def test_keys_are_told_by_all_their_parts():
    keys = {
        "rsa": RSA, "curve": der(0x30, number(b"\1"), der(4, b"k" * 32), der(0xA0, der(6, b"\x2a"))), "wrapped rsa": der(0x30, number(b"\0"), RSA_NAME, der(4, RSA)),
        "edwards": der(0x30, number(b"\0"), EDWARDS_NAME, der(4, der(4, b"k" * 32))), "encrypted": der(0x30, PASSWORD_NAME, der(4, b"c" * 64)), "openssh": openssh(),
    }
    others = {
        "digest": der(0x30, der(0x30, der(6, bytes.fromhex("608648016503040201")), der(5)), der(4, hashlib.sha256(b"").digest())),
        "wrapped words": der(0x30, number(b"\0"), RSA_NAME, der(4, b"only words, but many of them, no key")),
        "wrapped cut key": der(0x30, number(b"\0"), RSA_NAME, der(4, RSA[:-1])), "numbers": der(0x30, *(number(b"\7") for _ in range(12))), "openssh check": openssh(b"\1\2\3\5"),
    }
    for name, data in (keys | others).items():
        code = b64encode(data).decode()
        wrapped = "\n".join(code[i:i + 64] for i in range(0, len(code), 64))
        found = [t[s:e] for t in (wrapped, f"x {wrapped}\nand so on") for k, s, e in secrets.find_secrets(t) if k == "key"]
        assert found == ([wrapped] * 2 if name in keys else []), name
        assert sum(s[0] == "key" for s in secrets.find_secrets(data.hex().upper())) == (name in keys), name


def test_time_grows_with_the_length_of_an_attachment():
    block = b64encode(random.Random(1).randbytes(7_500_000)).decode()
    key = b64encode(RSA).decode()
    lines = [block[i:i + 76] for i in range(0, len(block), 76)] + [key[i:i + 76] for i in range(0, len(key), 76)]
    began = time.process_time()
    found = [s for s in secrets.find_secrets("\n".join(lines)) if s[0] == "key"]
    assert len(found) == 1 and time.process_time() - began < 30


def _by_character(text):
    """The spans of the three patterns, found without patterns."""
    found, alphabets = [], {"access": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "hex": "0123456789abcdef", "assign": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"}

    def run(at, kind):
        while at < len(text) and text[at] in alphabets[kind]:
            at += 1
        return at

    def value_start(at):
        name = next((n for n in ("password", "passwd", "secret", "token", "api_key", "apikey") if text[at:at + len(n)].lower() == n), None)
        if not name:
            return None
        at += len(name)
        at += text[at:at + 1] in ("'", '"')
        while text[at:at + 1] == " ":
            at += 1
        if text[at:at + 1] not in (":", "="):
            return None
        at += 1
        while text[at:at + 1] == " ":
            at += 1
        return at + (text[at:at + 1] in ("'", '"'))

    for kind in secrets.PATTERN_KINDS:
        at = 0
        while at < len(text):
            start = value_start(at) if kind == "assign" else at + 4 if kind == "access" and text.startswith("AKIA", at) else at if kind == "hex" else None
            end = run(start, kind) if start is not None else at
            if start is not None and end > start:
                if end - (start if kind == "assign" else at) >= {"assign": 12, "access": 18, "hex": 16}[kind]:
                    found.append((at, secrets.PATTERN_KINDS.index(kind), f"{kind}:{at}:{end}"))
                at = end
            else:
                at += 1
    return [s for *_, s in sorted(found)]


def test_spans_of_all_documents_equal_a_scan_by_character(spark, scratch):
    draw = random.Random(3)
    parts = ["password", "Token", "api_key", "APIKEY", "secret", '"', "'", " ", ":", "=", "AKIA", "ABCDEFGHIJKLMN", "0123456789abcdef", "deadbeef", "é", "😀", "\n", "x-y.z/", "abcdefghijkl"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 30))) for _ in range(400)] + [None, "", "secret=" + "a" * 300_000]
    spark.createDataFrame(list(enumerate(texts)) + [(None, "token: abcdefghijklm"), (0, texts[0])], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = jobs.secret_spans(spark, scratch).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        spans = _by_character((texts[row.doc_id] if row.doc_id is not None else "token: abcdefghijklm") or "")
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s.startswith(k) for s in spans) for k in secrets.PATTERN_KINDS]
        assert set(spans) <= set(row.spans.split(",")) or not spans
