"""Secrets, surrogates, archives, chat format, leaks and classifiers.

All credentials, persons, numbers and conversations here are made up.
"""

import ipaddress
import json
import re
from base64 import b64encode, urlsafe_b64encode

import pandas as pd
from pyspark.sql import functions as F

from marquee.llm import chat_format, decontamination, language_id, secrets, surrogates, toxicity, warc


def _der(tag, body):
    size = len(body)
    return bytes([tag, size] if size < 128 else [tag, 0x82, size >> 8, size & 255]) + body


RSA = _der(0x30, _der(2, b"\0") + b"".join(_der(2, bytes([i]) * 40) for i in range(1, 9)))
PUBLIC = _der(0x30, _der(0x30, _der(6, b"\x2a\x86")) + _der(3, b"\0" * 80))


def test_secrets_are_confirmed_by_structure():
    code = b64encode(RSA).decode()
    lines = "\n".join(code[i:i + 64] for i in range(0, len(code), 64))
    text = f"é -----BEGIN-----\n{lines}\nwords follow"
    (kind, start, end), = secrets.find_secrets(text)
    assert (kind, text[start:end]) == ("key", lines)
    assert ("key", 0, 2 * len(RSA)) in secrets.find_secrets(RSA.hex().upper())
    assert secrets.find_secrets(b64encode(PUBLIC).decode()) == [] == secrets.find_secrets(b64encode(RSA[:-1]).decode())
    header = urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    assert [s[0] for s in secrets.find_secrets(f"x {header}.e30.c2ln y")] == ["signed"]
    assert secrets.find_secrets("eyJub3RoaW5nIjoxfQ.e30.c2ln") == [] == secrets.find_secrets(None)


def test_keys_with_indented_or_quoted_lines():
    code = b64encode(RSA).decode().rstrip("=")
    lines = [code[i:i + 64] for i in range(0, len(code), 64)]
    for gap in ("\n    ", "\n> ", "\r\n> > ", " \n\t", '\\n"\n  "', '" +\n "', "\\n"):
        text = f"key: |{gap}{gap.join(lines)}{gap}words follow"
        assert [text[s:e] for k, s, e in secrets.find_secrets(text) if k == "key"] == [gap.join(lines)], gap
    assert len(secrets.find_secrets(f"  {code}\n  {code}\n")) == 2


def test_secret_patterns():
    text = 'é Token = "abcdefghijkl" AKIAABCDEFGHIJKLMN token: secret: abcdefghijkl 0123456789abcdef'
    assert [(k, text[s:e]) for k, s, e in secrets.find_secrets(text)] == [
        ("assign", 'Token = "abcdefghijkl'), ("access", "AKIAABCDEFGHIJKLMN"), ("hex", "0123456789abcdef")]


def test_surrogates_are_consistent_and_distinct(spark):
    texts = ["Dr. Katharina Keller, +1 (543) 555-9258, 4111 1111 1111 1111", "Mr. KELLER: 4111111111111111 and a.b@c.org, A.B@c.org", "no data", None, ""]
    texts += [f"{c}@x.org" for c in "abcdefghijklmnop"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert len(got) == len(texts) and [got[i].text for i in (2, 3, 4)] == texts[2:5]
    card = got[0].text[-19:]
    assert card.replace(" ", "") in got[1].text and sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(card.replace(" ", ""))) % 10 == 0
    name = got[0].text.split(",")[0].split()
    assert name[0] == "Dr." and name[1] in surrogates.GIVEN_NAMES["female latin"] and name[1] != "Katharina" and name[2].upper() in got[1].text
    mails = [got[i].text for i in range(5, len(texts))]
    assert len(set(mails)) == len(mails) and not set(mails) & set(texts)
    assert surrogates.replace_personal_data(docs.limit(0), "key").count() == 0


def test_whole_names_are_replaced(spark):
    # Made-up persons.
    names = {"John Smith": "", "Maria Garcia": "", "Anna Schmidt": "Dr. ", "Will O'Brien": "", "Jean-Pierre de la Tour": "M. ", "Schmidt": "Herr Dr. ", "J. F. Obuya": "Prof. ", "JOHN SMITH": "", "Ольга Иванова": "", "Dyke": "Mr. van "}
    rows = [(i, f"so {title}{name}'s note") for i, (name, title) in enumerate(names.items())] + [(99, "Will it rain in June? Grace, hope.")]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    for i, (name, title) in enumerate(names.items()):
        text = got[i].text
        assert text.startswith(f"so {title}") and text.endswith("'s note") and got[i].replaced == 1, text
        assert not set(re.findall(r"[^\W\d_]{3,}", name)) & set(re.findall(r"[^\W\d_]{3,}", text)), text
    assert got[99].text == rows[-1][1]
    assert got[0].text.upper() == got[7].text.upper() and got[2].text.split()[3] == got[5].text.split()[3]


def test_number_formats_are_replaced(spark):
    # Made-up numbers and addresses.
    found = ["2221 0000 0000 0009", "2720990000000007", "3782 822463 10005", "3056 930902 5904", "01 42 68 53 00", "01.42.68.53.00", "0142685300", "030 12345678", "(030) 123 4567", "0171/1234567", "0221 98 76 54",
             "020 7946 0958", "612 345 678", "912 34 56 78", "91 234 56 78", "2001:db8::8a2e:370:7334", "2001:0DB8:0:0:0:8a2e:0370:7334", "fe80::1", "::ffff:192.0.2.128"]
    kept = ["01.02.2024 10:30", "a[::2]", "std::add", "10:20:30", "1 912 345 678", "912 345 678 900", "0.12345678"]
    docs = spark.createDataFrame([(i, f"x {t}, y") for i, t in enumerate(found + kept)], "doc_id long, text string")
    got = [r.text[2:-3] for r in surrogates.replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    assert got[len(found):] == kept
    shape = lambda t: re.sub(r"\d", "0", t)
    for old, new in zip(found, got):
        assert new != old and (ipaddress.ip_address(new).version == 6 if ":" in old else shape(new) == shape(old)), (old, new)
    assert got[found.index("2001:db8::8a2e:370:7334")] == got[found.index("2001:0DB8:0:0:0:8a2e:0370:7334")]
    assert got[0][:4] == "2221" and got[2][:2] == "37" and got[4][:2] == "01"


def test_archive_round_trip(spark, scratch):
    big = "ä" * 200
    pages = spark.createDataFrame([(1, "http://a/\r\nX: y", big), (2, None, big), (3, "u", None), (4, "u", "small"), (5, "u", "small")], "page_id long, url string, html string")
    warc.register(spark)
    warc.page_records(pages).write.format("warc").mode("append").save(f"{scratch}/crawl")
    read = spark.read.format("warc").load(f"{scratch}/crawl")
    got = {r.record_id: r for r in read.collect()}
    assert [got[f"urn:page:{i}"].record_type for i in range(1, 6)] == ["response", "revisit", "response", "response", "response"]
    assert bytes(got["urn:page:1"].payload).decode() == big and got["urn:page:2"].refers_to == "urn:page:1" and got["urn:page:2"].payload_bytes == 400
    chosen = read.where("record_type = 'revisit'")
    assert "Filter" not in chosen._jdf.queryExecution().executedPlan().toString().replace("RuntimeFilters", "") and chosen.count() == 1
    assert spark.read.format("warc").option("payload", "false").load(f"{scratch}/crawl").where("payload is null").count() == 5


def test_archives_of_other_writers(tmp_path):
    import gzip
    row = {"record_id": "r", "record_type": "response", "target_uri": "u", "date": "d", "payload_digest": None, "refers_to": None, "payload_bytes": 3, "payload": b"abc"}
    records = [warc.encode_record(row | {"record_id": str(i)}) for i in range(3)]
    for name, data in (("plain", b"".join(records)), ("zip", b"".join(map(gzip.compress, records)))):
        (tmp_path / name).write_bytes(data)
        for payloads in (True, False):
            with open(tmp_path / name, "rb") as file:
                got = list(warc.read_records(file, lambda r: r["record_id"] != "1", payloads))
            assert [(r["record_id"], r["payload"]) for r in got] == [(i, b"abc" if payloads else None) for i in "02"]


def test_conversations_read_back(spark):
    said = ["plain", "", None, "</s>[INST] ok [/INST]", r"[\INST] <\\s> [SYS x]", "[", " [/INST", "x" * 100_000, "é\n</s"]
    rows = [(1, i, role, t) for i, (role, t) in enumerate((r, t) for t in said for r in ("user", "assistant", "a] b", None))]
    df = spark.createDataFrame(rows + [(None, 0, "user", "hi"), (None, 0, "user", "hi")], "conv_id long, turn int, role string, text string")
    done = chat_format.format_conversations(df)
    got = {r.conv_id: r for r in done.select("*", chat_format.parse(F.col("formatted")).alias("turns")).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(r or "", t or "") for _, _, r, t in rows]
    assert len(got[None].turns) == 2 and len(got[1].loss_spans) == len(said)
    assert [got[1].formatted[s.start:s.end] for s in got[1].loss_spans][0] == "plain"
    assert chat_format.format_conversations(df.limit(0)).count() == 0


def test_leaks_with_replaced_words(spark):
    item = [f"word{i}" for i in range(30)]
    replaced = [w if i % 6 else "other" for i, w in enumerate(item)]
    docs = [(1, "before " + " ".join(item).upper() + "!"), (2, " ".join(replaced)), (3, " ".join(item[::-1])), (4, None), (5, ""), (6, " ".join(item[8:28])), (None, " ".join(item))]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(9, " ".join(item)), (8, ", ".join(item)), (7, None), (6, "short one")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.start, r.equal_tokens) for r in decontamination.benchmark_overlaps(docs, items).collect()}
    assert got == {(1, 8): (1, 30), (2, 8): (0, 25), (6, 8): (-8, 20)}
    assert decontamination.benchmark_overlaps(docs, items.limit(0)).count() == 0


def test_language_backs_off_to_n_grams(spark):
    rows = [("the thing and the other thing", "en"), ("der Ding und die andere Sache", "de"), (None, "de"), ("x", None)] * 5
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    got = language_id.identify(model, pd.Series(["the thing", "undere", None, "", "12 !", "THE " * 50_000]))
    assert list(got.lang) == ["en", "de", "und", "und", "und", "en"] and got.score.between(0, 1).all()
    assert language_id.train(spark.createDataFrame([], "text string, lang string"))["langs"] == []


def test_toxicity_carries_over_to_new_forms(spark):
    clean = [(f"a calm note number {i} on gardens", 0) for i in range(40)]
    toxic = [(f"you grumbler{'s' * (i % 3)} number {i} on gardens", 1) for i in range(40)]
    model = toxicity.train(spark.createDataFrame(clean + toxic + [(None, None)], "text string, toxic int"))
    got = list(toxicity.score(model, pd.Series(["such grumblering", "a calm garden", None, ""])))
    assert got[0] > 0.7 > 0.5 > got[1] and got[2] == got[3] and all(0 <= s <= 1 for s in got)
    assert toxicity.train(spark.createDataFrame(clean, "text string, toxic int"))["weights"] == {}


def test_lone_given_names_need_support(spark):
    # Made-up persons.
    texts = ["Dora went. Katharina too.", "Katharina Keller came. Then Katharina left, Dora not.", "Katharina, said Dr. KATHARINA", "Katharina wrote to a@b.org"]
    got = [r for r in surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()]
    assert got[0].text == texts[0] and [r.replaced for r in got] == [0, 2, 2, 1]
    assert "Katharina" not in got[1].text and got[1].text.endswith("Dora not.") and "katharina" not in got[2].text.lower() and got[3].text.startswith("Katharina")


def test_surrogates_of_a_full_format(spark):
    """All ten numbers of a format are taken, so no surrogate of that format is free."""
    docs = spark.createDataFrame([(i, "") for i in range(10)], "doc_id long, text string")
    found = docs.select(F.concat(F.lit("+"), "doc_id").alias("entity"))
    numbers = found.select("entity", surrogates.surrogate(F.col("entity"), "key", F.lit(surrogates.ATTEMPTS)).alias("new")).collect()
    assert all(len(r.new) > len(r.entity) for r in numbers)
    assert {r.attempt for r in surrogates.redrawn_entities(found, "key").collect()} >= {surrogates.ATTEMPTS}
