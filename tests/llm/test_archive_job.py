"""Pages archived and read back, compared with plain Python. All pages are made up."""

import hashlib
from pathlib import Path

from marquee.llm import jobs, warc

SCHEMA = "page_id long, url string, html string"


def test_every_page_is_described_as_archived(spark, scratch):
    texts = [None, "", "small", "ä" * 50, "ä" * 49 + "x", "ä" * 50, "b" * 100, "b" * 100, "b" * 100, "small", "c" * 3_000_000]
    pages = [(i, f"http://site/{i % 3}" if i else None, t) for i, t in enumerate(texts, 5)]
    first = {}
    for page, _, text in pages:
        first.setdefault(text, page)
    expected = set()
    for page, _, text in pages + [(None, "u", "without an id")]:
        data = (text or "").encode()
        again = len(data) >= 100 and first[text] != page
        expected.add((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first[text] if again else None))
    spark.createDataFrame(pages + [(None, "u", "without an id")], SCHEMA).repartition(4).write.parquet(f"{scratch}/pages.parquet")
    assert sorted(map(str, map(tuple, jobs.page_archive(spark, scratch).collect()))) == sorted(map(str, expected))


def test_no_pages(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/pages.parquet")
    assert jobs.page_archive(spark, scratch).count() == 0


def test_files_of_unfinished_writes_are_left_out(spark, scratch):
    warc.register(spark)
    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in range(6)], SCHEMA)
    for _ in range(2):
        warc.page_records(pages).repartition(3).write.format("warc").mode("append").save(f"{scratch}/crawl")
    folder = Path(scratch, "crawl")
    part = next(folder.glob("part-*"))
    Path(folder, f"part-{'0' * 32}-{'1' * 32}.warc.gz").write_bytes(part.read_bytes()[:40])
    Path(folder, "bought.warc.gz").write_bytes(part.read_bytes())
    alone = spark.read.format("warc").load(str(folder / "bought.warc.gz")).count()
    assert alone == spark.read.format("warc").load(str(part)).count() > 0
    assert spark.read.format("warc").load(str(folder)).count() == 12 + alone
