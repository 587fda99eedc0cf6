"""Whitening, the prefix trie and paragraph fingerprints against brute force.

All vectors, conversations and texts here are made up.
"""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import jobs, paragraph_sketch, prefix_trie, whitening


def test_whitening_equals_a_local_decomposition(spark):
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(700, 6)) @ rng.normal(size=(6, 6)) * 64).astype(int) + 1_000_000
    odd = [(1000, None), (1001, [1, None, 3, 4, 5, 6]), (1002, [1, 2]), (1003, [])]
    rows = spark.createDataFrame([(i, v.tolist(), 0.5) for i, v in enumerate(x)] + [(*r, 0.5) for r in odd], "vec_id long, vector array<long>, whitened double")
    got = jobs.whitened_vectors(rows).toPandas()
    offset = len(x) * x - x.sum(0)
    values, axes = np.linalg.eigh((offset / len(x)).T @ (offset / len(x)) / len(x))
    want = (offset / len(x) @ axes / np.sqrt(values))[:, ::-1]
    found = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(found), np.abs(want), atol=1e-8) and got["identity_error"].max() < 1e-9 and set(got["n"]) == {700}
    assert dict(zip(got["vec_id"], got["deviation"])) == dict(enumerate((offset**2).sum(1).tolist()))
    assert np.allclose(got.groupby("component")["explained"].first(), values[::-1] / values.sum())


def test_whitening_of_few_equal_and_no_vectors(spark):
    columns = "vec_id long, vector array<long>"
    assert whitening.whiten(spark.createDataFrame([], columns)).rows.isEmpty()
    assert whitening.whiten(spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], columns)).rows.isEmpty()
    done = whitening.whiten(spark.createDataFrame([(None, [0, 1]), (-7, [2, 1]), (-7, [2, 1])], columns))
    assert sorted(str(r.vec_id) for r in done.rows.collect()) == ["-7", "-7", "None"] and len(done.eigenvalues) == 1
    entries = spark.createDataFrame([([0.99, -0.01],), ([float("nan")],), ([float("inf")],), ([None],), (None,)], "v array<double>")
    assert [r[0] for r in entries.select(whitening.fixed_point(F.col("v"))).collect()] == [[63, -1], None, None, None, None]


def _trie(conversations):
    members, children, seen = defaultdict(list), defaultdict(list), {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for opening in members:
        if opening:
            children[opening[:-1]].append(opening)
    rows = []
    for opening in sorted(members, key=len, reverse=True):
        below, own = children[opening], members[opening]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", opening[-1][1])) if opening else 0
        seen[opening] = (sum(seen[c][0] for c in below) or 1, sum(seen[c][1] for c in below) + (len(own) - 1) * words)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(opening))
        over = min(members[opening[:-1]]) if opening else None
        rows.append((min(own), len(opening), over, len(own), len(below), *seen[opening], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("run", [8, 4096])
def test_trie_equals_brute_force(spark, run):
    rng = random.Random(run)
    conversations = {i: [(rng.choice(["user", ""]), rng.choice(["a b", "", "c\td e"])) for _ in range(rng.choice([0, 1, 2, 3, 5]))] for i in range(-5, 120)}
    # One opening is shared by many, one conversation has many copies, and one is very long.
    conversations |= {i: [("user", "hot turn")] * (1 + i % 3) for i in range(200, 260)} | {500: [("user", "x")] * 300}
    rows = [(c, t, role or None, text or None, 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no id", 1)], "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie.prefix_trie(turns, ids, run).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    assert sorted((tuple(r) for r in found.collect()), key=str) == _trie(conversations)
    assert prefix_trie.prefix_trie(turns.limit(0)).isEmpty()


def test_fingerprints_recover_what_differs(spark):
    rng = random.Random(3)
    line = lambda: " ".join(rng.choice(["red", "blue", "green", "grey", "tall", "old"]) + str(rng.randrange(99)) for _ in range(5))
    base = [line() for _ in range(3000)]
    pairs = [("", None), ("one", "one"), ("one", "two"), ("a\na\nb", "b\n\na"), (None, "x")]
    pairs += [("\n".join(base[:n]), "\n".join(base[k:n + k])) for n, k in [(20, 1), (20, 9), (200, 200), (3000, 3), (3000, 1500)]]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "id int, a string, b string")
    keys = rows.select("id", *(paragraph_sketch.paragraph_digests(F.col(c)).alias(c) for c in "ab"))
    cells = keys.select("*", *(paragraph_sketch.sketch(F.col(c)).alias(f"s{c}") for c in "ab"))
    differ = paragraph_sketch.differing(F.col("a"), F.col("b"), F.col("sa"), F.col("sb"))
    found = cells.select("*", differ.alias("differ")).select("*", paragraph_sketch.likeness(F.col("a"), F.col("b"), F.col("differ")).alias("like")).orderBy("id").collect()
    for row, (a, b) in zip(found, pairs):
        assert sorted(row.differ) == sorted(set(row.a) ^ set(row.b))
        left, right = (set((text or "").split("\n")) - {""} for text in (a, b))
        assert row.like == pytest.approx(2 * len(left & right) / (len(left) + len(right)) if left or right else 1)
    assert found[3].sa == found[3].sb and found[2].sa != found[2].sb


def test_toxicity_job_learns_from_other_labels_only(spark, tmp_path):
    # Rows that are held out say the opposite; a model that saw them would score worse.
    from zlib import crc32

    held = lambda i: crc32(str(i).encode()) % 3 == 1
    texts = [(i, f"{'you grumbler' if i % 2 else 'a calm garden'} number {i // 2}") for i in range(300)] + [(900, None), (901, "")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, (i % 2) ^ held(i)) for i in range(300)] + [(5000, 1), (900, None)]
    spark.createDataFrame([(i, None if t is None else int(t)) for i, t in labels], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.doc_id: r for r in jobs.document_toxicity(spark, str(tmp_path)).collect()}
    assert len(found) == 302 and all(r.held_out == held(i) and 0 <= r.score <= 1 for i, r in found.items())
    assert all((found[i].score > 0.5) == (i % 2 == 1) for i in range(300))


def test_surrogates_survive_endless_repeats(spark):
    from marquee.llm import surrogates

    texts = ["JOHN" + " SMITH" * 20_000, "a@" + "b." * 100_000 + " x", "A-" + "Bb-" * 100_000, "Dr. " + "A. " * 20_000 + "Smith wrote to a.b@c.de.org. Next"]
    found = surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "made up").orderBy("doc_id").collect()
    assert "SMITH" not in found[0].text and found[1].text == texts[1] and "a.b@c.de.org" not in found[3].text and found[3].text.endswith(". Next")
