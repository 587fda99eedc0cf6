"""Exact and near duplicates and the source mix against brute force, on odd rows."""

import random
import re
from collections import defaultdict

import pytest

from marquee.llm import exact_dedup, mixing, simhash
from marquee.llm.common import without

DOCS = "doc_id long, text string, source string, keep_id string"


def _docs(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, source, "x") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    long = [" ".join(rng.choices(words, k=400)) for _ in range(6)]
    near = [re.sub(r"w1\d\b", "changed", long[0], count=k) for k in range(4)]
    return [None, "", " ", "  \t", "one", "One", "one  two", "one\ntwo", *long, *near, *[long[1]] * 5, "é" * 50, "a " * 30_000]


def test_exact_duplicates(spark, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = {i: (min(g), len(g)) for g in groups.values() for i in g}
    docs = _docs(spark, texts)
    assert {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(docs).collect()} == want


def test_exact_duplicates_without_ids_and_with_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a", "", ""), (7, "a", "", ""), (7, "a", "", ""), (None, "b", "", "")], DOCS)
    got = sorted(((str(r.doc_id), r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(docs).collect()), key=str)
    assert got == [("7", 7, 3), ("7", 7, 3), ("None", 7, 3), ("None", None, 1)]
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowded", [0, 64])
def test_links_connect_all_close_fingerprints(spark, crowded):
    rng = random.Random(5)
    prints = set()
    for _ in range(12):
        seed = rng.getrandbits(64)
        prints |= {seed ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(8)}
    for bits in (1, 2):
        root = {p: p for p in prints}

        def find(p):
            while root[p] != p:
                p = root[p]
            return p

        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= bits:
                    root[find(a)] = find(b)
        want = {frozenset(q for q in prints if find(q) == find(p)) for p in prints}
        df = spark.createDataFrame([(simhash._signed(p),) for p in prints], "fp long")
        linked = simhash.components(simhash.close_links(df, bits, crowded)).collect()
        found = defaultdict(set)
        roots = {r.node: r.root for r in linked}
        for p in prints:
            found[roots.get(simhash._signed(p), simhash._signed(p))].add(p)
        assert {frozenset(g) for g in found.values()} == want


def test_near_duplicates(spark, texts):
    docs = _docs(spark, texts)
    got = {r.doc_id: (r.fp % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = [simhash.fingerprint(t) for t in texts]
    assert [got[i][0] for i in range(len(texts))] == prints and prints[0] == prints[3] == 0
    assert [got[i][1] for i in (0, 1, 2, 3)] == [0] * 4 and got[18][1] == got[9][1] == 9
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_mix_meets_targets_and_grows_by_budget(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 60), s, "x") for i, s in enumerate(rng.choices(["a", "b", "c", None], [60, 20, 2, 18], k=2000))]
    docs = spark.createDataFrame(rows, DOCS)
    taken = {}
    for budget in (0.5, 1.0):
        found = mixing.mixed_sizes(docs, budget=budget).collect()
        assert len(found) == len(rows)
        taken[budget] = {r.doc_id: r.taken for r in found}
        by = defaultdict(lambda: [0, 0, 0])
        for r in found:
            by[rows[r.doc_id][2]] = [by[rows[r.doc_id][2]][0] + r.taken, r.target, r.source_size]
            assert r.taken <= 3 * r.size
        assert all(abs(t - goal) <= 60 and goal <= 3 * size for t, goal, size in by.values())
        assert abs(sum(goal for _, goal, _ in by.values()) - budget * sum(size for *_, size in by.values())) < 1e-3
    assert all(taken[0.5][i] <= taken[1.0][i] for i in taken[0.5])
    mixed = mixing.mix(docs.withColumnRenamed("keep_id", "copy"))
    assert mixed.columns == ["doc_id", "text", "source", "copy", "copy_"]
    assert mixing.mix(docs.limit(0)).count() == 0


def test_without_keeps_rows_that_have_no_id(spark):
    docs = spark.createDataFrame([(None, "a", "", ""), (1, "b", "", ""), (2, "c", "", "")], DOCS)
    assert sorted(r.text for r in without(docs, docs.where("doc_id = 1").select("doc_id")).collect()) == ["a", "c"]
