"""Benchmark passages in texts, compared with brute force. All texts are made up."""

import random
from itertools import combinations

from marquee.llm import decontamination
from marquee.llm.decontamination import AFTER, BEFORE


def _found(spark, docs, items, **options):
    docs = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    items = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    return {(r.doc_id, r.item_id): r for r in decontamination.benchmark_overlaps(docs, items, **options).collect()}


def test_every_replacement_that_leaves_four_fifths_is_found(spark):
    items, docs, expected = [], [], set()
    for size in (1, 2, 3, 4, 5, 7, 9, 10, 12, 15):
        item = [f"w{size}x{i}" for i in range(size)]
        for changed in combinations(range(size), size // 5):
            expected.add((len(docs), len(items)))
            docs.append(["so"] * (len(docs) % 20) + ["other" if i in changed else w for i, w in enumerate(item)] + ["end"])
        docs.append(["other" if i <= size // 5 else w for i, w in enumerate(item)])
        items.append(item)
    assert set(_found(spark, docs, items)) == expected
    assert {item for _, item in _found(spark, docs, items, least_tokens=5)} == set(range(4, len(items)))


def _alike(doc, item):
    """Whether any stretch of the item that a hit can be judged by has four fifths of its tokens in place."""
    for start in range(-len(item) + 1, len(doc)):
        same = [0 <= start + i < len(doc) and doc[start + i] == w for i, w in enumerate(item)]
        for hit in range(len(item)):
            first, end = max(hit - BEFORE, 0), min(hit + AFTER, len(item))
            seeded = any(hit + len(m) <= len(item) and all(same[hit + i] for i, bit in enumerate(m) if bit == "1") for m in decontamination.MASKS)
            if seeded and sum(same[first:end]) >= 0.8 * (end - first):
                return True
    return False


def test_common_phrases_equal_brute_force(spark):
    """Items that share phrases of few words, so that most seeds are common."""
    draw = random.Random(5)
    phrases = [[draw.choice("abcdefgh") for _ in range(draw.randint(3, 7))] for _ in range(12)]
    items = [sum(draw.choices(phrases, k=draw.randint(1, 7)), []) for _ in range(40)]
    items = [list(t) for t in dict.fromkeys(map(tuple, items)) if len(t) >= 5]
    docs = []
    for item in items[:30]:
        copy = [draw.choice("xyz") if draw.random() < 0.17 else w for w in item]
        docs.append(draw.choice(phrases) + copy[draw.randint(0, 5):] + draw.choice(phrases))
    expected = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items) if _alike(doc, item)}
    assert len(expected) > 30 and set(_found(spark, docs, items)) == expected


def test_a_shared_phrase_does_not_pair_all_texts_with_all_items(spark, monkeypatch):
    phrase = "which of the following is true".split()
    items = [phrase + [f"i{i}w{j}" for j in range(20)] for i in range(300)]
    docs = [[f"d{i}"] * 5 + phrase + [f"d{i}w{j}" for j in range(20)] for i in range(200)] + [items[7]]
    assert set(_found(spark, docs, items)) == {(200, 7)}
    monkeypatch.setattr(decontamination, "TOKENS_A_PASS", 2000)
    assert set(_found(spark, docs, items)) == {(200, 7)}


def test_very_long_text(spark):
    item = [f"word{i}" for i in range(30)]
    got = _found(spark, [["filler"] * 200_000 + item], [item])
    assert (got[0, 0].start, got[0, 0].equal_tokens, got[0, 0].similarity) == (200_000, 30, 1.0)
