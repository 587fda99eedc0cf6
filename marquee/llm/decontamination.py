"""Finding benchmark items in training texts although words were replaced.

A spaced seed hashes the tokens of a window at fixed positions and ignores the
others. Of five tokens in a row the masks allow any one to be replaced, and where
at most a fifth of an item's tokens is, such a row exists: so every copy of that
likeness shares a seed with its item. Training texts and benchmark meet in a join
on seed hashes. Around each hit the two are then compared token by token, and the
overlap counts if enough tokens agree. Tokens are lower-cased runs of letters and
digits: case, punctuation and layout don't matter.

A phrase that many items share would pair each of them with every text that has
it. Its seed is therefore lengthened by a few tokens from one place nearby. The
places are as many as tokens may differ, and one more, so at least one of them is
the same in every true copy.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import stored

TOKEN = r"[\p{L}\p{M}\p{N}]+"
#: 1: the token counts, 0: it is ignored.
MASKS = ("1111", "11011", "10111", "11101")
#: For items that are shorter than these.
SHORT_MASKS = ("1", "11", "111")
#: Tokens compared before the start of a hit, and from there on.
BEFORE, AFTER = 12, 18
#: Tokens of the items that one pass over the texts searches for; their seeds (some 100 MB) are sent to all executors.
TOKENS_A_PASS = 500_000
#: A seed of more places than this is lengthened.
COMMON = 8


def tokens(text: Column) -> Column:
    """The tokens of a text in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN), F.lit(0))


def _seed(mask: str) -> Column:
    """The hash of the tokens from position ``at`` on that count in ``mask``."""
    return F.xxhash64(F.lit(mask), *(F.get("tokens", F.col("at") + i) for i, bit in enumerate(mask) if bit == "1"))


def _positions(rows: DataFrame, *keep: str) -> DataFrame:
    """One row for each token, with its position ``at``."""
    # The outer form yields a NULL position for empty texts; a filter before it would compute the tokens twice.
    return rows.select(*keep, "tokens", F.explode_outer(F.when(F.size("tokens") > 0, F.sequence(F.lit(0), F.size("tokens") - 1))).alias("at"))


def item_seeds(items: DataFrame) -> DataFrame:
    """Every seed of the items (item_id, tokens): (seed, item_id, item_at, span, size)."""
    size = F.size("tokens")
    seeds = [F.when(F.col("at") + len(m) <= size, F.struct(_seed(m).alias("seed"), F.lit(len(m)).alias("span"))) for m in MASKS]
    seeds += [F.when(size == len(m), F.when(F.col("at") == 0, F.struct(_seed(m).alias("seed"), F.lit(len(m)).alias("span")))) for m in SHORT_MASKS]
    found = _positions(items, "item_id").select("item_id", F.col("at").alias("item_at"), size.alias("size"), F.explode(F.array(*seeds)).alias("of"))
    return found.where("of is not null").select("of.seed", "item_id", "item_at", "of.span", "size")


def _places_nearby(similarity: float) -> Column:
    """Where to lengthen a seed: array of struct(offset from its start, n tokens).

    The places are the longest, up to four tokens, of which the compared stretch
    holds more than tokens in it may differ. It is NULL if the stretch is too short.
    """
    before = F.least("item_at", F.lit(BEFORE))
    after = F.least(F.col("size") - F.col("item_at"), F.lit(AFTER))
    differing = F.floor((before + after) * (1 - similarity) + 1e-9)

    def places(n: int) -> Column:
        left, right = F.floor(before / n).cast("int"), F.floor((after - F.col("span")) / n).cast("int")
        at = [F.when(left >= i, F.lit(-i * n)) for i in range(1, BEFORE // n + 1)] + [F.when(right > i, F.col("span") + i * n) for i in range((AFTER - 1) // n)]
        found = F.transform(F.array_compact(F.array(*at)), lambda offset: F.struct(offset.alias("offset"), F.lit(n).alias("n")))
        return F.when(left + F.greatest(right, F.lit(0)) > differing, F.slice(found, 1, (differing + 1).cast("int")))

    return F.coalesce(*(places(n) for n in (4, 3, 2, 1)))


def _lengthened(seed: Column, place: Column, around: Column, start: Column) -> Column:
    """The hash of a seed and the tokens at ``place``, where the seed starts at ``start`` of ``around``."""
    near = [F.when(place["n"] > i, F.get(around, start + place["offset"] + i)) for i in range(4)]
    return F.xxhash64(seed, place["offset"], place["n"], *near)


def _around(at: Column) -> Column:
    """The tokens that are compared for a hit at ``at``; it is the ``least(at, BEFORE)``-th of them."""
    return F.slice("tokens", F.greatest(at - BEFORE, F.lit(0)) + 1, F.least(at, F.lit(BEFORE)) + AFTER)


def _verified(texts: DataFrame, items: DataFrame, masks: tuple[str, ...], similarity: float) -> DataFrame:
    """Where the texts (doc_id, tokens) are like one of the items: (doc_id, item_id, start, similarity)."""
    seeds = stored(item_seeds(items), "benchmark_seeds")
    counted = seeds.join(seeds.groupBy("seed").agg((F.count("*") > COMMON).alias("common")), "seed")
    placed = counted.join(items, "item_id").select(
        "seed", "item_id", "item_at", _around(F.col("item_at")).alias("item_around"), F.when(F.col("common"), _places_nearby(similarity)).alias("places"))
    # A place of NULL stands for the seed as it is.
    keyed = placed.select("seed", "item_id", "item_at", "item_around", F.explode(F.coalesce("places", F.array(F.lit(None).cast("struct<offset: int, n: int>")))).alias("place"))
    longer = _lengthened(F.col("seed"), F.col("place"), F.col("item_around"), F.least("item_at", F.lit(BEFORE)))
    keys = stored(keyed.select("seed", "place", F.when(F.col("place").isNull(), F.col("seed")).otherwise(longer).alias("key"), "item_id", "item_at"), "benchmark_keys")
    lookup = keys.groupBy("seed").agg(F.collect_set("place").alias("places"), F.max(F.col("place").isNull()).alias("plain"))

    at_seed = _positions(texts, "doc_id").select("doc_id", "tokens", "at", F.explode(F.array(*map(_seed, masks))).alias("seed"))
    hits = at_seed.join(F.broadcast(lookup), "seed").select("doc_id", "at", "seed", "places", "plain", _around(F.col("at")).alias("around"))
    start = F.least("at", F.lit(BEFORE))
    found = F.concat(F.transform("places", lambda place: _lengthened(F.col("seed"), place, F.col("around"), start)), F.when(F.col("plain"), F.array("seed")).otherwise(F.array().cast("array<bigint>")))
    candidates = hits.select("doc_id", "at", "around", F.explode(found).alias("key")).join(F.broadcast(keys.select("key", "item_id", "item_at")), "key")
    compared = candidates.join(F.broadcast(items), "item_id").select("doc_id", "item_id", "at", "item_at", "around", _around(F.col("item_at")).alias("item_around"))
    shift = start - F.least("item_at", F.lit(BEFORE))
    equal = F.size(F.filter("item_around", lambda token, i: token == F.get("around", i + shift)))
    scored = compared.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("start"), (equal / F.size("item_around")).alias("similarity"))
    return scored.where(F.col("similarity") >= similarity).groupBy("doc_id", "item_id", "start").agg(F.max("similarity").alias("similarity"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", similarity: float = 0.8, least_tokens: int = 1) -> DataFrame:
    """Documents that contain benchmark text, one row for each document and item.

    Columns: doc_id, item_id, start (token of the document at which the item
    would begin, negative if its head is missing), equal_tokens (of the item, at
    their places), item_tokens, similarity (largest share of equal tokens around
    a hit, at least ``similarity``). Documents without such a passage have no row.

    Items of up to four tokens must occur word for word; ``least_tokens`` leaves out
    those so short that any text may have them. Items with equal tokens count as
    the one with the smallest id. Texts without a token never match. Rows without
    an id aren't reported.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), tokens(F.col(item_text_col)).alias("tokens")).where(F.size("tokens") >= max(least_tokens, 1))
    items = stored(items.groupBy("tokens").agg(F.min("item_id").alias("item_id")).where("item_id is not null"), "benchmark_items")
    # Rows that share an id are items of their own.
    items = stored(items.select(F.struct("item_id", F.xxhash64("tokens").alias("digest")).alias("item_id"), "tokens"), "benchmark_items")
    size = items.agg(F.sum(F.size("tokens")).alias("tokens"), F.min(F.size("tokens")).alias("least")).first()
    masks = MASKS + tuple(m for m in SHORT_MASKS if len(m) >= (size.least or len(MASKS[0])))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    passes, verified = max(1, ceil((size.tokens or 0) / TOKENS_A_PASS)), None
    for n in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n) if passes > 1 else items
        found = stored(_verified(texts.select("doc_id", tokens(F.col("text")).alias("tokens")), part, masks, similarity), "benchmark_hits")
        verified = verified.union(found) if verified else found

    suspects = texts.join(verified.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", tokens(F.col("text")).alias("doc_tokens"))
    same = F.size(F.filter("tokens", lambda token, i: token == F.get("doc_tokens", F.col("start") + i)))
    scored = verified.join(items, "item_id").join(suspects, "doc_id").select(
        "doc_id", "item_id.item_id", F.struct("similarity", same.alias("equal_tokens"), (-F.col("start")).alias("earlier"), F.size("tokens").alias("item_tokens")).alias("best"))
    best = scored.groupBy("doc_id", "item_id").agg(F.max("best").alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.earlier")).alias("start"), "best.equal_tokens", "best.item_tokens", "best.similarity")
