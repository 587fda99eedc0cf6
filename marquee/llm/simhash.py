"""Near duplicates by SimHash: close fingerprints share a block of bits.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
word shingles. Cut into ``max_bits + 2`` blocks, two fingerprints that differ
in at most ``max_bits`` bits agree on two whole blocks, so it is enough to join
on every pair of blocks and to count the differing bits of what meets there.

Copies collapse first: only distinct fingerprints are joined. A crowded bucket
(thousands of near copies that share their blocks) would still yield a
quadratic number of pairs. Its fingerprints are linked through midpoints
instead: two of them are close exactly if some value lies half-way between
them, and only a few dozen fingerprints can surround one value.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import stored
from marquee.llm.components import components

SEED = 42
BITS = 64
#: Buckets with more fingerprints than this are linked through midpoints.
CROWDED = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The fingerprint of one text as an unsigned integer.

    A-Z count as a-z. A text of fewer words than a shingle is one shingle; a
    text without words (or NULL) has fingerprint 0. Repeated shingles vote
    again. A bit is set if it is set in over half of the hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else iter([b" ".join(words)])
    votes, total = np.zeros(BITS, np.int64), 0
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    while (part := np.fromiter(islice(hashes, 1 << 16), "<u8")).size:
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += part.size
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """``fingerprint`` of a text column, as a signed long with the same bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return of(text)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def block_masks(max_bits: int) -> list[int]:
    """Masks over every pair of the ``max_bits + 2`` blocks of a fingerprint."""
    n = max_bits + 2
    edges = [BITS * i // n for i in range(n + 1)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [_signed(a | b) for a, b in combinations(blocks, 2)]


def _flips(radius: int) -> list[int]:
    """Every value with at most ``radius`` bits set."""
    return [_signed(sum(1 << i for i in c)) for r in range(radius + 1) for c in combinations(range(BITS), r)]


def _links_through_midpoints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all fingerprints at most ``max_bits`` bits apart.

    Each fingerprint visits all values within half the distance. Whatever
    visits a value is linked to the smallest visitor of the inner half, which
    is never farther than ``max_bits``.
    """
    inner = max_bits // 2
    visits = prints.select("fp", F.explode(F.array(*map(F.lit, _flips(max_bits - inner)))).alias("flip"))
    at = visits.groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("point")).agg(
        F.min(F.when(F.bit_count("flip") <= inner, F.col("fp"))).alias("a"), F.collect_set("fp").alias("around"))
    return at.where("a is not null and size(around) > 1").select("a", F.explode("around").alias("b")).where("a <> b").distinct()


def close_links(prints: DataFrame, max_bits: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) between the distinct fingerprints ``fp``, at most ``max_bits``
    bits apart, whose connected components are those of all such pairs."""
    masks = F.array(*(F.struct(F.lit(i).alias("block"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(block_masks(max_bits))))
    keys = prints.select("fp", F.inline(masks))
    sizes = keys.groupBy("block", "bits").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(keys.join(sizes, ["block", "bits"]), "simhash_blocks")
    few = shared.where(F.col("n") <= crowded)
    a, b = few.select("block", "bits", F.col("fp").alias("a")), few.select("block", "bits", F.col("fp").alias("b"))
    pairs = a.join(b, ["block", "bits"]).where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    dense = shared.where(F.col("n") > crowded).select("fp").distinct()
    return pairs.select("a", "b").union(_links_through_midpoints(dense, max_bits).select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Columns (doc_id, fp, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, itself included. Equal texts, texts without
    words and repeated rows are linked like any others. A row without an id
    gets the component of its text, NULL if no id is in it.
    """
    prints = stored(docs.select(F.col(id_col).alias("doc_id"), fingerprint_column(F.col(text_col), shingle).alias("fp")), "simhash_prints")
    nodes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash_nodes")
    roots = components(close_links(nodes.select("fp"), max_bits))
    rooted = nodes.join(roots, nodes["fp"] == roots["node"], "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(least, "root").select("fp", "component_id")
    return prints.join(labels, "fp").select("doc_id", "fp", "component_id")
