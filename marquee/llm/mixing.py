"""Mixing sources to target weights with hash thresholds.

Every document has a fixed pseudo-random hash, and a source contributes the
documents whose hash lies under its threshold. The threshold comes from a
histogram of words over hash buckets; only the bucket in which the budget runs
out is split again, so nothing is ever sorted. A larger budget only raises the
threshold: the mix of a small budget is contained in that of a larger one. A
source whose target exceeds its size is taken whole as often as it fits, and
the threshold selects the documents that are taken once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import stored, unused, word_count

#: Hashes have LEVELS * LEVEL_BITS bits; each level splits a bucket into 2**LEVEL_BITS.
LEVEL_BITS = 12
LEVELS = 4
HASH_BITS = LEVEL_BITS * LEVELS


def mixing_hash(id_col: Column) -> Column:
    """A hash of the document id in [0, 2**HASH_BITS), the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(id_col, F.lit("mix")), 64 - HASH_BITS)


def targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, budget: float = 1.0) -> DataFrame:
    """Target words of every source: columns (source, source_size, target).

    ``sizes`` holds (source, source_size), one row a source. In code-point order,
    NULL last, the sources weigh ``weights``, repeating, and share ``budget``
    times all words. A target stops at ``most`` times its source's size and the
    excess is shared again by weight. With the sources in order of size by
    weight, the ones that stop come first, so running sums find them at once.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    full = F.col("source_size") * most
    weighed = sizes.select("source", "source_size", weight.alias("weight"), full.alias("full"))
    before = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * budget - F.coalesce(F.sum("full").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    shared = weighed.select("*", (left / weight_left).alias("share"))
    stops = F.col("share") * F.col("weight") >= F.col("full")
    # Behind the first target that does not stop, the running sums take off too much, so the largest share is right.
    share = F.max(F.when(~stops, F.col("share"))).over(everything)
    return shared.select("source", "source_size", F.when(stops, F.col("full")).otherwise(share * F.col("weight")).cast("double").alias("target"))


def thresholds(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Columns (source, below): hashes under ``below`` hold about ``rest`` words.

    ``sized`` holds (source, size, hash), ``plan`` (source, rest). Each level sums
    words by bucket inside the last boundary bucket and keeps the bucket in
    which the rest runs out. What remains there after the last level is one
    document or a few that share a hash: they are taken if that comes nearer.
    """
    edge = plan.select(F.col("source").alias("of"), F.lit(0).cast("long").alias("prefix"), F.col("rest").cast("double").alias("rest"))
    for level in range(LEVELS):
        shift = HASH_BITS - LEVEL_BITS * (level + 1)
        bucket = F.shiftright("hash", shift)
        inside = sized.join(edge, sized["source"].eqNullSafe(edge["of"]) & (F.shiftright("hash", shift + LEVEL_BITS) == edge["prefix"]))
        histogram = inside.groupBy("of", "rest", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        crossed = histogram.select("*", (upto - F.col("words")).alias("before"), upto.alias("upto")).where("upto > rest")
        first = crossed.groupBy("of").agg(F.min_by(F.struct("bucket", F.col("rest") - F.col("before"), "words"), "bucket").alias("at"))
        edge = stored(first.select("of", F.col("at.bucket").alias("prefix"), F.col("at.col2").alias("rest"), F.col("at.words").alias("words")), "mixing_edges")
    nearer = (F.col("rest") * 2 > F.col("words")).cast("long")
    return edge.select(F.col("of").alias("source"), (F.col("prefix") + nearer).alias("below"))


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), most: int = 3, budget: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """The words of every document, and the plan of every source.

    The first table holds (doc_id, source, size, hash), the second (source,
    source_size, target, copies, below): a document is taken ``copies`` times,
    and once more if its hash is under ``below``.
    """
    sized = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), mixing_hash(F.col(id_col)).alias("hash")), "mixing_sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    copies = F.coalesce(F.floor(F.col("target") / F.expr("nullif(source_size, 0)")), F.lit(0))
    plan = targets(sizes, weights, most, budget).withColumn("copies", copies)
    plan = stored(plan.withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size")), "mixing_plan")
    cut = thresholds(sized, plan.where("rest > 0")).select(F.col("source").alias("of"), "below")
    plan = plan.join(cut, plan["source"].eqNullSafe(cut["of"]), "left").select("source", "source_size", "target", "copies", F.coalesce("below", F.lit(0)).alias("below"))
    return sized, stored(plan, "mixing_cuts")


def times_taken(hash_value: Column) -> Column:
    """How often a document is taken, beside the plan of its source."""
    return F.col("copies") + (hash_value < F.col("below")).cast("long")


def mixed_sizes(docs: DataFrame, **options) -> DataFrame:
    """Columns (doc_id, size, source_size, target, taken) for every row of ``docs``.

    ``taken`` counts the words that the mix takes from a document, repeats
    included. Options are those of ``mixing_plan``. NULL texts have no words,
    NULL is a source like any other, and rows that share an id are taken alike.
    """
    sized, plan = mixing_plan(docs, **options)
    of = plan.withColumnRenamed("source", "of")
    return sized.join(of, sized["source"].eqNullSafe(of["of"])).select("doc_id", "size", "source_size", "target", (F.col("size") * times_taken(F.col("hash"))).alias("taken"))


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", **options) -> DataFrame:
    """The mixed rows: each row of ``docs`` as often as the mix takes it.

    All columns of ``docs`` come back, then ``copy``, which counts from 1 (with
    underscores added if ``docs`` has a column of that name).
    """
    _, plan = mixing_plan(docs, id_col=id_col, source_col=source_col, **options)
    name, times = unused(docs, "copy"), unused(docs, "times")
    of = plan.select(F.struct("source", "copies", "below").alias(unused(docs, "plan")))
    at = of[of.columns[0]]
    taken = at["copies"] + (mixing_hash(docs[id_col]) < at["below"]).cast("long")
    counted = docs.join(of, docs[source_col].eqNullSafe(at["source"])).select(*(docs[c] for c in docs.columns), taken.alias(times)).where(F.col(times) > 0)
    return counted.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(times).cast("int"))).alias(name))
