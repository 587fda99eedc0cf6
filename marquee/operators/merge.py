"""Keeping the latest rating of every user and movie while deliveries arrive.

The stored ratings are a published table in parts by user. A merge rewrites only
the parts whose users the delivery names. Within a part, the rows of a user and
movie are reduced to their latest by an aggregation, so a pair that is rated again
and again is one row a task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.quality import DEFAULT_NOW, RATING_HI, RATING_LO
from marquee.sources.published import publish, replace_parts

KEY = ["userid", "movieid"]
#: A merge rewrites whole parts, so more of them suit a large table with small deliveries.
PARTS = 16


def takes_part(now: int = DEFAULT_NOW) -> Column:
    """Ratings of a known movie whose rating and timestamp are in range or NULL."""
    rating_ok = F.col("rating").between(RATING_LO, RATING_HI) | F.col("rating").isNull()
    return F.col("userid").isNotNull() & F.col("movieid").isNotNull() & rating_ok & (F.col("timestamp").between(0, now) | F.col("timestamp").isNull())


def latest(rows: DataFrame, then: Sequence[str]) -> DataFrame:
    """Of each user and movie, the rating with the latest timestamp (NULL is the
    earliest); at equal ones, that with the greatest ``then``."""
    order = F.struct("timestamp", *then)
    best = rows.groupBy(*KEY).agg(F.max_by(F.struct("rating", "timestamp"), order).alias("best"))
    return best.select(*KEY, "best.rating", "best.timestamp")


def merge_latest(delivered: DataFrame, name: str, then: Sequence[str], parts: int = PARTS) -> DataFrame:
    """Merge rows (userid, movieid, rating, timestamp, and the columns ``then``) into
    the table ``name`` and return it.

    A delivered row beats a stored one of the same timestamp, so merging a delivery
    again changes nothing, and so does repeating a merge that stopped halfway. The
    first merge creates the table in ``parts`` parts, which later ones keep.
    """
    spark = delivered.sparkSession
    part = F.pmod(F.hash("userid"), F.lit(parts)).alias("part")
    arrived = latest(delivered, then)
    if not spark.catalog.tableExists(name):
        return publish(arrived.select("*", part).hint("rebalance", "part"), name, partition_by=["part"])
    arrived = arrived.checkpoint()
    touched = [r.part for r in arrived.select(part).distinct().collect()]
    stored = spark.table(name).where(F.col("part").isin(touched)).select(*KEY, "rating", "timestamp", F.lit(0).alias("newer"))
    merged = latest(stored.union(arrived.select("*", F.lit(1))), ["newer"])
    return replace_parts(merged.select("*", part).hint("rebalance", "part"), name, "part")
