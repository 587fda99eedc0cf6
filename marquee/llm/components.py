"""Connected components of a link table, by alternating star steps.

Every round replaces links by links to smaller nodes, so chains shorten
quickly and the table never outgrows its input. Only one row of round totals
reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import shared_dir


def _towards_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node around it.

    Both ways, a node hands its larger neighbours on; else its smaller ones
    and itself. ``links`` holds (a, b) with a > b, and so does the result.
    """
    arcs = links.union(links.select("b", "a")) if both_ways else links
    least = arcs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).withColumn("low", F.least("node", "low"))
    near = arcs.join(least, arcs["a"] == least["node"])
    if both_ways:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("node", "low"))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: columns (node, root).

    ``links`` has two columns of one orderable type; direction, repeats, self
    links and NULLs do not matter. Nodes that are their own root are left out,
    so no links give an empty table.
    """
    shared_dir(links.sparkSession)
    x, y = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where("a > b").distinct().checkpoint()
    seen = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now
        links = _towards_smallest(_towards_smallest(links, both_ways=True), both_ways=False).checkpoint()
