"""The nearest businesses of the same kind, wherever they are.

Businesses are points on the unit sphere, so the 180th meridian and the poles are
places like any other. Sorted along a curve through space, a business has others of
its kind nearby in the list. The k-th nearest of these bounds the distance of its k
nearest of all. Cubes of ten sizes, each a quarter as wide as the one before, then
bring it together with all others within that distance: a crowded city is searched in
small cubes and open country in large ones.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee import session
from marquee.functions.geo import haversine_miles

# Functions sent to executors carry their code, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIZES = 10
#: Cubes per axis of the smallest size fit into this many bits.
AXIS_BITS = 20
#: Shifts and masks that put two zero bits behind each bit of a number.
SPREAD = ((32, 0x1F00000000FFFF), (16, 0x1F0000FF0000FF), (8, 0x100F00F00F00F00F), (4, 0x10C30C30C30C30C3), (2, 0x1249249249249249))


def _along_curve() -> Column:
    """The place of x, y, z on a curve that visits near points soon after each other."""
    place = F.lit(0).cast("long")
    for i, axis in enumerate("xyz"):
        bits = F.floor((F.col(axis) + 1) * (1 << 18)).cast("long")
        for shift, mask in SPREAD:
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        place = place.bitwiseOR(F.shiftleft(bits, i))
    return place


def _step(place: Column) -> Column:
    """The number on its axis of the cube of size ``level`` at a coordinate."""
    return F.floor((place + 1) / 2 * F.pow(F.lit(4), F.col("level"))) + 1


def _cube(x: Column, y: Column, z: Column) -> Column:
    return ((x * (1 << AXIS_BITS) + y) * (1 << AXIS_BITS) + z).cast("long")


def _by_kind(businesses: DataFrame) -> DataFrame:
    """One row for each business with coordinates and each of its categories; ``kind`` is a hash of it."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    kinds = F.transform(F.array_distinct(F.array_compact("categories")), lambda c: F.xxhash64(c))
    rows = businesses.where("latitude is not null and longitude is not null").dropDuplicates(["business_id"])
    return rows.select("business_id", "latitude", "longitude", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"), F.explode(kinds).alias("kind"))


def _bounded(k: int):
    """Adds ``reach``: the straight distance to the k-th nearest of the rows of the same kind close by in the list."""
    def bounded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            at, kind = rows[["x", "y", "z"]].to_numpy(), rows["kind"].to_numpy()
            apart = np.full((len(rows), 6 * k), np.inf)
            for gap in range(1, min(3 * k, len(rows) - 1) + 1):
                far = ((at[gap:] - at[:-gap]) ** 2).sum(axis=1)
                far[kind[gap:] != kind[:-gap]] = np.inf
                apart[gap:, 2 * gap - 2] = apart[:-gap, 2 * gap - 1] = far
            # No two points of the sphere are further apart than 2.
            yield rows.assign(reach=np.fmin(np.sqrt(np.partition(apart, k - 1, axis=1)[:, k - 1]), 2.0) * (1 + 1e-9) + 1e-9)

    return bounded


def nearest_neighbours(businesses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest other businesses that share a category with each business.

    Columns business_id, neighbour_rank (from 1), neighbour_id and distance_miles (6
    decimals); at equal distance the lower id comes first. Categories match exactly;
    NULL, empty lists and NULL entries match nothing. Repeated documents count once, and
    businesses without coordinates are left out. There is no limit to the distance:
    only a business with fewer than ``k`` of its kind has fewer rows.
    """
    rows = _by_kind(businesses).withColumn("curve", _along_curve())
    rows = rows.repartitionByRange("kind", "curve", "business_id").sortWithinPartitions("kind", "curve", "business_id").drop("curve")
    rows = rows.mapInPandas(_bounded(k), "business_id long, latitude double, longitude double, x double, y double, z double, kind long, reach double")
    # Of businesses of a kind at one place, only the first k + 1 can be among anyone's k nearest.
    here = F.row_number().over(Window.partitionBy("kind", "latitude", "longitude").orderBy("business_id"))
    rows = session.kept(rows.withColumn("here", here).withColumn("reach", F.min("reach").over(Window.partitionBy("business_id"))))

    placed = rows.where(F.col("here") <= k + 1).withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(SIZES - 1))))
    placed = placed.select("kind", "level", _cube(*[_step(F.col(c)) for c in "xyz"]).alias("cube"), "business_id", "latitude", "longitude", *"xyz")
    # Cubes at least twice as wide as the reach: at most two on each axis hold all that is within it.
    level = F.greatest(F.lit(0), F.least(F.floor(-F.log2("reach") / 2), F.lit(SIZES - 1))).cast("int")
    asks = rows.withColumn("level", level)
    for axis in "xyz":
        asks = asks.withColumn(f"at_{axis}", F.explode(F.sequence(_step(F.col(axis) - F.col("reach")), _step(F.col(axis) + F.col("reach")))))
    asks = asks.select("kind", "level", _cube(*[F.col(f"at_{c}") for c in "xyz"]).alias("cube"), F.col("business_id").alias("of"),
                       F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "reach", *[F.col(c).alias(f"of_{c}") for c in "xyz"])
    apart = sum((F.col(c) - F.col(f"of_{c}")) ** 2 for c in "xyz")
    # Exploded tables look as small to the planner as what they came from; the hint keeps them from being sent whole to every task.
    met = placed.join(asks.hint("merge"), ["kind", "level", "cube"]).where((F.col("of") != F.col("business_id")) & (apart <= F.col("reach") * F.col("reach")))
    near = met.select("of", "business_id", F.round(haversine_miles(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")), 6).alias("distance_miles"))
    # Two that share several categories meet in each, at the same rank.
    rank = F.dense_rank().over(Window.partitionBy("of").orderBy("distance_miles", "business_id"))
    return near.withColumn("neighbour_rank", rank).where(F.col("neighbour_rank") <= k).select(
        F.col("of").alias("business_id"), "neighbour_rank", F.col("business_id").alias("neighbour_id"), "distance_miles").distinct()
