"""Search the business directory by city, or by distance and category.

Single searches are one scan with filters: the category test and a latitude
band (which Parquet can use to skip row groups) run before the distance.

A batch of searches (``batch_search``) is answered with equi-joins, never by
pairing every request with every business:

* city requests join businesses on the exact city;
* radius requests join on grid cells. A business lies in one cell
  ``(level, lat_cell, lon_cell)`` of each of three grids; a request picks the
  finest grid on which its circle touches few enough cells -- a latitude band
  of ``max_miles / R`` radians and a longitude band of ``asin(sin(d) / cos(lat))``,
  wrapped across the 180th meridian, or the full circle around a pole -- and
  joins on those, then the exact distance and category tests run on the
  candidates. A request lists each cell of one grid once, so no pair is
  produced twice.

Hot cells (a metro holding a fifth of the directory) are split by adaptive
execution's skew-join handling, or avoided by broadcasting the request side
when the planner measures it small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.geo import EARTH_RADIUS_MILES, haversine_miles, latitude_margin_degrees
from marquee.functions.text import joined_fields

# Fields of a city search result, in output order.
CITY_FIELDS = ["name", "full_address", "city", "state"]
# Cell sizes of the search grids, finest first. All divide 180, so that cells line up across the 180th meridian.
GRID_DEGREES = (0.5, 5.0, 45.0)
# A request uses the finest grid on which it covers at most this many cells; the coarsest has 32.
CELLS_PER_REQUEST = 1024
_SLACK_DEGREES = 1e-7


def by_city(businesses: DataFrame, city: str) -> DataFrame:
    """Documents whose city equals ``city`` exactly (case, blanks, accents)."""
    return businesses.where(F.col("city") == F.lit(city)).select(*CITY_FIELDS)


def has_any_category(categories: Column, wanted: Column) -> Column:
    """True when the list holds one of the wanted values exactly; NULL or empty
    lists, and an empty wanted list, never match."""
    return F.coalesce(F.arrays_overlap(categories, wanted), F.lit(False))


def _wanted(wanted: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in wanted]).cast("array<string>")


def by_location(businesses: DataFrame, lat: float, lon: float, max_miles: float, wanted: list[str]) -> DataFrame:
    """name of every document within ``max_miles`` of (lat, lon) carrying a wanted category."""
    margin = latitude_margin_degrees(max_miles)
    hit = (
        has_any_category(F.col("categories"), _wanted(wanted))
        & F.col("latitude").between(F.lit(lat - margin), F.lit(lat + margin))
        & F.col("longitude").isNotNull()
        & (haversine_miles(F.lit(lat), F.lit(lon), F.col("latitude"), F.col("longitude")) <= F.lit(float(max_miles)))
    )
    return businesses.where(hit).select("name")


def distances(businesses: DataFrame, lat: float, lon: float) -> DataFrame:
    """business_id, distance_miles from (lat, lon); NULL without coordinates."""
    return businesses.select(
        "business_id", haversine_miles(F.lit(lat), F.lit(lon), F.col("latitude"), F.col("longitude")).alias("distance_miles")
    )


def business_lines(businesses: DataFrame, sep: str = "$") -> DataFrame:
    """business_id, line: name, address, city and state joined by ``sep``, NULL as None."""
    return businesses.select("business_id", joined_fields(CITY_FIELDS, sep).alias("line"))


def city_category_counts(businesses: DataFrame) -> DataFrame:
    """city, category, businesses: distinct business ids per exact (city, category).

    The distinct count is planned as an aggregation on (city, category,
    business_id) followed by a partial count, so a city holding a fifth of the
    rows is spread over many tasks.
    """
    pairs = businesses.where(F.col("city").isNotNull()).select(
        "city", "business_id", F.explode(F.array_distinct("categories")).alias("category")
    ).where(F.col("category").isNotNull())
    return pairs.groupBy("city", "category").agg(F.count_distinct("business_id").cast("long").alias("businesses"))


def _cell(degrees: Column, size: float) -> Column:
    return F.floor(degrees / F.lit(size)).cast("int")


def _grid_cell(lat: Column, lon: Column, level: int) -> Column:
    """The cell of a place: struct(level, lat_cell, lon_cell)."""
    size = GRID_DEGREES[level]
    lat_cell = F.least(_cell(lat + 90, size), F.lit(int(180 / size) - 1))
    return F.struct(F.lit(level).alias("level"), lat_cell.alias("lat_cell"), F.pmod(_cell(lon + 180, size), F.lit(int(360 / size))).alias("lon_cell"))


def _grid_area(lat: Column, lat_reach: Column, lon: Column, lon_reach: Column, level: int) -> Column:
    """The cells within reach: struct(level, south, north, west, east), both ends included."""
    size = GRID_DEGREES[level]
    top, cols = F.lit(int(180 / size) - 1), int(360 / size)
    south, north = (F.least(F.greatest(_cell(edge + 90, size), F.lit(0)), top) for edge in (lat - lat_reach, lat + lat_reach))
    west, east = (_cell(edge + 180, size) for edge in (lon - lon_reach, lon + lon_reach))
    around = east - west + 1 >= cols
    return F.struct(F.lit(level).alias("level"), south.alias("south"), north.alias("north"),
                    F.when(around, 0).otherwise(west).alias("west"), F.when(around, cols - 1).otherwise(east).alias("east"))


def batch_search(requests: DataFrame, businesses: DataFrame) -> DataFrame:
    """request_id, business_id for every (request, matching document).

    ``kind = 'city'``: exact city match. ``kind = 'radius'``: coordinates
    present, distance <= max_miles and a wanted category present. Requests and
    documents meet on grid cells. Each request picks the grid that suits its
    radius, so a wide one takes few large cells and a narrow one few small ones.
    """
    city_req = requests.where((F.col("kind") == "city") & F.col("city").isNotNull()).select("request_id", "city")
    city_hits = city_req.join(businesses.select("business_id", "city"), "city").select("request_id", "business_id")

    cells = F.array(*(_grid_cell(F.col("latitude"), F.col("longitude"), level) for level in range(len(GRID_DEGREES))))
    placed = businesses.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & (F.size("categories") > 0)
    ).select("business_id", "latitude", "longitude", "categories", F.inline(cells))

    lat, lon = F.col("latitude"), F.col("longitude")
    delta = F.col("max_miles") / F.lit(EARTH_RADIUS_MILES)
    lat_reach = F.degrees(delta) + F.lit(_SLACK_DEGREES)
    ratio = F.sin(delta) / F.cos(F.radians(lat))
    # A circle around a pole reaches every longitude.
    polar = (lat + lat_reach >= 90) | (lat - lat_reach <= -90) | (ratio >= 1)
    lon_reach = F.when(polar, 180.0).otherwise(F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) + F.lit(_SLACK_DEGREES))
    *finer, area = (_grid_area(lat, lat_reach, lon, lon_reach, level) for level in range(len(GRID_DEGREES)))
    for fine in reversed(finer):
        covered = (fine["north"] - fine["south"] + 1) * (fine["east"] - fine["west"] + 1)
        area = F.when(covered <= CELLS_PER_REQUEST, fine).otherwise(area)
    cols = F.element_at(F.array(*(F.lit(int(360 / size)) for size in GRID_DEGREES)), F.col("area.level") + 1)
    wanted = requests.where(
        (F.col("kind") == "radius") & lat.isNotNull() & lon.isNotNull() & (F.col("max_miles") >= 0) & (F.size("categories") > 0)
    ).select("request_id", lat.alias("r_lat"), lon.alias("r_lon"), "max_miles", F.col("categories").alias("wanted"), area.alias("area"))
    wanted = wanted.select("*", F.col("area.level").alias("level"), F.explode(F.sequence("area.south", "area.north")).alias("lat_cell"))
    wanted = wanted.select("*", F.explode(F.sequence("area.west", "area.east")).alias("column")).withColumn("lon_cell", F.pmod("column", cols))

    near = haversine_miles(F.col("r_lat"), F.col("r_lon"), lat, lon) <= F.col("max_miles")
    radius_hits = wanted.drop("area", "column").join(placed, ["level", "lat_cell", "lon_cell"]).where(has_any_category(F.col("categories"), F.col("wanted")) & near)
    return city_hits.unionByName(radius_hits.select("request_id", "business_id"))
