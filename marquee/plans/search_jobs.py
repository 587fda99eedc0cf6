"""Business-directory jobs: city and radius searches, exports, distances,
formatted lines, category counts and batches of searches.

Parameters default to the standard searches: the city ``Northby``, and
businesses within 10 miles of (34.912, -110.274) carrying Food or Bakeries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import session
from marquee.operators import neighbours
from marquee.operators import search as S
from marquee.sources.published import name_folder
from marquee.sources.sinks import write_joined_text
from marquee.sources.tables import read_table

DEFAULT_CITY = "Northby"
DEFAULT_CENTRE = (34.912, -110.274)
DEFAULT_MILES = 10.0
DEFAULT_CATEGORIES = ["Food", "Bakeries"]

# Haversine distance in plain SQL over (lat1, lon1) -> (latitude, longitude), a capped at 1.
_A = (
    "POWER(SIN(RADIANS(latitude - {lat}) / 2), 2) + COS(RADIANS({lat})) * COS(RADIANS(latitude)) "
    "* POWER(SIN(RADIANS(longitude - ({lon})) / 2), 2)"
)


def _distance_sql(lat: float, lon: float) -> str:
    a = _A.format(lat=lat, lon=lon)
    capped = f"(CASE WHEN ({a}) > 1 THEN 1 ELSE ({a}) END)"
    return f"2 * 3959 * ATAN2(SQRT({capped}), SQRT(1 - {capped}))"


def _businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "businesses")


def business_by_city(spark: SparkSession, tables_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Documents of one city (exact, case-sensitive)."""
    return S.by_city(_businesses(spark, tables_dir), city)


BUSINESS_BY_CITY_SQL = "SELECT name, full_address, city, state FROM businesses WHERE city = 'Northby'"


def business_by_location(spark: SparkSession, tables_dir: str, centre=DEFAULT_CENTRE, max_miles: float = DEFAULT_MILES,
                         wanted=tuple(DEFAULT_CATEGORIES)) -> DataFrame:
    """Names of documents within a radius carrying a wanted category."""
    return S.by_location(_businesses(spark, tables_dir), centre[0], centre[1], max_miles, list(wanted))


BUSINESS_BY_LOCATION_SQL = f"""
SELECT name FROM businesses
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND {_distance_sql(*DEFAULT_CENTRE)} <= 10
  AND len(list_intersect(categories, ['Food', 'Bakeries'])) > 0
"""


def business_distance(spark: SparkSession, tables_dir: str, centre=DEFAULT_CENTRE) -> DataFrame:
    """Distance in miles from a point to every document."""
    return S.distances(_businesses(spark, tables_dir), centre[0], centre[1])


BUSINESS_DISTANCE_SQL = f"SELECT business_id, {_distance_sql(*DEFAULT_CENTRE)} AS distance_miles FROM businesses"


def business_city_export(spark: SparkSession, tables_dir: str, city: str = DEFAULT_CITY, out_root: str | None = None) -> DataFrame:
    """City search written as ``name$full_address$city$state`` lines; returns the matches."""
    found = session.kept(S.by_city(_businesses(spark, tables_dir), city))
    path = write_joined_text(found, S.CITY_FIELDS, "$", out_root or session.job_dir(spark, "business_city_export"))
    name_folder(spark, "exports", "business_city_export", path, "text")
    return found


BUSINESS_CITY_EXPORT_SQL = BUSINESS_BY_CITY_SQL


def business_radius_export(spark: SparkSession, tables_dir: str, centre=DEFAULT_CENTRE, max_miles: float = DEFAULT_MILES,
                           wanted=tuple(DEFAULT_CATEGORIES), out_root: str | None = None) -> DataFrame:
    """Radius search written one name per line; returns the matches."""
    found = session.kept(S.by_location(_businesses(spark, tables_dir), centre[0], centre[1], max_miles, list(wanted)))
    path = write_joined_text(found, ["name"], "$", out_root or session.job_dir(spark, "business_radius_export"))
    name_folder(spark, "exports", "business_radius_export", path, "text")
    return found


BUSINESS_RADIUS_EXPORT_SQL = BUSINESS_BY_LOCATION_SQL


def business_line_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as one ``$``-separated line."""
    return S.business_lines(_businesses(spark, tables_dir))


BUSINESS_LINE_FORMAT_SQL = """
SELECT business_id, COALESCE(name, 'None') || '$' || COALESCE(full_address, 'None') || '$'
       || COALESCE(city, 'None') || '$' || COALESCE(state, 'None') AS line
FROM businesses
"""


def city_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct businesses per exact (city, category)."""
    return S.city_category_counts(_businesses(spark, tables_dir))


CITY_CATEGORY_COUNTS_SQL = """
SELECT city, category, COUNT(DISTINCT business_id) AS businesses
FROM (SELECT city, business_id, unnest(categories) AS category FROM businesses WHERE city IS NOT NULL)
WHERE category IS NOT NULL
GROUP BY city, category
"""


def batch_business_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (request, matching document) of the search batch."""
    return S.batch_search(read_table(spark, tables_dir, "search_requests"), _businesses(spark, tables_dir))


BATCH_BUSINESS_SEARCH_SQL = """
SELECT q.request_id, b.business_id
FROM search_requests q JOIN businesses b ON q.kind = 'city' AND b.city = q.city
UNION ALL
SELECT request_id, business_id FROM (
  SELECT q.request_id, b.business_id, q.max_miles, b.categories AS have, q.categories AS wanted,
         POWER(SIN(RADIANS(b.latitude - q.latitude) / 2), 2)
           + COS(RADIANS(q.latitude)) * COS(RADIANS(b.latitude)) * POWER(SIN(RADIANS(b.longitude - q.longitude) / 2), 2) AS a
  FROM search_requests q, businesses b
  WHERE q.kind = 'radius' AND b.latitude IS NOT NULL AND b.longitude IS NOT NULL
    AND q.latitude IS NOT NULL AND q.longitude IS NOT NULL)
WHERE 2 * 3959 * ATAN2(SQRT(CASE WHEN a > 1 THEN 1 ELSE a END), SQRT(1 - CASE WHEN a > 1 THEN 1 ELSE a END)) <= max_miles
  AND len(list_intersect(have, wanted)) > 0
"""


def business_nearest_neighbours(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k nearest other businesses that share a category with each business."""
    return neighbours.nearest_neighbours(_businesses(spark, tables_dir), k)


BUSINESS_NEAREST_NEIGHBOURS_SQL = """
WITH b AS (SELECT DISTINCT business_id, latitude AS lat, longitude AS lon, list_filter(categories, lambda c: c IS NOT NULL) AS kinds
           FROM businesses WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT p.business_id, q.business_id AS neighbour_id,
         LEAST(1, SIN(RADIANS(q.lat - p.lat) / 2) ** 2 + COS(RADIANS(p.lat)) * COS(RADIANS(q.lat)) * SIN(RADIANS(q.lon - p.lon) / 2) ** 2) AS a
  FROM b p JOIN b q ON p.business_id <> q.business_id AND list_has_any(p.kinds, q.kinds)),
ranked AS (
  SELECT business_id, neighbour_id, ROUND(2 * 3959.0 * ATAN2(SQRT(a), SQRT(1 - a)), 6) AS distance_miles,
         ROW_NUMBER() OVER (PARTITION BY business_id ORDER BY ROUND(2 * 3959.0 * ATAN2(SQRT(a), SQRT(1 - a)), 6), neighbour_id) AS neighbour_rank
  FROM pairs)
SELECT business_id, neighbour_rank, neighbour_id, distance_miles FROM ranked WHERE neighbour_rank <= 10
"""
