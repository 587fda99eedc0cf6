"""Movie-rating analytics over a folder of catalog tables.

Each job reads the tables it needs from ``tables_dir`` with their declared
schemas and returns a DataFrame. Genre names, the user and the threshold are
parameters with the defaults used by the standard report. The ``*_SQL``
constants state each answer in plain SQL over the same tables (registered as
views under their names); the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import session
from marquee.operators import genres as G
from marquee.operators.quality import DEFAULT_NOW
from marquee.sources.published import name_folder
from marquee.sources.tables import read_catalog, read_table


def _t(spark, tables_dir, *names):
    return [read_table(spark, tables_dir, n) for n in names]


def movies_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link rows per genre name."""
    genres, hasagenre = _t(spark, tables_dir, "genres", "hasagenre")
    return G.movies_per_genre(genres, hasagenre)


MOVIES_PER_GENRE_SQL = """
SELECT g.name, COUNT(*) AS moviecount
FROM genres g JOIN hasagenre h ON g.genreid = h.genreid
GROUP BY g.name
"""


def avg_rating_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per genre id, labelled with its name."""
    genres, hasagenre, ratings = _t(spark, tables_dir, "genres", "hasagenre", "ratings")
    return G.avg_rating_per_genre(genres, hasagenre, ratings)


AVG_RATING_PER_GENRE_SQL = """
SELECT g.name, CAST(s.rating AS DOUBLE) AS rating
FROM (SELECT h.genreid, AVG(r.rating) AS rating
      FROM hasagenre h JOIN ratings r ON h.movieid = r.movieid
      GROUP BY h.genreid) s
JOIN genres g ON g.genreid = s.genreid
"""


def frequently_rated_movies(spark: SparkSession, tables_dir: str, threshold: int = 10) -> DataFrame:
    """Movies with at least ``threshold`` rating rows and their non-NULL rating count."""
    movies, ratings = _t(spark, tables_dir, "movies", "ratings")
    return G.frequently_rated_movies(movies, ratings, threshold)


FREQUENTLY_RATED_MOVIES_SQL = """
SELECT m.title, COUNT(r.rating) AS countofratings
FROM movies m JOIN ratings r ON m.movieid = r.movieid
GROUP BY m.movieid, m.title
HAVING COUNT(*) >= 10
"""


def movies_in_genre(spark: SparkSession, tables_dir: str, genre: str = "Comedy") -> DataFrame:
    """Movies carrying the named genre."""
    movies, hasagenre, genres = _t(spark, tables_dir, "movies", "hasagenre", "genres")
    return G.movies_in_genre(movies, hasagenre, genres, genre)


MOVIES_IN_GENRE_SQL = """
SELECT m.movieid, m.title
FROM movies m JOIN hasagenre h ON m.movieid = h.movieid
WHERE h.genreid = (SELECT genreid FROM genres WHERE name = 'Comedy')
"""


def avg_rating_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per movie id, labelled with its title."""
    movies, ratings = _t(spark, tables_dir, "movies", "ratings")
    return G.avg_rating_per_movie(movies, ratings)


AVG_RATING_PER_MOVIE_SQL = """
SELECT m.title, CAST(s.average AS DOUBLE) AS average
FROM movies m JOIN (SELECT movieid, AVG(rating) AS average FROM ratings GROUP BY movieid) s
ON m.movieid = s.movieid
"""


def avg_rating_in_genre(spark: SparkSession, tables_dir: str, genre: str = "Comedy") -> DataFrame:
    """Mean rating of all ratings of movies in the named genre."""
    ratings, hasagenre, genres = _t(spark, tables_dir, "ratings", "hasagenre", "genres")
    return G.avg_rating_in_genre(ratings, hasagenre, genres, genre)


AVG_RATING_IN_GENRE_SQL = """
SELECT CAST(AVG(r.rating) AS DOUBLE) AS average
FROM ratings r, hasagenre h, genres g
WHERE r.movieid = h.movieid AND h.genreid = g.genreid AND g.name = 'Comedy'
"""


def genre_members(spark: SparkSession, tables_dir: str, genre: str = "Comedy") -> DataFrame:
    """The movie-genre links of the named genre."""
    genres, hasagenre = _t(spark, tables_dir, "genres", "hasagenre")
    return G.genre_members(genres, hasagenre, genre)


GENRE_MEMBERS_SQL = """
SELECT movieid, genreid FROM hasagenre
WHERE genreid = (SELECT genreid FROM genres WHERE name = 'Comedy')
"""


def genre_intersection(spark: SparkSession, tables_dir: str, a: str = "Romance", b: str = "Comedy") -> DataFrame:
    """Movies carrying both genres, once per pair of links."""
    genres, hasagenre = _t(spark, tables_dir, "genres", "hasagenre")
    return G.genre_intersection(genres, hasagenre, a, b)


_MEMBERS = """
a AS (SELECT movieid FROM hasagenre WHERE genreid = (SELECT genreid FROM genres WHERE name = 'Romance')),
b AS (SELECT movieid FROM hasagenre WHERE genreid = (SELECT genreid FROM genres WHERE name = 'Comedy'))
"""

GENRE_INTERSECTION_SQL = "WITH " + _MEMBERS + "SELECT a.movieid FROM a JOIN b ON a.movieid = b.movieid"


def genre_difference(spark: SparkSession, tables_dir: str, a: str = "Romance", b: str = "Comedy") -> DataFrame:
    """Movies carrying genre a but not genre b, once per link of a."""
    genres, hasagenre = _t(spark, tables_dir, "genres", "hasagenre")
    return G.genre_difference(genres, hasagenre, a, b)


GENRE_DIFFERENCE_SQL = "WITH " + _MEMBERS + "SELECT movieid FROM a WHERE movieid NOT IN (SELECT movieid FROM b)"


def avg_rating_both_genres(spark: SparkSession, tables_dir: str, a: str = "Romance", b: str = "Comedy") -> DataFrame:
    """Mean rating of movies carrying both genres."""
    ratings, hasagenre, genres = _t(spark, tables_dir, "ratings", "hasagenre", "genres")
    return G.avg_rating_both_genres(ratings, hasagenre, genres, a, b)


AVG_RATING_BOTH_GENRES_SQL = (
    "WITH " + _MEMBERS + ", i AS (SELECT a.movieid FROM a JOIN b ON a.movieid = b.movieid) "
    "SELECT CAST(AVG(r.rating) AS DOUBLE) AS average FROM ratings r JOIN i ON r.movieid = i.movieid"
)


def avg_rating_genre_excluding(spark: SparkSession, tables_dir: str, a: str = "Romance", b: str = "Comedy") -> DataFrame:
    """Mean rating of movies carrying genre a but not genre b."""
    ratings, hasagenre, genres = _t(spark, tables_dir, "ratings", "hasagenre", "genres")
    return G.avg_rating_genre_excluding(ratings, hasagenre, genres, a, b)


AVG_RATING_GENRE_EXCLUDING_SQL = (
    "WITH " + _MEMBERS + ", d AS (SELECT movieid FROM a WHERE movieid NOT IN (SELECT movieid FROM b)) "
    "SELECT CAST(AVG(r.rating) AS DOUBLE) AS average FROM ratings r JOIN d ON r.movieid = d.movieid"
)


def ratings_by_user(spark: SparkSession, tables_dir: str, user: int = 1) -> DataFrame:
    """All ratings of one user."""
    (ratings,) = _t(spark, tables_dir, "ratings")
    return G.ratings_by_user(ratings, user)


RATINGS_BY_USER_SQL = "SELECT movieid, rating FROM ratings WHERE userid = 1"


def genre_rating_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: distinct movies, rating rows and mean rating, each counted once."""
    genres, hasagenre, movies, ratings = _t(spark, tables_dir, "genres", "hasagenre", "movies", "ratings")
    return G.genre_rating_profile(genres, hasagenre, movies, ratings)


GENRE_RATING_PROFILE_SQL = """
WITH gm AS (SELECT DISTINCT h.genreid, h.movieid FROM hasagenre h
            WHERE h.movieid IN (SELECT movieid FROM movies)),
mv AS (SELECT genreid, COUNT(*) AS movies FROM gm GROUP BY genreid),
rt AS (SELECT gm.genreid, COUNT(r.rating) AS rating_rows, AVG(r.rating) AS average
       FROM gm JOIN ratings r ON r.movieid = gm.movieid GROUP BY gm.genreid)
SELECT g.genreid, g.name, COALESCE(mv.movies, 0) AS movies, COALESCE(rt.rating_rows, 0) AS rating_rows,
       CAST(rt.average AS DOUBLE) AS average
FROM genres g LEFT JOIN mv ON g.genreid = mv.genreid LEFT JOIN rt ON g.genreid = rt.genreid
"""


def genre_rating_trend(spark: SparkSession, tables_dir: str, latest: int = DEFAULT_NOW) -> DataFrame:
    """Per genre and calendar year (UTC) of the rating: rating rows and mean rating.

    Timestamps before 1970 or after ``latest`` do not count.
    """
    genres, hasagenre, movies, ratings = _t(spark, tables_dir, "genres", "hasagenre", "movies", "ratings")
    return G.genre_rating_trend(genres, hasagenre, movies, ratings, latest)


GENRE_RATING_TREND_SQL = """
WITH gm AS (SELECT DISTINCT h.genreid, h.movieid FROM hasagenre h
            WHERE h.movieid IN (SELECT movieid FROM movies)),
rt AS (SELECT gm.genreid, CAST(year(make_timestamp(r.timestamp * 1000000)) AS INTEGER) AS year,
              COUNT(*) AS rating_rows, AVG(r.rating) AS average
       FROM gm JOIN ratings r ON r.movieid = gm.movieid
       WHERE r.rating IS NOT NULL AND r.timestamp BETWEEN 0 AND 1799539200 GROUP BY ALL)
SELECT g.genreid, g.name, rt.year, rt.rating_rows, rt.average FROM genres g JOIN rt ON g.genreid = rt.genreid
"""


def user_activity_profile(spark: SparkSession, tables_dir: str, latest: int = DEFAULT_NOW) -> DataFrame:
    """Per user: rating rows, distinct movies, first and last rating time, mean rating.

    Timestamps before 1970 or after ``latest`` are ignored.
    """
    return G.user_activity_profile(read_table(spark, tables_dir, "ratings"), latest)


USER_ACTIVITY_PROFILE_SQL = """
SELECT userid, COUNT(*) AS rating_rows, COUNT(DISTINCT movieid) AS movies,
       MIN(timestamp) FILTER (timestamp BETWEEN 0 AND 1799539200) AS first_rated,
       MAX(timestamp) FILTER (timestamp BETWEEN 0 AND 1799539200) AS last_rated, AVG(rating) AS average
FROM ratings GROUP BY userid
"""


def movie_tag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie and tag text: distinct users, with variants in case and outer blanks merged."""
    tags, taginfo = _t(spark, tables_dir, "tags", "taginfo")
    return G.movie_tag_profile(tags, taginfo)


MOVIE_TAG_PROFILE_SQL = """
SELECT t.movieid, trim(lower(i.content), ' ') AS tag, COUNT(DISTINCT t.userid) AS users
FROM tags t JOIN taginfo i ON t.tagid = i.tagid
WHERE trim(i.content, ' ') <> ''
GROUP BY ALL
"""


def genre_pair_avg_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair of genres sharing movies: shared movies, rating rows, mean rating."""
    genres, hasagenre, ratings = _t(spark, tables_dir, "genres", "hasagenre", "ratings")
    return G.genre_pair_avg_rating(genres, hasagenre, ratings)


_GENRE_SETS = """
gm AS (SELECT DISTINCT genreid, movieid FROM hasagenre WHERE genreid IN (SELECT genreid FROM genres))
"""

GENRE_PAIR_AVG_RATING_SQL = "WITH " + _GENRE_SETS + """,
pairs AS (SELECT a.genreid AS genre_a, b.genreid AS genre_b, a.movieid
          FROM gm a JOIN gm b ON a.movieid = b.movieid AND a.genreid < b.genreid),
pm AS (SELECT genre_a, genre_b, COUNT(*) AS shared_movies FROM pairs GROUP BY genre_a, genre_b),
pr AS (SELECT p.genre_a, p.genre_b, COUNT(r.rating) AS rating_rows, AVG(r.rating) AS average
       FROM pairs p JOIN ratings r ON r.movieid = p.movieid GROUP BY p.genre_a, p.genre_b)
SELECT pm.genre_a, pm.genre_b, pm.shared_movies, COALESCE(pr.rating_rows, 0) AS rating_rows,
       CAST(pr.average AS DOUBLE) AS average
FROM pm LEFT JOIN pr ON pm.genre_a = pr.genre_a AND pm.genre_b = pr.genre_b
"""


def genre_pair_exclusion_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ordered pair of genres: movies of the first not in the second and their mean rating."""
    genres, hasagenre, ratings = _t(spark, tables_dir, "genres", "hasagenre", "ratings")
    return G.genre_pair_exclusion_avg(genres, hasagenre, ratings)


GENRE_PAIR_EXCLUSION_AVG_SQL = "WITH " + _GENRE_SETS + """,
ids AS (SELECT DISTINCT genreid FROM genres),
excl AS (SELECT a.genreid AS genre_a, b.genreid AS genre_b, a.movieid
         FROM gm a JOIN ids b ON a.genreid <> b.genreid
         WHERE NOT EXISTS (SELECT 1 FROM gm x WHERE x.genreid = b.genreid AND x.movieid = a.movieid)),
om AS (SELECT genre_a, genre_b, COUNT(*) AS only_movies FROM excl GROUP BY genre_a, genre_b),
orr AS (SELECT o.genre_a, o.genre_b, COUNT(r.rating) AS rating_rows, AVG(r.rating) AS average
        FROM excl o JOIN ratings r ON r.movieid = o.movieid GROUP BY o.genre_a, o.genre_b)
SELECT om.genre_a, om.genre_b, om.only_movies, COALESCE(orr.rating_rows, 0) AS rating_rows,
       CAST(orr.average AS DOUBLE) AS average
FROM om LEFT JOIN orr ON om.genre_a = orr.genre_a AND om.genre_b = orr.genre_b
"""


# Answer tables of the standard report, in report order.
REPORT_TABLES = [
    "query1", "query2", "query3", "query4", "query5", "query6", "query7", "query8", "query9",
]
# Helper tables built on the way.
HELPER_TABLES = ["comedyonly", "romanceonly", "romcom", "romancebutnotcomedy"]


def ratings_report_tables(spark: SparkSession, tables_dir: str, out_root: str | None = None, user: int = 1) -> DataFrame:
    """Run the whole report: store the four genre helper tables and the nine
    answer tables as Parquet under a new run folder, and return one row per
    stored table with its name, row count and path. Each opens as
    ``ratings_report.<name>`` until a rerun replaces it.

    The helper tables are stored first and the answers that use them read the
    stored copies, as the report's script does.
    """
    t = read_catalog(spark, tables_dir)
    root = session.new_run_dir(out_root or session.job_dir(spark, "ratings_report_tables"))

    def store(name: str, df: DataFrame) -> DataFrame:
        path = f"{root}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    comedy = store("comedyonly", G.genre_members(t["genres"], t["hasagenre"], "Comedy"))
    romance = store("romanceonly", G.genre_members(t["genres"], t["hasagenre"], "Romance"))
    romcom = store("romcom", romance.select("movieid").join(comedy.select("movieid"), "movieid"))
    romance_only = store("romancebutnotcomedy", romance.select("movieid").join(comedy.select("movieid"), "movieid", "left_anti"))
    # Per-movie rating sums, computed once from the ratings and shared by six answers.
    totals = store("_work/movie_totals", G.movie_totals(t["ratings"]))
    r = t["ratings"]
    answers = {
        "query1": G.movies_per_genre(t["genres"], t["hasagenre"]),
        "query2": G.avg_rating_per_genre(t["genres"], t["hasagenre"], r, totals),
        "query3": G.frequently_rated_movies(t["movies"], r, totals=totals),
        "query4": t["movies"].join(comedy, "movieid").select("movieid", "title"),
        "query5": G.avg_rating_per_movie(t["movies"], r, totals),
        "query6": G.avg_rating_in_genre(r, t["hasagenre"], t["genres"], "Comedy", totals),
        "query7": G.avg_rating_of_movies(r, romcom, totals),
        "query8": G.avg_rating_of_movies(r, romance_only, totals),
        "query9": G.ratings_by_user(r, user),
    }
    for name, df in answers.items():
        store(name, df)
    for name in HELPER_TABLES + REPORT_TABLES:
        name_folder(spark, "ratings_report", name, f"{root}/{name}")
    parts = [
        spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(f"{root}/{name}").alias("path")
        )
        for name in HELPER_TABLES + REPORT_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
