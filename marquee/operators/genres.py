"""Movie-rating and genre analytics.

Every question that combines ratings with genre links first sums the
ratings per movie (``movie_totals``): a partial aggregation, so a
blockbuster holding a tenth of all ratings becomes one row per task before
the shuffle, and the join with the links sees one row per movie. Pairwise
means ("every (ratings row, link row) pair") follow exactly: a movie linked
``k`` times contributes its sums ``k`` times.

Genres are looked up by exact, case-sensitive name. Where a name must
identify one genre, it is a scalar subquery: several matching rows are an
error, none gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee import session


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Per movie id: ``_sum`` and ``_cnt`` of non-NULL ratings, ``_rows`` of all rows."""
    return ratings.where(F.col("movieid").isNotNull()).groupBy("movieid").agg(
        F.sum("rating").alias("_sum"),
        F.count("rating").alias("_cnt"),
        F.count(F.lit(1)).alias("_rows"),
    )


def _mean(s: str = "_sum", c: str = "_cnt") -> Column:
    return F.when(F.col(c) > 0, F.col(s) / F.col(c)).cast("double")


def _totals(ratings: DataFrame, totals: DataFrame | None) -> DataFrame:
    return totals if totals is not None else movie_totals(ratings)


def _weighted_mean(links: DataFrame, ratings: DataFrame, group: list[str], totals: DataFrame | None = None) -> DataFrame:
    """Sums over (link row, rating row) pairs grouped by ``group``; ``links`` has
    ``movieid``, the group columns and ``_copies`` (link rows per group and movie).
    ``totals`` are precomputed ``movie_totals`` of ``ratings`` when given."""
    joined = links.join(_totals(ratings, totals), "movieid")
    return joined.groupBy(*group).agg(
        F.sum(F.col("_sum") * F.col("_copies")).alias("_sum"),
        F.sum(F.col("_cnt") * F.col("_copies")).alias("_cnt"),
        F.sum(F.col("_rows") * F.col("_copies")).alias("_rows"),
    )


def genre_id(genres: DataFrame, name: str) -> Column:
    """The id of the one genre called ``name``, as a scalar subquery."""
    return genres.where(F.col("name") == F.lit(name)).select("genreid").scalar()


def movies_per_genre(genres: DataFrame, hasagenre: DataFrame) -> DataFrame:
    """name, moviecount: link rows per genre name (ids sharing a name merge)."""
    per_id = hasagenre.groupBy("genreid").agg(F.count(F.lit(1)).alias("_links"))
    return (
        genres.join(per_id, "genreid")
        .groupBy("name")
        .agg(F.sum("_links").cast("long").alias("moviecount"))
    )


def avg_rating_per_genre(genres: DataFrame, hasagenre: DataFrame, ratings: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """name, rating: mean rating per genre id over (link, rating) pairs."""
    links = hasagenre.groupBy("movieid", "genreid").agg(F.count(F.lit(1)).alias("_copies"))
    per_genre = _weighted_mean(links, ratings, ["genreid"], totals)
    return per_genre.join(genres, "genreid").select("name", _mean().alias("rating"))


def frequently_rated_movies(movies: DataFrame, ratings: DataFrame, threshold: int = 10, totals: DataFrame | None = None) -> DataFrame:
    """title, countofratings for movies with at least ``threshold`` rating rows."""
    frequent = _totals(ratings, totals).where(F.col("_rows") >= F.lit(threshold))
    return movies.join(frequent, "movieid").select("title", F.col("_cnt").cast("long").alias("countofratings"))


def genre_members(genres: DataFrame, hasagenre: DataFrame, name: str) -> DataFrame:
    """movieid, genreid: the link rows of the one genre called ``name``."""
    return hasagenre.where(F.col("genreid") == genre_id(genres, name)).select("movieid", "genreid")


def movies_in_genre(movies: DataFrame, hasagenre: DataFrame, genres: DataFrame, name: str) -> DataFrame:
    """movieid, title per (movie, link) of the named genre."""
    return genre_members(genres, hasagenre, name).join(movies, "movieid").select("movieid", "title")


def avg_rating_per_movie(movies: DataFrame, ratings: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """title, average per rated movie id (titles may repeat)."""
    return movies.join(_totals(ratings, totals), "movieid").select("title", _mean().alias("average"))


def avg_rating_in_genre(ratings: DataFrame, hasagenre: DataFrame, genres: DataFrame, name: str,
                        totals: DataFrame | None = None) -> DataFrame:
    """One row, average: over every (rating, link, genre row) triple with that genre name."""
    named = genres.where(F.col("name") == F.lit(name)).groupBy("genreid").agg(F.count(F.lit(1)).alias("_names"))
    links = hasagenre.join(named, "genreid").groupBy("movieid").agg(F.sum("_names").alias("_copies"))
    return _weighted_mean(links, ratings, [], totals).select(_mean().alias("average"))


def genre_intersection(genres: DataFrame, hasagenre: DataFrame, a: str, b: str) -> DataFrame:
    """movieid per pair (link of a, link of b) with equal movie."""
    ma = genre_members(genres, hasagenre, a).select("movieid")
    mb = genre_members(genres, hasagenre, b).select("movieid")
    return ma.join(mb, "movieid").select("movieid")


def genre_difference(genres: DataFrame, hasagenre: DataFrame, a: str, b: str) -> DataFrame:
    """movieid per link of a whose movie has no link of b."""
    ma = genre_members(genres, hasagenre, a).select("movieid")
    mb = genre_members(genres, hasagenre, b).select("movieid")
    return ma.join(mb, "movieid", "left_anti")


def avg_rating_of_movies(ratings: DataFrame, movie_rows: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """One row, average: mean rating over every (rating, movie row) pair."""
    links = movie_rows.groupBy("movieid").agg(F.count(F.lit(1)).alias("_copies"))
    return _weighted_mean(links, ratings, [], totals).select(_mean().alias("average"))


def avg_rating_both_genres(ratings, hasagenre, genres, a: str, b: str) -> DataFrame:
    return avg_rating_of_movies(ratings, genre_intersection(genres, hasagenre, a, b))


def avg_rating_genre_excluding(ratings, hasagenre, genres, a: str, b: str) -> DataFrame:
    return avg_rating_of_movies(ratings, genre_difference(genres, hasagenre, a, b))


def ratings_by_user(ratings: DataFrame, user: int) -> DataFrame:
    """movieid, rating of every ratings row of ``user``."""
    return ratings.where(F.col("userid") == F.lit(user)).select("movieid", "rating")


def genre_sets(genres: DataFrame, hasagenre: DataFrame, movies: DataFrame | None = None) -> DataFrame:
    """Distinct (genreid, movieid) links of genres present in ``genres``
    (and of movies present in ``movies`` when given)."""
    links = hasagenre.select("genreid", "movieid").join(genres.select("genreid").distinct(), "genreid", "left_semi").distinct()
    if movies is not None:
        links = links.join(movies.select("movieid"), "movieid", "left_semi")
    return links


def genre_rating_profile(genres: DataFrame, hasagenre: DataFrame, movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """genreid, name, movies, rating_rows, average: one row per genres row."""
    links = genre_sets(genres, hasagenre, movies)
    stats = links.join(movie_totals(ratings), "movieid", "left").groupBy("genreid").agg(
        F.count(F.lit(1)).alias("_movies"),
        F.coalesce(F.sum("_cnt"), F.lit(0)).alias("_cnt"),
        F.sum("_sum").alias("_sum"),
    )
    return genres.join(stats, "genreid", "left").select(
        "genreid",
        "name",
        F.coalesce(F.col("_movies"), F.lit(0)).cast("long").alias("movies"),
        F.coalesce(F.col("_cnt"), F.lit(0)).cast("long").alias("rating_rows"),
        _mean().alias("average"),
    )


def genre_set_stats(genres: DataFrame, hasagenre: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movies grouped by their exact set of genres: gset (sorted ids), movies,
    _cnt and _sum of their non-NULL ratings.

    A movie's genre set is bounded by the number of genres, and after this
    aggregation pair statistics are computed per distinct set, not per movie.
    """
    sets = genre_sets(genres, hasagenre).groupBy("movieid").agg(F.array_sort(F.collect_set("genreid")).alias("gset"))
    per_movie = sets.join(movie_totals(ratings), "movieid", "left")
    return per_movie.groupBy("gset").agg(
        F.count(F.lit(1)).alias("movies"),
        F.coalesce(F.sum("_cnt"), F.lit(0)).alias("_cnt"),
        F.coalesce(F.sum("_sum"), F.lit(0.0)).alias("_sum"),
    )


def _pairs_of(gset: Column) -> Column:
    """All (genre_a, genre_b) with genre_a < genre_b from an array of ids."""
    return F.flatten(
        F.transform(
            gset,
            lambda a: F.transform(
                F.filter(gset, lambda b: b > a),
                lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
            ),
        )
    )


def genre_pair_stats(sets: DataFrame) -> DataFrame:
    """genre_a < genre_b sharing movies: shared_movies, _cnt, _sum."""
    pairs = sets.select(F.explode(_pairs_of(F.col("gset"))).alias("p"), "movies", "_cnt", "_sum")
    return pairs.groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b")).agg(
        F.sum("movies").alias("shared_movies"), F.sum("_cnt").alias("_cnt"), F.sum("_sum").alias("_sum")
    )


def genre_pair_avg_rating(genres: DataFrame, hasagenre: DataFrame, ratings: DataFrame) -> DataFrame:
    """genre_a, genre_b, shared_movies, rating_rows, average for genre pairs sharing movies."""
    stats = genre_pair_stats(genre_set_stats(genres, hasagenre, ratings))
    return stats.select(
        "genre_a",
        "genre_b",
        F.col("shared_movies").cast("long"),
        F.col("_cnt").cast("long").alias("rating_rows"),
        _mean().alias("average"),
    )


def genre_pair_exclusion_avg(genres: DataFrame, hasagenre: DataFrame, ratings: DataFrame) -> DataFrame:
    """genre_a, genre_b (a != b), only_movies, rating_rows, average over the movies
    of a that are not in b, for every ordered pair with a non-empty difference.

    ``only(a, b) = all(a) - shared(a, b)``. Every genre b is a candidate,
    including genres without movies, so each genre a is paired with the list of
    all genre ids (a dimension table, bounded by the number of genres).

    The per-set statistics feed both the single-genre and the pair totals;
    they are checkpointed (one row per distinct genre set) so that the
    ratings are aggregated once.
    """
    session.shared_dir(ratings.sparkSession)
    sets = genre_set_stats(genres, hasagenre, ratings).checkpoint()
    singles = sets.select(F.explode("gset").alias("genre_a"), "movies", "_cnt", "_sum").groupBy("genre_a").agg(
        F.sum("movies").alias("a_movies"), F.sum("_cnt").alias("a_cnt"), F.sum("_sum").alias("a_sum")
    )
    shared = genre_pair_stats(sets)
    both_ways = shared.unionByName(
        shared.select(F.col("genre_b").alias("genre_a"), F.col("genre_a").alias("genre_b"), "shared_movies", "_cnt", "_sum")
    )
    all_ids = genres.agg(F.array_sort(F.collect_set("genreid")).alias("ids")).scalar()
    candidates = singles.select("*", F.explode(all_ids).alias("genre_b")).where(F.col("genre_a") != F.col("genre_b"))
    joined = candidates.join(both_ways, ["genre_a", "genre_b"], "left")
    only_movies = F.col("a_movies") - F.coalesce(F.col("shared_movies"), F.lit(0))
    cnt = F.col("a_cnt") - F.coalesce(F.col("_cnt"), F.lit(0))
    total = F.col("a_sum") - F.coalesce(F.col("_sum"), F.lit(0.0))
    return joined.where(only_movies > 0).select(
        "genre_a",
        "genre_b",
        only_movies.cast("long").alias("only_movies"),
        cnt.cast("long").alias("rating_rows"),
        F.when(cnt > 0, total / cnt).cast("double").alias("average"),
    )


def genre_rating_trend(genres: DataFrame, hasagenre: DataFrame, movies: DataFrame, ratings: DataFrame, latest: int) -> DataFrame:
    """Rating rows and mean rating per genre and calendar year of the rating in UTC.

    A repeated genre link counts once, as do links of listed movies only. Ratings
    without a value, or timed outside 0 to ``latest`` epoch seconds, are left out.
    Ratings are summed per movie and year before they meet the links.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.expr("timestamp div 86400").cast("int"))
    rated = ratings.where(F.col("rating").isNotNull() & F.col("timestamp").between(0, latest))
    sums = rated.groupBy("movieid", F.year(day).alias("year")).agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    links = hasagenre.select("genreid", "movieid").distinct().join(movies.select("movieid"), "movieid", "left_semi")
    by_year = links.join(sums, "movieid").groupBy("genreid", "year").agg(F.sum("n").alias("rating_rows"), (F.sum("total") / F.sum("n")).alias("average"))
    return genres.join(by_year, "genreid").select("genreid", "name", "year", "rating_rows", "average")


def user_activity_profile(ratings: DataFrame, latest: int) -> DataFrame:
    """Rating rows, distinct movies, first and last rating time and mean rating per user.

    Rows are summed per user and movie first, so a very active user is spread
    over many tasks. Times outside 0 to ``latest`` epoch seconds are ignored.
    """
    time = F.when(F.col("timestamp").between(0, latest), F.col("timestamp"))
    per_movie = ratings.groupBy("userid", "movieid").agg(
        F.count("*").alias("n"), F.min(time).alias("first"), F.max(time).alias("last"), F.count("rating").alias("rated"), F.sum("rating").alias("total"))
    return per_movie.groupBy("userid").agg(
        F.sum("n").alias("rating_rows"), F.count("movieid").alias("movies"), F.min("first").alias("first_rated"), F.max("last").alias("last_rated"),
        F.try_divide(F.sum("total"), F.sum("rated")).alias("average"))


def movie_tag_profile(tags: DataFrame, taginfo: DataFrame) -> DataFrame:
    """Distinct users per movie and tag text.

    Texts that differ only in case or outer spaces are one tag; tags without a
    text are left out.
    """
    texts = taginfo.select("tagid", F.trim(F.lower("content")).alias("tag")).where("tag <> ''")
    return tags.select("userid", "movieid", "tagid").join(texts, "tagid").groupBy("movieid", "tag").agg(F.count_distinct("userid").alias("users"))
