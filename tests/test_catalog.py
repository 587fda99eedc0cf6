"""Rating analytics and rule checks on a small hand-made catalog."""

import pytest
from pyspark.sql import functions as F

from marquee.functions.time import epoch_seconds
from marquee.operators import genres as G
from marquee.operators import quality as Q
from marquee.sources import schemas


@pytest.fixture()
def catalog(spark):
    # A made-up catalog: repeated titles, a NULL rating, an unrated movie and a movie without genre.
    ratings = [(u, 1, 4.0, 1000) for u in range(1, 11)]
    ratings += [(u, 2, 2.0, 1000) for u in range(1, 10)] + [(10, 2, None, 1000)]
    ratings += [(u, 3, 1.0, 1000) for u in range(1, 10)] + [(1, 5, 5.0, 1000)]
    return {
        "users": spark.createDataFrame([(i, f"user{i}") for i in range(1, 11)], schemas.USERS),
        "movies": spark.createDataFrame(
            [(1, "Twin"), (2, "Twin"), (3, 'Say "Hi": Two'), (4, "Unrated"), (5, "No Genre")], schemas.MOVIES
        ),
        "taginfo": spark.createDataFrame([(1, "slow")], schemas.TAGINFO),
        "genres": spark.createDataFrame([(1, "Comedy"), (2, "Romance"), (3, "Drama"), (4, "Western")], schemas.GENRES),
        "ratings": spark.createDataFrame(ratings, schemas.RATINGS),
        "tags": spark.createDataFrame([(1, 1, 1, 1000)], schemas.TAGS),
        "hasagenre": spark.createDataFrame([(1, 1), (1, 2), (2, 2), (3, 1), (4, 3)], schemas.HASAGENRE),
    }


def _rows(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_answers(catalog):
    g, h, r, m = catalog["genres"], catalog["hasagenre"], catalog["ratings"], catalog["movies"]
    assert _rows(G.movies_per_genre(g, h)) == [("Comedy", 2), ("Drama", 1), ("Romance", 2)]
    assert _rows(G.avg_rating_per_genre(g, h, r)) == [("Comedy", round(49 / 19, 6)), ("Romance", round(58 / 19, 6))]
    assert _rows(G.frequently_rated_movies(m, r)) == [("Twin", 9), ("Twin", 10)]
    assert sorted(x.movieid for x in G.movies_in_genre(m, h, g, "Comedy").collect()) == [1, 3]
    assert _rows(G.avg_rating_per_movie(m, r)) == [("No Genre", 5.0), ('Say "Hi": Two', 1.0), ("Twin", 2.0), ("Twin", 4.0)]
    assert _rows(G.avg_rating_in_genre(r, h, g, "Comedy")) == [(round(49 / 19, 6),)]
    assert _rows(G.avg_rating_both_genres(r, h, g, "Comedy", "Romance")) == [(4.0,)]
    assert _rows(G.avg_rating_genre_excluding(r, h, g, "Romance", "Comedy")) == [(2.0,)]
    assert sorted(G.ratings_by_user(r, 10).collect(), key=lambda x: x.movieid) == [(1, 4.0), (2, None)]


def test_missing_and_repeated_genre_names(spark, catalog):
    g, h = catalog["genres"], catalog["hasagenre"]
    assert G.genre_members(g, h, "Horror").count() == 0
    doubled = g.unionByName(spark.createDataFrame([(9, "Comedy")], schemas.GENRES))
    with pytest.raises(Exception):
        G.genre_members(doubled, h, "Comedy").collect()
    # Joining by name counts a repeated name again instead of failing.
    assert G.avg_rating_in_genre(catalog["ratings"], h.unionByName(spark.createDataFrame([(1, 9)], schemas.HASAGENRE)), doubled, "Comedy").count() == 1


def test_empty_average_is_null(spark, catalog):
    empty = catalog["ratings"].limit(0)
    assert G.avg_rating_in_genre(empty, catalog["hasagenre"], catalog["genres"], "Comedy").collect()[0].average is None


def test_profile_and_pairs(catalog):
    g, h, r, m = catalog["genres"], catalog["hasagenre"], catalog["ratings"], catalog["movies"]
    prof = {x.genreid: (x.movies, x.rating_rows) for x in G.genre_rating_profile(g, h, m, r).collect()}
    assert prof == {1: (2, 19), 2: (2, 19), 3: (1, 0), 4: (0, 0)}
    pairs = _rows(G.genre_pair_avg_rating(g, h, r))
    assert pairs == [(1, 2, 1, 10, 4.0)]
    excl = {(x.genre_a, x.genre_b): (x.only_movies, x.rating_rows) for x in G.genre_pair_exclusion_avg(g, h, r).collect()}
    assert excl[(1, 2)] == (1, 9) and excl[(2, 1)] == (1, 9) and excl[(1, 4)] == (2, 19) and (4, 1) not in excl


def test_planted_violations(spark, catalog):
    t = dict(catalog)
    t["users"] = t["users"].unionByName(
        spark.createDataFrame([(None, "nobody"), (1, "again"), (11, "x" * 21), (12, "padded" + " " * 20)], schemas.USERS)
    )
    t["ratings"] = t["ratings"].unionByName(
        spark.createDataFrame([(99, 1, 5.5, 1000), (2, 77, 3.0, 1_900_000_000), (3, None, 1.0, -5)], schemas.RATINGS)
    )
    nulls = {(x.table_name, x.column_name): x.null_rows for x in Q.null_key_counts(t).collect()}
    assert nulls[("users", "userid")] == 1 and nulls[("ratings", "movieid")] == 1 and len(nulls) == 11
    dups = {x.table_name: (x.duplicate_keys, x.surplus_rows) for x in Q.duplicate_key_summary(t).collect()}
    assert dups["users"] == (1, 1) and dups["ratings"] == (0, 0)
    orphans = {x.child: x.orphan_rows for x in Q.orphan_counts(t).collect()}
    assert orphans["ratings.userid"] == 1 and orphans["ratings.movieid"] == 1 and orphans["hasagenre.movieid"] == 0
    assert [x.rating for x in Q.out_of_range(t["ratings"]).collect()] == [5.5]
    assert sorted(x.timestamp for x in Q.timestamp_violations(t).collect()) == [-5, 1_900_000_000]
    widths = [(x.table_name, x.id, x.length) for x in Q.text_width_violations(t).collect()]
    assert widths == [("users", 11, 21)]
    rules = {(x.table_name, x.rule): x.violations for x in Q.catalog_rule_counts(t).collect()}
    assert len(rules) == 23
    assert rules[("users", "not_null")] == 1 and rules[("users", "primary_key")] == 1 and rules[("users", "char_width")] == 1
    assert rules[("ratings", "foreign_key")] == 2 and rules[("ratings", "rating_range")] == 1
    assert rules[("ratings", "timestamp_range")] == 2 and rules[("movies", "not_null")] == 0
    flagged = Q.ratings_rule_flags(t["ratings"], t["users"], t["movies"])
    broken = sorted((x.userid, x.rule) for x in Q.ratings_violations(flagged).collect())
    assert broken == sorted([(99, "foreign_key_user"), (99, "rating_range"), (2, "foreign_key_movie"), (2, "timestamp_range"),
                             (3, "not_null"), (3, "timestamp_range")])
    assert Q.clean_ratings(flagged).count() == catalog["ratings"].count()


def test_default_timestamp(spark, catalog):
    batch = catalog["ratings"].drop("timestamp")
    assert {x.timestamp for x in Q.fill_default_timestamp(batch, 42).collect()} == {42}
    given = catalog["ratings"].withColumn("timestamp", F.when(F.col("userid") == 1, None).otherwise(F.col("timestamp")))
    kept = Q.fill_default_timestamp(given, 42)
    assert sorted({x.timestamp for x in kept.collect()}, key=str) == sorted({None, 1000}, key=str)


def test_validated_load_from_delimited_text(spark, catalog, scratch):
    import os

    from marquee.plans.quality_jobs import validated_load
    from marquee.sources.delimited import write_delimited
    from marquee.sources.tables import read_catalog_text

    for name, df in catalog.items():
        write_delimited(df, f"{scratch}/text/{name}")
    tables = read_catalog_text(spark, f"{scratch}/text")
    assert {n: sorted(map(tuple, t.collect()), key=str) for n, t in tables.items()} == {
        n: sorted(map(tuple, t.collect()), key=str) for n, t in catalog.items()
    }
    counts = {(r.table_name, r.rule): r.violations for r in validated_load(tables, f"{scratch}/load").collect()}
    assert len(counts) == 23 and set(counts.values()) == {0}
    run = os.path.join(scratch, "load", sorted(os.listdir(f"{scratch}/load"))[-1])
    assert {"users", "movies", "ratings", "hasagenre"} <= set(os.listdir(run))


def test_rejected_parent_blocks_children(spark, catalog, scratch):
    import os

    from marquee.plans.quality_jobs import validated_load

    tables = dict(catalog)
    tables["users"] = tables["users"].unionByName(spark.createDataFrame([(1, "again")], schemas.USERS))
    validated_load(tables, f"{scratch}/load")
    run = os.path.join(scratch, "load", sorted(os.listdir(f"{scratch}/load"))[-1])
    written = set(os.listdir(run))
    assert "users" not in written and "ratings" not in written and "tags" not in written
    assert {"movies", "genres", "taginfo", "hasagenre"} <= written


def test_timestamps_against_the_load_time(spark):
    rows = spark.range(1).select(F.explode(F.array(epoch_seconds() - 5, epoch_seconds() + 500, epoch_seconds(F.timestamp_seconds(F.lit(7.9))))).alias("timestamp"))
    late = rows.where(F.col("timestamp") > epoch_seconds())
    assert late.count() == 1 and rows.where("timestamp = 7").count() == 1
