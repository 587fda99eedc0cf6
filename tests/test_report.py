"""The stored report equals the individual answers."""

import duckdb
import pytest

from marquee.plans import ratings_jobs as R
from rowsets import normalise, rows_of

ANSWERS = {
    "query1": R.MOVIES_PER_GENRE_SQL,
    "query2": R.AVG_RATING_PER_GENRE_SQL,
    "query3": R.FREQUENTLY_RATED_MOVIES_SQL,
    "query4": R.MOVIES_IN_GENRE_SQL,
    "query5": R.AVG_RATING_PER_MOVIE_SQL,
    "query6": R.AVG_RATING_IN_GENRE_SQL,
    "query7": R.AVG_RATING_BOTH_GENRES_SQL,
    "query8": R.AVG_RATING_GENRE_EXCLUDING_SQL,
    "query9": R.RATINGS_BY_USER_SQL,
    "comedyonly": "SELECT movieid, genreid FROM hasagenre WHERE genreid = (SELECT genreid FROM genres WHERE name = 'Comedy')",
    "romcom": R.GENRE_INTERSECTION_SQL,
    "romancebutnotcomedy": R.GENRE_DIFFERENCE_SQL,
}


@pytest.fixture(scope="module")
def report(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    rows = {r.table_name: r for r in R.ratings_report_tables(spark, tables).collect()}
    return tables, rows


@pytest.mark.parametrize("name", sorted(ANSWERS))
def test_stored_table_matches_answer(spark, report, name):
    tables, rows = report
    con = duckdb.connect()
    for t in ["movies", "genres", "hasagenre", "ratings"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables}/{t}.parquet'")
    stored = spark.read.parquet(rows[name].path)
    assert rows[name].row_count == stored.count()
    assert rows_of(stored) == normalise(con.execute(ANSWERS[name]).fetchall())
