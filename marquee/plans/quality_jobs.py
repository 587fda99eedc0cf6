"""Data-quality jobs over the catalog tables, and the validated load.

``now`` defaults to 1799539200 (2027-01-10 UTC) so that results do not
depend on the clock; pass ``epoch_seconds()`` for the load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import session
from marquee.functions.buckets import range_bucket
from marquee.operators import quality as Q
from marquee.functions.time import epoch_seconds
from marquee.sources.published import create_database, name_folder, publish
from marquee.sources.schemas import FOREIGN_KEYS, LOAD_ORDER
from marquee.sources.tables import read_catalog, read_table

NOW = Q.DEFAULT_NOW


def null_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every declared key column."""
    return Q.null_key_counts(read_catalog(spark, tables_dir))


NULL_KEY_CHECK_SQL = """
SELECT 'users' AS table_name, 'userid' AS column_name, COUNT(*) FILTER (WHERE userid IS NULL) AS null_rows FROM users
UNION ALL SELECT 'movies', 'movieid', COUNT(*) FILTER (WHERE movieid IS NULL) FROM movies
UNION ALL SELECT 'taginfo', 'tagid', COUNT(*) FILTER (WHERE tagid IS NULL) FROM taginfo
UNION ALL SELECT 'genres', 'genreid', COUNT(*) FILTER (WHERE genreid IS NULL) FROM genres
UNION ALL SELECT 'ratings', 'userid', COUNT(*) FILTER (WHERE userid IS NULL) FROM ratings
UNION ALL SELECT 'ratings', 'movieid', COUNT(*) FILTER (WHERE movieid IS NULL) FROM ratings
UNION ALL SELECT 'tags', 'userid', COUNT(*) FILTER (WHERE userid IS NULL) FROM tags
UNION ALL SELECT 'tags', 'movieid', COUNT(*) FILTER (WHERE movieid IS NULL) FROM tags
UNION ALL SELECT 'tags', 'tagid', COUNT(*) FILTER (WHERE tagid IS NULL) FROM tags
UNION ALL SELECT 'hasagenre', 'movieid', COUNT(*) FILTER (WHERE movieid IS NULL) FROM hasagenre
UNION ALL SELECT 'hasagenre', 'genreid', COUNT(*) FILTER (WHERE genreid IS NULL) FROM hasagenre
"""


def duplicate_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated primary keys per catalog table."""
    return Q.duplicate_key_summary(read_catalog(spark, tables_dir))


def _dup_sql(table: str, keys: str) -> str:
    nn = " AND ".join(f"{k} IS NOT NULL" for k in keys.split(", "))
    return (
        f"SELECT '{table}' AS table_name, COUNT(*) FILTER (WHERE c > 1) AS duplicate_keys, "
        f"COALESCE(SUM(c), 0) - COUNT(*) AS surplus_rows FROM (SELECT COUNT(*) AS c FROM {table} WHERE {nn} GROUP BY {keys})"
    )


DUPLICATE_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    _dup_sql(t, k)
    for t, k in [
        ("users", "userid"), ("movies", "movieid"), ("taginfo", "tagid"), ("genres", "genreid"),
        ("ratings", "userid, movieid"), ("tags", "userid, movieid, tagid"), ("hasagenre", "movieid, genreid"),
    ]
)


def orphan_reference_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows whose reference has no parent, per declared relationship."""
    return Q.orphan_counts(read_catalog(spark, tables_dir))


ORPHAN_REFERENCE_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{cc}' AS child, '{p}.{pc}' AS parent, COUNT(*) AS orphan_rows FROM {c} "
    f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
    for c, cc, p, pc in FOREIGN_KEYS
)


def rating_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ratings rows outside [0, 5]."""
    return Q.out_of_range(read_table(spark, tables_dir, "ratings"))


RATING_RANGE_CHECK_SQL = "SELECT userid, movieid, rating, timestamp FROM ratings WHERE rating < 0 OR rating > 5"


def timestamp_check(spark: SparkSession, tables_dir: str, now: int = NOW) -> DataFrame:
    """ratings and tags rows with a negative or future timestamp."""
    return Q.timestamp_violations(read_catalog(spark, tables_dir), now)


TIMESTAMP_CHECK_SQL = f"""
SELECT 'ratings' AS table_name, userid, movieid, timestamp FROM ratings WHERE timestamp < 0 OR timestamp > {NOW}
UNION ALL
SELECT 'tags', userid, movieid, timestamp FROM tags WHERE timestamp < 0 OR timestamp > {NOW}
"""


def text_width_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and tag contents longer than their declared widths."""
    return Q.text_width_violations(read_catalog(spark, tables_dir))


TEXT_WIDTH_CHECK_SQL = """
SELECT 'users' AS table_name, userid AS id, CAST(length(rtrim(name, ' ')) AS INTEGER) AS length
FROM users WHERE length(rtrim(name, ' ')) > 20
UNION ALL
SELECT 'genres', genreid, CAST(length(rtrim(name, ' ')) AS INTEGER) FROM genres WHERE length(rtrim(name, ' ')) > 20
UNION ALL
SELECT 'taginfo', tagid, CAST(length(rtrim(content, ' ')) AS INTEGER) FROM taginfo WHERE length(rtrim(content, ' ')) > 255
"""


def rating_bucket(spark: SparkSession, tables_dir: str, n: int = 5, lo: float = 0.0, hi: float = 5.0) -> DataFrame:
    """Every ratings row with its right-closed equal-width bucket."""
    ratings = read_table(spark, tables_dir, "ratings")
    return ratings.withColumn("bucket", range_bucket(F.col("rating"), n, lo, hi))


RATING_BUCKET_SQL = """
SELECT userid, movieid, rating, timestamp,
       CASE WHEN rating BETWEEN 0 AND 5 THEN CAST(LEAST(GREATEST(CEIL(rating) - 1, 0), 4) AS INTEGER) END AS bucket
FROM ratings
"""


def ratings_violation_rows(spark: SparkSession, tables_dir: str, now: int = NOW, out_root: str | None = None) -> DataFrame:
    """Check every ratings row once and store the result partitioned by status:
    ``status=clean`` is the table of rows breaking no rule, ``status=violation``
    holds one row per (ratings row, rule broken), which is returned."""
    t = read_catalog(spark, tables_dir)
    flagged = Q.ratings_rule_flags(t["ratings"], t["users"], t["movies"], now)
    out = session.new_run_dir(out_root or session.job_dir(spark, "ratings_violation_rows"))
    Q.checked_ratings(flagged).write.mode("errorifexists").partitionBy("status").parquet(f"{out}/checked")
    schema = "userid bigint, movieid bigint, rating double, timestamp bigint, rule string, status string"
    stored = spark.read.schema(schema).parquet(f"{out}/checked")
    return stored.where(F.col("status") == "violation").select("userid", "movieid", "rating", "timestamp", "rule")


RATINGS_VIOLATION_ROWS_SQL = f"""
WITH dup AS (SELECT userid, movieid FROM ratings WHERE userid IS NOT NULL AND movieid IS NOT NULL
             GROUP BY userid, movieid HAVING COUNT(*) > 1)
SELECT userid, movieid, rating, timestamp, 'not_null' AS rule FROM ratings WHERE userid IS NULL OR movieid IS NULL
UNION ALL
SELECT r.userid, r.movieid, r.rating, r.timestamp, 'primary_key' FROM ratings r
  JOIN dup d ON r.userid = d.userid AND r.movieid = d.movieid
UNION ALL
SELECT userid, movieid, rating, timestamp, 'foreign_key_user' FROM ratings
  WHERE userid IS NOT NULL AND userid NOT IN (SELECT userid FROM users WHERE userid IS NOT NULL)
UNION ALL
SELECT userid, movieid, rating, timestamp, 'foreign_key_movie' FROM ratings
  WHERE movieid IS NOT NULL AND movieid NOT IN (SELECT movieid FROM movies WHERE movieid IS NOT NULL)
UNION ALL
SELECT userid, movieid, rating, timestamp, 'rating_range' FROM ratings WHERE rating < 0 OR rating > 5
UNION ALL
SELECT userid, movieid, rating, timestamp, 'timestamp_range' FROM ratings WHERE timestamp < 0 OR timestamp > {NOW}
"""


def validated_load(tables: dict[str, DataFrame], out_root: str, now: int = NOW) -> DataFrame:
    """Count every rule's violations over the seven catalog tables, then write,
    parents first, each table that breaks none and whose parents were written.

    A written table is called ``validated_catalog.<table>``; a rejected one has no such name.
    Returns (table_name, rule, violations), stored beside the tables in a new
    run folder. The counts are one small table; only it reaches the driver, to
    decide which tables to write.
    """
    spark = next(iter(tables.values())).sparkSession
    out = session.new_run_dir(out_root)
    Q.catalog_rule_counts(tables, now).write.mode("errorifexists").parquet(f"{out}/_rules")
    stored = spark.read.parquet(f"{out}/_rules")
    bad = {r.table_name for r in stored.where(F.col("violations") > 0).select("table_name").distinct().collect()}
    parents: dict[str, set[str]] = {}
    for c, _cc, p, _pc in FOREIGN_KEYS:
        parents.setdefault(c, set()).add(p)
    written: set[str] = set()
    for table in LOAD_ORDER:
        if table in bad or not parents.get(table, set()) <= written:
            spark.sql(f"DROP TABLE IF EXISTS {create_database(spark, 'validated_catalog')}.{table}")
            continue
        tables[table].write.mode("errorifexists").parquet(f"{out}/{table}")
        name_folder(spark, "validated_catalog", table, f"{out}/{table}")
        written.add(table)
    return stored


def catalog_validated_load(spark: SparkSession, tables_dir: str, now: int = NOW, out_root: str | None = None) -> DataFrame:
    """Validated load of the catalog tables in ``tables_dir`` (see ``validated_load``)."""
    return validated_load(read_catalog(spark, tables_dir), out_root or session.job_dir(spark, "catalog_validated_load"), now)


def _rule_sql() -> str:
    keys = {
        "users": ["userid"], "movies": ["movieid"], "taginfo": ["tagid"], "genres": ["genreid"],
        "ratings": ["userid", "movieid"], "tags": ["userid", "movieid", "tagid"], "hasagenre": ["movieid", "genreid"],
    }
    parts = []
    for t, ks in keys.items():
        anynull = " OR ".join(f"{k} IS NULL" for k in ks)
        nn = " AND ".join(f"{k} IS NOT NULL" for k in ks)
        parts.append(f"SELECT '{t}' AS table_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE {anynull}) AS violations FROM {t}")
        parts.append(
            f"SELECT '{t}', 'primary_key', (SELECT COUNT(*) FROM {t} WHERE {nn}) - "
            f"(SELECT COUNT(*) FROM (SELECT DISTINCT {', '.join(ks)} FROM {t} WHERE {nn}))"
        )
    for t, c, w in [("users", "name", 20), ("genres", "name", 20), ("taginfo", "content", 255)]:
        parts.append(f"SELECT '{t}', 'char_width', COUNT(*) FILTER (WHERE length(rtrim({c}, ' ')) > {w}) FROM {t}")
    refs: dict[str, list[str]] = {}
    for c, cc, p, pc in FOREIGN_KEYS:
        refs.setdefault(c, []).append(f"({cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL))")
    for t, conds in refs.items():
        parts.append(f"SELECT '{t}', 'foreign_key', COUNT(*) FILTER (WHERE {' OR '.join(conds)}) FROM {t}")
    parts.append("SELECT 'ratings', 'rating_range', COUNT(*) FILTER (WHERE rating < 0 OR rating > 5) FROM ratings")
    for t in ("ratings", "tags"):
        parts.append(f"SELECT '{t}', 'timestamp_range', COUNT(*) FILTER (WHERE timestamp < 0 OR timestamp > {NOW}) FROM {t}")
    return "\nUNION ALL\n".join(parts)


CATALOG_VALIDATED_LOAD_SQL = _rule_sql()


def clean_load(tables: dict[str, DataFrame], database: str, now: int | None = None) -> DataFrame:
    """Load the sound rows of the seven catalog tables, parents first, and publish each
    table under its own name in ``database``.

    A row is sound if it breaks no declared rule and all that it refers to was itself
    loaded; so the children of a rejected parent are rejected too. Of sound rows that
    share a key, one is loaded. All others go to ``<table>_rejected``, with the rules
    they break and the number of such rows. A rerun replaces the published tables.
    ``now`` is the latest valid timestamp, by default the time of the run.

    Returns table_name, input_rows, loaded_rows and quarantined_rows.
    """
    spark = next(iter(tables.values())).sparkSession
    now = spark.range(1).select(epoch_seconds()).first()[0] if now is None else now
    loaded, counts = {}, []
    for table in LOAD_ORDER:
        name = f"{create_database(spark, database)}.{table}"
        columns = tables[table].columns
        checked = publish(Q.row_rules(tables[table], table, loaded, now), f"{name}_checked")
        sound = checked.where(F.size("rules") == 0).select(*columns)
        loaded[table] = publish(Q.one_per_key(sound, table), name)
        broken = checked.where(F.size("rules") > 0).withColumn("copies", F.lit(1).cast("long"))
        surplus = Q.surplus_rows(sound, loaded[table], table).select(*columns, F.array(F.lit("primary_key")).alias("rules"), "copies")
        rejected = publish(broken.union(surplus), f"{name}_rejected")
        rows = [df.agg(F.coalesce(n, F.lit(0)).cast("long").alias("n")) for df, n in ((checked, F.count(F.lit(1))), (loaded[table], F.count(F.lit(1))), (rejected, F.sum("copies")))]
        parts = [df.select(F.lit(table).alias("table_name"), *[(F.col("n") if i == k else F.lit(0)).cast("long").alias(c) for k, c in enumerate(("input_rows", "loaded_rows", "quarantined_rows"))]) for i, df in enumerate(rows)]
        counts += parts
    every = counts[0]
    for more in counts[1:]:
        every = every.union(more)
    return every.groupBy("table_name").agg(*[F.sum(c).alias(c) for c in ("input_rows", "loaded_rows", "quarantined_rows")])


def catalog_clean_load(spark: SparkSession, tables_dir: str, database: str = "clean_catalog", now: int | None = NOW) -> DataFrame:
    """Load what is sound of the catalog tables and quarantine the rest, row by row."""
    return clean_load(read_catalog(spark, tables_dir), database, now)


CATALOG_CLEAN_LOAD_SQL = f"""
WITH u AS (SELECT DISTINCT userid FROM users WHERE userid IS NOT NULL AND COALESCE(length(rtrim(name, ' ')) <= 20, TRUE)),
m AS (SELECT DISTINCT movieid FROM movies WHERE movieid IS NOT NULL),
t AS (SELECT DISTINCT tagid FROM taginfo WHERE tagid IS NOT NULL AND COALESCE(length(rtrim(content, ' ')) <= 255, TRUE)),
g AS (SELECT DISTINCT genreid FROM genres WHERE genreid IS NOT NULL AND COALESCE(length(rtrim(name, ' ')) <= 20, TRUE)),
r AS (SELECT DISTINCT userid, movieid FROM ratings JOIN u USING (userid) JOIN m USING (movieid)
      WHERE COALESCE(rating BETWEEN 0 AND 5, TRUE) AND COALESCE(timestamp BETWEEN 0 AND {NOW}, TRUE)),
x AS (SELECT DISTINCT userid, movieid, tagid FROM tags JOIN u USING (userid) JOIN m USING (movieid) JOIN t USING (tagid)
      WHERE COALESCE(timestamp BETWEEN 0 AND {NOW}, TRUE)),
h AS (SELECT DISTINCT movieid, genreid FROM hasagenre JOIN m USING (movieid) JOIN g USING (genreid)),
counts AS (
  SELECT 'users' AS table_name, (SELECT COUNT(*) FROM users) AS input_rows, (SELECT COUNT(*) FROM u) AS loaded_rows
  UNION ALL SELECT 'movies', (SELECT COUNT(*) FROM movies), (SELECT COUNT(*) FROM m)
  UNION ALL SELECT 'taginfo', (SELECT COUNT(*) FROM taginfo), (SELECT COUNT(*) FROM t)
  UNION ALL SELECT 'genres', (SELECT COUNT(*) FROM genres), (SELECT COUNT(*) FROM g)
  UNION ALL SELECT 'ratings', (SELECT COUNT(*) FROM ratings), (SELECT COUNT(*) FROM r)
  UNION ALL SELECT 'tags', (SELECT COUNT(*) FROM tags), (SELECT COUNT(*) FROM x)
  UNION ALL SELECT 'hasagenre', (SELECT COUNT(*) FROM hasagenre), (SELECT COUNT(*) FROM h))
SELECT *, input_rows - loaded_rows AS quarantined_rows FROM counts
"""
