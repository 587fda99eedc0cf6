"""Jobs over the raw rating-line delivery: load, numbering, fragment layouts,
routed appends, lookups and audits.

``rating_lines`` holds one row per physical line ``(file_name, line_no,
line)``. Valid lines (see ``marquee.sources.rating_lines``) are the input of
every job here. File order is ``file_name`` byte-wise, then ``line_no``.
Layouts use ``n = 5`` fragments over ratings ``[0, 5]`` unless told
otherwise. The append jobs treat the greatest file as the arriving batch and
every earlier file as the base.

Jobs write under ``spark.checkpoint.dir`` (a fresh run folder each time) and
return the rows they stored, read back from storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import session
from marquee.operators import audit, fragments, lookups, merge
from marquee.operators.ordinal import DEFAULT_BLOCK_ROWS, with_file_ordinal, with_file_sequence
from marquee.sources.rating_lines import parse_lines, valid_lines
from marquee.sources.published import create_database, name_folder, publish
from marquee.sources.sinks import write_escaped_text
from marquee.sources.tables import read_table

FLAT_COLUMNS = ["file_name", "line_no", "userid", "movieid", "rating"]
DEFAULT_FRAGMENTS = 5

# Valid lines in plain SQL: one trailing CR and one leading BOM dropped, four
# "::"-separated fields, integers for user, movie and time, a decimal rating.
_LINE_RE = r"^[ \t]*([+-]?[0-9]+)[ \t]*::[ \t]*([+-]?[0-9]+)[ \t]*::[ \t]*([+-]?[0-9]+(\.[0-9]+)?)[ \t]*::[ \t]*([+-]?[0-9]+)[ \t]*$"
VALID_LINES_SQL = rf"""
cleaned AS (
  SELECT file_name, line_no, regexp_replace(regexp_replace(line, '\r$', ''), '^\x{{FEFF}}', '') AS t
  FROM rating_lines),
fields AS (
  SELECT file_name, line_no, t,
         regexp_extract(t, '{_LINE_RE}', 1) AS u, regexp_extract(t, '{_LINE_RE}', 2) AS m,
         regexp_extract(t, '{_LINE_RE}', 3) AS r, regexp_extract(t, '{_LINE_RE}', 5) AS ts
  FROM cleaned),
valid_lines AS (
  SELECT file_name, line_no, CAST(u AS BIGINT) AS userid, CAST(m AS BIGINT) AS movieid,
         CAST(r AS DOUBLE) AS rating, CAST(ts AS BIGINT) AS timestamp
  FROM fields
  WHERE regexp_full_match(t, '{_LINE_RE}') AND TRY_CAST(u AS BIGINT) IS NOT NULL
    AND TRY_CAST(m AS BIGINT) IS NOT NULL AND TRY_CAST(ts AS BIGINT) IS NOT NULL
    AND TRY_CAST(r AS DOUBLE) IS NOT NULL),
numbered AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY file_name, line_no) - 1 AS ordinal FROM valid_lines),
last_file AS (SELECT MAX(file_name) AS f FROM valid_lines)
"""

_BUCKET_SQL = "CASE WHEN rating BETWEEN 0 AND 5 THEN CAST(LEAST(GREATEST(CEIL(rating) - 1, 0), 4) AS INTEGER) END"


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rating lines (file_name, line_no, userid, movieid, rating)."""
    return valid_lines(read_table(spark, tables_dir, "rating_lines"))


@dataclass(frozen=True)
class LoadResult:
    ratings: DataFrame
    quarantine: DataFrame
    path: str


def load_rating_lines(raw: DataFrame, out_root: str) -> LoadResult:
    """Parse raw lines once and store flat ratings and quarantined lines together.

    One write, partitioned by ``valid``: ``valid=true`` holds the flat
    ratings (with the parsed timestamp kept for exports), ``valid=false`` the
    quarantined lines with their text. Every input line is stored once.
    """
    path = session.new_run_dir(out_root)
    parsed = parse_lines(raw).withColumn("line", F.when(~F.col("valid"), F.col("line")))
    parsed.write.mode("errorifexists").partitionBy("valid").parquet(f"{path}/parsed")
    stored = raw.sparkSession.read.schema(parsed.schema).parquet(f"{path}/parsed")
    return LoadResult(
        stored.where(F.col("valid")).select(*FLAT_COLUMNS),
        stored.where(~F.col("valid")).select("file_name", "line_no", "line"),
        f"{path}/parsed",
    )


def rating_lines_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the raw lines, write flat ratings and quarantine; return the flat ratings."""
    raw = read_table(spark, tables_dir, "rating_lines")
    return load_rating_lines(raw, session.job_dir(spark, "rating_lines_load")).ratings


RATING_LINES_LOAD_SQL = "WITH " + VALID_LINES_SQL + "SELECT file_name, line_no, userid, movieid, rating FROM valid_lines"


def rating_line_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines numbered from zero in file order."""
    return with_file_ordinal(lines(spark, tables_dir))


RATING_LINE_ORDINAL_SQL = "WITH " + VALID_LINES_SQL + "SELECT file_name, line_no, userid, movieid, rating, ordinal FROM numbered"


def rating_line_slice(spark: SparkSession, tables_dir: str, first: int = 100, last: int = 199) -> DataFrame:
    """Valid lines with ``first <= ordinal <= last``; only blocks overlapping the
    slice are numbered line by line."""
    return with_file_ordinal(lines(spark, tables_dir), keep_range=(first, last))


RATING_LINE_SLICE_SQL = (
    "WITH " + VALID_LINES_SQL
    + "SELECT file_name, line_no, userid, movieid, rating, ordinal FROM numbered WHERE ordinal BETWEEN 100 AND 199"
)


def user_rating_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's lines numbered from 1 in file order."""
    return with_file_sequence(lines(spark, tables_dir), "userid").select("file_name", "line_no", "userid", "seq")


USER_RATING_SEQUENCE_SQL = (
    "WITH " + VALID_LINES_SQL
    + "SELECT file_name, line_no, userid, ROW_NUMBER() OVER (PARTITION BY userid ORDER BY file_name, line_no) AS seq FROM valid_lines"
)


def _layout_root(spark: SparkSession, job: str, scheme: str) -> str:
    return f"{session.job_dir(spark, job)}/{scheme}"


def stored_lines(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """Load the raw lines once into the job's folder and return the stored flat
    ratings, so that every later step reads Parquet instead of parsing again."""
    raw = read_table(spark, tables_dir, "rating_lines")
    return load_rating_lines(raw, f"{session.job_dir(spark, job)}/load").ratings


def range_fragment_layout(spark: SparkSession, tables_dir: str, n: int = DEFAULT_FRAGMENTS) -> DataFrame:
    """Store the valid lines as n equal-width rating ranges; return the stored rows."""
    fragments.check_fragment_count(n)
    flat = stored_lines(spark, tables_dir, "range_fragment_layout")
    result = fragments.build_range_layout(flat, _layout_root(spark, "range_fragment_layout", "range"), n)
    return result.accepted.select(*FLAT_COLUMNS, "partition_num")


RANGE_FRAGMENT_LAYOUT_SQL = (
    "WITH " + VALID_LINES_SQL
    + f"SELECT file_name, line_no, userid, movieid, rating, {_BUCKET_SQL} AS partition_num FROM valid_lines WHERE rating BETWEEN 0 AND 5"
)


def round_robin_fragment_layout(spark: SparkSession, tables_dir: str, n: int = DEFAULT_FRAGMENTS) -> DataFrame:
    """Deal the valid lines into n fragments in file order; return the stored rows."""
    fragments.check_fragment_count(n)
    flat = stored_lines(spark, tables_dir, "round_robin_fragment_layout")
    layout = fragments.build_round_robin_layout(flat, _layout_root(spark, "round_robin_fragment_layout", "rr"), n)
    return fragments.fragment_rows(layout).select(*FLAT_COLUMNS, "partition_num")


ROUND_ROBIN_FRAGMENT_LAYOUT_SQL = (
    "WITH " + VALID_LINES_SQL
    + "SELECT file_name, line_no, userid, movieid, rating, CAST(ordinal % 5 AS INTEGER) AS partition_num FROM numbered"
)


def round_robin_metadata(spark: SparkSession, tables_dir: str, n: int = DEFAULT_FRAGMENTS) -> DataFrame:
    """One row: fragment count and the fragment of the next inserted line."""
    fragments.check_fragment_count(n)
    return lines(spark, tables_dir).agg(
        F.lit(n).cast("int").alias("partition_count"), (F.count(F.lit(1)) % F.lit(n)).cast("int").alias("next_insert")
    )


ROUND_ROBIN_METADATA_SQL = (
    "WITH " + VALID_LINES_SQL + "SELECT 5 AS partition_count, CAST(COUNT(*) % 5 AS INTEGER) AS next_insert FROM valid_lines"
)


def build_layouts(spark: SparkSession, tables_dir: str, job: str, n: int = DEFAULT_FRAGMENTS, flat: DataFrame | None = None):
    """Both layouts of the valid lines, under the job's folder."""
    fragments.check_fragment_count(n)
    flat = flat if flat is not None else stored_lines(spark, tables_dir, job)
    rng = fragments.build_range_layout(flat, _layout_root(spark, job, "range"), n).layout
    rr = fragments.build_round_robin_layout(flat, _layout_root(spark, job, "rr"), n)
    return rng, rr


def fragment_counts(spark: SparkSession, tables_dir: str, n: int = DEFAULT_FRAGMENTS) -> DataFrame:
    """Rows per fragment of both layouts, empty fragments as 0."""
    rng, rr = build_layouts(spark, tables_dir, "fragment_counts", n)
    return audit.fragment_counts([rng, rr])


FRAGMENT_COUNTS_SQL = "WITH " + VALID_LINES_SQL + f""",
ids AS (SELECT CAST(i AS INTEGER) AS partition_num FROM range(5) t(i)),
rc AS (SELECT {_BUCKET_SQL} AS partition_num, COUNT(*) AS c FROM valid_lines WHERE rating BETWEEN 0 AND 5 GROUP BY 1),
rr AS (SELECT CAST(ordinal % 5 AS INTEGER) AS partition_num, COUNT(*) AS c FROM numbered GROUP BY 1)
SELECT 'range' AS scheme, ids.partition_num, COALESCE(rc.c, 0) AS row_count FROM ids LEFT JOIN rc USING (partition_num)
UNION ALL
SELECT 'roundrobin', ids.partition_num, COALESCE(rr.c, 0) FROM ids LEFT JOIN rr USING (partition_num)
"""


def _base_and_batch(spark: SparkSession, tables_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    """Valid lines of every file but the greatest, and those of the greatest file."""
    flat = stored_lines(spark, tables_dir, job)
    last = flat.agg(F.max("file_name")).scalar()
    return flat.where(F.col("file_name") != last), flat.where(F.col("file_name") == last)


def range_routed_append(spark: SparkSession, tables_dir: str, n: int = DEFAULT_FRAGMENTS) -> DataFrame:
    """Build the range layout of the base files, append the last file; return the appended rows."""
    base, batch = _base_and_batch(spark, tables_dir, "range_routed_append")
    built = fragments.build_range_layout(base, _layout_root(spark, "range_routed_append", "range"), n)
    appended = fragments.append_range(built.layout, batch)
    return appended.accepted.select(*FLAT_COLUMNS, "partition_num")


RANGE_ROUTED_APPEND_SQL = (
    "WITH " + VALID_LINES_SQL
    + f"SELECT file_name, line_no, userid, movieid, rating, {_BUCKET_SQL} AS partition_num FROM valid_lines "
    "WHERE file_name = (SELECT f FROM last_file) AND rating BETWEEN 0 AND 5"
)


def round_robin_routed_append(spark: SparkSession, tables_dir: str, n: int = DEFAULT_FRAGMENTS) -> DataFrame:
    """Build the round-robin layout of the base files, then deal the last file from the stored cursor."""
    base, batch = _base_and_batch(spark, tables_dir, "round_robin_routed_append")
    layout = fragments.build_round_robin_layout(base, _layout_root(spark, "round_robin_routed_append", "rr"), n)
    appended = fragments.append_round_robin(layout, batch)
    return appended.accepted.select(*FLAT_COLUMNS, "partition_num")


ROUND_ROBIN_ROUTED_APPEND_SQL = "WITH " + VALID_LINES_SQL + """,
base AS (SELECT COUNT(*) % 5 AS c FROM valid_lines WHERE file_name <> (SELECT f FROM last_file)),
acc AS (SELECT *, ROW_NUMBER() OVER (ORDER BY line_no) - 1 AS i FROM valid_lines
        WHERE file_name = (SELECT f FROM last_file) AND rating BETWEEN 0 AND 5)
SELECT file_name, line_no, userid, movieid, rating, CAST(((SELECT c FROM base) + i) % 5 AS INTEGER) AS partition_num FROM acc
"""


def least_loaded_append(spark: SparkSession, tables_dir: str, n: int = DEFAULT_FRAGMENTS) -> DataFrame:
    """Build the round-robin layout of the base files, then send each line of the
    last file to the smallest fragment at that moment."""
    base, batch = _base_and_batch(spark, tables_dir, "least_loaded_append")
    layout = fragments.build_round_robin_layout(base, _layout_root(spark, "least_loaded_append", "rr"), n)
    appended = fragments.append_least_loaded(layout, batch)
    return appended.accepted.select(*FLAT_COLUMNS, "partition_num")


LEAST_LOADED_APPEND_SQL = "WITH " + VALID_LINES_SQL + """,
base AS (SELECT ROW_NUMBER() OVER (ORDER BY file_name, line_no) - 1 AS o FROM valid_lines
         WHERE file_name <> (SELECT f FROM last_file)),
sizes AS (SELECT CAST(i AS INTEGER) AS f, (SELECT COUNT(*) FROM base WHERE o % 5 = i) AS c FROM range(5) t(i)),
acc AS (SELECT *, ROW_NUMBER() OVER (ORDER BY line_no) - 1 AS k FROM valid_lines
        WHERE file_name = (SELECT f FROM last_file) AND rating BETWEEN 0 AND 5),
slots AS (SELECT f, lvl, ROW_NUMBER() OVER (ORDER BY lvl, f) - 1 AS k
          FROM sizes, LATERAL (SELECT unnest(range(c, c + (SELECT COUNT(*) FROM acc) + 1)) AS lvl))
SELECT acc.file_name, acc.line_no, acc.userid, acc.movieid, acc.rating, slots.f AS partition_num
FROM acc JOIN slots ON acc.k = slots.k
"""


# Parameters of the standard lookups.
RANGE_LOOKUP = (1.5, 3.5)
POINT_LOOKUP = 4.5


def _lookup_export(spark: SparkSession, tables_dir: str, job: str, low: float, high: float, n: int) -> DataFrame:
    rng, rr = build_layouts(spark, tables_dir, job, n)
    found = session.kept(lookups.range_query([rng, rr], low, high))
    path = write_escaped_text(found, ["tablename", "userid", "movieid", "rating"], f"{session.job_dir(spark, job)}/export", numeric=["rating"])
    name_folder(spark, "exports", job, path, "text")
    return found


def fragment_range_lookup_export(spark: SparkSession, tables_dir: str, low: float = RANGE_LOOKUP[0],
                                 high: float = RANGE_LOOKUP[1], n: int = DEFAULT_FRAGMENTS) -> DataFrame:
    """Ratings between two bounds from both layouts, labelled by fragment, exported as text."""
    return _lookup_export(spark, tables_dir, "fragment_range_lookup_export", low, high, n)


def _lookup_sql(lo: float, hi: float) -> str:
    return "WITH " + VALID_LINES_SQL + f"""
SELECT 'RangeRatingsPart' || CAST({_BUCKET_SQL} AS VARCHAR) AS tablename, userid, movieid, rating
FROM valid_lines WHERE rating BETWEEN 0 AND 5 AND rating BETWEEN {lo} AND {hi}
UNION ALL
SELECT 'RoundRobinRatingsPart' || CAST(ordinal % 5 AS VARCHAR), userid, movieid, rating
FROM numbered WHERE rating BETWEEN {lo} AND {hi}
"""


FRAGMENT_RANGE_LOOKUP_EXPORT_SQL = _lookup_sql(1.5, 3.5)


def fragment_point_lookup_export(spark: SparkSession, tables_dir: str, value: float = POINT_LOOKUP,
                                 n: int = DEFAULT_FRAGMENTS) -> DataFrame:
    """Ratings equal to one value from both layouts, labelled by fragment, exported as text."""
    return _lookup_export(spark, tables_dir, "fragment_point_lookup_export", value, value, n)


FRAGMENT_POINT_LOOKUP_EXPORT_SQL = _lookup_sql(4.5, 4.5)


def fragment_audit(spark: SparkSession, tables_dir: str, n: int = DEFAULT_FRAGMENTS) -> DataFrame:
    """Completeness, disjointness and exact rebuild of both layouts."""
    flat = stored_lines(spark, tables_dir, "fragment_audit")
    rng, rr = build_layouts(spark, tables_dir, "fragment_audit", n, flat)
    in_domain = flat.where(F.col("rating").between(0.0, 5.0))
    return audit.audit_layout(rng, in_domain, FLAT_COLUMNS).unionByName(audit.audit_layout(rr, flat, FLAT_COLUMNS))


FRAGMENT_AUDIT_SQL = "WITH " + VALID_LINES_SQL + """
SELECT 'range' AS scheme, COUNT(*) AS expected_rows, COUNT(*) AS stored_rows, 0 AS missing_rows, 0 AS extra_rows,
       5 AS fragments FROM valid_lines WHERE rating BETWEEN 0 AND 5
UNION ALL
SELECT 'roundrobin', COUNT(*), COUNT(*), 0, 0, 5 FROM valid_lines
"""


def placement_check(spark: SparkSession, tables_dir: str, n: int = DEFAULT_FRAGMENTS) -> DataFrame:
    """After a range append of the last file, where each appended line sits."""
    base, batch = _base_and_batch(spark, tables_dir, "placement_check")
    built = fragments.build_range_layout(base, _layout_root(spark, "placement_check", "range"), n)
    appended = fragments.append_range(built.layout, batch)
    return audit.placement_check(appended.layout, batch)


PLACEMENT_CHECK_SQL = (
    "WITH " + VALID_LINES_SQL
    + f"SELECT file_name, line_no, {_BUCKET_SQL} AS expected_partition, 1 AS in_expected, 0 AS elsewhere FROM valid_lines "
    "WHERE file_name = (SELECT f FROM last_file) AND rating BETWEEN 0 AND 5"
)


def ratings_latest_merge(spark: SparkSession, tables_dir: str, database: str = "current") -> DataFrame:
    """Merge the delivered lines into the stored ratings, so that each user and movie
    keeps the latest rating only.

    Publishes ``ratings``, the merged table, and ``ratings_refused``: the delivered
    lines that are invalid or out of range, with their text.
    """
    ratings, raw = (read_table(spark, tables_dir, t) for t in ("ratings", "rating_lines"))
    name = f"{create_database(spark, database)}.ratings"
    publish(merge.latest(ratings.where(merge.takes_part()), ["rating"]).withColumn(
        "part", F.pmod(F.hash("userid"), F.lit(merge.PARTS))).hint("rebalance", "part"), name, partition_by=["part"])
    usable = F.col("valid") & merge.takes_part()
    parsed = parse_lines(raw).withColumn("usable", usable).withColumn("line", F.when(~F.col("usable"), F.col("line")))
    delivery = publish(parsed, f"{name}_delivery", partition_by=["usable"])
    publish(delivery.where("not usable").select("file_name", "line_no", "line"), f"{name}_refused")
    merged = merge.merge_latest(delivery.where("usable"), name, ["file_name", "line_no"])
    return merged.select("userid", "movieid", "rating", "timestamp")


RATINGS_LATEST_MERGE_SQL = "WITH " + VALID_LINES_SQL + """,
every AS (
  SELECT userid, movieid, rating, timestamp, 0 AS delivered, '' AS file_name, 0 AS line_no FROM ratings
  UNION ALL SELECT userid, movieid, rating, timestamp, 1, file_name, line_no FROM valid_lines),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY userid, movieid ORDER BY timestamp DESC NULLS LAST, delivered DESC,
                               file_name DESC, line_no DESC, rating DESC NULLS LAST) AS place
  FROM every WHERE movieid IS NOT NULL AND COALESCE(rating BETWEEN 0 AND 5, TRUE)
    AND COALESCE(timestamp BETWEEN 0 AND 1799539200, TRUE))
SELECT userid, movieid, rating, timestamp FROM ranked WHERE place = 1
"""


FILE_ORDER = ["file_name", "line_no"]


def _file_blocks() -> list:
    """Blocks of a million lines in file order."""
    return [F.col("file_name"), F.floor(F.col("line_no") / DEFAULT_BLOCK_ROWS)]


def fragment_compaction(spark: SparkSession, tables_dir: str, n: int = DEFAULT_FRAGMENTS) -> DataFrame:
    """Rewrite both layouts of the valid lines in the order of their ratings; return every
    stored row with its place in its fragment."""
    parts = []
    for layout in build_layouts(spark, tables_dir, "fragment_compaction", n):
        done = fragments.compact(layout, "rating", FILE_ORDER, _file_blocks())
        parts.append(fragments.fragment_rows(done).select(F.lit(layout.scheme).alias("scheme"), "partition_num", "position", *FLAT_COLUMNS))
    return parts[0].union(parts[1])


FRAGMENT_COMPACTION_SQL = "WITH " + VALID_LINES_SQL + f""",
placed AS (
  SELECT 'range' AS scheme, {_BUCKET_SQL} AS partition_num, * FROM numbered WHERE rating BETWEEN 0 AND 5
  UNION ALL SELECT 'roundrobin', CAST(ordinal % 5 AS INTEGER), * FROM numbered)
SELECT scheme, partition_num, ROW_NUMBER() OVER (PARTITION BY scheme, partition_num ORDER BY rating, file_name, line_no) AS position,
       file_name, line_no, userid, movieid, rating FROM placed
"""


def uneven_layout(spark: SparkSession, tables_dir: str, job: str, n: int = DEFAULT_FRAGMENTS) -> fragments.Layout:
    """A round-robin layout of the base files, to which the odd lines of the last file were
    appended to the smallest fragment and the even ones by their rating."""
    base, batch = _base_and_batch(spark, tables_dir, job)
    layout = fragments.build_round_robin_layout(base, _layout_root(spark, job, "rr"), n)
    layout = fragments.append_least_loaded(layout, batch.where("line_no % 2 = 1")).layout
    by_rating, _ = fragments.range_partition(batch.where("line_no % 2 = 0"), n)
    return fragments.append_placed(layout, by_rating).layout


def fragment_rebalance(spark: SparkSession, tables_dir: str, n: int = DEFAULT_FRAGMENTS) -> DataFrame:
    """Even out the fragments of a layout after appends; return every row with the fragment
    it was in and the one it is in."""
    layout = uneven_layout(spark, tables_dir, "fragment_rebalance", n)
    done = fragments.rebalance(layout, FILE_ORDER, _file_blocks())
    return fragments.fragment_rows(done).select(*FLAT_COLUMNS, "old_partition_num", "partition_num")
