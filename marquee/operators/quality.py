"""Declared-rule checks for the catalog tables.

Parquet tables enforce no keys or checks, so every rule is a query that finds
or counts the rows breaking it. Key and reference checks aggregate by key
before joining, so a key held by a third of the rows becomes one row per task
before any shuffle. NULL values break only the not-null rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee import session
from marquee.functions.text import strip_trailing_spaces
from marquee.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS, TEXT_WIDTHS

# Declared rating domain and the checked upper timestamp (2027-01-10 UTC).
RATING_LO = 0.0
RATING_HI = 5.0
DEFAULT_NOW = 1799539200


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _all_not_null(cols) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def _any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def null_key_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared key column: table_name, column_name, null_rows (0 included).

    Each table is scanned once for all of its key columns.
    """
    parts = []
    for table, keys in PRIMARY_KEYS.items():
        agg = tables[table].agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in keys])
        parts.append(
            agg.select(
                F.explode(F.array(*[F.struct(F.lit(k).alias("column_name"), F.col(k).alias("null_rows")) for k in keys])).alias("c")
            ).select(F.lit(table).alias("table_name"), "c.column_name", F.col("c.null_rows").cast("long").alias("null_rows"))
        )
    return _union(parts)


def key_group_counts(df: DataFrame, keys) -> DataFrame:
    """Rows per non-NULL key value."""
    return df.where(_all_not_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))


def duplicate_key_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: duplicate_keys (key values on more than one row) and
    surplus_rows (rows minus distinct keys), over rows with a complete key."""
    parts = []
    for table, keys in PRIMARY_KEYS.items():
        g = key_group_counts(tables[table], keys)
        parts.append(
            g.agg(
                F.count_if(F.col("_rows") > 1).cast("long").alias("duplicate_keys"),
                (F.coalesce(F.sum("_rows"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("surplus_rows"),
            ).select(F.lit(table).alias("table_name"), "duplicate_keys", "surplus_rows")
        )
    return _union(parts)


def orphan_rows(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Number of child rows whose non-NULL ``col`` matches no parent value, as one row.

    Children are counted per value first, so the anti-join sees one row per
    distinct value however skewed the child is.
    """
    per_value = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_rows"))
    parents = parent.select(F.col(parent_col).alias(col)).where(F.col(col).isNotNull()).distinct()
    missing = per_value.join(parents, col, "left_anti")
    return missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("orphan_rows"))


def orphan_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared reference: child, parent (as table.column), orphan_rows."""
    parts = [
        orphan_rows(tables[c], cc, tables[p], pc).select(
            F.lit(f"{c}.{cc}").alias("child"), F.lit(f"{p}.{pc}").alias("parent"), "orphan_rows"
        )
        for c, cc, p, pc in FOREIGN_KEYS
    ]
    return _union(parts)


def out_of_range(df: DataFrame, col: str = "rating", lo: float = RATING_LO, hi: float = RATING_HI) -> DataFrame:
    """Rows with ``col < lo`` or ``col > hi``; bounds inclusive, NULL passes."""
    return df.where((F.col(col) < F.lit(lo)) | (F.col(col) > F.lit(hi)))


def timestamp_out_of_range(df: DataFrame, now: int = DEFAULT_NOW, col: str = "timestamp") -> DataFrame:
    """Rows whose timestamp is negative or later than ``now``; NULL passes."""
    return df.where((F.col(col) < F.lit(0)) | (F.col(col) > F.lit(now)))


def timestamp_violations(tables: dict[str, DataFrame], now: int = DEFAULT_NOW) -> DataFrame:
    """ratings and tags rows with a bad timestamp: table_name, userid, movieid, timestamp."""
    return _union(
        [
            timestamp_out_of_range(tables[t], now).select(F.lit(t).alias("table_name"), "userid", "movieid", "timestamp")
            for t in ("ratings", "tags")
        ]
    )


def text_length(col: str) -> Column:
    """Characters (code points) after removing trailing U+0020 spaces."""
    return F.char_length(strip_trailing_spaces(F.col(col)))


def text_width_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Texts longer than their declared width: table_name, id, length."""
    parts = []
    for table, col, idcol, width in TEXT_WIDTHS:
        n = text_length(col)
        parts.append(
            tables[table].where(n > F.lit(width)).select(
                F.lit(table).alias("table_name"), F.col(idcol).alias("id"), n.cast("int").alias("length")
            )
        )
    return _union(parts)


def fill_default_timestamp(df: DataFrame, now: int, col: str = "timestamp") -> DataFrame:
    """Give a batch that omits ``col`` the load time ``now``.

    A batch that carries the column keeps every value, NULLs included: the
    default applies to an omitted column, not to NULL values.
    """
    if col in df.columns:
        return df
    return df.withColumn(col, F.lit(now).cast("long"))


def _flag_missing(df: DataFrame, col: str, parent: DataFrame, parent_col: str, flag: str) -> DataFrame:
    """Add ``flag``: the row's non-NULL ``col`` matches no parent value.

    The distinct child values are anti-joined with the distinct parent values
    first; the rows then meet only the set of missing values, which is small
    when the data is mostly clean, so the join that touches every row is
    against a small table (broadcast at runtime) however skewed ``col`` is.
    """
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    parents = parent.select(F.col(parent_col).alias(col)).where(F.col(col).isNotNull()).distinct()
    missing = values.join(parents, col, "left_anti").withColumn(flag, F.lit(True))
    return df.join(missing, col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def ratings_rule_flags(ratings: DataFrame, users: DataFrame, movies: DataFrame, now: int = DEFAULT_NOW) -> DataFrame:
    """ratings rows with an array ``rules`` of the rule names each row breaks.

    Keys and references are checked once per (userid, movieid) pair; the rows
    then meet only the pairs that break a rule.
    """
    session.shared_dir(ratings.sparkSession)
    keys = ["userid", "movieid"]
    pairs = ratings.groupBy(*keys).agg(((F.count(F.lit(1)) > 1) & _all_not_null(keys)).alias("_dup")).checkpoint()
    pairs = _flag_missing(pairs, "userid", users, "userid", "_no_user")
    pairs = _flag_missing(pairs, "movieid", movies, "movieid", "_no_movie")
    bad = pairs.where("_dup or _no_user or _no_movie").withColumnsRenamed({"userid": "_userid", "movieid": "_movieid"})
    flagged = ratings.join(bad, F.col("userid").eqNullSafe(F.col("_userid")) & F.col("movieid").eqNullSafe(F.col("_movieid")), "left")
    checks = [
        ("not_null", _any_null(["userid", "movieid"])),
        ("primary_key", F.col("_dup")),
        ("foreign_key_user", F.col("_no_user")),
        ("foreign_key_movie", F.col("_no_movie")),
        ("rating_range", (F.col("rating") < F.lit(RATING_LO)) | (F.col("rating") > F.lit(RATING_HI))),
        ("timestamp_range", (F.col("timestamp") < F.lit(0)) | (F.col("timestamp") > F.lit(now))),
    ]
    rules = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )
    return flagged.select("userid", "movieid", "rating", "timestamp", rules.alias("rules"))


def ratings_violations(flagged: DataFrame) -> DataFrame:
    """One row per (ratings row, rule broken)."""
    return flagged.select("userid", "movieid", "rating", "timestamp", F.explode("rules").alias("rule"))


def clean_ratings(flagged: DataFrame) -> DataFrame:
    """ratings rows that break no rule."""
    return flagged.where(F.size("rules") == 0).drop("rules")


def checked_ratings(flagged: DataFrame) -> DataFrame:
    """Clean rows and violations in one table: ``status`` is ``clean`` (rule
    NULL) for rows that break nothing, ``violation`` for one row per rule
    broken. Written partitioned by ``status``, both outputs come from one pass."""
    exploded = flagged.select("userid", "movieid", "rating", "timestamp", F.explode_outer("rules").alias("rule"))
    status = F.when(F.col("rule").isNull(), F.lit("clean")).otherwise(F.lit("violation"))
    return exploded.withColumn("status", status)


def catalog_rule_counts(tables: dict[str, DataFrame], now: int = DEFAULT_NOW) -> DataFrame:
    """One row per (table_name, rule) that applies, with the number of rows breaking it.

    Rules: not_null and primary_key for every table, char_width for tables
    with a declared text width, foreign_key for tables with references (a row
    counts once however many references it breaks), rating_range for ratings
    and timestamp_range for ratings and tags. Parents are taken as given.

    Each table is read once and summed by key; references are part of the keys,
    so every rule follows from these sums.
    """
    session.shared_dir(tables["ratings"].sparkSession)
    widths = {t: (c, w) for t, c, _i, w in TEXT_WIDTHS}
    refs: dict[str, list[tuple[str, str, str]]] = {}
    for c, cc, p, pc in FOREIGN_KEYS:
        refs.setdefault(c, []).append((cc, p, pc))
    parts = []
    for table, keys in PRIMARY_KEYS.items():
        by_row: dict[str, Column] = {}
        if table in widths:
            col, width = widths[table]
            by_row["char_width"] = text_length(col) > F.lit(width)
        if table == "ratings":
            by_row["rating_range"] = (F.col("rating") < F.lit(RATING_LO)) | (F.col("rating") > F.lit(RATING_HI))
        if table in ("ratings", "tags"):
            by_row["timestamp_range"] = (F.col("timestamp") < F.lit(0)) | (F.col("timestamp") > F.lit(now))
        sums = tables[table].groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(cond).alias(name) for name, cond in by_row.items()])
        violations = {name: F.col(name) for name in by_row}
        violations["not_null"] = F.when(_any_null(keys), F.col("_rows"))
        violations["primary_key"] = F.when(_all_not_null(keys), F.col("_rows") - 1)
        if table in refs:
            sums = sums.checkpoint()
            for i, (cc, p, pc) in enumerate(refs[table]):
                sums = _flag_missing(sums, cc, tables[p], pc, f"_ref{i}")
            violations["foreign_key"] = F.when(reduce(lambda a, b: a | b, [F.col(f"_ref{i}") for i in range(len(refs[table]))]), F.col("_rows"))
        totals = [F.struct(F.lit(name).alias("rule"), F.coalesce(F.sum(count), F.lit(0)).cast("long").alias("violations")) for name, count in violations.items()]
        parts.append(sums.agg(F.array(*totals).alias("rules")).select(F.lit(table).alias("table_name"), F.inline("rules")))
    return _union(parts)


def row_rules(df: DataFrame, table: str, parents: dict[str, DataFrame], now: int = DEFAULT_NOW) -> DataFrame:
    """``df`` with an array ``rules`` of the declared rules that each row breaks on its
    own; ``parents`` are the tables that references are looked up in. Keys that
    occur twice are none of them."""
    checks = [("not_null", _any_null(PRIMARY_KEYS[table]))]
    checks += [("char_width", text_length(col) > F.lit(width)) for t, col, _id, width in TEXT_WIDTHS if t == table]
    if table == "ratings":
        checks.append(("rating_range", ~F.col("rating").between(RATING_LO, RATING_HI)))
    if table in ("ratings", "tags"):
        checks.append(("timestamp_range", ~F.col("timestamp").between(0, now)))
    flagged = df
    for child, col, parent, parent_col in FOREIGN_KEYS:
        if child == table:
            flagged = _flag_missing(flagged, col, parents[parent], parent_col, f"_no_{col}")
            checks.append((f"foreign_key_{col}", F.col(f"_no_{col}")))
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return flagged.select(*df.columns, broken.alias("rules"))


def one_per_key(sound: DataFrame, table: str) -> DataFrame:
    """Of the rows that share a key, the one with the latest timestamp, where there is
    one, and else the greatest values."""
    keys = PRIMARY_KEYS[table]
    rest = sorted((c for c in sound.columns if c not in keys), key=lambda c: c != "timestamp")
    best = sound.groupBy(*keys).agg(F.max(F.struct(*rest, F.lit(0).alias("_"))).alias("best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"best.{c}").alias(c) for c in sound.columns])


def surplus_rows(sound: DataFrame, kept: DataFrame, table: str) -> DataFrame:
    """The sound rows that lost to another one of their key, once each with ``copies``."""
    keys = PRIMARY_KEYS[table]
    repeated = kept.join(key_group_counts(sound, keys).where("_rows > 1"), keys, "left_semi").select(*[F.col(c).alias(f"_{c}") for c in sound.columns])
    same_key = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"_{k}") for k in keys])
    same_row = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in sound.columns])
    found = sound.join(repeated, same_key).groupBy(*sound.columns, same_row.cast("int").alias("_kept")).agg(F.count(F.lit(1)).alias("copies"))
    return found.withColumn("copies", F.col("copies") - F.col("_kept")).where("copies > 0").drop("_kept")
