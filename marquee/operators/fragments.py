"""Range and round-robin fragment layouts with routed appends.

A *layout* splits a table into ``n`` fragments and stores them as one Parquet
dataset partitioned by write and fragment, next to a small commit log::

    <root>/run=<id>/rows/commit_id=<commit>/partition_num=k/   one write's rows of fragment k
    <root>/run=<id>/rows/commit_id=<commit>/partition_num=__HIVE_DEFAULT_PARTITION__/
                                               rows of a range build outside the domain
    <root>/run=<id>/_commits/<seq>.json                        one record per build or append

The dataset is also the base table: the base table is every stored row, the
fragments are the numbered partitions. Each row is written once, so a layout
costs one copy of the data, not two.

Every write has a folder of its own, and readers open only the folders of
committed writes. A build or append first writes
its rows, then its commit record (scheme, n, bounds, round-robin cursor).
If a job stops in between, the rows stay invisible and rerunning the append
cannot double them; the cursor is always the last committed one. The name of a
record is its number alone, so of two appends that start from one state only the
first can commit. Rebuilding
a layout starts a new ``run=`` folder, so nothing is ever deleted.

Range fragments are equal-width, right-closed value ranges over
``[lo, hi]`` (``range_bucket``); rows outside the domain are returned as
rejected. Round-robin fragments deal rows in a given order: row ``i`` goes to
fragment ``(cursor + i) mod n``. Least-loaded appends send each row to the
currently smallest fragment. Rows are never shuffled into ``n`` tasks to
write them; each task writes its share of every fragment.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import session
from marquee.functions.buckets import bucket_bounds, check_fragment_count, range_bucket
from marquee.operators.ordinal import number_rows, with_file_ordinal

RANGE = "range"
ROUND_ROBIN = "roundrobin"

# Fields of a commit record (one small JSON file per build or append).
COMMIT_FIELDS = (
    "commit_id", "kind", "scheme", "n", "key", "lo", "hi", "bounds", "cursor", "sizes", "schema_json", "commits", "batches",
)


@dataclass(frozen=True)
class Layout:
    """A committed state of a fragmented table."""

    spark: SparkSession
    path: str
    scheme: str
    n: int
    key: str
    lo: float
    hi: float
    bounds: tuple[tuple[int, float, float], ...]
    cursor: int
    sizes: tuple[int, ...]
    schema: T.StructType
    commits: tuple[str, ...]
    batches: dict[str, str]

    @property
    def fragments_path(self) -> str:
        return f"{self.path}/rows"

    @property
    def commits_path(self) -> str:
        return f"{self.path}/_commits"


@dataclass(frozen=True)
class AppendResult:
    layout: Layout
    accepted: DataFrame
    rejected: DataFrame


def _row_schema(df: DataFrame) -> T.StructType:
    return T.StructType([f for f in df.schema.fields if f.name not in ("partition_num", "commit_id")])


def _stored(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("commit_id", T.StringType())])


def _write_rows(layout_path: str, rows: DataFrame, commit_id: str, key: str = "") -> None:
    """Write rows (with ``partition_num``) in one pass into the folder of their commit.

    Files are sorted by the layout's ``key``, or else by rating, so that a lookup skips most of each file."""
    order = [c for c in ("partition_num", key or "rating") if c in rows.columns]
    rows.sortWithinPartitions(*order).write.mode("errorifexists").partitionBy("partition_num").parquet(f"{layout_path}/rows/commit_id={commit_id}")


def _read_rows(spark: SparkSession, layout_path: str, schema: T.StructType, folder: str = "") -> DataFrame:
    """Every stored row of a layout (committed or not), with commit_id and
    partition_num, or those of one ``folder`` in it."""
    full = T.StructType(list(_stored(schema).fields) + [T.StructField("partition_num", T.IntegerType())])
    return spark.read.schema(full).option("basePath", f"{layout_path}/rows").parquet(f"{layout_path}/rows/{folder}")


def _written(spark: SparkSession, layout_path: str, commit_id: str, schema: T.StructType) -> DataFrame:
    """Rows written under ``commit_id`` (with commit_id and partition_num). Only
    their own folder is listed, however many appends came before."""
    return _read_rows(spark, layout_path, schema, f"commit_id={commit_id}")


def dealt_sizes(n: int, rows: int, cursor: int = 0) -> list[int]:
    """Rows each fragment receives when ``rows`` rows are dealt from ``cursor``."""
    return [rows // n + (1 if (k - cursor) % n < rows % n else 0) for k in range(n)]


def least_loaded_sizes(counts: list[int], rows: int) -> list[int]:
    """Fragment sizes after ``rows`` least-loaded inserts into fragments of ``counts``."""
    sizes = list(counts)
    segments = least_loaded_plan(counts)
    for j, (first, _level, active) in enumerate(segments):
        end = segments[j + 1][0] if j + 1 < len(segments) else None
        take = rows - first if end is None else min(rows, end) - first
        if take <= 0:
            break
        for i, f in enumerate(active):
            sizes[f] += take // len(active) + (1 if i < take % len(active) else 0)
    return sizes


def _write_commit(spark: SparkSession, layout_path: str, seq: int, record: dict) -> None:
    """Publish commit number ``seq``; raises FileExistsError if another writer was first.

    A record holds the ids of all commits so far, and the commit of every batch
    id, so the newest one tells the whole state.
    """
    body = json.dumps({k: record[k] for k in COMMIT_FIELDS})
    session.write_small_file(spark, f"{layout_path}/_commits/{seq:09d}.json", body)


def _new_commit_id() -> str:
    return uuid.uuid4().hex


def _commit_files(spark: SparkSession, layout_path: str) -> list[str]:
    return [f for f in session.list_files(spark, f"{layout_path}/_commits") if f.endswith(".json")]


def open_layout(spark: SparkSession, root: str) -> Layout:
    """The newest layout under ``root`` that has a committed build, as of its
    last commit. A build that stopped before committing is skipped."""
    runs = [d for d in session.list_dirs(spark, root) if d.startswith(session.RUN_PREFIX)]
    for run in reversed(runs):
        path = f"{root.rstrip('/')}/{run}"
        if _commit_files(spark, path):
            return _open_run(spark, path)
    raise FileNotFoundError(f"no committed layout under {root}")


def _open_run(spark: SparkSession, path: str) -> Layout:
    files = _commit_files(spark, path)
    if not files:
        raise FileNotFoundError(f"layout {path} has no committed build")
    last = json.loads(session.read_small_file(spark, f"{path}/_commits/{files[-1]}"))
    return Layout(
        spark=spark,
        path=path,
        scheme=last["scheme"],
        n=int(last["n"]),
        key=last["key"],
        lo=float(last["lo"]),
        hi=float(last["hi"]),
        bounds=tuple(tuple(b) for b in last.get("bounds", [])),
        cursor=int(last["cursor"]),
        sizes=tuple(int(x) for x in last["sizes"]),
        schema=T.StructType.fromJson(json.loads(last["schema_json"])),
        commits=tuple(last["commits"]),
        batches=last["batches"],
    )


def _committed(layout: Layout) -> DataFrame:
    rows = _read_rows(layout.spark, layout.path, layout.schema)
    return rows.where(F.col("commit_id").isin(list(layout.commits))).drop("commit_id")


def fragment_rows(layout: Layout, partitions: list[int] | None = None) -> DataFrame:
    """Committed fragment rows with ``partition_num``; ``partitions`` prunes folders."""
    rows = _committed(layout)
    if partitions is not None:
        return rows.where(F.col("partition_num").isin(partitions))
    return rows.where(F.col("partition_num").isNotNull())


def base_rows(layout: Layout) -> DataFrame:
    """Committed rows of the base table: every stored row."""
    return _committed(layout).drop("partition_num")


def outside_rows(layout: Layout) -> DataFrame:
    """Committed rows kept in the base table but in no fragment (range builds)."""
    return _committed(layout).where(F.col("partition_num").isNull()).drop("partition_num")


def range_metadata(layout: Layout) -> DataFrame:
    """One row per fragment: partition_num, min_value, max_value (every fragment,
    even empty), as stored in the layout's commit record."""
    if layout.scheme != RANGE:
        raise ValueError("not a range layout")
    rows = [(int(k), float(a), float(b)) for k, a, b in layout.bounds]
    return layout.spark.createDataFrame(rows, "partition_num int, min_value double, max_value double")


def round_robin_metadata(layout: Layout) -> DataFrame:
    """One row: partition_count and next_insert (the fragment of the next row)."""
    return layout.spark.createDataFrame([(layout.n, layout.cursor)], "partition_count int, next_insert int")


def _build(df: DataFrame, root: str, scheme: str, n: int, key: str, lo: float, hi: float) -> Layout:
    """Write a new layout of ``df`` (with ``partition_num`` for round-robin) and commit it.

    Every row is written once, with its fragment (NULL outside a range
    domain), so the input is evaluated once.
    """
    spark = df.sparkSession
    path = session.new_run_dir(root)
    commit_id = _new_commit_id()
    schema = _row_schema(df)
    names = schema.fieldNames()
    if scheme == RANGE:
        placed = df.select(*names).withColumn("partition_num", range_bucket(F.col(key), n, lo, hi))
        _write_rows(path, placed, commit_id, key)
        sizes = []
        cursor = 0
    else:
        _write_rows(path, df.select(*names, "partition_num"), commit_id)
        total = _written(spark, path, commit_id, schema).count()
        sizes = dealt_sizes(n, total)
        cursor = total % n
    _write_commit(
        spark,
        path,
        0,
        {
            "commit_id": commit_id,
            "kind": "build",
            "scheme": scheme,
            "n": n,
            "key": key,
            "lo": float(lo),
            "hi": float(hi),
            "bounds": [list(b) for b in bucket_bounds(n, lo, hi)] if scheme == RANGE else [],
            "cursor": cursor,
            "sizes": sizes,
            "schema_json": schema.json(),
            "commits": [commit_id],
            "batches": {},
        },
    )
    return _open_run(spark, path)


def range_partition(df: DataFrame, n: int, key: str = "rating", lo: float = 0.0, hi: float = 5.0) -> tuple[DataFrame, DataFrame]:
    """(rows in the domain with ``partition_num``, rows outside it), without writing."""
    check_fragment_count(n)
    b = range_bucket(F.col(key), n, lo, hi)
    with_b = df.withColumn("partition_num", b)
    return with_b.where(F.col("partition_num").isNotNull()), df.where(b.isNull())


def build_range_layout(df: DataFrame, root: str, n: int, key: str = "rating", lo: float = 0.0, hi: float = 5.0) -> AppendResult:
    """Split ``df`` into ``n`` equal-width ranges of ``key`` over ``[lo, hi]`` and store it.

    ``n`` is checked before anything is written. Returns the layout, the
    stored rows with ``partition_num`` and the rejected (out-of-domain) rows.
    """
    check_fragment_count(n)
    layout = _build(df, root, RANGE, n, key, lo, hi)
    return AppendResult(layout, fragment_rows(layout), outside_rows(layout))


def round_robin_partition(df: DataFrame, n: int, ordinal: str = "ordinal", cursor: int = 0) -> DataFrame:
    """``partition_num = (cursor + ordinal) mod n`` for a zero-based ``ordinal``."""
    check_fragment_count(n)
    return df.withColumn("partition_num", ((F.col(ordinal) + F.lit(cursor)) % F.lit(n)).cast("int"))


def build_round_robin_layout(df: DataFrame, root: str, n: int, ordinal: str | None = None) -> Layout:
    """Deal ``df`` into ``n`` fragments in order and store it with its cursor.

    Without an ``ordinal`` column the order is file order
    (``file_name``, ``line_no``). The cursor ``N mod n`` is derived from the
    written rows, so the input is not counted separately.
    """
    check_fragment_count(n)
    if ordinal is None:
        df = with_file_ordinal(df, name="_ordinal")
        ordinal = "_ordinal"
    rows = round_robin_partition(df, n, ordinal).drop(ordinal)
    return _build(rows, root, ROUND_ROBIN, n, "", 0.0, 0.0)


def _append(layout: Layout, rows: DataFrame, batch_id: str | None = None, cursor_of=None,
            rejected: DataFrame | None = None, sizes_of=None) -> tuple[Layout, DataFrame]:
    """Write rows (and rejected rows when given), then commit.
    ``cursor_of(added)`` and ``sizes_of(added)`` give the new cursor and
    fragment sizes from the number of rows added. With these, the append raises
    RuntimeError if another one was committed since ``layout`` was opened; others
    are committed behind it."""
    spark = layout.spark
    from_state = cursor_of is not None or sizes_of is not None
    stale = f"layout {layout.path} has newer appends: open it again"
    if from_state and len(_commit_files(spark, layout.path)) != len(layout.commits):
        raise RuntimeError(stale)
    commit_id = _new_commit_id()
    _write_rows(layout.path, rows.select(*layout.schema.fieldNames(), "partition_num"), commit_id, layout.key)
    if rejected is not None:
        rejected.withColumn("commit_id", F.lit(commit_id)).write.mode("append").parquet(f"{layout.path}/rejected")
    written = _written(spark, layout.path, commit_id, layout.schema)
    cursor, sizes = layout.cursor, list(layout.sizes)
    if from_state:
        added = written.count()
        if cursor_of is not None:
            cursor = int(cursor_of(added))
        if sizes_of is not None:
            sizes = sizes_of(added)
    newest = layout
    while True:
        record = {
            "commit_id": commit_id,
            "kind": "append",
            "scheme": layout.scheme,
            "n": layout.n,
            "key": layout.key,
            "lo": layout.lo,
            "hi": layout.hi,
            "bounds": [list(b) for b in layout.bounds],
            "cursor": cursor,
            "sizes": sizes,
            "schema_json": layout.schema.json(),
            "commits": [*newest.commits, commit_id],
            "batches": newest.batches | ({} if batch_id is None else {batch_id: commit_id}),
        }
        try:
            _write_commit(spark, layout.path, len(newest.commits), record)
            break
        except FileExistsError:
            if from_state:
                raise RuntimeError(stale) from None
        newest = _open_run(spark, layout.path)
        if batch_id in newest.batches:
            return newest, _appended(newest, batch_id)
    return _open_run(spark, layout.path), written.drop("commit_id").select(*layout.schema.fieldNames(), "partition_num")


def _appended(layout: Layout, batch_id: str) -> DataFrame:
    """The rows that an earlier append stored under ``batch_id``, with ``partition_num``.
    None are returned once the layout was rewritten, which mixes them with the others."""
    commit_id, columns = layout.batches[batch_id], [*layout.schema.fieldNames(), "partition_num"]
    if commit_id not in layout.commits:
        return _committed(layout).select(*columns).limit(0)
    return _written(layout.spark, layout.path, commit_id, layout.schema).select(*columns)


def _in_domain(layout: Layout, batch: DataFrame, lo: float, hi: float, key: str = "rating") -> tuple[DataFrame, DataFrame]:
    ok = F.col(key).between(F.lit(lo), F.lit(hi))
    return batch.where(ok), batch.where(~ok | F.col(key).isNull())


def append_range(layout: Layout, batch: DataFrame, batch_id: str | None = None, keep_rejected: bool = False) -> AppendResult:
    """Append rows to the base table and to the range fragment of their value.

    Bounds come from the stored layout. Rows outside them are rejected: not
    appended, returned separately (and stored under ``rejected/`` with
    ``keep_rejected``). Appending twice with one ``batch_id`` adds the rows
    once.
    """
    if layout.scheme != RANGE:
        raise ValueError("not a range layout")
    inside, outside = range_partition(batch, layout.n, layout.key, layout.lo, layout.hi)
    if batch_id is not None and batch_id in layout.batches:
        return AppendResult(layout, _appended(layout, batch_id), outside)
    new, written = _append(layout, inside, batch_id, rejected=outside if keep_rejected else None)
    return AppendResult(new, written, outside)


def append_round_robin(
    layout: Layout, batch: DataFrame, lo: float = 0.0, hi: float = 5.0, key: str = "rating",
    ordinal: str | None = None, batch_id: str | None = None,
) -> AppendResult:
    """Continue dealing from the stored cursor: the i-th accepted row (in order)
    goes to ``(cursor + i) mod n``; the new cursor is committed after the rows.

    Rows with ``key`` outside ``[lo, hi]`` are rejected and do not advance the
    cursor.
    """
    if layout.scheme != ROUND_ROBIN:
        raise ValueError("not a round-robin layout")
    accepted, rejected = _in_domain(layout, batch, lo, hi, key)
    if batch_id is not None and batch_id in layout.batches:
        return AppendResult(layout, _appended(layout, batch_id), rejected)
    if ordinal is None:
        accepted = with_file_ordinal(accepted, name="_ordinal")
        ordinal = "_ordinal"
    rows = round_robin_partition(accepted, layout.n, ordinal, layout.cursor).drop(ordinal)
    new, written = _append(
        layout, rows, batch_id,
        cursor_of=lambda added: (layout.cursor + added) % layout.n,
        sizes_of=lambda added: [a + b for a, b in zip(layout.sizes, dealt_sizes(layout.n, added, layout.cursor))],
    )
    return AppendResult(new, written, rejected)


def fragment_sizes(layout: Layout) -> DataFrame:
    """Rows per fragment, every fragment 0..n-1 listed (0 when empty), counted
    from the stored rows."""
    spark = layout.spark
    counts = fragment_rows(layout).groupBy("partition_num").agg(F.count(F.lit(1)).alias("row_count"))
    ids = spark.range(layout.n).select(F.col("id").cast("int").alias("partition_num"))
    return ids.join(counts, "partition_num", "left").select(
        "partition_num", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")
    )


def recorded_sizes(layout: Layout) -> DataFrame:
    """Rows per fragment of a round-robin layout as recorded by the commits
    (no scan of the rows)."""
    if layout.scheme != ROUND_ROBIN:
        raise ValueError("sizes are recorded for round-robin layouts only")
    return layout.spark.createDataFrame(list(enumerate(layout.sizes)), "partition_num int, row_count long")


def least_loaded_plan(counts: list[int]) -> list[tuple[int, int, list[int]]]:
    """Segments of the least-loaded order for fragments with the given sizes.

    Sending rows one at a time to the smallest fragment (lowest index on ties)
    fills slots ``(level, fragment)`` with ``level >= size`` in ``(level,
    fragment)`` order. Between two consecutive distinct sizes the set of
    fragments taking rows is fixed, so rows cycle through it. Returns
    ``(first row, level, fragments)`` per segment; the last segment is open.
    """
    n = len(counts)
    levels = sorted(set(counts))
    segments = []
    start = 0
    for j, level in enumerate(levels):
        active = [f for f in range(n) if counts[f] <= level]
        segments.append((start, level, active))
        if j + 1 < len(levels):
            start += (levels[j + 1] - level) * len(active)
    return segments


def least_loaded_fragment(index: Column, counts: list[int]) -> Column:
    """Fragment of the row with zero-based accepted ``index`` under least-loaded routing."""
    segments = least_loaded_plan(counts)
    expr = None
    for first, _level, active in segments:
        offset = index - F.lit(first)
        pick = F.element_at(F.array(*[F.lit(f) for f in active]), (offset % F.lit(len(active)) + 1).cast("int"))
        expr = pick if expr is None else F.when(index >= F.lit(first), pick).otherwise(expr)
    return expr.cast("int")


def append_least_loaded(
    layout: Layout, batch: DataFrame, lo: float = 0.0, hi: float = 5.0, key: str = "rating",
    ordinal: str | None = None, batch_id: str | None = None,
) -> AppendResult:
    """Send each accepted row, in order, to the fragment holding the fewest rows
    at that moment (lowest index on ties), as if inserted one at a time.

    The ``n`` fragment sizes come from the last commit record, so no stored
    row is read; rows are routed by a column expression over their position
    in the batch.
    """
    if layout.scheme != ROUND_ROBIN:
        raise ValueError("not a round-robin layout")
    accepted, rejected = _in_domain(layout, batch, lo, hi, key)
    if batch_id is not None and batch_id in layout.batches:
        return AppendResult(layout, _appended(layout, batch_id), rejected)
    counts = list(layout.sizes)
    if ordinal is None:
        accepted = with_file_ordinal(accepted, name="_ordinal")
        ordinal = "_ordinal"
    rows = accepted.withColumn("partition_num", least_loaded_fragment(F.col(ordinal), counts)).drop(ordinal)
    new, written = _append(layout, rows, batch_id, sizes_of=lambda added: least_loaded_sizes(counts, added))
    return AppendResult(new, written, rejected)


def append_placed(layout: Layout, batch: DataFrame, batch_id: str | None = None) -> AppendResult:
    """Append rows to the round-robin fragments that their ``partition_num`` names."""
    if layout.scheme != ROUND_ROBIN:
        raise ValueError("not a round-robin layout")
    nothing = batch.limit(0)
    if batch_id is not None and batch_id in layout.batches:
        return AppendResult(layout, _appended(layout, batch_id), nothing)
    placed = batch.where(F.col("partition_num").between(0, layout.n - 1)).checkpoint()
    added = {r.partition_num: r["count"] for r in placed.groupBy("partition_num").count().collect()}
    new, written = _append(layout, placed, batch_id, sizes_of=lambda _: [size + added.get(k, 0) for k, size in enumerate(layout.sizes)])
    return AppendResult(new, written, nothing)


def rejected_rows(layout: Layout) -> DataFrame:
    """Committed rows that appends stored as rejected."""
    spark = layout.spark
    schema = _stored(layout.schema)
    if not session.path_exists(spark, f"{layout.path}/rejected"):
        return spark.createDataFrame([], schema).drop("commit_id")
    df = spark.read.schema(schema).parquet(f"{layout.path}/rejected")
    return df.where(F.col("commit_id").isin(list(layout.commits))).drop("commit_id")


def _rewrite(layout: Layout, rows: DataFrame, within: list[str], cursor: int, sizes: list[int]) -> Layout:
    """Store ``rows`` (with ``partition_num``) as a new run of the layout with a commit list
    of its own. Files hold ranges of ``within``, so small ones merge and each fragment
    can be read in that order. Batches stay known, so a replay adds nothing. Raises
    RuntimeError if rows were appended in the meantime."""
    root = layout.path.rsplit("/", 1)[0]
    path, commit_id = session.new_run_dir(root), _new_commit_id()
    spread = rows.repartitionByRange("partition_num", *within).sortWithinPartitions("partition_num", *within)
    spread.write.partitionBy("partition_num").parquet(f"{path}/rows/commit_id={commit_id}")
    schema = _row_schema(rows)
    if len(_commit_files(layout.spark, layout.path)) != len(layout.commits):
        raise RuntimeError(f"layout {layout.path} has newer appends: open it again")
    _write_commit(layout.spark, path, 0, {
        "commit_id": commit_id, "kind": "rewrite", "scheme": layout.scheme, "n": layout.n, "key": layout.key, "lo": layout.lo, "hi": layout.hi,
        "bounds": [list(b) for b in layout.bounds], "cursor": cursor, "sizes": sizes, "schema_json": schema.json(), "commits": [commit_id], "batches": layout.batches})
    return _open_run(layout.spark, path)


def compact(layout: Layout, key: str, tie: list[str], blocks: list[Column], name: str = "position") -> Layout:
    """Rewrite a layout with the rows of each fragment in the order of ``key``, then ``tie``.

    ``name`` is a row's place in its fragment, from 1. The files that appends left
    behind are merged, the commit list starts anew, and fragments, bounds and cursor
    stay as they are. Rows outside the range domain have no place. ``blocks`` cut the
    rows of one key value along ``tie`` into groups of bounded size, see ``number_rows``.
    """
    rows = _committed(layout)
    rows = rows.drop(name) if name in rows.columns else rows
    placed = number_rows(rows.where("partition_num is not null"), [key, *tie], [key, *blocks], partition_by=["partition_num"], name=name, start=1)
    outside = rows.where("partition_num is null").withColumn(name, F.lit(None).cast("long"))
    return _rewrite(layout, placed.select(*rows.columns, name).unionByName(outside), [name], layout.cursor, list(layout.sizes))


def rebalance_plan(counts: list[int]) -> tuple[list[int], list[tuple[int, int]]]:
    """Sizes that differ by one at most, the larger ones first, and who takes the rows
    that are over: pairs (rows given up by all fragments before this share, fragment)."""
    total, n = sum(counts), len(counts)
    target = dealt_sizes(n, total)
    shares, given = [], 0
    for k in range(n):
        if counts[k] < target[k]:
            shares.append((given, k))
            given += target[k] - counts[k]
    return target, shares


def rebalance(layout: Layout, tie: list[str], blocks: list[Column], name: str = "old_partition_num") -> Layout:
    """Move as few rows as possible so that the sizes of round-robin fragments differ by one at most.

    Each fragment that is too large gives up its last rows in the order of ``tie``; they
    fill the others in turn. ``name`` is the fragment that a row was in before. Only
    the ``n`` fragment sizes reach the driver. Rebalancing again moves nothing.
    """
    if layout.scheme != ROUND_ROBIN:
        raise ValueError("not a round-robin layout")
    rows = _committed(layout)
    rows = rows.drop(name) if name in rows.columns else rows
    counts = [r.row_count for r in fragment_sizes(layout).orderBy("partition_num").collect()]
    target, shares = rebalance_plan(counts)
    given, before = [], 0
    for k in range(layout.n):
        given.append(before - target[k])
        before += max(0, counts[k] - target[k])
    numbered = number_rows(rows, tie, blocks, partition_by=["partition_num"], name="_place")
    at = lambda values: F.get(F.array(*map(F.lit, values)), F.col("partition_num"))
    # Rows over the target are counted through all fragments.
    over = F.when(F.col("_place") >= at(target), F.col("_place") + at(given))
    taker = F.lit(None).cast("int")
    for first, k in shares:
        taker = F.when(F.col("_over") >= first, F.lit(k)).otherwise(taker)
    moved = numbered.withColumn("_over", over).withColumn(name, F.col("partition_num")).withColumn("partition_num", F.coalesce(taker, "partition_num"))
    return _rewrite(layout, moved.select(*rows.columns, name), tie, sum(counts) % layout.n, target)
