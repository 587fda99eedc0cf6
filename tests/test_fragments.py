"""Fragment layouts, routed appends, lookups and audits on a 20-line delivery.

The delivery has one user, movie = line number and every half-star rating.
"""

import pytest
from pyspark.sql import functions as F

from marquee.functions.buckets import bucket_of, range_bucket
from marquee.operators import audit, fragments, lookups
from marquee.sources.rating_lines import valid_lines

RATINGS = [2.5, 0, 4.5, 1, 3, 5, 0.5, 3.5, 2, 1.5, 4, 4.5, 1, 2, 3, 0.5, 4, 2.5, 1.5, 3.5]
FLAT = "file_name string, line_no long, userid long, movieid long, rating double"


@pytest.fixture()
def flat(spark):
    rows = [("ratings.dat", i + 1, 1, i + 1, float(r)) for i, r in enumerate(RATINGS)]
    return spark.createDataFrame(rows, FLAT)


def _lines_by_fragment(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.partition_num, set()).add(r.line_no)
    return out


def test_range_layout_fragments(spark, flat, scratch):
    result = fragments.build_range_layout(flat, f"{scratch}/range", 5)
    assert _lines_by_fragment(result.accepted) == {
        0: {2, 4, 7, 13, 16}, 1: {9, 10, 14, 19}, 2: {1, 5, 15, 18}, 3: {8, 11, 17, 20}, 4: {3, 6, 12},
    }
    bounds = [tuple(r) for r in fragments.range_metadata(result.layout).orderBy("partition_num").collect()]
    assert bounds == [(0, 0.0, 1.0), (1, 1.0, 2.0), (2, 2.0, 3.0), (3, 3.0, 4.0), (4, 4.0, 5.0)]


def test_round_robin_layout_and_cursor(spark, flat, scratch):
    layout = fragments.build_round_robin_layout(flat, f"{scratch}/rr", 5)
    assert _lines_by_fragment(fragments.fragment_rows(layout)) == {
        0: {1, 6, 11, 16}, 1: {2, 7, 12, 17}, 2: {3, 8, 13, 18}, 3: {4, 9, 14, 19}, 4: {5, 10, 15, 20},
    }
    assert fragments.round_robin_metadata(layout).collect()[0].asDict() == {"partition_count": 5, "next_insert": 0}


def test_bad_fragment_count_writes_nothing(spark, flat, scratch):
    for bad in (0, -1, 2.5, True):
        with pytest.raises(ValueError):
            fragments.build_range_layout(flat, f"{scratch}/bad", bad)
        with pytest.raises(ValueError):
            fragments.build_round_robin_layout(flat, f"{scratch}/bad", bad)
    import os

    assert not os.path.exists(f"{scratch}/bad")


def test_bucket_edges(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 1.0, 1.5, 5.0, 5.5, -0.5, None, 3.71]], "v double")
    got = [r.b for r in df.select(range_bucket(F.col("v"), 5).alias("b")).collect()]
    assert got == [0, 0, 1, 4, None, None, None, 3]
    six = [r.b for r in df.select(range_bucket(F.col("v"), 6).alias("b")).collect()]
    assert six[3] == 5
    assert [bucket_of(v, 5) for v in (0.0, 1.0, 1.5, 5.0, 5.5)] == [0, 0, 1, 4, None]


def test_empty_fragments_and_few_rows(spark, scratch):
    few = spark.createDataFrame([("a", 1, 1, 1, 4.5), ("a", 2, 1, 2, 4.0)], FLAT)
    layout = fragments.build_round_robin_layout(few, f"{scratch}/rr", 5)
    sizes = {r.partition_num: r.row_count for r in fragments.fragment_sizes(layout).collect()}
    assert sizes == {0: 1, 1: 1, 2: 0, 3: 0, 4: 0}
    assert layout.cursor == 2
    empty = fragments.build_range_layout(few.limit(0), f"{scratch}/range", 3).layout
    assert fragments.fragment_rows(empty).count() == 0
    assert fragments.range_metadata(empty).count() == 3


def test_range_insert_and_rejects(spark, flat, scratch):
    layout = fragments.build_range_layout(flat, f"{scratch}/range", 5).layout
    batch = spark.createDataFrame(
        [("new.dat", 1, 2, 100, 3.0), ("new.dat", 2, 2, 101, 0.0), ("new.dat", 3, 2, 102, 5.5), ("new.dat", 4, 2, 103, None)], FLAT
    )
    result = fragments.append_range(layout, batch)
    assert {r.line_no: r.partition_num for r in result.accepted.collect()} == {1: 2, 2: 0}
    assert sorted(r.line_no for r in result.rejected.collect()) == [3, 4]
    placed = audit.placement_check(result.layout, batch.where(F.col("rating").between(0, 5)))
    assert {(r.expected_partition, r.in_expected, r.elsewhere) for r in placed.collect()} == {(2, 1, 0), (0, 1, 0)}
    assert fragments.base_rows(result.layout).count() == 22


def test_round_robin_inserts_in_turn(spark, flat, scratch):
    layout = fragments.build_round_robin_layout(flat, f"{scratch}/rr", 5)
    got = []
    for i in range(3):
        one = spark.createDataFrame([("new.dat", i + 1, 2, 200 + i, 3.0)], FLAT)
        res = fragments.append_round_robin(layout, one)
        layout = res.layout
        got.append(res.accepted.collect()[0].partition_num)
    assert got == [0, 1, 2]
    assert layout.cursor == 3


def test_round_robin_batch_equals_halves(spark, flat, scratch):
    base = flat.where(F.col("line_no") <= 13)
    batch = flat.where(F.col("line_no") > 13).withColumn("file_name", F.lit("z.dat"))
    whole = fragments.append_round_robin(fragments.build_round_robin_layout(base, f"{scratch}/a", 5), batch)
    layout = fragments.build_round_robin_layout(base, f"{scratch}/b", 5)
    first = fragments.append_round_robin(layout, batch.where(F.col("line_no") <= 16))
    second = fragments.append_round_robin(first.layout, batch.where(F.col("line_no") > 16))
    def placed(df):
        return sorted((r.line_no, r.partition_num) for r in df.collect())
    assert placed(whole.accepted) == sorted(placed(first.accepted) + placed(second.accepted))
    assert whole.layout.cursor == second.layout.cursor == 0


def _one_at_a_time(counts, k):
    counts = list(counts)
    out = []
    for _ in range(k):
        f = min(range(len(counts)), key=lambda i: (counts[i], i))
        out.append(f)
        counts[f] += 1
    return out


def test_least_loaded_plan_matches_one_at_a_time():
    import random

    from marquee.operators.fragments import least_loaded_plan

    rng = random.Random(7)
    for _ in range(50):
        counts = [rng.randint(0, 6) for _ in range(rng.randint(1, 6))]
        segs = least_loaded_plan(counts)
        expected = _one_at_a_time(counts, 40)
        got = []
        for i in range(40):
            first, _level, active = [s for s in segs if s[0] <= i][-1]
            got.append(active[(i - first) % len(active)])
        assert got == expected


def test_least_loaded_append(spark, scratch):
    rows = [("a", i, 1, i, 3.0) for i in range(1, 6)]
    layout = fragments.build_round_robin_layout(spark.createDataFrame(rows, FLAT), f"{scratch}/rr", 3)
    # Sizes are now 2, 2, 1, so the next row fills fragment 2.
    layout = fragments.append_least_loaded(layout, spark.createDataFrame([("b", 1, 1, 9, 3.0)], FLAT)).layout
    sizes = [r.row_count for r in fragments.fragment_sizes(layout).orderBy("partition_num").collect()]
    assert sizes == [2, 2, 2]
    batch = spark.createDataFrame([("c", i, 1, 20 + i, 2.0) for i in range(1, 7)], FLAT)
    res = fragments.append_least_loaded(layout, batch)
    got = [r.partition_num for r in res.accepted.orderBy("line_no").collect()]
    assert got == _one_at_a_time(sizes, 6)


def test_least_loaded_worked_case(spark):
    from marquee.operators.fragments import least_loaded_fragment

    df = spark.range(6).select(F.col("id").alias("i"))
    got = [r.p for r in df.select(least_loaded_fragment(F.col("i"), [3, 1, 1]).alias("p")).orderBy("i").collect()]
    assert got == [1, 2, 1, 2, 0, 1]


def test_unfinished_append_stays_invisible(spark, flat, scratch):
    layout = fragments.build_round_robin_layout(flat, f"{scratch}/rr", 5)
    batch = spark.createDataFrame([("z.dat", 1, 3, 300, 4.0)], FLAT)
    # Rows written without a commit record, as after a stop between the two writes.
    fragments._write_rows(layout.path, fragments.round_robin_partition(batch.withColumn("o", F.lit(0)), 5, "o").drop("o"), "orphan")
    reopened = fragments.open_layout(spark, f"{scratch}/rr")
    assert fragments.fragment_rows(reopened).count() == 20
    done = fragments.append_round_robin(reopened, batch, batch_id="b1")
    again = fragments.append_round_robin(done.layout, batch, batch_id="b1")
    assert fragments.fragment_rows(again.layout).count() == 21
    assert again.layout.cursor == 1


def test_lookups_both_layouts(spark, flat, scratch):
    rng = fragments.build_range_layout(flat, f"{scratch}/range", 5).layout
    rr = fragments.build_round_robin_layout(flat, f"{scratch}/rr", 5)
    found = lookups.range_query([rng, rr], 1.5, 3.5)
    per = {}
    for r in found.collect():
        per[r.tablename] = per.get(r.tablename, 0) + 1
    assert found.count() == 20
    assert [per.get(f"RangeRatingsPart{k}", 0) for k in range(5)] == [0, 4, 4, 2, 0]
    assert [per.get(f"RoundRobinRatingsPart{k}", 0) for k in range(5)] == [1, 0, 2, 3, 4]
    assert lookups.range_query([rng, rr], 1, 4).count() == 28
    point = sorted(tuple(r) for r in lookups.point_query([rng, rr], 4.5).collect())
    assert point == [
        ("RangeRatingsPart4", 1, 3, 4.5), ("RangeRatingsPart4", 1, 12, 4.5), ("RoundRobinRatingsPart1", 1, 12, 4.5), ("RoundRobinRatingsPart2", 1, 3, 4.5)]
    assert sorted(r.tablename for r in lookups.point_query([rng, rr], 2.0).collect()) == [
        "RangeRatingsPart1", "RangeRatingsPart1", "RoundRobinRatingsPart3", "RoundRobinRatingsPart3"]


def test_range_lookup_prunes_fragments(spark, flat, scratch):
    rng = fragments.build_range_layout(flat, f"{scratch}/range", 5).layout
    plan = lookups.layout_range_query(rng, 1.5, 3.5)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "partition_num" in plan
    assert "PythonUDF" not in plan


def test_audit_finds_missing_and_extra(spark, flat, scratch):
    rr = fragments.build_round_robin_layout(flat, f"{scratch}/rr", 5)
    cols = ["file_name", "line_no", "userid", "movieid", "rating"]
    ok = audit.audit_layout(rr, flat, cols).collect()[0]
    assert (ok.expected_rows, ok.stored_rows, ok.missing_rows, ok.extra_rows, ok.fragments) == (20, 20, 0, 0, 5)
    extra_row = flat.where(F.col("line_no") == 1)
    tampered = fragments.append_round_robin(rr, extra_row).layout
    bad = audit.audit_layout(tampered, flat.where(F.col("line_no") != 2), cols).collect()[0]
    assert (bad.missing_rows, bad.extra_rows) == (0, 2)


def test_valid_lines_feed_layouts(spark, scratch):
    raw = spark.createDataFrame(
        [("f", 1, "UserID::MovieID::Rating::Timestamp\r"), ("f", 2, "1::2::4.5::10\r"), ("f", 3, "1::3::9::10")],
        "file_name string, line_no long, line string",
    )
    result = fragments.build_range_layout(valid_lines(raw), f"{scratch}/range", 5)
    assert [r.line_no for r in result.accepted.collect()] == [2]
    assert [r.line_no for r in result.rejected.collect()] == [3]


def test_recorded_sizes_follow_appends(spark, flat, scratch):
    layout = fragments.build_round_robin_layout(flat.where(F.col("line_no") <= 7), f"{scratch}/rr", 3)
    assert list(layout.sizes) == [3, 2, 2] and layout.cursor == 1
    more = spark.createDataFrame([("z.dat", i, 4, 400 + i, 0.5) for i in range(1, 6)], FLAT)
    after = fragments.append_round_robin(layout, more).layout
    stored = [r.row_count for r in fragments.fragment_sizes(after).orderBy("partition_num").collect()]
    assert stored == list(after.sizes) == [4, 4, 4]
    fuller = fragments.append_least_loaded(after, more.withColumn("file_name", F.lit("zz.dat"))).layout
    stored = [r.row_count for r in fragments.fragment_sizes(fuller).orderBy("partition_num").collect()]
    assert stored == list(fuller.sizes) == [6, 6, 5]
    assert [r.row_count for r in fragments.recorded_sizes(fuller).orderBy("partition_num").collect()] == stored


def test_least_loaded_sizes_match_one_at_a_time():
    import random

    rng = random.Random(3)
    for _ in range(100):
        counts = [rng.randint(0, 9) for _ in range(rng.randint(1, 7))]
        rows = rng.randint(0, 40)
        expected = list(counts)
        for f in _one_at_a_time(counts, rows):
            expected[f] += 1
        assert fragments.least_loaded_sizes(counts, rows) == expected
        assert sum(fragments.dealt_sizes(len(counts), rows, rng.randint(0, 6))) == rows


def test_range_append_in_halves_equals_one_build(spark, flat, scratch):
    base = flat.where(F.col("line_no") <= 10)
    batch = flat.where(F.col("line_no") > 10).withColumn("file_name", F.lit("z.dat"))
    layout = fragments.build_range_layout(base, f"{scratch}/a", 5).layout
    first = fragments.append_range(layout, batch.where(F.col("line_no") <= 15))
    second = fragments.append_range(first.layout, batch.where(F.col("line_no") > 15))
    whole = fragments.build_range_layout(base.unionByName(batch), f"{scratch}/b", 5)
    def placed(df):
        return sorted((r.file_name, r.line_no, r.partition_num) for r in df.collect())
    assert placed(fragments.fragment_rows(second.layout)) == placed(whole.accepted)
    assert fragments.base_rows(second.layout).count() == fragments.base_rows(whole.layout).count() == 20


@pytest.mark.parametrize("low,high", [(1.5, 3.5), (0.0, 0.0), (4.5, 4.5), (-3.0, 0.5), (4.9, 9.0), (2.2, 2.3)])
def test_pruned_lookup_equals_full_scan(spark, flat, scratch, low, high):
    layout = fragments.build_range_layout(flat, f"{scratch}/range", 5).layout
    pruned = lookups.layout_range_query(layout, low, high)
    every = fragments.fragment_rows(layout).where(F.col("rating").between(low, high)).select(
        F.concat(F.lit("RangeRatingsPart"), F.col("partition_num").cast("string")).alias("tablename"), "userid", "movieid", "rating"
    )
    assert sorted(map(tuple, pruned.collect())) == sorted(map(tuple, every.collect()))


@pytest.mark.parametrize("rows,n", [(20, 5), (20, 3), (7, 4), (3, 5)])
def test_round_robin_sizes_differ_by_at_most_one(spark, flat, scratch, rows, n):
    layout = fragments.build_round_robin_layout(flat.where(F.col("line_no") <= rows), f"{scratch}/rr", n)
    sizes = [r.row_count for r in fragments.fragment_sizes(layout).collect()]
    assert sum(sizes) == rows and max(sizes) - min(sizes) <= 1


def test_unfinished_build_is_skipped(spark, flat, scratch):
    import os

    done = fragments.build_round_robin_layout(flat, f"{scratch}/rr", 5)
    # A newer build that stopped before its commit record was written.
    os.makedirs(f"{scratch}/rr/run=99999999T999999999999999-deadbeef/rows")
    reopened = fragments.open_layout(spark, f"{scratch}/rr")
    assert reopened.path == done.path and fragments.fragment_rows(reopened).count() == 20
    with pytest.raises(FileNotFoundError):
        fragments.open_layout(spark, f"{scratch}/nothing")


def test_placement_check_sees_lost_doubled_and_misplaced_rows(spark, flat, scratch):
    built = fragments.build_range_layout(flat.where("line_no > 3"), f"{scratch}/range", 5)
    twice = fragments.append_range(built.layout, flat.where("line_no = 4")).layout
    moved = flat.withColumn("rating", F.when(F.col("line_no") == 5, 0.0).otherwise(F.col("rating")))
    got = {r.line_no: (r.in_expected, r.elsewhere) for r in audit.placement_check(twice, moved).collect()}
    assert (got[1], got[4], got[5], got[6]) == ((0, 0), (2, 0), (0, 1), (1, 0))


def test_stale_handle_is_refused(spark, flat, scratch):
    layout = fragments.build_round_robin_layout(flat.where("line_no <= 4"), f"{scratch}/rr", 3)
    fragments.append_round_robin(layout, flat.where("line_no = 5"))
    with pytest.raises(RuntimeError, match="open it again"):
        fragments.append_round_robin(layout, flat.where("line_no = 6"))


def test_append_reads_back_only_its_own_files(spark, flat, scratch):
    layout = fragments.build_range_layout(flat, f"{scratch}/range", 5).layout
    for _ in range(3):
        appended = fragments.append_range(layout, flat.limit(2))
        layout = appended.layout
    folders = {file.split("commit_id=")[1].split("/")[0] for file in appended.accepted.inputFiles()}
    assert folders == {layout.commits[-1]} and fragments.base_rows(layout).count() == 26
