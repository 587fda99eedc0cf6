"""Compacting and rebalancing fragment layouts."""

import pytest
from pyspark.sql import functions as F

from marquee.operators import fragments, lookups
from marquee.plans import line_jobs
from rowsets import rows_of

ORDER = ["line_no"]


def _rows(spark, n):
    # Made-up prices; several lines share one.
    return spark.createDataFrame([("a", i, (i * 7) % 20 / 4) for i in range(n)], "file_name string, line_no long, price double")


def test_compaction_orders_by_any_key_and_changes_nothing_else(spark, scratch):
    layout = fragments.build_range_layout(_rows(spark, 300), scratch, 4, key="price").layout
    for k in range(3):
        layout = fragments.append_range(layout, _rows(spark, 20).withColumn("line_no", F.col("line_no") + 300 + 20 * k)).layout
    done = fragments.compact(layout, "price", ORDER, ["line_no"])
    stored = fragments.fragment_rows(done)
    assert rows_of(stored.drop("position")) == rows_of(fragments.fragment_rows(layout))
    assert len(done.commits) == 1 and done.bounds == layout.bounds
    for k in range(4):
        here = sorted(stored.where(F.col("partition_num") == k).collect(), key=lambda r: r.position)
        assert [r.position for r in here] == list(range(1, len(here) + 1))
        assert [(r.price, r.line_no) for r in here] == sorted((r.price, r.line_no) for r in here)
    assert rows_of(fragments.fragment_rows(fragments.compact(done, "price", ORDER, ["line_no"]))) == rows_of(stored)
    assert fragments.open_layout(spark, scratch).path.split("run=")[0] == done.path.split("run=")[0]


def test_lookups_find_the_same_after_compaction(spark, data_dir):
    layouts = line_jobs.build_layouts(spark, f"{data_dir}/sf0.001", "test_compaction")
    done = [fragments.compact(layout, "rating", line_jobs.FILE_ORDER, line_jobs._file_blocks()) for layout in layouts]
    assert rows_of(lookups.range_query(done, 1.5, 3.5)) == rows_of(lookups.range_query(layouts, 1.5, 3.5))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rebalancing_moves_the_fewest_rows(spark, data_dir, folder):
    layout = line_jobs.uneven_layout(spark, f"{data_dir}/{folder}", "test_rebalance")
    sizes = [r[1] for r in rows_of(fragments.fragment_sizes(layout))]
    assert list(layout.sizes) == sizes
    done = fragments.rebalance(layout, line_jobs.FILE_ORDER, line_jobs._file_blocks())
    stored, target = fragments.fragment_rows(done), fragments.dealt_sizes(5, sum(sizes))
    assert [r[1] for r in rows_of(fragments.fragment_sizes(done))] == target == list(done.sizes) and done.cursor == sum(sizes) % 5
    assert stored.where("partition_num <> old_partition_num").count() == sum(max(0, a - b) for a, b in zip(sizes, target))
    before = fragments.fragment_rows(layout).withColumnRenamed("partition_num", "old_partition_num")
    assert rows_of(stored.select(*before.columns)) == rows_of(before)
    again = fragments.rebalance(done, line_jobs.FILE_ORDER, line_jobs._file_blocks())
    assert fragments.fragment_rows(again).where("partition_num <> old_partition_num").isEmpty()


def test_rebalance_plan():
    assert fragments.rebalance_plan([5, 0, 1, 0]) == ([2, 2, 1, 1], [(0, 1), (2, 3)])
    assert fragments.rebalance_plan([0, 0]) == ([0, 0], [])


def test_only_one_of_two_appends_from_one_state_commits(spark, scratch, monkeypatch):
    dealt = fragments.build_round_robin_layout(_rows(spark, 10), f"{scratch}/dealt", 3, ordinal=None)
    ranges = fragments.build_range_layout(_rows(spark, 10), f"{scratch}/ranges", 3, key="price").layout
    batch = _rows(spark, 4)
    fragments.append_round_robin(dealt, batch, key="price")
    fragments.append_range(ranges, batch, "a")
    with pytest.raises(RuntimeError, match="newer appends"):
        fragments.append_round_robin(dealt, batch, key="price")
    # The other writer commits after this one has looked.
    files = fragments._commit_files
    monkeypatch.setattr(fragments, "_commit_files", lambda *a: files(*a)[:1])
    with pytest.raises(RuntimeError, match="newer appends"):
        fragments.append_round_robin(dealt, batch, key="price")
    monkeypatch.undo()
    assert fragments.base_rows(fragments.open_layout(spark, f"{scratch}/dealt")).count() == 14
    # Appends by range don't depend on each other: both stay, and a batch counts once.
    assert fragments.base_rows(fragments.append_range(ranges, batch, "b").layout).count() == 18
    again = fragments.append_range(ranges, batch, "a")
    assert fragments.base_rows(again.layout).count() == 18 and again.accepted.count() == 4


def test_replays_add_nothing_after_compaction(spark, scratch):
    layout = fragments.build_range_layout(_rows(spark, 10), scratch, 3, key="price").layout
    first = fragments.append_range(layout, _rows(spark, 4), "a")
    again = fragments.append_range(first.layout, _rows(spark, 4), "a")
    assert rows_of(again.accepted) == rows_of(first.accepted) and again.accepted.columns == first.accepted.columns
    done = fragments.compact(first.layout, "price", ORDER, ["line_no"])
    with pytest.raises(RuntimeError, match="newer appends"):
        fragments.compact(layout, "price", ORDER, ["line_no"])
    replayed = fragments.append_range(done, _rows(spark, 4), "a")
    assert replayed.accepted.count() == 0 and fragments.base_rows(replayed.layout).count() == 14
