"""Published tables, merges of deliveries and the row-wise catalog load."""

import pytest
from pyspark.sql import functions as F

from marquee.operators import merge
from marquee.plans import line_jobs, quality_jobs, ratings_jobs, search_jobs, split_jobs
from marquee.sources.rating_lines import valid_lines
from marquee.sources.tables import read_catalog, read_table
from rowsets import rows_of


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merging_again_or_file_by_file_gives_the_same(spark, data_dir, folder):
    once = rows_of(line_jobs.ratings_latest_merge(spark, f"{data_dir}/{folder}", "test_merge"))
    lines = valid_lines(read_table(spark, f"{data_dir}/{folder}", "rating_lines"), with_timestamp=True).where(merge.takes_part())
    again = merge.merge_latest(lines, "test_merge.ratings", ["file_name", "line_no"])
    assert rows_of(again.drop("part")) == once
    ratings = read_table(spark, f"{data_dir}/{folder}", "ratings").where(merge.takes_part())
    spark.sql("DROP TABLE IF EXISTS test_merge.by_file")
    merge.merge_latest(ratings, "test_merge.by_file", ["rating"])
    for (file,) in rows_of(lines.select("file_name").distinct()):
        by_file = merge.merge_latest(lines.where(F.col("file_name") == file), "test_merge.by_file", ["line_no"])
    assert rows_of(by_file.drop("part")) == once


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loading_the_loaded_tables_rejects_nothing(spark, data_dir, folder):
    tables = read_catalog(spark, f"{data_dir}/{folder}")
    first = quality_jobs.clean_load(tables, "test_clean", quality_jobs.NOW).collect()
    assert all(r.input_rows == r.loaded_rows + r.quarantined_rows for r in first)
    rejected = spark.table("test_clean.ratings_rejected")
    assert rejected.where("size(rules) = 0 or copies < 1").isEmpty()
    again = quality_jobs.clean_load({t: spark.table(f"test_clean.{t}") for t in tables}, "test_cleaner").collect()
    assert {r.table_name: r.loaded_rows for r in again} == {r.table_name: r.loaded_rows for r in first}
    assert all(r.quarantined_rows == 0 for r in again)


def test_a_rerun_replaces_exports_and_reports(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.001"
    for job, table in [
            (search_jobs.business_city_export, "exports.business_city_export"), (line_jobs.fragment_point_lookup_export, "exports.fragment_point_lookup_export"),
            (split_jobs.kfold_split_files, "exports.kfold_split_files"), (split_jobs.holdout_split_files, "exports.holdout_split_files")]:
        # An address may hold a line break, so the city export can have more lines than rows.
        runs = [(job(spark, tables_dir).count(), rows_of(spark.table(table))) for _ in range(2)]
        assert runs[0] == runs[1] and len(runs[0][1]) >= runs[0][0] > 0, table
        assert job is search_jobs.business_city_export or len(runs[0][1]) == runs[0][0], table
    for _ in range(2):
        for row in ratings_jobs.ratings_report_tables(spark, tables_dir).collect():
            assert spark.table(f"ratings_report.{row.table_name}").count() == row.row_count
