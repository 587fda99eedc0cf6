"""Physical plans keep the work where it is cheap: filters and column pruning
reach the Parquet scan, aggregations run partially before their shuffle, and
no Python runs per row."""

import pytest

from marquee.plans import line_jobs, quality_jobs, ratings_jobs, search_jobs, split_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def test_user_lookup_pushes_filter_and_prunes_columns(spark, tables):
    plan = _plan(ratings_jobs.ratings_by_user(spark, tables))
    assert "EqualTo(userid,1)" in plan
    assert "ReadSchema: struct<userid:bigint,movieid:bigint,rating:double>" in plan


def test_radius_search_pushes_latitude_band(spark, tables):
    plan = _plan(search_jobs.business_by_location(spark, tables))
    assert "GreaterThanOrEqual(latitude" in plan and "LessThanOrEqual(latitude" in plan
    assert "full_address" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_genre_means_aggregate_before_joining(spark, tables):
    plan = _plan(ratings_jobs.avg_rating_per_genre(spark, tables))
    assert "partial_sum" in plan and "partial_count" in plan
    assert "CartesianProduct" not in plan


@pytest.mark.parametrize(
    "job",
    [
        line_jobs.rating_line_ordinal,
        line_jobs.user_rating_sequence,
        split_jobs.kfold_fold_labels,
        split_jobs.kfold_item_mean_rmse,
        quality_jobs.orphan_reference_check,
        ratings_jobs.genre_pair_exclusion_avg,
        search_jobs.batch_business_search,
        search_jobs.city_category_counts,
    ],
)
def test_no_python_per_row_and_no_cartesian_product(spark, tables, job):
    plan = _plan(job(spark, tables))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
