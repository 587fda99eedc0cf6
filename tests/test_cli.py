"""The command-line runner finds every job and runs one."""

from marquee.__main__ import jobs, main


def test_lists_jobs(capsys):
    found = jobs()
    assert {"avg_rating_per_genre", "batch_business_search", "fragment_audit", "rating_stream_load"} <= set(found)
    assert "build_layouts" not in found and "stored_lines" not in found
    assert main(["--list"]) == 0
    assert "kfold_item_mean_rmse" in capsys.readouterr().out


def test_runs_a_job(spark, data_dir, scratch):
    assert main(["movies_per_genre", f"{data_dir}/sf0.001", "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").columns == ["name", "moviecount"]
