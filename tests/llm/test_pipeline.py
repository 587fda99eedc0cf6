"""The stages from documents to a training mix. All documents are made up."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, lang_pred string"


@pytest.fixture()
def folder(spark, scratch):
    item = " ".join(f"item{i}" for i in range(20))
    spark.createDataFrame([(1, item), (2, "the garden"), (3, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = [(i, " ".join(f"the garden{i}x{j} is" for j in range(40)), "en", f"s{i % 3}") for i in range(20)]
    odd = [(30, clean[4][1].replace(" ", "\n"), "en", "s0"), (31, f"so {item} ends", "en", "s1"), (32, "12 !", None, None), (33, None, None, "s1"), (34, "", "en", "s1"), (35, "the", None, None), (None, "the garden of none", "en", "s1")]
    rows = [(i, t, lang, source, 1, "kept") for i, t, lang, source in clean + odd]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    return scratch


def test_each_stage_drops_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = {r.doc_id for r in docs.collect()}
    # The near-copy stage takes texts without a word for copies of each other.
    gone = {"language": {32, 33, 34}, "exact dedup": {30, 34}, "near dedup": {30, 34}, "decontamination": {31}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and everything - {r.doc_id for r in kept.collect()} == gone[name], name
        assert stage(spark, docs.limit(0), folder).count() == 0, name


def test_whole_run(spark, folder):
    mixed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert mixed and not mixed & {30, 31, 32, 33, 34}
