"""Training-text jobs over a folder of tables.

Each takes a session and the folder with ``<name>.parquet`` tables, works on the
whole table, and returns a compact result by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import chat_format, decontamination, exact_dedup, language_id, mixing, paragraph_sketch, prefix_trie, secrets, simhash, surrogates, toxicity, warc, whitening
from marquee.session import job_dir, new_run_dir
from marquee.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of every group of equal texts, and the text's digest."""
    found = exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def personal_data_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced. The key is the setting
    ``spark.marquee.surrogateKey``; whoever publishes the texts keeps it secret,
    since with it anyone can find out whom a surrogate stands for."""
    key = spark.conf.get("spark.marquee.surrogateKey", None)
    if not key:
        raise ValueError("set spark.marquee.surrogateKey to a secret")
    return surrogates.replace_personal_data(_table(spark, tables_dir, "documents"), key)


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets, and how many of each pattern."""
    found = secrets.scan(_table(spark, tables_dir, "documents"))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in secrets.PATTERN_KINDS]
    by_pattern = F.filter("spans", lambda s: s["kind"].isin(*secrets.PATTERN_KINDS))
    return found.select("doc_id", *counts, F.sha2(_listed(by_pattern), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files, and list the records read back from them."""
    warc.register(spark)
    path = new_run_dir(job_dir(spark, "llm/page_archive"))
    warc.page_records(_table(spark, tables_dir, "pages")).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc").load(path)

    def page(urn: str) -> Column:
        return F.substring_index(urn, ":", -1).try_cast("long")

    digest = F.when(F.col("record_type") == "revisit", F.substring_index("payload_digest", ":", -1)).otherwise(F.sha2("payload", 256))
    return records.select(page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of the turns and of the text under the loss mask of every formatted
    conversation, both read back from the formatted text."""
    done = chat_format.format_conversations(conversations)
    turns = chat_format.parse(F.col("formatted"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = F.transform("loss_spans", lambda s: chat_format.unescape(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"])))
    read = done.select("conv_id", "formatted", turns.alias("turns"), F.array_join(masked, "").alias("loss"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items they hold."""
    return decontamination.benchmark_overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document. A quarter of them is held out of the
    training, to measure accuracy on."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language_column(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document. A third of the labels is held out of the
    training, to measure accuracy on."""
    docs, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(toxicity.labelled_sample(docs, labels.where(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_column(docs, model).alias("score"))
    return scored.select("*", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    return mixing.mixed_sizes(_table(spark, tables_dir, "documents"))


def whitened_vectors(vectors: DataFrame) -> DataFrame:
    """Whitened components of vectors of whole numbers (vec_id, vector), one row each."""
    done = whitening.whiten(vectors)
    explained = F.array(*map(F.lit, done.explained)).cast("array<double>")
    parts = done.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return parts.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(done.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(done.identity_error).alias("identity_error"))


def conversation_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Every shared opening of the conversations, with what storing it once saves."""
    return prefix_trie.prefix_trie(turns, conv_ids).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def version_fingerprints(versions: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edited versions, and how alike a text is to
    its edited version and to another document (doc_id, text, edited, following)."""
    texts = ["text", "edited", "following"]
    digests = versions.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        *(paragraph_sketch.paragraph_digests(F.col(t)).alias(t) for t in texts))
    sketches = digests.select("*", *(paragraph_sketch.sketch(F.col(t)).alias(f"{t}_sketch") for t in texts))

    def near(other: str) -> Column:
        a, b = F.col("text"), F.col(other)
        return paragraph_sketch.likeness(a, b, paragraph_sketch.differing(a, b, F.col("text_sketch"), F.col(f"{other}_sketch")))

    return sketches.select(
        "doc_id", "n_chars", "edited_sha256", paragraph_sketch.written(F.col("text_sketch")).alias("fingerprint"),
        paragraph_sketch.written(F.col("edited_sketch")).alias("edited_fingerprint"), near("edited").alias("near_edited"), near("following").alias("near_next"))
