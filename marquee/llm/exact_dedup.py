"""Exact duplicates by merging sorted runs of text digests in a tree.

Every task turns its documents into a run: digests in order, each with its
smallest id and its number of rows. In each round, groups of ``FAN_IN`` runs
exchange parts: every member receives one hash range from all of them and
merges it into one sorted run. After log(runs) rounds each digest has met all
its copies. A text that makes up a third of the corpus is one entry a run, so
no task ever sees its copies together, and the answers travel back by run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import BLANKS, stored

#: Runs merged at a time, a power of two.
FAN_BITS = 3
FAN_IN = 1 << FAN_BITS
#: Stands for a missing id while runs are merged: larger than any other.
NO_ID = (1 << 63) - 1
#: Entries are of one text if all of these are equal: the digest, and two checks on it.
TEXT = ("digest", "length", "hash")
ENTRY = "run int, digest binary, length int, hash long, keep_id long, copies long"


def normalised(text: Column) -> Column:
    """The text with every run of blanks as one space; NULL becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def merge_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge neighbouring entries of one text in a sorted stream of entries.

    Memory is bounded by a batch; the last entry waits for the next batch.
    """
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        if not table.num_rows:
            continue
        new = np.ones(table.num_rows, bool)
        new[1:] = np.logical_or.reduce([pc.not_equal(table[c][1:], table[c][:-1]).to_numpy() for c in ("run", *TEXT)])
        starts = np.flatnonzero(new)
        merged = table.select(["run", *TEXT]).take(pa.array(starts))
        merged = merged.append_column("keep_id", pa.array(np.minimum.reduceat(table["keep_id"].to_numpy(), starts)))
        merged = merged.append_column("copies", pa.array(np.add.reduceat(table["copies"].to_numpy(), starts)))
        merged = merged.combine_chunks()
        held = merged.slice(merged.num_rows - 1).to_batches()[0]
        yield from merged.slice(0, merged.num_rows - 1).to_batches()
    if held is not None:
        yield held


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns (doc_id, keep_id, group_size, digest) for every row of ``docs``.

    Texts are equal if they are identical after ``normalised``; NULL equals an
    empty text. ``keep_id`` is the smallest id of the group, ``group_size``
    its rows (repeated rows included), ``digest`` the SHA-256 of the normalised
    text. Ids are longs. Rows without an id belong to their group but are never
    the ones that stay; a group without any id has ``keep_id`` NULL.
    """
    rounds = 1
    while FAN_IN**rounds < int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        rounds += 1
    runs = FAN_IN**rounds
    text = normalised(F.col(text_col))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.length("text").alias("length"), F.xxhash64("text").alias("hash"),
        F.pmod(F.spark_partition_id(), F.lit(runs)).cast("int").alias("run"))
    rows = stored(rows, "exact_dedup_rows")

    entries = rows.select("run", *TEXT, F.coalesce("doc_id", F.lit(NO_ID)).alias("keep_id"))
    first = stored(entries.groupBy("run", *TEXT).agg(F.min("keep_id").alias("keep_id"), F.count("*").alias("copies")), "exact_dedup_runs")
    merged = first
    for low in range(0, FAN_BITS * rounds, FAN_BITS):
        # The runs of a group differ in these bits of their number; those of the hash pick the one that merges an entry.
        bits = (FAN_IN - 1) << low
        target = F.col("run").bitwiseAND(runs - 1 - bits).bitwiseOR(F.col("hash").bitwiseAND(bits)).cast("int")
        received = merged.withColumn("run", target).repartitionById(runs, "run")
        merged = received.sortWithinPartitions("run", *TEXT).mapInArrow(merge_entries, ENTRY)

    groups = merged.where("copies > 1").select(*TEXT, "keep_id", "copies")
    by_run = first.select("run", *TEXT).join(groups, list(TEXT))
    keep = F.when(F.col("copies").isNull(), F.col("doc_id")).when(F.col("keep_id") != NO_ID, F.col("keep_id"))
    return rows.join(by_run, ["run", *TEXT], "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).alias("group_size"), "digest")
