"""Prefix trie of conversations: which openings are shared, and what that saves.

Conversations are sorted by their turns, so those with a common opening are
neighbours. Runs of neighbours are peeled from the deepest turn: conversations
that end at a depth merge with the nodes that survive from below, equal openings
become one node, and the last turn is stripped. What a run knows of a node is
added up while the nodes are found.

A node that holds the first or the last conversation of a run may go on in the
next run. It stays open: the run hands on these two openings with the sums found
so far, and they are sorted and peeled again like conversations, until one run
holds all. So an opening shared by a third of all conversations is spread over
many tasks, and no step follows the number of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marquee.llm.common import stored, word_count

#: Conversations peeled together.
RUN = 4096
NO_ID = (1 << 63) - 1
#: What is added up for a node: members, closed children, their leaves, their saved words.
SUMS = ("convs", "children", "leaves", "saved")


def _fields(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


#: An opening: the digest of its turns at every depth, the words of each last turn, and the sums, 0 for the textless root.
OPENING = _fields(path=T.ArrayType(T.BinaryType()), conv_id=T.LongType(), **{c: T.ArrayType(T.LongType()) for c in ("words", "low", *SUMS)})
NODE = _fields(
    node=T.BinaryType(), parent=T.BinaryType(), **{c: T.LongType() for c in ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")},
    ends_sha256=T.StringType())
#: Ids, comma-joined, of conversations that end at an open node.
PIECE = _fields(node=T.BinaryType(), first=T.LongType(), ids=T.BinaryType())
FOUND = T.StructType([T.StructField("open", OPENING), T.StructField("closed", NODE), T.StructField("piece", PIECE)])


def _joined(ids: np.ndarray) -> bytes:
    return ",".join(map(str, ids.tolist())).encode()


def peel(run: pd.DataFrame, whole: bool) -> Iterator[dict]:
    """Closed nodes, open openings and id lists of one sorted run of openings.

    ``run`` has the columns of ``OPENING``; a NULL in ``convs`` marks a
    conversation, which ends at its last turn. With ``whole``, the run holds all
    conversations and every node closes.
    """
    rows = len(run)
    depths = run["path"].map(len).to_numpy() - 1
    start = np.concatenate([[0], np.cumsum(depths + 1)[:-1]])
    ends = run["convs"].isna().to_numpy()
    ids = run["conv_id"].to_numpy(np.int64)
    digests = np.array([d for path in run["path"] for d in path], dtype=object)
    words = np.concatenate(run["words"].to_list())
    total = {name: np.zeros(len(digests), np.int64) for name in SUMS}
    low = np.full(len(digests), NO_ID)
    for i in np.flatnonzero(~ends):
        at = slice(start[i], start[i] + depths[i] + 1)
        low[at] = run["low"].iat[i]
        for name in SUMS:
            total[name][at] = run[name].iat[i]
    last_turn = (start + depths)[ends]
    total["convs"][last_turn], low[last_turn] = 1, ids[ends]

    spines = {0: None} if rows == 1 or (digests[start[0] + depths[0]] == digests[start[-1] + depths[-1]]) else {0: None, rows - 1: None}
    handed_on = {i: {"low": np.full(depths[i] + 1, NO_ID), **{name: np.zeros(depths[i] + 1, np.int64) for name in SUMS}} for i in spines}
    below = None
    for depth in range(int(depths.max()), -1, -1):
        # Every opening of at least this depth; equal ones are neighbours.
        here = np.flatnonzero(depths >= depth)
        at = start[here] + depth
        first = np.flatnonzero(np.concatenate([[True], digests[at][1:] != digests[at][:-1]]))
        sums = {name: np.add.reduceat(total[name][at], first) for name in SUMS}
        least = np.minimum.reduceat(low[at], first)
        begin, end = here[first], here[np.append(first[1:], len(here)) - 1]
        closed = np.full(len(first), True) if whole else (begin > 0) & (end < rows - 1)
        if below is not None:
            parent = np.searchsorted(begin, below["begin"], side="right") - 1
            for name in SUMS:
                np.add.at(sums[name], parent, below[name])
            np.minimum.at(least, parent, below["low"])
            for child, node in enumerate(below["nodes"]):
                if node:
                    over = parent[child]
                    node["parent"] = digests[start[begin[over]] + depth]
                    node["parent_conv_id"] = int(least[over]) if closed[over] else None
                    yield {"closed": node}
        # Conversations that end here come first among those of their node, by id.
        ended = np.add.reduceat(((depths == depth) & ends)[here].astype(int), first)
        nodes = []
        for k in range(len(first)):
            where, own = start[begin[k]] + depth, ids[begin[k]:begin[k] + ended[k]]
            if closed[k]:
                if not sums["children"][k]:
                    sums["leaves"][k] = 1
                sums["saved"][k] += (sums["convs"][k] - 1) * words[where]
                nodes.append({
                    "node": digests[where], "depth": depth, "conv_id": int(least[k]), "n_convs": int(sums["convs"][k]), "n_children": int(sums["children"][k]),
                    "n_leaves": int(sums["leaves"][k]), "saved_tokens": int(sums["saved"][k]), "ends_sha256": hashlib.sha256(_joined(own)).hexdigest()})
                sums["children"][k] = 1
                continue
            nodes.append(None)
            if len(own):
                yield {"piece": {"node": digests[where], "first": int(own[0]), "ids": _joined(own)}}
            spine = handed_on[0 if begin[k] == 0 else rows - 1]
            spine["low"][depth], least[k] = least[k], NO_ID
            for name in SUMS:
                spine[name][depth], sums[name][k] = sums[name][k], 0
        below = {"begin": begin, "low": least, "nodes": nodes, **sums}
    yield from ({"closed": node} for node in below["nodes"] if node)
    if not whole:
        for i, spine in handed_on.items():
            yield {"open": {"path": run["path"].iat[i], "conv_id": int(ids[i]), "words": run["words"].iat[i], **spine}}


def _peel_all(run: int, whole: bool):
    """``peel`` over sorted batches, ``run`` openings at a time, or all at once."""
    schema = to_arrow_schema(FOUND)

    def peeled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if whole:
            batches = list(batches)
            batches = pa.Table.from_batches(batches).combine_chunks().to_batches() if batches else []
        for batch in batches:
            for low in range(0, batch.num_rows, batch.num_rows if whole else run):
                part = batch if whole else batch.slice(low, run)
                found = list(peel(part.to_pandas(), whole))
                yield pa.RecordBatch.from_pylist([{"open": None, "closed": None, "piece": None, **f} for f in found], schema=schema)

    return peeled


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of the id lists whose pieces arrive in order, one piece in memory at a time."""
    node, digest = None, None
    for batch in batches:
        for piece in batch.to_pylist():
            if piece["node"] == node:
                digest.update(b",")
            else:
                if digest:
                    yield pa.record_batch({"node": [node], "ends": [digest.hexdigest()]})
                node, digest = piece["node"], hashlib.sha256()
            digest.update(piece["ids"])
    if digest:
        yield pa.record_batch({"node": [node], "ends": [digest.hexdigest()]})


@F.pandas_udf(T.ArrayType(T.BinaryType()))
def _path(turns: pd.Series) -> pd.Series:
    """Digests of the first 0, 1, 2, ... turns, from the digests of single turns."""
    def of(conversation: np.ndarray) -> list[bytes]:
        path = [b""]
        for turn in conversation:
            path.append(hashlib.blake2b(path[-1] + turn, digest_size=16).digest())
        return path

    return turns.map(of)


def openings(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row of ``OPENING`` for each conversation."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = F.substring(F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)), 1, 16)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", role.alias("role"), said.alias("said"), word_count(text).alias("words")).alias("at"))
    if conv_ids is not None:
        rows = rows.union(conv_ids.select(F.col("conv_id").cast("long"), F.lit(None)))
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("at"))
    zero = F.array(F.lit(0).cast("long"))
    sums = [F.lit(None).cast("array<long>").alias(name) for name in ("low", *SUMS)]
    return whole.select(_path("at.said").alias("path"), "conv_id", F.concat(zero, "at.words").alias("words"), *sums)


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None, run: int = RUN) -> DataFrame:
    """One row of ``NODE`` for every distinct opening of the conversations in
    ``turns`` (conv_id, turn, role, text), the empty one included.

    ``n_convs`` conversations begin with it, the smallest of them is ``conv_id``;
    ``saved_tokens`` is the number of words that storing every opening once saves
    in its subtree; ``ends_sha256`` is the digest of the ids, ascending and
    comma-joined, of the conversations that consist of it.

    Turns follow their number, NULL first, then role and a digest of the text;
    repeated rows are repeated turns, and a NULL role or text is an empty one.
    ``conv_ids`` (conv_id) adds conversations that may have no turns. Rows without
    a conversation id are left out. No conversations make no nodes. A conversation
    is handled as one row of 25 bytes a turn, however long its texts are.
    """
    rows = stored(openings(turns, conv_ids), "trie_openings")
    left, parts, found = rows.count(), (), []
    while True:
        whole = left <= run
        spread = rows.repartition(1) if whole else rows.repartitionByRange(*parts, "path", "conv_id")
        found.append(stored(spread.sortWithinPartitions("path", "conv_id").mapInArrow(_peel_all(run, whole), FOUND), "trie_nodes"))
        if whole:
            break
        rows = found[-1].where("open is not null").select("open.*")
        left = rows.count()
        parts = (max(1, left // run),)
    nodes, *late = (f.where("closed is not null").select("closed.*") for f in found)
    if not late:
        return nodes
    reopened = late[0]
    for more in late[1:]:
        reopened = reopened.union(more)
    pieces = found[0].where("piece is not null").select("piece.*").repartition("node").sortWithinPartitions("node", "first")
    ends = pieces.mapInArrow(_ends, "node binary, ends string")
    reopened = stored(reopened.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends", "ends_sha256")).select(*NODE.fieldNames()), "trie_reopened")
    nodes = nodes.union(reopened)
    # The parents that were open when their children closed are few; all other rows know theirs.
    known = "parent is null or parent_conv_id is not null"
    parents = reopened.select(F.col("node").alias("parent"), F.col("conv_id").alias("over"))
    looked_up = nodes.where(f"not ({known})").join(parents, "parent").withColumn("parent_conv_id", F.col("over")).select(*NODE.fieldNames())
    return nodes.where(known).union(looked_up)
