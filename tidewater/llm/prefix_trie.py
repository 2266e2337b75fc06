"""The trie of conversation beginnings: which turns conversations share, and what it saves
to compute them once.

Every conversation is read as a chain of prefixes, each with a 128-bit digest. Most digests
belong to one conversation only, and a count-min sketch, which never counts too low, proves
that for nearly all of them: such tails become nodes where they stand. Only prefixes that
may be shared are shuffled and grouped exactly.

Sums over subtrees need no walk through the tree. The member with the smallest id stands
for a node; it then stands for the rest of its own chain too. So each conversation stands
for one end of its chain, and a node's leaves, children and repeated words are sums over its
members of what lies before and after that point.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.store import stored
from tidewater.llm.words import mix
from tidewater.operators.running import in_ranges

WORD = r"[^\x20\x09-\x0D]+"
#: Rows of counters in the sketch, each wide enough for 8 counters per prefix up to this
#: many bits: beyond it fewer prefixes are proved single, which costs time only.
SKETCH_ROWS = 2
MAX_WIDTH_BITS = 28
PART = 1 << 16
NO_CONVERSATIONS = sha256(b"").hexdigest()
#: Nodes with this many members are looked up by broadcast; there is at most one such node
#: for every so many turns.
BUSY_MEMBERS = 100_000


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row per conversation and depth from 0: digest (``h1``, ``h2``), its parent's
    (``p1``, ``p2``), the conversation's ``length`` and ``total`` words, and the words
    ``before`` the turn at this depth."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    roots = conversations.select("conv_id").union(turns.select("conv_id")).where("conv_id is not null").distinct()
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("level"), "turn", F.xxhash64(role, text).alias("c1"), F.xxhash64(F.lit(1), text, role).alias("c2"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    none = F.lit(0).cast("long")
    rows = rows.unionByName(roots.select("conv_id", F.lit(0).alias("level"), none.alias("turn"), none.alias("c1"), none.alias("c2"), none.alias("words")))
    order = Window.partitionBy("conv_id").orderBy("level", F.col("turn").asc_nulls_first(), "c1", "c2")
    whole = Window.partitionBy("conv_id")
    so_far = whole.orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("depth", (F.row_number().over(order) - 1).cast("long")).withColumns(
        {"c1": F.xxhash64("depth", "c1"), "c2": F.xxhash64("depth", "c2")}
    )
    return placed.select(
        "conv_id", "depth", "c1", "c2",
        F.bit_xor("c1").over(so_far).alias("h1"), F.bit_xor("c2").over(so_far).alias("h2"),
        (F.sum("words").over(so_far) - F.col("words")).alias("before"),
        F.sum("words").over(whole).alias("total"), (F.count("*").over(whole) - 1).alias("length"),
    ).withColumns({"p1": F.col("h1").bitwiseXOR(F.col("c1")), "p2": F.col("h2").bitwiseXOR(F.col("c2"))}).drop("c1", "c2")


def _cells(h1: pa.Array, h2: pa.Array, row: int, width_bits: int) -> np.ndarray:
    digest = h1.to_numpy().view(np.uint64) ^ mix(h2.to_numpy().view(np.uint64) + np.uint64(row + 1))
    return (mix(digest) >> np.uint64(64 - width_bits)).astype(np.int64)


def repeated_cells(digests: DataFrame, width_bits: int) -> np.ndarray:
    """A count-min sketch of how often each digest occurs, reduced to what is asked of it:
    a bit per counter that says whether it passed one. Tasks report the counters that they
    raised, never whole rows of them."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(SKETCH_ROWS):
                cells, n = np.unique(_cells(batch.column(0), batch.column(1), row, width_bits), return_counts=True)
                cells = np.repeat(cells, np.minimum(n, 2))
                parts, starts = np.unique(cells // PART, return_index=True)
                raised = [c.tobytes() for c in np.split((cells % PART).astype(np.uint16), starts[1:])] if len(cells) else []
                yield pa.RecordBatch.from_pydict({
                    "sketch_row": pa.array([row] * len(parts), pa.int32()), "part": pa.array(parts), "cells": pa.array(raised, pa.binary()),
                })

    def add(table: pa.Table) -> pa.Table:
        counters = np.zeros(PART, np.int64)
        for cells in table["cells"].to_pylist():
            counters += np.bincount(np.frombuffer(cells, np.uint16), minlength=PART)
        bits = np.packbits(counters > 1, bitorder="little").tobytes()
        return pa.table({"sketch_row": table["sketch_row"][:1], "part": table["part"][:1], "bits": pa.array([bits], pa.binary())})

    reports = digests.select("h1", "h2").mapInArrow(report, "sketch_row int, part long, cells binary")
    sums = reports.groupBy("sketch_row", "part").applyInArrow(add, "sketch_row int, part long, bits binary")
    repeated = np.zeros((SKETCH_ROWS, max(1 << width_bits, PART) // 8), np.uint8)
    for part in sums.toLocalIterator():
        at = part["part"] * PART // 8
        repeated[part["sketch_row"], at : at + PART // 8] = np.frombuffer(part["bits"], np.uint8)
    return repeated


def with_estimates(chains: DataFrame, repeated: np.ndarray, width_bits: int) -> DataFrame:
    """Add ``single`` and ``parent_single``: whether the sketch proves that no other
    conversation shares this prefix, or the one before it."""
    sketch = chains.sparkSession.sparkContext.broadcast(repeated)

    def proved_single(h1: pa.Array, h2: pa.Array) -> pa.Array:
        single = np.zeros(len(h1), bool)
        for row in range(SKETCH_ROWS):
            cells = _cells(h1, h2, row, width_bits)
            single |= sketch.value[row, cells >> 3] >> (cells & 7).astype(np.uint8) & 1 == 0
        return pa.array(single)

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            single = proved_single(batch["h1"], batch["h2"])
            parent = proved_single(batch["p1"], batch["p2"])
            yield pa.RecordBatch.from_arrays([*batch.columns, single, parent], names=[*batch.schema.names, "single", "parent_single"])

    schema = ", ".join(f"{name} {kind}" for name, kind in chains.dtypes)
    marked = chains.mapInArrow(estimate, f"{schema}, single boolean, parent_single boolean")
    return marked.withColumn("parent_single", F.col("parent_single") & (F.col("depth") > 0))


def joined_ids_hash(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` per digest: the hash of all its ``conv_id``, ascending and joined by
    commas. Ids are sorted and joined in ranges, so that one digest may have any number."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h1, h2, ids = (batch[c].to_numpy() for c in ("h1", "h2", "conv_id"))
            starts = np.flatnonzero(np.append(True, (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])))[: len(ids)]
            texts = [",".join(map(str, part.tolist())) for part in np.split(ids, starts[1:])] if len(ids) else []
            yield pa.RecordBatch.from_pydict({"h1": h1[starts], "h2": h2[starts], "first": ids[starts], "ids": pa.array(texts, pa.string())})

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                key = row["h1"], row["h2"]
                if key == current:
                    running.update(b"," + row["ids"].encode())
                    continue
                if current is not None:
                    done.append((*current, running.hexdigest()))
                current, running = key, sha256(row["ids"].encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["h1", "h2", "ends_sha256"])
        if current is not None:
            yield pa.RecordBatch.from_pydict({"h1": [current[0]], "h2": [current[1]], "ends_sha256": [running.hexdigest()]})

    sorted_ids = in_ranges(ends.select("h1", "h2", "conv_id"), [F.col("h1"), F.col("h2"), F.col("conv_id")]).drop("_range")
    joined = sorted_ids.mapInArrow(pieces, "h1 long, h2 long, first long, ids string")
    return joined.repartition("h1", "h2").sortWithinPartitions("h1", "h2", "first").mapInArrow(hashes, "h1 long, h2 long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included:
    ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes at or below it), ``saved_tokens`` (words
    that members repeat at or below it) and ``ends_sha256`` (hash of the sorted ids of the
    conversations that end there).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are ordered by ``turn``, null first, ties by content; repeated rows are turns of
    their own; a null role or text counts as empty. ``conversations`` may name further
    ``conv_id`` without any turn. Rows without an id are left out; without any conversation
    there is no row.
    """
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id")
    chains = stored(prefixes(turns, ids), "conversation-prefixes")
    width_bits = min(max(16, (8 * chains.count()).bit_length()), MAX_WIDTH_BITS)
    marked = with_estimates(chains, repeated_cells(chains, width_bits), width_bits)
    shared = marked.where("not single")

    # exact groups of what may be shared
    groups = stored(
        shared.groupBy("h1", "h2", "depth").agg(
            F.min("conv_id").alias("first"), F.count("*").alias("members"), F.max("length").alias("longest"), F.max("before").alias("before")
        ),
        "shared-prefixes",
    )
    # from where on each conversation stands for its chain, and whether a leaf ends it
    tails = marked.where("single and not parent_single")
    stands = (
        groups.select(F.col("first").alias("conv_id"), "depth", "before", (F.col("longest") == F.col("depth")).alias("leaf"))
        .unionByName(tails.select("conv_id", "depth", "before", F.lit(True).alias("leaf")))
        .groupBy("conv_id")
        .agg(F.min("depth").alias("since"), F.min("before").alias("since_before"), F.max("leaf").alias("leaf"))
    )
    depth = F.col("depth")
    since = F.coalesce("since", F.col("length") + 1)
    repeated = F.when(since > depth, F.coalesce("since_before", "total") - F.col("before")).otherwise(0)
    shared_nodes = (
        shared.join(stands, "conv_id", "left")
        .groupBy("h1", "h2", "depth")
        .agg(
            F.min("conv_id").alias("conv_id"), F.max("p1").alias("p1"), F.max("p2").alias("p2"),
            F.count("*").alias("n_convs"),
            F.count_if((F.col("length") > depth) & (since <= depth + 1)).alias("n_children"),
            F.count_if(F.coalesce("leaf", F.lit(False))).alias("n_leaves"),
            F.sum(repeated).alias("saved_tokens"),
        )
        .join(joined_ids_hash(shared.where("depth = length")), ["h1", "h2"], "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_CONVERSATIONS)))
    )

    def alone(rows: DataFrame) -> DataFrame:
        last = F.col("depth") == F.col("length")
        return rows.select(
            "conv_id", "depth", "p1", "p2", F.lit(1).cast("long").alias("n_convs"), F.when(last, 0).otherwise(1).cast("long").alias("n_children"),
            F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
            F.when(last, F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(F.lit(NO_CONVERSATIONS)).alias("ends_sha256"),
        )

    below = alone(marked.where("single and parent_single"))
    return with_parents(shared_nodes.drop("h1", "h2").unionByName(alone(tails)), groups).unionByName(
        below.drop("p1", "p2").withColumn("parent_conv_id", F.col("conv_id"))
    ).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def with_parents(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the smallest member of each node's parent. Children of busy nodes find it in a
    small broadcast table and are spread over all tasks in the join that serves the rest.
    A parent outside ``groups`` was proved single, so the node's own conversation is its
    only member, even if the sketch couldn't prove the node itself single."""
    parents = groups.select(F.col("h1").alias("p1"), F.col("h2").alias("p2"), (F.col("depth") + 1).alias("depth"), "first", "members")
    busy = parents.where(F.col("members") >= BUSY_MEMBERS).select("p1", "p2", "depth", F.col("first").alias("busy_first"))
    others = parents.select("p1", "p2", "depth", F.col("first").alias("other_first"), F.lit(0).cast("long").alias("spread"))
    spread = F.when(F.col("busy_first").isNull(), 0).otherwise(F.col("conv_id"))
    return (
        nodes.join(F.broadcast(busy), ["p1", "p2", "depth"], "left")
        .withColumn("spread", spread)
        .join(others, ["p1", "p2", "depth", "spread"], "left")
        .withColumn("parent_conv_id", F.coalesce("busy_first", "other_first", F.when(F.col("depth") > 0, F.col("conv_id"))))
        .drop("p1", "p2", "spread", "busy_first", "other_first")
    )
