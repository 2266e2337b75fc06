"""A training mix in which every source has its share of words, dealt to output shards.

The documents of a source form a line in random but repeatable order, and the line is
repeated for sources that are to be read more than once. The mix takes the line's first
words up to the source's target, cut into blocks. How many blocks of each source a shard
gets follows the multivariate hypergeometric distribution, as if all blocks were shuffled
and dealt out: shards are the leaves of a binary tree, and each node's blocks are split at
random between its halves. Sources are leaves of a second tree, so that a split needs only
the totals beside one source's path. Every random number comes from a seed and its place in
both trees, so any task can redo its part and no task holds all sources or all shards.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.store import stored
from tidewater.operators.running import running_totals

BLOCK_WORDS = 4096
SHARD_WORDS = 1 << 22
MAX_BLOCKS = 500_000_000
SUBTREE_BLOCKS = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """Share ``share`` times all words among the sources by weight: ``source``,
    ``source_no`` from 0, ``source_size``, ``before`` (words of the sources before it) and
    ``target``.

    Sources are ordered by name, null last, and take the ``weights`` in turn. No target
    exceeds ``repeats`` times the source's size; what is over goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = running_totals(totals, [F.col("source").asc_nulls_last()], {"source_no": F.lit(1), "before": F.col("source_size")})
    weight = F.get(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") % len(weights)).cast("int"))
    sources = stored(
        ordered.withColumns({"source_no": F.col("source_no") - 1, "before": F.col("before") - F.col("source_size")}).withColumns(
            {"weight": weight, "most": (F.col("source_size") * repeats).cast("double")}
        ),
        "mix-sources",
    )
    everything = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:  # each step finds more sources that are full, or ends
        free = F.col("weight") * level < F.col("most")
        now_full, taken, weight_left = sources.agg(
            F.count(F.when(~free, 1)), F.coalesce(F.sum(F.when(~free, F.col("most"))), F.lit(0.0)), F.sum(F.when(free, F.col("weight")))
        ).first()
        if now_full == full:
            break
        full = now_full
        level = (everything - taken) / weight_left if weight_left else float("inf")
    return sources.select(
        "source", "source_no", "source_size", "before", F.least("most", F.col("weight") * level).alias("target")
    )


def _split(counts: list[int], number: int, node: int, seed: int) -> list[int]:
    """How many of a node's blocks go to its first half: of one source, and of the groups
    of sources beside its path."""
    half = (sum(counts) + 1) // 2
    first = [0] * len(counts)
    for level in range(len(counts) - 2, -1, -1):
        ours, beside = sum(counts[: level + 1]), counts[level + 1]
        is_right = number >> level & 1
        left, right = (beside, ours) if is_right else (ours, beside)
        if left and right:
            drawn = int(np.random.default_rng([seed, node, level, number >> level + 1]).hypergeometric(left, right, half))
        else:
            drawn = half if left else 0
        first[level + 1], half = (drawn, half - drawn) if is_right else (half - drawn, drawn)
    first[0] = half
    return first


def shard_quotas(blocks: int, beside: list[int], number: int, depth: int, top: int, part: int, seed: int) -> Iterator[tuple[int, int, int]]:
    """``(shard, first block, blocks)`` of one source for the shards below node ``part`` of
    tree level ``top``. ``beside`` are the blocks of the sources that join its path in the
    tree of sources, nearest first."""
    open_nodes = [(0, 0, 0, [blocks, *beside])]
    while open_nodes:
        level, index, begin, counts = open_nodes.pop()
        if not counts[0] or (index != part >> top - level if level < top else index >> level - top != part):
            continue
        if level == depth:
            yield index, begin, counts[0]
            continue
        first = _split(counts, number, 1 << level | index, seed)
        open_nodes.append((level + 1, 2 * index + 1, begin + first[0], [a - b for a, b in zip(counts, first)]))
        open_nodes.append((level + 1, 2 * index, begin, first))


def block_shards(sources: DataFrame, depth: int, seed: int) -> DataFrame:
    """Deal the ``blocks`` of every source to ``2 ** depth`` shards: one row per block
    (``source_no``, ``block``, ``shard``)."""
    levels = max(1, (max(sources.count(), 1) - 1).bit_length())
    paths = sources.select("source_no", "blocks", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level"))
    paths = paths.withColumn("node", F.expr("shiftright(source_no, level)"))
    groups = paths.groupBy("level", F.col("node").bitwiseXOR(F.lit(1)).alias("node")).agg(F.sum("blocks").alias("beside"))
    top = F.least(F.lit(depth), F.ceil(F.log2(F.col("blocks") / SUBTREE_BLOCKS + 1))).cast("int")
    tasks = (
        paths.join(groups, ["level", "node"], "left")
        .groupBy("source_no", "blocks")
        .agg(F.array_sort(F.collect_list(F.struct("level", F.coalesce("beside", F.lit(0)).alias("n"))))["n"].alias("beside"))
        .withColumn("top", top)
        .withColumn("part", F.explode(F.sequence(F.lit(0), (F.pow(F.lit(2), "top") - 1).cast("int"))))
    )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                number = row["source_no"]
                ranges = list(shard_quotas(row["blocks"], row["beside"], number, depth, row["top"], row["part"], seed))
                if ranges:
                    shard, first, n = zip(*ranges)
                    yield pa.RecordBatch.from_pydict({"source_no": [number] * len(shard), "shard": shard, "first": first, "n": n})

    dealt = tasks.mapInArrow(deal, "source_no long, shard long, first long, n long")
    return dealt.select("source_no", "shard", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("block"))


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    repeats: int = 2,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = 17,
) -> DataFrame:
    """Decide how often, and for which shards, each document is taken.

    Takes ``doc_id``, ``source`` and ``text``; other columns are ignored. Returns one row
    per document: ``number`` (its own), ``doc_id``, ``source``, ``size`` (words), ``version``
    (a hash of the text), ``source_size``, ``target`` (of its source), ``taken`` (words, repeats counted)
    and ``draws``, an array of ``shard``, ``copy`` and ``words``. Each source gives its
    target to the word, for which at most one document per source is cut. Null ids and
    sources count as values, repeated rows are documents of their own, a null or empty text
    has no words and is never drawn, and an empty table gives an empty table.
    """
    sizes = stored(
        docs.select(
            "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64("text").alias("version"),
        ),
        "mix-sizes",
    )
    sources = source_targets(sizes, weights, share, repeats).withColumn("words", F.round("target").cast("long"))
    words = sources.agg(F.sum("words")).first()[0] or 0
    block_words = max(block_words, words // MAX_BLOCKS)
    sources = stored(sources.withColumn("blocks", F.ceil(F.col("words") / block_words)), "mix-targets")
    depth = max(-(-words // shard_words) - 1, 0).bit_length()
    blocks = stored(block_shards(sources, depth, seed), "mix-blocks")

    order = [F.col("source").asc_nulls_last(), F.xxhash64(F.lit(seed), "doc_id", "version"), F.col("doc_id"), F.col("version")]
    line = running_totals(sizes, order, {"until": F.col("size"), "number": F.lit(1)})
    same = line["source"].eqNullSafe(sources["source"])
    mix = line.join(sources, same).drop(sources["source"]).withColumn("begin", F.col("until") - F.col("size") - F.col("before"))
    draws = []
    for copy in range(repeats):
        begin = F.col("begin") + copy * F.col("source_size")
        n = F.least("size", F.greatest(F.col("words") - begin, F.lit(0)))
        place = blocks.select("source_no", F.col("block").alias(f"block{copy}"), F.col("shard").alias(f"shard{copy}"))
        mix = mix.withColumn(f"block{copy}", F.floor(begin / block_words)).join(place, ["source_no", f"block{copy}"], "left")
        draws.append(F.struct(F.col(f"shard{copy}").alias("shard"), F.lit(copy).alias("copy"), n.alias("words")))
    drawn = F.filter(F.array(*draws), lambda d: d["shard"].isNotNull() & (d["words"] > 0))
    return mix.select(
        "number", "doc_id", "source", "size", "version", "source_size", "target", drawn.alias("draws")
    ).withColumn("taken", F.aggregate("draws", F.lit(0).cast("long"), lambda total, d: total + d["words"]))


def first_words(text: str, n: Column) -> Column:
    """The text up to the end of its ``n``-th word."""
    words_and_space = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(words_and_space, F.lit(1), n.cast("int")), "")


def dealt_texts(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """Deal the texts to their shards as ``plan`` (of :func:`plan_mix`, for the same ``docs``)
    says, and put every shard in random order: ``shard``, ``place`` in it, ``number`` (of the
    document in the plan), ``doc_id``, ``source`` and ``text``, a row each time a document is
    taken."""
    # A struct isn't null itself, so null ids and sources find their texts too. Both sides need
    # the same type, down to a version that can't be null, or the texts are shuffled again.
    key = F.struct("doc_id", "source", F.coalesce("version", F.lit(0).cast("long")).alias("version")).alias("key")
    draws = plan.where("taken > 0").select(key, "number", "size", "draws")
    texts = docs.select("doc_id", "source", "text", F.xxhash64("text").alias("version")).select(key, "text")
    taken = texts.repartition("key").dropDuplicates(["key"]).join(draws, "key").select(
        "key.*", "number", "size", "text", F.explode("draws").alias("draw")
    )
    order = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed), "copy", "doc_id", "version"), "doc_id", "version", "copy")
    words = F.col("draw.words")
    return taken.select(
        "draw.shard", "draw.copy", "number", "doc_id", "source", "version",
        F.when(words < F.col("size"), first_words("text", words)).otherwise(F.col("text")).alias("text"),
    ).select("shard", F.row_number().over(order).alias("place"), "number", "doc_id", "source", "text")


def mixed_documents(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The mix itself: ``shard``, ``place`` in it, ``doc_id``, ``source`` and ``text``, a
    row each time a document is taken. Every shard is in random order. Options and odd
    inputs are those of :func:`plan_mix`."""
    return dealt_texts(docs, plan_mix(docs, seed=seed, **options), seed).drop("number")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents, with sources that weigh 5, 2 and 1 in turn and half as many words
    again as all documents have, and tell for every document how many of its words the
    shards hold (``taken``) and where (``places``)."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    plan = stored(plan_mix(docs), "mix-plan")
    found = dealt_texts(docs, plan).groupBy("number").agg(
        F.sum(F.regexp_count("text", F.lit(WORD))).alias("taken"), F.array_sort(F.collect_list(F.struct("shard", "place"))).alias("places")
    )
    return plan.drop("taken").join(found, "number", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "draws",
        F.coalesce("places", F.array()).alias("places"),
    )
