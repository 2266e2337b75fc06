"""Chat transcripts for training, from logs that save a conversation again after each turn.

Such logs hold every conversation as a series of growing snapshots. Each turn is hashed
with its position, and hashes are combined along the conversation, which gives a hash of
every prefix. A conversation whose full hash is a proper prefix of another is a snapshot
of a longer one and is dropped by an anti-join; of equal conversations the one with the
smallest id stays. Only hashes are compared; texts move once, for rendering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BEGIN, END = "<|im_start|>", "<|im_end|>"


def conversation_prefixes(conversations: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id``, ``place`` from 1, ``n_turns`` and ``prefix``, a
    128-bit hash of all turns up to this one."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("c1"), F.xxhash64(F.lit(1), text, role).alias("c2")
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "c1", "c2")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.withColumn("place", F.row_number().over(order)).select(
        "*", F.xxhash64("place", "c1").alias("h1"), F.xxhash64("place", "c2").alias("h2")
    )
    return placed.select(
        "conv_id",
        "place",
        F.count("*").over(Window.partitionBy("conv_id")).alias("n_turns"),
        F.struct(F.bit_xor("h1").over(so_far).alias("h1"), F.bit_xor("h2").over(so_far).alias("h2")).alias("prefix"),
    )


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``n_copies`` (equal conversations, itself included) of
    the conversations that no longer one begins with."""
    prefixes = conversation_prefixes(conversations)
    whole = (
        prefixes.where("place = n_turns")
        .groupBy("prefix", "place")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    )
    grown = prefixes.where("place < n_turns").select("prefix", "place").distinct()
    return whole.join(grown, ["prefix", "place"], "left_anti").select(
        "conv_id", F.col("place").cast("long").alias("n_turns"), "n_copies"
    )


def render_turn(role: Column, text: Column) -> Column:
    """One turn between markers. Markers inside a role or text are broken up, and line ends
    in a role become spaces, so that neither can open or close a turn."""

    def safe(value: Column) -> Column:
        return F.replace(F.replace(value, F.lit("<|"), F.lit("< |")), F.lit("|>"), F.lit("| >"))

    name = F.coalesce(F.nullif(role, F.lit("")), F.lit("user"))
    return F.concat(
        F.lit(BEGIN), safe(F.regexp_replace(name, r"[\r\n]+", " ")), F.lit("\n"), safe(F.coalesce(text, F.lit(""))), F.lit(END + "\n")
    )


def format_chats(conversations: DataFrame) -> DataFrame:
    """Render every maximal conversation: ``conv_id``, ``n_turns``, ``n_copies`` and
    ``chat``.

    Takes one row per turn (``conv_id``, ``turn``, ``role``, ``text``). Turns are ordered
    by ``turn``, nulls last, ties by role and text; repeated rows are turns of their own.
    A missing or empty role is written as ``user`` and a missing text as empty. Rows without a
    conversation id are left out; other columns are ignored; an empty table gives an
    empty table.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").join(maximal_conversations(conversations), "conv_id")
    rendered = F.struct(
        F.col("turn").isNull().alias("last"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        render_turn(F.col("role"), F.col("text")).alias("line"),
    )
    return turns.groupBy("conv_id", "n_turns", "n_copies").agg(
        F.array_join(F.array_sort(F.collect_list(rendered))["line"], "").alias("chat")
    )


def conversation_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training transcripts of all logged conversations, snapshots collapsed."""
    return format_chats(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
