"""Connected components of a link table that may be far larger than any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.store import stored

# Each round orders the nodes anew, so that no chain of links is long in every round.
_ORDERS = [0x5DEECE66D1234567, 0x2545F4914F6CDD1D, 0x1B873593CC9E2D51, 0x369DEA0F31A53F85]


def component_roots(links: DataFrame) -> DataFrame:
    """Give every linked node one node of its component as ``root``.

    ``links`` has long columns ``a`` and ``b``; direction and repeats do not matter. In
    each round every node moves to the first node, in that round's order, among itself
    and its neighbours; links between moved nodes go on to the next round until none is
    left. Minima are combined before shuffling, so a node with very many links is no
    bottleneck. An empty table gives an empty table.
    """
    moves = []
    while not links.isEmpty():
        order = F.lit(_ORDERS[len(moves) % len(_ORDERS)])
        both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
        move = stored(
            both.groupBy(F.col("a").alias("node"))
            .agg(F.min(F.col("b").bitwiseXOR(order)).alias("first"))
            .select("node", F.least("first", F.col("node").bitwiseXOR(order)).bitwiseXOR(order).alias("to")),
            "component-moves",
        )
        moves.append(move)
        left = move.select(F.col("node").alias("a"), F.col("to").alias("to_a"))
        right = move.select(F.col("node").alias("b"), F.col("to").alias("to_b"))
        links = stored(
            links.join(left, "a")
            .join(right, "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct(),
            "component-links",
        )
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = moves[0].select("node", F.col("to").alias("root"))
    for move in moves[1:]:
        step = move.select(F.col("node").alias("root"), "to")
        roots = roots.join(step, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
    return roots
