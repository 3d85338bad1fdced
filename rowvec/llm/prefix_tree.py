"""The tree of shared openings: one node for each distinct beginning of the conversations.

Turns stand in columns by their position, ``WIDTH`` of them to a row, and a SQL
``ROLLUP`` over these columns counts all beginnings at once. A longer conversation goes
on in further rows, which are grouped by the beginning that they follow. That is known
by a digest of all earlier turns, so any length takes the same two passes.

Figures of a subtree need no walk through the tree. Every node belongs to the smallest
conversation in it, so a conversation owns the end of its path, from where it leaves all
smaller ones. What lies before is shared. Sums over the members of a node then give
the sums over its subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowvec.llm.common import text_workers
from rowvec.operators.ordering import BLOCK, with_blocks
from rowvec.session import cut_lineage

WIDTH = 8  # turns in a row
PIECE = 4096  # width of the ranges of ids that are listed together


def add_earlier(df: DataFrame, key: str, order: Sequence[str], sums: dict[str, Column],
                xors: dict[str, Column] | None = None) -> DataFrame:
    """Adds sums and exclusive-ors over the earlier rows of the same ``key``; 0 for its first row.

    Rows are dealt by ranges of (``key``, ``order``), so a key with very many rows spreads
    over several blocks. Each block takes over the totals of the key that the one before
    it ends with.
    """
    steps = {n: (F.sum, lambda a, b: a + b, c) for n, c in sums.items()}
    steps |= {n: (F.bit_xor, lambda a, b: a.bitwiseXOR(b), c) for n, c in (xors or {}).items()}
    zero = F.lit(0).cast("long")
    blocked = with_blocks(df, [F.col(key), *map(F.col, order)])
    before = Window.partitionBy(BLOCK, key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = blocked.withColumns({n: F.coalesce(total(c).over(before), zero) for n, (total, _, c) in steps.items()})
    ends = (blocked.groupBy(BLOCK, key).agg(*[total(c).alias(n) for n, (total, _, c) in steps.items()])
            .groupBy(BLOCK).agg(F.max(F.struct(F.col(key).alias("key"), *steps)).alias("end")))  # a row per block
    so_far = Window.partitionBy("end.key").orderBy(BLOCK)
    ends = ends.select(BLOCK, F.struct("end.key", *[total(F.col("end")[n]).over(so_far).alias(n)
                                                    for n, (total, _, _) in steps.items()]).alias("end"))
    carried = ends.select(BLOCK, F.lag("end").over(Window.orderBy(BLOCK)).alias("_carried"))
    goes_on = F.col("_carried.key") == F.col(key)
    return within.join(F.broadcast(carried), BLOCK).withColumns({
        n: both(F.col(n), F.when(goes_on, F.col("_carried")[n]).otherwise(zero)) for n, (_, both, _) in steps.items()
    }).drop(BLOCK, "_carried")


def _in_columns(turns: DataFrame) -> DataFrame:
    """Rows of ``WIDTH`` turns: ``conv``, ``part``, turns ``t0`` and so on, and what came before.

    A turn is two hashes (``p``, ``q``) of its position, role and text, and its length.
    Exclusive-ors of such hashes stand for a whole beginning.
    """
    placed = add_earlier(turns, "conv", ["turn", "p", "q"], {"at": F.lit(1)}).select(
        "conv", (F.col("at") / WIDTH).cast("int").alias("part"), (F.col("at") % WIDTH).alias("slot"),
        F.struct(F.xxhash64("at", "p", "q").alias("p"), F.xxhash64("q", "p", "at").alias("q"), "chars").alias("t"))
    rows = placed.groupBy("conv", "part").agg(
        *[F.max(F.when(F.col("slot") == k, F.col("t"))).alias(f"t{k}") for k in range(WIDTH)],
        F.bit_xor("t.p").alias("p"), F.bit_xor("t.q").alias("q"), F.sum("t.chars").alias("chars"))
    return add_earlier(rows, "conv", ["part"], {"chars_before": F.col("chars")},
                       {"p_before": F.col("p"), "q_before": F.col("q")})


def _roll_up(rows: DataFrame, figures: str) -> DataFrame:
    """All beginnings, with ``figures`` over the conversations that have them.

    ``p`` and ``q`` name a node, ``above_p`` and ``above_q`` its parent. ``chars`` is the length
    of its last turn, ``chars_before`` that of all turns before.
    """
    slots = [f"t{k}" for k in range(WIDTH)]
    start = "part, chars_before, p_before, q_before"
    nodes = rows.sparkSession.sql(
        f"SELECT {start}, {', '.join(slots)}, {WIDTH} - bit_count(grouping_id()) AS level, {figures} "
        f"FROM {{rows}} GROUP BY {start}, ROLLUP({', '.join(slots)})", rows=rows)
    nodes = nodes.withColumn("last", F.when(F.col("level") > 0, F.get(F.array(*slots), F.col("level") - 1)))
    zero = F.lit(0).cast("long")

    def over_turns(field: str) -> list[Column]:
        return [F.coalesce(F.col(s)[field], zero) for s in slots]

    def digest(field: str) -> Column:
        out = F.col(f"{field}_before")
        for value in over_turns(field):
            out = out.bitwiseXOR(value)
        return out

    chars = F.coalesce(F.col("last.chars"), zero)
    return (
        # Shorter conversations leave slots empty, and a row's start is the node that the row before ends with.
        nodes.where(F.col("last").isNotNull() | ((F.col("level") == 0) & (F.col("part") == 0)))
        .withColumns({"p": digest("p"), "q": digest("q"), "depth": (F.col("part") * WIDTH + F.col("level")).cast("long"),
                      "chars": chars, "chars_before": F.col("chars_before") + sum(over_turns("chars")) - chars})
        .withColumns({"above_p": F.col("p").bitwiseXOR(F.col("last.p")), "above_q": F.col("q").bitwiseXOR(F.col("last.q"))})
        .drop("part", "p_before", "q_before", "level", "last", *slots)
    )


def _digest_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's ids, joined by commas, from pieces in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for p, q, ids in zip(batch["p"], batch["q"], batch["ids"]):
            if node == (p, q):
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (p, q), hashlib.sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=["p", "q", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["p", "q", "ends_sha256"])


def prefix_tree(
    turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
    role: str = "role", text: str = "text",
) -> DataFrame:
    """One row for each distinct sequence of turns (role and text) that conversations begin with.

    The root stands for no turns at all. Returns ``conv_id``, the smallest id among the
    members, which are the conversations that begin so; ``depth``, the number of turns;
    ``parent_conv_id`` (null for the root); ``n_convs``, the number of members; ``n_children``;
    ``n_leaves``, how many nodes of the subtree have no child; ``saved_tokens``, how many
    characters of the subtree need not be read again if each node is read once; and
    ``ends_sha256``, a digest of the ids of members without further turns (ascending,
    joined by commas).

    Ids are whole numbers. Turns are ordered by ``turn``, those without a number first, ties by
    a hash of role and text; repeated rows are turns of their own. Null roles and texts
    count as empty. Turns without an id belong to no conversation and are left out.
    ``conversations`` may list further ids in ``conv_id``: those without turns are members of the root.
    Other columns are ignored. Empty tables give no rows.
    """
    text_workers(turns.sparkSession)
    said = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    known = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv"), F.col(turn).alias("turn"), F.xxhash64(*said).alias("p"),
        F.xxhash64(*reversed(said)).alias("q"), F.length(said[1]).cast("long").alias("chars"))
    rows = _in_columns(known)
    if conversations is not None:
        ids = conversations.select(F.col(conv_id).alias("conv")).where("conv IS NOT NULL").distinct()
        silent = ids.join(known.select("conv").distinct(), "conv", "left_anti")
        silent = silent.withColumns({c: F.lit(0) for c in ("part", "p", "q", "chars", "chars_before", "p_before", "q_before")})
        rows = rows.unionByName(silent, allowMissingColumns=True)
    rows = cut_lineage(rows)

    # Who owns which nodes.
    nodes = cut_lineage(_roll_up(rows, "min(conv) AS conv_id").select("conv_id", "p", "q", "above_p", "above_q", "chars"))
    children = cut_lineage(nodes.where("above_p IS NOT NULL").groupBy(F.col("above_p").alias("p"), F.col("above_q").alias("q"))
                           .agg(F.count(F.lit(1)).alias("n_children")))
    owned = nodes.join(children, ["p", "q"], "left").groupBy(F.col("conv_id").alias("conv")).agg(
        F.sum("chars").alias("owned"), F.max(F.col("n_children").isNull().cast("long")).alias("leaf"))
    whole = rows.groupBy("conv").agg(F.sum("chars").alias("chars"), F.bit_xor("p").alias("end_p"), F.bit_xor("q").alias("end_q"))
    facts = cut_lineage(whole.join(owned, "conv", "left").select(
        "conv", "end_p", "end_q", (F.col("chars") - F.coalesce("owned", F.lit(0))).alias("shared"),
        F.coalesce("leaf", F.lit(0)).alias("leaf")))

    # Ids are joined in pieces first, so that a node where very many conversations end is read as few long rows.
    pieces = (facts.groupBy(F.col("end_p").alias("p"), F.col("end_q").alias("q"), F.floor(F.col("conv") / PIECE).alias("piece"))
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv")), lambda c: c.cast("string")), ",").alias("ids")))
    ends = (pieces.repartition("p", "q").sortWithinPartitions("p", "q", "piece").select("p", "q", "ids")
            .mapInPandas(_digest_ids, "p long, q long, ends_sha256 string"))

    full = _roll_up(
        rows.join(facts.select("conv", "shared", "leaf"), "conv"),
        "min(conv) AS conv_id, count(*) AS n_convs, sum(leaf) AS n_leaves, sum(shared) - min_by(shared, conv) AS shared")
    parents = nodes.select(F.col("conv_id").alias("parent_conv_id"), F.col("p").alias("above_p"), F.col("q").alias("above_q"))
    return (
        full.join(parents, ["above_p", "above_q"], "left").join(children, ["p", "q"], "left").join(ends, ["p", "q"], "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
                "n_leaves", (F.col("shared") - (F.col("n_convs") - 1) * F.col("chars_before")).alias("saved_tokens"),
                F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
    )
