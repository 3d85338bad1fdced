"""Mix text sources to target weights by systematic sampling.

Every document of a source is expected equally often: target words divided by
the source's words. Those expectations are added up along the source's documents
in order of size, one random offset per source is added, and a document is
emitted once for each whole number that the sum crosses. Because neighbours in
that order are alike in size, the emitted words come close to the target.

The running sum is built from blocks (source, size class, salt), so no source,
however large, is numbered by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowvec.llm.common import free_names
from rowvec.session import cut_lineage

SALTS = 256
CLASSES_PER_DOUBLING = 8


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """Add ``target`` to a table of one row per source (``key``, ``total``).

    Sources weigh ``weights`` in turn, in order of ``key``, and share ``share``
    times all words. No target passes ``max_repeats`` times its source's words;
    what is cut off is shared by the others by weight until all fit.
    """
    in_order = Window.orderBy("key")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    everywhere = Window.partitionBy()
    # Sources reach their limit in order of limit per weight. The level is the
    # words per unit of weight that those below their limit receive.
    filling = Window.orderBy("ratio", "key")
    so_far = filling.rowsBetween(Window.unboundedPreceding, -1)
    staged = (
        totals.withColumn("w", weight)
        .withColumn("cap", F.col("total") * F.lit(float(max_repeats)))
        .withColumn("ratio", F.col("cap") / F.col("w"))
        .withColumn("pool", F.sum("total").over(everywhere) * F.lit(float(share)))
        .withColumn("level", (F.col("pool") - F.coalesce(F.sum("cap").over(so_far), F.lit(0.0)))
                    / (F.sum("w").over(everywhere) - F.coalesce(F.sum("w").over(so_far), F.lit(0.0))))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "key", "level")))
                    .over(everywhere)["level"])
    )
    target = F.when(F.col("level").isNull(), F.col("cap")).otherwise(F.least("cap", F.col("level") * F.col("w")))
    return staged.select("key", "total", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    size: Column,
    source: str = "source",
    tie: str = "doc_id",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every document.

    ``copies`` says how often the mix takes the document (0 leaves it out);
    :func:`emit_copies` repeats the rows accordingly. Null sources form a source
    of their own, ordered last. Texts of size 0 are taken at their source's rate
    too. Columns of the input with one of the four names are replaced. An empty
    table gives an empty result. Equal rows may swap their copies, which no
    result can show; otherwise reruns agree.
    """
    key, cls, salt, words, tied = free_names(docs, "_key", "_class", "_salt", "_words", "_tie")
    block = [key, cls, salt]
    sized = (
        docs.withColumn(words, size.cast("long"))
        .withColumn(key, F.coalesce(F.concat(F.lit("1"), F.col(source).cast("string")), F.lit("2")))
        .withColumn(cls, F.floor(F.log2(F.col(words) + 1) * CLASSES_PER_DOUBLING).cast("int"))
        .withColumn(tied, F.xxhash64(F.lit(seed), F.col(tie)))
        .withColumn(salt, F.pmod(F.col(tied), F.lit(SALTS)).cast("int"))
    )
    # Written once, as several sums build on it and texts are slow to measure.
    blocks = cut_lineage(sized.groupBy(F.col(key).alias("key"), F.col(cls).alias("cls"), F.col(salt).alias("salt"))
                         .agg(F.count(F.lit(1)).alias("n"), F.sum(words).alias("words")))
    classes = blocks.groupBy("key", "cls").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    targets = source_targets(classes.groupBy("key").agg(F.sum("words").alias("total")), weights, share, max_repeats)
    starts = (
        classes.withColumn("start", before(Window.partitionBy("key").orderBy("cls"))).select("key", "cls", "start")
        .join(targets, "key")
    )
    offsets = (
        blocks.withColumn("within", before(Window.partitionBy("key", "cls").orderBy("salt")))
        .join(starts, ["key", "cls"])
        .select(
            F.col("key").alias(key), F.col("cls").alias(cls), F.col("salt").alias(salt),
            F.struct(
                (F.col("start") + F.col("within")).alias("first"), "total", "target",
                F.when(F.col("total") > 0, F.col("target") / F.col("total")).otherwise(F.lit(0.0)).alias("rate"),
                (F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(1_000_003)) / F.lit(1_000_003.0)).alias("offset"),
            ).alias("_plan"))
    )
    plan, rank = free_names(docs, "_plan", "_rank")
    ranked = sized.withColumn(rank, F.row_number().over(Window.partitionBy(*block).orderBy(words, tied)))
    joined = ranked.join(offsets.withColumnRenamed("_plan", plan), block)
    crossed = lambda back: F.floor(F.col(plan)["rate"] * (F.col(plan)["first"] + F.col(rank) - back) + F.col(plan)["offset"])
    added = {"size": F.col(words), "source_size": F.col(plan)["total"], "target": F.col(plan)["target"],
             "copies": (crossed(0) - crossed(1)).cast("long")}
    kept = [c for c in docs.columns if c.lower() not in added]
    return joined.select(*kept, *[c.alias(n) for n, c in added.items()])


def emit_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and drop that column."""
    taken = mixed.where("copies > 0")
    (number,) = free_names(mixed, "_copy")
    return taken.withColumn(number, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop(number, "copies")
