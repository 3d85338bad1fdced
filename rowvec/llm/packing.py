"""Pack documents into shards that are balanced in bytes, tokens and rows at once.

Documents with equal texts form a group and share a shard. Groups are gathered
into cells: a large group is a cell of its own, the others fall into a fixed
number of cells by hash. Cells are placed one after another, largest first, into
the shard whose remaining capacity has the highest dot product with the cell's
size. Only a group larger than a whole shard is split.

The cells are a summary of bounded length (see ``SMALL_CELLS`` and
``LARGE_SHARE``), so the placement itself runs on the driver; documents never do.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowvec.llm.common import free_names, word_count
from rowvec.session import cut_lineage

SMALL_CELLS = 8192  # cells for groups that are small against a shard
LARGE_SHARE = 16  # a group above 1/16 of a shard is a cell of its own
SALTS = 1024  # finest split of one group
# How much bytes, tokens and rows weigh in the dot product. Where all three cannot be
# level, as with many copies of a short text, rows give way.
WEIGHTS = np.array([8.0, 8.0, 1.0])


def place(cells: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each cell; ``cells`` has a row (bytes, tokens, rows) per cell."""
    capacity = np.maximum(cells.sum(axis=0) / shards, 1e-9)
    sizes = cells / capacity
    residual = np.ones((shards, cells.shape[1]))
    out = np.zeros(len(cells), dtype=np.int64)
    for i in np.lexsort((np.arange(len(cells)), -sizes.max(axis=1))):
        out[i] = int(np.argmax(residual @ (WEIGHTS * sizes[i])))
        residual[out[i]] -= sizes[i]
    return out


def pack_shards(docs: DataFrame, shards: int = 40, text: str = "text", tie: str = "doc_id") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in its shard).

    A document's size is the UTF-8 bytes of its text plus 16 for its record
    header. Null texts form one group. Input columns named ``shard`` or ``slot``
    are replaced. An empty table gives an empty result. Reruns agree, but for
    rows that are equal in text and ``tie``, which may swap slots.
    """
    spark = docs.sparkSession
    group, salt, bulk, parts, home, piece = free_names(docs, "_group", "_salt", "_bytes", "_parts", "_home", "_piece")
    keyed = (docs.withColumn(group, F.xxhash64(text))
             .withColumn(salt, F.pmod(F.xxhash64(tie, group), F.lit(SALTS)).cast("int")))
    amounts = ["bytes", "tokens", "rows"]
    pieces = cut_lineage(
        keyed.groupBy(F.col(group).alias("group"), F.col(salt).alias("salt"))
        .agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 16).alias("bytes"),
             F.sum(word_count(F.col(text))).alias("tokens"), F.count(F.lit(1)).alias("rows")))
    totals = pieces.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in amounts]).first()
    shares = F.greatest(*[F.sum(c) * shards / F.lit(float(max(totals[c], 1))) for c in amounts])
    # A group's pieces are numbered apart so that no task ranks much more than 1/16 of a shard.
    large = (pieces.groupBy("group").agg(shares.alias("share")).where(F.col("share") > 1 / LARGE_SHARE)
             .select("group", "share", F.least(F.lit(SALTS), F.pow(2, F.ceil(F.log2(F.col("share") * LARGE_SHARE))))
                     .cast("int").alias("parts")))
    large = cut_lineage(large)  # at most 3 * 16 * shards rows

    home_of = lambda g, p: F.when(F.col(p).isNull(), F.lit(0)).otherwise(F.col(g))
    piece_of = lambda g, p, s: F.when(F.col(p).isNull(), SALTS + F.pmod(F.col(g), F.lit(SMALL_CELLS))) \
        .otherwise(F.pmod(F.col(s), F.col(p))).cast("int")
    cells = (pieces.join(F.broadcast(large), "group", "left")
             .groupBy(home_of("group", "parts").alias("home"), piece_of("group", "parts", "salt").alias("piece"))
             .agg(F.max("share").alias("share"), *[F.sum(c).alias(c) for c in amounts])
             .orderBy("home", "piece").collect())

    # Pieces of a group that fits into a shard are placed together.
    units: dict[tuple, int] = {}
    unit = [units.setdefault((c.home, None if c.share and c.share <= 1 else c.piece), len(units)) for c in cells]
    sizes = np.zeros((len(units), 3))
    np.add.at(sizes, unit, np.array([[c.bytes, c.tokens, c.rows] for c in cells], dtype=float).reshape(-1, 3))
    chosen = place(sizes, shards)
    filled = [0] * shards
    plan = []
    for c, u in zip(cells, unit):
        shard = int(chosen[u])
        plan.append((c.home, c.piece, shard, filled[shard]))
        filled[shard] += c.rows
    start, rank, shard = free_names(docs, "_start", "_rank", "_shard")
    placed = spark.createDataFrame(plan, f"`{home}` long, `{piece}` int, `{shard}` int, `{start}` long")

    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    return (
        keyed.join(F.broadcast(large.select(F.col("group").alias(group), F.col("parts").alias(parts))), group, "left")
        .withColumn(home, home_of(group, parts)).withColumn(piece, piece_of(group, parts, salt))
        .withColumn(rank, F.row_number().over(Window.partitionBy(home, piece).orderBy(tie, group)))
        .join(F.broadcast(placed), [home, piece])
        .select(*kept, F.col(shard).alias("shard"), (F.col(start) + F.col(rank) - 1).alias("slot"))
    )
