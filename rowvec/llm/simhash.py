"""Near-duplicate documents by SimHash, compared exactly in tiles.

A fingerprint has one bit for each bit of the shingle hashes, set where over half
of the hashes set it. Two fingerprints within ``radius`` bits of each other are
linked, and linked fingerprints form a class.

Distinct fingerprints are laid out in tiles by population count, taken over
each quarter of the fingerprint. If two fingerprints differ in ``radius`` bits at
most, so do their counts, and tile pairs further apart are never compared. The
remaining pairs are compared in full with exclusive-or and bit counts. A pair of
tiles yields links enough to connect what it connects, not every linked pair.

Comparisons grow with the square of the number of distinct fingerprints, with
about 1 % of all pairs compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowvec.llm.common import free_names, text_workers
from rowvec.operators.components import connected_components
from rowvec.session import cut_lineage

TILE = 2048  # fingerprints in a tile, about
BLOCK = 1 << 15  # shingles hashed at once
QUARTERS = 4
COMMON = 1000  # fingerprints with more than this part of all documents are at most as many
BASE = 32  # above the largest population count plus any radius used


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a text as a signed 64-bit number; 0 for a text without words.

    A to Z are lower-cased, words are runs without ASCII white space, and a text
    of fewer than ``shingle`` words is one shingle. Repeated shingles count
    each time. Hashes are XXH64 with seed 42.
    """
    import xxhash

    words = (text or b"").lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    total = len(words) - shingle + 1
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, total, BLOCK):
        part = words[at: min(at + BLOCK, total) + shingle - 1]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42)
                           for s in zip(*(part[k:] for k in range(shingle)))], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def link_tiles(a: np.ndarray, b: np.ndarray | None, radius: int) -> list[tuple[int, int]]:
    """Links that connect what pairs within ``radius`` bits connect.

    Compares ``a`` with ``b``, or with itself where ``b`` is None.
    """
    nodes = a if b is None else np.concatenate([a, b])
    against, shift = (a, 0) if b is None else (b, len(a))
    label = np.arange(len(nodes))
    for at in range(0, len(a), 256):
        near = np.bitwise_count(a[at: at + 256, None] ^ against[None, :]) <= radius
        if b is None:
            near[np.arange(len(near)), at + np.arange(len(near))] = False
        for i in np.flatnonzero(near.any(axis=1)):
            old = np.unique(np.append(label[np.flatnonzero(near[i]) + shift], label[at + i]))
            if len(old) > 1:
                label[np.isin(label, old)] = old[0]
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return list(zip(nodes[moved].view(np.int64).tolist(), nodes[label[moved]].view(np.int64).tolist()))


def linked_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fp`` within ``radius`` bits."""
    if not 0 <= radius < BASE - 64 // QUARTERS:
        raise ValueError(f"radius must be from 0 to {BASE - 64 // QUARTERS - 1}")
    width = 64 // QUARTERS
    count = lambda k: F.bit_count(F.shiftrightunsigned("fp", k * width).bitwiseAND(F.lit((1 << width) - 1)))
    placed = prints.select("fp", sum(count(k) * BASE**k for k in range(QUARTERS)).cast("long").alias("key"))
    sizes = placed.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("parts"))
    tiles = cut_lineage(
        placed.join(sizes, "key")
        .groupBy("key", F.pmod(F.xxhash64("fp"), F.col("parts")).alias("part"))
        .agg(F.collect_list("fp").alias("fps")))
    # Each pair of tiles is met once: from the one whose key is smaller.
    steps = sorted({sum(d * BASE**k for k, d in enumerate(v))
                    for v in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, v)) <= radius})
    steps = F.array(*[F.lit(s) for s in steps if s >= 0])
    left = tiles.select(F.explode(F.transform(steps, lambda s: F.col("key") + s)).alias("near"),
                        F.col("key").alias("own"), F.col("part").alias("own_part"), F.col("fps").alias("a"))
    once = (F.col("own") < F.col("key")) | (F.col("own_part") <= F.col("part"))
    pairs = left.join(tiles, (F.col("near") == F.col("key")) & once)
    same = (F.col("own") == F.col("key")) & (F.col("own_part") == F.col("part"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = []
            for a, b in zip(batch["a"], batch["b"]):
                links += link_tiles(np.asarray(a, np.int64).view(np.uint64),
                                    None if b is None else np.asarray(b, np.int64).view(np.uint64), radius)
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return pairs.select("a", F.when(~same, F.col("fps")).alias("b")).mapInPandas(compare, "a long, b long")


def near_duplicate_classes(
    docs: DataFrame, shingle: int = 3, radius: int = 2, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``fp`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links; it is null where no
    document of the class has an id. Null texts count as empty, and all texts
    without words share fingerprint 0. ``text_hash`` (64 bits) tells apart rows
    that share an id. Other columns are left out. Empty tables give no rows.
    """
    text_workers(docs.sparkSession)

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    marked = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                                     simhash(F.col(text).cast("binary")).alias("fp")))
    prints = cut_lineage(marked.groupBy("fp").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")))
    classes = cut_lineage(connected_components(linked_fingerprints(prints, radius), "a", "b"))
    linked = prints.join(classes, prints.fp == classes.node)
    least = linked.groupBy("component").agg(F.min("first").alias("least"))
    of_print = cut_lineage(
        prints.join(classes.join(least, "component"), prints.fp == classes.node, "left")
        .select("fp", "n", F.coalesce("least", "first").alias("component_id"), F.coalesce("component", "fp").alias("class"))
    )
    # Copies of one text may be very many, so they stay where they are; only the others are dealt by fingerprint.
    limit = (prints.agg(F.sum("n")).first()[0] or 0) / COMMON
    common = F.broadcast(of_print.where(F.col("n") > limit))
    others = marked.join(common.select("fp"), "fp", "left_anti").join(of_print.where(F.col("n") <= limit), "fp")
    return marked.join(common, "fp").unionByName(others).select("doc_id", "text_hash", "fp", "component_id", "class")


def keep_one_of_each(docs: DataFrame, classes: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` without near copies: the document of smallest id of each class.

    Where that id is repeated, one of its rows stays. Documents without an id
    stand behind those with one.
    """
    chosen = classes.groupBy("class").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("anonymous"), F.col("doc_id"), F.col("text_hash"))).alias("one"))
    key, number = free_names(docs, "_key", "_number")
    as_key = lambda i, h: F.struct(F.coalesce(i.cast("string"), F.lit("")), h)
    chosen = chosen.select(as_key(F.col("one.doc_id"), F.col("one.text_hash")).alias(key))

    return (docs.withColumn(key, as_key(F.col(doc_id), F.xxhash64(text)))
            .join(chosen, key, "left_semi")
            .withColumn(number, F.row_number().over(Window.partitionBy(key).orderBy(F.lit(1))))
            .where(F.col(number) == 1).drop(key, number))
