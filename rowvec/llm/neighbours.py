"""Approximate nearest neighbours by collision counting.

Vectors are projected onto random directions, and each projection is kept as a
sorted array. A query opens a window around its own value in every array; a
vector collides with the query once for each window that holds it. Windows widen
step by step, which re-hashes into wider buckets without building new tables,
until enough vectors collide in most of the arrays. Those are verified with exact
inner products in double precision.

Inner products are turned into distances by one more coordinate that brings all
vectors to equal length. Rows are cut into blocks of bounded size, each query tile
meets each block, and only the best few of each meeting are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowvec.llm.common import text_workers

PROJECTIONS = 64
THRESHOLD = 0.8  # share of the arrays in which a vector must collide
VERIFIED = 0.15  # windows widen until this share of the distinct vectors, and 8 k of them, collide enough
FIRST_WINDOW = 0.14  # half-width of the first windows, for vectors of length 1
WIDEN = 1.15
BLOCK_ROWS = 4096
TILE_QUERIES = 4096


def collide(block: np.ndarray, queries: np.ndarray, k: int, top: float, seed: int) -> list[np.ndarray]:
    """For each query, positions in ``block`` of the vectors that collide with it often enough.

    ``top`` is the greatest length of any vector; blocks must hold distinct vectors.
    """
    dims, n = block.shape[1] + 1, len(block)
    rng = np.random.default_rng(seed)
    axes = np.concatenate([np.linalg.qr(rng.normal(size=(dims, dims)))[0] for _ in range(-(-PROJECTIONS // dims))],
                          axis=1)[:, :PROJECTIONS]
    scaled = block / top
    rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
    values = (np.column_stack([scaled, rest]) @ axes).T
    order = np.argsort(values, axis=1)
    arrays = np.take_along_axis(values, order, axis=1)
    place = np.empty(order.shape, dtype=np.uint16 if n < 1 << 16 else np.uint32)  # of each vector in each array
    np.put_along_axis(place, order, np.arange(n, dtype=place.dtype)[None, :], axis=1)
    centres = ((queries / np.linalg.norm(queries, axis=1, keepdims=True)) @ axes[:-1]).T
    enough = min(n, max(8 * k, int(np.ceil(VERIFIED * n))))
    need = int(np.ceil(THRESHOLD * PROJECTIONS))
    found: list[np.ndarray] = [np.empty(0, dtype=np.int64)] * len(queries)
    open_queries, half = np.arange(len(queries)), FIRST_WINDOW
    while len(open_queries):
        ends = [np.stack([np.searchsorted(a, c[open_queries] + d) for a, c in zip(arrays, centres)], axis=1).astype(place.dtype)
                for d in (-half, half)]
        still = []
        for q, lo, hi in zip(open_queries, *ends):
            # Unsigned places left of the window wrap around and fall outside it too.
            inside = (place - lo[:, None]) < (hi - lo)[:, None]
            found[q] = np.flatnonzero(inside.view(np.uint8).sum(axis=0, dtype=np.uint8) >= need)
            if len(found[q]) < enough:
                still.append(q)
        open_queries, half = np.array(still, dtype=np.int64), half * WIDEN
    return found


def search(rows: pd.DataFrame, queries: pd.DataFrame, k: int, top: float, seed: int) -> pd.DataFrame:
    """The ``k`` best verified vectors of one block for each query of one tile."""
    rows = rows.sort_values("id")
    all_vectors = np.stack(rows["vec"].to_numpy()).astype(np.float64)
    ids = rows["id"].to_numpy()
    # Equal vectors are hashed once, and stand for their smallest ids.
    distinct, which = np.unique(all_vectors, axis=0, return_inverse=True)
    by_vector = np.argsort(which, kind="stable")
    starts = np.searchsorted(which[by_vector], np.arange(len(distinct) + 1))
    wanted = np.stack(queries["vec"].to_numpy()).astype(np.float64)
    out = []
    for query_id, vector, found in zip(queries["id"], wanted, collide(distinct, wanted, k, top, seed)):
        scores = distinct[found] @ vector
        if len(found) > k + 1:
            # One more than k, as the query itself may be among them; near ties with the last stay.
            found = found[scores >= np.partition(scores, -k - 1)[-k - 1] - 1e-9 * top]
        near = np.concatenate([by_vector[starts[f]: min(starts[f + 1], starts[f] + k + 1)] for f in found])
        near = near[ids[near] != query_id]
        scores = np.array([np.dot(all_vectors[i], vector) for i in near])
        best = np.lexsort((ids[near], -scores))[:k]
        out.append((np.full(len(best), query_id), ids[near][best], scores[best]))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))


def nearest(vectors: DataFrame, is_query, k: int = 20, id_column: str = "vec_id", vector: str = "embedding",
            seed: int = 5) -> DataFrame:
    """The ``k`` vectors of largest inner product for each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest
    first and ties by smaller id. A query with fewer than ``k`` others gets them
    all. Vectors that are null, zero or hold null or non-finite numbers take no
    part, nor do rows without an id. Of rows with the same id and vector one counts.
    Vectors of different lengths are searched apart. Other columns are ignored.
    """
    text_workers(vectors.sparkSession)
    usable = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists("vec", lambda x: x != 0)
    clean = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vec"),
                            is_query.alias("asks"))
             .where(F.col("id").isNotNull() & usable).dropDuplicates(["id", "vec"]))
    length = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda a, x: a + x * x))
    facts = clean.agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("asks"), F.max(length).alias("top")).first()
    blocks, tiles = (max(1, -(-n // size)) for n, size in ((facts.n, BLOCK_ROWS), (facts.asks, TILE_QUERIES)))
    top = float(facts.top or 1.0)
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = clean.select("id", "vec", F.size("vec").alias("dims"), dealt(blocks).alias("block"), every(tiles).alias("tile"))
    asked = clean.where("asks").select("id", "vec", F.size("vec").alias("dims"), every(blocks).alias("block"), dealt(tiles).alias("tile"))

    def meet(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if block.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search(block, queries, k, top, seed)

    at = ["dims", "block", "tile"]
    found = rows.groupBy(*at).cogroup(asked.groupBy(*at)).applyInPandas(meet, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
