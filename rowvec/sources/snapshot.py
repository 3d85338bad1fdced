"""Chunked snapshot reads of a keyed table.

Rows are read in contiguous key ranges ("chunks"). A database is asked for each range of about
``chunk_size`` rows by itself. Borders come from key quantiles, not from the key's min and max,
so keys whose gaps span many orders of magnitude still give balanced chunks;
the ranges are half-open and cover the whole key space, so every row lands in
exactly one chunk.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def chunk_count(rows: int, chunk_size: int) -> int:
    """Number of chunks needed for ``rows`` rows of at most about ``chunk_size``."""
    return max(1, math.ceil(rows / max(1, chunk_size)))


def key_bounds(df: DataFrame, key: str, chunks: int) -> list[int]:
    """Sorted interior chunk borders from approximate key quantiles (duplicates removed)."""
    if chunks <= 1:
        return []
    probs = [i / chunks for i in range(1, chunks)]
    values = df.approxQuantile(key, probs, 1.0 / (4 * chunks))
    return sorted({int(v) for v in values if v is not None})


def range_predicates(key: str, bounds: list[int]) -> list[str]:
    """Half-open SQL predicates covering the whole key space (nulls in the first chunk)."""
    if not bounds:
        return ["1 = 1"]
    preds = [f"{key} < {bounds[0]} OR {key} IS NULL"]
    preds += [f"{key} >= {lo} AND {key} < {hi}" for lo, hi in zip(bounds, bounds[1:])]
    preds.append(f"{key} >= {bounds[-1]}")
    return preds


def scan_table(df: DataFrame, key: str, chunks: int | None = None) -> DataFrame:
    """Read a table of files as ``chunks`` contiguous key ranges, one per task.

    Files are read once, in whatever order their keys are, and rows are dealt out by ranges of the
    key. Without ``chunks`` there are as many as the session shuffles into.
    """
    return df.repartitionByRange(chunks, key) if chunks else df.repartitionByRange(key)


def scan_jdbc(spark: SparkSession, url: str, table: str, key: str, chunk_size: int = 4096,
              fetch_size: int = 512, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table in key-range chunks, one JDBC query per chunk.

    Borders are key quantiles of the table's key column, read once over one
    connection; the rows are then fetched ``fetch_size`` at a time per chunk.
    """
    props = dict(properties or {})
    props["fetchsize"] = str(fetch_size)
    keys = spark.read.jdbc(url, f"(SELECT {key} FROM {table}) k", properties=props)
    bounds = key_bounds(keys, key, chunk_count(keys.count(), chunk_size))
    return spark.read.jdbc(url, table, predicates=range_predicates(key, bounds), properties=props)
