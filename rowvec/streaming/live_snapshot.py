"""Snapshot of a table that keeps changing, taken range by range, and then kept current.

Nothing stops the table: each wave of key ranges is read while changes go on, some of them
between its first and its last row. So the log position is noted before a wave is read.
Its rows hold every change up to there and perhaps some later ones. The change feed settles
which: a change after that position replaces the row, an earlier one is already in it. So it does not
matter when a range was read, nor how often the feed repeats itself or in which order it arrives.

Rows and changes go to one keyed log, which can be read at any time. A snapshot that was
stopped goes on with the waves that are missing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowvec import schemas
from rowvec.operators import changes as ch
from rowvec.operators.ordering import sequence_numbers
from rowvec.session import join_path
from rowvec.sources.tables import path_exists, read_stream
from rowvec.streaming.jobs import run_batches
from rowvec.streaming.keyed_log import KeyedLog

# Reads rows with lower <= key < upper, as one scan per range if it likes; None leaves an end open.
ReadRanges = Callable[[int | None, list[int], int | None], DataFrame]


def range_borders(keys: DataFrame, key: str, chunk_size: int) -> DataFrame:
    """First ``key`` of each range but the first, as ``range`` (from 1) and ``border``; ranges hold ``chunk_size`` rows.

    Keys are numbered in blocks, so neither a task nor the driver sees all of them.
    """
    numbered = sequence_numbers(keys.select(F.col(key).alias("border")), [F.col("border")], 0, "n")
    return numbered.where((F.col("n") > 0) & (F.col("n") % chunk_size == 0)).select((F.col("n") / chunk_size).cast("long").alias("range"), "border")


class LiveSnapshot:
    """Current rows of a changing table, in the folder ``location``.

    ``position`` gives the source's log position just now.
    """

    def __init__(self, spark: SparkSession, location: str, key: str, columns: list[str]):
        self.spark = spark
        self.location = location
        self.key = key
        self.columns = columns
        self.log = KeyedLog(spark, join_path(location, "rows"), "_key", "_order")

    def read_ranges(self, keys: DataFrame, read: ReadRanges, position: Callable[[], int], chunk_size: int = 4096,
                    at_once: int | None = None) -> int:
        """Read all ranges that no earlier call has read; returns how many waves that took.

        ``keys`` are the table's keys at the start. Keys that come later fall into the ranges
        around them, and the first and last range are open. ``at_once`` ranges are read by one job.
        """
        at_once = at_once or 4 * self.spark.sparkContext.defaultParallelism
        borders_at = join_path(self.location, "borders")
        if not path_exists(self.spark, join_path(borders_at, "_SUCCESS")):
            range_borders(keys, self.key, chunk_size).write.mode("overwrite").parquet(borders_at)
        borders = self.spark.read.parquet(borders_at)
        last_range = borders.agg(F.max("range")).first()[0] or 0
        waves = 0
        for first in range(0, last_range + 1, at_once):
            if path_exists(self.spark, join_path(self.location, "rows", f"batch=snapshot-{first:012d}", "_SUCCESS")):
                continue
            mine = borders.where(F.col("range").between(first, first + at_once)).orderBy("range").collect()  # ``at_once`` + 1 rows at most
            lower = mine[0].border if first else None
            upper = mine[-1].border if first + at_once <= last_range else None
            inner = [r.border for r in mine if r.border not in (lower, upper)]
            low = position()
            rows = read(lower, inner, upper)
            self.log.append(rows.select(
                F.col(self.key).alias("_key"), F.lit(2 * low + 1).cast("long").alias("_order"), F.lit(None).cast("long").alias("_lsn"),
                F.lit("r").alias("_op"), *self.columns), "snapshot", first)
            waves += 1
        return waves

    def add_changes(self, versions: DataFrame, epoch: int) -> None:
        """Log a batch of changes: ``_key``, ``_seq`` (log position), ``_op`` and the columns."""
        self.log.append(versions.select("_key", (F.col("_seq") * 2).alias("_order"), F.col("_seq").alias("_lsn"), "_op", *self.columns),
                        "changes", epoch)

    def current(self) -> DataFrame:
        """One row per key with its columns and ``position``, that of its last change or 0."""
        row = F.struct("_op", *self.columns)
        latest = self.log.versions().groupBy("_key").agg(
            F.max_by(row, "_order").alias("_row"), F.coalesce(F.max("_lsn"), F.lit(0)).cast("long").alias("position"))
        kept = latest.where(F.col("_row._op") != "d")
        return kept.select(F.col("_key").alias(self.key), *[F.col(f"_row.{c}").alias(c) for c in self.columns if c != self.key], "position")


def follow_holder_changes(snapshot: LiveSnapshot, changes_path: str, checkpoint: str, name: str = "holder_changes",
                          available_now: bool = True, max_files_per_trigger: int | None = None) -> None:
    """Keep a snapshot of the holder table current from its change feed, as a named continuous job."""
    feed = read_stream(snapshot.spark, changes_path, schemas.CHANGE_EVENT, max_files_per_trigger)
    run_batches(ch.versions(None, feed), snapshot.add_changes, name, checkpoint, available_now)
