"""Jobs over the holder snapshot and its change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rowvec.functions import text as text_fn
from rowvec.operators import changes as ch
from rowvec.session import new_run_dir
from rowvec.sources import tables


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (tables.load(spark, tables_dir, "accountholders"),
            tables.load(spark, tables_dir, "holder_changes"))


def decode_holder_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change event as typed columns, repeated deliveries kept."""
    return ch.decode_changes(tables.load(spark, tables_dir, "holder_changes"))


def snapshot_then_changes(spark: SparkSession, tables_dir: str, snapshot_seq: int = 0) -> DataFrame:
    """Snapshot rows at position 0, then the decoded changes after ``snapshot_seq``."""
    snapshot, changes = _inputs(spark, tables_dir)
    return ch.snapshot_then_changes(snapshot, changes, snapshot_seq)


def apply_holder_changes(spark: SparkSession, tables_dir: str,
                         location: str | None = None) -> DataFrame:
    """Current holder state, written as a keyed table and read back.

    The state is written clustered by ``_id`` (a range shuffle sized by AQE),
    so later key lookups and joins on ``_id`` skip row groups.
    """
    snapshot, changes = _inputs(spark, tables_dir)
    state = ch.apply_changes(snapshot, changes)
    location = location or new_run_dir(spark, "holder-state")
    state.repartitionByRange("_id").sortWithinPartitions("_id").write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


def changed_holders_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of the keys present in the change log, from the log alone."""
    return ch.changed_keys_current(tables.load(spark, tables_dir, "holder_changes"))


def dedupe_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change log with redelivered copies removed."""
    return ch.dedupe_events(tables.load(spark, tables_dir, "holder_changes"))


def holder_state_as_of(spark: SparkSession, tables_dir: str,
                       as_of: dt.datetime | str = "2024-04-01 00:00:00") -> DataFrame:
    """The holder table as it stood at commit time ``as_of`` (UTC)."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    snapshot, changes = _inputs(spark, tables_dir)
    return ch.state_as_of(snapshot, changes, as_of)


def holder_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every holder version with the log interval in which it was current."""
    snapshot, changes = _inputs(spark, tables_dir)
    return ch.version_history(snapshot, changes)


def reembed_needed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates whose holder text changed, the only ones worth encoding again."""
    return ch.reembed_needed(tables.load(spark, tables_dir, "holder_changes"),
                             text_fn.holder_text)


def holder_change_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-holder change counts and commit range, to find frequently changed keys."""
    return ch.change_activity(tables.load(spark, tables_dir, "holder_changes"))


def change_log_compaction(spark: SparkSession, tables_dir: str,
                          out: str | None = None) -> DataFrame:
    """Rewrite the change log as one event per key into a new folder, clustered by key.

    Delete markers are kept so replaying an older event cannot revive a key.
    The source log is only read. Range partitioning on ``key_id`` gives files
    with disjoint key ranges.
    """
    compacted = ch.compact_changes(tables.load(spark, tables_dir, "holder_changes"))
    out = out or new_run_dir(spark, "holder-changes-compacted")
    (compacted.repartitionByRange("key_id").sortWithinPartitions("key_id")
     .write.mode("errorifexists").parquet(out))
    return spark.read.parquet(out)


def change_feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that don't fit the version they replace, as after a lost or damaged change."""
    return ch.feed_gaps(tables.load(spark, tables_dir, "accountholders"), tables.load(spark, tables_dir, "holder_changes"))
