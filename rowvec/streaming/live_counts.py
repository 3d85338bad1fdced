"""Counts and totals of current rows per group, kept up to date from a change feed.

What a change takes away from its old group can't be read off the feed: before images may be
missing or wrong, and events arrive late or twice. So Spark's keyed state remembers the group
and log position of each row. A batch looks up the rows that it changes and
writes what each group gained or lost, which is all that a reader has to add up.

Rows share a state entry with others whose key has a similar hash. An entry is compared with a batch as a
whole, as a call for every single row would take far longer than the comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rowvec import schemas
from rowvec.functions import json_fields as jf
from rowvec.operators import changes as ch
from rowvec.session import join_path, ship_package
from rowvec.sources.tables import read_stream
from rowvec.streaming.jobs import run_batches

ENTRIES = 1 << 12  # state entries that share all rows; part of a checkpoint's format
STATE = "rows binary"
MOVES = "grp string, gained long, amount decimal(18,2)"
KEPT = pa.schema([("key", pa.string()), ("seq", pa.int64()), ("alive", pa.bool_()), ("grp", pa.string()),
                  ("amount", pa.decimal128(18, 2)), ("new", pa.bool_())])


def _to_bytes(rows: pd.DataFrame, schema: pa.Schema) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(pa.Table.from_pandas(rows, schema, preserve_index=False))
    return sink.getvalue().to_pybytes()


def _from_bytes(stored: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(stored).read_all().to_pandas()


def moves(entry: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the newest versions change: a row's old group loses it and its amount, its new one gains them."""
    before = _from_bytes(bytes(state.get[0])) if state.exists else None
    newest = before
    for batch in batches:
        rows = batch[["key", "seq", "alive", "grp", "amount"]].assign(new=True)
        rows = rows if newest is None else pd.concat([newest, rows], ignore_index=True)
        # Of versions at the same position the one that came first stays.
        newest = rows.sort_values("seq", ascending=False, kind="stable").drop_duplicates("key")
    changed = newest[newest["new"].astype(bool)]
    if changed.empty:
        return
    state.update((_to_bytes(newest.assign(new=False), KEPT),))
    gained = changed[changed["alive"].astype(bool)].assign(gained=1)
    if before is not None:
        lost = before[before["key"].isin(changed["key"]) & before["alive"].astype(bool)]
        lost = lost.assign(gained=-1, amount=[None if pd.isna(a) else -a for a in lost["amount"]])
        gained = pd.concat([lost, gained]) if len(lost) else gained
    yield gained[["grp", "gained", "amount"]]


def count_by_group(versions: DataFrame, target: str, name: str, checkpoint: str, available_now: bool = True) -> None:
    """Keep counts and totals in folder ``target`` from a stream of row versions.

    They have ``key``, ``seq`` (log position), ``alive``, ``grp`` and perhaps ``amount``.
    """
    ship_package(versions.sparkSession)
    if "amount" not in versions.columns:
        versions = versions.withColumn("amount", F.lit(None).cast("decimal(18,2)"))
    keyed = versions.withColumn("key", F.col("key").cast("string")).withColumn("entry", F.pmod(F.xxhash64("key"), F.lit(ENTRIES)))
    gained = keyed.groupBy("entry").applyInPandasWithState(moves, MOVES, STATE, "append", GroupStateTimeout.NoTimeout)

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.groupBy("grp").agg(F.sum("gained").alias("gained"), F.sum("amount").cast("decimal(28,2)").alias("amount")) \
            .write.mode("overwrite").parquet(join_path(target, f"batch={epoch:012d}"))

    run_batches(gained, handle, name, checkpoint, available_now)


def group_counts(spark: SparkSession, target: str) -> DataFrame:
    """``grp``, ``rows`` and the ``total`` of their amounts for every group that has rows now."""
    sums = spark.read.schema("grp string, gained long, amount decimal(28,2)").parquet(join_path(target, "batch=*"))  # a row per batch and group
    total = F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total")
    return sums.groupBy("grp").agg(F.sum("gained").alias("rows"), total).where("rows > 0")


def holders_per_province(spark: SparkSession, holders_path: str, changes_path: str, target: str, checkpoint: str,
                         name: str = "holders_per_province", available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Number of current holders per province, from the snapshot and the change feed in any order."""
    province = jf.parse_address(F.col("address"))["province"].alias("grp")
    snapshot = read_stream(spark, holders_path, schemas.HOLDER, max_files_per_trigger).select(
        F.col("_id").alias("key"), F.lit(0).cast("long").alias("seq"), F.lit(True).alias("alive"), province)
    feed = ch.versions(None, read_stream(spark, changes_path, schemas.CHANGE_EVENT, max_files_per_trigger)).select(
        F.col("_key").alias("key"), F.col("_seq").alias("seq"), (F.col("_op") != "d").alias("alive"), province)
    count_by_group(snapshot.union(feed), target, name, checkpoint, available_now)
    return group_counts(spark, target).select(F.col("grp").alias("province"), F.col("rows").alias("holders"))


def hourly_payment_volume(spark: SparkSession, legs_path: str, target: str, checkpoint: str, name: str = "hourly_payment_volume",
                          available_now: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Payments and their total per hour, clearing system and base currency, however late their rows arrive.

    Of outbound rows that share an event ID, the one with the largest ``_id`` counts. When it arrives after another one, it
    takes that one's place.
    """
    legs = read_stream(spark, legs_path, schemas.TRANSACTION, max_files_per_trigger).where(F.col("direction") == "outbound")
    amount = jf.parse_amount(F.col("amount"))
    group = F.struct(F.unix_seconds(F.date_trunc("hour", "created_at")).alias("hour"), F.col("settlementclearingsystemcode").alias("system"),
                     amount["baseCurrency"].alias("currency"))
    versions = legs.select(F.col("eventid").alias("key"), F.col("_id").alias("seq"), F.lit(True).alias("alive"),
                           jf.to_json_text(group).alias("grp"), amount["baseValue"].alias("amount"))
    count_by_group(versions, target, name, checkpoint, available_now)
    parts = F.from_json("grp", "hour long, system string, currency string")
    return group_counts(spark, target).select(
        F.timestamp_seconds(parts["hour"]).alias("hour"), parts["system"].alias("settlementclearingsystemcode"),
        parts["currency"].alias("base_currency"), F.col("rows").alias("payments"), F.col("total").alias("base_total"))
