"""Continuous jobs run over a table folder until its input is consumed.

Each job streams from the folder's tables, keeps its state in a fresh
checkpoint folder under the session's work folder, and returns the table the
stream maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowvec import schemas
from rowvec.functions.encoders import Encoder
from rowvec.operators import messages as msg
from rowvec.plans.payments import next_transaction_id
from rowvec.session import join_path, new_run_dir
from rowvec.sources import tables
from rowvec.streaming import jobs, live_counts, message_ingest


def holder_embedding_stream(spark: SparkSession, tables_dir: str,
                            encoder: Encoder | None = None) -> DataFrame:
    """Embedded holder table kept current from the snapshot and then the change feed."""
    run = new_run_dir(spark, "holder-stream")
    log = jobs.holder_embedding_stream(
        spark, tables.table_path(tables_dir, "accountholders"),
        tables.table_path(tables_dir, "holder_changes"),
        join_path(run, "log"), join_path(run, "checkpoint"), encoder)
    return jobs.current_holders(log)


def transaction_embedding_stream(spark: SparkSession, tables_dir: str,
                                 encoder: Encoder | None = None) -> DataFrame:
    """Embedded transaction table kept current from the inserted transaction rows."""
    run = new_run_dir(spark, "transaction-stream")
    log = jobs.transaction_embedding_stream(
        spark, tables.table_path(tables_dir, "payment_legs"),
        join_path(run, "log"), join_path(run, "checkpoint"), encoder)
    return jobs.current_transactions(log)


def message_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid payment messages loaded continuously; the rest go to quarantine."""
    run = new_run_dir(spark, "message-stream")
    valid_dir, _ = message_ingest.message_ingest_stream(
        spark, tables.table_path(tables_dir, "payment_messages"),
        join_path(run, "out"), join_path(run, "checkpoint"))
    return spark.read.parquet(valid_dir).select("msg_id", *msg.MESSAGE_COLUMNS)


def payment_legs_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs of arriving payment requests, appended continuously to a transaction folder."""
    run = new_run_dir(spark, "legs-stream")
    holders = tables.load(spark, tables_dir, "accountholders")
    target = jobs.payment_legs_stream(
        spark, tables.table_path(tables_dir, "payment_requests"), holders,
        join_path(run, "legs"), join_path(run, "checkpoint"),
        first_id=next_transaction_id(spark, tables_dir))
    return spark.read.parquet(target).select(*schemas.LEG_COLUMNS)


def holders_per_province_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of current holders per province, kept from the snapshot and the change feed."""
    run = new_run_dir(spark, "province-stream")
    return live_counts.holders_per_province(
        spark, tables.table_path(tables_dir, "accountholders"), tables.table_path(tables_dir, "holder_changes"),
        join_path(run, "counts"), join_path(run, "checkpoint"))


def hourly_payment_volume_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments and their total per hour, clearing system and base currency, late rows included."""
    run = new_run_dir(spark, "volume-stream")
    return live_counts.hourly_payment_volume(
        spark, tables.table_path(tables_dir, "payment_legs"), join_path(run, "volume"), join_path(run, "checkpoint"))
