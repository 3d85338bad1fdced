"""Raw payment messages loaded as they arrive: each event once, everything else quarantined.

Spark's keyed state remembers which message was accepted for each event ID. A batch looks up
its own events there, so its cost follows its size and not the number of messages loaded
before. The state is part of the stream's checkpoint and survives restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rowvec.operators import messages as msg
from rowvec.session import cut_lineage, join_path, ship_package
from rowvec.sources.tables import read_stream
from rowvec.streaming.jobs import run_batches
from rowvec.streaming.keyed_log import KeyedLog

MESSAGE = "msg_id long, received_at timestamp, channel string, body string"
JUDGED = "msg_id long, reasons array<string>, fields array<string>"
REPEATED = "duplicate:eventid"


def accept_once(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Accept an event's first message and give the others a reason for refusal.

    Of messages that arrive together the smallest ``msg_id`` counts. Further copies of the
    accepted message are left out. Messages that break a rule pass as they are and leave no state.
    """
    accepted = state.get[0] if state.exists else None
    best = None  # leading message of this batch, held back until all have been seen
    for batch in batches:
        batch = batch[["msg_id", "reasons", "fields"]]
        if len(batch) and len(batch["reasons"].iloc[0]):
            yield batch
            continue
        if not state.exists:
            batch = batch if best is None else pd.concat([best, batch])
            best = batch if len(batch) == 1 else batch.nsmallest(1, "msg_id")
            accepted = int(best["msg_id"].iloc[0])
            if len(batch) == 1:  # most events have one message
                continue
        refused = batch[batch["msg_id"] != accepted]
        if len(refused):
            yield refused.assign(reasons=[[REPEATED]] * len(refused), fields=None)
    if best is not None:
        state.update((accepted,))
        yield best


def judge(messages: DataFrame) -> DataFrame:
    """``msg_id``, ``reasons`` for refusal (none if accepted) and column values as text, for a stream of messages."""
    ship_package(messages.sparkSession)
    conformed = msg.conform(messages)
    checked = conformed.select("msg_id", msg.rule_checks(conformed).alias("reasons"), "eventid",
                               F.array(*[F.col(c).cast("string") for c in msg.MESSAGE_COLUMNS]).alias("fields"))
    broken = F.size("reasons") > 0
    # Messages that break a rule are spread by their own IDs, whatever event they name.
    keyed = checked.select("msg_id", "reasons", F.when(~broken, F.col("fields")).alias("fields"),
                           F.when(~broken, F.col("eventid")).alias("event"), F.when(broken, F.col("msg_id")).alias("alone"))
    return keyed.groupBy("event", "alone").applyInPandasWithState(
        accept_once, JUDGED, "msg_id long", "append", GroupStateTimeout.NoTimeout)


def message_ingest_stream(
    spark: SparkSession, messages_path: str, target: str, checkpoint: str,
    name: str = "message_ingest", available_now: bool = True, max_files_per_trigger: int | None = None,
) -> tuple[str, str]:
    """Ingest raw messages continuously into valid and quarantine folders.

    The rules of :func:`rowvec.operators.messages.split_valid` apply over all batches: for messages
    that arrive in ``msg_id`` order the valid rows are the same however they are split. An event that was
    accepted stays with its message. Returns (valid folder, quarantine folder).
    """
    valid_dir, quarantine_dir = join_path(target, "valid"), join_path(target, "quarantine")
    stream = read_stream(spark, messages_path, MESSAGE, max_files_per_trigger)

    def handle(batch: DataFrame, epoch: int) -> None:
        judged = cut_lineage(batch)  # the state is read and written once
        accepted = F.size("reasons") == 0
        values = [F.get("fields", i).cast("int" if c in msg.INT_COLUMNS else "string").alias(c)
                  for i, c in enumerate(msg.MESSAGE_COLUMNS)]
        KeyedLog(spark, valid_dir, "msg_id", "msg_id").append(judged.where(accepted).select("msg_id", *values), "messages", epoch)
        KeyedLog(spark, quarantine_dir, "msg_id", "msg_id").append(
            judged.where(~accepted).select("msg_id", "reasons"), "messages", epoch)

    run_batches(judge(stream), handle, name, checkpoint, available_now)
    return valid_dir, quarantine_dir
