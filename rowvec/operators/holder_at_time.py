"""Join payments with their account holder as it stood when each payment was recorded.

Each version of a holder is valid for a span of time. Where several holders carry one
national ID, the one with the largest key counts, so the spans are first reduced to a
timeline per national ID; a payment then takes the latest entry before it. No step
pairs the versions of an ID with each other or with its payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowvec.operators.changes import decode_changes
from rowvec.operators.ordering import running_max, sequence_numbers
from rowvec.session import cut_lineage

DETAILS = ["firstname", "lastname", "address", "emailaddress", "mobilephonenumber"]
FOREVER = 1 << 62  # microseconds; later than any time, and its negative earlier


def version_spans(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Live versions with the time ``start`` (inclusive) to ``stop`` (exclusive) in which they hold.

    A version ends when any event of a later log position is committed, so one that
    was committed after its successor never holds. Snapshot rows hold from the start.
    """
    columns = ["nationalid", *DETAILS]
    first = snapshot.select(F.col("_id").alias("holder_id"), F.lit(0).cast("long").alias("seq"),
                            F.lit(-FOREVER).alias("start"), F.lit(True).alias("live"), *columns)
    later = decode_changes(changes.where(F.col("commit_ts").isNotNull())).select(
        F.col("key_id").alias("holder_id"), F.col("lsn").alias("seq"),
        F.unix_micros("commit_ts").alias("start"), (F.col("op") != "d").alias("live"), *columns)
    versions = first.unionByName(later).withColumn("_back", -F.col("start"))
    ended = running_max(versions, "holder_id", [F.col("seq").desc()], "_back", "_end", own=False)
    return (ended.withColumn("stop", F.coalesce(-F.col("_end"), F.lit(FOREVER))).drop("_back", "_end")
            .where(F.col("live") & (F.col("start") < F.col("stop")) & F.col("nationalid").isNotNull()))


def holder_timeline(spans: DataFrame) -> DataFrame:
    """``nationalid``, ``at``, ``place`` and ``top``: the valid version of largest key from ``at`` on.

    Starts and stops are numbered in order, and each span covers a range of numbers.
    Cutting ranges into aligned pieces of 1, 2, 4, ... numbers leaves few pieces per
    range, and each number looks up the one piece of each length that holds it.
    """
    edges = spans.select("nationalid", "holder_id", "seq", F.explode(F.array("start", "stop")).alias("at"))
    order = [F.col(c) for c in ("nationalid", "at", "holder_id", "seq")]
    edges = cut_lineage(sequence_numbers(edges, order, 0, "place"))
    ranges = edges.groupBy("holder_id", "seq").agg(F.min("place").alias("a"), F.max("place").alias("b"))
    widest = ranges.agg(F.max(F.col("b") - F.col("a"))).first()[0] or 1
    lengths = range(widest.bit_length())

    pieces = []
    for k in lengths:
        low, high = F.shiftright(F.col("a") + ((1 << k) - 1), k), F.shiftright("b", k)
        for odd, piece in ((low, low), (high, high - 1)):
            pieces.append(F.when((low < high) & (odd % 2 == 1), F.struct(F.lit(k).alias("k"), piece.alias("piece"))))
    top = (ranges.select(F.struct("holder_id", "seq").alias("version"), F.inline(F.array_compact(F.array(*pieces))))
           .groupBy("k", "piece").agg(F.max("version").alias("top")))
    asked = edges.where(F.col("at") < FOREVER).select("nationalid", "at", "place", F.inline(F.array(*[
        F.struct(F.lit(k).alias("k"), F.shiftright("place", k).alias("piece")) for k in lengths])))
    return asked.join(top, ["k", "piece"], "left").groupBy("nationalid", "at", "place").agg(F.max("top").alias("top"))


def attach_holder_at_time(legs: DataFrame, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Every transaction row with key and details of its holder as of ``created_at``.

    Changes committed at that very time count. Rows without a national ID or a time, and
    those whose ID nobody carried then, get nulls.
    """
    spans = cut_lineage(version_spans(snapshot, changes))
    found = F.struct("at", "place", F.col("top.holder_id").alias("holder_id"), *DETAILS)
    versions = spans.select(F.struct("holder_id", "seq").alias("top"), *DETAILS)
    known = holder_timeline(spans).join(versions, "top", "left").select(
        F.lit(None).cast("long").alias("_id"), "nationalid", "at", F.lit(False).alias("is_leg"), found.alias("entry"))
    asked = legs.select("_id", F.col("accountholdernationalid").alias("nationalid"), F.unix_micros("created_at").alias("at"),
                        F.lit(True).alias("is_leg"), F.lit(None).cast(known.schema["entry"].dataType).alias("entry"))
    latest = running_max(known.unionByName(asked), "nationalid", [F.col("at"), F.col("is_leg")], "entry", "holder")
    return latest.where("is_leg").select("_id", F.col("nationalid").alias("accountholdernationalid"), "holder.holder_id",
                                         *[f"holder.{c}" for c in DETAILS])
