"""Aggregates over payment legs: totals, distinct counterparties, quantiles, party graph.

All per-holder and per-currency figures are partial aggregations, so one
corporate party on a large share of the rows is combined map-side rather than
landing whole in a single task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowvec.functions import json_fields as jf
from rowvec.operators.quality import one_row_per_event
from rowvec.operators.components import connected_components
from rowvec.session import cut_lineage, ship_package


def holder_totals(legs: DataFrame) -> DataFrame:
    """Per holder national ID: count and base-currency sum of outbound and inbound rows."""
    needed = legs.select("eventid", "_id", "direction", "accountholdernationalid", "amount")
    events = one_row_per_event(needed).where(F.col("accountholdernationalid").isNotNull())
    base = jf.parse_amount(F.col("amount"))["baseValue"]
    out = F.col("direction") == "outbound"
    inb = F.col("direction") == "inbound"
    zero = F.lit(0).cast("decimal(28,2)")
    return events.groupBy(F.col("accountholdernationalid").alias("nationalid")).agg(
        F.count_if(out).alias("sent_count"),
        F.coalesce(F.sum(F.when(out, base)), zero).cast("decimal(28,2)").alias("base_sent"),
        F.count_if(inb).alias("received_count"),
        F.coalesce(F.sum(F.when(inb, base)), zero).cast("decimal(28,2)").alias("base_received"),
    )


def distinct_counterparties(legs: DataFrame) -> DataFrame:
    """Per holder: number of distinct counterparties, 0 where none is known.

    Pairs are made distinct first, so the rows of a busy holder are spread by pair.
    """
    pairs = legs.select(F.col("accountholdernationalid").alias("nationalid"),
                        F.col("counterpartynationalid").alias("cp")).where(F.col("nationalid").isNotNull())
    return pairs.distinct().groupBy("nationalid").agg(F.count("cp").alias("counterparties"))


def amount_quantiles(legs: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Per currency and quantile: a converted value with rank error within 1/accuracy.

    Uses outbound rows, one per event ID. The Greenwald-Khanna sketches of
    ``percentile_approx`` merge map-side, so a dominant currency is fine.
    """
    events = one_row_per_event(legs.where(F.col("direction") == "outbound").select("eventid", "_id", "amount"))
    amount = jf.parse_amount(F.col("amount"))
    values = events.select(amount["currency"].alias("currency"),
                           amount["value"].cast("double").alias("value"))
    values = values.where(F.col("currency").isNotNull() & F.col("value").isNotNull())
    qs = F.array(*[F.lit(q) for q in quantiles])
    per_currency = values.groupBy("currency").agg(
        F.percentile_approx("value", qs, accuracy).alias("_v"))
    return per_currency.select(
        "currency",
        F.inline(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))))


def party_components(legs: DataFrame) -> DataFrame:
    """(id, label): every national ID with the smallest ID that payments connect it to."""
    a, b = F.col("accountholdernationalid"), F.col("counterpartynationalid")
    nodes = (legs.select(a.alias("id")).union(legs.select(b.alias("id")))
             .where(F.col("id").isNotNull()).distinct())
    linked = connected_components(legs.select(a, b), "accountholdernationalid", "counterpartynationalid")
    return nodes.join(linked, F.col("id") == F.col("node"), "left").select("id", F.coalesce("component", "id").alias("label"))


@F.arrow_udf(T.DoubleType())
def _cosine_to_rest(vectors: pa.Array, totals: pa.Array) -> pa.Array:
    """Cosine between each vector and its total without it; null where either is null or all zero."""
    known = pc.and_(vectors.is_valid(), totals.is_valid())
    at = np.flatnonzero(known.to_numpy(zero_copy_only=False))
    cosine = np.full(len(vectors), np.nan)
    if len(at):
        own, total = (a.filter(known).flatten().to_numpy(zero_copy_only=False).reshape(len(at), -1) for a in (vectors, totals))
        rest = total - own
        dot, a, b = (np.einsum("ij,ij->i", x, y) for x, y in ((own, rest), (own, own), (rest, rest)))
        cosine[at] = np.divide(dot, np.sqrt(a) * np.sqrt(b), out=np.full(len(at), np.nan), where=(a > 0) & (b > 0))
    return pa.array(cosine, mask=np.isnan(cosine))


def similarity_to_rest(vectors: DataFrame, group: str, vector: str) -> DataFrame:
    """Add ``others``, the other rows of the same ``group``, and ``similarity`` to the sum of their vectors.

    Each task adds up its own rows first, so only one sum per group and task is shuffled. The sums
    are written before the join, so that adaptive execution can split a busy group.
    """
    ship_package(vectors.sparkSession)
    sums = cut_lineage(vectors.groupBy(group).agg(
        (F.count(F.lit(1)) - 1).alias("others"), vector_to_array(Summarizer.sum(array_to_vector(F.col(vector)))).alias("_total")))
    compared = F.when(F.col("others") > 0, _cosine_to_rest(F.col(vector), F.col("_total")))
    return vectors.join(sums, group).withColumn("similarity", compared).drop("_total")


def payment_edges(legs: DataFrame) -> DataFrame:
    """Who pays whom: payments, their total and first and last time per payer, payee and base currency.

    Outbound rows count once per event. Sums are combined before the shuffle, so a busy party is no hot spot.
    """
    needed = legs.where(F.col("direction") == "outbound").select(
        "eventid", "_id", F.col("accountholdernationalid").alias("payer"), F.col("counterpartynationalid").alias("payee"), "amount", "created_at")
    amount = jf.parse_amount(F.col("amount"))
    paid = one_row_per_event(needed).where("payer IS NOT NULL AND payee IS NOT NULL").select(
        "payer", "payee", amount["baseCurrency"].alias("base_currency"), amount["baseValue"].alias("value"), "created_at")
    return paid.groupBy("payer", "payee", "base_currency").agg(
        F.count(F.lit(1)).alias("payments"), F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(28,2)").alias("base_total"),
        F.min("created_at").alias("first_payment"), F.max("created_at").alias("last_payment"))


def payment_nodes(edges: DataFrame, holders: DataFrame) -> DataFrame:
    """Every national ID of a holder or on an edge, with the names of its newest holder row, null if unknown."""
    names = F.struct("firstname", "lastname")
    parties = edges.select(F.explode(F.array("payer", "payee")).alias("nationalid"))
    rows = holders.select("nationalid", "_id", names.alias("names")).unionByName(parties, allowMissingColumns=True)
    newest = rows.where("nationalid IS NOT NULL").groupBy("nationalid").agg(F.max_by("names", "_id").alias("names"))
    return newest.select("nationalid", "names.firstname", "names.lastname")
