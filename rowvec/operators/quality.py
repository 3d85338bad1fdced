"""Data-quality checks over transactions, requests and the bank directory.

Rules that look at one row are built-in expressions collected into an array
and exploded; rules that look across rows (repeated keys, two legs of one
payment) are partial aggregations on the key, joined back through a semi-join
when rows must be reported. No check collects a group into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowvec import schemas
from rowvec.functions import json_fields as jf
from rowvec.operators import ordering
from rowvec.operators import payments as pay
from rowvec.operators.messages import shared_keys
from rowvec.session import cut_lineage

WATERMARK_MICROS = 15 * 1_000_000


def holder_violations(holders: DataFrame) -> DataFrame:
    """``(_id, violation)`` for required fields, declared lengths and repeated ``_id`` values."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in schemas.HOLDER_REQUIRED]
    checks += [F.when(F.length(F.col(c)) > n, F.lit(f"length:{c}")) for c, n in schemas.HOLDER_LENGTHS.items()]
    per_row = holders.select("_id", F.explode(F.array_compact(F.array(*checks))).alias("violation"))
    repeated = holders.where(F.col("_id").isNotNull()).groupBy("_id").count().where("count > 1")
    return per_row.distinct().unionByName(repeated.select("_id", F.lit("duplicate:_id").alias("violation")))


def settlement_positions(legs: DataFrame) -> DataFrame:
    """What each bank pays and receives per settlement date, clearing system and base currency.

    Outbound rows count once per event. Sums are combined before the shuffle, and
    both sides of a payment come from one row, so the net adds up to zero.
    """
    keys = ["settlementdate", "settlementclearingsystemcode"]
    events = one_row_per_event(legs.where(F.col("direction") == "outbound").select("eventid", "_id", *keys, "fromid", "toid", "amount"))
    amount = jf.parse_amount(F.col("amount"))
    zero = F.lit(0).cast("decimal(18,2)")
    value = F.coalesce(amount["baseValue"], zero)
    side = lambda bank, paid, received: F.struct(F.col(bank).alias("bank"), paid.alias("paid"), received.alias("received"))
    moved = events.select(*keys, amount["baseCurrency"].alias("base_currency"),
                          F.inline(F.array(side("fromid", value, zero), side("toid", zero, value))))
    sums = moved.where(F.col("bank").isNotNull()).groupBy(*keys, "base_currency", "bank").agg(
        F.sum("paid").cast("decimal(28,2)").alias("paid"), F.sum("received").cast("decimal(28,2)").alias("received"))
    return sums.withColumn("net", (F.col("received") - F.col("paid")).cast("decimal(28,2)"))


def transaction_violations(legs: DataFrame) -> DataFrame:
    """``(_id, violation)`` for required fields, declared lengths and repeated keys."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in schemas.TRANSACTION_REQUIRED]
    checks += [F.when(F.length(F.col(c)) > n, F.lit(f"length:{c}"))
               for c, n in schemas.TRANSACTION_LENGTHS.items()]
    per_row = legs.select("_id", F.explode(F.array_compact(F.array(*checks))).alias("violation"))
    out = per_row
    for key in ("_id", "eventid"):
        repeated = legs.join(shared_keys(legs, key), key, "left_semi").select(
            "_id", F.lit(f"duplicate:{key}").alias("violation"))
        out = out.unionByName(repeated)
    return out


def duplicate_events(legs: DataFrame) -> DataFrame:
    """Event IDs carried by two or more rows, with their key range and whether the
    copies agree on every column except ``_id`` and ``created_at``."""
    content = F.struct(*[F.col(c) for c in schemas.TRANSACTION_COLUMNS if c not in ("_id", "created_at")])
    grouped = legs.where(F.col("eventid").isNotNull()).groupBy("eventid").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("_id").alias("first_id"),
        F.max("_id").alias("last_id"),
        F.min(content).eqNullSafe(F.max(content)).alias("same_content"),
    )
    return grouped.where(F.col("copies") > 1)


def one_row_per_event(legs: DataFrame) -> DataFrame:
    """Rows sharing an event ID counted once: the one with the largest ``_id``."""
    cols = legs.columns
    picked = legs.groupBy("eventid").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols if c != "eventid"]), F.col("_id")).alias("_r"))
    return picked.select(*[F.col("eventid") if c == "eventid" else F.col(f"_r.{c}") for c in cols])


_MIRROR_FIELDS = [
    "accountholdernationalid", "counterpartynationalid", "accountholderaccount",
    "counterpartyaccount", "tenantid", "fromid", "toid", "accountagentid",
    "counterpartyagentid", "fromfibranchid", "tofibranchid", "accountnumber",
    "counterpartynumber", "amount",
]


def _mirrors(o: Column, i: Column) -> Column:
    """True when inbound ``i`` mirrors outbound ``o`` (null equals null)."""
    pairs = [
        ("accountholdernationalid", "counterpartynationalid"),
        ("counterpartynationalid", "accountholdernationalid"),
        ("accountholderaccount", "counterpartyaccount"),
        ("counterpartyaccount", "accountholderaccount"),
        ("tenantid", "toid"),
        ("fromid", "toid"),
        ("toid", "fromid"),
        ("accountagentid", "counterpartyagentid"),
        ("counterpartyagentid", "accountagentid"),
        ("fromfibranchid", "tofibranchid"),
        ("tofibranchid", "fromfibranchid"),
        ("accountnumber", "counterpartynumber"),
        ("counterpartynumber", "accountnumber"),
        ("amount", "amount"),
    ]
    result = F.lit(True)
    for inbound_field, outbound_field in pairs:
        result = result & i[inbound_field].eqNullSafe(o[outbound_field])
    return result


def leg_mirror_check(legs: DataFrame) -> DataFrame:
    """Per transaction: rows by direction, and whether the inbound row mirrors the outbound one."""
    events = one_row_per_event(legs.select("eventid", "_id", "transactionid", "direction", *_MIRROR_FIELDS))
    party = F.struct(*[F.col(c) for c in _MIRROR_FIELDS])
    is_out = F.col("direction") == "outbound"
    is_in = F.col("direction") == "inbound"
    grouped = events.groupBy("transactionid").agg(
        F.count_if(is_out).alias("outbound_rows"),
        F.count_if(is_in).alias("inbound_rows"),
        F.max_by(party, F.when(is_out, F.col("_id"))).alias("_o"),
        F.max_by(party, F.when(is_in, F.col("_id"))).alias("_i"),
    )
    mirrored = ((F.col("outbound_rows") == 1) & (F.col("inbound_rows") == 1)
                & _mirrors(F.col("_o"), F.col("_i")))
    return grouped.select("transactionid", "outbound_rows", "inbound_rows",
                          F.coalesce(mirrored, F.lit(False)).alias("mirrored"))


def unknown_party_requests(requests: DataFrame, holders: DataFrame) -> DataFrame:
    """``(request_id, reason)`` for requests that cannot become complete legs.

    The holders are written first, so that adaptive execution can split a busy payer.
    """
    lookup = cut_lineage(pay.holders_by_nationalid(holders))
    reqs = pay.distinct_requests(requests).select("request_id", "payer_nationalid", "payee_nationalid")
    out = reqs
    for side in ("payer", "payee"):
        side_lookup = lookup.select(
            F.col("nationalid").alias(f"{side}_nationalid"),
            F.lit(True).alias(f"_{side}_found"),
            (F.size(jf.parse_accounts(F.col("accounts"))["bankAccounts"]) > 0).alias(f"_{side}_has_account"))
        out = out.join(side_lookup, f"{side}_nationalid", "left")
    reasons = []
    for side in ("payer", "payee"):
        found = F.coalesce(F.col(f"_{side}_found"), F.lit(False))
        reasons.append(F.when(~found, F.lit(f"{side}_missing")))
        reasons.append(F.when(found & ~F.coalesce(F.col(f"_{side}_has_account"), F.lit(False)),
                              F.lit(f"{side}_no_account")))
    return out.select("request_id", F.explode(F.array_compact(F.array(*reasons))).alias("reason"))


def bank_directory_conflicts(banks: DataFrame) -> DataFrame:
    """Bank codes given to more than one member, with the members' names in byte order."""
    grouped = banks.groupBy("tenantid").agg(
        F.count(F.lit(1)).alias("members"),
        F.array_sort(F.collect_set("membername")).alias("names"))
    return grouped.where(F.col("members") > 1)


def late_rows(legs: DataFrame, delay_micros: int = WATERMARK_MICROS) -> DataFrame:
    """Rows whose ``created_at`` is more than the delay behind the largest earlier one
    in arrival (``_id``) order."""
    seen = ordering.previous_max(legs.select("_id", "created_at"), "_id", "created_at", "max_seen")
    lag = F.unix_micros(F.col("max_seen")) - F.unix_micros(F.col("created_at"))
    late = seen.where(lag > F.lit(delay_micros))
    return late.select("_id", "created_at", "max_seen",
                       F.floor((F.unix_micros("max_seen") - F.unix_micros("created_at")) / 1000)
                       .cast("long").alias("lag_ms"))
