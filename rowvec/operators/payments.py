"""Payment operators: party lookup, account choice, bank lookups, amounts, legs.

A payment instruction becomes two transaction rows that share a
``transactionid``: the payer's ``outbound`` leg and its mirror, the payee's
``inbound`` leg. Both legs come from one projection of the same input row
(``inline`` of a two-element array), so they are always produced, shuffled and
written together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowvec import schemas
from rowvec.functions import json_fields as jf
from rowvec.operators import ordering
from rowvec.session import cut_lineage

# Constant values of every leg produced from a payment instruction.
LEG_CONSTANTS = {
    "localinstrument": "42",
    "msgstatus": "Settlement",
    "paymentmethod": "TRF",
    "settlementmethod": "CLRG",
    "transactiontype": "42",
    "verificationresult": "SUCC",
    "numberoftransactions": 1,
    "schemaversion": 1,
    "usercode": "0000",
}
PAYER_ID_CODE = "RTC10"
PAYEE_ID_CODE = "RTC30"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Requests with redelivered copies removed (copies share ``request_id``)."""
    return requests.dropDuplicates(["request_id"])


def holders_by_nationalid(holders: DataFrame) -> DataFrame:
    """One holder per national ID: the largest ``_id`` (partial aggregate)."""
    keyed = holders.where(F.col("nationalid").isNotNull())
    picked = keyed.groupBy("nationalid").agg(
        F.max_by(F.struct("_id", "accounts"), F.col("_id")).alias("_h"))
    return picked.select("nationalid", F.col("_h._id").alias("_id"), F.col("_h.accounts").alias("accounts"))


def attach_parties(requests: DataFrame, holders: DataFrame) -> DataFrame:
    """Requests joined to their payer and payee holders; unknown parties drop the request.

    Two equi-joins on national ID. A corporate payer on a large share of
    requests skews the first join. The holders are written first, since adaptive
    execution splits a busy key only if the other side isn't an aggregate on that key.
    """
    lookup = cut_lineage(holders_by_nationalid(holders))
    payer = lookup.select(F.col("nationalid").alias("payer_nationalid"),
                          F.col("_id").alias("payer_id"), F.col("accounts").alias("payer_accounts"))
    payee = lookup.select(F.col("nationalid").alias("payee_nationalid"),
                          F.col("_id").alias("payee_id"), F.col("accounts").alias("payee_accounts"))
    return (distinct_requests(requests)
            .join(payer, "payer_nationalid", "inner")
            .join(payee, "payee_nationalid", "inner"))


_BANK_ACCOUNT_TEXTS = T.StructType([T.StructField("bankAccounts", T.ArrayType(T.StringType()))])


def chosen_account(accounts: Column, selector: Column) -> Column:
    """JSON text of bank account ``selector mod n`` of an accounts document.

    Null when the document is null, malformed or has no bank accounts.
    """
    texts = jf.parse_object(accounts, _BANK_ACCOUNT_TEXTS)["bankAccounts"]
    n = F.size(texts)
    index = F.when(n > 0, F.pmod(selector, n.cast("long")).cast("int"))
    return F.get(texts, index)


def pick_accounts(parties: DataFrame) -> DataFrame:
    """Adds per side the chosen account text and its tenant, branch and account number."""
    out = parties
    for side in ("payer", "payee"):
        text = chosen_account(F.col(f"{side}_accounts"), F.col(f"{side}_selector"))
        out = out.withColumn(f"{side}_account", text)
        parsed = jf.parse_bank_account(F.col(f"{side}_account"))
        out = (out.withColumn(f"{side}_tenantid", parsed["tenantId"])
               .withColumn(f"{side}_branchid", parsed["branchId"])
               .withColumn(f"{side}_accountid", parsed["accountId"]))
    return out


def bank_names(banks: DataFrame) -> DataFrame:
    """One member name per bank code: the member with the smallest member number."""
    return banks.groupBy("tenantid").agg(F.min_by("membername", "memberno").alias("bank_name"))


def enrich_bank_names(accounts: DataFrame, banks: DataFrame) -> DataFrame:
    """Adds ``bank_name`` by exact bank code; the lookup never repeats a row."""
    names = bank_names(banks)
    return accounts.join(names, accounts["tenantId"] == names["tenantid"], "left").drop(names["tenantid"])


def bank_intervals(banks: DataFrame) -> DataFrame:
    """Each bank's half-open interval [lo, hi) of the total weight, ordered by member number.

    The window runs over the bank directory only, a small fixed-size table.
    """
    w = Window.orderBy("memberno").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (banks.select("memberno", "tenantid", "weight")
            .withColumn("hi", F.sum("weight").over(w))
            .withColumn("lo", F.col("hi") - F.col("weight")))


def md5_prefix_int(value: Column) -> Column:
    """First 8 hex digits of the MD5 of the value's text, as an unsigned integer."""
    return F.conv(F.substring(F.md5(value.cast("string")), 1, 8), 16, 10).cast("long")


def weighted_assign(requests: DataFrame, banks: DataFrame) -> DataFrame:
    """Assigns each distinct request a bank in proportion to the directory weights.

    A repeatable hash of the request picks a slot in [0, W), where W is the
    total weight. Each bank owns as many slots as it weighs, so the lookup is
    an equi-join on the slot.
    """
    intervals = bank_intervals(banks)
    total = banks.agg(F.sum("weight")).first()[0]
    slots = intervals.where("hi > lo").select(
        "memberno", "tenantid", F.explode(F.sequence(F.col("lo"), F.col("hi") - 1)).alias("slot"))
    hashed = requests.select("request_id").distinct().withColumn(
        "slot", F.pmod(md5_prefix_int(F.col("request_id")), F.lit(total or 1)))
    return hashed.join(slots, "slot").select("request_id", "memberno", "tenantid")


def fx_value(base_value: Column, roe: Column) -> Column:
    """``base_value * roe`` computed exactly in decimal and rounded half up to 2 places."""
    return F.round(base_value * roe, 2).cast("decimal(18,2)")


def amount_json(base_currency: Column, base_value: Column, roe: Column, currency: Column) -> Column:
    """Amount document: baseCurrency, baseValue, roe, currency and the converted value."""
    return F.to_json(F.struct(
        base_currency.alias("baseCurrency"),
        base_value.alias("baseValue"),
        roe.alias("roe"),
        currency.alias("currency"),
        fx_value(base_value, roe).alias("value"),
    ), jf.KEEP_NULLS)


def payment_dates(requested_at: Column, execution_days: Column, settlement_days: Column) -> dict[str, Column]:
    """Event time, creation time, execution and settlement dates (UTC), both dates
    counted from the request day."""
    day = F.to_date(requested_at)
    return {
        "eventtime": F.date_format(requested_at, "yyyy-MM-dd HH:mm:ss.SSS"),
        "creationdate": F.date_format(requested_at, "yyyy-MM-dd'T'HH:mm:ss"),
        "requestexecutiondate": F.date_format(F.date_add(day, execution_days), "yyyy-MM-dd"),
        "settlementdate": F.date_format(F.date_add(day, settlement_days), "yyyy-MM-dd"),
    }


def leg_event_id(transactionid: Column, direction: str) -> Column:
    """Repeatable 32-character event ID of one leg: MD5 of transaction ID and direction."""
    return F.md5(F.concat_ws("|", transactionid, F.lit(direction)))


def outbound_legs(priced: DataFrame) -> DataFrame:
    """The payer's outbound row of each payment, in transaction-column order.

    Expects the columns of :func:`pick_accounts` plus the request fields.
    """
    return priced.select(*_outbound_columns())


def _outbound_columns() -> list[Column]:
    dates = payment_dates(F.col("requested_at"), F.col("execution_days"), F.col("settlement_days"))
    values = {
        "eventid": leg_event_id(F.col("transactionid"), "outbound"),
        "transactionid": F.col("transactionid"),
        "eventtime": dates["eventtime"],
        "direction": F.lit("outbound"),
        "eventtype": F.col("eventtype"),
        "creationdate": dates["creationdate"],
        "accountholdernationalid": F.col("payer_nationalid"),
        "accountholderaccount": F.col("payer_account"),
        "counterpartynationalid": F.col("payee_nationalid"),
        "counterpartyaccount": F.col("payee_account"),
        "tenantid": F.col("payer_tenantid"),
        "fromid": F.col("payer_tenantid"),
        "accountagentid": F.col("payer_tenantid"),
        "fromfibranchid": F.col("payer_branchid"),
        "accountnumber": F.col("payer_accountid"),
        "toid": F.col("payee_tenantid"),
        "accountidcode": F.lit(PAYER_ID_CODE),
        "counterpartyagentid": F.col("payee_tenantid"),
        "tofibranchid": F.col("payee_branchid"),
        "counterpartynumber": F.col("payee_accountid"),
        "counterpartyidcode": F.lit(PAYEE_ID_CODE),
        "amount": amount_json(F.col("base_currency"), F.col("base_value"), F.col("roe"), F.col("currency")),
        "msgtype": F.col("msgtype"),
        "settlementclearingsystemcode": F.col("settlementclearingsystemcode"),
        "paymentclearingsystemreference": F.col("paymentclearingsystemreference"),
        "requestexecutiondate": dates["requestexecutiondate"],
        "settlementdate": dates["settlementdate"],
        "destinationcountry": F.col("destinationcountry"),
    }
    for name, value in LEG_CONSTANTS.items():
        values[name] = F.lit(value)
    return [values[c].cast(schemas.LEG[c].dataType).alias(c) for c in schemas.LEG_COLUMNS]


# Party columns exchanged between an outbound row and its inbound mirror.
MIRROR_PAIRS = [
    ("accountholdernationalid", "counterpartynationalid"),
    ("accountholderaccount", "counterpartyaccount"),
    ("accountagentid", "counterpartyagentid"),
    ("fromfibranchid", "tofibranchid"),
    ("accountnumber", "counterpartynumber"),
]


def mirror_columns(prefix: str = "") -> dict[str, Column]:
    """Inbound values computed from outbound columns (optionally prefixed)."""
    def c(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    mirrored = {name: c(name) for name in schemas.LEG_COLUMNS}
    for a, b in MIRROR_PAIRS:
        mirrored[a], mirrored[b] = c(b), c(a)
    mirrored["direction"] = F.lit("inbound")
    mirrored["tenantid"] = c("toid")
    mirrored["fromid"] = c("toid")
    mirrored["toid"] = c("fromid")
    mirrored["accountidcode"] = F.lit(PAYEE_ID_CODE)
    mirrored["counterpartyidcode"] = F.lit(PAYER_ID_CODE)
    mirrored["eventid"] = leg_event_id(c("transactionid"), "inbound")
    return mirrored


def inbound_legs(outbound: DataFrame) -> DataFrame:
    """The payee's inbound mirror of each outbound row (stateless projection)."""
    m = mirror_columns()
    return outbound.select(*[m[c].alias(c) for c in schemas.LEG_COLUMNS])


def both_legs(outbound: DataFrame) -> DataFrame:
    """Outbound and inbound rows of every payment from a single scan of the outbound rows."""
    m = mirror_columns()
    out_struct = F.struct(*[F.col(c).alias(c) for c in schemas.LEG_COLUMNS])
    in_struct = F.struct(*[m[c].alias(c) for c in schemas.LEG_COLUMNS])
    return outbound.select(F.inline(F.array(out_struct, in_struct)))


def build_legs(requests: DataFrame, holders: DataFrame) -> DataFrame:
    """Both legs of every request whose payer and payee are known holders."""
    return both_legs(outbound_legs(pick_accounts(attach_parties(requests, holders))))


def assign_ids(legs: DataFrame, start: int, load_time: Column | None = None) -> DataFrame:
    """Gap-free increasing ``_id`` from ``start`` in (eventtime, transactionid,
    outbound first) order, and one load time cut to milliseconds on every row.

    Numbering is distributed (see :mod:`rowvec.operators.ordering`).
    """
    order = [F.col("eventtime"), F.col("transactionid"),
             F.when(F.col("direction") == "outbound", 0).otherwise(1)]
    numbered = ordering.sequence_numbers(legs, order, start, "_id")
    created = load_time if load_time is not None else F.date_trunc("millisecond", F.current_timestamp())
    return numbered.withColumn("created_at", created)
