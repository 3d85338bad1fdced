"""Parsed, nested and flat tables, payment legs and vectors, compared with plain Python over the same rows."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import numpy as np
import pytest

from rowvec import schemas
from rowvec.plans import holder_changes, nested_tables, payments
from rowvec.sources import tables

ADDRESS = ["streetAddress", "suburb", "town", "province", "country", "postalCode"]
ACCOUNT = ["tenantId", "branchId", "accountId", "entityId", "accountType", "openingDate", "idCode"]
CARD = ["cardNumber", "cardType", "expDate", "issuingBank", "tenantId"]


@pytest.fixture(params=["sf0.001", "odd"])
def folder(data_root, request):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def as_object(text):
    try:
        value = json.loads(text, parse_float=Decimal)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def picked(value, fields):
    return None if value is None else tuple(value.get(f) for f in fields)


def money(text):
    value = as_object(text)
    exact = lambda k, unit: None if value.get(k) is None else Decimal(value[k]).quantize(Decimal(unit))
    return value and (value.get("baseCurrency"), exact("baseValue", "0.01"), exact("roe", "0.000001"), value.get("currency"), exact("value", "0.01"))


def accounts(text):
    value = as_object(text)
    many = lambda k, fields: None if value.get(k) is None else [picked(v, fields) for v in value[k]]
    return value if value is None else (many("bankAccounts", ACCOUNT), many("creditCards", CARD))


def plain(value):
    """Rows as tuples, all the way down."""
    if isinstance(value, tuple):
        return tuple(map(plain, value))
    return [plain(v) for v in value] if isinstance(value, list) else value


def raw(spark, folder, name):
    return tables.load(spark, folder, name).collect()


def same(df, want):
    assert sorted((plain(r) for r in df.collect()), key=repr) == sorted(want, key=repr)


def test_parsed_columns(spark, folder):
    holders, legs = raw(spark, folder, "accountholders"), raw(spark, folder, "payment_legs")
    same(nested_tables.parse_holder_address(spark, folder), [(r._id, picked(as_object(r.address), ADDRESS)) for r in holders])
    same(nested_tables.parse_holder_accounts(spark, folder), [(r._id, accounts(r.accounts)) for r in holders])
    same(nested_tables.parse_party_accounts(spark, folder), [
        (r._id, picked(as_object(r.accountholderaccount), ACCOUNT), picked(as_object(r.counterpartyaccount), ACCOUNT)) for r in legs])
    same(nested_tables.parse_amount(spark, folder), [(r._id, money(r.amount)) for r in legs])


def test_unwound_arrays_and_json_text(spark, folder):
    holders = raw(spark, folder, "accountholders")
    for job, at, fields in ((nested_tables.unwind_bank_accounts, 0, ACCOUNT), (nested_tables.unwind_credit_cards, 1, CARD)):
        want = []
        for r in holders:
            elements = (accounts(r.accounts) or (None, None))[at]
            want += [(r._id, i, *e) for i, e in enumerate(elements)] if elements else [(r._id, *[None] * (len(fields) + 1))]
        same(job(spark, folder), want)
    text = {}
    for r in nested_tables.nested_to_json(spark, folder).collect():
        assert r.address_json is None or list(json.loads(r.address_json)) == ADDRESS
        text.setdefault(r._id, []).append((picked(as_object(r.address_json), ADDRESS), accounts(r.accounts_json)))
    for r in holders:
        assert (picked(as_object(r.address), ADDRESS), accounts(r.accounts)) in text[r._id]


def test_nested_and_flat_transactions(spark, folder):
    newest = {}
    for r in raw(spark, folder, "payment_legs"):
        if r.eventid is None or r.eventid not in newest or newest[r.eventid]._id < r._id:
            newest[r.eventid or r._id] = r
    typed = {"accountholderaccount": lambda t: picked(as_object(t), ACCOUNT), "counterpartyaccount": lambda t: picked(as_object(t), ACCOUNT), "_id": str}
    kept = [c for c in schemas.TRANSACTION_COLUMNS if c != "amount"]
    flat = nested_tables.flat_transaction_table(spark, folder)
    nested = spark.table(nested_tables.NESTED_TRANSACTIONS)
    same(nested.select(*kept, "amounts"), [(*[typed.get(c, lambda v: v)(r[c]) for c in kept], money(r.amount)) for r in newest.values()])
    leaf = [c for c in kept if c not in typed]
    spread = lambda value, n: tuple(value or [None] * n)
    same(flat.select("_id", *leaf, *[f"accountholderaccount_{f.lower()}" for f in ACCOUNT],
                     *[f"amounts_{f}" for f in ("basecurrency", "basevalue", "roe", "currency", "value")]),
         [(str(r._id), *[r[c] for c in leaf], *spread(picked(as_object(r.accountholderaccount), ACCOUNT), 7), *spread(money(r.amount), 5))
          for r in newest.values()])


def test_nested_and_flat_holders(spark, small):
    newest = {}
    for r in holder_changes.apply_holder_changes(spark, small).collect():
        if r.nationalid not in newest or newest[r.nationalid]._id < r._id:
            newest[r.nationalid] = r
    flat = nested_tables.flat_holder_table(spark, small)
    same(spark.table(nested_tables.NESTED_HOLDERS).select("_id", "nationalid", "firstname", "address", "accounts", "created_at"), [
        (str(r._id), r.nationalid, r.firstname, picked(as_object(r.address), ADDRESS), accounts(r.accounts), r.created_at) for r in newest.values()])
    same(flat.select("_id", *[f"address_{f.lower()}" for f in ADDRESS], "accounts_bankaccounts", "accounts_creditcards"), [
        (str(r._id), *(picked(as_object(r.address), ADDRESS) or [None] * 6), *(accounts(r.accounts) or [None] * 2)) for r in newest.values()])


def test_legs_carry_both_parties(spark, folder):
    key = lambda df: {r.request_id: r for r in df.collect()}
    requests = {r.request_id: r for r in raw(spark, folder, "payment_requests")}
    chosen, value, dates = (key(job(spark, folder)) for job in (payments.pick_party_account, payments.fx_amount, payments.payment_dates))
    fixed = ("42", "Settlement", "TRF", "CLRG", "42", "SUCC", 1, 1, "0000")
    want = []
    for i, a in chosen.items():
        r, d = requests[i], dates[i]
        want.append((r.transactionid, "outbound", r.payer_nationalid, r.payee_nationalid, a.payer_tenantid, a.payer_tenantid, a.payer_tenantid,
                     a.payer_branchid, a.payer_accountid, a.payee_tenantid, a.payee_tenantid, a.payee_branchid, a.payee_accountid, "RTC10", "RTC30",
                     d.eventtime, d.creationdate, d.requestexecutiondate, d.settlementdate, r.destinationcountry, *fixed,
                     (r.base_currency, r.base_value, r.roe, r.currency, value[i].value)))
    columns = ["transactionid", "direction", "accountholdernationalid", "counterpartynationalid", "tenantid", "fromid", "accountagentid",
               "fromfibranchid", "accountnumber", "toid", "counterpartyagentid", "tofibranchid", "counterpartynumber", "accountidcode",
               "counterpartyidcode", "eventtime", "creationdate", "requestexecutiondate", "settlementdate", "destinationcountry",
               "localinstrument", "msgstatus", "paymentmethod", "settlementmethod", "transactiontype", "verificationresult",
               "numberoftransactions", "schemaversion", "usercode"]
    legs = payments.outbound_legs(spark, folder).collect()
    assert sorted([(*[r[c] for c in columns], money(r.amount)) for r in legs], key=repr) == sorted(want, key=repr)
    ledger = payments.payment_ledger(spark, folder).collect()
    assert len(ledger) == 2 * len(legs) == len({r.eventid for r in ledger})
    assert {r.transactionid: r.counterpartynationalid for r in ledger if r.direction == "inbound"} == {
        r.transactionid: r.accountholdernationalid for r in legs}


def test_updates_that_change_the_text(spark, folder):
    def text(image):
        image = json.loads(image or "{}")
        parts = [f"{label}: {image[c]}" for c, label in schemas.HOLDER_PROFILE if image.get(c) not in (None, "")]
        return ". ".join(parts) or schemas.HOLDER_FALLBACK

    updates = {r.lsn: (r.lsn, r.key_id, text(r.before), text(r.after)) for r in raw(spark, folder, "holder_changes") if r.op == "u"}
    same(holder_changes.reembed_needed_changes(spark, folder), [u for u in updates.values() if u[2] != u[3]])
