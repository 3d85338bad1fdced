"""Jobs that parse JSON columns and build the nested and flat tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowvec import schemas
from rowvec.functions import json_fields as jf
from rowvec.functions.encoders import Encoder
from rowvec.operators import changes as ch
from rowvec.operators import embedding
from rowvec.operators import nested
from rowvec.sources import tables

NESTED_HOLDERS = "nested.accountholders"
NESTED_TRANSACTIONS = "nested.transactions"
FLAT_HOLDERS = "flat.accountholders"
FLAT_TRANSACTIONS = "flat.transactions"


def parse_holder_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each holder's address as a six-field struct."""
    return nested.holder_address(tables.load(spark, tables_dir, "accountholders"))


def parse_holder_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each holder's accounts as arrays of bank-account and card structs."""
    return nested.holder_accounts(tables.load(spark, tables_dir, "accountholders"))


def parse_party_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both party accounts of each transaction as seven-field structs."""
    return nested.party_accounts(tables.load(spark, tables_dir, "payment_legs"))


def parse_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction's amount as a typed struct with decimal money."""
    return nested.amounts(tables.load(spark, tables_dir, "payment_legs"))


def nested_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed address and accounts written back as compact JSON, nulls kept."""
    holders = tables.load(spark, tables_dir, "accountholders")
    parsed = holders.select("_id", jf.parse_address(F.col("address")).alias("address"),
                            jf.parse_accounts(F.col("accounts")).alias("accounts"))
    return nested.structs_to_json(parsed, {"address": "address_json", "accounts": "accounts_json"})


def unwind_bank_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per holder bank account; holders without any keep one null row."""
    accounts = parse_holder_accounts(spark, tables_dir)
    return nested.unwind(accounts, "accounts.bankAccounts", schemas.BANK_ACCOUNT)


def unwind_credit_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per holder credit card; holders without any keep one null row."""
    accounts = parse_holder_accounts(spark, tables_dir)
    return nested.unwind(accounts, "accounts.creditCards", schemas.CARD)


def _embedded_current_holders(spark: SparkSession, tables_dir: str,
                              encoder: Encoder | None) -> DataFrame:
    snapshot = tables.load(spark, tables_dir, "accountholders")
    changes = tables.load(spark, tables_dir, "holder_changes")
    # One row per national ID is chosen first, so vectors are neither made nor moved in vain.
    return embedding.embed_holders(nested.latest_by(ch.apply_changes(snapshot, changes), "nationalid", "_id"), encoder)


def nested_holder_table(spark: SparkSession, tables_dir: str,
                        encoder: Encoder | None = None) -> DataFrame:
    """Current embedded holders keyed by nationalid, with typed address and accounts.

    Built from the current state (snapshot plus change feed); the typed JSON
    columns follow the scalar columns.
    """
    rows = nested.nested_holders(_embedded_current_holders(spark, tables_dir, encoder))
    scalar = [c for c in rows.columns if c not in ("address", "accounts", *schemas.EMBEDDING_COLUMNS, "created_at")]
    ordered = rows.select(*scalar, "address", "accounts", *schemas.EMBEDDING_COLUMNS, "created_at")
    return tables.save_table(ordered, NESTED_HOLDERS, cluster_by="nationalid")


def nested_transaction_table(spark: SparkSession, tables_dir: str,
                             encoder: Encoder | None = None) -> DataFrame:
    """Embedded transactions keyed by eventid, typed party accounts and amounts."""
    legs = nested.latest_by(tables.load(spark, tables_dir, "payment_legs"), "eventid", "_id")
    embedded = embedding.embed_transactions(legs, encoder)
    rows = nested.nested_transactions(embedded)
    return tables.save_table(rows, NESTED_TRANSACTIONS, cluster_by="eventid")


def flat_holder_table(spark: SparkSession, tables_dir: str,
                      encoder: Encoder | None = None) -> DataFrame:
    """Flat copy of the nested holder table saved in the flat database."""
    flat = nested.flatten(nested_holder_table(spark, tables_dir, encoder))
    return tables.save_table(flat, FLAT_HOLDERS)


def flat_transaction_table(spark: SparkSession, tables_dir: str,
                           encoder: Encoder | None = None) -> DataFrame:
    """Flat copy of the nested transaction table saved in the flat database.

    Party-account fields stand where their JSON columns stood in the source
    table, and amount fields where ``amount`` stood.
    """
    flat = nested.flatten(nested_transaction_table(spark, tables_dir, encoder))
    order: list[str] = []
    for c in schemas.TRANSACTION_COLUMNS:
        if c in ("accountholderaccount", "counterpartyaccount"):
            order += [f"{c}_{f.name}".lower() for f in schemas.BANK_ACCOUNT.fields]
        elif c == "amount":
            order += [f"amounts_{f.name}".lower() for f in schemas.AMOUNT.fields]
        elif c == "created_at":
            order += schemas.EMBEDDING_COLUMNS + ["created_at"]
        else:
            order.append(c)
    return tables.save_table(flat.select(*order), FLAT_TRANSACTIONS)
