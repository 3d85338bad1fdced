"""Nested and flat forms of the embedded tables, and one-row-per-element views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowvec import schemas
from rowvec.functions import json_fields as jf


def holder_address(df: DataFrame) -> DataFrame:
    """_id and the parsed address struct."""
    return df.select("_id", jf.parse_address(F.col("address")).alias("address"))


def holder_accounts(df: DataFrame) -> DataFrame:
    """_id and the parsed accounts struct (bank-account and card arrays)."""
    return df.select("_id", jf.parse_accounts(F.col("accounts")).alias("accounts"))


def party_accounts(df: DataFrame) -> DataFrame:
    """_id and both party accounts of each transaction as structs."""
    return df.select(
        "_id",
        jf.parse_bank_account(F.col("accountholderaccount")).alias("accountholderaccount"),
        jf.parse_bank_account(F.col("counterpartyaccount")).alias("counterpartyaccount"),
    )


def amounts(df: DataFrame) -> DataFrame:
    """_id and the typed amounts struct."""
    return df.select("_id", jf.parse_amount(F.col("amount")).alias("amounts"))


def unwind(df: DataFrame, array_col: str, element: T.StructType) -> DataFrame:
    """One row per array element with its 0-based ``pos``; empty or null arrays keep one null row."""
    fields = [F.col(f"_e.{f.name}").alias(f.name) for f in element.fields]
    exploded = df.select("_id", F.posexplode_outer(array_col).alias("pos", "_e"))
    return exploded.select("_id", F.col("pos").cast("int").alias("pos"), *fields)


def latest_by(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the one with the largest ``order`` (partial aggregate, skew-safe).

    Rows without a key are no versions of each other, so each stays.
    """
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key, F.when(F.col(key).isNull(), F.col(order)).alias("_own")).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_r"))
    return picked.select(*[F.col(key) if c == key else F.col(f"_r.{c}") for c in df.columns])


def nested_holders(embedded: DataFrame) -> DataFrame:
    """Embedded holders, one per nationalid, with _id as text and typed JSON columns."""
    out = []
    for c in embedded.columns:
        if c == "_id":
            out.append(F.col("_id").cast("string").alias("_id"))
        elif c == "address":
            out.append(jf.parse_address(F.col(c)).alias(c))
        elif c == "accounts":
            out.append(jf.parse_accounts(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return embedded.select(*out)


def nested_transactions(embedded: DataFrame) -> DataFrame:
    """Embedded transactions, one per eventid, with typed accounts and amounts.

    ``amount`` is replaced by ``amounts``, placed after ``usercode``.
    """
    out = []
    for c in embedded.columns:
        if c == "_id":
            out.append(F.col("_id").cast("string").alias("_id"))
        elif c in ("accountholderaccount", "counterpartyaccount"):
            out.append(jf.parse_bank_account(F.col(c)).alias(c))
        elif c == "amount":
            continue
        elif c == "embedding_vector":
            out.append(jf.parse_amount(F.col("amount")).alias("amounts"))
            out.append(F.col(c))
        else:
            out.append(F.col(c))
    return embedded.select(*out)


def flatten(df: DataFrame) -> DataFrame:
    """Replace each top-level struct column by one column per field.

    Names are ``<struct>_<field>`` in lower case; arrays stay arrays; a null
    struct gives nulls in all its columns.
    """
    out = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StructType):
            for sub in field.dataType.fields:
                out.append(F.col(field.name)[sub.name].alias(f"{field.name}_{sub.name}".lower()))
        else:
            out.append(F.col(field.name))
    return df.select(*out)


def structs_to_json(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Write struct columns back as compact JSON text (``{source: target}``)."""
    keep = [c for c in df.columns if c not in columns]
    return df.select(*keep, *[jf.to_json_text(F.col(s)).alias(t) for s, t in columns.items()])
