"""Typed views of the JSON text columns (address, accounts, party account, amount).

Parsing is by exact, case-sensitive key. A missing key or JSON null gives a
null field; null text, malformed JSON, or JSON that is not an object gives a
null struct, so a bad value never drops its row. All of it is built-in
``from_json``, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowvec import schemas

# Standard JSON only: no single-quoted strings, NaN or other lenient extensions.
STRICT = {"allowSingleQuotes": "false", "allowUnquotedFieldNames": "false", "allowNonNumericNumbers": "false"}
# Writing keeps null fields as JSON null instead of dropping them.
KEEP_NULLS = {"ignoreNullFields": "false"}


def _read_object(text: Column, kind: T.DataType) -> Column:
    """Value of type ``kind`` read from a JSON object, null for anything else.

    The text is read as the one element of an array, since a parser for a single value
    ignores what follows it. The lambda names the parsed array, so that each text is parsed once.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(kind), STRICT)
    return F.get(F.transform(F.array(parsed), lambda read: F.when(F.size(read) == 1, F.get(read, 0))), 0)


def object_fields(text: Column) -> Column:
    """``map<string,string>`` of a JSON object's top-level fields, null unless an object.

    Nested values come back as their compact JSON text.
    """
    return _read_object(text, T.MapType(T.StringType(), T.StringType()))


def parse_object(text: Column, schema: T.StructType) -> Column:
    """Struct of ``schema`` read from a JSON object, null when not an object."""
    return _read_object(text, schema)


def parse_address(text: Column) -> Column:
    """Six-field address struct."""
    return parse_object(text, schemas.ADDRESS)


def parse_accounts(text: Column) -> Column:
    """``struct<bankAccounts: array<BANK_ACCOUNT>, creditCards: array<CARD>>``."""
    return parse_object(text, schemas.ACCOUNTS)


def parse_bank_account(text: Column) -> Column:
    """Seven-field bank-account struct of a transaction party."""
    return parse_object(text, schemas.BANK_ACCOUNT)


def parse_amount(text: Column) -> Column:
    """Amount struct with decimal(18,2) money and decimal(18,6) rate, never binary floats."""
    return parse_object(text, schemas.AMOUNT)


def to_json_text(value: Column) -> Column:
    """Compact JSON of a struct, fields in struct order, nulls written as null."""
    return F.when(value.isNotNull(), F.to_json(value, KEEP_NULLS))
