"""Entity schemas, declared column lengths, JSON shapes and profile labels.

One StructType per entity; the embedded, nested and flat layers are derived from
these so columns are always bound by name, never by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
TS = T.TimestampType()

# Account holder table: 12 columns, key _id.
HOLDER = T.StructType([
    T.StructField("_id", L, False),
    T.StructField("nationalid", S),
    T.StructField("firstname", S),
    T.StructField("lastname", S),
    T.StructField("dob", S),
    T.StructField("gender", S),
    T.StructField("children", I),
    T.StructField("address", S),
    T.StructField("accounts", S),
    T.StructField("emailaddress", S),
    T.StructField("mobilephonenumber", S),
    T.StructField("created_at", TS),
])
HOLDER_COLUMNS = [f.name for f in HOLDER.fields]

# Operational transaction table: 39 columns, key _id.
_TXN_INT_COLUMNS = {"numberoftransactions", "schemaversion"}
TRANSACTION_COLUMNS = [
    "_id", "eventid", "transactionid", "eventtime", "direction", "eventtype",
    "creationdate", "accountholdernationalid", "accountholderaccount",
    "counterpartynationalid", "counterpartyaccount", "tenantid", "fromid",
    "accountagentid", "fromfibranchid", "accountnumber", "toid", "accountidcode",
    "counterpartyagentid", "tofibranchid", "counterpartynumber", "counterpartyidcode",
    "amount", "msgtype", "settlementclearingsystemcode", "paymentclearingsystemreference",
    "requestexecutiondate", "settlementdate", "destinationcountry", "localinstrument",
    "msgstatus", "paymentmethod", "settlementmethod", "transactiontype",
    "verificationresult", "numberoftransactions", "schemaversion", "usercode", "created_at",
]


def _txn_type(name: str) -> T.DataType:
    if name == "_id":
        return L
    if name == "created_at":
        return TS
    if name in _TXN_INT_COLUMNS:
        return I
    return S


TRANSACTION = T.StructType(
    [T.StructField(c, _txn_type(c), c != "_id") for c in TRANSACTION_COLUMNS]
)
# Transaction columns as produced by a payment, before the table assigns keys.
LEG_COLUMNS = [c for c in TRANSACTION_COLUMNS if c not in ("_id", "created_at")]
LEG = T.StructType([TRANSACTION[c] for c in LEG_COLUMNS])

# Embedded tables add these three columns immediately before created_at.
EMBEDDING_COLUMNS = ["embedding_vector", "embedding_dimensions", "embedding_timestamp"]
EMBEDDING_FIELDS = [
    T.StructField("embedding_vector", T.ArrayType(T.DoubleType())),
    T.StructField("embedding_dimensions", I),
    T.StructField("embedding_timestamp", TS),
]


def with_embedding(schema: T.StructType) -> T.StructType:
    """The embedded form of a source schema: vector columns before created_at."""
    fields = [f for f in schema.fields if f.name != "created_at"]
    return T.StructType(fields + EMBEDDING_FIELDS + [schema["created_at"]])


EMBEDDED_HOLDER = with_embedding(HOLDER)
EMBEDDED_TRANSACTION = with_embedding(TRANSACTION)

# Declared VARCHAR lengths of the operational tables (column -> max characters).
HOLDER_LENGTHS = {
    "nationalid": 16, "firstname": 100, "lastname": 100, "dob": 10, "gender": 10,
    "emailaddress": 100, "mobilephonenumber": 20,
}
HOLDER_REQUIRED = ["_id", "nationalid", "created_at"]
TRANSACTION_LENGTHS = {
    "eventid": 36, "transactionid": 36, "eventtime": 30, "direction": 8, "eventtype": 10,
    "creationdate": 20, "accountholdernationalid": 16, "counterpartynationalid": 16,
    "tenantid": 8, "fromid": 8, "accountagentid": 8, "fromfibranchid": 6,
    "accountnumber": 16, "toid": 8, "accountidcode": 5, "counterpartyagentid": 8,
    "tofibranchid": 6, "counterpartynumber": 16, "counterpartyidcode": 5, "msgtype": 6,
    "settlementclearingsystemcode": 5, "paymentclearingsystemreference": 12,
    "requestexecutiondate": 10, "settlementdate": 10, "destinationcountry": 30,
    "localinstrument": 2, "msgstatus": 12, "paymentmethod": 4, "settlementmethod": 4,
    "transactiontype": 2, "verificationresult": 4, "usercode": 4,
}
TRANSACTION_REQUIRED = ["_id", "eventid", "transactionid", "created_at"]

# JSON shapes carried in text columns; keys are case-sensitive.
ADDRESS = T.StructType([T.StructField(n, S) for n in (
    "streetAddress", "suburb", "town", "province", "country", "postalCode")])
BANK_ACCOUNT = T.StructType([T.StructField(n, S) for n in (
    "tenantId", "branchId", "accountId", "entityId", "accountType", "openingDate", "idCode")])
CARD = T.StructType([T.StructField(n, S) for n in (
    "cardNumber", "cardType", "expDate", "issuingBank", "tenantId")])
ACCOUNTS = T.StructType([
    T.StructField("bankAccounts", T.ArrayType(BANK_ACCOUNT)),
    T.StructField("creditCards", T.ArrayType(CARD)),
])
AMOUNT = T.StructType([
    T.StructField("baseCurrency", S),
    T.StructField("baseValue", T.DecimalType(18, 2)),
    T.StructField("roe", T.DecimalType(18, 6)),
    T.StructField("currency", S),
    T.StructField("value", T.DecimalType(18, 2)),
])

# Change events: decoded before/after images carry all 12 holder columns as
# compact JSON, with created_at as ISO-8601 UTC text.
CHANGE_EVENT = T.StructType([
    T.StructField("lsn", L),
    T.StructField("op", S),
    T.StructField("commit_ts", TS),
    T.StructField("key_id", L),
    T.StructField("before", S),
    T.StructField("after", S),
])
HOLDER_IMAGE = T.StructType(
    [T.StructField(f.name, S if f.name == "created_at" else f.dataType) for f in HOLDER.fields]
)

# Bank directory document: each choice has a selection weight and the bank's fields.
BANK_FIELDS = ["memberNo", "memberName", "displayName", "tenantId", "bicFi", "swiftCode", "mnemonic",
               "branch_start", "branch_end", "sponsored_by"]
BANK_DIRECTORY = T.StructType([T.StructField("choices", T.ArrayType(T.StructType([
    T.StructField("weight", I),
    T.StructField("value", T.StructType([T.StructField(c, S) for c in BANK_FIELDS])),
])))])

# Declared schemas of the source tables, by table name.
TABLES = {"accountholders": HOLDER, "payment_legs": TRANSACTION, "holder_changes": CHANGE_EVENT}

# Profile fields, in text order, with their labels. Holders embed nine fields;
# _id, nationalid and created_at never enter the text.
HOLDER_PROFILE = [
    ("firstname", "First name"),
    ("lastname", "Last name"),
    ("dob", "Date of birth"),
    ("gender", "Gender"),
    ("children", "Children"),
    ("address", "Address"),
    ("accounts", "Accounts"),
    ("emailaddress", "Email"),
    ("mobilephonenumber", "Mobile"),
]
HOLDER_FALLBACK = "Unknown account holder profile"

# Transactions embed 36 fields; _id, eventid and created_at never enter the text.
TRANSACTION_PROFILE = [
    ("transactionid", "Txn time"),
    ("eventtime", "Event time"),
    ("direction", "Direction"),
    ("eventtype", "Event type"),
    ("creationdate", "Creation date"),
    ("accountholdernationalid", "Account holder national ID"),
    ("accountholderaccount", "Account holder account"),
    ("counterpartynationalid", "Counterparty national ID"),
    ("counterpartyaccount", "Counterparty account"),
    ("tenantid", "Tenant ID"),
    ("fromid", "From ID"),
    ("accountagentid", "Account agent ID"),
    ("fromfibranchid", "From FI branch ID"),
    ("accountnumber", "Account number"),
    ("toid", "To ID"),
    ("accountidcode", "Account ID code"),
    ("counterpartyagentid", "Counterparty agent ID"),
    ("tofibranchid", "To FI branch ID"),
    ("counterpartynumber", "Counterparty number"),
    ("counterpartyidcode", "Counterparty ID code"),
    ("amount", "Amount"),
    ("msgtype", "Message type"),
    ("settlementclearingsystemcode", "Settlement clearing system code"),
    ("paymentclearingsystemreference", "Payment clearing system reference"),
    ("requestexecutiondate", "Request execution date"),
    ("settlementdate", "Settlement date"),
    ("destinationcountry", "Destination country"),
    ("localinstrument", "Local instrument"),
    ("msgstatus", "Message status"),
    ("paymentmethod", "Payment method"),
    ("settlementmethod", "Settlement method"),
    ("transactiontype", "Transaction type"),
    ("verificationresult", "Verification result"),
    ("numberoftransactions", "Number of transactions"),
    ("schemaversion", "Schema version"),
    ("usercode", "User code"),
]
TRANSACTION_FALLBACK = "Unknown transaction profile"

DEFAULT_DIMS = 384
