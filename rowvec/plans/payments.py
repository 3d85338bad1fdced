"""Jobs that turn payment instructions into two-leg transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowvec import schemas
from rowvec.functions.encoders import Encoder
from rowvec.operators import embedding
from rowvec.operators import payments as pay
from rowvec.operators.holder_at_time import attach_holder_at_time
from rowvec.plans import nested_tables
from rowvec.session import new_run_dir
from rowvec.sources import tables
from rowvec.streaming.keyed_log import KeyedLog


def _requests_and_holders(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (tables.load(spark, tables_dir, "payment_requests"),
            tables.load(spark, tables_dir, "accountholders"))


def attach_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payer and payee holder of each request whose parties are both known."""
    requests, holders = _requests_and_holders(spark, tables_dir)
    return pay.attach_parties(requests, holders).select(
        "request_id", "payer_id", "payee_id", "payer_accounts", "payee_accounts")


def pick_party_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bank account chosen for each party, with its bank, branch and number."""
    requests, holders = _requests_and_holders(spark, tables_dir)
    picked = pay.pick_accounts(pay.attach_parties(requests, holders))
    return picked.select("request_id", *[
        f"{side}_{field}" for side in ("payer", "payee")
        for field in ("tenantid", "branchid", "accountid", "account")])


def enrich_bank_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each holder bank account with the member name of its bank code."""
    accounts = nested_tables.unwind_bank_accounts(spark, tables_dir)
    banks = tables.load(spark, tables_dir, "banks")
    return pay.enrich_bank_names(accounts.select("_id", "pos", "tenantId"), banks).select(
        "_id", "pos", "tenantId", "bank_name")


def weighted_bank_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable, weight-proportional bank for each distinct request."""
    return pay.weighted_assign(tables.load(spark, tables_dir, "payment_requests"),
                               tables.load(spark, tables_dir, "banks"))


def fx_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's converted value, exact decimal rounded half up to 2 places."""
    requests = pay.distinct_requests(tables.load(spark, tables_dir, "payment_requests"))
    return requests.select(
        "request_id", "base_currency", "base_value", "roe", "currency",
        pay.fx_value(F.col("base_value"), F.col("roe")).alias("value"))


def payment_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's event time, creation time, execution and settlement dates."""
    requests = pay.distinct_requests(tables.load(spark, tables_dir, "payment_requests"))
    dates = pay.payment_dates(F.col("requested_at"), F.col("execution_days"), F.col("settlement_days"))
    return requests.select("request_id", *[v.alias(k) for k, v in dates.items()])


def outbound_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payer's outbound row of every payable request."""
    requests, holders = _requests_and_holders(spark, tables_dir)
    return pay.outbound_legs(pay.pick_accounts(pay.attach_parties(requests, holders)))


def inbound_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payee's inbound mirror of every outbound row."""
    return pay.inbound_legs(outbound_legs(spark, tables_dir))


def payment_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both legs of every payment in one table, from one pass over the requests."""
    requests, holders = _requests_and_holders(spark, tables_dir)
    return pay.build_legs(requests, holders)


def next_transaction_id(spark: SparkSession, tables_dir: str) -> int:
    """One more than the largest existing transaction key (1 for an empty table)."""
    top = tables.load(spark, tables_dir, "payment_legs").agg(F.max("_id")).first()[0]
    return int(top or 0) + 1


def assign_ids_and_defaults(spark: SparkSession, tables_dir: str, start: int | None = None) -> DataFrame:
    """New legs numbered from ``start`` in event-time order, with one load time."""
    start = next_transaction_id(spark, tables_dir) if start is None else start
    numbered = pay.assign_ids(payment_ledger(spark, tables_dir), start)
    return numbered.select("transactionid", "direction", "_id", "created_at")


def append_legs(spark: SparkSession, tables_dir: str, location: str | None = None) -> str:
    """Build, number and append both legs of every payable request; returns the table folder.

    The folder holds transaction-table rows (39 columns); reruns with a new
    folder reproduce the same legs and event IDs. In a folder that holds rows already, keys go on after theirs.
    """
    start = next_transaction_id(spark, tables_dir)
    location = location or new_run_dir(spark, "transactions-appended")
    if tables.path_exists(spark, location):
        start = max(start, (spark.read.parquet(location).agg(F.max("_id")).first()[0] or 0) + 1)
    numbered = pay.assign_ids(payment_ledger(spark, tables_dir), start)
    numbered.select(*schemas.TRANSACTION_COLUMNS).write.mode("append").option("compression", "zstd").parquet(location)
    return location


def payment_legs_from_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs of every payable request, appended with new keys and read back."""
    appended = spark.read.parquet(append_legs(spark, tables_dir))
    return appended.select(*schemas.LEG_COLUMNS)


def upsert_embedded_legs(spark: SparkSession, tables_dir: str, table: KeyedLog,
                         encoder: Encoder | None = None) -> DataFrame:
    """Build and embed the legs of every payable request and upsert them by ``_id``.

    Keys follow from the requests and the transaction table alone, so running the job
    again over the same requests replaces its rows. Returns the legs of this run.
    """
    legs = spark.read.parquet(append_legs(spark, tables_dir))
    run = table.batches()
    table.append(embedding.embed_transactions(legs, encoder)
                 .withColumns({"_seq": F.lit(run).cast("long"), "_op": F.lit("u")}), "payments", run)
    return legs


def embedded_transactions(spark: SparkSession, location: str | None = None) -> KeyedLog:
    """The keyed table of embedded transactions at ``location`` (a new one if left out)."""
    return KeyedLog(spark, location or new_run_dir(spark, "transactions-embedded"), "_id", "_seq")


def payments_embedded(spark: SparkSession, tables_dir: str, encoder: Encoder | None = None,
                      location: str | None = None) -> DataFrame:
    """Both legs of every payable request, embedded and upserted by ``_id`` into a keyed table."""
    table = embedded_transactions(spark, location)
    upsert_embedded_legs(spark, tables_dir, table, encoder)
    return table.current().select(*schemas.LEG_COLUMNS, *schemas.EMBEDDING_COLUMNS)


def embedded_transaction_upsert(spark: SparkSession, tables_dir: str, encoder: Encoder | None = None,
                                location: str | None = None) -> DataFrame:
    """The embedded transaction table after the legs of new requests were upserted, twice.

    The second run stands for a repeated job: it replaces rows and adds none.
    """
    table = embedded_transactions(spark, location)
    existing = embedding.embed_transactions(tables.load(spark, tables_dir, "payment_legs"), encoder)
    table.append(existing.withColumns({"_seq": F.lit(-1).cast("long"), "_op": F.lit("r")}), "existing", 0)
    for _ in range(2):
        upsert_embedded_legs(spark, tables_dir, table, encoder)
    return table.current().select(*[f.name for f in schemas.EMBEDDED_TRANSACTION.fields])


def payment_holder_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction row with its holder's details as they stood when the row was created."""
    return attach_holder_at_time(*[tables.load(spark, tables_dir, t) for t in ("payment_legs", "accountholders", "holder_changes")])
