"""Jobs driven from Spark SQL, and file and table I/O jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from rowvec import schemas
from rowvec.functions import sql_functions as sqlf
from rowvec.functions.encoders import Encoder
from rowvec.operators import embedding
from rowvec.session import cut_lineage, new_run_dir
from rowvec.sources import files, snapshot, tables

NAME_EXPORT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("upper_name", T.StringType()),
    T.StructField("lastname", T.StringType()),
    T.StructField("upper_firstname", T.StringType()),
    T.StructField("upper_lastname", T.StringType()),
])
NAME_EXPORT_SCAN = T.StructType([T.StructField("id", T.IntegerType())] + NAME_EXPORT.fields[1:])


def _view(spark: SparkSession, tables_dir: str, name: str) -> None:
    tables.load(spark, tables_dir, name).createOrReplaceTempView(name)


def sql_holder_embedding(spark: SparkSession, tables_dir: str, encoder: Encoder | None = None) -> DataFrame:
    """``generate_ah_embedding(384, ...)`` over the holder table, from SQL."""
    sqlf.register_embedding_functions(spark, encoder)
    _view(spark, tables_dir, "accountholders")
    args = ", ".join(n for n, _ in schemas.HOLDER_PROFILE)
    return spark.sql(f"SELECT _id, generate_ah_embedding(384, {args}) AS embedding_vector FROM accountholders")


def sql_transaction_embedding(spark: SparkSession, tables_dir: str, encoder: Encoder | None = None) -> DataFrame:
    """``generate_txn_embedding(384, ...)`` over the transaction table, from SQL."""
    sqlf.register_embedding_functions(spark, encoder)
    _view(spark, tables_dir, "payment_legs")
    args = ", ".join(n for n, _ in schemas.TRANSACTION_PROFILE)
    return spark.sql(f"SELECT _id, generate_txn_embedding(384, {args}) AS embedding_vector FROM payment_legs")


UPPER_QUERY = ("SELECT _id, firstname, lastname, upper_case(firstname) AS upper_firstname, "
               "upper_case(lastname) AS upper_lastname FROM accountholders")


def sql_scalar_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register ``upper_case`` for SQL, query with it, replace it, then drop it.

    The result is materialised before the function is dropped; afterwards
    the same query must fail to resolve.
    """
    _view(spark, tables_dir, "accountholders")
    sqlf.register_scalar_function(spark, "upper_case", sqlf.upper_case)
    result = cut_lineage(spark.sql(UPPER_QUERY))
    sqlf.register_scalar_function(spark, "upper_case", sqlf.upper_case)
    sqlf.drop_function(spark, "upper_case")
    try:
        spark.sql(UPPER_QUERY).schema
    except AnalysisException:
        return result
    raise RuntimeError("upper_case still resolves after it was dropped")


def sql_typed_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settlement date and converted value of each request, by user functions called from SQL.

    ``converted`` is then replaced by a function that cuts instead of rounding, and called again.
    """
    tables.load(spark, tables_dir, "payment_requests").dropDuplicates(["request_id"]).createOrReplaceTempView("requests")
    money = ("DECIMAL(18,2)", "DECIMAL(18,6)")
    sqlf.register_scalar_function(spark, "value_date", sqlf.value_date, "date", ("TIMESTAMP", "INT"))
    sqlf.register_scalar_function(spark, "converted", sqlf.converted, "decimal(18,2)", money)
    cut_lineage(spark.sql("SELECT request_id, value_date(requested_at, settlement_days) AS settlement_date, "
                          "converted(base_value, roe) AS value, base_value, roe FROM requests")).createOrReplaceTempView("rounded")
    sqlf.register_scalar_function(spark, "converted", sqlf.converted_cut, "decimal(18,2)", money)
    return spark.sql("SELECT request_id, settlement_date, value, converted(base_value, roe) AS value_cut FROM rounded")


def _insert_upper_names(spark: SparkSession, tables_dir: str, target: str) -> None:
    _view(spark, tables_dir, "accountholders")
    sqlf.register_scalar_function(spark, "upper_case", sqlf.upper_case)
    spark.sql(f"INSERT INTO {target} (id, lastname, upper_firstname, upper_lastname) "
              "SELECT _id, lastname, upper_case(firstname), upper_case(lastname) FROM accountholders")


def insert_named_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert holder names into named columns of an existing table; others stay null."""
    tables.ensure_database(spark, "exports")
    location = new_run_dir(spark, "name-table")
    spark.sql("DROP TABLE IF EXISTS exports.upper_names")
    spark.sql("CREATE TABLE exports.upper_names (id BIGINT, upper_name STRING, lastname STRING, "
              f"upper_firstname STRING, upper_lastname STRING) USING parquet LOCATION '{location}'")
    _view(spark, tables_dir, "accountholders")
    spark.sql("INSERT INTO exports.upper_names (id, lastname, upper_firstname, upper_lastname) "
              "SELECT _id, lastname, upper(firstname), upper(lastname) FROM accountholders")
    return spark.table("exports.upper_names")


def upper_name_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper-cased holder names inserted into a comma-separated sink table, read back."""
    tables.ensure_database(spark, "exports")
    location = new_run_dir(spark, "name-export")
    spark.sql("DROP TABLE IF EXISTS exports.upper_names_csv")
    options = ", ".join(f"'{k}' '{v}'" for k, v in files.CSV_OPTIONS.items()
                        if k not in ("timestampFormat",))
    spark.sql("CREATE TABLE exports.upper_names_csv (id BIGINT, upper_name STRING, lastname STRING, "
              f"upper_firstname STRING, upper_lastname STRING) USING csv "
              f"OPTIONS ({options}) LOCATION '{location}'")
    _insert_upper_names(spark, tables_dir, "exports.upper_names_csv")
    return files.read_csv(spark, location, NAME_EXPORT)


def csv_vector_export(spark: SparkSession, tables_dir: str, encoder: Encoder | None = None) -> DataFrame:
    """Embedded holders written as CSV (vectors as JSON text) and read back unchanged."""
    holders = tables.load(spark, tables_dir, "accountholders")
    embedded = embedding.embed_holders(holders, encoder)
    path = new_run_dir(spark, "holders-csv")
    files.write_csv(embedded, path)
    return files.read_csv(spark, path, schemas.EMBEDDED_HOLDER)


def snapshot_scan(spark: SparkSession, tables_dir: str, chunks: int | None = None) -> DataFrame:
    """The whole holder table read as contiguous ``_id`` ranges, each row once."""
    return snapshot.scan_table(tables.load(spark, tables_dir, "accountholders"), "_id", chunks).select(*schemas.HOLDER_COLUMNS)


def zero_vector_on_failure(spark: SparkSession, tables_dir: str, encoder: Encoder | None = None) -> DataFrame:
    """Embedded holders and transactions, where rows whose encoding failed carry ``dims`` zeros.

    The default hashing encoder never fails. With one that does, failing rows
    are zero-filled and marked while the others keep their vectors.
    """
    holders = embedding.embed_holders(tables.load(spark, tables_dir, "accountholders"), encoder, keep_encoding=True)
    legs = embedding.embed_transactions(tables.load(spark, tables_dir, "payment_legs"), encoder, keep_encoding=True)
    columns = ["_id", "embedding_vector", F.col("_encoding.failed").alias("failed")]
    return (holders.select(F.lit("holder").alias("record"), *columns)
            .unionByName(legs.select(F.lit("transaction").alias("record"), *columns)))
