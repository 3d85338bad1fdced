"""Delimited-text sinks and lenient scans, the bank directory document, and the JDBC append sink.

CSV is written RFC-4180 style (quotes doubled, fields with separators, quotes
or line breaks quoted) with null written as nothing and the empty string as
``""``, so both survive a round trip. Arrays and structs are written as JSON
text and timestamps as ISO-8601 UTC with microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowvec.schemas import BANK_DIRECTORY, BANK_FIELDS

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "multiLine": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# The reader hands back a quoted empty field as this mark (an unquoted empty
# field is null); it is turned back into the empty string.
EMPTY_MARK = "\u0001empty\u0001"


def to_text_columns(df: DataFrame) -> DataFrame:
    """Arrays, maps and structs as JSON text so a CSV writer accepts them."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            out.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write delimited files with a header line."""
    options = dict(CSV_OPTIONS, sep=sep)
    to_text_columns(df).write.mode(mode).options(**options).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read files written by :func:`write_csv` back into ``schema``.

    JSON-text columns are parsed back into their array or struct types.
    """
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
                      else f.dataType) for f in schema.fields])
    options = dict(CSV_OPTIONS, sep=sep, emptyValue=EMPTY_MARK)
    raw = spark.read.options(**options).schema(text_schema).csv(path)
    cols: list[Column] = []
    for f in schema.fields:
        value = F.col(f.name)
        if isinstance(text_schema[f.name].dataType, T.StringType):
            value = F.when(value == F.lit(EMPTY_MARK), F.lit("")).otherwise(value)
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            value = F.from_json(value, f.dataType)
        cols.append(value.alias(f.name))
    return raw.select(*cols)


def parse_csv_lines(lines: DataFrame, line: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Parse one delimited record per line leniently into ``schema``.

    A field that does not parse as its type, or is empty, is null; missing
    trailing fields are null; extra fields are dropped; quoted fields lose
    their quotes and keep their separators; a line-ending carriage return is
    removed first.
    """
    options = {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE", "nullValue": ""}
    clean = F.regexp_replace(F.col(line), "\r$", "")
    parsed = F.from_csv(clean, schema.simpleString(), options)
    return lines.withColumn("_rec", parsed)


def scan_csv_lenient(spark: SparkSession, path: str, schema: T.StructType,
                     sep: str = ",") -> DataFrame:
    """Read delimited text files with a header leniently: bad fields become null.

    Returns ``source_file`` (the file's path), ``line_no`` (1-based, header
    included), any partition columns of the folder, and the schema's columns,
    one row per non-empty data line. Files are read as lines, so every record
    is one line. Line numbers are found without sending a file to a single
    task: each split is numbered locally and offset by the line counts of the
    earlier splits of the same file.
    """
    text = spark.read.text(path)
    partitions = [c for c in text.columns if c != "value"]
    raw = text.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("_line"), *partitions)
    local = raw.withColumn(
        "_r", F.row_number().over(Window.partitionBy("source_file", "_start").orderBy("_pos")))
    counts = raw.groupBy("source_file", "_start").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("source_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("source_file", "_start",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    numbered = local.join(offsets, ["source_file", "_start"]).select(
        "source_file", (F.col("_off") + F.col("_r")).cast("int").alias("line_no"), "_line", *partitions)
    data = numbered.where((F.col("line_no") > 1) & (F.regexp_replace("_line", "\r$", "") != ""))
    parsed = parse_csv_lines(data, "_line", schema, sep)
    return parsed.select("source_file", "line_no", *partitions,
                         *[F.col(f"_rec.{f.name}").alias(f.name) for f in schema.fields])


def read_bank_directory(spark: SparkSession, path: str) -> DataFrame:
    """Banks of a directory document: a JSON object whose array ``choices`` has an element per bank.

    Keys are matched exactly and unknown ones ignored; a missing key or null gives null.
    A document that is not valid under the declared schema fails the job.
    """
    document = spark.read.schema(BANK_DIRECTORY).options(multiLine=True, mode="FAILFAST").json(path)
    banks = document.select(F.explode("choices").alias("bank")).select("bank.weight", "bank.value.*")
    return banks.select(*[F.col(c).alias(c.lower()) for c in ("memberNo", "weight", *BANK_FIELDS[1:])])


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000) -> None:
    """Append rows to an existing database table over JDBC (one connection per partition)."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode="append", properties=props)
