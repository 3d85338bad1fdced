"""Loading the platform's tables and saving result tables in a catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowvec.schemas import TABLES
from rowvec.session import join_path, new_run_dir


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet dataset) inside ``tables_dir``."""
    return join_path(tables_dir, f"{name}.parquet")


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the folder, under its declared schema where it has one.

    Dates are written as text in UTC by many jobs, so the session is set to UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read.schema(TABLES[name]) if name in TABLES else spark.read
    return reader.parquet(table_path(tables_dir, name))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """``CREATE DATABASE IF NOT EXISTS``, optionally at an explicit location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def save_table(
    df: DataFrame,
    table: str,
    location: str | None = None,
    mode: str = "overwrite",
    cluster_by: str | None = None,
) -> DataFrame:
    """Create or replace a Parquet table ``database.table`` and return it as read back.

    ``location`` places the files explicitly (``file:``, ``hdfs:`` or ``s3a:``);
    otherwise a fresh folder under the session's work folder is used. With
    ``cluster_by`` each file is sorted by that key, which keeps row-group
    min/max statistics tight for key lookups without an extra shuffle.
    """
    spark = df.sparkSession
    database, _, name = table.rpartition(".")
    if database:
        ensure_database(spark, database)
    location = location or new_run_dir(spark, f"table-{table.replace('.', '-')}")
    if cluster_by:
        df = df.sortWithinPartitions(cluster_by)
    df.write.mode(mode).format("parquet").option("path", location).saveAsTable(table)
    return spark.table(table)


def hadoop_path(spark: SparkSession, path: str):
    """``path`` and its file system, as Hadoop's objects."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    found, files = hadoop_path(spark, path)
    return files.exists(found)


def _is_dir(spark: SparkSession, path: str) -> bool:
    found, files = hadoop_path(spark, path)
    return files.getFileStatus(found).isDirectory()


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table: a folder of files, or one file watched inside its folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or ".")
