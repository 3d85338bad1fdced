"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowvec.session import ship_package

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """Column names based on ``wanted`` that clash with no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    names = []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        names.append(name)
    return names


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only, whatever the locale."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_workers(spark: SparkSession, batch_mb: int = 16) -> None:
    """Prepare Python workers for long texts: ship this package and bound batches by bytes."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(batch_mb << 20))
