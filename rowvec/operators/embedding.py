"""Embedding operators: render, encode, cut, zero-fill and stamp records.

The embedded form of a table keeps every source column unchanged and adds
``embedding_vector``, ``embedding_dimensions`` and ``embedding_timestamp``
immediately before ``created_at``.

Only the text column crosses to Python (inside the encoder); rendering,
cutting, zero-filling and stamping are built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rowvec import schemas
from rowvec.functions import text as text_fn
from rowvec.functions.encoders import Encoder, HashingEncoder

ENCODING = "_encoding"


def validate_dims(dims: int | None) -> int:
    """Reject null, negative or non-integer dimension counts before any work."""
    if dims is None or isinstance(dims, bool) or not isinstance(dims, int) or dims < 0:
        raise ValueError(f"dims must be a non-negative integer, got {dims!r}")
    return dims


def truncate_vector(vector: Column, dims: int) -> Column:
    """First ``dims`` values widened to double; no padding, no renormalising."""
    validate_dims(dims)
    return F.slice(vector, 1, dims).cast("array<double>")


def zero_vector(dims: int) -> Column:
    """``dims`` zeros, the vector given to rows whose encoding failed."""
    return F.array_repeat(F.lit(0.0), F.lit(dims))


def processing_time() -> Column:
    """One processing time per query (or micro-batch), cut to milliseconds."""
    return F.date_trunc("millisecond", F.current_timestamp())


MODEL_TASKS = 8  # tasks for each core when a model runs, so that all cores end at about the same time


def spread_for_python(df: DataFrame, runs_model: bool = False) -> DataFrame:
    """Spread a batch input over the cluster before a Python stage.

    An input read from fewer files than the cluster has cores is redistributed
    round-robin so every core encodes. Larger inputs, and frames that are not
    plain files, are left alone. Where each row ``runs_model``, which takes far longer
    than moving it, files of any number are redistributed, to several equal tasks
    for each core. Only file names are looked at, so no job runs.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    files = len(df.inputFiles())
    if files and runs_model:
        return df.repartition(MODEL_TASKS * target)
    return df.repartition(target) if 0 < files < target else df


def embedded_columns(columns: list[str], vector: Column, dims: int) -> list[Column]:
    """A record's columns with the three embedding columns before ``created_at``."""
    own = [F.col(c) for c in columns if c != "created_at"]
    added = [vector.alias("embedding_vector"), F.lit(dims).cast("int").alias("embedding_dimensions"),
             processing_time().alias("embedding_timestamp")]
    return own + added + [F.col(c) for c in columns if c == "created_at"]


def embed(
    df: DataFrame,
    text: Column,
    encoder: Encoder | None = None,
    dims: int = schemas.DEFAULT_DIMS,
    keep_encoding: bool = False,
) -> DataFrame:
    """Add the three embedding columns, computed from ``text``, before created_at.

    A row whose encoding raises gets ``dims`` zeros and is kept. With
    ``keep_encoding`` the raw encoder struct stays as column ``_encoding`` for
    metrics (drop it before writing).
    """
    validate_dims(dims)
    encoder = encoder or HashingEncoder()
    encoded = spread_for_python(df, encoder.runs_model).withColumn(ENCODING, encoder.encode(text))
    vector = F.when(F.col(f"{ENCODING}.failed"), zero_vector(dims)).otherwise(
        truncate_vector(F.col(f"{ENCODING}.vector"), dims))
    return encoded.select(*embedded_columns(df.columns, vector, dims), *([ENCODING] if keep_encoding else []))


def embed_holders(df: DataFrame, encoder: Encoder | None = None,
                  dims: int = schemas.DEFAULT_DIMS, keep_encoding: bool = False) -> DataFrame:
    """Embedded account holders: 12 columns in, 15 out."""
    return embed(df, text_fn.holder_text(), encoder, dims, keep_encoding)


def embed_transactions(df: DataFrame, encoder: Encoder | None = None,
                       dims: int = schemas.DEFAULT_DIMS, keep_encoding: bool = False) -> DataFrame:
    """Embedded transactions: 39 columns in, 42 out."""
    return embed(df, text_fn.transaction_text(), encoder, dims, keep_encoding)


def metrics_observation(df: DataFrame, name: str = "embedding_metrics", slow_ms: float = 1000.0,
                        more: dict[str, Column] | None = None) -> tuple[DataFrame, Observation]:
    """Attach encoding counters to a frame that still has ``_encoding``.

    The counters are gathered while the frame is written, with no second pass:
    processed rows, failed rows, rows slower than ``slow_ms`` and the longest
    per-row time in milliseconds, and any ``more`` aggregates.
    """
    observation = Observation(name)
    observed = df.observe(
        observation,
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col(f"{ENCODING}.failed")).alias("failed"),
        F.count_if(F.col(f"{ENCODING}.elapsed_ms") > slow_ms).alias("slow"),
        F.max(F.col(f"{ENCODING}.elapsed_ms")).alias("max_ms"),
        *[value.alias(n) for n, value in (more or {}).items()],
    )
    return observed.drop(ENCODING), observation
