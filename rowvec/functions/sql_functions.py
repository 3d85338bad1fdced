"""Functions callable from Spark SQL.

``generate_ah_embedding(dims, 9 columns)`` and ``generate_txn_embedding(dims,
36 columns)`` are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``):
the profile text is built in SQL and only the encoder runs in Python, as one
registered vectorised UDF. Arguments bind by position in profile order.
Negative ``dims`` fails in ``slice``; a failed encoding gives ``dims`` zeros.

:func:`register_scalar_function` registers a user's Python scalar function
for SQL under a name, replacing any earlier one; :func:`drop_function`
removes it.
"""

from __future__ import annotations

import datetime as dt
import decimal
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowvec import schemas
from rowvec.functions import encoders as enc
from rowvec.session import ship_package


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def profile_text_sql(fields, fallback: str, numeric) -> str:
    """SQL expression of the labelled profile text over the field names."""
    parts = []
    for name, label in fields:
        if name in numeric:
            parts.append(f"CASE WHEN {name} IS NOT NULL THEN concat({_quote(label + ': ')}, CAST({name} AS STRING)) END")
        else:
            parts.append(f"CASE WHEN {name} <> '' THEN concat({_quote(label + ': ')}, {name}) END")
    return f"coalesce(nullif(concat_ws('. ', {', '.join(parts)}), ''), {_quote(fallback)})"


HASHING_UDF = "rowvec_hashing_vectors"


def register_encoder(spark: SparkSession, encoder: enc.Encoder | None = None) -> str:
    """Register the encoder's UDF; returns an SQL template encoding ``{text}``."""
    ship_package(spark)
    encoder = encoder or enc.HashingEncoder()
    if isinstance(encoder, enc.HashingEncoder):
        spark.udf.register(HASHING_UDF, enc._hashing_vectors)
        return f"{HASHING_UDF}({{text}})"
    name = f"rowvec_encode_{abs(hash(encoder.cache_key())) % 10**8}"
    spark.udf.register(name, encoder.encode_udf())
    return f"{name}({{text}})"


def _signature(fields) -> str:
    ints = {"children", "numberoftransactions", "schemaversion"}
    return ", ".join(f"{n} {'INT' if n in ints else 'STRING'}" for n, _ in fields)


def register_embedding_functions(spark: SparkSession, encoder: enc.Encoder | None = None) -> None:
    """Create ``generate_ah_embedding`` and ``generate_txn_embedding`` for SQL."""
    template = register_encoder(spark, encoder)
    specs = [
        ("generate_ah_embedding", schemas.HOLDER_PROFILE, schemas.HOLDER_FALLBACK, {"children"}),
        ("generate_txn_embedding", schemas.TRANSACTION_PROFILE, schemas.TRANSACTION_FALLBACK,
         {"numberoftransactions", "schemaversion"}),
    ]
    for name, fields, fallback, numeric in specs:
        text = profile_text_sql(fields, fallback, numeric)
        encoded = template.format(text=text)
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(dims INT, {_signature(fields)}) "
            f"RETURNS ARRAY<DOUBLE> "
            f"RETURN coalesce(CAST(slice({encoded}.vector, 1, dims) AS ARRAY<DOUBLE>), "
            f"array_repeat(CAST(0 AS DOUBLE), dims))")


def register_scalar_function(spark: SparkSession, name: str, fn: Callable,
                             return_type: T.DataType | str = T.StringType(),
                             argument_types: Sequence[str] = ("STRING",)) -> None:
    """Make a Python scalar function callable from SQL as ``name`` (replacing any earlier one).

    ``argument_types`` lists the SQL type of each argument; timestamps arrive in the
    session's time zone. Queries built before a replacement keep the earlier function.
    The function runs over Arrow batches; it is registered under an internal
    name and exposed to SQL by ``CREATE OR REPLACE TEMPORARY FUNCTION``.
    """
    ship_package(spark)
    internal = f"{name}_py"
    spark.udf.register(internal, F.udf(fn, return_type, useArrow=True))
    type_sql = return_type if isinstance(return_type, str) else return_type.simpleString()
    names = [f"a{i}" for i in range(len(argument_types))]
    declared = ", ".join(f"{n} {t}" for n, t in zip(names, argument_types))
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({declared}) "
              f"RETURNS {type_sql} RETURN {internal}({', '.join(names)})")


def drop_function(spark: SparkSession, name: str) -> None:
    """``DROP TEMPORARY FUNCTION IF EXISTS``."""
    spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")


def upper_case(value: str | None) -> str | None:
    """Upper-case by full Unicode rules (``ß`` gives ``SS``); None stays None."""
    return None if value is None else value.upper()


def value_date(at: dt.datetime | None, days: int | None) -> dt.date | None:
    """The date ``days`` after the day of ``at``."""
    return None if at is None or days is None else at.date() + dt.timedelta(days=days)


def converted(value: decimal.Decimal | None, rate: decimal.Decimal | None) -> decimal.Decimal | None:
    """``value`` times ``rate``, rounded half up to two decimals."""
    return _product(value, rate, decimal.ROUND_HALF_UP)


def converted_cut(value: decimal.Decimal | None, rate: decimal.Decimal | None) -> decimal.Decimal | None:
    """``value`` times ``rate``, cut to two decimals."""
    return _product(value, rate, decimal.ROUND_DOWN)


def _product(value: decimal.Decimal | None, rate: decimal.Decimal | None, rounding: str) -> decimal.Decimal | None:
    if value is None or rate is None:
        return None
    exact = decimal.Context(prec=60)
    return exact.multiply(value, rate).quantize(decimal.Decimal("0.01"), rounding=rounding, context=exact)
