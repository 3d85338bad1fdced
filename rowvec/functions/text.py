"""Labelled profile text: the string that is encoded for each record.

Each present field becomes ``<label>: <value>``; parts are joined by ``". "``
with no final full stop. A string is absent only when null or exactly empty
(white space, case and JSON are kept verbatim); a number is absent only when
null. With no part present the text is a fixed fallback sentence.

Everything here is a built-in Column expression, so rendering runs inside
whole-stage code generation with no Python round trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowvec import schemas


def labelled_part(value: Column, label: str, numeric: bool = False) -> Column:
    """``label: value`` when the field is present, else null."""
    if numeric:
        present = value.cast("string")
    else:
        present = F.when(value != F.lit(""), value)
    return F.concat(F.lit(f"{label}: "), present)


def profile_text(
    fields: Sequence[tuple[str, str]],
    fallback: str,
    numeric: Sequence[str] = (),
    columns: Sequence[Column] | None = None,
) -> Column:
    """Join the present labelled fields; fall back when none is present.

    ``columns`` overrides the source column of each field (same order as
    ``fields``), which lets the same rule run over positional SQL arguments.
    """
    sources = list(columns) if columns is not None else [F.col(name) for name, _ in fields]
    parts = [
        labelled_part(src, label, name in numeric)
        for (name, label), src in zip(fields, sources, strict=True)
    ]
    joined = F.concat_ws(". ", *parts)
    return F.coalesce(F.nullif(joined, F.lit("")), F.lit(fallback))


def holder_text(columns: Sequence[Column] | None = None) -> Column:
    """Profile text of an account holder from its nine profile fields."""
    return profile_text(
        schemas.HOLDER_PROFILE, schemas.HOLDER_FALLBACK, numeric=("children",), columns=columns
    )


def transaction_text(columns: Sequence[Column] | None = None) -> Column:
    """Profile text of a transaction row from its 36 profile fields."""
    return profile_text(
        schemas.TRANSACTION_PROFILE,
        schemas.TRANSACTION_FALLBACK,
        numeric=("numberoftransactions", "schemaversion"),
        columns=columns,
    )


def upper_case(value: Column) -> Column:
    """Full Unicode upper-casing (``ß`` becomes ``SS``); null stays null, no trimming."""
    return F.upper(value)
