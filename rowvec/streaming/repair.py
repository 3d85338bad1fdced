"""Encode stored rows again whose encoding had failed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowvec import schemas
from rowvec.functions.encoders import Encoder
from rowvec.operators import embedding
from rowvec.streaming.keyed_log import KeyedLog


def repair_failed(table: KeyedLog, text: Column, encoder: Encoder | None = None, source: str = "repair") -> int:
    """Encode the rows of an embedded table whose vector is all zeros, and upsert just those.

    ``text`` renders a row from its stored columns. Vectors keep their number of dimensions. Returns how many
    rows were encoded again, those included that failed once more.
    """
    versions = table.versions().agg(F.max(table.seq).alias("last"), F.max("embedding_dimensions").alias("dims")).first()
    failed = table.current().where((F.size("embedding_vector") > 0) & F.forall("embedding_vector", lambda v: v == 0))
    count = failed.count()
    if count:
        own = [c for c in failed.columns if c not in (*schemas.EMBEDDING_COLUMNS, table.seq, table.op)]
        again = embedding.embed(failed.select(*own), text, encoder, versions.dims)
        table.append(again.withColumns({table.seq: F.lit(versions.last + 1).cast("long"), table.op: F.lit("u")}), source, versions.last + 1)
    return count
