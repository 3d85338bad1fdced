"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, text: str = "text",
                    doc_id: str = "doc_id") -> DataFrame:
    """Up to about ``most`` labelled documents as ``id``, ``label`` (0 or 1) and ``text``.

    Where more are labelled, ids are chosen by hash, so reruns agree. Labels that
    are null, or neither 0 nor 1, and labels of unknown documents are left out.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("id")).agg(F.max(label).cast("int").alias("label"))
    n = known.count()
    if n > most:
        known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1e6 * most / n))
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return texts.join(F.broadcast(known), "id")  # bounded by ``most``
