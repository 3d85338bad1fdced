"""Turn raw documents into shards for language-model training.

Each stage reads what the one before it wrote, so a run can lose machines, or be
taken up again, at any stage. ``run(spark, tables_dir)`` applies all of them::

    spark-submit --py-files rowvec.zip corpus_pipeline.py TABLES_DIR
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowvec.llm import decontamination, jobs, mixing, packing, quality, simhash
from rowvec.llm.common import free_names, word_count
from rowvec.session import build_session, new_run_dir
from rowvec.sources.tables import load


def apart(docs: DataFrame, *added: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """The documents with free names for columns that a stage would replace, and the way back to their own columns."""
    clashing = [c for c in docs.columns if c.lower() in added]
    names = dict(zip(clashing, free_names(docs, *clashing)))
    return docs.withColumnsRenamed(names), lambda df: df.select(*[F.col(f"`{names.get(c, c)}`").alias(c) for c in docs.columns])


def drop_poor_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    known, own_columns = apart(docs, "score")
    return own_columns(quality.score_quality(known, load(spark, tables_dir, "labels")).where(F.col("score") >= jobs.ACCEPTED))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return simhash.keep_one_of_each(docs, simhash.near_duplicate_classes(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return decontamination.drop_contaminated(docs, load(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents, some of them twice, so that sources meet their target weights."""
    known, own_columns = apart(docs, "size", "source_size", "target", "copies")
    return own_columns(mixing.emit_copies(mixing.mix_sources(known, word_count(F.col("text")))))


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document a shard and a slot in it."""
    return packing.pack_shards(docs, jobs.SHARDS)


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("mixing to target weights", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the session's shared folder."""
    docs = load(spark, tables_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session("corpus pipeline"), sys.argv[1]).groupBy("shard").count().orderBy("shard").show(jobs.SHARDS)
