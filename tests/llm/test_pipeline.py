"""The corpus pipeline from documents to shards."""

from __future__ import annotations

import sys
from pathlib import Path

from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parents[2]))


def test_stages_hold_together(spark, medium):
    import corpus_pipeline as pipeline

    docs = spark.read.parquet(f"{medium}/documents.parquet")
    result = pipeline.run(spark, medium)
    assert result.columns == [*docs.columns, "shard", "slot"]
    assert result.select("doc_id").exceptAll(docs.crossJoin(spark.range(2)).select("doc_id")).count() == 0
    assert result.select("shard", "slot").distinct().count() == result.count()
    assert result.groupBy("shard").agg({"slot": "max", "doc_id": "count"}).where("`max(slot)` + 1 <> `count(doc_id)`").count() == 0


def test_columns_that_stages_add_themselves_are_kept(spark, medium):
    """Input columns named like the stages' own, odd rows among the documents, and no documents at all."""
    import corpus_pipeline as pipeline

    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text", "source").limit(200)
    odd = spark.createDataFrame([(None, "lost id", "s"), (9_001, None, None), (9_002, "", "s"), (9_002, "", "s")], docs.schema)
    names = ["size", "Target", "source_size", "copies", "score", "_score", "size_"]
    docs = docs.union(odd).withColumns({n: F.concat(F.lit(n), F.coalesce("doc_id", F.lit(-1)).cast("string")) for n in names}).cache()
    for _, stage in pipeline.STAGES[:-1]:
        left = stage(spark, docs, medium)
        assert left.columns == docs.columns and left.count() > 0
        assert left.exceptAll(docs.union(docs)).count() == 0  # a mix may take a document twice
        assert stage(spark, docs.limit(0), medium).count() == 0
