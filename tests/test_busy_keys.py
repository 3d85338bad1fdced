"""Joins in which one key has very many rows: Spark must be free to split it over tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowvec.operators import payment_stats, payments, quality
from rowvec.operators.components import _large_star, _small_star

LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.shuffle.partitions": "16",
}
BUSY = "8001010001000"


@pytest.fixture
def low_limits(spark):
    before = {k: spark.conf.get(k) for k in LIMITS if k != "spark.sql.adaptive.autoBroadcastJoinThreshold"}
    for key, value in LIMITS.items():
        spark.conf.set(key, value)
    yield
    spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    for key, value in before.items():
        spark.conf.set(key, value)


def splits(df) -> bool:
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def numbered(spark, n):
    """Rows of which nine tenths belong to one key, over several files' worth of partitions."""
    key = F.when(F.col("id") % 10 > 0, F.lit(BUSY)).otherwise(F.col("id").cast("string"))
    return spark.range(0, n, 1, 8).withColumn("key", key)


def test_busy_payer(spark, low_limits):
    requests = numbered(spark, 40_000).select(
        F.col("id").alias("request_id"), F.col("key").alias("payer_nationalid"), F.col("id").cast("string").alias("payee_nationalid"))
    holders = numbered(spark, 40_000).select(F.col("id").alias("_id"), F.col("id").cast("string").alias("nationalid"), F.lit("{}").alias("accounts"))
    holders = holders.union(spark.createDataFrame([(-1, BUSY, "{}")], holders.schema))
    parties = payments.attach_parties(requests, holders)
    assert splits(parties) and parties.count() == 40_000
    assert splits(quality.unknown_party_requests(requests, holders))


def test_busy_holder(spark, low_limits):
    vectors = numbered(spark, 20_000).select("id", "key", F.array(F.lit(1.0), F.col("id") * 1.0).alias("vector"))
    compared = payment_stats.similarity_to_rest(vectors, "key", "vector")
    assert splits(compared) and compared.count() == 20_000


def test_busy_node(spark, low_limits):
    busy = F.when(F.col("key") == BUSY, 0).otherwise(F.col("id"))
    assert splits(_large_star(numbered(spark, 60_000).select((F.col("id") + 1).alias("u"), busy.alias("v"))))
    assert splits(_small_star(numbered(spark, 60_000).select(busy.alias("u"), (F.col("id") + 1).alias("v"))))
