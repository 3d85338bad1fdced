"""Free-text search and the payment graph against plain Python; damaged change feeds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from rowvec.functions.encoders import HashingEncoder
from rowvec.operators import changes as ch
from rowvec.sources.tables import load


def test_lost_and_damaged_changes_are_found(spark, small):
    """Three changes made up for the test are taken from the feed: an insert, an update and a delete."""
    holders, feed = load(spark, small, "accountholders"), load(spark, small, "holder_changes").dropDuplicates(["lsn"])
    top = feed.agg(F.max("lsn")).first()[0]
    image = '{"_id":%d,"firstname":"%s"}'
    steps = [("c", None, "A"), ("u", "A", "B"), ("u", "B", "C"), ("d", "C", None), ("c", None, "D")]
    rows = [(top + 10 * key + n, op, key, before and image % (key, before), after and image % (key, after))
            for key in (900_001, 900_002, 900_003, 900_004) for n, (op, before, after) in enumerate(steps)]
    lost = {top + 10 * 900_001, top + 10 * 900_002 + 1, top + 10 * 900_003 + 3}
    made = spark.createDataFrame([r for r in rows if r[0] not in lost], "lsn long, op string, key_id long, before string, after string")
    known = {r.lsn for r in ch.feed_gaps(holders, feed).collect()}
    found = ch.feed_gaps(holders, feed.unionByName(made.withColumn("commit_ts", F.current_timestamp())))
    assert {(r.lsn - top, r.problem, tuple(r.differs)) for r in found.collect() if r.lsn not in known} == {
        (9_000_011, "row_missing", ()), (9_000_022, "row_differs", ("firstname",)), (9_000_034, "row_exists", ())}
