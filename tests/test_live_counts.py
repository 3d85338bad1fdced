"""Counts per group against the true state, for feeds cut and ordered in any way."""

from __future__ import annotations

import random
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from rowvec.functions import json_fields as jf
from rowvec.plans import holder_changes
from rowvec.sources.tables import load
from rowvec.streaming.live_counts import holders_per_province, hourly_payment_volume, moves


def test_holders_per_province(spark, small, tmp_path):
    """The feed arrives in three parts, the last events first, parts of it twice, with a restart before each part."""
    state = holder_changes.apply_holder_changes(spark, small)
    want = {r.p: r.n for r in state.groupBy(jf.parse_address(F.col("address"))["province"].alias("p")).agg(F.count("*").alias("n")).collect()}
    feed = load(spark, small, "holder_changes").withColumn("before", F.lit(None).cast("string")).collect()
    random.Random(6).shuffle(feed)
    third = len(feed) // 3
    for part in (feed[2 * third:], feed[third: 2 * third + 9], feed[: third + 9]):
        spark.createDataFrame(part, load(spark, small, "holder_changes").schema).write.mode("append").parquet(str(tmp_path / "feed"))
        got = holders_per_province(spark, f"{small}/accountholders.parquet", str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert {r.province: r.holders for r in got.collect()} == want


def test_hourly_volume_in_parts(spark, small, tmp_path):
    """Rows arrive newest first in three parts, so most repeated events are late."""
    legs = load(spark, small, "payment_legs")
    rows = legs.orderBy(F.desc("_id")).collect()
    at = {n: str(tmp_path / n) for n in ("legs", "out", "checkpoint", "whole", "again")}
    for part in range(3):
        spark.createDataFrame(rows[part::3], legs.schema).write.mode("append").parquet(at["legs"])
        got = hourly_payment_volume(spark, at["legs"], at["out"], at["checkpoint"])
    want = hourly_payment_volume(spark, f"{small}/payment_legs.parquet", at["whole"], at["again"])
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in want.collect()}
    assert got.agg(F.sum("payments")).first()[0] == len({r.eventid for r in rows if r.direction == "outbound"})


class Entry:
    """One state entry, as Spark hands it over."""

    exists, get = False, None

    def update(self, value: tuple) -> None:
        self.exists, self.get = True, value


def test_rows_of_one_state_entry_are_compared_together():
    """Several keys, one of them null, share an entry; an older version and a repeated one change nothing."""
    state, columns = Entry(), ["key", "seq", "alive", "grp", "amount"]
    first = [("a", 2, True, "x", Decimal("1.50")), ("b", 1, True, "x", None), (None, 1, True, None, Decimal("2.00")), ("a", 1, True, "y", None)]
    later = [("a", 3, True, "y", Decimal("4.00")), ("b", 2, False, None, None), (None, 1, True, None, Decimal("2.00")), ("c", 1, True, "x", None)]
    step = lambda rows: sorted((tuple(None if pd.isna(v) else v for v in r) for out in moves((0,), iter([pd.DataFrame(rows, columns=columns)]), state)
                                for r in out.itertuples(index=False)), key=str)
    assert step(first) == sorted([("x", 1, Decimal("1.50")), ("x", 1, None), (None, 1, Decimal("2.00"))], key=str)
    assert step(later) == sorted([("x", -1, Decimal("-1.50")), ("y", 1, Decimal("4.00")), ("x", -1, None), ("x", 1, None)], key=str)
    assert step(first + later) == []
