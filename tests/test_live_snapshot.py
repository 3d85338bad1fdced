"""Snapshots of a table that changes between and during reads."""

from __future__ import annotations

import random

import pytest

from rowvec.streaming.live_snapshot import LiveSnapshot, range_borders


class Table:
    """A keyed table in plain Python that goes through one change with every few rows read."""

    def __init__(self, spark, seed: int):
        rng = random.Random(seed)
        self.spark, self.now, self.rows = spark, 0, {k: f"v{k}" for k in range(0, 300, 3)}
        self.log, alive = [], dict(self.rows)
        for lsn in range(1, 400):
            key = rng.choice([rng.choice(list(alive)), rng.randrange(-50, 400)])
            op = "c" if key not in alive else rng.choice("uud")
            alive[key] = f"v{key} at {lsn}"
            if op == "d":
                del alive[key]
            self.log.append((key, lsn, op, None if op == "d" else alive[key]))
        self.end = {k: (v, max((n for key, n, *_ in self.log if key == k), default=0)) for k, v in alive.items()}

    def move(self, steps: int) -> None:
        for key, _, op, value in self.log[self.now: self.now + steps]:
            self.rows.pop(key, None) if op == "d" else self.rows.__setitem__(key, value)
        self.now = min(self.now + steps, len(self.log))

    def read(self, lower, inner, upper):
        found = []
        for key in range(-100, 500):  # rows appear, change and go before the scan gets to them
            if (lower is None or key >= lower) and (upper is None or key < upper):
                self.move(key % 7 == 0)
                if key in self.rows:
                    found.append((key, self.rows[key]))
        return self.spark.createDataFrame(found, "id long, value string")


@pytest.mark.parametrize(("chunk_size", "at_once"), [(7, 3), (1000, 1)])
def test_ends_in_the_true_state(spark, tmp_path, chunk_size, at_once):
    table = Table(spark, seed=chunk_size)
    snapshot = LiveSnapshot(spark, str(tmp_path / "live"), "id", ["id", "value"])
    keys = spark.createDataFrame([(k,) for k in table.rows], "id long")
    calls = []

    def broken(*borders):
        calls.append(borders)
        if len(calls) == 3:
            raise ConnectionError("made up: the source went away")
        return table.read(*borders)

    if chunk_size == 7:
        with pytest.raises(ConnectionError):
            snapshot.read_ranges(keys, broken, lambda: table.now, chunk_size, at_once)
        table.move(20)
        assert snapshot.read_ranges(keys, table.read, lambda: table.now, chunk_size, at_once) == 3  # of 5 waves
    else:
        assert snapshot.read_ranges(keys, table.read, lambda: table.now, chunk_size, at_once) == 1
    feed = [(k, n, op, k, v) for k, n, op, v in table.log] * 2  # delivered twice, in any order
    random.Random(2).shuffle(feed)
    for epoch, at in enumerate(range(0, len(feed), 300)):
        snapshot.add_changes(spark.createDataFrame(feed[at: at + 300], "_key long, _seq long, _op string, id long, value string"), epoch)
    assert {r.id: (r.value, r.position) for r in snapshot.current().collect()} == table.end


def test_ranges_hold_as_many_rows_as_asked_for(spark):
    keys = [k * k for k in range(50)]
    borders = range_borders(spark.createDataFrame([(k,) for k in keys], "id long").repartition(4), "id", 8).orderBy("range").collect()
    assert [tuple(r) for r in borders] == [(n, keys[8 * n]) for n in range(1, 7)]
    assert range_borders(spark.createDataFrame([], "id long"), "id", 8).count() == 0
