"""The tree of shared openings against a plain model that keeps every beginning in a dictionary."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rowvec.llm.prefix_tree import WIDTH, add_earlier, prefix_tree

TURNS = "conv_id long, turn int, role string, text string, part int, p string"  # the last two clash with working names


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    digest = lambda node: hashlib.sha256(",".join(str(c) for c in members[node] if len(conversations[c]) == len(node)).encode())
    return {(convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], saved[node],
             digest(node).hexdigest()) for node, convs in members.items()}


def test_prefix_tree(spark):
    """Invented chat turns: shared openings, copies, nulls, empty texts, silent and very long conversations."""
    rng = random.Random(3)
    said = {0: [("user", f"long {k}") for k in range(5 * WIDTH + 3)]}
    for conv in range(1, 120):
        start = said[rng.randrange(conv)]
        said[conv] = start[: rng.randint(0, len(start))] + [(rng.choice(["user", ""]), rng.choice("ab")) for _ in range(rng.randint(0, 3))]
    said |= {conv: said[7] for conv in range(9_000, 9_040)}  # copies, whose ids lie in two ranges
    rows = [(conv, None if at == 0 else at, role or None, text or None, 1, "x")
            for conv, turns in said.items() for at, (role, text) in enumerate(turns)]
    rows += [(500, 1, None, None, 1, "x"), (500, 2, "user", "", 1, "x"), (None, 1, "user", "nobody's", 1, "x")]
    said |= {500: [("", ""), ("user", "")], 501: []}
    rng.shuffle(rows)
    ids = spark.createDataFrame([(conv,) for conv in [*said, 501]], "conv_id long")
    got = [tuple(r) for r in prefix_tree(spark.createDataFrame(rows, TURNS).repartition(3), ids).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_tree(said)


def test_repeated_rows_are_turns_and_empty_tables_give_nothing(spark):
    twice = spark.createDataFrame([(1, 1, "user", "hi", 0, ""), (1, 1, "user", "hi", 0, "")], TURNS)
    got = {tuple(r) for r in prefix_tree(twice).collect()}
    assert got == plain_tree({1: [("user", "hi"), ("user", "hi")]})
    assert prefix_tree(twice.limit(0), twice.limit(0)).count() == 0


@pytest.mark.parametrize("keys", [1, 7])
def test_totals_go_on_over_blocks(spark, keys):
    rows = [(n % keys, n, n * n) for n in range(400)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "k long, n long, v long").repartition(5)
    got = add_earlier(df, "k", ["n"], {"total": F.col("v")}, {"mixed": F.col("v")}).collect()
    assert len(got) == 400
    for r in got:
        before = [v for k, n, v in rows if k == r.k and n < r.n]
        mixed = 0
        for v in before:
            mixed ^= v
        assert (r.total, r.mixed) == (sum(before), mixed)
