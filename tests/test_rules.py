"""Row rules against plain-Python models, edge cases and laws, on rows built here."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowvec import schemas
from rowvec.functions import text as text_fn
from rowvec.functions import encoders
from rowvec.functions.encoders import BatchEncoder, HashingEncoder
from rowvec.operators import changes as ch
from rowvec.operators import embedding
from rowvec.operators import payments as pay
from rowvec.sources import files


def python_hashed(text: str) -> np.ndarray:
    v = np.zeros(384)
    for tok in re.findall("[a-z0-9]+", text.lower()):
        h = int(hashlib.md5(tok.encode()).hexdigest()[:8], 16)
        v[h % 384] += -1.0 if h >= 2**31 else 1.0
    n = np.sqrt((v * v).sum())
    return v / n if n > 0 else v


def holder_row(**values):
    row = {c: None for c in schemas.HOLDER_COLUMNS}
    row["_id"] = 1
    row.update(values)
    return row


def test_holder_text_edge_cases(spark):
    rows = [holder_row(_id=1, firstname="Ann", lastname="", children=0),
            holder_row(_id=2, firstname=" "),
            holder_row(_id=3, lastname="")]
    df = spark.createDataFrame(rows, schemas.HOLDER)
    got = dict(df.select("_id", text_fn.holder_text().alias("t")).collect())
    assert got[1] == "First name: Ann. Children: 0"
    assert got[2] == "First name:  "
    assert got[3] == "Unknown account holder profile"


def test_transaction_text_edge_cases(spark):
    base = {c: None for c in schemas.TRANSACTION_COLUMNS}
    rows = [dict(base, _id=1, transactionid="t1", schemaversion=0, usercode="0000"), dict(base, _id=2)]
    df = spark.createDataFrame(rows, schemas.TRANSACTION)
    got = dict(df.select("_id", text_fn.transaction_text().alias("t")).collect())
    assert got[1] == "Txn time: t1. Schema version: 0. User code: 0000"
    assert got[2] == "Unknown transaction profile"


def test_hashed_vectors_match_python_model(spark):
    # Made-up texts covering accents, digits, case, punctuation and long input.
    texts = ["Hello, World 42!", "héllo wörld", "", "ÀÉÎ ß straße", None, "a " * 5000, "Zz9 zz9 ZZ9"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    got = {r.id: r.v for r in df.select("id", HashingEncoder().encode(F.col("t"))["vector"].alias("v")).collect()}
    for i, t in enumerate(texts):
        if t is None:
            assert got[i] is None
        else:
            assert np.array_equal(np.array(got[i]), python_hashed(t))
            norm = np.sqrt(np.square(got[i]).sum())
            assert norm == pytest.approx(1.0) or norm == 0.0


def test_truncation_and_dims(spark):
    df = spark.createDataFrame([(1, [float(i) for i in range(384)]), (2, None)], "id int, v array<double>")
    for dims, length in [(0, 0), (64, 64), (384, 384), (500, 384)]:
        out = dict(df.select("id", embedding.truncate_vector(F.col("v"), dims).alias("t")).collect())
        assert len(out[1]) == length and out[2] is None
    for bad in (-1, None):
        with pytest.raises(ValueError):
            embedding.validate_dims(bad)


class FailingEncoder(BatchEncoder):
    """Test encoder: raises on texts containing 'boom', else a fixed vector."""

    def encode_batch(self, model, texts):
        if any("boom" in t for t in texts):
            raise ValueError("cannot encode")
        return np.ones((len(texts), 384)) / np.sqrt(384)


def test_failed_rows_get_zero_vectors(spark):
    rows = [holder_row(_id=i, firstname=("boom" if i == 3 else f"n{i}")) for i in range(6)]
    df = spark.createDataFrame(rows, schemas.HOLDER)
    out = embedding.embed_holders(df, FailingEncoder(), dims=8, keep_encoding=True)
    got = {r._id: (r.embedding_vector, r._encoding.failed) for r in out.collect()}
    assert got[3] == ([0.0] * 8, True)
    assert all(v == [1 / np.sqrt(384)] * 8 and not f for i, (v, f) in got.items() if i != 3)
    observed, obs = embedding.metrics_observation(out)
    observed.write.format("noop").mode("overwrite").save()
    assert obs.get["processed"] == 6 and obs.get["failed"] == 1


def _event(lsn, op, key, first):
    image = None if first is None else (
        '{"_id":%d,"nationalid":"n%d","firstname":"%s","created_at":"2024-03-01T00:00:00.000001Z"}' % (key, key, first))
    return (lsn, op, dt.datetime(2024, 3, 1) + dt.timedelta(seconds=lsn), key,
            image if op != "c" else None, image if op != "d" else None)


def test_change_application_laws(spark):
    snapshot = spark.createDataFrame([holder_row(_id=1, nationalid="n1", firstname="a"),
                                      holder_row(_id=2, nationalid="n2", firstname="b")], schemas.HOLDER)
    # Insert, update, delete and re-insert of key 3; delete of key 2; update of key 1.
    events = [_event(10, "c", 3, "x"), _event(11, "u", 3, "y"), _event(12, "d", 3, "y"),
              _event(13, "c", 3, "z"), _event(14, "d", 2, "b"), _event(15, "u", 1, "a2")]
    shuffled = [events[i] for i in (5, 2, 0, 4, 1, 3)] + [events[1], events[3]]
    for feed in (events, shuffled):
        df = spark.createDataFrame(feed, schemas.CHANGE_EVENT)
        state = {r._id: r.firstname for r in ch.apply_changes(snapshot, df).collect()}
        assert state == {1: "a2", 3: "z"}


def test_mirroring_twice_restores_parties(spark):
    values = {c: f"{c}-v" for c in schemas.LEG_COLUMNS if c not in ("numberoftransactions", "schemaversion")}
    values.update(numberoftransactions=1, schemaversion=1, direction="outbound")
    out = spark.createDataFrame([values], schemas.LEG)
    back = pay.inbound_legs(pay.inbound_legs(out))
    a, b = out.first().asDict(), back.first().asDict()
    for c in ["accountholdernationalid", "counterpartynationalid", "accountholderaccount",
              "counterpartyaccount", "accountagentid", "counterpartyagentid", "fromfibranchid",
              "tofibranchid", "accountnumber", "counterpartynumber", "amount"]:
        assert a[c] == b[c]


def test_fx_rounding_half_up(spark):
    df = spark.createDataFrame([(1, "1.15", "1.1"), (2, "0", "0.055"), (3, "5", None)], "id int, b string, r string")
    out = df.select("id", pay.fx_value(F.col("b").cast("decimal(18,2)"), F.col("r").cast("decimal(18,6)")).alias("v"))
    got = {r.id: r.v for r in out.collect()}
    assert str(got[1]) == "1.27" and str(got[2]) == "0.00" and got[3] is None


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    # Made-up values with separators, quotes, line breaks, accents, null and empty.
    rows = [(1, 'a,b', 'say "hi"', [0.1, 1e-17, -2.5]), (2, "line\nbreak", "", None), (3, None, "é", [])]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, v array<double>")
    path = str(tmp_path / "csv")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_lenient_line_parsing(spark):
    lines = spark.createDataFrame([(1, "1,a"), (2, "x,b"), (3, "3"), (4, '4,"c,d",e,f,g,h'), (5, "5,z\r")],
                                  "n int, line string")
    schema = files.T.StructType([files.T.StructField("id", files.T.IntegerType()),
                                 files.T.StructField("s", files.T.StringType())])
    out = files.parse_csv_lines(lines, "line", schema).select("n", "_rec.id", "_rec.s")
    got = {r.n: (r.id, r.s) for r in out.collect()}
    assert got == {1: (1, "a"), 2: (None, "b"), 3: (3, None), 4: (4, "c,d"), 5: (5, "z")}


def test_large_batches_are_encoded_in_small_pieces():
    # Made-up texts: many short ones, two long ones and a null.
    texts = pa.array(["pay"] * 600 + ["x" * (3 << 20), None, "y " * (1 << 20)] + ["bank"] * 10)
    cut = list(encoders.pieces(texts))
    assert pa.concat_arrays(cut).equals(texts)
    assert max(map(len, cut)) <= encoders.PIECE_ROWS
    assert all(sum(len(t or '') > encoders.PIECE_BYTES for t in c.to_pylist()) <= 1 for c in cut)
    vectors = list(encoders._hashing_vectors.func(iter([texts, texts.slice(0, 0)])))
    assert max(map(len, vectors)) <= encoders.PIECE_ROWS and sum(map(len, vectors)) == len(texts)


def test_each_token_is_hashed_once_for_many_texts(monkeypatch):
    """Tokens end at other characters and at the end of their text, and are hashed once however often they occur."""
    given = []
    monkeypatch.setattr(encoders, "token_hash", lambda token: given.append(token) or len(given))
    texts = pa.array(["x", "Ab-12 ab", None, "", "ab", "12é9", "\u212a"])  # the Kelvin sign's lower case is k
    found, rows = encoders.tokens(texts)
    assert list(zip(found.to_pylist(), rows.tolist())) == [
        ("x", 0), ("ab", 1), ("12", 1), ("ab", 1), ("ab", 4), ("12", 5), ("9", 5), ("k", 6)]
    assert len(encoders._hash_piece(texts)) == len(texts)
    assert sorted(given) == ["12", "9", "ab", "k", "x"]


def test_token_cache_stays_small():
    encoders.token_hash.cache_clear()
    tracemalloc.start()
    for number in range(150_000):
        encoders.token_hash(f"account{number}")
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 12e6
