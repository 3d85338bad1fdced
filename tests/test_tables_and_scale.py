"""Laws of numbering, histories, graphs, upserts and checks, also under unfavourable settings."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowvec import schemas
from rowvec.functions import json_fields as jf
from rowvec.functions.encoders import SentenceModelEncoder, word_pieces
from rowvec.operators import changes as ch
from rowvec.operators import embedding, payment_stats, quality
from rowvec.operators.components import connected_components
from rowvec.operators.holder_at_time import attach_holder_at_time
from rowvec.plans import holder_changes, nested_tables, payments, sql_jobs
from rowvec.sources import tables
from rowvec.sources.files import read_bank_directory, scan_csv_lenient
from rowvec.streaming.message_ingest import message_ingest_stream


@pytest.fixture
def coarse_ranges(spark):
    """Range boundaries from two sampled rows, as on data far larger than its sample."""
    settings = {"spark.sql.execution.rangeExchange.sampleSizePerPartition": "2",
                "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_numbering_has_no_gaps(spark, medium, coarse_ranges):
    ids = sorted(r._id for r in payments.assign_ids_and_defaults(spark, medium, start=10).select("_id").collect())
    assert ids == list(range(10, 10 + payments.payment_ledger(spark, medium).count()))


def test_history_keeps_every_version(spark, medium, coarse_ranges):
    history = holder_changes.holder_version_history(spark, medium).select("_id", "valid_from_lsn", "is_current").toPandas()
    changes = tables.load(spark, medium, "holder_changes").select("lsn", "op").distinct()
    versions = tables.load(spark, medium, "accountholders").count() + changes.where("op <> 'd'").count()
    assert len(history) == versions
    current = history[history.is_current]
    assert sorted(current._id) == sorted(r._id for r in holder_changes.apply_holder_changes(spark, medium).select("_id").collect())


def test_only_whole_json_objects_parse(spark):
    # Made-up texts, most of them deliberately malformed.
    texts = ['{"a":1}', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":NaN}', "[1]", "", None, ' {"a":{"b":2}} ']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    good = {r.i for r in rows.where(jf.object_fields(F.col("t")).isNotNull()).collect()}
    assert good == {0, 8}


def test_as_of_is_utc_in_any_session(spark, small):
    changes = tables.load(spark, small, "holder_changes")
    snapshot = tables.load(spark, small, "accountholders")
    at = dt.datetime(2024, 4, 1)
    want = sorted(map(str, ch.state_as_of(snapshot, changes, at).drop("created_at").collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(map(str, ch.state_as_of(snapshot, changes, at).drop("created_at").collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_components_match_union_find(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)] + [(7, 7), (None, 3)]
    root: dict[int, int] = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in got} == {x: find(x) for x in root}
    assert len(got) == len(root)


def test_second_upsert_replaces_rows(spark, small):
    table = payments.embedded_transactions(spark)
    legs = payments.upsert_embedded_legs(spark, small, table).count()
    once = sorted(r._id for r in table.current().select("_id").collect())
    payments.upsert_embedded_legs(spark, small, table)
    current = table.current()
    assert sorted(r._id for r in current.select("_id").collect()) == once and len(once) == legs
    assert {r._seq for r in current.select("_seq").distinct().collect()} == {1}
    columns = ["_id", "eventid", "embedding_vector"]
    before = sorted(map(str, current.select(columns).collect()))
    for _ in range(2):
        assert table.compact().count() == legs
        assert sorted(map(str, table.current().select(columns).collect())) == before
    payments.upsert_embedded_legs(spark, small, table)  # written after the compaction, so it counts
    assert {r._seq for r in table.current().select("_seq").distinct().collect()} == {2}


def split_table(spark, folder, name, target):
    """The table's rows in four files, with some rows delivered again in the last."""
    rows = tables.load(spark, folder, name)
    for i, part in enumerate(rows.randomSplit([1.0] * 4, seed=3)):
        part = part.union(rows.limit(20)) if i == 3 else part
        part.coalesce(1).write.mode("append").parquet(target)
    return target


def test_upsert_keeps_existing_transactions(spark, small):
    rows = payments.embedded_transaction_upsert(spark, small)
    assert rows.columns == [f.name for f in schemas.EMBEDDED_TRANSACTION.fields]
    existing = tables.load(spark, small, "payment_legs")
    assert rows.count() == existing.count() + payments.payment_ledger(spark, small).count()
    assert existing.select("_id", "eventid").exceptAll(rows.select("_id", "eventid")).count() == 0


def test_holder_constraints(spark):
    now = dt.datetime(2024, 3, 1)
    row = dict.fromkeys(schemas.HOLDER_COLUMNS) | {"nationalid": "1", "created_at": now}
    rows = [row | {"_id": 1}, row | {"_id": 2, "gender": "x" * 11}, row | {"_id": 3, "nationalid": None},
            row | {"_id": 4}, row | {"_id": 4, "dob": "é" * 10}]
    open_schema = schemas.T.StructType([schemas.T.StructField(f.name, f.dataType) for f in schemas.HOLDER.fields])
    got = {(r._id, r.violation) for r in quality.holder_violations(spark.createDataFrame(rows, open_schema)).collect()}
    assert got == {(2, "length:gender"), (3, "not_null:nationalid"), (4, "duplicate:_id")}


def test_settlement_positions(spark):
    amount = '{"baseCurrency":"zar","baseValue":%s,"roe":1,"currency":"zar","value":1}'
    rows = [(1, "a", "outbound", "d1", "EFT", "X", "Y", amount % "10.50"), (2, "a", "outbound", "d1", "EFT", "X", "Y", amount % "20.25"),
            (3, "b", "outbound", "d1", "EFT", "Y", "Y", amount % "1.00"), (4, "c", "inbound", "d1", "EFT", "Y", "X", amount % "5.00"),
            (5, "d", "outbound", "d1", "EFT", None, "X", amount % "2.00")]
    legs = spark.createDataFrame(rows, "_id long, eventid string, direction string, settlementdate string, "
                                       "settlementclearingsystemcode string, fromid string, toid string, amount string")
    got = {r.bank: (r.paid, r.received, r.net) for r in quality.settlement_positions(legs).collect()}
    assert got == {"X": (Decimal("20.25"), Decimal("2.00"), Decimal("-18.25")), "Y": (Decimal("1.00"), Decimal("21.25"), Decimal("20.25"))}


def test_holders_without_national_id_stay_apart(spark, data_root):
    folder = f"{data_root}/odd"
    state = holder_changes.apply_holder_changes(spark, folder)
    nested = nested_tables.nested_holder_table(spark, folder)
    known = state.where("nationalid is not null")
    assert nested.where("nationalid is null").count() == state.count() - known.count()
    assert nested.where("nationalid is not null").count() == known.select("nationalid").distinct().count()


def test_long_texts_are_encoded_whole(spark, small):
    files = {r.file_name: bytes(r.content) for r in tables.load(spark, small, "model_files").collect()}
    encoder = SentenceModelEncoder(files=files)
    model = encoder.load()
    short, long = "payment to bank", "payment to bank " * 200
    other = long + " holder address town" * 100
    got = encoder.encode_batch(model, [short, long, other])
    alone = encoder.encode_batch(model, [other])
    assert np.allclose(np.linalg.norm(got, axis=1), 1) and np.allclose(got[2], alone[0], atol=1e-5)
    assert not np.allclose(got[1], got[2], atol=1e-4)  # words far behind the first window count


def test_short_texts_are_not_padded_to_long_ones(spark, small):
    files = {r.file_name: bytes(r.content) for r in tables.load(spark, small, "model_files").collect()}
    encoder = SentenceModelEncoder(files=files)
    tokenizer, session = encoder.load()
    sizes = []

    class Watched:
        get_inputs = session.get_inputs

        def run(self, names, feeds):
            sizes.append(feeds["input_ids"].size)
            return session.run(names, feeds)

    encoder.encode_batch((tokenizer, Watched()), ["bank"] * 28 + ["payment to bank " * 60] * 4)
    assert sum(sizes) < 2 * sum(len(e.ids) for e in tokenizer.encode_batch(["bank"] * 28 + ["payment to bank " * 60] * 4))


def test_repeated_words_are_looked_up_once(spark, small):
    files = {r.file_name: bytes(r.content) for r in tables.load(spark, small, "model_files").collect()}
    tokenizer, _ = SentenceModelEncoder(files=files).load()
    asked = []

    class Watched:
        def __getattr__(self, name):
            return getattr(tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    texts = ["payment to bank " * 300, "", "Payment: to\tbank [SEP]  \u00c9t\u00e9 \u4e2d\u6587", "bank", " "]
    got = [list(ids) for ids in word_pieces(Watched(), texts)]
    assert got == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(asked) == len(set(asked)) < 10


def test_model_input_is_dealt_evenly(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    spark.range(10 * cores).repartition(cores + 1).write.parquet(f"{tmp_path}/many")  # one file more than there are cores
    many = spark.read.parquet(f"{tmp_path}/many")
    rows = [len(p) for p in embedding.spread_for_python(many, runs_model=True).rdd.glom().collect()]
    assert len(rows) >= 4 * cores and sum(rows) == 10 * cores and max(rows) <= 10


def test_typed_functions_can_be_replaced(spark, small):
    got = sql_jobs.sql_typed_functions(spark, small)
    requests = tables.load(spark, small, "payment_requests").dropDuplicates(["request_id"])
    product = (F.col("base_value") * F.col("roe")).cast("decimal(38,8)")
    want = requests.select("request_id", F.date_add(F.to_date("requested_at"), F.col("settlement_days")).alias("settlement_date"),
                           F.round(product, 2).cast("decimal(18,2)").alias("value"),
                           (F.floor(product * 100) / 100).cast("decimal(18,2)").alias("value_cut"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert got.where("value <> value_cut").count() > 0


def test_holder_at_payment_time(spark, coarse_ranges):
    """Many holders share few national IDs; some changes are committed after later ones."""
    rng = random.Random(5)
    at = lambda minute: dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
    ids = ["one", "two", "", None]
    holder = lambda k, nid, name: (k, nid, name, *[None] * 8, at(0))
    snapshot = [holder(k, rng.choice(ids), f"first {k}") for k in range(12)]
    events = []
    for lsn in range(1, 250):
        k, op = rng.randrange(20), rng.choice("cuuud")
        image = json.dumps({"_id": k, "nationalid": rng.choice(ids), "firstname": f"name {lsn}"})
        events.append((lsn, op, at(lsn + rng.choice([0, 0, 0, 40])), k, image if op == "d" else None, None if op == "d" else image))
    legs = [(i, rng.choice([*ids, "unknown"]), None if i % 50 == 0 else at(rng.randrange(-5, 300))) for i in range(400)]

    def model(nid, time):
        state = {row[0]: (0, "r", row[1], row[2]) for row in snapshot}
        for lsn, op, commit, k, before, after in events:  # in order of lsn
            if commit <= time:
                image = json.loads(before or after)
                state[k] = lsn, op, image["nationalid"], image["firstname"]
        return max(((k, name) for k, (_, op, n, name) in state.items() if op != "d" and n == nid), default=(None, None))

    changes = spark.createDataFrame(rng.sample(events + events[::9], len(events) + len(events[::9])), schemas.CHANGE_EVENT)
    got = attach_holder_at_time(spark.createDataFrame(legs, "_id long, accountholdernationalid string, created_at timestamp"),
                                spark.createDataFrame(snapshot, schemas.HOLDER), changes)
    want = {i: (None, None) if nid is None or time is None else model(nid, time) for i, nid, time in legs}
    rows = got.collect()
    assert len(rows) == len(legs) and {r._id: (r.holder_id, r.firstname) for r in rows} == want


def test_similarity_to_other_transactions(spark):
    rows = [(1, "a", [1.0, 0.0]), (2, "a", [1.0, 1.0]), (3, "a", [0.0, 0.0]), (4, "b", [1.0, 0.0]),
            (5, "c", [0.5, 0.5]), (6, "c", [0.0, 0.0])]
    got = payment_stats.similarity_to_rest(spark.createDataFrame(rows, "_id int, holder string, v array<double>"), "holder", "v")
    assert {r._id: (r.others, r.similarity and round(r.similarity, 9)) for r in got.collect()} == {
        1: (2, 0.707106781), 2: (2, 0.707106781), 3: (2, None), 4: (0, None), 5: (1, None), 6: (1, None)}


def test_bank_directory_document(spark, tmp_path):
    # A made-up directory with keys out of order, missing and unknown.
    (tmp_path / "banks.json").write_text("""{"version": {"a": 1}, "choices": [
      {"value": {"tenantId": "", "memberNo": "007", "bicfi": "other case", "extra": 1, "memberName": "First\\nBank"},
       "weight": 4},
      {"weight": null, "value": {"memberNo": "008", "memberName": null}},
      {"weight": 2}
    ]}""")
    got = read_bank_directory(spark, str(tmp_path / "banks.json"))
    assert got.columns == ["memberno", "weight", "membername", "displayname", "tenantid", "bicfi", "swiftcode", "mnemonic",
                           "branch_start", "branch_end", "sponsored_by"]
    assert [tuple(r)[:6] for r in got.collect()] == [
        ("007", 4, "First\nBank", None, "", None), ("008", None, None, None, None, None), (None, 2, None, None, None, None)]


def test_appended_legs_get_new_keys(spark, small, tmp_path):
    for _ in range(2):
        rows = spark.read.parquet(payments.append_legs(spark, small, str(tmp_path / "legs")))
    assert rows.count() == rows.select("_id").distinct().count() == 2 * payments.payment_ledger(spark, small).count()


def test_scan_gives_each_task_a_range(spark, small):
    ranges = sql_jobs.snapshot_scan(spark, small, chunks=5).groupBy(F.spark_partition_id().alias("p")).agg(F.min("_id").alias("a"), F.max("_id").alias("b"))
    borders = [(r.a, r.b) for r in ranges.orderBy("a").collect()]
    assert len(borders) > 1 and all(b < a for (_, b), (a, _) in zip(borders, borders[1:]))


def test_line_numbers_of_split_files(spark, tmp_path):
    """Each file is read by several tasks, and holds empty lines, bad ids and quoted commas."""
    want = {}
    for name, lines in (("a.csv", 900), ("b.csv", 400)):
        text = ["id,name"] + ["" if n % 50 == 0 else f'x{n},bad' if n % 7 == 0 else f'{n},"n, {n}"' for n in range(2, lines)]
        (tmp_path / name).write_text("\n".join(text))
        want |= {(name, n): (None if n % 7 == 0 else n, "bad" if n % 7 == 0 else f"n, {n}") for n in range(2, lines) if n % 50}
    limits = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {k: spark.conf.get(k) for k in limits}
    try:
        for k in limits:
            spark.conf.set(k, "1500")
        schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
        scanned = scan_csv_lenient(spark, str(tmp_path), schema)
        got = {(r.source_file.rsplit("/", 1)[1], r.line_no): (r.id, r.name) for r in scanned.collect()}
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 4 and scanned.count() == len(want)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == want
