"""Each text operator against a plain model, on small invented rows with odd ones among them."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowvec.llm import decontamination, mixing, neighbours, packing, personal_data, preferences, quality, simhash, toxicity, url_filter
from rowvec.llm.common import word_count

DOCS = "doc_id long, text string, source string, size int, _key string"  # the last two clash with working names


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts of many lengths with nulls, empty texts, copies, repeated rows and one very long text."""
    rng = random.Random(1)
    rows = [(i, words(rng, rng.randint(1, 60)), f"s{i % 5 if i % 3 else 0}", i, "k") for i in range(300)]
    rows += [(300 + i, rows[7][1], None, None, None) for i in range(60)]
    rows += [(400, None, "s1", 1, None), (401, "", "s1", 1, None), (402, " \n\t ", None, 1, None), (None, "lost id", "s2", 1, None)]
    rows += [(403, words(rng, 30_000), "s3", 1, None), rows[3], rows[3]]
    return spark.createDataFrame(rows, DOCS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_mixing(docs, empty):
    mixed = mixing.mix_sources(docs, word_count(F.col("text")))
    assert [c for c in mixed.columns if c not in ("size", "source_size", "target", "copies")] == ["doc_id", "text", "source", "_key"]
    got = mixed.toPandas()
    assert len(got) == docs.count() and got["copies"].between(0, 2).all()
    assert list(got["size"]) == [len((t or "").split()) for t in got["text"]]
    by = got.assign(taken=got["size"] * got["copies"]).groupby("source", dropna=False)
    total = by["size"].sum()
    # A plain water-filling: sources in order, null last, weigh 3, 1, 2, 3, 1, 2.
    weight = dict(zip(total.index, [3, 1, 2, 3, 1, 2]))
    level, target = 0.0, {}
    while sum(target.values()) < 1.5 * total.sum() - 1e-6:
        level += 1.0
        target = {s: min(2 * total[s], level * weight[s]) for s in weight}
    for source, aim in target.items():
        assert abs(by["target"].first()[source] - aim) <= 3
        assert abs(by["taken"].sum()[source] - by["target"].first()[source]) <= by["size"].max()[source]
    assert mixing.emit_copies(mixed).count() == got["copies"].sum()
    again = mixing.mix_sources(docs.repartition(7), word_count(F.col("text"))).toPandas()
    key = ["doc_id", "copies"]
    assert again[key].sort_values(key).values.tolist().__repr__() == got[key].sort_values(key).values.tolist().__repr__()
    assert mixing.mix_sources(empty, word_count(F.col("text"))).count() == 0


def test_packing(docs, empty):
    got = packing.pack_shards(docs.where("doc_id <> 403"), shards=5).toPandas()
    assert len(got) == docs.where("doc_id <> 403").count()
    shards = got.assign(b=[len((t or "").encode()) + 16 for t in got["text"]]).groupby("shard")
    assert (shards["slot"].apply(sorted) == shards["slot"].apply(lambda s: list(range(len(s))))).all()
    assert shards["b"].sum().max() <= 1.05 * shards["b"].sum().min() and shards.size().max() <= 1.5 * len(got) / 5
    assert (got.groupby("text")["shard"].nunique() == 1).all()
    assert packing.pack_shards(empty).count() == 0
    one_text = docs.select("doc_id", F.lit("same").alias("text"))  # larger than a shard, so it is split
    assert one_text.count() // 5 - 12 <= packing.pack_shards(one_text, shards=5).groupBy("shard").count().agg(F.min("count")).first()[0]


def test_near_duplicates(spark, empty):
    rng = random.Random(2)
    texts = [words(rng, 80) for _ in range(120)]
    texts += [texts[0] + " tail", texts[0], texts[0].upper(), None, "", "\n", "one two"]
    texts += [re.sub(r"^\w+", "x", t, count=1) for t in texts[:40]]
    docs = spark.createDataFrame([(i + 5, t) for i, t in enumerate(texts)] + [(5, texts[0])], "doc_id long, text string")
    classes = simhash.near_duplicate_classes(docs)
    got = classes.toPandas()
    prints = {i + 5: simhash.fingerprint(t and t.encode(), 3) for i, t in enumerate(texts)}
    assert {int(i): f for i, f in zip(got["doc_id"], got["fp"])} == prints
    label = {i: i for i in prints}
    near = lambda a, b: bin((prints[a] ^ prints[b]) & (2**64 - 1)).count("1") <= 2
    for _ in range(20):
        label = {i: min(label[j] for j in prints if near(i, j)) for i in prints}
    assert {int(i): int(c) for i, c in zip(got["doc_id"], got["component_id"])} == label
    kept = simhash.keep_one_of_each(docs, classes).toPandas()
    assert sorted(kept["doc_id"]) == sorted(set(label.values()))
    assert simhash.near_duplicate_classes(empty).count() == 0


def test_tile_links_connect_what_is_near():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 20, dtype=np.uint64)
    prints = np.unique(np.concatenate([base ^ np.uint64(1 << int(rng.integers(0, 60))) for _ in range(30)]))
    links = simhash.link_tiles(prints, None, 2)
    root = {int(p): int(p) for p in prints.view(np.int64)}
    for a, b in links:
        root[a] = b
    assert len(links) < len(prints) and len(set(root.values())) == 20


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 12)) * rng.uniform(0.5, 2, size=(900, 1))
    vectors[100:400] = vectors[100]  # one very common vector
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 12), (1040, [float("nan")] + [1.0] * 11), (1060, [None] + [1.0] * 11), (None, [1.0] * 12), rows[0]]
    got = neighbours.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).toPandas()
    assert sorted(got["query_id"].unique()) == list(range(0, 900, 20))
    found = 0
    for q, own in got.groupby("query_id"):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(900), -scores.round(12))) if i != q][:20]
        own = own.sort_values("rank")
        assert len(own) == 20 and np.allclose(own["score"], scores[own["vec_id"]]) and (own["score"].diff().dropna() <= 1e-12).all()
        found += len(set(best) & set(own["vec_id"]))
    assert found / len(got) >= 0.9


def test_quality_on_held_out_texts(spark, empty):
    rng = random.Random(5)
    rows = [(i, words(rng, rng.randint(5, 90)) if i % 4 else (words(rng, 1) + " ") * 40 if i % 8 else words(rng, 30).upper() + "!!") for i in range(600)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(401, None), (5000, 1)], "doc_id long, quality int")
    got = quality.score_quality(docs, labels).toPandas().set_index("doc_id")["score"]
    assert got.between(0, 1).all() and got[900] == got[901]
    assert np.mean([(got[i] >= 0.7) == (i % 4 > 0) for i in range(400, 600)]) >= 0.97
    assert quality.score_quality(docs, labels.where("quality = 1")).count() == 602
    assert quality.score_quality(empty, labels).count() == 0


def test_decontamination(spark, docs, empty):
    rng = random.Random(6)
    items = [(1, words(rng, 25)), (2, words(rng, 13)), (10, words(rng, 4)), (3, None), (4, " . "), (5, "Été " + words(rng, 12))]
    texts = [words(rng, 30) + " " + items[0][1].upper() + ", " + words(rng, 5), items[1][1].replace(" ", "-"), words(rng, 500) + " " + items[2][1],
             items[5][1].lower(), items[5][1], items[0][1][: len(items[0][1]) // 3], None, "", items[1][1] + " " + items[1][1]]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x")], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    low = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    want = {}
    for i, text in enumerate(texts):
        own, hit, seen = low(text), set(), set()
        for item, passage in items:
            w = low(passage)
            n = min(13, len(w))
            for a in range(len(own) - n + 1 if n else 0):
                if any(own[a: a + n] == w[b: b + n] for b in range(len(w) - n + 1)):
                    hit.update(range(a, a + n))
                    seen.add(str(item))
        want[i] = (len(own), len(hit), sorted(seen), bool(hit) and 20 * len(hit) >= len(own))
    marked = decontamination.mark_contamination(rows, benchmark)
    got = marked.collect()
    assert len(got) == len(texts) + 1
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got} == want
    cleaned = marked.select("doc_id", "text", decontamination.without_spans(F.col("text"), F.col("spans")).alias("clean")).collect()
    for r in cleaned:
        assert len(low(r.clean)) == len(low(r.text)) - want[r.doc_id][1]
    kept = decontamination.drop_contaminated(rows, benchmark)
    assert kept.columns == rows.columns and {r.doc_id for r in kept.collect()} == {i for i, w in want.items() if not w[3]}
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert decontamination.mark_contamination(empty, benchmark).count() == 0


def test_toxicity_with_disguised_words(spark, empty):
    rng = random.Random(7)
    bad = ["grumlic", "snortag", "blarfen"]  # invented insults
    plain = lambda: words(rng, rng.randint(10, 60))
    rows = [(i, plain() + (f" {rng.choice(bad)} {rng.choice(bad)} " + plain() if i % 5 == 0 else "")) for i in range(900)]
    disguised = ["gruml1c sn0rtag", "b l a r f e n s n o r t a g", "snooooortag grumliiiic", "b.l.a.r.f.e.n sn0rt@g"]
    rows += [(1000 + i, plain() + " " + t) for i, t in enumerate(disguised)] + [(1100, None), (1101, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, labels).toPandas().set_index("doc_id")["score"]
    assert all((got[i] >= 0.7) == (i % 5 == 0) for i in range(600, 900))
    assert (got.loc[1000:1003] >= 0.7).all() and got[1100] < 0.7 and got[1101] < 0.7
    assert toxicity.score_toxicity(docs, labels.limit(0)).count() == len(rows)
    assert toxicity.score_toxicity(empty, labels).count() == 0


def test_words_in_letters_set_apart(spark):
    rng = random.Random(9)
    bad = ["grumlic", "snortag", "blarfen"]  # invented insults
    plain = lambda: words(rng, rng.randint(10, 60))
    rows = [(i, plain() + (f" {rng.choice(bad)} {rng.choice(bad)} " + plain() if i % 5 == 0 else "")) for i in range(600)]
    disguised = ["a s n o r t a g g r u m l i c", "g r u m l i c s n o r t a g.", "b l a r f e n, g r u m l 1 c!", "snortag$$$ grumlic$$$"]
    harmless = ["a b c d e f g h", "h e a d b a g", "a - b"]
    docs = spark.createDataFrame(rows + [(1000 + i, plain() + " " + t) for i, t in enumerate(disguised + harmless)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, labels).toPandas().set_index("doc_id")["score"]
    assert [got.loc[1000 + i] >= 0.7 for i in range(7)] == [True] * 4 + [False] * 3


def test_long_disguised_words_are_read_to_their_end():
    flat = np.full((toxicity.SYMBOLS**3, toxicity.SYMBOLS), -3.0)
    grumlic = toxicity.beginnings(["grumlic"])  # an invented insult
    assert ["grumlic"] in toxicity.readings("gr" + "u" * 100 + "mli" + "c" * 90, flat, grumlic)
    assert toxicity.readings(" ".join("abcdefgh" * 40 + "grumlic"), flat, grumlic)[0] == ["abcdefgh" * 40, "grumlic"]
    assert toxicity.decode("ab0" * 5000, flat) == "abo" * 5000


def test_personal_data(spark, empty):
    # All data below is invented.
    texts = ["é mail a.b+c@x-y.example.org, ü@b and z@q.w.e", "at 10.0.0.300 or 1.2.3.4.5.6.7.8 ok", "card 4111 1111 1111 1111 and 4111-1111-1111-1112",
             "+1 (319) 555-5132 then +12", "call (319) 555-5132 now", None, "", "1 " * 3000, "9" * 5000, "a" * 50_000, "mail jo [at] example [dot] com", "é😀 5.6.7.8"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.found, s.base) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    base = {i: [s[:2] for s in spans if s[2]] for i, spans in got.items()}
    assert base[0] == [("email", "a.b+c@x-y.example.org"), ("email", "z@q.w.e")]
    assert base[1] == [("ip", "1.2.3.4"), ("ip", "5.6.7.8")] and base[2] == [("card", "4111 1111 1111 1111")]
    assert base[3] == [("phone", "+1 (319) 555-5132")] and all(base[i] == [] for i in (4, 5, 6, 7, 8, 9, 10))
    spans = personal_data.find_personal_data(docs.where("doc_id in (3, 11)")).join(docs, "doc_id")
    clean = {r.doc_id: r.t for r in spans.select("doc_id", personal_data.redact(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert clean == {3: "[phone] then +12", 11: "é😀 [ip]"}
    assert personal_data.find_personal_data(empty).count() == 0


def test_further_candidates_are_accepted_or_refused(spark):
    # All data below is invented. Numbers that fail their check digit or look like no telephone number are the false candidates.
    rng = random.Random(11)
    exact = ["mail me at jo@a.example.com", "call +1 (319) 555-5132", "host 8.8.4.4 is up", "card 4111 1111 1111 1111", "so 9.8.7.6 it is", "and lo@b.example.org too"]
    texts = [rng.choice(exact) for _ in range(200)] + [f"no {rng.randint(10**3, 10**4 - 1)}.1111.1111.{i:04}" for i in range(150)]
    cases = {"visa 4111.1111.1111.1111 ok": ["card"], "number 4111.1111.1111.1112 ok": [], "server 8[.]8[.]4[.]4 up": ["ip"], "v 8 . 900 . 4 . 4": [],
             "contact jo [at] example [dot] com": ["email"], "ab [at] cd [dot] zz": [], "call (319) 555-5132 now": ["phone"], "id 119 155 5132": []}
    docs = spark.createDataFrame(list(enumerate([*cases, *cases, *texts])), "doc_id long, text string")
    found = personal_data.find_personal_data(docs).where(F.col("doc_id") < 2 * len(cases)).orderBy("doc_id").collect()
    assert [[s.kind for s in r.spans] for r in found] == 2 * list(cases.values())
    assert not any(s.base for r in found for s in r.spans)


def test_reliable_labelers_are_recognised():
    rng = random.Random(8)
    counts: dict[tuple, int] = {}
    for _ in range(5000):
        true = rng.random() < 0.6
        votes = tuple(int(true if rng.random() < p else not true) for p in (0.95, 0.9, 0.6))
        counts[votes] = counts.get(votes, 0) + 1
    share, rates, _ = personal_data.reliabilities(sorted(counts.items()))
    assert abs(share - 0.6) < 0.05 and rates[0][0] > rates[1][0] - 0.05 > rates[2][0]


def test_url_rules_and_reputation(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("bad.org/", "block")]
    urls = ["http://WWW.Example.com/en/x?y", "https://m.example.com/en/", "http://example.com/en", "http://notexample.com/en/#a", "no url", None,
            "ftp://a.net?x://b.com/en/", "http://x.com"] + ["http://a.bad.org/x"] * 30 + ["http://a.bad.org"] + ["http://b.good.net/x"] * 30
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(pages, rules).collect()}
    assert got[0] == ("www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert got[1] == ("m.example.com", "/en/", "example.com/en/", "block") and got[2][2] == "com/" and got[3][2] == "com/"
    assert got[4][:3] == got[5][:3] == ("", "", None) and got[6][:3] == ("a.net", "", None) and got[7][:3] == ("x.com", "", None)
    assert got[38] == ("a.bad.org", "", None, "block") and got[39][3] == "allow"
    assert url_filter.judge_pages(pages.limit(0), rules).count() == 0


def test_labelled_pages_decide_about_their_hosts(spark):
    rows = [("a.bad.net", 1)] * 12 + [("a.bad.net", None)] * 60 + [("b.good.net", 0)] * 12 + [("b.good.net", None), ("c.new.net", None)]
    rows += [(f"x.s{i}.xyz", 1) for i in range(8)] + [("y.unknown.xyz", None)]  # a suffix of which only bad pages are known
    pages = spark.createDataFrame([(f"http://{host}/", bad) for host, bad in rows], "url string, bad int")
    got = {r.host: r.verdict for r in url_filter.judge_pages(pages, [("com/", "allow")], bad="bad").where("bad is null").collect()}
    assert got == {"a.bad.net": "block", "b.good.net": "allow", "c.new.net": "allow", "y.unknown.xyz": "allow"}


def test_unwanted_words_count_against_a_host(spark):
    urls = [f"http://x.casino-one.net/{i}" for i in range(15)] + [f"http://news.paper.net/{i}" for i in range(60)]
    urls += ["http://news.paper.net/sex-education", "http://essex.middlesex.net/", "http://poker.paper.net/"]
    got = {r.url: r.verdict for r in url_filter.judge_pages(spark.createDataFrame([(u,) for u in urls], "url string"), [("com/", "allow")]).collect()}
    assert {u for u, v in got.items() if v == "block"} == set(urls[:15])
    neutral = url_filter.judge_pages(spark.createDataFrame([(u,) for u in urls], "url string"), [("com/", "allow")], unwanted=())
    assert neutral.where("verdict = 'block'").count() == 0


def test_preference_pairs(spark):
    # Made-up chat turns.
    turns = "conv_id long, turn int, role string, text string"
    chosen = spark.createDataFrame([(1, 1, "assistant", "hello"), (1, 0, "user", "hi"), (1, 2, "user", "more"), (1, 3, "assistant", "yes"),
                                    (2, 0, "user", None), (2, 0, "user", None), (3, 0, "user", "alone")], turns)
    rejected = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "more"), (1, 3, "assistant", "no!"), (2, 0, "user", None)], turns)
    got = {r.pair_id: r for r in preferences.format_preferences(chosen, rejected, frame=("<", ">", "|")).collect()}
    assert set(got) == {1, 2}
    assert (got[1].prompt, got[1].chosen, got[1].rejected) == ("<user>hi|<assistant>hello|<user>more|", "<assistant>yes|", "<assistant>no!|")
    assert [got[1].chosen[s.start: s.end] for s in got[1].chosen_spans] == ["yes|"]
    assert got[2].shared_turns == 1 and got[2].chosen == got[2].rejected == "" and got[2].chosen_spans == []
