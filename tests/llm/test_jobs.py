"""Each job over whole tables against a plain Python model, every column included, on rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import xxhash

from rowvec.llm import jobs
from rowvec.session import new_run_dir

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# All personal data below is invented.
PERSONAL = ["mail a.b@x.example.org, or b@c", "é 1.2.3.4.5.6.7.8 and 10.0.0.300", "4111 1111 1111 1111 and 4111-1111-1111-1112",
            "+1 (319) 555-5132 then +12", "😀 5.6.7.8 x@y.example.com +44 20 7946 0958", "a@b.c@d.e"]


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def data():
    rng = random.Random(21)
    items = [("b1", words(rng, 30)), ("b10", words(rng, 13)), ("b2", words(rng, 5)), ("b3", None), ("b4", "")]
    texts = [words(rng, rng.randint(1, 70)) for _ in range(150)] + PERSONAL + [None, "", " \n\t", "Été " + words(rng, 20), words(rng, 8000)]
    texts += [texts[3]] * 12 + [texts[4] + " more", texts[5].upper()]
    texts += [f"{words(rng, 9)} {t.upper()} {words(rng, n)}" for _, t in items[:3] for n in (4, 900)]
    docs = [(i + 1, t, rng.choice(["s1", "s1", "s1", "S2", "é", None])) for i, t in enumerate(texts)]
    urls = ["http://WWW.Example.com/en/x?y", "https://m.example.com/en/", "http://example.com/en", "http://a.net/es/1", "http://a.net/fr/#x",
            "no url", None, "", "http://x.org?://b.com/en/", "http://x.com", "HTTP://B.NET/ES/"]
    vectors = [[float(x) for x in np.random.default_rng(i).normal(size=6)] for i in range(120)]
    vectors += [vectors[0], None, [0.0] * 6, [float("nan")] * 6]
    return {"docs": docs, "items": items, "urls": urls, "vectors": vectors}


@pytest.fixture(scope="module")
def folder(spark, data):
    root = new_run_dir(spark, "text-tables")
    rows = {
        "documents": ([(i, t, s, "en") for i, t, s in data["docs"]], "doc_id long, text string, source string, lang string"),
        "labels": ([(i, i % 2, int(i % 5 == 0)) for i, _, _ in data["docs"]] + [(9999, 1, None)], "doc_id long, quality int, toxic int"),
        "benchmark": (data["items"], "item_id string, text string"),
        "pages": ([(i, u, "") for i, u in enumerate(data["urls"])], "page_id long, url string, html string"),
        "embeddings": (list(enumerate(data["vectors"])), "vec_id long, embedding array<double>"),
    }
    for name, (table, schema) in rows.items():
        spark.createDataFrame(table, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_mixed_documents(spark, folder, data):
    got = {r.doc_id: r for r in jobs.mix_documents(spark, folder).collect()}
    size = {i: len(SPACED.findall(t or "")) for i, t, _ in data["docs"]}
    total = {}
    for i, _, s in data["docs"]:
        total[s] = total.get(s, 0) + size[i]
    order = sorted(total, key=lambda s: (s is None, s or ""))
    aim, open_sources = {}, dict(zip(order, [3, 1, 2, 3]))
    rest = 1.5 * sum(total.values())
    while full := [s for s, w in open_sources.items() if rest * w / sum(open_sources.values()) > 2 * total[s]]:
        for s in full:
            aim[s] = 2.0 * total[s]
            del open_sources[s]
        rest = 1.5 * sum(total.values()) - sum(aim.values())
    aim |= {s: rest * w / sum(open_sources.values()) for s, w in open_sources.items()}
    taken = dict.fromkeys(total, 0)
    for i, _, s in data["docs"]:
        r = got.pop(i)
        assert (r["size"], r.source_size) == (size[i], total[s]) and r.target == pytest.approx(aim[s])
        assert r.taken in (0, size[i], 2 * size[i])
        taken[s] += r.taken
    assert not got and all(abs(taken[s] - aim[s]) <= max(size[i] for i, _, t in data["docs"] if t == s) for s in total)


def test_judged_urls(spark, folder, data):
    want = []
    for i, url in enumerate(data["urls"]):
        place, found, rest = "", *(url or "").partition("://")[1:]
        host = lower(re.split("[/?#]", rest)[0]) if found else place
        path = re.split("[?#]", rest[len(host):])[0] if found else place
        fits = [(len(rule), rule, verdict) for rule, verdict in jobs.URL_RULES for name, _, at in [rule.partition("/")]
                if f".{host}".endswith(f".{name}") and path.startswith(f"/{at}")]
        want.append((i, host, path, *(max(fits)[1:] if fits else (None, "allow"))))
    assert sorted(map(tuple, jobs.judge_urls(spark, folder).collect())) == want


def test_near_duplicate_classes(spark, folder, data):
    prints = {}
    for i, text, _ in data["docs"]:
        w = SPACED.findall(lower(text))
        shingles = [" ".join(w[a: a + 3]) for a in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    label, before = {i: i for i in prints}, None
    while label != before:
        before, label = label, {i: min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    got = jobs.near_duplicates(spark, folder).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(map(tuple, got)) == [(i, f"{p:016x}", label[i]) for i, p in sorted(prints.items())]


def test_sharded_documents(spark, folder, data):
    got = sorted(jobs.shard_documents(spark, folder).collect())
    assert [(r.doc_id, r["size"], r.text_crc32, r.law, r.grown_shard) for r in got] == [
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode()), "bytes", None) for i, t, _ in data["docs"]]
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) <= set(range(jobs.SHARDS)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("job, parts, left_out", [(jobs.document_quality, 4, 2), (jobs.document_toxicity, 3, 1)])
def test_scored_documents(spark, folder, data, job, parts, left_out):
    got = sorted(job(spark, folder).collect())
    assert [(r.doc_id, r.held_out) for r in got] == [(i, zlib.crc32(str(i).encode()) % parts == left_out) for i, _, _ in data["docs"]]
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in got)


def test_benchmark_contamination(spark, folder, data):
    want = []
    for i, text, _ in data["docs"]:
        own, hit, seen = LETTERS.findall(lower(text)), set(), set()
        for item, passage in data["items"]:
            w = LETTERS.findall(lower(passage))
            n = min(13, len(w))
            windows = {tuple(w[b: b + n]) for b in range(len(w) - n + 1)} if n else set()
            for a in range(len(own) - n + 1) if n else ():
                if tuple(own[a: a + n]) in windows:
                    hit.update(range(a, a + n))
                    seen.add(item)
        digest = hashlib.sha256(",".join(sorted(seen)).encode()).hexdigest()
        want.append((i, len(own), len(hit), len(seen), digest, bool(hit) and 20 * len(hit) >= len(own)))
    assert sorted(map(tuple, jobs.benchmark_contamination(spark, folder).collect())) == want


def plain_spans(text):
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    found = [(m.start(), k, kind, m.end()) for k, (kind, pattern, valid) in enumerate(kinds) for m in re.finditer(pattern, text or "") if valid(m[0])]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_personal_data_of_documents(spark, folder, data):
    got = sorted(jobs.document_personal_data(spark, folder).collect())
    for r, (i, text, _) in zip(got, data["docs"], strict=True):
        base = plain_spans(text)
        assert (r.doc_id, r.n_email, r.n_ip, r.n_card, r.n_phone) == (i, *(sum(b.startswith(k) for b in base) for k in ("email", "ip", "card", "phone")))
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(r.spans.split(",")) | {""}


def test_nearest_vectors_of_all_rows(spark, folder, data):
    usable = {i: np.array(v) for i, v in enumerate(data["vectors"]) if v and np.isfinite(v).all() and any(v)}
    got, right = jobs.nearest_vectors(spark, folder).collect(), 0
    for q in (i for i in usable if i % 20 == 0):
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        best = sorted((-float(v @ usable[q]), i) for i, v in usable.items() if i != q)[:20]
        assert [r["rank"] for r in own] == list(range(1, 21)) and [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        assert all(r.score == pytest.approx(float(usable[r.vec_id] @ usable[q])) for r in own)
        right += len({r.vec_id for r in own} & {i for _, i in best})
    assert right >= 0.9 * len(got)
