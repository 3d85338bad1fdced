"""Find personal data in text by weak supervision.

Exact patterns give spans that are always reported. Looser patterns give further
candidates of each kind, such as phone numbers without a country code, addresses written with
"at" and "dot" or with bracketed dots, and card numbers in unusual groups. Three labelers vote on each span: whether its form is strict, whether
a gazetteer knows its parts, and whether the words before it announce such data.
Expectation-maximisation estimates how far each labeler can be trusted, without any
hand-made labels, and the resulting beliefs train a logistic classifier that decides
on the further candidates.

Texts are searched with SQL functions only. What reaches the driver is the number of
spans for each combination of votes, of which there are at most a hundred.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowvec.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")  # order at equal starts

# Patterns of the strict spans. A match can only begin where the run of characters
# before it begins or where the last match ended, which spares long runs a second look.
_MAIL_CHAR, _HOST_CHAR = r"[A-Za-z0-9._%+-]", r"[A-Za-z0-9-]"
STRICT = {
    "email": rf"(?:\G|(?<!{_MAIL_CHAR})){_MAIL_CHAR}++@{_HOST_CHAR}++(?:\.{_HOST_CHAR}++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What every match holds; texts without it are not searched.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){13}", "phone": r"\+[0-9]"}
LOOSE = {
    "email": r"(?i)\b[a-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[a-z0-9-]{1,63}(?: ?(?:[\[(]dot[\])]|\.) ?[a-z0-9-]{1,63}){1,4}",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:(?:\[\.\]|\(\.\)| \. )[0-9]{1,3}){3}(?![0-9]|\.[0-9])",
    "card": r"(?<![0-9A-Za-z])[0-9]{4}(?:[\x20._/-]?[0-9]{4}){3}(?![0-9A-Za-z])",
    "phone": r"(?<![0-9+.()-])(?<![0-9] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-]|\x20[0-9])",
}
LOOSE_NEEDS = {"email": "(?i)[\\[(]at[\\])]", "ip": r"[0-9](?:\[\.\]|\(\.\)| \. )[0-9]",
               "card": r"[0-9]{4}[\x20._/-]?[0-9]{4}[\x20._/-]?[0-9]{4}", "phone": r"[0-9]{3}[ .-][0-9]{4}"}

# Gazetteers: common top-level domains, first digits of card issuers (whose numbers carry a check digit), private networks.
DOMAINS = ("com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk", "it", "nl", "eu")
ISSUERS = ("3", "4", "5", "6")
PRIVATE = ("0.", "10.", "127.", "192.168.", "255.")
# Words that announce each kind, in English, German, French and Spanish.
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|kontakt|courriel|correo)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|adresse|login)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|credit|karte|carte|tarjeta|payment)\b",
    "phone": r"(?i)\b(?:phone|call|tel|mobile|fax|telefon|anruf|appel|llame|contact)\b",
}
CUE_REACH = 40  # characters before a span in which cues count
SPAN = "array<struct<start:int,end:int,kind:string,base:boolean,found:string>>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check."""
    value = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2)
    split = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int"))
    return F.aggregate(F.transform(split, value), F.lit(0), lambda a, d: a + d) % 10 == 0


VALID = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: F.forall(F.split(m, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3)
    & F.forall(F.split(m, r"\."), lambda part: part.cast("decimal(38,0)") <= 255),
    "card": lambda m: F.length(_digits(m)).between(14, 19) & _luhn(_digits(m)),
    "phone": lambda m: F.length(_digits(m)).between(10, 15),
}


def _matches(text: Column, pattern: str, kind: str, base: bool) -> Column:
    """All matches in order, with their places in characters (end exclusive).

    Places follow from the lengths of the matches and of what stands between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(done: Column, z: Column) -> Column:
        begin = done["at"] + F.length(z["gap"])
        end = begin + F.length(z["m"])
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), F.lit(base).alias("base"), z["m"].alias("found"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"), found.alias("m"))
    return F.aggregate(pairs, start, step, lambda d: d["spans"])


def _search(text: Column) -> Column:
    none = F.array().cast(SPAN)
    parts = []
    for kind in KINDS:
        valid = VALID[kind]
        spans = F.filter(_matches(text, STRICT[kind], kind, True), lambda s: valid(s["found"]))
        parts.append(F.when(text.rlike(NEEDS[kind]), spans).otherwise(none))
    strict = F.concat(*parts)
    loose = F.concat(*[F.when(text.rlike(LOOSE_NEEDS[k]), _matches(text, p, k, False)).otherwise(none) for k, p in LOOSE.items()])
    return F.struct(strict.alias("strict"), loose.alias("loose"))


def _votes(span: Column, text: Column) -> Column:
    """Votes of the three labelers: 1 for, 0 against. A span that nothing announces has the context against it."""
    kind, found = span["kind"], span["found"]
    address = F.regexp_replace(found, "[^0-9.]", "")
    known = (
        F.when(kind == "email", F.regexp_extract(F.lower(found), r"([a-z]+)\W*$", 1).isin(*DOMAINS).cast("int"))
        .when(kind == "card", (F.substring(_digits(found), 1, 1).isin(*ISSUERS) & _luhn(_digits(found))).cast("int"))
        .when(kind == "ip", (VALID["ip"](address) & ~reduce(lambda a, b: a | b, [address.startswith(p) for p in PRIVATE])).cast("int"))
        .otherwise(F.regexp_extract(_digits(found), r"([0-9]{10})$", 1).rlike("^[2-9][0-9]{2}[2-9]").cast("int"))
    )
    before = F.substring(text, F.greatest(span["start"] - CUE_REACH + 1, F.lit(1)), F.least(span["start"], F.lit(CUE_REACH)))
    cue = F.lit(False)
    for k, words in CUES.items():
        cue = F.when(kind == k, before.rlike(words)).otherwise(cue)
    return F.struct(span["base"].cast("int").alias("form"), known.alias("known"), cue.cast("int").alias("cue"))


def reliabilities(counts: list[tuple[tuple, int]], rounds: int = 200) -> tuple[float, list[tuple[float, float]], list[float]]:
    """Expectation-maximisation over vote patterns and how often each occurs.

    Returns the share of true spans, for each labeler the chance to vote 1 on a true
    and on a false span, and the belief in each pattern. Starts from labelers
    that are better than chance.
    """
    width = len(counts[0][0]) if counts else 0
    share, rates = 0.7, [(0.8, 0.3)] * width
    belief: list[float] = []
    for _ in range(rounds):
        belief = []
        for votes, _n in counts:
            yes, no = share, 1 - share
            for v, (t, f) in zip(votes, rates):
                if v is not None:
                    yes, no = yes * (t if v else 1 - t), no * (f if v else 1 - f)
            belief.append(yes / (yes + no))
        total = sum(n for _, n in counts)
        share = (sum(b * n for b, (_, n) in zip(belief, counts)) + 1) / (total + 2)
        fresh = []
        for i in range(width):
            cast = [(v[i], b * n, (1 - b) * n) for b, (v, n) in zip(belief, counts) if v[i] is not None]
            # Worth a few votes of the starting guess, so that no rate becomes 0 or 1.
            fresh.append(((sum(t for v, t, _ in cast if v) + 8) / (sum(t for _, t, _ in cast) + 10),
                          (sum(f for v, _, f in cast if v) + 3) / (sum(f for _, _, f in cast) + 10)))
        if max((abs(a - b) for x, y in zip(rates, fresh) for a, b in zip(x, y)), default=0) < 1e-9:
            break
        rates = fresh
    return share, rates, belief


def _features(kind, votes) -> list[float]:
    """1, the votes as -1, 0 or 1, and which kind."""
    return [1.0, *(0.0 if v is None else 2.0 * v - 1 for v in votes), *(float(kind == k) for k in KINDS)]


def train(rows: list[list[float]], belief: list[float], weight: list[int], steps: int = 2000) -> list[float]:
    """Logistic regression on soft labels by gradient descent, with a small penalty."""
    w, total = [0.0] * (len(rows[0]) if rows else 0), max(sum(weight), 1)
    for _ in range(steps):
        grad = [0.001 * x for x in w]
        for x, b, n in zip(rows, belief, weight):
            p = 1 / (1 + math.exp(-sum(a * c for a, c in zip(w, x))))
            for i, c in enumerate(x):
                grad[i] += (p - b) * c * n / total
        w = [a - 0.5 * g for a, g in zip(w, grad)]
    return w


def find_personal_data(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, sorted by place.

    A span has ``start`` and ``end`` (characters, end exclusive), ``kind`` (email, ip,
    card or phone), ``base`` (found by an exact pattern) and ``found`` (the text).
    Further spans never overlap exact ones. Null and empty texts have none. Other
    columns are left out; repeated rows stay repeated.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rank = lambda s: F.struct(s["start"], F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("order"), s.alias("span"))
    located = docs.select(F.col(doc_id).alias("doc_id"), body.alias("text"), _search(body).alias("all"))
    free = lambda s: ~F.exists("all.strict", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    spans = F.concat("all.strict", F.filter("all.loose", free))
    voted = F.transform(spans, lambda s: F.struct(rank(s).alias("place"), _votes(s, F.col("text")).alias("votes")))
    found = cut_lineage(located.select("doc_id", F.array_sort(voted).alias("spans")))

    one = found.select(F.explode("spans").alias("s")).select("s.place.span.kind", "s.votes.*")
    patterns = one.groupBy("kind", "form", "known", "cue").count().orderBy("kind", "form", "known", "cue").collect()
    votes = [(p.form, p.known, p.cue) for p in patterns]
    weight = [p["count"] for p in patterns]
    _, _, belief = reliabilities(list(zip(votes, weight)))
    model = train([_features(p.kind, v) for p, v in zip(patterns, votes)], belief, weight) or [0.0] * (4 + len(KINDS))

    signed = lambda v: F.coalesce(v * 2 - 1, F.lit(0))
    def accepted(s: Column) -> Column:
        v, kind = s["votes"], s["place"]["span"]["kind"]
        terms = [F.lit(1), signed(v["form"]), signed(v["known"]), signed(v["cue"]), *((kind == k).cast("int") for k in KINDS)]
        return sum((t * F.lit(w) for t, w in zip(terms, model)), F.lit(0.0)) > 0

    kept = F.filter("spans", lambda s: s["place"]["span"]["base"] | accepted(s))
    return found.select("doc_id", F.transform(kept, lambda s: s["place"]["span"]).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the first counts."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        more = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("["), s["kind"], F.lit("]"))
        fresh = s["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(fresh, more).otherwise(done["out"]).alias("out"))

    return F.aggregate(spans, start, step, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text))))
