"""Score toxic text, also where it is disguised.

A disguised word is seen as what a noisy channel made of a plain one: letters became
look-alike digits and signs, were repeated, or were set apart by spaces or dots.
Viterbi decoding finds the likeliest plain words over the lattice of readings, under
a character language model counted over all documents. Among letters set apart, the
lattice also decides where words end, and leans towards telling words. The score then comes from
words and word beginnings, plain or restored, that are markedly more frequent in
documents labelled toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowvec.llm.common import text_workers
from rowvec.llm.labelled import labelled_sample

ORDER = 4  # characters in an n-gram of the language model
SYMBOLS = 28  # 0 word boundary, 1 to 26 letters, 27 any byte beyond ASCII
_CODE = np.zeros(256, dtype=np.int64)
_CODE[ord("a"): ord("z") + 1] = np.arange(1, 27)
_CODE[ord("A"): ord("Z") + 1] = np.arange(1, 27)
_CODE[128:] = 27

# Signs and the letters that they are written for.
LOOK_ALIKE = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
_EDGES = ".,;:?\"'()[]{}<>*#%&-_=~`/\\"
_ENDS = "!$"  # look-alikes that also stand around words
_RUN = re.compile(r"(.)\1\1")
_SAME = re.compile(r"(?s)(.)\1*")
_APART = re.compile(r"\w(?:[.\-_*~/]\w)+")
CERTAINTY = 4
REACH = 64  # characters over which readings are weighed against each other
LEANING = 6.0  # log-odds by which letters set apart rather hide a telling word than another
CACHE = 200_000  # words whose weight a worker remembers


def count_ngrams(texts: Iterator[bytes | None], counts: np.ndarray) -> None:
    """Add the character n-grams of ``texts`` to ``counts`` (one cell per possible n-gram)."""
    for text in texts:
        code = _CODE[np.frombuffer(b"   " + (text or b"") + b" ", dtype=np.uint8)]
        grams = code[: len(code) - ORDER + 1].copy()
        for k in range(1, ORDER):
            grams *= SYMBOLS
            grams += code[k: len(code) - ORDER + 1 + k]
        where, n = np.unique(grams, return_counts=True) if len(grams) < 4096 else (slice(None), np.bincount(grams, minlength=len(counts)))
        counts[where] += n


def language_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log-probability of each character after the three before it, from all documents."""
    cells = SYMBOLS**ORDER

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(cells, dtype=np.int64)
        for batch in batches:
            count_ngrams(batch["t"], counts)
        seen = np.flatnonzero(counts)
        yield pd.DataFrame({"gram": seen, "n": counts[seen]})

    found = (docs.select(F.col(text).cast("binary").alias("t")).mapInPandas(count, "gram long, n long")
             .groupBy("gram").agg(F.sum("n").alias("n")).toPandas())  # at most SYMBOLS ** ORDER rows
    counts = np.zeros(cells)
    counts[found["gram"].to_numpy(dtype=np.int64)] = found["n"].to_numpy(dtype=np.float64)
    prob = np.full((1, SYMBOLS), 1 / SYMBOLS)
    for order in range(1, ORDER + 1):  # each order leans on the one below
        own = counts.reshape(-1, SYMBOLS**order).sum(axis=0).reshape(-1, SYMBOLS)
        prob = (own + 5 * np.tile(prob, (len(own) // len(prob), 1))) / (own.sum(axis=1, keepdims=True) + 5)
    return np.log(prob).astype(np.float32)


def _symbol(char: str) -> int:
    return int(_CODE[ord(char)]) if ord(char) < 128 else 27


def beginnings(words: Iterable[str]) -> dict[str, bool]:
    """Every beginning of ``words``, and whether it is one of them."""
    known: dict[str, bool] = {"": False}
    for word in words:
        for k in range(1, len(word)):
            known.setdefault(word[:k], False)
        known[word] = True
    return known


def _lattice(word: str, apart: bool) -> Iterator[list[str]]:
    """Possible readings of each letter or run of one letter, and of the end of the word."""
    after = ("", " ") if apart else ("",)
    for run in _SAME.finditer(word):
        letters = LOOK_ALIKE.get(run[1], run[1])
        if len(run[0]) > 2:
            yield [x + b for x in [*letters, *(x + b + x for x in letters for b in after)] for b in after]
        else:
            for _ in run[0]:
                yield [x + b for x in letters for b in after]
    yield [" "]


def decode(word: str, model: np.ndarray, telling: dict[str, bool] | None = None) -> str:
    """Likeliest plain reading of a lower-case word.

    Look-alikes are read as one of their letters, and a letter written three
    times or more as one or two. Other letters stand for themselves. With
    ``telling`` (see ``beginnings``), ``word`` holds letters that were set apart: a
    space is put wherever a word likely ends, and telling words are ``LEANING`` likelier.
    What lies more than ``REACH`` characters back is settled by the likeliest reading so
    far, so that long words take time and memory in proportion to their length.
    """
    apart, telling = telling is not None, telling or {}
    context = SYMBOLS ** (ORDER - 1)
    settled: list[str] = []
    best = {(0, ""): (0.0, "")}  # last characters, beginning of a telling word -> log-probability, reading
    for readings in _lattice(word, apart):
        after: dict[tuple, tuple[float, str]] = {}
        for (state, begun), (score, plain) in best.items():
            for reading in readings:
                s, part, value = state, begun, score
                for char in reading:
                    code = _symbol(char)
                    value += float(model[s, code])
                    s = (s * SYMBOLS + code) % context
                    if char == " ":
                        value += LEANING * telling.get(part, False)
                        part = ""
                    elif part is not None:
                        part = part + char if part + char in telling else None
                if (s, part) not in after or value > after[s, part][0]:
                    after[s, part] = value, plain + reading
        best = after
        likeliest = max(best.values())[1]
        if len(likeliest) > 2 * REACH:
            head = likeliest[:-REACH]
            settled.append(head)
            best = {k: (value, plain[len(head):]) for k, (value, plain) in best.items() if plain.startswith(head)}
    return "".join([*settled, max(best.values())[1]]).strip()


def readings(token: str, model: np.ndarray, telling: dict[str, bool]) -> list[list[str]]:
    """A token as written, and as restored where it looks disguised; each reading is a list of words."""
    if " " in token:
        dark = token.replace(" ", "")
        return [decode(dark, model, telling).split(), [decode(dark, model)]]
    plain = token.strip(_EDGES + _ENDS)
    if plain.isalpha() and len(plain) == len(token.strip(_EDGES)) and not _RUN.search(plain):
        return [[plain]]
    dark = token.strip(_EDGES)
    apart = _APART.fullmatch(dark) is not None
    if apart:
        dark = re.sub(r"[.\-_*~/]", "", dark)
    if sum(c.isalpha() for c in dark) < 2 or not all(c.isalpha() or c in LOOK_ALIKE for c in dark):
        return [[plain]]
    found = [[plain], *([decode(d, model)] for d in {dark, dark.rstrip(_ENDS), dark.strip(_ENDS)})]
    return [*found, decode(dark, model, telling).split()] if apart else found


def tokens_of(text: str | None) -> set[str]:
    """Distinct lower-case words, and runs of letters set apart by spaces (as ``"a b c"``).

    Punctuation around a letter does not end a run.
    """
    words = (text or "").lower().split()
    found, run = set(words), []
    for word in [*words, "  "]:
        letter = word if word in LOOK_ALIKE else word.strip(_EDGES + _ENDS)
        if len(letter) == 1 and (letter.isalpha() or letter in LOOK_ALIKE):
            run.append(letter)
        elif letter or word == "  ":
            if len(run) > 1 and sum(c.isalpha() for c in run) > 1:
                found.add(" ".join(run))
            run = []
    return found


def traits(word: str) -> list[str]:
    """A word and its beginnings (marked ``^``), which words of one stem share."""
    return [word, *("^" + word[:k] for k in (4, 5) if len(word) >= k)]


def _sketch(text: str) -> int:
    """A number that near copies of a text mostly share."""
    words = text.encode().split()
    return min((crc32(b" ".join(words[i: i + 5])) for i in range(max(1, len(words) - 4))), default=0)


def toxic_traits(sample: DataFrame, model: np.ndarray) -> tuple[dict[str, float], float]:
    """Weight of each telling trait, and the log-odds of the toxic share.

    Near copies in the sample count once. A trait is kept if chance would make one
    of all tested traits as one-sided in about one of ``e ** CERTAINTY`` samples.
    """

    @F.pandas_udf("long")
    def sketch(texts: pd.Series) -> pd.Series:
        return texts.map(_sketch).astype("int64")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                seen[label].update({t for w in tokens_of(text) for r in readings(w, model, {}) for own in r for t in traits(own)})
                seen[label][""] += 1  # documents
        yield pd.DataFrame([(t, seen[1][t], seen[0][t]) for t in seen[0].keys() | seen[1].keys()], columns=["trait", "toxic", "clean"])

    sample = sample.withColumn("sketch", sketch("text")).dropDuplicates(["sketch", "label"]).select("text", "label")
    found = (sample.mapInPandas(count, "trait string, toxic long, clean long").groupBy("trait")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic >= 3").toPandas())
    total = found[found["trait"] == ""]
    if total.empty or not total["clean"].iloc[0]:
        return {}, 0.0 if total.empty else 3.0
    docs, clean_docs = float(total["toxic"].iloc[0]), float(total["clean"].iloc[0])
    found = found[found["trait"] != ""]
    k, n = found["toxic"].to_numpy(float), found["clean"].to_numpy(float)
    base = docs / (docs + clean_docs)
    share = k / (k + n)
    evidence = k * np.log(share / base) + n * np.log(np.maximum(1 - share, 1e-12) / (1 - base))
    weight = np.log((k + 0.5) / (docs + 1)) - np.log((n + 0.5) / (clean_docs + 1))
    # A beginning must tell more than one word that has it, or it would accuse that word's neighbours.
    leading: dict[str, float] = {}
    for word, n_toxic in zip(found["trait"], k):
        for beginning in [] if word.startswith("^") else traits(word)[1:]:
            leading[beginning] = max(leading.get(beginning, 0.0), n_toxic)
    own = k > 1.3 * found["trait"].map(leading).fillna(0.0).to_numpy(float)
    kept = own & (share > 0.5) & (evidence > math.log(max(len(found), 2)) + CERTAINTY)
    return dict(zip(found["trait"][kept], weight[kept])), math.log(base / (1 - base))


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", most_labelled: int = 20_000,
                   text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Add ``score``, the probability that a document is toxic (label 1).

    ``labels`` holds ``doc_id`` and 0 or 1 for some documents; about
    ``most_labelled`` of them are used at most. Only the text is scored; a
    text without telling words, a null or an empty one gets the score of the
    toxic share. An input column named ``score`` is replaced.
    """
    text_workers(docs.sparkSession)
    model = language_model(docs, text)
    weights, usual = toxic_traits(labelled_sample(docs, labels, label, most_labelled, text, doc_id), model)
    shared = docs.sparkSession.sparkContext.broadcast((model, weights))  # 2.5 MB and a few thousand traits

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, weights = shared.value
        telling = beginnings(t for t in weights if not t.startswith("^"))
        known: dict[str, float] = {}

        def weight(token: str) -> float:
            if len(known) >= CACHE:
                known.clear()
            known[token] = w = max(sum(max(weights.get(t, 0.0) for t in traits(own)) for own in set(r)) for r in readings(token, model, telling))
            return w

        for texts in batches:
            totals = [usual + sum(known[t] if t in known else weight(t) for t in tokens_of(text)) for text in texts]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(totals, dtype=float), -50, 50))))

    score = F.pandas_udf(scores, "double")
    return docs.withColumn("score", score(F.col(text)))
