"""Find and remove benchmark passages in training documents.

The benchmark's items are cut into windows of consecutive words, the distinct
windows are broadcast as a hash table, and every window of every document is
looked up in it. To spare most lookups, a smaller table of half windows is asked
first, at every seventh word. Only whole equal windows are reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowvec.llm.common import ascii_lower, free_names
from rowvec.session import cut_lineage

WINDOW = 13
BROADCAST_BYTES = 256 << 20
# A word is a run of ASCII letters, digits and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW, text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Distinct windows: ``window`` (words, lower-cased, space-joined), ``width``, ``items``.

    An item of fewer than ``width`` words is one window; one without words has none.
    """
    words = benchmark.select(F.col(item_id).cast("string").alias("item"),
                             F.regexp_extract_all(ascii_lower(F.col(text)), F.lit(WORD), F.lit(0)).alias("words"))
    sized = words.where(F.size("words") > 0).withColumn("width", F.least(F.lit(width), F.size("words")))
    windows = sized.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("width") + 1)))
    return (windows.withColumn("part", F.slice("words", F.col("at"), F.col("width")))
            .groupBy(F.array_join("part", " ").alias("window"), "width")
            .agg(F.collect_set("item").alias("items")))


def _seeded(read: DataFrame, windows: DataFrame, width: int, small: bool) -> DataFrame:
    """Document windows (``start``, ``window``) that share a seed with a benchmark window.

    A seed is a stretch of half a window. Each window holds exactly one seed that
    starts at a multiple of the seed's length, so only those are looked up.
    """
    seed = (width + 1) // 2
    ends = lambda words, at: [F.lower(F.get(words, at + k)).alias(f"w{i}") for i, k in enumerate((0, seed // 2, seed - 1))]
    parts = windows.select(F.split("window", " ").alias("words"), F.explode(F.sequence(F.lit(0), F.lit(width - seed))).alias("at"))
    seeds = parts.select(*ends("words", F.col("at"))).distinct()
    placed = read.where(F.size("words") >= width).withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.size("words") - seed, F.lit(seed))))
    met = placed.select("*", *ends("words", F.col("at"))).join(F.broadcast(seeds) if small else seeds, ["w0", "w1", "w2"], "left_semi")
    around = F.sequence(F.greatest(F.lit(0), F.col("at") - seed + 1), F.least("at", F.size("words") - width))
    return (met.where(F.col("at") - seed + 1 <= F.size("words") - width).withColumn("start", F.explode(around))
            .select("doc_id", "text_hash", "start", ascii_lower(F.array_join(F.slice("words", F.col("start") + 1, width), " ")).alias("window")))


def contaminated_spans(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW, text: str = "text",
                       doc_id: str = "doc_id", item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """One row per document that holds a benchmark window.

    ``doc_id`` and ``text_hash`` name the document, ``spans`` lists the hit
    stretches as word positions (``start`` from 0, ``end`` exclusive; sorted, may
    overlap) and ``items`` the ids of the items, as sorted strings. Items without
    an id mark words but are not listed.
    """
    windows = cut_lineage(benchmark_windows(benchmark, width, item_text, item_id))
    facts = windows.agg(F.collect_set("width").alias("widths"),
                        F.sum(F.octet_length("window") * 8 + F.size("items") * 24 + 100).alias("bytes")).first()
    small = (facts.bytes or 0) <= BROADCAST_BYTES
    windows = F.broadcast(windows) if small else windows
    read = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), _words(text).alias("words"))
    found = None
    for n in sorted(facts.widths) or [width]:  # one width, and one more for each length of shorter items
        own = windows.where(F.col("width") == n)
        hits = _seeded(read, own, n, small).join(own, "window").select(
            "doc_id", "text_hash", F.struct("start", (F.col("start") + n).alias("end")).alias("span"), "items")
        found = hits if found is None else found.union(hits)
    return found.groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def covered(spans: Column) -> Column:
    """Number of words inside any of the sorted ``spans``."""
    start = F.struct(F.lit(0).alias("to"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        F.greatest(a["to"], s["end"]).alias("to"),
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["to"], s["start"]))).alias("n")), lambda a: a["n"])


def mark_contamination(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.05, text: str = "text",
                       doc_id: str = "doc_id", **options) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items``, ``spans`` and ``contaminated`` to every document.

    A document is contaminated if at least ``min_share`` of its words, and at
    least one, lie in benchmark windows. Null texts have no words. Rows that
    are equal in id and text get equal answers. Input columns of the added names
    are replaced. An empty benchmark marks nothing.
    """
    hits = contaminated_spans(docs, benchmark, text=text, doc_id=doc_id, **options)
    key, digest, found = free_names(docs, "_id", "_digest", "_found")
    hits = hits.select(F.col("doc_id").alias(key), F.col("text_hash").alias(digest), F.struct("spans", "items").alias(found))
    added = ("n_words", "n_hit", "items", "spans", "contaminated")
    words, hit = free_names(docs, "_n", "_hit")
    counted = (docs.withColumn(words, F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"))
               .withColumn(digest + "2", F.xxhash64(text)))
    joined = counted.join(hits, F.col(doc_id).eqNullSafe(F.col(key)) & (F.col(digest + "2") == F.col(digest)), "left") \
        .withColumn(hit, F.coalesce(covered(F.col(found)["spans"]), F.lit(0).cast("long")))
    return joined.select(
        *[c for c in docs.columns if c.lower() not in added], F.col(words).alias("n_words"), F.col(hit).alias("n_hit"),
        F.coalesce(F.col(found)["items"], F.array().cast("array<string>")).alias("items"),
        F.coalesce(F.col(found)["spans"], F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        ((F.col(hit) > 0) & (F.col(hit) >= F.col(words) * F.lit(min_share).cast("decimal(9,6)"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that :func:`mark_contamination` calls contaminated."""
    (row,) = free_names(docs, "_row")
    marked = mark_contamination(docs.select(*docs.columns, F.struct(*docs.columns).alias(row)), benchmark, **options)
    return marked.where(~F.col("contaminated")).select(f"{row}.*")


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the words in ``spans`` and what stands between them."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    gaps = F.split(text, WORD, -1)
    inside = lambda i: F.exists(spans, lambda s: (i >= s["start"]) & (i < s["end"]))
    between = lambda i: F.exists(spans, lambda s: (i > s["start"]) & (i < s["end"]))
    pieces = F.transform(gaps, lambda g, i: F.concat(
        F.when(between(i), F.lit("")).otherwise(g),
        F.when(inside(i), F.lit("")).otherwise(F.coalesce(F.get(words, i), F.lit("")))))
    return F.when(F.size(spans) > 0, F.array_join(pieces, "")).otherwise(text)
