"""The text operators applied to whole tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowvec.llm import decontamination, mixing, neighbours, packing, personal_data, quality, simhash, toxicity, url_filter, warc
from rowvec.llm.common import word_count
from rowvec.session import new_run_dir
from rowvec.sources.tables import load

ACCEPTED = 0.7  # score from which a document gets the label
SHARDS = 40
URL_RULES = (
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
    ("net/es/", "block"), ("net/fr/", "block"),
)


def _id_hash() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary"))


def _scored(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix weighted by source takes each document, and the words taken."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, word_count(F.col("text"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page, by rule or by its host's reputation."""
    return url_filter.judge_pages(load(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES) \
        .select("page_id", "host", "path", "rule", "verdict")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    classes = simhash.near_duplicate_classes(load(spark, tables_dir, "documents"))
    return classes.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with shards of near equal size."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text") \
        .withColumns({"size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16,
                      "text_crc32": F.crc32(F.coalesce("text", F.lit("")).cast("binary"))})
    return packing.pack_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(load(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out."""
    held_out = _id_hash() % 4 == 2
    return _scored(quality.score_quality(load(spark, tables_dir, "documents").select("doc_id", "text"),
                                         load(spark, tables_dir, "labels").where(~held_out)), held_out)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each document repeats benchmark items, and which."""
    marked = decontamination.mark_contamination(load(spark, tables_dir, "documents").select("doc_id", "text"),
                                                load(spark, tables_dir, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out."""
    held_out = _id_hash() % 3 == 1
    return _scored(toxicity.score_toxicity(load(spark, tables_dir, "documents").select("doc_id", "text"),
                                           load(spark, tables_dir, "labels").where(~held_out)), held_out)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data in every document, with counts of the exact finds."""
    found = personal_data.find_personal_data(load(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["base"])
    number = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, personal_data.KINDS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, each payload once, and list the records read back."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(load(spark, tables_dir, "pages").select("page_id", "url", "html"), path, "page_id", "url", "html", compression="gzip")
    number = lambda name: F.regexp_extract(name, r"^<urn:record:(-?[0-9]+)>$", 1).cast("long")
    stored = warc.read_archives(spark, path).where("record_type = 'response'").withColumns({
        "payload_length": F.octet_length("payload").cast("long"), "payload_digest": warc.base32_sha1(F.col("payload"))})
    # What refers to a stored payload is listed by its headers alone.
    repeated = warc.read_archives(spark, path, payloads=False).where("record_type = 'revisit'") \
        .withColumn("payload_digest", F.substring_index("payload_digest", ":", -1))
    return stored.drop("payload").unionByName(repeated).select(
        number("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"))
