"""Ready-made corpus jobs over a folder of Parquet tables.

Every function takes a SparkSession and the folder holding the tables
``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels`` (one
``<name>.parquet`` each) and returns the job's whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.llm import (
    contamination, mixing, phrases, private, repeats, sequences, simhash, spelling, templates, toxicity, urls, vectors, wrappers,
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its near-copy group."""
    found = simhash.near_copies(read(spark, data_dir, "documents"))
    return found.select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id", "kept"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that also occur elsewhere, as counts and a digest."""
    cleaned = repeats.without_repeats(read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that follow a template shared across documents."""
    return templates.without_templates(read(spark, data_dir, "documents"))


# every fifth label, by a checksum of the id, is kept from training to measure the scores
HELD_OUT = "pmod(crc32(cast(doc_id as string)), 5) = 0"


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    return toxicity.train(docs, read(spark, data_dir, "labels").where(f"not {HELD_OUT}"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether its label was kept from training."""
    docs = read(spark, data_dir, "documents")
    scored = toxicity.with_score(docs, toxicity_model(spark, docs, data_dir))
    return scored.select(
        "doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that contain benchmark items, one row for each item found."""
    found = contamination.contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which documents enter the training mix, by source weights."""
    docs = read(spark, data_dir, "documents")
    return mixing.in_mix_order(mixing.mixed(docs).select("mix_slot", "mix_epoch", "source", "doc_id"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences in training order, written as binary shards."""
    return sequences.in_shards(read(spark, data_dir, "documents"))


URL_RULES = [
    urls.Rule("com", "/", "allow"), urls.Rule("example.com", "/en/", "block"), urls.Rule("www.example.com", "/en/", "allow"),
    urls.Rule("net", "/es/", "block"), urls.Rule("net", "/fr/", "block"),
]


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address with the verdict of the host rules or the vocabulary."""
    return urls.judged(read(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).select("page_id", "judged.*")


def near_equal_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near-equal others and their group."""
    return vectors.near_vectors(read(spark, data_dir, "embeddings"))


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts, a digest of the pattern spans, and all spans."""
    found = private.personal_data(read(spark, data_dir, "documents"))
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == private.KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", *[number(kind).alias(f"n_{kind}") for kind in private.PATTERNS],
        F.sha2(private.as_text(F.col("base")), 256).alias("base_sha256"), private.as_text(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text without menus, notices, adverts and the host's template."""
    found = wrappers.main_texts(read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents' words with their usual spelling."""
    return spelling.spelling_variants(read(spark, data_dir, "documents"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases whose words belong together."""
    found = phrases.collocations(read(spark, data_dir, "documents"))
    return found.select("lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("words").alias("n"), "score")
