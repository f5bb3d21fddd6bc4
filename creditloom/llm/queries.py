"""Queries that apply each corpus operator to a full table in a data directory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count_distinct,
    crc32,
    isnotnull,
    lit,
    octet_length,
    sha2,
    struct,
    zeroifnull,
)

from creditloom.llm.bpe import BytePairCodec, tokenizer_path
from creditloom.llm.capture_index import build_capture_index
from creditloom.llm.decontamination import find_leaks
from creditloom.llm.jaccard import ShingleSets
from creditloom.llm.pseudonyms import get_pseudonym_key, pseudonymize_text
from creditloom.llm.quality_classifier import QualityModel
from creditloom.llm.repetition import repetition_profile
from creditloom.llm.sharding import shuffle_into_shards, write_shards
from creditloom.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from creditloom.llm.warc import read_archives, write_archives
from creditloom.sources.tables import read_table
from creditloom.storage.workspace import output_path, create_local_df

BYTE_BPE_FILE = "byte_bpe_50k.json"
SHARDS = 8
QUALITY_CUTOFF = 0.3

# The crawl's URL filtering rules, as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each record with its capture index fields."""
    archives = write_archives(
        read_table(spark, data_dir, "pages"), output_path(spark, out_dir, "archives")
    )
    index = build_capture_index(read_archives(archives, with_payloads=False))
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index.select(
        *record_columns, "url_key", "capture_no", "n_captures", "changed"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items, and best-matching item."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    best_match = F.max(struct("overlap", "item_id", "kind")).alias("closest")
    leak_stats = leaks.groupBy("doc_id").agg(
        count_distinct("item_id").alias("n_items"), best_match
    )
    contamination_columns = isnotnull("closest").alias("contaminated"), zeroifnull(
        "n_items"
    ).alias("n_items")
    return (
        docs.select("doc_id")
        .join(leak_stats, "doc_id", "left")
        .select("doc_id", *contamination_columns, "closest.*")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page's URL against ``URL_RULES``. URLs that match no rule are allowed."""
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    evaluated = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return evaluated.select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with a 20% holdout, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~is_held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    score = QualityModel.fit(docs, labels).score(spark, col("text"))
    scored = docs.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= QUALITY_CUTOFF).cast("int"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicate documents (Jaccard similarity >= 0.8 on five-word shingles)."""
    return ShingleSets.of(read_table(spark, data_dir, "documents")).components()


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    codec = BytePairCodec.load(spark, tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    round_trips = read_table(spark, data_dir, "documents").select(
        "doc_id", codec.round_trip(col("text")).alias("trip")
    )
    return round_trips.select("doc_id", "trip.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Shuffle the documents into shards of equal row counts, write them, and read back their shard assignments."""
    size = zeroifnull(octet_length("text")).cast("long") + 1
    sharded = shuffle_into_shards(
        read_table(spark, data_dir, "documents"), "doc_id", size, SHARDS
    )
    return write_shards(sharded, output_path(spark, out_dir, "shards")).select(
        "doc_id",
        size.alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, along with the spans of the pseudonyms."""
    docs = read_table(spark, data_dir, "documents")
    pseudonymized = docs.select(
        "doc_id",
        pseudonymize_text(col("text"), get_pseudonym_key(docs)).alias("result"),
    )
    return pseudonymized.select(
        "doc_id",
        "result.text",
        F.size("result.spans").alias("n_pseudonyms"),
        "result.spans",
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filters."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", repetition_profile(col("text")).alias("profile")
    ).select("doc_id", "profile.*")
