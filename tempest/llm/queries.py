"""The corpus operators applied to the tables of a data folder; each function takes (spark, data folder)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.llm import bpe, embeddings, language, lines, mixing, quality, rollups, secrets, sharding, similarity, toxicity
from tempest.llm import vector_codes as codes
from tempest.llm.common import checkpointed, shared_folder

SHARDS = 24


def default_tokenizer() -> str:
    """The tokenizer file that the corpus is counted and encoded with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard among 24 equal ones, its slot there, and its shard if there were 25."""
    text = F.coalesce("text", F.lit(""))
    narrow = checkpointed(
        spark.read.parquet(f"{sf_dir}/documents.parquet").select(
            "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
        )
    )
    placed = sharding.assign_shards(narrow, dict.fromkeys(range(SHARDS), 1.0))
    grown = sharding.rendezvous_shard(F.col("doc_id"), dict.fromkeys(range(SHARDS + 1), 1.0))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a mix of 150% of all words takes from every document, and at which training times."""
    sized = checkpointed(
        spark.read.parquet(f"{sf_dir}/documents.parquet").select(
            "doc_id", "source", mixing.word_count().alias("size")
        )
    )
    mixed = mixing.curriculum_positions(sized)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "positions")


def compression_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it compresses as prose of its length does."""
    return quality.compression_verdicts(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return bpe.encoding_digests(docs, default_tokenizer())


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's chance of being toxic, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.add_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        toxicity.in_test_fold().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return lines.remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, each distinct text scanned once."""
    versions = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = secrets.findings_by_path(versions, secrets.scan_unseen(versions))
    base = F.filter("spans", lambda span: span["rule"] < 3)

    def count(number: int) -> Column:
        return F.size(F.filter("spans", lambda span: span["rule"] == number)).cast("long")

    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secrets.spans_text(base).cast("binary"), 256).alias("base_sha256"),
        secrets.spans_text(F.col("spans")).alias("spans"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that links of 90% similar three-word runs connect."""
    return similarity.similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=3, percent=90)


def near_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.95 or more; the first of each group is kept."""
    found = embeddings.near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def token_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, after committing all documents as one batch."""
    tokenizer = default_tokenizer()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("source", "lang", "text")
    counted = bpe.count_tokens(docs, tokenizer).withColumn("tokenizer_version", F.lit(os.path.basename(tokenizer)))
    store = f"{shared_folder(spark)}/token-totals-{uuid.uuid4().hex}"
    rollups.commit_batch(rollups.signed_changes(None, counted), store, batch=0)
    return rollups.token_totals(spark, store)


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Four-byte codes of all vectors, with what the coding loses."""
    return codes.compress_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language by character models, learned from three quarters of the documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    models = language.learn_languages(docs.where(~held_out).select("text", "lang"))
    found = language.identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), models)
    return found.select(
        "doc_id", "held_out", F.coalesce("language", F.lit("und")).alias("lang_pred"), "score", "bits", "rejected"
    )
