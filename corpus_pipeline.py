"""From raw documents to encoded training data, in five stages.

Each stage takes (spark, documents, data folder) and returns what it keeps, with
the columns of the documents; the last returns token ids. ``run`` writes every
stage's result to the shared folder and hands it to the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.llm import bpe, lines, mixing, similarity, toxicity
from tempest.llm.common import lookup, shared_folder
from tempest.llm.queries import default_tokenizer


def _packed(docs: DataFrame, *names: str) -> DataFrame:
    """The named columns next to the whole row as ``document``, so that no other column can clash with a new one."""
    return docs.select(F.struct("*").alias("document"), *names)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.add_toxicity(_packed(docs, "text"), model).where("score < 0.5").select("document.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document has, and documents of which nothing else is left."""
    rest = lines.remove_repeated_passages(_packed(docs, "doc_id", "text")).where("removed_lines = 0 or text != ''")
    edited = F.col("document").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long"))
    document = F.when(F.col("removed_lines") > 0, edited).otherwise(F.col("document"))
    return rest.select(document.alias("document")).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates; documents without an id stay."""
    groups = similarity.similar_groups(docs)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(lookup(copies, row_limit=1_000_000), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share of a changing mix, in training order; a document read twice has two rows."""
    sized = _packed(docs, "doc_id", "source", "text").withColumn("size", mixing.word_count()).drop("text")
    return mixing.in_training_order(mixing.curriculum_positions(sized)).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs.select("doc_id", "source", "text"), default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
