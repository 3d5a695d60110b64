"""Prepare a training corpus: filter, deduplicate, redact, mix and pack documents.

Each stage takes (spark, docs, folder) and returns what the next one gets as
``docs``. ``folder`` holds the tables that a stage learns from. All stages but
the last return the columns of documents.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm import jobs, packing, personal_data, quality_model, similar_texts, source_mix

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality_model.fit_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = quality_model.score_quality(docs.select(*COLUMNS), model, "quality_score")
    return scored.where(F.col("quality_score") >= jobs.QUALITY_THRESHOLD).select(*COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id. Rows without an id stay."""
    groups = similar_texts.similar_groups(docs.where("doc_id is not null"))
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.select(*COLUMNS).join(others, "doc_id", "left_anti").select(*COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redact(docs.select(*COLUMNS)).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop or repeat documents so that sources have their target shares."""
    return source_mix.apply_mix(docs.select(*COLUMNS))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all tokens of the mix in sequences of 2048, and return their ids."""
    return packing.pack_documents(docs, jobs.vocabulary_file(), with_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_similar),
    ("personal data", redact_personal_data),
    ("source mix", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in a folder, each written as Parquet before the next.

    The stages' tables go to a new folder under spark.checkpoint.dir, or under the SQL warehouse without it.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    target = f"{shared.rstrip('/')}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
