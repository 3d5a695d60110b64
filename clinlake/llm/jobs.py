"""The text operators applied to a folder of tables, one function per report.

Each takes a Spark session and the folder that holds documents, labels and
embeddings as Parquet. Every row of the table is used.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm import line_dedup, neighbours, packing, personal_data, quality_model, quality_rules, secret_spans, shards, similar_texts, source_mix, tokens, vector_codes

VOCABULARY = "byte_bpe_50k.json"
#: Documents with a lower quality score are rejected.
QUALITY_THRESHOLD = 0.3


def vocabulary_file(folder: str | None = None) -> str:
    """The tokenizer file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judge_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of every document, and whether the rules keep it."""
    return quality_rules.apply_quality_rules(_table(spark, folder, "documents"))


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one has, and the offsets of what was removed."""
    return line_dedup.remove_repeated_units(_table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    mixed = source_mix.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return tokens.count_tokens(_table(spark, folder, "documents"), vocabulary_file())


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per kind of every document, a digest of the rules' spans, and all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    counts = [count.alias(name) for name, count in personal_data.span_counts(F.col("rules")).items()]
    digest = F.sha2(personal_data.span_text(F.col("rules")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, personal_data.span_text(F.concat("rules", "added")).alias("spans"))


def group_similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_texts.similar_groups(_table(spark, folder, "documents"))


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in eight shards of near-equal bytes."""
    placed = shards.assign_shards(_table(spark, folder, "documents"), 8)
    nothing = F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", nothing)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), vocabulary_file())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document from a classifier trained on the labelled ones."""
    docs = _table(spark, folder, "documents")
    model = quality_model.fit_quality_model(docs, _table(spark, folder, "labels"))
    scored = quality_model.score_quality(docs.select("doc_id", "text"), model)
    good = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", quality_model.held_out(F.col("doc_id")).alias("held_out"), "score", good)


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of every vector, their errors, and a digest of the codebooks."""
    return vector_codes.compress_vectors(_table(spark, folder, "embeddings"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per kind of every document, a digest of the rules' spans, and all spans."""
    found = secret_spans.find_secrets(_table(spark, folder, "documents"), vocabulary_file())
    count = lambda kind: F.size(F.filter("rules", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    digest = F.sha2(personal_data.span_text(F.col("rules")), 256).alias("base_sha256")
    every = secret_spans.all_spans(F.col("rules"), F.col("added"))
    return found.select("doc_id", *counts, digest, personal_data.span_text(every).alias("spans"))
