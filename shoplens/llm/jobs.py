"""Corpus jobs: one function per job, taking a session and the folder of tables."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    decontamination,
    language_id,
    language_model,
    mixing,
    neighbours,
    perspectives,
    secrets,
    sharding,
    similarity_join,
    store,
    token_files,
    toxicity,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from its id as text; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix by source weight takes of each document."""
    return mixing.plan_mix(_table(spark, root, "documents")).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), F.col("mix_taken").alias("taken"), F.col("mix_copies").alias("copies"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of each document's ids, from token files
    written to the shared folder and read back."""
    path = f"{store.shared_folder(spark).rstrip('/')}/tokens-{uuid4().hex}"
    token_files.write_token_files(_table(spark, root, "documents"), path,
                                  os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1, by_word=True)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document."""
    return sharding.assign_shards(_table(spark, root, "documents")).select("doc_id", "source", "n_chars", "shard")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document, on five-word shingles at 80 %."""
    return similarity_join.similarity_classes(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs, held_out = _table(spark, root, "documents"), _fold(4) == 2
    model = language_id.fit_language_model(docs, ~held_out)
    return language_id.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the
    labelled ones."""
    docs, held_out = _table(spark, root, "documents"), _fold(5) == 0
    model = toxicity.fit_toxicity(docs, _table(spark, root, "labels"), ~held_out)
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("toxic_sentences").alias("n_toxic_sentences"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return neighbours.nearest_vectors(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def speaker_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as each of its speakers would have led it."""
    return perspectives.rotate_perspectives(_table(spark, root, "conversations"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items each document holds passages of, and how many words."""
    found = decontamination.find_benchmark_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id", F.col("bench_words").alias("n_words"), F.col("bench_hit").alias("n_hit"), F.size("bench_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("bench_items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("bench_hit") > 0).alias("contaminated"))


def text_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """How probable each document is under a model of six sevenths of them."""
    held_out = _fold(7) == 2
    return language_model.score_texts(_table(spark, root, "documents"), ~held_out).withColumn(
        "held_out", F.coalesce(held_out, F.lit(False)))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """How many secrets of each known kind every document holds, and where all of them are."""
    docs = _table(spark, root, "documents")
    found = secrets.find_secrets(docs, secrets.identifier_dictionary(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def known(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select("doc_id", *[F.size(known(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.FORMS],
                        F.sha2(listed(known(*secrets.FORMS)).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
