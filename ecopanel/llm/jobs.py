"""Corpus jobs ``(spark, folder) -> DataFrame`` over stored tables of documents, pages and
vectors, each in a Parquet dataset ``<table>.parquet`` of the folder."""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecopanel.llm import (
    bpe,
    centroids,
    language,
    mixing,
    neighbours,
    pii,
    quality,
    simhash,
    substring_dedup,
    suffix_dedup,
    toxicity,
    url_filter,
)

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ranks_path() -> str:
    """The rank file of the multilingual vocabulary in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@cache
def pseudonym_key() -> bytes:
    """The secret in PSEUDONYM_KEY, by which pseudonyms of several runs can be linked.

    Without it a key is drawn that lasts as long as this process and is kept nowhere.
    """
    return os.environ.get("PSEUDONYM_KEY", "").encode() or secrets.token_bytes(32)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is kept."""
    return quality.quality_rules(table(spark, folder, "documents")).drop("clean_text")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded bytes."""
    encoded = bpe.encode(table(spark, folder, "documents"), ranks_path())
    return bpe.decode(encoded, ranks_path()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    return url_filter.filter_urls(table(spark, folder, "pages"), URL_RULES)


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    return pii.replace_personal_data(table(spark, folder, "documents"), pseudonym_key())


def documents_without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What removing 13-word passages of earlier documents leaves of every document."""
    return substring_dedup.remove_repeated_words(table(spark, folder, "documents")).drop("kept_text")


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What removing 50-byte strings of earlier documents leaves of every document."""
    return suffix_dedup.remove_repeated_bytes(table(spark, folder, "documents")).drop("kept")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return neighbours.nearest_neighbours(
        table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw a third of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = table(spark, folder, "labels").select("doc_id", "toxic").filter(~held_out)
    model = toxicity.fit_on_sample(docs, labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "spans",
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector, with the sums of distances and its centroid's digest."""
    found = centroids.cluster_vectors(table(spark, folder, "embeddings"))
    about = [
        (number, found.inertia[number], sum(found.inertia), centroids.centroid_digest(centroid))
        for number, centroid in enumerate(found.centroids)
    ]
    clusters = spark.createDataFrame(
        about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    return found.members.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that never saw a fifth of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = language.fit(docs.filter(~held_out & F.col("lang").isNotNull()))
    return language.identify(docs.drop("lang"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score"
    )
