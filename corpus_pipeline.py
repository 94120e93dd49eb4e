"""Prepare a table of documents for language-model training, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame.  All but the last return the
columns of the documents; the last returns their token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecopanel.llm import bpe, jobs, mixing, pii, quality, simhash
from ecopanel.llm.storage import free_name, numbered, written


def _sized(docs: DataFrame) -> DataFrame:
    """Keep n_chars true after a stage changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that fail the quality rules, and documents that fail as a whole."""
    return _sized(quality.keep_good_documents(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    number = free_name(docs, "row_number")
    rows = numbered(docs, number)
    groups = simhash.near_duplicates(rows.select(F.col(number).alias("doc_id"), "text"))
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id").alias(number))
    return rows.join(kept, number, "left_semi").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    found = free_name(docs, "pii")
    return _sized(pii.replace_personal_data(docs, jobs.pseudonym_key(), found).drop(found))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    number, copies = free_name(docs, "row_number"), free_name(docs, "copies")
    rows = numbered(docs, number)
    taken = mixing.mix_sources(rows, carry=[number]).filter("taken > 0")
    repeats = taken.select(number, F.expr("sequence(1, cast(taken / size as int))").alias(copies))
    return rows.join(repeats, number).withColumn(copies, F.explode(copies)).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    decoded = bpe.decode(bpe.encode(docs, jobs.ranks_path()), jobs.ranks_path())
    return decoded.select(
        "doc_id", "ids", F.size("ids").alias("n_tokens"), F.decode("decoded", "UTF-8").alias("text")
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", clean),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, storing what each but the last returns."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
