"""Language of texts from word frequencies, with shorter and shorter pieces of unknown words.

A known word counts by its frequency in each language.  An unknown one counts by the longest
character n-grams of it that are known, so rare words, new words and scripts without blanks
between words are told apart too.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecopanel.session import ship_package

# Runs of letters; longer ones, as in scripts without blanks, are cut.
RUN = re.compile(r"[^\W\d_]{1,40}")
LONGEST = 4
UNKNOWN = "und"

# Share that a language gets of what it was never seen with.
LEAST_SHARE = 1e-6
# Distinct words that a task counts before it passes them on.
HELD = 200_000


def words(text: str) -> list[str]:
    """The words of a text in lower case, letters only."""
    found = RUN.findall(unicodedata.normalize("NFC", text).lower())
    if not found or "".join(found).isalpha():
        return found
    # A run may hold characters like superscripts, which are neither digits nor letters.
    kept = ["".join(c for c in w if c.isalpha()) for w in found]
    return [w for w in kept if w]


def pieces(word: str, n: int) -> list[str]:
    """The n-grams of a word between marks of its start and end, but for the marks alone."""
    marked = f"<{word}>" if n > 1 else word
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


@dataclass
class LanguageModel:
    """Languages, their log share of the training words, and the log frequencies per language
    (a row of ``logs``) of known words and n-grams."""

    languages: list[str]
    prior: np.ndarray
    words: dict[str, int]
    pieces: dict[str, int]
    logs: np.ndarray

    def weigh(self, text: str) -> np.ndarray | None:
        """Log likelihood of a text in each language, or None if it has no letter.

        An unknown word weighs as much as its longest known n-grams do on average.
        """
        counts = Counter(words(text))
        if not counts:
            return None
        rows: list[int] = []
        weights: list[float] = []
        for word, times in counts.items():
            row = self.words.get(word)
            if row is not None:
                rows.append(row)
                weights.append(times)
                continue
            for n in range(LONGEST, 0, -1):
                found = [self.pieces[p] for p in pieces(word, n) if p in self.pieces]
                if found:
                    rows += found
                    weights += [times / len(found)] * len(found)
                    break
        return self.prior + np.array(weights) @ self.logs[np.array(rows, int)]


def _word_counts(labelled: DataFrame) -> DataFrame:
    """How often each language's texts hold each word; each task adds up before it shuffles."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[str, Counter] = defaultdict(Counter)

        def flushed(language: str) -> pa.RecordBatch:
            found = held.pop(language)
            columns = [[language] * len(found), list(found), list(found.values())]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["lang", "word", "n"]
            )

        for batch in batches:
            for at in range(batch.num_rows):
                language = batch["lang"][at].as_py()
                held[language].update(words(batch["text"][at].as_py()))
                if sum(map(len, held.values())) > HELD:
                    yield from map(flushed, list(held))
        yield from map(flushed, list(held))

    rows = labelled.filter("lang is not null and text is not null").select("lang", "text")
    counted = rows.mapInArrow(count, "lang string, word string, n long")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame, key: str, size: int) -> tuple[dict[str, int], dict[str, dict[str, float]]]:
    """Each language's total, and at most ``size`` shares of ``key`` in a language, the largest.

    Shares are taken by levels of about equal size, so no more than the result is sorted or sent.
    """
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    total = counts.sparkSession.createDataFrame(list(totals.items()), "lang string, total long")
    shares = counts.join(F.broadcast(total), "lang").select(key, "lang", (F.col("n") / F.col("total")).alias("share"))
    shares = shares.withColumn("level", F.floor(-16 * F.log2("share")))
    least, room = -1, size
    for level, n in sorted(tuple(r) for r in shares.groupBy("level").count().collect()):
        if n > room:
            break
        least, room = level, room - n
    found: dict[str, dict[str, float]] = {}
    for r in shares.filter(F.col("level") <= least).collect():
        found.setdefault(r[key], {})[r["lang"]] = r["share"]
    return totals, found


def fit(labelled: DataFrame, size: int = 100_000) -> LanguageModel:
    """Learn from all rows of ``labelled`` (text and lang) that have both.

    Counts cover every word of every text.  The model keeps up to ``size`` of the largest
    shares that a word has in a language, and as many of n-grams; other words are judged by
    their n-grams.
    N-grams are counted once per distinct word, as unknown words are like rare ones.
    """
    ship_package(labelled.sparkSession)
    counts = _word_counts(labelled).persist()
    marked = F.concat(F.lit("<"), "word", F.lit(">"))
    grams = [
        F.transform(F.sequence(F.lit(1), F.length(marked) - (n - 1)), lambda i, n=n: F.substring(marked, i, F.lit(n)))
        for n in range(1, LONGEST + 1)
    ]
    exploded = counts.select("lang", F.explode(F.flatten(F.array(*grams))).alias("piece"))
    by_piece = exploded.filter(~F.col("piece").isin("<", ">")).groupBy("lang", "piece").agg(F.count("*").alias("n")).persist()
    try:
        totals, frequent = _most_frequent(counts, "word", size)
        _, common = _most_frequent(by_piece, "piece", size)
    finally:
        by_piece.unpersist()
        counts.unpersist()
    languages = sorted(totals)
    shares = [[s.get(name, 0.0) for name in languages] for s in (*frequent.values(), *common.values())]
    return LanguageModel(
        languages,
        np.log([totals[name] for name in languages]) - math.log(sum(totals.values()) or 1),
        {word: row for row, word in enumerate(frequent)},
        {piece: len(frequent) + row for row, piece in enumerate(common)},
        np.log(np.array(shares).reshape(len(shares), len(languages)) + LEAST_SHARE),
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``language`` and ``score``, the chance of that language by the model.

    The whole text counts.  A null text, one without letters, and every text if the model knows
    no language get ``und`` and 0.  Ties go to the language that comes first by code points.
    Columns of ``docs`` with the names ``language`` and ``score`` are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    kept = [f for f in docs.schema.fields if f.name not in ("language", "score")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found: list[tuple[str, float]] = []
            for at in range(batch.num_rows):
                total = model.weigh(batch["text"][at].as_py() or "") if model.languages else None
                if total is None:
                    found.append((UNKNOWN, 0.0))
                    continue
                best = int(total.argmax())
                found.append((model.languages[best], float(1 / np.exp(total - total[best]).sum())))
            languages, scores = zip(*found) if found else ([], [])
            yield pa.RecordBatch.from_arrays(
                [*(batch[f.name] for f in kept), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                [*(f.name for f in kept), "language", "score"],
            )

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.mapInArrow(judge, f"{columns}, language string, score double")
