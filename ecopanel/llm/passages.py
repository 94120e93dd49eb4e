"""Find passages that a document shares with documents of smaller id, in linear work.

A passage is any run of ``length`` symbols (words or bytes).  Comparing all runs would
multiply the corpus, so each document is first marked at *triggers*: the places where a
rolling hash over ``trigger`` symbols is smallest within some run.  The choice depends on
the run's content alone, so equal runs have triggers at equal places, and every run has one.

Around a trigger lie all runs that contain it: its *context*.  Documents with equal contexts
share all of its runs, and one shuffle of hashes settles those.  What remains are contexts
that are alike at the trigger but differ around it, the edges of shared passages; only these
are fetched from the texts and compared symbol by symbol, by the operator's own index.
Where too many of them meet for one task's memory, their runs are compared by hash instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecopanel.llm.arrays import bounded_groups, run_starts
from ecopanel.llm.storage import written
from ecopanel.session import ship_package

BASE = 0x9E3779B97F4A7C55
CHUNK = 1_000_000
# How many pieces of contexts under one key are compared in memory.
KEY_PIECES = 20_000
LAST_ID = (1 << 63) - 1
KEYS_SQL = "anchor long, context long, id long, tag long, place long"

# Texts to (one 64-bit value per symbol, symbols per text).
Symbols = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2**64."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full((1 << bits) + 1, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Rolling:
    """Hashes of any span of a sequence, from one pass over it."""

    def __init__(self, values: np.ndarray):
        power, self.inverse = _powers(max(20, int(len(values)).bit_length()))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(values * power[: len(values)])])

    def span(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def all_of(self, width: int) -> np.ndarray:
        n = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:n]) * self.inverse[:n])


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def find_triggers(
    values: np.ndarray, counts: np.ndarray, trigger: int, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Triggers of texts laid end to end: text number, place in it, hash, context hash."""
    none = np.empty(0, np.int64)
    if len(values) < length:
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    ends = np.cumsum(counts)
    rolling = Rolling(values)
    hashes = rolling.all_of(trigger) | np.uint64(1)  # never zero
    width = length - trigger + 1
    least = _slide(hashes, width, np.minimum)
    text = np.repeat(np.arange(len(counts)), counts)
    inside = text[: len(least)] == text[length - 1 :]
    least[~inside] = 0
    pad = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(_slide(np.concatenate([pad, least, pad]), width, np.maximum) == hashes)
    text = text[chosen]
    begin = ends[text] - counts[text]
    start = np.maximum(begin, chosen - (length - trigger))
    end = np.minimum(ends[text], chosen + length)
    context = mix(rolling.span(start, end) + (chosen - start).astype(np.uint64))
    return text, chosen - begin, hashes[chosen], context | np.uint64(1)


def _keys(symbols: Symbols, trigger: int, length: int, part: int = 0, parts: int = 1):
    """Documents to their triggers, those of one of ``parts`` equal shares of all trigger hashes.

    A context that a smaller id of the same batch has too is settled here: it gets context 0
    and a trigger of its own, so copies don't pile up."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy(zero_copy_only=False)
            tags = batch["tag"].to_numpy(zero_copy_only=False)
            texts = batch["text"].to_pylist()
            chunk = np.cumsum([len(t) for t in texts]) // CHUNK
            cuts = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), len(texts)]
            chunks = []
            for a, b in zip(cuts, cuts[1:]):
                text, place, hashes, context = find_triggers(*symbols(texts[a:b]), trigger, length)
                # Triggers have small hashes whose last bit is set; the bits above it are evenly spread.
                own = (hashes >> np.uint64(1)) % np.uint64(parts) == part
                text = a + text[own]
                chunks.append((hashes[own], context[own], ids[text], tags[text], place[own]))
            hashes, context, doc, tag, place = map(np.concatenate, zip(*chunks))
            order = np.lexsort((doc, context))
            starts = run_starts(context[order])
            first = np.repeat(doc[order][starts], np.diff(np.append(starts, len(order))))
            known = np.empty(len(order), bool)
            known[order] = first < doc[order]
            hashes = np.where(known, mix(context + (tag + place + doc).view(np.uint64)), hashes)
            context = np.where(known, np.uint64(0), context)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c.view(np.int64)) for c in (hashes, context, doc, tag, place)],
                names=["anchor", "context", "id", "tag", "place"],
            )

    return find


def _runs(table: pa.Table, unit: type, length: int) -> pa.Table:
    """All runs of ``length`` symbols in pieces sorted by id, as (id, loc, start, end, run).

    ``run`` is the run's hash, or null where a smaller id of the same table has the run too:
    then it is known to be repeated.
    """
    data = table["data"].to_pylist()
    sizes = np.array([len(d) for d in data], np.int64) // np.dtype(unit).itemsize
    values = np.frombuffer(b"".join(data), unit).astype(np.uint64) + np.uint64(1)
    piece = np.repeat(np.arange(len(data)), sizes)
    at = np.flatnonzero(piece[: max(0, len(piece) - length + 1)] == piece[length - 1 :])
    hashes = Rolling(values).all_of(length)[at] if len(at) else np.empty(0, np.uint64)
    piece = piece[at]
    ids = table["id"].to_numpy()[piece]
    start = table["start"].to_numpy()[piece] + at - (np.cumsum(sizes) - sizes)[piece]
    order = np.argsort(hashes, kind="stable")
    starts = run_starts(hashes[order])
    known = np.empty(len(order), bool)
    known[order] = ids[order] > np.repeat(ids[order][starts], np.diff(np.append(starts, len(order))))
    columns = [ids, table["loc"].to_numpy()[piece], start, start + length]
    return pa.table(
        [*columns, pa.array(hashes.view(np.int64), mask=known)], ["id", "loc", "start", "end", "run"]
    )


def repeated_spans(
    docs: DataFrame, symbols: Symbols, trigger: int, length: int, resolve, deal, unit: type, parts: int = 1
) -> DataFrame:
    """``docs`` (columns doc_id and text) with ``spans``, an array of (start, end) in symbols:
    together they cover exactly the runs of ``length`` symbols that also start in a document
    with a smaller doc_id.  Spans may overlap and may reach past the text's ends.

    ``deal(text, triggers)`` gets a text's triggers (anchor, place, loc: the text's tag) whose contexts must be
    compared and yields (key, loc, start, data): pieces of the contexts, as bytes, each with
    a key under which all pieces that hold an equal run meet.  ``unit`` is the NumPy type of
    one symbol in them.
    ``resolve(table)`` gets the pieces (anchor, id, loc, start, data) sorted by anchor (their
    key) and id, whole keys at a time, and returns a table of (id, loc, start, end) of runs
    that a piece of a smaller id has too.  Keys with more than KEY_PIECES pieces don't get
    there: the smallest id of each of their runs is found by a shuffle.
    ``parts``: triggers are shuffled in so many steps, each of which reads the texts and needs
    its share of the disk.

    A null text is empty.  A null doc_id counts as larger than all others.  Rows that share
    an id are told apart by a 64-bit hash of their texts and never count as earlier than each
    other; equal rows share one list of spans.
    """
    ship_package(docs.sparkSession)
    most = KEY_PIECES
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(
        F.col("doc_id").cast("long"),
        text.alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"),
        F.xxhash64(text).alias("tag"),
    )
    alike, same = Window.partitionBy("anchor"), Window.partitionBy("anchor", "context")

    def shared_triggers(part: int) -> DataFrame:
        triggers = keyed.select("id", "tag", "text").mapInArrow(
            _keys(symbols, trigger, length, part, parts), KEYS_SQL
        )
        return written(
            triggers.repartition("anchor")
            .withColumn("first", F.min("id").over(same))
            .withColumn("low", F.min("id").over(alike))
            .withColumn("high", F.max("id").over(alike))
            .withColumn("several", F.min("context").over(alike) != F.max("context").over(alike))
            .withColumn("settled", (F.col("context") == 0) | (F.col("first") < F.col("id")))
            .filter("settled or (several and low < high)")
            .select("id", "tag", "place", "settled", F.when(~F.col("settled"), F.col("anchor")).alias("anchor")),
            "passage-triggers",
        )

    found = reduce(DataFrame.unionByName, map(shared_triggers, range(parts)))
    reach = length - trigger
    settled = found.filter("settled").select(
        "id", "tag", (F.col("place") - reach).alias("start"), (F.col("place") + length).alias("end")
    )

    def with_lists(rows: DataFrame, *fields: str) -> DataFrame:
        # A text's own triggers only, once for all its copies: its length bounds the list.
        lists = rows.groupBy("id", "tag").agg(F.collect_set(F.struct(*fields)).alias("spans"))
        return keyed.join(lists, ["id", "tag"], "left")

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, id_, spans in zip(batch["text"], batch["id"], batch["spans"]):
                if spans.is_valid:
                    rows += [
                        (key, id_.as_py(), loc, start, data)
                        for key, loc, start, data in deal(text.as_py(), spans.as_py())
                    ]
            names = ["anchor", "id", "loc", "start", "data"]
            kinds = [pa.int64()] * 4 + [pa.binary()]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=names
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, whole in bounded_groups(batches, "anchor", most):
            if whole:
                found = resolve(table)
                found = found.append_column("run", pa.nulls(len(found), pa.int64()))
            else:
                found = _runs(table, unit, length)
            yield from found.to_batches()

    edges = found.filter("not settled").select("id", "tag", "place", F.col("tag").alias("loc"), "anchor")
    compared = written(
        with_lists(edges, "place", "loc", "anchor")
        .mapInArrow(contexts, "anchor long, id long, loc long, start long, data binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "id")
        .mapInArrow(compare, "id long, loc long, start long, end long, run long")
        .select("id", F.col("loc").alias("tag"), "start", "end", "run"),
        "passage-runs",
    )
    undecided = compared.filter("run is not null")
    first = undecided.groupBy("run").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    later = undecided.join(first.filter("first < last"), "run").filter("first < id")
    shared = compared.filter("run is null").drop("run").unionByName(
        later.select("id", "tag", "start", "end")
    )
    return with_lists(settled.unionByName(shared), "start", "end").select("doc_id", "text", "spans")


def covered(spans: pa.Scalar, size: int) -> np.ndarray:
    """Which of ``size`` symbols the spans cover."""
    if not spans.is_valid or not len(spans.values):
        return np.zeros(size, bool)
    change = np.zeros(size + 1, np.int64)
    flat = spans.values.flatten()
    np.add.at(change, np.clip(flat[0].to_numpy(), 0, size), 1)
    np.add.at(change, np.clip(flat[1].to_numpy(), 0, size), -1)
    return np.cumsum(change[:-1]) > 0
