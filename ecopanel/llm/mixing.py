"""Mix sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecopanel.llm.storage import written

BUCKETS = 16_384


def word_count(text: Column) -> Column:
    """Words of a text, zero where it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _running_sum(
    rows: DataFrame, groups: list[str], place: str, order: list[str], value: str, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to each row, by ``place`` and then ``order``.

    ``place`` is a whole number from 0 to BUCKETS that grows with the order.  Totals per
    place come from a pre-aggregated shuffle and are at most BUCKETS + 1 rows a group, so
    no task ever holds a group: rows are only ordered inside their place.
    """
    before = Window.partitionBy(*groups).orderBy(place).rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = (
        rows.groupBy(*groups, place)
        .agg(F.sum(value).alias("_total"))
        .withColumn("_before", F.coalesce(F.sum("_total").over(before), F.lit(0)))
        .drop("_total")
    )
    within = Window.partitionBy(*groups, place).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        rows.join(totals, [*groups, place])
        .withColumn(name, F.col("_before") + F.sum(value).over(within))
        .drop("_before")
    )


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int
) -> DataFrame:
    """Each source's target: its part of the budget by weight, at most ``max_repeats`` times
    its size, the excess shared again by weight among the others until none is above.

    ``sizes`` has one row per source (source, source_size); sources are ordered by code
    point with null last, and ``weights`` repeat in that order.
    """
    rows = sorted(sizes.collect(), key=lambda r: (r.source is None, (r.source or "").encode()))
    weight = {r.source: weights[i % len(weights)] for i, r in enumerate(rows)}
    cap = {r.source: max_repeats * r.source_size for r in rows}
    target: dict[str | None, float] = {}
    left = share * sum(r.source_size for r in rows)
    open_ = set(weight)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit >= cap[s]}
        if not full:
            target |= {s: weight[s] * unit for s in open_}
            break
        target |= {s: float(cap[s]) for s in full}
        left -= sum(cap[s] for s in full)
        open_ -= full
    return sizes.sparkSession.createDataFrame(
        [(r.source, r.source_size, float(target[r.source])) for r in rows],
        "source string, source_size long, target double",
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 42,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Decide how often every document enters the mix.

    Each source offers its documents ``max_repeats`` times over, shuffled anew by a seeded
    hash for every pass.  A copy's virtual finish time is the source's words up to and with
    it, divided by the source's target, so all sources reach time 1 together.  The copies
    of all sources are put in order of finish time and cut where the budget (``share`` of
    all words) is used up.

    ``docs`` needs doc_id, text and source.  Returns one row per input row: doc_id, source,
    size (words), source_size, target (both of its source) and taken (words that the mix
    takes of it, repeats counted), and the input's columns named in ``carry``.  A null text has
    size 0 and is never taken; a null source is a source of its own.  Documents without an id
    are shuffled by their text.  Equal rows are separate documents.  The number of
    sources must be small enough to list on the driver; documents are never collected.
    """
    sized = written(
        docs.select(
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            F.struct(F.lit(0), *carry).alias("carried"),
            F.monotonically_increasing_id().alias("copy"),
            F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("label"),
        ),
        "mix-sizes",
    )
    targets = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights,
        share,
        max_repeats,
    )
    # A short number stands for the source: it is never null, so plain joins find it.
    numbered = F.broadcast(
        targets.select(
            F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")).alias("key"),
            "source_size",
            "target",
        )
    )
    base = sized.withColumn(
        "key", F.coalesce(F.concat(F.lit("s"), "source"), F.lit(""))
    ).join(numbered, "key")
    per_pass = BUCKETS // max_repeats
    ordered = ["place", "shuffle", "doc_id", "size"]
    offers = (
        base.filter("size > 0 and target > 0")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .withColumn("shuffle", F.xxhash64("label", "pass", F.lit(seed)))
        .withColumn("place", (F.col("pass") * per_pass + F.pmod("shuffle", F.lit(per_pass))).cast("int"))
        .select("key", "copy", "doc_id", "size", "target", "shuffle", "place")
    )
    finished = (
        _running_sum(offers, ["key"], "place", ordered[1:], "size", "words")
        .withColumn("finish", F.col("words") / F.col("target"))
        .select("copy", "doc_id", "size", "key", "finish")
    )
    # The smaller a source's target, the later its last finish times.  Places that widen with
    # time hold about the same small share of any source's rows, however late it ends.
    timed = finished.withColumn(
        "place", F.least(F.lit(BUCKETS), F.floor(F.log1p("finish") * (BUCKETS // 16))).cast("int")
    )
    total = sized.agg(F.sum("size")).first()[0] or 0
    budget = share * total
    taken = (
        _running_sum(timed, [], "place", ["finish", "key", "doc_id", "size"], "size", "all_words")
        .filter(F.col("all_words") <= budget)
        .groupBy("copy")
        .agg(F.sum("size").alias("taken"))
    )
    return base.join(taken, "copy", "left").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        *[F.col(f"carried.{name}") for name in carry],
    )
