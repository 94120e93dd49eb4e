"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecopanel.llm.arrays import run_starts, whole_groups
from ecopanel.llm.components import connected_components
from ecopanel.llm.storage import written
from ecopanel.session import ship_package

BITS, SEED, CHUNK = 64, 42, 200_000


def shingle_hashes(text: str | None, shingle: int) -> list[int]:
    """XXH64 of every run of ``shingle`` words, A-Z lower-cased; of all words if fewer."""
    words = (text or "").encode().lower().split()
    if not words:
        return []
    runs = zip(*(words[i:] for i in range(min(shingle, len(words)))))
    hash_ = xxhash.xxh64_intdigest
    return [hash_(run, SEED) for run in map(b" ".join, runs)]


def fingerprints(texts: list[str | None], shingle: int) -> np.ndarray:
    """One 64-bit fingerprint per text: the bits set in over half of its shingle hashes."""
    out = np.zeros(len(texts), np.uint64)
    weights = np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64)
    for i, text in enumerate(texts):
        hashes = np.array(shingle_hashes(text, shingle), ">u8")
        if len(hashes):
            set_ = np.zeros(BITS, np.int64)
            for a in range(0, len(hashes), CHUNK):
                bits = np.unpackbits(hashes[a : a + CHUNK].view(np.uint8).reshape(-1, 8), axis=1)
                set_ += bits.sum(axis=0, dtype=np.int64)
            out[i] = weights[2 * set_ > len(hashes)].sum(dtype=np.uint64)
    return out


def spanning_links(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that join all fingerprints within ``distance`` bits of each other, directly or
    over others, as a forest: each fingerprint is reached once, so n of them give under n
    links however close they lie."""
    left = np.arange(len(prints))
    reached: list[int] = []
    while len(left) or reached:
        if not reached:
            reached, left = [int(left[0])], left[1:]
        at = reached.pop()
        near = np.bitwise_count(prints[left] ^ prints[at]) <= distance
        for other in left[near].tolist():
            yield at, other
            reached.append(other)
        left = left[~near]


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group the documents of ``docs`` (columns doc_id and text) by near-equal fingerprints.

    Fingerprints link at ``distance`` or fewer differing bits, and groups are closed over
    links.  A fingerprint is cut into ``distance`` + 3 blocks: two close ones agree in three
    blocks at least, so each choice of three is a key under which all close pairs meet.
    Equal fingerprints count once.  Under a key, links are found inside the task and leave
    it as a forest, never as all pairs.

    Returns doc_id, fingerprint (16 lowercase hex digits) and component_id, the smallest
    doc_id of the group, one row per input row.  A text without words has fingerprint zero,
    which links like any other.  Rows with equal ids are separate; a null id is kept, and
    its group's component_id comes from the ids present.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = fingerprints(batch["text"].to_pylist(), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(prints)], names=["doc_id", "print"]
            )

    printed = written(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            fingerprint, "doc_id long, print long"
        ),
        "fingerprints",
    )
    classes = printed.groupBy("print").agg(F.min("doc_id").alias("first"))

    n_blocks = distance + 3
    edges = np.linspace(0, BITS, n_blocks + 1).astype(int)
    masks = [((1 << (b - a).item()) - 1) << a.item() for a, b in zip(edges, edges[1:])]
    choices = [sum(masks[b] for b in chosen) for chosen in combinations(range(n_blocks), 3)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in choices]
    keyed = classes.select(
        "print",
        F.explode(
            F.array(
                *[
                    F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m).cast("long")))
                    for i, m in enumerate(signed)
                ]
            )
        ).alias("key"),
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            prints = table["print"].to_numpy().view(np.uint64)
            starts = np.append(run_starts(table["key"].to_numpy()), len(prints))
            a, b = [], []
            for at in np.flatnonzero(np.diff(starts) > 1):
                group = prints[starts[at] : starts[at + 1]]
                for x, y in spanning_links(group, distance):
                    a.append(group[x])
                    b.append(group[y])
            links = [pa.array(np.array(side, np.uint64).view(np.int64)) for side in (a, b)]
            yield pa.RecordBatch.from_arrays(links, names=["a", "b"])

    links = (
        keyed.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(link, "a long, b long")
        .distinct()
    )
    groups = connected_components(links).withColumnRenamed("node", "print")
    # The graph's own labels are fingerprints; a group is named by its smallest document.
    labelled = classes.join(groups, "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    names = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    named = labelled.join(names, "component").select("print", "component_id")
    return printed.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
