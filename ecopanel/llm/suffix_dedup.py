"""Remove byte strings that an earlier document has too, by prefix-free parsing.

Rolling-hash triggers cut texts into phrases.  The parse (which phrases surround a trigger)
is put in corpus order by a shuffle: equal parses next to each other hold equal strings, so
repetitive text is settled without looking at bytes.  The dictionary, which keeps one copy of
each different surrounding, is put in order by a suffix array over its bytes; neighbours with
a common prefix of the wanted length are strings that different phrases share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ecopanel.llm.arrays import run_starts
from ecopanel.llm.passages import covered, repeated_spans

TRIGGER_BYTES = 16
# A text has a trigger every 18 bytes or so, each of which takes more than that in a shuffle.
TRIGGER_PARTS = 2


def byte_values(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of ``texts`` as values above zero, and how many each text has."""
    data = [t.encode() for t in texts]
    values = np.frombuffer(b"".join(data), np.uint8).astype(np.uint64) + np.uint64(1)
    return values, np.array([len(d) for d in data], np.int64)


def sorted_suffixes(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffix array of ``texts``, compared on ``length`` bytes; shorter suffixes are left out.

    Returns text number and place of each suffix in order, and the starts of the runs whose
    suffixes have their first ``length`` bytes in common.
    """
    data = np.frombuffer(b"".join(texts) + bytes(length), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    begin = np.cumsum(sizes) - sizes
    n = np.maximum(0, sizes - length + 1)
    text = np.repeat(np.arange(len(texts)), n)
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    # Fixed-width strings sort by byte; the closing 1 protects zero bytes at the end.
    rows = np.ones((len(text), length + 1), np.uint8)
    rows[:, :length] = np.lib.stride_tricks.sliding_window_view(data, length)[begin[text] + place]
    keys = rows.view(f"S{length + 1}").ravel()
    order = np.argsort(keys, kind="stable")
    return text[order], place[order], run_starts(keys[order])


def _whole_contexts(trigger: int, length: int):
    def deal(text: str, triggers: list[dict]) -> Iterator[tuple[int, int, int, bytes]]:
        data = text.encode()
        for t in triggers:
            start = max(0, t["place"] + trigger - length)
            yield t["anchor"], t["loc"], start, data[start : t["place"] + length]

    return deal


def _match_earlier(length: int):
    def resolve(table: pa.Table) -> pa.Table:
        names = ["id", "loc", "start", "end"]
        text, place, runs = sorted_suffixes(table["data"].to_pylist(), length)
        if not len(text):
            return pa.table([pa.array([], pa.int64())] * 4, names)
        ids = table["id"].to_numpy()[text]
        first = np.minimum.reduceat(ids, runs)
        later = ids > np.repeat(first, np.diff(np.append(runs, len(ids))))
        text, place = text[later], place[later]
        # Strings that overlap or touch in one piece are one span.
        order = np.lexsort((place, text))
        text, place = text[order], place[order]
        apart = (np.diff(text, prepend=-1) != 0) | (np.diff(place, prepend=0) > length)
        heads = np.flatnonzero(apart)
        tails = np.append(heads[1:], len(text))[: len(heads)] - 1
        text, begin = text[heads], table["start"].to_numpy()[text[heads]]
        columns = [table[name].to_numpy()[text] for name in ("id", "loc")]
        return pa.table([*columns, begin + place[heads], begin + place[tails] + length], names)

    return resolve


def remove_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts in a
    document with a smaller doc_id; strings are judged on the input and never cross documents.

    ``docs`` has doc_id and text, taken as UTF-8.  Returns doc_id, n_bytes, n_removed, n_spans
    (maximal removed runs), kept (the bytes that stay; a cut may fall inside a character) and
    kept_sha256 of them, one row per input row.  A null text is empty.  A null doc_id counts
    as the largest; rows that share an id don't count as earlier than each other.  Other
    columns are ignored.
    """
    trigger = min(TRIGGER_BYTES, length)
    match, deal = _match_earlier(length), _whole_contexts(trigger, length)
    spans = repeated_spans(docs, byte_values, trigger, length, match, deal, np.uint8, TRIGGER_PARTS)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch["text"].to_pylist(), batch["spans"]):
                data = np.frombuffer(text.encode(), np.uint8)
                gone = covered(found, len(data))
                kept = data[~gone].tobytes()
                n_spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                digest = hashlib.sha256(kept).hexdigest()
                rows.append((len(data), int(gone.sum()), n_spans, kept, digest))
            columns = list(zip(*rows)) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
            )

    return spans.mapInArrow(
        remove,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string",
    )
