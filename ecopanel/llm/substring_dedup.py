"""Remove word passages that an earlier document has too, with suffix automata.

References are dealt into shards by the phrase that their passages share, and each shard's
contexts form one suffix automaton.  Texts that hold the phrase are streamed through it for
matching statistics: at every word, the length of the longest passage ending there that the
automaton knows.  A shard's automaton is built in the task that its texts are sent to rather
than broadcast, since references grow with the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from ecopanel.llm.arrays import run_starts
from ecopanel.llm.passages import Rolling, covered, repeated_spans

TRIGGER_WORDS = 5
BLANKS = np.isin(np.arange(256), [0x20, *range(9, 14)])


def word_values(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of ``texts``, and how many words each has."""
    data = np.frombuffer("\n".join([*texts, ""]).encode(), np.uint8)
    solid = np.concatenate([[False], ~BLANKS[data], [False]])
    change = np.flatnonzero(solid[1:] != solid[:-1])
    start, end = change[::2], change[1::2]
    sizes = np.array([len(t.encode()) + 1 for t in texts], np.int64)
    edges = np.searchsorted(start, np.concatenate([[0], np.cumsum(sizes)]))
    return Rolling(data.astype(np.uint64) + np.uint64(1)).span(start, end), np.diff(edges)


class SuffixAutomaton:
    """All substrings of the sequences added so far."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def add(self, sequence: list[int]) -> None:
        last = 0
        for symbol in sequence:
            last = self._extend(last, symbol)

    def _extend(self, last: int, symbol: int) -> int:
        known = self.next[last].get(symbol)
        if known is not None:
            if self.length[known] == self.length[last] + 1:
                return known
            return self._split(last, symbol, known)
        new = self._state({}, self.length[last] + 1, 0)
        at = last
        while at >= 0 and symbol not in self.next[at]:
            self.next[at][symbol] = new
            at = self.link[at]
        if at >= 0:
            known = self.next[at][symbol]
            exact = self.length[known] == self.length[at] + 1
            self.link[new] = known if exact else self._split(at, symbol, known)
        return new

    def _split(self, at: int, symbol: int, known: int) -> int:
        copy = self._state(dict(self.next[known]), self.length[at] + 1, self.link[known])
        self.link[known] = copy
        while at >= 0 and self.next[at].get(symbol) == known:
            self.next[at][symbol] = copy
            at = self.link[at]
        return copy

    def _state(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def matching_spans(self, sequence: list[int], least: int) -> Iterator[tuple[int, int]]:
        """Maximal spans of ``sequence`` in which every run of ``least`` symbols is known."""
        state = size = 0
        start = end = -1
        for i, symbol in enumerate(sequence):
            while state and symbol not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if symbol in self.next[state]:
                state, size = self.next[state][symbol], size + 1
            if size >= least:
                if start < 0 or i > end:  # the run before this one did not match
                    if start >= 0:
                        yield start, end
                    start = i + 1 - least
                end = i + 1
        if start >= 0:
            yield start, end


def _halves(trigger: int, window: int):
    """Deal each context by the words before its trigger and again by those after it.

    A window around the trigger takes in half of its other words on one side at least, so
    equal windows meet under a phrase of that many words more.  A common phrase of the
    trigger's length alone therefore doesn't gather all its uses in one task.
    """
    reach = window - trigger
    half = (reach + 1) // 2

    def deal(text: str, triggers: list[dict]) -> Iterator[tuple[int, int, int, bytes]]:
        values, _ = word_values([text])

        def piece(t: dict, side: int, phrase: slice, start: int, end: int):
            key = xxhash.xxh64_intdigest(values[phrase].tobytes(), side) - (1 << 63)
            start = max(0, start)
            return key, t["loc"], start, values[start:end].tobytes()

        for t in triggers:
            at, after = t["place"], t["place"] + trigger
            if at >= half:
                yield piece(t, 0, slice(at - half, after), at - reach, at - half + window)
            if after + half <= len(values):
                yield piece(t, 1, slice(at, after + half), at - reach + half, at + window)

    return deal


def _match_earlier(window: int):
    def resolve(table: pa.Table) -> pa.Table:
        anchors, ids = table["anchor"].to_numpy(), table["id"].to_numpy()
        locs, begins, data = table["loc"].to_pylist(), table["start"].to_pylist(), table["data"].to_pylist()
        out: list[tuple[int, int, int, int]] = []
        edges = [*run_starts(anchors).tolist(), len(anchors)]
        for a, b in zip(edges, edges[1:]):
            if ids[a] == ids[b - 1]:  # no document came earlier
                continue
            automaton, waiting = SuffixAutomaton(), []
            for i in range(a, b):
                if i > a and ids[i] != ids[i - 1]:  # documents of smaller ids are references now
                    for sequence in waiting:
                        automaton.add(sequence)
                    waiting = []
                sequence = np.frombuffer(data[i], np.uint64).tolist()
                for x, y in automaton.matching_spans(sequence, window):
                    out.append((int(ids[i]), locs[i], begins[i] + x, begins[i] + y))
                waiting.append(sequence)
        columns = zip(*out) if out else [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["id", "loc", "start", "end"])

    return resolve


def remove_repeated_words(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word that lies in a run of ``window`` words which also starts in a document
    with a smaller doc_id; runs are judged on the input.

    ``docs`` has doc_id and text.  Returns doc_id, n_words, n_removed, kept_text (the words
    that stay, joined by one blank) and kept_sha256 of it, one row per input row.  A null or
    empty text has no words.  A null doc_id counts as the largest; rows that share an id don't
    count as earlier than each other.  Other columns are ignored.
    """
    trigger = min(TRIGGER_WORDS, window)
    match, deal = _match_earlier(window), _halves(trigger, window)
    spans = repeated_spans(docs, word_values, trigger, window, match, deal, np.uint64)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch["text"].to_pylist(), batch["spans"]):
                words = text.encode().split()
                gone = covered(found, len(words))
                kept = b" ".join(words[i] for i in np.flatnonzero(~gone).tolist())
                rows.append(
                    (len(words), int(gone.sum()), kept.decode(), hashlib.sha256(kept).hexdigest())
                )
            columns = list(zip(*rows)) if rows else [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                names=["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"],
            )

    return spans.mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"
    )
