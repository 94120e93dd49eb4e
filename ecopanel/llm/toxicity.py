"""Toxic spans and document scores from a linear-chain conditional random field.

Document labels are turned into token labels first: a word form or word beginning that toxic
training texts hold far more often than clean ones marks its tokens, in toxic texts, as toxic.
The field learns these tags with their neighbours' influence; its forward-backward marginals
give toxic spans, and their sum and peak give the document's score.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecopanel.session import ship_package

WORD = re.compile(r"\w+")
PREFIXES = range(3, 8)
RUN = 50
LEAST_EVIDENCE = 30.0
CACHE = 200_000


def features(word: str) -> list[str]:
    """A word's form and its beginnings."""
    return [word + "$", *(word[:n] for n in PREFIXES if len(word) >= n)]


@dataclass
class ToxicityModel:
    """Weights of the field (per feature, for starting and for continuing a toxic span) and of
    the document score."""

    weights: dict[str, float]
    enter: float
    stay: float
    document: tuple[float, ...]


def _evidence(toxic: int, clean: int, n_toxic: int, n_clean: int) -> float:
    """Log-likelihood ratio of a feature being commoner in toxic texts; negative if rarer."""
    total, n = toxic + clean, n_toxic + n_clean
    score = 0.0
    for seen, size in ((toxic, n_toxic), (clean, n_clean)):
        for count, share in ((seen, total / n), (size - seen, 1 - total / n)):
            if count:
                score += 2 * count * math.log(count / (size * share))
    return score if toxic * n_clean > clean * n_toxic else -score


def _forward_backward(emission: np.ndarray, enter: float, stay: float):
    """Marginals of the toxic tag for rows of equal length, the log partition function, and
    the expected number of steps into and within toxic spans.

    A path scores ``emission`` wherever it is toxic, ``enter`` where a span starts and
    ``stay`` where one goes on.
    """
    n, length = emission.shape
    clean, toxic = np.zeros((length, n)), np.empty((length, n))
    toxic[0] = emission[:, 0] + enter
    for t in range(1, length):
        clean[t] = np.logaddexp(clean[t - 1], toxic[t - 1])
        toxic[t] = emission[:, t] + np.logaddexp(clean[t - 1] + enter, toxic[t - 1] + stay)
    total = np.logaddexp(clean[-1], toxic[-1])
    after_clean, after_toxic = np.zeros(n), np.zeros(n)
    marginal = np.empty((length, n))
    entered = stayed = 0.0
    for t in range(length - 1, -1, -1):
        marginal[t] = np.exp(toxic[t] + after_toxic - total)
        into = emission[:, t] + after_toxic
        before = clean[t - 1] if t else np.zeros(n)
        entered += np.exp(before + enter + into - total).sum()
        if t:
            stayed += np.exp(toxic[t - 1] + stay + into - total).sum()
        after_clean, after_toxic = (
            np.logaddexp(after_clean, enter + into),
            np.logaddexp(after_clean, stay + into),
        )
    return marginal.T, total, entered, stayed


def _train_field(
    runs: list[tuple[list[list[int]], list[int]]], n_features: int, steps: int, penalty: float
) -> tuple[np.ndarray, float, float]:
    """Fit feature weights and span scores to tagged runs by gradient ascent (Adam)."""
    rows, cols, ids, tags = [], [], [], np.zeros((len(runs), RUN))
    for r, (found, tag) in enumerate(runs):
        for t, active in enumerate(found):
            for f in active:
                rows.append(r), cols.append(t), ids.append(f)
        tags[r, : len(tag)] = tag
    rows, cols, ids = map(np.array, (rows, cols, ids))
    valid = np.array([[t < len(tag) for t in range(RUN)] for _, tag in runs])
    before = np.pad(tags, ((0, 0), (1, 0)))[:, :-1]
    entered, stayed = (tags * (1 - before)).sum(), (tags * before).sum()
    seen = np.bincount(ids, tags[rows, cols], n_features)
    x = np.concatenate([np.zeros(n_features), [-4.0, -2.0]])
    first = second = np.zeros_like(x)
    for step in range(1, steps + 1):
        emission = np.zeros(tags.shape)
        np.add.at(emission, (rows, cols), x[ids])
        emission[~valid] = -50.0  # padding is never toxic
        marginal, _, enter, stay = _forward_backward(emission, x[-2], x[-1])
        expected = np.bincount(ids, marginal[rows, cols], n_features)
        gradient = np.concatenate([seen - expected, [entered - enter, stayed - stay]])
        gradient = gradient - penalty * x
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        x = x + 0.2 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return x[:-2], float(x[-2]), float(x[-1])


def _marginals(scores: list[float], enter: float, stay: float) -> list[float]:
    """Toxic marginals of one text, by the same recursions on odds instead of logarithms."""
    a, b = math.exp(enter), math.exp(stay)
    weight = [math.exp(min(s, 30.0)) for s in scores]
    odds, forward = 0.0, []
    for w in weight:
        odds = w * (a + b * odds) / (1 + odds)
        forward.append(odds)
    out, back = [0.0] * len(weight), 1.0
    for t in range(len(weight) - 1, -1, -1):
        joint = forward[t] * back
        out[t] = joint / (1 + joint)
        into = weight[t] * back
        back = (1 + b * into) / (1 + a * into)
    return out


def _document_features(marginals: list[float]) -> tuple[float, ...]:
    total = sum(marginals)
    return 1.0, math.log1p(total), max(marginals, default=0.0), math.log1p(len(marginals)) / 10, (
        100 * total / (len(marginals) + 20)
    )


class Tagger:
    """Applies a model to texts; remembers the scores of recent words."""

    def __init__(self, model: ToxicityModel):
        self.model, self.known = model, {}

    def tag(self, text: str) -> tuple[float, list[tuple[int, int]]]:
        """The text's score, and start and end of each stretch of toxic words."""
        found = list(WORD.finditer(text))
        marginals = self.marginals([m[0].lower() for m in found])
        spans: list[tuple[int, int]] = []
        for i, (word, p) in enumerate(zip(found, marginals)):
            if p > 0.5:
                if spans and i and marginals[i - 1] > 0.5:
                    spans[-1] = (spans[-1][0], word.end())
                else:
                    spans.append((word.start(), word.end()))
        return self.score(marginals), spans

    def marginals(self, words: list[str]) -> list[float]:
        if len(self.known) > CACHE:
            self.known.clear()
        known, weights = self.known, self.model.weights
        for word in words:
            if word not in known:
                known[word] = sum(weights.get(f, 0.0) for f in features(word))
        return _marginals([known[w] for w in words], self.model.enter, self.model.stay)

    def score(self, marginals: list[float]) -> float:
        z = sum(w * x for w, x in zip(self.model.document, _document_features(marginals)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def fit(texts: list[str], toxic: list[int], steps: int = 80, penalty: float = 0.05) -> ToxicityModel:
    """Learn a model from whole texts with document labels.

    Without texts of both classes, or without a word that tells them apart, every text's score
    is the share of toxic ones.
    """
    n = Counter(toxic)
    words = [[sys.intern(w.lower()) for w in WORD.findall(t)] for t in texts]
    counts = (Counter(), Counter())
    for text, label in zip(words, toxic):
        counts[label].update({f for w in set(text) for f in features(w)})
    telling = sorted(
        f for f, c in counts[1].items()
        if n[0] and c >= 4 and _evidence(c, counts[0][f], n[1], n[0]) >= LEAST_EVIDENCE
    )
    if not telling:  # as with one class only: the toxic share, smoothed, is every text's score
        odds = math.log((n[1] + 0.5) / (n[0] + 0.5))
        return ToxicityModel({}, -20.0, -20.0, (odds, 0.0, 0.0, 0.0, 0.0))
    number = {f: i for i, f in enumerate(telling)}
    runs = []
    for text, label in zip(words, toxic):
        found = [[number[f] for f in features(w) if f in number] for w in text]
        for a in range(0, len(found), RUN):
            part = found[a : a + RUN]
            if any(part) or a == 0:
                runs.append((part, [int(label and bool(active)) for active in part]))
    weights, enter, stay = _train_field(runs, len(telling), steps, penalty)
    model = ToxicityModel(dict(zip(telling, weights.tolist())), enter, stay, ())
    tagger = Tagger(model)
    x = np.array([_document_features(tagger.marginals(t)) for t in words])
    y, w = np.array(toxic, float), np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps of a ridge logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - 0.1 * w)
    model.document = tuple(w.tolist())
    return model


def fit_on_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int = 1500, max_chars: int = 30_000
) -> ToxicityModel:
    """Fit on a bounded sample of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks.

    At most ``max_rows`` texts of each class are used, in the order of a hash of their id,
    and only texts of up to ``max_chars`` characters; null texts, ids and labels are left
    out.  Ids are sampled first, so texts outside the sample are never shuffled.
    """
    texts = docs.select("doc_id", "text").filter(F.length("text") <= max_chars)
    marked = labels.select("doc_id", "toxic").distinct()
    sample, toxic = [], []
    for label in (0, 1):
        ids = texts.select("doc_id").join(marked.filter(F.col("toxic") == label), "doc_id")
        # At most max_rows ids, which bounds the broadcast.
        first = ids.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(max_rows).distinct()
        some = texts.join(F.broadcast(first), "doc_id").orderBy(F.xxhash64("doc_id"), "text")
        rows = some.select("text").limit(max_rows).collect()
        sample += [r.text for r in rows]
        toxic += [label] * len(rows)
    return fit(sample, toxic)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every text of ``docs`` (columns doc_id and text) as a whole.

    Returns doc_id, score (0 to 1, higher where toxic is likelier) and spans, the character
    offsets of toxic stretches, one row per input row.  Null and empty texts get the score
    of a text without words.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(model)
        for batch in batches:
            tagged = [tagger.tag(text or "") for text in batch["text"].to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in found] for _, found in tagged]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([s for s, _ in tagged], pa.float64()), pa.array(spans, span)],
                names=["doc_id", "score", "spans"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, score double, spans array<struct<start: int, end: int>>"
    )
