"""Toxic spans by a linear-chain conditional random field, and document scores from them.

Training works on a bounded sample of labelled documents. Word beginnings that
occur mostly in toxic documents are evidence; the tokens that carry it in toxic
documents are the positive token labels, and all other tokens are negative ones.
The field has two states, and its weights are fitted to these labels. Marginals
of the forward-backward algorithm then say how likely each token is toxic, and a
logistic function of their sum and maximum scores the document.

Tokens without evidence all look alike to the field. A run of them is one power
of a two by two matrix, so the algorithm takes one step per token with evidence
and stays exact over texts of any length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slicewise.llm.words import word_spans

SAMPLE = {0: 18_000, 1: 6_000}  # labelled documents used, by class
MOST_FEATURES = 30_000
LEAST_DOCUMENTS = 3
PREFIXES = range(3, 8)
CHUNK = 64
REMEMBERED = 200_000
SPANS = T.ArrayType(T.StructType().add("start", "integer").add("stop", "integer"))

# ASCII letters in lower case and all bytes of other letters stay, the rest separates tokens.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def _features(token: bytes) -> list[bytes]:
    return [token + b"$", *(token[:n] for n in PREFIXES if len(token) >= n)]


@dataclass(frozen=True)
class Toxicity:
    """A fitted model: document counts per feature, weights of the field, and of the document score."""

    counts: dict[bytes, tuple[int, int]]
    totals: tuple[int, int]
    field: np.ndarray
    document: np.ndarray


class _Evidence(dict):
    """Evidence per token, 0 for tokens without any; remembers a bounded number of tokens.

    `own` is the class of the document being read if it was itself counted; its
    own count is then left out, as for an unseen document.
    """

    def __init__(self, counts: dict[bytes, tuple[int, int]], totals: tuple[int, int], own: int | None = None):
        self.counts, self.totals, self.own = counts, totals, own

    def __missing__(self, token: bytes) -> float:
        if len(self) > REMEMBERED:
            self.clear()
        best = 0.0
        for feature in _features(token):
            if feature in self.counts:
                toxic, clean = self.counts[feature]
                toxic, clean = toxic - (self.own == 1), clean - (self.own == 0)
                odds = (toxic + 0.2) / (clean + 0.5) * (self.totals[1] + 1) / (self.totals[0] + 1)
                best = max(best, float(np.log(odds)))
        self[token] = best
        return best


def _marks(data: bytes, evidence: _Evidence) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of tokens, places of those with evidence, and their evidence."""
    tokens = data.translate(_LETTERS).split()
    values = np.fromiter(map(evidence.__getitem__, tokens), float, len(tokens))
    places = np.flatnonzero(values)
    return len(tokens), places, values[places]


def _runs(field: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The product of the steps over each run of tokens without evidence, and the log of its scale."""
    plain, start, stop, stay = np.exp(field[[0, 3, 4, 5]])
    step = np.array([[1.0, start * plain], [stop, stay * plain]])
    spread = np.sqrt((step[0, 0] - step[1, 1]) ** 2 + 4 * step[0, 1] * step[1, 0])
    high, low = (np.trace(step) + spread) / 2, (np.trace(step) - spread) / 2
    shrink = (low / high) ** gaps
    power = ((step - low * np.eye(2)) + shrink[:, None, None] * (high * np.eye(2) - step)) / spread
    return power, gaps * np.log(high)


def marginals(field: np.ndarray, sizes: np.ndarray, gaps: np.ndarray, evidence: np.ndarray, tails: np.ndarray):
    """For many texts at once: each marked token's chance to be toxic, and each text's log partition sum.

    `sizes` counts the marked tokens of each text, `gaps` the plain tokens before
    each marked one, `tails` those after the last one. The text before the first
    token counts as clean.
    """
    order = np.argsort(-sizes, kind="stable")
    first = (np.cumsum(sizes) - sizes)[order]
    steps = int(sizes.max(initial=0))
    active = np.searchsorted(-sizes[order], -np.arange(steps), side="left")
    _, start, stop, stay = np.exp(field[[0, 3, 4, 5]])
    runs, scale = _runs(field, gaps)
    step = runs @ np.array([[1.0, start], [stop, stay]])
    step[:, :, 1] *= np.exp(field[1] + field[2] * evidence)[:, None]
    forward, backward = np.zeros((len(gaps), 2)), np.zeros((len(gaps), 2))
    state, total = np.tile([1.0, 0.0], (len(sizes), 1)), np.zeros(len(sizes))
    for j in range(steps):
        n, at = active[j], first[: active[j]] + j
        new = np.einsum("ni,nij->nj", state[:n], step[at])
        norm = new.sum(axis=1)
        state[:n] = forward[at] = new / norm[:, None]
        total[:n] += np.log(norm) + scale[at]
    ends, end_scale = _runs(field, tails[order])
    total += np.log(np.einsum("ni,nij->n", state, ends)) + end_scale
    after = ends.sum(axis=2)
    for j in range(steps - 1, -1, -1):
        n, at = active[j], first[: active[j]] + j
        backward[at] = after[:n]
        before = np.einsum("nij,nj->ni", step[at], after[:n])
        after[:n] = before / before.sum(axis=1)[:, None]
    both = forward * backward
    partition = np.empty(len(sizes))
    partition[order] = total
    return both[:, 1] / both.sum(axis=1), partition


def _climb(gain, start: np.ndarray, rounds: int, rate: float) -> np.ndarray:
    """Raise a smooth function of few weights by its measured slope, with a step size per weight."""
    at, mean, spread = start.astype(float), np.zeros(len(start)), np.zeros(len(start))
    for i in range(1, rounds + 1):
        here = gain(at)
        slope = np.array([(gain(at + d) - here) / 1e-4 for d in np.eye(len(at)) * 1e-4])
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        at = at + rate * mean / (1 - 0.9**i) / (np.sqrt(spread / (1 - 0.99**i)) + 1e-9)
    return at


def _fit_field(sizes: np.ndarray, gaps: np.ndarray, evidence: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Weights with the highest likelihood: plain token, marked token, its evidence, and three transitions."""
    follows = np.zeros(len(gaps), bool)
    firsts = (np.cumsum(sizes) - sizes)[sizes > 0]
    follows[1:] = gaps[1:] == 0
    follows[firsts] = False
    earlier = np.concatenate([[False], truth[:-1]]) & follows
    later = np.concatenate([earlier[1:] & truth[1:], [False]])
    tails = np.ones(len(sizes))

    def gain(field: np.ndarray) -> float:
        path = (field[1] + field[2] * evidence)[truth].sum()
        path += field[3] * (truth & ~earlier).sum() + field[5] * (truth & earlier).sum()
        path += field[4] * (truth & ~later).sum()
        _, partition = marginals(field, sizes, gaps, evidence, tails)
        return (path - partition.sum()) / max(1, len(sizes)) - 0.001 * (field**2).sum()

    return _climb(gain, np.array([-4.0, -1.0, 1.0, -1.0, 0.0, 0.0]), 80, 0.1)


def _document_features(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Per text: a constant, the log of the expected number of toxic tokens, and the highest chance."""
    total, most = np.zeros(len(sizes)), np.zeros(len(sizes))
    of = np.repeat(np.arange(len(sizes)), sizes)
    np.add.at(total, of, chances)
    np.maximum.at(most, of, chances)
    return np.stack([np.ones(len(sizes)), np.log1p(total), most], axis=1)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Toxicity:
    """Fit the model to documents whose `toxic` label (0 or 1) is in `labels`.

    At most SAMPLE documents of each class are used, picked by a hash of their
    id, so their ids can be broadcast and the documents are read where they lie.
    Null labels, ids and texts are left out. Without toxic examples every score
    is low.
    """
    known = labels.select(F.col(id_col).alias("id"), "toxic").where("id is not null and toxic in (0, 1)").distinct()
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    picked = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("id"), "id").limit(n) for c, n in SAMPLE.items()]
    sample = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .where("text is not null")
        .join(F.broadcast(picked[0].unionByName(picked[1])), "id")
        .select("toxic", "text")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: tuple[Counter, Counter] = (Counter(), Counter())
            for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"], strict=True):
                tokens = set(text.as_py().encode().translate(_LETTERS).split())
                found[toxic].update({f for t in tokens for f in _features(t)} | {b""})
            # A feature seen only in clean documents of this batch may be evidence elsewhere: all are kept.
            names = list(found[0].keys() | found[1].keys())
            yield pa.record_batch(
                {
                    "feature": pa.array(names, pa.binary()),
                    "clean": pa.array([found[0][x] for x in names], pa.int64()),
                    "toxic": pa.array([found[1][x] for x in names], pa.int64()),
                }
            )

    counted = (
        sample.mapInArrow(count, "feature binary, clean long, toxic long")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((F.length("feature") == 0) | (F.col("toxic") >= LEAST_DOCUMENTS))
        # One clean document may hold a feature, so that training also meets false evidence.
        .where((F.length("feature") == 0) | (F.col("toxic") > 10 * (F.col("clean") - 1)))
        .orderBy(F.length("feature") > 0, F.desc("toxic"), "feature")
        .limit(MOST_FEATURES + 1)
    )
    rows = [(bytes(r["feature"]), (r["toxic"], r["clean"])) for r in counted.collect()]
    counts = dict(rows)
    toxic, clean = counts.pop(b"", (0, 0))
    totals = (toxic, clean)
    if not toxic or not clean:
        return Toxicity({}, totals, np.array([-4.0, -1.0, 1.0, -1.0, 0.0, 0.0]), np.array([-3.0, 0.0, 0.0]))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [_Evidence(counts, totals, c) for c in (0, 1)]
        for batch in batches:
            out = []
            for label, text in zip(batch["toxic"].to_pylist(), batch["text"], strict=True):
                _, places, values = _marks(text.as_py().encode(), own[label])
                gaps = np.diff(places, prepend=-1) - 1
                out += [
                    (label, i == 0, gaps[i : i + CHUNK].tolist(), values[i : i + CHUNK].tolist())
                    for i in range(0, max(1, len(gaps)), CHUNK)
                ]
            columns = list(zip(*out, strict=True)) or [[], [], [], []]
            kinds = {"toxic": pa.int32(), "first": pa.bool_(), "gaps": pa.list_(pa.int64())}
            kinds["evidence"] = pa.list_(pa.float64())
            yield pa.record_batch({k: pa.array(c, t) for (k, t), c in zip(kinds.items(), columns, strict=True)})

    marked = sample.mapInArrow(mark, "toxic int, first boolean, gaps array<long>, evidence array<double>").collect()
    lengths = np.array([len(r["gaps"]) for r in marked])
    gaps = np.array([g for r in marked for g in r["gaps"]], float)
    evidence = np.array([e for r in marked for e in r["evidence"]], float)
    label = np.array([r["toxic"] for r in marked])
    # The strongest evidence of a toxic document says which of its tokens are toxic.
    text = np.cumsum([r["first"] for r in marked]) - 1
    strongest = np.zeros(len(marked))
    np.maximum.at(strongest, np.repeat(text, lengths), evidence)
    truth = (np.repeat(label, lengths) == 1) & (evidence > np.maximum(1, strongest[np.repeat(text, lengths)] - 1.5))
    field = _fit_field(lengths, gaps, evidence, truth)

    chances, _ = marginals(field, lengths, gaps, evidence, np.ones(len(lengths)))
    x = _document_features(lengths, chances)
    # The sample holds the classes in other proportions than the labels do.
    share = np.where(label == 1, sizes[1] / toxic, sizes[0] / clean)
    share /= share.sum()

    def gain(weights: np.ndarray) -> float:
        chance = np.clip(_logistic(x @ weights), 1e-9, 1 - 1e-9)
        return (share * np.log(np.where(label == 1, chance, 1 - chance))).sum() - 1e-4 * (weights**2).sum()

    return Toxicity(counts, totals, field, _climb(gain, np.array([-2.0, 1.0, 1.0]), 300, 0.1))


def _spans(data: bytes, places: np.ndarray) -> list[dict[str, int]]:
    """Character offsets of runs of tokens."""
    starts, ends = word_spans(data.translate(_LETTERS))
    runs = np.split(places, np.flatnonzero(np.diff(places) > 1) + 1)
    bounds = [(int(starts[r[0]]), int(ends[r[-1]])) for r in runs]
    return [{"start": len(data[:a].decode()), "stop": len(data[:b].decode())} for a, b in bounds]


def score_toxicity(docs: DataFrame, model: Toxicity, text_col: str = "text") -> DataFrame:
    """Score every text and name its toxic spans.

    Returns one row per input row: `row` (the input row), `score` (0 to 1) and
    `spans`, the character offsets `start` and `stop` of each run of tokens that
    are more likely toxic than not. Null and empty texts get the score of a text
    without evidence and no spans.
    """
    rows = docs.select(F.struct("*").alias("row"))
    schema = T.StructType(rows.schema.fields[:]).add("score", "double").add("spans", SPANS)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence = _Evidence(model.counts, model.totals)
        for batch in batches:
            texts = [(x.as_py() or "").encode() for x in batch["row"].field(text_col)]
            found = [_marks(x, evidence) for x in texts]
            sizes = np.array([len(places) for _, places, _ in found], np.int64)
            gaps = np.concatenate([np.diff(p, prepend=-1) - 1 for _, p, _ in found] or [np.zeros(0)]).astype(float)
            tails = np.array([n - 1 - (p[-1] if len(p) else -1) for n, p, _ in found], float)
            values = np.concatenate([v for _, _, v in found] or [np.zeros(0)])
            chances, _ = marginals(model.field, sizes, gaps, values, tails)
            scores = _logistic(_document_features(sizes, chances) @ model.document)
            parts = np.split(chances > 0.5, np.cumsum(sizes)[:-1])
            spans = [
                _spans(text, places[toxic]) if toxic.any() else []
                for text, (_, places, _), toxic in zip(texts, found, parts, strict=False)
            ]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
            yield pa.record_batch({"row": batch["row"], "score": pa.array(scores), "spans": pa.array(spans, kind)})

    return rows.mapInArrow(score, schema)
