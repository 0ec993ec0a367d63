"""A document quality classifier on random-indexing word vectors.

Every token has a fixed sparse random vector, and its word vector adds up those
of the tokens seen around it. A document is the mean of its word vectors, which
a two-layer network turns into a probability; a temperature fitted on rows the
network did not see calibrates it. Words live in a hashed table of fixed size,
so the model has the same size for every corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from mealframe.llm.shingles import CHUNK_BYTES, run_hashes
from mealframe.sources.tables import cut_lineage

DIMENSIONS = 48
BUCKETS = 1 << 15
NONZERO = 6
HIDDEN = 32
FIT_ROWS = 10_000
FIT_TASKS = 8
THRESHOLD = 0.3
SEED = 7

_KIND = np.full(256, 2, np.int8)
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


def _chunks(texts: list[str | None]) -> Iterator[list[bytes]]:
    """Texts in runs of about a megabyte, which bounds the memory of what follows."""
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(held[-1])
        if size >= CHUNK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def token_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all tokens, and for each text where its tokens begin, with the end appended.

    Tokens are runs of letters and digits or runs of other marks. A token that
    repeats the one before it counts as the repetition mark, bucket 0.
    """
    data = b" ".join(texts)
    raw = np.frombuffer(data, np.uint8)
    kind = _KIND[raw]
    change = np.flatnonzero(np.diff(kind)) + 1
    starts = np.concatenate(([0], change)) if len(raw) else np.zeros(0, np.int64)
    ends = np.concatenate((change, [len(raw)])) if len(raw) else starts
    token = kind[starts] > 0
    starts, ends = starts[token], ends[token]
    hashes = run_hashes(raw, starts, ends)
    buckets = (hashes % np.uint64(BUCKETS - 1)).astype(np.int64) + 1
    begins = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[begins[:-1][begins[:-1] < len(again)]] = False
    buckets[again] = 0
    return buckets, begins


def index_vectors() -> np.ndarray:
    """The fixed sparse random vector of every bucket: a few entries of 1 and -1."""
    draw = np.random.default_rng(SEED)
    out = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    for _ in range(NONZERO):
        out[np.arange(BUCKETS), draw.integers(0, DIMENSIONS, BUCKETS)] += draw.choice([-1.0, 1.0], BUCKETS)
    return out


def context_sums(texts: list[str | None], index: np.ndarray) -> np.ndarray:
    """For every bucket, the sum of the index vectors of its neighbours within two tokens."""
    out = np.zeros_like(index)
    for chunk in _chunks(texts):
        buckets, begins = token_buckets(chunk)
        text = np.repeat(np.arange(len(chunk)), np.diff(begins))
        around = np.zeros((len(buckets), index.shape[1]), np.float32)
        for step in (1, 2):
            same = (text[step:] == text[:-step])[:, None]
            around[step:] += index[buckets[:-step]] * same
            around[:-step] += index[buckets[step:]] * same
        order = np.argsort(buckets, kind="stable")
        if len(order):
            own, first = np.unique(buckets[order], return_index=True)
            out[own] += np.add.reduceat(around[order], first, axis=0)
    return out


def pooled(texts: list[str | None], words: np.ndarray) -> np.ndarray:
    """The mean word vector of each text; zeros for a text without tokens."""
    parts = [np.zeros((0, words.shape[1]), np.float32)]
    for chunk in _chunks(texts):
        buckets, begins = token_buckets(chunk)
        counts = np.diff(begins)
        out = np.zeros((len(chunk), words.shape[1]), np.float32)
        if len(buckets):
            full = counts > 0
            out[full] = np.add.reduceat(words[buckets], begins[:-1][full], axis=0) / counts[full, None]
        parts.append(out)
    return np.concatenate(parts)


@dataclass
class QualityModel:
    """Word vectors, the network's two layers and its temperature."""

    words: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((vectors - self.centre) / self.scale @ w1 + b1) @ w2 + b2

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return _sigmoid(self.logits(pooled(texts, self.words)) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _train(x: np.ndarray, y: np.ndarray, epochs: int = 400, rate: float = 0.01, decay: float = 1e-4):
    """Fit the two layers with Adam on all rows at once."""
    draw = np.random.default_rng(SEED)
    prior = float(np.clip(y.mean(), 1e-3, 1 - 1e-3))
    p = [draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
         np.zeros(HIDDEN), np.array(np.log(prior / (1 - prior)))]
    m, v = [np.zeros_like(a) for a in p], [np.zeros_like(a) for a in p]
    for step in range(1, epochs + 1):
        h = np.tanh(x @ p[0] + p[1])
        error = (_sigmoid(h @ p[2] + p[3]) - y) / len(y)
        back = np.outer(error, p[2]) * (1 - h * h)
        for i, g in enumerate((x.T @ back + decay * p[0], back.sum(0), h.T @ error + decay * p[2], error.sum())):
            m[i] = 0.9 * m[i] + 0.1 * g
            v[i] = 0.999 * v[i] + 0.001 * g * g
            p[i] = p[i] - rate * (m[i] / (1 - 0.9 ** step)) / (np.sqrt(v[i] / (1 - 0.999 ** step)) + 1e-8)
    return p[0], p[1], p[2], float(p[3])


def _temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits with the least log loss."""
    def loss(t: float) -> float:
        p = np.clip(_sigmoid(logits / t), 1e-9, 1 - 1e-9)
        return float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean())
    return min(np.geomspace(0.25, 8, 61), key=loss) if len(y) else 1.0


def fit_quality(labels: DataFrame, docs: DataFrame, id_col: str, text_col: str, label_col: str,
                fit_rows: int = FIT_ROWS) -> QualityModel:
    """Fit the classifier on the texts of at most `fit_rows` labels, picked by a hash of their id.

    Texts stay on the executors: the driver gets the summed word vectors, whose
    size is fixed, and one mean vector per fitted row. Rows without a label are
    left out. With no labelled row at all every score is 0.5.
    """
    picked = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("draw"),
                      F.col(label_col).cast("double").alias("label"))
              .orderBy("draw", "label").limit(fit_rows).dropDuplicates(["id"]))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = cut_lineage(texts.join(F.broadcast(picked), "id").select("draw", "label", "text")
                       .repartition(FIT_TASKS, "draw"), "quality-fit")
    index = index_vectors()

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(index)
        for batch in batches:
            total += context_sums(batch.column(0).to_pylist(), index)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    sums = np.zeros_like(index)
    for part in rows.select("text").mapInArrow(contexts, "sums binary").toLocalIterator():
        sums += np.frombuffer(part.sums, np.float32).reshape(sums.shape)
    length = np.linalg.norm(sums, axis=1, keepdims=True)
    words = (sums / np.maximum(length, 1) + index / NONZERO ** 0.5).astype(np.float32)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mean = pooled(batch.column(2).to_pylist(), words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([r.tobytes() for r in mean], pa.binary())],
                ["draw", "label", "vector"])

    got = sorted(rows.mapInArrow(vectors, "draw long, label double, vector binary").collect())
    if not got:
        zero = np.zeros(DIMENSIONS)
        return QualityModel(words, zero, zero + 1, (np.zeros((DIMENSIONS, HIDDEN)), np.zeros(HIDDEN),
                                                    np.zeros(HIDDEN), 0.0), 1.0)
    x = np.array([np.frombuffer(r.vector, np.float32) for r in got], np.float64)
    y = np.array([r.label for r in got])
    centre, scale = x.mean(0), x.std(0) + 1e-6
    unseen = np.arange(len(y)) % 5 == 4
    model = QualityModel(words, centre, scale, _train((x[~unseen] - centre) / scale, y[~unseen]), 1.0)
    model.temperature = float(_temperature(model.logits(x[unseen]), y[unseen]))
    return model


def with_quality(docs: DataFrame, text_col: str, model: QualityModel, score_col: str = "score") -> DataFrame:
    """`docs` with a column `score_col`: the probability that the text is of good quality.

    All other columns pass through. Null and empty texts get the score of a text
    without words. A column already named `score_col` is replaced.
    """
    docs = docs.drop(score_col)
    at = docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.scores(batch.column(at).to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, score_col])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(score_col, DoubleType())]))
