"""Toxicity scores from subword embeddings.

A text is cut into overlapping windows of a few words.  A window is the bag of the character n-grams of
its words: their embeddings are averaged and go through a linear softmax.  Embeddings and softmax are
trained together, so a misspelling that was never seen still shares the vectors of the n-grams it has in
common with known words.  Labels are given per document, while a few words may earn them: in training,
only the most suspicious windows of a toxic document count as toxic, and a document's
score follows from its most suspicious window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from ..sources.tables import table_path
from .arrow_text import ragged_take, running_sum, slices, split_words

GRAM_SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 18
DIMENSIONS = 8
WINDOW, STEP = 8, 4
EPOCHS = 8
BATCH = 512
RATE = 0.5

# Training rows: documents per label, and the longest text that is used for training.
SAMPLE_PER_LABEL = 2_000
SAMPLE_CHARS = 20_000

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bounds, buckets) of the hashed character n-grams of each word, with marks at its ends."""
    words = pc.binary_join_element_wise("<", pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION), ">", "")
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    bounds = running_sum(pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64))
    ends = np.repeat(bounds[1:], np.diff(bounds))
    at = np.arange(len(points))
    padded = np.concatenate([points, np.zeros(max(GRAM_SIZES), np.uint64)])
    hashes = np.zeros(len(points), np.uint64)
    buckets = np.zeros((len(points), len(GRAM_SIZES)), np.int32)
    for k in range(max(GRAM_SIZES)):
        hashes = (hashes ^ padded[k : k + len(points)]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        if k + 1 in GRAM_SIZES:
            buckets[:, GRAM_SIZES.index(k + 1)] = np.where(at + k < ends, hashes % np.uint64(BUCKETS), BUCKETS)
    real = buckets < BUCKETS
    return running_sum(real.sum(axis=1))[bounds], buckets[real]


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut each text's words into windows: (first word, end, bounds of each text's windows); an empty text has none."""
    counts = np.diff(bounds)
    per_text = np.where(counts == 0, 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STEP)))
    edges = running_sum(per_text)
    nth = np.arange(edges[-1]) - np.repeat(edges[:-1], per_text)
    starts = np.repeat(bounds[:-1], per_text) + STEP * nth
    return starts, np.minimum(starts + WINDOW, np.repeat(bounds[1:], per_text)), edges


@dataclass(frozen=True)
class ToxicityModel:
    """What the softmax makes of each bucket's embedding (log-odds), and how a document's score follows."""

    odds: np.ndarray
    slope: float
    bias: float
    empty: float

    def window_odds(self, bounds: np.ndarray, codes: np.ndarray, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Mean log-odds of the n-grams of each window, and the bounds of each text's windows."""
        grams, buckets = subwords(vocabulary)
        sums = running_sum(self.odds[buckets])
        total = running_sum((sums[grams[1:]] - sums[grams[:-1]])[codes])
        count = running_sum(np.diff(grams)[codes])
        start, end, edges = windows(bounds)
        return (total[end] - total[start]) / np.maximum(1, count[end] - count[start]), edges

    def score(self, texts: pa.Array) -> np.ndarray:
        odds, edges = self.window_odds(*split_words(texts))
        filled = np.diff(edges) > 0
        score = np.full(len(texts), self.empty)
        if filled.any():
            score[filled] = 1 / (1 + np.exp(-(self.slope * np.maximum.reduceat(odds, edges[:-1][filled]) + self.bias)))
        return score


def train(texts: pa.Array, toxic: np.ndarray, weights: np.ndarray | None = None, seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax on labelled texts, by stochastic gradient descent with adaptive rates.

    ``weights`` says how many documents each text stands for; base rate, slope and bias follow from it.  Before
    any label is seen, a document is taken to be clean twice as often as toxic.
    """
    weights = np.ones(len(toxic)) if weights is None else weights
    base = float((weights[toxic].sum() + 1) / (weights.sum() + 3))
    bounds, codes, vocabulary = split_words(texts)
    if not len(codes) or toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(BUCKETS), 0.0, float(np.log(base / (1 - base))), base)
    grams, buckets = subwords(vocabulary)
    start, end, edges = windows(bounds)
    text_of = np.repeat(np.arange(len(texts)), np.diff(edges))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    squares, softmax_squares = np.full(BUCKETS, 1e-6, np.float32), 1e-6
    suspects, clean = np.flatnonzero(toxic[text_of]), np.flatnonzero(~toxic[text_of])

    def model() -> ToxicityModel:
        return ToxicityModel((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float64), 1.0, 0.0, base)

    for epoch in range(EPOCHS):
        if epoch >= 2:  # of each toxic text the windows near its worst one
            odds, _ = model().window_odds(bounds, codes, vocabulary)
            worst = np.full(len(texts), -np.inf)
            np.maximum.at(worst, text_of, odds)
            suspects = np.flatnonzero(toxic[text_of] & (odds >= worst[text_of] - 1e-9))
            hard = clean[np.argsort(-odds[clean])[: 4 * len(suspects)]]
            chosen = np.concatenate([suspects, hard, rng.choice(clean, min(len(clean), 8 * len(suspects)), replace=False)])
        else:
            chosen = np.concatenate([suspects, rng.choice(clean, min(len(clean), 2 * len(suspects)), replace=False)])
        label = toxic[text_of]
        for batch in np.array_split(rng.permutation(chosen), max(1, len(chosen) // BATCH)):
            words = codes[ragged_take(start[batch], end[batch] - start[batch])]
            per_word = grams[words + 1] - grams[words]
            ids = buckets[ragged_take(grams[words], per_word)]
            per_window = np.add.reduceat(per_word, running_sum(end[batch] - start[batch])[:-1])
            window = np.repeat(np.arange(len(batch)), per_window)
            mean = np.add.reduceat(vectors[ids], running_sum(per_window)[:-1], axis=0) / per_window[:, None]
            logits = mean @ softmax
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            wrong = p / p.sum(axis=1, keepdims=True) - np.eye(2, dtype=np.float32)[label[batch].astype(int)]
            back = (wrong @ softmax.T)[window]
            slope = mean.T @ wrong / len(batch)
            softmax_squares += float((slope**2).mean())
            softmax -= RATE * slope / np.sqrt(softmax_squares)
            squares += np.bincount(ids, (back**2).mean(axis=1), BUCKETS).astype(np.float32)
            for k in range(DIMENSIONS):
                vectors[:, k] -= RATE * np.bincount(ids, back[:, k], BUCKETS).astype(np.float32) / np.sqrt(squares)
    return _calibrated(model(), bounds, codes, vocabulary, toxic, weights / weights.mean())


def _calibrated(
    model: ToxicityModel, bounds: np.ndarray, codes: np.ndarray, vocabulary: pa.Array, toxic: np.ndarray, shares: np.ndarray
) -> ToxicityModel:
    """Fit slope and bias of the document's score to the labels by Newton's method, each text counted by its share."""
    odds, edges = model.window_odds(bounds, codes, vocabulary)
    filled = np.diff(edges) > 0
    x, y, shares = np.maximum.reduceat(odds, edges[:-1][filled]), toxic[filled].astype(float), shares[filled]
    scale = x.std() or 1.0
    design = np.stack([x / scale, np.ones_like(x)], axis=1)
    weights = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        curve = design.T @ (design * (shares * p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
        weights -= np.linalg.solve(curve, design.T @ (shares * (p - y)) + 1e-2 * weights)
    return ToxicityModel(model.odds, float(weights[0] / scale), float(weights[1]), model.empty)


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL, chars: int = SAMPLE_CHARS) -> ToxicityModel:
    """Train on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks.

    About ``per_label`` documents of each label are chosen by a hash of their id, and only their ids are sent to the
    texts.  Those up to ``chars`` long come to the driver; each stands for all documents of its label that didn't, so
    that the base rate is that of all labels.  Null texts and labels teach nothing; without labels no document is
    predicted toxic.
    """
    labels = labels.where("toxic IS NOT NULL").select("doc_id", (F.col("toxic") != 0).alias("toxic"))
    counts = {row.toxic: row["count"] for row in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic"), max(1, counts.get(True, 0) // per_label)).otherwise(max(1, counts.get(False, 0) // per_label))
    # Under two times ``per_label`` ids of each label, on average.
    chosen = bounded_broadcast(labels.where(F.pmod(F.xxhash64("doc_id"), share) == 0))
    texts = docs.where(F.col("text").isNotNull() & (F.length("text") <= chars)).select("doc_id", "text")
    sample = texts.join(chosen, "doc_id").toArrow().sort_by("doc_id")
    toxic = sample["toxic"].to_numpy().astype(bool)
    stands_for = [counts.get(label, 0) / max(1, (toxic == label).sum()) for label in (False, True)]
    return train(sample["text"].combine_chunks(), toxic, np.where(toxic, stands_for[1], stands_for[0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 if score >= 0.5) of each document; null and empty texts get the base rate."""
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("predicted", pa.int32())])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = model.score(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], schema=schema
            )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double, predicted int")


def held_out() -> Column:
    """Every fifth document, by a checksum of its id, is kept from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model trained on four fifths of the labelled ones."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    labels = spark.read.parquet(table_path(folder, "labels")).where(~held_out()).select("doc_id", "toxic")
    model = learn_toxicity(docs, labels)
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
