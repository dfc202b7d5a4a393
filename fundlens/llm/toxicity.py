"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word is the mean of the vectors of its character n-grams, a text the mean
of its words, and a linear softmax on top gives the probability of the toxic
class.  All vectors and the softmax are trained jointly, so a misspelling
never seen in training still lands near the word whose n-grams it shares.

Scoring is linear in the n-grams, so it only needs one number per n-gram; the
model that travels to the tasks has a fixed size.
"""

from __future__ import annotations

import dataclasses
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_GRAMS = (3, 4, 5)
_BUCKETS = 1 << 17
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_CHARACTERS_AT_ONCE = 1_000_000


class WordNumbers(dict):
    """Numbers distinct words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of `<word>`, and how many each word has (one at least)."""
    codes = np.frombuffer("".join([f"<{w.strip(string.punctuation)}>\0\0" for w in words]).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    ends = np.flatnonzero(codes == 0)[::2]
    word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=-2))
    buckets, owners = [], []
    for n in _GRAMS:
        if len(codes) < n:
            break
        h = np.zeros(len(codes) - n + 1, np.uint64)
        for k in range(n):
            h = (h + codes[k : k + len(h)]) * _FACTOR
            h ^= h >> np.uint64(29)
        inside = codes[n - 1 :] != 0
        inside &= word[: len(h)] == word[n - 1 :]
        if n == _GRAMS[0]:  # the shortest stand-in, so that no word is without n-grams
            inside |= np.diff(word[: len(h)], prepend=-1) > 0
        buckets.append((h[inside] >> np.uint64(47)).astype(np.int64))
        owners.append(word[: len(h)][inside])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(buckets)[order], np.bincount(owner, minlength=len(words))


def _means(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Means of consecutive groups of rows; every group has one row at least."""
    sums = np.add.reduceat(values, np.concatenate(([0], np.cumsum(counts)[:-1])), axis=0)
    return sums / (counts if values.ndim == 1 else counts[:, None])


@dataclasses.dataclass
class ToxicityModel:
    """One number per n-gram bucket and a bias: the difference of the two classes' logits."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of the toxic class for whole texts; 0 for texts without words."""
        numbers = WordNumbers()
        found = [np.fromiter(map(numbers.__getitem__, (t or "").lower().split()), np.int64) for t in texts]
        lengths = np.array([len(x) for x in found], np.int64)
        logits = np.full(len(texts), self.bias)
        if len(numbers):
            buckets, counts = subwords(list(numbers))
            of_word = _means(self.weights[buckets], counts)
            logits[lengths > 0] += _means(of_word[np.concatenate(found)], lengths[lengths > 0])
        return np.where(lengths > 0, 1 / (1 + np.exp(-np.clip(logits, -60, 60))), 0.0)


class _GramTable:
    """Each text's shares of all its n-grams, in columns scaled so that telling n-grams learn faster.

    A share is an n-gram's weight in the text's average: over words, and
    within a word over its n-grams.  The more an n-gram's presence differs
    between the classes, the larger its column.
    """

    def __init__(self, texts: list[str], target: np.ndarray):
        self.columns, self.shares = [], []
        present, sums, squares = np.zeros((2, _BUCKETS)), np.zeros(_BUCKETS), np.zeros(_BUCKETS)
        for text, y in zip(texts, target):
            words, times = np.unique(text.lower().split(), return_counts=True)
            buckets, counts = subwords(words.tolist())
            found = np.bincount(buckets, np.repeat(times / times.sum() / counts, counts), _BUCKETS)
            columns = np.flatnonzero(found)
            self.columns.append(columns.astype(np.int32))
            self.shares.append(found[columns].astype(np.float32))
            present[int(y), columns] += 1
            sums[columns] += found[columns]
            squares[columns] += found[columns] ** 2
        n = len(target)
        rate = (present.sum(0) + 1) / (n + 2)
        gap = np.abs(present[0] / (n - target.sum()) - present[1] / target.sum()) / np.sqrt(rate * (1 - rate))
        spread = np.sqrt(np.maximum(squares / n - (sums / n) ** 2, 0))
        self.used = np.flatnonzero(present.any(0))
        self.scale = np.where(present.any(0), (gap + 0.01) ** 2 / (spread + 1e-6), 0).astype(np.float32)

    def products(self, at_once: int = 8192) -> np.ndarray:
        """Inner products of all pairs of texts, summed up over blocks of columns."""
        total = np.zeros((len(self.columns), len(self.columns)), np.float32)
        place = np.full(_BUCKETS, -1)
        for first in range(0, len(self.used), at_once):
            block = self.used[first : first + at_once]
            place[:] = -1
            place[block] = np.arange(len(block))
            table = np.zeros((len(self.columns), len(block)), np.float32)
            for row, columns, shares in zip(table, self.columns, self.shares):
                inside = place[columns] >= 0
                row[place[columns[inside]]] = (shares * self.scale[columns])[inside]
            total += table @ table.T
        return total

    def weights(self, by_text: np.ndarray) -> np.ndarray:
        """Sums of the texts' columns, each text with its own factor, as one number per bucket."""
        total = np.zeros(_BUCKETS)
        for columns, shares, factor in zip(self.columns, self.shares, by_text):
            total[columns] += factor * shares
        return (total * self.scale**2).astype(np.float32)


def train(texts: list[str | None], toxic: list[int], dimensions: int = 8, epochs: int = 300, rate: float = 0.5,
          decay: float = 1e-3, seed: int = 7) -> ToxicityModel:
    """Fit the vectors of all n-grams of the sample and the softmax weights together, by gradient descent with momentum.

    All vectors start at zero, so they stay sums of the texts' n-gram shares,
    and it is enough to keep one factor per text and dimension.  Without both
    classes among the texts the model gives every text the share of toxic
    ones, and without any texts a low score.
    """
    used = [(t, y) for t, y in zip(texts, toxic) if t and t.strip()]
    target = np.array([y for _, y in used], np.float32)
    if not len(used) or target.min() == target.max():
        share = (sum(toxic) + 0.1) / (len(toxic) + 1)
        return ToxicityModel(np.zeros(_BUCKETS, np.float32), float(np.log(share / (1 - share))))
    table = _GramTable([t for t, _ in used], target)
    products = table.products()
    size = np.trace(products) / len(used)
    products /= size  # texts of length one on average
    wanted = np.stack([1 - target, target], axis=1)
    factors = np.zeros((len(used), dimensions), np.float32)
    softmax = np.random.default_rng(seed).normal(0, 1, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    parameters = [factors, softmax, bias]
    speeds = [np.zeros_like(p) for p in parameters]
    for _ in range(epochs):
        means = products @ factors
        logits = means @ softmax + bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        error = (odds / odds.sum(1, keepdims=True) - wanted) / len(used)
        gradients = [error @ softmax.T + decay * factors, means.T @ error + decay * softmax, error.sum(0)]
        for p, g, v in zip(parameters, gradients, speeds):
            v *= 0.9
            v -= rate * g
            p += v
    return ToxicityModel(table.weights(factors @ (softmax[:, 1] - softmax[:, 0]) / size), float(bias[1] - bias[0]))


def training_rows(docs: DataFrame, labels: DataFrame, sample_rows: int) -> DataFrame:
    """Up to `sample_rows` labelled texts, half of them toxic, drawn by a hash of the id.

    Ids whose crc32 leaves 2 when divided by 4 are held out for measuring and
    never drawn.  The ids are drawn first, so only their texts move.
    """
    usable = labels.where("toxic in (0, 1) and doc_id is not null").where(~is_held_out("doc_id"))
    usable = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    half = [
        usable.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows // 2)
        for y in (0, 1)
    ]
    return docs.select("doc_id", "text").join(F.broadcast(half[0].unionByName(half[1])), "doc_id").select("text", "toxic")


def is_held_out(id_column: str):
    return F.crc32(F.col(id_column).cast("string")) % 4 == 2


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 2000) -> ToxicityModel:
    """Train on at most `sample_rows` labelled texts; more rows hardly change the model."""
    rows = training_rows(docs, labels, sample_rows).toPandas()
    rows = rows.sort_values(["toxic", "text"], kind="stable")  # the same model whatever order the rows came in
    return train(rows["text"].tolist(), rows["toxic"].tolist())


def score_column(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """The score of each row's whole text, from 0 to 1; null and empty texts score 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        start, size, scores = 0, 0, [np.empty(0)]
        for i, text in enumerate(texts):
            size += len(text.as_buffer()) if text.is_valid else 0
            if size >= _CHARACTERS_AT_ONCE or i == len(texts) - 1:
                scores.append(shared.value.scores(texts[start : i + 1].to_pylist()))
                start, size = i + 1, 0
        return pa.array(np.concatenate(scores), pa.float64())

    return run(text.cast("string"))


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Per document: doc_id, score and predicted (1 from `threshold` on).

    Rows with null or repeated ids are scored like any other; other columns
    are ignored.
    """
    scored = docs.select("doc_id", score_column(docs.sparkSession, model, docs["text"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score(docs, model).select("doc_id", is_held_out("doc_id").alias("held_out"), "score", "predicted")
