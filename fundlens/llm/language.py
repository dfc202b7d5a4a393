"""Language identification with a string kernel.

Two texts are as similar as the character n-grams that occur in both (a
blended spectrum: lengths one to four; presence, not counts), normalised by
how many each has.  A few hundred landmark texts span the kernel's feature
space (Nystroem), and one ridge regression per language against the rest is
solved there.

The kernel is a scalar product, so landmarks, whitening and regressions fold
into one matrix from n-grams to languages, and a batch of texts is scored by a
sparse matrix product.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LONGEST = 4
_BUCKETS = 1 << 16
_FACTOR = np.uint32(0x9E3779B1)
_LETTER = regex.compile(r"\p{L}")
UNDETERMINED = "und"


def spectrum(text: str) -> np.ndarray:
    """The distinct character n-grams of a lower-cased text, as bucket numbers."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    present = np.zeros(_BUCKETS, bool)
    h = np.zeros(len(codes), np.uint32)
    for n in range(1, min(_LONGEST, len(codes)) + 1):
        h = (h[: len(codes) - n + 1] + codes[n - 1 :]) * _FACTOR
        h ^= h >> np.uint32(15)
        present[h >> np.uint32(16)] = True
    return np.flatnonzero(present)


def _dense(spectra: list[np.ndarray]) -> np.ndarray:
    """Unit vectors of n-gram presence, one row per text."""
    rows = np.zeros((len(spectra), _BUCKETS), np.float32)
    for row, grams in zip(rows, spectra):
        row[grams] = 1 / np.sqrt(max(len(grams), 1))
    return rows


@dataclasses.dataclass
class LanguageModel:
    """Weights of each n-gram for each language."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each whole text and its share among all; `und` without letters."""
        spectra = [spectrum(t) if t and _LETTER.search(t) else None for t in texts]
        known = [s for s in spectra if s is not None]
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        if known and self.languages:
            sizes = np.array([len(s) for s in known])
            margins = np.add.reduceat(self.weights[np.concatenate(known)], np.cumsum(sizes) - sizes, axis=0) / np.sqrt(sizes)[:, None]
            odds = np.exp(4 * (margins - margins.max(1, keepdims=True)))
            best, share = margins.argmax(1), 1 / odds.sum(1)
            for place, k, p in zip((i for i, s in enumerate(spectra) if s is not None), best, share):
                names[place], scores[place] = self.languages[k], float(p)
        return names, scores


def train(texts: list[str], languages: list[str], landmarks: int = 256, ridge: float = 1e-3, seed: int = 3) -> LanguageModel:
    """Nystroem features of the texts, then one kernel ridge regression per language against the rest."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((_BUCKETS, 0), np.float32))
    spectra = [spectrum(t) for t in texts]
    order = np.random.default_rng(seed).permutation(len(texts))[:landmarks]
    marks = _dense([spectra[i] for i in order])
    values, axes = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    whiten = axes[:, kept] / np.sqrt(values[kept])
    features = np.concatenate([_dense(spectra[i : i + 256]) @ marks.T for i in range(0, len(texts), 256)]) @ whiten
    target = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    solved = np.linalg.solve(features.T @ features + ridge * len(texts) * np.eye(kept.sum()), features.T @ target)
    return LanguageModel(names, (marks.T @ (whiten @ solved)).astype(np.float32))


def is_held_out(id_column: str):
    return F.crc32(F.col(id_column).cast("string")) % 3 == 1


def fit(docs: DataFrame, sample_rows: int = 3000) -> LanguageModel:
    """Train on at most `sample_rows` texts with a known language, drawn by a hash of the id.

    Ids whose crc32 leaves 1 when divided by 3 are held out for measuring and
    never drawn.  The ids are drawn first, so only their texts move.
    """
    usable = docs.where("doc_id is not null and lang is not null and text is not null").where(~is_held_out("doc_id"))
    drawn = usable.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).distinct()
    rows = usable.join(F.broadcast(drawn), "doc_id").select("text", "lang").toPandas().sort_values(["lang", "text"])
    rows = rows[rows["text"].map(lambda t: bool(_LETTER.search(t)))]
    return train(rows["text"].tolist(), rows["lang"].tolist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: doc_id, lang_pred and score.

    Null texts and texts without letters get `und` and a score of 0.  Null or
    repeated ids keep their rows; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for start in range(0, batch.num_rows, 200):
                name, score = shared.value.predict(batch.column(1)[start : start + 200].to_pylist())
                names += name
                scores += score
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model learnt from the documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return identify(docs, fit(docs)).select("doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score")
