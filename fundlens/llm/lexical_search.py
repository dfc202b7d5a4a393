"""Ranked search for many questions at once, through successive owners of terms.

Documents are indexed in blocks.  The questions, called items, travel in
bundles: for every block a bundle carries a sparse accumulator, the scores so
far of the block's documents, from one owner of terms to the next.  Each owner
adds what its terms contribute, in whole numbers, so no order of adding
changes a score.  The rarest terms come first.  A document is dropped from an
accumulator only once no later term could still bring it among the best of its
block, so the result is exact while common terms add few new documents.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.session import written

# A term is a run of these bytes of a UTF-8 text: letters, digits and everything beyond ASCII.
_TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()

BLOCK_DOCUMENTS = 4096
_BLOCK_WORDS = 4_000_000
_PIECE_BYTES = 1 << 20


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a bounded number at a time."""
    plain, start = text.translate(_TERM_BYTES), 0
    while start < len(plain):
        end = plain.find(b" ", start + _PIECE_BYTES)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


@dataclass
class _Questions:
    """Items with a vocabulary of all their terms; `bundles` holds (first, last + 1) of at most 256 items each."""

    ids: list
    terms: list[np.ndarray]
    vocabulary: dict[bytes, int]
    weights: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    owners: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    @property
    def bundles(self) -> list[tuple[int, int]]:
        return [(i, min(i + 256, len(self.ids))) for i in range(0, len(self.ids), 256)]

    def holders(self, bundle: int) -> dict[int, np.ndarray]:
        """For every term of a bundle, its items, numbered within the bundle."""
        first, last = self.bundles[bundle]
        terms = np.concatenate([np.empty(0, np.int64), *self.terms[first:last]])
        items = np.repeat(np.arange(last - first), [len(t) for t in self.terms[first:last]])
        order = np.argsort(terms, kind="stable")
        distinct, starts = np.unique(terms[order], return_index=True)
        return dict(zip(distinct.tolist(), np.split(items[order], starts[1:])))

    def still_to_come(self, bundle: int, owner: int) -> np.ndarray:
        """More than the owners after this one can add to each item's scores; a term adds less than 10**6 times its weight."""
        first, last = self.bundles[bundle]
        return np.array([self.weights[t][self.owners[t] > owner].sum() * 10**6 for t in self.terms[first:last]], np.int64)


def _read_questions(items: DataFrame, max_bytes: int) -> Iterator[_Questions]:
    """The items in parts of at most `max_bytes` of text, or one item; only one part at a time is held here."""
    ids, terms, vocabulary, size = [], [], {}, 0
    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    for row in rows.toLocalIterator():
        text = bytes(row["text"] or b"")
        if ids and size + len(text) > max_bytes:
            yield _Questions(ids, terms, vocabulary)
            ids, terms, vocabulary, size = [], [], {}, 0
        ids.append(row["item_id"])
        terms.append(np.array(sorted({vocabulary.setdefault(t, len(vocabulary)) for piece in _pieces(text) for t in piece}), np.int64))
        size += len(text)
    if ids:
        yield _Questions(ids, terms, vocabulary)


_INDEX = "block long, documents long, total_terms long, doc_ids binary, lengths binary, terms binary, places binary, counts binary, held array<long>, holders array<long>"


def _index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Blocks of documents with the occurrences of the vocabulary's terms, ordered by term.

    `held` and `holders` say in how many of the block's documents a term occurs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, block = shared.value.get, TaskContext.get().partitionId() << 32
        ids, lengths, found, words, unmerged = [], [], [], 0, 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            """Distinct (term, document) keys and how often each occurs."""
            keys = np.concatenate([np.empty(0, np.int64), *(k for k, _ in found)])
            counts = np.concatenate([np.empty(0, np.int64), *(np.ones(len(k), np.int64) if c is None else c for k, c in found)])
            order = np.argsort(keys, kind="stable")
            distinct, starts = np.unique(keys[order], return_index=True)
            return distinct, np.add.reduceat(counts[order], starts) if len(keys) else counts

        def finished() -> pa.RecordBatch:
            keys, counts = merged()
            terms, places = keys // BLOCK_DOCUMENTS, keys % BLOCK_DOCUMENTS
            held, holders = np.unique(terms, return_counts=True)
            sizes = np.array(lengths, np.int64)
            values = [block, int((sizes > 0).sum()), int(sizes.sum()), np.array(ids, np.int64).tobytes(), sizes.tobytes(),
                      terms.astype(np.int32).tobytes(), places.astype(np.int16).tobytes(), counts.tobytes(), held, holders]
            types = [pa.int64()] * 3 + [pa.binary()] * 5 + [pa.list_(pa.int64())] * 2
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], [c.split()[0] for c in _INDEX.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                size = 0
                for piece in _pieces(text.as_py() or b""):
                    known = np.fromiter(map(find, piece, repeat(-1)), np.int64, len(piece))
                    found.append((known[known >= 0] * BLOCK_DOCUMENTS + len(ids), None))
                    size += len(piece)
                    words, unmerged = words + len(piece), unmerged + len(piece)
                    if unmerged > _BLOCK_WORDS:
                        found, unmerged = [merged()], 0
                ids.append(doc_id.as_py())
                lengths.append(size)
                if len(ids) == BLOCK_DOCUMENTS or words > _BLOCK_WORDS:
                    yield finished()
                    block, ids, lengths, found, words, unmerged = block + 1, [], [], [], 0, 0
        if ids:
            yield finished()

    usable = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return written(usable.mapInArrow(run, _INDEX), "search-index")


_BUNDLE = "bundle int, block long, doc_ids binary, items binary, places binary, scores binary"


def _rank_part(docs: DataFrame, questions: _Questions, best: int, owners: int) -> DataFrame:
    """The best documents of every block for every item: item (its number), item_id, doc_id and score."""
    index = _index(docs, questions.vocabulary)
    documents, total = index.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("total_terms"), F.lit(0))).first()
    spread = index.select(F.explode(F.arrays_zip("held", "holders")).alias("t")).groupBy("t.held").agg(F.sum("t.holders").alias("n"))
    weights = np.zeros(len(questions.vocabulary), np.int64)
    for term, n in spread.collect():  # at most one row per term of this part's items
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
    questions.weights = weights
    questions.owners = np.empty(len(weights), np.int64)
    questions.owners[np.argsort(-weights, kind="stable")] = np.arange(len(weights)) * owners // max(len(weights), 1)
    questions.vocabulary = {}
    shared = docs.sparkSession.sparkContext.broadcast(questions)

    def owned_by(owner: int):
        """What the owner's terms contribute: per bundle and block the terms, documents and contributions."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            q = shared.value
            wanted = [np.isin(np.arange(len(q.weights)), np.concatenate(q.terms[a:b])) & (q.owners == owner) & (q.weights > 0) for a, b in q.bundles]
            for batch in batches:
                for row in batch.to_pylist():
                    terms, places = np.frombuffer(row["terms"], np.int32), np.frombuffer(row["places"], np.int16)
                    often, lengths = np.frombuffer(row["counts"], np.int64), np.frombuffer(row["lengths"], np.int64)
                    length_factor = 100 - 90 + (90 * lengths * documents) // max(total, 1)
                    for bundle, mask in enumerate(wanted):
                        at = np.flatnonzero(mask[terms])
                        tf = often[at]
                        added = q.weights[terms[at]] * ((1_000_000_000 * tf) // (1000 * tf + 8 * length_factor[places[at]]))
                        columns = [[bundle], [row["block"]], [terms[at].tobytes()], [places[at].tobytes()], [added.tobytes()]]
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int32(), pa.int64()] + [pa.binary()] * 3)],
                                                         ["bundle", "block", "terms", "places", "added"])
        return run

    def add_terms(owner: int):
        """Add an owner's contributions to a bundle's accumulator for one block."""
        def run(bundles: pa.Table, postings: pa.Table) -> pa.Table:
            q, row, new = shared.value, bundles.to_pylist()[0], postings.to_pylist()[0]
            holders, to_come = q.holders(row["bundle"]), q.still_to_come(row["bundle"], owner)
            scores = np.zeros((len(to_come), len(row["doc_ids"]) // 8), np.int64)
            scores[np.frombuffer(row["items"], np.int16), np.frombuffer(row["places"], np.int16)] = np.frombuffer(row["scores"], np.int64)
            terms, places, added = np.frombuffer(new["terms"], np.int32), np.frombuffer(new["places"], np.int16), np.frombuffer(new["added"], np.int64)
            distinct, starts = np.unique(terms, return_index=True)
            for term, start, end in zip(distinct.tolist(), starts, [*starts[1:], len(terms)]):
                scores[np.ix_(holders[term], places[start:end])] += added[start:end]
            enough = np.partition(scores, -best, axis=1)[:, -best] if scores.shape[1] >= best else np.zeros(len(scores), np.int64)
            items, kept = np.nonzero((scores > 0) & (scores + to_come[:, None] >= enough[:, None]))
            row |= {"items": items.astype(np.int16).tobytes(), "places": kept.astype(np.int16).tobytes(), "scores": scores[items, kept].tobytes()}
            return pa.Table.from_pylist([row], bundles.schema)
        return run

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents of each finished bundle and block."""
        q = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                items, scores = np.frombuffer(row["items"], np.int16).astype(np.int64), np.frombuffer(row["scores"], np.int64)
                docs = np.frombuffer(row["doc_ids"], np.int64)[np.frombuffer(row["places"], np.int16)]
                order = np.lexsort((docs, -scores, items))
                starts = np.searchsorted(items[order], np.arange(256))
                top = order[np.arange(len(order)) - starts[items[order]] < best]
                numbers = items[top] + q.bundles[row["bundle"]][0]
                yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array([q.ids[i] for i in numbers], pa.int64()), pa.array(docs[top]), pa.array(scores[top])],
                                                 ["item", "item_id", "doc_id", "score"])

    key = ["bundle", "block"]
    empty = F.lit(b"")
    bundles = index.select(F.explode(F.sequence(F.lit(0), F.lit(len(questions.bundles) - 1))).alias("bundle"), "block", "doc_ids",
                           empty.alias("items"), empty.alias("places"), empty.alias("scores"))
    for owner in range(owners):
        postings = index.mapInArrow(owned_by(owner), "bundle int, block long, terms binary, places binary, added binary")
        bundles = bundles.groupBy(*key).cogroup(postings.groupBy(*key)).applyInArrow(add_terms(owner), _BUNDLE)
    return bundles.mapInArrow(select, "item long, item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, best: int = 10, owners: int = 4, max_bytes: int = 16_000_000) -> DataFrame:
    """The `best` documents for every item: item_id, rank (from 1), doc_id and score.

    Takes doc_id and text, and item_id and text.  Terms are runs of letters,
    digits and characters beyond ASCII, with A-Z lower-cased.  An item's score
    for a document sums, over the item's distinct terms, the term's weight
    (higher for rare terms) times a share that grows with its occurrences and
    falls with the document's length.  Only scores above 0 are returned, equal
    ones by ascending doc_id.  Documents without a doc_id are left out
    altogether, repeated ones are documents of their own, and a null text has
    no terms.  Every row of `items` is an item, also a repeated one.

    Items go to every task, so many of them are searched in parts of at most
    `max_bytes` of text, each with a pass over the documents.
    """
    place = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    parts = [_rank_part(docs, part, best, owners).withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= best)
             for part in _read_questions(items, max_bytes)]
    if not parts:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return functools.reduce(DataFrame.union, parts).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
