"""Repeated passages: every run of `min_words` words that occurs more than once.

Texts are cut into chunks where their content says so.  A gear rolling hash
runs over the words; every window of `min_words` words belongs to the place
inside it where that hash is smallest, and a chunk begins where this place
changes.  Such borders move along with the text, so an insertion changes only
the chunks it touches.  A chunk's digest also covers the words that its last
window reaches, so no passage is lost at a border.

Chunks are then deduplicated by digest.  Chunks cut by the same hash but with
different digests lie at the ends of passages and around edits; their windows
are compared one by one, which finds the passages' true ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.shingles import sequence_hashes, substring_hashes
from fundlens.session import written


def gear_hashes(words: np.ndarray, bits: int) -> np.ndarray:
    """The rolling hash h = (h << bits) + word at every word; words that were shifted out no longer count.

    Doubling the number of words summed up gives all values in a few passes.
    """
    h, reach = words.copy(), 1
    while reach * bits < 64:
        h[reach:] += h[:-reach] << np.uint64(reach * bits)
        reach *= 2
    return h


class Chunks:
    """A text's words, cut into chunks for windows of `size` words; words are runs of bytes other than white space."""

    def __init__(self, text: str, size: int):
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        inside = np.concatenate(([False], data > 32, [False]))
        borders = np.flatnonzero(inside[1:] != inside[:-1])
        self.size, self.starts, self.ends = size, borders[::2], borders[1::2]
        self.count = max(len(self.starts) - size + 1, 0)
        if self.count:
            self.words = substring_hashes(data, self.starts, self.ends)
            bits = -(-64 // ((size + 1) // 2))
            reach = -(-64 // bits)  # the number of words in one hash, at most about half a window
            gear = gear_hashes(self.words, bits)[reach - 1 :]
            cuts = np.lib.stride_tricks.sliding_window_view(gear, size - reach + 1).argmin(axis=1) + np.arange(self.count)
            # The first window of each chunk, and the one behind its last.
            self.first = np.flatnonzero(np.concatenate(([True], cuts[1:] != cuts[:-1])))
            self.behind = np.append(self.first[1:], self.count)
            self.cuts = gear[cuts[self.first]]

    def spans(self, first: np.ndarray, behind: np.ndarray) -> list[np.ndarray]:
        """What the windows from first to behind cover: digest, whether it came before in this text, words and bytes."""
        end = behind + self.size - 1
        digests = sequence_hashes(self.words, first, end).view(np.int64)
        _, earliest, same = np.unique(digests, return_index=True, return_inverse=True)
        return [digests, earliest[same] < np.arange(len(digests)), first, end, self.starts[first], self.ends[end - 1]]


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    """Record batches of doc_id, text_hash and spans; each row has these two and arrays of equal length."""
    held = []

    def batch() -> pa.RecordBatch:
        lengths = [len(columns[0]) for _, _, columns in held]
        keys = [np.repeat(np.array(k, np.int64), lengths) for k in list(zip(*held))[:2]]
        columns = [np.concatenate(c) for c in zip(*(columns for _, _, columns in held))]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(keys + columns, schema)], schema=schema)

    for row in rows:
        held.append(row)
        if len(held) == size:
            yield batch()
            held.clear()
    if held:
        yield batch()


_SPAN = [("digest", pa.int64()), ("again", pa.bool_()), *((name, pa.int32()) for name in ("first_word", "end_word", "start", "end"))]
_SPAN_DDL = "digest long, again boolean, first_word int, end_word int, start int, end int"


def chunk_table(docs: DataFrame, min_words: int) -> DataFrame:
    """The chunks of every text: the hash that cut them, digest and place."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int32()), ("cut", pa.int64()), *_SPAN])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text_hash, text in zip(*(batch.column(i) for i in range(3))):
                    chunks = Chunks(text.as_py(), min_words)
                    if chunks.count:
                        yield doc_id.as_py(), text_hash.as_py(), [chunks.cuts.view(np.int64), *chunks.spans(chunks.first, chunks.behind)]

        return _batches(rows(), schema)

    return docs.select("doc_id", "text_hash", "text").mapInArrow(run, f"doc_id long, text_hash int, cut long, {_SPAN_DDL}")


def window_table(docs: DataFrame, min_words: int) -> DataFrame:
    """Single windows of the texts: those of the chunks that begin at the words listed in `wanted`."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int32()), *_SPAN])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text_hash, text, wanted in zip(*(batch.column(i) for i in range(4))):
                    chunks = Chunks(text.as_py(), min_words)
                    chosen = np.isin(chunks.first, wanted.as_py())
                    first = np.flatnonzero(np.repeat(chosen, chunks.behind - chunks.first))
                    yield doc_id.as_py(), text_hash.as_py(), chunks.spans(first, first + 1)

        return _batches(rows(), schema)

    return docs.select("doc_id", "text_hash", "text", "wanted").mapInArrow(run, f"doc_id long, text_hash int, {_SPAN_DDL}")


def earliest_owners(spans: list[tuple[int, int, int, int, int, bool]]) -> list[tuple[int, int, int, int, bool]]:
    """Split overlapping spans (first word, word behind the end, first byte, end, document, again) where the owner changes.

    A word's owner is the smallest document of its spans.  Gives start, end,
    words, document and again of each piece; again holds if it does for all
    of that document's spans there.
    """
    low, high = min(s[0] for s in spans), max(s[1] for s in spans)
    owner = np.full(high - low + 2, -1, np.int64)
    again = np.zeros(high - low + 2, bool)
    held = np.zeros(high - low + 2, bool)
    starts, ends = {}, {}
    for first, end, start, stop, doc, repeated in sorted(spans, key=lambda s: (-s[4], -s[5])):
        place = slice(first - low + 1, end - low + 1)
        owner[place], again[place], held[place] = doc, repeated, True
        starts[first], ends[end] = start, stop
    borders = np.flatnonzero((owner[1:] != owner[:-1]) | (again[1:] != again[:-1]) | (held[1:] != held[:-1]))
    pieces = []
    for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
        if held[a + 1]:  # a piece may begin where another ends, or end where another begins
            first, end = a + low, b + low
            pieces.append((starts.get(first, ends.get(first)), ends.get(end, starts.get(end)), b - a, int(owner[a + 1]), bool(again[a + 1])))
    return pieces


def _pieces(spans: DataFrame) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("words", pa.int64()), ("first_doc_id", pa.int64()), ("again", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text_hash, held in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                spans = list(zip(*(c.to_pylist() for c in held.values.flatten())))
                rows += [(doc_id, text_hash, *piece) for piece in earliest_owners(spans)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    by_text = spans.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("first_word", "end_word", "start", "end", "first_doc_id", "again")).alias("spans"))
    return by_text.mapInArrow(run, "doc_id long, text_hash int, start int, end int, words long, first_doc_id long, again boolean")


def repeated_passages(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """Passages that occur more than once: doc_id, text_hash, start, end, words, first_doc_id, kept.

    Every run of at least `min_words` words that another document has too, or
    that its own text repeats, is found to its last word; white space between
    words may differ.  start and end are byte offsets in UTF-8.  A passage is
    split where the smallest document that shares the words changes, so a
    piece may be shorter than `min_words`.  Pieces with kept = false may all be
    cut out: one copy of their words stays, in a document with a smaller id or
    further up in the same text.

    Documents without an id or text give no rows.  Texts that share an id are
    one document: what only they have in common is no repeat.  text_hash,
    Spark's hash of the text, tells their rows apart; equal rows count once.

    A chunk found in very many documents is summed up before it is shuffled;
    the sums are written out and joined back under Spark's skew handling, so
    no task gathers it.
    """
    text = F.col("text").cast("string")
    usable = docs.where("doc_id is not null and text <> ''").select(F.col("doc_id").cast("long"), F.hash(text).alias("text_hash"), text.alias("text"))
    chunks = chunk_table(usable, min_words)
    repeated = (F.col("first_doc_id") < F.col("last")) | F.col("inside")
    holders = [F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"), F.max("again").alias("inside")]
    # Equal digests make a chunk a repeat as a whole; chunks that only share the cut may still share windows.
    shared = chunks.groupBy("cut").agg(*holders, F.min("digest").alias("low"), F.max("digest").alias("high"))
    shared = shared.where(repeated | (F.col("low") < F.col("high"))).select("cut", "first_doc_id", F.expr("low = high").alias("same"))
    found = written(chunks.join(written(shared, "repeated-chunks"), "cut").drop("cut", "digest"), "chunks-in-texts")
    wanted = found.where("not same").groupBy(F.col("doc_id").alias("wanted_doc"), F.col("text_hash").alias("wanted_text")).agg(F.collect_list("first_word").alias("wanted"))
    in_text = (F.col("doc_id") == F.col("wanted_doc")) & (F.col("text_hash") == F.col("wanted_text"))
    windows = written(window_table(usable.join(wanted, in_text), min_words), "windows")
    repeats = written(windows.groupBy("digest").agg(*holders).where(repeated).select("digest", "first_doc_id"), "repeated-windows")
    again = F.expr("again and first_doc_id = doc_id").alias("again")
    columns = ["doc_id", "text_hash", "first_word", "end_word", "start", "end", "first_doc_id", again]
    pieces = _pieces(found.where("same").select(columns).union(windows.join(repeats, "digest").select(columns)))
    return pieces.withColumn("kept", (F.col("doc_id") == F.col("first_doc_id")) & ~F.col("again")).drop("again")


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents share with others or repeat themselves, and which copy to keep."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
