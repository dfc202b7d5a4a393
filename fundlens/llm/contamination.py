"""Benchmark passages in documents, found by embedding edit distance into Hamming distance.

A random walk over a word sequence (Chakraborty, Goldenberg and Koucky) copies
the current word and moves on or stays by a coin that depends on the step and
the word.  Two sequences a few edits apart soon walk in step again, so their
walks differ in few places.  Sampling places of the walk as keys then finds
close sequences with a probability that repetition raises to the wanted
recall, and an exact edit distance decides on each candidate.
"""

from __future__ import annotations

import dataclasses
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.shingles import mix, substring_hashes

_FEWEST_WORDS = 5  # shorter items are looked for word for word
_WORD_BYTE = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of a text's words: runs of letters and digits, with A-Z lower-cased.

    In scripts written without spaces (Chinese, Japanese, Thai, Lao) every character is a word.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    inside = np.concatenate(([False], _WORD_BYTE[data], [False]))
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # First bytes of the three that encode such a character.
    alone = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
    south = np.flatnonzero(data[:-1] == 0xE0)
    alone = np.concatenate((alone, south[(data[south + 1] >= 0xB8) & (data[south + 1] <= 0xBB)]))
    if len(alone):
        begins[alone] = True
        begins[alone + 3] = inside[alone + 4]
        ends |= begins & inside[:-1]
    return substring_hashes(data, np.flatnonzero(begins), np.flatnonzero(ends)) if begins.any() else np.empty(0, np.uint64)


def edit_distance(a: np.ndarray, b: np.ndarray) -> int:
    """Insertions, deletions and replacements of words that turn a into the beginning of b closest to it."""
    steps = np.arange(len(b) + 1)
    row = steps.copy()
    for i, word in enumerate(a, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (b != word))
        row = np.minimum.accumulate(np.concatenate(([i], best)) - steps) + steps
    return int(row.min())


def _window_size(words: int) -> int:
    """Windows come in a few sizes, each half as long again: the largest that the item fills, or a short item itself."""
    if words < _FEWEST_WORDS:
        return words
    size = _FEWEST_WORDS
    while size * 3 // 2 <= words:
        size = size * 3 // 2
    return size


@dataclasses.dataclass
class BenchmarkIndex:
    """Keys of all items for every repetition of the walk, and what is needed to check candidates.

    An item is keyed by a window at its beginning.  A key holds `sampled`
    places of a walk; with a share p of places left alone by the edits, one of
    `repetitions` keys agrees with probability 1 - (1 - p**sampled)**repetitions.
    Edits in a fifth of the words leave about half of the places alone, which
    gives 0.98.
    """

    item_ids: list[int]
    items: list[np.ndarray]
    tolerance: float = 0.2
    repetitions: int = 32
    sampled: int = 3
    seed: int = 11

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        self.pairs = np.unique(np.concatenate([np.empty(0, np.uint64), *(_pairs(i) for i in self.items)]))
        sizes = np.array([_window_size(len(i)) for i in self.items], int)
        self.windows, self.short = {}, {}
        for n in np.unique(sizes).tolist():
            if n < _FEWEST_WORDS:
                numbers = np.flatnonzero(sizes == n)
                keys = np.stack([self.items[i] for i in numbers]) @ _odd_numbers(n)
                order = np.argsort(keys)
                self.short[n] = keys[order], numbers[order]
                continue
            walk = 3 * n // 2
            places = np.sort([rng.choice(walk, self.sampled, replace=False) for _ in range(self.repetitions)], axis=1)
            coins = rng.integers(1, 1 << 63, (self.repetitions, walk), dtype=np.uint64) | np.uint64(1)
            numbers = np.flatnonzero(sizes == n)
            keys = self._walk_keys(np.stack([self.items[i][:n] for i in numbers]), places, coins)
            order = np.argsort(keys, axis=1)
            edits = int(self.tolerance * max(len(self.items[i]) for i in numbers))
            self.windows[n] = places, coins, np.take_along_axis(keys, order, 1), numbers[order], edits

    def _walk_keys(self, windows: np.ndarray, places: np.ndarray, coins: np.ndarray) -> np.ndarray:
        """One key per repetition and window: a hash of the sampled places of its walk."""
        count, n = windows.shape
        rows = np.arange(count)
        keys = np.zeros((len(places), count), np.uint64)
        padded = np.concatenate([windows, np.zeros((count, 1), np.uint64)], axis=1)
        for key, wanted, coin in zip(keys, places, coins):
            at = np.zeros(count, np.int64)
            for step in range(wanted[-1] + 1):
                word = padded[rows, at]
                if step in wanted:
                    key[:] = mix(key * np.uint64(31) + word)
                at = np.minimum(at + ((word * coin[step]) >> np.uint64(63)).astype(np.int64), n)
        return keys

    def _short_items(self, words: np.ndarray, begins: np.ndarray) -> set[tuple[int, int]]:
        """First place of each short item in each text: (word, item number)."""
        places = set()
        for n, (keys, numbers) in self.short.items():
            windows = sum(words[k : len(words) - n + 1 + k] * odd for k, odd in enumerate(_odd_numbers(n)))
            at = np.flatnonzero(_among(windows, keys))
            _, first = np.unique(np.stack([np.searchsorted(begins, at, "right").astype(np.uint64), windows[at]]), axis=1, return_index=True)
            for start in at[first].tolist():
                same = slice(np.searchsorted(keys, windows[start], "left"), np.searchsorted(keys, windows[start], "right"))
                places.update((start, int(i)) for i in numbers[same])
        return places

    def find(self, texts: list[np.ndarray]) -> dict[tuple[int, int], tuple[int, int]]:
        """Items within the tolerance in texts given as word hashes: (text, item number) -> (distance, first word).

        An edit breaks two pairs of neighbouring words at most, so a window
        with e edits keeps all but 2e of its pairs; windows with fewer pairs
        from the benchmark are passed over, and equal windows are looked up once.
        """
        found: dict[tuple[int, int], tuple[int, int]] = {}
        if not self.items or not sum(map(len, texts)):
            return found
        gap = np.zeros(max([*self.windows, *self.short]), np.uint64)
        words = np.concatenate([part for text in texts for part in (text, gap)])
        begins = np.cumsum([0] + [len(t) + len(gap) for t in texts])
        candidates = self._short_items(words, begins)
        known = np.concatenate(([0], np.cumsum(_among(_pairs(words), self.pairs))))
        for n, (places, coins, keys, numbers, edits) in self.windows.items():
            starts = np.flatnonzero(known[n - 1 :] - known[: len(known) - n + 1] >= max(n - 1 - 2 * edits, 1))
            if not len(starts):
                continue
            windows = words[starts[:, None] + np.arange(n)]
            _, first, same = np.unique(windows @ _odd_numbers(n), return_index=True, return_inverse=True)
            by_window = np.argsort(same, kind="stable")
            borders = np.searchsorted(same[by_window], np.arange(len(first) + 1))
            for wanted, sorted_keys, number in zip(self._walk_keys(windows[first], places, coins), keys, numbers):
                low, high = np.searchsorted(sorted_keys, wanted, "left"), np.searchsorted(sorted_keys, wanted, "right")
                for row in np.flatnonzero(low < high):
                    at = starts[by_window[borders[row] : borders[row + 1]]].tolist()
                    candidates.update((start, int(i)) for i in number[low[row] : high[row]] for start in at)
        for start, number in sorted(candidates):
            text = int(np.searchsorted(begins, start, "right")) - 1
            item = self.items[number]
            allowed = int(self.tolerance * len(item))
            best = found.get((text, number), (allowed + 1, 0))
            passage = words[start : min(start + len(item) + allowed, begins[text + 1] - len(gap))]
            if best[0] and np.isin(item, passage).sum() >= len(item) - allowed:
                distance = edit_distance(item, passage)
                if distance < best[0]:
                    found[text, number] = distance, int(start - begins[text])
        return found


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _pairs(words: np.ndarray) -> np.ndarray:
    """Hashes of neighbouring words."""
    return words[:-1] * np.uint64(3) + words[1:] * np.uint64(5)


def _odd_numbers(n: int) -> np.ndarray:
    return np.random.default_rng(n).integers(0, 1 << 63, n, dtype=np.uint64) | np.uint64(1)


def build_index(benchmark: DataFrame, max_bytes: int = 16_000_000, **options) -> list[Broadcast]:
    """Index the items of a benchmark; items without an id or words are left out.

    An index goes to every task that uses it, so a large benchmark is indexed
    in parts of at most `max_bytes` of text, or one item.  Only one part at a
    time is held here.
    """
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct().orderBy("item_id", "text")
    share = benchmark.sparkSession.sparkContext.broadcast
    parts, ids, items, size = [], [], [], 0
    for row in rows.toLocalIterator():
        words, length = word_hashes(row["text"]), len(row["text"].encode("utf-8", "surrogatepass"))
        if not len(words):
            continue
        if items and size + length > max_bytes:
            parts.append(share(BenchmarkIndex(ids, items, **options)))
            ids, items, size = [], [], 0
        ids.append(row["item_id"])
        items.append(words)
        size += length
    if items or not parts:
        parts.append(share(BenchmarkIndex(ids, items, **options)))
    return parts


def find_items(docs: DataFrame, index: list[Broadcast]) -> DataFrame:
    """Benchmark items in documents: doc_id, item_id, distance in words, first word, item_words.

    One row per document and item, at its closest place.  Items of fewer than
    five words must occur word for word; longer ones may have edits.
    Documents without an id, text or item have no rows, rows with the same
    id are searched one by one, and other columns are ignored.  All documents
    are searched for each part of the index.
    """
    usable = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return functools.reduce(DataFrame.union, [_find_part(usable, part) for part in index])


def _find_part(usable: DataFrame, shared: Broadcast) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                ids, texts = (batch.column(c)[first : first + 1000] for c in (0, 1))
                found = index.find([word_hashes(t.as_py()) for t in texts])
                rows = [(ids[t].as_py(), index.item_ids[i], distance, start, len(index.items[i])) for (t, i), (distance, start) in found.items()]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "item_id", "distance", "first_word", "item_words"])

    return usable.mapInArrow(run, "doc_id long, item_id long, distance long, first_word long, item_words long")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with a few edits."""
    index = build_index(spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return find_items(spark.read.parquet(f"{data_dir}/documents.parquet"), index)
