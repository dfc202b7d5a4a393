"""Ranked search against scores worked out document by document, on made-up texts with ties, gaps and long texts."""

import math
import random
import re
from collections import Counter

import pytest

from fundlens.llm.lexical_search import search

DOCS = "doc_id long, text string, item_id string, score string"
ITEMS = "item_id long, text string, doc_id int"


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return Counter("".join(c.lower() if c.isascii() else c for c in t) for t in found)


def plain_search(docs, items, best=10):
    counted = [(doc_id, terms(text)) for doc_id, text, *_ in docs if doc_id is not None]
    documents, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    rows = []
    for item_id, text, *_ in items:
        scores = []
        for doc_id, counts in counted:
            m = 100 - 90 + (90 * counts.total() * documents) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1))) * ((10**9 * counts[t]) // (1000 * counts[t] + 8 * m))
                        for t in terms(text) if counts[t])
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return rows


def made_up_docs(seed, n):
    """Texts over a few hundred made-up words, some very common, with copies, accents and odd separators."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["Été", "ÉTÉ", "数据", "A", "a", " x"]
    texts = [draw.choice([" ", "_", "\x00", "\n"]).join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=draw.randrange(1, 80))) for _ in range(n)]
    texts[5:30] = [texts[4]] * 25
    return [(i * 7 % 1009, text, None, "x") for i, text in enumerate(texts)] + [(5000, None, None, None), (5001, "", None, None), (5001, texts[4], None, None), (None, texts[4], None, None)]


@pytest.mark.parametrize("partitions,max_bytes", [(1, 16_000_000), (7, 300)])
def test_matches_plain_scores(spark, partitions, max_bytes):
    docs = made_up_docs(1, 400)
    items = [(i, text, 1) for i, (_, text, *_) in enumerate(made_up_docs(2, 12))] + [(3, "w1 w1 W2", 1), (90, None, 1), (91, "unheard of", 1), (None, "w5", 1)]
    found = search(spark.createDataFrame(docs, DOCS).repartition(partitions), spark.createDataFrame(items, ITEMS), max_bytes=max_bytes)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_search(docs, items), key=str)


def test_long_text_and_many_items(spark):
    docs = [(1, "needle " + "hay " * 4_200_000 + "needle", None, None), (2, "needle in hay", None, None), (3, "nothing", None, None)]
    items = [(i, "needle" if i % 2 else "Hay!", None) for i in range(300)]
    found = search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    expected = {i % 2: [row[1:] for row in plain_search(docs, [items[i]])] for i in range(2)}
    assert sorted(map(tuple, found.collect())) == [(i, *row) for i in range(300) for row in expected[i % 2]]


def test_empty_tables(spark):
    no_docs, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert search(no_docs, spark.createDataFrame([(1, "a", 1)], ITEMS)).collect() == []
    assert search(spark.createDataFrame([(1, "a", None, None)], DOCS), no_items).collect() == []
