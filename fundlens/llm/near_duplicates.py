"""Near-duplicate documents by a grouped prefix join on word shingles.

Two texts link when they share at least a given part of their distinct
shingles.  Such texts also share one of their *rarest* shingles, so only
prefixes of the sets, ordered by frequency, need to be joined:

1. every set's lowest hashes, a little more than a third of it, are dealt to
   buckets by hash, where the number of sets that hold each one is counted;
   hashes of one set only can link nothing and are dropped;
2. what is left of a set, rarest first, gives its prefix; most sets have too
   little left to link with anything and end here;
3. sets with the same prefix and size collapse into one group, and groups that
   share a prefix shingle and have compatible sizes form families;
4. families are expanded to their members, whose whole sets are compared
   exactly, in blocks of bounded size.

Frequent passages stand last in the order and therefore hardly ever in a
prefix, and equal texts travel as one set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.blocks import block_pairs, local_components, sized_for_join
from fundlens.llm.shingles import mix, shingle_hashes
from fundlens.operators.graph import connected_components
from fundlens.session import written

_HASH_BYTES = 6
_BUCKET_POSTINGS = 400_000


def _packed(hashes: np.ndarray) -> bytes:
    """Sorted 48-bit hashes as bytes."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // _HASH_BYTES, 8), np.uint8)
    wide[:, :_HASH_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, _HASH_BYTES)
    return wide.view("<u8").ravel().astype(np.uint64)


def set_table(docs: DataFrame, width: int = 5) -> DataFrame:
    """Shingle sets: doc_id, n_shingles, set_id (null if empty) and the sorted hashes, six bytes each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                sizes, keys, sets = [], [], []
                for text in batch.column(1)[first : first + 1000]:
                    hashes = shingle_hashes(text.as_py(), width)
                    sizes.append(len(hashes))
                    keys.append(int(mix(np.array([hashes.sum() ^ np.uint64(len(hashes))]))[0].view(np.int64)) if len(hashes) else None)
                    sets.append(_packed(hashes >> np.uint64(16)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first : first + 1000], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(sets, pa.binary())],
                    ["doc_id", "n_shingles", "set_id", "hashes"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_shingles long, set_id long, hashes binary")


class Similarity:
    """What a Jaccard threshold, in hundredths, demands of sets of a given size."""

    def __init__(self, percent: int):
        self.percent = percent

    def missing(self, n):
        """Elements of a set of n that a linked set may lack, at most."""
        return n * (100 - self.percent) // 100

    def drawn(self, n):
        """Lowest hashes of a set of n that are counted: two linked sets share more than `spare` of these."""
        return np.minimum(self.missing(n) + self.spare(n), n)

    def spare(self, n):
        return n // 8 + 1

    def shared(self, n):
        """Drawn hashes that a set of n shares with any linked set, at least."""
        return self.spare(-(-n * self.percent // 100))


def _deal_postings(sets: DataFrame, similarity: Similarity, buckets: int) -> DataFrame:
    """Drawn hashes of every set with its id and size, packed by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                part = batch.slice(first, 2000).to_pydict()
                distinct = dict(zip(part["set_id"], zip(part["n_shingles"], part["hashes"])))
                drawn = [_unpacked(h[: _HASH_BYTES * int(similarity.drawn(n))]) for n, h in distinct.values()]
                lengths = [len(d) for d in drawn]
                hashes = np.concatenate(drawn)
                ids = np.repeat(np.array(list(distinct), np.int64), lengths)
                sizes = np.repeat(np.array([n for n, _ in distinct.values()], np.int32), lengths)
                bucket = (mix(hashes.copy()) % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                found, begins = np.unique(bucket[order], return_index=True)
                parts = [order[a:b] for a, b in zip(begins, np.append(begins[1:], len(order)))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), *(pa.array([pack(p) for p in parts], pa.binary()) for pack in (lambda p: _packed(hashes[p]), lambda p: ids[p].tobytes(), lambda p: sizes[p].tobytes()))],
                    ["bucket", "hashes", "ids", "sizes"],
                )

    return sets.select("set_id", "n_shingles", "hashes").mapInArrow(run, "bucket int, hashes binary, ids binary, sizes binary")


def _count_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """Hashes of a bucket that several sets hold: set_id, size, hash and the number of those sets."""
    hashes = np.concatenate([_unpacked(h) for h in rows["hashes"]])
    ids = np.frombuffer(b"".join(rows["ids"]), np.int64)
    sizes = np.frombuffer(b"".join(rows["sizes"]), np.int32)
    order = np.lexsort((ids, hashes))
    hashes, ids, sizes = hashes[order], ids[order], sizes[order]
    new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])))
    hashes, ids, sizes = hashes[new], ids[new], sizes[new]
    begins = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    counts = np.diff(np.append(begins, len(hashes)))
    holders = np.repeat(counts, counts)
    several = holders > 1
    return pd.DataFrame({"set_id": ids[several], "size": sizes[several].astype(np.int64), "holders": holders[several], "hash": hashes[several].astype(np.int64)})


def _prefixes(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Sets that may link with others: set_id, size, prefix (their rarest shared hashes) and group_id."""
    postings = sets.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = int(postings * 0.4 / _BUCKET_POSTINGS) + 32
    counted = _deal_postings(sets, similarity, buckets).groupBy("bucket").applyInPandas(_count_bucket, "set_id long, size long, holders long, hash long")
    held = counted.groupBy("set_id", "size").agg(F.collect_list(F.struct("holders", "hash")).alias("held"))
    least = F.floor(F.ceil(F.col("size") * similarity.percent / 100) / 8) + 1
    surplus = (F.size("held") - least + 1).cast("int")
    prefix = F.transform(F.slice(F.array_sort("held"), 1, surplus), lambda h: h["hash"])
    linkable = held.where(surplus > 0).select("set_id", "size", prefix.alias("prefix"))
    return linkable.withColumn("group_id", F.xxhash64("size", "prefix"))


def _families(prefixes: DataFrame, similarity: Similarity) -> DataFrame:
    """group_id and family of groups connected by shared prefix hashes among compatible sizes."""
    groups = prefixes.groupBy("group_id").agg(F.first("size").alias("size"), F.first("prefix").alias("prefix"))
    size_class = F.floor(F.log(F.col("size")) / -np.log(similarity.percent / 100) + 1e-9)
    keys = groups.withColumn("class", F.explode(F.array(size_class, size_class + 1))).select("group_id", "class", F.explode("prefix").alias("hash"))
    least = keys.groupBy("hash", "class").agg(F.min("group_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    edges = keys.join(least, ["hash", "class"]).select(F.col("group_id").alias("src"), F.col("least").alias("dst")).distinct()
    return connected_components(groups.select(F.col("group_id").alias("id")), edges)


def _linked_members(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between the sets of a pair of blocks, as one link from each set to the first of its component."""
    rows = rows.sort_values("set_id", ignore_index=True)
    sizes, n = rows["n_shingles"].to_numpy(), len(rows)
    hashes = np.concatenate([_unpacked(h) for h in rows["hashes"]])
    owner = np.repeat(np.arange(n), rows["hashes"].str.len() // _HASH_BYTES)
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    begins = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    counts = np.diff(np.append(begins, len(hashes)))
    common = np.zeros((n, n), np.float32)
    holders = np.repeat(counts, counts)
    few = (holders > 1) & (holders <= 12)
    rare_hashes, rare_owner = hashes[few], owner[few]
    for step in range(1, 12):  # pairs of owners of a hash that few sets hold
        same = np.flatnonzero(rare_hashes[step:] == rare_hashes[:-step])
        if not len(same):
            break
        pairs, times = np.unique(rare_owner[same] * n + rare_owner[same + step], return_counts=True)
        common.ravel()[pairs] += times
    many = np.flatnonzero(counts > 12)
    for i in range(0, len(many), 2048):  # the others by products of presence matrices
        part = many[i : i + 2048]
        present = np.zeros((n, len(part)), np.float32)
        for column, k in enumerate(part):
            present[owner[begins[k] : begins[k] + counts[k]], column] = 1
        common += present @ present.T
    links = []
    for i in range(0, n, 256):  # a strip at a time, as all members may link with each other
        shared = common[i : i + 256].astype(np.int64)
        x, y = np.nonzero(100 * shared >= percent * (sizes[i : i + 256, None] + sizes - shared))
        upper = x + i < y  # sums are complete above the diagonal only
        strip = local_components(n, x[upper] + i, y[upper])
        linked = np.flatnonzero(strip != np.arange(n))
        links.append((linked, strip[linked]))
    root = local_components(n, *(np.concatenate(c) for c in zip(*links)))
    joined = np.flatnonzero(root != np.arange(n))
    ids = rows["set_id"].to_numpy()
    return pd.DataFrame({"src": ids[joined], "dst": ids[root[joined]]})


def near_duplicate_groups(docs: DataFrame, percent: int = 75, width: int = 5, block_rows: int = 1000) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Texts link when 100 * |common shingles| >= percent * |all shingles| of the
    two.  Null texts and texts without words have no shingles and link with
    nothing, nor do rows without a doc_id, whose component_id is null.  Rows
    with one doc_id are one document of several texts; other columns are ignored.
    """
    similarity = Similarity(percent)
    table = written(set_table(docs, width), "shingle-sets")
    sets = table.where("set_id is not null and doc_id is not null")
    prefixes = written(_prefixes(sets, similarity), "prefixes")
    families = _families(prefixes, similarity).select(F.col("id").alias("group_id"), F.col("component").alias("family"))
    members = prefixes.select("set_id", "group_id").join(families, "group_id")
    sizes = members.groupBy("family").agg(F.count("*").alias("n")).where("n > 1")
    members = members.join(sizes, "family").select("set_id", "family", F.ceil(F.col("n") / block_rows).alias("blocks"))
    holders = sets.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    members = written(members.join(holders, "set_id"), "members")
    full = sets.select("doc_id", "n_shingles", "hashes").join(sized_for_join(members), "doc_id")
    dealt = block_pairs(full.drop("doc_id"), ["family"], "set_id", "blocks")
    links = dealt.groupBy("family", "first", "second").applyInPandas(lambda rows: _linked_members(rows, percent), "src long, dst long")
    links = written(links, "set-links")
    # Components of documents: links between sets, told by the smallest document of each.
    named = links.join(holders.withColumnsRenamed({"set_id": "src", "doc_id": "a"}), "src").join(holders.withColumnsRenamed({"set_id": "dst", "doc_id": "b"}), "dst")
    edges = written(named.select(F.col("a").alias("src"), F.col("b").alias("dst")), "links")
    ends = edges.select(F.col("src").alias("id")).union(edges.select("dst"))
    components = connected_components(ends, edges).withColumnRenamed("id", "first_id")
    labels = holders.withColumnRenamed("doc_id", "first_id").join(components, "first_id", "left")
    labels = labels.select("set_id", F.coalesce("component", "first_id").alias("component_id"))
    return table.select("doc_id", "n_shingles", "set_id").join(labels, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that say nearly the same, each named by its smallest doc_id."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
