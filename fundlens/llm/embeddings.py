"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors with a cosine of at least c lie within a squared distance of
2 - 2c.  After a rotation the dimensions are cut into blocks; in one block at
least, the pair spends no more of that distance than the block's share of the
dimensions.  So each block is range-joined on its own under its share: slabs
along its first coordinate, as wide as the range, meet only themselves and the
next, and inside them the distance within the block picks the candidates.
Every candidate is then checked on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.blocks import block_pairs, local_components
from fundlens.operators.graph import connected_components
from fundlens.session import written

_SLACK = 1e-5
_GRID = 1 << 22  # rotated coordinates are rounded, so that all tasks see the same ones


def _rotated(vectors: np.ndarray, seed: int = 17) -> np.ndarray:
    """Unit vectors in a random orthonormal basis."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    basis, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(vectors.shape[1],) * 2))
    return np.round(unit @ basis * _GRID) / _GRID


def _subspaces(dimensions: int, wanted: int) -> np.ndarray:
    """First dimension of each block."""
    return np.linspace(0, dimensions, min(wanted, dimensions) + 1).astype(int)[:-1]


def _usable(embedding):
    values = F.transform(embedding, lambda v: v.cast("double"))
    finite = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.coalesce(finite & F.exists(values, lambda v: v != 0), F.lit(False))


def _slab_table(vectors: DataFrame, cosine: float, subspaces: int) -> DataFrame:
    """Each distinct vector as bytes with its slab in every subspace, and whether it reaches into the next slab."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                part = batch.take(pa.array(rows))
                values = part.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), size)
                begins = _subspaces(size, subspaces)
                width = np.sqrt((2 - 2 * cosine) * np.diff(np.append(begins, size)) / size) + _SLACK
                along = _rotated(values)[:, begins] / width
                slabs = np.floor(along).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([v.tobytes() for v in values], pa.binary()), pa.array(list(slabs), pa.list_(pa.int32())), pa.array(np.full(len(rows), size), pa.int32())],
                    ["id", "copies", "vector", "slabs", "size"],
                )

    return vectors.select("id", "copies", "embedding").mapInArrow(run, "id long, copies long, vector binary, slabs array<int>, size int")


def _near_pairs(points: np.ndarray, budget: float, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a `left` and a `right` point within a squared distance, each once, in parts of bounded size.

    The medians of a few dimensions cut the points into cells.  Points on
    different sides of some cuts are at least as far apart as both are from
    those cuts, so one of the two is within half the budget of the other's
    cell: each point only looks into cells that near.
    """
    cuts = min(points.shape[1], 8, max(len(points) // 64, 1).bit_length() - 1)
    offsets = points[:, :cuts] - np.median(points[:, :cuts], axis=0)
    above, gaps = offsets > 0, offsets * offsets
    cells = (np.arange(1 << cuts)[:, None] >> np.arange(cuts) & 1).astype(np.float32)
    cell = above @ (1 << np.arange(cuts))
    reached = (gaps * above) @ (1 - cells).T + (gaps * ~above) @ cells.T <= budget / 2
    norms = (points * points).sum(1)
    sides = [(left, right)] if np.array_equal(left, right) else [(left, right), (right, left)]
    for number in range(len(cells)):
        for looking, held in sides:
            a, b = np.flatnonzero(looking & reached[:, number]), np.flatnonzero(held & (cell == number))
            step = 2_000_000 // max(len(b), 1) + 1
            for i in range(0, len(a) if len(b) else 0, step):
                part = a[i : i + step]
                found = np.flatnonzero(norms[part][:, None] + norms[b] - 2 * (points[part] @ points[b].T) <= budget)
                x, y = part[found // len(b)], b[found % len(b)]
                once = (x < y) | ~reached[y, cell[x]]  # points that see each other's cells meet twice
                yield x[once], y[once]


def _linked_in_block(rows: pd.DataFrame, cosine: float, subspaces: int) -> pd.DataFrame:
    """Links of one pair of blocks: per vector the number of linked ones, copies counted, and a linked vector."""
    rows = rows.sort_values("id", ignore_index=True)
    subspace, size = int(rows["subspace"][0]), int(rows["size"][0])
    first, second = int(rows["first"][0]), int(rows["second"][0])
    vectors = np.frombuffer(b"".join(rows["vector"]), np.float64).reshape(len(rows), size)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rotated = _rotated(vectors)
    begins = np.append(_subspaces(size, subspaces), size)
    budgets = (2 - 2 * cosine) * np.diff(begins) / size + _SLACK
    inside = rotated[:, begins[subspace] : begins[subspace + 1]].astype(np.float32)
    home, block, copies = rows["home"].to_numpy(), rows["block"].to_numpy(), rows["copies"].to_numpy()
    counts, pairs = np.zeros(len(rows), np.int64), []
    for x, y in _near_pairs(inside, budgets[subspace] + _SLACK, block == first, block == second):
        kept = home[x] | home[y]
        x, y = x[kept], y[kept]
        for k in range(0, len(x), 50_000):
            p, q = x[k : k + 50_000], y[k : k + 50_000]
            shares = np.add.reduceat((rotated[p] - rotated[q]) ** 2, begins[:-1], axis=1) <= budgets
            links = (shares.argmax(1) == subspace) & shares[:, subspace]  # each pair counts in the first subspace that finds it
            links &= np.einsum("ij,ij->i", unit[p], unit[q]) >= cosine
            p, q = p[links], q[links]
            np.add.at(counts, p, copies[q])
            np.add.at(counts, q, copies[p])
            ends, place = np.unique(np.concatenate((p, q)), return_inverse=True)
            pairs.append((ends, ends[local_components(len(ends), place[: len(p)], place[len(p) :])]))
    root = local_components(len(rows), *(np.concatenate(c) for c in zip(*pairs))) if pairs else np.arange(len(rows))
    linked = counts > 0
    ids = rows["id"].to_numpy()
    return pd.DataFrame({"id": ids[linked], "links": counts[linked], "linked_to": ids[root[linked]]})


def linked_vectors(vectors: DataFrame, cosine: float = 0.95, subspaces: int = 8, block_rows: int = 20_000) -> DataFrame:
    """Per vector: vec_id, n_links, component_id and kept (whether it is the smallest id of its component).

    Two rows link when their cosine, in double precision, is at least
    `cosine`; equal vectors are compared once and counted as often as they
    occur.  Null, empty and zero vectors and those with null or non-finite
    values link with nothing, nor do vectors of different lengths.  vec_id is
    taken to be unique; rows without one link with nothing and are kept.
    """
    spark = vectors.sparkSession
    every_row = vectors.select(F.col("vec_id").cast("long"), "embedding")
    rows = every_row.where("vec_id is not null")
    usable = rows.where(_usable(F.col("embedding")))
    distinct = usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    table = written(_slab_table(distinct, cosine, subspaces), "vector-slabs")
    slabs = table.select("id", "copies", "vector", "size", F.posexplode("slabs").alias("subspace", "own"))
    slabs = slabs.withColumn("slab", F.explode(F.array(F.col("own"), F.col("own") + 1))).withColumn("home", F.col("slab") == F.col("own")).drop("own")
    sizes = slabs.groupBy("size", "subspace", "slab").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    # One row per slab: a unit vector's coordinates lie between -1 and 1, so their number has a bound.
    dealt = block_pairs(slabs.join(F.broadcast(sizes), ["size", "subspace", "slab"]), ["subspace", "slab"], "id", "blocks")
    links = dealt.groupBy("size", "subspace", "slab", "first", "second").applyInPandas(
        lambda group: _linked_in_block(group, cosine, subspaces), "id long, links long, linked_to long"
    )
    links = written(links, "vector-links")
    components = connected_components(links.select("id"), links.select(F.col("id").alias("src"), F.col("linked_to").alias("dst")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = distinct.join(counts, "id", "left").join(components, "id", "left").select("embedding", "id", "copies", "links", "component")
    return (
        rows.join(groups.where("copies > 1 or links > 0"), "embedding", "left")
        .select(
            "vec_id",
            F.coalesce(F.col("links") + F.col("copies") - 1, F.col("copies") - 1, F.lit(0)).alias("n_links"),
            F.coalesce("component", "id", "vec_id").alias("component_id"),
        )
        .unionByName(every_row.where("vec_id is null").select("vec_id", F.lit(0).alias("n_links"), F.col("vec_id").alias("component_id")))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings and the vector to keep of each."""
    return linked_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
