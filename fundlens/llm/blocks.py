"""Comparing all members of groups of any size in blocks of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


_BROADCAST_ROWS = 500_000


def sized_for_join(narrow: DataFrame) -> DataFrame:
    """Mark a written table of a few numbers per row for broadcast if it has few rows.

    Spark would otherwise judge by its own threshold and might shuffle whole
    texts to meet a small list of ids.  Larger tables are left to Spark.
    """
    return F.broadcast(narrow) if narrow.count() <= _BROADCAST_ROWS else narrow


def send_small_batches(spark: SparkSession, rows: int = 500) -> None:
    """From now on, let the session send at most `rows` rows at once to Python.

    Whole texts are large rows: with Spark's usual 10,000 of them at once, most
    of a worker's memory would be batches on their way in and out.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def block_pairs(rows: DataFrame, group: list[str], id_column: str, blocks: str) -> DataFrame:
    """Deal the rows of each group to pairs of blocks, so that any two rows meet in one pair.

    `blocks` is the column with the number of blocks of a row's group.  Adds
    `block` (the row's own), `first` and `second`; group by these and the group's columns.
    """
    dealt = rows.withColumn("block", F.pmod(F.xxhash64(id_column), F.col(blocks)).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col(blocks).cast("int") - 1)))
    return dealt.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}).drop("other")


def local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest position in each position's component, for links between positions."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        changed = (root[left] != low) | (root[right] != low)
        if not changed.any():
            return root
        before = root.copy()
        np.minimum.at(root, before[left], low)
        np.minimum.at(root, before[right], low)
        while (root != root[root]).any():
            root = root[root]
