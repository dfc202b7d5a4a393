"""The prefix trie of many conversations, for sharing the work on common openings.

Every distinct beginning of a conversation is a node.  Nodes are named by
hashes of their turns, and both passes over the trie follow the recursive
layout of van Emde Boas: a sequence is cut at half its depth, the prefix
above the cut gets a name, and the lower half hangs under that name.

* Downwards, spans of turns are joined in pairs until one span is left per
  conversation; on the way back every lower half learns the name of the prefix
  above it.  All conversations and all spans of a level are cut in the same step.
* Upwards, the totals of the lower forests are grafted on the paths above
  their cuts, for spans of 1, 2, 4 ... turns.

The number of steps grows with the logarithm of the longest conversation, and
no conversation and no node's members are ever gathered in one task.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.session import written

WORDS = r"[^\x20\x09-\x0D]+"
_NAME = ["name_a", "name_b"]


def numbered_turns(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The turns of every conversation with their place in it, and the length of every conversation.

    Takes conv_id, turn, role and text.  Turns are ordered by `turn`, null
    first, and equal ones by role and text; a null role or text counts as
    empty, and rows without a conv_id are left out.  Turns: conv_id, at (from
    0), token_a, token_b (two hashes of role and text) and words.  Lengths: conv_id, turns.
    """
    known = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    order = ["conv_id", "turn", "role", "text"]
    # Sorted as a whole, so that even one very long conversation is numbered by many tasks.
    placed = written(known.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"),
        F.xxhash64("role", "text").alias("token_a"), F.xxhash64(F.lit(1), "text", "role").alias("token_b"),
        F.regexp_count("text", F.lit(WORDS)).cast("long").alias("words")), "turns")
    parts = placed.groupBy("conv_id", "part").agg(F.count("*").alias("turns"), F.min("row").alias("first"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("turns").over(earlier), F.lit(0)))
    turns = placed.join(parts.drop("turns"), ["conv_id", "part"]).select(
        "conv_id", (F.col("before") + F.col("row") - F.col("first")).alias("at"), "token_a", "token_b", "words")
    return turns, parts.groupBy("conv_id").agg(F.sum("turns").alias("turns"))


def with_shared_openings(turns: DataFrame, lengths: DataFrame, every: int = 20, opening: int = 4) -> tuple[DataFrame, DataFrame]:
    """Let neighbouring conversations begin alike, as conversations from one template do.

    Conversation c takes its first h turns from conversation c - c % every (as
    many as that has) in place of its own first h, with h = crc32(c) % opening.
    Takes and returns turns and lengths as `numbered_turns` gives them.
    """
    conversations = lengths.select(
        "conv_id", "turns", (F.col("conv_id") - F.col("conv_id") % every).alias("source"),
        (F.crc32(F.col("conv_id").cast("string")) % opening).alias("replaced"))
    sources = lengths.where(F.col("conv_id") % every == 0).select(F.col("conv_id").alias("source"), F.col("turns").alias("_available"))
    conversations = written(conversations.join(sources, "source", "left").select(
        "conv_id", "source", "turns", "replaced",
        F.least("replaced", F.coalesce("_available", F.lit(0))).alias("borrowed")), "conversations")
    kept = turns.join(conversations, "conv_id").where("at >= replaced").withColumn("at", F.expr("at - replaced + borrowed"))
    openings = turns.where((F.col("conv_id") % every == 0) & (F.col("at") < opening)).withColumnRenamed("conv_id", "source")
    borrowed = openings.join(conversations, "source").where("at < borrowed")
    rebuilt = kept.select(turns.columns).unionByName(borrowed.select(turns.columns))
    return rebuilt, conversations.select("conv_id", F.expr("borrowed + greatest(turns - replaced, 0)").alias("turns"))


def _xor(left: Column, right: Column) -> Column:
    return left.bitwiseXOR(right)


def _hang_under_prefixes(spans: DataFrame, longest: int) -> DataFrame:
    """Add above_a and above_b, the name of all turns before each span.

    `spans` has conv_id, at, of (the number of spans in the conversation), and
    a and b, which name the span.  The name of turns in a row is the exclusive
    or of their own, so it doesn't depend on where they were cut.
    """
    if longest <= 1:
        return spans.withColumns({"above_a": F.lit(0).cast("long"), "above_b": F.lit(0).cast("long")})
    upper = F.col("at") % 2 == 0
    pairs = spans.where("of > 1").groupBy("conv_id", F.shiftright("at", 1).alias("at")).agg(
        F.ceil(F.max("of") / 2).alias("of"), *(F.bit_xor(c).alias(c) for c in "ab"),
        *(F.coalesce(F.bit_xor(F.when(upper, F.col(c))), F.lit(0)).alias(f"upper_{c}") for c in "ab"))
    named = _hang_under_prefixes(written(pairs, "spans"), (longest + 1) // 2).select(
        "conv_id", F.col("at").alias("_pair"), "above_a", "above_b", *(F.col(f"upper_{c}").alias(f"_upper_{c}") for c in "ab"))
    joined = spans.withColumn("_pair", F.shiftright("at", 1)).join(named, ["conv_id", "_pair"], "left")
    above = {f"above_{c}": F.coalesce(F.when(upper, F.col(f"above_{c}")).otherwise(_xor(F.col(f"above_{c}"), F.col(f"_upper_{c}"))), F.lit(0))
             for c in "ab"}
    return joined.withColumns(above).select(*spans.columns, "above_a", "above_b")


def _graft_upwards(nodes: DataFrame, paths: DataFrame, longest: int) -> DataFrame:
    """Sum leaves and saved_tokens over the subtree of every node but the root: name_a, name_b, depth and the sums.

    In each round the sums of the trees that begin just below a cut go to the
    `half` nodes on the path that ends at the cut.  Any conversation below the
    cut shows that path, so one cut adds at most as many rows as one conversation has there.
    """
    columns = [*_NAME, "depth", "above_a", "above_b", "conv_id", "leaves", "saved_tokens"]
    sums = [F.min("conv_id").alias("conv_id"), F.sum("leaves").alias("leaves"), F.sum("saved_tokens").alias("saved_tokens")]
    parts, half = [nodes.select(columns)], 1
    while half < longest:
        found = functools.reduce(DataFrame.unionByName, parts)
        cuts = found.where((F.col("depth") - 1) % (2 * half) == half).groupBy("above_a", "above_b", "depth").agg(*sums)
        cuts = cuts.select("conv_id", ((F.col("depth") - 2 - (F.col("depth") - 2) % half) / half).cast("long").alias("span"), "leaves", "saved_tokens")
        above = paths.withColumn("span", ((F.col("depth") - 1 - (F.col("depth") - 1) % half) / half).cast("long"))
        above = above.where((F.col("span") % 2 == 0) & (F.col("of") > (F.col("span") + 1) * half)).drop("of")
        grafted = above.join(cuts, ["conv_id", "span"]).groupBy(*_NAME, "depth", "above_a", "above_b").agg(*sums)
        parts.append(written(grafted.select(columns), "grafts"))
        half *= 2
    return functools.reduce(DataFrame.unionByName, parts).groupBy(*_NAME).agg(F.min("depth").alias("depth"), *sums[1:])


def _hash_members(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conv_ids that end at each node: name_a, name_b, ends_sha256.

    Ids are first joined in short runs; one task then hashes the runs of a
    node in order and holds only one batch of them.
    """
    runs = ends.groupBy(*_NAME, F.floor(F.col("conv_id") / 512).alias("run")).agg(
        F.concat_ws(",", F.array_sort(F.collect_list("conv_id")).cast("array<string>")).alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list) -> pa.RecordBatch:
            a, b, digests = zip(*rows) if rows else ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())],
                                              [*_NAME, "ends_sha256"])

        node, sha = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in (0, 1, 3))):
                if (a, b) == node:
                    sha.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, sha.hexdigest()))
                node, sha = (a, b), hashlib.sha256(ids.encode())
            yield batch_of(done)
        if node:
            yield batch_of([(*node, sha.hexdigest())])

    ordered = runs.repartition(*_NAME).sortWithinPartitions(*_NAME, "run")
    return ordered.mapInArrow(digest, "name_a long, name_b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, lengths: DataFrame) -> DataFrame:
    """The nodes of the trie over conversations given as `numbered_turns` gives them.

    Per node: conv_id (its smallest member), depth, parent_conv_id (null for the
    root), n_convs, n_children, n_leaves, saved_tokens (words that needn't be
    processed again if each node is processed once, over the subtree) and
    ends_sha256 (of the members that end here).  A conversation without turns
    belongs to the root alone; without conversations there are no nodes.
    Two different prefixes share a name with a chance of about 2**-128.
    """
    lengths = written(lengths, "lengths")
    longest = lengths.agg(F.max("turns")).first()[0] or 0
    spans = turns.join(lengths.withColumnRenamed("turns", "of"), "conv_id").select(
        "conv_id", "at", "of", "words", F.xxhash64("token_a", "token_b", "at").alias("a"),
        F.xxhash64(F.lit(1), "token_b", "token_a", "at").alias("b"))
    paths = written(_hang_under_prefixes(written(spans, "spans"), longest).select(
        "conv_id", (F.col("at") + 1).alias("depth"), "of", "words", "above_a", "above_b",
        _xor(F.col("above_a"), F.col("a")).alias("name_a"), _xor(F.col("above_b"), F.col("b")).alias("name_b")), "prefixes")

    root = {"name_a": F.lit(0).cast("long"), "name_b": F.lit(0).cast("long")}
    nodes = paths.groupBy(*_NAME, "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        F.max("above_a").alias("above_a"), F.max("above_b").alias("above_b"))
    top = lengths.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").withColumns(
        {**root, "depth": F.lit(0).cast("long"), "words": F.lit(0).cast("long"), "above_a": F.lit(None).cast("long"), "above_b": F.lit(None).cast("long")})
    nodes = written(nodes.unionByName(top), "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("above_a").alias("name_a"), F.col("above_b").alias("name_b")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, _NAME, "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "leaves": F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}), "nodes")

    sums = written(_graft_upwards(nodes.where("depth > 0"), paths.drop("words"), longest), "sums")
    whole = sums.where("depth = 1").agg(F.sum("leaves").alias("leaves"), F.sum("saved_tokens").alias("saved_tokens")).withColumns(root)
    sums = sums.drop("depth").unionByName(whole.where("leaves is not null")).withColumnsRenamed({"leaves": "n_leaves", "saved_tokens": "saved"})
    ends = paths.where("depth = of").select("conv_id", *_NAME).unionByName(lengths.where("turns = 0").select("conv_id").withColumns(root))
    parents = nodes.select(F.col("name_a").alias("above_a"), F.col("name_b").alias("above_b"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(sums, _NAME, "left").join(_hash_members(ends), _NAME, "left").join(parents, ["above_a", "above_b"], "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("n_leaves", "leaves").alias("n_leaves"),
                F.coalesce("saved", "saved_tokens").alias("saved_tokens"),
                F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
    )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct beginning of the conversations, which begin like the first of their template, and what sharing it saves."""
    return prefix_trie(*with_shared_openings(*numbered_turns(spark.read.parquet(f"{data_dir}/conversations.parquet"))))
