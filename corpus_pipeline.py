"""From raw documents to training tokens.

STAGES are applied in order; each takes (spark, docs, data_dir) and returns
what the next one gets as docs.  All but the last return the columns of the
documents table.  Every stage takes rows with a null in any column, and those
without a doc_id stay unless they are toxic.  Rows with the same doc_id count as one document and are
kept or dropped together.  An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm import bpe, contamination, near_duplicates, secrets, toxicity
from fundlens.llm.blocks import send_small_batches, sized_for_join
from fundlens.session import written


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model does not reject."""
    send_small_batches(spark)
    model = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(toxicity.score_column(spark, model, docs["text"]) < 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    send_small_batches(spark)
    repeated = near_duplicates.near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(sized_for_join(written(repeated, "repeated")), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item; items of fewer than five words also occur by chance and don't count."""
    send_small_batches(spark)
    index = contamination.build_index(spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    holders = contamination.find_items(docs, index).where("item_words >= 5").select("doc_id").distinct()
    return docs.join(sized_for_join(written(holders, "contaminated")), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    # Secrets belong to a text rather than to an id, which may be missing.
    keyed = docs.withColumn("_text_hash", F.xxhash64("text"))
    found = secrets.find_secrets(keyed.select(F.col("_text_hash").alias("doc_id"), "text")).select("doc_id", "value")
    return secrets.mask_secrets(keyed, written(found, "secrets"), "_text_hash").drop("_text_hash")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    send_small_batches(spark)
    return bpe.encode_table(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written before the next begins."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "corpus")
    return docs
