"""Allowing or blocking pages by their address: rules first, a learned verdict for the rest.

A rule such as ``example.com/en/`` fits its host with all subdomains where the
path begins like the rule's.  Addresses that no rule fits are judged by
gradient-boosted trees over lexical features: length, depth, share of digits,
entropy of the characters, number of parameters, and how often labelled
addresses with the same host suffix are blocked.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.session import written

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}

FEATURES = ["length", "depth", "digit_ratio", "entropy", "parameters", "suffix_blocked", "suffix_seen"]

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it is null or has no ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _CAPITALS, _SMALL), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    def fits(rule: str) -> Column:
        name, slash, beginning = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + beginning)

    return F.coalesce(F.lit(None).cast("string"), *(F.when(fits(rule), rule) for rule in sorted(rules, key=len, reverse=True)))


def _entropy(text: Column) -> Column:
    """Bits per character; characters outside printable ASCII count as one, which bounds the work per text."""
    plain = F.regexp_replace(text, "[^ -~]", "\t")
    size = F.length(plain).cast("double")

    def add(total: Column, character: Column) -> Column:
        share = (size - F.length(F.replace(plain, character, F.lit("")))) / size
        return total - share * F.log2(share)

    return F.when(size > 0, F.aggregate(F.array_distinct(F.split(plain, "")), F.lit(0.0), lambda total, c: F.when(c == "", total).otherwise(add(total, c)))).otherwise(0.0)


def _with_lexical_features(addresses: DataFrame) -> DataFrame:
    """Add the features that the address alone shows, and `suffix`, the last two labels of its host."""
    url = F.coalesce("url", F.lit(""))
    host, path = host_and_path(F.col("url"))
    length = F.length(url).cast("double")
    return addresses.withColumns({
        "length": length,
        "depth": F.length(F.regexp_replace(path, "[^/]", "")).cast("double"),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(length, F.lit(1.0)),
        "entropy": _entropy(url),
        "parameters": F.regexp_count(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), F.lit("[^&]+")).cast("double"),
        "suffix": F.substring_index(host, ".", -2),
    })


@dataclass
class UrlModel:
    """Trees, the block rate per host suffix, and the overall rate, which alone decides if there are no trees."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    blocked: float

    def _features(self, addresses: DataFrame) -> DataFrame:
        known = _with_lexical_features(addresses).join(F.broadcast(self.suffixes), "suffix", "left")
        known = known.withColumns({"suffix_blocked": F.coalesce("suffix_blocked", F.lit(self.blocked)), "suffix_seen": F.coalesce("suffix_seen", F.lit(0.0))})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)

    def score(self, addresses: DataFrame) -> DataFrame:
        """Add `score`, the probability that `url` is to be blocked."""
        if self.trees is None:
            return addresses.withColumn("score", F.lit(self.blocked))
        scored = self.trees.transform(self._features(addresses))
        return scored.select(*addresses.columns, vector_to_array("probability")[1].alias("score"))


def fit(labelled: DataFrame, sample: int = 20_000, trees: int = 20, depth: int = 4, seed: int = 5) -> UrlModel:
    """Learn from addresses with a label: url, blocked (boolean).

    Repeated rows count once.  At most about `sample` addresses, drawn by a
    hash of the address, are used; so is the number of host suffixes bounded.  With no labelled
    addresses nothing is blocked, and with only one label all addresses get it.
    """
    distinct = labelled.where("url is not null and blocked is not null").select("url", F.col("blocked").cast("double").alias("label")).distinct()
    distinct = written(distinct, "labelled-urls")
    kept = min(1.0, sample / max(distinct.count(), 1))
    rows = written(distinct.where(F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < int(kept * (1 << 20))), "url-sample")
    blocked, labels = rows.agg(F.coalesce(F.avg("label"), F.lit(0.0)), F.count_distinct("label")).first()
    # A suffix seen only a few times stays close to the overall rate.
    suffixes = written(_with_lexical_features(rows).groupBy("suffix").agg(
        ((F.sum("label") + 10 * blocked) / (F.count("*") + 10)).alias("suffix_blocked"), F.log1p(F.count("*")).alias("suffix_seen")), "url-suffixes")
    model = UrlModel(None, suffixes, blocked)
    if labels == 2:
        model.trees = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed).fit(model._features(rows).select("features", "label"))
    return model


def filter_urls(pages: DataFrame, model: UrlModel, rules: dict[str, str], threshold: float = 0.5) -> DataFrame:
    """Judge the address of every page: page_id, host, path, rule, verdict and the model's score.

    Takes page_id and url and returns a row for every row, also for null or
    repeated ids and addresses; a null address is scored as an empty one.
    """
    host, path = host_and_path(F.col("url"))
    scored = model.score(pages.select("page_id", F.col("url").cast("string")))
    judged = scored.select("page_id", host.alias("host"), path.alias("path"), "score").withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = functools.reduce(lambda rest, rule: F.when(F.col("rule") == rule, rules[rule]).otherwise(rest), rules, F.when(F.col("score") >= threshold, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", by_rule.alias("verdict"), "score")


def judged_pages(spark: SparkSession, data_dir: str, rules: dict[str, str] = RULES) -> DataFrame:
    """The verdict on every page's address; the addresses that a rule fits are the labelled ones."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    rule = fitting_rule(*host_and_path(F.col("url")), rules)
    blocking = [rule for rule, verdict in rules.items() if verdict == "block"]
    labelled = pages.select("url", rule.alias("rule")).where("rule is not null").select("url", F.col("rule").isin(blocking).alias("blocked"))
    return filter_urls(pages, fit(labelled), rules)
