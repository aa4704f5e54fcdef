"""URL filter: a rule list first, gradient-boosted trees for the rest.

Rules name a host with its subdomains and a path prefix. URLs that no rule fits are judged by their
wording: length, depth, digits, entropy, parameters and how URLs with the same suffix fared among the
labelled ones. The trees are fitted on labelled URLs. Where none are given, the URLs that the rules
decide take their place. Each host then counts once, however many pages it has, so that the trees don't
learn the names of a few large hosts. A suffix that rules decide in one way only counts as unseen: its
labels tell what the rules look for, not how its other URLs would fare.

Null URLs, and text without `://`, have an empty host and path; the trees judge them like any other.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.shared import bind, stored

#: Labelled URLs that the trees are fitted on, in expectation.
FIT_URLS = 20_000
ALLOW, BLOCK = "allow", "block"
FEATURES = [
    "url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio", "entropy",
    "n_parameters", "n_hyphens", "longest_label", "suffix_blocked", "suffix_seen",
]
_BLANK_SUFFIX = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host: after the first `://` up to `/`, `?`, `#` or the end, ASCII letters lower-cased. Path: what
    follows up to `?`, `#` or the end."""
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, parts, 2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (`host/path`) that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rule_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def with_features(urls: DataFrame, url_col: str) -> DataFrame:
    """Add the lexical features of each URL; `host` and `path` are there already.

    Lengths, digits and entropy leave out the suffix, whose letters would else give it away: it counts by its
    statistics only."""
    url = F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"(?s)\A(.*?://[^/?#]*)\.[^./?#]*", "$1")
    size = F.length(url)

    def entropy(chars: Column) -> Column:
        total = F.size(chars)

        def add(acc: Column, c: Column) -> Column:
            share = (size - F.length(F.replace(url, c, F.lit("")))) / total
            return acc - F.when(share > 0, share * F.log2(share)).otherwise(0.0)

        return F.aggregate(F.array_distinct(chars), F.lit(0.0), add)

    def count(col: Column, chars: str) -> Column:
        return F.length(col) - F.length(F.translate(col, chars, ""))

    labels = F.split("host", r"\.")
    named = F.when(F.size(labels) > 1, F.slice(labels, 1, F.size(labels) - 1)).otherwise(labels)
    return urls.withColumns({
        "url_length": size,
        "host_length": F.length(F.array_join(named, ".")),
        "path_length": F.length("path"),
        "host_depth": count(F.col("host"), "."),
        "path_depth": count(F.col("path"), "/"),
        "digit_ratio": F.coalesce(F.try_divide(count(url, string.digits), size), F.lit(0.0)),
        "entropy": F.when(size > 0, bind(F.split(url, ""), entropy)).otherwise(0.0),
        "n_parameters": count(url, "=&"),
        "n_hyphens": count(F.col("host"), "-_"),
        "longest_label": F.array_max(F.transform(named, F.length)),
        "suffix": F.substring_index("host", ".", -1),
    })


def _with_suffixes(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    # No larger than the sample the trees were fitted on.
    return urls.join(F.broadcast(suffixes), "suffix", "left").fillna({"suffix_blocked": _BLANK_SUFFIX, "suffix_seen": 0.0})


def fit(labelled: DataFrame, id_col: str = "page_id", url_col: str = "url", fit_urls: int = FIT_URLS,
        by_rules: bool = False) -> tuple[GBTClassificationModel | None, DataFrame]:
    """Fit trees on rows with `host`, `path` and a `verdict`. Returns the trees and the suffix statistics;
    no trees when only one verdict occurs. Rows are drawn by a hash of id and URL, so that a URL with very many
    rows takes its share of the sample and no more. `by_rules` says that the verdicts come from rules: each host then
    weighs the same, and suffixes with one verdict only, such as those that a single rule decides, get no statistics."""
    share = min(1.0, fit_urls / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64(id_col, url_col), F.lit(1 << 20)) < int(share * (1 << 20)) + (share == 1.0))
    sample = stored(with_features(sample, url_col).withColumn("label", (F.col("verdict") == BLOCK).cast("double")), "labelled-urls")
    suffixes = sample.groupBy("suffix").agg(
        # Shrunk towards even odds, so that a suffix seen once says little.
        ((F.sum("label") + _BLANK_SUFFIX) / (F.count("*") + 1.0)).alias("suffix_blocked"), F.log1p(F.count("*")).alias("suffix_seen"),
        (F.min("label") < F.max("label")).alias("mixed"),
    )
    suffixes = stored((suffixes.where("mixed") if by_rules else suffixes).drop("mixed"), "suffixes")
    if sample.agg(F.count_distinct("label")).first()[0] < 2:
        return None, suffixes
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=7, maxMemoryInMB=64, weightCol="weight")
    if by_rules:
        hosts = sample.groupBy("host").agg((1.0 / F.count("*")).alias("weight"))
        sample = sample.join(F.broadcast(hosts), "host")
    else:
        sample = sample.withColumn("weight", F.lit(1.0))
    return trees.fit(assembler.transform(_with_suffixes(sample, suffixes)).select("features", "label", "weight")), suffixes


def judge(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url", labelled: DataFrame | None = None) -> DataFrame:
    """One row per page: its id, `host`, `path`, the `rule` that fits (or null), `verdict` and `p_block`, the
    trees' probability.

    `rules` maps `host/path` to a verdict. `labelled` holds URLs judged elsewhere, with the same two columns and a
    `verdict`; rows with another verdict than allow or block are left out. Without it, the trees learn from the URLs
    that the rules decide. Where only one verdict can be learned, the rest is allowed.
    """
    def parsed(table: DataFrame, *more: str) -> DataFrame:
        host, path = host_and_path(F.col("url"))
        return table.select(F.col(id_col).alias(id_col), F.col(url_col).alias("url"), *more).select(id_col, "url", host.alias("host"), path.alias("path"), *more)

    urls = parsed(pages)
    urls = urls.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    ruled = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruled = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(ruled)
    urls = urls.withColumn("ruled", ruled)
    if labelled is None:
        trees, suffixes = fit(urls.where("rule is not null").select(id_col, "url", "host", "path", F.col("ruled").alias("verdict")), id_col, by_rules=True)
    else:
        trees, suffixes = fit(parsed(labelled, "verdict").where(F.col("verdict").isin(ALLOW, BLOCK)), id_col)
    described = _with_suffixes(with_features(urls, "url"), suffixes)
    if trees is None:
        scored = described.withColumn("p_block", F.lit(0.0))
    else:
        scored = trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(described))
        scored = scored.withColumn("p_block", vector_to_array("probability")[1])
    verdict = F.coalesce("ruled", F.when(F.col("p_block") > 0.5, F.lit(BLOCK)).otherwise(F.lit(ALLOW)))
    return scored.select(id_col, "host", "path", "rule", verdict.alias("verdict"), "p_block")
