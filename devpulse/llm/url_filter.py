"""Allowing or blocking pages by their URL: curated rules first, then a classifier.

The classifier is a logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_LENGTHS = (3, 4, 5)
FEATURES = 1 << 16
#: At most so many labelled URLs are used, chosen by hash.
MAX_LABELLED = 20_000
BLOCK_FROM = 0.5


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` of ``url``; both are empty without a ``://``."""
    rest = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return urls.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (like ``example.com/de/``) that fits host and path, else null.

    A rule fits its host and all subdomains of it, where the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, slash, path = rule.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(slash + path)
        found = F.when(fits, rule).otherwise(found)
    return found


def _with_features(urls: DataFrame) -> DataFrame:
    text = F.concat(F.lit("^"), "host", "path", F.lit("$"))
    grams = [
        F.when(F.length(text) >= n, F.transform(F.sequence(F.lit(1), F.length(text) - (n - 1)), lambda i, n=n: F.substring(text, i, F.lit(n))))
        .otherwise(F.array().cast("array<string>"))
        for n in GRAM_LENGTHS
    ]
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    return hashed.transform(urls.withColumn("grams", F.concat(*grams))).drop("grams")


def judged_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` of each page.

    ``labelled`` holds ``url`` and ``blocked`` (0 or 1). ``rules`` maps rules to ``allow`` or ``block``;
    where none fits, the classifier decides. Null URLs have an empty host and path and
    are judged like others. Without labelled URLs of both kinds there is nothing to learn, and all that no rule
    blocks are allowed.
    """
    sample = with_host_and_path(labelled.where("blocked is not null")).orderBy(F.xxhash64("url"), "url").limit(MAX_LABELLED)
    sample = _with_features(sample.select("host", "path", F.col("blocked").cast("double").alias("label"))).cache()
    urls = with_host_and_path(pages.select("page_id", "url")).select("page_id", "host", "path")
    if sample.select("label").distinct().count() < 2:
        scored = urls.withColumn("block_probability", F.lit(0.0))
    else:
        model = LogisticRegression(maxIter=50, regParam=0.001, standardization=False).fit(sample)
        scored = model.transform(_with_features(urls)).withColumn(
            "block_probability", vector_to_array("probability")[1]
        )
    sample.unpersist()
    judged = F.when(F.col("block_probability") >= BLOCK_FROM, "block").otherwise("allow")
    by_rule = F.element_at(F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)), F.col("rule")) if rules else F.lit(None)
    return (
        scored.withColumn("rule", matching_rule(rules))
        .withColumn("verdict", F.coalesce(by_rule, judged))
        .select("page_id", "host", "path", "rule", "verdict", "block_probability")
    )
