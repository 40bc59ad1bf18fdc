"""Block or allow URLs: host and path rules first, boosted trees on lexical features for the rest.

The trees learn from the URLs that rules decide, at most ``MAX_TRAINING_ROWS`` of them,
those with the smallest hashes. They see how a URL is written: lengths, depth,
digits, entropy, parameters, and how often URLs of its domain suffix are blocked.

A null URL, or one without ``://``, has an empty host and path and is judged by the trees like
any other. Repeated rows are judged alike. If rules decide no URL, or all the same
way, the rest follows them (allow if there are none). Other columns are ignored.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.text import checkpoint

#: Verdicts by host suffix and path prefix; the longest that fits decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
MAX_TRAINING_ROWS = 20_000
TREES, DEPTH = 12, 4
#: Tasks over the sample in each step of training, however many partitions the pages have.
TRAINING_TASKS = 4
#: Labelled URLs that a suffix without any is taken to have.
PRIOR = 10.0

FEATURES = ["url_length", "host_length", "path_length", "host_parts", "depth", "digits", "dashes", "entropy",
            "parameters", "has_fragment", "secure", "suffix_blocked", "suffix_seen", "domain_blocked", "domain_seen"]


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-case host, and path without query or fragment."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits and its verdict (``rule``, ``verdict``), or null."""
    if not rules:
        return F.lit(None).cast("struct<size:int,rule:string,verdict:string>")
    known = F.array(*[F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
                      for rule, verdict in rules.items()])

    def fits(known):
        name = F.substring_index(known["rule"], "/", 1)
        return ((host == name) | host.endswith(F.concat(F.lit("."), name))) & path.startswith(F.substring(known["rule"], F.length(name) + 1, known["size"]))

    return F.array_max(F.filter(known, fits))


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text)
    times = lambda c: (size - F.length(F.replace(text, c, F.lit("")))).cast("double")
    total = F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda acc, c: acc + F.when(c == "", 0.0).otherwise(times(c) * F.log2(times(c))))
    return F.when(size > 0, F.log2(size) - total / size).otherwise(0.0)


def lexical_features(urls: DataFrame) -> DataFrame:
    """Adds the lexical features, ``suffix`` and ``domain`` to ``url``, ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    size = F.length(url)
    count = lambda text, kept: F.length(F.regexp_replace(text, f"[^{kept}]", "")).cast("double")
    return urls.select(
        "*", size.cast("double").alias("url_length"), F.length("host").cast("double").alias("host_length"),
        F.length("path").cast("double").alias("path_length"), (count(F.col("host"), ".") + 1).alias("host_parts"),
        count(F.col("path"), "/").alias("depth"), (count(url, "0-9") / F.greatest(size, F.lit(1))).alias("digits"),
        count(url, "-").alias("dashes"), _entropy(url).alias("entropy"),
        count(F.regexp_extract(url, r"\?([^#]*)", 1), "=").alias("parameters"),
        url.contains("#").cast("double").alias("has_fragment"), url.startswith("https").cast("double").alias("secure"),
        F.substring_index("host", ".", -1).alias("suffix"), F.substring_index("host", ".", -2).alias("domain"))


def _with_statistics(urls: DataFrame, labelled: DataFrame) -> DataFrame:
    """Adds, for the suffix and the domain, the share of blocked labelled URLs and the log of their number."""
    for name in ("suffix", "domain"):
        counts = labelled.groupBy(name).agg(F.count("*").alias("n"), F.sum("label").alias("blocked"))
        urls = urls.join(counts, name, "left").select(
            *[c for c in urls.columns], ((F.coalesce("blocked", F.lit(0.0)) + PRIOR / 2) / (F.coalesce("n", F.lit(0)) + PRIOR)).alias(f"{name}_blocked"),
            F.log1p(F.coalesce("n", F.lit(0)).cast("double")).alias(f"{name}_seen"))
    return urls


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, *, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` that decided or null, ``verdict``."""
    host, path = split_url(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    urls = urls.withColumn("found", found).select("page_id", "url", "host", "path", "found.rule", F.col("found.verdict").alias("decided"))
    urls = lexical_features(urls)
    labelled = urls.where("decided is not null").withColumn("label", (F.col("decided") == "block").cast("double"))
    sample = checkpoint(_with_statistics(labelled.orderBy(F.xxhash64("url"), "url").limit(MAX_TRAINING_ROWS), labelled).select("label", *FEATURES))
    kinds = sorted(r[0] for r in sample.select("label").distinct().collect())
    result = ["page_id", "host", "path", "rule"]
    if len(kinds) < 2:
        return urls.select(*result, F.coalesce("decided", F.lit("block" if kinds == [1.0] else "allow")).alias("verdict"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7).fit(vectors.transform(sample.coalesce(TRAINING_TASKS)))
    rest = trees.transform(vectors.transform(_with_statistics(urls.where("decided is null"), labelled)))
    return urls.where("decided is not null").select(*result, F.col("decided").alias("verdict")).unionByName(
        rest.select(*result, F.when(F.col("prediction") == 1, "block").otherwise("allow").alias("verdict")))
