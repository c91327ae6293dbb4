"""URL verdicts from host rules and gradient-boosted trees on lexical features.

The trees see only the shape of a URL: lengths, depth, digits, entropy,
parameters and how common its suffix is.  They learn from URLs that a word
list labels, and so also catch hosts that the list does not name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyed_export.llm.expressions import lower_ascii
from keyed_export.session import RunFolder

#: (verdict, host and path): a rule covers its host and all subdomains; the longest that fits wins.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Words that label a training host as unwanted.
UNWANTED_WORDS = "casino|poker|bets|betting|pills|viagra|porn|adult|xxx|spam|ads|loan|replica"
#: URLs that the trees are trained on, at most, on average; half of each label where there are enough.
FIT_URLS = 10_000
BLOCK_FROM = 0.5

FEATURES = (
    "url_chars", "host_chars", "path_chars", "path_depth", "host_labels", "host_hyphens",
    "digit_share", "host_digit_share", "host_entropy", "parameters", "suffix_share",
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty without ``://``."""
    pattern = "^(?s:.*?)://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest fitting rule as a struct of ``verdict`` and ``rule``, or null."""
    fitting = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        fitting.append((fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    (first, found), *others = fitting
    return reduce(lambda when, pair: when.when(*pair), others, F.when(first, found))


def _entropy(text: Column) -> Column:
    """Bits per character of a short string."""
    chars = F.split(text, "")
    share = F.transform(F.array_distinct(chars), lambda c: F.size(F.filter(chars, lambda x: x == c)) / F.size(chars))
    return F.aggregate(share, F.lit(0.0), lambda total, p: total - p * F.log2(p))


def with_features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add the lexical features to rows with ``url``, ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    digits = F.lit("[0-9]")
    joined = urls.withColumn("suffix", _suffix(F.col("host"))).join(suffixes, "suffix", "left")
    features = {
        "url_chars": F.length(url),
        "host_chars": F.length("host"),
        "path_chars": F.length("path"),
        "path_depth": F.regexp_count("path", F.lit("/[^/]")),
        "host_labels": F.size(F.split("host", "\\.")),
        "host_hyphens": F.regexp_count("host", F.lit("-")),
        "digit_share": F.regexp_count(url, digits) / F.greatest(F.length(url), F.lit(1)),
        "host_digit_share": F.regexp_count("host", digits) / F.greatest(F.length("host"), F.lit(1)),
        "host_entropy": _entropy(F.col("host")),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")),
        "suffix_share": F.coalesce("suffix_share", F.lit(0.0)),
    }
    return joined.withColumns({k: v.cast("double") for k, v in features.items()}).drop("suffix")


def _suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def suffix_statistics(urls: DataFrame) -> DataFrame:
    """Share of all URLs that each suffix has."""
    counts = urls.groupBy(_suffix(F.col("host")).alias("suffix")).count()
    return counts.select("suffix", (F.col("count") / urls.count()).alias("suffix_share"))


def train_trees(featured: DataFrame, label: str = "label") -> PipelineModel | None:
    """Boosted trees on a bounded, balanced sample; None when only one label occurs."""
    counts = {int(row[label]): row["count"] for row in featured.groupBy(label).count().collect()}
    if len(counts) < 2:
        return None
    spread = F.pmod(F.xxhash64("url"), F.lit(1 << 20)) / float(1 << 20)
    share = F.when(F.col(label) == 1, FIT_URLS / 2 / counts[1]).otherwise(FIT_URLS / 2 / counts[0])
    run = RunFolder(featured.sparkSession, "url-sample")
    featured.where(spread < share).select(label, *FEATURES).coalesce(4).write.parquet(run.path("sample"))
    sample = featured.sparkSession.read.parquet(run.path("sample"))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(labelCol=label, maxDepth=4, maxIter=10, stepSize=0.3, seed=7)
    return PipelineModel([assembler, trees.fit(assembler.transform(sample))])


def label_hosts(urls: DataFrame) -> DataFrame:
    """Add ``label``: 1 where a word of the host is on the list of unwanted words."""
    return urls.withColumn("label", F.col("host").rlike(f"(^|[.-])({UNWANTED_WORDS})([.-]|$)").cast("int"))


def judge_urls(pages: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the trees' ``block_score`` to rows with ``url``.

    A null URL, or one without ``://``, has an empty host and path and is
    judged by the trees like any other.  Columns called like an added one are
    replaced; all others are passed on.
    """
    host, path = host_and_path(F.col("url"))
    added = ("host", "path", "rule", "verdict", "block_score")
    kept = [c for c in pages.columns if c not in added]
    urls = pages.select(F.struct(*kept).alias("_page"), "url", host.alias("host"), path.alias("path"))
    parts = urls.select("url", "host", "path")
    suffixes = suffix_statistics(parts)
    model = train_trees(label_hosts(with_features(parts, suffixes)))
    featured = with_features(urls, suffixes)
    if model is None:
        scored = featured.withColumn("block_score", F.lit(0.0))
    else:
        scored = model.transform(featured).withColumn("block_score", vector_to_array("probability")[1])
    rule = matching_rule(F.col("host"), F.col("path"))
    learned = F.when(F.col("block_score") >= BLOCK_FROM, "block").otherwise("allow")
    return scored.select(
        *(F.col("_page")[c].alias(c) for c in kept),
        "host",
        "path",
        rule["rule"].alias("rule"),
        F.coalesce(rule["verdict"], learned).alias("verdict"),
        "block_score",
    )


def judge_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, fitting rule and verdict for the URL of every page."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url"))
