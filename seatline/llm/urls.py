"""Filtering URLs by rules, and by gradient-boosted trees where no rule fits.

The trees see lexical features only: lengths, depth, the share of digits, character entropy, the
number of parameters, and how often URLs with the same host suffix are blocked by rules. The trees
are trained on a sample of the URLs that rules cover, the rates count all of them. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatline.llm.storage import stored

COUNTED = "abcdefghijklmnopqrstuvwxyz0123456789-._~/?#&=%:@+"
FEATURES = ("url_length", "host_length", "path_length", "depth", "host_labels", "digit_ratio", "entropy", "parameters",
            "hyphens", "suffix_rate", "domain_rate")
PARTS = 8  # of the URLs with a verdict; while learning, each is described by the other seven


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty without a scheme."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that covers a URL's host or a domain above it and starts its path."""
    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)

    longest_first = sorted(rules, key=lambda r: (-len(r), r))
    return reduce(lambda found, rule: F.coalesce(found, F.when(fits(rule), rule)), longest_first, F.lit(None).cast("string"))


def judge_urls(pages: DataFrame, rules: dict[str, str], most_labelled: int = 20_000, trees: int = 10, depth: int = 4,
               cutoff: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or ``block``) and ``block_score`` of every URL.

    ``rules`` map a rule to its verdict. URLs that no rule covers are blocked if the trees' score exceeds
    ``cutoff``. The trees learn from distinct URLs that rules cover: at most ``most_labelled``, chosen by a hash, half
    of them for each verdict if there are as many, weighted back to the mix of all. If rules give one verdict only, or there are none, uncovered URLs are allowed and have no score. A missing URL has an
    empty host and path and is judged like any other; repeated rows are judged one by one.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = reduce(lambda c, r: F.when(F.col("rule") == r, rules[r]).otherwise(c), rules, F.lit(None).cast("string"))
    parts = parts.withColumn("by_rule", by_rule)
    blocked = (F.col("by_rule") == "block").cast("double")

    covered = parts.where("by_rule is not null").withColumn("label", blocked)
    # A URL has one verdict, so copies agree in everything that is read here.
    sample = [covered.where(F.col("label") == label).select("url", "host", "path", "label").distinct()
              .orderBy(F.xxhash64("url"), "url").limit(most_labelled) for label in (0.0, 1.0)]
    found = [stored(part, "labelled-urls") for part in sample]
    allowed_n, blocked_n = (part.count() for part in found)
    half = most_labelled // 2
    shares = (max(half, most_labelled - blocked_n), max(half, most_labelled - allowed_n))
    labelled = reduce(DataFrame.unionByName, (part.orderBy(F.xxhash64("url"), "url").limit(n) for part, n in zip(found, shares)))
    # Each verdict weighs as much in training as its share of all distinct URLs that rules cover.
    known = {r.label: r.n for r in covered.groupBy("label").agg(F.approx_count_distinct("url", 0.01).alias("n")).collect()}
    taken = dict(zip((0.0, 1.0), (min(n, part) for n, part in zip(shares, (allowed_n, blocked_n)))))
    weights = {label: max(1.0, known[label] / taken[label]) for label in known}
    columns = ("page_id", "host", "path", "rule")
    if not allowed_n or not blocked_n:
        return parts.select(*columns, F.coalesce("by_rule", F.lit("allow")).alias("verdict"),
                            F.lit(None).cast("double").alias("block_score"))
    rates = {name: stored(suffix_rates(covered, name, key), "suffix-rates") for name, key in _suffixes().items()}
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    weight = F.when(F.col("label") == 1, weights[1.0]).otherwise(weights[0.0]).alias("weight")
    training = stored(lexical_features(labelled, rates, labelled=True).select("label", weight, *FEATURES), "url-features")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1, weightCol="weight").fit(assembler.transform(training))
    scored = model.transform(assembler.transform(lexical_features(parts, rates)))
    score = vector_to_array("probability")[1]
    verdict = F.coalesce("by_rule", F.when(score > cutoff, "block").otherwise("allow"))
    return scored.select(*columns, verdict.alias("verdict"), score.alias("block_score"))


def lexical_features(urls: DataFrame, rates: dict[str, DataFrame], labelled: bool = False) -> DataFrame:
    """``urls`` (``url``, ``host``, ``path``) with the columns of ``FEATURES``.

    With ``labelled``, the rates leave out the part of all URLs that a URL belongs to. Otherwise a domain's only URL
    would give its own verdict away.
    """
    url, lower = F.col("url"), F.lower("url")
    length = F.greatest(F.length(url), F.lit(1))
    shares = [(F.length(lower) - F.length(F.replace(lower, F.lit(c), F.lit("")))) / length for c in COUNTED]
    entropy = -reduce(Column.__add__, (F.when(s > 0, s * F.log2(s)).otherwise(0.0) for s in shares))
    measures = {
        "url_length": F.length(url), "host_length": F.length("host"), "path_length": F.length("path"),
        "depth": F.regexp_count("path", F.lit("/[^/]")), "host_labels": F.regexp_count("host", F.lit(r"\.")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / length, "entropy": entropy,
        "parameters": F.regexp_count(url, F.lit("[?&][^?&#]*=")), "hyphens": F.regexp_count("host", F.lit("-"))}
    found = urls.withColumns({name: value.cast("double") for name, value in measures.items()})
    for name, key in _suffixes().items():
        found = found.withColumn("suffix", key).join(rates[name], "suffix", "left").drop("suffix")
        if labelled:
            found = found.withColumn(name, F.get("without_part", _part()))
        found = found.withColumn(name, F.coalesce(name, F.lit(0.5))).drop("without_part")
    return found


def suffix_rates(covered: DataFrame, name: str, key: Column) -> DataFrame:
    """How often URLs of each host ``suffix`` are blocked, as column ``name``.

    ``without_part`` has the same rate without each of the ``PARTS``, into which a hash divides the URLs.
    """
    rate = lambda counted: (F.coalesce(F.sum(F.when(counted, F.col("label"))), F.lit(0.0)) + 1) / (F.count_if(counted) + 2)
    return covered.withColumn("part", _part()).groupBy(key.alias("suffix")).agg(
        rate(F.lit(True)).alias(name), F.array(*(rate(F.col("part") != part) for part in range(PARTS))).alias("without_part"))


def _part() -> Column:
    return F.pmod(F.xxhash64("url"), F.lit(PARTS)).cast("int")


def _suffixes() -> dict[str, Column]:
    return {"suffix_rate": F.substring_index("host", ".", -1), "domain_rate": F.substring_index("host", ".", -2)}
