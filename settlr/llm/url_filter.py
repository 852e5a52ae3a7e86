"""Judges URLs: by rules where one fits, else by gradient-boosted trees on lexical features.

The trees learn from labelled URLs.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlr.sinks.tables import materialize

#: Labelled URLs that the trees are fitted to at most, chosen by a hash.
LABELLED = 20_000
TREES, DEPTH = 10, 3
FEATURES = ["length", "depth", "digits", "entropy", "parameters", "host_length", "hyphens", "suffix_blocked", "suffix_seen"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path; both empty for NULL or without ``://``."""
    text = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(text, r"^(?s:.*?)://([^/?#]*)", 1)
    path = F.regexp_extract(text, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def best_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest ``host/path`` rule that fits, and its verdict; NULL if none does.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    rule, verdict = [F.lit(None).cast("string")], [F.lit(None).cast("string")]
    for text, said in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        rule.insert(0, F.when(fits, F.lit(text)))
        verdict.insert(0, F.when(fits, F.lit(said)))
    return F.coalesce(*rule), F.coalesce(*verdict)


def suffix(host: Column) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def lexical(urls: DataFrame) -> DataFrame:
    """Adds the features that the URL's text gives."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    letters = F.array_distinct(F.split(url, ""))
    return urls.withColumns({
        "length": F.length(url).cast("double"),
        "depth": F.size(F.split("path", "/")).cast("double"),
        "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / size,
        "entropy": F.aggregate(letters, F.lit(0.0), lambda s, c: s - F.when(
            (c != "") & (share(c) > 0), share(c) * F.log2(share(c))).otherwise(0.0)),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
        "host_length": F.length("host").cast("double"),
        "hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
        "suffix": suffix(F.col("host")),
    })


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], labels: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages(page_id, url)``.

    ``rules`` are (``host/path``, ``allow`` or ``block``).  The trees learn from
    ``labels(url, label)`` with label 1 for block, or from the pages that a rule judges.
    Without examples of both kinds there is nothing to learn, and the more common label
    (``allow`` without any) is the verdict.  NULL URLs have an empty host and path and are
    judged like any other, and so are very long ones; repeated rows are judged alike; other columns are not read.
    """
    host, path = host_and_path(F.col("url"))
    known = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = best_rule(F.col("host"), F.col("path"), rules)
    known = known.withColumns({"rule": rule, "said": verdict})
    if labels is None:
        labels = known.where("said is not null").select(
            "url", "host", "path", (F.col("said") == "block").cast("int").alias("label"))
    else:
        labels = labels.select("url", host.alias("host"), path.alias("path"), F.col("label").cast("int").alias("label"))
    labels = labels.where("url is not null and label is not null")

    # Smoothed share of blocked URLs under each suffix.  The trees learn from the other half of the URLs: a share
    # that held an example's own label would tell it, and the URL's form would teach nothing.
    half = F.pmod(F.xxhash64("url", F.lit("half")), F.lit(2))
    suffixes = materialize(labels.where(half == 0).groupBy(suffix(F.col("host")).alias("suffix")).agg(
        ((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_blocked"),
        F.log1p(F.count("*")).alias("suffix_seen")), "suffixes")

    def described(urls: DataFrame) -> DataFrame:
        joined = lexical(urls).join(suffixes, "suffix", "left").fillna({"suffix_blocked": 0.5, "suffix_seen": 0.0})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(joined)

    sample = materialize(labels.where(half == 1).orderBy(F.xxhash64("url"), "url", "label").limit(LABELLED), "labelled")
    kinds = {r[0]: r[1] for r in sample.groupBy("label").count().collect()}
    out = ["page_id", "host", "path", "rule"]
    if len(kinds) < 2:
        common = "block" if kinds.get(1) else "allow"
        return known.select(*out, F.coalesce("said", F.lit(common)).alias("verdict"))
    examples = described(sample.withColumn("label", F.col("label").cast("double"))).select("features", "label")
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(examples.coalesce(4))
    judged = model.transform(described(known))
    return judged.select(*out, F.coalesce(
        "said", F.when(F.col("prediction") > 0.5, "block").otherwise("allow")).alias("verdict"))
