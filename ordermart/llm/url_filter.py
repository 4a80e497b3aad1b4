"""Judging web addresses: ordered rules first, then a classifier learned from labelled addresses.

The classifier is a logistic regression on hashed character n-grams. Host and
path have n-grams of their own, with marks for where they begin and end; all
digits count as the same.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NGRAM_SIZES = (3, 4, 5)
MOST_RULES = 500


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL and for addresses without ``://``."""
    rest = r"(?s)^.*?://"
    host = F.translate(F.regexp_extract(url, rest + "([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, rest + "[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; NULL when none does.

    A rule is ``(verdict, "host/path")``. It fits its host and all subdomains
    when the path starts with the rule's. Of rules of equal length the first listed wins.
    The rules are part of the query plan, so their number is limited.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MOST_RULES} fit into a plan")
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, text in sorted(reversed(rules), key=lambda r: len(r[1])):
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, kind).otherwise(verdict)
    return rule, verdict


def _ngrams(url: Column) -> Column:
    def of(text: Column, mark: str) -> Column:
        text = F.concat(F.lit("^"), F.translate(text, string.digits, "0" * 10), F.lit("$"))
        return F.flatten(F.array(*[
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))),
                lambda i, n=n: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))),
            )
            for n in NGRAM_SIZES
        ]))

    host, path = host_and_path(url)
    return F.concat(of(host, "h"), of(path, "p"))


def learn_url_classifier(labelled: DataFrame, *, url_col: str = "url", label_col: str = "label") -> PipelineModel:
    """Fit the classifier on labelled addresses; label 1 means block. Rows without a label are left out."""
    known = labelled.select(_ngrams(F.col(url_col)).alias("_ngrams"), F.col(label_col).cast("double").alias("_label"))
    steps = [
        HashingTF(inputCol="_ngrams", outputCol="_features", numFeatures=1 << 16, binary=True),
        LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.001, standardization=False, maxIter=100,
                           probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction"),
    ]
    return Pipeline(stages=steps).fit(known.dropna())


def judge_urls(
    pages: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str]] = (), *,
    id_col: str = "page_id", url_col: str = "url", block_from: float = 0.5,
) -> DataFrame:
    """``(id, host, path, rule, verdict, block_probability)`` for every row of ``pages``.

    The longest fitting rule decides. Where none fits, addresses that the
    classifier gives at least ``block_from`` are blocked. NULL and addresses
    without ``://`` have an empty host and path and are judged like any other.
    """
    host, path = host_and_path(F.col("_url"))
    scored = model.transform(
        pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url")).withColumn("_ngrams", _ngrams(F.col("_url")))
    )
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    p = F.col("block_probability")
    return scored.select(
        F.col("_id").alias(id_col), host.alias("host"), path.alias("path"),
        vector_to_array("_probability")[1].alias("block_probability"),
    ).select(
        id_col, "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(p >= block_from, "block").otherwise("allow")).alias("verdict"), p,
    )


def example_table(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "url string, label int").coalesce(1)
