"""URL filter: domain rules first, then a logistic regression on character n-grams.

Everything runs as DataFrame expressions and Spark ML stages inside the JVM.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.sources.tables import read_table


class Rule(NamedTuple):
    """Verdict for a host with its subdomains, and for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
         Rule("allow", "org", "/fr/"))

#: Invented addresses in the manner of link farms, shops for pills and gambling sites.
UNWANTED = (
    "http://spam-links.test/en/1", "https://www.link-farm.test/en/22", "https://farm-of-links.test/out/7",
    "http://seo-spam.test/buy/backlinks", "https://spam-portal.test/de/5", "http://content-farm.test/en/90?page=2",
    "https://www.cheap-meds.test/en/4", "http://cheap-pills-online.test/shop", "https://pills-discount.test/order/12",
    "http://buy-cheap-watches.test/fr/3", "https://best-pharmacy-pills.test/es/8", "http://cheap-loans.test/apply",
    "https://casino-bonus.test/en/spin", "http://free-casino.test/win", "https://www.poker-cash.test/join",
    "http://adult-cams.test/live", "https://xxx-videos.test/watch/9", "http://replica-bags.test/sale",
    "https://win-a-prize.test/claim", "http://click-bait-farm.test/en/top-10")
#: Invented addresses of ordinary sites.
ORDINARY = (
    "https://www.city-library.test/en/825", "http://blog.gardener.test/en/25", "https://news.morning.test/de/676",
    "https://docs.compiler.test/manual/io.html", "http://m.weather.test/fr/770", "https://blog.thornton.test/es/853",
    "https://university.test/physics/notes/3", "http://www.museum.test/en/474.html", "https://recipes.test/soup/960",
    "https://wiki.history.test/en/rome", "http://thatcher.test/en/685", "https://forum.cycling.test/thread/148",
    "https://www.theatre.test/fr/978", "http://blog.other-things.test/en/369", "https://journal.medicine.test/vol/7",
    "https://www.schools.test/de/621", "http://m.trains.test/en/timetable", "https://maps.hiking.test/es/797",
    "https://the-river.test/en/762", "http://photos.birds.test/en/334")

_GRAM_SIZES, _BUCKETS = (3, 4, 5), 1 << 14


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, url.substr(start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest.substr(F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, each marked with where it stands."""
    def cut(text: Column, mark: str, n: int) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(text) - (n - 1), F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.lit(mark), text.substr(i, F.lit(n))))
    return F.concat(*[cut(F.concat(F.lit("^"), text, F.lit("$")), mark, n)
                      for text, mark in ((host, "h:"), (path, "p:")) for n in _GRAM_SIZES])


def train(labelled: DataFrame, url_col: str = "url", label_col: str = "label") -> PipelineModel:
    """Fit the classifier on a small table of URLs; the label is 1 for unwanted ones."""
    stages = [HashingTF(inputCol="__grams", outputCol="__features", numFeatures=_BUCKETS, binary=True),
              LogisticRegression(featuresCol="__features", labelCol=label_col, predictionCol="__unwanted",
                                 rawPredictionCol="__raw", probabilityCol="__probability", regParam=0.05, maxIter=30)]
    rows = labelled.withColumn("__grams", _grams(*url_parts(F.col(url_col)))).coalesce(1)
    return Pipeline(stages=stages).fit(rows)


def judge(pages: DataFrame, model: PipelineModel, rules: tuple[Rule, ...] = RULES, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to the pages.

    A URL that is null or has no ``://`` has an empty host and path and is judged by the
    classifier, as is every other one that no rule fits.  All rows stay; columns of those four
    names are replaced.
    """
    host, path = url_parts(F.col(url_col).cast("string"))
    parted = pages.drop("rule", "verdict").withColumn("__host", host).withColumn("__path", path)
    scored = model.transform(parted.withColumn("__grams", _grams(F.col("__host"), F.col("__path"))))
    rule = matching_rule(F.col("__host"), F.col("__path"), rules)
    judged = (scored.withColumn("host", F.col("__host")).withColumn("path", F.col("__path")).withColumn("__rule", rule)
              .withColumn("rule", F.col("__rule.rule"))
              .withColumn("verdict", F.coalesce("__rule.verdict", F.when(F.col("__unwanted") == 1, "block").otherwise("allow"))))
    return judged.drop(*[c for c in judged.columns if c.startswith("__")])


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in table of labelled URLs."""
    return spark.createDataFrame([(u, 1.0) for u in UNWANTED] + [(u, 0.0) for u in ORDINARY], "url string, label double")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the URL of every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge(pages, train(labelled_urls(spark))).select("page_id", "host", "path", "rule", "verdict")
