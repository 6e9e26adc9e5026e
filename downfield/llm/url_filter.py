"""URL filtering: host and path rules first, a character n-gram model for the rest.

The model is a logistic regression over hashed character n-grams of host and path, fitted on a
small labelled table of URLs. Parsing, hashing, fitting and scoring are Spark SQL and MLlib
operations, so no URL passes through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM_LENGTHS = (3, 4, 5)
BUCKETS = 1 << 14
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Invented examples of sites to block (1) and to allow (0), as host and path.
LABELLED_URLS: tuple[tuple[str, str, int], ...] = (
    ("www.casino-royal.example.com", "/en/12", 1), ("casino-win.example.org", "/play", 1),
    ("m.win-casino.example.net", "/de/bonus", 1), ("online-casino.example.com", "/fr/7.html", 1),
    ("free-bets.example.org", "/en/90/", 1), ("blog.bets-now.example.com", "/odds", 1),
    ("best-free-bets.example.net", "/es/3", 1), ("poker-slots.example.com", "/jackpot", 1),
    ("cheap-pills.example.com", "/en/8", 1), ("www.pills-shop.example.org", "/order", 1),
    ("buy-cheap-meds.example.net", "/de/55", 1), ("cheap-pharma.example.org", "/fr/4/", 1),
    ("adult-x.example.com", "/en/1", 1), ("m.adult-video.example.org", "/watch", 1),
    ("xxx-adult.example.net", "/es/22.html", 1), ("adult-chat.example.com", "/de/6", 1),
    ("ads-track.example.com", "/en/77", 1), ("track-ads.example.net", "/click", 1),
    ("blog.ads-server.example.org", "/fr/31", 1), ("pixel-track.example.com", "/banner", 1),
    ("spam-farm.example.org", "/en/2", 1), ("link-farm.example.com", "/es/19/", 1),
    ("www.spam-links.example.net", "/de/44", 1), ("seo-spam.example.org", "/en/5.html", 1),
    ("www.townlibrary.example.org", "/en/12", 0), ("gardening.example.com", "/fr/7.html", 0),
    ("m.riverwalk.example.net", "/de/5", 0), ("blog.thinking.example.com", "/en/90/", 0),
    ("history-museum.example.org", "/es/3", 0), ("www.weather.example.com", "/en/8", 0),
    ("recipes.example.net", "/soup", 0), ("city-council.example.org", "/fr/4/", 0),
    ("thestation.example.com", "/en/1", 0), ("m.mathnotes.example.org", "/watch", 0),
    ("bread-and-tea.example.net", "/es/22.html", 0), ("theatre.example.com", "/de/6", 0),
    ("news.nation.example.com", "/en/77", 0), ("blog.others.example.org", "/fr/31", 0),
    ("open-science.example.org", "/en/2", 0), ("www.birds.example.net", "/de/44", 0),
    ("earth.example.com", "/en/26098", 0), ("blog.anthem.example.org", "/de/9603", 0),
    ("m.then.example.net", "/en/22514", 0), ("www.tethering.example.org", "/de/35222", 0),
    ("nothing.example.com", "/en/28178.html", 0), ("ration.example.net", "/fr/17115", 0),
    ("school-of-music.example.org", "/en/5.html", 0), ("trains.example.com", "/es/19/", 0),
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or a text without `://`.

    The host runs from the first `://` to the next `/`, `?` or `#`, the path from there to `?`
    or `#`.
    """
    text = F.coalesce(url, F.lit(""))
    scheme = F.instr(text, "://")
    rest = F.when(scheme > 0, F.substring(text, scheme + 3, F.length(text))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as struct `rule, verdict`; null where none fits.

    `rules` are `(verdict, host, path)`. One fits its host and all subdomains if the URL's path
    starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, at, start in sorted(rules, key=lambda r: (len(r[1]) + len(r[2]), r)):
        fits = ((host == at) | host.endswith(f".{at}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(at + start).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def char_grams(host: Column, path: Column) -> Column:
    """Distinct character n-grams of host and path, with marks at the ends of the host.

    Digits count as one symbol. A look-ahead pattern takes every position in one pass, so the
    cost grows with the length of the URL also for very long ones.
    """
    text = F.regexp_replace(F.concat(F.lit("^"), host, F.lit("$"), path), r"[0-9]+", "0")
    return F.array_distinct(F.concat(*(
        F.regexp_extract_all(text, F.lit(rf"(?s)(?=(.{{{n}}}))"), F.lit(1))
        for n in GRAM_LENGTHS)))


def fit(spark: SparkSession, labelled: Sequence[tuple[str, str, int]] = LABELLED_URLS,
        penalty: float = 0.01) -> PipelineModel:
    """Fit the n-gram model on labelled hosts and paths (1: block)."""
    rows = spark.createDataFrame(list(labelled), "host string, path string, label int")
    hashing = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="url_grams",
                        outputCol="url_features")
    features = hashing.transform(
        rows.coalesce(1).withColumn("url_grams", char_grams(F.col("host"), F.col("path"))))
    model = LogisticRegression(
        featuresCol="url_features", labelCol="label", regParam=penalty, standardization=False,
        probabilityCol="url_probability", rawPredictionCol="url_margin",
        predictionCol="url_prediction").fit(features)
    return PipelineModel([hashing, model])


def judge(pages: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str, str]],
          key: str = "page_id", url: str = "url", threshold: float = 0.5) -> DataFrame:
    """Allow or block every URL: `page_id, host, path, rule, verdict, block_score`.

    A fitting rule decides; otherwise the model blocks from `threshold` on. Null URLs and those
    without `://` have an empty host and path, fit no rule and are judged by the model like any
    other. Repeated rows are each judged; other columns are ignored.
    """
    host, path = split_url(F.col(url))
    parts = pages.select(F.col(key).alias("page_id"), host.alias("host"), path.alias("path"))
    scored = model.transform(parts.withColumn("url_grams", char_grams(F.col("host"), F.col("path"))))
    score = vector_to_array("url_probability")[1]
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return (scored.select("page_id", "host", "path", rule.alias("fit"), score.alias("block_score"))
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce(F.col("fit.verdict"), F.when(
                        F.col("block_score") >= threshold, "block").otherwise("allow"))
                    .alias("verdict"), "block_score"))
