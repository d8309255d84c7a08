"""URL filters: allow and block rules by host and path, and a classifier for the URLs that no rule judges.

The classifier is a logistic regression on hashed character n-grams of host and path. It is trained from a small
table of labelled URLs, so its cost doesn't depend on the number of URLs to judge.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lengths of the character n-grams.
GRAMS = (3, 4, 5)
#: Columns of the hashed features.
FEATURES = 1 << 16

#: Names of sites that a training corpus can do without: advertising and tracking, gambling, dubious offers, pornography, link farms.
UNWANTED_SITES = """
adserver ad-server ads-network banner-ads popup-ads sponsored-ads text-ads trackads click-tracker ad-tracking user-track pixel-tracking
affiliate-track casino online-casino casino-bonus royalcasino best-casinos live-poker slots-win win-money lucky-win jackpot-winner
free-spins sports-bets bets-online bet-today freebets betting-tips pills pills-online buy-pills diet-pills cheap-meds cheap-viagra
cheap-watches cheap-loans discount-pills adult adult-videos adult-dating adult-pics hot-adults xxx-movies sex-cams porn-tube nude-girls
link-farm linkfarm content-farm article-farm spam spam-links spamblog seo-spam spam-mailer free-traffic free-followers
""".split()

#: Names of ordinary sites.
ORDINARY_SITES = """
city-library university daily-courier museum gardening home-cooking weather travel-notes history-society primary-school mountain-club
physics software-manual bicycles theatre music-review parliament health-institute farmers-market savings-bank railway-station poetry
encyclopedia transport photography weekly-reader seaside-hotels heritage national-archive sailing-union education architecture bookshop
traditions chemistry-lab birdwatching free-software open-data chess-club addresses hiking-trails therapy-centre local-edition stationery
philosophy gazette windows-repair winter-sports better-homes alphabet trackside-cafe address-book adventure dairy-farm farming-today
village-chapel spanish-lessons thesaurus northern-lights interactions ethics orchestra whitewater the-herald another-thing inventions
translation information weaving thunder stones heating rations washington reading shelter whistle anderson forest
""".split()

#: Where pages of any site may lie.
ANY_PATH = ["/", "/en/", "/de/index.html", "/fr/1204", "/es/77.html", "/en/3315/", "/2023/05/story", "/page/12"]
#: Parts of a path that tell an unwanted page on an ordinary site.
UNWANTED_PATHS = ["/casino/bonus", "/ads/banner", "/track/click", "/bets/today", "/cheap-pills/buy", "/adult/xxx", "/porn/video", "/spam/links"]


class Rule(NamedTuple):
    """Judges a host with all its subdomains, for the paths that begin with `path`."""
    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, from the first `://` to the next `/`, `?` or `#` and with A to Z in lower case, and the path behind it.

    Both are empty for a null and where there is no `://`.
    """
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def grams(host: Column, path: Column) -> Column:
    """The character n-grams of host and path, which are told apart."""
    def of(part: Column, mark: str) -> list[Column]:
        marked = F.concat(F.lit(mark), part, F.lit(mark))
        # A lookahead matches at every character, so the n-grams overlap.
        return [F.transform(F.regexp_extract_all(marked, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)), lambda g: F.concat(F.lit(mark), g))
                for n in GRAMS]
    return F.concat(*of(host, "."), *of(path, "/"))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in table of labelled URLs: url and unwanted (0 or 1). Sites of both kinds have the same paths."""
    def url(i: int, site: str, path: str) -> str:
        return f"http://{('', 'www.', 'm.', 'blog.')[i % 4]}{site}.{('com', 'net', 'org')[i % 3]}{path}"

    rows = [(url(i + j, site, path), unwanted) for sites, unwanted in ((UNWANTED_SITES, 1.0), (ORDINARY_SITES, 0.0))
            for i, site in enumerate(sites) for j, path in enumerate(ANY_PATH)]
    rows += [(url(i + j, site, path), 1.0) for i, path in enumerate(UNWANTED_PATHS) for j, site in enumerate(ORDINARY_SITES[i::8])]
    return spark.createDataFrame(rows, "url string, unwanted double")


def fit(labelled: DataFrame, penalty: float = 0.0003) -> PipelineModel:
    """A classifier from a small table of labelled URLs (url, unwanted), with a ridge penalty on its weights."""
    rows = labelled.select(grams(*host_and_path(F.col("url"))).alias("grams"), "unwanted")
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(labelCol="unwanted", regParam=penalty, standardization=False),
    ]).fit(rows)


def judged_urls(urls: DataFrame, key: str, rules: list[Rule], model: PipelineModel) -> DataFrame:
    """A verdict on every URL: that of the longest rule that fits, else `block` where the classifier finds it unwanted.

    Returns the column `key`, host, path, rule (null without one), verdict and unwanted, the classifier's probability.
    Every row gets its own verdict, repeated ones too. A null or one without `://` has an empty host and path, which the
    classifier judges. An empty table gives no rows. Columns other than `key` and url are not read.
    """
    host, path = host_and_path(F.col("url"))
    parts = urls.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    scored = model.transform(parts.withColumn("grams", grams(F.col("host"), F.col("path"))))
    unwanted = vector_to_array("probability")[1]
    found = scored.select("key", "host", "path", unwanted.alias("unwanted"),
                          longest_rule(F.col("host"), F.col("path"), rules).alias("found"))
    return found.select(F.col("key").alias(key), "host", "path", F.col("found.rule").alias("rule"), F.coalesce(
        "found.verdict", F.when(F.col("unwanted") > 0.5, "block").otherwise("allow")).alias("verdict"), "unwanted")
