"""Allow and block pages by a list of hosts and paths.

A rule names a host and the beginning of a path. It fits that host and all its
subdomains; of several rules that fit, the longest decides. Every URL offers
its possible keys: each parent domain of its host with each beginning of its
path that is as long as some rule's. A blocked Bloom filter over the rules
drops nearly all of them where the table is read; the few left are joined with
the rules exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.bloom import bits_of, filter_words, word_bits_for, word_of

#: Largest filter over the rules, as a power of two of its words (32 MB).
LARGEST = 22
#: (host, path, verdict)
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _filter(rules: DataFrame, word_bits: int) -> Column:
    """The Bloom filter over the rules as an array, for use in any query."""
    words = filter_words(rules.select(F.xxhash64("rule_host", "rule_path").alias("key")), "key", word_bits)
    places = rules.sparkSession.range(1 << word_bits).join(words, F.col("id") == F.col("word"), "left")
    return places.agg(F.transform(
        F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))), lambda x: x["bits"])).scalar()


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to pages with a ``url`` column.

    ``rules`` has host, path and verdict. ``rule`` is the longest rule that
    fits (host and path in a row; of two equally long ones that with the longer
    host), NULL if none does; such a page gets the verdict ``otherwise``. A URL
    that is NULL or has no ``://`` has an empty host and path, and no rule fits.
    Equal URLs get equal verdicts; if a rule is listed twice, block wins.
    Columns of these four names are replaced, others stay.
    """
    listed = (rules.groupBy(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"))
              .agg(F.max("verdict").alias("rule_verdict")))
    count, lengths = listed.agg(F.count("*"), F.array_sort(F.collect_set(F.length("rule_path")))).first()
    word_bits = word_bits_for(count, LARGEST)
    pages = pages.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    labels = F.split("host", "\\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    begins = F.filter(F.array(*[F.substring("path", 1, n) for n in lengths]), lambda x: F.length(x) >= 0)
    keys = F.flatten(F.transform(domains, lambda host: F.transform(begins, lambda path: F.struct(
        host.alias("rule_host"), path.alias("rule_path"), F.xxhash64(host, path).alias("key")))))
    urls = pages.where("host <> ''").select("url", "host", "path").distinct()
    possible = (urls.select("url", F.explode(F.array_distinct(keys)).alias("k")).select("url", "k.*")
                .withColumn("bits", bits_of(F.col("key"), word_bits))
                .where(F.get(_filter(listed, word_bits), word_of(F.col("key"), word_bits)).bitwiseAND(F.col("bits")) == F.col("bits")))
    rule = F.struct(F.length(F.concat("rule_host", "rule_path")).alias("length"), F.length("rule_host").alias("host_length"),
                    F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict"))
    longest = possible.join(listed, ["rule_host", "rule_path"]).groupBy("url").agg(F.max(rule).alias("longest"))
    return pages.alias("page").join(longest.alias("fits"), F.expr("page.url = fits.url"), "left").select(
        *[F.col(f"page.`{c}`") for c in pages.columns if c not in ("rule", "verdict")],
        F.col("fits.longest.rule").alias("rule"), F.coalesce("fits.longest.verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the pages table by ``RULES``."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).drop("url")
