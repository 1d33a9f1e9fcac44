"""Allow and block rules for URLs, by host suffix and path prefix.

Each URL is expanded into the expressions that a rule for it could have, a
suffix of its host followed by a prefix of its path. Expressions meet rules by
an equi-join on the first bytes of their digests; the full digest then confirms
the rule, and the longest confirmed rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: (verdict, host, path prefix)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

#: Hexadecimal digits of a digest that the join compares.
SHORT = 8

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(urls: DataFrame) -> DataFrame:
    """page_id, host and path of each row of ``urls`` (page_id, url).

    The host reaches from after the first ``://`` up to ``/``, ``?``, ``#`` or
    the end, its A-Z lower-cased; the path from there up to ``?``, ``#`` or the
    end. A URL that is null or has no ``://`` has an empty host and path.
    """
    start = F.locate("://", F.col("url"))
    rest = F.when(start > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    place = F.regexp_extract(rest, r"^[^?#]*", 0)
    return urls.select("page_id", place.alias("place")).select(
        "page_id",
        F.translate(F.substring_index("place", "/", 1), UPPER, LOWER).alias("host"),
        F.expr("substring(place, length(substring_index(place, '/', 1)) + 1)").alias("path"),
    )


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge ``urls`` (page_id, url) by ``rules`` (verdict, host, path).

    A rule fits its host and all subdomains where the URL's path starts with the
    rule's. The longest fitting rule gives the verdict; of equally long ones the
    one with the longer host, then ``block``. Without a rule the verdict is
    ``default``. Returns page_id, host, path, rule (host and path, or null) and
    verdict for each row of ``urls``, repeated ones included.
    """
    parts = url_parts(urls)
    rules = rules.where("host is not null and path is not null and verdict is not null").select(
        F.concat("host", "path").alias("rule"),
        "verdict",
        F.length("host").alias("host_length"),
        F.length("path").alias("path_length"),
        F.sha2(F.concat("host", "path"), 256).alias("digest"),
    )
    # Path prefixes are only made in lengths that some rule has: at most as many as the longest path.
    lengths = sorted(row[0] for row in rules.select("path_length").distinct().collect())
    expressions = (
        parts.where("host != ''")
        .withColumn("labels", F.split("host", r"\."))
        .withColumn("first", F.explode(F.sequence(F.lit(1), F.size("labels"))))
        .withColumn("suffix", F.expr("array_join(slice(labels, first, size(labels)), '.')"))
        .withColumn("length", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")))
        .where("length <= length(path)")
        .select(
            "page_id", "host", "path",
            F.sha2(F.expr("concat(suffix, substring(path, 1, length))"), 256).alias("digest"),
        )
    )
    short = lambda table: F.substring(table["digest"], 1, SHORT)
    key = ["page_id", "host", "path"]
    ranked = F.struct(F.length("rule"), "host_length", F.col("verdict") == "block", "rule", "verdict")
    found = expressions.join(
        rules, (short(expressions) == short(rules)) & (expressions["digest"] == rules["digest"])
    ).select(*key, ranked.alias("ranked"))
    return (
        # The URLs themselves are added, so that one without a rule stays and repeated rows are counted.
        found.unionByName(parts.withColumn("rows", F.lit(1)), allowMissingColumns=True)
        .groupBy(*key)
        .agg(F.max("ranked").alias("best"), F.sum("rows").cast("int").alias("rows"))
        .withColumn("rows", F.explode(F.array_repeat(F.lit(True), F.col("rows"))))
        .select(*key, F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(rules, "verdict string, host string, path string")


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every crawled page's URL."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return judge_urls(pages, rule_table(spark, RULES))
