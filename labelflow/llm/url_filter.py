"""URL rules by hashed host-suffix and path-prefix expressions.

A rule names a host and a start of the path. It fits that host and its subdomains. As in the usual
hash-list protocols for unsafe sites, each URL is expanded into the expressions that a rule could equal:
every suffix of its host at a dot, with every start of its path that is as long as some rule's path.
Expressions and rules meet in an equi-join on a short prefix of their SHA-256 digests; the full digests
confirm a match. Of the rules that fit, the longest one wins (then the longer host, then a block).

Only the digests of the rules travel, and Spark broadcasts them when they are small enough for its own
limit. Otherwise the join is a shuffle join, whose skewed partitions Spark splits.

A null URL, or one without ``://``, has an empty host and path and gets the default verdict. Rows are
judged one by one, so repeated rows and repeated keys stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.llm.text import lower_ascii

#: Leading hex digits of a digest that form the join key.
SHORT = 8


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path (without query and fragment); both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return (lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", *, default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` (host and path of the winner, or null) and ``verdict``.

    ``rules`` has the columns host, path and verdict. Repeated rules count once.
    """
    names = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    digest = F.sha2(F.concat_ws("\n", "host", "path"), 256)
    known = rules.select(
        F.substring(digest, 1, SHORT).alias("_short"), digest.alias("_digest"),
        F.struct(
            (F.char_length("host") + F.char_length("path")).alias("length"), F.char_length("host").alias("host_length"),
            F.col("verdict"), F.concat("host", "path").alias("rule"),
        ).alias("_rule")).groupBy("_short", "_digest").agg(F.max("_rule").alias("_rule"))
    lengths = rules.agg(F.sort_array(F.collect_set(F.char_length("path")))).scalar()

    host, path = split_url(F.col(url))
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.filter("_lengths", lambda n: n <= F.char_length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    row = F.struct(*names, "host", "path")
    expanded = (
        pages.withColumns({"host": host, "path": path, "_lengths": F.coalesce(lengths, F.array().cast("array<int>"))})
        .withColumns({"_row": F.monotonically_increasing_id(), "_page": row, "_paths": paths})
        .select("_row", "_page", "_paths", F.explode(hosts).alias("_host"))
        .select("_row", "_page", F.explode_outer("_paths").alias("_path"), "_host")
        .withColumn("_full", F.sha2(F.concat_ws("\n", "_host", "_path"), 256))
    )
    met = expanded.join(
        known, (F.substring("_full", 1, SHORT) == F.col("_short")) & (F.col("_full") == F.col("_digest")), "left")
    best = met.groupBy("_row").agg(F.any_value("_page").alias("_page"), F.max("_rule").alias("_rule"))
    return best.select("_page.*", F.col("_rule.rule").alias("rule"),
                       F.coalesce("_rule.verdict", F.lit(default)).alias("verdict"))
