"""Allow and block rules for web addresses.

Every address is expanded into the expressions a rule could be written as: each suffix of
its host combined with each leading part of its path. Expressions meet the rules in an
equi-join on a short hash prefix; the full digest confirms a hit, and the longest rule that
fits decides. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGEST_PREFIX = 8  # hexadecimal digits of the digest that the join compares


def host_and_path(url: str) -> tuple[F.Column, F.Column]:
    """Host (A-Z in lower case) and path of the address in column ``url``; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _digest(host: F.Column, path: F.Column) -> F.Column:
    return F.sha2(F.concat_ws("\n", host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of every address.

    ``rules`` has host, path and verdict (``allow`` or ``block``). A rule fits its host and all
    subdomains of it where the address's path starts with the rule's path. The longest rule
    wins, then the one with the longer host, then ``block``. Addresses that no rule fits have a
    null rule and the ``default`` verdict. Rules with a null host or path are ignored, and
    columns of ``pages`` with the names of the new ones are replaced.

    Each distinct (host, path) is judged once, so repeated addresses cost nothing extra, and
    only the few (host, path, verdict) rows that rules fit are joined back.
    """
    host, path = host_and_path(url)
    rules = rules.select("host", "path", "verdict").dropna(subset=["host", "path"]).select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), F.col("verdict").alias("said"),
        _digest(F.col("host"), F.col("path")).alias("rule_digest"),
        F.length("path").alias("path_length")).withColumn("prefix", F.left("rule_digest", F.lit(DIGEST_PREFIX)))
    # The lengths that rule paths have: a handful of numbers, at most as many as a path is long.
    lengths = sorted(r[0] for r in rules.select("path_length").distinct().collect())
    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size("labels")),
                           lambda i: F.array_join(F.slice("labels", i, F.size("labels")), "."))
    paths = F.filter(F.array(*[F.when(F.length("path") >= n, F.left("path", F.lit(n))) for n in lengths or [0]]),
                     lambda p: p.isNotNull())
    best = F.max_by(F.struct("rule", "said"), F.struct(F.length("rule"), "host_length", F.col("said") == "block"))
    verdicts = (
        judged.select("host", "path").distinct().where("host != ''")
        .select("host", "path", labels.alias("labels"))
        .select("host", "path", F.explode(suffixes).alias("suffix"), paths.alias("starts"))
        .select("host", "path", "suffix", F.explode("starts").alias("start"))
        .select("host", "path", _digest(F.col("suffix"), F.col("start")).alias("digest"))
        .withColumn("prefix", F.left("digest", F.lit(DIGEST_PREFIX)))
        .join(rules, "prefix").where("digest = rule_digest")
        .groupBy("host", "path").agg(best.alias("best")))
    return (judged.join(verdicts, ["host", "path"], "left")
            .withColumns({"rule": F.col("best.rule"), "verdict": F.coalesce("best.said", F.lit(default))})
            .drop("best"))
