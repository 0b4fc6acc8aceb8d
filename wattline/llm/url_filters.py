"""Allow and block lists over URLs, matched by hashed host-suffix and path-prefix expressions.

A rule names a host and the start of a path. Each URL is expanded into every expression under
which a rule could name it: its host and all parent domains, each with every folder of its path.
Expressions and rules meet in an equi-join on a short hash prefix, as safe-browsing lists do, so
neither side compares strings it need not; the full digest and the rule's remaining path then
confirm each candidate. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else ''."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else ''."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _suffixes(host: Column, most: int) -> Column:
    """``host`` and its parent domains, as far as they have at most ``most`` labels."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most))),
                       lambda n: F.array_join(F.slice(labels, -n, n), "."))


def _folders(path: Column, most: int) -> Column:
    """'' and the start of ``path`` up to each of its first ``most`` slashes."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(most))),
                       lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))))


def _folder(path: Column) -> Column:
    """``path`` up to its last slash."""
    return F.regexp_extract(path, "^(.*/)?", 0)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """One row (page_id, host, path, rule, verdict) for each row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` ('allow' or 'block'). A rule fits its host
    and all subdomains when the URL's path starts with the rule's path. The longest fitting rule
    decides (then the longer host, then 'block'); without one, ``rule`` is null and the verdict
    is ``otherwise``. A null URL or one without ``://`` has an empty host and path, which only a
    rule with an empty host fits. Repeated rows are judged one by one, rules repeated or with
    nulls do no harm, and other columns of ``pages`` are not read.

    Expressions go no deeper than the deepest rule, so endless hosts and paths stay cheap. All
    expressions of one page are made in one task and reduced there before the shuffle, which
    moves about one short row a page; a list too large to broadcast is joined by shuffle, where
    adaptive execution splits expressions as common as 'com/'.
    """
    listed = rules.where("host is not null and path is not null and verdict is not null").select(
        F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.col("path").alias("rule_path"),
        F.col("verdict").alias("rule_verdict"))
    depth = listed.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")) - 1)).first()
    listed = listed.withColumn("rule_digest", F.sha2(F.concat("rule_host", F.lit(" "), _folder(F.col("rule_path"))), 256))
    listed = listed.withColumn("short", F.left("rule_digest", F.lit(8))).distinct()

    rows = pages.select(F.monotonically_increasing_id().alias("row"), "page_id",
                        url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    keys = (rows.withColumn("suffix", F.explode(_suffixes(F.col("host"), depth[0] or 1)))
            .withColumn("folder", F.explode(_folders(F.col("path"), depth[1] or 0)))
            .withColumn("digest", F.sha2(F.concat("suffix", F.lit(" "), "folder"), 256))
            .withColumn("short", F.left("digest", F.lit(8))))
    fits = (F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path")
    rule = F.concat("rule_host", "rule_path")
    hit = F.when(fits, F.struct(F.length(rule).alias("n"), F.length("rule_host").alias("h"),
                                (F.col("rule_verdict") == "block").alias("b"), rule.alias("rule"),
                                F.col("rule_verdict").alias("verdict")))
    return (keys.join(listed, "short", "left").groupBy("row")
            .agg(*[F.first(c).alias(c) for c in ("page_id", "host", "path")], F.max(hit).alias("best"))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))
