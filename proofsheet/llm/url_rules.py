"""Allow and block rules for URLs, matched by a sorted sweep.

A rule names a host and a path. It fits that host and all its subdomains, if
the URL's path starts with the rule's path; of several, the longest wins.

Method: a host's labels in reverse order, each followed by a dot, make a key
in which all subdomains of a host share its key as prefix, so a rule covers an
interval of keys. Interval borders and URLs are sorted together. A border
carries the stack of rules active from there on, nested ones last, and each URL
takes the stack of the last border before it. Sorting is by ranges of keys and
URLs, so the URLs of one host may fill many partitions; the stack that is open
at the end of a block is handed on to the blocks after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proofsheet.session import ensure_checkpoint_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))


def host_key(host: Column) -> Column:
    """``www.example.com`` becomes ``com.example.www.``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _borders(rules: DataFrame) -> DataFrame:
    """Keys at which the active rules change, with the stack from there on."""
    rows = rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL").select(
        host_key(F.col("host")).alias("key"), "path",
        F.struct((F.length("host") + F.length("path")).alias("length"), F.concat("host", "path").alias("rule"),
                 "verdict", "path").alias("entry"))
    nodes = rows.groupBy("key").agg(F.collect_set("entry").alias("own"))
    # All hosts above a rule's host, and the host itself.
    labels = F.split("key", r"\.")
    above = nodes.select("key", F.explode(F.sequence(F.lit(1), F.size(labels) - 1)).alias("depth")).select(
        "key", F.concat(F.array_join(F.slice(labels, F.lit(1), F.col("depth")), "."), F.lit(".")).alias("outer"))
    stacks = above.join(nodes.select(F.col("key").alias("outer"), "own"), "outer").groupBy("key").agg(
        F.flatten(F.collect_list("own")).alias("inside"),
        F.flatten(F.collect_list(F.when(F.col("outer") != F.col("key"), F.col("own")))).alias("outside"))
    # "/" is the character after ".", so it ends the interval of a key.
    closing = F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit("/"))
    return stacks.select(F.explode(F.array(
        F.struct(F.col("key").alias("key"), F.col("inside").alias("stack")),
        F.struct(closing.alias("key"), F.col("outside").alias("stack")))).alias("b")).select("b.*")


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule (null if none fits) and verdict to the pages.

    ``rules`` has host, path and verdict; rows with a null in them are left
    out, and of equal rules with different verdicts the later verdict in the
    alphabet wins. A null URL or one without ``://`` has an empty host and
    path, which no rule fits. Input columns with the added names give way. The
    pages are sorted with all their columns, so select what is needed first.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    url = F.col(url_col)
    named = pages.withColumns({"__host": url_host(url), "__path": url_path(url)}).drop("host", "path", "rule", "verdict")
    named = named.withColumns({"__key": host_key(F.col("__host")), "__page": F.lit(1)})
    events = named.unionByName(
        _borders(rules).select(F.col("key").alias("__key"), F.col("stack").alias("__stack"), F.lit(0).alias("__page")),
        allowMissingColumns=True)
    events = events.repartitionByRange("__key", "__page", F.xxhash64(url_col))
    events = events.withColumn("__block", F.spark_partition_id()).checkpoint()

    so_far = Window.partitionBy("__block").orderBy("__key", "__page").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = events.withColumn("__open", F.last("__stack", ignorenulls=True).over(so_far))
    # One row per block: the stack left open by the blocks before it.
    ends = events.groupBy("__block").agg(F.max_by(F.col("__stack"), F.when(F.col("__page") == 0, F.col("__key"))).alias("__left"))
    earlier = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("__block", F.last("__left", ignorenulls=True).over(earlier).alias("__handed"))
    swept = swept.where("__page = 1").join(F.broadcast(ends), "__block")

    fits = F.filter(F.coalesce("__open", "__handed"), lambda rule: F.startswith(F.col("__path"), rule["path"]))
    best = swept.withColumn("__best", F.array_max(fits))
    kept = [F.col(f"`{c}`") for c in named.columns if not c.startswith("__")]
    return best.select(*kept, F.col("__host").alias("host"), F.col("__path").alias("path"),
                       F.col("__best.rule").alias("rule"), F.coalesce("__best.verdict", F.lit(default)).alias("verdict"))
