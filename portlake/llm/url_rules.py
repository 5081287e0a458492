"""Judge URLs by host and path rules with a sorted sweep.

A host's labels are reversed (`www.example.com` becomes `com,example,www`), so the URLs that a rule
covers are one interval of sorted keys, and intervals either nest or are apart. URLs and rules are sorted together; the sweep carries the
stack of rules that are open at each key, and a URL takes the longest that covers it. Rules
may be as many as URLs: nothing is broadcast and no URL is compared with all rules.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: str | Column) -> Column:
    """What stands after the first `://` up to `/`, `?`, `#` or the end, with A-Z in lower case; empty without `://`."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def url_path(url: str | Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _key(labels: Column, path: str) -> Column:
    return F.concat(F.array_join(F.reverse(labels), ","), F.lit(")"), F.col(path))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Each rule's key with its stack: itself and all rules that contain it, as structs, shortest first.

    Hosts are taken in lower case. Of rules for the same host and path, block wins. Rules with a null are left out.
    """
    rules = rules.select(F.translate("host", ascii_uppercase, ascii_lowercase).alias("host"), "path", "verdict").dropna()
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).withColumn("key", _key(F.split("host", r"\."), "path"))
    item = F.struct(F.length("key").alias("size"), F.concat("host", "path").alias("rule"), "verdict", "key")
    first = F.length("key") - F.length("path")
    prefixes = rules.select(F.col("key").alias("inner"), F.explode(F.transform(F.sequence(first, F.length("key")), lambda n: F.substring("key", F.lit(1), n))).alias("key"))
    return prefixes.join(rules.select("key", item.alias("item")), "key").groupBy("inner").agg(F.sort_array(F.collect_list("item")).alias("stack")).withColumnRenamed("inner", "key")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", sections: int | None = None) -> DataFrame:
    """All rows and columns of `pages`, with host, path, rule and verdict for their url.

    `rules` has host, path (from its `/`) and verdict (allow or block). A rule covers its host and all subdomains where the
    URL's path starts with the rule's; the longest rule wins. Without one, rule is null
    and the verdict is `default`. A null url, or one without `://`, has an empty host and path.
    Columns of these names are replaced; repeated URLs are judged once.

    URLs are dealt over `sections` by a hash, by default as many as the session has shuffle partitions, so a host with most of
    them is swept by several tasks. Each section gets all rules: take fewer where the rules outweigh a section's URLs.
    """
    sections = sections or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = pages.withColumns({"host": url_host("url"), "path": url_path("url")}).drop("rule", "verdict")
    urls = parts.select("host", "path").distinct().withColumn("labels", F.split("host", r"\."))
    levels = F.transform(F.sequence(F.lit(1), F.size("labels")), lambda i: F.slice("labels", i, F.size("labels")))
    urls = urls.select("host", "path", F.pmod(F.xxhash64("host", "path"), F.lit(sections)).alias("section"), F.explode(levels).alias("labels"))
    urls = urls.select("section", _key(F.col("labels"), "path").alias("key"), "host", "path")
    opened = rule_stacks(rules).withColumn("section", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(sections - 1).cast("long"))))
    sweep = Window.partitionBy("section").orderBy("key", F.col("host").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = urls.unionByName(opened, allowMissingColumns=True).withColumn("open", F.last("stack", ignorenulls=True).over(sweep)).filter("host is not null")
    covering = F.filter("open", lambda rule: F.startswith(F.col("key"), rule["key"]))
    longest = swept.withColumn("best", F.try_element_at(covering, F.lit(-1))).filter("best is not null")
    best = longest.groupBy("host", "path").agg(F.max(F.struct(F.length("best.rule").alias("size"), "best.rule", "best.verdict")).alias("best"))
    # Joined on one text, not on the grouping's columns, so that Spark deals both sides anew and can split a frequent URL.
    best = best.select(F.concat("host", F.lit(" "), "path").alias("_url"), "best.rule", "best.verdict")
    judged = parts.withColumn("_url", F.concat("host", F.lit(" "), "path")).join(best, "_url", "left").drop("_url")
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
