"""Allowing and blocking URLs by host and path rules with a sort-merge range join.

A host's labels are reversed, so that ``net.example.www.`` starts with the key
of each of its parent domains. A rule's host then covers one interval of the
sorted keys, and these intervals nest. One sweep over rules and URLs in key
order carries a stack with the last rule host of each depth; a URL is subject
to those whose key starts its own.

The sweep runs in range partitions that also split a single busy host. What
the stack holds at the end of one partition is handed on to the next ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelake.llm.grouping import stored

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, _CAPITALS, _CAPITALS.lower()), path


def _key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict on each page's URL.

    ``pages`` needs ``page_id`` (unique) and ``url``; other columns are
    ignored. ``rules`` has ``host``, ``path`` (with its leading slash) and
    ``verdict``. A rule fits its host and all subdomains where the URL's path
    starts with the rule's; of several that fit, the longest text (host and
    path) wins, then the longer host. URLs that no rule fits, and null or
    malformed ones, get ``default``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path of the
    rule, null without one) and ``verdict``.
    """
    own = F.translate("host", _CAPITALS, _CAPITALS.lower())
    text = F.concat(own, "path")
    listed = (
        rules.select(_key(own).alias("key"), F.size(F.split(own, r"\.")).alias("depth"), F.struct(F.length(text).alias("size"), F.length(own).alias("host_size"), text.alias("rule"), "path", "verdict").alias("rule"))
        .groupBy("key", "depth")
        .agg(F.collect_set("rule").alias("rules"))
    )
    depths = range(1, (listed.agg(F.max("depth")).first()[0] or 0) + 1)
    host, path = host_and_path(pages["url"])
    urls = pages.select(_key(host).alias("key"), F.lit(None).cast("int").alias("depth"), F.lit(None).cast(listed.schema["rules"].dataType).alias("rules"), pages["page_id"], host.alias("host"), path.alias("path"))
    urls = urls.withColumns({"host": F.coalesce("host", F.lit("")), "path": F.coalesce("path", F.lit("")), "key": F.coalesce("key", F.lit("."))})
    events = urls.unionByName(listed, allowMissingColumns=True)
    # Null page_ids sort first: a rule comes before the URLs of its own host.
    dealt = stored(events.repartitionByRange("key", "page_id").withColumn("part", F.spark_partition_id()), "url-events")

    entry = F.struct("key", "rules")
    last = dealt.groupBy("part").agg(F.count("*").alias("rows"), *[F.max_by(F.when(F.col("depth") == d, entry), F.when(F.col("depth") == d, F.col("key"))).alias(f"end_{d}") for d in depths])
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = last.select("part", *[F.last(f"end_{d}", ignorenulls=True).over(earlier).alias(f"from_{d}") for d in depths])

    sweep = Window.partitionBy("part").orderBy("key", "page_id").rowsBetween(Window.unboundedPreceding, 0)
    stack = dealt.select("*", *[F.last(F.when(F.col("depth") == d, entry), ignorenulls=True).over(sweep).alias(f"at_{d}") for d in depths]).where("depth is null").join(handed_on, "part")
    active = [F.coalesce(f"at_{d}", f"from_{d}") for d in depths]
    nothing = F.array().cast(listed.schema["rules"].dataType)
    fitting = [F.when(F.col("key").startswith(a["key"]), F.filter(a["rules"], lambda r: F.col("path").startswith(r["path"]))).otherwise(nothing) for a in active]
    best = F.array_max(F.flatten(F.array(*[F.coalesce(f, nothing) for f in fitting]))) if fitting else F.lit(None).cast(listed.schema["rules"].dataType.elementType)
    return stack.select("page_id", "host", "path", best.alias("best")).select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
