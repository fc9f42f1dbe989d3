"""Allow and block rules for web addresses, matched by a sort-merge range join.

Hosts are written backwards (``com.example.blog.``), so that a host and all its subdomains form one
interval of the sorted keys. The bounds of all rule intervals are swept in key order; intervals
nest, and slot *d* of the running state holds the interval opened last at depth *d*, which makes the
open slots the stack of active rules. Every host takes the state at the last bound before its key;
among the active rules whose path the address starts with, the longest decides.

Each distinct host is matched once, so a host with a third of all addresses costs one key. The sweep
over hosts runs in segments of the key range (see ``postflow.operators.sequence``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.operators.sequence import running_max_before

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SEGMENT_CHARS = 8


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of a host from last to first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _stacks(rules: DataFrame) -> DataFrame:
    """The active rules after every interval bound: ``top``, ``key``, ``stack``."""
    hosts = (
        rules.where(F.col("host").isNotNull() & (F.col("host") != ""))
        .groupBy(host_key(F.translate("host", _UPPER, _LOWER)).alias("key"))
        .agg(F.collect_set(F.struct(F.translate("host", _UPPER, _LOWER).alias("host"), F.coalesce("path", F.lit("/")).alias("path"), "verdict")).alias("rules"))
    )
    # "/" follows "." in byte order, so key[:-1] + "/" is the first key past the interval.
    bounds = hosts.select(
        "key",
        "rules",
        F.explode(
            F.array(
                F.struct(F.col("key").alias("bound"), F.lit(1).alias("step")),
                F.struct(F.concat(F.expr("left(key, length(key) - 1)"), F.lit("/")).alias("bound"), F.lit(-1).alias("step")),
            )
        ).alias("b"),
    ).select(F.substring_index("key", ".", 1).alias("top"), F.col("b.bound").alias("bound"), F.col("b.step").alias("step"), "rules")
    sweep = Window.partitionBy("top").orderBy("bound", "step")
    deep = bounds.withColumn("depth", F.sum("step").over(sweep)).checkpoint()
    deepest = deep.agg(F.max("depth")).first()[0] or 0
    slots = [
        F.when(F.col("depth") >= d, F.last(F.when((F.col("step") == 1) & (F.col("depth") == d), F.col("rules")), True).over(sweep))
        for d in range(1, deepest + 1)
    ]
    none = F.array().cast(bounds.schema["rules"].dataType)
    stack = F.flatten(F.filter(F.array(*slots), lambda s: s.isNotNull())) if slots else none
    return deep.select("top", F.col("bound").alias("key"), stack.alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if the
    address's path starts with the rule's path; the longest rule (host and path) wins, then the
    longer host, then the smaller text. ``rule`` is its host and path; where none fits, it is NULL and
    the verdict is ``default``. NULL addresses and those without ``://`` have an empty host and path,
    which no rule fits. Columns of ``pages`` with these four names are replaced.
    """
    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    stacks = _stacks(rules)
    kind = stacks.schema["stack"].dataType
    hosts = judged.select("host").where("host != ''").distinct().select(
        F.substring_index(host_key(F.col("host")), ".", 1).alias("top"),
        host_key(F.col("host")).alias("key"),
        F.lit(1).alias("asks"),
        "host",
        F.lit(None).cast(kind).alias("stack"),
    )
    both = hosts.unionByName(stacks.select("top", "key", F.lit(0).alias("asks"), F.lit(None).cast("string").alias("host"), "stack"))
    state = F.when(F.col("asks") == 0, F.struct("key", "stack"))
    active = (
        running_max_before(
            both.withColumn("state", state).drop("stack"), ["top"], ["key", "asks"], "state", "before", F.substring("key", 1, _SEGMENT_CHARS)
        )
        .where("asks = 1 and size(before.stack) > 0")
        .select("host", F.col("before.stack").alias("_stack"))
    )
    fitting = F.filter("_stack", lambda r: F.startswith(F.col("path"), r["path"]))
    ranked = F.array_sort(
        F.transform(
            fitting,
            lambda r: F.struct(
                (-F.length(r["host"]) - F.length(r["path"])).alias("total"),
                (-F.length(r["host"])).alias("by_host"),
                F.concat(r["host"], r["path"]).alias("rule"),
                r["verdict"].alias("verdict"),
            ),
        )
    )
    best = F.get(ranked, F.lit(0))
    return (
        judged.join(active, "host", "left")
        .withColumns({"rule": best["rule"], "verdict": F.coalesce(best["verdict"], F.lit(default))})
        .drop("_stack")
    )
