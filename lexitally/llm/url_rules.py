"""Verdicts on web addresses from a table of host and path rules.

A rule for a host holds for its subdomains too. With the labels of a host written in reverse
(``com.example.www.``), a host and its subdomains are one interval of the sort order, and the
intervals of different hosts nest or are apart. Rules and addresses are sorted together; a
sweep keeps the rules open at each point, and each address takes the longest open rule whose
path it starts with. The order is split into ranges that are swept side by side, each
starting with the rules left open by the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.llm.staging import Staging

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def reversed_host(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``; an empty host stays empty."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _rule_events(rules: DataFrame) -> DataFrame:
    """``(key, open)``: the rules open from ``key`` on, longest first, where that changes."""
    rules = (
        rules.where("host IS NOT NULL AND path IS NOT NULL")
        .select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("rule", F.concat("host", "path"))
    )
    hosts = rules.select("host").distinct()
    labels = F.split("host", r"\.")
    enclosing = hosts.select(
        F.col("host").alias("inner"),
        F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("host"),
    )
    held = F.struct(-F.length("rule"), -F.length("host"), "rule", "path", "verdict", "host")
    open_rules = enclosing.join(rules, "host").groupBy("inner").agg(F.sort_array(F.collect_list(held)).alias("open"))
    key = reversed_host(F.col("inner"))
    begins = open_rules.select(key.alias("key"), "open")
    # "/" follows "." in the sort order and is in no host, so it ends the interval.
    ends = open_rules.where("inner <> ''").select(
        F.regexp_replace(key, r"\.$", "/").alias("key"),
        F.expr("filter(open, r -> r.host <> inner)").alias("open"),
    )
    return begins.union(ends)


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """Judge each address by the longest rule that fits it.

    ``rules(host, path, verdict)``: a rule fits its host and all subdomains if the address's
    path starts with the rule's. Length counts host and path together, then the host alone.
    Returns ``(id_col, host, path, rule, verdict)`` per row of ``urls``; ``rule`` is null and the verdict is
    ``default`` where none fits. A null address, or one without ``://``, has an empty host
    and path. Rules with a null host or path are ignored; of a rule given twice with two
    verdicts, the greater string holds. Repeated rows are judged each; other columns are
    ignored; an empty table gives an empty result. The rules of one host and of the hosts
    above it travel together, so they must fit in a row.
    """
    staging = Staging(urls.sparkSession, "url-rules")
    url = F.col(url_col).cast("string")
    addresses = urls.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    events = _rule_events(rules)
    line = addresses.select(
        reversed_host(F.col("host")).alias("key"), F.lit(1).alias("kind"), F.xxhash64("path", "id").alias("spread"), "id", "host", "path"
    ).unionByName(events.withColumns({"kind": F.lit(0), "spread": F.lit(0).cast("long")}), allowMissingColumns=True)
    line = staging.save(line.repartitionByRange("key", "kind", "spread").withColumn("range", F.spark_partition_id()))

    # One row per range: few, whatever the number of addresses.
    event_key = F.when(F.col("kind") == 0, F.col("key"))
    left_open = line.groupBy("range").agg(F.max_by("open", event_key).alias("open"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = left_open.select("range", F.last("open", ignorenulls=True).over(before).alias("carried"))

    sweep = Window.partitionBy("range").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = line.withColumn("open", F.last("open", ignorenulls=True).over(sweep)).where("kind = 1")
    swept = swept.join(F.broadcast(carried), "range", "left").withColumn("open", F.coalesce("open", "carried"))
    fit = F.expr("filter(open, r -> startswith(path, r.path))")
    return swept.withColumn("fit", F.get(fit, F.lit(0))).select(
        F.col("id").alias(id_col), "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", F.lit(default)).alias("verdict")
    )
