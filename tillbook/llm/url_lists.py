"""Filtering page captures by URL lists as they stood when each page was fetched.

A list changes over time: dated entries add or remove a host or a path below one. The
entries of a pattern become validity intervals, and every capture is joined with the
intervals, of its own host or any parent domain, that hold its fetch time. Later edits
of a list so never change how older captures are judged.

Everything is DataFrame work. Captures are joined once, on a pattern's registered part; a
host with a large share of all captures is an ordinary skewed join key, which adaptive
execution splits because the join is the only operation on that shuffle.

Defined results: a capture without URL, host or fetch time matches nothing and is kept;
repeated captures are judged each on their own, and repeated entries count once. Of
entries for one pattern at the same moment, a removal wins. Entries without pattern, list
or date are ignored; an empty list keeps every capture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Host names have at most 127 labels; a list entry names at least the last two.
_MAX_LABELS = 127


def url_host(url: Column) -> Column:
    """Lower-case host of a URL, without credentials, port and trailing dot; null if there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+?)\.?(?:[:/?#]|$)", 1)
    return F.when(host != "", host)


def url_path(url: Column) -> Column:
    """Path of a URL, at least "/"."""
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*(/[^?#]*)", 1)
    return F.when(path != "", path).otherwise(F.lit("/"))


def parent_domains(host: Column) -> Column:
    """The host and each parent domain of at least two labels."""
    labels = F.split(host, r"\.")
    last = F.greatest(F.size(labels) - 1, F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda at: F.array_join(F.slice(labels, at, _MAX_LABELS), "."))


def list_intervals(entries: DataFrame) -> DataFrame:
    """Validity intervals [valid_from, valid_to) of the patterns on each list.

    ``entries``: list_name, pattern (a host, with a path after it or not), action ("add" or
    "remove") and changed_at. An interval without end is still valid.
    """
    known = entries.where("list_name IS NOT NULL AND pattern IS NOT NULL AND changed_at IS NOT NULL")
    moments = known.groupBy("list_name", F.lower("pattern").alias("entry"), "changed_at").agg(
        F.min(F.col("action") == "add").alias("listed")
    )
    history = Window.partitionBy("list_name", "entry").orderBy("changed_at")
    changes = moments.withColumn("before", F.lag("listed", 1, False).over(history)).where("listed != before")
    return (
        changes.withColumn("valid_to", F.lead("changed_at").over(history))
        .where("listed")
        .select(
            "list_name",
            F.substring_index("entry", "/", 1).alias("domain"),
            # Ends in a slash, so that it covers whole parts of a path only.
            F.concat(F.regexp_extract("entry", "(/.*[^/])/*$", 1), F.lit("/")).alias("prefix"),
            F.col("changed_at").alias("valid_from"),
            "valid_to",
        )
    )


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """page_id, url, fetched_at, the lists that blocked the capture when fetched, and ``kept``."""
    intervals = list_intervals(entries).groupBy("domain").agg(
        F.collect_set(F.struct("list_name", "prefix", "valid_from", "valid_to")).alias("intervals")
    )
    own = captures.select("page_id", "url", "fetched_at", url_host(F.col("url")).alias("host"))
    # Which entries can matter is settled per distinct host; captures then join one row each.
    hosts = own.select("host").where("host IS NOT NULL").distinct()
    listed = (
        hosts.select("host", F.explode(parent_domains(F.col("host"))).alias("domain"))
        .join(intervals, "domain")
        .groupBy("host")
        .agg(F.flatten(F.collect_list("intervals")).alias("intervals"))
    )
    path = F.concat(F.lower(url_path(F.col("url"))), F.lit("/"))
    active = F.filter(
        "intervals",
        lambda entry: (entry.valid_from <= F.col("fetched_at"))
        & (entry.valid_to.isNull() | (F.col("fetched_at") < entry.valid_to))
        & F.startswith(path, entry.prefix),
    )
    lists = F.array_sort(F.array_distinct(F.transform(active, lambda entry: entry.list_name)))
    judged = own.join(listed, "host", "left").select(
        "page_id", "url", "fetched_at", F.coalesce(lists, F.array().cast("array<string>")).alias("blocked_by")
    )
    return judged.withColumn("kept", F.size("blocked_by") == 0)
