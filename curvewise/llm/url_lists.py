"""Checks captures of URLs against dated lists, as the lists stood when each page was fetched.

Every entry of a list comes with the date of a change: from then on it is listed, or no longer. The changes of an
entry become intervals of validity, and a capture is blocked by the entries whose interval holds its fetch date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvewise.llm.staging import measured

_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
_PATH = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*(/[^?#]*)"


def _trimmed(site: Column) -> Column:
    return F.rtrim(F.lower(site), F.lit("."))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """(list, entry, valid_from, valid_to) from dated ``changes`` (list, entry, changed_on, listed).

    ``valid_to`` is the date of the next change, not included, or NULL. If an entry is both added and removed on a
    day, it counts as listed from that day. Changes without an entry or a date are left out. Entries are hosts
    (``example.com``, for all hosts below it too) or hosts with a path (``example.com/shop``, for all pages below it).
    """
    host, path = F.split_part("entry", F.lit("/"), F.lit(1)), F.regexp_extract("entry", "^[^/]*(/.*?)/*$", 1)
    days = changes.select("list", F.concat(_trimmed(host), path).alias("entry"), F.to_date("changed_on").alias("valid_from"), "listed")
    days = days.where("entry <> '' and valid_from is not null").groupBy("list", "entry", "valid_from").agg(F.coalesce(F.max("listed"), F.lit(False)).alias("listed"))
    later = Window.partitionBy("list", "entry").orderBy("valid_from")  # one row for each day at most
    return days.withColumn("valid_to", F.lead("valid_from").over(later)).where("listed").drop("listed")


def filter_urls(captures: DataFrame, changes: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """``captures`` with ``blocked_by``, the sorted names of the lists that held the URL at the fetch date, and ``blocked``.

    Captures keep their rows and columns. Without a host or a fetch date nothing blocks them. Case, user, port and
    a dot at the end of the host don't count.
    """
    host = _trimmed(F.regexp_extract(url, _HOST, 1))
    path = F.rtrim(F.regexp_extract(url, _PATH, 1), F.lit("/"))
    intervals = measured(validity_intervals(changes), "list-intervals")

    pages = captures.select(host.alias("host"), path.alias("path")).where("host <> ''").distinct()
    labels, folders = F.split("host", r"\."), F.split("path", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    below = F.transform(F.sequence(F.lit(2), F.greatest(F.size(folders), F.lit(2))), lambda i: F.concat("host", F.array_join(F.slice(folders, 1, i), "/")))
    keys = pages.select("host", "path", F.explode(F.array_distinct(F.concat(above, F.when(F.col("path") != "", below).otherwise(F.array())))).alias("entry"))
    matched = keys.join(intervals, "entry").groupBy("host", "path").agg(F.collect_set(F.struct("list", "valid_from", "valid_to")).alias("_entries"))
    matched = measured(matched, "listed-pages").select(F.col("host").alias("_host"), F.col("path").alias("_path"), "_entries")

    day = F.to_date(fetched)
    active = F.filter("_entries", lambda e: (e["valid_from"] <= day) & (e["valid_to"].isNull() | (day < e["valid_to"])))
    names = F.array_sort(F.array_distinct(F.transform(active, lambda e: e["list"])))
    joined = captures.join(matched, (host == F.col("_host")) & (path == F.col("_path")), "left")
    found = joined.withColumn("blocked_by", F.coalesce(names, F.array().cast("array<string>"))).drop("_host", "_path", "_entries")
    return found.withColumn("blocked", F.size("blocked_by") > 0)
