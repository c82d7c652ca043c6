"""URL block lists that change over time, applied as they stood at fetch time.

List entries are dated: each adds or removes a domain, a path below one, or the
one page that a path and its query string name.
They become validity intervals, and every capture is judged by the entries that
were active when it was fetched, for its host, the domains above it, the page and
all folders above it.  Everything runs as built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def normalised(pattern: Column) -> Column:
    """Lower case, without scheme, user, port, "www.", query, fragment and final slash."""
    bare = F.regexp_replace(F.lower(F.trim(pattern)), r"^([a-z][a-z0-9+.-]*:)?//", "")
    bare = F.regexp_replace(F.regexp_replace(bare, r"[?#].*$", ""), r"^[^/]*@", "")
    return F.regexp_replace(F.regexp_replace(bare, r"^([^/:]*):\d+", "$1"), r"^www\.|/+$", "")


def _query(pattern: Column) -> Column:
    """The query string as written, with its question mark; empty if there is none."""
    return F.regexp_extract(F.trim(pattern), r"^[^?#]*(\?[^#]+)", 1)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list_name, pattern, active_from, active_to) from dated changes (list_name, pattern, action, dated).

    An entry holds from its "add" until its next change; the last one has no
    end.  Of changes at the same moment a removal wins.  Rows without pattern
    or date are ignored.  An entry with a query string keeps it, in its own case.
    """
    place = normalised(F.col("pattern"))
    named = entries.where((place != "") & F.col("dated").isNotNull())
    changes = named.select("list_name", F.concat(place, _query(F.col("pattern"))).alias("pattern"), "action", "dated")
    changes = changes.groupBy("list_name", "pattern", "dated").agg(F.max("action").alias("action"))
    in_order = Window.partitionBy("list_name", "pattern").orderBy("dated")
    dated = changes.select("list_name", "pattern", "action", F.col("dated").alias("active_from"), F.lead("dated").over(in_order).alias("active_to"))
    return dated.where("action = 'add'").drop("action")


def _keys(address: Column, query: Column) -> Column:
    """The host, every domain above it, every folder above the page, and the page without and with its query string."""
    parts = F.split(address, "/")
    labels = F.split(parts[0], r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    return F.array_distinct(F.concat(domains, folders, F.array(F.concat(address, query))))


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Each capture (page_id, url, fetched_at) with the lists that block it and the entries that matched.

    Returns page_id, url, fetched_at, host, lists, matches and ``blocked``.  A
    capture without URL or fetch time is blocked by nothing.  Repeated rows are
    returned as often as they occur.
    """
    rows = captures.groupBy("page_id", "url", "fetched_at").agg(F.count("*").alias("copies"))
    url = F.coalesce("url", F.lit(""))
    address = normalised(url)
    keyed = rows.withColumn("host", F.split(address, "/")[0]).withColumn("pattern", F.explode(_keys(address, _query(url))))
    active = (keyed["fetched_at"] >= F.col("active_from")) & (F.col("active_to").isNull() | (keyed["fetched_at"] < F.col("active_to")))
    intervals = validity_intervals(entries).withColumnRenamed("pattern", "entry")
    met = keyed.join(intervals, (keyed["pattern"] == F.col("entry")) & active, "left")
    verdicts = met.groupBy("page_id", "url", "fetched_at", "host", "copies").agg(
        F.array_sort(F.collect_set("list_name")).alias("lists"), F.array_sort(F.collect_set("entry")).alias("matches")
    )
    verdicts = verdicts.withColumn("blocked", F.size("matches") > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return verdicts.drop("copies", "copy")
