"""URL lists as they stood when each page was fetched.

A list is a history: dated entries add a pattern or take it off again. Each
pattern's history becomes intervals in which it was on the list, and a page is
judged by the interval that holds its fetch time. A pattern is a domain, which
covers its subdomains, or a host with the start of a path.

The join is on pattern and month: intervals are cut at month ends, so a
pattern with a long history, or one host with most of the pages, spreads over
many keys, and no page meets more than one interval of a pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertwell.llm.tables import free_name

ADDRESS = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#\s]+)(?::\d*)?([^?#\s]*)"


def patterns_of(url: Column) -> Column:
    """All patterns that cover a URL: its host and the domains above it, and the host with each part of the path.

    ``http://a.b.org/x/y`` gives ``a.b.org``, ``b.org``, ``org``, ``a.b.org/x``
    and ``a.b.org/x/y``. A null or malformed URL has none.
    """
    host = F.rtrim(F.lower(F.regexp_extract(url, ADDRESS, 1)), F.lit("."))
    labels = F.split(host, r"\.")
    steps = F.array_remove(F.split(F.regexp_extract(url, ADDRESS, 2), "/"), "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat_ws(".", F.slice(labels, i, F.size(labels))))
    paths = F.transform(
        F.filter(F.sequence(F.lit(0), F.size(steps)), lambda i: i > 0),
        lambda i: F.concat_ws("/", F.array(host), F.slice(steps, F.lit(1), i)),
    )
    return F.when(F.length(host) > 0, F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def listed_intervals(entries: DataFrame) -> DataFrame:
    """(``pattern``, ``since``, ``until``): when each pattern was on the list; ``until`` is null if it still is.

    ``entries`` has ``pattern``, ``at`` and ``listed``. Entries with a null are
    ignored; of several at one time a removal counts.
    """
    key = F.rtrim(F.trim("pattern"), F.lit("/"))
    host = F.lower(F.split_part(key, F.lit("/"), F.lit(1)))
    pattern = F.concat(host, F.substr(key, F.length(host) + 1))
    history = Window.partitionBy("pattern").orderBy("at")
    changes = (
        entries.where("pattern IS NOT NULL AND at IS NOT NULL AND listed IS NOT NULL")
        .groupBy(pattern.alias("pattern"), "at").agg(F.min("listed").alias("listed"))
    )
    return changes.withColumn("until", F.lead("at").over(history)).where("listed").select("pattern", F.col("at").alias("since"), "until")


def judge_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Adds ``listed`` and ``list_pattern`` to every capture.

    ``listed`` tells whether any pattern that covers the URL was on the list at
    the fetch time (an entry counts from its own time on), ``list_pattern`` the
    longest such pattern. A capture without a valid URL or a time is not
    listed. Existing columns of these names are replaced; repeated captures are
    judged once and returned as often as they occur.
    """
    url, time = F.col(f"`{url_col}`"), F.col(f"`{time_col}`")
    asked = captures.where(url.isNotNull() & time.isNotNull()).select(url.alias("asked_url"), time.alias("asked_at")).distinct()
    month = lambda t: F.trunc(t, "month")
    newest = asked.agg(F.max("asked_at").alias("newest"))  # one row: no interval matters beyond it
    last = F.greatest("since", F.least("newest", F.coalesce("until", "newest")))
    cut = listed_intervals(entries).join(F.broadcast(newest)).withColumn("month", F.explode(F.sequence(month("since"), month(last), F.expr("INTERVAL 1 MONTH")))).drop("newest")
    held = (F.col("asked_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("asked_at") < F.col("until")))
    found = (
        asked.select("*", month("asked_at").alias("month"), F.explode(patterns_of(F.col("asked_url"))).alias("pattern"))
        .join(cut, ["pattern", "month"]).where(held)
        .groupBy("asked_url", "asked_at").agg(F.max_by("pattern", F.struct(F.length("pattern"), "pattern")).alias("list_pattern"))
    )
    kept = captures.drop("listed", "list_pattern")
    names = [free_name(kept.columns, "asked_url"), free_name(kept.columns, "asked_at")]
    joined = kept.join(found.toDF(*names, "list_pattern"), (url == F.col(names[0])) & (time == F.col(names[1])), "left").drop(*names)
    return joined.withColumn("listed", F.col("list_pattern").isNotNull())
