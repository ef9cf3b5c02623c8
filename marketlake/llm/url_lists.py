"""Decides web captures by the URL list entries in force when they were fetched.

Lists change: a domain is blocked, released and blocked again. Dated entries
become validity intervals (each ends when the list's next entry for the domain
begins), and every capture is joined as of its fetch time. An entry covers the
domain and all its subdomains; the longest domain wins, then a block over a
release.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Scheme, optional user, host.
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list, domain, blocked, valid_from, valid_to) from dated entries (list, domain, blocked, listed_at).

    Entries without a domain or date are void. Of several entries of one list
    for one domain and moment, a block wins. The last interval has no end.
    """
    clean = (
        entries.where("domain is not null and listed_at is not null")
        .groupBy("list", F.lower("domain").alias("domain"), F.col("listed_at").alias("valid_from"))
        .agg(F.max(F.coalesce("blocked", F.lit(False))).alias("blocked"))
    )
    later = Window.partitionBy("list", "domain").orderBy("valid_from")
    return clean.withColumn("valid_to", F.lead("valid_from").over(later))


def decide_captures(captures: DataFrame, entries: DataFrame, key: str = "capture_id") -> DataFrame:
    """One row per capture (url, fetched_at): key, host, blocked, and the list and domain that decided.

    A capture without a host, fetch time or matching entry is not blocked. Keys
    should be unique; rows with equal key, url and time get one decision each.
    """
    host = F.lower(F.nullif(F.regexp_extract("url", HOST, 1), F.lit("")))
    rows = captures.select(key, "fetched_at", host.alias("host"))
    # Decisions depend on host and time only, so each such pair is looked up once.
    asked = rows.where("host is not null and fetched_at is not null").select("host", "fetched_at").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    in_force = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    decided = (
        asked.withColumn("domain", F.explode(parents))
        .join(validity_intervals(entries), "domain")
        .where(in_force)
        .groupBy("host", "fetched_at")
        .agg(F.max(F.struct(F.length("domain").alias("size"), "blocked", "domain", "list")).alias("best"))
        .select("host", "fetched_at", "best.blocked", "best.list", "best.domain")
    )
    found = rows.join(decided, ["host", "fetched_at"], "left")
    return found.select(key, "host", "fetched_at", F.coalesce("blocked", F.lit(False)).alias("blocked"), "list", "domain")
