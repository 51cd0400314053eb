"""URL filter by dated lists: each capture is judged by the entries active when it was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity(changes: DataFrame) -> DataFrame:
    """List entries ``(domain, category, valid_from, valid_to)`` from dated changes.

    ``changes (domain, changed_at, category)`` names the category from a
    moment on; null takes the domain off the list.  An entry lasts until the
    domain's next change.  Of changes at the same moment the greatest
    category counts.  Changes without domain or time are ignored.
    """
    known = changes.where("domain is not null and changed_at is not null")
    single = known.groupBy(F.lower("domain").alias("domain"), "changed_at").agg(F.max("category").alias("category"))
    following = Window.partitionBy("domain").orderBy("changed_at")
    entries = single.select("domain", "category", F.col("changed_at").alias("valid_from"), F.lead("changed_at").over(following).alias("valid_to"))
    return entries.where("category is not null")


def host(url: str) -> Column:
    """The host of a URL in lower case, without user, port or a final dot; null if there is none."""
    found = F.regexp_extract(F.lower(F.col(url).cast("string")), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.regexp_replace(found, r"\.$", ""), F.lit(""))


def judge(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Add ``listed_domain`` and ``category``, the entry that held for each capture's host when it was fetched, and ``blocked``.

    An entry for a domain covers its subdomains; the longest listed domain
    wins.  Entries are gathered for each distinct host first, so a host with
    very many captures meets one row.  Captures without a readable host or
    time are not blocked.  A column named like a new one is replaced.
    """
    kept = [c for c in captures.columns if c not in ("listed_domain", "category", "blocked")]
    rows = captures.select(*(F.col(f"`{c}`") for c in kept), host(url).alias("its host"))
    labels = F.split("its host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    hosts = rows.select("its host").where("`its host` is not null").distinct().withColumn("domain", F.explode(parents))
    entry = F.struct(F.length("domain").alias("size"), "domain", "category", "valid_from", "valid_to")
    gathered = hosts.join(validity(changes), "domain").groupBy("its host").agg(F.collect_list(entry).alias("its entries"))
    moment = F.col(f"`{fetched_at}`")
    active = F.filter("its entries", lambda e: (e.valid_from <= moment) & (e.valid_to.isNull() | (moment < e.valid_to)))
    judged = rows.join(gathered, "its host", "left").withColumn("its entry", F.array_max(active))
    return judged.select(
        *(F.col(f"`{c}`") for c in kept),
        F.col("its entry")["domain"].alias("listed_domain"),
        F.col("its entry")["category"].alias("category"),
        F.col("its entry").isNotNull().alias("blocked"),
    )
