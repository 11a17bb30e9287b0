"""Filter captures of web pages by the URL lists that were in force when each was fetched.

Dated additions and removals of domains become validity intervals, and every
capture is joined as of its fetch time, so a rerun over old captures decides
as the lists stood then.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without user, port and last dot; NULL if it has none."""
    host = F.regexp_extract(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    host = F.lower(F.regexp_replace(host, r"\.+$", ""))
    return F.when(host != "", host)


def domains_of(host: Column) -> Column:
    """A host and all domains above it."""
    parts = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)),
                       lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``domain``, ``valid_from`` and ``valid_to`` (NULL while in force) from dated list entries.

    ``entries`` has ``domain``, ``listed`` (true: added, false: removed) and
    ``changed_at``.  Repeated entries change nothing; of an addition and a
    removal at one time the addition counts.  Rows with a NULL are skipped.
    """
    changes = (entries.select(F.lower(F.trim("domain")).alias("domain"), "listed", "changed_at").dropna()
               .groupBy("domain", "changed_at").agg(F.max("listed").alias("listed")))
    order = Window.partitionBy("domain").orderBy("changed_at")
    turns = changes.withColumn("before", F.lag("listed", 1, False).over(order)).where("listed <> before")
    return turns.withColumn("valid_to", F.lead("changed_at").over(order)).where("listed").select(
        "domain", F.col("changed_at").alias("valid_from"), "valid_to")


def check_captures(captures: DataFrame, entries: DataFrame, key: str = "page_id", url: str = "url",
                   fetched_at: str = "fetched_at") -> DataFrame:
    """Every capture with the most specific listed domain that was in force when it was fetched.

    Adds nothing for captures without a host or a fetch time: they are not
    blocked.  Captures that repeat in full are one row.
    """
    asked = captures.select(F.col(key).alias("key"), F.col(url).alias("url"),
                            F.col(fetched_at).alias("at"), host_of(F.col(url)).alias("host"))
    by_domain = asked.withColumn("domain", F.explode_outer(domains_of(F.col("host"))))
    active = validity_intervals(entries).withColumnRenamed("domain", "listed_domain")
    joined = by_domain.join(active, (F.col("domain") == F.col("listed_domain"))
                            & (F.col("at") >= F.col("valid_from"))
                            & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to"))), "left")
    rule = F.when(F.col("listed_domain").isNotNull(), F.struct(
        F.length("listed_domain").alias("n"), "listed_domain", "valid_from", "valid_to"))
    return joined.groupBy("key", "url", "at", "host").agg(F.max(rule).alias("rule")).select(
        F.col("key").alias(key), F.col("url").alias(url), F.col("at").alias(fetched_at), "host",
        F.col("rule").isNotNull().alias("blocked"), F.col("rule.listed_domain").alias("listed_domain"),
        F.col("rule.valid_from").alias("valid_from"), F.col("rule.valid_to").alias("valid_to"))
