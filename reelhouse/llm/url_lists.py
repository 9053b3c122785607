"""Filtering of page captures by lists of addresses whose entries come and go.

Dated entries become intervals in which an address is listed.  Every capture is then
judged by the entries that were active when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.groups import join_common
from reelhouse.llm.tables import stored

#: Captures of one address are dealt into so many shares at most.
MOST_SHARES = 1000
ADDRESS = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://)?(?:[^/?#@]*@)?([^/:?#]+)(?::\d*)?([^?#]*)"


def host(url: Column) -> Column:
    """The lower-case host of an address, without a dot at its end; empty if there is none."""
    return F.coalesce(F.rtrim(F.lower(F.regexp_extract(url, ADDRESS, 1)), F.lit(".")), F.lit(""))


def path(url: Column) -> Column:
    """The path of an address, without slashes at its end."""
    return F.coalesce(F.rtrim(F.regexp_extract(url, ADDRESS, 2), F.lit("/")), F.lit(""))


def intervals(entries: DataFrame) -> DataFrame:
    """When each address was on each list: ``list``, ``domain``, ``path``, ``since`` and ``until``, null while listed.

    ``entries`` has ``list``, ``address``, ``dated`` and ``listed``, false where the entry ends.
    Of entries with the same date, one that lists the address wins.  Entries without address or date don't count.
    """
    events = (entries.select("list", host(F.col("address")).alias("domain"), path(F.col("address")).alias("path"), "dated", "listed")
              .where("domain <> '' and dated is not null").groupBy("list", "domain", "path", "dated").agg(F.max("listed").alias("listed")))
    following = Window.partitionBy("list", "domain", "path").orderBy("dated")
    return events.withColumn("until", F.lead("dated").over(following)).where("listed").select(
        "list", "domain", "path", F.col("dated").alias("since"), "until")


def _from_each(labels: Column) -> Column:
    """A host and all domains above it."""
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def _up_to_each(parts: Column) -> Column:
    """A path and all paths above it."""
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Adds ``lists``, the sorted names of the lists that held a capture's address when it was fetched, and ``kept``, if none did.

    ``captures`` has ``url`` and ``fetched_at``.  An entry holds for its domain, all domains below it
    and, if it has a path, only for that path and those below it.  It is active from its date until just before its end.
    Captures without a readable host or a fetch time are on no list.  Existing columns of the two names are
    replaced; repeated rows stay.

    A capture meets only the entries of its own domains and paths.  Those of addresses with many captures are
    repeated, so that the captures can be dealt to many tasks.
    """
    names = [c for c in captures.columns if c not in ("lists", "kept")]
    address = F.struct(host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), F.col("fetched_at").alias("at"))
    rows = captures.select(F.struct(*names).alias("capture"), address.alias("address"))
    visits = stored(rows.where("address.host <> '' and address.at is not null").groupBy("address").agg(F.count("*").alias("members")))
    reach = (visits.withColumn("domain", F.explode(_from_each(F.split("address.host", "\\."))))
             .withColumn("path", F.explode(F.array_union(F.array(F.lit("")), _up_to_each(F.split("address.path", "/"))))))
    share = max(1, visits.count() // MOST_SHARES)
    common = stored(reach.groupBy("domain", "path").agg(F.ceil(F.count("*") / share).cast("int").alias("shares")).where("shares > 1"))
    shares = F.coalesce("shares", F.lit(1))
    dealt = reach.join(F.broadcast(common), ["domain", "path"], "left").withColumn("share", F.pmod(F.xxhash64("address"), shares).cast("int"))
    active = (intervals(entries).join(F.broadcast(common), ["domain", "path"], "left")
              .withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1))).drop("shares"))
    held = (dealt.drop("shares").join(active, ["domain", "path", "share"])
            .where("since <= address.at and (until is null or address.at < until)")
            .groupBy("address", "members").agg(F.array_sort(F.collect_set("list")).alias("lists")))
    return (join_common(rows, stored(held), "address", captures.count()).withColumn("lists", F.coalesce("lists", F.array().cast("array<string>")))
            .select("capture.*", "lists", (F.size("lists") == 0).alias("kept")))
