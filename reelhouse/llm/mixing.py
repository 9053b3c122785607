"""Mixing sources to target weights by entropy balancing, in DataFrame operations only.

Among all ways to weigh the words of a corpus so that every source reaches its
target, the one closest to the corpus in relative entropy multiplies each word by
``exp(tilt)`` of its source.  Newton's method finds the tilts from the dual; the
rates are then rounded into copies of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import parts_for, stored

NEWTON_STEPS = 60
ROWS_PER_BUCKET = 50_000
WORD = "[^\\x20\\x09-\\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters outside ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weight(place: Column) -> Column:
    """Weights 1, 2, 3 and again from 1, by the source's place from 0."""
    return place % 3 + 1


def targets(sources: DataFrame, weight=cyclic_weight, most: float = 3.0) -> DataFrame:
    """Each source's target words, from one row per source with ``source`` and ``source_size``.

    The sources share the sum of all sizes by weight, in code point order with null
    last.  None gets more than ``most`` times its size; what is above is shared among
    the others.  The level at which all shares fit is the largest of those found by
    capping sources one by one, from the smallest size for its weight upward.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.col("all") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (sources.withColumn("place", F.row_number().over(by_name) - 1)
            .withColumns({"weight": weight(F.col("place")).cast("double"), "limit": most * F.col("source_size"),
                          "all": F.sum("source_size").over(everything).cast("double")})
            .withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least("limit", F.col("weight") * F.col("level")))
            .select("source", "source_size", "target"))


def tilt(size: Column, target: Column) -> Column:
    """The minimum of ``size * exp(t) - target * t`` over t, by Newton's method; null if the target is 0."""
    step = lambda t, _: t - 1 + target / size * F.exp(-t)
    return F.when((target > 0) & (size > 0), F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), step))


def mix_sources(rows: DataFrame, weight=cyclic_weight, most: float = 3.0) -> DataFrame:
    """How often the mix takes each document, so that sources reach their targets.

    ``rows`` has ``doc_id``, ``source`` and ``size`` (words); other columns pass
    through.  Adds ``source_size``, ``target``, ``rate``, ``copies`` (whole ones),
    ``part`` (words of one further, shortened copy) and ``taken``, all words taken.
    These replace columns with the same names.

    Every document gets the whole part of its source's rate.  The rest of the rate
    goes to documents in an order set by a hash of their ids, until the source's target is
    met; the last of them is shortened.  So reruns agree and no document is taken
    more often than ``most``, rounded up.  A null source is a source; a null or zero
    size takes nothing.
    """
    added = ("source_size", "target", "rate", "copies", "part", "taken")
    names = [c for c in rows.columns if c not in added]
    buckets = parts_for(rows.count(), ROWS_PER_BUCKET)
    rows = rows.select(*names).withColumns({
        "_size": F.coalesce("size", F.lit(0)), "_order": F.xxhash64("doc_id"),
        "_key": F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))}).withColumn("_bucket", F.pmod("_order", F.lit(buckets)))

    sums = stored(rows.groupBy("_key", "_bucket").agg(F.min("source").alias("source"), F.sum("_size").alias("_sum")))
    per_source = targets(sums.groupBy("_key").agg(F.min("source").alias("source"), F.sum("_sum").alias("source_size")), weight, most)
    per_source = per_source.withColumn("rate", F.coalesce(F.exp(tilt(F.col("source_size"), F.col("target"))), F.lit(0.0))).withColumn(
        "_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    running = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(sums.withColumn("_offset", F.coalesce(F.sum("_sum").over(running), F.lit(0)))
                     .drop("source", "_sum").join(per_source, "_key"))

    within = Window.partitionBy("_key", "_bucket").orderBy("_order", "doc_id", "_size").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.floor(F.col("rate") + 1e-9)
    extra = F.round(F.col("target") - whole * F.col("source_size")).cast("long") - F.col("_before")
    return (rows.withColumn("_before", F.coalesce(F.sum("_size").over(within), F.lit(0)))
            .join(offsets, ["_key", "_bucket"]).withColumn("_before", F.col("_before") + F.col("_offset"))
            .withColumn("part", F.greatest(F.lit(0), F.least("_size", extra)))
            .withColumn("copies", F.when(F.col("_size") > 0, whole + (F.col("part") == F.col("_size")).cast("int")).otherwise(0))
            .withColumn("part", F.when(F.col("part") == F.col("_size"), 0).otherwise(F.col("part")))
            .withColumn("taken", F.col("copies") * F.col("_size") + F.col("part")).select(*names, *added))


def take_copies(docs: DataFrame) -> DataFrame:
    """The mixed corpus itself: each document as often as its source's target asks for, in the columns of ``docs``.

    A shortened copy has the document's first words, joined by single spaces.
    """
    mixed = mix_sources(docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "source", word_count(F.col("text")).alias("size")))
    first_words = F.array_join(F.slice(F.regexp_extract_all("doc.text", F.lit(WORD), F.lit(0)), F.lit(1), F.col("part").cast("int")), " ")
    copies = F.concat(
        F.array_repeat(F.col("doc.text"), F.col("copies").cast("int")),
        F.when(F.col("part") > 0, F.array(first_words)).otherwise(F.expr("cast(array() as array<string>)")))
    return mixed.withColumn("_text", F.explode(copies)).select(
        *[F.col("_text").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
