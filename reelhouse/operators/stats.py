"""Per-entity statistics and leaderboards.

Statistics are grouped aggregations with map-side partial aggregation, so an
entity that appears in a large share of all movies (a hot actor or director)
is combined on every mapper before the shuffle.  Leaderboards take the top k
with ``orderBy().limit()``, which Spark runs as a per-partition top-k followed
by a merge of k rows per partition, never a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ratings carry six decimals; summing them scaled by 10**6 as integers keeps
# averages exact for ordering and ties.
RATING_UNITS = 1_000_000


def entity_stats(rows: DataFrame, keys: list[str], with_revenue: bool = False) -> DataFrame:
    """Career statistics per entity over (entity, movie) rows.

    ``rows`` carries ``release_date``, ``rating``, ``vote_count`` (and ``revenue``).
    Output: ``years_active`` (distinct release years, NULL not counted),
    ``num_movies`` (rows), ``avg_rating`` (double), ``total_votes``,
    ``first_movie_date``, ``last_movie_date`` and, with ``with_revenue``,
    ``total_revenue``.  ``_rating_units`` (the exact sum of ratings times 10**6)
    stays on for exact ordering; :func:`rating_order` uses it.
    """
    aggs = [
        F.count_distinct(F.year("release_date")).alias("years_active"),
        F.count(F.lit(1)).alias("num_movies"),
        F.sum((F.col("rating") * RATING_UNITS).cast("long")).alias("_rating_units"),
        F.sum(F.col("vote_count").cast("long")).alias("total_votes"),
        F.min("release_date").alias("first_movie_date"),
        F.max("release_date").alias("last_movie_date"),
    ]
    if with_revenue:
        aggs.append(F.sum("revenue").cast("decimal(34,6)").alias("total_revenue"))
    out = rows.groupBy(*keys).agg(*aggs)
    return out.withColumn("avg_rating", F.col("_rating_units").cast("double")
                          / (F.col("num_movies") * RATING_UNITS).cast("double"))


def exact_average() -> Column:
    """The average rating as a wide decimal, for ordering without floating-point ties."""
    # decimal(20,0) / decimal(20,0) is computed as decimal(38,18) in rating units.
    return F.col("_rating_units").cast("decimal(20,0)") / F.col("num_movies").cast("decimal(20,0)")


def rating_order(name_col: str) -> list[Column]:
    """Best average rating first, then most votes, then name (byte order)."""
    return [exact_average().desc(), F.col("total_votes").desc(), F.col(name_col).asc()]


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str) -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k; ties never add rows.

    The limit is planned as a distributed top-k; the rank is then taken over at
    most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def having_min_count(stats: DataFrame, n: int, col: str = "num_movies") -> DataFrame:
    """Groups with at least ``n`` rows."""
    return stats.where(F.col(col) >= n)


def rank_within_groups(df: DataFrame, group_cols: list[str], order: list[Column], name: str,
                       partitions: int | None = None) -> DataFrame:
    """``row_number`` within groups in ``order``, without putting a large group in one task.

    The rows are range-partitioned on the groups and the full order, so a group
    that holds a large share of all rows is spread over consecutive partitions.
    Each (partition, group) piece is ranked locally, and the ranks are shifted by
    the sizes of the same group's pieces in earlier partitions, taken from a small
    table with one row per partition and group.  With no group columns this is a
    distributed global rank.  ``order`` must be a total order
    (end it with a unique column) for the ranks to be deterministic.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + order
    # Ranks and piece sizes must see the same pieces, and range bounds are sampled anew
    # whenever they are computed, so the rows are stored together with their piece.
    spread = df.repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    piece = Window.partitionBy("_part", *group_cols).orderBy(*order)
    local = spread.withColumn("_local", F.row_number().over(piece))
    sizes = local.groupBy("_part", *group_cols).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col("_part").alias("_o_part"),
                           *[F.col(c).alias(f"_o_{i}") for i, c in enumerate(group_cols)],
                           F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    cond = [F.col("_part") == F.col("_o_part")] + [F.col(c).eqNullSafe(F.col(f"_o_{i}"))
                                                  for i, c in enumerate(group_cols)]
    return local.join(offsets, cond).select(*df.columns, (F.col("_offset") + F.col("_local")).cast("long").alias(name))
