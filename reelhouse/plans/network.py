"""Influence in the network of actors who appear together in movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.joins import COMMON_KEYS
from reelhouse.sources.store import TableStore

DAMPING = 0.85
#: Steps end when none would change a value by more than this share of it; errors are at most about seven times as large.
TOLERANCE = 5e-4


def co_actors(cast: DataFrame) -> DataFrame:
    """``actor_name``, ``co_actor`` and the number of ``movies`` they share, in both directions."""
    other = cast.select("movie_id", F.col("actor_name").alias("co_actor"))
    pairs = (cast.join(other, "movie_id").where("actor_name < co_actor")
             .groupBy("actor_name", "co_actor").agg(F.count(F.lit(1)).alias("movies")))
    both = F.array(F.struct("actor_name", "co_actor"), F.struct(F.col("co_actor").alias("actor_name"), F.col("actor_name").alias("co_actor")))
    return pairs.select(F.explode(both).alias("pair"), "movies").select("pair.*", "movies")


def _step(links: DataFrame, common: DataFrame, state: DataFrame, base: float, damping: float) -> DataFrame:
    """``state`` with ``flow``, what every actor gets from all co-actors in one step.

    An actor gives each shared movie the same part of its influence.  A movie's
    parts go to everyone in it but their giver, so a step needs the links of movies
    and actors only, not the pairs of actors.  A link moves with nothing but its part.
    """
    given = state.select("actor", (F.col("influence") / F.col("weight")).alias("part"))
    few = F.broadcast(given.join(F.broadcast(common), "actor", "left_semi"))
    parts = links.where("common").join(few, "actor").unionByName(links.where("not common").join(given, "actor"))
    received = F.sum("part").over(Window.partitionBy("movie_id")) - F.col("part")
    flows = parts.select("actor", received.alias("received")).groupBy("actor").agg((base + damping * F.sum("received")).alias("flow"))
    return state.join(flows, "actor")


def actor_influence(stg_cast: DataFrame, store: TableStore, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Every actor with a co-actor: ``actor_name``, ``co_actors`` and ``influence``, which adds up to 1.

    An actor passes ``damping`` of its influence on to its co-actors, in
    proportion to the movies they share; everyone gets an equal part of the rest.
    Sharing movies is mutual, so steps can be accelerated by Chebyshev's method: a
    dozen of them do what forty plain ones would.  The pairs of co-actors are written
    to ``store`` as the table ``co_actors``.  The links of very common actors stay spread.
    Steps know actors by number, since links are moved in each of them.
    """
    cast = stg_cast.where("person_name <> ''").select("movie_id", F.col("person_name").alias("actor_name")).distinct()
    others = F.count(F.lit(1)).over(Window.partitionBy("movie_id")) - 1
    cast = store.write_once(cast.withColumn("others", others).where("others > 0"), "cast")
    pairs = store.write_once(co_actors(cast), "co_actors")
    known = pairs.groupBy("actor_name").agg(F.count(F.lit(1)).alias("co_actors"))

    actors = cast.groupBy("actor_name").agg(F.count(F.lit(1)).alias("movies"), F.sum("others").alias("weight"))
    actors = store.write_once(actors.withColumn("actor", F.monotonically_increasing_id()), "actors")
    common = store.write_once(actors.orderBy(F.desc("movies"), "actor_name").limit(COMMON_KEYS).select("actor_name", "actor"), "common")
    rare = cast.join(F.broadcast(common), "actor_name", "left_anti").join(actors, "actor_name")
    links = (cast.join(F.broadcast(common), "actor_name").select("movie_id", "actor", F.lit(True).alias("common"))
             .unionByName(rare.select("movie_id", "actor", F.lit(False).alias("common"))))
    links, common = store.write_once(links, "links"), common.select("actor")
    n, total = actors.agg(F.count(F.lit(1)), F.sum("weight")).first()
    if not n:
        return known.withColumn("influence", F.lit(0.0))
    start = F.col("weight") / F.lit(float(total))
    state = store.write_once(actors.select("actor", "weight", start.alias("influence"), start.alias("before")), "influence")
    pace = 1.0
    while True:
        step = store.write_once(_step(links, common, state, (1 - damping) / n, damping), "influence")
        if step.agg(F.max(F.abs(F.col("influence") / F.col("flow") - 1))).first()[0] <= tolerance:
            named = actors.select("actor_name", "actor").join(step.select("actor", F.col("flow").alias("influence")), "actor").drop("actor")
            return known.join(named, "actor_name")
        state = step.select("actor", "weight", (F.col("before") + pace * (F.col("flow") - F.col("before"))).alias("influence"),
                            F.col("influence").alias("before"))
        pace = 1 / (1 - damping ** 2 / (2 if pace == 1 else 4 / pace))
