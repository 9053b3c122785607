"""Money and rating measures of movies as they stood over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.scd2 import scd2_snapshot
from reelhouse.plans import dimensions, facts, staging
from reelhouse.plans.history import TRACKED
from reelhouse.sources.feed import split_drop
from reelhouse.sources.ledger import Ledger
from reelhouse.sources.store import TableStore

MEASURES = ["movie_version_sk", "revenue", "budget", "rating", "vote_count", "popularity"]
LONG_TEXTS = ["overview", "tagline"]


def performance_history(store: TableStore, feed: DataFrame, loads: DataFrame) -> DataFrame:
    """Extend the stored history of measures by each new drop, in load order; returns the whole history.

    A row holds while a movie's open version and its measures stay the same.  It ends
    when one of them changes, or when the movie has no measures any more because its revenue is
    gone or its record doesn't type cleanly.  A drop changes only the movies it
    delivers, so only their rows are read and written again.  Long texts only matter as far
    as they change, so versions hold their hashes.  Drops that ``store`` has already are left out.
    """
    ledger = Ledger(store, {"movie_history": ("movies", "movie_id"), "performance": ("movies", "movie_id")})
    done = store.committed_versions()
    for load_id, run_at in loads.select("load_id", "run_at").orderBy("load_id").collect():
        if load_id in done:
            continue
        ledger.begin(load_id)
        delivered = staging.candidates_from_accepted(split_drop(store, feed, load_id)[0])
        delivered = store.write_once(delivered.drop(*staging.PEOPLE_COLUMNS).withColumns({c: F.md5(c) for c in LONG_TEXTS}), "delivered")
        ids = store.write_once(delivered.select(F.col("id").alias("movie_id")), "ids")
        typed = staging.stg_movies(delivered)
        versions, measures = ledger.read("movie_history", only=ids), ledger.read("performance", only=ids)
        states = dimensions.dim_movies(typed).select("movie_id", "release_date", *TRACKED)
        versions = ledger.add("movie_history", scd2_snapshot(versions, states, ["movie_id"], TRACKED, run_at))
        now = facts.fact_movie_performance(typed, versions).where("movie_valid_to is null").select("movie_id", "movie_title", *MEASURES)
        ledger.add("performance", scd2_snapshot(measures, now, ["movie_id"], MEASURES, run_at, hard_deletes=True))
        ledger.touch("movies", ids)
        store.commit(load_id)
    return ledger.read("performance")
