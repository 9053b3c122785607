"""Runnable jobs: each reads the source tables from a folder and returns a DataFrame.

Every function takes ``(spark, source_dir)`` where ``source_dir`` holds
``movie_feed.parquet``, ``feed_loads.parquet`` and ``movie_versions.parquet``.
Results are lazy DataFrames unless a job has to store state along the way
(histories written after each drop, quarantines, audit logs); those jobs write
under the session's ``spark.checkpoint.dir`` and return the stored result.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans import dimensions, facts, history, leaderboards, staging
from reelhouse.sources import feed as feed_source


class Warehouse:
    """The warehouse after all drops, rebuilt from the source tables.

    Properties are built on first use and shared within one job, so a job that
    needs both staging and facts describes each layer once.  The accepted
    records are the one wide pass over the feed (copies collapsed, repeated ids
    rejected).  A job that reads them along several branches (facts, leaderboards,
    quality rules) passes ``shared=True``: they are then written once under the
    storage root and every branch reads that flat table, so the feed is scanned
    once and later scans read only the columns they need.  Single-branch jobs read
    the feed directly.  A job that builds several facts also passes ``stored=True``:
    current movies, typed movies and movie versions, which every fact needs, are then written once
    too, instead of moving or typing the cells again for each fact.  Nothing is cached in memory.
    """

    def __init__(self, spark: SparkSession, source_dir: str, upto: str | None = None, shared: bool = False, stored: bool = False):
        self.spark = spark
        self.source_dir = source_dir
        self.upto = upto
        self.shared = shared
        self.stored = stored

    def _kept(self, rows: DataFrame, name: str) -> DataFrame:
        return _store(self.spark, name).write_once(rows, name) if self.stored else rows

    @cached_property
    def feed(self) -> DataFrame:
        return feed_source.limit_drops(feed_source.read_feed(self.spark, self.source_dir), upto=self.upto)

    @cached_property
    def loads(self) -> DataFrame:
        loads = feed_source.read_loads(self.spark, self.source_dir)
        return loads.where(F.col("load_id") <= self.upto) if self.upto else loads

    @cached_property
    def movie_versions_source(self) -> DataFrame:
        return feed_source.read_table(self.spark, self.source_dir, feed_source.VERSIONS_TABLE)

    @cached_property
    def accepted(self) -> DataFrame:
        acc = feed_source.accepted_records(self.feed)
        if not self.shared:
            return acc
        return _store(self.spark, "accepted").write_once(acc, "accepted")

    @cached_property
    def candidates(self) -> DataFrame:
        return staging.candidates_from_accepted(self.accepted)

    @cached_property
    def raw(self) -> DataFrame:
        return feed_source.latest_per_id(self.accepted)

    @cached_property
    def movies_raw(self) -> DataFrame:
        if not self.shared:
            return staging.movies_raw(self.feed)
        return self._kept(staging.movies_raw_from_accepted(self.accepted), "movies_raw")

    @cached_property
    def stg_movies(self) -> DataFrame:
        return self._kept(staging.stg_movies(self.movies_raw), "stg_movies")

    def stg_links(self, kind: str) -> DataFrame:
        builders = {"cast": staging.stg_cast, "directors": staging.stg_directors,
                    "companies": staging.stg_companies, "countries": staging.stg_countries,
                    "languages": staging.stg_languages}
        return builders[kind](self.movies_raw)

    @cached_property
    def stg_genres(self) -> DataFrame:
        return staging.stg_genres(self.movies_raw)

    @cached_property
    def dim_movies(self) -> DataFrame:
        return dimensions.dim_movies(self.stg_movies)

    @cached_property
    def dim_actors(self) -> DataFrame:
        return dimensions.dim_actors(self.stg_links("cast"))

    @cached_property
    def dim_directors(self) -> DataFrame:
        return dimensions.dim_directors(self.stg_links("directors"))

    @cached_property
    def dim_genres(self) -> DataFrame:
        return dimensions.dim_genres(self.stg_genres)

    @cached_property
    def dim_companies(self) -> DataFrame:
        return dimensions.dim_companies(self.stg_links("companies"))

    @cached_property
    def dim_countries(self) -> DataFrame:
        return dimensions.dim_countries(self.stg_links("countries"))

    @cached_property
    def dim_languages(self) -> DataFrame:
        return dimensions.dim_languages(self.stg_links("languages"))

    @cached_property
    def movie_history(self) -> DataFrame:
        return history.movie_history(self.feed, self.loads, candidates=self.candidates)

    @cached_property
    def versions(self) -> DataFrame:
        """What facts use of the movie history."""
        return self._kept(self.movie_history.select("movie_id", "title", "release_date", "valid_from", "valid_to"), "versions")

    def name_history(self, kind: str) -> DataFrame:
        return history.name_history(self.feed, self.loads, kind, candidates=self.candidates)

    @cached_property
    def performance(self) -> DataFrame:
        return facts.fact_movie_performance(self.stg_movies, self.versions)

    @cached_property
    def fact_cast(self) -> DataFrame:
        return facts.fact_movie_cast(self.stg_links("cast"), self.name_history("actors"), self.versions)

    @cached_property
    def fact_directors(self) -> DataFrame:
        return facts.fact_movie_directors(self.stg_links("directors"), self.name_history("directors"),
                                          self.versions)

    @cached_property
    def fact_genres(self) -> DataFrame:
        return facts.fact_movie_genres(self.stg_movies, self.name_history("genres"), self.versions)

    def fact_bridge(self, kind: str) -> DataFrame:
        return facts.fact_movie_bridge(self.stg_movies, self.name_history(kind), self.versions, kind)

    # statistics over the current state
    def current_movies(self, *lists: str) -> DataFrame:
        """Eligible movies with some of their comma lists."""
        people = tuple(c for c in lists if c in staging.PEOPLE_COLUMNS)
        return leaderboards.current_movies(staging.stg_movies(self.movies_raw, people), lists)

    def name_stats(self, kind: str, with_revenue: bool = False) -> DataFrame:
        """Career statistics per name of one dimension (see ``history.NAME_DIMENSIONS``)."""
        links, name, id_name, _ = history.NAME_DIMENSIONS[kind]
        list_col = staging.LINK_SPECS[links][0]
        rows = leaderboards.listed_rows(self.current_movies(list_col), list_col, name)
        return leaderboards.career_stats(rows, name, id_name, with_revenue)


# ---------------------------------------------------------------- staging


def movies_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw table under warehouse names, rows with id, title and release date present."""
    return Warehouse(spark, source_dir).movies_raw


def stg_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed movies."""
    return Warehouse(spark, source_dir).stg_movies


def stg_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).stg_links("cast")


def stg_directors(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).stg_links("directors")


def stg_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).stg_links("companies")


def stg_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).stg_links("countries")


def stg_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).stg_links("languages")


def stg_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).stg_genres


# ---------------------------------------------------------------- dimensions


def dim_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).dim_movies


def dim_actors(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).dim_actors


def dim_directors(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).dim_directors


def dim_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).dim_genres


def dim_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).dim_companies


def dim_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).dim_countries


def dim_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).dim_languages


# ---------------------------------------------------------------- facts


def fact_movie_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir, shared=True).performance


def fact_movie_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir, shared=True).fact_cast


def fact_movie_directors(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir, shared=True).fact_directors


def fact_movie_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir, shared=True).fact_genres


def fact_movie_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir, shared=True).fact_bridge("companies")


def fact_movie_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir, shared=True).fact_bridge("countries")


def fact_movie_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir, shared=True).fact_bridge("languages")


def movie_profit_roi(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.profit_roi(Warehouse(spark, source_dir, shared=True).performance)


# ---------------------------------------------------------------- leaderboards


def top10_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    return leaderboards.top10_movies(Warehouse(spark, source_dir).current_movies())


def movie_rank_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return leaderboards.movie_rank_by_year(Warehouse(spark, source_dir).current_movies())


def top10_actors(spark: SparkSession, source_dir: str) -> DataFrame:
    return leaderboards.person_leaderboard(Warehouse(spark, source_dir).name_stats("actors"), "actor_name", "actor_id", 3)


def top10_directors(spark: SparkSession, source_dir: str) -> DataFrame:
    return leaderboards.person_leaderboard(Warehouse(spark, source_dir).name_stats("directors"), "director_name",
                                           "director_id", 2)


def top10_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return leaderboards.genre_leaderboard(Warehouse(spark, source_dir).name_stats("genres", True), 5)


def actor_career_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).name_stats("actors").select("actor_id", "actor_name", *leaderboards.STAT_COLUMNS)


def director_career_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).name_stats("directors").select("director_id", "director_name",
                                                                       *leaderboards.STAT_COLUMNS)


def genre_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    s = leaderboards.STAT_COLUMNS
    return Warehouse(spark, source_dir).name_stats("genres", True).select("genre_id", "genre_name", *s[:4],
                                                                          "total_revenue", *s[4:])


# ---------------------------------------------------------------- resolving and tracing


def duplicate_movies_resolve(spark: SparkSession, source_dir: str) -> DataFrame:
    """One master id for every movie stored under several ids."""
    from reelhouse.plans.resolve import duplicate_movies
    return duplicate_movies(Warehouse(spark, source_dir).stg_movies, _store(spark, "duplicate_movies"))


def name_variants_resolve(spark: SparkSession, source_dir: str) -> DataFrame:
    """One preferred spelling for every person, genre, company, country or language spelled in several ways."""
    from reelhouse.plans.resolve import name_variants
    return name_variants(Warehouse(spark, source_dir).movies_raw, _store(spark, "name_variants"))


def actor_network_influence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Influence of every actor in the network of co-actors."""
    from reelhouse.plans.network import actor_influence
    return actor_influence(Warehouse(spark, source_dir).stg_links("cast"), _store(spark, "actor_network"))


def similar_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most similar movies of every movie, by shared people, genres and companies."""
    from reelhouse.plans.similar import similar_movies as similar
    return similar(Warehouse(spark, source_dir).movies_raw, _store(spark, "similar_movies"))


def movie_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every movie value that a drop changed, appended drop by drop."""
    from reelhouse.plans.changes import log_changes
    w = Warehouse(spark, source_dir)
    return log_changes(_store(spark, "movie_changes"), w.feed, w.loads)


def movie_performance_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money and rating measures of every movie as they stood over time, extended drop by drop."""
    from reelhouse.plans.performance import MEASURES, performance_history
    w = Warehouse(spark, source_dir)
    key, *measures = MEASURES
    return performance_history(_store(spark, "performance_history"), w.feed, w.loads).select(
        "movie_id", key, "movie_title", *measures, "valid_from", "valid_to")


def late_export_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movies whose newer values were overwritten by an older export; the whole repaired raw table is written."""
    from reelhouse.plans.repair import repaired_raw
    w = Warehouse(spark, source_dir)
    repaired = _store(spark, "repaired").write_once(repaired_raw(w.feed, w.loads), "raw")
    return repaired.where("stale_load_id <> _load_id").select(
        "id", "stale_load_id", F.col("_load_id").alias("load_id"), "title", "status", "vote_average", "vote_count", "revenue",
        "genres", "imdb_rating", "imdb_votes")


def release_season_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box office, profit and ratings by release year and season."""
    from reelhouse.plans.reports import season_report
    return season_report(Warehouse(spark, source_dir, shared=True).performance)


def box_office_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box office by release year, genre and country with all subtotals."""
    from reelhouse.plans.reports import box_office_cube as cube
    w = Warehouse(spark, source_dir, shared=True)
    return cube(w.performance, w.stg_movies)


# ---------------------------------------------------------------- histories


def _store(spark: SparkSession, name: str):
    from reelhouse.sources.store import new_store
    return new_store(spark, name)


def movies_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movie history built drop by drop, written after each drop."""
    w = Warehouse(spark, source_dir)
    hist = history.movies_snapshot_by_drop(w.feed, w.loads, _store(spark, "movies_snapshot"), "movies_snapshot")
    return hist.select("movie_id", "title", "movie_status", "runtime", "overview", "tagline", "release_date",
                       "_load_id", "scd_id", "valid_from", "valid_to", *[c for c in hist.columns if c not in (
                           "movie_id", "title", "movie_status", "runtime", "overview", "tagline", "release_date",
                           "_load_id", "scd_id", "valid_from", "valid_to")])


def movies_snapshot_hard_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movie history where a movie missing from a drop is closed, built drop by drop."""
    w = Warehouse(spark, source_dir)
    hist = history.movies_snapshot_by_drop(w.feed, w.loads, _store(spark, "movies_snapshot_hard_delete"),
                                           "movies_snapshot", hard_deletes=True)
    return hist.select("movie_id", "title", "movie_status", "runtime", "overview", "tagline", "scd_id",
                       "valid_from", "valid_to")


def _names_snapshot(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    _, name, id_name, _ = history.NAME_DIMENSIONS[kind]
    hist = history.names_snapshot_by_drop(w.feed, w.loads, _store(spark, f"{kind}_snapshot"), kind)
    return hist.select(name, id_name, "valid_from", "valid_to",
                       *[c for c in hist.columns if c not in (name, id_name, "valid_from", "valid_to")])


def actors_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _names_snapshot(spark, source_dir, "actors")


def directors_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _names_snapshot(spark, source_dir, "directors")


def genres_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _names_snapshot(spark, source_dir, "genres")


def companies_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _names_snapshot(spark, source_dir, "companies")


def countries_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _names_snapshot(spark, source_dir, "countries")


def languages_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _names_snapshot(spark, source_dir, "languages")


def movie_current_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open movie versions with their version key."""
    v = facts.movie_versions(Warehouse(spark, source_dir).movie_history, current_only=True)
    return v.select("movie_id", "movie_version_sk", F.col("movie_title").alias("title"),
                    F.col("movie_valid_from").alias("valid_from"))


AS_OF_DEFAULT = "2024-06-30 00:00:00"


def movie_versions_as_of(spark: SparkSession, source_dir: str, t: str = AS_OF_DEFAULT) -> DataFrame:
    """Each movie as recorded in the inherited history at time ``t``."""
    from reelhouse.operators.scd2 import versions_as_of
    v = Warehouse(spark, source_dir).movie_versions_source.dropDuplicates()
    return versions_as_of(v, ["movie_id"], t, ["scd_id"]).select(
        "movie_id", "title", "movie_status", "runtime", "scd_id", "valid_from", "valid_to")


def movies_snapshot_continue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The inherited movie history continued with the drops into one history."""
    w = Warehouse(spark, source_dir)
    store = _store(spark, "movies_snapshot_continue")
    start = history.inherited_history(w.movie_versions_source, store)
    return history.movies_snapshot_by_drop(w.feed, w.loads, store, "movies_snapshot", start=start)


def history_invariant_check(spark: SparkSession, source_dir: str) -> DataFrame:
    from reelhouse.plans.quality import history_problems
    return history_problems(Warehouse(spark, source_dir).movie_versions_source)


# ---------------------------------------------------------------- checks


def _stored_inputs(spark: SparkSession, w: Warehouse, name: str) -> dict[str, DataFrame]:
    """The tables the quality rules read, each written once so every rule reads stored rows.

    In a stored warehouse, each table is built from the stored ones before it.
    """
    store = _store(spark, name)
    raw = store.write_once(w.raw, "raw")
    if w.stored:
        w.movies_raw = store.write_once(staging.movies_raw_beside_raw(store, raw, w.accepted), "movies_raw")
    kept = {"movies_raw": w.movies_raw, "stg_movies": w.stg_movies}
    built = {"dim_movies": w.dim_movies, "dim_actors": w.dim_actors, "dim_genres": w.dim_genres, "fact_movie_cast": w.fact_cast,
             "fact_movie_genres": w.fact_genres, "fact_movie_performance": w.performance}
    if not w.stored:
        kept, built = {}, kept | built
    return {"raw": raw} | kept | {k: store.write_once(v, k) for k, v in built.items()}


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 53 declared rules over the warehouse after all drops: failures per rule."""
    from reelhouse.plans.quality import quality_report as report
    t = _stored_inputs(spark, Warehouse(spark, source_dir, shared=True, stored=True), "quality")
    return report(t["raw"], t["movies_raw"], t["stg_movies"], t["dim_movies"], t["dim_actors"], t["dim_genres"],
                  t["fact_movie_cast"], t["fact_movie_genres"], t["fact_movie_performance"])


def feed_repeated_ids_check(spark: SparkSession, source_dir: str) -> DataFrame:
    from reelhouse.plans.quality import repeated_ids
    return repeated_ids(Warehouse(spark, source_dir).feed)


def required_fields_check(spark: SparkSession, source_dir: str) -> DataFrame:
    from reelhouse.plans.quality import required_fields
    return required_fields(Warehouse(spark, source_dir).raw)


def vote_average_range_check(spark: SparkSession, source_dir: str) -> DataFrame:
    from reelhouse.plans.quality import vote_average_range
    return vote_average_range(Warehouse(spark, source_dir).stg_movies)


def money_not_negative_check(spark: SparkSession, source_dir: str) -> DataFrame:
    from reelhouse.plans.quality import money_not_negative
    return money_not_negative(Warehouse(spark, source_dir).stg_movies)


def release_date_range_check(spark: SparkSession, source_dir: str) -> DataFrame:
    from reelhouse.plans.quality import release_date_range
    return release_date_range(Warehouse(spark, source_dir).dim_movies)


def runtime_range_check(spark: SparkSession, source_dir: str) -> DataFrame:
    from reelhouse.plans.quality import runtime_range
    return runtime_range(Warehouse(spark, source_dir).dim_movies)


def language_code_length_check(spark: SparkSession, source_dir: str) -> DataFrame:
    from reelhouse.plans.quality import language_code_length
    return language_code_length(Warehouse(spark, source_dir).dim_movies)


def movie_status_values_check(spark: SparkSession, source_dir: str) -> DataFrame:
    from reelhouse.plans.quality import movie_status_values
    return movie_status_values(Warehouse(spark, source_dir).dim_movies)


def performance_movie_unique_check(spark: SparkSession, source_dir: str) -> DataFrame:
    from reelhouse.plans.quality import performance_movie_unique
    return performance_movie_unique(Warehouse(spark, source_dir, shared=True).performance)


def fact_orphan_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys with no row in their dimension, over tables stored once."""
    from reelhouse.plans.quality import fact_orphans
    t = _stored_inputs(spark, Warehouse(spark, source_dir, shared=True, stored=True), "orphans")
    return fact_orphans(t["fact_movie_cast"], t["fact_movie_genres"], t["fact_movie_performance"],
                        t["dim_movies"], t["dim_actors"], t["dim_genres"])


def feed_validation_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every record that cannot enter the warehouse with its first broken rule; written in full to a quarantine."""
    from reelhouse.plans.loads import quarantine_invalid
    stored = quarantine_invalid(_store(spark, "feed_validation"), Warehouse(spark, source_dir).feed)
    return stored.select("load_id", "file_name", "line_number", "id", "reason")


# ---------------------------------------------------------------- loads


def _last_drop(w: Warehouse) -> str:
    from reelhouse.plans.loads import drop_list
    return drop_list(w.loads)[-1]


def feed_landing_load(spark: SparkSession, source_dir: str, load_id: str | None = None) -> DataFrame:
    """Land one drop (default the last): stamped rows of accepted ids; repeated ids quarantined."""
    from reelhouse.plans.loads import land
    w = Warehouse(spark, source_dir)
    store = _store(spark, "landing")
    landed = land(store, w.feed, load_id or _last_drop(w))
    store.commit(load_id or _last_drop(w))
    return landed


def raw_merge(spark: SparkSession, source_dir: str, load_id: str | None = None) -> DataFrame:
    """Merge one drop (default the last) into the raw table of the earlier drops."""
    from reelhouse.plans.loads import merge_one
    w = Warehouse(spark, source_dir)
    return merge_one(_store(spark, "raw_merge"), w.feed, load_id or _last_drop(w))


def raw_replay_all_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw table rebuilt from empty by applying every drop in order."""
    from reelhouse.plans.loads import replay_raw
    w = Warehouse(spark, source_dir)
    return replay_raw(_store(spark, "raw_replay"), w.feed, w.loads)


def warehouse_restart_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the daily load, stop it inside a drop, then resume from the commit log.

    The resumed run skips the committed drops and reapplies the stopped one, so
    the raw table ends as after an uninterrupted run.
    """
    from reelhouse.plans.loads import StopRequested, drop_list, load_drops
    w = Warehouse(spark, source_dir)
    store = _store(spark, "restart")
    drops = drop_list(w.loads)
    try:
        load_drops(store, w.feed, w.loads, stop_inside=drops[len(drops) // 2])
    except StopRequested:
        pass
    raw = load_drops(store, w.feed, w.loads)
    return raw.select("id", "title", "_load_id", "_row_id", *[c for c in raw.columns
                                                             if c not in ("id", "title", "_load_id", "_row_id")])


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per drop: records, repeated lines, rejected, new ids and known ids; appended per drop."""
    from reelhouse.plans.loads import audit_loads
    w = Warehouse(spark, source_dir)
    return audit_loads(_store(spark, "load_audit"), w.feed, w.loads)


SIXTH_DROP = 5


def incremental_batch_select(spark: SparkSession, source_dir: str, load_id: str | None = None) -> DataFrame:
    """Raw rows the staging layer must process at a drop (default the sixth, the late export)."""
    from reelhouse.plans.loads import drop_list, incremental_batch
    w = Warehouse(spark, source_dir)
    drops = drop_list(w.loads)
    if load_id is None and len(drops) <= SIXTH_DROP:
        raise ValueError(f"there are only {len(drops)} drops; name the one to process")
    return incremental_batch(w.feed, load_id or drops[SIXTH_DROP])


def cast_links_delete_insert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cast link table maintained drop by drop; stale links are kept."""
    from reelhouse.plans.loads import cast_links_by_drop
    w = Warehouse(spark, source_dir)
    return cast_links_by_drop(_store(spark, "cast_links"), w.feed, w.loads)


def dim_movies_upsert(spark: SparkSession, source_dir: str, load_id: str | None = None) -> DataFrame:
    """Apply one drop's typed movies (default the last drop) to the stored movie dimension."""
    from reelhouse.plans.loads import upsert_dim_movies
    w = Warehouse(spark, source_dir)
    return upsert_dim_movies(_store(spark, "dim_movies_upsert"), w.feed, load_id or _last_drop(w))


def schema_evolution_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw table of all drops aligned to the shape of a later one and merged with it; lost values are quarantined."""
    from reelhouse.plans.loads import evolve_and_merge, landed_as_delivered
    store, drop = _store(spark, "reshaped"), feed_source.read_table(spark, source_dir, feed_source.RESHAPED_TABLE)
    load_id = drop.agg(F.max("load_id")).first()[0]
    target = store.write_once(Warehouse(spark, source_dir).raw, "before")
    return evolve_and_merge(store, target, landed_as_delivered(drop, load_id), load_id)


def streaming_feed_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw table kept current from the feed read as a stream, with a restartable checkpoint."""
    from reelhouse.streaming.feed_stream import ingest_stream
    store = _store(spark, "stream")
    raw = ingest_stream(spark, source_dir, f"{feed_source.FEED_TABLE}*.parquet", store,
                        f"{store.root}/_stream_checkpoint")
    return raw.select("id", "title", "_load_id", "_row_id", *[c for c in raw.columns
                                                             if c not in ("id", "title", "_load_id", "_row_id")])


def warehouse_daily_refresh(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Run the daily job for every new drop; returns the quality report of the last one.

    ``warehouse_dir`` names the stored warehouse to go on with; without it, a new one is begun.
    """
    from reelhouse.plans.refresh import refresh_all
    from reelhouse.sources.store import TableStore
    w = Warehouse(spark, source_dir)
    store = TableStore(spark, warehouse_dir) if warehouse_dir else _store(spark, "daily")
    return refresh_all(spark, store, w.feed, w.loads)["quality_report"]


def drop_withdraw(spark: SparkSession, source_dir: str, load_id: str | None = None) -> DataFrame:
    """Take a faulty drop (the sixth one, unless named) back out of a warehouse that has all drops.

    Returns how many rows of each table were added, changed and removed.
    """
    from reelhouse.plans.withdraw import build_warehouse, withdraw_drop
    w, store = Warehouse(spark, source_dir), _store(spark, "withdraw")
    build_warehouse(store, w.feed, w.loads)
    load_id = load_id or w.loads.select("load_id").orderBy("load_id").limit(6).agg(F.max("load_id")).first()[0]
    return withdraw_drop(store, w.feed, w.loads, load_id)


# ---------------------------------------------------------------- serving


def view_dim_actors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actors recomputed from the links, sorted by name, published as ``view_dim_actors``."""
    dimensions.view_dim_names(Warehouse(spark, source_dir).stg_links("cast"), "person_name", "actor_name",
                              "actor_id").createOrReplaceTempView("view_dim_actors")
    return spark.table("view_dim_actors")


def view_dim_directors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Directors recomputed from the links, sorted by name, published as ``view_dim_directors``."""
    dimensions.view_dim_names(Warehouse(spark, source_dir).stg_links("directors"), "person_name",
                              "director_name", "director_id").createOrReplaceTempView("view_dim_directors")
    return spark.table("view_dim_directors")


def serving_views_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the dimension and fact tables and publish them as thirteen ``view_*`` views.

    Returns one row per view with the number of rows it serves.
    """
    from reelhouse.functions.dates import dim_dates
    from reelhouse.plans.refresh import SERVING_TABLES, publish_views
    w = Warehouse(spark, source_dir, shared=True, stored=True)
    store = _store(spark, "serving")
    built = {"dim_movies": w.dim_movies, "dim_dates": dim_dates(spark),
             "dim_genres": w.dim_genres, "dim_companies": w.dim_companies, "dim_countries": w.dim_countries,
             "dim_languages": w.dim_languages, "fact_movie_performance": w.performance,
             "fact_movie_cast": w.fact_cast, "fact_movie_directors": w.fact_directors,
             "fact_movie_genres": w.fact_genres, "fact_movie_companies": w.fact_bridge("companies"),
             "fact_movie_countries": w.fact_bridge("countries"), "fact_movie_languages": w.fact_bridge("languages")}
    for name in SERVING_TABLES:
        store.write(built[name], name, "serving")
    store.commit("serving")
    views = publish_views(store)
    counts = [spark.table(v).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(v).alias("view_name"), "rows")
              for v in views]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------- approximate statistics


def approx_distinct_actors_per_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    from reelhouse.plans.approx import distinct_actors_per_genre
    return distinct_actors_per_genre(Warehouse(spark, source_dir).movies_raw)


def approx_frequent_actors(spark: SparkSession, source_dir: str) -> DataFrame:
    from reelhouse.plans.approx import frequent_actors
    return frequent_actors(Warehouse(spark, source_dir).stg_links("cast"))


def approx_revenue_quantiles_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    from reelhouse.plans.approx import revenue_quantiles_by_year
    return revenue_quantiles_by_year(Warehouse(spark, source_dir).stg_movies)


def movie_change_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per drop: movies new to the history and movies that got a new tracked version."""
    w = Warehouse(spark, source_dir)
    return history.change_summary(w.movie_history, w.loads)


def _bridge_stats(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    _, name, id_name, _ = history.NAME_DIMENSIONS[kind]
    s = leaderboards.STAT_COLUMNS
    return Warehouse(spark, source_dir).name_stats(kind, True).select(id_name, name, *s[:4], "total_revenue", *s[4:])


def company_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating, vote and revenue statistics per production company with an eligible movie."""
    return _bridge_stats(spark, source_dir, "companies")


def country_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating, vote and revenue statistics per production country with an eligible movie."""
    return _bridge_stats(spark, source_dir, "countries")


def language_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating, vote and revenue statistics per spoken language with an eligible movie."""
    return _bridge_stats(spark, source_dir, "languages")
