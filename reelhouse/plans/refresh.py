"""The daily job: apply one drop through every layer of the warehouse.

A drop can only change what the warehouse says about the movies it delivers and
the names they list.  So each layer is computed for those alone and stored as one
part of its table (:mod:`reelhouse.sources.ledger`): the rows written follow the
size of the drop, not that of the warehouse.  The drop is committed last, so
readers see either the previous drop's warehouse or the new one, never a mix.
The serving views then move to the committed parts in one step.

Most parts are small, so starting their jobs takes longer than the work.  Tables
that don't depend on each other are therefore written at the same time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.dates import dim_dates
from reelhouse.operators.scd2 import scd2_snapshot
from reelhouse.plans import dimensions, facts, quality, staging
from reelhouse.plans.history import NAME_DIMENSIONS, TRACKED
from reelhouse.plans.loads import RAW_KEYS, drop_list, land, merge_landed
from reelhouse.sources.ledger import Ledger
from reelhouse.sources.store import TableStore

FACTS = ["performance", "cast", "directors", "genres", "companies", "countries", "languages"]
# name kind -> how its dimension is built from the links
NAME_TABLES = {"actors": dimensions.dim_actors, "directors": dimensions.dim_directors,
               "genres": lambda links: dimensions.dim_genres(staging.genre_names(links)), "companies": dimensions.dim_companies,
               "countries": dimensions.dim_countries, "languages": dimensions.dim_languages}
# table -> its scope and key; tables of one scope change together
KEYS = (RAW_KEYS | {"movies_raw": ("movies", "id"), "stg_movies": ("movies", "id"), "dim_movies": ("movies", "movie_id"),
         "movies_snapshot": ("movies", "movie_id")}
        | {f"fact_movie_{fact}": ("movies", "movie_id") for fact in FACTS}
        | {f"stg_{link}": ("movies", "movie_id") for link in staging.LINK_SPECS}
        | {f"dim_{kind}": (kind, NAME_DIMENSIONS[kind][1]) for kind in NAME_TABLES})


def _only(rows: DataFrame | None, key: str, keys: DataFrame) -> DataFrame | None:
    """The rows of ``keys`` (one column)."""
    return rows if rows is None else rows.join(keys.toDF(key), key, "left_semi")


def _together(spark: SparkSession, *steps: Callable) -> list:
    """Run ``steps`` at the same time; returns their results in the order given, when all have ended."""
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]


def _refresh_names(ledger: Ledger, kind: str, movies: DataFrame, run_at) -> DataFrame:
    """Replace the links of ``movies`` and bring the names they list, or used to, up to date; returns these links."""
    link, name, _, _ = NAME_DIMENSIONS[kind]
    column, build, before = staging.LINK_SPECS[link][1], NAME_TABLES[kind], ledger.read(f"stg_{link}")
    links = ledger.add(f"stg_{link}", getattr(staging, f"stg_{link}")(movies) if link != "genres" else staging.links(movies, link))
    current = ledger.read(f"stg_{link}")
    if before is not None:
        old = _only(before, "movie_id", movies.select("id"))
        ledger.touch(kind, old.select(column).unionByName(links.select(column)))
        current = _only(current, column, links.select(column).unionByName(old.select(column)).distinct())
    known, listed = ledger.read(f"{kind}_snapshot"), build(links)
    new = listed if known is None else listed.join(known.select(name), name, "left_anti")
    _together(ledger.store.spark, partial(ledger.add, f"dim_{kind}", build(current)),
              partial(ledger.add, f"{kind}_snapshot", scd2_snapshot(None, new, [name], [name], run_at)))
    return links


def _refresh_movies(ledger: Ledger, movies: DataFrame, earlier: DataFrame | None, run_at) -> tuple[DataFrame, DataFrame]:
    """Bring typed movies, their dimension and its history up to date; returns the typed movies and their versions."""
    stg = ledger.add("stg_movies", staging.stg_movies(movies))
    dim = dimensions.dim_movies(stg)
    versions = scd2_snapshot(_only(earlier, "movie_id", movies.select("id")), dim, ["movie_id"], TRACKED, run_at)
    return stg, _together(ledger.store.spark, partial(ledger.add, "movies_snapshot", versions), partial(ledger.add, "dim_movies", dim))[0]


def refresh_drop(store: TableStore, feed: DataFrame, load_id: str, run_at) -> dict[str, DataFrame]:
    """Apply drop ``load_id`` (history time ``run_at``) to every layer; returns all tables as they are then."""
    ledger = Ledger(store, KEYS)
    ledger.begin(load_id)
    raw = merge_landed(ledger, land(store, feed, load_id))

    earlier = ledger.read("movies_snapshot")
    movies = ledger.add("movies_raw", staging.movies_raw_from_raw(raw))
    if earlier is not None:
        ledger.touch("movies", movies.select("id"))
    (stg, versions), *listed = _together(store.spark, partial(_refresh_movies, ledger, movies, earlier, run_at),
                                         *[partial(_refresh_names, ledger, kind, movies, run_at) for kind in NAME_TABLES])
    links = dict(zip(NAME_TABLES, listed, strict=True))
    names = {kind: ledger.read(f"{kind}_snapshot") for kind in NAME_TABLES}

    bridges = {"performance": lambda: facts.fact_movie_performance(stg, versions),
               "cast": lambda: facts.fact_movie_cast(links["actors"], names["actors"], versions),
               "directors": lambda: facts.fact_movie_directors(links["directors"], names["directors"], versions),
               "genres": lambda: facts.fact_movie_genres(stg, names["genres"], versions)}
    bridges |= {kind: partial(facts.fact_movie_bridge, stg, names[kind], versions, kind) for kind in facts.BRIDGE_LISTS}
    _together(store.spark, *[lambda fact=fact, build=build: ledger.add(f"fact_movie_{fact}", build()) for fact, build in bridges.items()])

    dates = store.current("dim_dates")
    if dates is None:
        dates = store.write(dim_dates(store.spark, as_of=str(run_at)), "dim_dates", load_id)
    now = {name: ledger.read(name) for name in ledger.parts if not name.endswith(".keys")}
    report = store.write(quality.quality_report(*[now[name] for name in (
        "raw", "movies_raw", "stg_movies", "dim_movies", "dim_actors", "dim_genres", "fact_movie_cast", "fact_movie_genres",
        "fact_movie_performance")]), "quality_report", load_id)
    store.commit(load_id)
    return now | {"dim_dates": dates, "quality_report": report}


def warehouse_tables(store: TableStore) -> dict[str, DataFrame]:
    """Every committed table of a warehouse as it is now."""
    ledger = Ledger(store, KEYS)
    return ({name: store.spark.read.parquet(path) for name, path in store.current_paths().items()}
            | {name: ledger.read(name) for name in ledger.parts if not name.endswith(".keys")})


def refresh_all(spark: SparkSession, store: TableStore, feed: DataFrame, loads: DataFrame) -> dict[str, DataFrame]:
    """Run the daily job for every drop not yet committed, in load order, and publish the serving views.

    Returns all tables as they are now, also if there was no new drop.
    """
    times = {r["load_id"]: r["run_at"] for r in loads.select("load_id", "run_at").collect()}
    done = store.committed_versions()
    for load_id in drop_list(loads):
        if load_id not in done:
            refresh_drop(store, feed, load_id, times[load_id])
    publish_views(store)
    return warehouse_tables(store)


SERVING_TABLES = ["dim_movies", "dim_dates", "dim_genres", "dim_companies", "dim_countries", "dim_languages",
                  "fact_movie_performance", "fact_movie_cast", "fact_movie_directors", "fact_movie_genres",
                  "fact_movie_companies", "fact_movie_countries", "fact_movie_languages"]


PARTS_VIEW = "serving_parts"


def _view_text(store: TableStore, name: str, columns: list[str]) -> str:
    """What a serving view selects: the rows of its current parts, without those that later parts replace."""
    current = lambda table: f"a IN (SELECT part FROM {PARTS_VIEW} WHERE table_name = '{table}')"
    rows = f"SELECT {', '.join(columns)} FROM parquet.`{store.root}/{name}` WHERE {current(name)}"
    scope, key = KEYS.get(name, ("", ""))
    if f"{scope}.keys" not in Ledger(store, KEYS).parts:
        return rows
    return (f"SELECT {', '.join(columns)} FROM ({rows.replace(' FROM', ', _part FROM', 1)}) LEFT JOIN "
            f"(SELECT key, max(_part) AS _last FROM parquet.`{store.root}/{scope}.keys` WHERE {current(f'{scope}.keys')} GROUP BY key) "
            f"ON {key} <=> key WHERE _last IS NULL OR _part >= _last")


def publish_views(store: TableStore) -> list[str]:
    """Publish the committed serving tables as read views named ``view_<table>``; returns the view names.

    The views read the parts that the view ``serving_parts`` lists.  Once they
    exist, replacing that one view moves all of them to a new drop at once, so a
    reader never sees old tables beside new ones.  They are entries of the
    session's catalog: with a shared metastore they outlast the session.
    """
    spark, tables = store.spark, warehouse_tables(store)
    names = [name for name in SERVING_TABLES if name in tables]
    parts = Ledger(store, KEYS).parts | {name: [path] for name, path in store.current_paths().items()}
    rows = ", ".join(f"('{name}', '{path.rsplit('a=', 1)[1]}')" for name, paths in parts.items() for path in paths)
    spark.sql(f"CREATE OR REPLACE VIEW {PARTS_VIEW} AS SELECT * FROM VALUES {rows} AS t(table_name, part)")
    for name in names:
        text = _view_text(store, name, tables[name].columns)
        mark = hashlib.md5(text.encode()).hexdigest()
        if not spark.catalog.tableExists(f"view_{name}") or spark.catalog.getTable(f"view_{name}").description != mark:
            spark.sql(f"CREATE OR REPLACE VIEW view_{name} COMMENT '{mark}' AS {text}")
    return [f"view_{name}" for name in names]
