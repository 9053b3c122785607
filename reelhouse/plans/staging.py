"""Staging layer: the raw table renamed, typed and split into link tables.

``movies_raw`` is the raw table under warehouse names, restricted to rows whose
id, title and release date are present.  It remembers the last good row of a
movie, so a later record with a missing title does not replace it.
``stg_movies`` types the cells; the ``stg_*`` link tables split the comma lists
into (movie, name) rows.  Splitting is row-local, so the link tables need no
shuffle beyond what their source already did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import explode_list, trim_spaces
from reelhouse.functions.typing import (
    MONEY, blank_to_date, blank_to_decimal, blank_to_floor_int, date_ok, decimal_ok, floor_int_ok)
from reelhouse.sources.feed import (
    CELLS, FEED_COLUMNS, REQUIRED, accepted_records, latest_in_feed, latest_per_id, limit_drops, required_present)
from reelhouse.sources.store import TableStore

RENAMES = {"status": "movie_status", "cast": "movie_cast"}
MOVIES_RAW_COLUMNS = [RENAMES.get(c, c) for c in FEED_COLUMNS] + ["_load_id", "_row_id"]

DECIMAL_COLUMNS = ["vote_average", "revenue", "budget", "popularity", "imdb_rating"]
FLOOR_INT_COLUMNS = ["vote_count", "runtime", "imdb_votes"]
PEOPLE_COLUMNS = ["movie_cast", "director", "director_of_photography", "writers", "producers", "music_composer"]

STG_MOVIES_COLUMNS = [
    "id", "title", "vote_average", "vote_count", "movie_status", "release_date", "revenue", "runtime",
    "budget", "imdb_id", "original_language", "original_title", "overview", "popularity", "tagline",
    "genres", "production_companies", "production_countries", "spoken_languages", "imdb_rating",
    "imdb_votes", "poster_path", "_load_id",
]


def project_rename(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Every column kept, some renamed."""
    renames = RENAMES if renames is None else renames
    return df.select(*[F.col(c).alias(renames.get(c, c)) for c in df.columns])


def require_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with no NULL in ``cols``; ``''`` passes."""
    return df.dropna(subset=cols)


def require_non_blank(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is neither NULL nor ``''``."""
    return df.where(F.col(col).isNotNull() & (F.col(col) != ""))


def movies_raw_from_raw(raw: DataFrame) -> DataFrame:
    """``movies_raw`` rows derived from raw table rows (the incremental form)."""
    return require_not_null(project_rename(raw), REQUIRED).select(*MOVIES_RAW_COLUMNS)


def movies_raw(feed: DataFrame, upto: str | None = None) -> DataFrame:
    """``movies_raw`` after drops up to ``upto``, rebuilt from the feed.

    Per id, the latest accepted record whose required cells are present; the row
    id comes from the first drop that accepted the id at all.
    """
    latest = latest_in_feed(limit_drops(feed, upto=upto), candidate=required_present())
    return project_rename(latest).select(*MOVIES_RAW_COLUMNS)


def movies_raw_from_accepted(accepted: DataFrame) -> DataFrame:
    """``movies_raw`` from already accepted records (see :func:`reelhouse.sources.feed.accepted_records`)."""
    return project_rename(latest_per_id(accepted, candidate=required_present())).select(*MOVIES_RAW_COLUMNS)


def movies_raw_beside_raw(store: TableStore, raw: DataFrame, accepted: DataFrame) -> DataFrame:
    """:func:`movies_raw_from_accepted` when the raw table of the same records is at hand.

    Nearly every raw row has its required cells and is taken as it is.  Only ids
    whose latest record lacks one are looked up among their earlier records; they are
    written to ``store`` first, so that a short list is broadcast and no wide cells move.
    """
    lacking = store.write_once(raw.where(~required_present()).select("id"), "lacking")
    earlier = accepted.join(lacking, "id", "left_semi")
    return movies_raw_from_raw(raw).unionByName(movies_raw_from_accepted(earlier))


def movie_candidates(feed: DataFrame, upto: str | None = None, only: str | None = None) -> DataFrame:
    """Every accepted record that ``movies_raw`` takes in, under warehouse names, with its drop.

    These are the deliveries that can change a movie's staged and dimension rows.
    """
    return candidates_from_accepted(accepted_records(limit_drops(feed, upto=upto, only=only)))


def candidates_from_accepted(accepted: DataFrame) -> DataFrame:
    """:func:`movie_candidates` from already accepted records."""
    acc = accepted.where(required_present())
    return project_rename(acc.withColumnRenamed("load_id", "_load_id")).select(
        "id", *[RENAMES.get(c, c) for c in CELLS], "_load_id")


def typed_columns() -> dict[str, Column]:
    """Typed value of every typed cell (NULL for blank or junk)."""
    out: dict[str, Column] = {c: blank_to_decimal(c) for c in DECIMAL_COLUMNS}
    out.update({c: blank_to_floor_int(c) for c in FLOOR_INT_COLUMNS})
    out["release_date"] = blank_to_date("release_date")
    return out


def parses() -> Column:
    """True when every typed cell is blank or types cleanly."""
    cond = date_ok("release_date")
    for c in DECIMAL_COLUMNS:
        cond = cond & decimal_ok(c)
    for c in FLOOR_INT_COLUMNS:
        cond = cond & floor_int_ok(c)
    return cond


def stg_movies(movies_raw_df: DataFrame, people: tuple[str, ...] = ()) -> DataFrame:
    """Typed movies: trimmed title, lower-case language, decimals, floored ints and dates.

    A row with a typed cell that is neither blank nor clean is left out (it shows
    up in the quarantine instead).  The row id and all people columns but ``people`` are dropped.
    """
    typed = typed_columns()
    cols = []
    for c in STG_MOVIES_COLUMNS:
        if c == "title":
            cols.append(trim_spaces("title").alias("title"))
        elif c == "original_language":
            cols.append(F.lower("original_language").alias("original_language"))
        elif c in typed:
            cols.append(typed[c].alias(c))
        else:
            cols.append(F.col(c))
    return movies_raw_df.where(parses()).select(*cols, *people).withColumns(
        {c: F.col(c).cast(MONEY) for c in DECIMAL_COLUMNS})


# The link tables: list column of movies_raw, name column, whether blank names are dropped.
LINK_SPECS = {
    "cast": ("movie_cast", "person_name", False),
    "directors": ("director", "person_name", True),
    "companies": ("production_companies", "company_name", False),
    "countries": ("production_countries", "country_name", False),
    "languages": ("spoken_languages", "language_name", False),
    "genres": ("genres", "genre_name", True),
}


def links(movies_raw_df: DataFrame, kind: str) -> DataFrame:
    """(movie_id, name, _load_id) rows split from one list column, distinct per movie."""
    list_col, name, drop_blank = LINK_SPECS[kind]
    src = require_non_blank(movies_raw_df, list_col).select(
        F.col("id").alias("movie_id"), list_col, "_load_id")
    return explode_list(src, list_col, name, drop_blank, ["movie_id", "_load_id"]).select(
        "movie_id", name, "_load_id")


def stg_cast(movies_raw_df: DataFrame) -> DataFrame:
    """Movie-to-actor links; blank names are kept as ``''``."""
    return links(movies_raw_df, "cast").select("movie_id", "person_name", F.lit("actor").alias("role_type"),
                                               "_load_id")


def stg_directors(movies_raw_df: DataFrame) -> DataFrame:
    """Movie-to-director links; blank names are dropped."""
    return links(movies_raw_df, "directors")


def stg_companies(movies_raw_df: DataFrame) -> DataFrame:
    return links(movies_raw_df, "companies")


def stg_countries(movies_raw_df: DataFrame) -> DataFrame:
    return links(movies_raw_df, "countries")


def stg_languages(movies_raw_df: DataFrame) -> DataFrame:
    return links(movies_raw_df, "languages")


def genre_names(genre_links: DataFrame) -> DataFrame:
    """Distinct genre names with the greatest load id of a movie listing each.

    A partial aggregation per genre keeps the shuffle at one row per genre and mapper.
    """
    return genre_links.groupBy("genre_name").agg(F.max("_load_id").alias("_load_id"))


def stg_genres(movies_raw_df: DataFrame) -> DataFrame:
    """Distinct non-blank genre names with the greatest load id of a movie listing each."""
    return genre_names(links(movies_raw_df, "genres"))
