"""Text helpers: trimming, comma lists and URLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Base of the public poster image URL; a poster path is appended to it.
POSTER_BASE_URL = "https://image.tmdb.org/t/p/w500"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs, newlines and no-break spaces stay."""
    return F.trim(_col(c), F.lit(" "))


def normalize_text(c: Column | str, lower: bool = False) -> Column:
    """Trimmed text, optionally lower-cased (titles are trimmed, language codes lowered)."""
    c = _col(c)
    return F.lower(c) if lower else trim_spaces(c)


def split_list(c: Column | str) -> Column:
    """A comma list as an array of distinct space-trimmed tokens.

    Every comma splits, so a name that contains a comma becomes two tokens.  Blank
    tokens are kept; a NULL or empty cell gives an empty array.
    """
    c = _col(c)
    tokens = F.array_distinct(F.transform(F.split(c, ","), trim_spaces))
    return F.when(c.isNull() | (c == ""), F.array().cast("array<string>")).otherwise(tokens)


def explode_list(df: DataFrame, col: str, name: str, drop_blank: bool, keep: list[str]) -> DataFrame:
    """One row per distinct token of a comma-list column, next to the ``keep`` columns.

    Splitting happens inside each row (no shuffle).  With ``drop_blank`` the empty
    token is removed.
    """
    tokens = split_list(col)
    if drop_blank:
        tokens = F.filter(tokens, lambda t: t != "")
    return df.select(*keep, F.explode(tokens).alias(name))


def prefix_url(c: Column | str, base: str = POSTER_BASE_URL) -> Column:
    """``base`` followed by the value; NULL stays NULL."""
    return F.concat(F.lit(base), _col(c))
