"""Hash keys shared by every layer of the warehouse.

A surrogate key is the lower-case hex MD5 of its parts written as text and
joined by ``-``.  Keys feed joins between layers and must be reproducible from
the data alone, so they never depend on the clock or on row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part, so that a NULL never silently drops out of
# the joined string; it is the text a widely used SQL surrogate-key macro writes,
# so keys built here equal keys built by that macro.
NULL_PART = "_dbt_utils_surrogate_key_null_"

# How a timestamp part is written inside a key.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def ts_text(c: Column | str) -> Column:
    """A timestamp written the way keys spell it: ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(c, TIMESTAMP_TEXT)


def surrogate_key(*parts: Column | str) -> Column:
    """MD5 of the parts as text joined by ``-``; a NULL part is written as ``NULL_PART``.

    Pass timestamp parts through :func:`ts_text` first so they print in a fixed form.
    """
    if not parts:
        raise ValueError("surrogate_key needs at least one part")
    text = [F.coalesce(F.col(p).cast("string") if isinstance(p, str) else p.cast("string"), F.lit(NULL_PART))
            for p in parts]
    return F.md5(F.concat_ws("-", *text))


def name_key(c: Column | str) -> Column:
    """Hash id of a single name or id: the MD5 hex of its UTF-8 text."""
    return F.md5(F.col(c) if isinstance(c, str) else c)
