"""Type-2 history (slowly changing dimensions).

A history table holds one row per version of a key with ``valid_from`` and
``valid_to``; the open version has ``valid_to`` NULL.  :func:`scd2_snapshot`
takes one step (one drop), :func:`scd2_rebuild` computes the whole history of a
sequence of source states in one pass, and the remaining helpers read a history.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.keys import surrogate_key, ts_text

META = ["scd_id", "updated_at", "valid_from", "valid_to"]


def _changed(left: str, right: str, check_cols: list[str]) -> Column:
    """Any checked column differs, NULL-safely (NULL equals NULL, NULL differs from a value)."""
    diffs = [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in check_cols]
    return reduce(lambda a, b: a | b, diffs, F.lit(False))


def as_of_literal(as_of) -> Column:
    """A ``timestamp_ntz`` literal for an as-of time given as text or a naive ``datetime``.

    The value goes through text so that no session or machine time zone can shift it.
    """
    if isinstance(as_of, datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def scd_id(keys: list[str], valid_from: Column, prefix: str = "") -> Column:
    """32-hex id of a version: the key and its start time."""
    return surrogate_key(*[F.col(f"{prefix}{k}") for k in keys], ts_text(valid_from))


def scd2_snapshot(history: DataFrame | None, source: DataFrame, keys: list[str],
                  check_cols: list[str], as_of, hard_deletes: bool = False) -> DataFrame:
    """Apply one source state to a history (the check strategy).

    * a source key without an open version opens one at ``as_of``;
    * a key whose open version differs in a checked column has it closed at
      ``as_of`` and a new version opened with all source values;
    * other changes are ignored (untracked columns keep their first values);
    * with ``hard_deletes``, an open key missing from the source is closed at
      ``as_of``; if it comes back later it opens a new version.

    The source must be unique on ``keys``.  Closed versions pass through
    untouched; open versions and the source meet in one full outer join, and each
    joined row emits the kept or closed old version and, when needed, the new one.
    """
    ts = as_of_literal(as_of)
    data_cols = [c for c in source.columns]
    new_version = F.struct(*[F.col(f"s.{c}").alias(c) for c in data_cols],
                           scd_id(keys, ts, "s.").alias("scd_id"), ts.alias("updated_at"),
                           ts.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    if history is None:
        return source.alias("s").select(new_version.alias("v")).select("v.*")

    hist_cols = data_cols + META
    open_v = history.where(F.col("valid_to").isNull()).withColumn("_h", F.lit(True))
    closed_v = history.where(F.col("valid_to").isNotNull()).select(*hist_cols)
    src = source.withColumn("_s", F.lit(True))
    j = open_v.alias("h").join(src.alias("s"), on=[F.col(f"h.{k}") == F.col(f"s.{k}") for k in keys],
                               how="full_outer")
    in_h = F.col("h._h").isNotNull()
    in_s = F.col("s._s").isNotNull()
    changed = in_h & in_s & _changed("h", "s", check_cols)
    close = changed | (in_h & ~in_s & F.lit(hard_deletes))
    old_version = F.when(in_h, F.struct(
        *[F.col(f"h.{c}").alias(c) for c in data_cols],
        F.col("h.scd_id"), F.col("h.updated_at"), F.col("h.valid_from"),
        F.when(close, ts).otherwise(F.col("h.valid_to")).alias("valid_to")))
    opened = F.when(in_s & (~in_h | changed), new_version)
    step = (j.select(F.explode(F.filter(F.array(old_version, opened), lambda v: v.isNotNull())).alias("v"))
            .select("v.*"))
    return closed_v.unionByName(step)


def scd2_rebuild(states: DataFrame, keys: list[str], check_cols: list[str], step_col: str,
                 as_of_col: str, data_cols: list[str], next_as_of_col: str | None = None) -> DataFrame:
    """The history produced by applying a sequence of source states, in one pass.

    ``states`` holds one row per key and step at which the key's source row was
    (re)delivered, with ``as_of_col`` the time of that step.  Between deliveries
    a key's source row does not change, and without hard deletes a key missing
    from a step closes nothing, so only delivered rows can open versions: a row
    opens one when it is the key's first or a checked column differs from the
    key's previous delivered row.  A version ends where the next one starts.

    With ``next_as_of_col`` (hard deletes), ``states`` must also carry the step
    number and a version also ends at the first step the key is missing, which
    is ``next_as_of_col`` of the last step of an unbroken run of deliveries.

    Rows per key are bounded by the number of steps, so the window by key has no
    hot partition.
    """
    by_key = Window.partitionBy(*keys).orderBy(step_col)
    prev = [F.lag(c).over(by_key) for c in check_cols]
    differs = reduce(lambda a, b: a | b,
                     [~F.col(c).eqNullSafe(p) for c, p in zip(check_cols, prev)], F.lit(False))
    first = F.lag(step_col).over(by_key).isNull()
    if next_as_of_col is None:
        opens = first | differs
    else:
        gap = F.lag(step_col).over(by_key) != F.col(step_col) - 1
        opens = first | gap | differs
    flagged = states.withColumn("_opens", opens)
    if next_as_of_col is None:
        versions = flagged.where("_opens")
        by_version = Window.partitionBy(*keys).orderBy(step_col)
        valid_to = F.lead(as_of_col).over(by_version)
    else:
        # A version covers an unbroken, unchanged run of deliveries and ends at the
        # step after its last one: there the key is either missing or changed.
        run = F.sum(F.col("_opens").cast("int")).over(by_key.rowsBetween(Window.unboundedPreceding, 0))
        flagged = flagged.withColumn("_run", run)
        last = Window.partitionBy(*keys, "_run")
        flagged = flagged.withColumn("_run_end", F.max(F.struct(step_col, next_as_of_col)).over(last))
        versions = flagged.where("_opens")
        valid_to = F.col(f"_run_end.{next_as_of_col}")
    ts = F.col(as_of_col)
    return versions.select(*data_cols, scd_id(keys, ts).alias("scd_id"), ts.alias("updated_at"),
                           ts.alias("valid_from"), valid_to.cast("timestamp_ntz").alias("valid_to"))


def first_seen_history(names: DataFrame, key: str, order_col: str, as_of_col: str,
                       carried: list[str] | None = None) -> DataFrame:
    """History of a dimension keyed and checked on its key alone, never losing a key.

    Each key has exactly one version, opened at the ``as_of_col`` of its first
    sighting in ``order_col`` order and never closed; ``carried`` columns take
    their values from that sighting.  ``names`` may repeat keys; a partial
    aggregation collapses repeats on each mapper, so a hot name never reaches one
    task whole.
    """
    carried = list(carried or [])
    fields = [order_col, as_of_col] + [c for c in carried if c not in (order_col, as_of_col)]
    first = names.groupBy(key).agg(F.min(F.struct(*fields)).alias("_first"))
    ts = F.col(f"_first.{as_of_col}")
    return first.select(F.col(key), *[F.col(f"_first.{c}").alias(c) for c in carried],
                        scd_id([key], ts).alias("scd_id"), ts.alias("updated_at"), ts.alias("valid_from"),
                        F.lit(None).cast("timestamp_ntz").alias("valid_to"))


def scd2_versions(history: DataFrame, keys: list[str], current_only: bool = False,
                  name: str = "version_sk") -> DataFrame:
    """Adds the version key ``sk(keys..., valid_from)``; optionally keeps open versions only."""
    if current_only:
        history = history.where(F.col("valid_to").isNull())
    return history.withColumn(name, surrogate_key(*[F.col(k) for k in keys], ts_text(F.col("valid_from"))))


def versions_as_of(history: DataFrame, keys: list[str], t, tie_cols: list[str] | None = None) -> DataFrame:
    """Point-in-time lookup: per key, the version valid at ``t``.

    Valid means ``valid_from <= t`` and (``valid_to`` NULL or ``t < valid_to``).  If
    several are valid, the greatest ``valid_from`` wins, then the greatest of
    ``tie_cols``.  Keys without a valid version are absent.
    """
    ts = as_of_literal(t)
    valid = history.where((F.col("valid_from") <= ts) & (F.col("valid_to").isNull() | (ts < F.col("valid_to"))))
    order = [F.col("valid_from").desc()] + [F.col(c).desc() for c in (tie_cols or [])]
    w = Window.partitionBy(*keys).orderBy(*order)
    return valid.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")
