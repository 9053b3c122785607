"""Incremental maintenance of keyed tables without ``MERGE``.

Each function returns the next state of a table as a DataFrame; the caller
writes it to a new location.  All of them are joins on the table key, so the
work is one shuffle of the target and the delta by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class RepeatedKeyError(ValueError):
    """A delta holds one key more than once, so an upsert would be ambiguous."""


def raw_merge(target: DataFrame | None, batch: DataFrame, key: str = "id",
              load_col: str = "_load_id", row_id_col: str = "_row_id") -> DataFrame:
    """Merge a landed drop into the raw table.

    Ids in the batch take the batch's cells and load id; ids only in the target
    stay as they are; nothing is deleted.  An update keeps the target's row id.
    A target row whose load id already equals the batch's is left unchanged, so
    merging the same drop twice changes nothing.
    """
    if target is None:
        return batch
    cols = [c for c in batch.columns if c not in (key, row_id_col)]
    t, b = target.alias("t"), batch.alias("b")
    joined = t.join(b, on=key, how="full_outer")
    take = F.col(f"b.{load_col}").isNotNull() & (
        F.col(f"t.{load_col}").isNull() | (F.col(f"t.{load_col}") != F.col(f"b.{load_col}")))
    out = [F.col(key)]
    for c in cols:
        out.append(F.when(take, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    out.append(F.coalesce(F.col(f"t.{row_id_col}"), F.col(f"b.{row_id_col}")).alias(row_id_col))
    return joined.select(*out).select(*target.columns)


def incremental_filter(source: DataFrame, target: DataFrame | None, keys: list[str],
                       load_col: str = "_load_id") -> DataFrame:
    """Source rows a downstream table still has to process.

    A row passes when its load id is greater (as text) than the greatest load id
    in the target, or when its key is absent from the target.  A missing or empty
    target passes everything.  The high-water mark is a scalar subquery, so the
    target is read once and nothing is collected.
    """
    if target is None:
        return source
    high_water = target.select(F.max(load_col)).scalar()
    seen = target.select(*keys).dropDuplicates(keys).withColumn("_seen", F.lit(True))
    return (source.join(seen, keys, "left")
            .where(F.col("_seen").isNull() | (F.col(load_col) > high_water))
            .drop("_seen"))


def assert_unique(delta: DataFrame, keys: list[str]) -> None:
    """Raise :class:`RepeatedKeyError` if ``delta`` holds a key twice (before anything is written)."""
    dup = delta.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        shown = {k: dup[0][k] for k in keys}
        raise RepeatedKeyError(f"delta holds key {shown} {dup[0]['count']} times")


def merge_upsert(target: DataFrame | None, delta: DataFrame, keys: list[str],
                 check_unique: bool = True) -> DataFrame:
    """Overwrite matching target rows with the delta, insert new keys, keep the rest.

    A delta with a repeated key is refused with :class:`RepeatedKeyError`.
    """
    if check_unique:
        assert_unique(delta, keys)
    if target is None:
        return delta
    kept = target.join(delta.select(*keys), keys, "left_anti")
    return kept.unionByName(delta.select(*target.columns))


def delete_insert(target: DataFrame | None, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Delete every target row whose key is in the delta, then append the delta.

    Keys may repeat in the delta; every delta row is kept.
    """
    if target is None:
        return delta
    kept = target.join(delta.select(*keys).dropDuplicates(keys), keys, "left_anti")
    return kept.unionByName(delta.select(*target.columns))


def converted(column: str, have: T.DataType, want: T.DataType) -> Column:
    """A stored value in another type, or NULL if it can't be written in it; ``'120.0'`` is the whole number 120."""
    value = F.col(column)
    if isinstance(have, T.StringType) and isinstance(want, T.IntegralType):
        number = F.trim(value).try_cast("decimal(38,6)")
        return F.when(number == F.floor(number), number).try_cast(want)
    return value.try_cast(want)


def schema_sync(target: DataFrame, schema: T.StructType) -> DataFrame:
    """Align a stored table to a new shape.

    Columns of ``schema`` missing from the target are added as NULL, columns the
    schema no longer has are dropped, and kept columns are converted to their new type.
    A stored value that does not convert becomes NULL; :func:`unconverted` lists them.
    """
    have = {f.name: f.dataType for f in target.schema.fields}
    return target.select(*[(converted(f.name, have[f.name], f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
                           for f in schema.fields])


def unconverted(target: DataFrame, schema: T.StructType, key: str) -> DataFrame:
    """Every stored value that :func:`schema_sync` can't convert: the row's ``key``, ``column_name``, ``value`` and ``wanted_type``.

    Blank cells mean "unknown" in any type, so they are no loss.
    """
    have = {f.name: f.dataType for f in target.schema.fields}
    lost = [F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value"), F.lit(f.dataType.simpleString()).alias("wanted_type"),
                     converted(f.name, have[f.name], f.dataType).isNull().alias("lost"))
            for f in schema.fields if f.name in have and have[f.name] != f.dataType]
    if not lost:
        return target.limit(0).select(key, *[F.lit("").alias(c) for c in ("column_name", "value", "wanted_type")])
    return (target.select(key, F.explode(F.array(*lost)).alias("cell")).where("cell.lost and trim(cell.value) <> ''")
            .select(key, "cell.column_name", "cell.value", "cell.wanted_type"))
