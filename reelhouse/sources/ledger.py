"""Tables kept as parts, so that a drop writes only what it changes.

Each drop adds one part to a table.  A part holds all current rows of the keys it
touches, so readers leave out the rows that older parts have for those keys.
Tables whose keys change together (everything about a movie) share one list of
touched keys, their scope.  That list is small next to the tables and is
broadcast as long as it fits, so a stored table is neither shuffled nor written
again.  After ``COMPACT_AFTER`` drops the parts of a scope are merged into one.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.sources.store import TableStore

COMPACT_AFTER = 10
#: Rows that one bitmap marks; ``bitmap_construct_agg`` makes bitmaps of this many bits.
BLOCK = 32768


class Ledger:
    """The tables of a store that are kept as parts; ``keys`` maps each to its scope and key column.

    Parts become current with the store's next commit.  A table that isn't in
    ``keys`` only gains rows.
    """

    def __init__(self, store: TableStore, keys: dict[str, tuple[str, str]]) -> None:
        self.store, self.keys = store, keys
        notes = store.notes()
        self.drops = int(notes.get("drops", 0))
        self.parts = {k.removeprefix("parts:"): v.split("\n") for k, v in notes.items() if k.startswith("parts:") and v}
        self.schemas = {k.removeprefix("schema:"): StructType.fromJson(json.loads(v)) for k, v in notes.items() if k.startswith("schema:")}
        self.version = ""

    def begin(self, version: str) -> None:
        """Start the drop ``version``; first merge the parts of scopes that have many."""
        self.version = version
        for scope in {scope for scope, _ in self.keys.values()}:
            if len(self.parts.get(f"{scope}.keys", [])) >= COMPACT_AFTER:
                self._compact(scope)
        self.drops += 1
        self.store.note("drops", str(self.drops))

    def _compact(self, scope: str) -> None:
        for table in [t for t, (s, _) in self.keys.items() if s == scope and t in self.parts]:
            self._keep(table, [self._write(table, self.read(table))])
        self._keep(f"{scope}.keys", [])

    def _keep(self, table: str, parts: list[str]) -> None:
        self.parts[table] = parts
        self.store.note(f"parts:{table}", "\n".join(parts))

    def _write(self, table: str, rows: DataFrame) -> str:
        path = self.store.path(table, self.version, f"x{uuid.uuid4().hex[:12]}")
        rows = rows.withColumn("_part", F.lit(self.drops))
        rows.write.mode("errorifexists").parquet(path)
        if table not in self.schemas:
            self.schemas[table] = rows.schema
            self.store.note(f"schema:{table}", rows.schema.json())
        return path

    def _files(self, table: str, paths: list[str]) -> DataFrame:
        """Parts as they are stored; their columns are known, so no file is opened to find them."""
        return self.store.spark.read.schema(self.schemas[table]).parquet(*paths)

    def add(self, table: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the running drop's part of ``table``; returns them as stored."""
        path = self._write(table, rows)
        self._keep(table, [*self.parts.get(table, []), path])
        return self._files(table, [path]).drop("_part")

    def replace(self, table: str, rows: DataFrame) -> None:
        """Write ``rows`` as the whole table, instead of all its parts."""
        self._keep(table, [self._write(table, rows)])

    def touch(self, scope: str, keys: DataFrame) -> None:
        """Let the running drop's parts replace all older rows of ``keys`` (one column) in the tables of ``scope``."""
        self.add(f"{scope}.keys", keys.toDF("key").distinct())

    def read(self, table: str, only: DataFrame | None = None) -> DataFrame | None:
        """The table as it is now, parts of the running drop included; None if it has no part.

        ``only`` may name the keys (one column) whose rows are wanted; NULL finds none.  All others are left
        out first, so that looking up a drop's keys moves few rows, however long the table is.
        """
        if not self.parts.get(table):
            return None
        rows = self._files(table, self.parts[table])
        scope, key = self.keys.get(table, ("", ""))
        if only is not None:
            rows = rows.join(only.toDF(key), key, "left_semi")
        touched = self.parts.get(f"{scope}.keys")
        if not touched:
            return rows.drop("_part")
        last = self._files(f"{scope}.keys", touched).groupBy("key").agg(F.max("_part").alias("_last"))
        return (rows.join(last, rows[key].eqNullSafe(last["key"]), "left")
                .where(F.col("_last").isNull() | (F.col("_part") >= F.col("_last"))).drop("key", "_last", "_part"))

    def read_in_place(self, table: str) -> DataFrame | None:
        """:meth:`read` for wide tables of which most rows are wanted.

        Only keys are compared.  They tell which rows of which file are out of date, and those are
        marked in bitmaps, one bit for each row, that every task gets.  So no other cell is shuffled.
        """
        scope, key = self.keys.get(table, ("", ""))
        touched = self.parts.get(f"{scope}.keys")
        if not touched or not self.parts.get(table):
            return self.read(table)
        block, bit = F.floor(F.col("_metadata.row_index") / BLOCK), (F.col("_metadata.row_index") % BLOCK).cast("int")
        rows = self._files(table, self.parts[table])
        rows = rows.select("*", F.col("_metadata.file_name").alias("_file"), block.alias("_block"), bit.alias("_bit"))
        last = self._files(f"{scope}.keys", touched).groupBy("key").agg(F.max("_part").alias("_last"))
        old = rows.select(key, "_part", "_file", "_block", "_bit").join(last, F.col(key).eqNullSafe(F.col("key"))).where("_part < _last")
        marks = old.groupBy("_file", "_block").agg(F.bitmap_construct_agg("_bit").alias("_old"))
        byte = F.conv(F.hex(F.substring("_old", F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        marked = F.coalesce(F.getbit(byte, F.col("_bit") % 8), F.lit(0))
        return (rows.join(F.broadcast(marks), ["_file", "_block"], "left").where(marked == 0)
                .drop("_part", "_file", "_block", "_bit", "_old"))
