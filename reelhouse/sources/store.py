"""Stored warehouse tables on shared storage.

Parquet has no in-place ``MERGE`` or ``DELETE``, so every change to a table
writes its next state to a new directory: ``<root>/<table>/v=<version>/a=<attempt>``.
A drop is visible only once a row for it is appended to the commit log
(``<root>/_commits``).  Readers follow the log, so a job that stops halfway
through a drop leaves nothing visible, and a restart writes a fresh attempt
directory instead of touching the half-written one.

Writing each state also cuts the lineage of iterative jobs: the next drop reads
plain Parquet files, not a growing chain of plans.

The root is the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("number", T.IntegerType(), False),
    T.StructField("version", T.StringType(), False),
    T.StructField("tables", T.MapType(T.StringType(), T.StringType()), False),
    T.StructField("committed_at", T.TimestampNTZType(), False),
])


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: a job must never fall back to a folder
    that only one machine can see.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running warehouse jobs")
    return root.rstrip("/")


def new_store(spark: SparkSession, name: str) -> "TableStore":
    """A store in a fresh folder under the storage root, for one job run."""
    return TableStore(spark, f"{storage_root(spark)}/reelhouse/{name}-{uuid.uuid4().hex[:12]}")


@dataclass
class TableStore:
    """Versioned Parquet tables under one root folder, with a commit log."""

    spark: SparkSession
    root: str
    _staged: dict[str, str] = field(default_factory=dict)
    _log: list[tuple[str, dict[str, str]]] | None = None

    def path(self, table: str, version: str, attempt: str | None = None) -> str:
        base = f"{self.root}/{table}/v={version}"
        return f"{base}/a={attempt}" if attempt else base

    def write(self, df: DataFrame, table: str, version: str) -> DataFrame:
        """Write ``df`` as ``table`` at ``version`` in a fresh attempt folder and read it back.

        The written table is staged: it becomes current for readers of the commit
        log only when :meth:`commit` records the version.
        """
        path = self.path(table, version, f"x{uuid.uuid4().hex[:12]}")
        df.write.mode("errorifexists").parquet(path)
        self._staged[table] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def write_once(self, df: DataFrame, table: str) -> DataFrame:
        """Write a table that has a single state (no versions, no commit needed)."""
        path = f"{self.root}/{table}/a={uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_part(self, df: DataFrame, log: str, version: str) -> None:
        """Add rows to a log such as the quarantine; they show once ``version`` is committed."""
        self.write(df, f"{log}@{version}", version)

    def parts(self, log: str) -> DataFrame | None:
        """All committed rows of a log, or None if it has no part."""
        paths = {k: p for _, tables in self.commits() for k, p in tables.items() if k.startswith(f"{log}@")}
        return self.spark.read.parquet(*paths.values()) if paths else None

    def note(self, key: str, value: str) -> None:
        """Keep a short text with the next commit."""
        self._staged[f"note@{key}"] = value

    def notes(self) -> dict[str, str]:
        """The latest committed text of every key."""
        return {k[5:]: v for _, tables in self.commits() for k, v in tables.items() if k.startswith("note@")}

    def commit(self, *versions: str) -> None:
        """Record ``versions`` (mostly one) and the tables staged for them as committed.

        The log row is written as one small file, so it appears whole or not at all.
        """
        version = "\n".join(versions)
        row = [(len(self.commits()), version, dict(self._staged), _now())]
        (self.spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/_commits"))
        if self._log is not None:
            self._log.append((version, dict(self._staged)))
        self._staged = {}

    def commits(self) -> list[tuple[str, dict[str, str]]]:
        """Committed versions in commit order, each with the table paths it made current.

        The log is read from storage once per store object (a restarted job reads
        what earlier runs committed); later commits of this object are appended
        in memory as they are written.
        """
        if self._log is None:
            try:
                rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits").orderBy("number").collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []
            self._log = [(r["version"], dict(r["tables"])) for r in rows]
        return list(self._log)

    def committed_versions(self) -> set[str]:
        return {v for versions, _ in self.commits() for v in versions.split("\n")}

    def current_paths(self) -> dict[str, str]:
        """Where the latest committed state of every table lies."""
        return {k: p for _, tables in self.commits() for k, p in tables.items() if "@" not in k}

    def current(self, table: str) -> DataFrame | None:
        """The table as of the latest commit that wrote it, or None if never committed."""
        path = self.current_paths().get(table)
        return self.spark.read.parquet(path) if path else None

    def staged(self, table: str) -> DataFrame | None:
        """The table staged in the running (uncommitted) step, if any."""
        path = self._staged.get(table)
        return self.spark.read.parquet(path) if path else None


def _now():
    from datetime import datetime, timezone
    return datetime.now(timezone.utc).replace(tzinfo=None)
