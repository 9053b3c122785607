"""Reading delivered CSV drop files.

A drop is a folder of headed UTF-8 CSV files.  Cells may be quoted, with inner
quotes doubled and line breaks inside quotes; an empty cell means ``''`` and a
record cut short ends in missing (NULL) cells.  Spark's CSV reader does the
parsing; this module restores the two distinctions Spark's reader blurs:

* Spark reads an empty unquoted cell as NULL.  In a full-length record every
  NULL is therefore an empty cell and becomes ``''``.
* A short record is reported in the corrupt-record column with its raw text.
  Its number of cells is the number of commas outside quotes plus one; cells
  before that count become ``''`` when NULL, cells after it stay NULL.

Quoted CRLF line breaks are normalised to LF.  Nothing is trimmed or typed.
The multi-line reader cannot split a file, so parallelism comes from the
number of files in a drop.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
# A cell value that never occurs in the feed, so that no real cell reads as NULL by accident.
NO_NULL_TOKEN = "\u0000"
# A quoted cell; one with doubled quotes inside is seen as several, which leaves the same commas.
QUOTED = r'"[^"]*"'


def files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by the column names of their headers, found in one job; files without a line are left out."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    first = (lines.withColumn("place", F.monotonically_increasing_id()).where("start = 0 and value <> ''").groupBy("file")
             .agg(F.min_by("value", "place").alias("header")))
    found: dict[tuple[str, ...], list[str]] = {}
    for row in first.orderBy("file").collect():
        header = next(csv.reader([row["header"].removeprefix("\ufeff")]))
        found.setdefault(tuple(header), []).append(unquote(row["file"]))
    return found


def csv_scan(spark: SparkSession, path: str, columns: list[str], file_col: str = "file_name") -> DataFrame:
    """All-text rows of the CSV files under ``path``, each file bound to ``columns`` by its own header.

    A column that a file lacks is NULL in its records; one that no file has is left out.
    ``file_col`` is the delivered file of each record: a ``file_name=...`` folder
    level when the drop is laid out that way, otherwise the file's own name.
    """
    parts = [_scan_files(spark, path, files, list(header), file_col) for header, files in files_by_header(spark, path).items()]
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return out.select(file_col, *[c for c in columns if c in out.columns])


def _scan_files(spark: SparkSession, path: str, files: list[str], header: list[str], file_col: str) -> DataFrame:
    """The records of files that have the same header."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header]
                          + [T.StructField(CORRUPT, T.StringType())])
    df = (spark.read.schema(schema)
          .options(header=True, multiLine=True, escape='"', mode="PERMISSIVE", nullValue=NO_NULL_TOKEN,
                   columnNameOfCorruptRecord=CORRUPT, basePath=path)
          .csv(files))
    if file_col not in df.columns:
        df = df.withColumn(file_col, F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))))
    unquoted = F.regexp_replace(F.col(CORRUPT), QUOTED, "")
    n_cells = F.when(F.col(CORRUPT).isNull(), F.lit(len(header))).otherwise(
        F.size(F.split(unquoted, ",")))
    cells = {}
    for i, c in enumerate(header):
        present = F.lit(i) < n_cells
        value = F.regexp_replace(F.col(c), "\r\n", "\n")
        cells[c] = F.when(present, F.coalesce(value, F.lit(""))).otherwise(F.lit(None).cast("string"))
    return df.select(F.col(file_col), *[cells[c].alias(c) for c in header])
