"""Keeping the raw table current from a stream of drop files.

The feed is read as a file stream whose micro-batches only collect records.  A drop may
come in many files and in any order, so drops are merged after all available files have
arrived, in ascending load order, with the same landing and merge as the daily batch job.

Exactly-once comes from two logs: the stream's checkpoint records which files were
consumed, and the table store's commit log records which drops were merged and with how
many records.  A micro-batch that is replayed after a failure adds records that are there
already, and those count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.loads import RAW_KEYS, merge_drop
from reelhouse.sources.feed import limit_drops, raw_table, rejected_records
from reelhouse.sources.ledger import Ledger
from reelhouse.sources.store import TableStore

# Notes of how many records of a drop were merged start with this.
MERGED = "merged:"


def merge_arrivals(store: TableStore, arrived: DataFrame) -> None:
    """Merge the drops that are new or have new records.

    New drops after the last merged one are merged in order.  If records of an earlier drop come
    late, the raw table is rebuilt from all records, as if they had come in time, and so is the drop's quarantine.
    """
    counts = arrived.groupBy("load_id").agg(F.count_distinct("file_name", "line_number").alias("n"))
    records = {r["load_id"]: str(r["n"]) for r in counts.orderBy("load_id").collect()}
    merged = {k.removeprefix(MERGED): n for k, n in store.notes().items() if k.startswith(MERGED)}
    changed = [load_id for load_id, n in records.items() if merged.get(load_id) != n]
    if changed and merged and changed[0] <= max(merged):
        ledger = Ledger(store, RAW_KEYS)
        ledger.begin(f"late-{len(store.commits())}")
        ledger.replace("raw", raw_table(arrived))
        for load_id in changed:
            store.note(f"{MERGED}{load_id}", records[load_id])
            rejected = rejected_records(limit_drops(arrived, only=load_id)).withColumn("reason", F.lit("repeated_id"))
            store.write_part(rejected, "quarantine", load_id)
        store.commit(f"late-{len(store.commits())}")
        return
    for load_id in changed:
        store.note(f"{MERGED}{load_id}", records[load_id])
        merge_drop(store, arrived, load_id)


def ingest_stream(spark: SparkSession, folder: str, pattern: str, store: TableStore, checkpoint: str,
                  files_per_batch: int = 100) -> DataFrame:
    """Consume every available feed file or folder of files in ``folder`` matching ``pattern``, then stop; return the raw table.

    Run it again after new files arrive (or after a failure) with the same store
    and checkpoint: consumed files are not read again and merged drops are not
    merged again.
    """
    source, arrivals = f"{folder}/{pattern}", f"{store.root}/arrivals"
    stream = (spark.readStream.schema(spark.read.parquet(source).schema)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    query = (stream.writeStream
             .foreachBatch(lambda batch, _: batch.write.mode("append").parquet(arrivals))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    merge_arrivals(store, spark.read.parquet(arrivals))
    return Ledger(store, RAW_KEYS).read_in_place("raw")
