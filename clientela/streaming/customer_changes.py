"""The change feed applied as a stream to the customer master.

The master is kept in buckets of customers, each with the ids of the changes already applied to them.
A micro-batch reads and rewrites only the buckets that it has changes for.  Applied changes that come
again have no effect, a repeated batch included.  Removed customers stay as tombstones, so that an
older change arriving late cannot revive them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clientela.operators.master import merge_changes, present_customers, valid_changes
from clientela.table_store import TableStore
from clientela.workspace import saved

BUCKETS = 64
MASTER, APPLIED, BUCKET = "maestro", "aplicadas", "cubo"


def start_change_stream(
    changes: DataFrame, master_dir: str, checkpoint_dir: str, available_now: bool = True, buckets: int = BUCKETS
) -> StreamingQuery:
    """Start merging the streaming change feed ``changes`` into the master under ``master_dir``.

    More ``buckets`` make small batches cheaper on a large master; a master keeps the number it began with.
    """
    store = TableStore(changes.sparkSession, master_dir)
    bucket = F.pmod(F.xxhash64("id_cliente"), F.lit(buckets)).cast("int").alias(BUCKET)

    def merge(batch: DataFrame, batch_id: int) -> None:
        incoming = saved(valid_changes(batch).select("*", bucket))
        touched = [r[BUCKET] for r in incoming.select(BUCKET).distinct().collect()]
        if not touched:
            return
        ids = incoming.select("id_novedad", BUCKET)
        state = None
        if MASTER in store:
            state, applied = (store.read(table).where(F.col(BUCKET).isin(touched)) for table in (MASTER, APPLIED))
            incoming = incoming.join(applied.select("id_novedad"), "id_novedad", "left_anti")
            ids = ids.union(applied).distinct()
            state = state.drop(BUCKET)
        merged = merge_changes(state, incoming.drop(BUCKET))
        # Buckets are alike in size, so each goes to one task, and they are written side by side.
        tables = {MASTER: merged.select("*", bucket).repartition(buckets, BUCKET), APPLIED: ids.repartition(buckets, BUCKET)}
        store.commit(tables, by={MASTER: BUCKET, APPLIED: BUCKET}, in_order=tables)

    writer = changes.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def master_table(spark: SparkSession, master_dir: str, changes_schema: StructType) -> DataFrame:
    """Customers present in the master as stored so far."""
    store = TableStore(spark, master_dir)
    if MASTER not in store:
        return present_customers(merge_changes(None, valid_changes(spark.createDataFrame([], changes_schema))))
    return present_customers(store.read(MASTER))
