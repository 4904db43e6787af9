"""Continuous ingestion of snapshot rows into the consolidated snapshot table.

The table holds one row per (cut, customer) and is kept in parts by cut.  Every micro-batch is merged
into the cuts that it has rows of: an incoming row replaces the stored one only if it wins (latest
receipt, then greatest file, then smallest sheet row).  The rule picks a maximum, so merging batch by
batch gives the same rows as consolidating everything at once, and a repeated batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clientela.operators.consolidate import latest_delivery_in_order
from clientela.table_store import TableStore

CUT = "fecha_corte"
TABLE = "instantanea"


def start_snapshot_ingest(
    rows: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the ingestion of the streaming DataFrame ``rows`` into the table under ``table_dir``."""
    store = TableStore(rows.sparkSession, table_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.where(F.col("id_cliente").isNotNull())
        cuts = [r[CUT] for r in incoming.select(CUT).distinct().collect()]
        if cuts and TABLE in store:
            incoming = incoming.unionByName(store.read(TABLE).where(F.col(CUT).isin(cuts)))
        if cuts or TABLE not in store:
            store.commit({TABLE: latest_delivery_in_order(incoming)}, by={TABLE: CUT}, in_order=[TABLE])

    writer = rows.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def snapshot_table(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The consolidated snapshot as stored so far: one winning row per (cut, customer)."""
    store = TableStore(spark, table_dir)
    return store.read(TABLE).select(*schema.fieldNames()) if TABLE in store else spark.createDataFrame([], schema)
