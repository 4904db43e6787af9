"""The streaming jobs on small invented feeds that land in several files, with a stop and a restart."""

from __future__ import annotations

import datetime as dt
import uuid


from clientela.operators.consolidate import latest_delivery
from clientela.operators.master import merge_changes, present_customers, valid_changes
from clientela.streaming.customer_changes import master_table, start_change_stream
from clientela.streaming.snapshot_ingest import snapshot_table, start_snapshot_ingest
from clientela.schema import INVESTMENT_FLAGS
from clientela.streaming.monthly_kpis import winners_of

T0 = dt.datetime(2025, 2, 1)
SNAP = "archivo string, fila long, fecha_corte date, recibido_en timestamp, id_cliente long, totalpasta double"
CHANGES = (
    "id_novedad long, id_cliente long, operacion string, registrado_en timestamp, recibido_en timestamp, "
    "oficina long, tipcart string, edad double, renta_final double, nivren long"
)


def _land_and_run(spark, batches, schema, start, folder):
    landing, checkpoint, out = f"{folder}/landing", f"{folder}/checkpoint", f"{folder}/out"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        if i in (1, len(batches) - 1):
            stream = spark.readStream.schema(spark.createDataFrame([], schema).schema).option(
                "maxFilesPerTrigger", 1).parquet(landing)
            start(stream, out, checkpoint).awaitTermination()
    return out


def test_snapshot_ingest_equals_batch_consolidation(spark, tmp_path):
    jan, feb = dt.date(2025, 1, 31), dt.date(2025, 2, 28)
    batches = [
        [("a_202501.xlsx", 2, jan, T0, 1, 10.0), ("a_202501.xlsx", 3, jan, T0, 2, 20.0), ("a_202501.xlsx", 3, jan, T0, 2, 20.0)],
        [("b_202502.xlsx", 2, feb, T0 + dt.timedelta(days=30), 1, 11.0), ("b_202502.xlsx", 4, feb, T0 + dt.timedelta(days=30), None, None)],
        # A re-delivery of January arrives after February's file and corrects one customer only.
        [("a_202501_r1.xlsx", 2, jan, T0 + dt.timedelta(days=40), 2, 25.0)],
        [("a_202501.xlsx", 2, jan, T0, 1, 10.0)],
    ]
    out = _land_and_run(spark, batches, SNAP, start_snapshot_ingest, str(tmp_path))
    schema = spark.createDataFrame([], SNAP).schema
    got = sorted(tuple(r) for r in snapshot_table(spark, out, schema).collect())
    everything = spark.createDataFrame([r for b in batches for r in b], SNAP)
    assert got == sorted(tuple(r) for r in latest_delivery(everything).collect())
    assert {(r[4], r[5]) for r in got if r[2] == jan} == {(1, 10.0), (2, 25.0)}


def test_change_stream_handles_late_and_repeated_changes(spark, tmp_path):
    def t(days):
        return T0 + dt.timedelta(days=days)

    batches = [
        [(1, 7, "ALTA", t(0), t(0), 10, "PAR", 30.0, 100.0, 2), (2, 8, " alta", t(0), t(0), 11, "PJV", 20.0, None, 1)],
        [(3, 7, "BAJA", t(5), t(5), None, None, None, None, None), (4, 8, "MODIFICACIÓN", t(6), t(6), 12, "PJV", 21.0, 5.0, 1)],
        # A late, older change for the removed customer and a repeat of an applied change.
        [(5, 7, "Modificacion ", t(3), t(20), 13, "PAR", 31.0, 90.0, 2), (4, 8, "MODIFICACIÓN", t(6), t(6), 12, "PJV", 21.0, 5.0, 1)],
        [(6, 9, "REVISION", t(7), t(21), 1, "X", 1.0, 1.0, 1)],
    ]
    out = _land_and_run(spark, batches, CHANGES, start_change_stream, str(tmp_path))
    schema = spark.createDataFrame([], CHANGES).schema
    got = {r.id_cliente: (r.oficina, r.ultima_novedad, r.num_cambios) for r in master_table(spark, out, schema).collect()}
    assert got == {8: (12, 4, 2)}
    everything = spark.createDataFrame([r for b in batches for r in b], CHANGES)
    batch = present_customers(merge_changes(None, valid_changes(everything)))
    assert sorted(tuple(r) for r in master_table(spark, out, schema).collect()) == sorted(tuple(r) for r in batch.collect())
    # Running again over the same checkpoint with nothing new changes nothing.
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/landing")
    start_change_stream(stream, out, f"{tmp_path}/checkpoint").awaitTermination()
    assert {r.id_cliente for r in master_table(spark, out, schema).collect()} == {8}


def test_live_figures_move_no_product_flags(spark):
    flags = ", ".join(f"int(id % 2) {c}" for c in INVESTMENT_FLAGS)
    rows = spark.sql(f"SELECT date'2024-01-31' fecha_corte, id id_cliente, timestamp_seconds(id) recibido_en, 'a' archivo, id fila, 1D totalpasta, {flags} FROM range(4)")
    plan = winners_of(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert not any(c in line for line in plan.splitlines() if "Window" in line for c in INVESTMENT_FLAGS)
    assert winners_of(rows).where("inversor").count() == 2
