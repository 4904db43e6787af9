"""Jobs on the customer-master change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.operators import master as mst
from clientela.plans.base import cartera, catalogue
from clientela.plans.snapshots import current_table
from clientela.table_store import TableStore
from clientela.workspace import saved, table_location, write_table


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue(spark, data_dir, "novedades")


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master state after the whole feed, removed customers kept as tombstones.

    The state is stored with the ids of the changes in it, and only changes that it doesn't have yet
    are merged.  If applied changes are gone from the feed, the state is built anew.
    """
    store = TableStore(spark, table_location(spark, data_dir, "maestro_clientes"))
    changes = mst.valid_changes(_changes(spark, data_dir))
    applied = store.read("aplicadas") if "aplicadas" in store else None
    if applied is not None and not applied.join(changes, "id_novedad", "left_anti").isEmpty():
        applied = None
    new = saved(changes if applied is None else changes.join(applied, "id_novedad", "left_anti"))
    if applied is None or not new.isEmpty():
        lot = len(store.parts("aplicadas")) if applied is not None else 0
        state = mst.merge_changes(store.read("estado") if applied is not None else None, new)
        tables = {"estado": state, "aplicadas": new.select("id_novedad", F.lit(lot).alias("lote"))}
        store.commit(tables, by={"aplicadas": "lote"}, afresh=applied is None)
    return store.read("estado")


def apply_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the current customer master in event-time order.

    Changes with an unknown operation are set aside in their own table.
    """
    write_table(spark, data_dir, "novedades_descartadas", mst.unknown_operations(_changes(spark, data_dir)))
    return mst.present_customers(customer_master(spark, data_dir))


def customer_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer's master attributes with its validity interval; written as a table."""
    history = mst.version_history(mst.valid_changes(_changes(spark, data_dir)))
    return write_table(spark, data_dir, "historial_clientes", history)


def invalid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that cannot be applied cleanly, with all their reasons; written to a quarantine table."""
    known = cartera(spark, data_dir).where(F.col("id_cliente").isNotNull()).select("id_cliente").distinct()
    problems = mst.change_problems(
        mst.normalized_changes(_changes(spark, data_dir)), known, catalogue(spark, data_dir, "oficinas")
    )
    return write_table(spark, data_dir, "novedades_en_cuarentena", problems)


def snapshot_master_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes on which each customer's latest snapshot disagrees with the change-fed master."""
    master = mst.present_customers(customer_master(spark, data_dir))
    return mst.attribute_drift(current_table(spark, data_dir), master)
