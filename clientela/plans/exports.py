"""Jobs that read and write delivered workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientela.plans.base import CUT, enriched
from clientela.schema import WORKBOOK_COLUMNS
from clientela.sources.workbooks import export_workbooks, read_workbooks
from clientela.workspace import table_location, write_table


def export_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the enriched table as workbooks per cut (header row, no index) and return the manifest.

    A new export replaces the previous one as a whole; a cut larger than a
    sheet continues in further files.
    """
    folder = table_location(spark, data_dir, "exportacion_xlsx")
    manifest = export_workbooks(enriched(spark, data_dir), folder, CUT, ["id_cliente"])
    return manifest.select(CUT, "archivo", "filas")


def workbook_schema(snapshot_schema: T.StructType) -> T.StructType:
    """The workbook columns of the snapshot schema, in sheet order."""
    fields = {f.name: f for f in snapshot_schema.fields}
    return T.StructType([fields[c] for c in WORKBOOK_COLUMNS])


def ingest_folder(
    spark: SparkSession, folder: str, delivery_log: DataFrame, schema: T.StructType, data_dir: str
) -> DataFrame:
    """Load every workbook of ``folder`` into the typed snapshot table and write it as Parquet.

    Each row is tagged with its file, sheet row, the cut (last day of the month
    ``YYYYMM`` in the file name) and the receipt time from the delivery log
    (null for files missing from the log).  The cut is null for a file name without a month.
    """
    rows = read_workbooks(spark, folder, workbook_schema(schema))
    month = F.regexp_extract("archivo", r"_(\d{6})", 1)
    cut = F.last_day(F.try_to_date(month, "yyyyMM"))
    receipts = delivery_log.select("archivo", "recibido_en")
    loaded = rows.withColumn(CUT, cut).join(receipts, "archivo", "left")
    table = loaded.select("archivo", "fila", CUT, "recibido_en", *WORKBOOK_COLUMNS)
    return write_table(spark, data_dir, "cartera_cargada", table, partition_by=[CUT])
