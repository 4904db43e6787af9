"""Where jobs write their tables: a folder under the session's checkpoint directory.

On a cluster ``spark.checkpoint.dir`` names shared storage that every executor
can reach; intermediate and output tables go there, so lineage is cut by real
files that survive the loss of an executor.  The library never picks a local
folder by itself.
"""

from __future__ import annotations

import hashlib
import logging
import re
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_log = logging.getLogger(__name__)
_lock = threading.RLock()
_written: dict[tuple[str, str, str, str], tuple[str, StructType]] = {}


def workspace_root(spark: SparkSession) -> str:
    """The checkpoint directory of the session; an error when none is configured."""
    sc = spark.sparkContext
    # The configured folder outlasts the session; Spark names a new one inside it each time.
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        # Without a checkpoint directory, use the session's warehouse, which a
        # cluster configures on shared storage as well.
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = warehouse.rstrip("/") + "/_clientela_checkpoints"
        _log.warning("spark.checkpoint.dir is not set; using %s", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def _source_tag(source: str) -> str:
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", source.rstrip("/").split("/")[-1]) or "data"
    return f"{base}-{hashlib.sha1(source.encode()).hexdigest()[:10]}"


def table_location(spark: SparkSession, source: str, name: str) -> str:
    """Folder of output table ``name`` for the input folder ``source``."""
    return f"{workspace_root(spark)}/clientela/{_source_tag(source)}/{name}"


def source_state(spark: SparkSession, source: str) -> str:
    """Names, sizes, file counts and modification times of the tables in folder ``source``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return "missing"
    tables = []
    for table in files.listStatus(path):
        content = files.getContentSummary(table.getPath())
        tables.append((table.getPath().getName(), table.getModificationTime(), content.getLength(), content.getFileCount()))
    return hashlib.sha1(repr(sorted(tables)).encode()).hexdigest()


def _write(
    spark: SparkSession, source: str, name: str, df: DataFrame, partition_by: Sequence[str], in_order: bool = False
) -> tuple[str, StructType]:
    version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    path = f"{table_location(spark, source, name)}/{version}"
    # Each part is dealt to tasks by its size; otherwise every task would write a file for every part.
    dealt = df.hint("rebalance", *partition_by) if partition_by and not in_order else df
    (dealt.write.partitionBy(*partition_by) if partition_by else dealt.write).parquet(path)
    return path, df.schema


def write_table(
    spark: SparkSession,
    source: str,
    name: str,
    df: DataFrame,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as Parquet to a new version folder of table ``name`` and return a reader of it.

    Readers of earlier versions stay valid.  Columns keep their order and types when read back,
    partition columns included.
    """
    written = _write(spark, source, name, df, partition_by)
    with _lock:
        _written[(spark.sparkContext.applicationId, source, name, source_state(spark, source))] = written
    return read_back(spark, *written)


def read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def materialized(
    spark: SparkSession,
    source: str,
    name: str,
    build: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
    in_order: bool = False,
) -> DataFrame:
    """The table ``name`` derived from ``source``, built once per application and state of the source.

    Later calls in the same application read the written files instead of
    recomputing the lineage, until a table of the source folder changes.
    With ``in_order``, each task already holds rows of few parts, and they are written where they are.
    """
    key = (spark.sparkContext.applicationId, source, name, source_state(spark, source))
    with _lock:
        if key not in _written:
            _written[key] = _write(spark, source, name, build(), partition_by, in_order)
        path, schema = _written[key]
    return read_back(spark, path, schema)


def local_path(path: str) -> str:
    """``path`` as a file-system path for Python code in tasks (a ``file:`` URI loses its scheme).

    Task-side Python writes (workbooks) need the workspace on a file system
    mounted on every executor.
    """
    if path.startswith("file:"):
        rest = path[len("file:"):]
        return "/" + rest.lstrip("/")
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved to the checkpoint directory, its lineage cut.

    Used where two branches of a plan must see exactly the same rows (positions
    after a range sort, approximate split points); a reliable checkpoint
    survives the loss of the executors that computed it.
    """
    workspace_root(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df: DataFrame, **options: str) -> DataFrame:
    """``df`` written once as Parquet to a new folder of the workspace, and a reader of it.

    ``options`` go to the Parquet writer, such as ``compression``.  Unlike a checkpoint, the reader
    knows the table's size, so Spark can choose its join by it.
    """
    path = f"{workspace_root(df.sparkSession)}/clientela/steps/{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return read_back(df.sparkSession, path, df.schema)


@contextmanager
def saved_meanwhile(df: DataFrame, **options: str) -> Iterator[DataFrame]:
    """``saved`` for the length of a ``with`` block, which must write whatever it makes of the rows.

    Large steps that only the next one reads give their space back this way.
    """
    spark, path = df.sparkSession, f"{workspace_root(df.sparkSession)}/clientela/steps/{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    try:
        yield read_back(spark, path, df.schema)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
