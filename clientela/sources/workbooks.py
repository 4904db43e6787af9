"""Folders of workbooks (.xlsx) as a Spark data source.

Reading gives one task per file, as a workbook cannot be split, but a task decodes its sheet in
chunks and only the wanted columns.  Cells come out as text and Spark casts them, so typing stays in
the JVM.  Writing streams each task's rows into workbooks of a new run folder, and the commit makes
that run the current one as a whole.  Files are opened through Arrow's file systems: shared folders,
HDFS and object stores.
"""

from __future__ import annotations

import io
import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from clientela.sources.xlsx import SHEET_ROWS, sheet_batches, write_sheets
from clientela.workspace import local_path

MAX_DATA_ROWS = SHEET_ROWS - 1
_LATEST = "_LATEST"
_MANIFEST = "manifest.json"


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(local_path(path))


def _replace(path: str, content: bytes) -> None:
    """Write a small file so that readers see either the old or the new content."""
    files, path = _opened(path)
    passing = f"{path}.{uuid.uuid4().hex}.tmp"
    with files.open_output_stream(passing) as out:
        out.write(content)
    files.move(passing, path)


@dataclass
class _Workbook(InputPartition):
    path: str
    name: str


class _WorkbookReader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema: T.StructType) -> None:
        self.folder, self.first_only = options["path"], options.get("firstonly") == "true"
        self.columns = schema.fieldNames()

    def partitions(self) -> Sequence[InputPartition]:
        files, folder = _opened(self.folder)
        found = [f for f in files.get_file_info(fs.FileSelector(folder)) if f.is_file and f.base_name.endswith(".xlsx")]
        if not found:
            raise FileNotFoundError(f"no .xlsx workbook in {self.folder}")
        found.sort(key=lambda f: f.base_name)
        return [_Workbook(f"{self.folder.rstrip('/')}/{f.base_name}", f.base_name) for f in found[: 1 if self.first_only else None]]

    def read(self, partition: _Workbook) -> Iterator[pa.RecordBatch]:
        files, path = _opened(partition.path)
        with files.open_input_file(path) as file:
            for numbers, texts in sheet_batches(file, self.columns[2:]):
                yield pa.RecordBatch.from_arrays([pa.repeat(partition.name, len(numbers)), numbers, *texts], names=self.columns)


def sheet_parts(batches: Iterable[pa.RecordBatch], group: str, max_rows: int = MAX_DATA_ROWS) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """``batches`` cut where the value of ``group`` changes or a sheet is full, each with that value and the sheet's number."""
    value, before = None, 0
    for batch in batches:
        runs, start = pc.run_end_encode(batch.column(group)), 0
        for end, own in zip(runs.run_ends.to_pylist(), runs.values.to_pylist()):
            value, before = own, before if own == value else 0
            while start < end:
                size = min(end - start, max_rows - before % max_rows)
                yield (value, before // max_rows), batch.slice(start, size)
                start, before = start + size, before + size


def numbered(parts: Iterable[tuple[tuple, pa.RecordBatch]]) -> Iterator[tuple[pa.Array, pa.RecordBatch]]:
    """The rows of one sheet with their sheet row numbers, from 2."""
    number = 2
    for _, batch in parts:
        yield pa.array(range(number, number + batch.num_rows), pa.int64()), batch
        number += batch.num_rows


@dataclass
class _Written(WriterCommitMessage):
    files: list[dict]


class _WorkbookWriter(DataSourceArrowWriter):
    """Writes the rows of a task in order, with a new workbook for each value of ``group`` and each full sheet."""

    def __init__(self, options: dict[str, str], schema: T.StructType) -> None:
        self.folder, self.run = options["path"].rstrip("/"), options["run"]
        self.group, self.max_rows = options["group"], int(options["maxrows"])
        self.columns = schema.fieldNames()

    def write(self, batches: Iterator[pa.RecordBatch]) -> _Written:
        task = TaskContext.get()
        files, folder = _opened(f"{self.folder}/{self.run}")
        files.create_dir(folder)
        written: list[dict] = []
        for (value, _), parts in groupby(sheet_parts(batches, self.group, self.max_rows), key=itemgetter(0)):
            name = f"{self.group}={value}-part{task.partitionId():05d}-{len(written):05d}.xlsx"
            # The name is final only once the file is whole, and a repeated task takes the same one.
            passing = f"{folder}/{name}.{task.taskAttemptId()}.tmp"
            with files.open_output_stream(passing) as out:
                n = write_sheets(out, [("Hoja1", self.columns, numbered(parts))])
            files.move(passing, f"{folder}/{name}")
            written.append({self.group: None if value is None else str(value), "archivo": name, "filas": n})
        return _Written(written)

    def commit(self, messages: list[_Written | None]) -> None:
        files, folder = _opened(f"{self.folder}/{self.run}")
        files.create_dir(folder)
        lines = (json.dumps(file) + "\n" for message in messages if message for file in message.files)
        _replace(f"{self.folder}/{self.run}/{_MANIFEST}", "".join(lines).encode())
        _replace(f"{self.folder}/{_LATEST}", self.run.encode())

    def abort(self, messages: list[_Written | None]) -> None:
        """Nothing to undo: the run never became the current one."""


class WorkbookSource(DataSource):
    """``spark.read.format("workbooks")`` and ``df.write.format("workbooks")``, once registered.

    To read, pass a schema of the file name (string), the sheet row (long) and the wanted columns as
    strings.  ``firstOnly`` reads the first file by name only.  ``export_workbooks`` sets the writer's options.
    """

    @classmethod
    def name(cls) -> str:
        return "workbooks"

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _WorkbookReader(self.options, schema)

    def writer(self, schema: T.StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _WorkbookWriter(self.options, schema)


def _typed(field: T.StructField) -> Column:
    """A text cell in the field's type; null where it can't be read as one."""
    cell = F.col(field.name)
    if isinstance(field.dataType, T.IntegralType):
        # Spreadsheet programs may write whole numbers as 3.0 or 3E10; the direct cast keeps all digits of others.
        cell = F.coalesce(cell.try_cast(field.dataType), cell.try_cast("double").try_cast(field.dataType))
    return cell.try_cast(field.dataType).alias(field.name)


def read_workbooks(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_col: str = "archivo",
    row_col: str = "fila",
    first_only: bool = False,
) -> DataFrame:
    """Rows of the first sheet of every ``.xlsx`` file in ``folder``, typed by ``schema``.

    The first sheet row is the header; data rows are tagged with ``file_col`` (file name) and
    ``row_col`` (sheet row number), and rows whose cells are all empty are skipped.  Text cells are
    kept exactly; empty cells are null.  Raises ``FileNotFoundError`` when the folder holds no
    workbook.  With ``first_only``, only the first file by name is read.
    """
    files, path = _opened(folder)
    if not any(f.is_file and f.base_name.endswith(".xlsx") for f in files.get_file_info(fs.FileSelector(path))):
        raise FileNotFoundError(f"no .xlsx workbook in {folder}")
    spark.dataSource.register(WorkbookSource)
    text = T.StructType([T.StructField(file_col, T.StringType()), T.StructField(row_col, T.LongType()), *(T.StructField(c, T.StringType()) for c in schema.fieldNames())])
    rows = spark.read.format("workbooks").schema(text).option("firstOnly", str(first_only).lower()).load(folder)
    return rows.select(file_col, row_col, *map(_typed, schema.fields))


def encode_workbook(
    header: Sequence[str],
    rows: Iterable[tuple[int, Sequence]],
    extra_sheets: Sequence[tuple[str, Sequence[str], Iterable[tuple[int, Sequence]]]] = (),
) -> bytes:
    """A small .xlsx file whose first sheet has ``header`` in row 1 and ``rows`` as ``(sheet row, values)``."""
    file = io.BytesIO()
    write_sheets(file, [("Hoja1", header, rows), *extra_sheets])
    return file.getvalue()


def export_workbooks(
    df: DataFrame,
    folder: str,
    group: str,
    order: Sequence[str],
    max_rows: int = MAX_DATA_ROWS,
) -> DataFrame:
    """Write ``df`` as workbooks, one set of files per value of ``group``; return the manifest.

    Rows are sorted by ``group`` and ``order`` over all tasks, and each task writes its stretch of them
    to files of at most ``max_rows`` rows under a header of all column names.  The export replaces the
    previous one as a whole when its last file is written; until then, and after a failure, readers
    of ``latest_export`` see the previous one.  Nothing older is deleted.  The manifest has one row
    per file: group value, file name and rows.
    """
    spark, run = df.sparkSession, f"run-{uuid.uuid4().hex[:12]}"
    spark.dataSource.register(WorkbookSource)
    # Spark writes dates and times as text in the session's time zone, as it reads them.
    plain = (T.NumericType, T.BooleanType, T.StringType)
    cells = df.select(*(F.col(f.name) if isinstance(f.dataType, plain) else F.col(f.name).cast("string").alias(f.name) for f in df.schema.fields))
    in_order = cells.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    in_order.write.format("workbooks").mode("append").options(group=group, run=run, maxRows=max_rows).save(folder)
    written = T.StructType([T.StructField(group, T.StringType()), T.StructField("archivo", T.StringType()), T.StructField("filas", T.LongType())])
    manifest = spark.read.schema(written).json(f"{folder.rstrip('/')}/{run}/{_MANIFEST}")
    return manifest.select(F.col(group).cast(df.schema[group].dataType).alias(group), "archivo", "filas")


def latest_export(folder: str) -> str:
    """Run folder of the latest complete export under ``folder``."""
    files, path = _opened(f"{folder.rstrip('/')}/{_LATEST}")
    with files.open_input_stream(path) as file:
        return f"{folder.rstrip('/')}/{file.read().decode()}"
