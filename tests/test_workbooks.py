"""Workbook reading and writing: other programs' files, blank rows, extra sheets and round trips."""

from __future__ import annotations

import cProfile
import datetime as dt
import pstats
import tracemalloc
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientela.sources import xlsx
from clientela.sources.workbooks import encode_workbook, export_workbooks, latest_export, read_workbooks
from clientela.sources.xlsx import sheet_batches, sheet_rows, write_sheets

SCHEMA = T.StructType([
    T.StructField("id_cliente", T.LongType()), T.StructField("tipcart", T.StringType()),
    T.StructField("edad", T.DoubleType()), T.StructField("ind_fi", T.IntegerType()),
])


def hand_written_workbook(path):
    """A workbook laid out as spreadsheet programs write it: shared strings, an omitted cell, two sheets."""
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        zf.writestr("xl/workbook.xml",
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
            '<sheet name="Datos" sheetId="1" r:id="rId7"/><sheet name="Otra" sheetId="2" r:id="rId8"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId8" Type="worksheet" Target="worksheets/sheet2.xml"/>'
            '<Relationship Id="rId7" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml",
            '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            '<si><t>id_cliente</t></si><si><t>tipcart</t></si><si><t>edad</t></si><si><t>ind_fi</t></si>'
            '<si><t xml:space="preserve"> par </t></si></sst>')
        zf.writestr("xl/worksheets/sheet1.xml",
            '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
            '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c><c r="D1" t="s"><v>3</v></c></row>'
            '<row r="2"><c r="A2"><v>30000000001</v></c><c r="B2" t="s"><v>4</v></c><c r="D2"><v>1</v></c></row>'
            '<row r="3"/>'
            '<row r="5"><c r="A5"><v>30000000002</v></c><c r="C5"><v>41.5</v></c><c r="D5"><v>0</v></c></row>'
            '</sheetData></worksheet>')
        zf.writestr("xl/worksheets/sheet2.xml",
            '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
            '<row r="1"><c r="A1" t="inlineStr"><is><t>ignorar</t></is></c></row></sheetData></worksheet>')


def test_reads_first_sheet_of_foreign_workbook(spark, tmp_path):
    hand_written_workbook(tmp_path / "cartera_202501_l0001.xlsx")
    (tmp_path / "notas.txt").write_text("not a workbook")
    # A workbook with only a header row contributes no rows.
    (tmp_path / "cartera_202501_l0002.xlsx").write_bytes(encode_workbook(["id_cliente", "tipcart", "edad", "ind_fi"], []))
    rows = read_workbooks(spark, str(tmp_path), SCHEMA).orderBy("archivo", "fila").collect()
    assert [(r.archivo, r.fila, r.id_cliente, r.tipcart, r.edad, r.ind_fi) for r in rows] == [
        ("cartera_202501_l0001.xlsx", 2, 30000000001, " par ", None, 1),
        ("cartera_202501_l0001.xlsx", 5, 30000000002, None, 41.5, 0),
    ]
    only = read_workbooks(spark, str(tmp_path), SCHEMA, first_only=True).select("archivo").distinct().collect()
    assert [r.archivo for r in only] == ["cartera_202501_l0001.xlsx"]


def test_folder_without_workbooks_fails(spark, tmp_path):
    (tmp_path / "x.csv").write_text("a,b")
    with pytest.raises(FileNotFoundError):
        read_workbooks(spark, str(tmp_path), SCHEMA)


def test_export_round_trip_and_rollover(spark, tmp_path):
    df = spark.range(25).select(
        F.col("id").alias("id_cliente"),
        F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.concat(F.lit(" t "), F.col("id").cast("string"))).alias("tipcart"),
        (F.col("id") / 3).alias("edad"),
        (F.col("id") % 2).cast("int").alias("ind_fi"),
        F.when(F.col("id") < 12, F.lit(dt.date(2025, 1, 31))).otherwise(F.lit(dt.date(2025, 2, 28))).alias("fecha_corte"),
    )
    folder = str(tmp_path / "export")
    manifest = export_workbooks(df, folder, "fecha_corte", ["id_cliente"], max_rows=5).collect()
    per_cut = {}
    for m in manifest:
        per_cut[m.fecha_corte] = per_cut.get(m.fecha_corte, 0) + m.filas
        assert m.filas <= 5
    assert per_cut == {dt.date(2025, 1, 31): 12, dt.date(2025, 2, 28): 13}
    schema = T.StructType(list(SCHEMA.fields) + [T.StructField("fecha_corte", T.DateType())])
    back = read_workbooks(spark, latest_export(folder), schema).drop("archivo", "fila")
    assert sorted(back.collect()) == sorted(df.collect())
    # A second export replaces the first as a whole.
    export_workbooks(df.where(F.col("id_cliente") < 3), folder, "fecha_corte", ["id_cliente"], max_rows=5)
    assert read_workbooks(spark, latest_export(folder), schema).count() == 3


def test_memory_stays_flat_on_a_large_sheet(tmp_path):
    columns = [f"c{i}" for i in range(20)]
    rows = ((i + 2, [f"text {i} {c}" for c in columns]) for i in range(8_000))
    tracemalloc.start()
    with open(tmp_path / "large.xlsx", "wb") as file:
        assert write_sheets(file, [("Hoja1", columns, rows)]) == 8_000
    with open(tmp_path / "large.xlsx", "rb") as file:
        last = None
        for last in sheet_rows(file, ["c3", "absent"]):
            pass
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    # The sheet is over 10 MB of XML.
    assert last == (8_001, ["text 7999 c3", None]) and peak < 3_000_000


def test_many_shared_strings_are_kept_outside_memory(tmp_path, monkeypatch):
    monkeypatch.setattr(xlsx, "_STRINGS_IN_MEMORY", 100)
    hand_written_workbook(tmp_path / "a.xlsx")
    with open(tmp_path / "a.xlsx", "rb") as file:
        assert list(sheet_rows(file, ["tipcart", "edad"])) == [(2, [" par ", None]), (5, [None, "41.5"])]


def test_whole_numbers_keep_all_digits(spark, tmp_path):
    rows = [(2, [2**53 + 1]), (3, [3.0]), (4, ["x"]), (5, ["1e3"]), (6, [""])]
    (tmp_path / "a.xlsx").write_bytes(encode_workbook(["id_cliente"], rows))
    found = read_workbooks(spark, str(tmp_path), T.StructType([T.StructField("id_cliente", T.LongType())])).orderBy("fila").collect()
    assert [r.id_cliente for r in found] == [2**53 + 1, 3, None, 1000, None]


def test_a_failed_export_leaves_the_previous_one(spark, tmp_path):
    folder = str(tmp_path / "export")
    df = spark.range(8).select("id", F.lit("a").alias("grupo"))
    export_workbooks(df, folder, "grupo", ["id"])
    current = latest_export(folder)
    # Fails on the last row, when other tasks have written their files.
    broken = df.withColumn("x", F.when(F.col("id") == 7, F.raise_error(F.lit("broken"))).otherwise(F.lit("x")).cast("string"))
    with pytest.raises(Exception, match="broken"):
        export_workbooks(broken, folder, "grupo", ["id"])
    assert latest_export(folder) == current
    schema = T.StructType([T.StructField("id", T.LongType())])
    assert sorted(r.id for r in read_workbooks(spark, current, schema).collect()) == list(range(8))
    assert export_workbooks(df.limit(0), folder, "grupo", ["id"]).count() == 0 and latest_export(folder) != current


def in_rows(batches):
    return [(number, list(values)) for numbers, texts in batches for number, *values in zip(numbers.to_pylist(), *(t.to_pylist() for t in texts))]


def test_large_sheets_take_few_calls_a_row(tmp_path):
    columns = [f"c{i}" for i in range(50)]
    table = pa.RecordBatch.from_arrays([pa.array(range(4_000))] * 50, names=columns)
    calls = cProfile.Profile()
    with open(tmp_path / "large.xlsx", "w+b") as file:
        calls.enable()
        assert write_sheets(file, [("Hoja1", columns, [(pa.array(range(2, 4_002)), table)])]) == 4_000
        assert sum(len(numbers) for numbers, _ in sheet_batches(file, columns)) == 4_000
        calls.disable()
    # The sheet has 200,000 cells.
    assert pstats.Stats(calls).total_calls < 60_000


def test_batches_equal_single_rows(tmp_path):
    # Made up for the test: marks, references, line ends, missing numbers and an empty row.
    table = pa.RecordBatch.from_pydict({
        "texto": [" a<b>&amp; \r\n\"ñ€ ", "", None, None, "&#13;"], "doble": [0.1, float("nan"), None, -1e300, float("inf")],
        "entero": [2**53 + 1, None, None, -3, 0], "cierto": [True, False, None, None, True],
    })
    rows = list(zip(range(2, 7), zip(*table.to_pydict().values())))
    for name, body in (("whole", [(pa.array(range(2, 7)), table)]), ("single", rows)):
        with open(tmp_path / name, "w+b") as file:
            write_sheets(file, [("Hoja1", table.schema.names, body)])
            wanted = ["cierto", "absent", "texto", "entero", "doble"]
            found = in_rows(sheet_batches(file, wanted))
            assert found == list(sheet_rows(file, wanted)) and [number for number, _ in found] == [2, 3, 5, 6]
            assert found[0][1][2] == " a<b>&amp; \r\n\"ñ€ " and found[0][1][3] == str(2**53 + 1)
    hand_written_workbook(tmp_path / "a.xlsx")
    with open(tmp_path / "a.xlsx", "rb") as file:
        assert in_rows(sheet_batches(file, ["tipcart", "edad"])) == [(2, [" par ", None]), (5, [None, "41.5"])]


@pytest.mark.parametrize("rows", [
    '<row r="1"><c r="A1" t="str"><v>a</v></c></row><row r="2"><c r="A2" t="inlineStr"><is><r><t>x</t></r><r><t>y</t></r></is></c></row>',
    '<row><c t="str"><v>a</v></c></row><row><c t="str"><v>x</v></c></row>',
    '<row r="1"><c r="A1" t="str"><v>a</v></c></row><row r="4"><!-- note --><c r="A4" s="1" t="str"><v><![CDATA[<x>]]></v></c></row>',
    '<row r="1"><c r="A1" s="2" t="str"><v>a</v></c></row><row r="3" spans="1:2"><c r="A3" s="2"/><c r="B3"><v/></c></row><row r="5"><c r="A5" t="b"><v>1</v></c></row>',
])
def test_other_layouts_are_read_alike(tmp_path, rows):
    with open(tmp_path / "a.xlsx", "w+b") as file:
        write_sheets(file, [("Hoja1", ["a"], [])])
    with zipfile.ZipFile(tmp_path / "a.xlsx") as old, zipfile.ZipFile(tmp_path / "b.xlsx", "w") as new:
        for part in old.namelist():
            sheet = f'<worksheet><sheetData>{rows}</sheetData></worksheet>'
            new.writestr(part, sheet if part.startswith("xl/worksheets/") else old.read(part))
    with open(tmp_path / "b.xlsx", "rb") as file:
        assert in_rows(sheet_batches(file, ["a"])) == list(sheet_rows(file, ["a"])) != []
