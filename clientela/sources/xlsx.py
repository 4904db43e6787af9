"""Rows of .xlsx sheets as streams: neither reading nor writing holds more than a few rows in memory.

Only the parts of the format that plain data needs are handled: shared and inline strings, numbers,
booleans and omitted cells; styles are ignored.  Whole columns of cells are read and written at once
where the sheet allows it, as a Python call for each cell takes most of the time of a large sheet.
"""

from __future__ import annotations

import re
import tempfile
import zipfile
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import islice
from typing import BinaryIO
from xml.etree import ElementTree as ET
from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rows a sheet can hold, its header row included.
SHEET_ROWS = 1_048_576

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_SHEET_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
_CHUNK = 1 << 16
_LARGE_CHUNK = 1 << 21
_ROWS_AT_ONCE = 5_000
_STRINGS_IN_MEMORY = 16 << 20


@lru_cache(maxsize=None)
def column_letters(index: int) -> str:
    """Spreadsheet name of a column counted from 0: A, B, ..., Z, AA."""
    before, last = divmod(index, 26)
    return (column_letters(before - 1) if before else "") + chr(65 + last)


def _first_sheet(archive: zipfile.ZipFile) -> str:
    sheet = ET.fromstring(archive.read("xl/workbook.xml")).find(f"{{{_MAIN}}}sheets/{{{_MAIN}}}sheet")
    if sheet is None:
        raise ValueError("workbook without sheets")
    for relation in ET.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        if relation.get("Id") == sheet.get(f"{{{_OFFICE}}}id"):
            target = relation.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("first sheet not found")


def _parse(stream: BinaryIO, start: Callable, end: Callable, text: Callable) -> Iterator[None]:
    """Call the handlers for the elements of ``stream``, a chunk at a time; prefixes of names are left out."""
    parser = expat.ParserCreate(namespace_separator="}")
    parser.buffer_text = True
    parser.StartElementHandler = lambda name, attributes: start(name[name.rfind("}") + 1 :], attributes)
    parser.EndElementHandler = lambda name: end(name[name.rfind("}") + 1 :])
    parser.CharacterDataHandler = text
    while chunk := stream.read(_CHUNK):
        parser.Parse(chunk, False)
        yield
    parser.Parse(b"", True)
    yield


class SharedStrings:
    """The workbook's shared strings, kept in a temporary file beyond a few megabytes."""

    def __init__(self, archive: zipfile.ZipFile) -> None:
        self._file = tempfile.SpooledTemporaryFile(_STRINGS_IN_MEMORY)
        self._ends = array("Q", [0])
        if "xl/sharedStrings.xml" not in archive.namelist():
            return
        parts: list[str] = []
        inside = [False]

        def start(name: str, _: dict) -> None:
            inside[0] = name == "t"

        def end(name: str) -> None:
            inside[0] = False
            if name == "si":
                self._ends.append(self._ends[-1] + self._file.write("".join(parts).encode()))
                parts.clear()

        with archive.open("xl/sharedStrings.xml") as stream:
            for _ in _parse(stream, start, end, lambda text: parts.append(text) if inside[0] else None):
                pass

    def __getitem__(self, index: int) -> str:
        self._file.seek(self._ends[index])
        return self._file.read(self._ends[index + 1] - self._ends[index]).decode()


def sheet_rows(file: BinaryIO, columns: Sequence[str]) -> Iterator[tuple[int, list[str | None]]]:
    """Sheet row number and cell texts of ``columns`` for every data row of the first sheet.

    The first row is the header.  Rows without any cell value are skipped.  A column that the header
    lacks is null, and of two equal names the last counts.
    """
    with zipfile.ZipFile(file) as archive:
        strings = SharedStrings(archive)
        wanted: dict[str, int] | None = None
        found: list[tuple[int, list[str | None]]] = []
        row: dict[str, str] = {}
        values: list[str | None] = []
        # Row number, cells seen in it, whether any has a value; letters, kind and text of the cell; inside its text.
        number, cells, filled, letters, kind, parts, inside = 0, 0, False, "", None, None, False

        def start(name: str, attributes: dict) -> None:
            nonlocal number, cells, filled, letters, kind, parts, inside, values
            if name == "c":
                letters, kind, parts = attributes.get("r", "").rstrip("0123456789") or column_letters(cells), attributes.get("t"), None
                cells += 1
            elif name in ("v", "t"):
                inside, parts = True, parts or []
            elif name == "row":
                number, cells, filled = int(attributes.get("r", number + 1)), 0, False
                values = [None] * len(columns)

        def end(name: str) -> None:
            nonlocal wanted, filled, inside
            if name == "c" and parts is not None and (parts or kind in ("inlineStr", "str")):
                filled = True
                if wanted is None or letters in wanted:
                    text = "".join(parts)
                    if kind == "s":
                        text = strings[int(text)]
                    elif kind == "b":
                        text = "true" if text == "1" else "false"
                    if wanted is None:
                        row[letters] = text
                    else:
                        values[wanted[letters]] = text
            elif name in ("v", "t"):
                inside = False
            elif name == "row" and wanted is None:
                position = {column: i for i, column in enumerate(columns)}
                named = {title: at for at, title in row.items() if title in position}
                wanted = {at: position[title] for title, at in named.items()}
            elif name == "row" and filled:
                found.append((number, values))

        with archive.open(_first_sheet(archive)) as stream:
            for _ in _parse(stream, start, end, lambda text: parts.append(text) if inside else None):
                yield from found
                found.clear()


class _OtherLayout(Exception):
    """The sheet uses XML that only the full parser understands."""


def _resolved(text: str) -> str:
    """``text`` with its character references replaced."""
    named = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}

    def character(found: re.Match) -> str:
        name = found[1]
        return named[name] if name in named else chr(int(name[2:], 16) if name[1] == "x" else int(name[1:]))

    return re.sub(r"&(#?\w+);", character, text)


def _cells(rows: bytes, strings: SharedStrings) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Sheet row numbers of whole ``rows``, and for each cell with a value: its row, its column from 1, its place in the texts."""
    if b"\r" in rows:
        raise _OtherLayout("line ends to be normalised")
    rows.decode()
    data = np.frombuffer(rows, np.uint8)
    tags = np.flatnonzero(data == ord("<"))
    first, second = data[tags + 1], data[tags + 2]
    is_cell, is_row = (first == ord("c")) & (second != ord("o")), (first == ord("r")) & (second == ord("o"))
    value = np.flatnonzero((first == ord("v")) | (first == ord("t")))
    cells, starts = tags[is_cell], tags[is_row]
    named = all(np.array_equal(data[cells + i], np.full(len(cells), ord(c))) for i, c in enumerate("<c r=\""))
    cell = np.cumsum(is_cell)[value] - 1
    # A comment, an unnamed cell or a text in several pieces.
    if not named or np.any(first == ord("!")) or np.any(first == ord("?")) or np.any(first[value + 1] != ord("/")) or np.any(cell[1:] == cell[:-1]):
        raise _OtherLayout("cells")
    if any(rows[start : start + 8] != b'<row r="' for start in starts.tolist()):
        raise _OtherLayout("rows without a number")
    numbers = np.array([int(rows[start + 8 : rows.index(b'"', start + 8)]) for start in starts.tolist()], np.int64)

    column = np.zeros(len(cells), np.int64)
    letter = np.ones(len(cells), bool)
    for i in range(6, 9):
        letter &= data[cells + i] >= ord("A")
        column = np.where(letter, column * 26 + data[cells + i] - 64, column)
    # The kind is the text after t=" in the cell's own tag: its first letter, or S for a shared string.
    kinds = np.full(len(cells), ord("n"), np.uint8)
    named = np.flatnonzero((data[:-5] == ord(" ")) & (data[1:-4] == ord("t")) & (data[2:-3] == ord("=")) & (data[3:-2] == ord('"')))
    tag = np.searchsorted(tags, named) - 1
    named, tag = named[is_cell[tag]], tag[is_cell[tag]]
    kinds[np.cumsum(is_cell)[tag] - 1] = np.where((data[named + 4] == ord("s")) & (data[named + 5] == ord('"')), ord("S"), data[named + 4])

    begin, end = tags[value] + 3, tags[value + 1]
    for i in np.flatnonzero(second[value] != ord(">")).tolist():
        begin[i] = rows.index(b">", tags[value[i]]) + 1
    kind = kinds[cell]
    filled = (end > begin) | (kind == ord("i")) | (kind == ord("s"))
    begin, end, kind, cell = begin[filled], end[filled], kind[filled], cell[filled]
    # Every second text of this array is a value, and those between are markup.
    offsets = np.append(np.column_stack([begin, end]).ravel(), len(rows)).astype(np.int32)
    texts = pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(rows)])
    place, more = np.arange(len(begin)) * 2, ["false", "true"]
    truth = kind == ord("b")
    place[truth] = len(texts) + ((data[begin[truth]] == ord("1")) & (end[truth] - begin[truth] == 1))
    shared = kind == ord("S")
    if shared.any():
        ids, found = np.unique(texts.take(pa.array(place[shared])).cast(pa.int64()).to_numpy(), return_inverse=True)
        place[shared] = len(texts) + len(more) + found
        more += [strings[i] for i in ids.tolist()]
    for i in np.unique(np.searchsorted(begin, np.flatnonzero(data == ord("&")), "right") - 1).tolist() if b"&" in rows else ():
        if i >= 0 and kind[i] not in (ord("S"), ord("b")):
            place[i] = len(texts) + len(more)
            more.append(_resolved(rows[begin[i] : end[i]].decode()))
    row = (np.cumsum(is_row)[is_cell] - 1)[cell]
    return numbers, row, column[cell], place, pa.concat_arrays([texts, pa.array(more, pa.string())])


def _whole_rows(stream: BinaryIO) -> Iterator[bytes]:
    """The XML of the sheet's rows, in pieces that end with a row."""
    rest = b""
    while b"<row " not in rest:
        if not (chunk := stream.read(_LARGE_CHUNK)):
            raise _OtherLayout("no rows")
        rest += chunk
    start = rest.index(b"<row ")
    encoding = re.search(rb"""<\?xml[^>]*encoding=["']([^"']+)""", rest[:start])
    if encoding and encoding[1].upper() != b"UTF-8" or b"<!" in rest[:start]:
        raise _OtherLayout("encoding or document type")
    rest = rest[start:]
    while True:
        end = rest.rfind(b"</row>") + 6
        if end > 5:
            yield rest[:end]
            rest = rest[end:]
        if b"</sheetData>" in rest or not (chunk := stream.read(_LARGE_CHUNK)):
            return
        rest += chunk


def _plain_batches(file: BinaryIO, columns: Sequence[str]) -> Iterator[tuple[pa.Array, list[pa.Array]]]:
    with zipfile.ZipFile(file) as archive, archive.open(_first_sheet(archive)) as stream:
        strings, position, wanted = SharedStrings(archive), {name: i for i, name in enumerate(columns)}, None
        for rows in _whole_rows(stream):
            numbers, row, column, place, texts = _cells(rows, strings)
            filled = np.zeros(len(numbers), bool)
            filled[row] = True
            if wanted is None:
                header = row == 0
                titles = zip(texts.take(pa.array(place[header])).to_pylist(), column[header].tolist())
                wanted = np.full(26**3 + 26**2 + 27, -1)
                for title, at in {title: at for title, at in titles if title in position}.items():
                    wanted[at] = position[title]
                filled[0] = False
            table = np.full((len(columns), len(numbers)), -1)
            known = wanted[column] >= 0
            table[wanted[column[known]], row[known]] = place[known]
            table = table[:, filled]
            yield pa.array(numbers[filled]), [texts.take(pa.array(places, mask=places < 0)) for places in table]


def sheet_batches(file: BinaryIO, columns: Sequence[str]) -> Iterator[tuple[pa.Array, list[pa.Array]]]:
    """What ``sheet_rows`` gives, many rows at once: their numbers, and the texts of each column."""
    given = 0
    try:
        for numbers, texts in _plain_batches(file, columns):
            given += len(numbers)
            yield numbers, texts
        return
    except _OtherLayout:
        file.seek(0)
    rows = islice(sheet_rows(file, columns), given, None)
    while some := list(islice(rows, _ROWS_AT_ONCE)):
        cells = zip(*(values for _, values in some))
        yield pa.array([number for number, _ in some], pa.int64()), [pa.array(c, pa.string()) for c in cells]


def _cell(place: str, value: object) -> str:
    if value is None or value != value:
        return ""
    if isinstance(value, bool):
        return f'<c r="{place}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{place}"><v>{value!r}</v></c>'
    text = escape(str(value), {"\r": "&#13;"})
    return f'<c r="{place}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _row(number: int, values: Iterable[object]) -> bytes:
    return f'<row r="{number}">{"".join(_cell(f"{column_letters(i)}{number}", v) for i, v in enumerate(values))}</row>'.encode()


def _rows(numbers: pa.Array, batch: pa.RecordBatch) -> bytes:
    """The XML of all rows of ``batch``, as ``_row`` makes it of one."""
    numbers, cells = numbers.cast(pa.string()), []
    for i, values in enumerate(batch.columns):
        before, after = '"><v>', "</v></c>"
        if pa.types.is_floating(values.type):
            values = values.cast(pa.float64())
            values = pc.if_else(pc.is_nan(values), None, values)
        elif pa.types.is_boolean(values.type):
            before, values = '" t="b"><v>', values.cast(pa.int8())
        elif not pa.types.is_integer(values.type):
            before, after, values = '" t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>", values.cast(pa.string())
            for character, reference in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("\r", "&#13;")):
                values = pc.replace_substring(values, character, reference)
        cells.append(pc.binary_join_element_wise(f'<c r="{column_letters(i)}', numbers, before, values.cast(pa.string()), after, ""))
    rows = pc.binary_join_element_wise('<row r="', numbers, '">', *cells, "</row>", "", null_handling="replace", null_replacement="")
    return b"".join(rows.cast(pa.binary()).to_pylist())


def write_sheets(
    file: BinaryIO, sheets: Sequence[tuple[str, Sequence[str], Iterable[tuple[int, Sequence[object]] | tuple[pa.Array, pa.RecordBatch]]]]
) -> int:
    """Write a workbook of ``(name, header, rows)`` sheets to ``file`` as the rows come; returns their number.

    The header goes to sheet row 1, and each of ``rows`` is a sheet row number with its values, or an
    array of such numbers with a record batch of their values.
    """
    written = 0
    numbers = range(1, len(sheets) + 1)
    # The fastest level takes a third of the usual one's time for files a third larger.
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        parts = "".join(f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{_SHEET_TYPE}.worksheet+xml"/>' for i in numbers)
        archive.writestr("[Content_Types].xml", (
            f'{_XML}<Types xmlns="{_PACKAGE}/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{_SHEET_TYPE}.sheet.main+xml"/>{parts}</Types>'
        ))
        relations = f'{_XML}<Relationships xmlns="{_PACKAGE}/relationships">'
        archive.writestr("_rels/.rels", f'{relations}<Relationship Id="rId1" Type="{_OFFICE}/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        archive.writestr("xl/_rels/workbook.xml.rels", relations + "".join(
            f'<Relationship Id="rId{i}" Type="{_OFFICE}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i in numbers
        ) + "</Relationships>")
        names = "".join(f'<sheet name={quoteattr(name)} sheetId="{i}" r:id="rId{i}"/>' for i, (name, _, _) in zip(numbers, sheets))
        archive.writestr("xl/workbook.xml", f'{_XML}<workbook xmlns="{_MAIN}" xmlns:r="{_OFFICE}"><sheets>{names}</sheets></workbook>')
        for i, (_, header, rows) in zip(numbers, sheets):
            with archive.open(f"xl/worksheets/sheet{i}.xml", "w", force_zip64=True) as sheet:
                sheet.write(f'{_XML}<worksheet xmlns="{_MAIN}"><sheetData>'.encode() + _row(1, header))
                for number, values in rows:
                    together = isinstance(values, pa.RecordBatch)
                    sheet.write(_rows(number, values) if together else _row(number, values))
                    written += len(number) if together else 1
                sheet.write(b"</sheetData></worksheet>")
    return written
