"""Decode an uploaded file's bytes into text cells. This runs inside Spark tasks.

Spark's CSV reader can't validate files individually (encoding, unclosed quotes, per-file headers),
and Spark has no workbook reader. The module imports nothing from the package, so that it can be
pickled by value and sent to executors.
"""

from __future__ import annotations

import csv
import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from xml.etree import ElementTree

# A row's non-empty cells, keyed by zero-based column index.
Cells = dict[int, str]
Line = tuple[str | None, ...]

# Lines are yielded in chunks of about this many characters, regardless of uncompressed file size.
CHUNK_CHARS = 4 * 1024 * 1024

# XLSX escape sequence for characters that XML can't preserve, such as a carriage return.
_ESCAPE_PATTERN = re.compile("_x(00[0-9A-Fa-f]{2})_")

# The csv module would end a row at a bare carriage return. This sentinel never occurs in UTF-8.
_BARE_CR_SENTINEL = "\ud800"


def decode_sheet(
    content: bytes,
    file_format: str,
    columns: Sequence[str],
    chunk_chars: int = CHUNK_CHARS,
) -> tuple[int | None, Iterable[list[Line]]]:
    """Return the data row count and one or more chunks of rows with the requested columns.

    An unreadable file returns None and one empty chunk. Errors may not surface until the end of
    the file, so a multi-chunk file is parsed twice rather than buffered in memory.
    """
    try:
        chunks = _iter_chunks(content, file_format, columns, chunk_chars)
        first_chunk = next(chunks)
        remaining_count = sum(map(len, chunks))
    except MemoryError:
        raise
    except Exception:
        # Each decompressor and parser raises its own errors; one bad file must not fail the rest.
        return None, [[]]
    second_pass = _iter_chunks(content, file_format, columns, chunk_chars)
    return len(first_chunk) + remaining_count, (
        second_pass if remaining_count else [first_chunk]
    )


def _iter_chunks(
    content: bytes, file_format: str, columns: Sequence[str], chunk_chars: int
) -> Iterator[list[Line]]:
    rows = filter(
        None,
        (_iter_workbook_rows if file_format == "xlsx" else _iter_csv_rows)(content),
    )
    header = next(rows, {})
    first_index_by_name = {
        header[index]: index for index in sorted(header, reverse=True)
    }
    column_indices = [first_index_by_name.get(name) for name in columns]
    chunk, size = [], 0
    for row in rows:
        if size >= chunk_chars:
            yield chunk
            chunk, size = [], 0
        chunk.append(tuple(map(row.get, column_indices)))
        size += len(column_indices) + sum(map(len, row.values()))
    yield chunk


def _iter_csv_rows(content: bytes) -> Iterator[Cells]:
    # The appended blank line parses as a final empty row unless a quoted field is left unclosed.
    text = re.sub("\r(?!\n)", _BARE_CR_SENTINEL, content.decode("utf-8-sig")) + "\n\n"
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    row: list[str] = []
    for row in csv.reader(io.StringIO(text, newline="")):
        yield {
            index: cell.replace(_BARE_CR_SENTINEL, "\r")
            for index, cell in enumerate(row)
            if cell
        }
    if row:
        raise ValueError("a quoted field is never closed")


def _iter_workbook_rows(content: bytes) -> Iterator[Cells]:
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        workbook = _read_relationships(package, "")["officeDocument"]
        parts = _read_relationships(package, workbook)
        first_sheet_id = list(
            map(_get_relationship_id, _iter_elements(package, workbook, "sheet"))
        )[0]
        shared_strings = []
        if "sharedStrings" in parts:
            shared_strings = list(
                map(
                    _extract_text, _iter_elements(package, parts["sharedStrings"], "si")
                )
            )
        for row in _iter_elements(package, parts[first_sheet_id], "row"):
            yield _parse_row_cells(row, shared_strings)


def _iter_elements(
    package: zipfile.ZipFile, part: str, name: str
) -> Iterator[ElementTree.Element]:
    """Stream a part's XML elements with the given local name, clearing each after use."""
    tag_suffix = "}" + name
    with package.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag_suffix) or element.tag == name:
                yield element
                element.clear()


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    parts = {}
    for rel in _iter_elements(
        package, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = target
    return parts


def _get_relationship_id(tab: ElementTree.Element) -> str:
    return next((value for name, value in tab.items() if name.endswith("}id")), "")


def _parse_row_cells(row: ElementTree.Element, shared_strings: Sequence[str]) -> Cells:
    namespace = row.tag.removesuffix("row")
    cells = {}
    column_index = -1
    for cell in row.findall(namespace + "c"):
        cell_ref = cell.get("r")
        column_index = _parse_column_index(cell_ref) if cell_ref else column_index + 1
        if text := _get_cell_text(cell, namespace, shared_strings):
            cells[column_index] = text
    return cells


def _parse_column_index(cell_ref: str) -> int:
    column_number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number - 1


def _get_cell_text(
    cell: ElementTree.Element, namespace: str, shared_strings: Sequence[str]
) -> str:
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.findall(namespace + "is")))
    raw_value = cell.findtext(namespace + "v", "")
    return (
        shared_strings[int(raw_value)] if cell_type == "s" and raw_value else raw_value
    )


def _extract_text(item: ElementTree.Element) -> str:
    """Return the unescaped plain text or joined rich-text runs, excluding phonetic hints."""
    namespace = item.tag[: item.tag.find("}") + 1]
    runs = [item, *item.findall(namespace + "r")]
    text = "".join(run.findtext(namespace + "t", "") for run in runs)
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
