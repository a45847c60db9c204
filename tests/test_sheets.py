"""Tests for CSV and XLSX uploads. All files are synthetic, including the corrupt ones."""

import csv
import io
import os
import zipfile
from xml.sax.saxutils import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfprice.plans import landing, uploads
from shelfprice.plans.uploads_sql import ACTIVE_LINES
from shelfprice.sources import sheets
from shelfprice.sources.inputs import Inputs
from shelfprice.sources.schemas import UPLOAD_FILES, UPLOAD_ROWS
from shelfprice.sources.sheet_decoding import decode_sheet
from tests.builders import AS_OF, utc_timestamp, write_input
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    collect_sorted_column,
    collect_records,
)

COLUMNS = ("a", "b")
LINK_TYPES = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
SHEET_XML = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
HEADER = ["item_id", "current_price", "stock", "expiry_date"]


def parse_sheet_lines(content, file_format, columns):
    row_count, chunks = decode_sheet(content, file_format, columns, chunk_chars=8)
    return None if row_count is None else [line for chunk in chunks for line in chunk]


def build_relationships_xml(**targets):
    relationships_xml = "".join(
        f'<Relationship Id="{name}" Type="{LINK_TYPES}/{name.rstrip("12")}" Target="{target}"/>'
        for name, target in targets.items()
    )
    return f"<Relationships>{relationships_xml}</Relationships>"


def build_workbook(
    rows_xml,
    shared_strings_xml="",
    without=None,
    padding=0,
    packing=zipfile.ZIP_DEFLATED,
):
    """Build an XLSX workbook whose first tab is stored as sheet2.xml."""
    second_tab_xml = (
        '<row><c t="inlineStr"><is><t>a</t></is></c></row><row><c><v>0</v></c></row>'
    )
    parts = {
        "_rels/.rels": build_relationships_xml(officeDocument="xl/workbook.xml"),
        "xl/workbook.xml": f'<workbook {SHEET_XML} xmlns:r="{LINK_TYPES}"><sheets>'
        '<sheet sheetId="2" r:id="worksheet2"/><sheet sheetId="1" r:id="worksheet1"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            worksheet1="worksheets/sheet1.xml",
            worksheet2="/xl/worksheets/sheet2.xml",
            sharedStrings="sharedStrings.xml",
        ),
        "xl/sharedStrings.xml": f"<sst {SHEET_XML}>{shared_strings_xml}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {SHEET_XML}>{second_tab_xml}{' ' * padding}</worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {SHEET_XML}><sheetData>{rows_xml}</sheetData>"
        "</worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", packing) as archive:
        for name in parts.keys() - {without}:
            archive.writestr(name, parts[name])
    return buffer.getvalue()


def as_workbook(rows, **options):
    def build_cell_xml(text):
        escaped = escape(text).replace("\r", "_x000D_")
        return f'<c t="inlineStr"><is><t>{escaped}</t></is></c>'

    return build_workbook(
        "".join(f"<row>{''.join(map(build_cell_xml, row))}</row>" for row in rows),
        **options,
    )


def as_csv(rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue().encode()


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.text(' ,"\r\n<&0aé😀', max_size=4), max_size=3), max_size=6)
)
@pytest.mark.parametrize(
    "file_format, encode", [("csv", as_csv), ("xlsx", as_workbook)]
)
def test_cell_values_round_trip(file_format, encode, rows):
    padded_rows = [[*row, "", ""] for row in rows if any(row)]
    expected = [(row[1] or None, row[0] or None) for row in padded_rows]
    assert (
        parse_sheet_lines(encode([["b", "a"], *rows]), file_format, COLUMNS) == expected
    )


@pytest.mark.parametrize(
    "content, expected",
    [
        (b"\xef\xbb\xbfa,b\r\n 007 ,2", [(" 007 ", "2")]),
        (b"\n,,\na,x,a\n1,2,3,4\n,\n,only x\n", [("1", None), (None, None)]),
        (b"A, b\n1,2\n", [(None, None)]),
        (b'a,b\n5" pie,2\n', [('5" pie', "2")]),
        (b"a\n" + b"x" * 200_000, [("x" * 200_000, None)]),
        (b"a,b\nx\ry,2\r\n", [("x\ry", "2")]),
        (b"a,b\n", []),
        (b"", []),
        (b'a,b\n1,"never closed\n', None),
        (b'a,b\n1,"', None),
        (b"a,b\ncaf\xe9,2\n", None),
    ],
    ids=range(11),
)
def test_csv_parsing_edge_cases(content, expected):
    assert parse_sheet_lines(content, "csv", COLUMNS) == expected


def test_parses_all_workbook_cell_types():
    shared_strings_xml = "<si><t>a</t></si><si><r><t>ri</t></r><r><t>ch </t></r><rPh><t>hint</t></rPh></si>"
    rows_xml = (
        '<row r="2"><c r="B2" t="s"><v>0</v></c><c r="AB2" t="str"><v>b</v></c></row>'
        '<row r="3"><c r="B3" s="1"/></row>'
        '<row r="4"><c r="AB4" s="1"><v>46085</v></c></row>'
        '<row r="9"><c r="B9" t="s"><v>1</v></c><c r="AB9"><f>1+1.5</f><v>2.50</v></c></row>'
    )
    lines = parse_sheet_lines(
        build_workbook(rows_xml, shared_strings_xml), "xlsx", COLUMNS
    )
    assert lines == [(None, "46085"), ("rich ", "2.50")]


def test_oversized_second_sheet_is_ignored():
    content = as_workbook([["a"], ["1"]], padding=257 * 1024 * 1024)
    assert parse_sheet_lines(content, "xlsx", COLUMNS) == [("1", None)]


def test_chunked_decoding_preserves_line_numbers_and_rejects_invalid_files(make):
    content = as_csv([["item_id"], *([n] for n in range(1, 51))])
    files_df = make(
        UPLOAD_FILES,
        {"file_bytes": content},
        {"file_bytes": content + b'"never closed'},
    )
    decoded_df = sheets.decode_files(files_df, chunk_chars=40)
    statuses = collect_by_key(
        sheets.get_file_statuses(decoded_df), "file_id", "status", "row_count"
    )
    assert statuses == {1: ("ok", 50), 2: ("invalid_file", 0)}
    lines = collect_by_key(sheets.extract_file_lines(decoded_df), "line_no", "item_id")
    assert decoded_df.count() > 10 and lines == {n: str(n) for n in range(1, 51)}


@pytest.mark.parametrize(
    "packing", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_corrupt_workbooks_are_rejected_without_raising(packing):
    valid_bytes = as_workbook([["a"], ["1"]], packing=packing)
    corrupt_files = [
        valid_bytes[:-30],
        build_workbook("<row>"),
        build_workbook('<row><c t="s"><v>5</v></c></row>'),
        build_workbook("", without="xl/workbook.xml"),
        build_workbook("", without="xl/worksheets/sheet2.xml"),
    ]
    assert [
        parse_sheet_lines(content, "xlsx", COLUMNS) for content in corrupt_files
    ] == [None] * len(corrupt_files)
    for offset in range(len(valid_bytes)):
        mutated_bytes = (
            valid_bytes[:offset]
            + bytes([valid_bytes[offset] ^ 0xFF])
            + valid_bytes[offset + 1 :]
        )
        assert parse_sheet_lines(mutated_bytes, "xlsx", COLUMNS) in (
            None,
            [("1", None)],
        )


def test_file_status_is_derived_from_content(spark, warehouse, tmp_path):
    contents = [
        None,
        b"a\n" + b"x" * (sheets.MAX_FILE_BYTES - 1),
        b"a\n" + b"x" * (sheets.MAX_FILE_BYTES - 2),
        b"PK,but,text",
        b"",
        as_workbook([["a"], ["1"], ["2"]]),
    ]
    write_input(
        tmp_path, UPLOAD_FILES, *({"file_bytes": content} for content in contents)
    )
    statuses_df = uploads.upload_file_status(
        spark, tmp_path, output_dir=warehouse.folder.path
    )
    assert collect_by_key(
        statuses_df, "file_id", "file_format", "status", "row_count"
    ) == {
        1: (None, "file_required", 0),
        2: ("csv", "too_large", 0),
        3: ("csv", "ok", 1),
        4: ("xlsx", "invalid_file", 0),
        5: ("csv", "empty_file", 0),
        6: ("xlsx", "ok", 2),
    }
    assert collect_sorted_column(warehouse.refused_files.read(), "file_id") == [
        1,
        2,
        4,
        5,
    ]


def test_upload_job_keeps_latest_valid_file_and_records_rejections(
    spark, warehouse, tmp_path
):
    sheet_rows = [HEADER, ["milk", "2.00", "5", "46085"], ["ham", "3,49", "5", "46085"]]
    write_input(
        tmp_path,
        UPLOAD_FILES,
        {
            "upload_ts": utc_timestamp("06:00"),
            "file_bytes": as_csv([HEADER, ["old", "1", "1", "46085"]]),
        },
        {"upload_ts": utc_timestamp("07:00"), "file_bytes": as_csv(sheet_rows)},
        {
            "upload_ts": utc_timestamp("08:00"),
            "file_bytes": as_csv([HEADER, sheet_rows[2]]),
        },
        {"upload_ts": utc_timestamp("09:00"), "file_bytes": b"\xff"},
        {
            "upload_ts": utc_timestamp("07:00"),
            "file_bytes": as_workbook(sheet_rows),
            "store_id": "--",
        },
    )
    for _ in range(2):
        stored_df = uploads.price_upload_files(
            spark, tmp_path, output_dir=warehouse.folder.path
        )
        active_lines = collect_by_key(stored_df, "file_id", "store_id", "item_id")
        assert active_lines == {2: ("S1", "milk"), 5: ("", "milk")}
        assert stored_df.drop("file_id", "store_id").distinct().count() == 1
        assert collect_sorted_column(warehouse.refused_files.read(), "file_id") == [4]
        assert collect_by_key(
            warehouse.refused_lines.read(), "upload_id", "line_no"
        ) == {2: 2, 3: 1, 5: 2}


def test_store_id_is_read_from_partition_directory(spark, warehouse, tmp_path):
    sheet_path = tmp_path / "uploads" / "store_id=0042" / "monday.xlsx"
    sheet_path.parent.mkdir(parents=True)
    sheet_path.write_bytes(as_csv([HEADER, ["milk", "2.00", "5", "46085"]]))
    os.utime(sheet_path, (AS_OF.timestamp(),) * 2)
    stored_df = landing.load_upload_folder(
        spark, tmp_path / "uploads", output_dir=warehouse.folder.path
    )
    assert collect_by_key(stored_df, "store_id", "item_id", "hours_to_close") == {
        "0042": ("milk", 7)
    }


def test_reader_output_matches_status_row_counts(spark, medium_dir):
    statuses_df = uploads.upload_file_status(spark, medium_dir).filter("status = 'ok'")
    readers = {"csv": uploads.read_csv_uploads, "xlsx": uploads.read_workbook_uploads}
    for file_format, reader in readers.items():
        expected = [
            {
                "file_id": file_status["file_id"],
                "line_no": n + 1,
                "store_id": file_status["store_id"],
            }
            for file_status in collect_records(
                statuses_df.filter(statuses_df["file_format"] == file_format)
            )
            for n in range(file_status["row_count"])
        ]
        assert expected
        lines_df = reader(spark, medium_dir).select("file_id", "line_no", "store_id")
        assert_same_rows(collect_records(lines_df), expected)


def test_file_pricing_matches_sql_on_decoded_rows(spark, medium_dir, tmp_path):
    lines_df = sheets.extract_file_lines(
        sheets.decode_files(Inputs(spark, medium_dir).read(UPLOAD_FILES))
    )
    write_input(tmp_path, UPLOAD_ROWS, *collect_records(lines_df))
    stored_df = uploads.price_upload_files(spark, medium_dir).withColumnRenamed(
        "file_id", "upload_id"
    )
    assert_matches_sql(stored_df, ACTIVE_LINES, tmp_path)
