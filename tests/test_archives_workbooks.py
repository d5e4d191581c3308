"""ZIP archives and spreadsheet workbooks read on executors."""

from __future__ import annotations

import io
import zipfile

from proofsheet.plans import bulk
from proofsheet.schemas import SALES_COLUMNS
from proofsheet.sources import archives, workbooks
from tests.test_csv_records import _sales_line


def make_zip(members: dict[str, bytes], dirs=("d/",)) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for d in dirs:
            zf.writestr(zipfile.ZipInfo(d), b"")
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def archive_frame(spark, blobs: dict[str, bytes]):
    return spark.createDataFrame([(k, len(v), v) for k, v in blobs.items()],
                                 "archive_name string, size_bytes bigint, content binary")


def test_members_listed_as_data_including_unsafe_names(spark, tmp_path):
    # '../b.csv' is an unsafe member name made up for this test.
    blob = make_zip({"d/a.csv": b"x\ny\n", "../b.csv": b"z"})
    got = archives.expand_archives(archive_frame(spark, {"one.zip": blob})).collect()
    assert sorted((r.member_name, r.size, bytes(r.data)) for r in got) == [
        ("../b.csv", 1, b"z"), ("d/a.csv", 4, b"x\ny\n")]
    assert not (tmp_path.parent / "b.csv").exists()


def test_named_member_lines_and_missing_member(spark):
    with_member = make_zip({"export/liquor_sales.csv": b"h\r\nr1\r\nr2\n"})
    without = make_zip({"other.csv": b"h\n"})
    got = archives.member_lines(archive_frame(spark, {"a.zip": with_member, "b.zip": without}))
    assert sorted((r.archive_name, r.line_no, r.line) for r in got.collect()) == [
        ("a.zip", 1, "h"), ("a.zip", 2, "r1"), ("a.zip", 3, "r2")]


def test_ingest_archives_reads_every_csv_member(spark):
    header = ",".join(SALES_COLUMNS)
    body = "\n".join([header, _sales_line(1, "A"), _sales_line(2, "B")]).encode()
    blob = make_zip({"export/liquor_sales.csv": body, "export/README.txt": b"notes",
                     "../outside.CSV": "\n".join([header, _sales_line(1, "A")]).encode()})
    result = bulk.ingest_sales_archives(archive_frame(spark, {"z.zip": blob}))
    got = sorted((r.member_name, r.invoice_item_number) for r in result.rows.collect())
    assert got == [("../outside.CSV", "B00000000001"), ("export/liquor_sales.csv", "B00000000001"),
                   ("export/liquor_sales.csv", "B00000000002")]


def _xlsx(rows_xml: str) -> bytes:
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    r = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{r}"><sheets>'
                    '<sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="w"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}"><si><t>City</t></si><si><t>Alder</t></si></sst>')
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{ns}"><sheetData>{rows_xml}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_absent_cells_keep_positions(spark):
    rows = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>Pop</t></is></c></row>'
            '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="B3"><v>900</v></c></row>')
    frame = spark.createDataFrame([("w.xlsx", _xlsx(rows))], "file_name string, content binary")
    got = [(r.row_idx, list(r.cells)) for r in workbooks.workbook_rows(frame).orderBy("row_idx").collect()]
    assert got == [(0, ["City", None, "Pop"]), (1, []), (2, ["Alder", "900"])]
