"""Decode a tiny spreadsheet built here (shared strings, inline strings, a date cell)."""

import io
import zipfile

from ledgerlink.sources.workbook import decode_workbook, read_workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def tiny_xlsx() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} xmlns:r="{REL}"><sheets><sheet name="s" sheetId="1" r:id="rId1"/>'
                                      "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {NS}><si><t>Name</t></si><si><t>Born</t></si><si><t>Ann</t></si></sst>')
        z.writestr("xl/styles.xml", f'<styleSheet {NS}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet {NS}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>Export</t></is></c></row>'
                   '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c><c r="C2" t="inlineStr"><is><t>Id</t></is></c></row>'
                   '<row r="3"><c r="A3" t="s"><v>2</v></c><c r="B3" s="1"><v>36526</v></c><c r="C3"><v>7</v></c></row>'
                   '<row r="4"><c r="A4" t="inlineStr"><is><t>Bo</t></is></c><c r="C4"><v>1.5</v></c></row>'
                   "</sheetData></worksheet>")
    return buf.getvalue()


def test_decode_cells():
    cells = decode_workbook("f.xlsx", tiny_xlsx())
    assert ("f.xlsx", 3, 2, "2000/01/01") in cells
    assert ("f.xlsx", 3, 3, "7") in cells
    assert ("f.xlsx", 4, 3, "1.5") in cells


def test_read_workbooks_skips_rows_and_pads(spark, scratch):
    with open(scratch + "/book.xlsx", "wb") as f:
        f.write(tiny_xlsx())
    rows = read_workbooks(spark, scratch, skip_rows=1)
    assert rows.columns == ["file_name", "row_no", "Name", "Born", "Id"]
    got = sorted((r["row_no"], r["Name"], r["Born"], r["Id"]) for r in rows.collect())
    assert got == [(3, "Ann", "2000/01/01", "7"), (4, "Bo", "", "1.5")]


def changed(old: bytes, new: bytes) -> bytes:
    """The workbook with one piece of its files replaced."""
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(tiny_xlsx())) as source, zipfile.ZipFile(buf, "w") as target:
        for member in source.namelist():
            target.writestr(member, source.read(member).replace(old, new))
    return buf.getvalue()


def test_repeated_header_names(spark, scratch):
    with open(scratch + "/book.xlsx", "wb") as f:
        f.write(changed(b"<t>Born</t>", b"<t>Name</t>"))
    rows = read_workbooks(spark, scratch, skip_rows=1)
    assert rows.columns == ["file_name", "row_no", "Name", "Name.1", "Id"]
    assert sorted(tuple(r)[1:] for r in rows.collect()) == [(3, "Ann", "2000/01/01", "7"), (4, "Bo", "", "1.5")]


def test_rows_come_before_the_sheet_is_read_whole():
    """Rows are passed on while the rest of the sheet, broken here, is still packed."""
    rows = b'<row r="9"><c r="A9"><v>1</v></c></row>' * 200_000
    cells = decode_workbook("f.xlsx", changed(b"</sheetData>", rows + b"<broken"))
    assert next(c for c in cells if c[1] == 9) == ("f.xlsx", 9, 1, "1")


def test_cells_are_found_without_path_searches(monkeypatch):
    """A search by path costs several times a search by full tag, and a sheet has millions of cells."""
    from xml.etree import ElementPath

    paths = []
    monkeypatch.setattr(ElementPath, "iterfind", lambda e, path, ns=None, found=ElementPath.iterfind: paths.append(path) or found(e, path, ns))
    rows = b'<row r="9"><c r="A9"><v>1</v></c></row>' * 100
    assert len(list(decode_workbook("f.xlsx", changed(b"</sheetData>", rows + b"</sheetData>")))) == 109
    assert len(paths) < 10
