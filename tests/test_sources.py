"""File sources: ranked file lists, workbook sheets, PDF text and ZIP archives."""

import io
import os
import zipfile
import zlib

import pytest

from customsflow.sources.files import (list_snapshots, pdf_text, read_document_folder, read_workbook_sheets,
                                       resolve_cells, sheet_rows)

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def xlsx(sheets: dict[str, str], shared: list[str]) -> bytes:
    """A minimal workbook: sheet XML bodies by name and a shared-string table."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1)) + "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
                        f'<Relationship Id="rId{i}" Target="worksheets/s{i}.xml"/>' for i in range(1, len(sheets) + 1))
                    + "</Relationships>")
        zf.writestr("xl/sharedStrings.xml", f"<sst {NS}>" + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        for i, body in enumerate(sheets.values(), 1):
            zf.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {NS}><sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()


SHEET = ('<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
         '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2" t="inlineStr"><is><t> ETA  </t></is></c>'
         '<c r="C2" t="inlineStr"><is><t>Status</t></is></c></row>'
         '<row r="3"><c r="A3" t="inlineStr"><is><t>K1</t></is></c><c r="C3"><v>7</v></c></row>'
         '<row r="5"><c r="B5" t="inlineStr"><is><t>01/02/2026</t></is></c></row>')


def test_sheet_rows_and_headers(spark, tmp_path):
    data = xlsx({"Seguimiento": SHEET, "Otra": ""}, ["TITULO", "CONCAT"])
    grid = sheet_rows(data, "Seguimiento")
    assert grid[0][0] == "TITULO" and grid[2] == ["K1", None, "7"] and grid[3] == [None, None, None]
    assert sheet_rows(data, "Missing") == []
    (tmp_path / "a.xlsx").write_bytes(data)
    # a deliberately corrupt workbook, made up for the test
    (tmp_path / "broken.xlsx").write_bytes(b"not a zip")
    files = spark.read.format("binaryFile").load(str(tmp_path))
    cells = read_workbook_sheets(files, ["Seguimiento", "Otra"], header_row=2)
    rows = resolve_cells(cells.filter("error IS NULL").drop("error"),
                         {"concat_key": ["concat"], "eta": ["ETA"], "status": ["STATUS"]})
    got = sorted((r.row_no, r.concat_key, r.eta, r.status) for r in rows.collect())
    assert got == [(1, "K1", None, "7"), (2, None, None, None), (3, None, "01/02/2026", None)]
    assert cells.filter("error IS NOT NULL").count() == 1


def test_a_broken_sheet_costs_only_itself(spark, tmp_path):
    # the first sheet is deliberately corrupt, made up for the test
    (tmp_path / "a.xlsx").write_bytes(xlsx({"Rota": "<row", "Seguimiento": SHEET, "01": SHEET}, ["TITULO", "CONCAT"]))
    cells = read_workbook_sheets(spark.read.format("binaryFile").load(str(tmp_path)))
    assert sorted((r.sheet, r.row_no is None, r.error is None) for r in cells.collect()) == [
        ("01", False, True)] * 3 + [("Rota", True, False)] + [("Seguimiento", False, True)] * 3


def test_ranks_with_gaps_and_ties_below_subfolders(spark, tmp_path):
    for place in ("4/a.xlsx", "9/a.xlsx", "9/b.xlsx"):
        (tmp_path / place).parent.mkdir(exist_ok=True)
        (tmp_path / place).write_bytes(b"x")
    ranked = list_snapshots(spark, str(tmp_path), ranks={"4/a.xlsx": 4, "9/a.xlsx": 9, "9/b.xlsx": 9})
    assert sorted((r.file_rank, r.name) for r in ranked.collect()) == [(4, "a.xlsx"), (9, "a.xlsx"), (9, "b.xlsx")]


def test_list_snapshots_by_time_and_explicit_order(spark, tmp_path):
    for i, name in enumerate(["b.xlsx", "a.xlsx", "c_CONSOLIDADO.xlsx"]):
        (tmp_path / name).write_bytes(b"x")
        os.utime(tmp_path / name, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    ranked = list_snapshots(spark, str(tmp_path), exclude="CONSOLIDADO")
    assert sorted((r.file_rank, r.name) for r in ranked.collect()) == [(1, "b.xlsx"), (2, "a.xlsx")]
    explicit = list_snapshots(spark, str(tmp_path), ranks=["a.xlsx", "b.xlsx"])
    assert sorted((r.file_rank, r.name) for r in explicit.collect()) == [(1, "a.xlsx"), (2, "b.xlsx")]
    with pytest.raises(FileNotFoundError):
        list_snapshots(spark, str(tmp_path), ranks=["a.xlsx", "z.xlsx"])


def pdf(pages: list[bytes], compress: bool = False) -> bytes:
    """A small PDF with the given page content streams (made up for the test)."""
    out = [b"%PDF-1.4\n"]
    for i, body in enumerate(pages):
        data = zlib.compress(body) if compress else body
        head = b"<< /Length %d%s >>" % (len(data), b" /Filter /FlateDecode" if compress else b"")
        out.append(b"%d 0 obj\n" % (i + 3) + head + b"\nstream\n" + data + b"\nendstream\nendobj\n")
    out.append(b"trailer\n<< /Root 1 0 R >>\n%%EOF\n")
    return b"".join(out)


def test_pdf_text_operators():
    page1 = b"BT 40 800 Td (PEDIMENTO: 700 0001) Tj T* (ENTRADA: 02/03/2026) Tj ET"
    page2 = b"BT 40 800 Td [(IMPORTE ) -20 (PAGADO:)] TJ (\\(nota\\)) ' <FEFF00D3> Tj ET"
    assert pdf_text(pdf([page1, page2], compress=True)) == \
        "PEDIMENTO: 700 0001\nENTRADA: 02/03/2026\nIMPORTE PAGADO:\n(nota)Ó"
    with pytest.raises(ValueError, match="not a valid PDF"):
        pdf_text(b"GIF89a")
    with pytest.raises(ValueError, match="empty page tree"):
        pdf_text(pdf([]))


def test_document_folder_with_archives_and_failures(spark, tmp_path):
    good = pdf([b"BT (uno) Tj ET"])
    (tmp_path / "LT1_doc.pdf").write_bytes(good)
    # deliberately corrupt files, made up for the test
    (tmp_path / "bad.pdf").write_bytes(b"\x00\x01 scanned garbage")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("leeme.txt", "x")
        zf.writestr("MNS2_doc.pdf", pdf([b"BT (dos) Tj ET"]))
    (tmp_path / "exp.zip").write_bytes(buf.getvalue())
    (tmp_path / "rota.zip").write_bytes(b"PK broken")
    got = {r.path: (r.archive, r.member_no, r.text, r.error) for r in read_document_folder(spark, str(tmp_path)).collect()}
    assert got["LT1_doc.pdf"] == (None, None, "uno", None)
    assert got["exp.zip/MNS2_doc.pdf"] == ("exp.zip", 2, "dos", None)
    assert got["bad.pdf"][2] is None and got["bad.pdf"][3] == "file is not a valid PDF"
    assert got["rota.zip"][2] is None and got["rota.zip"][3]
